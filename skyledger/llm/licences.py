"""Detect each file's licence from its own notice or from the nearest licence file.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. Inherited licences are resolved by joining on ancestor directories.
Only the extracted notices are shuffled, not the source texts, and each distinct notice is scored
once. Uses only built-in Spark expressions.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.licence_templates import PROPRIETARY, LICENCE_TEMPLATES
from skyledger.operators.joins import join_broadcast_or_salted
from skyledger.workspace import materialise

UNKNOWN_LICENCE = "NOASSERTION"
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# A notice can appear anywhere in a file but must contain at least one of these keywords.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "permission",
    "redistribut",
    "rights reserved",
    "public domain",
)

LicenceTemplates = Mapping[str, Sequence[str]]

_WORD_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
_MIN_LEGAL_WORD_RATIO = 0.6


def _words(lowered: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(lowered, F.lit("licence"), F.lit("license")), F.lit(_WORD_PATTERN), 0
    )


def _has_licence_keyword(lowered: Column) -> Column:
    return lowered.rlike("|".join(LICENCE_KEYWORDS))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram in lowercase `text`."""
    words = F.col("words")
    bigrams = F.zip_with(
        words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    term = F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
    terms = texts.select(*keys, _words(F.col("text")).alias("words")).select(
        *keys, term
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: LicenceTemplates
) -> DataFrame:
    """Return each template's terms with their `idf` across licences and L2-normalised `weight`."""
    template_structs = [
        F.struct(F.lit(licence).alias("licence"), F.lit(text.lower()).alias("text"))
        for licence, texts in templates.items()
        for text in texts
    ]
    texts = spark.range(1).coalesce(1).select(F.posexplode(F.array(*template_structs)))
    texts = texts.selectExpr("pos AS template", "col.*")
    licence_count = F.size(F.collect_set("licence").over(Window.partitionBy("term")))
    tf_idf = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template")))
    return (
        _compute_term_frequencies(texts, "template", "licence")
        .withColumn("idf", 1 + F.log(len(templates) / licence_count))
        .select("template", "licence", "term", "idf", (tf_idf / norm).alias("weight"))
    )


def _extract_notices(lowered: Column, templates: LicenceTemplates) -> Column:
    """Extract an array of candidate licence notices from lowercase text.

    Each line with a licence keyword produces three candidates: the line itself, the line plus the
    next one, and the surrounding block of legal text. A line counts as legal text if it has a
    keyword or most of its words occur in the templates.
    """
    template_text = " ".join(text for texts in templates.values() for text in texts)
    vocabulary = sorted(set(re.findall(_WORD_PATTERN, template_text.lower())))

    def is_legal_text(line: Column) -> Column:
        known_words = F.filter(_words(line), lambda word: word.isin(vocabulary))
        return _has_licence_keyword(line) | (
            F.size(known_words) >= _MIN_LEGAL_WORD_RATIO * F.size(_words(line))
        )

    def build_candidates(lines: Column) -> Column:
        next_lines = F.slice(lines, 2, F.size(lines))
        line_pairs = F.zip_with(
            lines,
            next_lines,
            lambda a, b: F.when(_has_licence_keyword(a), F.concat_ws(" ", a, b)),
        )
        legal_lines = F.transform(
            lines, lambda line: F.when(is_legal_text(line), line).otherwise("\n")
        )
        blocks = F.split(F.array_join(legal_lines, " "), "\n")
        return F.filter(F.concat(lines, line_pairs, blocks), _has_licence_keyword)

    candidates = F.transform(F.array(F.split(lowered, "\n")), build_candidates)[0]
    return F.when(_has_licence_keyword(lowered), candidates).otherwise(F.array())


def _match_templates(
    notices: DataFrame, templates: LicenceTemplates, min_similarity: float
) -> DataFrame:
    """Return the best template `match` for each `notice` that reaches `min_similarity`.

    Out-of-vocabulary terms get the minimum IDF.
    """
    # Safe to broadcast: the vectors depend only on the templates, not on the number of files.
    vectors = materialise(_build_template_vectors(notices.sparkSession, templates))
    idfs = F.broadcast(vectors.select("term", "idf").distinct())
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("notice")))
    terms = _compute_term_frequencies(notices, "notice").join(idfs, "term", "left")
    match = F.struct(
        (F.col("licence") != PROPRIETARY).alias("grants"), "similarity", "licence"
    )
    return (
        terms.select("notice", "term", (tf_idf / norm).alias("own"))
        .join(F.broadcast(vectors), "term")
        .groupBy("notice", "template", "licence")
        .agg(F.round(F.sum(F.col("own") * F.col("weight")), 9).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(F.max(match).alias("match"))
    )


def _match_file_contents(
    files: DataFrame, templates: LicenceTemplates, min_similarity: float
) -> DataFrame:
    """Return each file with its `directory` as path segments and the best `match` for its text."""
    path_parts = F.filter(
        F.split(F.coalesce("path", F.lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    is_licence_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(LICENCE_FILE_PATTERN),
        F.lit(False),
    )
    lowered = F.lower(F.col("text").cast("string"))
    full_text = F.when(
        is_licence_file & lowered.isNotNull(), F.array(lowered)
    ).otherwise(F.array())
    key_cols = ["doc_id", "repository", "path", "directory", "is_licence_file"]
    notices = files.select(
        *key_cols[:3],
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_licence_file.alias("is_licence_file"),
        F.explode_outer(
            F.array_union(_extract_notices(lowered, templates), full_text)
        ).alias("text"),
    )
    notices = materialise(notices.withColumn("notice", F.unhex(F.md5("text"))))
    distinct_notices = notices.select("notice", "text").dropna().distinct()
    matches = materialise(_match_templates(distinct_notices, templates, min_similarity))
    matched_notices = join_broadcast_or_salted(
        notices.drop("text"), matches, ["notice"], "path", "left"
    )
    return matched_notices.groupBy(*key_cols).agg(F.max("match").alias("match"))


def _find_nearest_licence_files(files: DataFrame) -> DataFrame:
    """Find the best licence file in each directory or in its `nearest` ancestor that has one."""
    join_keys = ["repository", "ancestor"]
    directory = F.col("directory")
    licence_files = materialise(
        files.filter("is_licence_file")
        .groupBy("repository", directory.alias("ancestor"))
        .agg(F.max(F.struct("match", "path")).alias("nearest"))
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(directory)),
        lambda depth: F.slice(directory, 1, depth),
    )
    directories = files.select("repository", "directory").distinct()
    ancestor_licences = join_broadcast_or_salted(
        directories.withColumn("ancestor", F.explode(ancestors)),
        licence_files,
        join_keys,
        "directory",
    )
    return ancestor_licences.groupBy("repository", "directory").agg(
        F.max_by("nearest", F.size("ancestor")).alias("nearest")
    )


def scan_licences(
    files: DataFrame,
    templates: LicenceTemplates = LICENCE_TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the detected `licence` and its `similarity` score for each file.

    `files` must have `doc_id`, `repository`, `path` and `text`. Other columns are ignored.

    `origin_path` is the file the licence came from, and `origin` is one of:

    - `licence_file`: the file is itself a licence file.
    - `notice`: the file has a licence header or notice anywhere in its text.
    - `inherited`: the licence comes from the nearest licence file.
    - `none`: nothing was found, so `licence`, `similarity` and `origin_path` are null.

    A licence file that matches no template, such as an empty one, gets `UNKNOWN_LICENCE` and still
    overrides licences from parent directories. "All rights reserved" applies only if no other
    licence matches, and ties go to the licence name that sorts last. A null path is treated as a
    file in the root directory, a null repository forms its own group, and duplicate rows are
    deduplicated.
    """
    file_matches = materialise(_match_file_contents(files, templates, min_similarity))
    nearest_licences = materialise(_find_nearest_licence_files(file_matches))
    joined = join_broadcast_or_salted(
        file_matches, nearest_licences, ["repository", "directory"], "path", "left"
    )
    has_own_licence = F.col("is_licence_file") | F.col("match").isNotNull()
    source = F.when(has_own_licence, F.struct("match", "path")).otherwise(
        F.col("nearest")
    )
    origin = (
        F.when(F.col("is_licence_file"), "licence_file")
        .when(has_own_licence, "notice")
        .when(source.isNotNull(), "inherited")
        .otherwise("none")
    )
    licence = F.coalesce(
        source["match"]["licence"], F.when(source.isNotNull(), UNKNOWN_LICENCE)
    )
    return joined.select(
        "doc_id",
        "repository",
        "path",
        licence.alias("licence"),
        source["match"]["similarity"].alias("similarity"),
        origin.alias("origin"),
        source["path"].alias("origin_path"),
    )
