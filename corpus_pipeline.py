"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the full output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import mixing, near_duplicates, passages, quality, queries
from skyledger.workspace import materialise_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. Duplicate rows are treated identically."""
    return quality.filter_by_quality(docs, queries.quality_rules(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts that share 80% of their 5-word shingles.

    Texts with no words and rows with a null id are kept. Rows sharing an id are treated identically.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the smallest id.

    No rows are dropped, and `n_chars` is recomputed for modified texts. Rows with a null text or
    id are unchanged, and duplicate rows are treated identically.
    """
    trimmed_df = passages.remove_passages(docs, passages.find_repeated_passages(docs))
    n_chars = F.when(F.size("passages") > 0, F.length("row.text")).otherwise(
        F.col("row.n_chars")
    )
    return trimmed_df.select(
        F.col("row").withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the target source weights.

    A null source counts as its own source. Texts with no words are dropped, and duplicate rows
    are treated identically.
    """
    return mixing.explode_copies(queries.apply_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and assigned sequences.

    Copies of a row are packed independently. A null or empty text yields only the end token id.
    """
    return queries.pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materialising each stage's output as Parquet."""

    def apply_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialise_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialise_result(spark, apply_stages)
