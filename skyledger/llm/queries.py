"""Queries that run each operator with production parameters on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    embeddings,
    language,
    language_model,
    mixing,
    near_duplicates,
    packing,
    passages,
    quality,
    toxicity,
)
from skyledger.llm.chosen_path import SimilarityConfig
from skyledger.llm.words import split_words
from skyledger.operators.joins import broadcast_if_small

TOKENIZER_NAME = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the 80% that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = language.train_language_filter(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2048-token sequences, using the tokenizer in `$TOKENIZER_DIR`."""
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    pieces = packing.pack_documents(docs, str(tokenizer_file))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return pack(read_table(spark, data_dir, "documents")).drop("ids")


def quality_rules(docs: DataFrame, data_dir: str) -> quality.QualityRules:
    """Calibrate rules on the labels table to reject at most 5% of good `docs` per language."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.calibrate_quality_rules(docs, labels, stratum="lang")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality_rules(docs, data_dir)).drop(
        "n_lines", "n_capitals"
    )


def apply_source_mix(docs: DataFrame) -> DataFrame:
    """Resample `docs` to match `SOURCE_WEIGHTS` by word count, slightly favouring longer texts."""
    text = F.col("text").cast("string")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, F.size(split_words(text)), F.log1p(F.octet_length(text))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `taken` from each document to meet its source's `target`."""
    words_taken = (F.col("copies") * F.col("size")).alias("taken")
    return apply_source_mix(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        "copies",
        "row.source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs, SimilarityConfig(percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove `passages` of 50 or more words that also occur in an earlier document.

    `n_reuses` counts the passages removed from later documents as duplicates of text in this one.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    duplicates = passages.find_repeated_passages(docs)
    reuse_counts = duplicates.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.count("*").alias("n_reuses")
    )
    removed_words = F.aggregate(
        "passages", F.lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    deduplicated = passages.remove_passages(docs, duplicates).select(
        "row.doc_id",
        removed_words.cast("long").alias("removed_words"),
        "passages",
        "row.text",
    )
    return deduplicated.join(broadcast_if_small(reuse_counts), "doc_id", "left").fillna(
        0, ["n_reuses"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity probability, training on labels that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, training on those that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = language_model.train_language_model(docs.filter(~held_out))
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and neighbour count at a cosine similarity threshold of 0.95."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
