"""Document scoring with a maximum-entropy language model trained on the corpus itself.

Tokens are words, with A to Z lower-cased, plus one end token per text. Token counts are exact. A
token's probability is the `maxent` probability of its class given the context, multiplied by its
add-one smoothed probability within the class. The most frequent tokens each have their own class,
the rest of the bounded head vocabulary is bucketed into classes of equal probability mass, and the
last class holds the long tail and all out-of-vocabulary tokens. Only the head is broadcast; the
tail grows with the corpus, so it is looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.maxent import (
    NUM_SYMBOLS,
    MaxentModel,
    TrainingConfig,
    compute_context_gains,
    train_maxent,
)
from skyledger.llm.words import hash_words
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

_END_TOKEN = 0
_TAIL_CLASS = NUM_SYMBOLS - 1
_NUM_SINGLETON_CLASSES = NUM_SYMBOLS // 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained class-based language model.

    `counts` holds the count `n` of each `token`, a 64-bit word hash. `head` lists the most frequent
    tokens by descending count. `total` is the sum of all counts, and `smoothed_total` adds one for
    each distinct token and one for the unknown token.
    """

    counts: DataFrame
    total: int
    smoothed_total: int
    head: np.ndarray
    head_counts: np.ndarray
    context: MaxentModel


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(batch["text"], lower=True)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
    for batch in parts:
        yield batches.count_keys(
            _hash_tokens(chunk)[0] for chunk in batches.slice_batch(batch)
        )


def _assign_token_classes(head_counts: np.ndarray) -> np.ndarray:
    """Return the class of each head rank, followed by the tail class so that rank -1 maps to it."""
    classes = np.arange(len(head_counts))
    bucketed_counts = head_counts[_NUM_SINGLETON_CLASSES:]
    preceding_mass = (np.cumsum(bucketed_counts) - bucketed_counts) / max(
        bucketed_counts.sum(), 1
    )
    classes[_NUM_SINGLETON_CLASSES:] = _NUM_SINGLETON_CLASSES + preceding_mass * (
        _TAIL_CLASS - _NUM_SINGLETON_CLASSES
    )
    return np.append(classes, _TAIL_CLASS).astype(np.uint16)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), head_rate: float = 2e-7
) -> LanguageModel:
    """Train on every token of `docs`. Null texts are treated as empty and duplicate rows all count.

    The head holds the tokens with a relative frequency of at least `head_rate`, so it has at most
    `1 / head_rate` entries.
    """
    texts = batches.select_id_and_text(docs).select("text")
    partial_counts = batches.map_partitions(texts, _count_tokens, "token long, n long")
    counts = materialise(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    total, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    head_table = counts.where(F.col("n") >= head_rate * total).toArrow()
    head_table = head_table.sort_by([("n", "descending"), ("token", "ascending")])
    head = head_table["token"].to_numpy()
    head_counts = head_table["n"].to_numpy()

    classes = _assign_token_classes(head_counts)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast((head, classes))

    def classify_tokens(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        head_index = pd.Index(broadcast_vocab.value[0])
        class_by_rank = broadcast_vocab.value[1]
        for chunk in (chunk for batch in parts for chunk in batches.slice_batch(batch)):
            tokens, offsets = _hash_tokens(chunk)
            yield [
                batches.to_binary_column(
                    class_by_rank[head_index.get_indexer(tokens)], offsets
                )
            ]

    smoothed_total = total + vocab_size + 1
    smoothed_counts = np.append(
        head_counts + 1, smoothed_total - (head_counts + 1).sum()
    )
    symbols = batches.map_partitions(texts, classify_tokens, "symbols binary")
    context_model = train_maxent(
        symbols, np.bincount(classes, smoothed_counts) / smoothed_total, config
    )
    return LanguageModel(
        counts, total, smoothed_total, head, head_counts, context_model
    )


def _score_head_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the per-document sums that need only the head, and list other tokens in `tail`."""
    model_state = model.head, model.head_counts, tuple(model.context)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_state)

    def score_partition(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        head, head_counts, context_params = broadcast_model.value
        head_index = pd.Index(head)
        classes = _assign_token_classes(head_counts)
        log_counts = np.append(np.log10(head_counts + 1), 0)
        for chunk in (
            chunk
            for batch in parts
            for chunk in batches.slice_batch(batch, size=1 << 17)
        ):
            tokens, offsets = _hash_tokens(chunk)
            ranks = head_index.get_indexer(tokens)
            gains = compute_context_gains(
                MaxentModel(*context_params), classes[ranks], offsets
            )
            doc_sums = (
                np.add.reduceat(values, offsets[:-1])
                for values in (log_counts[ranks], gains)
            )
            tail_indices = np.flatnonzero(ranks < 0)
            tail = pa.LargeListArray.from_arrays(
                np.searchsorted(tail_indices, offsets), tokens[tail_indices]
            )
            yield chunk["doc_id"], np.diff(offsets), *doc_sums, tail

    schema = (
        "doc_id long, n_tokens long, log_counts double, gain double, tail array<long>"
    )
    return batches.map_partitions(
        batches.select_id_and_text(docs), score_partition, schema
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row of `docs`, including duplicates and rows with a null id.

    `score` is the log10 probability under the model, and `base_score` is the log10 probability
    under add-one smoothed unigram counts alone. `n_known` is how many of the `n_tokens` were seen
    in training. A null or empty text consists of just the end token. A model trained on no
    documents has only the unknown token and scores every text 0.
    """
    scored_df = _score_head_tokens(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored_df = materialise(scored_df)
    tail_stats = (
        scored_df.select("row", F.explode("tail").alias("token"))
        .join(model.counts, "token")
        .repartition("row")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("tail_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("tail_counts", F.lit(0.0))
    base_score = log_counts - F.col("n_tokens") * math.log10(model.smoothed_total)
    n_known = F.col("head_known") + F.coalesce("tail_known", F.lit(0))
    head_stats = scored_df.withColumn("head_known", F.col("n_tokens") - F.size("tail"))
    return head_stats.join(tail_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )
