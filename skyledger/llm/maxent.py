"""Maximum-entropy language model with feature hashing and a hierarchical softmax.

Symbols are the leaves of a class tree, and predicting the next symbol takes one small softmax per
tree level. Each logit is the branch's log prior plus one weight per feature template, looked up by
hashing the template's context with the node (Mikolov et al., "Strategies for Training Large Scale
Neural Network Language Models", 2011). With all weights zero, it reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.words import GOLDEN_RATIO_64, mix64
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise, scratch_scope

register_pickle_by_value(__name__)

BRANCH_BITS = 4
NUM_LEVELS = 3
NUM_BRANCHES = 1 << BRANCH_BITS
NUM_SYMBOLS = NUM_BRANCHES**NUM_LEVELS
# Lags of the context symbols in each template: bigram, trigram and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

_WEIGHT_LIMIT = 10.0
_NUM_BLOCKS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train_maxent`.

    Each epoch reads every text once, split into `updates` shards with one weight update per shard.
    Each feature template has `2 ** row_bits` rows of weights. `step` is the learning rate, and
    `damping` is a pseudo-count that shrinks each update towards zero.
    """

    row_bits: int = 15
    updates: int = 6
    epochs: int = 1
    step: float = 0.4
    damping: float = 8.0


class MaxentModel(NamedTuple):
    """Model parameters: natural-log `priors[level][node, branch]` and `weights[template, row, branch]`."""

    priors: list[np.ndarray]
    weights: np.ndarray


class _LevelPrediction(NamedTuple):
    """Softmax output for one tree level.

    Holds each symbol's weight rows, node, target branch and branch probabilities (`chances`).
    """

    rows: list[np.ndarray]
    nodes: np.ndarray
    branches: np.ndarray
    chances: np.ndarray


def _compute_priors(masses: np.ndarray) -> list[np.ndarray]:
    priors = []
    for _ in range(NUM_LEVELS):
        branch_masses = np.maximum(masses, 1e-30).reshape(-1, NUM_BRANCHES)
        masses = branch_masses.sum(axis=1)
        priors.append(np.log(branch_masses / masses[:, None]).astype(np.float32))
    return priors[::-1]


def _predict_levels(
    model: MaxentModel, symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_LevelPrediction]:
    symbols = symbols.astype(np.int64)
    positions = batches.segment_positions(offsets)
    context_hashes = []
    for template in FEATURE_TEMPLATES:
        context = np.zeros(len(symbols), np.int64)
        for lag in template:
            context = context * (NUM_SYMBOLS + 1) + np.where(
                positions < lag, NUM_SYMBOLS, np.roll(symbols, lag)
            )
        context_hashes.append(
            mix64(context.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64)
        )
    for level, priors in enumerate(model.priors):
        path = symbols >> (BRANCH_BITS * (NUM_LEVELS - 1 - level))
        nodes = path >> BRANCH_BITS
        # A context's weight rows are contiguous, ordered by node index across the whole tree.
        node_indices = nodes + (len(priors) - 1) // (NUM_BRANCHES - 1)
        rows = [
            (context + node_indices) & (model.weights.shape[1] - 1)
            for context in context_hashes
        ]
        probs = priors.take(nodes, axis=0)
        for weights, row in zip(model.weights, rows):
            probs += weights.take(row, axis=0)
        np.exp(probs, out=probs)
        probs /= (probs @ np.ones(NUM_BRANCHES, np.float32))[:, None]
        yield _LevelPrediction(rows, nodes, path & (NUM_BRANCHES - 1), probs)


def compute_context_gains(
    model: MaxentModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return log10(model probability / prior) for each symbol of the texts delimited by `offsets`."""
    gains = np.zeros(len(symbols))
    for priors, prediction in zip(
        model.priors, _predict_levels(model, symbols, offsets)
    ):
        probs = prediction.chances[np.arange(len(symbols)), prediction.branches]
        gains += (
            np.log(np.maximum(probs, 1e-37))
            - priors[prediction.nodes, prediction.branches]
        )
    return gains / np.log(10)


def _compute_feature_counts(shard: DataFrame, model: MaxentModel) -> np.ndarray:
    """Compute each feature's observed count in `shard` and its expected count under `model`.

    Tasks emit their partial sums as float16 square roots, which is precise enough for a training step.
    """
    broadcast_model = shard.sparkSession.sparkContext.broadcast(tuple(model))

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> batches.OutputBatches:
        local_model = MaxentModel(*broadcast_model.value)
        num_templates, num_rows, _ = local_model.weights.shape
        observed, expected = counts = np.zeros(
            (2, num_templates, NUM_BRANCHES, num_rows)
        )
        for chunk in (
            chunk
            for batch in record_batches
            for chunk in batches.slice_batch(batch, "symbols", 1 << 17)
        ):
            for prediction in _predict_levels(
                local_model, *batches.flatten_column(chunk["symbols"], np.uint16)
            ):
                probs_by_branch = prediction.chances.T.astype(np.float64, order="C")
                for template, row in enumerate(prediction.rows):
                    np.add.at(
                        observed[template].reshape(-1),
                        prediction.branches * num_rows + row,
                        1.0,
                    )
                    for sums, probs in zip(expected[template], probs_by_branch):
                        np.add.at(sums, row, probs)
        if observed.any():
            sqrt_counts = np.sqrt(counts).astype(np.float16).reshape(_NUM_BLOCKS, -1)
            yield np.arange(_NUM_BLOCKS), batches.to_binary_column(sqrt_counts)

    def merge_counts(record_batches: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        sums: dict[int, np.ndarray] = {}
        for batch in record_batches:
            for block, sqrt_counts in zip(
                batch["block"].tolist(), batches.to_matrix(batch["sums"], np.float16)
            ):
                sums[block] = sums.get(block, 0) + np.square(
                    sqrt_counts, dtype=np.float64
                )
        for block, total in sums.items():
            yield [block], [total.astype(np.float32).tobytes()]

    schema = "block int, sums binary"
    partial_counts = batches.map_partitions(
        shard.select("symbols"), count_partition, schema
    )
    blocks = sorted(
        batches.map_partitions(
            partial_counts.repartition("block"), merge_counts, schema
        ).collect()
    )
    broadcast_model.destroy()
    counts = np.zeros(
        (2, len(FEATURE_TEMPLATES), NUM_BRANCHES, model.weights.shape[1]), np.float32
    )
    for block, sums in blocks:
        counts.reshape(_NUM_BLOCKS, -1)[block] = np.frombuffer(sums, np.float32)
    return counts.swapaxes(2, 3)


def train_maxent(
    texts: DataFrame, masses: np.ndarray, config: TrainingConfig
) -> MaxentModel:
    """Train a model on `texts`, whose `symbols` are 16-bit integers with prior probability `masses`.

    The log-likelihood gradient is the observed minus the expected feature counts. Each update is a
    damped iterative scaling step in that direction, scaled per weight by a moving average of its
    recent counts.
    """
    shape = len(FEATURE_TEMPLATES), 1 << config.row_bits, NUM_BRANCHES
    model = MaxentModel(_compute_priors(masses), np.zeros(shape, np.float32))
    avg_counts = np.zeros(shape, np.float32)
    shard_id = F.pmod(F.xxhash64("symbols"), F.lit(config.updates))
    with scratch_scope(texts.sparkSession):
        shards = materialise(
            texts.select("symbols", shard_id.alias("shard")), ["shard"]
        )
        for update in range(config.epochs * config.updates):
            shard = shards.filter(F.col("shard") == update % config.updates)
            observed, expected = _compute_feature_counts(shard, model)
            smoothing = avg_counts + config.damping
            new_weights = model.weights + config.step * np.log(
                (smoothing + observed) / (smoothing + expected)
            )
            model = model._replace(
                weights=new_weights.clip(-_WEIGHT_LIMIT, _WEIGHT_LIMIT)
            )
            avg_counts = (avg_counts + np.minimum(observed, expected)) / 2
    return model
