"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import select_id_and_text
from skyledger.llm.toxicity_features import (
    NUM_FOLDS,
    Lexicon,
    learn_lexicon,
    with_features,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.workspace import materialise, scratch_scope

# Weight of the raw GBT score in the final score, which breaks ties within a calibration step.
_TIE_BREAK_WEIGHT = 0.01
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. Only `toxic_share` is set if the training data lacks a class."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_feature_vectors(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(
        _with_feature_vectors(features_df), {trees.predictionCol: ""}
    )
    return predictions.withColumn("raw_score", vector_to_array("probability")[1])


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit isotonic calibration, adding (0, 0) and (1, 1) so the curve rises even with few rows."""
    endpoints = scored.sparkSession.range(2).selectExpr(
        "double(id) AS raw_score", "int(id) AS label"
    )
    regression = IsotonicRegression(featuresCol="raw_score", predictionCol="calibrated")
    return regression.fit(scored.select("raw_score", "label").union(endpoints))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    lexicon_size: int = 200_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Train a model on `labels` (`doc_id`, and `toxic` as 0 or 1) and the matching `docs`.

    The lexicon is learned from all labelled texts. The trees and calibration use a random sample of
    at most `max_examples`, with one fold held out for calibration. Null labels are ignored, a
    document with conflicting labels counts as toxic, and identical texts are deduplicated.
    """
    with scratch_scope(docs.sparkSession):
        doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
        doc_labels = materialise(
            doc_labels.agg((F.max("toxic") == 1).cast("int").alias("label"))
        )
        texts = select_id_and_text(docs)
        labelled = texts.join(broadcast_if_small(doc_labels), "doc_id")
        deduplicated = materialise(
            labelled.groupBy(F.xxhash64("text").alias("draw"))
            .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
            .withColumn("fold", F.pmod("draw", F.lit(NUM_FOLDS)).cast("int"))
        )
        n_examples, n_toxic = deduplicated.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_examples):
            return ToxicityModel(n_toxic / max(n_examples, 1))

        examples = texts.join(broadcast_if_small(deduplicated), "doc_id")
        lexicon = learn_lexicon(examples, n_toxic / n_examples, lexicon_size)
        sample_key = F.pmod(F.xxhash64("draw"), F.lit(n_examples))
        sample = (
            deduplicated.filter(sample_key < max_examples)
            .orderBy(sample_key, "draw")
            .limit(max_examples)
        )
        features_df = with_features(
            texts.join(broadcast_if_small(sample), "doc_id"), lexicon
        )
        num_partitions = math.ceil(min(n_examples, max_examples) / _EXAMPLES_PER_TASK)
        features_df = materialise(
            features_df.repartition(num_partitions, "draw").sortWithinPartitions("draw")
        )
        train_df = features_df.filter(F.col("fold") > 0)
        if train_df.isEmpty():
            return ToxicityModel(n_toxic / n_examples)
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=3, stepSize=0.3, checkpointInterval=-1, seed=0
        )
        trees = classifier.fit(_with_feature_vectors(train_df))
        calibration = _fit_calibrator(
            _with_raw_score(features_df.filter(F.col("fold") == 0), trees)
        )
        return ToxicityModel(n_toxic / n_examples, lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity probability (`score`) for each row, including duplicates.

    The score is between 0 and 1 and depends only on the full text, so identical texts score the
    same. Null text is treated as empty. A model without trees scores every text as `toxic_share`.
    """
    texts = select_id_and_text(docs, F.lit(NUM_FOLDS).alias("fold"))
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.toxic_share).alias("score"))
    scored = model.calibration.transform(
        _with_raw_score(with_features(texts, model.lexicon), model.trees)
    )
    score = (1 - _TIE_BREAK_WEIGHT) * F.col("calibrated") + _TIE_BREAK_WEIGHT * F.col(
        "raw_score"
    )
    return scored.select("doc_id", score.alias("score"))
