"""Classify precipitation type from the measures, to impute it where it is missing."""

from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_literal
from skyledger.functions.values import clamp, normalise_label
from skyledger.schema import PRECIP_TYPES
from skyledger.workspace import materialise

# (lower bound, upper bound, bin width) for each measure. Values are clamped to the bounds.
FEATURE_BINS = {
    "temperature_c": (-8.0, 24.0, 0.5),
    "apparent_temperature_c": (-20.0, 20.0, 20.0),
    "humidity": (0.5, 1.0, 0.02),
    "wind_speed_kmh": (0.0, 60.0, 30.0),
    "wind_bearing_deg": (0.0, 360.0, 180.0),
    "visibility_km": (0.0, 16.0, 1.0),
    "pressure_millibars": (1000.0, 1020.0, 10.0),
}
_MAX_BINS = 128

BinSpecs = dict[str, tuple[float, float, float]]


def _bin_features(bins: BinSpecs) -> list[Column]:
    """Return each measure's bin index, or -1 where it is null."""
    return [
        F.when(F.col(name).isNull(), -1)
        .otherwise(F.floor((clamp(name, low, high) - low) / width + 1e-9))
        .cast("double")
        .alias(name)
        for name, (low, high, width) in bins.items()
    ]


def _label_column() -> Column:
    return F.when(
        normalise_label("precip_type").isin(*PRECIP_TYPES),
        normalise_label("precip_type"),
    )


def train(
    readings: DataFrame, until: datetime, model_path: str, bins: BinSpecs = FEATURE_BINS
) -> bool:
    """Fit and save a decision tree on the labelled readings before `until`; return False if there are none.

    Training makes several passes, so the input is pre-aggregated to one weighted row per combination
    of bins and label. This bounds the row count regardless of the number of readings.
    """
    label = (F.array_position(F.lit(list(PRECIP_TYPES)), _label_column()) - 1).alias(
        "label"
    )
    examples = materialise(
        readings.filter(F.col("observed_at") < utc_literal(until))
        .groupBy(*_bin_features(bins), "precip_type")
        .count()
        .select(*bins, label, "count")
        .filter(F.col("label").isNotNull())
    )
    if examples.isEmpty():
        return False
    # The tree samples rows to choose split thresholds; fixed partitioning and order make that reproducible.
    num_partitions = readings.sparkSession.sparkContext.defaultParallelism
    partitioned = examples.repartition(num_partitions, *bins).sortWithinPartitions(
        examples.columns
    )
    tree = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=7,
        maxBins=_MAX_BINS,
        minWeightFractionPerNode=0.001,
        seed=0,
    )
    model = tree.fit(
        partitioned.withColumn("features", array_to_vector(F.array(*bins)))
    )
    model.save(model_path)
    return True


def predict(
    readings: DataFrame,
    test_from: datetime,
    model_path: str | None,
    bins: BinSpecs = FEATURE_BINS,
) -> DataFrame:
    """Predict types with the saved model for readings to impute ('fill') and held-out ones ('test').

    `bins` must match those passed to `train`. Without a model, every prediction is null.
    """
    is_fill = F.col("precip_type").isNull()
    is_test = (
        F.col("observed_at") >= utc_literal(test_from)
    ) & _label_column().isNotNull()
    examples = readings.filter(is_fill | is_test).select(
        "row_id",
        F.when(is_fill, "fill").otherwise("test").alias("row_use"),
        _label_column().alias("actual_type"),
        array_to_vector(F.array(*_bin_features(bins))).alias("features"),
    )
    if model_path is None:
        scored = examples.withColumn("prediction", F.lit(None))
    else:
        model = DecisionTreeClassificationModel.load(model_path)
        scored = model.setRawPredictionCol("").setProbabilityCol("").transform(examples)
    predicted = F.lit(list(PRECIP_TYPES))[F.col("prediction").cast("int")]
    return scored.select(
        "row_id", "row_use", "actual_type", predicted.alias("predicted_type")
    )
