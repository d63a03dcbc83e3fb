"""Linear regression that trains in a single aggregation and predicts with a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature name. The intercept is None if there were no training rows."""

    intercept: float | None
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Features, label: Column) -> "LinearModel":
        """Fit by ordinary least squares. Values must be finite. Only the Gram matrix is collected."""
        terms = [F.lit(1.0), *features.values(), label]
        design = df.select(
            *(term.alias(f"term_{index}") for index, term in enumerate(terms))
        )
        upper_indices = np.triu_indices(len(terms))
        sums = design.agg(
            *(F.expr(f"sum(term_{i} * term_{j})") for i, j in zip(*upper_indices))
        ).first()
        if sums[0] is None:
            return cls(None, {})
        gram = np.zeros((len(terms), len(terms)))
        gram[upper_indices] = gram.T[upper_indices] = list(sums)
        scale = np.sqrt(np.maximum(gram.diagonal()[:-1], np.finfo(float).tiny))
        normal_matrix = gram[:-1, :-1] / scale / scale[:, None]
        solution = (
            np.linalg.lstsq(normal_matrix, gram[:-1, -1] / scale, rcond=1e-10)[0]
            / scale
        )
        intercept, *weights = solution.tolist()
        return cls(intercept, dict(zip(features, weights)))

    def predict(self, features: Features) -> Column:
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        entries = (F.lit(part) for entry in self.weights.items() for part in entry)
        spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).cast("double").alias("intercept"),
            F.create_map(*entries).cast("map<string,double>").alias("weights"),
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        model_df = spark.read.schema(
            "intercept double, weights map<string,double>"
        ).parquet(path)
        return cls(*model_df.first())
