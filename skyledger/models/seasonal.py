"""Decompose each station's daily temperature into a level, a trend and an annual cycle."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.rollups import day_means
from skyledger.schema import STATION_ID

DAYS_PER_YEAR = 365.25


def _dot_product(left: str, right: str) -> Column:
    return F.sum(F.expr(f"{left} * {right}")).over(Window.partitionBy(STATION_ID))


def fit_seasonal_trend(
    readings: DataFrame, origin: date, min_days: int = 60
) -> DataFrame:
    """Return a least-squares fit for each station whose data spans a year and all four quarters.

    `level_c` is the level at `origin`. The fit uses Gram-Schmidt orthogonalisation in window
    functions: each term in turn is projected out of the later terms and the temperature, leaving
    the residual. All windows share a single shuffle of one row per station and day.
    """
    years = F.datediff("utc_day", F.lit(origin)) / DAYS_PER_YEAR
    terms = {
        "level": F.lit(1.0),
        "trend": years,
        "sine": F.sin(2 * math.pi * years),
        "cosine": F.cos(2 * math.pi * years),
    }
    design = day_means(readings).withColumns(
        {**terms, "residual": F.col("avg_temperature_c")}
    )
    remaining, projection_names = [*terms, "residual"], []
    for term in terms:
        remaining.remove(term)
        projections = {
            f"{term}_in_{later_term}": F.try_divide(
                _dot_product(term, later_term), _dot_product(term, term)
            )
            for later_term in remaining
        }
        projection_names += projections
        design = design.withColumns(projections).withColumns(
            {
                name: F.col(name) - F.col(f"{term}_in_{name}") * F.col(term)
                for name in remaining
            }
        )
    fits = design.groupBy(STATION_ID).agg(
        F.count("*").alias("days"),
        F.size(F.collect_set(F.quarter("utc_day"))).alias("quarters"),
        F.datediff(F.max("utc_day"), F.min("utc_day")).alias("span"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse_c"),
        *(F.first(name).alias(name) for name in projection_names),
    )
    weights = {}
    for term in reversed(terms):
        explained = sum(
            F.col(f"{term}_in_{later_term}") * weight
            for later_term, weight in weights.items()
        )
        weights[term] = F.col(f"{term}_in_residual") - explained
    has_coverage = (
        (F.col("days") >= min_days) & (F.col("quarters") == 4) & (F.col("span") >= 365)
    )
    return fits.filter(has_coverage).select(
        STATION_ID,
        "days",
        weights["level"].alias("level_c"),
        weights["trend"].alias("trend_c_per_year"),
        F.hypot(weights["sine"], weights["cosine"]).alias("amplitude_c"),
        "rmse_c",
    )
