"""Null handling, range checks and label normalisation. NaN is always treated as missing."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def nan_to_null(measure: str) -> Column:
    return F.expr(f"nanvl({measure}, NULL)")


def any_missing(*measures: str) -> Column:
    return F.expr(
        " OR ".join(f"nanvl({measure}, NULL) IS NULL" for measure in measures)
    )


def is_finite(measure: Column | str) -> Column:
    """Check whether `measure` is neither NaN nor infinite. Null input gives null."""
    return F.abs(measure) < float("inf")


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [`low`, `high`]. Null becomes `low` and NaN becomes `high`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def outside(measure: str, low: float, high: float) -> Column:
    """Check whether `measure` is outside the inclusive range. True for missing values."""
    return F.expr(f"({measure} BETWEEN {low}D AND {high}D) IS NOT TRUE")


def below(measure: str, limit: float) -> Column:
    """Check whether `measure` is strictly below `limit`. False for missing values."""
    return F.expr(f"({measure} < {limit}D) IS TRUE")


def is_above(measure: str, limit: float) -> Column:
    """Check whether `measure` is strictly above `limit`. False for missing values."""
    return F.expr(f"(nanvl({measure}, NULL) > {limit}D) IS TRUE")


def normalise_label(text: Column | str) -> Column:
    """Trim surrounding spaces from `text` and lowercase its ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(expression: Column) -> Column:
    """Prevent downstream filters from recomputing an expensive expression.

    Predicate pushdown through a projection inlines the projected expression into the filter, once
    per reference. Spark does not push the filter through a generator, even a single-row one.
    """
    return F.explode(F.array(expression))
