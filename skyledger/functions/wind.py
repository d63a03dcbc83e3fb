"""Wind speed conversion and classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import nan_to_null

KMH_PER_MS = 3.6

# The twelve wind classes, weakest first, each with its inclusive upper bound in m/s.
WIND_CLASSES = {
    "Calm": 1.5,
    "Light Air": 3.3,
    "Light Breeze": 5.4,
    "Gentle Breeze": 7.9,
    "Moderate Breeze": 10.7,
    "Fresh Breeze": 13.8,
    "Strong Breeze": 17.1,
    "Near Gale": 20.7,
    "Gale": 24.4,
    "Strong Gale": 28.4,
    "Storm": 32.6,
    "Violent Storm": float("inf"),
}


def fill_missing_wind_speed(speed_kmh: str) -> Column:
    return F.coalesce(nan_to_null(speed_kmh), F.lit(0.0))


def kmh_to_mps(speed_kmh: Column) -> Column:
    return speed_kmh / KMH_PER_MS


def classify_wind_speed(speed_kmh: str) -> Column:
    """Return the wind class number, from 1 (Calm) to 12. Missing and negative speeds are Calm.

    The speed is converted to m/s rather than the bounds to km/h, because floating-point rounding
    matters at the boundaries: 11.88 km/h converts to just above 3.3 m/s.
    """
    speed_mps = f"nanvl({speed_kmh}, NULL) / {KMH_PER_MS}D"
    *upper_bounds, _ = WIND_CLASSES.values()
    return F.expr(
        "1 + "
        + " + ".join(f"if({speed_mps} > {bound}D, 1, 0)" for bound in upper_bounds)
    )


def wind_class_label(wind_class: Column) -> Column:
    return F.element_at(F.expr(f"array{tuple(WIND_CLASSES)}"), wind_class).alias(
        "wind_strength"
    )


def wind_strength(speed_kmh: str) -> Column:
    """Return the wind class label for a speed."""
    return wind_class_label(classify_wind_speed(speed_kmh))


def is_gale(speed_kmh: str) -> Column:
    """Check whether a speed is classified as Gale or stronger."""
    return kmh_to_mps(fill_missing_wind_speed(speed_kmh)) > WIND_CLASSES["Near Gale"]
