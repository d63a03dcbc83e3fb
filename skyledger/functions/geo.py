"""Positions and distances on a spherical Earth. A position is a struct of `lat` and `lon`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian_km(position: Column) -> list[Column]:
    """Convert a position to Cartesian x, y and z, each ranging from 0 to the Earth's diameter.

    Grids over these axes have no discontinuity at the poles or the antimeridian, and two positions
    never differ along an axis by more than their great-circle distance.
    """
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(component + 1) * EARTH_RADIUS_KM for component in unit_vector]
