"""Geospatial expressions for validating positions and speeds and computing distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371
MAX_SPEED_KMH = 400


def is_valid_position(lat_col: str = "lat", lng_col: str = "lng") -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS receivers report when they have no fix."""
    lat, lng = col(lat_col), col(lng_col)
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def is_valid_speed(speed_col: str = "speed") -> Column:
    """Check that a speed is within the plausible range for a train."""
    return col(speed_col).between(0, MAX_SPEED_KMH)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if either is missing."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lng_term = sin(radians(lng2 - lng1) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lng_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
