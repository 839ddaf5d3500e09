"""Distances between points given by latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Latitude and longitude that hold the whole country, bounds included.
SOUTH, NORTH, WEST, EAST = 50.7, 53.6, 3.3, 7.3


def in_country(latitude: Column | str, longitude: Column | str) -> Column:
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return lat.between(SOUTH, NORTH) & lon.between(WEST, EAST)


def arc_km(latitude: Column, other_latitude: Column, north_south: Column, east_west: Column) -> Column:
    """Great-circle distance from two latitudes and the differences in latitude and longitude."""
    def half_sine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    across = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(east_west)
    share = half_sine(north_south) + across
    # Rounding can lift the share of opposite points above 1; unlike least(), this keeps null.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(share > 1, 1.0).otherwise(share)))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs with latitude and longitude."""
    lat, other = a["latitude"], b["latitude"]
    return arc_km(lat, other, lat - other, a["longitude"] - b["longitude"])
