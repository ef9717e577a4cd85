"""Expressions over the ``latitude`` and ``longitude`` columns, which are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return true if both coordinates are within range. NaN is invalid."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def at_origin() -> Column:
    """Return true for (0, 0), which feeds use as a placeholder for an unknown location."""
    return (F.col("latitude") == 0) & (F.col("longitude") == 0)


def grid_cell(coordinate: str, cells_per_degree: Column | float) -> Column:
    """Return the grid cell index along one axis, counted from 0 degrees."""
    return F.floor(F.col(coordinate).cast("double") * cells_per_degree).cast("int")


def distance_km(to_latitude: Column | str, to_longitude: Column | str) -> Column:
    """Compute the great-circle distance to another point using the haversine formula."""
    lat1 = F.radians("latitude")
    lat2 = F.radians(to_latitude)
    sin_dlat = F.sin((lat2 - lat1) / 2)
    sin_dlon = F.sin((F.radians(to_longitude) - F.radians("longitude")) / 2)
    haversine = sin_dlat * sin_dlat + F.cos(lat1) * F.cos(lat2) * sin_dlon * sin_dlon
    half_chord = F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine))
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)


def unit_vector() -> dict[str, Column]:
    """Return the point's Cartesian coordinates ``x``, ``y`` and ``z`` on the unit sphere.

    Longitudes 180 and -180 give exactly the same vector, as do all longitudes at a pole.
    """
    lat = F.radians("latitude")
    lon = F.radians(
        F.when(F.col("longitude") == -180, 180).otherwise(F.col("longitude"))
    )
    cos_lat = F.when(F.abs("latitude") == 90, 0.0).otherwise(F.cos(lat))
    return {"x": cos_lat * F.cos(lon), "y": cos_lat * F.sin(lon), "z": F.sin(lat)}
