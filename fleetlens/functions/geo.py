"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.clock import as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_location(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that the coordinates are in range and not (0, 0), which trackers send when they have no GPS fix."""
    lat = as_column(latitude)
    lon = as_column(longitude)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle (haversine) distance between two structs with ``latitude`` and ``longitude``."""
    sin_half_dlat = F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_cell(degrees: Column | str, cells_per_degree: Column | int) -> Column:
    """Return a coordinate's cell index on a regular grid, rounding toward negative infinity."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def to_cartesian_metres(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which need no special handling at the poles or the antimeridian."""
    radius = EARTH_RADIUS_KM * 1000
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": radius * F.cos(lat_rad) * F.cos(lon_rad),
        "y": radius * F.cos(lat_rad) * F.sin(lon_rad),
        "z": radius * F.sin(lat_rad),
    }
