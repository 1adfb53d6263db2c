"""Geospatial expressions using a spherical Earth model.

Spatial joins use a 3D grid of cubic cells, which has no discontinuity at the antimeridian and
does not narrow towards the poles.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

Position = tuple[Column | str, Column | str]
POSITION_COLUMNS: Position = ("latitude", "longitude")
OTHER_POSITION_COLUMNS: Position = ("other_latitude", "other_longitude")

# Distances are rounded to whole metres, so pad the search radius to cover the rounding error.
SEARCH_MARGIN_M = 0.51


def valid_coordinates(position: Position = POSITION_COLUMNS) -> Column:
    """Check that (latitude, longitude) is in range and not the placeholder (0, 0); never null."""
    latitude, longitude = map(F.abs, position)
    in_range = (latitude <= 90) & (longitude <= 180)
    return F.coalesce(in_range & (latitude + longitude > 0), F.lit(False))


def distance_m(origin: Position, destination: Position) -> Column:
    """Return the great-circle (haversine) distance, rounded to the nearest metre."""
    lat_1, lon_1, lat_2, lon_2 = map(F.radians, (*origin, *destination))
    sin_half_dlat = F.sin((lat_2 - lat_1) / 2)
    sin_half_dlon = F.sin((lon_2 - lon_1) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat_1) * F.cos(lat_2) * sin_half_dlon**2
    # For antipodal points, floating-point error can push the haversine above 1, making asin NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)
    return F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def to_cartesian(position: Position = POSITION_COLUMNS) -> dict[str, Column]:
    """Return the Cartesian columns ``x``, ``y`` and ``z``, in metres from the Earth's centre."""
    latitude, longitude = map(F.radians, position)
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }


def cube(cell_size: Column | float) -> Column:
    """Return the integer coordinates of the grid cell containing ``x``, ``y``, ``z``."""
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES))


def grid_cell_key(cell_size: Column | float, point: Sequence[str] = AXES) -> Column:
    """Return the join key of a point's grid cell. Different cell sizes produce different keys."""
    return F.xxhash64(
        F.lit(cell_size), *(F.floor(F.col(axis) / cell_size) for axis in point)
    )


def grid_cell_keys_within(
    radius: Column | float, cell_size: Column | float, point: Sequence[str] = AXES
) -> Column:
    """Return up to eight cell keys within ``radius``, which must be under ``cell_size / 2``."""
    bounds = [
        [F.floor((F.col(axis) + sign * radius) / cell_size) for sign in (-1, 1)]
        for axis in point
    ]
    corner_keys = [F.xxhash64(F.lit(cell_size), *corner) for corner in product(*bounds)]
    return F.array_distinct(F.array(corner_keys))


def z_order(position: Position = POSITION_COLUMNS) -> Column:
    """Return a position's Z-order (Morton) code, which approximately preserves spatial locality."""

    def spread_bits(degrees: Column | str) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor((F.radians(degrees) + 4) * 2**27)), 4, 10).cast(
            "bigint"
        )

    return spread_bits(position[0]) * 2 + spread_bits(position[1])
