"""Coordinates, distances and spatial grids. A *point* is a struct with the fields ``lat`` and ``long``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    flatten,
    floor,
    nanvl,
    pi,
    radians,
    sequence,
    signum,
    sin,
    sqrt,
    struct,
    transform,
)

from fleetwake.functions.values import ColumnLike, as_column, floor_div, holds

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def place(lat: ColumnLike = "lat", long: ColumnLike = "long") -> Column:
    """Build a point struct. Points sort by latitude, then longitude."""
    return struct(as_column(lat).alias("lat"), as_column(long).alias("long"))


def has_valid_coordinates(lat: ColumnLike = "lat", long: ColumnLike = "long") -> Column:
    """Check that the coordinates are in range and not the (0, 0) of a receiver without a GPS fix. Never null."""
    lat, long = as_column(lat), as_column(long)
    return holds(
        lat.between(-90, 90) & long.between(-180, 180) & ((lat != 0) | (long != 0))
    )


def distance_m(point_a: ColumnLike, point_b: ColumnLike) -> Column:
    """Return the haversine (great-circle) distance in metres between two points, or null if either is null."""
    point_a = as_column(point_a)
    point_b = as_column(point_b)
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlong = sin(radians(point_b["long"] - point_a["long"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(point_a["lat"]))
        * cos(radians(point_b["lat"]))
        * sin_half_dlong**2
    )
    # For antipodal points, rounding error can push the sum just above 1, which makes asin return NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


def grid_cell(lat_step: int, long_step: int) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_long`` grid indices of each row, for step sizes in microdegrees."""

    def cell_index(name: str, step: int) -> Column:
        microdegrees = (col(name) * 1e6 + signum(name) * 0.5).cast("bigint")
        return floor_div(microdegrees, step).cast("int").alias(f"cell_{name}")

    return [cell_index("lat", lat_step), cell_index("long", long_step)]


def ecef_cell(point: ColumnLike, cell_size_m: float) -> Column:
    """Return the cell containing a point in a cubic Earth-centred, Earth-fixed (ECEF) grid.

    Unlike lat/long cells, ECEF cells have a uniform size and no discontinuity at the poles or the antimeridian.
    """
    return _ecef_cell_key(
        *(floor(coord / cell_size_m) for coord in _to_ecef(as_column(point)))
    )


def ecef_cells_within_radius(
    point: ColumnLike, radius_m: float, cell_size_m: float
) -> Column:
    """Return all cells that may contain a point within ``radius_m``: at most 8 if the cell size exceeds twice the radius."""
    xs, ys, zs = (
        sequence(
            floor((coord - radius_m) / cell_size_m),
            floor((coord + radius_m) / cell_size_m),
        )
        for coord in _to_ecef(as_column(point))
    )
    return flatten(
        flatten(
            transform(
                xs,
                lambda x: transform(
                    ys, lambda y: transform(zs, lambda z: _ecef_cell_key(x, y, z))
                ),
            )
        )
    )


def _ecef_cell_key(x: Column, y: Column, z: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))


def _to_ecef(point: Column) -> tuple[Column, Column, Column]:
    lat = radians(point["lat"])
    long = radians(point["long"])
    axis_distance = EARTH_RADIUS_M * cos(lat)
    return (
        axis_distance * cos(long),
        axis_distance * sin(long),
        EARTH_RADIUS_M * sin(lat),
    )
