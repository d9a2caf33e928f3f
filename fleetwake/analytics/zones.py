"""Travel times through user-defined zones (geofences), such as a junction or a construction site.

Zones are a DataFrame with a ``zone`` name and its polygon ``rings``, each an array of coordinates. Zones may overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    ceil,
    col,
    count,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fleetwake.analytics.basics import MAX_SPEED_M_S, fixes, implied_speed
from fleetwake.files import literal_path
from fleetwake.functions.geo import place
from fleetwake.functions.polygons import (
    BOUNDARY_TOLERANCE_DEGREES,
    covers,
    polygon_edges,
    fraction_before_exit,
)
from fleetwake.functions.times import seconds_between
from fleetwake.functions.values import holds
from fleetwake.operators.joins import broadcast_if_small, sealed
from fleetwake.operators.runs import find_runs
from fleetwake.operators.sequences import scan_by_time, next_non_null, previous_non_null
from fleetwake.schema import JOURNEY_KEYS
from fleetwake.workspace import materialize

_AXES = ("lat", "long")
_RINGS = pa.list_(pa.list_(pa.struct(dict.fromkeys(_AXES, pa.float64()))))
_GEOJSON_SCHEMA = "features array<struct<properties struct<name string>, geometry struct<type string, coordinates string>>>"
# Grid cells are 2**level degrees wide, which is roughly ten metres at the finest level.
_FINEST_LEVEL = -13


def create_zones_df(
    spark: SparkSession, zones: Mapping[str, Sequence[tuple[float, float]]]
) -> DataFrame:
    """Create a zones DataFrame from a mapping of zone names to ``(latitude, longitude)`` vertices."""
    rings = pa.array(
        [[list(map(tuple, vertices))] for vertices in zones.values()], _RINGS
    )
    return spark.createDataFrame(
        pa.table({"zone": pa.array(list(zones), pa.string()), "rings": rings})
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON Polygon and MultiPolygon features as zones, named by each feature's ``name`` property."""
    features = spark.read.json(
        literal_path(str(path)), _GEOJSON_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    polygons_json = when(
        geometry_type == "Polygon", format_string("[%s]", coordinates)
    ).when(geometry_type == "MultiPolygon", coordinates)
    rings = flatten(from_json(polygons_json, "array<array<array<array<double>>>>"))
    lat_long_rings = transform(
        rings, lambda ring: transform(ring, lambda xy: place(get(xy, 1), get(xy, 0)))
    )
    name = col("properties.name").alias("zone")
    return features.select(inline("features")).select(
        name, lat_long_rings.alias("rings")
    )


def zone_passages(
    events: DataFrame, zones: DataFrame, max_step_s: float = 60
) -> DataFrame:
    """Return one row per run of a journey's consecutive fixes inside a zone, with ``inside_s`` from entry to exit.

    Boundary crossings are linearly interpolated between fixes. If the fix before or after the run is missing, is more
    than ``max_step_s`` away, or implies an impossible speed, the crossing time is unknown and ``inside_s`` is null.

    Each zone is indexed under a few cells at a grid level suited to its size, so a fix is joined only to nearby zones.
    """
    cells = materialize(_explode_grid_cells(_validate_zones(zones)), "zone-cells")
    levels = [level for (level,) in cells.select("cell.level").distinct().collect()]
    level = explode(lit(levels).cast("array<int>"))
    cell = _cell_key(
        col("level"), *(floor(col("fix")[axis] / F.pow(2, "level")) for axis in _AXES)
    )
    with_neighbours = scan_by_time(
        fixes(events),
        JOURNEY_KEYS,
        before=previous_non_null("fix"),
        after=next_non_null("fix"),
    )
    candidates = (
        with_neighbours.withColumn("level", level)
        .withColumn("cell", cell)
        .join(broadcast_if_small(cells), "cell")
    )

    edges = col("edges")
    boundary_flags = {
        f"none_{side}": ~holds(covers(edges, col(side))) for side in ("before", "after")
    }
    fixes_in_zone = sealed(
        sealed(candidates).filter(covers(edges, col("fix"))).withColumns(boundary_flags)
    )

    def seconds_to_boundary(side: str, earlier: str, later: str) -> Column:
        step_s = seconds_between(f"{earlier}.tst", f"{later}.tst")
        is_valid_crossing = (
            col(f"none_{side}")
            & (step_s <= max_step_s)
            & (implied_speed(earlier, later) <= MAX_SPEED_M_S)
        )
        return when(
            is_valid_crossing,
            step_s * fraction_before_exit(edges, col("fix"), col(side)),
        )

    boundary_times = {
        "in_s": seconds_to_boundary("before", "before", "fix"),
        "out_s": seconds_to_boundary("after", "fix", "after"),
    }
    aggregations = {name: (F.max, name) for name in boundary_times} | {
        "fixes": (F.sum, lit(1))
    }
    return find_runs(
        fixes_in_zone.withColumns(boundary_times),
        ["zone", *JOURNEY_KEYS],
        col("none_before"),
        **aggregations,
    ).select(
        "zone",
        *JOURNEY_KEYS,
        col("began").alias("first_tst"),
        col("ended").alias("last_tst"),
        "fixes",
        (col("in_s") + seconds_between("began", "ended") + col("out_s")).alias(
            "inside_s"
        ),
    )


def _validate_zones(zones: DataFrame) -> DataFrame:
    """Return each zone's ``edges``.

    Raise ``ValueError`` if a zone has a null or duplicate name, invalid coordinates, or fewer than three edges.
    """
    zones = zones.select("zone", "rings", polygon_edges(col("rings")).alias("edges"))
    coords_in_range = forall(
        flatten("rings"),
        lambda vertex: (F.abs(vertex["lat"]) <= 90) & (F.abs(vertex["long"]) <= 180),
    )
    is_valid = bool_and(holds(coords_in_range & (size("edges") >= 3))) & (
        count("zone") == 1
    )
    if (
        invalid_row := zones.groupBy("zone")
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .first()
    ):
        raise ValueError(
            f"zone {invalid_row.zone!r} needs a name of its own, and at least three corners on the globe"
        )
    return zones.drop("rings")


def _explode_grid_cells(zones: DataFrame) -> DataFrame:
    """Return one row per grid ``cell`` that intersects a zone's bounding box, at most nine per zone."""
    lower_bounds = [
        array_min(col("edges.a")[axis]) - BOUNDARY_TOLERANCE_DEGREES for axis in _AXES
    ]
    upper_bounds = [
        array_max(col("edges.a")[axis]) + BOUNDARY_TOLERANCE_DEGREES for axis in _AXES
    ]
    extent = greatest(*(high - low for low, high in zip(lower_bounds, upper_bounds)))
    cell_size = F.pow(2, "level")
    zones = sealed(zones).withColumn(
        "level", greatest(ceil(log2(extent)) - 1, lit(_FINEST_LEVEL)).cast("int")
    )
    for axis, low, high in zip(_AXES, lower_bounds, upper_bounds):
        zones = zones.withColumn(
            axis, explode(sequence(floor(low / cell_size), floor(high / cell_size)))
        )
    return zones.select(
        "zone", "edges", _cell_key(col("level"), *map(col, _AXES)).alias("cell")
    )


def _cell_key(level: Column, lat: Column, long: Column) -> Column:
    return struct(level.alias("level"), lat.alias("lat"), long.alias("long"))
