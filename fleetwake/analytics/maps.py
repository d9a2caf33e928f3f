"""Spatial aggregations on map grids. Cell sizes are in microdegrees of latitude and longitude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
)

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    is_event_type,
    filter_timestamped_events,
    vehicle_id,
)
from fleetwake.functions.geo import grid_cell, has_valid_coordinates
from fleetwake.operators.graphs import connected_components
from fleetwake.operators.joins import join_group_aggregates
from fleetwake.operators.similarity import find_similar_sets
from fleetwake.schema import JOURNEY_KEYS, VEHICLE_KEYS
from fleetwake.workspace import materialize

SLOW_M_S = 2

Grid = tuple[int, int]

# Cells are encoded as a single ID that sorts by cell_lat, then cell_long.
_CELL_ID_STRIDE = 1 << 32
_CELL_ID_OFFSET = 1 << 31


def speed_grid(events: DataFrame, grid: Grid = (1000, 2000)) -> DataFrame:
    """Aggregate driving speeds per grid cell and compass direction."""
    samples = (
        filter_timestamped_events(events, VEHICLE_KEYS)
        .filter(
            is_event_type("VP")
            & has_valid_coordinates()
            & col("spd").between(0, MAX_SPEED_M_S)
            & col("hdg").between(0, 359)
        )
        .select(*VEHICLE_KEYS, "tst", "lat", "long", "spd", "hdg")
        .distinct()
    )
    heading = lit(["N", "E", "S", "W", "N"])[((col("hdg") + 45) / 90).cast("int")]
    return samples.groupBy(*grid_cell(*grid), heading.alias("heading")).agg(
        count("*").alias("samples"),
        count_distinct(vehicle_id()).alias("vehicles"),
        avg("spd").alias("mean_spd"),
        avg((col("spd") < SLOW_M_S).cast("int")).alias("slow_share"),
    )


def busiest_cells(
    events: DataFrame, min_share: float = 0.0045, grid: Grid = (1000, 2000)
) -> DataFrame:
    """Return the cells that account for at least ``min_share`` of all messages with valid coordinates.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    cells = (
        events.filter(has_valid_coordinates())
        .groupBy(*grid_cell(*grid))
        .agg(count("*").alias("estimated_rows"))
    )
    total = cells.agg(F.sum("estimated_rows")).scalar()
    return cells.withColumn("total_rows", total).filter(
        col("estimated_rows") >= min_share * col("total_rows")
    )


def slow_traffic_hotspots(
    events: DataFrame, min_journeys: int = 2, grid: Grid = (200, 400)
) -> DataFrame:
    """Find cells where at least ``min_journeys`` were slow between stops, and cluster adjacent cells into hotspots."""
    is_slow = (
        is_event_type("VP")
        & has_valid_coordinates()
        & col("stop").isNull()
        & (col("spd") >= 0)
        & (col("spd") < SLOW_M_S)
    )
    slow_cells = (
        filter_timestamped_events(events)
        .filter(is_slow)
        .groupBy(*grid_cell(*grid))
        .agg(count_distinct(*JOURNEY_KEYS).alias("journeys"))
        .filter(col("journeys") >= min_journeys)
        .withColumn(
            "node",
            col("cell_lat").cast("bigint") * _CELL_ID_STRIDE
            + col("cell_long")
            + _CELL_ID_OFFSET,
        )
    )
    slow_cells = materialize(slow_cells, "dense-cells")
    # Link each cell to its four neighbours with higher IDs, plus a self-loop so isolated cells form hotspots too.
    neighbour_ids = array(
        *(
            col("node") + offset
            for offset in (
                0,
                1,
                _CELL_ID_STRIDE - 1,
                _CELL_ID_STRIDE,
                _CELL_ID_STRIDE + 1,
            )
        )
    )
    edges = slow_cells.select(
        col("node").alias("src"), explode(neighbour_ids).alias("dst")
    )
    hotspots = connected_components(
        edges.join(slow_cells.select(col("node").alias("dst")), "dst", "left_semi")
    )
    return slow_cells.join(hotspots, "node").select(
        "cell_lat",
        "cell_long",
        "journeys",
        *_decode_cell_id(col("component")),
        col("size").alias("hotspot_cells"),
    )


def route_footprints(
    events: DataFrame, min_percent: int = 1, grid: Grid = (2000, 4000)
) -> DataFrame:
    """Return each ``cell`` containing at least ``min_percent`` of a route's positions (at most 100 per route)."""
    positions = events.filter(
        is_event_type("VP") & has_valid_coordinates() & col("route").isNotNull()
    )
    cells = positions.groupBy("route", *grid_cell(*grid)).count()
    totals = cells.groupBy("route").agg(F.sum("count").alias("total"))
    frequent_cells = join_group_aggregates(cells, totals, ["route"]).filter(
        100 * col("count") >= min_percent * col("total")
    )
    return frequent_cells.select("route", struct("cell_lat", "cell_long").alias("cell"))


def overlapping_routes(events: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find pairs of routes whose footprints have a Jaccard similarity of at least ``min_similarity``."""
    return find_similar_sets(route_footprints(events), "route", "cell", min_similarity)


def _decode_cell_id(cell_id: Column) -> list[Column]:
    return [
        shiftright(cell_id, 32).cast("int").alias("hotspot_lat"),
        (pmod(cell_id, lit(_CELL_ID_STRIDE)) - _CELL_ID_OFFSET)
        .cast("int")
        .alias("hotspot_long"),
    ]
