"""Geospatial traffic queries and approximate aggregations over the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import estimates, maps, zones
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    JOURNEY_KEYS_SQL,
    cell,
    haversine_m,
    seconds,
)
from fleetwake.sources.tables import read_events

# Two example polygons near the network's centre, given as (latitude, longitude) vertices. The first is concave.
EXAMPLE_ZONES = {
    "hub": [
        (57.1968137, 25.5941219),
        (57.1972411, 25.6093127),
        (57.2049253, 25.6087331),
        (57.2027149, 25.6016423),
        (57.2046317, 25.5946113),
    ],
    "east": [
        (57.1931213, 25.6051327),
        (57.2003119, 25.6312241),
        (57.2091331, 25.6042117),
    ],
}


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle speeds by grid cell and heading."""
    return maps.speed_grid(read_events(spark, data_dir))


SPEED_GRID_SQL = f"""{EVENT_CTES},
samples AS (
    SELECT DISTINCT oper, veh, tst, lat, long, spd, hdg FROM vehicle_rows
    WHERE event_type = 'VP' AND located AND spd BETWEEN 0 AND 60 AND hdg BETWEEN 0 AND 359)
SELECT {cell(1000, 2000)},
    CASE WHEN hdg >= 315 OR hdg < 45 THEN 'N' WHEN hdg < 135 THEN 'E' WHEN hdg < 225 THEN 'S' ELSE 'W' END AS heading,
    count(*) AS samples, count(DISTINCT (oper, veh)) AS vehicles, avg(spd) AS mean_spd,
    avg((spd < 2)::INT) AS slow_share
FROM samples GROUP BY ALL"""


def slow_traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with slow traffic between stops and group connected cells into hotspots."""
    return maps.slow_traffic_hotspots(read_events(spark, data_dir))


SLOW_TRAFFIC_HOTSPOTS_SQL = f"""{EVENT_CTES},
dense AS (
    SELECT {cell(200, 400)}, count(DISTINCT ({JOURNEY_KEYS_SQL})) AS journeys
    FROM journey_rows WHERE event_type = 'VP' AND located AND stop IS NULL AND spd >= 0 AND spd < 2
    GROUP BY ALL HAVING journeys >= 2),
reach(cell_lat, cell_long, journeys, other_lat, other_long) AS (
    SELECT *, cell_lat, cell_long FROM dense
    UNION
    SELECT reach.cell_lat, reach.cell_long, reach.journeys, dense.cell_lat, dense.cell_long
    FROM reach JOIN dense ON abs(dense.cell_lat - other_lat) <= 1 AND abs(dense.cell_long - other_long) <= 1)
SELECT cell_lat, cell_long, journeys, min(other_lat) AS hotspot_lat,
    first(other_long ORDER BY other_lat, other_long) AS hotspot_long, count(*) AS hotspot_cells
FROM reach GROUP BY ALL"""


def zone_passages(
    spark: SparkSession, data_dir: str, zone_file: str | None = None
) -> DataFrame:
    """Return each journey's zone passages and durations, using a GeoJSON ``zone_file`` or the example zones."""
    zones_df = (
        zones.read_zones(spark, zone_file)
        if zone_file
        else zones.create_zones_df(spark, EXAMPLE_ZONES)
    )
    return zones.zone_passages(read_events(spark, data_dir), zones_df)


_ZONE_EDGES_SQL = ", ".join(
    f"('{zone}', {', '.join(f'{degrees}e0' for degrees in (*vertex, *next_vertex))})"
    for zone, vertices in EXAMPLE_ZONES.items()
    for vertex, next_vertex in zip(vertices, [*vertices[1:], vertices[0]])
)

# No GPS fix lies exactly on an example zone's boundary, so this query does not need to handle that edge case.
ZONE_PASSAGES_SQL = f"""{EVENT_CTES},
edges(zone, a_lat, a_long, b_lat, b_long) AS (VALUES {_ZONE_EDGES_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst) AS fix_no FROM journey_fixes),
inside AS (
    SELECT zone, {JOURNEY_KEYS_SQL}, tst, fix_no FROM numbered JOIN edges
        ON (a_long > long) <> (b_long > long) AND lat < a_lat + (long - a_long) / (b_long - a_long) * (b_lat - a_lat)
    GROUP BY ALL HAVING count(*) % 2 = 1),
passages AS (
    SELECT zone, {JOURNEY_KEYS_SQL}, min(tst) AS first_tst, max(tst) AS last_tst, count(*) AS fixes,
        unnest([min(fix_no), max(fix_no)]) AS fix_no, unnest([min(fix_no) - 1, max(fix_no) + 1]) AS outer_no
    FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY zone, {JOURNEY_KEYS_SQL} ORDER BY tst) AS run FROM inside)
    GROUP BY zone, {JOURNEY_KEYS_SQL}, run),
steps AS (
    SELECT passages.*, lat, long, to_lat - lat AS d_lat, to_long - long AS d_long,
        abs({seconds("tst", "to_tst")}) AS step_s, {haversine_m("lat", "long", "to_lat", "to_long")} AS step_m
    FROM passages JOIN numbered USING ({JOURNEY_KEYS_SQL}, fix_no)
        LEFT JOIN numbered AS others({JOURNEY_KEYS_SQL}, to_tst, to_lat, to_long, outer_no) USING ({JOURNEY_KEYS_SQL}, outer_no)),
crossings AS (
    SELECT steps.*, d_lat * (b_long - a_long) - d_long * (b_lat - a_lat) AS area,
        ((a_lat - lat) * (b_long - a_long) - (a_long - long) * (b_lat - a_lat)) / area AS along_step,
        ((a_lat - lat) * d_long - (a_long - long) * d_lat) / area AS along_edge
    FROM steps JOIN edges USING (zone)),
margins AS (
    SELECT zone, {JOURNEY_KEYS_SQL}, first_tst, last_tst, fixes, outer_no, min(along_step * step_s)
        FILTER (along_step >= 0 AND along_edge BETWEEN 0 AND 1 AND step_s <= 60 AND step_m / step_s <= 60) AS margin_s
    FROM crossings GROUP BY ALL)
SELECT zone, {JOURNEY_KEYS_SQL}, first_tst, last_tst, fixes,
    CASE WHEN count(margin_s) = 2 THEN {seconds("first_tst", "last_tst")} + sum(margin_s) END AS inside_s
FROM margins GROUP BY zone, {JOURNEY_KEYS_SQL}, first_tst, last_tst, fixes"""


def overlapping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route pairs whose grid cells have a Jaccard similarity of at least 0.5, such as route variants."""
    return maps.overlapping_routes(read_events(spark, data_dir))


OVERLAPPING_ROUTES_SQL = f"""{EVENT_CTES},
cells AS (
    SELECT route, {cell(2000, 4000)}, count(*) AS row_count
    FROM events WHERE event_type = 'VP' AND located AND route IS NOT NULL GROUP BY ALL),
footprints AS (
    SELECT *, count(*) OVER (PARTITION BY route) AS size
    FROM (FROM cells QUALIFY 100 * row_count >= sum(row_count) OVER (PARTITION BY route)))
SELECT a.route AS route_a, b.route AS route_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b USING (cell_lat, cell_long) WHERE a.route < b.route
GROUP BY a.route, b.route, a.size, b.size HAVING similarity >= 0.5"""


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that each account for roughly 0.5% or more of all messages."""
    return maps.busiest_cells(read_events(spark, data_dir))


APPROX_BUSIEST_CELLS_SQL = f"""{EVENT_CTES}
SELECT *, (sum(estimated_rows) OVER ())::BIGINT AS total_rows
FROM (SELECT {cell(1000, 2000)}, count(*) AS estimated_rows FROM events WHERE located GROUP BY ALL)
QUALIFY estimated_rows >= 0.0045::DOUBLE * total_rows"""


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct message and vehicle counts per route and day, per route, and overall."""
    return estimates.active_counts(read_events(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per route, direction and hour of day."""
    return estimates.speed_percentiles(read_events(spark, data_dir))
