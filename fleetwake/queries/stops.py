"""Queries for stop visits, door events, stop locations and the stop network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import network, stops
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    JOURNEY_KEYS_SQL,
    haversine_m,
    seconds,
)
from fleetwake.sinks.tables import write_table
from fleetwake.sources.tables import read_events
from fleetwake.workspace import resolve_output_folder


def stop_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``visits`` table, with one row per journey and stop, and read it back."""
    return write_table(
        stops.stop_visits(read_events(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/visits",
    )


STOP_VISITS_SQL = f"""{EVENT_CTES}
SELECT {JOURNEY_KEYS_SQL}, stop,
    (row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY coalesce(arrival, departure), stop))::INT AS visit_no,
    arrival, doors_opened, doors_closed, departure, dwell_s
FROM visits"""


def door_open_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair door-open and door-close events into intervals, tolerating missing and duplicate messages."""
    return stops.door_open_spells(read_events(spark, data_dir))


DOOR_OPEN_SPELLS_SQL = f"""{EVENT_CTES},
openings AS (
    SELECT {JOURNEY_KEYS_SQL}, tst AS opened_at, min(stop) AS stop
    FROM journey_rows WHERE event_type IN ('DOO', 'DOC') GROUP BY {JOURNEY_KEYS_SQL}, tst, event_type
    QUALIFY event_type = 'DOO'
        AND lag(event_type, 1, 'DOC') OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst, event_type DESC) = 'DOC')
SELECT {JOURNEY_KEYS_SQL}, opened_at, min(tst) FILTER (event_type = 'DOC' AND tst >= opened_at) AS closed_at,
    {seconds("opened_at", "closed_at")} AS open_s, openings.stop
FROM openings JOIN journey_rows USING ({JOURNEY_KEYS_SQL}) GROUP BY {JOURNEY_KEYS_SQL}, opened_at, openings.stop"""


def dwell_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per stop and local hour of day."""
    return stops.dwell_time_profile(read_events(spark, data_dir))


DWELL_TIME_PROFILE_SQL = f"""{EVENT_CTES}
SELECT stop, hour(timezone('Europe/Riga', timezone('UTC', arrival)))::INT AS local_hour, count(*) AS visits,
    avg(dwell_s) AS mean_s, median(dwell_s) AS median_s, quantile_cont(dwell_s, 0.9) AS p90_s
FROM visits WHERE dwell_s BETWEEN 0 AND 1800 GROUP BY ALL"""

_STOP_POSITIONS_CTES = f"""{EVENT_CTES},
door_points AS (SELECT DISTINCT stop, lat, long FROM events WHERE event_type = 'DOO' AND located AND stop IS NOT NULL),
positions AS (
    SELECT stop, count(*) AS points, median(lat) AS stop_lat, median(long) AS stop_long
    FROM door_points GROUP BY stop)"""
_STOP_DISTANCE_M_SQL = haversine_m("lat", "long", "stop_lat", "stop_long")


def stop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's location from the coordinates of its door-open events."""
    return stops.stop_locations(read_events(spark, data_dir))


STOP_LOCATIONS_SQL = f"""{_STOP_POSITIONS_CTES}
SELECT positions.*, count(*) FILTER ({_STOP_DISTANCE_M_SQL} > 30) AS far_points, max({_STOP_DISTANCE_M_SQL}) AS max_offset_m
FROM positions JOIN door_points USING (stop) GROUP BY ALL"""


def match_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vehicle position to the nearest stop within 100 metres, if any."""
    return stops.match_nearest_stop(read_events(spark, data_dir))


MATCH_NEAREST_STOP_SQL = f"""{_STOP_POSITIONS_CTES}
SELECT oper, veh, tst, stop AS nearest_stop, round({_STOP_DISTANCE_M_SQL}, 2) AS distance_m
FROM vehicle_fixes LEFT JOIN positions ON {_STOP_DISTANCE_M_SQL} <= 100
QUALIFY row_number() OVER (PARTITION BY oper, veh, tst ORDER BY {_STOP_DISTANCE_M_SQL}, stop) = 1"""


def locate_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join stop and door events that lack coordinates to the vehicle's last known position."""
    return stops.locate_stop_events(read_events(spark, data_dir))


LOCATE_STOP_EVENTS_SQL = f"""{EVENT_CTES},
unplaced AS (
    SELECT *, row_number() OVER () AS row_id FROM vehicle_rows
    WHERE event_type IN ('ARS', 'PDE', 'DOO', 'DOC') AND NOT located)
SELECT r.uuid, r.oper, r.veh, r.event_type, r.tst, f.tst AS fix_tst, f.lat, f.long
FROM unplaced r LEFT JOIN vehicle_fixes f
    ON f.oper = r.oper AND f.veh = r.veh AND {seconds("f.tst", "r.tst")} BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY f.tst DESC) = 1"""


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph built from observed journeys."""
    return network.stop_network_components(read_events(spark, data_dir))


STOP_NETWORK_COMPONENTS_SQL = f"""{EVENT_CTES},
edges(stop, neighbour) AS (FROM (SELECT from_stop, to_stop FROM hops UNION SELECT to_stop, from_stop FROM hops)),
reach(origin, stop) AS (
    SELECT stop, stop FROM edges UNION SELECT origin, neighbour FROM reach JOIN edges USING (stop))
SELECT stop, min(origin) AS component, count(*) AS component_size FROM reach GROUP BY stop"""


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle travel time from the busiest stop to every reachable stop."""
    return network.fastest_times_from_hub(read_events(spark, data_dir))


FASTEST_TIMES_FROM_HUB_SQL = f"""{EVENT_CTES},
links AS (SELECT from_stop, to_stop, median(run_s) AS cost FROM hops GROUP BY ALL),
busiest AS (SELECT stop AS hub FROM visits GROUP BY stop ORDER BY count(*) DESC, stop LIMIT 1),
best(stop, ride_s) USING KEY (stop) AS (
    SELECT hub, 0::DOUBLE FROM busiest
    UNION ALL
    SELECT to_stop, min(best.ride_s + cost)
    FROM best JOIN links ON from_stop = best.stop LEFT JOIN recurring.best known ON known.stop = to_stop
    WHERE best.ride_s + cost < coalesce(known.ride_s, 'Infinity'::DOUBLE) GROUP BY to_stop)
SELECT stop, hub, ride_s FROM best, busiest"""
