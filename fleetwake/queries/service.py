"""Service quality metrics: travel times, headways, punctuality, occupancy and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import encounters, service
from fleetwake.plans.timetable import publish_timetable
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    JOURNEY_KEYS_SQL,
    haversine_m,
    seconds,
)
from fleetwake.sources.tables import read_events
from fleetwake.workspace import resolve_output_folder


def link_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run times between each route's consecutive stops and the time lost relative to free flow."""
    return service.link_run_times(read_events(spark, data_dir))


LINK_RUN_TIMES_SQL = f"""{EVENT_CTES},
links AS (
    SELECT route, dir, from_stop, to_stop, count(*) AS hops, quantile_cont(run_s, 0.1) AS p10_s,
        median(run_s) AS median_s, quantile_cont(run_s, 0.9) AS p90_s
    FROM hops GROUP BY ALL)
SELECT links.*, sum(greatest(run_s - p10_s, 0)) AS lost_s
FROM links JOIN hops USING (route, dir, from_stop, to_stop) GROUP BY ALL"""


def stop_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix of observed travel times between stops served by the same journey."""
    return service.stop_pair_travel_times(read_events(spark, data_dir))


STOP_PAIR_TRAVEL_TIMES_SQL = f"""{EVENT_CTES},
rides AS (
    SELECT a.stop AS from_stop, b.stop AS to_stop, route, {seconds("a.departure", "b.arrival")} AS ride_s
    FROM visits a JOIN visits b USING ({JOURNEY_KEYS_SQL}) WHERE a.stop <> b.stop AND ride_s > 0 AND ride_s <= 7200)
SELECT from_stop, to_stop, count(*) AS rides, count(DISTINCT route) AS routes, min(ride_s) AS min_s,
    median(ride_s) AS median_s, quantile_cont(ride_s, 0.95) AS p95_s
FROM rides GROUP BY ALL"""


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics per operating day, route, direction and stop."""
    return service.stop_headways(read_events(spark, data_dir))


STOP_HEADWAYS_SQL = f"""{EVENT_CTES},
gaps AS (
    SELECT *, {seconds("lag(arrival) OVER (PARTITION BY oday, route, dir, stop ORDER BY arrival)", "arrival")} AS gap_s
    FROM visits WHERE arrival IS NOT NULL)
SELECT oday, route, dir, stop, count(*) AS headways, avg(gap_s) AS mean_s, max(gap_s) AS max_s,
    count(*) FILTER (gap_s <= 120) AS bunched, sum(gap_s * gap_s) / nullif(2 * sum(gap_s), 0) AS mean_wait_s
FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL"""


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late departures by operator, route and day, with rollup subtotals."""
    return service.route_punctuality(read_events(spark, data_dir))


ROUTE_PUNCTUALITY_SQL = f"""{EVENT_CTES},
leavings AS (
    SELECT oper, route, oday, -dl::BIGINT AS delay_s
    FROM journey_rows WHERE event_type = 'PDE' AND stop IS NOT NULL AND dl IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL}, stop ORDER BY tst DESC, dl) = 1)
SELECT CASE grouping(oper, route, oday) WHEN 0 THEN 'day' WHEN 1 THEN 'route' WHEN 3 THEN 'operator' ELSE 'all' END
        AS level,
    oper, route, oday, count(*) AS departures, count(*) FILTER (delay_s < -60) AS early,
    count(*) FILTER (delay_s BETWEEN -60 AND 180) AS on_time, count(*) FILTER (delay_s > 180) AS late,
    avg(delay_s) AS mean_delay_s
FROM leavings WHERE abs(delay_s) <= 3600 GROUP BY ROLLUP (oper, route, oday) HAVING count(*) > 0"""


def traffic_light_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic signal priority requests, responses and response times per route and direction."""
    return service.traffic_light_requests(read_events(spark, data_dir))


TRAFFIC_LIGHT_REQUESTS_SQL = f"""{EVENT_CTES},
signals AS (
    SELECT *, {seconds("tst", "lead(tst) OVER w")} AS wait_s, lead(event_type) OVER w = 'TLA' AND wait_s <= 60 AS heard
    FROM (SELECT DISTINCT {JOURNEY_KEYS_SQL}, tst, event_type FROM journey_rows WHERE event_type IN ('TLR', 'TLA'))
    WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst, event_type DESC))
SELECT route, dir, count(*) AS requests, count(*) FILTER (heard) AS answered,
    avg(wait_s) FILTER (heard) AS mean_answer_s, max(wait_s) FILTER (heard) AS max_answer_s
FROM signals WHERE event_type = 'TLR' GROUP BY route, dir"""


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize occupancy at departure from each stop of a route and flag the peak-load stop."""
    return service.occupancy_profile(read_events(spark, data_dir))


OCCUPANCY_PROFILE_SQL = f"""{EVENT_CTES},
loads AS (
    SELECT {JOURNEY_KEYS_SQL}, stop, max(occu) AS occu
    FROM journey_rows WHERE event_type = 'PDE' AND stop IS NOT NULL AND occu BETWEEN 0 AND 100 GROUP BY ALL)
SELECT route, dir, stop, count(*) AS departures, avg(occu) AS mean_occu, max(occu) AS max_occu,
    avg((occu >= 80)::INT) AS crowded_share,
    row_number() OVER (PARTITION BY route, dir ORDER BY avg(occu) DESC, stop) = 1 AS is_peak
FROM loads GROUP BY route, dir, stop"""


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's observed stop sequences by frequency, including short turns and detours."""
    return service.route_stop_patterns(read_events(spark, data_dir))


ROUTE_STOP_PATTERNS_SQL = f"""{EVENT_CTES},
calls AS (
    SELECT {JOURNEY_KEYS_SQL}, stop, min(tst) AS tst
    FROM journey_rows WHERE event_type IN ('ARS', 'PDE', 'PAS') AND stop IS NOT NULL GROUP BY ALL),
patterns AS (
    SELECT route, dir, string_agg(stop, '>' ORDER BY tst, stop) AS pattern, count(*)::INT AS stops
    FROM calls GROUP BY {JOURNEY_KEYS_SQL})
SELECT route, dir, pattern, stops, count(*) AS journeys,
    count(*) / sum(count(*)) OVER (PARTITION BY route, dir) AS share,
    (row_number() OVER (PARTITION BY route, dir ORDER BY count(*) DESC, stops DESC, pattern))::INT AS pattern_rank
FROM patterns GROUP BY route, dir, pattern, stops"""


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer wait times between routes at each stop from observed arrivals and departures."""
    return encounters.transfer_waits(read_events(spark, data_dir))


TRANSFER_WAITS_SQL = f"""{EVENT_CTES},
waits AS (
    SELECT stop, a.route AS from_route, a.dir AS from_dir, d.route AS to_route, d.dir AS to_dir,
        a.oday, a.start, a.oper, a.veh, min({seconds("a.arrival", "d.departure")}) AS wait_s
    FROM visits a JOIN visits d USING (stop)
    WHERE a.route <> d.route AND {seconds("a.arrival", "d.departure")} BETWEEN 60 AND 1800 GROUP BY ALL)
SELECT stop, from_route, from_dir, to_route, to_dir, count(*) AS connections, avg(wait_s) AS mean_wait_s,
    max(wait_s) AS max_wait_s
FROM waits GROUP BY ALL"""


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each journey is spent near another vehicle on the same route and direction."""
    return encounters.vehicle_bunching(read_events(spark, data_dir))


VEHICLE_BUNCHING_SQL = f"""{EVENT_CTES},
positions AS (
    SELECT {JOURNEY_KEYS_SQL}, time_bucket(INTERVAL 30 SECOND, tst) AS slot, arg_min(lat, tst) AS lat, arg_min(long, tst) AS long
    FROM journey_fixes GROUP BY ALL),
marked AS (
    SELECT *, EXISTS (
        FROM positions b WHERE b.oday = a.oday AND b.route = a.route AND b.dir = a.dir AND b.slot = a.slot
            AND (b.oper <> a.oper OR b.veh <> a.veh) AND {haversine_m("a.lat", "a.long", "b.lat", "b.long")} <= 300
        ) AS bunched
    FROM positions a)
SELECT {JOURNEY_KEYS_SQL}, count(*) AS slots, count(*) FILTER (bunched) AS bunched_slots,
    min(slot) FILTER (bunched) AS first_bunched
FROM marked GROUP BY ALL"""


def route_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the time spent in each route section into dwell (doors open), stopped and driving time."""
    return service.route_time_profile(read_events(spark, data_dir))


ROUTE_TIME_PROFILE_SQL = f"""{EVENT_CTES},
readings AS (
    SELECT {JOURNEY_KEYS_SQL}, tst, max(odo) AS odo, coalesce(bool_or(drst), false) AS doors_open
    FROM rows_on_their_day WHERE event_type = 'VP' GROUP BY ALL HAVING max(odo) IS NOT NULL),
steps AS (
    SELECT *, lead(odo) OVER w AS next_odo, {seconds("tst", "lead(tst) OVER w")} AS step_s
    FROM readings WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst))
SELECT route, dir, floor(odo / 100)::BIGINT * 100 AS section_m, count(DISTINCT ({JOURNEY_KEYS_SQL})) AS journeys,
    sum(if(doors_open, step_s, 0)) / journeys AS doors_s,
    sum(if(NOT doors_open AND next_odo = odo, step_s, 0)) / journeys AS held_s,
    sum(if(NOT doors_open AND next_odo > odo, step_s, 0)) / journeys AS driving_s
FROM steps ANTI JOIN (FROM steps WHERE next_odo < odo) USING ({JOURNEY_KEYS_SQL})
WHERE step_s <= 30 GROUP BY route, dir, section_m"""


def publish_observed_timetable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the observed timetable as stops, trips and stop times, and read back one row per stop call."""
    return publish_timetable(
        read_events(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/timetable",
    ).calls()


PUBLISH_OBSERVED_TIMETABLE_SQL = f"""{EVENT_CTES},
positions AS (
    SELECT stop, median(lat) AS stop_lat, median(long) AS stop_long
    FROM (SELECT DISTINCT stop, lat, long FROM events
        WHERE event_type IN ('ARS', 'PDE') AND located AND tst::DATE - oday IN (0, 1))
    GROUP BY stop),
calls AS (
    SELECT {JOURNEY_KEYS_SQL}, stop, stop_lat, stop_long, min(tst) FILTER (event_type = 'ARS') AS came,
        max(tst) FILTER (event_type = 'PDE') AS went, coalesce(came, went) AS arrival, coalesce(went, came) AS departure
    FROM rows_on_their_day JOIN positions USING (stop) WHERE event_type IN ('ARS', 'PDE')
    GROUP BY {JOURNEY_KEYS_SQL}, stop, stop_lat, stop_long),
timed AS (
    SELECT *, row_number() OVER trip AS stop_sequence,
        epoch(timezone('Europe/Riga', oday + INTERVAL 12 HOUR))::BIGINT - 43200 AS zero,
        floor(epoch(greatest(arrival, max(greatest(arrival, departure)) OVER earlier)))::BIGINT - zero AS a,
        greatest(a, floor(epoch(departure))::BIGINT - zero) AS d
    FROM calls
    WINDOW trip AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY arrival, stop),
        earlier AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY arrival, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER (PARTITION BY {JOURNEY_KEYS_SQL}) >= 2)
SELECT {JOURNEY_KEYS_SQL}, stop_sequence::INT AS stop_sequence, stop,
    printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) AS arrival_time,
    printf('%02d:%02d:%02d', d // 3600, d // 60 % 60, d % 60) AS departure_time, stop_lat, stop_long
FROM timed"""
