"""Queries for journey summaries, GPS tracks and vehicle utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import journeys, simplify, tracks
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    JOURNEY_KEYS_SQL,
    haversine_m,
    seconds,
    track_lengths,
)
from fleetwake.sinks.tables import write_table
from fleetwake.sources.tables import read_events
from fleetwake.workspace import resolve_output_folder


def journey_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``journeys`` table, with one row per journey, and read it back."""
    summary_df = journeys.journey_summary(read_events(spark, data_dir))
    return write_table(summary_df, f"{resolve_output_folder(spark, out_dir)}/journeys")


JOURNEY_SUMMARY_SQL = f"""{EVENT_CTES},
lengths AS ({track_lengths("(FROM journey_fixes WHERE tst::DATE - oday IN (0, 1))")})
SELECT {JOURNEY_KEYS_SQL}, min(tst) AS first_tst, max(tst) AS last_tst, {seconds("first_tst", "last_tst")} AS duration_s,
    coalesce(max(fixes), 0) AS fixes, count(DISTINCT stop) FILTER (event_type IN ('ARS', 'PDE')) AS stops_served,
    coalesce(max(track_m), 0) AS distance_m, max(occu) AS max_occu
FROM rows_on_their_day LEFT JOIN lengths USING ({JOURNEY_KEYS_SQL}) GROUP BY {JOURNEY_KEYS_SQL}"""


def double_signed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled trips that multiple vehicles signed on to, and flag one primary vehicle per trip."""
    return journeys.double_signed_trips(read_events(spark, data_dir))


DOUBLE_SIGNED_TRIPS_SQL = f"""{EVENT_CTES},
spans AS (
    SELECT {JOURNEY_KEYS_SQL}, count(DISTINCT tst) AS message_times, min(tst) AS began, max(tst) AS ended
    FROM journey_rows GROUP BY ALL)
SELECT {JOURNEY_KEYS_SQL}, count(*) OVER (PARTITION BY oday, route, dir, start) AS vehicles, message_times,
    row_number() OVER w = 1 AS is_primary,
    began <= first(ended) OVER w AND ended >= first(began) OVER w AS overlaps_primary
FROM spans WINDOW w AS (PARTITION BY oday, route, dir, start ORDER BY message_times DESC, oper, veh)
QUALIFY vehicles > 1"""


def start_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each journey's scheduled start timestamp and its first departure."""
    return journeys.start_delays(read_events(spark, data_dir))


START_DELAYS_SQL = f"""{EVENT_CTES},
starts AS (
    SELECT {JOURNEY_KEYS_SQL}, min(tst) FILTER (event_type = 'PDE') AS first_departure,
        CASE WHEN regexp_full_match(start, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN oday + (start < '04:00')::INT + try_cast(start AS TIME) END AS clock
    FROM journey_rows GROUP BY {JOURNEY_KEYS_SQL}),
readings AS (
    SELECT *, timezone('UTC', timezone('Europe/Riga', clock)) AS as_shown,
        timezone('UTC', timezone('Europe/Riga', clock - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_earlier_offset
    FROM starts)
SELECT {JOURNEY_KEYS_SQL},
    IF(timezone('Europe/Riga', timezone('UTC', by_earlier_offset)) = clock, by_earlier_offset, as_shown)
        AS planned_start,
    first_departure, {seconds("planned_start", "first_departure")} AS delay_s
FROM readings"""


def vehicle_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each vehicle's journeys per operating day and compute the layover before each."""
    return journeys.vehicle_layovers(read_events(spark, data_dir))


VEHICLE_LAYOVERS_SQL = f"""{EVENT_CTES},
spans AS (
    SELECT {JOURNEY_KEYS_SQL}, min(tst) AS began, max(tst) AS ended,
        first(dl ORDER BY tst, dl DESC) FILTER (event_type = 'VP' AND dl IS NOT NULL) AS first_dl,
        last(dl ORDER BY tst, dl) FILTER (event_type = 'VP' AND dl IS NOT NULL) AS last_dl
    FROM rows_on_their_day GROUP BY ALL)
SELECT {JOURNEY_KEYS_SQL}, (row_number() OVER w)::INT AS journey_no, first_dl, lag(route) OVER w AS previous_route,
    lag(last_dl) OVER w AS previous_last_dl, {seconds("lag(ended) OVER w", "began")} AS layover_s
FROM spans WINDOW w AS (PARTITION BY oper, veh, oday ORDER BY began, route, dir, start)"""


def peak_vehicles_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and peak concurrent vehicles in service per operator and operating day."""
    return journeys.peak_vehicles_in_service(read_events(spark, data_dir))


PEAK_VEHICLES_IN_SERVICE_SQL = f"""{EVENT_CTES},
spans AS (SELECT {JOURNEY_KEYS_SQL}, min(tst) AS began, max(tst) AS ended FROM rows_on_their_day GROUP BY ALL),
peaks AS (
    SELECT oper, oday, count(DISTINCT other.veh) AS peak_vehicles, own.began AS peak_at
    FROM spans own JOIN spans other USING (oper, oday) WHERE own.began BETWEEN other.began AND other.ended
    GROUP BY oper, oday, own.began
    QUALIFY row_number() OVER (PARTITION BY oper, oday ORDER BY peak_vehicles DESC, peak_at) = 1)
SELECT oper, oday, count(*) AS journeys, count(DISTINCT veh) AS vehicles, peak_vehicles, peak_at
FROM spans JOIN peaks USING (oper, oday) GROUP BY ALL"""


def dead_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven in and out of passenger service per operator and UTC date."""
    return journeys.dead_running(read_events(spark, data_dir))


DEAD_RUNNING_SQL = f"""{EVENT_CTES},
steps AS (
    SELECT oper, tst, {haversine_m("lag(lat) OVER w", "lag(long) OVER w", "lat", "long")} AS step_m,
        {seconds("lag(tst) OVER w", "tst")} AS step_s,
        IF(step_s <= 60 AND step_m / step_s <= 60, step_m, 0) AS driven_m,
        EXISTS (FROM vehicle_rows r WHERE r.oper = f.oper AND r.veh = f.veh AND r.tst = f.tst
            AND event_type = 'VP' AND located AND journey_type = 'journey') AS in_service
    FROM vehicle_fixes f WINDOW w AS (PARTITION BY oper, veh ORDER BY tst))
SELECT oper, tst::DATE AS utc_date, sum(IF(in_service, driven_m, 0)) AS service_m,
    sum(IF(in_service, 0, driven_m)) AS dead_m, dead_m / nullif(service_m + dead_m, 0) AS dead_share
FROM steps GROUP BY oper, utc_date"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every journey's track to aligned 15-second intervals."""
    return tracks.resample_tracks(read_events(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""{EVENT_CTES},
steps AS (
    SELECT *, lead(tst) OVER w AS next_tst, lead(lat) OVER w AS next_lat, lead(long) OVER w AS next_long
    FROM journey_fixes WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst)),
ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 SECOND, tst) + INTERVAL 15 SECOND, next_tst, INTERVAL 15 SECOND))
        AS tick
    FROM steps WHERE {seconds("tst", "next_tst")} <= 60)
SELECT {JOURNEY_KEYS_SQL}, tst AS tick, lat, long, false AS interpolated FROM journey_fixes WHERE epoch_us(tst) % 15000000 = 0
UNION ALL
SELECT {JOURNEY_KEYS_SQL}, tick, lat + (next_lat - lat) * part, long + (next_long - long) * part, true
FROM (SELECT *, {seconds("tst", "tick")} / {seconds("tst", "next_tst")} AS part FROM ticks)"""


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stationary periods within each journey and flag those that occurred at a stop."""
    return tracks.standstill_episodes(read_events(spark, data_dir))


STANDSTILL_EPISODES_SQL = f"""{EVENT_CTES},
speeds AS (
    SELECT {JOURNEY_KEYS_SQL}, tst, max(spd) >= 0 AND max(spd) < 0.5 AS still
    FROM journey_rows WHERE event_type = 'VP' AND isfinite(spd) GROUP BY ALL),
marked AS (
    SELECT *, IF(still AND lag(still) OVER w AND {seconds("lag(tst) OVER w", "tst")} <= 30, 0, 1) AS fresh
    FROM speeds WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst)),
episodes AS (
    SELECT {JOURNEY_KEYS_SQL}, min(tst) AS began, max(tst) AS ended, {seconds("began", "ended")} AS duration_s
    FROM (SELECT *, sum(fresh) OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst) AS episode FROM marked)
    WHERE still GROUP BY {JOURNEY_KEYS_SQL}, episode HAVING duration_s >= 20)
SELECT episodes.*, coalesce(bool_or(stop IS NOT NULL OR drst), false) AS at_stop
FROM episodes JOIN journey_rows USING ({JOURNEY_KEYS_SQL}) WHERE tst BETWEEN began AND ended GROUP BY ALL"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each journey's track using Douglas-Peucker with a 10-metre tolerance."""
    return simplify.simplify_tracks(read_events(spark, data_dir))


# Each recursive step splits every remaining segment at its farthest GPS fix if that fix is more than 10 metres away.
SIMPLIFY_TRACKS_SQL = f"""{EVENT_CTES},
points AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {JOURNEY_KEYS_SQL}) AS track, row_number() OVER w AS i, 111195 * lat AS y,
        111195 * long * cos(radians(first(lat) OVER w)) AS x
    FROM journey_fixes WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst)),
segments(track, low, high) AS (
    SELECT track, min(i), max(i) FROM points GROUP BY track
    UNION ALL
    SELECT track, unnest([low, cut]), unnest([cut, high]) FROM (
        SELECT track, low, high, min(i) AS cut FROM (
            SELECT track, low, high, i, p.x - a.x AS px, p.y - a.y AS py, b.x - a.x AS ex, b.y - a.y AS ey,
                IF(ex = 0 AND ey = 0, 0, least(greatest((px * ex + py * ey) / (ex * ex + ey * ey), 0), 1)) AS along,
                sqrt(pow(px - along * ex, 2) + pow(py - along * ey, 2)) AS away_m
            FROM (SELECT *, unnest(range(low + 1, high)) AS i FROM segments) JOIN points p USING (track, i)
                JOIN (SELECT track, i AS low, x, y FROM points) a USING (track, low)
                JOIN (SELECT track, i AS high, x, y FROM points) b USING (track, high)
            WINDOW own AS (PARTITION BY track, low)
            QUALIFY away_m >= max(away_m) OVER own - 1e-6 AND max(away_m) OVER own > 10)
        GROUP BY ALL))
SELECT {JOURNEY_KEYS_SQL}, tst, (row_number() OVER (PARTITION BY track ORDER BY i))::INT AS point_no, lat, long
FROM points SEMI JOIN (SELECT track, unnest([low, high]) AS i FROM segments) USING (track, i)"""
