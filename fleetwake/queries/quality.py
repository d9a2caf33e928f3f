"""Data quality checks for the archive's column values, message deliveries and GPS tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import faults, quality
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    JOURNEY_KEYS_SQL,
    instant,
    haversine_m,
    seconds,
    track_lengths,
)
from fleetwake.schema import RAW_COLUMNS
from fleetwake.sinks.tables import write_table
from fleetwake.sources.tables import read_archive, read_events
from fleetwake.workspace import resolve_output_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, value ranges and distinct counts for all 44 columns per operating day."""
    return quality.column_profile(read_archive(spark, data_dir))


def _profile_sql(name: str, dtype: str) -> str:
    column = f'raw."{name}"'
    valid_expr = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if dtype == "double"
        else column
    )
    numeric_expr = (
        f"({valid_expr})::DOUBLE" if dtype in ("int", "double") else "NULL::DOUBLE"
    )
    return f"""
    SELECT ({instant("raw.oday")})::DATE AS oday, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count({column}) - count({valid_expr}) AS nonfinite_count,
        count(DISTINCT {valid_expr}) AS distinct_count, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
        max({f"length({column})" if dtype == "string" else "NULL"})::INT AS max_length
    FROM vehicle_events raw GROUP BY 1"""


COLUMN_PROFILE_SQL = " UNION ALL".join(
    _profile_sql(name, dtype) for name, dtype in RAW_COLUMNS.items()
)


def event_rule_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rows that fail validation to the ``violations`` table and return counts by operator and rule."""
    raw_df = read_archive(spark, data_dir)
    write_table(
        quality.violating_rows(raw_df),
        f"{resolve_output_folder(spark, out_dir)}/violations",
    )
    return quality.violations_by_operator(raw_df)


EVENT_RULE_VIOLATIONS_SQL = f"""{EVENT_CTES}
SELECT oper, rule_name, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
    violations / rows_checked AS share
FROM events, (VALUES
    ('missing_oday', oday IS NULL), ('missing_dir', dir IS NULL), ('missing_tst', tst IS NULL),
    ('bad_dir', dir NOT IN (1, 2)), ('no_position', NOT located),
    ('bad_speed', isfinite(spd) AND (spd < 0 OR spd > 60)),
    ('tsi_mismatch', isfinite(tsi) AND tsi <> floor(epoch_us(tst) / 1e6)),
    ('day_mismatch', tst::DATE - oday NOT IN (0, 1))) AS rules(rule_name, broken)
GROUP BY oper, rule_name"""


def topic_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between message topic and payload per vehicle and field."""
    return quality.topic_payload_mismatches(read_events(spark, data_dir))


TOPIC_PAYLOAD_MISMATCHES_SQL = f"""{EVENT_CTES}
SELECT oper, veh, field_name, count(*) AS compared, count(*) FILTER (body <> topic) AS mismatches,
    min(tst) FILTER (body <> topic) AS first_mismatch
FROM events, (VALUES
    ('route', route, route_id), ('dir', dir::VARCHAR, direction_id::VARCHAR),
    ('veh', veh::VARCHAR, vehicle_number::VARCHAR), ('start', start, left(journey_start_time, 5)),
    ('oper', repeat('0', 4 - length(oper::VARCHAR)) || oper, owner_operator_id)) AS sides(field_name, body, topic)
WHERE oper IS NOT NULL AND veh IS NOT NULL AND body IS NOT NULL AND topic IS NOT NULL
GROUP BY oper, veh, field_name HAVING mismatches > 0"""


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency statistics and late message counts per operator and hour."""
    return quality.delivery_latency(read_events(spark, data_dir))


DELIVERY_LATENCY_SQL = f"""{EVENT_CTES}
SELECT oper, date_trunc('hour', received_at) AS received_hour, count(*) AS deliveries,
    quantile_cont(ms, 0.5) AS median_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms,
    count(*) FILTER (ms > 60000) AS late_count, count(*) FILTER (ms < 0) AS early_count
FROM (SELECT *, (epoch_us(received_at) - epoch_us(tst)) / 1000 AS ms FROM events) WHERE ms IS NOT NULL GROUP BY ALL"""


def vehicle_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics for each vehicle's GPS, door sensor, passenger counter and clock."""
    return quality.vehicle_sensor_health(read_events(spark, data_dir))


VEHICLE_SENSOR_HEALTH_SQL = f"""{EVENT_CTES},
reports AS (
    SELECT oper, veh, oday, max(located::INT) AS located, sign(count(drst)) AS door, sign(count(occu)) AS occu,
        (epoch_us(min(received_at)) - epoch_us(tst)) / 1000 AS lag_ms
    FROM vehicle_rows WHERE event_type = 'VP' AND oday IS NOT NULL GROUP BY oper, veh, oday, tst)
SELECT oper, veh, oday, count(*) AS reports, avg(located) AS located_share, avg(door) AS door_share,
    avg(occu) AS occu_share, median(lag_ms) AS median_lag_ms,
    coalesce(median_lag_ms < -2000 OR median_lag_ms > 5000, false) AS clock_suspect
FROM reports GROUP BY oper, veh, oday"""


def repair_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows an extract would drop for a null operating day or direction, imputing those keys where possible."""
    return quality.repair_missing_keys(read_events(spark, data_dir))


REPAIR_MISSING_KEYS_SQL = f"""{EVENT_CTES},
lacking AS (
    SELECT *, row_number() OVER () AS row_id FROM vehicle_rows
    WHERE route IS NOT NULL AND start IS NOT NULL AND (oday IS NULL OR dir IS NULL))
SELECT r.uuid, r.oper, r.veh, r.route, r.start, r.tst, coalesce(r.oday, d.oday) AS oday,
    coalesce(r.dir, d.dir) AS dir, d.tst IS NOT NULL AS repaired
FROM lacking r LEFT JOIN journey_rows d ON d.oper = r.oper AND d.veh = r.veh AND d.route = r.route
    AND d.start = r.start AND abs({seconds("d.tst", "r.tst")}) <= 300
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs({seconds("d.tst", "r.tst")}), d.tst, d.oday, d.dir) = 1"""


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing timestamp or a reset vehicle clock, each with an estimated event time."""
    return quality.repair_event_times(read_events(spark, data_dir))


_RECEIVED_APART_S = f"abs({seconds('s.received_at', 'r.received_at')})"
REPAIR_EVENT_TIMES_SQL = f"""{EVENT_CTES},
received AS (
    SELECT *, row_number() OVER () AS row_id, epoch_us(received_at) - epoch_us(tst) AS latency_us,
        coalesce(abs(latency_us) <= 172800e6, false) AS sound
    FROM events WHERE oper IS NOT NULL AND veh IS NOT NULL AND received_at IS NOT NULL)
SELECT r.uuid, r.oper, r.veh, r.received_at, r.tst,
    make_timestamp(epoch_us(r.received_at) - coalesce(s.latency_us, 0)) AS repaired_tst,
    s.latency_us / 1000 AS latency_ms
FROM received r LEFT JOIN received s ON s.sound AND s.oper = r.oper AND s.veh = r.veh AND {_RECEIVED_APART_S} <= 300
WHERE NOT r.sound
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY {_RECEIVED_APART_S}, s.received_at, s.latency_us) = 1"""


def message_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the redelivered messages whose value changed between deliveries."""
    return quality.message_corrections(read_archive(spark, data_dir))


MESSAGE_CORRECTIONS_SQL = " UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS repeated_messages, count(*) FILTER (variants > 1) AS changed_messages
    FROM (SELECT count(DISTINCT ["{name}"]) AS variants FROM vehicle_events WHERE uuid IS NOT NULL
        GROUP BY uuid HAVING count(*) > 1)
    HAVING count(*) > 0""" for name in RAW_COLUMNS if name != "uuid")


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a minute between a journey's consecutive position messages."""
    return faults.signal_gaps(read_events(spark, data_dir))


SIGNAL_GAPS_SQL = f"""{EVENT_CTES},
gaps AS (
    SELECT {JOURNEY_KEYS_SQL}, tst AS gap_start, lead(tst) OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst) AS gap_end
    FROM journey_rows WHERE event_type = 'VP')
SELECT {JOURNEY_KEYS_SQL}, gap_start, gap_end, {seconds("gap_start", "gap_end")} AS gap_s,
    count(DISTINCT tst) FILTER (tst > gap_start AND tst < gap_end) AS other_messages
FROM gaps JOIN journey_rows USING ({JOURNEY_KEYS_SQL}) WHERE gap_s > 60 GROUP BY ALL"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS outliers that imply an implausible speed both from the previous fix and to the next."""
    return faults.position_jumps(read_events(spark, data_dir))


POSITION_JUMPS_SQL = f"""{EVENT_CTES},
steps AS (
    SELECT *, {haversine_m("lag(lat) OVER w", "lag(long) OVER w", "lat", "long")} / {seconds("lag(tst) OVER w", "tst")}
        AS speed_in
    FROM vehicle_fixes WINDOW w AS (PARTITION BY oper, veh ORDER BY tst))
SELECT *, lead(speed_in) OVER (PARTITION BY oper, veh ORDER BY tst) AS speed_out
FROM steps QUALIFY speed_in > 60 AND speed_out > 60"""


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a moving vehicle kept reporting the same position."""
    return faults.frozen_positions(read_events(spark, data_dir))


FROZEN_POSITIONS_SQL = f"""{EVENT_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst)
        - row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL}, lat, long ORDER BY tst) AS spell
    FROM journey_fixes),
spells AS (
    SELECT {JOURNEY_KEYS_SQL}, min(tst) AS frozen_from, max(tst) AS frozen_to, count(*) AS fixes, lat, long
    FROM numbered GROUP BY {JOURNEY_KEYS_SQL}, lat, long, spell HAVING {seconds("frozen_from", "frozen_to")} >= 30)
SELECT spells.*, max(spd) AS max_spd
FROM spells JOIN journey_rows USING ({JOURNEY_KEYS_SQL})
WHERE event_type = 'VP' AND isfinite(spd) AND spd > 2 AND tst BETWEEN frozen_from AND frozen_to GROUP BY ALL"""


def odometer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each journey's odometer distance with its GPS track length."""
    return faults.odometer_check(read_events(spark, data_dir))


ODOMETER_CHECK_SQL = f"""{EVENT_CTES},
advances AS (
    SELECT {JOURNEY_KEYS_SQL}, max(odo)::BIGINT - lag(max(odo)) OVER (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst) AS advance
    FROM journey_rows WHERE event_type = 'VP' AND odo IS NOT NULL GROUP BY {JOURNEY_KEYS_SQL}, tst),
odometers AS (
    SELECT {JOURNEY_KEYS_SQL}, sum(greatest(advance, 0))::BIGINT AS odo_m, count(*) FILTER (advance < 0) AS resets
    FROM advances WHERE advance IS NOT NULL GROUP BY ALL)
SELECT odometers.*, coalesce(track_m, 0) AS track_m, odo_m / nullif(track_m, 0) AS ratio
FROM odometers LEFT JOIN ({track_lengths("journey_fixes")}) USING ({JOURNEY_KEYS_SQL})"""
