"""Shared DuckDB SQL expressions and CTEs (journeys, GPS fixes, dumps) used to build the ``*_SQL`` queries."""

from __future__ import annotations

from collections.abc import Mapping

from fleetwake.schema import RAW_COLUMNS

JOURNEY_KEYS_SQL = "oday, route, dir, start, oper, veh"


def instant(millis: str) -> str:
    whole_ms = f"try_cast(floor({millis}) AS BIGINT)"
    return f"""CASE WHEN {whole_ms} BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp({whole_ms} * 1000 + round(({millis} - {whole_ms}) * 1000)::BIGINT) END"""


def iso_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def iso_date(date: str) -> str:
    return f"strftime({date}, '%Y-%m-%d')"


def seconds(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def haversine_m(lat_a: str, long_a: str, lat_b: str, long_b: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({long_b} - {long_a}) / 2), 2))))"""


def cell(lat_step: int, long_step: int) -> str:
    return f"""floor(round(lat * 1e6) / {lat_step})::INT AS cell_lat,
        floor(round(long * 1e6) / {long_step})::INT AS cell_long"""


def track_lengths(fixes_table: str) -> str:
    return f"""
    SELECT {JOURNEY_KEYS_SQL}, count(*) AS fixes, coalesce(sum(step_m) FILTER (step_m / step_s <= 60), 0) AS track_m
    FROM (
        SELECT *, {haversine_m("lag(lat) OVER w", "lag(long) OVER w", "lat", "long")} AS step_m,
            {seconds("lag(tst) OVER w", "tst")} AS step_s
        FROM {fixes_table} WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY tst))
    GROUP BY ALL"""


def cast_text(text: str, dtype: str) -> str:
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf"
    return {
        "string": text,
        "int": f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END",
        "double": f"CASE WHEN regexp_full_match({text}, '{number_pattern}') THEN try_cast({text} AS DOUBLE) END",
        "boolean": f"""CASE WHEN lower({text}) IN ('true', 't', '1') THEN true
            WHEN lower({text}) IN ('false', 'f', '0') THEN false END""",
    }[dtype]


def split_fields(lines_table: str) -> str:
    """Return SQL that splits each non-blank line into a ``fields`` list of trimmed, unquoted strings."""
    return f"""
    SELECT *, [
        nullif(nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NA')
        FOR f IN [trim(g, ' ') FOR g IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)]
    ] AS fields
    FROM {lines_table} WHERE trim(line_text, ' ') <> ''"""


def cast_columns(columns: Mapping[str, str] = RAW_COLUMNS) -> str:
    positions = {name: position for position, name in enumerate(RAW_COLUMNS, 1)}
    return ", ".join(
        f'{cast_text(f"fields[{positions[name]}]", dtype)} AS "{name}"'
        for name, dtype in columns.items()
    )


def extract(raw_table: str, extra_columns: str = "") -> str:
    """Return SQL for the standard extract of raw rows, including each row's ``outfile``."""
    return f"""
    SELECT *, 'hfp_' || oday || '_' || route || '_' || dir || '.csv.gz' AS outfile
    FROM (
        SELECT event_type, route, dir, oper, veh, {iso_date(instant("oday"))} AS oday, start, stop,
            {iso_timestamp(instant("tst"))} AS tst, tsi, loc, lat, long, spd, odo, drst, occu, {extra_columns}
        FROM {raw_table} WHERE route IN ('1056', '1059') AND event_type IN ('VP', 'DOO', 'DOC', 'PDE', 'ARS'))
    WHERE oday IS NOT NULL AND dir IS NOT NULL"""


EVENT_CTES = f"""
WITH RECURSIVE events AS (
    SELECT * REPLACE (
            {instant("tst")} AS tst, {instant("received_at")} AS received_at, ({instant("oday")})::DATE AS oday),
        coalesce(abs(lat) <= 90 AND abs(long) <= 180 AND (lat <> 0 OR long <> 0), false) AS located
    FROM vehicle_events),
vehicle_rows AS (FROM events WHERE oper IS NOT NULL AND veh IS NOT NULL AND tst IS NOT NULL),
journey_rows AS (
    FROM vehicle_rows WHERE oday IS NOT NULL AND route IS NOT NULL AND dir IS NOT NULL AND start IS NOT NULL),
rows_on_their_day AS (FROM journey_rows WHERE tst::DATE - oday IN (0, 1)),
vehicle_fixes AS (
    SELECT oper, veh, tst, lat, long FROM vehicle_rows WHERE event_type = 'VP' AND located
    QUALIFY row_number() OVER (PARTITION BY oper, veh, tst ORDER BY lat, long) = 1),
journey_fixes AS (
    SELECT {JOURNEY_KEYS_SQL}, tst, lat, long FROM journey_rows WHERE event_type = 'VP' AND located
    QUALIFY row_number() OVER (PARTITION BY {JOURNEY_KEYS_SQL}, tst ORDER BY lat, long) = 1),
visits AS (
    SELECT {JOURNEY_KEYS_SQL}, stop,
        min(tst) FILTER (event_type = 'ARS') AS arrival, min(tst) FILTER (event_type = 'DOO') AS doors_opened,
        max(tst) FILTER (event_type = 'DOC') AS doors_closed, max(tst) FILTER (event_type = 'PDE') AS departure,
        {seconds("arrival", "departure")} AS dwell_s
    FROM journey_rows WHERE stop IS NOT NULL
    GROUP BY {JOURNEY_KEYS_SQL}, stop HAVING coalesce(arrival, departure) IS NOT NULL),
hops AS (
    SELECT {JOURNEY_KEYS_SQL}, stop AS from_stop, lead(stop) OVER w AS to_stop,
        {seconds("departure", "lead(arrival) OVER w")} AS run_s
    FROM visits WHERE dwell_s IS NOT NULL
    WINDOW w AS (PARTITION BY {JOURNEY_KEYS_SQL} ORDER BY arrival, stop)
    QUALIFY run_s > 0 AND run_s <= 7200)"""

DUMP_CTES = f"""
WITH tidy_feeds AS (
    SELECT result_prefix, regexp_replace(regexp_replace(blob_prefix, '/$', ''), '^/', '') AS folder,
        regexp_replace(regexp_replace(storage_url, '/$', ''), '^/', '') AS url,
        regexp_replace(target_dir, '/$', '') AS target
    FROM feeds),
dumps AS (
    SELECT result_prefix, blob_path, modified_at, result_prefix || '_' || right(blob_path, 17) AS csv_name,
        try_cast(right(blob_path, 17)[1:10] AS DATE) AS file_date, try_cast(right(blob_path, 6)[1:2] AS INT) AS hour
    FROM source_blobs JOIN tidy_feeds ON blob_path = folder || '/' || right(blob_path, 17)
    WHERE regexp_full_match(right(blob_path, 17), '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]-[0-9][0-9][.]csv')
        AND file_date IS NOT NULL AND hour <= 23),
dump_hours AS (
    SELECT unnest(generate_series(min(file_date), max(file_date) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM dumps),
manifest AS (
    SELECT *, coalesce(
            (SELECT file_name FROM mirror_files WHERE file_name = csv_name || '.gz'),
            (SELECT file_name FROM mirror_files WHERE file_name = csv_name)) AS local_copy,
        blob_path IN (SELECT blob_path FROM source_blobs) AS remote_file_exists
    FROM (
        SELECT result_prefix, hour_start, strftime(hour_start, '%Y-%m-%d-%H') AS date_hour_str,
            result_prefix || '_' || date_hour_str || '.csv' AS csv_name, target || '/' || csv_name AS local_path,
            folder || '/' || date_hour_str || '.csv' AS blob_path, url || '/' || blob_path AS full_url
        FROM tidy_feeds, dump_hours)),
statuses AS (
    SELECT *, CASE WHEN NOT remote_file_exists THEN 'missing' WHEN local_copy IS NULL THEN 'pending'
        ELSE 'present' END AS status
    FROM manifest),
lines AS (SELECT dumps.*, line_id, line_text FROM dumps JOIN dump_lines USING (blob_path)),
line_fields AS ({split_fields("lines")}),
dump_rows AS (SELECT {cast_columns()}, csv_name, len(fields) AS field_count FROM line_fields)"""
