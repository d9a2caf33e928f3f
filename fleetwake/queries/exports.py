"""Queries that format the archive and export it as CSV.

Queries that write output take an ``out_dir``, which defaults to a new folder in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    struct,
)

from fleetwake.analytics.basics import is_event_type, vehicle_id
from fleetwake.functions.values import holds
from fleetwake.operators.extract import (
    WHOLE_ARCHIVE,
    ExtractSpec,
    extract_rows,
    build_output_groups,
    count_near_misses,
    reconcile,
)
from fleetwake.operators.transforms import format_datetime_columns
from fleetwake.plans.extract import extract_archive
from fleetwake.queries.sql_terms import (
    EVENT_CTES,
    extract,
    instant,
    iso_date,
    iso_timestamp,
)
from fleetwake.schema import export_schema
from fleetwake.sinks.delimited import read_csv, read_records, write_csv
from fleetwake.sources.tables import read_archive, read_events, read_table
from fleetwake.workspace import resolve_output_folder


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard extract of the full archive: two routes, five event types and 17 formatted columns."""
    return extract_rows(read_archive(spark, data_dir))


ARCHIVE_EXTRACT_SQL = f"SELECT * EXCLUDE (outfile) FROM ({extract('vehicle_events')})"


def extract_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the standard extract drops due to route variants, misspelled event types or missing keys."""
    return count_near_misses(read_archive(spark, data_dir))


EXTRACT_NEAR_MISSES_SQL = f"""
SELECT route, event_type, reason, count(*) AS row_count
FROM (
    SELECT route, event_type, CASE WHEN route NOT IN ('1056', '1059') THEN 'route_variant'
        WHEN event_type NOT IN ('VP', 'DOO', 'DOC', 'PDE', 'ARS') THEN 'type_spelling'
        WHEN {instant("oday")} IS NULL OR dir IS NULL THEN 'missing_key' END AS reason
    FROM vehicle_events
    WHERE regexp_matches(route, '^ *0*(1056|1059)([^0-9]|$)')
        AND upper(trim(event_type, ' ')) IN ('VP', 'DOO', 'DOC', 'PDE', 'ARS'))
WHERE reason IS NOT NULL GROUP BY ALL"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published output with the archive, counting matched, missing, extra and duplicate rows."""
    return reconcile(
        read_archive(spark, data_dir), read_table(spark, data_dir, "published_extracts")
    )


EXTRACT_RECONCILIATION_SQL = f"""
WITH due AS ({ARCHIVE_EXTRACT_SQL}),
sorted AS (
    SELECT *, 'both' AS side FROM (FROM due INTERSECT FROM published_extracts)
    UNION ALL SELECT *, 'archive' FROM (FROM due EXCEPT FROM published_extracts)
    UNION ALL SELECT *, 'output' FROM (FROM published_extracts EXCEPT FROM due)
    UNION ALL SELECT *, 'repeat' FROM (FROM published_extracts EXCEPT ALL SELECT DISTINCT * FROM published_extracts))
SELECT 'hfp_' || oday || '_' || route || '_' || dir || '.csv.gz' AS outfile,
    count(*) FILTER (side = 'both') AS in_both, count(*) FILTER (side = 'archive') AS only_in_archive,
    count(*) FILTER (side = 'output') AS only_in_output, count(*) FILTER (side = 'repeat') AS repeats
FROM sorted GROUP BY outfile"""


def cast_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with its epoch millisecond columns cast to UTC timestamps and dates."""
    return read_events(spark, data_dir)


CAST_EVENT_TIMES_SQL = f"{EVENT_CTES} SELECT * EXCLUDE (located) FROM events"


def format_event_times(
    spark: SparkSession,
    data_dir: str,
    timestamp_format: str = "dd.MM.yyyy HH:mm:ss",
    date_format: str = "yyyyMMdd",
) -> DataFrame:
    """Format event times as ISO strings, and add copies of ``tst`` and ``oday`` in the given custom formats."""
    times_df = read_events(spark, data_dir).select(
        "uuid", "start", "tsi", "received_at", "tst", "oday"
    )
    # Nest the copies in a struct so that the ISO formatting pass skips them.
    custom_struct = struct(
        col("tst").alias("tst_custom"), col("oday").alias("oday_custom")
    )
    iso_df = format_datetime_columns(times_df.withColumn("spare", custom_struct))
    return format_datetime_columns(
        iso_df.select(*times_df.columns, "spare.*"), timestamp_format, date_format
    )


FORMAT_EVENT_TIMES_SQL = f"""{EVENT_CTES}
SELECT uuid, start, tsi, {iso_timestamp("received_at")} AS received_at, {iso_timestamp("tst")} AS tst,
    {iso_date("oday")} AS oday, strftime(tst, '%d.%m.%Y %H:%M:%S') AS tst_custom,
    strftime(oday, '%Y%m%d') AS oday_custom
FROM events"""


def output_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (route, direction, operating day) groups, numbered in order, with their output file names."""
    return build_output_groups(read_events(spark, data_dir))


_NAMED_ROWS_CTES = f"""{EVENT_CTES},
named AS (
    SELECT *, 'hfp_' || oday || '_' || route || '_' || dir || '.csv.gz' AS outfile
    FROM (SELECT * REPLACE ({iso_date("oday")} AS oday) FROM events) WHERE outfile IS NOT NULL)"""

OUTPUT_GROUP_NAMES_SQL = f"""{_NAMED_ROWS_CTES}
SELECT *, row_number() OVER (ORDER BY route, dir, oday) AS group_no
FROM (SELECT DISTINCT route, dir, oday, outfile FROM named)"""


def write_route_day_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full archive partitioned by operating day, route and direction, and summarize each output."""
    written_df = extract_archive(
        read_archive(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        WHOLE_ARCHIVE,
    )
    return written_df.groupBy("outfile", "oday", "route", "dir").agg(
        count("*").alias("row_count"),
        count_distinct(vehicle_id()).alias("vehicles"),
        F.sum(coalesce(length("headsign"), lit(0))).alias("headsign_chars"),
    )


WRITE_ROUTE_DAY_FILES_SQL = f"""{_NAMED_ROWS_CTES}
SELECT outfile, oday, route, dir, count(*) AS row_count, count(DISTINCT oper || '/' || veh) AS vehicles,
    coalesce(sum(length(headsign)), 0)::BIGINT AS headsign_chars
FROM named GROUP BY ALL"""

STOP_CALLS_SPEC = ExtractSpec(
    routes=("1056", "1056 3", "01056", "1059B"),
    event_types=("ARS", "PDE", "PAS"),
    required=("oday", "dir", "stop"),
    columns=(
        "route",
        "oday",
        "dir",
        "stop",
        "event_type",
        "tst",
        "dl",
        "headsign",
        "oper",
        "veh",
    ),
    template="calls_{route}_{oday}.csv.gz",
)


def custom_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: ExtractSpec = STOP_CALLS_SPEC,
) -> DataFrame:
    """Write the extract defined by ``spec`` (stop calls by default) and read it back."""
    return extract_archive(
        read_archive(spark, data_dir), resolve_output_folder(spark, out_dir), spec
    )


CUSTOM_EXTRACT_SQL = f"""{EVENT_CTES}
SELECT route, {iso_date("oday")} AS oday, dir, stop, event_type, {iso_timestamp("tst")} AS tst, dl, headsign, oper, veh,
    'calls_' || route || '_' || {iso_date("oday")} || '.csv.gz' AS outfile
FROM events
WHERE route IN ('1056', '1056 3', '01056', '1059B') AND event_type IN ('ARS', 'PDE', 'PAS')
    AND oday IS NOT NULL AND dir IS NOT NULL AND stop IS NOT NULL"""


def csv_append_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write position events as semicolon-delimited CSV, append all other events, and read the result back."""
    columns = ["uuid", "tst", "oday", "route", "headsign", "spd", "drst"]
    path = f"{resolve_output_folder(spark, out_dir)}/events.csv.gz"
    dialect = {"delimiter": ";", "null_marker": "NA"}
    events_df = read_events(spark, data_dir)
    is_position = holds(is_event_type("VP"))
    write_csv(events_df.filter(is_position).select(columns), path, **dialect)
    write_csv(events_df.filter(~is_position).select(columns), path, **dialect)
    return read_csv(spark, path, export_schema(columns), **dialect)


CSV_APPEND_ROUND_TRIP_SQL = f"""{EVENT_CTES}
SELECT nullif(nullif(uuid, ''), 'NA') AS uuid, {iso_timestamp("tst")} AS tst, {iso_date("oday")} AS oday,
    nullif(nullif(route, ''), 'NA') AS route, nullif(nullif(headsign, ''), 'NA') AS headsign, spd, drst
FROM events"""


def export_quoted_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write events with strings quoted and numbers unquoted, so route 01056 stays a string; return the raw records."""
    columns = ["uuid", "route", "dir", "oper", "veh", "oday", "tst", "headsign", "dl"]
    path = f"{resolve_output_folder(spark, out_dir)}/events.csv.gz"
    write_csv(read_events(spark, data_dir).select(columns), path, quote="all")
    return read_records(spark, path)


def _quote_sql(sql_expr: str) -> str:
    return f"""'"' || replace({sql_expr}, '"', '""') || '"'"""


EXPORT_QUOTED_TEXT_SQL = f"""{EVENT_CTES}
SELECT concat({_quote_sql("uuid")}, ',', {_quote_sql("route")}, ',', dir, ',', oper, ',', veh, ',',
    {_quote_sql(iso_date("oday"))}, ',', {_quote_sql(iso_timestamp("tst"))}, ',', {_quote_sql("headsign")}, ',', dl) AS record
FROM events"""
