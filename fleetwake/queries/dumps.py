"""Reports on dump contents, computed from the ``dump_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators import dump_reports
from fleetwake.operators.manifest import find_dumps
from fleetwake.queries.sql_terms import DUMP_CTES, extract, instant, cast_text
from fleetwake.schema import RAW_COLUMNS
from fleetwake.sources.tables import read_table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per dump, the rows at each filter stage of the standard extract and the outputs affected."""
    return dump_reports.stage_counts(*_load_dumps_and_lines(spark, data_dir))


STAGE_COUNTS_SQL = f"""{DUMP_CTES},
kept AS ({extract("dump_rows", "csv_name")}),
on_route AS (FROM dump_rows WHERE route IN ('1056', '1059'))
SELECT csv_name,
    (SELECT count(*) FROM dump_rows WHERE csv_name = dumps.csv_name) AS rows_read,
    (SELECT count(*) FROM on_route WHERE csv_name = dumps.csv_name) AS after_route,
    (SELECT count(*) FROM on_route WHERE csv_name = dumps.csv_name
        AND event_type IN ('VP', 'DOO', 'DOC', 'PDE', 'ARS')) AS after_type,
    (SELECT count(*) FROM kept WHERE csv_name = dumps.csv_name) AS rows_kept,
    (SELECT count(DISTINCT (route, dir, oday)) FROM kept WHERE csv_name = dumps.csv_name) AS outputs_touched
FROM dumps"""


def operating_day_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds and file dates needed to read each operating day in full."""
    return dump_reports.operating_day_lineage(*_load_dumps_and_lines(spark, data_dir))


OPERATING_DAY_LINEAGE_SQL = f"""{DUMP_CTES},
dated AS (SELECT ({instant("oday")})::DATE AS oday, csv_name FROM dump_rows)
SELECT oday, result_prefix, file_date, count(*) AS row_count, min(hour) AS first_hour, max(hour) AS last_hour,
    (file_date - oday)::INT AS days_after, count(*) / sum(count(*)) OVER (PARTITION BY oday) AS share
FROM dated JOIN dumps USING (csv_name) WHERE oday IS NOT NULL GROUP BY oday, result_prefix, file_date"""


def operating_day_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when 90, 99 and 100 percent of each operating day's rows had been uploaded, to help schedule extracts."""
    return dump_reports.operating_day_readiness(*_load_dumps_and_lines(spark, data_dir))


OPERATING_DAY_READINESS_SQL = f"""{DUMP_CTES},
dated AS (SELECT ({instant("oday")})::DATE AS oday, csv_name, modified_at FROM dump_rows JOIN dumps USING (csv_name)),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY oday ORDER BY modified_at) AS place,
        count(*) OVER (PARTITION BY oday) AS row_count
    FROM dated WHERE oday IS NOT NULL)
SELECT oday, row_count, count(DISTINCT csv_name) AS source_files,
    min(modified_at) FILTER (100 * place >= 90 * row_count) AS p90_at,
    min(modified_at) FILTER (100 * place >= 99 * row_count) AS p99_at, max(modified_at) AS p100_at
FROM queued GROUP BY oday, row_count"""


def dump_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per dump, the minutes covered within its hour and the rows received outside that hour."""
    return dump_reports.dump_coverage(*_load_dumps_and_lines(spark, data_dir))


DUMP_COVERAGE_SQL = f"""{DUMP_CTES},
receipts AS (
    SELECT csv_name, field_count, {instant("received_at")} AS received,
        received::DATE = file_date AND hour(received) = hour AS in_its_hour
    FROM dumps LEFT JOIN dump_rows USING (csv_name))
SELECT csv_name, count(field_count) AS row_count, count(*) FILTER (NOT in_its_hour) AS misfiled_rows,
    count(DISTINCT minute(received)) FILTER (in_its_hour) AS minutes_covered,
    min(received) FILTER (in_its_hour) AS first_received, max(received) FILTER (in_its_hour) AS last_received
FROM receipts GROUP BY csv_name"""


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages shared by each pair of feeds, which would be duplicated in a merged extract."""
    _, lines_df = _load_dumps_and_lines(spark, data_dir)
    return dump_reports.cross_feed_overlap(
        read_table(spark, data_dir, "feeds"), lines_df
    )


CROSS_FEED_OVERLAP_SQL = f"""{DUMP_CTES},
messages AS (SELECT DISTINCT result_prefix AS feed, uuid FROM dump_rows JOIN dumps USING (csv_name))
SELECT a.result_prefix AS feed_a, b.result_prefix AS feed_b,
    (SELECT count(uuid) FROM messages WHERE feed = a.result_prefix) AS messages_a,
    (SELECT count(uuid) FROM messages WHERE feed = b.result_prefix) AS messages_b,
    (SELECT count(*) FROM messages x JOIN messages y USING (uuid)
        WHERE x.feed = a.result_prefix AND y.feed = b.result_prefix) AS messages_shared
FROM feeds a JOIN feeds b ON a.result_prefix < b.result_prefix"""


def parse_problem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per raw column, the fields that are absent, empty or cannot be cast to the column's type."""
    _, lines_df = _load_dumps_and_lines(spark, data_dir)
    return dump_reports.summarize_parse_problems(lines_df)


_DECLARED_COLUMNS_SQL = ", ".join(
    f"({position}, '{name}', '{dtype}')"
    for position, (name, dtype) in enumerate(RAW_COLUMNS.items(), 1)
)
_PARSE_FAILURE_CASES_SQL = " ".join(
    f"WHEN '{dtype}' THEN ({cast_text('field', dtype)}) IS NULL"
    for dtype in ("int", "double", "boolean")
)
PARSE_PROBLEM_REPORT_SQL = f"""{DUMP_CTES},
declared(position, column_name, column_type) AS (VALUES {_DECLARED_COLUMNS_SQL}),
judged AS (
    SELECT position, fields[position] AS field,
        CASE WHEN position > len(fields) THEN 'absent' WHEN field IS NULL THEN 'empty'
            WHEN CASE column_type {_PARSE_FAILURE_CASES_SQL} END THEN 'unparsable' ELSE 'parsed' END AS state
    FROM line_fields, declared),
commonest AS (
    SELECT position, field AS commonest_bad FROM judged WHERE state = 'unparsable' GROUP BY position, field
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, field) = 1)
SELECT position, column_name, column_type,
    count(*) FILTER (state = 'absent') AS absent, count(*) FILTER (state = 'empty') AS empty,
    count(*) FILTER (state = 'unparsable') AS unparsable, count(*) FILTER (state = 'parsed') AS parsed, commonest_bad
FROM declared LEFT JOIN judged USING (position) LEFT JOIN commonest USING (position) GROUP BY ALL"""


def _load_dumps_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dumps_df = find_dumps(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "source_blobs"),
    )
    return dumps_df, dump_reports.join_lines_to_dumps(
        dumps_df, read_table(spark, data_dir, "dump_lines")
    )
