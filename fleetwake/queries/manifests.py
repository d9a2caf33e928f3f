"""Queries that reconcile expected and available dumps using the feed, file listing and run request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators import manifest
from fleetwake.operators.requests import check_requests
from fleetwake.queries.sql_terms import DUMP_CTES
from fleetwake.sources.tables import read_table


def dump_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each expected hourly dump with its name, path and URL, and whether it exists remotely and locally."""
    flag_columns = ["local_file_exists", "remote_file_exists"]
    return _load_audited_manifest(spark, data_dir).select(
        "result_prefix", *manifest.ADDRESS_COLUMNS, *flag_columns
    )


DUMP_MANIFEST_SQL = f"""{DUMP_CTES}
SELECT result_prefix, date_hour_str, csv_name, local_path, full_url,
    local_copy IS NOT NULL AS local_file_exists, remote_file_exists
FROM manifest"""


def manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirror status of each hourly dump as a dry run, without copying any files."""
    return _load_audited_manifest(spark, data_dir).select("csv_name", "status")


MANIFEST_STATUS_SQL = f"{DUMP_CTES} SELECT csv_name, status FROM statuses"


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing, already mirrored and pending hourly dumps per feed and date."""
    return manifest.availability_report(_load_audited_manifest(spark, data_dir))


AVAILABILITY_REPORT_SQL = f"""{DUMP_CTES}
SELECT result_prefix, hour_start::DATE AS file_date, count(*)::INT AS files_tried,
    count(*) FILTER (status <> 'missing')::INT AS files_available,
    count(*) FILTER (status = 'missing')::INT AS files_missing,
    count(*) FILTER (status = 'present')::INT AS files_present,
    count(*) FILTER (status = 'pending')::INT AS files_pending,
    coalesce(string_agg(csv_name, chr(10) ORDER BY hour_start) FILTER (status = 'missing'), '') AS missing_names,
    coalesce(string_agg(csv_name, chr(10) ORDER BY hour_start) FILTER (status = 'present'), '') AS present_names
FROM statuses GROUP BY ALL"""


def missing_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages, defined as consecutive hours with no dump in the remote store."""
    return manifest.find_outages(_load_audited_manifest(spark, data_dir))


MISSING_HOUR_RUNS_SQL = f"""{DUMP_CTES}
SELECT result_prefix, min(date_hour_str) AS first_hour, max(date_hour_str) AS last_hour,
    count(*)::INT AS hours, count(local_copy)::INT AS hours_mirrored
FROM (
    SELECT *, sum(remote_file_exists::INT) OVER (PARTITION BY result_prefix ORDER BY hour_start) AS dumps_so_far
    FROM manifest)
WHERE NOT remote_file_exists GROUP BY result_prefix, dumps_so_far"""

_VALIDATED_REQUESTS_CTES = """
WITH split AS (
    SELECT *, string_split(coalesce(blob_prefixes, ''), ',') AS b, string_split(coalesce(result_prefixes, ''), ',') AS r
    FROM run_requests),
judged AS (
    SELECT *, IF(b[-1] = '', b[:-2], b) AS blobs, IF(r[-1] = '', r[:-2], r) AS results,
        CASE WHEN coalesce(storage_url, '') = '' THEN 'no_storage_url'
            WHEN coalesce(target_dir, '') = '' THEN 'no_target_dir'
            WHEN len(blobs) = 0 OR len(results) = 0 THEN 'no_feeds'
            WHEN len(blobs) <> len(results) THEN 'unequal_lists'
            WHEN length(run_date) <> 10 OR NOT coalesce(try_cast(run_date AS DATE)::VARCHAR = run_date, false)
                THEN 'bad_date'
            WHEN len(list_distinct(results)) < len(results) THEN 'repeated_prefix'
            ELSE 'ok' END AS verdict
    FROM split)"""


def run_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request's arguments and report the reason for any rejection."""
    return check_requests(read_table(spark, data_dir, "run_requests"))


RUN_REQUEST_CHECKS_SQL = f"""{_VALIDATED_REQUESTS_CTES}
SELECT request_id, verdict, CASE WHEN verdict = 'ok' THEN len(blobs)::INT END AS feed_count FROM judged"""


def request_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly files that each run request would attempt to fetch across all its feeds."""
    return manifest.build_request_manifest(read_table(spark, data_dir, "run_requests"))


REQUEST_MANIFESTS_SQL = f"""{_VALIDATED_REQUESTS_CTES}
SELECT request_id, feed_no::INT AS feed_no, printf('%s-%02d', run_date, hour) AS date_hour_str,
    results[feed_no] || '_' || date_hour_str || '.csv' AS csv_name,
    regexp_replace(target_dir, '/$', '') || '/' || csv_name AS local_path,
    regexp_replace(regexp_replace(storage_url, '/$', ''), '^/', '') || '/'
        || regexp_replace(regexp_replace(blobs[feed_no], '/$', ''), '^/', '') || '/' || date_hour_str || '.csv'
        AS full_url
FROM judged, generate_series(1, len(blobs)) AS feed_numbers(feed_no), range(24) AS hours(hour)
WHERE verdict IN ('ok', 'repeated_prefix')"""


def _load_audited_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.audit_listings(
        *(
            read_table(spark, data_dir, n)
            for n in ("feeds", "source_blobs", "mirror_files")
        )
    )
