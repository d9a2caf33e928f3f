"""Build the manifest of expected hourly dumps and check whether each exists in the store and local mirror.

A ``feeds`` table has the columns ``blob_prefix``, ``result_prefix``, ``storage_url`` and ``target_dir``.
A store listing has a ``blob_path`` column, and a mirror listing has a ``file_name`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from fleetwake.files import Folder
from fleetwake.functions.names import trim_slashes
from fleetwake.functions.times import format_date, parse_date
from fleetwake.operators.requests import (
    InvalidRequestError,
    Day,
    Feed,
    day_literal,
    parse_day,
    explode_requested_feeds,
)
from fleetwake.operators.runs import find_runs
from fleetwake.operators.sequences import ordered_scan, previous_non_null
from fleetwake.workspace import create_listing_df

ADDRESS_COLUMNS = ("date_hour_str", "csv_name", "local_path", "full_url")

# Matches the suffix of an hourly file name, capturing the date and hour.
HOURLY_FILE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})-([01][0-9]|2[0-3])\.csv\z"
_DUMP_PATH_PATTERN = rf"(?s)^(.*)/{HOURLY_FILE_PATTERN}"


def build_hourly_manifest(
    spark: SparkSession,
    day: Day,
    storage_url: str,
    target_dir: str | None = None,
    feeds: Sequence[Feed] = (Feed(),),
    last_day: Day | None = None,
) -> DataFrame:
    """Build a run's manifest: 24 rows per feed for ``day``, or for each date through ``last_day``.

    Raises if a date is invalid or the target directory does not exist. If ``target_dir`` is omitted,
    ``local_path`` is null.
    """
    start_date = parse_day(day)
    end_date = parse_day(day if last_day is None else last_day)
    if end_date < start_date:
        raise InvalidRequestError("bad_date", f"{end_date} is before {start_date}")
    if target_dir is not None:
        Folder(spark, target_dir).require()
    location_cols = {
        "storage_url": lit(storage_url),
        "target_dir": lit(target_dir and str(target_dir)).cast("string"),
    }
    return build_multi_feed_manifest(
        create_feeds_df(spark, feeds).withColumns(location_cols),
        day_literal(start_date),
        day_literal(end_date),
    )


def create_feeds_df(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    return create_listing_df(
        spark,
        blob_prefix=[feed.blob_prefix for feed in feeds],
        result_prefix=[feed.result_prefix for feed in feeds],
    )


def build_multi_feed_manifest(
    feeds_df: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return one row per feed and hour in an inclusive date range. Feeds are not deduplicated."""
    days_df = feeds_df.withColumn(
        "_days", sequence(unix_date(first_day), unix_date(last_day))
    )
    days_df = days_df.withColumn("_day", explode("_days")).withColumn(
        "file_date", date_from_unix_date("_day")
    )
    return expand_hours(days_df.drop("_days", "_day"))


def build_request_manifest(requests_df: DataFrame) -> DataFrame:
    """List the hourly files that each run request would try to fetch."""
    return expand_hours(explode_requested_feeds(requests_df)).select(
        "request_id", "feed_no", *ADDRESS_COLUMNS
    )


def expand_hours(feed_days_df: DataFrame) -> DataFrame:
    """Explode each feed and ``file_date`` into 24 hourly rows. Hours are labels, so DST has no effect."""
    return _with_addresses(
        feed_days_df.withColumn("hour", explode(sequence(lit(0), lit(23))))
    )


def find_dumps(feeds_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Return manifest rows for the blobs whose paths exactly match a feed's dump naming pattern."""
    folder, date, hour = (
        regexp_extract("blob_path", _DUMP_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_df = blobs_df.withColumns(
        {"_folder": folder, "file_date": parse_date(date), "hour": hour.try_cast("int")}
    )
    matched_df = parsed_df.dropna(subset="file_date").join(
        feeds_df.withColumn("_folder", trim_slashes("blob_prefix")), "_folder"
    )
    return _with_addresses(matched_df.drop("_folder"))


def flag_local(manifest_df: DataFrame, mirror_files_df: DataFrame) -> DataFrame:
    """Add ``local_file_exists``: whether the dump is in the mirror as ``.csv``, ``.csv.gz`` or both."""
    return _flag_exists(
        manifest_df,
        get_mirrored_names(mirror_files_df),
        "csv_name",
        "local_file_exists",
    )


def get_mirrored_names(mirror_files_df: DataFrame) -> DataFrame:
    """Derive each mirror file's ``csv_name`` by stripping any ``.gz`` suffix."""
    return mirror_files_df.select(
        regexp_replace("file_name", r"\.gz\z", "").alias("csv_name")
    )


def flag_remote(manifest_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Add ``remote_file_exists``: whether the store lists the dump, even as an empty file."""
    return _flag_exists(manifest_df, blobs_df, "blob_path", "remote_file_exists")


def manifest_status(flagged_df: DataFrame) -> DataFrame:
    """Add ``status``: ``missing`` from the store (even if mirrored), ``present`` in both, or ``pending``."""
    status = when(~col("remote_file_exists"), "missing").when(
        col("local_file_exists"), "present"
    )
    return flagged_df.withColumn("status", status.otherwise("pending"))


def audit_listings(
    feeds_df: DataFrame, blobs_df: DataFrame, mirror_files_df: DataFrame
) -> DataFrame:
    """Build the manifest with statuses for all feeds, from the store's earliest dump date to its latest."""
    dumps_df = find_dumps(feeds_df, blobs_df)
    date_range = dumps_df.agg(
        struct(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    ).scalar()
    manifest_df = build_multi_feed_manifest(
        feeds_df.withColumn("_span", date_range), col("_span.first"), col("_span.last")
    )
    return manifest_status(
        flag_remote(flag_local(manifest_df.drop("_span"), mirror_files_df), blobs_df)
    )


def availability_report(manifest_df: DataFrame) -> DataFrame:
    """Count files by ``status`` per feed and date, and list the missing and present file names."""

    def count_files(*statuses: str) -> Column:
        return count_if(col("status").isin(*statuses)).cast("int")

    def collect_file_names(status: str) -> Column:
        return array_join(
            sort_array(collect_list(when(col("status") == status, col("csv_name")))),
            "\n",
        )

    return manifest_df.groupBy("result_prefix", "file_date").agg(
        count("*").cast("int").alias("files_tried"),
        count_files("present", "pending").alias("files_available"),
        *(
            count_files(status).alias(f"files_{status}")
            for status in ("missing", "present", "pending")
        ),
        *(
            collect_file_names(status).alias(f"{status}_names")
            for status in ("missing", "present")
        ),
    )


def find_outages(manifest_df: DataFrame) -> DataFrame:
    """Find each feed's runs of consecutive hours missing from the store, and count those still in the mirror."""
    feed_keys = ["result_prefix"]
    hours_df = ordered_scan(
        manifest_df,
        feed_keys,
        ["date_hour_str"],
        "file_date",
        had_dump=previous_non_null("remote_file_exists"),
    )
    outages_df = find_runs(
        hours_df.filter(~col("remote_file_exists")),
        feed_keys,
        starts=coalesce("had_dump", lit(True)),
        time="date_hour_str",
        hours=(F.sum, lit(1)),
        hours_mirrored=(F.sum, col("local_file_exists").cast("int")),
    )
    count_cols = {name: col(name).cast("int") for name in ("hours", "hours_mirrored")}
    return outages_df.withColumnsRenamed(
        {"began": "first_hour", "ended": "last_hour"}
    ).withColumns(count_cols)


def _with_addresses(hours_df: DataFrame) -> DataFrame:
    def join_path(folder: Column, name: Column | str) -> Column:
        return concat(folder, lit("/"), name)

    file_name = concat("date_hour_str", lit(".csv"))
    return (
        hours_df.withColumn(
            "date_hour_str", format_string("%s-%02d", format_date("file_date"), "hour")
        )
        .withColumn("csv_name", concat("result_prefix", lit("_"), file_name))
        .withColumn("blob_path", join_path(trim_slashes("blob_prefix"), file_name))
        .withColumn(
            "local_path",
            join_path(trim_slashes("target_dir", leading=False), "csv_name"),
        )
        .withColumn("full_url", join_path(trim_slashes("storage_url"), "blob_path"))
    )


def _flag_exists(
    manifest_df: DataFrame, listing_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` with an existence join, so duplicate listing entries cannot duplicate manifest rows."""
    is_listed = listing_df.filter(col(join_key) == col("_wanted").outer()).exists()
    return (
        manifest_df.withColumn("_wanted", col(join_key))
        .withColumn(flag_col, is_listed)
        .drop("_wanted")
    )
