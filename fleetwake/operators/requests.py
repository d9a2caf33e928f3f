"""Parse and validate run arguments (date, feeds, store and target), for one request or a DataFrame of them."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    when,
)

from fleetwake.functions.names import split_list
from fleetwake.functions.times import parse_date

Day = datetime.date | str
Prefixes = str | Sequence[str]

# Default feed, used when a run does not specify any.
DEFAULT_BLOB_PREFIX = "csv/VehiclePosition"
DEFAULT_RESULT_PREFIX = "vp"


class Feed(NamedTuple):
    """A series of hourly dumps, defined by its folder in the store and the name prefix used everywhere else."""

    blob_prefix: str = DEFAULT_BLOB_PREFIX
    result_prefix: str = DEFAULT_RESULT_PREFIX

    @property
    def folder(self) -> str:
        return self.blob_prefix.removesuffix("/").removeprefix("/")


class InvalidRequestError(ValueError):
    """Raised for invalid run arguments. ``verdict`` is the error code that :func:`check_requests` reports."""

    def __init__(self, verdict: str, detail: str) -> None:
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


def parse_day(day: Day) -> datetime.date:
    """Parse a valid calendar date from a date object or a strict ``yyyy-MM-dd`` string."""
    if isinstance(day, datetime.date) and not isinstance(day, datetime.datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise InvalidRequestError(
            "bad_date", f"expected one date or yyyy-MM-dd, got {day!r}"
        )
    try:
        return datetime.date.fromisoformat(day)
    except ValueError as error:
        raise InvalidRequestError(
            "bad_date", f"{day} is not in the calendar"
        ) from error


def day_literal(day: Day) -> Column:
    """Return a date literal, cast from a string because Java's legacy date class misreads early years."""
    return lit(parse_day(day).isoformat()).cast("date")


def pair_feeds(blob_prefixes: Prefixes, result_prefixes: Prefixes) -> list[Feed]:
    """Zip two prefix lists, or two comma-separated strings, into feeds."""
    blob_list = _parse_prefixes(blob_prefixes)
    result_list = _parse_prefixes(result_prefixes)
    if not blob_list or not result_list:
        raise InvalidRequestError(
            "no_feeds", "name at least one blob prefix and one result prefix"
        )
    if len(blob_list) != len(result_list):
        raise InvalidRequestError(
            "unequal_lists",
            f"{len(blob_list)} blob prefixes but {len(result_list)} result prefixes",
        )
    return [Feed(*pair) for pair in zip(blob_list, result_list)]


def require_distinct_prefixes(feeds: list[Feed]) -> list[Feed]:
    """Require unique result prefixes, since all feeds otherwise use the same dump file names."""
    prefixes = [feed.result_prefix for feed in feeds]
    if len(set(prefixes)) < len(prefixes):
        raise InvalidRequestError(
            "repeated_prefix", f"result prefixes must differ: {prefixes}"
        )
    return feeds


def check_request(
    day: Day,
    blob_prefixes: Prefixes,
    result_prefixes: Prefixes,
    store: object,
    target_dir: str,
) -> None:
    """Validate the arguments of one run, raising ``InvalidRequestError`` on the first failure."""
    if not store:
        raise InvalidRequestError(
            "no_storage_url", "name the store that holds the dumps"
        )
    if not target_dir:
        raise InvalidRequestError("no_target_dir", "name the folder to write to")
    feeds = pair_feeds(blob_prefixes, result_prefixes)
    parse_day(day)
    require_distinct_prefixes(feeds)


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's ``verdict`` (the first validation error, or ``ok``) and its ``feed_count`` if valid."""
    feed_count = when(col("verdict") == "ok", size("blobs"))
    return _with_verdict(requests_df).select(
        "request_id", "verdict", feed_count.alias("feed_count")
    )


def explode_requested_feeds(requests_df: DataFrame) -> DataFrame:
    """Explode requests into one row per prefix pair. Duplicate prefixes are kept; otherwise invalid requests are dropped."""
    expandable_df = _with_verdict(requests_df).filter(
        col("verdict").isin("ok", "repeated_prefix")
    )
    return expandable_df.select(
        "*", posexplode(arrays_zip("blobs", "results")).alias("position", "pair")
    ).select(
        "request_id",
        (col("position") + 1).alias("feed_no"),
        col("pair.blobs").alias("blob_prefix"),
        col("pair.results").alias("result_prefix"),
        "storage_url",
        "target_dir",
        "file_date",
    )


def _parse_prefixes(prefixes: Prefixes | None) -> list[str]:
    if not prefixes:
        return []
    return (
        prefixes.removesuffix(",").split(",")
        if isinstance(prefixes, str)
        else list(prefixes)
    )


def _with_verdict(requests_df: DataFrame) -> DataFrame:
    def is_empty(col_name: str) -> Column:
        return coalesce(col_name, lit("")) == ""

    verdict = (
        when(is_empty("storage_url"), "no_storage_url")
        .when(is_empty("target_dir"), "no_target_dir")
        .when((size("blobs") == 0) | (size("results") == 0), "no_feeds")
        .when(size("blobs") != size("results"), "unequal_lists")
        .when(col("file_date").isNull(), "bad_date")
        .when(size(array_distinct("results")) < size("results"), "repeated_prefix")
        .otherwise("ok")
    )
    parsed_cols = {
        "blobs": split_list("blob_prefixes"),
        "results": split_list("result_prefixes"),
        "file_date": parse_date("run_date"),
    }
    return requests_df.withColumns(parsed_cols).withColumn("verdict", verdict)
