"""Readers for a directory of Parquet tables: the event archive, and store and mirror listings and contents."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, unix_date, unix_micros
from pyspark.sql.types import DateType

from fleetwake.files import literal_path
from fleetwake.functions.times import DAY_S
from fleetwake.operators.requests import Day, day_literal, parse_day
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.schema import DATE_COLUMNS, RAW_COLUMNS, TIMESTAMP_COLUMNS


@dataclass(frozen=True)
class Tables:
    """Pass as any report's ``data_dir`` to override the events table or restrict it to a date range.

    ``events`` is the path of a table with the 44 raw columns, such as a warehouse table. Its time columns may be
    epoch milliseconds or already cast. ``first_day`` and ``last_day`` are inclusive operating days; files
    outside that range are skipped.
    """

    folder: str | None = None
    events: str | None = None
    first_day: Day | None = None
    last_day: Day | None = None


def read_table(
    spark: SparkSession, data_dir: str | Tables, table_name: str
) -> DataFrame:
    folder = data_dir.folder if isinstance(data_dir, Tables) else data_dir
    if folder is None:
        raise ValueError(f"name the folder that holds the table {table_name}")
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_archive(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Read events with their time columns as epoch milliseconds."""
    events_df = _read_stored_events(spark, data_dir)
    if not _has_cast_datetimes(events_df):
        return events_df
    epoch_ms_columns = {name: unix_micros(name) / 1000 for name in TIMESTAMP_COLUMNS}
    return events_df.withColumns(
        epoch_ms_columns
        | {name: unix_date(name) * (DAY_S * 1000.0) for name in DATE_COLUMNS}
    )


def read_events(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Read events with their time columns as timestamps and dates."""
    events_df = _read_stored_events(spark, data_dir)
    return (
        events_df
        if _has_cast_datetimes(events_df)
        else cast_datetime_columns(events_df)
    )


def _read_stored_events(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Read events as stored, filtering on ``oday`` before any cast to allow predicate pushdown."""
    source = data_dir if isinstance(data_dir, Tables) else Tables(data_dir)
    if source.events is None:
        events_df = read_table(spark, source, "vehicle_events")
    else:
        events_df = spark.read.parquet(literal_path(str(source.events))).select(
            *RAW_COLUMNS
        )

    def build_day_bound(day: Day, offset_days: int = 0) -> Column:
        if _has_cast_datetimes(events_df):
            return date_add(day_literal(day), offset_days)
        return lit(
            ((parse_day(day) - datetime.date(1970, 1, 1)).days + offset_days)
            * DAY_S
            * 1000.0
        )

    if source.first_day is not None:
        events_df = events_df.filter(col("oday") >= build_day_bound(source.first_day))
    if source.last_day is not None:
        events_df = events_df.filter(col("oday") < build_day_bound(source.last_day, 1))
    return events_df


def _has_cast_datetimes(events_df: DataFrame) -> bool:
    return isinstance(events_df.schema["oday"].dataType, DateType)
