"""Row-level extract transformations. Each takes a DataFrame first, so they chain with ``DataFrame.transform``."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from fleetwake.functions import times
from fleetwake.functions.values import quoted_col, is_finite
from fleetwake.schema import DATE_COLUMNS, TIMESTAMP_COLUMNS


def select_ordered(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select([quoted_col(name) for name in _as_list(columns)])


def cast_datetime_columns(
    df: DataFrame,
    timestamp_columns: Iterable[str] = TIMESTAMP_COLUMNS,
    date_columns: Iterable[str] = DATE_COLUMNS,
) -> DataFrame:
    """Cast epoch-millisecond columns to UTC timestamps and dates, replacing the originals.

    Columns missing from ``df`` are skipped. A non-numeric column raises ``TypeError``, so casting twice
    cannot go unnoticed.
    """
    casts = dict.fromkeys(_as_list(timestamp_columns), times.millis_to_timestamp)
    date_casts = dict.fromkeys(_as_list(date_columns), times.millis_to_date)
    if conflicting_cols := sorted(casts.keys() & date_casts.keys()):
        raise ValueError(
            f"columns cannot be both timestamps and dates: {conflicting_cols}"
        )
    casts |= date_casts
    fields = [field for field in df.schema if field.name in casts]
    if non_numeric_fields := [
        field.simpleString()
        for field in fields
        if not isinstance(field.dataType, NumericType)
    ]:
        raise TypeError(f"epoch milliseconds must be numeric: {non_numeric_fields}")
    return df.withColumns(
        {field.name: casts[field.name](quoted_col(field.name)) for field in fields}
    )


def format_datetime_columns(
    df: DataFrame,
    timestamp_format: str = times.ISO_TIMESTAMP,
    date_format: str = times.ISO_DATE,
) -> DataFrame:
    """Replace every timestamp and date column with a UTC string. Formats are Spark datetime patterns."""
    formatted_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, TimestampType):
            formatted_cols[field.name] = times.format_timestamp(
                quoted_col(field.name), timestamp_format
            )
        elif isinstance(field.dataType, TimestampNTZType):
            formatted_cols[field.name] = times.format_in_utc(
                quoted_col(field.name), timestamp_format
            )
        elif isinstance(field.dataType, DateType):
            formatted_cols[field.name] = times.format_date(
                quoted_col(field.name), date_format
            )
    return df.withColumns(formatted_cols)


def readable_times(raw: DataFrame) -> DataFrame:
    """Convert epoch-millisecond columns to ISO 8601 strings."""
    return format_datetime_columns(cast_datetime_columns(raw))


def filter_routes(df: DataFrame, routes: Iterable[str] | None) -> DataFrame:
    """Filter by exact route match; ``None`` keeps all rows. ``1056``, ``01056`` and ``1056 3`` are distinct."""
    return df.filter(is_one_of("route", routes))


def filter_event_types(df: DataFrame, event_types: Iterable[str] | None) -> DataFrame:
    """Filter by exact event type match; ``None`` keeps all rows."""
    return df.filter(is_one_of("event_type", event_types))


def require_keys(df: DataFrame, keys: Iterable[str] = ("oday", "dir")) -> DataFrame:
    """Drop rows in which any of ``keys`` is null or invalid, as defined by :func:`has_valid_values`."""
    return df.filter(has_valid_values(df, keys))


def is_one_of(col_name: str, allowed_values: Iterable[str] | None) -> Column:
    if allowed_values is None:
        return lit(True)
    allowed_values = _as_list(allowed_values)
    if not all(isinstance(value, str) for value in allowed_values):
        raise TypeError(
            f"values of {col_name} must be text; as numbers, 1056 and 01056 would be equal"
        )
    return col(col_name).isin(allowed_values)


def has_valid_values(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN, infinite or an epoch time outside the years 1 to 9999."""

    def is_valid(col_name: str) -> Column:
        value = quoted_col(col_name)
        data_type = df.schema[col_name].dataType
        if col_name in TIMESTAMP_COLUMNS + DATE_COLUMNS and isinstance(
            data_type, NumericType
        ):
            return value.isNotNull() & times.is_epoch_millis(value)
        if isinstance(data_type, DoubleType | FloatType):
            return value.isNotNull() & is_finite(value)
        return value.isNotNull()

    return reduce(operator.and_, map(is_valid, _as_list(columns)), lit(True))


def _as_list(values: Iterable[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)
