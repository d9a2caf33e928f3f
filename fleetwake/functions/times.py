"""Conversions between epoch milliseconds, timestamps, dates and strings, in UTC unless a time zone is given."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get_json_object,
    lit,
    lpad,
    pmod,
    raise_error,
    replace,
    struct,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    to_utc_timestamp,
    typeof,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)

from fleetwake.functions.values import ColumnLike, as_column, floor_div

# Default string formats, as Spark datetime patterns.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_DATE = "yyyy-MM-dd"

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3600
DAY_S = 86_400

# Epoch milliseconds at the start of the years 1 and 10000.
_YEAR_1_MS = -62_135_596_800_000
_YEAR_10000_MS = 253_402_300_800_000

_NUMERIC_TYPE_NAME = r"^(tinyint|smallint|int|bigint|float|double|decimal\(.*\))$"


def is_epoch_millis(millis: Column) -> Column:
    """Check that epoch milliseconds fall within the years 1 to 9999. False for NaN and infinities."""
    return (millis >= _YEAR_1_MS) & (millis < _YEAR_10000_MS)


def millis_to_timestamp(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded to the nearest microsecond.

    NaN, infinities and values outside the years 1 to 9999 give null. A non-numeric column raises
    an error, because casting a string or a timestamp would silently produce a wrong result.
    """
    millis = as_column(millis)
    millis_double = millis.cast("double")
    whole_millis = floor(millis_double)
    # Scale the fractional part separately: far from 1970, a double lacks microsecond precision.
    micros = whole_millis * 1000 + floor((millis_double - whole_millis) * 1000 + 0.5)
    error_message = concat(
        lit("epoch milliseconds must be numeric, not "), typeof(millis)
    )
    return when(
        ~typeof(millis).rlike(_NUMERIC_TYPE_NAME), raise_error(error_message)
    ).when(is_epoch_millis(millis_double), timestamp_micros(micros))


def millis_to_date(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a UTC date, with the same validation as :func:`millis_to_timestamp`."""
    return utc_date(millis_to_timestamp(millis))


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_date(timestamp: ColumnLike) -> Column:
    # Counting from year 1 keeps the dividend non-negative, so the integer division rounds down.
    days = call_function("div", unix_millis(timestamp) - _YEAR_1_MS, lit(DAY_S * 1000))
    return date_from_unix_date((days + _YEAR_1_MS // (DAY_S * 1000)).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    return pmod(time_bucket(timestamp, HOUR_S), lit(24)).cast("int")


def local_hour(timestamp: ColumnLike, time_zone: str) -> Column:
    return utc_hour(from_utc_timestamp(timestamp, time_zone))


def utc_timestamp_from_date(date: ColumnLike, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after midnight UTC on ``date``."""
    return timestamp_seconds(unix_date(date).cast("bigint") * DAY_S + seconds)


def time_bucket(timestamp: ColumnLike, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains the timestamp."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def time_bucket_start(timestamp: ColumnLike, seconds: int) -> Column:
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnLike, seconds: float) -> Column:
    return timestamp_micros(unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND))


def parse_date(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for any other format or an invalid date."""
    text = as_column(text)
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def format_timestamp(timestamp: ColumnLike, pattern: str = ISO_TIMESTAMP) -> Column:
    """Format a timestamp in UTC, truncating digits beyond the pattern's precision."""
    if pattern != ISO_TIMESTAMP:
        return format_in_utc(timestamp, pattern)
    datetime_str = substring(to_utc_ntz(timestamp).cast("string"), 1, 19)
    millis = lpad(pmod(unix_millis(timestamp), lit(1000)).cast("string"), 3, "0")
    return concat(replace(datetime_str, lit(" "), lit("T")), lit("."), millis, lit("Z"))


def format_date(date: ColumnLike, pattern: str = ISO_DATE) -> Column:
    return (
        as_column(date).cast("string")
        if pattern == ISO_DATE
        else format_in_utc(date, pattern)
    )


def format_in_utc(value: ColumnLike, pattern: str) -> Column:
    """Format a ``DATE``, ``TIMESTAMP`` or ``TIMESTAMP_NTZ`` in UTC with an arbitrary pattern.

    ``date_format`` uses the session time zone. Unless that is UTC, fall back to the slower ``to_json``,
    which accepts its own time zone option. The optimizer resolves the branch before any row is read.
    """
    options = {
        "timeZone": "UTC",
        "timestampFormat": pattern,
        "timestampNTZFormat": pattern,
        "dateFormat": pattern,
    }
    json_fallback = get_json_object(
        to_json(struct(as_column(value).alias("value")), options), "$.value"
    )
    session_is_utc = date_format(timestamp_seconds(lit(0)), "VV").isin("UTC", "Etc/UTC")
    return when(session_is_utc, date_format(value, pattern)).otherwise(json_fallback)


def planned_start(
    oday: ColumnLike, start: ColumnLike, time_zone: str, day_start_hour: int = 4
) -> Column:
    """Return the timestamp of the local time ``start`` (``HH:mm``) in ``time_zone`` on an operating day.

    Times before ``day_start_hour`` fall on the next calendar day. At DST transitions, an ambiguous time
    resolves to its first occurrence, and a nonexistent time uses the offset from before the transition.
    """
    start = as_column(start)
    hour = substring(start, 1, 2).try_cast("int")
    minute = substring(start, 4, 2).try_cast("int")
    hour = when(hour < day_start_hour, hour + 24).otherwise(hour)
    local_time = utc_timestamp_from_date(oday, hour * HOUR_S + minute * 60)
    return when(
        start.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"),
        to_utc_timestamp(local_time, time_zone),
    )
