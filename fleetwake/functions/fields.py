"""Parsing of dump lines: field splitting and type conversion.

Only spaces count as padding. Tabs and other control characters are data, except for a trailing
carriage return, which is part of the line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    expr,
    left,
    length,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from fleetwake.functions.values import ColumnLike, as_column

# A plain cast is too permissive ("1d", "0x1p3", "infinity", "yes"), so validate with a regex first.
# These are SQL strings because a 44-column projection builds much faster that way than with the Column API.
_CONVERSIONS = {
    "string": "CASE WHEN {0} NOT IN ('', 'NA') THEN {0} END",
    "int": r"CASE WHEN {0} RLIKE r'^[-+0-9]++\z' THEN try_cast({0} AS INT) END",
    "bigint": r"CASE WHEN {0} RLIKE r'^[-+0-9]++\z' THEN try_cast({0} AS BIGINT) END",
    "double": r"CASE WHEN {0} RLIKE r'^(?:[-+0-9.eE]++|NaN|-?Inf)\z' THEN try_cast({0} AS DOUBLE) END",
    "boolean": r"CASE WHEN {0} RLIKE r'^(?i:true|t|1|false|f|0)\z' THEN try_cast({0} AS BOOLEAN) END",
}

# A line never contains a line feed, so it is a safe internal replacement for the delimiter commas.
_SEPARATOR = "\n"


def split_fields(line: ColumnLike, limit: int) -> Column:
    """Return the first ``limit`` fields of a line, with padding and quotes stripped.

    Splitting on quotes yields alternating unquoted and quoted segments. This takes a few operations per
    line, whereas a per-field regex would take 44. An unclosed quote is treated as a literal character.
    """

    def replace_delimiters(unquoted: Column) -> Column:
        unpadded = regexp_replace(unquoted, "(?:(?<! ) ++)?, *+", _SEPARATOR)
        return when(_has_padded_comma(unquoted), unpadded).otherwise(
            replace(unquoted, lit(","), lit(_SEPARATOR))
        )

    def join_segments(segments: Column) -> Column:
        def normalize_segment(segment: Column, index: Column) -> Column:
            is_last = index == size(segments) - 1
            return (
                when(
                    index % 2 == 1,
                    when(
                        is_last, concat(lit('"'), replace_delimiters(segment))
                    ).otherwise(segment),
                )
                .when((segment == "") & (index > 0) & ~is_last, '"')
                .otherwise(trim(replace_delimiters(segment)))
            )

        return array_join(transform(segments, normalize_segment), "")

    line = trim(_strip_trailing_cr(as_column(line)))
    # Wrap the split in a single-element array so it is evaluated once, however often the segments are referenced.
    quote_aware_split = split(
        transform(array(split(line, '"')), join_segments)[0], _SEPARATOR, limit + 1
    )
    simple_split = split(line, ",", limit + 1)
    return F.slice(
        when(line.contains('"') | _has_padded_comma(line), quote_aware_split).otherwise(
            simple_split
        ),
        1,
        limit,
    )


def parse_field(field_expr: str, data_type: str) -> Column:
    """Parse the SQL string expression ``field_expr`` as ``data_type``, returning null for invalid values."""
    return expr(_CONVERSIONS[data_type].format(field_expr))


def is_blank(line: ColumnLike) -> Column:
    return ltrim(line).isin("", "\r")


def _has_padded_comma(text: Column) -> Column:
    return text.contains(" ,") | text.contains(", ")


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
