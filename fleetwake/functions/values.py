"""Column helpers for null and NaN handling and integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def holds(condition: ColumnLike) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def nulls_last_sort_key(name: str, value: Column | None = None) -> list[Column]:
    """Return struct fields that sort by the column ``name``, or by ``value`` aliased to ``name``, with nulls last."""
    value = col(name) if value is None else value
    return [value.isNull().alias(f"no_{name}"), value.alias(name)]


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding down for negative values too."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
