"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in the memory of one task. :func:`rank_values`
instead counts each distinct value and ranks the values in chunks. The aggregate functions below then
compute statistics from the ranks::

    rank_values(visits, ["stop"], "dwell_s", step=60).groupBy("stop").agg(percentile(0.9))
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    nvl2,
    posexplode,
    rint,
    try_divide,
    when,
)

from fleetwake.functions.values import ColumnLike, as_column
from fleetwake.operators.sequences import group_sum, ordered_scan, running_sum


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    step: float,
    copies: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``weight``, highest ``rank`` and group ``total``.

    Values must be finite or null; nulls have zero weight. ``step`` is the width of the value range that
    one task ranks. ``extra_aggs`` are computed per distinct value and included in the result. For
    pre-aggregated input, ``copies`` names the column holding each row's count.
    """
    weight = count(value) if copies is None else F.sum(nvl2(value, copies, lit(0)))
    counts_df = df.groupBy(*keys, as_column(value).alias("value")).agg(
        weight.alias("weight"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )
    chunk = rint(col("value") / step)
    return ordered_scan(
        counts_df,
        keys,
        ["value"],
        chunk,
        rank=running_sum("weight"),
        total=group_sum("weight"),
    )


def value_count(where: Column | None = None) -> Column:
    """Count the values, optionally only those matching ``where``."""
    return F.sum("weight" if where is None else when(where, col("weight")).otherwise(0))


def mean() -> Column:
    return try_divide(F.sum(col("value").cast("double") * col("weight")), value_count())


def percentile(p: float, where: Column | None = None) -> Column:
    """Return the linearly interpolated value at position ``1 + p (n - 1)``.

    ``where`` selects one ranked group when several are aggregated together.
    """
    position = (
        _percentile_position(p)
        if where is None
        else when(where, _percentile_position(p))
    )
    lower = F.min(when(col("rank") > floor(position), col("value")))
    upper = F.min(when(col("rank") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def excess_over_percentile(p: float) -> Column:
    """Sum the amounts by which values exceed the percentile ``p``."""
    tail_weight = greatest(
        least("weight", col("rank") - floor(_percentile_position(p)) - 1), lit(0)
    )
    return F.sum(col("value").cast("double") * tail_weight) - F.sum(
        tail_weight
    ) * percentile(p)


def compute_medians(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, ColumnLike], step: float
) -> DataFrame:
    """Compute each group's ``row_count`` and the exact median of each of ``columns``, aliased to its mapping key."""
    unpivoted_df = df.select(
        *keys,
        posexplode(array(*map(as_column, columns.values()))).alias(
            "_measure", "_number"
        ),
    )
    ranked_df = rank_values(unpivoted_df, [*keys, "_measure"], "_number", step)
    return ranked_df.groupBy(*keys).agg(
        F.max("total").alias("row_count"),
        *(
            percentile(0.5, col("_measure") == index).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _percentile_position(p: float) -> Column:
    """Return the zero-based position of the percentile in the sorted values."""
    return (col("total") - 1) * float(p)
