"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in one task, so a single journey, vehicle or stop with a large share
of the rows stalls the job. Here a group is split into *chunks*: contiguous ranges of its sort order, such
as hours. Each chunk is aggregated to one summary row, and only those summaries are processed in one task.
The state a chunk needs from the other chunks is added as a boundary row before or after its own rows, so
a standard window over the chunk gives the same result as a window over the whole group.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from fleetwake.functions.times import HOUR_S, time_bucket
from fleetwake.functions.values import ColumnLike, as_column
from fleetwake.operators.joins import sealed
from fleetwake.workspace import materialize

CHUNK_COLUMN = "_chunk"

_SIDE_COLUMN = "_side"
_BEFORE, _OWN, _AFTER = -1, 0, 1

_WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class ScanStep:
    """A window computation for :func:`ordered_scan`. Create one with the factory functions below."""

    value: ColumnLike
    summarise: Callable[[str, Column], Column]
    within_chunk: _WindowFunction
    across_chunks: _WindowFunction
    side: int = _BEFORE


def previous_non_null(value: ColumnLike) -> ScanStep:
    """Look up the nearest non-null value before the current row."""
    return ScanStep(value, _last_in_chunk, _last_before, _last_before)


def next_non_null(value: ColumnLike) -> ScanStep:
    """Look up the nearest non-null value after the current row."""
    return ScanStep(value, _first_in_chunk, _first_after, _first_after, _AFTER)


def running_sum(value: ColumnLike) -> ScanStep:
    """Compute the sum up to and including the current row."""
    return _cumulative_step(F.sum, value)


def running_min(value: ColumnLike) -> ScanStep:
    """Compute the minimum up to and including the current row."""
    return _cumulative_step(F.min, value)


def max_before(value: ColumnLike) -> ScanStep:
    """Compute the maximum over all rows before the current row."""
    running_max = _cumulative_step(F.max, value)
    return replace(running_max, within_chunk=running_max.across_chunks)


def row_number() -> ScanStep:
    """Number the rows in each group, starting at 1."""
    return running_sum(lit(1))


def group_sum(value: ColumnLike) -> ScanStep:
    """Compute the sum of an integer column over the row's entire group."""
    return ScanStep(value, lambda name, _: F.sum(name), _sum_of_all, _sum_of_others)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: ColumnLike,
    **steps: ScanStep,
) -> DataFrame:
    """Add a column per step, computed within each group of ``keys`` in ascending ``order``.

    ``order`` must be unique within a group, and ``chunk`` must be non-decreasing in that order. The largest
    task holds one chunk, or one row for each chunk of a group. The result keeps the chunk in ``CHUNK_COLUMN``
    and is partitioned by it, so downstream per-chunk operations need no shuffle.
    """
    input_names = {name: _input_column(name, step) for name, step in steps.items()}
    input_cols = {
        input_names[name]: as_column(step.value) for name, step in steps.items()
    }
    chunked_df = sealed(df).withColumns({CHUNK_COLUMN: as_column(chunk)} | input_cols)

    position = col(order[0]) if len(order) == 1 else struct(*order)
    summaries_df = chunked_df.groupBy(*keys, CHUNK_COLUMN).agg(
        *(
            step.summarise(input_names[name], position).alias(name)
            for name, step in steps.items()
        )
    )
    # The chunk comes first because it is the most selective key, and Spark sorts fastest on the first column.
    chunk_window = Window.partitionBy(CHUNK_COLUMN, *keys).orderBy(_SIDE_COLUMN, *order)
    return (
        chunked_df.withColumn(_SIDE_COLUMN, lit(_OWN))
        .unionByName(
            _build_boundary_rows(summaries_df, keys, steps), allowMissingColumns=True
        )
        .withColumns(
            {
                name: step.within_chunk(input_names[name], chunk_window)
                for name, step in steps.items()
            }
        )
        .filter(col(_SIDE_COLUMN) == _OWN)
        .select(*df.drop(CHUNK_COLUMN).columns, CHUNK_COLUMN, *steps)
    )


def scan_by_time(
    df: DataFrame, keys: Sequence[str], time: str = "tst", **steps: ScanStep
) -> DataFrame:
    """Run :func:`ordered_scan` with hourly chunks. Expects one row per key and timestamp, which bounds chunk size."""
    return ordered_scan(df, keys, [time], time_bucket(time, HOUR_S), **steps)


def scan_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **steps: ScanStep
) -> DataFrame:
    """Run :func:`ordered_scan` for a sort order with no natural chunks, such as a string column.

    The chunks are Spark's range partitions. Their bounds come from sampling, so the partitioned data is
    materialized once to prevent each consumer from resampling them.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        CHUNK_COLUMN, spark_partition_id()
    )
    return ordered_scan(
        materialize(partitioned_df, "ranges"), keys, order, CHUNK_COLUMN, **steps
    ).drop(CHUNK_COLUMN)


def _input_column(name: str, step: ScanStep) -> str:
    """Return a step's input column name. Lookups on an existing column reuse it to avoid shuffling copies."""
    is_lookup = step.within_chunk in (_last_before, _first_after)
    return step.value if is_lookup and isinstance(step.value, str) else f"_in_{name}"


def _build_boundary_rows(
    summaries_df: DataFrame, keys: Sequence[str], steps: dict[str, ScanStep]
) -> DataFrame:
    """Build each chunk's boundary rows, where needed: one summarizing earlier chunks and one for later chunks."""
    group_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    null_cols = {_input_column(name, step): lit(None) for name, step in steps.items()}
    cols_by_side = defaultdict(dict)
    for name, step in steps.items():
        cols_by_side[step.side][_input_column(name, step)] = step.across_chunks(
            name, group_window
        )
    boundary_structs = [
        struct(
            lit(side).alias(_SIDE_COLUMN),
            *(value.alias(name) for name, value in (null_cols | side_cols).items()),
        )
        for side, side_cols in cols_by_side.items()
    ]
    boundary_df = summaries_df.withColumn("_margins", array(*boundary_structs)).select(
        *keys, CHUNK_COLUMN, inline("_margins")
    )
    return boundary_df.filter(
        reduce(operator.or_, (col(name).isNotNull() for name in null_cols))
    )


def _first_in_chunk(name: str, position: Column) -> Column:
    return min_by(name, when(col(name).isNotNull(), position))


def _last_in_chunk(name: str, position: Column) -> Column:
    return max_by(name, when(col(name).isNotNull(), position))


def _last_before(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _first_after(name: str, window: WindowSpec) -> Column:
    # An unbounded following frame would take quadratic time; lead is linear.
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _cumulative_step(agg_func: Callable[[str], Column], value: ColumnLike) -> ScanStep:
    def aggregate_up_to(frame_end: int) -> _WindowFunction:
        return lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return ScanStep(
        value,
        lambda name, _: agg_func(name),
        within_chunk=aggregate_up_to(0),
        across_chunks=aggregate_up_to(-1),
    )


def _sum_of_all(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _sum_of_others(name: str, window: WindowSpec) -> Column:
    return _sum_of_all(name, window) - coalesce(name, lit(0))
