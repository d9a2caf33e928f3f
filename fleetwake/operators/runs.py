"""Find runs of consecutive rows in time (gaps and islands) for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when

from fleetwake.functions.values import ColumnLike
from fleetwake.operators.sequences import CHUNK_COLUMN

Measure = tuple[Callable[[ColumnLike], Column], ColumnLike]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    starts: Column,
    time: str = "tst",
    **measures: Measure,
) -> DataFrame:
    """Return one row per run, which spans from a row where ``starts`` is true to just before the next such row.

    ``df`` is the output of ``scan_by_time``, optionally filtered, and each group's first row must start a
    run. The result has the keys, ``began``, ``ended`` and the measures. A measure pairs ``F.sum``,
    ``F.min`` or ``F.max`` with a column.

    Runs are first aggregated within each chunk. Only a chunk's last run can continue, into the rows that
    precede the first start in later chunks, so only those partial runs are collected per key and merged.
    """
    measures = {"ended": (F.max, time)} | measures
    chunk_window = Window.partitionBy(CHUNK_COLUMN, *keys).orderBy(time)
    partial_runs_df = (
        df.withColumn("began", F.max(when(starts, col(time))).over(chunk_window))
        .withColumn("_last", lead(time).over(chunk_window).isNull())
        .groupBy(*keys, CHUNK_COLUMN, "began")
        .agg(
            F.max("_last").alias("_last"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ),
        )
    )
    is_complete = col("began").isNotNull() & ~col("_last")
    return (
        partial_runs_df.withColumn("_lane", when(is_complete, col(CHUNK_COLUMN)))
        .withColumn(
            "began",
            F.max("began").over(Window.partitionBy(*keys, "_lane").orderBy("ended")),
        )
        .groupBy(*keys, "_lane", "began")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .drop("_lane")
    )
