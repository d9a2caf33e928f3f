"""Distributed prefix sums over tables and groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from fleetwake.functions.values import ColumnLike
from fleetwake.workspace import materialize


def with_offsets(
    df: DataFrame,
    size: ColumnLike,
    order: Sequence[ColumnLike],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an ``offset`` column: the exclusive prefix sum of ``size`` within each group, sorted by ``order``.

    Rows are range-partitioned, so a large group spans many tasks. Each range is summed independently, and only the
    range totals are combined. Spark samples the range boundaries, so the partitioned rows are materialized to keep
    them stable across retries.
    """
    ranged = df.repartitionByRange(*within, *order)
    ranged = materialize(
        ranged.withColumn("_range", struct(spark_partition_id().alias("_no"), *within)),
        "ranges",
    )
    range_window = Window.partitionBy(
        *(col("_range")[name] for name in within)
    ).orderBy("_range._no")
    row_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = (
        ranged.groupBy("_range")
        .agg(F.sum(size).alias("_total"))
        .select(
            "_range",
            (F.sum("_total").over(range_window) - col("_total")).alias("_start"),
        )
    )
    offset = col("_start") + zeroifnull(F.sum(size).over(row_window))
    return (
        ranged.join(range_offsets, "_range")
        .withColumn("offset", offset)
        .drop("_range", "_start")
    )
