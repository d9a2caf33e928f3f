"""Deduplicate rows by key using a sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from fleetwake.functions.values import ColumnLike


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark optimizes this pattern by keeping one row per key in each task before the shuffle, so skewed
    keys are safe. For wide rows it is also faster than aggregating them as structs.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
