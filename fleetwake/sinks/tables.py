"""Plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetwake.files import literal_path


def write_table(
    df: DataFrame,
    path: str,
    split_by: str | None = None,
    compression: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write a new Parquet table, then read it back and return it. Fails if ``path`` already exists.

    ``split_by`` is the partition column. Rebalancing avoids small files while still splitting skewed
    partitions across tasks. It can be disabled if the input is already clustered by that column.
    """
    output_df = df.hint("rebalance", split_by) if split_by and rebalance else df
    writer = output_df.write.partitionBy(split_by) if split_by else output_df.write
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
