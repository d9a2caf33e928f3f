"""Helpers for intermediate results on shared storage and for the file listings used in job planning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from fleetwake.files import Folder, WorkFolder
from fleetwake.sinks.tables import write_table

MAX_LISTED_FILES = 2_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, where executors share one disk.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/fleetwake-{app_id}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir``, creating it if needed. Defaults to a new scratch folder."""
    return Folder(spark, out_dir or new_scratch_path(spark, "output")).create()


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics where estimation errors would otherwise compound across iterations.
    """
    return write_table(
        df, new_scratch_path(df.sparkSession, label), compression=compression
    )


@contextmanager
def written_for_now(
    df: DataFrame, parent: Folder, split_by: str | None = None, rebalance: bool = True
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but use a hidden folder that is deleted on exit so long jobs do not accumulate files."""
    temp_folder = WorkFolder(parent)
    try:
        yield write_table(df, temp_folder.path("rows"), split_by, rebalance=rebalance)
    finally:
        temp_folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions in a ``with`` block. Partitions on a lost executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_listing_df(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a DataFrame from lists of names. Using Arrow gives Spark size statistics and avoids Python workers."""
    return spark.createDataFrame(
        pa.table(
            {
                name: pa.array(list(values), pa.string())
                for name, values in columns.items()
            }
        )
    )


def collect_listing(df: DataFrame, max_rows: int = MAX_LISTED_FILES) -> list[Row]:
    """Collect a file or feed listing to the driver for job planning. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.coalesce(1).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} entries to plan with; run the job over shorter date ranges"
        )
    return rows
