"""Shared helpers for the streaming jobs.

Each job returns an unstarted ``DataStreamWriter``, so the caller chooses the trigger. The checkpoint is
stored in ``<target>/_checkpoint``, so rebuilding a job with the same target resumes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from fleetwake.files import literal_path
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.schema import raw_schema

READ_AT = "_read_at"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_streaming_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Create a session from ``spark`` that stores streaming state on disk in RocksDB instead of on the heap.

    The number of state partitions is fixed when a stream first starts, so size it for long-term growth.
    """
    session = spark.newSession()
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(state_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    for key, value in (
        spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could skip late uploads.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream events from the Parquet files in ``folder`` and cast their date and timestamp columns."""
    return cast_datetime_columns(
        create_file_stream_reader(spark, files_per_batch)
        .schema(raw_schema())
        .parquet(literal_path(folder))
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None, memory_s: int | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, which defaults to all columns.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one task.
    To limit that skew, each Arrow batch is deduplicated before the shuffle.

    With ``memory_s``, a key stays in state for at least that many seconds rather than indefinitely, and rows get
    the watermarked column ``READ_AT``. It holds the micro-batch timestamp, so no row is dropped as late.
    """
    keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if memory_s is None:
        return locally_deduplicated.dropDuplicates(keys)
    if memory_s <= 0:
        raise ValueError(f"memory_s must be positive, not {memory_s}")
    watermarked = locally_deduplicated.withColumn(
        READ_AT, current_timestamp()
    ).withWatermark(READ_AT, f"{memory_s} seconds")
    return watermarked.dropDuplicatesWithinWatermark(keys)


def create_checkpointed_writer(stream: DataFrame, target_dir: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{target_dir}/_checkpoint")


def for_each_batch(
    stream: DataFrame, target_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return (
        create_checkpointed_writer(stream, target_dir)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
