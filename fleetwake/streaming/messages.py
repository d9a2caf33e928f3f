"""Streaming deduplication and stream-stream joins that append to Parquet tables.

A duplicate or a join match can arrive arbitrarily late, so by default state is never evicted and grows with
the number of messages. Run these streams in a session from ``create_streaming_session``. If the gap between
related deliveries is bounded, set ``memory_s`` to limit state retention. It uses processing time: with event time,
one vehicle whose clock runs ahead would advance the watermark, and Spark would drop all other rows as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, sha2, struct, to_json, when
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.analytics.basics import is_event_type, filter_timestamped_events
from fleetwake.functions.times import add_seconds, seconds_between, time_bucket
from fleetwake.operators.transforms import has_valid_values
from fleetwake.schema import VEHICLE_KEYS, event_schema
from fleetwake.streaming.common import (
    READ_AT,
    create_checkpointed_writer,
    deduplicate_stream,
)

_MESSAGE_KEYS = ["uuid", "tst"]
_STOP_VISIT_KEYS = [*VEHICLE_KEYS, "stop"]
_MATCH_SCHEMA = "oper int, veh int, stop int, arrived_at timestamp, opened_at timestamp"


def stream_dedupe(
    events: DataFrame, target_dir: str, memory_s: int | None = None
) -> DataStreamWriter:
    """Deduplicate messages on ``uuid`` and ``tst``, appending each first delivery to the table at ``target_dir``.

    Rows missing either key are deduplicated by content hash and written with the ``set_aside`` quarantine flag.
    With ``memory_s``, a duplicate that arrives after that period may be emitted again, but no message is lost.
    """
    has_invalid_key = ~has_valid_values(events, _MESSAGE_KEYS)
    row_json = to_json(
        struct(*events.columns),
        {"timeZone": "UTC", "timestampFormat": "yyyyMMddHHmmss.SSSSSS"},
    )
    flagged = events.withColumns(
        {
            "set_aside": has_invalid_key,
            "_content": when(has_invalid_key, sha2(row_json, 256)),
        }
    )
    deduplicated = deduplicate_stream(flagged, [*_MESSAGE_KEYS, "_content"], memory_s)
    return _create_parquet_append_writer(
        deduplicated.drop("_content", READ_AT), target_dir
    )


def read_messages(
    spark: SparkSession, target_dir: str, set_aside: bool = False
) -> DataFrame:
    """Read the messages written by :func:`stream_dedupe`, or its quarantined rows if ``set_aside`` is true."""
    table = spark.read.schema(event_schema().add("set_aside", "boolean")).parquet(
        target_dir
    )
    return table.filter(col("set_aside") == set_aside).drop("set_aside")


def stream_arrival_door_match(
    events: DataFrame, target_dir: str, within_s: int = 60, memory_s: int | None = None
) -> DataStreamWriter:
    """Append each stop arrival and its matching door openings up to ``within_s`` later, regardless of delivery order.

    The join key includes a time bucket, so a new row is compared only with state that is close in event time.
    With ``memory_s``, two events match only if they are read within that many seconds of each other.
    """
    stop_events = filter_timestamped_events(events, _STOP_VISIT_KEYS)
    arrivals = stop_events.filter(is_event_type("ARS")).select(
        *_STOP_VISIT_KEYS, col("tst").alias("arrived_at")
    )
    openings = stop_events.filter(is_event_type("DOO")).select(
        *_STOP_VISIT_KEYS, col("tst").alias("opened_at")
    )
    openings = deduplicate_stream(openings, memory_s=memory_s).withColumnRenamed(
        READ_AT, "_opening_read_at"
    )
    join_condition = seconds_between("arrived_at", "opened_at").between(0, within_s)
    if memory_s is not None:
        # Spark uses this time range condition to decide when to evict each side's join state.
        retention = expr(f"INTERVAL {memory_s} SECONDS")
        join_condition &= col("_opening_read_at").between(
            col(READ_AT) - retention, col(READ_AT) + retention
        )
    candidate_buckets = array(
        time_bucket("arrived_at", within_s),
        time_bucket(add_seconds("arrived_at", within_s), within_s),
    )
    matches = (
        deduplicate_stream(arrivals, memory_s=memory_s)
        .withColumn("slot", explode(candidate_buckets))
        .join(
            openings.withColumn("slot", time_bucket("opened_at", within_s)),
            [*_STOP_VISIT_KEYS, "slot"],
        )
        .filter(join_condition)
        .select(*_STOP_VISIT_KEYS, "arrived_at", "opened_at")
    )
    # Arrivals are deduplicated on read; doing it here would keep another copy of every arrival in state.
    return _create_parquet_append_writer(
        matches.unionByName(arrivals, allowMissingColumns=True), target_dir
    )


def read_arrival_door_matches(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return one row per matched pair, plus one row with a null ``opened_at`` per unmatched arrival."""
    records = spark.read.schema(_MATCH_SCHEMA).parquet(target_dir).distinct()
    matches = records.filter(col("opened_at").isNotNull())
    unmatched = records.join(matches, [*_STOP_VISIT_KEYS, "arrived_at"], "left_anti")
    return matches.unionByName(unmatched).withColumn(
        "lag_s", seconds_between("arrived_at", "opened_at")
    )


def _create_parquet_append_writer(
    stream: DataFrame, target_dir: str
) -> DataStreamWriter:
    return (
        create_checkpointed_writer(stream, target_dir)
        .format("parquet")
        .option("path", target_dir)
    )
