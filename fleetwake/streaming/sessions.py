"""Sessionization of vehicle activity, where late messages can extend or merge sessions.

Spark's built-in session windows either drop late rows or rewrite all sessions in every batch. Instead, sessions
are split at midnight and stored in a table partitioned by day, with one row per route. A micro-batch reads and
writes only the partitions its messages fall in, and partial sessions are merged across midnight on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.analytics.basics import filter_timestamped_events
from fleetwake.functions.times import add_seconds, time_bucket, utc_date
from fleetwake.operators.joins import join_group_aggregates
from fleetwake.operators.sequences import ordered_scan, previous_non_null, running_sum
from fleetwake.schema import VEHICLE_KEYS
from fleetwake.sinks.split import PartitionedTable
from fleetwake.streaming.common import for_each_batch
from fleetwake.workspace import cached

# ``open_until`` is the latest event time at which a message still belongs to the partial session.
_SCHEMA = (
    "oper int, veh int, day date, first_tst timestamp, last_tst timestamp, open_until timestamp, "
    "route string, row_count bigint"
)


def read_vehicle_sessions(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read all sessions, including each vehicle's open session."""
    stored_df = _table(spark, target_dir).read()
    partial_session_keys = [*VEHICLE_KEYS, "first_tst"]
    partial_sessions = stored_df.select(
        *partial_session_keys, "day", "open_until"
    ).distinct()
    partial_sessions = ordered_scan(
        partial_sessions,
        VEHICLE_KEYS,
        ["first_tst"],
        "day",
        was_open_until=previous_non_null("open_until"),
    )
    new_session_flag = when(col("first_tst") <= col("was_open_until"), 0).otherwise(1)
    partial_sessions = ordered_scan(
        partial_sessions,
        VEHICLE_KEYS,
        ["first_tst"],
        "day",
        session_no=running_sum(new_session_flag),
    )
    return (
        join_group_aggregates(
            stored_df,
            partial_sessions.select(*partial_session_keys, "session_no"),
            partial_session_keys,
        )
        .groupBy(*VEHICLE_KEYS, "session_no")
        .agg(
            F.min("first_tst").alias("first_tst"),
            F.max("last_tst").alias("last_tst"),
            F.sum("row_count").alias("row_count"),
            count_distinct("route").alias("routes"),
        )
        .drop("session_no")
    )


def stream_vehicle_sessions(
    events: DataFrame, target_dir: str, max_silence_s: int = 300
) -> DataStreamWriter:
    """Sessionize each vehicle's messages, starting a new session after a gap longer than ``max_silence_s``."""
    table = _table(events.sparkSession, target_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress:
            with cached(
                _build_partial_sessions(batch_df, max_silence_s)
            ) as partial_sessions:
                days = table.values_in(partial_sessions)
                table.write(
                    _merge_partial_sessions(
                        partial_sessions.unionByName(table.read(days))
                    ),
                    days,
                    batch_id,
                )

    return for_each_batch(
        filter_timestamped_events(events, VEHICLE_KEYS).select(
            *VEHICLE_KEYS, "tst", "route"
        ),
        target_dir,
        merge_batch,
    )


def _table(spark: SparkSession, target_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, target_dir, _SCHEMA, "day")


def _build_partial_sessions(events: DataFrame, max_silence_s: int) -> DataFrame:
    """Pre-aggregate each vehicle's messages into partial sessions, using time buckets too short to contain a session gap."""
    return (
        events.groupBy(
            *VEHICLE_KEYS,
            utc_date("tst").alias("day"),
            "route",
            time_bucket("tst", max_silence_s).alias("slot"),
        )
        .agg(
            F.min("tst").alias("first_tst"),
            F.max("tst").alias("last_tst"),
            count("*").alias("row_count"),
        )
        .withColumn("open_until", add_seconds("last_tst", max_silence_s))
        .drop("slot")
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge a day's partial sessions that overlap or fall within the session gap. A vehicle has at most two per time bucket and route."""
    ordered_window = Window.partitionBy(*VEHICLE_KEYS, "day").orderBy("first_tst")
    previous_open_until = F.max("open_until").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*VEHICLE_KEYS, "day", "piece_no")
    boundary_aggs = {"first_tst": F.min, "last_tst": F.max, "open_until": F.max}
    return (
        partial_sessions.withColumn("begins", col("first_tst") > previous_open_until)
        .withColumn("piece_no", count_if("begins").over(ordered_window))
        .withColumns(
            {
                name: agg_func(name).over(session_window)
                for name, agg_func in boundary_aggs.items()
            }
        )
        .groupBy(*VEHICLE_KEYS, "day", *boundary_aggs, "route")
        .agg(F.sum("row_count").alias("row_count"))
    )
