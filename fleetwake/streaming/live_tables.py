"""Streaming aggregations that upsert changed rows into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    is_event_type,
    filter_timestamped_events,
)
from fleetwake.functions.geo import has_valid_coordinates
from fleetwake.functions.times import seconds_between, time_bucket_start
from fleetwake.functions.values import holds, nulls_last_sort_key
from fleetwake.schema import VEHICLE_KEYS
from fleetwake.sinks.keyed import KeyedTable
from fleetwake.streaming.common import READ_AT, deduplicate_stream, for_each_batch

_ACTIVITY_KEYS = ["window_start", "route"]


def open_latest_positions_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(spark, target_dir, VEHICLE_KEYS)


def stream_latest_position(events: DataFrame, target_dir: str) -> DataStreamWriter:
    """Upsert each vehicle's latest position by event time. An out-of-order event never overwrites a newer one."""
    latest_first_key = struct(
        -unix_micros("tst"),
        "tst",
        "lat",
        "long",
        *nulls_last_sort_key("route"),
        *nulls_last_sort_key("dl"),
    )
    latest_positions = (
        filter_timestamped_events(events, VEHICLE_KEYS)
        .filter(is_event_type("VP") & has_valid_coordinates())
        .groupBy(*VEHICLE_KEYS)
        .agg(F.min(latest_first_key).alias("row"))
        .select(*VEHICLE_KEYS, "row.tst", "row.lat", "row.long", "row.route", "row.dl")
    )
    return _upsert_stream(
        open_latest_positions_table(events.sparkSession, target_dir),
        latest_positions,
        target_dir,
    )


def open_route_activity_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(spark, target_dir, _ACTIVITY_KEYS)


def stream_route_activity(
    events: DataFrame,
    target_dir: str,
    window_s: int = 300,
    late_after_s: float = 600,
    memory_s: int | None = None,
) -> DataStreamWriter:
    """Upsert message count, vehicle count and mean speed per route and time window, counting late messages separately.

    Streaming does not support distinct counts, so vehicles are deduplicated per window and route, then counted.
    That deduplication holds most of the state. With ``memory_s`` it expires after that many seconds, leaving one row per
    window and route. A vehicle may then be counted twice if its on-time rows for one window are read further apart.
    """
    positions = (
        filter_timestamped_events(events, ["route"])
        .filter(is_event_type("VP"))
        .withColumn("window_start", time_bucket_start("tst", window_s))
        .withColumn(
            "timely", ~holds(seconds_between("tst", "received_at") > late_after_s)
        )
    )
    distinct_vehicles = deduplicate_stream(
        positions.filter("timely").select(*_ACTIVITY_KEYS, *VEHICLE_KEYS).dropna(),
        memory_s=memory_s,
    )
    valid_speed = when(col("timely") & col("spd").between(0, MAX_SPEED_M_S), col("spd"))
    activity = (
        positions.select(*_ACTIVITY_KEYS, "timely", "spd")
        .unionByName(distinct_vehicles.drop(READ_AT), allowMissingColumns=True)
        .groupBy(*_ACTIVITY_KEYS)
        .agg(
            count_if("timely").alias("timely_rows"),
            count_if(~col("timely")).alias("late_rows"),
            count("veh").alias("vehicles"),
            avg(valid_speed).alias("mean_spd"),
        )
    )
    return _upsert_stream(
        open_route_activity_table(events.sparkSession, target_dir), activity, target_dir
    )


def _upsert_stream(
    table: KeyedTable, aggregated_df: DataFrame, target_dir: str
) -> DataStreamWriter:
    table.create(aggregated_df.schema)
    return for_each_batch(
        aggregated_df,
        target_dir,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id=batch_id),
    )
