"""Detect GPS track faults: signal gaps, position jumps, frozen receivers and odometer mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, try_divide, when

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    gps_fix_agg,
    fixes,
    implied_speed,
    is_event_type,
    step_m,
    filter_timestamped_events,
)
from fleetwake.functions.times import seconds_between
from fleetwake.functions.values import finite_or_null, holds
from fleetwake.operators.runs import find_runs
from fleetwake.operators.sequences import scan_by_time, next_non_null, previous_non_null
from fleetwake.schema import JOURNEY_KEYS, VEHICLE_KEYS


def signal_gaps(events: DataFrame, gap_threshold_s: float = 60) -> DataFrame:
    """Find gaps between a journey's position messages and count the other messages sent during each gap."""
    per_timestamp = (
        filter_timestamped_events(events)
        .groupBy(*JOURNEY_KEYS, "tst")
        .agg(bool_or(holds(is_event_type("VP"))).alias("positioned"))
    )
    position_time = when(col("positioned"), col("tst"))
    return (
        scan_by_time(
            per_timestamp,
            JOURNEY_KEYS,
            gap_start=previous_non_null(position_time),
            next_position=next_non_null(position_time),
        )
        .withColumn("gap_end", coalesce(position_time, "next_position"))
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_s") > gap_threshold_s)
        .groupBy(*JOURNEY_KEYS, "gap_start", "gap_end", "gap_s")
        .agg(count_if(~col("positioned")).alias("other_messages"))
    )


def position_jumps(events: DataFrame, max_speed: float = MAX_SPEED_M_S) -> DataFrame:
    """Find outlier fixes whose implied speeds from the previous fix and to the next both exceed ``max_speed``."""
    return (
        scan_by_time(
            fixes(events, VEHICLE_KEYS),
            VEHICLE_KEYS,
            before=previous_non_null("fix"),
            after=next_non_null("fix"),
        )
        .select(
            *VEHICLE_KEYS,
            "fix.*",
            implied_speed("before", "fix").alias("speed_in"),
            implied_speed("fix", "after").alias("speed_out"),
        )
        .filter((col("speed_in") > max_speed) & (col("speed_out") > max_speed))
    )


def frozen_positions(
    events: DataFrame, min_duration_s: float = 30, speed_threshold: float = 2
) -> DataFrame:
    """Find intervals in which a journey's position stayed constant although its reported speed indicates movement."""
    per_timestamp = (
        filter_timestamped_events(events)
        .filter(is_event_type("VP"))
        .groupBy("tst", *JOURNEY_KEYS)
        .agg(
            gps_fix_agg().dropFields("tst").alias("place"),
            F.max(finite_or_null("spd")).alias("spd"),
        )
    )
    position = col("place")
    prev_position = col("before")
    next_position = col("after")
    # A message without a position counts as frozen if the previous and next positions are equal.
    is_frozen = when(position.isNull(), prev_position == next_position).otherwise(
        (position == prev_position) | (position == next_position)
    )
    frozen_rows = scan_by_time(
        per_timestamp,
        JOURNEY_KEYS,
        before=previous_non_null("place"),
        after=next_non_null("place"),
    ).filter(is_frozen)
    aggregations = {
        "fixes": (F.sum, position.isNotNull().cast("int")),
        "lat": (F.max, position["lat"]),
        "long": (F.max, position["long"]),
        "max_spd": (F.max, "spd"),
    }
    return (
        find_runs(
            frozen_rows,
            JOURNEY_KEYS,
            starts=position.isNotNull() & ~position.eqNullSafe(prev_position),
            **aggregations,
        )
        .filter(
            (seconds_between("began", "ended") >= min_duration_s)
            & (col("max_spd") > speed_threshold)
        )
        .withColumnsRenamed({"began": "frozen_from", "ended": "frozen_to"})
    )


def odometer_check(events: DataFrame) -> DataFrame:
    """Compare each journey's odometer distance, adjusted for resets, with its GPS track length."""
    per_timestamp = (
        filter_timestamped_events(events)
        .filter(is_event_type("VP"))
        .groupBy("tst", *JOURNEY_KEYS)
        .agg(gps_fix_agg().alias("fix"), F.max("odo").cast("bigint").alias("odo"))
    )
    odo_delta = col("odo") - col("odo_before")
    return (
        scan_by_time(
            per_timestamp,
            JOURNEY_KEYS,
            before=previous_non_null("fix"),
            odo_before=previous_non_null("odo"),
        )
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.sum(when(odo_delta < 0, 0).otherwise(odo_delta)).alias("odo_m"),
            count_if(odo_delta < 0).alias("resets"),
            F.sum(step_m("before", "fix")).alias("track_m"),
        )
        .filter(col("odo_m").isNotNull())
        .withColumn("ratio", try_divide("odo_m", "track_m"))
    )
