"""Time-series analytics for journey tracks: fixed-interval resampling and standstill detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from fleetwake.analytics.basics import fixes, is_event_type, filter_timestamped_events
from fleetwake.functions.times import (
    micros_between,
    seconds_between,
    time_bucket_start,
    time_bucket,
)
from fleetwake.functions.values import finite_or_null, holds
from fleetwake.operators.runs import find_runs
from fleetwake.operators.sequences import scan_by_time, next_non_null, previous_non_null
from fleetwake.schema import JOURNEY_KEYS


def resample_tracks(
    events: DataFrame, every_s: int = 15, max_gap_s: float = 60
) -> DataFrame:
    """Interpolate each journey's position at multiples of ``every_s``, skipping gaps longer than ``max_gap_s``."""
    # Each fix generates the ticks after the previous fix, up to and including its own timestamp.
    last_tick = time_bucket("tst", every_s)
    first_tick = when(
        seconds_between("before.tst", "tst") <= max_gap_s,
        time_bucket("before.tst", every_s) + 1,
    ).when(time_bucket_start("tst", every_s) == col("tst"), last_tick)
    is_interpolated = col("tick") != col("tst")
    fraction = micros_between("before.tst", "tick") / micros_between(
        "before.tst", "tst"
    )

    def interpolate(axis: str) -> Column:
        previous = col("before")[axis]
        current = col("fix")[axis]
        return (
            when(is_interpolated, previous + (current - previous) * fraction)
            .otherwise(current)
            .alias(axis)
        )

    return (
        scan_by_time(fixes(events), JOURNEY_KEYS, before=previous_non_null("fix"))
        .withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("tick", timestamp_seconds(col("tick") * every_s))
        .select(
            *JOURNEY_KEYS,
            "tick",
            interpolate("lat"),
            interpolate("long"),
            is_interpolated.alias("interpolated"),
        )
    )


def standstill_episodes(
    events: DataFrame,
    speed_threshold: float = 0.5,
    max_gap_s: float = 30,
    min_duration_s: float = 20,
) -> DataFrame:
    """Find the periods when a journey was stationary. ``at_stop`` distinguishes stop visits from other delays."""
    speed = F.max(when(is_event_type("VP"), finite_or_null("spd")))
    states = (
        filter_timestamped_events(events)
        .groupBy(*JOURNEY_KEYS, "tst")
        .agg(
            ((speed >= 0) & (speed < speed_threshold)).alias("still"),
            bool_or(col("stop").isNotNull() | holds("drst")).alias("at_stop"),
        )
    )
    reading = when(col("still").isNotNull(), struct("tst", "still"))
    # A speed reading is compared with the previous one; other events use the readings before and after them.
    current_or_next = coalesce(reading, "after")
    gap_s = seconds_between("before.tst", current_or_next["tst"])
    continues_episode = holds(
        col("before.still") & current_or_next["still"] & (gap_s <= max_gap_s)
    )
    stationary = scan_by_time(
        states,
        JOURNEY_KEYS,
        before=previous_non_null(reading),
        after=next_non_null(reading),
    ).filter(col("still") | continues_episode)
    return (
        find_runs(
            stationary,
            JOURNEY_KEYS,
            starts=~continues_episode,
            at_stop=(F.max, "at_stop"),
        )
        .select(
            *JOURNEY_KEYS,
            "began",
            "ended",
            seconds_between("began", "ended").alias("duration_s"),
            "at_stop",
        )
        .filter(col("duration_s") >= min_duration_s)
    )
