"""Detect journeys that are outliers for their route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    gps_fix_agg,
    is_within_operating_day,
    is_event_type,
    filter_timestamped_events,
)
from fleetwake.analytics.journeys import track_lengths
from fleetwake.functions.geo import grid_cell, has_valid_coordinates
from fleetwake.functions.times import DAY_S, seconds_between
from fleetwake.functions.values import holds
from fleetwake.operators.joins import join_group_aggregates, sealed
from fleetwake.operators.sequences import scan_by_order, row_number
from fleetwake.schema import JOURNEY_KEYS, LINE_KEYS
from fleetwake.workspace import materialize

# Per-journey measures, each with a lower bound on its spread. Without that bound, a negligible
# deviation would score as an outlier on a route whose journeys have almost no variance.
MEASURES = {
    "off_path_share": 0.1,
    "distance_m": 100.0,
    "duration_s": 60.0,
    "mean_delay_s": 60.0,
    "unlocated_share": 0.1,
    "bad_speed_share": 0.05,
    "wrong_clock_share": 0.05,
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def journey_measures(events: DataFrame) -> DataFrame:
    """Compute the ``MEASURES`` for each journey. A journey with no position messages has an ``unlocated_share`` of 1."""
    is_position = is_event_type("VP")
    valid_tst = when(is_within_operating_day(), col("tst"))
    # One row per journey and position timestamp, plus one row with a null timestamp for all its other messages.
    samples = (
        filter_timestamped_events(events)
        .groupBy(*JOURNEY_KEYS, when(is_position, col("tst")).alias("tst"))
        .agg(
            gps_fix_agg().alias("fix"),
            F.max(when(is_position, col("dl"))).alias("dl"),
            bool_or(
                when(is_position, holds(col("spd").between(0, MAX_SPEED_M_S)))
            ).alias("credible"),
        )
    )
    samples = materialize(samples, "instants")

    def share_where(condition: Column) -> Column:
        return avg(when(col("tst").isNotNull(), condition.cast("int")))

    sensor_stats = samples.groupBy(*JOURNEY_KEYS).agg(
        seconds_between(F.min(valid_tst), F.max(valid_tst)).alias("duration_s"),
        (-avg("dl")).alias("mean_delay_s"),
        coalesce(share_where(col("fix").isNull()), lit(1.0)).alias("unlocated_share"),
        share_where(~col("credible")).alias("bad_speed_share"),
        share_where(valid_tst.isNull()).alias("wrong_clock_share"),
    )
    positions = samples.select(*JOURNEY_KEYS, "fix.*", lit("VP").alias("event_type"))
    # A gap of more than a day indicates a clock reset, so it does not count towards the distance driven.
    joined = sensor_stats.join(
        track_lengths(positions, max_gap_s=DAY_S), list(JOURNEY_KEYS), "left"
    )
    return joined.join(_off_path_shares(positions), list(JOURNEY_KEYS), "left").select(
        *JOURNEY_KEYS, *MEASURES
    )


def rank_journey_outliers(events: DataFrame) -> DataFrame:
    """Return each journey's measures and outlier ``score``, with ``unusual_rank`` 1 for the highest score.

    The score is the largest absolute robust z-score of any measure, relative to the same route and direction.
    ``reason`` names that measure. The z-scores use the median and interquartile range, which are robust to outliers.
    """
    measures = materialize(journey_measures(events), "journey-measures")
    line_stats = measures.groupBy(*LINE_KEYS).agg(
        count("*").alias("peers"),
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"usual_{name}")
            for name in MEASURES
        ),
    )

    def robust_z_score(name: str, min_spread: float) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[i] for i in range(3))
        spread = greatest((q3 - q1) / _NORMAL_IQR, lit(min_spread))
        return struct(
            (F.abs(col(name) - median) / spread).alias("score"),
            lit(name).alias("reason"),
        )

    scored = (
        join_group_aggregates(measures, line_stats, LINE_KEYS)
        .withColumn(
            "worst",
            greatest(
                *(
                    robust_z_score(name, min_spread)
                    for name, min_spread in MEASURES.items()
                )
            ),
        )
        .select(
            *JOURNEY_KEYS,
            "worst.*",
            (-col("worst.score")).alias("usualness"),
            "peers",
            *MEASURES,
        )
    )
    ranked = scan_by_order(
        scored, [], ["usualness", *JOURNEY_KEYS], unusual_rank=row_number()
    )
    return ranked.select(
        *JOURNEY_KEYS, "unusual_rank", "score", "reason", "peers", *MEASURES
    )


def _off_path_shares(positions: DataFrame, rarity_threshold: float = 0.2) -> DataFrame:
    """Compute the share of each journey's grid cells that few other journeys on its route and direction visit."""
    journey_cells = sealed(
        positions.filter(has_valid_coordinates())
        .select(*JOURNEY_KEYS, *grid_cell(1000, 2000))
        .distinct()
    )
    cell_keys = [*LINE_KEYS, "cell_lat", "cell_long"]
    cell_counts = journey_cells.groupBy(*cell_keys).agg(
        (count("*") - 1).alias("others")
    )
    max_counts = cell_counts.groupBy(*LINE_KEYS).agg(F.max("others").alias("most"))
    is_rare = col("others") < rarity_threshold * col("most")
    return (
        join_group_aggregates(
            journey_cells,
            join_group_aggregates(cell_counts, max_counts, LINE_KEYS),
            cell_keys,
        )
        .groupBy(*JOURNEY_KEYS)
        .agg(avg(is_rare.cast("int")).alias("off_path_share"))
    )
