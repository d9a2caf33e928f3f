"""Approximate aggregates using fixed-size sketches, which need a single pass and minimal shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    is_event_type,
    filter_timestamped_events,
    vehicle_id,
)
from fleetwake.functions.times import utc_hour
from fleetwake.operators.transforms import require_keys
from fleetwake.schema import LINE_KEYS


def active_counts(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct message and vehicle counts per route and day, per route, and overall.

    HyperLogLog sketches are built per route and day, then merged for the rollup to avoid rescanning the
    input. The default precision has a standard error below 1%.
    """
    id_exprs = {
        "messages": when(col("uuid").isNotNull(), xxhash64("uuid")),
        "vehicles": vehicle_id(),
    }
    keys = ["route", "oday"]
    return (
        require_keys(events, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(expr, precision).alias(name)
                for name, expr in id_exprs.items()
            ),
        )
        .rollup(*keys)
        .agg(
            lit(["day", "route", "all"])[bit_count(grouping_id())].alias("level"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_exprs
            ),
        )
        .select("level", *keys, "row_count", *id_exprs)
    )


def speed_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate speed percentiles per route, direction and UTC hour, with a rank error of at most ``1 / accuracy``."""
    percents = (15, 50, 85)
    estimates = percentile_approx(
        "spd", [percent / 100 for percent in percents], accuracy
    )
    return (
        filter_timestamped_events(events, LINE_KEYS)
        .filter(is_event_type("VP") & col("spd").between(0, MAX_SPEED_M_S))
        .groupBy(*LINE_KEYS, utc_hour("tst").alias("utc_hour"))
        .agg(
            count("*").alias("samples"),
            *(estimates[i].alias(f"p{p}_spd") for i, p in enumerate(percents)),
        )
    )
