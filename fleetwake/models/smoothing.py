"""Smooth vehicle tracks by combining noisy GPS fixes with dead reckoning.

Speed, heading and odometer give the displacement between two messages, which is precise over seconds but
accumulates drift. GPS fixes do not drift, but have noise and large outliers. Each nearby fix is therefore
projected along the dead-reckoned path to the target timestamp. The resulting estimates are combined with
an inverse-variance weighted mean, excluding outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    explode,
    get,
    lag,
    lit,
    pi,
    pmod,
    radians,
    sequence,
    shiftright,
    sin,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    gps_fix_agg,
    is_event_type,
    filter_timestamped_events,
)
from fleetwake.functions.geo import METRES_PER_DEGREE, distance_m, place
from fleetwake.functions.times import HOUR_S, add_seconds, seconds_between, time_bucket
from fleetwake.operators.joins import sealed
from fleetwake.schema import VEHICLE_KEYS

# Typical GPS fix error, and the distance from the median beyond which an estimate is an outlier.
_FIX_ERROR_M = 5.0
_OUTLIER_M = 25.0
# Dead-reckoning error as a fraction of step length: the straight-line base rate, and the extra per radian of turn.
_STRAIGHT_ERROR, _TURN_ERROR = 0.03, 0.3


def smooth_tracks(
    events: DataFrame, tolerance_s: int = 45, neighbours: int = 4
) -> DataFrame:
    """Estimate ``lat`` and ``long`` for each position message of each vehicle.

    Uses up to ``neighbours`` messages on either side within ``tolerance_s``, so a message without a fix also
    gets a position if any of those has one. ``shift_m`` is the distance from the original fix to the estimate.
    """
    readings = (
        filter_timestamped_events(events, VEHICLE_KEYS)
        .filter(is_event_type("VP"))
        .groupBy("tst", *VEHICLE_KEYS)
        .agg(
            gps_fix_agg().alias("fix"),
            F.max(when(col("spd").between(0, MAX_SPEED_M_S), col("spd"))).alias("spd"),
            radians(F.max(when(col("hdg").between(0, 359), col("hdg")))).alias(
                "heading"
            ),
            F.max("odo").cast("double").alias("odo"),
        )
    )
    # Smooth each hour independently. Partitions overlap to include messages near the boundaries and their predecessors.
    hours = sequence(
        *(
            time_bucket(add_seconds("tst", margin), HOUR_S)
            for margin in (-tolerance_s, 2 * tolerance_s)
        )
    )
    window = Window.partitionBy(*VEHICLE_KEYS, "hour").orderBy("tst")
    dead_reckoned = _dead_reckon(
        readings.withColumn("hour", explode(hours)), window, tolerance_s
    )

    long_per_m = (1 / METRES_PER_DEGREE / cos(radians("fix.lat"))).alias("long_per_m")
    is_anchor = col("fix").isNotNull() & ~col("frozen")
    anchor = when(is_anchor, struct("fix.*", "north_m", "east_m", "doubt", long_per_m))
    nearby_anchors = {
        f"near_{i}": lag("anchor", neighbours - i).over(window)
        for i in range(2 * neighbours + 1)
    }
    return (
        dead_reckoned.withColumn("anchor", anchor)
        .withColumns(nearby_anchors)
        .filter(col("hour") == time_bucket("tst", HOUR_S))
        .withColumns(
            {
                name: _estimate_from_anchor(col(name), tolerance_s)
                for name in nearby_anchors
            }
        )
        .select(*VEHICLE_KEYS, "tst", "fix", *nearby_anchors)
        .transform(_combine_estimates, list(nearby_anchors))
        .select(
            *VEHICLE_KEYS,
            "tst",
            "estimate.*",
            distance_m("fix", "estimate").alias("shift_m"),
            "fixes_used",
        )
    )


def _dead_reckon(readings: DataFrame, window: WindowSpec, max_step_s: int) -> DataFrame:
    """Add cumulative displacement (``north_m``, ``east_m``), its error variance (``doubt``) and a ``frozen`` fix flag."""
    lag_cols = {
        f"{name}_before": lag(name).over(window)
        for name in ("tst", "fix", "spd", "heading", "odo")
    }
    step_s = seconds_between("tst_before", "tst")
    speed_dist_m = (
        coalesce((col("spd") + col("spd_before")) / 2, "spd", "spd_before") * step_s
    )
    odometer_dist_m = col("odo") - col("odo_before")
    # Prefer the odometer, which is more precise, unless it was reset or is stuck.
    is_odometer_valid = (odometer_dist_m >= 0) & (
        F.abs(odometer_dist_m - speed_dist_m) <= 0.5 * speed_dist_m + 2 * step_s
    )
    length_m = when(
        step_s <= max_step_s,
        when(is_odometer_valid, odometer_dist_m).otherwise(speed_dist_m),
    )
    turn = pmod(col("heading") - col("heading_before") + pi(), 2 * pi()) - pi()
    steps = readings.withColumns(lag_cols).withColumns(
        {"length_m": length_m, "turn": turn}
    )

    length_m = col("length_m")
    course = coalesce(
        col("heading_before") + col("turn") / 2, "heading", "heading_before"
    )
    error_m = when(course.isNull(), length_m).otherwise(
        length_m * (_STRAIGHT_ERROR + _TURN_ERROR * coalesce(F.abs("turn"), lit(0.5)))
    )
    is_fix_unchanged = (col("fix.lat") == col("fix_before.lat")) & (
        col("fix.long") == col("fix_before.long")
    )

    def cumulative_sum(value: Column, default: Column) -> Column:
        return F.sum(coalesce(value, default)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return steps.withColumns(
        {
            "north_m": cumulative_sum(length_m * cos(course), lit(0.0)),
            "east_m": cumulative_sum(length_m * sin(course), lit(0.0)),
            "doubt": cumulative_sum(
                error_m**2, lit(float(MAX_SPEED_M_S * max_step_s) ** 2)
            ),
            "frozen": coalesce(
                is_fix_unchanged & (length_m > _FIX_ERROR_M), lit(False)
            ),
        }
    )


def _estimate_from_anchor(anchor: Column, tolerance_s: int) -> Column:
    """Estimate the row's position and ``variance`` from a nearby fix; null if the fix is beyond ``tolerance_s``."""
    north_m, east_m, drift_variance = (
        col(name) - anchor[name] for name in ("north_m", "east_m", "doubt")
    )
    estimate = struct(
        (anchor["lat"] + north_m * (1 / METRES_PER_DEGREE)).alias("lat"),
        (anchor["long"] + east_m * anchor["long_per_m"]).alias("long"),
        (_FIX_ERROR_M**2 + F.abs(drift_variance)).alias("variance"),
    )
    return when(
        anchor["tst"].between(
            add_seconds("tst", -tolerance_s), add_seconds("tst", tolerance_s)
        ),
        estimate,
    )


def _combine_estimates(rows: DataFrame, opinions: list[str]) -> DataFrame:
    """Add ``estimate``, the weighted mean of the position columns named in ``opinions``.

    Positions far from the median are excluded. Falls back to the row's own fix, or null, if none is usable.
    """

    def median(axis: str) -> Column:
        values = sort_array(array(*(f"{name}.{axis}" for name in opinions)), asc=False)
        return get(
            values,
            shiftright(sum(col(name).isNotNull().cast("int") for name in opinions), 1),
        )

    def weight(name: str) -> Column:
        delta_lat, delta_long = (
            col(f"{name}.{axis}") - col(f"median_{axis}") for axis in ("lat", "long")
        )
        deviation_m = METRES_PER_DEGREE * sqrt(
            delta_lat**2 + (delta_long * cos(radians("median_lat"))) ** 2
        )
        variance = col(f"{name}.variance")
        return when(deviation_m <= _OUTLIER_M + sqrt(variance), 1 / variance).otherwise(
            0.0
        )

    weights = [col(f"{name}_weight") for name in opinions]

    def weighted_mean(axis: str) -> Column:
        terms = (
            coalesce(col(f"{name}.{axis}") * w, lit(0.0))
            for name, w in zip(opinions, weights)
        )
        return coalesce(try_divide(sum(terms), sum(weights)), f"fix.{axis}")

    return (
        sealed(rows)
        .withColumns({f"median_{axis}": median(axis) for axis in ("lat", "long")})
        .transform(sealed)
        .withColumns({f"{name}_weight": weight(name) for name in opinions})
        .transform(sealed)
        .withColumn("estimate", place(weighted_mean("lat"), weighted_mean("long")))
        .withColumn("fixes_used", sum((w > 0).cast("int") for w in weights))
    )
