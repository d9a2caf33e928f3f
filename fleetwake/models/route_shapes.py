"""Infer the typical path of each route and direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    percentile_approx,
    sequence,
    when,
)

from fleetwake.analytics.basics import fixes, filter_within_operating_day, step_m
from fleetwake.functions.geo import distance_m, place
from fleetwake.operators.sequences import (
    scan_by_time,
    group_sum,
    previous_non_null,
    running_sum,
)
from fleetwake.schema import JOURNEY_KEYS, LINE_KEYS
from fleetwake.workspace import materialize


def infer_route_shapes(events: DataFrame, points: int = 51) -> DataFrame:
    """Return a polyline of evenly spaced ``points`` per route and direction, with the distance ``along_m`` from its start.

    Every track is resampled at the same fractions of its own length, which makes slow and fast journeys
    comparable. Each shape point is the median of those samples, so it is robust to a minority of detours,
    partial runs and GPS outliers. ``spread_m`` measures the dispersion of the samples at that point.
    """
    steps = (
        scan_by_time(
            fixes(filter_within_operating_day(events)),
            JOURNEY_KEYS,
            before=previous_non_null("fix"),
        )
        .select(
            *JOURNEY_KEYS,
            "tst",
            "before",
            "fix",
            (step_m("before", "fix") * 100).cast("bigint").alias("step_cm"),
        )
        .filter(col("step_cm") > 0)
    )
    cumulative_steps = scan_by_time(
        materialize(steps, "steps"),
        JOURNEY_KEYS,
        end_cm=running_sum("step_cm"),
        total_cm=group_sum("step_cm"),
    )

    # Each step covers the sample points in (start, end]; the first step also covers point 0.
    start_cm = col("end_cm") - col("step_cm")
    spacing_cm = col("total_cm") / (points - 1)
    first_idx = when(start_cm == 0, 0).otherwise(
        floor(start_cm * (points - 1) / col("total_cm")) + 1
    )
    last_idx = floor(col("end_cm") * (points - 1) / col("total_cm"))
    step_fraction = (col("index") * spacing_cm - start_cm) / col("step_cm")

    def quartiles(coordinate: str) -> Column:
        interpolated = (
            col("before")[coordinate]
            + (col("fix")[coordinate] - col("before")[coordinate]) * step_fraction
        )
        return percentile_approx(interpolated, [0.25, 0.5, 0.75], 1000).alias(
            coordinate
        )

    q1, median, q3 = (place(col("lat")[i], col("long")[i]) for i in range(3))
    window = Window.partitionBy(*LINE_KEYS).orderBy("point_no")
    return (
        cumulative_steps.withColumn(
            "index", explode(when(first_idx <= last_idx, sequence(first_idx, last_idx)))
        )
        .groupBy(*LINE_KEYS, (col("index") + 1).cast("int").alias("point_no"))
        .agg(quartiles("lat"), quartiles("long"), count("*").alias("journeys"))
        .withColumns({"place": median, "spread_m": distance_m(q1, q3)})
        .withColumn(
            "step_m", coalesce(distance_m(lag("place").over(window), "place"), lit(0.0))
        )
        .select(
            *LINE_KEYS,
            "point_no",
            "place.*",
            F.sum("step_m").over(window).alias("along_m"),
            "journeys",
            "spread_m",
        )
    )
