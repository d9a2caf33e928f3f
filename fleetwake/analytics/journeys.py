"""Journey-level analytics: summaries, start delays and vehicle utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from fleetwake.analytics.basics import (
    gps_fix_agg,
    fixes,
    is_event_type,
    filter_within_operating_day,
    step_m,
    event_timestamp,
    filter_timestamped_events,
)
from fleetwake.functions.geo import has_valid_coordinates
from fleetwake.functions.times import (
    HOUR_S,
    add_seconds,
    millis_to_date,
    planned_start,
    seconds_between,
    time_bucket,
    utc_date,
)
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.operators.sequences import (
    scan_by_time,
    group_sum,
    ordered_scan,
    previous_non_null,
    row_number,
    running_sum,
)
from fleetwake.schema import JOURNEY_KEYS, LOCAL_ZONE, TRIP_KEYS, VEHICLE_KEYS

_ONE_MICROSECOND = 1e-6


def track_lengths(events: DataFrame, max_gap_s: float | None = None) -> DataFrame:
    """Compute each journey's number of ``fixes`` and total ``distance_m``, excluding implausible steps."""
    steps = scan_by_time(fixes(events), JOURNEY_KEYS, before=previous_non_null("fix"))
    distance_m = F.sum(step_m("before", "fix", max_gap_s))
    return steps.groupBy(*JOURNEY_KEYS).agg(
        count("*").alias("fixes"), distance_m.alias("distance_m")
    )


def journey_summary(events: DataFrame) -> DataFrame:
    """Return one row per journey with its time range, fix count, stops served, distance and peak occupancy."""
    valid_events = filter_timestamped_events(filter_within_operating_day(events))
    totals = valid_events.groupBy(*JOURNEY_KEYS).agg(
        F.min("tst").alias("first_tst"),
        F.max("tst").alias("last_tst"),
        count_distinct(when(is_event_type("ARS", "PDE"), col("stop"))).alias(
            "stops_served"
        ),
        F.max("occu").alias("max_occu"),
    )
    return (
        totals.join(track_lengths(valid_events), list(JOURNEY_KEYS), "left")
        .fillna(0, ["fixes", "distance_m"])
        .withColumn("duration_s", seconds_between("first_tst", "last_tst"))
        .select(
            *JOURNEY_KEYS,
            "first_tst",
            "last_tst",
            "duration_s",
            "fixes",
            "stops_served",
            "distance_m",
            "max_occu",
        )
    )


def double_signed_trips(events: DataFrame) -> DataFrame:
    """Return the journeys of trips that multiple vehicles signed on to. The primary has the most distinct timestamps."""
    journeys = (
        filter_timestamped_events(events)
        .select(*JOURNEY_KEYS, "tst")
        .distinct()
        .groupBy(*JOURNEY_KEYS)
        .agg(
            count("*").alias("message_times"),
            F.min("tst").alias("first"),
            F.max("tst").alias("last"),
        )
    )
    primary = F.min(struct(-col("message_times"), *VEHICLE_KEYS, "first", "last"))
    trips = journeys.groupBy(*TRIP_KEYS).agg(
        count("*").alias("vehicles"), primary.alias("primary")
    )
    overlaps = (col("first") <= col("primary.last")) & (
        col("last") >= col("primary.first")
    )
    return join_group_aggregates(
        journeys, trips.filter(col("vehicles") > 1), TRIP_KEYS
    ).select(
        *JOURNEY_KEYS,
        "vehicles",
        "message_times",
        (
            (col("oper") == col("primary.oper")) & (col("veh") == col("primary.veh"))
        ).alias("is_primary"),
        overlaps.alias("overlaps_primary"),
    )


def start_delays(events: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each journey's planned start timestamp and the delay of its first departure."""
    return (
        filter_timestamped_events(events)
        .groupBy(*JOURNEY_KEYS)
        .agg(F.min(event_timestamp("PDE")).alias("first_departure"))
        .select(
            *JOURNEY_KEYS,
            planned_start("oday", "start", time_zone).alias("planned_start"),
            "first_departure",
        )
        .withColumn("delay_s", seconds_between("planned_start", "first_departure"))
    )


def vehicle_layovers(events: DataFrame) -> DataFrame:
    """Number each vehicle's journeys per day, with the preceding layover and the previous journey's final delay."""
    has_delay = is_event_type("VP") & col("dl").isNotNull()
    journeys = (
        filter_timestamped_events(filter_within_operating_day(events))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min("tst").alias("first_tst"),
            F.max("tst").alias("last_tst"),
            F.max(when(has_delay, struct(-unix_micros("tst"), "dl")))["dl"].alias(
                "first_dl"
            ),
            F.max(when(has_delay, struct("tst", "dl")))["dl"].alias("last_dl"),
        )
    )
    ordered_journeys = ordered_scan(
        journeys,
        [*VEHICLE_KEYS, "oday"],
        ["first_tst", "route", "dir", "start"],
        time_bucket("first_tst", HOUR_S),
        journey_no=row_number(),
        before=previous_non_null(struct("route", "last_dl", "last_tst")),
    )
    return ordered_journeys.select(
        *JOURNEY_KEYS,
        col("journey_no").cast("int"),
        "first_dl",
        col("before.route").alias("previous_route"),
        col("before.last_dl").alias("previous_last_dl"),
        seconds_between("before.last_tst", "first_tst").alias("layover_s"),
    )


def peak_vehicles_in_service(events: DataFrame) -> DataFrame:
    """Count the vehicles used and the peak number concurrently in service, per operator and day.

    Uses two sweep-line passes over journey start and end times. The first merges overlapping journeys to find
    when each vehicle enters and leaves service; the second takes a running sum of those changes per operator.
    """
    operator_day_keys = ["oper", "oday"]
    start_event = struct(F.min("tst").alias("tst"), lit(1).alias("change"))
    end_event = struct(
        add_seconds(F.max("tst"), _ONE_MICROSECOND).alias("tst"),
        lit(-1).alias("change"),
    )
    by_vehicle = (
        filter_timestamped_events(filter_within_operating_day(events))
        .groupBy(*JOURNEY_KEYS)
        .agg(array(start_event, end_event).alias("ends"))
        .select(*operator_day_keys, "veh", inline("ends"))
        .groupBy(*operator_day_keys, "veh", "tst")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("journeys"),
        )
    )
    in_service = col("running") > 0
    was_in_service = col("running") > col("change")
    by_operator = (
        scan_by_time(
            by_vehicle,
            [*operator_day_keys, "veh"],
            running=running_sum("change"),
            moment_no=row_number(),
        )
        .groupBy(*operator_day_keys, "tst")
        .agg(
            F.sum(in_service.cast("int") - was_in_service.cast("int")).alias("change"),
            F.sum("journeys").alias("journeys"),
            count_if(col("moment_no") == 1).alias("vehicles"),
        )
    )
    peak = F.min(struct(-col("in_service"), "tst", "in_service"))
    return (
        scan_by_time(by_operator, operator_day_keys, in_service=running_sum("change"))
        .groupBy(*operator_day_keys)
        .agg(
            F.sum("journeys").alias("journeys"),
            F.sum("vehicles").alias("vehicles"),
            peak["in_service"].alias("peak_vehicles"),
            peak["tst"].alias("peak_at"),
        )
    )


def dead_running(events: DataFrame, max_gap_s: float = 60) -> DataFrame:
    """Compute the metres driven in service and out of service (e.g. depot runs) per operator and UTC date.

    A step between two fixes is in service if any message at its end fix is marked as in service. Steps
    spanning more than ``max_gap_s`` are excluded from both totals.
    """
    per_timestamp = (
        filter_timestamped_events(events, VEHICLE_KEYS)
        .filter(is_event_type("VP") & has_valid_coordinates())
        .groupBy("tst", *VEHICLE_KEYS)
        .agg(
            gps_fix_agg().alias("fix"),
            bool_or(col("journey_type").eqNullSafe("journey")).alias("in_service"),
        )
    )
    driven_m = step_m("before", "fix", max_gap_s)
    return (
        scan_by_time(per_timestamp, VEHICLE_KEYS, before=previous_non_null("fix"))
        .groupBy("oper", utc_date("tst").alias("utc_date"))
        .agg(
            F.sum(when(col("in_service"), driven_m).otherwise(0.0)).alias("service_m"),
            F.sum(when(col("in_service"), 0.0).otherwise(driven_m)).alias("dead_m"),
        )
        .withColumn(
            "dead_share", try_divide("dead_m", col("service_m") + col("dead_m"))
        )
    )


def sample_journeys_by_route(
    events: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of exactly ``1 / downsample_factor`` of each route's journeys, rounded up.

    Journeys are ranked by a hash of their key and the seed, so the sample does not depend on row order.
    """
    journeys = (
        filter_timestamped_events(events)
        .groupBy(*JOURNEY_KEYS)
        .agg(count("*").alias("row_count"))
        .withColumn("lot", xxhash64(lit(seed), *JOURNEY_KEYS))
    )
    ranked = ordered_scan(
        journeys,
        ["route"],
        ["lot", *JOURNEY_KEYS],
        shiftright("lot", 54),
        place=row_number(),
        total=group_sum(lit(1)),
    )
    sampled = ranked.filter((col("place") - 1) * downsample_factor < col("total"))
    return sampled.select(
        *JOURNEY_KEYS, "row_count", col("total").alias("route_journeys")
    )


def filter_by_journeys(raw: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return the timestamped raw rows that belong to the given journeys, unchanged."""
    target_journeys = broadcast_if_small(
        journeys.select(*JOURNEY_KEYS).withColumnRenamed("oday", "_day")
    )
    raw_with_day = filter_timestamped_events(raw).withColumn(
        "_day", millis_to_date("oday")
    )
    return raw_with_day.join(
        target_journeys, target_journeys.columns, "left_semi"
    ).select(raw.columns)
