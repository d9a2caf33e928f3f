"""Passenger-facing service metrics: run times, headways, punctuality, occupancy and stop patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetwake.analytics.basics import (
    MAX_RIDE_S,
    hops,
    is_event_type,
    filter_within_operating_day,
    filter_timestamped_events,
    visits,
)
from fleetwake.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    add_seconds,
    micros_between,
    seconds_between,
    time_bucket,
)
from fleetwake.functions.values import floor_div
from fleetwake.operators.joins import salted_join, join_group_aggregates, sealed
from fleetwake.operators.quantiles import (
    excess_over_percentile,
    percentile,
    rank_values,
    value_count,
)
from fleetwake.operators.sequences import (
    scan_by_order,
    scan_by_time,
    next_non_null,
    group_sum,
    ordered_scan,
    previous_non_null,
    row_number,
)
from fleetwake.operators.transforms import has_valid_values
from fleetwake.schema import JOURNEY_KEYS, LINE_KEYS
from fleetwake.workspace import materialize

_STOP_VISIT_KEYS = (*JOURNEY_KEYS, "stop")


def link_run_times(events: DataFrame) -> DataFrame:
    """Compute run times between consecutive stops of each route, and the time lost above the 10th percentile."""
    keys = [*LINE_KEYS, "from_stop", "to_stop"]
    return (
        rank_values(hops(events), keys, "run_s", step=300)
        .groupBy(*keys)
        .agg(
            value_count().alias("hops"),
            percentile(0.1).alias("p10_s"),
            percentile(0.5).alias("median_s"),
            percentile(0.9).alias("p90_s"),
            excess_over_percentile(0.1).alias("lost_s"),
        )
    )


def stop_pair_travel_times(
    events: DataFrame, max_ride_s: int = MAX_RIDE_S, calls_per_lane: int = 200
) -> DataFrame:
    """Compute observed ride times for every pair of stops connected by a journey.

    Each departure is joined only to its journey's arrivals in the two time buckets where a ride can end. A journey
    visits a stop once, so it never produces more rides than the result has rows, and the join is salted to spread
    journeys with many visits across tasks. Identical rides are pre-aggregated, and all metrics use those counts.
    """
    visit_times = materialize(visits(events).drop("dwell_s"), "calls")
    buckets = array(
        time_bucket("departure", max_ride_s),
        time_bucket(add_seconds("departure", max_ride_s), max_ride_s),
    )
    departures = visit_times.select(
        *JOURNEY_KEYS,
        col("stop").alias("from_stop"),
        "departure",
        explode(buckets).alias("slot"),
    )
    arrivals = visit_times.select(
        *JOURNEY_KEYS,
        col("stop").alias("to_stop"),
        "arrival",
        time_bucket("arrival", max_ride_s).alias("slot"),
    )
    pair_keys = ["from_stop", "to_stop"]
    rides = (
        salted_join(departures, arrivals, [*JOURNEY_KEYS, "slot"], calls_per_lane)
        .withColumn("ride_s", seconds_between("departure", "arrival"))
        .filter(
            (col("from_stop") != col("to_stop"))
            & (col("ride_s") > 0)
            & (col("ride_s") <= max_ride_s)
        )
        .groupBy(*pair_keys, "route", "ride_s")
        .count()
    )
    rides = materialize(rides, "rides")
    ride_time_stats = (
        rank_values(rides, pair_keys, "ride_s", step=300, copies="count")
        .groupBy(*pair_keys)
        .agg(
            F.min("value").alias("min_s"),
            percentile(0.5).alias("median_s"),
            percentile(0.95).alias("p95_s"),
        )
    )
    counts = rides.groupBy(*pair_keys).agg(
        F.sum("count").alias("rides"), count_distinct("route").alias("routes")
    )
    return counts.join(ride_time_stats, pair_keys)


def route_time_profile(
    events: DataFrame, section_m: int = 100, max_step_s: float = 30
) -> DataFrame:
    """Compute mean seconds per journey with doors open, stopped with doors closed, and driving, by route section.

    The interval between two odometer readings is attributed to the section of the first. Journeys whose odometer
    ever decreases cannot be located along the route and are excluded.
    """
    readings = (
        filter_timestamped_events(filter_within_operating_day(events))
        .filter(is_event_type("VP"))
        .groupBy(*JOURNEY_KEYS, "tst")
        .agg(
            F.max("odo").cast("bigint").alias("odo"),
            bool_or("drst").alias("doors_open"),
        )
        .dropna(subset="odo")
    )
    step_us = micros_between("tst", "onward.tst")
    step_us = when(step_us <= max_step_s * MICROS_PER_SECOND, step_us)
    state = when(col("doors_open"), "doors_s").when(
        col("odo") == col("onward.odo"), "held_s"
    )
    state_conditions = {
        name: state.otherwise("driving_s") == name
        for name in ("doors_s", "held_s", "driving_s")
    }
    sections = sealed(
        scan_by_time(readings, JOURNEY_KEYS, onward=next_non_null(struct("tst", "odo")))
        .groupBy(
            *JOURNEY_KEYS,
            (floor_div(col("odo"), section_m) * section_m).alias("section_m"),
        )
        .agg(
            count(step_us).alias("steps"),
            bool_or(col("onward.odo") < col("odo")).alias("backwards"),
            *(
                F.sum(when(condition, step_us)).alias(name)
                for name, condition in state_conditions.items()
            ),
        )
    )
    means = (
        (zeroifnull(F.sum(name)) / MICROS_PER_SECOND / count("*")).alias(name)
        for name in state_conditions
    )
    return (
        sections.filter(col("steps") > 0)
        .join(
            sections.filter("backwards").select(*JOURNEY_KEYS),
            list(JOURNEY_KEYS),
            "left_anti",
        )
        .groupBy(*LINE_KEYS, "section_m")
        .agg(count("*").alias("journeys"), *means)
    )


def daily_route_summary(events: DataFrame, late_below_dl: int = -180) -> DataFrame:
    """Count rows, journeys, visits and journeys whose latest reading is late, per operating day and route.

    Rows are aggregated by stop, then by journey, then by route, so all four metrics come from a single scan.
    """
    in_journey = has_valid_values(events, [*JOURNEY_KEYS, "tst"])
    reading = when(
        in_journey & is_event_type("VP") & col("dl").isNotNull(), struct("tst", "dl")
    )
    return (
        events.groupBy(
            *JOURNEY_KEYS,
            when(in_journey & is_event_type("ARS", "PDE"), col("stop")).alias(
                "visited"
            ),
        )
        .agg(
            count("*").alias("rows"),
            bool_or(in_journey).alias("real"),
            F.max(reading).alias("latest"),
        )
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            bool_or("real").alias("real"),
            count("visited").alias("visits"),
            F.max("latest").alias("latest"),
        )
        .groupBy("oday", "route")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if("real").alias("journeys"),
            F.sum("visits").alias("visits"),
            count_if(col("latest.dl") < late_below_dl).alias("late_journeys"),
        )
    )


def stop_headways(events: DataFrame, bunched_s: float = 120) -> DataFrame:
    """Compute each route's headways at each stop, and the mean wait for a passenger arriving at a random time."""
    keys = ["oday", *LINE_KEYS, "stop"]
    arrival_counts = (
        filter_timestamped_events(events, _STOP_VISIT_KEYS)
        .filter(is_event_type("ARS"))
        .groupBy(*_STOP_VISIT_KEYS)
        .agg(F.min("tst").alias("tst"))
        .groupBy(*keys, "tst")
        .agg(count("*").alias("arrivals"))
    )
    # Simultaneous arrivals produce zero-length headways, which are counted but do not affect the sums.
    gap_s = coalesce(seconds_between("before", "tst"), lit(0.0))
    headway_count = F.sum("arrivals") - 1
    return (
        scan_by_time(arrival_counts, keys, before=previous_non_null("tst"))
        .groupBy(*keys)
        .agg(
            headway_count.alias("headways"),
            try_divide(F.sum(gap_s), headway_count).alias("mean_s"),
            F.max(gap_s).alias("max_s"),
            (headway_count - count_if(gap_s > bunched_s)).alias("bunched"),
            try_divide(F.sum(gap_s * gap_s), 2 * F.sum(gap_s)).alias("mean_wait_s"),
        )
        .filter(col("headways") > 0)
    )


def route_punctuality(
    events: DataFrame, early_s: int = 60, late_s: int = 180, max_abs_delay_s: int = 3600
) -> DataFrame:
    """Count early, on-time and late stop departures by operator, route and day, with rollup subtotals."""
    delay_s = col("delay_s")
    departures = (
        filter_timestamped_events(events, [*_STOP_VISIT_KEYS, "dl"])
        .filter(is_event_type("PDE"))
        .withColumn("delay_s", -col("dl").cast("bigint"))
        .groupBy(*_STOP_VISIT_KEYS)
        .agg(F.max(struct("tst", "delay_s"))["delay_s"].alias("delay_s"))
        .filter(F.abs(delay_s) <= max_abs_delay_s)
    )
    keys = ["oper", "route", "oday"]
    return (
        departures.rollup(*keys)
        .agg(
            lit(["day", "route", "operator", "all"])[bit_count(grouping_id())].alias(
                "level"
            ),
            count("*").alias("departures"),
            count_if(delay_s < -early_s).alias("early"),
            count_if(delay_s.between(-early_s, late_s)).alias("on_time"),
            count_if(delay_s > late_s).alias("late"),
            avg(delay_s).alias("mean_delay_s"),
        )
        .select(
            "level", *keys, "departures", "early", "on_time", "late", "mean_delay_s"
        )
    )


def traffic_light_requests(events: DataFrame, within_s: float = 60) -> DataFrame:
    """Summarize traffic light priority requests, responses and response times per route and direction.

    A response (TLA) is matched to the journey's latest preceding request (TLR), if at most ``within_s`` apart.
    """
    signals = (
        filter_timestamped_events(events)
        .filter(is_event_type("TLR", "TLA"))
        .select(*JOURNEY_KEYS, "tst", is_event_type("TLA").alias("is_answer"))
    )
    order_cols = ["tst", "is_answer"]
    wait_s = seconds_between("tst", "next.tst")
    response_s = when(col("next.is_answer") & (wait_s <= within_s), wait_s)
    return (
        ordered_scan(
            signals.distinct(),
            JOURNEY_KEYS,
            order_cols,
            time_bucket("tst", HOUR_S),
            next=next_non_null(struct(*order_cols)),
        )
        .filter(~col("is_answer"))
        .groupBy(*LINE_KEYS)
        .agg(
            count("*").alias("requests"),
            count(response_s).alias("answered"),
            avg(response_s).alias("mean_answer_s"),
            F.max(response_s).alias("max_answer_s"),
        )
    )


def occupancy_profile(events: DataFrame, crowded_threshold: int = 80) -> DataFrame:
    """Summarize occupancy at departure from each stop of a route, and flag the stop with the highest mean."""
    stops = (
        filter_timestamped_events(events, _STOP_VISIT_KEYS)
        .filter(is_event_type("PDE") & col("occu").between(0, 100))
        .groupBy(*_STOP_VISIT_KEYS)
        .agg(F.max("occu").alias("load"))
        .groupBy(*LINE_KEYS, "stop")
        .agg(
            count("*").alias("departures"),
            avg("load").alias("mean_occu"),
            F.max("load").alias("max_occu"),
            avg((col("load") >= crowded_threshold).cast("int")).alias("crowded_share"),
        )
    )
    peaks = stops.groupBy(*LINE_KEYS).agg(
        F.min(struct(-col("mean_occu"), "stop"))["stop"].alias("peak")
    )
    return join_group_aggregates(stops, peaks, LINE_KEYS).select(
        *stops.columns, (col("stop") == col("peak")).alias("is_peak")
    )


def route_stop_patterns(events: DataFrame) -> DataFrame:
    """Return the stop sequences of each route and direction, ranked from most to least frequent."""
    ordered_stops = sort_array(collect_list(struct("tst", "stop")))["stop"].cast(
        "array<string>"
    )
    patterns = (
        filter_timestamped_events(events, _STOP_VISIT_KEYS)
        .filter(is_event_type("ARS", "PDE", "PAS"))
        .groupBy(*_STOP_VISIT_KEYS)
        .agg(F.min("tst").alias("tst"))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            array_join(ordered_stops, ">").alias("pattern"),
            count("*").cast("int").alias("stops"),
        )
        .groupBy(*LINE_KEYS, "pattern", "stops")
        .agg(count("*").alias("journeys"))
        .withColumns({"rarity": -col("journeys"), "shortness": -col("stops")})
    )
    ranked = scan_by_order(
        patterns,
        LINE_KEYS,
        ["rarity", "shortness", "pattern"],
        pattern_rank=row_number(),
        total=group_sum("journeys"),
    )
    share = (col("journeys") / col("total")).alias("share")
    return ranked.select(
        *LINE_KEYS,
        "pattern",
        "stops",
        "journeys",
        share,
        col("pattern_rank").cast("int"),
    )
