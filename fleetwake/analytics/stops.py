"""Stop-level analytics: visits, door activity, dwell times and stop locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct, when

from fleetwake.analytics.basics import (
    dwells,
    fixes,
    is_event_type,
    event_timestamp,
    filter_timestamped_events,
    visits,
)
from fleetwake.functions.geo import (
    ecef_cell,
    ecef_cells_within_radius,
    distance_m,
    has_valid_coordinates,
    place,
)
from fleetwake.functions.times import HOUR_S, local_hour, seconds_between, time_bucket
from fleetwake.operators.asof import asof_join
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.operators.quantiles import (
    mean,
    compute_medians,
    percentile,
    rank_values,
    value_count,
)
from fleetwake.operators.sequences import (
    next_non_null,
    ordered_scan,
    previous_non_null,
    row_number,
)
from fleetwake.schema import JOURNEY_KEYS, LOCAL_ZONE, VEHICLE_KEYS
from fleetwake.workspace import materialize

# Width in degrees (about ten metres) of the coordinate bucket that one task ranks when computing a median.
COORDINATE_STEP = 1e-4


def stop_visits(events: DataFrame) -> DataFrame:
    """Return each journey's stop visits, numbered in order, with arrival, door and departure times."""
    visit_times = visits(events, with_doors=True).withColumn(
        "at", coalesce("arrival", "departure")
    )
    numbered = ordered_scan(
        visit_times,
        JOURNEY_KEYS,
        ["at", "stop"],
        time_bucket("at", HOUR_S),
        visit_no=row_number(),
    )
    time_cols = ["arrival", "doors_opened", "doors_closed", "departure"]
    return numbered.select(
        *JOURNEY_KEYS, "stop", col("visit_no").cast("int"), *time_cols, "dwell_s"
    )


def door_open_spells(events: DataFrame) -> DataFrame:
    """Pair each door opening in a journey with the next closing, if any.

    The door state is determined by the latest door event. An interval therefore starts at each opening that
    does not directly follow another opening, even when events are missing or duplicated.
    """
    door_events = (
        filter_timestamped_events(events)
        .filter(is_event_type("DOO", "DOC"))
        .groupBy(*JOURNEY_KEYS, "tst", is_event_type("DOC").alias("closing"))
        .agg(
            F.min("stop").alias("stop"),
            F.min(event_timestamp("DOC")).alias("closing_time"),
        )
    )
    scan_columns = {
        "was_shut": previous_non_null("closing"),
        "closed_at": next_non_null("closing_time"),
    }
    return (
        ordered_scan(
            door_events,
            JOURNEY_KEYS,
            ["tst", "closing"],
            time_bucket("tst", HOUR_S),
            **scan_columns,
        )
        .filter(~col("closing") & coalesce("was_shut", lit(True)))
        .withColumn("open_s", seconds_between("tst", "closed_at"))
        .select(
            *JOURNEY_KEYS, col("tst").alias("opened_at"), "closed_at", "open_s", "stop"
        )
    )


def dwell_time_profile(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute dwell time statistics by stop and local hour of arrival."""
    keys = ["stop", "local_hour"]
    return (
        rank_values(
            dwells(events).withColumn("local_hour", local_hour("arrival", zone)),
            keys,
            "dwell_s",
            step=120,
        )
        .groupBy(*keys)
        .agg(
            value_count().alias("visits"),
            mean().alias("mean_s"),
            percentile(0.5).alias("median_s"),
            percentile(0.9).alias("p90_s"),
        )
    )


def door_points(events: DataFrame) -> DataFrame:
    """Return the distinct coordinates at which doors opened at each stop."""
    door_openings = events.filter(
        is_event_type("DOO") & has_valid_coordinates() & col("stop").isNotNull()
    )
    return door_openings.select("stop", "lat", "long").distinct()


def stop_positions(events: DataFrame) -> DataFrame:
    """Estimate each stop's ``position`` as the median of its door ``points``, which is robust to outliers."""
    medians = compute_medians(
        door_points(events), ["stop"], {"lat": "lat", "long": "long"}, COORDINATE_STEP
    )
    return medians.select(
        "stop", col("row_count").alias("points"), place().alias("position")
    )


def stop_locations(events: DataFrame, far_m: float = 30) -> DataFrame:
    """Return each stop's position and the spread of its door points around it."""
    offset_m = distance_m(place(), "position")
    return (
        join_group_aggregates(door_points(events), stop_positions(events), ["stop"])
        .groupBy(
            "stop",
            "points",
            col("position.lat").alias("stop_lat"),
            col("position.long").alias("stop_long"),
        )
        .agg(
            count_if(offset_m > far_m).alias("far_points"),
            F.max(offset_m).alias("max_offset_m"),
        )
    )


def match_nearest_stop(events: DataFrame, within_m: float = 100) -> DataFrame:
    """Match each vehicle fix to the nearest stop within ``within_m``, if any.

    Each stop is indexed under the few ECEF grid cells within its search radius, so a fix is joined only
    to the stops indexed under its own cell.
    """
    cell_size_m = 2 * within_m
    nearby_cells = explode(
        ecef_cells_within_radius("position", within_m, cell_size_m)
    ).alias("cube")
    stops = materialize(
        stop_positions(events).select("stop", "position", nearby_cells), "stop-cubes"
    )
    stop_distance_m = distance_m("fix", "position")
    return (
        fixes(events, VEHICLE_KEYS)
        .withColumn("cube", ecef_cell("fix", cell_size_m))
        .join(broadcast_if_small(stops), "cube", "left")
        .groupBy("tst", *VEHICLE_KEYS)
        .agg(
            F.min(
                when(
                    stop_distance_m <= within_m,
                    struct(stop_distance_m.alias("away_m"), "stop"),
                )
            ).alias("nearest")
        )
        .withColumns(
            {
                "nearest_stop": col("nearest.stop"),
                "distance_m": F.round("nearest.away_m", 2),
            }
        )
        .select(*VEHICLE_KEYS, "tst", "nearest_stop", "distance_m")
    )


def locate_stop_events(events: DataFrame, within_s: float = 30) -> DataFrame:
    """As-of join stop and door events that lack valid coordinates to the vehicle's latest fix within ``within_s``."""
    vehicle_events = filter_timestamped_events(events, VEHICLE_KEYS)
    missing_coords = vehicle_events.filter(
        is_event_type("ARS", "PDE", "DOO", "DOC") & ~has_valid_coordinates()
    )
    matched = asof_join(
        missing_coords,
        vehicle_events.filter(is_event_type("VP") & has_valid_coordinates()),
        VEHICLE_KEYS,
        ["lat", "long"],
        within_s,
    )
    fix_tst = col("match.tst").alias("fix_tst")
    return matched.select(
        "uuid", *VEHICLE_KEYS, "event_type", "tst", fix_tst, "match.lat", "match.long"
    )
