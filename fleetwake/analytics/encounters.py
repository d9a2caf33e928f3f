"""Transfer wait times between routes at a stop, and vehicle bunching within a route."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from fleetwake.analytics.basics import (
    is_event_type,
    filter_timestamped_events,
    vehicle_id,
    visits,
)
from fleetwake.functions.geo import (
    ecef_cell,
    ecef_cells_within_radius,
    distance_m,
    has_valid_coordinates,
)
from fleetwake.functions.times import (
    add_seconds,
    seconds_between,
    time_bucket_start,
    time_bucket,
)
from fleetwake.operators.joins import salted_join, join_group_aggregates
from fleetwake.schema import JOURNEY_KEYS, LINE_KEYS
from fleetwake.workspace import materialize


def transfer_waits(
    events: DataFrame, min_wait_s: int = 60, max_wait_s: int = 1800
) -> DataFrame:
    """Compute how long arriving passengers would wait at each stop to transfer to each other route and direction.

    To avoid joining every arrival to every departure, each arrival produces one lookup row per line departing
    from its stop around that time. One window pass per line and time bucket then finds the next departure.
    """
    stop_visits = materialize(
        visits(events).select(*LINE_KEYS, "stop", "arrival", "departure"), "calls"
    )
    # A passenger who is ready in one time bucket can only catch a departure in that bucket or the next.
    bucket = time_bucket("departure", max_wait_s)
    departures = (
        stop_visits.dropna(subset="departure")
        .withColumnsRenamed({"route": "to_route", "dir": "to_dir"})
        .select(
            "stop",
            "to_route",
            "to_dir",
            "departure",
            explode(array(bucket - 1, bucket)).alias("slot"),
        )
        .distinct()
    )
    partition_keys = ["stop", "slot", "to_route", "to_dir"]
    arrivals = (
        stop_visits.dropna(subset="arrival")
        .groupBy(
            "stop",
            col("route").alias("from_route"),
            col("dir").alias("from_dir"),
            "arrival",
        )
        .agg(count("*").alias("arrivals"))
        .withColumn("ready", add_seconds("arrival", min_wait_s))
        .withColumn("slot", time_bucket("ready", max_wait_s))
    )
    lookups = salted_join(
        arrivals, departures.select(*partition_keys).distinct(), ["stop", "slot"]
    )
    lookups = lookups.filter(col("from_route") != col("to_route"))
    latest_first = (
        Window.partitionBy(*partition_keys)
        .orderBy(coalesce("departure", "ready").desc(), col("departure").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookups.unionByName(departures, allowMissingColumns=True)
        .withColumn(
            "wait_s", seconds_between("arrival", F.min("departure").over(latest_first))
        )
        .filter(col("wait_s") <= max_wait_s)
        .groupBy("stop", "from_route", "from_dir", "to_route", "to_dir")
        .agg(
            F.sum("arrivals").alias("connections"),
            (F.sum(col("wait_s") * col("arrivals")) / F.sum("arrivals")).alias(
                "mean_wait_s"
            ),
            F.max("wait_s").alias("max_wait_s"),
        )
    )


def vehicle_bunching(
    events: DataFrame, radius_m: float = 300, bucket_s: int = 30
) -> DataFrame:
    """Count the time buckets per journey in which another vehicle on the same route and direction was nearby.

    Positions are assigned to cubic cells with a diagonal just under ``radius_m``. If a cell holds two or more
    vehicles, all its positions are bunched and no distance check is needed. Only vehicles alone in their cell need
    a neighbour search. Each search area holds a bounded number of cells, so the cost stays linear at any density.
    """
    group_keys = ["oday", *LINE_KEYS, "slot"]
    positions = (
        filter_timestamped_events(events)
        .filter(is_event_type("VP") & has_valid_coordinates())
        .groupBy(time_bucket_start("tst", bucket_s).alias("slot"), *JOURNEY_KEYS)
        .agg(F.min(struct("tst", "lat", "long")).dropFields("tst").alias("place"))
        .withColumns(
            {
                "vehicle": vehicle_id(),
                "cube": ecef_cell("place", 0.999 * radius_m / math.sqrt(3)),
            }
        )
    )
    positions = materialize(positions, "slot-positions")
    cells = positions.groupBy(*group_keys, "cube").agg(
        (F.min("vehicle") < F.max("vehicle")).alias("shared")
    )
    flagged = join_group_aggregates(positions, cells, [*group_keys, "cube"])

    search_cell_m = 8 * radius_m
    probes = flagged.filter(~col("shared")).withColumn(
        "area", explode(ecef_cells_within_radius("place", radius_m, search_cell_m))
    )
    candidates = positions.select(
        *group_keys,
        ecef_cell("place", search_cell_m).alias("area"),
        struct("vehicle", "place").alias("other"),
    )
    nearby_pairs = probes.join(candidates, [*group_keys, "area"]).filter(
        (col("vehicle") != col("other.vehicle"))
        & (distance_m("place", "other.place") <= radius_m)
    )
    bunched_buckets = (
        nearby_pairs.select(*JOURNEY_KEYS, "slot")
        .distinct()
        .withColumn("bunched", lit(True))
    )
    return (
        flagged.select(*JOURNEY_KEYS, "slot", col("shared").alias("bunched"), "vehicle")
        .unionByName(bunched_buckets, allowMissingColumns=True)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            count("vehicle").alias("slots"),
            count_if("bunched").alias("bunched_slots"),
            F.min(when(col("bunched"), col("slot"))).alias("first_bunched"),
        )
    )
