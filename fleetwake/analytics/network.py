"""Graph analytics on the stop network, built from observed vehicle movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from fleetwake.analytics.basics import hops, visits
from fleetwake.operators.graphs import connected_components, shortest_paths
from fleetwake.operators.quantiles import percentile, rank_values
from fleetwake.workspace import materialize

_EDGE_COLUMN_MAPPING = {"from_stop": "src", "to_stop": "dst"}


def stop_network_components(events: DataFrame) -> DataFrame:
    """Find the connected components of the stop network, each labelled with its lowest stop ID."""
    edges = (
        hops(events)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .select("src", "dst")
        .distinct()
    )
    return connected_components(edges).select(
        col("node").cast("int").alias("stop"),
        col("component").cast("int"),
        col("size").alias("component_size"),
    )


def fastest_times_from_hub(events: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the most visited stop to each reachable stop, using median run times."""
    segments = hops(events).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    edges = (
        rank_values(
            segments, ["src", "dst"], "run_s", step=300, route=F.min(xxhash64("route"))
        )
        .groupBy("src", "dst")
        .agg(percentile(0.5).alias("cost"), F.min("route").alias("route"))
    )
    busiest_stop = (
        visits(events)
        .groupBy(col("stop").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    hub = materialize(busiest_stop.select("node"), "hub")
    return shortest_paths(
        materialize(edges, "links"), hub, keep_together=["route"]
    ).select(
        col("node").cast("int").alias("stop"),
        hub.scalar().alias("hub"),
        col("cost").alias("ride_s"),
    )
