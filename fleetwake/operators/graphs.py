"""Connected components and shortest paths.

Both alternate between shuffles over the whole graph and NumPy operations on bounded batches of edges,
which resolve in a single pass what would otherwise take one shuffle per edge of a path. Every iteration
is materialized to shared storage, so a lost executor costs at most that iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.workspace import materialize

# Pickle the mapInArrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` for each ``node`` of the undirected ``(src, dst)`` edges.

    Nodes are integers, and a component is labelled with its smallest node id. Uses the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which need a number of
    iterations logarithmic in path length and never collect a whole component in one task.
    """
    pairs = edges.select(
        col("src").cast("bigint").alias("node"),
        col("dst").cast("bigint").alias("parent"),
    )
    contracted = materialize(
        pairs.mapInArrow(_contract_local_components, "node bigint, parent bigint"),
        "components",
    )
    parent_edges = contracted.filter(col("node") != col("parent"))
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "components")
    self_loops = contracted.select("node", col("node").alias("parent"))
    labels = (
        parent_edges.union(self_loops)
        .groupBy("node")
        .agg(F.min("parent").alias("component"))
    )
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    return join_group_aggregates(labels, sizes, ["component"]).select(
        "node", "component", "size"
    )


def shortest_paths(
    edges: DataFrame, sources: DataFrame, keep_together: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum total ``cost`` from any source ``node`` to each node reachable over ``(src, dst, cost)``.

    Costs must be positive. Edges with the same ``keep_together`` values are colocated in one batch where they
    fit; choosing a column that follows paths, such as a route, saves iterations. Edges are sorted once, and
    are not shuffled again as long as the table of known costs is small enough to broadcast.
    """
    sort_cols = [*keep_together, "src", "dst"]
    edges = edges.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    edges = materialize(
        edges.selectExpr("bigint(src) src", "bigint(dst) dst", "double(cost) cost"),
        "links",
    )
    min_costs = materialize(
        sources.select(col("node").cast("bigint"), lit(0.0).alias("cost")).distinct(),
        "paths",
    )
    while True:
        src_costs = broadcast_if_small(
            min_costs.select(col("node").alias("src"), col("cost").alias("reached"))
        )
        edges_with_costs = edges.join(src_costs, "src", "left").fillna(
            np.inf, "reached"
        )
        candidate_costs = edges_with_costs.mapInArrow(
            _relax_edges, "node bigint, cost double"
        )
        merged = (
            min_costs.select("node", "cost", col("cost").alias("before"))
            .unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
        )
        min_costs = materialize(merged, "paths")
        if min_costs.filter(~col("cost").eqNullSafe(col("before"))).isEmpty():
            return min_costs.select("node", "cost")


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of one batch, indexed from 0, with the smallest node connected to it by the given edges."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent, and no parent has a parent of its own."""
    assignments = edges.union(edges.select("parent", "parent"))
    return (
        assignments.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbour. Edges always point from the larger id to the smaller."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    return (
        join_group_aggregates(
            edges.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
        )
        .select("node", coalesce("least", "via").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_group_aggregates(edges, min_parents, ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _index_edge_endpoints(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's sorted distinct nodes, and both endpoints of each edge as indices into them."""
    nodes, indices = np.unique(
        np.concatenate([batch[0].to_numpy(), batch[1].to_numpy()]), return_inverse=True
    )
    return nodes, indices[: len(batch)], indices[len(batch) :]


def _contract_local_components(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with one edge per node, to the smallest node connected to it within the batch."""
    for batch in blocks:
        nodes, src, dst = _index_edge_endpoints(batch)
        yield pa.record_batch(
            {
                "node": nodes,
                "parent": nodes[label_local_components(len(nodes), src, dst)],
            }
        )


def _relax_edges(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax the edges within each batch until the costs converge (Bellman-Ford)."""
    for batch in blocks:
        nodes, src, dst = _index_edge_endpoints(batch)
        cost = batch["cost"].to_numpy()
        min_costs = np.full(len(nodes), np.inf)
        min_costs[src] = batch["reached"].to_numpy()
        while (improved := min_costs[src] + cost < min_costs[dst]).any():
            np.minimum.at(
                min_costs, dst[improved], min_costs[src[improved]] + cost[improved]
            )
        reached = np.isfinite(min_costs)
        yield pa.record_batch({"node": nodes[reached], "cost": min_costs[reached]})
