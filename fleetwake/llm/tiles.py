"""Tiled self-join of nodes that share a bucket, with bounded task size and without materializing a row per pair.

Nodes are packed into blocks, keeping those of the same bucket adjacent. Two blocks that share a bucket form a *tile*,
as does a block with itself. Each pair belongs to exactly one tile, and large buckets are split across multiple tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    sort_array,
    struct,
)

from fleetwake.functions.values import floor_div
from fleetwake.llm.offsets import with_offsets
from fleetwake.operators.graphs import label_local_components
from fleetwake.operators.joins import salted_join
from fleetwake.workspace import materialize

UNRESOLVED = -1
LINKS_SCHEMA = "node bigint, root bigint, links bigint"


def assign_tiles(members: DataFrame, nodes: DataFrame, block_weight: int) -> DataFrame:
    """Return each ``node`` with its ``block`` and ``settled_in``, once per tile ``(low, high)`` that may contain a match.

    ``members`` has one row per ``bucket`` and ``node``, with the bucket size in ``holders``. ``nodes`` has each node's
    ``weight``, its packing ``group``, and the id of its resolved set in ``settled_in``. Nodes in the same set
    do not need to be compared, unless the id is ``UNRESOLVED``.
    """
    primary_buckets = (
        members.groupBy("node")
        .agg(F.max(struct("holders", "bucket")).alias("home"))
        .join(nodes, "node")
    )
    node_blocks = with_offsets(
        materialize(primary_buckets, "homes"),
        "weight",
        order=["group", "settled_in", "home", "node"],
    )
    node_blocks = node_blocks.select(
        "node", "settled_in", floor_div(col("offset"), block_weight).alias("block")
    )
    bucket_blocks = members.join(node_blocks, "node").groupBy(
        "bucket", "settled_in", "block"
    )
    bucket_blocks = materialize(
        bucket_blocks.agg(sort_array(collect_list("node")).alias("nodes")), "blocks"
    )

    other_blocks = bucket_blocks.selectExpr(
        "bucket", "settled_in AS other_set", "block AS other"
    )
    candidates = bucket_blocks.join(other_blocks.drop("other").distinct(), "bucket")
    candidates = candidates.filter(
        (col("other_set") == UNRESOLVED) | (col("other_set") != col("settled_in"))
    )
    return (
        salted_join(candidates, other_blocks, ["bucket", "other_set"], rows_per_lane=16)
        .groupBy("block", "settled_in", "other")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(explode("nodes").alias("node"), "block", "settled_in", "low", "high")
    )


def candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return an upper-triangular boolean mask of the row pairs to compare in this tile."""
    block = tile["block"].to_numpy()
    set_ids = tile["settled_in"].to_numpy()
    in_tile = (block[:, None] != block) | (tile["low"][0] == tile["high"][0])
    return np.triu(
        in_tile & ((set_ids[:, None] != set_ids) | (set_ids == UNRESOLVED)), 1
    )


def aggregate_links(tile: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Return each linked ``node`` with its local component's ``root`` and its neighbours' total ``copies`` as ``links``."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(pairs.ravel(), copies[pairs[::-1]].ravel(), len(tile)).astype(
        np.int64
    )
    components = label_local_components(len(tile), *pairs)
    roots = nodes.copy()
    np.minimum.at(roots, components, nodes)
    return pa.table({"node": nodes, "root": roots[components], "links": links}).filter(
        links > 0
    )
