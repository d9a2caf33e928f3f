"""Exact similarity join within clusters (``crowd``) of similar texts that are too large for pairwise comparison.

A cluster's *centroid* is the set of shingles found in most of its texts, and each text is stored as its *diff*, the
symmetric difference from that set. Suppose the centroid has c shingles, two texts of a and b shingles lack m and n of
them, and their diffs have o shingles in common. Then the texts share c - m - n + o shingles, and reach the Jaccard
threshold p / q if and only if

    slack(a, m) + slack(b, n) + 2 (p + q) o >= 0,   where   slack(a, m) = (p + q) (c - 2 m) - 2 p a.

* Pairs that reach the threshold on slack alone are counted with a running sum over slacks, and never enumerated.
* A shingle that appears in only one diff cannot contribute to o, and is dropped. Texts that then have the same slack
  and diff have the same links, and are deduplicated into one *profile*.
* Profiles are compared only if the overlap of their diffs could offset their slack deficit. Such pairs share one
  of their rarest shingles, by the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
* If only connected components are needed, a few sorted-neighbourhood passes find the large ones first, and further
  comparisons within those are skipped.

Each text is therefore shuffled once, regardless of cluster size. Shingles are identified by 64-bit hashes here.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fleetwake.functions.values import floor_div
from fleetwake.llm.batches import counts_to_offsets, segment_ids, parts, split_words
from fleetwake.llm.documents import short_digest
from fleetwake.llm.minhash import SimilarityConfig, shingle_sets
from fleetwake.llm.offsets import with_offsets
from fleetwake.llm.tiles import (
    LINKS_SCHEMA,
    UNRESOLVED,
    assign_tiles,
    candidate_pair_mask,
    aggregate_links,
)
from fleetwake.operators.graphs import connected_components
from fleetwake.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    repartition_by_keys,
)
from fleetwake.workspace import materialize

_SLICE_BYTES = 512 << 10
_MAX_BROADCAST_SHINGLES = 100_000
_BLOCKS_WORTH_SETTLING = 8


def assign_clusters(members: DataFrame) -> DataFrame:
    """Assign a cluster (``crowd``) to each ``node`` in the given large buckets.

    The clustering affects only performance, not the resulting links. A bucket's leader is the member with the largest
    total bucket size, and each text is clustered with the node that leads the most of its buckets.
    """
    ranks = members.groupBy("node").agg(struct(F.sum("holders"), "node").alias("rank"))
    leaders = (
        members.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("rank"))
    )
    votes = (
        join_group_aggregates(members, leaders, ["bucket"])
        .groupBy(col("node").alias("src"), "rank")
        .count()
    )
    leader_edges = votes.groupBy("src").agg(
        F.max(struct("count", "rank"))["rank"]["node"].alias("dst")
    )
    return connected_components(leader_edges).select(
        "node", col("component").alias("crowd")
    )


def link_within_clusters(
    texts: DataFrame, similarity: SimilarityConfig, count_links: bool = True
) -> DataFrame:
    """Link similar texts within each cluster, returning ``node``, ``root`` and ``links``.

    The input has columns ``node``, ``crowd``, ``copies`` and ``text``. The node-to-root edges have the same connected
    components as the full similarity graph. With ``count_links``, a node's ``links`` sum to the number of documents
    in its cluster that have a different text and are linked to it. Otherwise ``links`` is not meaningful.
    """
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    per_shingle = 2 * (threshold.numerator + threshold.denominator)
    diffs = _compute_shingle_diffs(texts, similarity.shingle_words, threshold)
    by_profile = diffs.groupBy("profile", "crowd", "slack", "shared")
    profiles = by_profile.agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies")
    )
    profiles = materialize(
        join_group_aggregates(
            profiles, _compute_slack_stats(diffs), ["crowd", "slack"]
        ),
        "profiles",
    )

    candidates = _find_candidate_profiles(profiles, per_shingle, similarity)
    edges = profiles.filter(col("sure_links") > 0).selectExpr(
        "node", "closest.node AS root", "0L AS links"
    )
    if (
        not count_links
        and candidates.count() > _BLOCKS_WORTH_SETTLING * similarity.block_texts
    ):
        edges = edges.union(
            _link_sorted_neighbours(candidates, per_shingle, similarity)
        )
        candidates = _mark_resolved_classes(candidates, edges.drop("links"), similarity)
    edges = edges.union(_compare(_build_tiles(candidates, similarity), per_shingle))
    return _expand_profile_links(diffs, profiles, edges, per_shingle).union(
        edges.withColumn("links", lit(0))
    )


def _compute_shingle_diffs(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each text's ``slack``, ``profile`` key and ``shared`` shingles (those also in another diff, rarest first)."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", _SLICE_BYTES):
            shingles = shingle_sets(split_words(batch["text"]), shingle_words)
            yield batch.select(["node", "crowd", "copies"]).append_column(
                "shingles", shingles
            )

    shingled = texts.mapInArrow(
        compute_shingles,
        "node bigint, crowd bigint, copies bigint, shingles array<bigint>",
    )
    shingled = materialize(shingled, "shingles")
    counts = (
        shingled.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    cluster_sizes = shingled.groupBy("crowd").agg(count("*").alias("texts"))
    counts = materialize(
        join_group_aggregates(counts.filter("count > 1"), cluster_sizes, ["crowd"]),
        "shingle-counts",
    )
    centroids = (
        counts.filter("2 * count > texts")
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("centre"))
    )
    shared = counts.selectExpr(
        "crowd", "shingle", "least(count, texts - count) AS holders"
    ).filter("holders > 1")

    (p, q), centroid = threshold.as_integer_ratio(), coalesce("centre", array())
    missing = array_except(centroid, "shingles")
    extra = array_except("shingles", centroid)
    c, m, a = (
        size(shingles).cast("bigint") for shingles in (centroid, missing, "shingles")
    )
    rarest_first = sort_array(
        collect_list(when(col("holders").isNotNull(), struct("holders", "shingle")))
    )
    diffs = (
        shingled.join(broadcast_if_small(centroids), "crowd", "left")
        .withColumn("slack", (p + q) * (c - 2 * m) - 2 * p * a)
        .select(
            "node",
            "crowd",
            "copies",
            "slack",
            explode_outer(concat(missing, extra)).alias("shingle"),
        )
        .join(
            broadcast_if_small(shared, _MAX_BROADCAST_SHINGLES),
            ["crowd", "shingle"],
            "left",
        )
        .groupBy("node", "crowd", "copies", "slack")
        .agg(rarest_first.alias("shared"))
        .withColumn(
            "profile", short_digest(to_json(struct("crowd", "slack", "shared.shingle")))
        )
    )
    return materialize(diffs, "differences")


def _compute_slack_stats(diffs: DataFrame) -> DataFrame:
    """Compute ``sure_links``, ``closest`` and ``least_slack`` for each cluster and slack value.

    ``sure_links`` counts the documents linked on slack alone, ``closest`` is the cluster's highest-slack text, and
    ``least_slack`` is its minimum slack. Slack depends only on two shingle counts, so the number of distinct values
    per cluster is bounded by text length rather than cluster size.
    """
    aggs = F.sum("copies").alias("copies"), F.min("node").alias("node")
    slacks = diffs.groupBy("crowd", "slack").agg(*aggs)
    available = slacks.withColumn("level", col("slack"))
    required = slacks.selectExpr("crowd", "slack", "-slack AS level")
    cluster_window = Window.partitionBy("crowd")
    stat_cols = {
        "sure_links": zeroifnull(
            F.sum("copies").over(cluster_window.orderBy(desc("level")))
        ),
        "closest": F.max(struct("slack", "node")).over(cluster_window),
        "least_slack": F.min("slack").over(cluster_window),
    }
    levels = available.unionByName(required, allowMissingColumns=True).withColumns(
        stat_cols
    )
    return levels.filter(col("copies").isNull()).select("crowd", "slack", *stat_cols)


def _find_candidate_profiles(
    profiles: DataFrame, per_shingle: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the profiles that could be linked by overlapping diffs, with their prefix-filter shingles (``rarest``).

    Any two profiles with non-negative slack are already linked, so they are marked as resolved in the same component.
    """
    slack, n_shared = col("slack"), size("shared")
    min_overlap = greatest(
        -floor_div(slack + col("closest.slack"), per_shingle), lit(1)
    )
    return profiles.filter(
        (slack + col("least_slack") < 0) & (n_shared >= min_overlap)
    ).select(
        *("node", "crowd", "copies", "slack", "shared.shingle"),
        F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int")).alias("rarest"),
        greatest(n_shared, lit(similarity.least_weight // 2 + 1)).alias("weight"),
        when(slack >= 0, col("crowd")).otherwise(UNRESOLVED).alias("settled_in"),
    )


def _link_sorted_neighbours(
    candidates: DataFrame, per_shingle: int, similarity: SimilarityConfig
) -> DataFrame:
    """Find links within blocks of profiles under three sort orders: two group similar profiles, one is pseudorandom."""
    sort_keys = array("shingle", reverse("shingle"), array(xxhash64("node")))
    keyed = candidates.drop("rarest").select(
        "*", posexplode(sort_keys).alias("order", "key")
    )
    numbered = with_offsets(
        keyed, "weight", order=["order", "crowd", "key", "node"]
    ).drop("key")
    block = floor_div(col("offset"), similarity.block_words)
    return _compare(
        numbered.withColumns(dict.fromkeys(["block", "low", "high"], block)),
        per_shingle,
    )


def _mark_resolved_classes(
    candidates: DataFrame, edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Mark profiles as resolved if their known connected component is large enough to fill a block."""
    large_components = connected_components(edges.toDF("src", "dst")).filter(
        col("size") >= similarity.block_texts
    )
    labelled = candidates.drop("settled_in").join(
        large_components.selectExpr("node", "component AS settled_in"), "node", "left"
    )
    return materialize(labelled.fillna(UNRESOLVED, "settled_in"), "settled")


def _build_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members = candidates.select("node", "crowd", inline("rarest"))
    members = members.select(
        "node", "holders", xxhash64("crowd", "shingle").alias("bucket")
    )
    nodes = candidates.selectExpr("node", "weight", "crowd AS group", "settled_in")
    tiles = assign_tiles(members, nodes, similarity.block_words)
    return tiles.join(candidates.drop("rarest", "weight", "settled_in"), "node")


def _compare(tiles: DataFrame, per_shingle: int) -> DataFrame:
    """Find the links in each tile among pairs that do not reach the threshold on slack alone."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["shingle"].combine_chunks()
        cluster = tile["crowd"].to_numpy()
        slack = tile["slack"].to_numpy()
        shingle_ids = shingle_lists.flatten().dictionary_encode().indices.to_numpy()
        offsets = counts_to_offsets(shingle_lists.value_lengths().to_numpy())
        postings = pa.LargeListArray.from_arrays(
            counts_to_offsets(np.bincount(shingle_ids)),
            segment_ids(offsets)[np.argsort(shingle_ids)],
        )
        linked = (
            candidate_pair_mask(tile)
            & (cluster[:, None] == cluster)
            & (slack[:, None] < -slack)
        )
        for row in np.flatnonzero(linked.any(axis=1)):
            overlap = np.bincount(
                postings.take(shingle_ids[offsets[row] : offsets[row + 1]]).values,
                minlength=len(tile),
            )
            linked[row] &= slack[row] + slack + per_shingle * overlap >= 0
        return aggregate_links(tile, np.array(np.nonzero(linked)))

    links = (
        repartition_by_keys(tiles, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_tile, LINKS_SCHEMA)
    )
    return materialize(links, "crowd-links")


def _expand_profile_links(
    diffs: DataFrame, profiles: DataFrame, edges: DataFrame, per_shingle: int
) -> DataFrame:
    """Return each linked text with its profile's node as ``root``.

    If a profile's texts link to each other, its total includes each text's own copies, so those are subtracted.
    """
    slack, copies = col("slack"), col("copies")
    is_self_linked = 2 * slack + per_shingle * size("shared").cast("bigint") >= 0
    total_links = (
        col("sure_links")
        + zeroifnull("links")
        + when(is_self_linked & (slack < 0), copies).otherwise(0)
    )
    totals = profiles.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    totals = totals.select(
        "profile",
        col("node").alias("root"),
        is_self_linked.alias("whole"),
        total_links.alias("reach"),
    )
    links = (col("reach") - when(col("whole"), copies).otherwise(0)).alias("links")
    texts = join_group_aggregates(diffs.drop("shared"), totals, ["profile"])
    return texts.select("node", "root", links).filter("links > 0")
