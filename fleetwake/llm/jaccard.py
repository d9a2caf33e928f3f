"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, so a group of exact duplicates costs no more than one document.
2. Bucket texts by the bands of their MinHash signatures (LSH). Texts that share no bucket need no comparison.
3. Partition the remaining texts into :mod:`tiles` of bounded size.
4. Compare signatures within each tile, and prune the pairs that are unlikely to reach the threshold.
5. Fetch texts only for the remaining candidate pairs, and compute their exact similarity.

Pairs are never materialised as rows: they pass from step 4 to 5 as bitmaps, and are output as counts and a spanning forest.

The number of tiles grows quadratically with bucket size, and pruning cannot help when nearly all pairs are similar.
Texts in very large buckets are therefore grouped into clusters (see :mod:`crowds`), whose internal links are counted
separately. Tiles compare those texts only with texts outside their cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from fleetwake.functions.values import nulls_last_sort_key
from fleetwake.llm import minhash
from fleetwake.llm.batches import pack_binary, parts, split_words, unpack_binary
from fleetwake.llm.crowds import assign_clusters, link_within_clusters
from fleetwake.llm.documents import DocumentFields, document_key, with_document_key
from fleetwake.llm.minhash import (
    HASH_DTYPE,
    NUM_HASHES,
    SimilarityConfig,
    exact_similarities,
    prune_pairs,
    signatures,
)
from fleetwake.llm.tiles import (
    LINKS_SCHEMA,
    UNRESOLVED,
    assign_tiles,
    candidate_pair_mask,
    aggregate_links,
)
from fleetwake.operators.graphs import connected_components
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.operators.ranking import first_per_key
from fleetwake.workspace import materialize

_SLICE_BYTES = 512 << 10


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return one row per input row with its class, which is its connected component in the similarity graph.

    ``class_id`` is the smallest id in the class and ``class_size`` is its row count. ``n_links`` counts the other
    rows directly linked to this one, including exact duplicates. ``kept`` flags the class representative: the
    document with the smallest id (nulls last), with ties broken by the smallest text ``digest``. Rows with the same
    id and text are duplicates and share that flag. Null text is treated as empty, and texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    return _compute_classes(docs, similarity, fields, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Keep exactly one row per class of :func:`similarity_classes`, with the input schema. Skips link counting."""
    kept_keys = materialize(
        _compute_classes(docs, similarity, fields, count_links=False)
        .filter("kept")
        .select(document_key()),
        "kept",
    )
    return first_per_key(
        with_document_key(docs, fields).join(kept_keys, "name", "left_semi"),
        ["name"],
        ["name"],
    ).select("row.*")


def _compute_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    fields: DocumentFields,
    count_links: bool,
) -> DataFrame:
    docs = docs.select(fields.doc_id(), fields.digest(), fields.whole_text())
    texts = _compute_signatures(docs, similarity)
    links = _find_links(docs, texts, similarity, count_links)
    components = connected_components(
        links.select(col("node").alias("src"), col("root").alias("dst"))
    )

    texts = texts.select(
        "node",
        "digest",
        "copies",
        struct(*nulls_last_sort_key("doc_id"), "digest").alias("own"),
    )
    linked = texts.join(components, "node").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    linked = materialize(linked, "linked")
    class_stats = linked.groupBy("component").agg(
        F.min("own").alias("least"), F.sum("copies").alias("members")
    )
    node_classes = join_group_aggregates(linked, class_stats, ["component"]).select(
        "node", "links", "least", "members"
    )
    per_text = texts.join(node_classes, "node", "left").withColumn(
        "least", coalesce("least", "own")
    )
    return join_group_aggregates(docs.drop("text"), per_text, ["digest"]).select(
        "doc_id",
        col("least.doc_id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("members", "copies").alias("class_size"),
        (struct(*nulls_last_sort_key("doc_id"), "digest") == col("least")).alias(
            "kept"
        ),
        "digest",
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, MinHash signature, number of ``copies`` and smallest ``doc_id``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text", _SLICE_BYTES):
            words = split_words(part["text"])
            hashes = signatures(words, similarity.shingle_words)
            packed = pack_binary(hashes.ravel(), NUM_HASHES * np.arange(len(part) + 1))
            columns = [part["doc_id"], part["digest"], np.diff(words.bounds), packed]
            yield pa.record_batch(columns, ["doc_id", "digest", "n_words", "signature"])

    texts = (
        docs.mapInArrow(
            hash_batches,
            "doc_id bigint, digest binary, n_words bigint, signature binary",
        )
        .groupBy("digest", "n_words", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    return materialize(
        texts.withColumn("node", monotonically_increasing_id()), "signatures"
    )


def _find_shared_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` and LSH ``bucket`` it shares with other nodes, with the bucket size in ``holders``."""
    band_size = minhash.hashes_per_band(similarity.threshold, similarity.tolerance)
    band_bytes = band_size * np.dtype(HASH_DTYPE).itemsize
    bands = ", ".join(
        f"xxhash64({n}, substring(signature, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(NUM_HASHES // band_size)
    )
    members = texts.select("node", expr(f"explode(array({bands}))").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return materialize(
        join_group_aggregates(members, shared_buckets, ["bucket"]), "buckets"
    )


def _find_links(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return rows of ``node``, a ``root`` connected to it, and partial ``links`` counts that sum to its links to other texts."""
    members = _find_shared_buckets(texts, similarity)
    large_buckets = members.filter(2 * col("holders") > similarity.block_texts)
    nodes = texts.select(
        "node", greatest("n_words", lit(similarity.least_weight)).alias("weight")
    )

    def find_pairwise_links(assigned_nodes: DataFrame) -> DataFrame:
        tiles = assign_tiles(
            members,
            assigned_nodes.withColumn("group", col("settled_in")),
            similarity.block_words,
        )
        return _verify_candidates(
            docs, _prune(tiles.join(texts, "node"), similarity), similarity
        )

    if large_buckets.isEmpty():
        return find_pairwise_links(nodes.withColumn("settled_in", lit(UNRESOLVED)))
    clusters = materialize(
        assign_clusters(large_buckets).join(texts.drop("signature", "n_words"), "node"),
        "crowds",
    )
    nodes = nodes.join(
        clusters.selectExpr("node", "crowd AS settled_in"), "node", "left"
    ).fillna(UNRESOLVED, "settled_in")
    cluster_links = link_within_clusters(
        _with_texts(clusters, docs), similarity, count_links
    )
    return materialize(cluster_links.union(find_pairwise_links(nodes)), "all-links")


def _prune(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's texts that remain in a candidate pair, with a ``slot`` index and a bitmap of later ``partners``."""
    steps = range(minhash.HASHES_PER_STEP, NUM_HASHES + 1, minhash.HASHES_PER_STEP)
    min_matches = [
        minhash.min_required_matches(
            n_compared, similarity.threshold, similarity.tolerance
        )
        for n_compared in steps
    ]
    passthrough_cols = ["low", "high", "node", "doc_id", "digest", "copies"]

    def prune_tile(tile: pa.Table) -> pa.Table:
        signature_matrix = unpack_binary(tile["signature"], HASH_DTYPE)[0].reshape(
            -1, NUM_HASHES
        )
        pairs = prune_pairs(
            signature_matrix,
            np.array(np.nonzero(candidate_pair_mask(tile))),
            min_matches,
        )
        kept_indices, slots = np.unique(pairs, return_inverse=True)
        adjacency = np.zeros((len(kept_indices), len(kept_indices)), bool)
        adjacency[tuple(slots.reshape(2, -1))] = True
        bitmaps = pa.array(
            [row.tobytes() for row in np.packbits(adjacency, axis=1)], pa.binary()
        )
        candidates = tile.select(passthrough_cols).take(kept_indices)
        return candidates.append_column(
            "slot", pa.array(np.arange(len(kept_indices)))
        ).append_column("partners", bitmaps)

    schema = f"{tiles.select(*passthrough_cols).schema.toNullable().toDDL()}, slot bigint, partners binary"
    grouped = tiles.select(
        *passthrough_cols, "block", "settled_in", "signature"
    ).groupBy("low", "high")
    return materialize(grouped.applyInArrow(prune_tile, schema), "candidates")


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare candidate pairs exactly. Return a ``links`` count and a connected ``root`` per tile and linked ``node``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("slot")
        bitmaps = unpack_binary(tile["partners"], "u1")[0].reshape(len(tile), -1)
        pairs = np.array(np.nonzero(np.unpackbits(bitmaps, axis=1)))
        scores = exact_similarities(
            split_words(tile["text"]), similarity.shingle_words, pairs
        )
        return aggregate_links(tile, pairs[:, scores >= similarity.threshold])

    tiles = _with_texts(candidates, docs).groupBy("low", "high")
    return materialize(tiles.applyInArrow(verify_tile, LINKS_SCHEMA), "links")


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` and ``digest`` with the document's ``text``. ``rows`` must already be materialised."""
    matched_docs = docs.withColumn("name", document_key()).join(
        broadcast_if_small(rows.select(document_key())), "name", "left_semi"
    )
    texts = first_per_key(matched_docs.select("digest", "text"), ["digest"], ["digest"])
    return rows.join(texts, "digest").drop("digest", "doc_id")
