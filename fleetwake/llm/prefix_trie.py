"""Build a prefix trie over conversation turns and count the words saved by sharing common prefixes.

1. Hash each turn's role and text to a 128-bit id. A conversation's *key* is the concatenation of its big-endian ids,
   so later steps never carry the text.
2. Deduplicate the keys, sort them and partition them into equal-sized blocks. A very common prefix simply spans
   many blocks, which avoids skew.
3. Build an adaptive radix tree per block, including the nearest key from each adjacent block.
   These two boundary keys identify the nodes shared with other blocks, and the first block that contains them.
4. Aggregate only the few shared nodes across blocks; all other nodes are final as their block emits them.

A very long conversation has one key per section, prefixed with a digest of all preceding turns. The subtree below
the end of a section is aggregated first, and its totals enter the tree above it as that key's weight.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    lag,
    lead,
    length,
    lit,
    nvl,
    nvl2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from fleetwake.functions.values import floor_div
from fleetwake.llm.conversations import SECTION_TURNS, TurnFields, group_into_sections
from fleetwake.llm.documents import SHORT_DIGEST_BYTES, short_digest, word_count
from fleetwake.llm.offsets import with_offsets
from fleetwake.llm.radix import Node
from fleetwake.operators.joins import broadcast_if_small, repartition_by_keys
from fleetwake.workspace import materialize

_DIGEST_BYTES = SHORT_DIGEST_BYTES
_ROOT_KEY = bytes(_DIGEST_BYTES)
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SUBTREE_COLUMNS = _SUM_COLUMNS[1:]
_NODE_SCHEMA = """node_id binary, parent_id binary, turn_id binary, depth bigint, conv_id bigint, parent_conv_id bigint,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, shared boolean"""
_EARLIER, _OWN, _LATER = -1, 0, 1


class PrefixTrie(NamedTuple):
    """A trie of conversation prefixes. ``nodes`` has one row per distinct prefix, with the root at ``depth`` 0.

    ``n_convs`` counts the conversations that start with the node's prefix, and ``conv_id`` is their minimum id.
    ``n_leaves`` counts the leaves in its subtree, including the node itself. ``saved_tokens`` sums, over that subtree,
    the word count of each node's last turn multiplied by ``n_convs - 1``. A node also has a ``node_id``, the
    ``turn_id`` of its last turn, ``n_children``, and the ``parent_id`` and ``parent_conv_id`` of its parent.

    ``endings`` maps each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    fields: TurnFields = TurnFields(),
    block_turns: int = 32_768,
    section_turns: int = SECTION_TURNS,
) -> PrefixTrie:
    """Build the trie of all conversations in ``turns``. Ids found only in ``conversations`` are assigned to the root.

    Turns are ordered by turn number, nulls first, and compared by role and text, with null treated as empty.
    Rows with the same turn number are all kept and ordered by turn id. Rows with a null conversation id form one
    conversation, whose id sorts last. Texts are compared in full regardless of length, and other columns are ignored.
    Empty input produces no root. ``block_turns`` and ``section_turns`` bound task memory and do not affect the result.
    """
    if block_turns <= section_turns:
        raise ValueError("a block must be larger than a section")
    content = concat_ws(":", length("row.role"), "row.role", "row.text")
    row = struct(
        "row.turn",
        short_digest(content).alias("id"),
        word_count("row.text").cast("int").alias("words"),
    )
    rows = materialize(
        turns.select(fields.conv(), fields.row()).select("conv", row.alias("row")),
        "turn-ids",
    )
    sections = group_into_sections(rows, section_turns)

    keys = _keys(
        sections.whole.withColumns({"start": lit(_ROOT_KEY), "is_last": lit(True)}),
        section_turns,
    )
    if conversations is not None:
        empty_convs = (
            conversations.select(fields.conv())
            .distinct()
            .join(rows.select("conv").distinct(), "conv", "anti")
        )
        root_columns = {
            "key": lit(_ROOT_KEY),
            "words": lit([0]),
            "depth": lit(0),
            "is_last": lit(True),
        }
        keys = keys.unionByName(
            empty_convs.withColumns(root_columns), allowMissingColumns=True
        )
    keys = keys.withColumns(dict.fromkeys(_SUBTREE_COLUMNS, lit(0).cast("bigint")))
    if sections.split is not None:
        keys = keys.unionByName(
            _long_conversation_keys(sections.split, block_turns, section_turns)
        )
    keys = materialize(keys, "keys")

    nodes = _build_nodes(keys, block_turns)
    if sections.split is not None:
        nodes = _attach_section_subtrees(nodes, keys, section_turns)
    return PrefixTrie(
        nodes,
        keys.filter("is_last").select(
            "conv.conv_id", short_digest("key").alias("node_id")
        ),
    )


def _keys(sections: DataFrame, section_turns: int) -> DataFrame:
    """Return each section's ``key``, its starting ``depth``, and the word count (``words``) for each id in the key."""
    turn_ids = unhex(
        array_join(transform("rows.id", lambda turn_id: F.hex(turn_id)), "")
    )
    return sections.select(
        "conv",
        concat("start", turn_ids).alias("key"),
        array_prepend("rows.words", 0).alias("words"),
        (col("section") * section_turns).alias("depth"),
        "is_last",
    )


def _long_conversation_keys(
    sections: DataFrame, block_turns: int, section_turns: int
) -> DataFrame:
    """Return section keys with the subtree totals of the sections that follow them.

    When several conversations continue into the same subtree, only the one with the minimum id carries its totals.
    """
    section_window = Window.partitionBy("conv").orderBy("section")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    hashes = {
        name: xxhash64(lit(name), "section", "rows.id") for name in ("high", "low")
    }
    prefix_digest = short_digest(
        concat_ws(
            ":", "section", *(bit_xor(name).over(preceding_window) for name in hashes)
        )
    )
    starts = sections.withColumns(hashes).select(
        "conv",
        "section",
        when(col("section") == 0, lit(_ROOT_KEY))
        .otherwise(prefix_digest)
        .alias("start"),
        lead("section").over(section_window).isNull().alias("is_last"),
    )
    keys = materialize(
        _keys(sections.join(starts, ["conv", "section"]), section_turns), "long-keys"
    )

    later_keys = keys.filter(col("depth") > 0).withColumns(
        dict.fromkeys(_SUBTREE_COLUMNS, lit(0))
    )
    # A non-final section does not end in a leaf. Its exact child count is not needed yet.
    later_keys = later_keys.withColumn("n_children", (~col("is_last")).cast("int"))
    roots = _build_nodes(later_keys, block_turns).filter(col("parent_id").isNull())
    roots = roots.select(struct("conv_id").alias("conv"), "depth", *_SUBTREE_COLUMNS)
    bottom_up = Window.partitionBy("conv").orderBy(desc("depth"))
    descendants = bottom_up.rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.sum(name).over(descendants) for name in _SUBTREE_COLUMNS} | {
        "n_children": lag("n_children").over(bottom_up)
    }
    subtree_stats = (
        keys.select("conv", "depth")
        .join(roots, ["conv", "depth"], "left")
        .withColumns(totals)
        .fillna(0)
    )
    return keys.join(subtree_stats, ["conv", "depth"])


def _attach_section_subtrees(
    nodes: DataFrame, keys: DataFrame, section_turns: int
) -> DataFrame:
    """Replace the root of each later section's subtree with the terminal node of the preceding section."""
    roots = keys.select(
        "conv",
        "depth",
        short_digest(substring("key", 1, _DIGEST_BYTES)).alias("parent_id"),
    )
    section_ends = keys.filter("NOT is_last").withColumn(
        "depth", col("depth") + section_turns
    )
    links = (
        roots.join(section_ends, ["conv", "depth"])
        .select("parent_id", short_digest("key").alias("node_id"))
        .distinct()
    )
    links = links.join(nodes.select("node_id", "conv_id"), "node_id")
    links = materialize(
        links.select("parent_id", struct("node_id", "conv_id").alias("joint")), "joints"
    )
    parent_id = nvl("joint.node_id", "parent_id")
    parent_conv_id = nvl2("joint", "joint.conv_id", "parent_conv_id")
    return (
        nodes.filter(col("parent_id").isNotNull() | (col("depth") == 0))
        .join(broadcast_if_small(links), "parent_id", "left")
        .withColumns({"parent_id": parent_id, "parent_conv_id": parent_conv_id})
        .select(nodes.columns)
    )


def _build_nodes(keys: DataFrame, block_turns: int) -> DataFrame:
    """Build the trie nodes for ``keys``. The root of each tree has a null ``parent_id``."""
    conv_aggs = F.min("conv.conv_id").alias("conv_id"), count("*").alias("n_convs")
    unique_keys = keys.groupBy("key", "depth", "words").agg(
        *conv_aggs, *(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS)
    )
    offset_keys = with_offsets(unique_keys, size("words"), order=["key"])

    # A block's last key is the one that reaches the block boundary. Its first key has the block's minimum offset.
    block = floor_div(col("offset"), block_turns)
    offset_keys = materialize(offset_keys.withColumn("block", block), "blocks")
    last_keys = offset_keys.filter(
        floor_div(col("offset") + size("words"), block_turns) > col("block")
    )
    min_offsets = broadcast_if_small(
        offset_keys.groupBy("block").agg(F.min("offset").alias("offset")).drop("block")
    )
    first_keys = offset_keys.filter(col("block") > 0).join(
        min_offsets, "offset", "left_semi"
    )
    blocks = offset_keys.withColumn("side", lit(_OWN))
    for boundary_keys, side in ((last_keys, _EARLIER), (first_keys, _LATER)):
        blocks = blocks.unionByName(
            boundary_keys.withColumns({"block": col("block") - side, "side": lit(side)})
        )
    nodes = materialize(
        repartition_by_keys(blocks, "block")
        .groupBy("block")
        .applyInArrow(_build_block_nodes, _NODE_SCHEMA),
        "nodes",
    )

    node_aggs = F.min("conv_id").alias("conv_id"), *(
        F.sum(name).alias(name) for name in _SUM_COLUMNS
    )
    shared_nodes = (
        nodes.filter("shared")
        .groupBy("node_id", "parent_id", "turn_id", "depth")
        .agg(*node_aggs)
    )
    shared_nodes = materialize(shared_nodes, "shared-nodes")
    parents = broadcast_if_small(
        shared_nodes.selectExpr("node_id AS parent_id", "conv_id AS least_of_parent")
    )
    return (
        nodes.filter("NOT shared")
        .unionByName(shared_nodes, allowMissingColumns=True)
        .join(parents, "parent_id", "left")
        .withColumn("parent_conv_id", coalesce("least_of_parent", "parent_conv_id"))
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            *_SUM_COLUMNS,
            "node_id",
            "parent_id",
            "turn_id",
        )
    )


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Compute one block's partial aggregates for every node on the path of its own (non-boundary) keys."""
    tree = Node()
    for idx, key in enumerate(block["key"].to_pylist()):
        tree.insert(key, idx)
    parent, turn_ids, key_idx = zip(*tree.aligned(_DIGEST_BYTES))
    node_ids, level = _compute_node_ids(parent, turn_ids)
    parent, key_idx = np.array(parent), np.array(
        [-1 if idx is None else idx for idx in key_idx]
    )
    nodes_by_level = np.split(np.argsort(level), np.cumsum(np.bincount(level))[:-1])

    def map_to_nodes(values: np.ndarray, default: int = 0) -> np.ndarray:
        return np.where(key_idx >= 0, values[key_idx], default)

    def reduce_subtrees(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        for nodes in nodes_by_level[:0:-1]:
            reducer.at(values, parent[nodes], values[nodes])
        return values

    side = block["side"].to_numpy()
    local_stats = {
        name: map_to_nodes(block[name].to_numpy() * (side == _OWN))
        for name in _SUM_COLUMNS
    }
    in_prev_block, in_next_block = (
        reduce_subtrees(map_to_nodes(side == neighbour)) > 0
        for neighbour in (_EARLIER, _LATER)
    )
    n_convs = reduce_subtrees(local_stats["n_convs"])
    is_new = (n_convs > 0) & ~in_prev_block

    # Each node takes its minimum conv_id, depth and word count from the first of its keys in this sort order.
    conv_ids = block["conv_id"].combine_chunks()
    order = np.lexsort(
        (
            conv_ids.fill_null(0).to_numpy(),
            conv_ids.is_null().to_numpy(zero_copy_only=False),
            side != _OWN,
        )
    )
    min_key_idx = order[
        reduce_subtrees(map_to_nodes(np.argsort(order), len(order)), np.minimum)
    ]
    word_count_lists = block["words"].combine_chunks()
    word_counts = word_count_lists.values.to_numpy()[
        word_count_lists.offsets.to_numpy()[min_key_idx] + level
    ]

    is_root = parent < 0
    is_leaf = is_new & (
        np.bincount(parent[~is_root], minlength=len(parent)) + local_stats["n_children"]
        == 0
    )
    columns = {
        "node_id": node_ids,
        "parent_id": node_ids.take(pa.array(parent, mask=is_root)),
        "turn_id": pa.array(turn_ids, pa.binary(), mask=is_root),
        "depth": block["depth"].to_numpy()[min_key_idx] + level,
        "conv_id": conv_ids.take(min_key_idx),
        "parent_conv_id": conv_ids.take(pa.array(min_key_idx[parent], mask=is_root)),
        "n_convs": n_convs,
        "n_children": np.bincount(parent[is_new & ~is_root], minlength=len(parent))
        + local_stats["n_children"],
        "n_leaves": reduce_subtrees(is_leaf + local_stats["n_leaves"]),
        "saved_tokens": reduce_subtrees(
            (n_convs - is_new) * word_counts + local_stats["saved_tokens"]
        ),
        "shared": in_prev_block | in_next_block,
    }
    return pa.table(columns).filter(n_convs > 0)


def _compute_node_ids(
    parents: tuple[int, ...], turn_ids: tuple[bytes, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Return each node's id (the short digest of its key prefix) and level below its root. Expects depth-first order."""
    node_ids = []
    levels = []
    hash_stack = [hashlib.sha256()]
    for parent, turn_id in zip(parents, turn_ids):
        level = levels[parent] + 1 if parent >= 0 else 0
        hash_stack[level + 1 :] = [hash_stack[level].copy()]
        hash_stack[-1].update(turn_id)
        node_ids.append(hash_stack[-1].digest()[:_DIGEST_BYTES])
        levels.append(level)
    return pa.array(node_ids, pa.binary()), np.array(levels)
