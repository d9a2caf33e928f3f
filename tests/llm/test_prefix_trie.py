"""Tests for the prefix trie, using synthetic conversations."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm import radix
from fleetwake.llm.prefix_trie import build_prefix_trie
from fleetwake.llm.queries import describe_prefix_trie
from tests.llm.support import generate_text, sha256, turns
from tests.support import collect_sorted_rows

TRIE_STAT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each prefix's statistics and a checksum of the IDs of conversations that end at it."""
    ids_by_prefix = defaultdict(list)
    subtree_nodes = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            ids_by_prefix[tuple(messages[:depth])].append(conv_id)
    for node in ids_by_prefix:
        for depth in range(len(node) + 1):
            subtree_nodes[node[:depth]].append(node)
    return sorted(
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            sum(len(other) == len(node) + 1 for other in subtree_nodes[node]),
            sum(len(subtree_nodes[other]) == 1 for other in subtree_nodes[node]),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode().split())
                for other in subtree_nodes[node]
                if other
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in ids_by_prefix.items()
    )


def generate_branching_conversations(
    count: int, seed: int = 0
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a random prefix of an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        parent = rng.choice(conversations)
        suffix = [
            (rng.choice("ua"), generate_text(rng.randrange(4), 3))
            for _ in range(rng.choice([0, 1, 2, 5]))
        ]
        conversations.append(
            parent[
                : rng.choice([1, rng.randint(0, len(parent)), len(parent), len(parent)])
            ]
            + suffix
        )
    return dict(
        zip(rng.sample(range(-200_000, 200_000), len(conversations)), conversations)
    )


def to_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [
        (conv_id, 3 * n - 4, *turn)
        for conv_id, messages in conversations.items()
        for n, turn in enumerate(messages)
    ][::-1]


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"aa", b"ab", b"ba", b"\0\xff"]), min_size=1, max_size=4
        ).map(b"".join)
    )
)
@settings(deadline=None, database=None)
def test_radix_tree_yields_aligned_prefixes_in_sorted_order(keys):
    tree, values, actual = radix.Node(), {}, []
    for index, key in enumerate(keys):
        tree.insert(key, index)
        values[key] = index
    for parent, suffix, value in tree.aligned(2):
        actual.append(((actual[parent][0] if parent >= 0 else b"") + suffix, value))
    prefixes = sorted({key[:end] for key in keys for end in range(2, len(key) + 1, 2)})
    assert actual == [(prefix, values.get(prefix)) for prefix in prefixes]


def test_radix_node_resizes_and_compresses_paths():
    tree, capacities = radix.Node(b"abc"), {}
    for count, byte in enumerate(random.Random(0).sample(range(256), 256), 1):
        for value in (-1, byte):
            tree.insert(b"abc" + bytes([byte]) + b"xy", value)
        capacities[type(tree.children)] = count
        assert [value for *_, value in tree.aligned(6)] == sorted(
            value for *_, value in tree.aligned(6)
        )
    assert capacities == {
        radix.Node4: 4,
        radix.Node16: 16,
        radix.Node48: 48,
        radix.Node256: 256,
    }
    assert tree.prefix == b"abc" and {
        child.prefix for _, child in tree.children.items()
    } == {b"xy"}
    assert [value for *_, value in tree.aligned(6)] == list(range(256))


@pytest.mark.parametrize(
    "sizes",
    [{"block_turns": 60, "section_turns": 50}, {"block_turns": 9, "section_turns": 3}],
)
def test_nodes_match_brute_force_for_any_block_and_section_size(spark, sizes):
    conversations = generate_branching_conversations(400)
    ids = turns(spark, [(conv_id,) for conv_id in conversations])
    trie = build_prefix_trie(turns(spark, to_turn_rows(conversations)), ids, **sizes)
    assert collect_sorted_rows(trie.nodes.select(TRIE_STAT_COLUMNS)) == [
        node[:-1] for node in brute_force_trie(conversations)
    ]
    depths = trie.endings.join(trie.nodes.select("node_id", "depth"), "node_id").drop(
        "node_id"
    )
    assert collect_sorted_rows(depths) == sorted(
        (conv_id, len(messages)) for conv_id, messages in conversations.items()
    )


def test_report_matches_brute_force_for_edge_cases_and_many_duplicate_conversations(
    spark,
):
    long_text = generate_text(1, 50_000)
    conversations = generate_branching_conversations(60) | {
        70_000 * n: [("user", "hello there")] for n in range(3, 40)
    }
    rows = to_turn_rows(conversations) + [
        (1, 5, "u", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "u", long_text),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        *[(5, 1, "a", " x\ty ")] * 2,
        (6, 0, "a", " x\ty "),
    ]
    conversations |= dict.fromkeys([1, 2], [("", ""), ("u", long_text)]) | {
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    conversations |= {5: [("a", " x\ty ")] * 2, 6: [("a", " x\ty ")]}
    ids = turns(spark, [(conv_id,) for conv_id in conversations] * 2)
    assert collect_sorted_rows(
        describe_prefix_trie(turns(spark, rows, True), ids)
    ) == brute_force_trie(conversations)


def test_tied_turns_sort_deterministically_and_null_ids_form_one_conversation(spark):
    rows = [
        (1, 0, "u", "x"),
        (1, 0, "a", "y"),
        (None, 7, "a", "y"),
        (None, 7, "u", "x"),
        (None, 8, "u", "z"),
    ]
    assert collect_sorted_rows(
        build_prefix_trie(turns(spark, rows)).nodes.select(TRIE_STAT_COLUMNS)
    ) == [
        (None, 3, 1, 1, 0, 1, 0),
        (1, 0, None, 2, 1, 1, 2),
        (1, 1, 1, 2, 1, 1, 2),
        (1, 2, 1, 2, 1, 1, 1),
    ]


def test_empty_input_has_no_root_node(spark):
    assert describe_prefix_trie(turns(spark, []), turns(spark, [])).collect() == []
