from collections import Counter

import pytest

from fleetwake.llm.mixing import fixed_weights, plan_mix
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

WEIGHTS = fixed_weights({"large": 1, "small": 4, None: 2, "blank": 9})
ROWS = [
    *(
        (n, generate_text(n, 1 + n % 19).replace(" ", " \n", 2), "large")
        for n in range(190)
    ),
    (None, generate_text(1, 100), "small"),
    *((n, generate_text(n, 40), None) for n in range(10)),
    *((1, text, "blank") for text in (None, "", " ")),
    (2, generate_text(2, 600), "unwanted"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS, True), WEIGHTS)


def test_redistributes_excess_budget_from_capped_sources(mix):
    # Of the 3000-word budget, "small" is capped at 300 and the null source at 1200, leaving 1500 for "large".
    totals_df = mix.shares().groupBy("source", "source_size", "target").sum("taken")
    assert collect_sorted_rows(totals_df) == [
        (None, 400, 1200.0, 1200),
        ("blank", 0, 0.0, 0),
        ("large", 1900, 1500.0, 1500),
        ("small", 100, 300.0, 300),
        ("unwanted", 600, 0.0, 0),
    ]


def test_document_shares_match_sequential_allocation_in_key_order(mix):
    budgets = {None: 1200, "large": 1500, "small": 300}
    expected = []
    sorted_rows = sorted(
        mix.docs.select(mix.key, "doc_id", "text", "source").collect(),
        key=lambda row: row.key,
    )
    for source, budget in budgets.items():
        source_rows = [row for row in sorted_rows if row.source == source]
        allocated_words = dict.fromkeys(source_rows, 0)
        for row in source_rows * 3:
            allocated_words[row] += min(
                len(row.text.split()), budget - sum(allocated_words.values())
            )
        expected += [
            (source, row.doc_id, n_words)
            for row, n_words in allocated_words.items()
            if n_words
        ]
    assert Counter(
        collect_sorted_rows(
            mix.shares().filter("taken > 0")["source", "doc_id", "taken"]
        )
    ) == Counter(expected)


def test_mixed_documents_match_word_budgets_exactly(mix, capsys):
    mixed_df, word_counts = mix.documents(), Counter()
    rows = collect_sorted_rows(mixed_df.select("doc_id", "text", "source"))
    for _, text, source in rows:
        word_counts[source] += len(text.split())
    assert word_counts == {None: 1200, "large": 1500, "small": 300}
    assert mixed_df.columns == mix.docs.columns
    truncated_rows = [row for row in rows if row not in ROWS]
    assert len(truncated_rows) <= 1 and all(
        ROWS[doc_id][1].startswith(f"{text} ") for doc_id, text, _ in truncated_rows
    )
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, configure, mix
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert collect_sorted_rows(
        plan_mix(documents(spark, ROWS[::-1]), WEIGHTS).shares()
    ) == collect_sorted_rows(mix.shares())
    assert collect_sorted_rows(
        plan_mix(documents(spark, ROWS), WEIGHTS, seed=1).shares()
    ) != collect_sorted_rows(mix.shares())


def test_duplicate_rows_split_final_partial_epoch(spark):
    mix = plan_mix(
        documents(spark, [(1, generate_text(1, 50_000), "a")] * 2),
        fixed_weights({"a": 1}),
        share=1.5,
    )
    assert sorted(len(row.text.split()) for row in mix.documents().collect()) == [
        25_000,
        25_000,
        50_000,
        50_000,
    ]


@pytest.mark.parametrize(
    ("text", "taken"), [("word", {1: 90, 0: 10}), ("three plain words", {3: 70, 2: 30})]
)
def test_identical_rows_fill_entire_budget(spark, text, taken):
    mix = plan_mix(
        documents(spark, [(1, text, "a")] * 100, True),
        fixed_weights({"a": 1}),
        share=0.9,
    )
    assert Counter(row.taken for row in mix.shares().collect()) == taken
    assert Counter(len(row.text.split()) for row in mix.documents().collect()) == {
        n: taken[n] for n in taken if n
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, [(1, "a", "a")]), fixed_weights({"a": -1}))
