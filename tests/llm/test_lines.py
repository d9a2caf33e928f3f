"""Tests for line-level deduplication. All notices are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetwake.llm.documents import DocumentFields
from fleetwake.llm.lines import LineIndex
from tests.llm.support import documents, generate_text
from tests.support import killed_at_move, collect_sorted_rows

NOTICE = "All rights in this invented notice are reserved"


def brute_force_line_dedup(
    rows: list[tuple], min_chars: int = 40, min_docs: int = 5
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_multi_level_backfill_matches_brute_force(spark, target):
    rng = random.Random(0)
    line_pool = [generate_text(n, 8) for n in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        NOTICE,
    ] * 12

    def sample_line() -> str:
        line = rng.choice(line_pool)
        return rng.choice([line, line, line.upper(), f" \t{line}\v\r", f"\xa0{line}"])

    rows = [
        (7 * n - 90, "\n".join(sample_line() for _ in range(n % 9))) for n in range(300)
    ]
    rows += [
        (3000, None),
        (3001, "\n".join([NOTICE, "x"] * 20_000)),
        (3002, f"{NOTICE}\n\n{NOTICE}\n"),
    ]
    index = LineIndex(spark, str(target), buckets=3, runs_per_level=2)
    assert collect_sorted_rows(
        index.backfill(documents(spark, rows), "all", batches=5).report()
    ) == brute_force_line_dedup(rows)
    assert [run.level for run in index.runs] == [2, 0] and len(index.superseded()) == 6
    for file in target.glob("runs/*/*.parquet"):
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(set(hashes))


def test_line_is_kept_in_earliest_batch_and_retried_batch_is_counted_once(
    spark, target
):
    monday_df = documents(spark, [(1, f"{NOTICE}\none"), (2, f"two\n{NOTICE}")])
    tuesday_df = documents(spark, [(3, f"three\n{NOTICE}")])
    LineIndex(spark, str(target), buckets=2).add(monday_df, "monday")
    with killed_at_move(0):
        LineIndex(spark, str(target)).add(tuesday_df, "tuesday")
    index = LineIndex(spark, str(target), min_chars=1)
    assert collect_sorted_rows(
        index.strip(monday_df, min_docs=3).documents()
    ) == collect_sorted_rows(monday_df)

    index.add(tuesday_df, "tuesday")
    index.add(tuesday_df, "tuesday")
    assert collect_sorted_rows(index.entries().drop("hash")) == [(3, 2)]
    stripped_df = index.strip(monday_df.union(tuesday_df), min_docs=3).documents()
    assert collect_sorted_rows(stripped_df.drop("source")) == [
        (1, "one"),
        (2, f"two\n{NOTICE}"),
        (3, "three"),
    ]


def test_add_merges_batch_without_shuffling_existing_runs(spark, target, monkeypatch):
    index = LineIndex(spark, str(target), buckets=3)
    plans = []
    index.add(documents(spark, [(1, NOTICE)]), "first")
    original_write = index._write

    def capture_plan_and_write(entries, level):
        plans.append(entries._jdf.queryExecution().executedPlan().toString())
        return original_write(entries, level)

    monkeypatch.setattr(index, "_write", capture_plan_and_write)
    index.add(documents(spark, [(2, NOTICE)]), "second")
    plan_nodes = plans[0].splitlines()
    (scan_idx,) = (i for i, node in enumerate(plan_nodes) if "Bucketed: true" in node)
    assert any("SortMergeJoin" in node and "LeftAnti" in node for node in plan_nodes)
    assert not any("Exchange" in node for node in plan_nodes[scan_idx - 2 : scan_idx])


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark, target):
    rows = [
        (None, f"{NOTICE}\na"),
        (1, NOTICE),
        (1, NOTICE),
        (2, f"b\n{NOTICE}"),
        (2, NOTICE),
        (3, None),
    ]
    expected_rows = [(None, "a"), (1, ""), (1, ""), *rows[3:]]
    docs = documents(spark, rows, True).withColumnRenamed("text", "a.b")
    fields = DocumentFields(text="a.b")
    index = LineIndex(spark, str(target), buckets=2)
    stripped = index.backfill(docs, "all", min_docs=4, batches=2, fields=fields)
    assert collect_sorted_rows(stripped.documents()) == collect_sorted_rows(
        documents(spark, expected_rows, True)
    )
    assert collect_sorted_rows(
        index.strip(docs, min_docs=5, fields=fields).documents()
    ) == collect_sorted_rows(docs)


def test_empty_index_drops_nothing_and_invalid_config_is_rejected(spark, target):
    docs = documents(spark, [(1, NOTICE)])
    assert collect_sorted_rows(
        LineIndex(spark, str(target)).strip(docs, min_docs=1).report()
    ) == [(1, 1, 0, NOTICE)]
    with pytest.raises(ValueError, match="two runs"):
        LineIndex(spark, str(target), runs_per_level=1)
