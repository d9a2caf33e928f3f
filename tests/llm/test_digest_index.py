import random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from fleetwake.llm.digest_index import DigestIndex
from tests.llm.support import documents
from tests.support import killed_at_move, collect_sorted_rows


def test_add_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    def add_batch(rows):
        result_df = DigestIndex(spark, str(index_dir), buckets=2 + len(rows)).add(
            documents(spark, rows, True)
        )
        return collect_sorted_rows(result_df.drop("digest"))

    index_dir = tmp_path / "it's 100%"
    first_batch = [
        (1, "One"),
        (2, "oNE"),
        (3, "É"),
        (4, None),
        (4, ""),
        (None, "one"),
        (None, "alone"),
    ]
    expected = [
        (None, None, True),
        (None, 2, False),
        (1, 2, False),
        (2, 2, True),
        (3, 3, True),
        *[(4, 4, True)] * 2,
    ]
    assert add_batch(first_batch) == expected
    assert add_batch([(9, "ONE"), (8, "é"), (7, "one "), (6, "x" * 3_000_000)]) == [
        *((n, n, True) for n in (6, 7, 8)),
        (9, 2, False),
    ]
    assert add_batch(first_batch) == expected
    assert DigestIndex(spark, str(index_dir)).entries().count() == 7
    assert spark.catalog.listTables() == []


def test_index_is_sorted_and_not_shuffled_in_anti_join(
    spark, configure, capsys, target
):
    index = DigestIndex(spark, str(target), buckets=3)
    batch = (
        index.add(documents(spark, [(n, f"text {n}") for n in range(50)]))
        .select("digest")
        .toArrow()
    )
    digests_by_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in target.glob("digests/*.parquet")
    ]
    assert len(digests_by_file) == 3 and all(
        digests == sorted(digests) for digests in digests_by_file
    )

    configure({"spark.sql.adaptive.enabled": False})
    index.unseen(spark.createDataFrame(batch)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_add_reads_index_once_per_batch_and_matches_in_memory_dedup(spark, target):
    index, keep_ids, rng = (
        DigestIndex(spark, str(target), buckets=3),
        {},
        random.Random(0),
    )
    for _ in range(3):
        rows = [
            (rng.randrange(10**9), f"{rng.choice('aAéÉ')}{rng.randrange(30)}")
            for _ in range(60)
        ]
        keep_ids = {
            text.encode().lower(): doc_id for doc_id, text in sorted(rows)
        } | keep_ids
        with mock.patch.object(
            index, "entries", side_effect=index.entries
        ) as entries_spy:
            actual = collect_sorted_rows(
                index.add(documents(spark, rows)).select("doc_id", "keep_id")
            )
        assert actual == sorted(
            (doc_id, keep_ids[text.encode().lower()]) for doc_id, text in rows
        )
        assert entries_spy.call_count == 1


def make_numbered_documents(spark, ids: range):
    return documents(spark, [(n, f"text {n % 100}") for n in ids])


def test_full_buckets_are_compacted_into_sorted_files_used_by_later_batches(
    spark, target
):
    index = DigestIndex(spark, str(target), buckets=3, files_per_bucket=1)
    stale_index = DigestIndex(spark, str(target))
    index.add(
        make_numbered_documents(spark, range(40)).union(
            documents(spark, [(None, "no id")])
        )
    )
    assert index.superseded() == []

    result_df = index.add(make_numbered_documents(spark, range(120, 180)))
    digests_by_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in target.glob("digests-*/*.parquet")
    ]
    assert len(digests_by_file) == 3 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    assert index.superseded() == [f"file:{target}/digests"]
    assert collect_sorted_rows(result_df.filter("kept").select("doc_id")) == [
        (n,) for n in range(140, 180)
    ]

    stale_index.add(make_numbered_documents(spark, range(279, 281)))
    assert collect_sorted_rows(index.entries().select("keep_id")) == [
        (n,) for n in (None, *range(40), *range(140, 180), 280)
    ]


def test_interrupted_compaction_leaves_index_unchanged(spark, target):
    index = DigestIndex(spark, str(target), buckets=2)
    index.compact()
    index.add(make_numbered_documents(spark, range(10)))
    entries_before = collect_sorted_rows(index.entries())
    with killed_at_move(0):
        index.compact()
    assert (
        collect_sorted_rows(index.entries()) == entries_before
        and len(entries_before) == 10
        and len(index.superseded()) == 2
    )


def test_compacted_index_skips_sort_in_join(spark, configure, capsys, target):
    index = DigestIndex(spark, str(target), buckets=2)
    batch = (
        [
            index.add(make_numbered_documents(spark, ids))
            for ids in (range(20), range(20, 40))
        ][0]
        .select("digest")
        .toArrow()
    )
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
        }
    )

    def count_sorts_in_plan() -> int:
        index.unseen(spark.createDataFrame(batch)).explain()
        return capsys.readouterr().out.count("Sort [")

    assert count_sorts_in_plan() == 2
    index.compact()
    assert count_sorts_in_plan() == 1


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        DigestIndex(spark, str(tmp_path / "index [1]"))


def test_rejects_zero_files_per_bucket(spark, target):
    with pytest.raises(ValueError, match="room for a file"):
        DigestIndex(spark, str(target), files_per_bucket=0)
