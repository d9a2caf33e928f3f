import os
import shutil
import zlib
from unittest import mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetwake.llm.stages import StageCheckpoints
from fleetwake.llm.token_files import read_token_files
from fleetwake.sources.tables import read_table
from fleetwake.workspace import materialize
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text
from tests.support import (
    SimulatedCrash,
    killed_at_move,
    collect_sorted_rows,
    list_visible_names,
)


def run_stages(spark, docs, data_dir: str) -> list[list[dict]]:
    """Run the pipeline stages in order and return the input rows followed by each stage's output rows."""
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return [result.toArrow().to_pylist() for result in results]


def ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def words(rows: list[dict]) -> int:
    return sum(len((row["text"] or "").encode().split()) for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    raw, non_toxic, deduped, decontaminated, mixed, tokenized = run_stages(
        spark, docs, sample_dir
    )
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    removed_labels = [labels[doc_id] for doc_id in labels.keys() - ids(non_toxic)]
    assert (
        sum(removed_labels) >= 0.9 * sum(labels.values())
        and removed_labels.count(0) <= 2
    )

    assert len({row["text"] for row in deduped}) == len(deduped) > 0.8 * len(
        non_toxic
    ) and ids(deduped) < ids(non_toxic)
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    assert ids(decontaminated) == {
        row["doc_id"]
        for row in deduped
        if not any(item in row["text"] for item in items)
    }
    assert (
        ids(mixed) < ids(decontaminated) < ids(deduped) < ids(raw)
        and abs(words(mixed) - words(decontaminated)) <= 10
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert sorted(row["doc_id"] for row in tokenized) == sorted(
        row["doc_id"] for row in mixed
    )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, odd_corpus):
    rows = [
        (-(n % 5) or None, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    raw, non_toxic, deduped, decontaminated, mixed, tokenized = run_stages(
        spark, documents(spark, rows, True), odd_corpus
    )

    def get_text_indices(stage_rows: list[dict]) -> list[int]:
        return sorted(EDGE_CASE_TEXTS.index(row["text"]) for row in stage_rows)

    # No doc_id has a label, so nothing is toxic. Deduplication keeps the text with the lowest ID in each group.
    assert get_text_indices(non_toxic) == get_text_indices(raw)
    assert get_text_indices(deduped) == sorted(
        set(range(len(EDGE_CASE_TEXTS))) - {0, 1, 3, 16, 20}
    )
    leaked = {row["text"] for row in deduped} - {row["text"] for row in decontaminated}
    assert leaked == {
        "A",
        EDGE_CASE_TEXTS[8],
        f"{generate_text(3, 50)} {generate_text(4, 30)} {generate_text(5, 50)}",
    }
    assert get_text_indices(mixed) == get_text_indices(
        [row for row in decontaminated if row["text"].encode().split()]
    )
    assert all(row[name] == name for row in mixed for name in CONFLICTING_COLUMNS)
    assert sorted(row["doc_id"] or 0 for row in tokenized) == sorted(
        row["doc_id"] or 0 for row in mixed
    )


def test_interrupted_run_resumes_from_checkpoint_and_writes_token_files(
    spark, odd_corpus, tmp_path
):
    input_dir = shutil.copytree(odd_corpus, tmp_path / "tables")
    output_dir = tmp_path / "out"
    stages = corpus_pipeline.STAGES
    failing_stage = mock.Mock(side_effect=SimulatedCrash)
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*stages[:3], ("mixing", failing_stage)]
    ), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    assert [
        len(list_visible_names(output_dir / "stages" / name)) for name, _ in stages[:3]
    ] == [0, 0, 1]

    with mock.patch.object(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    ):
        returned_rows = collect_sorted_rows(
            corpus_pipeline.run(spark, str(input_dir), str(output_dir))
        )
    stored_rows = [
        (*row[:3], zlib.crc32(row[3]))
        for row in collect_sorted_rows(
            read_token_files(spark, str(output_dir / "tokens"))
        )
    ]
    assert (
        returned_rows
        == stored_rows
        == collect_sorted_rows(
            corpus_pipeline.run(spark, str(input_dir), str(output_dir))
        )
        != []
    )

    os.utime(input_dir / "labels.parquet", (0, 0))
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, str(input_dir), str(output_dir))


def test_completed_stage_files_are_published_after_crash(spark, target):
    def stage(staging_dir: str):
        spark.range(1).write.parquet(f"{staging_dir}/extra")
        return spark.range(3)

    with killed_at_move(1):
        StageCheckpoints(spark, str(target), {}).run("only", stage)
    reopened = StageCheckpoints(spark, str(target), {})
    assert (reopened.finished, reopened.rows().count(), list_visible_names(target)) == (
        ["only"],
        3,
        ["extra", "stages"],
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
