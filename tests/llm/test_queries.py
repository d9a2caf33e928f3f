"""Test the corpus reports against their reference SQL on sample, edge-case and empty tables."""

import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetwake.llm import queries
from fleetwake.llm.urls import label_by_content
from fleetwake.sources.tables import read_table
from tests.llm.support import run_sql
from tests.support import assert_same_table, collect_sorted_rows

SQL_STATEMENTS = {
    "language_model_scores": queries.WORD_COUNT_SCORES_SQL,
    "web_archive_round_trip": queries.WEB_ARCHIVE_RECORDS_SQL,
    "exact_duplicates": queries.EXACT_DUPLICATES_SQL,
    "url_verdicts": queries.URL_RULES_SQL,
    "source_mix": queries.SOURCE_TARGETS_SQL,
    "license_labels": queries.LICENSE_PHRASES_SQL,
    "near_duplicates": queries.JACCARD_LINKS_SQL,
    "shared_line_removal": queries.SHARED_LINE_REMOVAL_SQL,
}
REPORTS = [
    *SQL_STATEMENTS,
    "toxicity_scores",
    "benchmark_contamination",
    "token_file_round_trip",
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_corpus, empty_corpus):
    return {"sample": sample_dir, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def result(spark, folders):
    """Look up a result by report name and dataset. Reports run concurrently because small queries leave most cores idle."""

    def run_report(name: str, tables: str):
        return getattr(queries, name)(spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {
        (name, tables): pool.submit(run_report, name, tables)
        for name in REPORTS
        for tables in folders
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_reference_sql(result, folders, name, tables):
    expected = run_sql(SQL_STATEMENTS[name], folders[tables])
    assert_same_table(result(name, tables).select(expected.column_names), expected)


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_returns_no_rows_with_same_column_types(result, name):
    assert result(name, "empty").num_rows == 0
    assert result(name, "empty").schema.types == result(name, "sample").schema.types


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_token_files_match_full_text_tokenization(result, folders, tables):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    docs = collect_sorted_rows(
        pq.read_table(
            f"{folders[tables]}/documents.parquet", columns=["doc_id", "text"]
        )
    )
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in docs
    ]
    assert collect_sorted_rows(result("token_file_round_trip", tables)) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(
                b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
            ),
        )
        for (doc_id, _), start, token_ids in zip(
            docs, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_each_source_meets_its_target_word_count(result, tables):
    mix = result("source_mix", tables)
    source_totals = (
        mix.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    )
    assert all(
        abs(source["taken_sum"] - source["target"]) <= 0.5 for source in source_totals
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in mix.to_pylist())


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(result, sample_dir):
    labelled = result("toxicity_scores", "sample").join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pairs = [
        (row["toxic"], row["predicted"])
        for row in labelled.to_pylist()
        if row["held_out"]
    ]
    assert pairs.count((1, 1)) >= 0.75 * (pairs.count((1, 1)) + pairs.count((1, 0))) > 0
    assert pairs.count((0, 1)) <= 0.02 * pairs.count((0, 0))
    assert all(
        0 <= score <= 1
        for score in result("toxicity_scores", "odd")["score"].to_pylist()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_contamination_flags_exactly_the_documents_quoting_benchmark_items(
    result, folders, tables
):
    flags = result("benchmark_contamination", tables)
    expected = run_sql(queries.QUOTING_DOCUMENTS_SQL, folders[tables])
    contaminated = flags.filter(flags["contaminated"])
    assert collect_sorted_rows(contaminated.select(["doc_id"])) == collect_sorted_rows(
        expected
    )
    assert contaminated["cosine"].null_count == 0


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_page_labels_match_reference_sql(spark, folders, tables):
    labels = label_by_content(read_table(spark, folders[tables], "pages"))
    assert_same_table(labels, run_sql(queries.CONTENT_LABELS_SQL, folders[tables]))


def test_url_verdict_uses_matching_rule_and_falls_back_to_model(result):
    rows = (
        result("url_verdicts", "sample").to_pylist()
        + result("url_verdicts", "odd").to_pylist()
    )
    for row in rows:
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == queries.URL_RULES.get(row["rule"], model_verdict)


def test_license_rules_extend_phrase_based_labels(result):
    label_pairs = set(
        collect_sorted_rows(
            result("license_labels", "sample").select(["base_labels", "labels"])
        )
    )
    assert {
        ("", ""),
        ("", "cc-by-nc-4.0"),
        ("apache", "apache,apache-2.0"),
        ("gpl", "gpl,gpl-3.0"),
    } <= label_pairs
