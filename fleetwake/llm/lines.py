"""Remove boilerplate lines repeated across documents (menus, notices, signatures) using only DataFrame operations.

Line hashes are stored LSM-style in *runs*: immutable Parquet tables that are bucketed and sorted by hash. Each new
batch identifies its previously unseen hashes with a sort-merge anti-join against every run, and is written as a
level 0 run. Once a level is full, its runs are compacted into a single run at the next level. As a result, a batch
joins against few runs, those joins never shuffle the runs, and each hash is rewritten only once per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetwake.files import Folder, literal_path
from fleetwake.functions.values import holds
from fleetwake.llm.documents import DocumentFields, lower_ascii, short_digest
from fleetwake.operators.joins import broadcast_if_small, sealed
from fleetwake.sinks.batches import CommitLog
from fleetwake.workspace import materialize

_ENTRY_SCHEMA = "hash BINARY, n_docs BIGINT, keep_id BIGINT"
_WHITESPACE_CHARS = " \t\n\v\f\r"


class IndexRun(NamedTuple):
    name: str
    level: int


class StrippedLines(NamedTuple):
    """Each input ``row`` with its ``text`` after repeated lines are removed."""

    rows: DataFrame
    fields: DocumentFields

    def documents(self) -> DataFrame:
        """Return all rows in the input schema. Texts with no dropped lines, including nulls, are unchanged."""
        stripped_row = col("row").withField(f"`{self.fields.text}`", col("text"))
        row = when(col("n_dropped") > 0, stripped_row).otherwise(col("row"))
        return self.rows.select(row.alias("row")).select("row.*")

    def report(self) -> DataFrame:
        """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text`` per input row."""
        return self.rows.select("doc_id", "n_lines", "n_dropped", "text")


class LineIndex:
    """A persistent index of each line's document frequency and the id of the document that retains it.

    Texts are split on line feeds; a null or empty text is one empty line. Lines are trimmed and ASCII-lowercased
    before comparison, and those shorter than ``min_chars`` are ignored. A line is owned by the document with the
    largest id in the first batch that contains it. Null ids sort lowest, and all rows with the owning id retain the
    line. Rows in a batch with the same id and text count as one document.

    ``min_chars`` and ``buckets`` are fixed once the first batch is added; allow one bucket per 20 million expected
    lines. A level is compacted when it has ``runs_per_level`` runs. Batches must not be added concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 40,
        buckets: int = 64,
        runs_per_level: int = 4,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("a level must have room for two runs")
        self.spark = spark
        self.runs_per_level = runs_per_level
        self._folder = Folder(spark, path)
        if literal_path(self._folder.uri) != self._folder.uri:
            raise ValueError(
                f"Spark would take the location of these tables for a pattern: {self._folder.uri}"
            )
        self._log = CommitLog(self._folder)
        state = self._log.last() or {
            "min_chars": min_chars,
            "buckets": buckets,
            "runs": [],
            "batches": [],
        }
        self.min_chars = state["min_chars"]
        self.buckets = state["buckets"]
        self.batches = state["batches"]
        self.runs = [IndexRun(*run) for run in state["runs"]]

    def add(
        self,
        docs: DataFrame,
        batch_name: str,
        fields: DocumentFields = DocumentFields(),
    ) -> None:
        """Index the lines of ``docs``. An already committed ``batch_name`` is skipped, so reruns are idempotent."""
        self._add_lines(self._lines(docs, fields), batch_name)

    def strip(
        self,
        docs: DataFrame,
        min_docs: int = 5,
        fields: DocumentFields = DocumentFields(),
    ) -> StrippedLines:
        """Drop lines indexed in at least ``min_docs`` documents, except from the document that owns them."""
        lines = materialize(self._lines(docs, fields), "lines")
        lookup_hashes = (
            lines.select("hash")
            .distinct()
            .repartition(self.buckets, "hash")
            .hint("merge")
        )
        matched_entries = [
            self._read(run).join(lookup_hashes, "hash", "left_semi")
            for run in self.runs
        ]
        return _strip_repeated_lines(
            docs, lines, self._merged(matched_entries), min_docs, fields
        )

    def backfill(
        self,
        docs: DataFrame,
        name: str,
        min_docs: int = 5,
        batches: int = 5,
        fields: DocumentFields = DocumentFields(),
    ) -> StrippedLines:
        """Index a corpus in equal-width id ranges, highest ids first, then strip it. Lines are hashed only once.

        An interrupted backfill resumes after its last committed batch when rerun with the same ``name`` and documents.
        """
        lines = materialize(self._lines(docs, fields), "lines")
        doc_id = col("doc.doc_id")
        min_id, max_id = lines.agg(
            zeroifnull(F.min(doc_id)), zeroifnull(F.max(doc_id))
        ).first()
        boundaries = [
            min_id + (max_id - min_id) * n // batches for n in range(1, batches)
        ]
        batch_index = sum(
            (holds(doc_id > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        for n in reversed(range(batches)):
            self._add_lines(
                lines.filter(batch_index == n), f"{name}, range {n + 1} of {batches}"
            )
        return _strip_repeated_lines(docs, lines, self.entries(), min_docs, fields)

    def entries(self) -> DataFrame:
        """Return each line's ``hash``, document frequency (``n_docs``) and owning document id (``keep_id``)."""
        return self._merged(map(self._read, self.runs))

    def superseded(self) -> list[str]:
        """List the directories of compacted or uncommitted runs. Delete them only while no job is running."""
        active_names = {run.name for run in self.runs}
        return [
            self._folder.path(f"runs/{name}")
            for name in self._folder.names("runs")
            if name not in active_names
        ]

    def _lines(self, docs: DataFrame, fields: DocumentFields) -> DataFrame:
        lines = docs.select(_document_fingerprint(fields), fields.whole_text())
        lines = lines.select(
            "doc", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        trimmed = btrim("line", lit(_WHITESPACE_CHARS))
        line_hash = short_digest(lower_ascii(trimmed)).alias("hash")
        return lines.filter(length(trimmed) >= self.min_chars).select(
            "doc", "line_no", line_hash
        )

    def _add_lines(self, lines: DataFrame, batch_name: str) -> None:
        if batch_name not in self.batches:
            aggs = count_distinct("doc").alias("n_docs"), F.max("doc.doc_id").alias(
                "keep_id"
            )
            line_counts = materialize(
                lines.groupBy("hash").agg(*aggs), "counted"
            ).repartition(self.buckets, "hash")
            new_hashes = line_counts.drop("n_docs")
            for run in self.runs:
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), "hash", "left_anti"
                )
            # Hashes found in an earlier run add to the count but get a null keep_id, so their owner does not change.
            entries = line_counts.drop("keep_id").join(
                new_hashes.hint("merge"), "hash", "left"
            )
            self._commit(
                [*self.runs, self._write(entries, level=0)], [*self.batches, batch_name]
            )
        self._compact()

    def _compact(self) -> None:
        for level in range(max(run.level for run in self.runs) + 1):
            level_runs = [run for run in self.runs if run.level == level]
            if len(level_runs) >= self.runs_per_level:
                merged = self._merged(map(self._read, level_runs)).repartition(
                    self.buckets, "hash"
                )
                other_runs = [run for run in self.runs if run not in level_runs]
                self._commit(
                    [*other_runs, self._write(merged, level + 1)], self.batches
                )

    def _merged(self, runs: Iterable[DataFrame]) -> DataFrame:
        # Spark 4.1 treats a plain union of bucketed tables as bucketed too, and would not aggregate across them.
        tables = list(map(sealed, runs)) or [
            self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        ]
        aggs = F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
        return reduce(DataFrame.union, tables).groupBy("hash").agg(*aggs)

    def _commit(self, runs: list[IndexRun], batches: list[str]) -> None:
        """Append the new state to the commit log. Only committed runs are visible, so partial writes are never read."""
        self._log.append(
            {
                "min_chars": self.min_chars,
                "buckets": self.buckets,
                "runs": runs,
                "batches": batches,
            }
        )
        self.runs, self.batches = runs, batches

    def _read(self, run: IndexRun) -> DataFrame:
        with self._as_table(run) as table:
            return self.spark.table(table)

    def _write(self, entries: DataFrame, level: int) -> IndexRun:
        run = IndexRun(f"level{level}-{uuid.uuid4().hex}", level)
        self._folder.create(f"runs/{run.name}")
        with self._as_table(run) as table:
            entries.select("hash", "n_docs", "keep_id").write.insertInto(table)
        return run

    @contextmanager
    def _as_table(self, run: IndexRun) -> Iterator[str]:
        """Temporarily register a run as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        location = self._folder.path(f"runs/{run.name}").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet
            CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _strip_repeated_lines(
    docs: DataFrame,
    lines: DataFrame,
    entries: DataFrame,
    min_docs: int,
    fields: DocumentFields,
) -> StrippedLines:
    frequent_lines = materialize(
        entries.filter(col("n_docs") >= min_docs).drop("n_docs"), "common-lines"
    )
    dropped_lines = (
        lines.join(broadcast_if_small(frequent_lines), "hash")
        .filter(~col("doc.doc_id").eqNullSafe(col("keep_id")))
        .groupBy("doc")
        .agg(collect_set("line_no").alias("dropped"))
    )
    rows = docs.select(_document_fingerprint(fields), struct("*").alias("row"))
    rows = rows.join(
        broadcast_if_small(materialize(dropped_lines, "dropped-lines")), "doc", "left"
    )
    text = make_valid_utf8(coalesce(col("row")[fields.text], lit("")))
    rows = sealed(rows.withColumn("lines", split(text, "\n")))
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_lines = coalesce(
        transform(kept_line_nos, lambda line_no: get("lines", line_no)), "lines"
    )
    n_lines, n_dropped = (
        zeroifnull(array_size(name)).cast("bigint") for name in ("lines", "dropped")
    )
    output_cols = (
        n_lines.alias("n_lines"),
        n_dropped.alias("n_dropped"),
        array_join(kept_lines, "\n").alias("text"),
    )
    return StrippedLines(rows.select("doc.doc_id", "row", *output_cols), fields)


def _document_fingerprint(fields: DocumentFields) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Every line carries it, so it stays small."""
    return struct(
        fields.doc_id(), xxhash64(fields.whole_text()).alias("text_hash")
    ).alias("doc")
