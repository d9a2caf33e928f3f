"""Incremental exact deduplication against all previous batches, with DataFrame operations only."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetwake.files import Folder, literal_path
from fleetwake.llm.documents import DocumentFields, lower_ascii, sha256
from fleetwake.operators.joins import join_group_aggregates, sealed
from fleetwake.sinks.batches import CommitLog
from fleetwake.workspace import materialize

_LAYOUT_FILE = "layout.json"
_TABLE_NAME = "digests"


class DigestIndex:
    """A persistent table mapping each text's SHA-256 ``digest`` to the ``keep_id`` of its canonical document.

    The table is bucketed and sorted by digest, so a join shuffles only the incoming batch and never
    the index. ``buckets`` applies only when the index is created; allow one per 20 million expected texts.
    Texts are duplicates if they are identical after ``normalize``, which must be the same for every batch.
    Each batch adds a file per bucket, and the index is compacted once the average exceeds ``files_per_bucket``.
    Concurrent writers are not supported: only one job may add or compact at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 64,
        normalize: Callable[[Column], Column] = lower_ascii,
        files_per_bucket: int = 16,
    ) -> None:
        if files_per_bucket < 1:
            raise ValueError("a bucket must have room for a file")
        self.spark = spark
        self.normalize = normalize
        self.files_per_bucket = files_per_bucket
        self._folder = folder = Folder(spark, path)
        if literal_path(folder.uri) != folder.uri:
            raise ValueError(
                f"Spark would take the location of this table for a pattern: {folder.uri}"
            )
        if not folder.exists(_LAYOUT_FILE):
            folder.write_bytes(_LAYOUT_FILE, json.dumps({"buckets": buckets}).encode())
        self.buckets = int(json.loads(folder.read_bytes(_LAYOUT_FILE))["buckets"])

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._as_table(self._current()) as table_name:
            return self.spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return self._merge(digests, self.entries(), "left_anti")

    def add(
        self, docs: DataFrame, fields: DocumentFields = DocumentFields()
    ) -> DataFrame:
        """Index a batch's new texts and return ``doc_id``, ``digest``, ``keep_id`` and ``kept`` for each input row.

        The canonical document for a text is the one with the largest id in the first batch that contained it; null
        ids sort lowest. ``kept`` is true where ``doc_id`` equals ``keep_id``, so rows with the same id and text get
        the same flag. This is idempotent: retrying a batch returns the same result and appends nothing.
        """
        digest = sha256(self.normalize(fields.whole_text())).alias("digest")
        doc_digests = materialize(docs.select(fields.doc_id(), digest), "digests")
        batch_entries = doc_digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id")
        )
        # Scan the index once for the entries that match this batch. Deduplicate before the join to avoid skew:
        # a bucketed join partition cannot be split, no matter how many rows share a digest.
        existing_entries = materialize(
            self._merge(batch_entries.select("digest"), self.entries(), "inner"),
            "known",
        )
        new_entries = sealed(self._merge(batch_entries, existing_entries, "left_anti"))
        with self._as_table(current_folder := self._current()) as table_name:
            new_entries.write.insertInto(table_name)
        if (
            len(self._folder.names(current_folder))
            > self.files_per_bucket * self.buckets
        ):
            self.compact()
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return join_group_aggregates(
            doc_digests, existing_entries.union(new_entries), ["digest"]
        ).select("doc_id", "digest", "keep_id", is_kept)

    def compact(self) -> None:
        """Rewrite the index into a new folder as one sorted file per bucket, without a shuffle.

        The new folder takes effect only once it is in the commit log, so a failure at any point leaves a complete index.
        """
        commit_log = CommitLog(self._folder)
        new_folder = f"{_TABLE_NAME}-{uuid.uuid4().hex}"
        # The groupBy forces Spark to read all files of a bucket in a single task.
        compacted = self.entries().groupBy("digest").agg(F.max("keep_id"))
        with self._as_table(new_folder) as table_name:
            compacted.write.insertInto(table_name)
        commit_log.append({"table": new_folder})

    def superseded(self) -> list[str]:
        """Return the folders of old or uncommitted index versions, which the caller may delete while no job is running."""
        current_folder = self._current()
        return [
            self._folder.path(name)
            for name in self._folder.names()
            if name.startswith(_TABLE_NAME) and name != current_folder
        ]

    def _current(self) -> str:
        """Return the name of the active index folder. It is not cached, since another job may have compacted the index."""
        return (CommitLog(self._folder).last() or {"table": _TABLE_NAME})["table"]

    def _merge(self, digests: DataFrame, entries: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            entries.hint("merge"), "digest", how
        )

    @contextmanager
    def _as_table(self, folder: str) -> Iterator[str]:
        """Temporarily register the folder as a table, since Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._folder.create(folder).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
