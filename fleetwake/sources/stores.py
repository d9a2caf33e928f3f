"""Storage backends for dumps: a directory on a Hadoop file system, or an HTTP endpoint."""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from fleetwake.files import Folder, parallel_map
from fleetwake.operators.manifest import flag_remote
from fleetwake.operators.requests import Feed
from fleetwake.schema import ColumnSelection
from fleetwake.sources.dumps import (
    DumpFile,
    scan_exact_lines,
    scan_lines,
    scan_manifest,
)
from fleetwake.sources.web import WebStore
from fleetwake.workspace import create_listing_df


class Store(Protocol):
    """Interface that jobs use to access a store. ``dumps`` are the manifest rows found by :meth:`locate`."""

    url: str

    def locate(self, manifest: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Add ``remote_file_exists`` to a manifest of the given feeds."""

    def lines(self, dumps: Sequence[Row], exact: bool = False) -> DataFrame:
        """Read raw lines as ``csv_name``, ``piece`` and ``line_text``. If ``exact``, preserve any byte order mark."""

    def versions(self, dumps: Sequence[Row]) -> list[str]:
        """Return a version string for each dump that changes when the dump does, without reading its content."""

    def rows(self, dumps: Sequence[Row], columns: ColumnSelection = None) -> DataFrame:
        """Read the selected typed columns, plus ``csv_name``, from the dumps."""


class FolderStore:
    """A store of dumps under an ``hdfs://``, ``abfss://``, ``s3a://``, local or similar path.

    ``inventory_df`` is an optional table of the store's ``blob_path`` values. If given, the store is never
    listed and only the blobs in the inventory are visible.
    """

    def __init__(
        self, spark: SparkSession, url: str, inventory_df: DataFrame | None = None
    ) -> None:
        self._folder = Folder(spark, url).require()
        self._inventory = inventory_df
        self.url = self._folder.uri

    def locate(self, manifest: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        return flag_remote(
            manifest,
            self.listing(feeds) if self._inventory is None else self._inventory,
        )

    def lines(self, dumps: Sequence[Row], exact: bool = False) -> DataFrame:
        return (scan_exact_lines if exact else scan_lines)(
            self._folder.spark, self._files(dumps)
        )

    def versions(self, dumps: Sequence[Row]) -> list[str]:
        return parallel_map(self._folder.version, (dump.blob_path for dump in dumps))

    def rows(self, dumps: Sequence[Row], columns: ColumnSelection = None) -> DataFrame:
        return scan_manifest(self._folder.spark, self._files(dumps), columns)

    def listing(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the ``blob_path`` of every entry in the feeds' directories, including empty files."""
        folders = {feed.folder for feed in feeds}
        blob_paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in self._folder.names(folder)
        )
        return create_listing_df(self._folder.spark, blob_path=blob_paths)

    def _files(self, dumps: Sequence[Row]) -> list[DumpFile]:
        return [
            DumpFile(dump.csv_name, self._folder.path(dump.blob_path)) for dump in dumps
        ]


def open_store(spark: SparkSession, store: Store | str) -> Store:
    """Open the store at a URL or path. An existing store instance is returned unchanged."""
    if not isinstance(store, str | os.PathLike):
        return store
    url = str(store)
    return (
        WebStore(spark, url)
        if url.lower().startswith(("http://", "https://"))
        else FolderStore(spark, url)
    )
