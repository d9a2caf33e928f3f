"""Select a job's input dumps by store, feed and date range."""

from __future__ import annotations

import copy
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from fleetwake.operators.manifest import build_hourly_manifest
from fleetwake.operators.requests import (
    DEFAULT_BLOB_PREFIX,
    DEFAULT_RESULT_PREFIX,
    Day,
    Prefixes,
    pair_feeds,
    parse_day,
    require_distinct_prefixes,
)
from fleetwake.schema import ColumnSelection
from fleetwake.sources.stores import Store, open_store
from fleetwake.workspace import collect_listing

DUMPS_PER_BATCH = 2000


class DumpSelection:
    """The hourly dumps of a store for the given feeds and date range. Invalid arguments raise ``InvalidRequestError``.

    Jobs commit after every ``dumps_per_batch`` dumps, so an interruption loses at most one batch of work.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: Store | str,
        first_day: Day,
        last_day: Day | None = None,
        blob_prefixes: Prefixes = DEFAULT_BLOB_PREFIX,
        result_prefixes: Prefixes = DEFAULT_RESULT_PREFIX,
        dumps_per_batch: int = DUMPS_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.feeds = require_distinct_prefixes(
            pair_feeds(blob_prefixes, result_prefixes)
        )
        self.first_day = parse_day(first_day)
        self.last_day = self.first_day if last_day is None else parse_day(last_day)
        self.store = open_store(spark, store)
        self.dumps_per_batch = dumps_per_batch

    def read_from(self, store: Store) -> DumpSelection:
        """Return a copy of this selection that reads from another store, such as the mirror."""
        selection = copy.copy(self)
        selection.store = store
        return selection

    def manifest(self, target_dir: str | None = None) -> DataFrame:
        """Return one row per feed and hour, with a ``remote_file_exists`` flag."""
        manifest_df = build_hourly_manifest(
            self.spark,
            self.first_day,
            self.store.url,
            target_dir,
            self.feeds,
            self.last_day,
        )
        return self.store.locate(manifest_df, self.feeds)

    def available(self) -> list[Row]:
        """Return the manifest rows of existing dumps, sorted by file date, feed (in the caller's order) and hour."""
        existing_dumps = collect_listing(self.manifest().filter("remote_file_exists"))
        feed_order = {
            feed.result_prefix: index for index, feed in enumerate(self.feeds)
        }
        return sorted(
            existing_dumps,
            key=lambda dump: (
                dump.file_date,
                feed_order[dump.result_prefix],
                dump.hour,
            ),
        )

    def versions(self, dumps: list[Row]) -> dict[str, list[str]]:
        """Map each ``csv_name`` to the store URL and the dump's version in that store."""
        return {
            dump.csv_name: [self.store.url, version]
            for dump, version in zip(dumps, self.store.versions(dumps))
        }

    def rows(self, columns: ColumnSelection = None) -> DataFrame:
        """Read the selected typed columns from all existing dumps, along with each row's ``csv_name``."""
        return self.store.rows(self.available(), columns)

    def in_batches(self, dumps: list[Row]) -> Iterator[list[Row]]:
        for start in range(0, len(dumps), self.dumps_per_batch):
            yield dumps[start : start + self.dumps_per_batch]

    def hours_expected(self) -> int:
        return 24 * len(self.feeds) * ((self.last_day - self.first_day).days + 1)
