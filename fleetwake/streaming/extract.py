"""Streaming extract that ingests each dump as it arrives in the store."""

from __future__ import annotations

import datetime
import logging
import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.files import Folder, parallel_map, literal_path
from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec
from fleetwake.operators.requests import (
    Feed,
    Prefixes,
    pair_feeds,
    require_distinct_prefixes,
)
from fleetwake.sinks.lineage import append_dumps, sift_lines
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.sources.dumps import (
    LINE_END,
    csv_name_column,
    file_split_id_column,
    file_status_column,
    file_version_from_status,
)
from fleetwake.streaming.common import create_file_stream_reader, for_each_batch
from fleetwake.workspace import collect_listing

log = logging.getLogger(__name__)

_DUMP_GLOB = "[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]-{[01][0-9],2[0-3]}.csv"
_DUMP_NAME_PATTERN = re.compile(
    r"[0-9]{4}-[01][0-9]-[0-3][0-9]-([01][0-9]|2[0-3])\.csv\Z"
)


def read_dump_stream(
    spark: SparkSession,
    store_dir: str,
    feeds: Sequence[Feed],
    dumps_per_batch: int,
    skip: Collection[str] = (),
) -> DataFrame:
    """Stream lines from files matching the dump pattern, oldest upload first, up to ``dumps_per_batch`` files per feed.

    A dump whose ``csv_name`` is in ``skip`` is listed but never opened.
    """
    store = Folder(spark, store_dir).require()

    def read_feed_lines(feed: Feed) -> DataFrame:
        folder = literal_path(store.path(feed.folder))
        lines = create_file_stream_reader(spark, dumps_per_batch).text(
            f"{folder}/{_DUMP_GLOB}", lineSep=LINE_END
        )
        skipped_files = [
            file_name
            for prefix, _, file_name in (name.rpartition("_") for name in skip)
            if prefix == feed.result_prefix
        ]
        if quoted_names := ", ".join(
            f"'{file_name}'"
            for file_name in filter(_DUMP_NAME_PATTERN.match, skipped_files)
        ):
            lines = lines.filter(f"_metadata.file_name NOT IN ({quoted_names})")
        metadata_cols = (
            csv_name_column(feed.result_prefix),
            file_status_column().alias("state"),
            file_split_id_column(),
        )
        return lines.select(*metadata_cols, col("value").alias("line_text"))

    return reduce(DataFrame.union, map(read_feed_lines, feeds))


def stream_extract(
    spark: SparkSession,
    blob_prefixes: Prefixes,
    result_prefixes: Prefixes,
    store_dir: str,
    target_dir: str,
    spec: ExtractSpec = STANDARD_EXTRACT,
    dumps_per_batch: int = 500,
) -> DataStreamWriter:
    """Incrementally extract dumps from ``store_dir`` into the outputs in ``target_dir``.

    The target's record of processed dumps determines which are new. This makes batch replays after a crash
    idempotent and lets a stream take over a backfilled target without rereading those dumps.
    Each dump is read only once, but its version is recorded so that a refresh can detect later corrections.
    """
    feeds = require_distinct_prefixes(pair_feeds(blob_prefixes, result_prefixes))
    outputs = OutputFolder(spark, target_dir)
    store = Folder(spark, store_dir)
    settings = spec.describe()
    processed_dumps = [
        name
        for name, recorded_settings in outputs.held().items()
        if recorded_settings == settings
    ]
    lines = read_dump_stream(
        spark, store_dir, feeds, dumps_per_batch, skip=processed_dumps
    )
    feed_order = {feed.result_prefix: index for index, feed in enumerate(feeds)}
    empty_dumps = _EmptyDumpTracker(store, feeds, outputs)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with sift_lines(outputs, batch_df, spec) as filtered_df:
            file_statuses = collect_listing(
                filtered_df.select("csv_name", "state").distinct()
            )
            versions = empty_dumps.versions() | {
                name: file_version_from_status(status) for name, status in file_statuses
            }
            sort_keys = (
                (date, feed_order[name.rpartition("_")[0]], name)
                for name in versions
                if (date := _parse_file_date(name))
            )
            if new_dumps := outputs.unseen(
                (name for _, _, name in sorted(sort_keys)), settings
            ):
                counts = append_dumps(
                    outputs,
                    filtered_df,
                    {name: [store.uri, versions[name]] for name in new_dumps},
                    spec,
                )
                log.info("%d new dumps: read %d rows, kept %d", len(new_dumps), *counts)

    return for_each_batch(lines, target_dir, append_batch)


class _EmptyDumpTracker:
    """Track zero-byte dumps, which appear in no micro-batch but must be recorded in case they are populated later."""

    def __init__(
        self, store: Folder, feeds: Sequence[Feed], outputs: OutputFolder
    ) -> None:
        self._store = store
        self._feeds = feeds
        self._outputs = outputs
        self._filled = set()

    def versions(self) -> dict[str, str]:
        """Return versions of empty dumps missing from the target, by ``csv_name``. Non-empty dumps are checked only once."""
        feed_files = (
            (feed, name)
            for feed in self._feeds
            for name in self._store.names(feed.folder)
        )
        paths = {
            f"{feed.result_prefix}_{name}": f"{feed.folder}/{name}"
            for feed, name in feed_files
            if _DUMP_NAME_PATTERN.match(name)
        }
        names = list(paths.keys() - self._filled - self._outputs.held().keys())
        versions = dict(
            zip(names, parallel_map(self._store.version, map(paths.get, names)))
        )
        self._filled |= {name for name in names if not versions[name].startswith("0 ")}
        return {
            name: version
            for name, version in versions.items()
            if name not in self._filled
        }


def _parse_file_date(csv_name: str) -> datetime.date | None:
    try:
        return datetime.date.fromisoformat(
            csv_name.rpartition("_")[2][: len("yyyy-MM-dd")]
        )
    except ValueError:
        return None
