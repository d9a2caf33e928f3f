"""HTTP-backed store. Listing is not supported, so executors request each expected dump by URL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, nvl2, when, zeroifnull
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from fleetwake.files import Folder, WorkFolder
from fleetwake.operators.requests import Feed
from fleetwake.schema import ColumnSelection
from fleetwake.sources.dumps import parse_lines, format_split_offset
from fleetwake.sources.http import (
    ABSENT,
    DOWNLOAD_SCHEMA,
    FOUND,
    SPLIT_SCHEMA,
    PROBE_SCHEMA,
    HttpClient,
)
from fleetwake.workspace import collect_listing, materialize


class StoreUnavailable(OSError):
    """Raised when a request is refused or fails, leaving it unknown whether the dump exists."""


class WebStore:
    """A store of dumps under an ``http(s)`` URL.

    ``connections`` limits the number of concurrent probes. A dump larger than ``piece_bytes`` is split across
    tasks if the server supports range requests. Additional keyword arguments are passed to :class:`HttpClient`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 8,
        piece_bytes: int = 128 << 20,
        **client_options,
    ) -> None:
        self._spark = spark
        self._client = HttpClient(url, **client_options)
        self._connections = connections
        self._piece_bytes = piece_bytes
        # The query string may contain an access token, which must not leak into manifests or logs.
        self.url = urlsplit(url)._replace(query="").geturl()

    def probe(self, manifest: DataFrame) -> DataFrame:
        """Add each dump's ``outcome``: ``found``, ``absent``, ``refused`` or, after retries, ``failed``.

        The result is materialized because recomputing it could return different responses.
        """
        schema = StructType(
            manifest.schema.fields + from_arrow_schema(PROBE_SCHEMA).fields
        )
        return materialize(
            manifest.repartition(self._connections).mapInArrow(
                self._client.probe_all, schema
            ),
            "probes",
        )

    def locate(self, manifest: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Add ``remote_file_exists``. Errors other than 404 raise, so an outage is not mistaken for missing data."""
        probed_df = self.probe(manifest)
        if failed_probe := probed_df.filter(
            ~col("outcome").isin(FOUND, ABSENT)
        ).first():
            raise StoreUnavailable(
                f"{failed_probe.full_url}: {failed_probe.outcome} (HTTP status {failed_probe.http_status})"
            )
        return probed_df.withColumn("remote_file_exists", col("outcome") == FOUND)

    def lines(self, dumps: Sequence[Row], exact: bool = False) -> DataFrame:
        splits = [
            dump.asDict() | {"piece": start, "piece_end": end}
            for dump in dumps
            for start, end in self._spans(dump)
        ]
        total_bytes = sum(
            self._piece_bytes if dump.size is None else dump.size for dump in dumps
        )
        num_partitions = max(self._connections, total_bytes // self._piece_bytes)
        splits_df = self._spark.createDataFrame(
            pa.Table.from_pylist(splits, SPLIT_SCHEMA)
        ).repartition(num_partitions)
        fetch_lines = partial(self._client.fetch_all, exact=exact)
        lines_df = splits_df.mapInArrow(
            fetch_lines, "csv_name string, piece bigint, line_text binary"
        )
        return lines_df.withColumns(
            {
                "piece": format_split_offset("piece"),
                "line_text": col("line_text").cast("string"),
            }
        )

    def rows(self, dumps: Sequence[Row], columns: ColumnSelection = None) -> DataFrame:
        return parse_lines(self.lines(dumps), columns).drop("piece", "line_text")

    def versions(self, dumps: Sequence[Row]) -> list[str]:
        """Return each dump's size plus its ETag or Last-Modified value, or only the size if neither is sent."""
        return [
            f"{dump.size} bytes" + (f", {dump.validator}" if dump.validator else "")
            for dump in dumps
        ]

    def download(self, manifest: DataFrame, target: Folder) -> DataFrame:
        """Probe every URL and save each fully downloaded dump as ``<csv_name>.gz``.

        Returns each dump's ``outcome`` (``fetched`` or the failure reason), attempt counts and ``last_status``.
        """
        probed_df = self.probe(manifest)
        staging = WorkFolder(target)
        found_df = (
            probed_df.filter(col("outcome") == FOUND)
            .select("csv_name", "blob_path")
            .repartition(self._connections)
        )
        try:
            download_to_staging = partial(self._client.download_all, staging.uri)
            downloads_df = materialize(
                found_df.mapInArrow(
                    download_to_staging, from_arrow_schema(DOWNLOAD_SCHEMA)
                ),
                "downloads",
            )
            completed_downloads = collect_listing(
                downloads_df.dropna(subset="saved_as")
            )
            target.move_all(
                (f"{staging.name}/{row.saved_as}", f"{row.csv_name}.gz")
                for row in completed_downloads
            )
        finally:
            staging.remove()
        outcome = coalesce("fetch.outcome", "probe.outcome")
        return (
            probed_df.alias("probe")
            .join(downloads_df.alias("fetch"), "csv_name", "left")
            .select(
                "csv_name",
                when(outcome == FOUND, "fetched").otherwise(outcome).alias("outcome"),
                col("probe.tries").alias("probe_tries"),
                zeroifnull("fetch.tries").alias("fetch_tries"),
                nvl2("fetch.tries", "fetch.http_status", "probe.http_status").alias(
                    "last_status"
                ),
            )
        )

    def _spans(self, dump: Row) -> list[tuple[int, int | None]]:
        """Split a dump into byte ranges. The last range is open-ended so that a size change is detected."""
        start_offsets = (
            list(range(0, dump.size, self._piece_bytes))
            if dump.ranged and dump.size
            else [0]
        )
        return list(zip(start_offsets, [*start_offsets[1:], None]))
