"""Mirror directory holding a raw copy of each dump, as ``<csv_name>.gz`` or an uncompressed ``<csv_name>``.

A dump read by a single task is written as one gzip file. A larger dump is compressed in parallel and written
as a directory of the same name, whose part files preserve line order when sorted by name. In both cases the
copy is published with a single rename, so any copy that exists is complete.
"""

from __future__ import annotations

import gzip
import posixpath
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from fleetwake.files import Folder, WorkFolder, parallel_map
from fleetwake.functions.times import parse_date
from fleetwake.operators.manifest import (
    HOURLY_FILE_PATTERN,
    flag_local,
    get_mirrored_names,
)
from fleetwake.operators.requests import InvalidRequestError, Feed
from fleetwake.schema import ColumnSelection
from fleetwake.sinks.batches import REPLACED_DIR
from fleetwake.sources.dumps import (
    DumpFile,
    scan_exact_lines,
    scan_lines,
    scan_manifest,
)
from fleetwake.workspace import create_listing_df

_CSV_NAME_PATTERN = rf"(?s)^(.*)_{HOURLY_FILE_PATTERN}"


class Mirror:
    """An existing mirror directory. Implements ``Store``, so any job can read it instead of the remote store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path).require()
        self.url = self.folder.uri

    def locate(self, manifest: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        return flag_local(manifest, self.listing()).withColumnRenamed(
            "local_file_exists", "remote_file_exists"
        )

    def lines(self, dumps: Sequence[Row], exact: bool = False) -> DataFrame:
        files = self.copies(dump.csv_name for dump in dumps)
        return (scan_exact_lines if exact else scan_lines)(self.folder.spark, files)

    def versions(self, dumps: Sequence[Row]) -> list[str]:
        files = self.copies(dump.csv_name for dump in dumps)
        return parallel_map(
            self.folder.version, (posixpath.basename(file.path) for file in files)
        )

    def rows(self, dumps: Sequence[Row], columns: ColumnSelection = None) -> DataFrame:
        return scan_manifest(
            self.folder.spark, self.copies(dump.csv_name for dump in dumps), columns
        )

    def hours_held(self, result_prefixes: Iterable[str]) -> list[str]:
        """Return the ``csv_name`` of every mirrored dump of the given feeds whose name contains a valid date."""
        prefix, date = (
            regexp_extract("csv_name", _CSV_NAME_PATTERN, group) for group in (1, 2)
        )
        mirrored_df = get_mirrored_names(self.listing()).filter(
            prefix.isin(list(result_prefixes)) & parse_date(date).isNotNull()
        )
        return sorted(set(mirrored_df.toArrow()["csv_name"].to_pylist()))

    def listing(self) -> DataFrame:
        """Return the ``file_name`` of every entry currently in the mirror."""
        return create_listing_df(self.folder.spark, file_name=self.folder.names())

    def copies(self, csv_names: Iterable[str]) -> list[DumpFile]:
        """Return one file for each of the given dumps that is mirrored, preferring gzip over uncompressed."""
        existing_names = set(self.folder.names())
        candidates = (
            (name, f"{name}.gz" if f"{name}.gz" in existing_names else name)
            for name in csv_names
        )
        return [
            DumpFile(name, self.folder.path(file_name))
            for name, file_name in candidates
            if file_name in existing_names
        ]

    def measure(self, csv_names: Iterable[str]) -> DataFrame:
        """Return ``line_count`` and ``char_count`` (excluding line endings) for each given dump that is mirrored."""
        spark = self.folder.spark
        files = self.copies(csv_names)
        all_names_df = create_listing_df(
            spark, csv_name=[file.csv_name for file in files]
        )
        return (
            scan_exact_lines(spark, files)
            .unionByName(all_names_df, allowMissingColumns=True)
            .groupBy("csv_name")
            .agg(
                count("line_text").alias("line_count"),
                coalesce(F.sum(length("line_text")), lit(0)).alias("char_count"),
            )
        )

    def add(
        self, lines_df: DataFrame, csv_names: Sequence[str], replace: bool = False
    ) -> None:
        """Write the given dumps from the raw lines returned by a store, without parsing or shuffling.

        Fails if a gzip copy already exists, unless ``replace`` is set, which moves the old copy to ``_replaced``.
        """
        staging = WorkFolder(self.folder)
        try:
            split_files = _write_compressed_splits(lines_df, staging)
            staged_paths = {
                f"{name}.gz": f"{staging.name}/{_merge_staged_files(staging, name, split_files[name])}"
                for name in csv_names
            }
            if replace:
                backup_dir = f"{REPLACED_DIR}/{posixpath.basename(staging.name)}"
                self.folder.create(backup_dir)
                self.folder.move_all(
                    (name, f"{backup_dir}/{name}")
                    for name in staged_paths.keys() & set(self.folder.names())
                )
            self._publish(
                [(staged_path, name) for name, staged_path in staged_paths.items()]
            )
        except Exception:
            staging.remove()
            raise
        staging.remove()

    def _publish(self, moves: list[tuple[str, str]]) -> None:
        self.folder.move_all(moves)


def validate_result_prefixes(result_prefixes: Iterable[str]) -> None:
    """Reject prefixes that would produce an invalid file name or one that Spark treats as hidden."""
    for prefix in result_prefixes:
        if not prefix or prefix.startswith(("_", ".")) or {"/", ":"} & set(prefix):
            raise InvalidRequestError(
                "unusable_prefix",
                f"a mirror cannot name its copies {prefix}_<hour>.csv.gz",
            )


def _write_compressed_splits(
    lines_df: DataFrame, staging: Folder
) -> dict[str, list[str]]:
    """Write one gzip file per input split and return each dump's files in line order."""
    partition_key = concat_ws("/", "csv_name", "piece")
    (
        lines_df.select(
            partition_key.alias("piece"),
            monotonically_increasing_id().alias("line_no"),
            "line_text",
        )
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
        .write.partitionBy("piece")
        .option("maxRecordsPerFile", 0)
        .text(staging.path("pieces"), compression="gzip")
    )
    files_by_dump = defaultdict(list)
    for part in staging.nested_names("pieces"):
        csv_name = unquote(posixpath.dirname(part).removeprefix("piece=")).rpartition(
            "/"
        )[0]
        files_by_dump[csv_name].append(f"pieces/{part}")
    return files_by_dump


def _merge_staged_files(staging: Folder, csv_name: str, files: list[str]) -> str:
    """Combine a dump's staged files into a single file or directory and return its path relative to ``staging``."""
    if len(files) == 1:
        return files[0]
    merged_name = f"{csv_name}.gz"
    if files:
        staging.create(merged_name)
        staging.move_all(
            (file, f"{merged_name}/part-{index:06d}.gz")
            for index, file in enumerate(files)
        )
    else:
        staging.write_bytes(merged_name, gzip.compress(b""))
    return merged_name
