"""Readers for hourly dumps: headerless CSV files with 44 positional fields, uncompressed or gzip.

Malformed rows are never dropped. Short lines are padded with nulls, any extra fields are ignored, and fields
that are empty, ``NA`` or invalid for their type become null. Only blank lines are skipped. Files, web stores,
streams and tables of raw lines all use :func:`parse_lines`, so they are parsed consistently.
"""

from __future__ import annotations

import codecs
import posixpath
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    right,
    size,
    struct,
    substring_index,
    unix_millis,
    when,
)

from fleetwake.files import VERSION_FORMAT, Folder, parallel_map, literal_path
from fleetwake.functions.fields import is_blank, parse_field, split_fields
from fleetwake.operators.joins import sealed
from fleetwake.schema import RAW_COLUMNS, ColumnSelection, resolve_column_types

# Split on line feeds only. By default, Spark also treats a lone carriage return as a line separator.
LINE_END = "\n"

# With more conversions per projection, the generated method would be too large for the JVM to JIT-compile.
_CONVERSIONS_PER_STEP = 18
_FIRST_SPLIT_ID = "0" * 19
_HEAD_BYTES = 4096


class DumpFile(NamedTuple):
    """Location of a feed's hourly dump. ``path`` ends in ``yyyy-MM-dd-HH.csv``, optionally followed by ``.gz``."""

    csv_name: str
    path: str


def scan_raw(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read all 44 typed columns from ``paths``, which may be files, directories or glob patterns."""
    return scan_columns(spark, paths, None)


def scan_columns(
    spark: SparkSession, paths: str | Sequence[str], columns: ColumnSelection
) -> DataFrame:
    """Read the selected columns from ``paths`` in the requested order and types (see ``resolve_column_types``)."""
    text_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep=LINE_END
    )
    return parse_lines(text_df.select(col("value").alias("line_text")), columns).drop(
        "line_text"
    )


def scan_manifest(
    spark: SparkSession, files: Iterable[DumpFile], columns: ColumnSelection = None
) -> DataFrame:
    """Read the selected columns, plus ``csv_name``, from the dumps of one or more feeds."""
    return parse_lines(scan_lines(spark, files).drop("piece"), columns).drop(
        "line_text"
    )


def scan_lines(
    spark: SparkSession, files: Iterable[DumpFile], allow_broken_files: bool = False
) -> DataFrame:
    """Read the raw lines of dumps, stripping any leading byte order mark (BOM).

    ``piece`` identifies the input split, which one task reads sequentially; its values sort in file order.
    With ``allow_broken_files``, a truncated gzip file yields the lines before the truncation.
    """

    def scan_feed(paths: list[str], csv_name_col: Column) -> DataFrame:
        text_df = spark.read.option("ignoreCorruptFiles", allow_broken_files).text(
            paths, lineSep=LINE_END
        )
        return text_df.select(
            csv_name_col, file_split_id_column(), col("value").alias("line_text")
        )

    return _scan_by_feed(files, scan_feed)


def scan_exact_lines(
    spark: SparkSession, files: Sequence[DumpFile], allow_broken_files: bool = False
) -> DataFrame:
    """Like :func:`scan_lines`, but preserve the BOM in each file's first line, for copying and comparison.

    Spark's reader always strips the BOM, so it is detected from each file's leading bytes and restored.
    """
    folders = {
        parent: Folder(spark, parent)
        for parent in {posixpath.dirname(file.path) for file in files}
    }
    bom_flags = parallel_map(
        lambda file: _has_utf8_bom(folders[posixpath.dirname(file.path)], file.path),
        files,
    )
    lines_df = scan_lines(
        spark,
        [file for file, has_bom in zip(files, bom_flags) if not has_bom],
        allow_broken_files,
    )
    if not any(bom_flags):
        return lines_df

    def restore_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_name = pa.array([None], pa.string())
        for batch in filter(len, batches):
            first_split_names = batch["opens"]
            lagged_names = pa.concat_arrays([last_name, batch["opens"][:-1]])
            bom_prefix = pc.if_else(
                pc.not_equal(first_split_names, lagged_names.fill_null("")).fill_null(
                    False
                ),
                "\ufeff",
                "",
            )
            line_text = pc.binary_join_element_wise(bom_prefix, batch["line_text"], "")
            last_name = first_split_names[-1:]
            yield batch.select(["csv_name", "piece"]).append_column(
                "line_text", line_text
            )

    is_first_split = col("piece").rlike(
        rf"(\.csv(\.gz)?|^part-0+\.gz){_FIRST_SPLIT_ID}$"
    )
    bom_lines_df = scan_lines(spark, compress(files, bom_flags), allow_broken_files)
    bom_lines_df = bom_lines_df.withColumn(
        "opens", when(is_first_split, col("csv_name"))
    )
    return lines_df.union(bom_lines_df.mapInArrow(restore_bom, lines_df.schema))


def is_read_failure(error: Py4JJavaError) -> bool:
    """Return whether a job failed on an unreadable file, rather than a lack of executors, memory or disk space."""
    return "FAILED_READ_FILE" in str(error)


def find_unreadable_files(
    spark: SparkSession, files: Sequence[DumpFile]
) -> list[DumpFile]:
    """Return the files that cannot be fully read. Uses bisection, so it is only efficient when few are corrupt."""
    try:
        scan_lines(spark, files).count()
    except Py4JJavaError as error:
        if not is_read_failure(error):
            raise
        if len(files) == 1:
            return list(files)
        middle = len(files) // 2
        return find_unreadable_files(spark, files[:middle]) + find_unreadable_files(
            spark, files[middle:]
        )
    return []


def format_split_offset(offset_column: str) -> Column:
    return lpad(col(offset_column).cast("string"), len(_FIRST_SPLIT_ID), "0")


def file_split_id_column() -> Column:
    return concat(
        "_metadata.file_name", format_split_offset("_metadata.file_block_start")
    ).alias("piece")


def file_status_column() -> Column:
    """Return the source file's size and modification time as of the read, for :func:`file_version_from_status`."""
    return struct(
        "_metadata.file_size",
        unix_millis("_metadata.file_modification_time").alias("changed_at"),
    )


def file_version_from_status(file_status: Row) -> str:
    """Return the version string that a store reports for a file with this status."""
    return VERSION_FORMAT % tuple(file_status)


def parse_lines(
    lines_df: DataFrame, columns: ColumnSelection = None, count_as: str | None = None
) -> DataFrame:
    """Parse each non-blank ``line_text`` into the selected typed columns, followed by the columns of ``lines_df``.

    If given, ``count_as`` names an extra column holding the line's field count, capped at 45.
    """
    return parse_lines_keep_blank(
        lines_df.filter(~is_blank("line_text")), columns, count_as
    )


def parse_lines_keep_blank(
    lines_df: DataFrame, columns: ColumnSelection = None, count_as: str | None = None
) -> DataFrame:
    """Like :func:`parse_lines`, but a blank or null line produces a row of nulls."""
    column_types = resolve_column_types(columns)
    field_index = {name: index for index, name in enumerate(RAW_COLUMNS)}
    # The optimizer barrier ensures each line is split once; otherwise every downstream filter would repeat the split.
    df = sealed(
        lines_df.withColumn("_fields", split_fields("line_text", len(RAW_COLUMNS) + 1))
    )
    for names in batched(column_types, _CONVERSIONS_PER_STEP):
        typed_columns = {
            name: parse_field(f"get(_fields, {field_index[name]})", column_types[name])
            for name in names
        }
        df = sealed(df.withColumns(typed_columns))
    return df.select(
        *column_types,
        *lines_df.columns,
        *([size("_fields").alias(count_as)] if count_as else []),
    )


def csv_name_column(result_prefix: str) -> Column:
    """Derive ``csv_name`` from the hour in the source file's name or, for a part file, its directory's name."""
    file_name = col("_metadata.file_name")
    name_or_path = when(file_name.contains(".csv"), file_name).otherwise(
        col("_metadata.file_path")
    )
    stem = substring_index(substring_index(name_or_path, ".csv", -2), ".csv", 1)
    hour = right(stem, lit(len("yyyy-MM-dd-HH")))
    return concat(lit(f"{result_prefix}_"), hour, lit(".csv")).alias("csv_name")


def _has_utf8_bom(folder: Folder, path: str) -> bool:
    name = posixpath.basename(path)
    first_file = (
        next((f"{name}/{part}" for part in folder.names(name)), name)
        if name.endswith(".gz")
        else name
    )
    head = folder.read_bytes(
        first_file, _HEAD_BYTES if name.endswith(".gz") else len(codecs.BOM_UTF8)
    )
    try:
        return (
            zlib.decompressobj(31).decompress(head, 3) if name.endswith(".gz") else head
        ) == codecs.BOM_UTF8
    except zlib.error:
        return False


def _scan_by_feed(
    files: Iterable[DumpFile], scan_feed: Callable[[list[str], Column], DataFrame]
) -> DataFrame:
    """Union one scan per feed. Within a feed, ``csv_name`` can be derived from the path, which avoids a join."""
    paths_by_prefix = defaultdict(list)
    for csv_name, path in files:
        paths_by_prefix[csv_name.rpartition("_")[0]].append(literal_path(path))
    feed_dfs = [
        scan_feed(paths, csv_name_column(prefix))
        for prefix, paths in paths_by_prefix.items()
    ]
    return (
        reduce(DataFrame.union, feed_dfs)
        if feed_dfs
        else scan_feed([], lit("").alias("csv_name"))
    )
