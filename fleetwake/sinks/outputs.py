"""Partitioned CSV outputs: ``<target>/outfile=<name>/part-*.csv.gz``, with a header and all columns in each file.

Part file names include the batch number, so sorting an output's files by name gives its rows in write order.
"""

from __future__ import annotations

import fnmatch
import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    right,
    sha1,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetwake.files import literal_path
from fleetwake.functions.names import (
    OUTPUT_TEMPLATE,
    render_output_name,
    template_columns,
)
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.transforms import format_datetime_columns
from fleetwake.sinks.batches import BatchFolder
from fleetwake.sinks.delimited import infer_compression, csv_reader, csv_writer
from fleetwake.workspace import collect_listing, materialize

OUTFILE = "outfile"

# File names are limited to 255 bytes; leave room for "outfile=" and a checksum file's prefix and suffix.
_MAX_NAME_BYTES = 240
_SHORTENED_NAME_PATTERN = re.compile("~[0-9a-f]{40}~")


class OutputFolder(BatchFolder):
    """A directory of outputs, readable by any CSV reader that supports partition discovery."""

    def append(
        self,
        rows: DataFrame,
        template: str = OUTPUT_TEMPLATE,
        sources: Iterable[str] = (),
        settings: str = "",
    ) -> None:
        """Append each row to the output named by ``template``, in one batch. Part files are sorted by ``tst``."""
        if missing_columns := [
            name for name in template_columns(template) if name not in rows.columns
        ]:
            raise ValueError(
                f"the template {template!r} names columns that the rows lack: {missing_columns}"
            )
        output_df = format_datetime_columns(rows).withColumn(
            OUTFILE, render_output_name(template)
        )
        with self.batch(sources, settings) as path:
            self._write_by_time(output_df, path, template)

    def replace(
        self, rows: DataFrame, parts: Sequence[str], template: str = OUTPUT_TEMPLATE
    ) -> None:
        """Replace ``parts`` with ``rows`` in one batch. ``rows`` must have an ``outfile`` column."""
        with self.batch(replaces=parts) as path:
            self._write_by_time(rows, path, template)

    def adopt_single_files(self, template: str = OUTPUT_TEMPLATE) -> list[str]:
        """Move each top-level file matching ``template`` into its partition as the first part, and return their names.

        This migrates a target that was written with one file per output.
        """
        pattern = template.format_map(dict.fromkeys(template_columns(template), "*"))
        unpartitioned_files = [
            name
            for name in fnmatch.filter(self.folder.names(), pattern)
            if not self.folder.is_folder(name)
        ]
        for name in unpartitioned_files:
            self.folder.create(f"{OUTFILE}={name}")
            self.folder.move(
                name,
                f"{OUTFILE}={name}/{_part_name(0)}-{uuid.uuid4()}{posixpath.splitext(name)[1]}",
            )
        return unpartitioned_files

    def folders(self, df: DataFrame | None = None) -> list[str]:
        """List all partition directories, or only those matching an ``outfile`` value in ``df``."""
        partition_dirs = [
            name for name in self.folder.names() if name.startswith(f"{OUTFILE}=")
        ]
        if df is None:
            return partition_dirs
        partition_values = {
            value
            for (value,) in collect_listing(
                df.select(_output_partition_value(col(OUTFILE))).distinct()
            )
        }
        return [
            name
            for name in partition_dirs
            if unquote(name.removeprefix(f"{OUTFILE}=")) in partition_values
        ]

    def parts(
        self, partition_dirs: Sequence[str], batch: int | None = None
    ) -> list[str]:
        """List the part files in ``partition_dirs``, optionally only those written by ``batch``."""
        prefix = "" if batch is None else f"{_part_name(batch)}-"
        return [
            part
            for part in self.folder.entries(partition_dirs)
            if posixpath.basename(part).startswith(prefix)
        ]

    def read(
        self,
        schema: StructType,
        template: str = OUTPUT_TEMPLATE,
        subpaths: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read all rows, or only the partitions or part files in ``subpaths``, with an ``outfile`` column."""
        names = self.folders() if subpaths is None else subpaths
        read_schema = StructType([*schema.fields, StructField(OUTFILE, StringType())])
        paths = (
            [self.folder.uri] if subpaths is None else map(self.folder.path, subpaths)
        )
        reader = csv_reader(self.folder.spark, read_schema, null_marker=None).option(
            "basePath", self.folder.uri
        )
        df = reader.csv(list(map(literal_path, paths)))
        if not any(map(_SHORTENED_NAME_PATTERN.search, names)):
            return df
        full_name = render_output_name(template)
        return df.withColumn(
            OUTFILE,
            when(
                _output_partition_value(full_name) == col(OUTFILE), full_name
            ).otherwise(col(OUTFILE)),
        )

    def read_numbered(
        self,
        schema: StructType,
        template: str = OUTPUT_TEMPLATE,
        subpaths: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but add each row's 1-based ``row_no`` within its output.

        Each part file is read by a single task, so its row IDs are consecutive. Only one summary row per file
        has to be shuffled to compute the offsets.
        """
        position_columns = {
            "_part": col("_metadata.file_name"),
            "_id": monotonically_increasing_id(),
        }
        df = materialize(
            self.read(schema, template, subpaths).withColumns(position_columns),
            "outputs",
        )
        preceding_row_count = F.sum("_rows").over(
            Window.partitionBy(OUTFILE).orderBy("_part")
        ) - col("_rows")
        offsets_df = (
            df.groupBy(OUTFILE, "_part")
            .agg(count("*").alias("_rows"), F.min("_id").alias("_first"))
            .select(
                OUTFILE,
                "_part",
                (preceding_row_count + 1 - col("_first")).alias("_shift"),
            )
        )
        row_no = (col("_id") + col("_shift")).alias("row_no")
        return df.join(broadcast_if_small(offsets_df), [OUTFILE, "_part"]).select(
            OUTFILE, row_no, *schema.names
        )

    def _write_by_time(self, rows: DataFrame, path: str, template: str) -> None:
        # Rebalance so that a small output gets one file and a very large one is split across tasks.
        rebalanced_df = rows.withColumn(
            OUTFILE, _output_partition_value(col(OUTFILE))
        ).hint("rebalance", OUTFILE)
        _write_parts(
            rebalanced_df.sortWithinPartitions(OUTFILE, *{"tst"} & {*rows.columns}),
            path,
            template,
            self.batches + 1,
        )


def write_partitioned(
    rows: DataFrame, target_dir: str, template: str = OUTPUT_TEMPLATE
) -> DataFrame:
    """Append rows to the outputs named by ``template``, then read back and return all outputs."""
    outputs = OutputFolder(rows.sparkSession, target_dir)
    outputs.append(rows, template)
    return outputs.read(format_datetime_columns(rows).schema, template)


def write_in_order(
    rows: DataFrame, order: Sequence[str], path: str, template: str, batch: int
) -> None:
    """Write a batch with each ``outfile`` sorted by the ``order`` columns, which are dropped from the output.

    Range partitioning lets many tasks write a very large output while preserving its sort order.
    """
    repartitioned_df = rows.withColumn(
        OUTFILE, _output_partition_value(col(OUTFILE))
    ).repartitionByRange(OUTFILE, *order)
    _write_parts(
        repartitioned_df.sortWithinPartitions(OUTFILE, *order).drop(*order),
        path,
        template,
        batch,
    )


def _write_parts(rows: DataFrame, path: str, template: str, batch: int) -> None:
    writer = csv_writer(rows, infer_compression(template)).option(
        "mapreduce.output.basename", _part_name(batch)
    )
    writer.partitionBy(OUTFILE).save(path)


def _part_name(batch: int) -> str:
    return f"part-{batch:08d}"


def _output_partition_value(name: Column) -> Column:
    """Return an output's partition value: its name, shortened with a hash if it exceeds the file name limit."""
    may_exceed_limit = octet_length(name) * 3 > _MAX_NAME_BYTES
    escaped_bytes = octet_length(
        regexp_replace(name, r"[\p{Cntrl}\p{Punct}&&[^-_.]]", "%00")
    )
    shortened_name = concat_ws(
        "~", left(name, lit(36)), sha1(name), right(name, lit(12))
    )
    return when(
        may_exceed_limit & (escaped_bytes > _MAX_NAME_BYTES), shortened_name
    ).otherwise(name)
