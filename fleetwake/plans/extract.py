"""The extract job: convert hourly dumps to one gzip CSV output per operating day, route and direction.

Rows are partitioned by their own operating day, regardless of source file, so a run may append to the
outputs of other runs. Rows are appended in order of file date, feed, hour and position in the dump.
The target tracks which dumps have been processed: a rerun appends only new dumps, and an interrupted run
resumes where it left off.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec, extract_rows
from fleetwake.operators.requests import Day, Prefixes, check_request
from fleetwake.plans.selection import DUMPS_PER_BATCH, DumpSelection
from fleetwake.sinks.lineage import (
    Versions,
    append_dumps,
    read_lineage,
    read_batch_commit_metadata,
    sift_lines,
)
from fleetwake.sinks.outputs import OUTFILE, OutputFolder, write_partitioned
from fleetwake.sources.stores import Store
from fleetwake.workspace import create_listing_df, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Metrics for one run. ``changed`` lists previously extracted dumps that need a refresh."""

    dumps_tried: int
    dumps_available: int
    dumps_extracted: int
    rows_read: int = 0
    rows_kept: int = 0
    changed: tuple[str, ...] = ()


def daily_extract(
    spark: SparkSession,
    day: Day,
    blob_prefixes: Prefixes,
    result_prefixes: Prefixes,
    store: Store | str,
    target_dir: str,
    spec: ExtractSpec = STANDARD_EXTRACT,
) -> ExtractReport:
    """Extract the dumps of one file date into the existing folder ``target_dir``."""
    return backfill(
        spark, day, day, blob_prefixes, result_prefixes, store, target_dir, spec
    )


def backfill(
    spark: SparkSession,
    first_day: Day,
    last_day: Day,
    blob_prefixes: Prefixes,
    result_prefixes: Prefixes,
    store: Store | str,
    target_dir: str,
    spec: ExtractSpec = STANDARD_EXTRACT,
    dumps_per_batch: int = DUMPS_PER_BATCH,
) -> ExtractReport:
    """Extract the dumps for an inclusive range of file dates."""
    check_request(first_day, blob_prefixes, result_prefixes, store, target_dir)
    dumps = DumpSelection(
        spark,
        store,
        first_day,
        last_day,
        blob_prefixes,
        result_prefixes,
        dumps_per_batch,
    )
    return extract_dumps(dumps, OutputFolder(spark, target_dir), spec)


def extract_dumps(
    dumps: DumpSelection, outputs: OutputFolder, spec: ExtractSpec = STANDARD_EXTRACT
) -> ExtractReport:
    """Extract the selected dumps that have not yet been written to ``outputs``."""
    available = {dump.csv_name: dump for dump in dumps.available()}
    pending = outputs.unseen(available, spec.describe())
    log.info(
        "%d of %d dumps are available, %d of them new",
        len(available),
        dumps.hours_expected(),
        len(pending),
    )
    versions = dumps.versions(list(available.values()))
    if changed := find_changed_dumps(outputs, versions, spec):
        log.warning(
            "changed since they were extracted, and in need of a refresh: %s",
            ", ".join(changed),
        )
    rows_read = rows_kept = 0
    for batch in dumps.in_batches([available[name] for name in pending]):
        batch_versions = {dump.csv_name: versions[dump.csv_name] for dump in batch}
        with sift_lines(outputs, dumps.store.lines(batch), spec) as parsed_lines:
            counts = append_dumps(outputs, parsed_lines, batch_versions, spec)
        rows_read = rows_read + counts.rows_read
        rows_kept = rows_kept + counts.rows_kept
        log.info(
            "%s to %s: read %d rows, kept %d",
            batch[0].csv_name,
            batch[-1].csv_name,
            *counts,
        )
    return ExtractReport(
        dumps.hours_expected(),
        len(available),
        len(pending),
        rows_read,
        rows_kept,
        tuple(changed),
    )


def find_changed_dumps(
    outputs: OutputFolder, versions: Versions, spec: ExtractSpec
) -> list[str]:
    """Return the dumps whose version has changed since they were extracted from the same store."""
    committed_versions = {
        name: version
        for metadata in read_batch_commit_metadata(outputs).values()
        for name, version in metadata["versions"].items()
        if version
    }
    extracted = committed_versions.keys() & versions.keys() - set(
        outputs.unseen(versions, spec.describe())
    )
    return sorted(
        name
        for name in extracted
        if committed_versions[name][0] == versions[name][0]
        and committed_versions[name] != versions[name]
    )


def extract_archive(
    raw_df: DataFrame, target_dir: str, spec: ExtractSpec = STANDARD_EXTRACT
) -> DataFrame:
    """Append an extract of events that are already in a table, and return the outputs as read back."""
    return write_partitioned(extract_rows(raw_df, spec), target_dir, spec.template)


def summarize_outputs(written_df: DataFrame) -> DataFrame:
    """Return each output's row count and its earliest and latest timestamps."""
    return written_df.groupBy(OUTFILE, "oday", "route", "dir").agg(
        count("*").alias("row_count"),
        F.min("tst").alias("first_tst"),
        F.max("tst").alias("last_tst"),
    )


def diff_outputs(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each output as ``created``, ``appended`` or ``untouched`` between two snapshots of a folder.

    Only the file list of ``before_df`` is used, so the outputs are scanned once.
    """
    old_parts_df = create_listing_df(
        after_df.sparkSession,
        part={path.rpartition("/")[2] for path in before_df.inputFiles()},
    )
    part_counts_df = after_df.groupBy(
        OUTFILE, col("_metadata.file_name").alias("part")
    ).count()
    action = when(col("rows_before") == 0, "created").when(
        col("rows_added") == 0, "untouched"
    )
    return (
        part_counts_df.join(old_parts_df.withColumn("old", lit(True)), "part", "left")
        .groupBy(OUTFILE)
        .agg(
            F.sum(when(col("old"), col("count")).otherwise(0)).alias("rows_before"),
            F.sum(when(col("old"), 0).otherwise(col("count"))).alias("rows_added"),
            F.sum("count").alias("rows_after"),
        )
        .withColumn("action", action.otherwise("appended"))
    )


def track_output_row_counts(
    spark: SparkSession,
    target_dir: str,
    jobs: Mapping[str, Callable[[], object]],
    spec: ExtractSpec = STANDARD_EXTRACT,
) -> DataFrame:
    """Run jobs sequentially against one target and return each output's ``rows_after_<job>``, counted from its files."""

    def run_and_count_rows(job_name: str) -> DataFrame:
        jobs[job_name]()
        output_df = OutputFolder(spark, target_dir).read(spec.schema, spec.template)
        return materialize(
            output_df.groupBy(
                OUTFILE, lit(f"rows_after_{job_name}").alias("moment")
            ).count(),
            "output-rows",
        )

    counts_df = reduce(DataFrame.union, map(run_and_count_rows, jobs))
    return (
        counts_df.groupBy(OUTFILE)
        .pivot("moment", [f"rows_after_{job_name}" for job_name in jobs])
        .sum("count")
        .fillna(0)
    )


def summarize_output_lineage(
    outputs: OutputFolder, new_dump_names: Iterable[str]
) -> DataFrame:
    """Summarize the lineage log per output: total rows, rows from ``new_dump_names`` and number of source dumps."""
    new_dumps_df = create_listing_df(
        outputs.folder.spark, csv_name=new_dump_names
    ).withColumn("new", lit(True))
    return (
        read_lineage(outputs)
        .dropna(subset=OUTFILE)
        .join(new_dumps_df, "csv_name", "left")
        .groupBy(OUTFILE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("new"), col("rows")).otherwise(0)).alias("rows_from_new"),
            count("*").alias("source_files"),
        )
    )
