"""Jobs that sync the mirror, verify it against the source store, and read from it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetwake.operators.dump_reports import compare_lines
from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec
from fleetwake.operators.manifest import flag_local, manifest_status
from fleetwake.operators.requests import Day, Prefixes, check_request
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.plans.extract import extract_dumps, summarize_output_lineage
from fleetwake.plans.selection import DUMPS_PER_BATCH, DumpSelection
from fleetwake.schema import export_schema
from fleetwake.sinks.delimited import read_csv, write_csv
from fleetwake.sinks.mirror import Mirror, validate_result_prefixes
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.sources.dumps import (
    DumpFile,
    is_read_failure,
    parse_lines,
    scan_exact_lines,
    scan_lines,
    find_unreadable_files,
)
from fleetwake.sources.stores import Store
from fleetwake.sources.web import WebStore
from fleetwake.workspace import collect_listing, create_listing_df, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MirrorReport:
    """Each hourly dump's ``csv_name``, grouped by outcome: missing from the store, already mirrored, or copied."""

    missing: list[str]
    present: list[str]
    copied: list[str]


def mirror_raw(
    spark: SparkSession,
    day: Day,
    store: Store | str,
    blob_prefixes: Prefixes,
    result_prefixes: Prefixes,
    target_dir: str,
    last_day: Day | None = None,
) -> MirrorReport:
    """Copy the dumps for ``day``, or ``day`` through ``last_day``, into the existing mirror folder ``target_dir``."""
    check_request(day, blob_prefixes, result_prefixes, store, target_dir)
    dumps = DumpSelection(spark, store, day, last_day, blob_prefixes, result_prefixes)
    return update_mirror(dumps, Mirror(spark, target_dir))


def get_mirror_status(dumps: DumpSelection, mirror: Mirror) -> DataFrame:
    """Return the manifest of the selected hours, with store and mirror existence flags and a ``status`` column."""
    return manifest_status(flag_local(dumps.manifest(mirror.url), mirror.listing()))


def update_mirror(dumps: DumpSelection, mirror: Mirror) -> MirrorReport:
    """Copy and compress the dumps missing from the mirror. Existing files are never modified."""
    validate_result_prefixes(feed.result_prefix for feed in dumps.feeds)
    entries = sorted(
        collect_listing(get_mirror_status(dumps, mirror)),
        key=lambda entry: entry.csv_name,
    )
    report = MirrorReport(
        *(
            [e.csv_name for e in entries if e.status == s]
            for s in ("missing", "present", "pending")
        )
    )
    if report.missing:
        log.info("not in the store: %s", ", ".join(report.missing))
    log.info(
        "%d dumps are mirrored already, %d are to be copied",
        len(report.present),
        len(report.copied),
    )
    for batch in dumps.in_batches(
        [entry for entry in entries if entry.status == "pending"]
    ):
        mirror.add(
            dumps.store.lines(batch, exact=True), [dump.csv_name for dump in batch]
        )
    return report


def fetch_from_web(store: WebStore, manifest: DataFrame, mirror: Mirror) -> DataFrame:
    """Download the manifest entries missing from the mirror. Unlike other jobs, this continues after a bad URL.

    Returns each entry's outcome and attempt count, and the file size if a copy was saved.
    """
    validate_result_prefixes(
        prefix
        for (prefix,) in collect_listing(manifest.select("result_prefix").distinct())
    )
    outcomes_df = store.download(
        flag_local(manifest, mirror.listing()).filter("NOT local_file_exists"),
        mirror.folder,
    )
    sizes_df = mirror.measure(
        name for (name,) in collect_listing(outcomes_df.select("csv_name"))
    )
    return outcomes_df.join(sizes_df, "csv_name", "left")


def build_mirror_inventory(report: MirrorReport, mirror: Mirror) -> DataFrame:
    """Return each hourly dump's ``status`` before the run and its current size in the mirror (null if absent)."""
    names_by_status = {
        "missing": report.missing,
        "present": report.present,
        "pending": report.copied,
    }
    status_by_name = {
        name: status for status, names in names_by_status.items() for name in names
    }
    status_df = create_listing_df(
        mirror.folder.spark, csv_name=status_by_name, status=status_by_name.values()
    )
    return status_df.join(mirror.measure(status_by_name), "csv_name", "left")


def verify_mirror(
    dumps: DumpSelection, mirror: Mirror, repair: bool = False
) -> DataFrame:
    """Compare each mirrored file with its source line by line. With ``repair``, re-copy those that are not intact.

    The result describes the state before any repair. Hours missing from the store are skipped. A gzip file
    that is truncated after its last line is reported as intact with ``torn_end`` set; it is also repaired,
    because it would cause other jobs to fail.
    """
    dumps_by_name = {dump.csv_name: dump for dump in dumps.available()}
    copies = mirror.copies(dumps_by_name)
    results_df = _compare_copies(
        dumps.store.lines(
            [dumps_by_name[copy.csv_name] for copy in copies], exact=True
        ),
        copies,
    )
    if repair:
        corrupt_files = collect_listing(
            results_df.filter((col("verdict") != "intact") | col("torn_end"))
        )
        for batch in dumps.in_batches(
            [dumps_by_name[row.csv_name] for row in corrupt_files]
        ):
            mirror.add(
                dumps.store.lines(batch, exact=True),
                [dump.csv_name for dump in batch],
                replace=True,
            )
    return results_df


def convert_mirror(
    mirror: Mirror,
    result_prefixes: Sequence[str],
    path: str,
    dumps_per_batch: int = DUMPS_PER_BATCH,
) -> DataFrame:
    """Export all mirrored rows of the given feeds as CSV with a header and formatted times, and read them back."""
    spark = mirror.folder.spark
    for copies in list(
        batched(mirror.copies(mirror.hours_held(result_prefixes)), dumps_per_batch)
    ) or [()]:
        # Gzip is not splittable, so one task reads each file regardless of size. Rebalance to parse in parallel.
        lines_df = scan_lines(spark, copies).select("line_text").hint("rebalance")
        write_csv(cast_datetime_columns(parse_lines(lines_df).drop("line_text")), path)
    return read_csv(spark, path, export_schema())


def mirror_then_extract(
    dumps: DumpSelection,
    mirror: Mirror,
    outputs: OutputFolder,
    spec: ExtractSpec = STANDARD_EXTRACT,
) -> DataFrame:
    """Update the mirror, then extract from it, including hours that are no longer in the source store.

    Returns each output's ``row_count``, ``rows_from_new`` (rows from newly copied dumps) and number of
    ``source_files``. The counts come from the target's log, so no mirrored file is read twice.
    """
    copied = update_mirror(dumps, mirror).copied
    extract_dumps(dumps.read_from(mirror), outputs, spec)
    return summarize_output_lineage(outputs, copied)


def _compare_copies(source_lines: DataFrame, copies: Sequence[DumpFile]) -> DataFrame:
    """Compare copies with their sources, usually in one pass. A read failure adds passes to find truncated files."""
    spark = source_lines.sparkSession
    names_df = create_listing_df(spark, csv_name=[copy.csv_name for copy in copies])

    def compare(allow_broken_files: bool) -> DataFrame:
        local_lines = scan_exact_lines(spark, copies, allow_broken_files)
        return materialize(
            compare_lines(names_df, source_lines, local_lines), "verification"
        )

    try:
        return compare(allow_broken_files=False).withColumn("torn_end", lit(False))
    except Py4JJavaError as error:
        if not is_read_failure(error):
            raise
    log.info("a file breaks off; comparing as much of each copy as can be read")
    results_df = compare(allow_broken_files=True)
    intact_names = {
        row.csv_name
        for row in collect_listing(results_df.filter(col("verdict") == "intact"))
    }
    truncated_files = find_unreadable_files(
        spark, [copy for copy in copies if copy.csv_name in intact_names]
    )
    return results_df.withColumn(
        "torn_end", col("csv_name").isin([copy.csv_name for copy in truncated_files])
    )
