"""Incrementally refresh extract outputs after their source dumps or mirror copies have changed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec
from fleetwake.plans.extract import find_changed_dumps
from fleetwake.plans.selection import DumpSelection
from fleetwake.sinks.lineage import (
    read_lineage,
    read_batch_commit_metadata,
    replace_dumps,
    sift_lines,
)
from fleetwake.sinks.outputs import OUTFILE, OutputFolder
from fleetwake.workspace import create_listing_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The ``changed`` dumps, with row counts (``rows``) per ``outfile`` for their old and new versions."""

    changed: list[str]
    withdrawn: DataFrame
    added: DataFrame


def refresh_extract(
    dumps: DumpSelection, outputs: OutputFolder, spec: ExtractSpec = STANDARD_EXTRACT
) -> RefreshReport:
    """Replace the rows of the selected dumps that have changed since they were extracted.

    Only changed dumps are read. The outputs match an extract run on the current data from the start, including
    row order. Each batch is replaced in one commit, so an interrupted refresh resumes when it is rerun.
    """
    dumps_by_name = {dump.csv_name: dump for dump in dumps.available()}
    versions = dumps.versions(list(dumps_by_name.values()))
    changed = find_changed_dumps(outputs, versions, spec)

    def read_changed_lineage() -> DataFrame:
        return (
            read_lineage(outputs)
            .join(create_listing_df(dumps.spark, csv_name=changed), "csv_name")
            .dropna()
        )

    old_lineage_df = read_changed_lineage()
    for batch_id, metadata in read_batch_commit_metadata(outputs).items():
        if names := sorted(metadata["versions"].keys() & changed):
            with sift_lines(
                outputs,
                dumps.store.lines([dumps_by_name[name] for name in names]),
                spec,
            ) as filtered:
                replace_dumps(
                    outputs,
                    batch_id,
                    filtered,
                    {name: versions[name] for name in names},
                    spec,
                )
            log.info("extracted again: %s", ", ".join(names))
    return RefreshReport(changed, old_lineage_df, read_changed_lineage())


def reconcile_refresh_counts(report: RefreshReport, written_df: DataFrame) -> DataFrame:
    """Count each output's rows before a refresh, removed, added and after it, based on the rows in ``written_df``."""
    counts_df = (
        written_df.select(OUTFILE, lit(1).alias("rows_after"))
        .unionByName(
            report.withdrawn.withColumnRenamed("rows", "rows_withdrawn"),
            allowMissingColumns=True,
        )
        .unionByName(
            report.added.withColumnRenamed("rows", "rows_added"),
            allowMissingColumns=True,
        )
    )
    count_cols = ["rows_withdrawn", "rows_added", "rows_after"]
    rows_before = (col("rows_after") - col("rows_added") + col("rows_withdrawn")).alias(
        "rows_before"
    )
    totals_df = counts_df.groupBy(OUTFILE).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    return totals_df.select(OUTFILE, rows_before, *count_cols)
