"""Write rows extracted from dumps in source order, with a lineage log of each dump's contribution.

The log stores row counts per batch, dump and output. Because a batch writes its dumps sequentially, the counts
also identify which output rows came from which dump, so the outputs need no lineage column.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    nvl2,
    struct,
    when,
)

from fleetwake.files import parallel_map, literal_path
from fleetwake.functions.fields import is_blank
from fleetwake.functions.names import render_output_name
from fleetwake.operators.extract import (
    ExtractSpec,
    matches_spec,
    route_prefilter,
    can_prefilter_routes,
)
from fleetwake.operators.joins import broadcast_if_small, sealed
from fleetwake.operators.transforms import readable_times
from fleetwake.sinks.outputs import OUTFILE, OutputFolder, write_in_order
from fleetwake.sources.dumps import parse_lines_keep_blank
from fleetwake.workspace import create_listing_df, materialize, written_for_now

# Maps each dump's ``csv_name`` to the store it was read from and its version in that store.
Versions = Mapping[str, list[str]]

_LOG_SCHEMA = "csv_name string, dump_no int, outfile string, rows bigint"
_POSITION_COLUMNS = ["dump_no", "piece", "line_no"]


class RowCounts(NamedTuple):
    rows_read: int = 0
    rows_kept: int = 0


@contextmanager
def sift_lines(
    outputs: OutputFolder, lines: DataFrame, spec: ExtractSpec
) -> Iterator[DataFrame]:
    """Scan ``lines`` once and stage the extracted rows, each with its ``outfile``, plus counts of filtered-out lines.

    ``rows`` is the number of input lines an entry represents, so the log can count rows read without a second pass.
    Lines rejected by the route prefilter are aggregated into one entry per dump before parsing. Any extra columns
    of ``lines`` must be constant within a dump and are passed through.
    """
    dump_cols = lines.drop("piece", "line_text").columns
    is_non_blank = ~is_blank("line_text")
    candidate = when(
        is_non_blank & route_prefilter(spec), struct("piece", "line_no", "line_text")
    ).alias("line")
    numbered_df = lines.withColumn("line_no", monotonically_increasing_id())
    entries_df = numbered_df.select(
        *dump_cols, candidate, is_non_blank.cast("bigint").alias("rows")
    )
    if can_prefilter_routes(spec):
        entries_df = entries_df.groupBy(*dump_cols, "line").agg(
            F.sum("rows").alias("rows")
        )
    df = parse_lines_keep_blank(
        sealed(entries_df.select(*dump_cols, "rows", "line.*")), spec.columns_read
    )
    df = readable_times(
        df.withColumn("_kept", col("line_no").isNotNull() & matches_spec(df, spec))
    )
    output_struct = struct(
        *spec.schema.names,
        render_output_name(spec.template).alias(OUTFILE),
        "piece",
        "line_no",
    )
    df = df.select(*dump_cols, "rows", when(col("_kept"), output_struct).alias("row"))
    with written_for_now(df, outputs.folder) as staged_df:
        yield staged_df.select(*dump_cols, "rows", "row.*")


def append_dumps(
    outputs: OutputFolder, staged_df: DataFrame, versions: Versions, spec: ExtractSpec
) -> RowCounts:
    """Append the dumps listed in ``versions``, in that order, to the outputs and the lineage log as one batch."""
    dump_names, log = list(versions), _new_log_path()
    output_df = _with_dump_number(
        _select_output_rows(staged_df, spec), dump_names
    ).drop("csv_name")
    with outputs.batch(
        dump_names,
        spec.describe(),
        log=log,
        extract=outputs.batches + 1,
        versions=versions,
    ) as path:
        # The log write is a small, independent job, so run it concurrently to use idle time between output stages.
        write_rows = partial(
            write_in_order,
            output_df,
            _POSITION_COLUMNS,
            path,
            spec.template,
            outputs.batches + 1,
        )
        write_log = partial(
            _write_log,
            _count_rows_by_dump_and_output(staged_df, dump_names, dump_names),
            outputs.folder.path(log),
        )
        return parallel_map(operator.call, [write_rows, write_log])[1]


def replace_dumps(
    outputs: OutputFolder,
    batch_no: int,
    staged_df: DataFrame,
    versions: Versions,
    spec: ExtractSpec,
) -> None:
    """Replace the rows of some dumps in an earlier batch with their new ``versions``, preserving row order.

    Only that batch's part files in the affected outputs are read and rewritten.
    """
    commit = read_batch_commit_metadata(outputs)[batch_no]
    log = _new_log_path()
    dump_names = commit["sources"]
    is_changed = col("csv_name").isin(list(versions))
    old_log = _read_logs(outputs, [commit["log"]])
    new_log = _count_rows_by_dump_and_output(staged_df, list(versions), dump_names)
    affected_outputs = materialize(
        old_log.filter(is_changed).union(new_log).select(OUTFILE).dropna().distinct(),
        "reached",
    )
    part_files = outputs.parts(outputs.folders(affected_outputs), batch_no)
    existing_df = outputs.read_numbered(spec.schema, spec.template, part_files)

    logged_counts = old_log.join(affected_outputs, OUTFILE).select(old_log.columns)
    count_diffs = (
        logged_counts.select(OUTFILE, "rows")
        .union(existing_df.select(OUTFILE, lit(-1)))
        .groupBy(OUTFILE)
        .sum("rows")
    )
    if mismatch := count_diffs.filter(col("sum(rows)") != 0).first():
        raise ValueError(
            f"{mismatch[OUTFILE]} was compacted or edited, so its rows can no longer be traced to dumps"
        )

    running_total = F.sum("rows").over(Window.partitionBy(OUTFILE).orderBy("dump_no"))
    row_ranges = (
        logged_counts.union(new_log.withColumn("rows", lit(0)))
        .groupBy(OUTFILE, "csv_name", "dump_no")
        .agg(F.sum("rows").alias("rows"))
        .withColumns({"last": running_total, "row_no": running_total - col("rows")})
        .filter(is_changed)
    )
    row_ranges = materialize(row_ranges, "stretches")
    delete_ranges = broadcast_if_small(
        row_ranges.groupBy(OUTFILE).agg(
            collect_list(struct("row_no", "last")).alias("gaps")
        )
    )
    is_deleted = exists(
        "gaps",
        lambda row_range: col("row_no").between(
            row_range.row_no + 1, row_range["last"]
        ),
    )
    retained_df = (
        existing_df.join(delete_ranges, OUTFILE).filter(~is_deleted).drop("gaps")
    )
    # New rows reuse the row_no of the row just before their range. That row has a null dump_no, so it sorts first.
    insert_positions = broadcast_if_small(row_ranges.drop("rows", "last"))
    inserted_df = (
        _select_output_rows(staged_df, spec)
        .join(insert_positions, [OUTFILE, "csv_name"])
        .drop("csv_name")
    )
    output_df = retained_df.unionByName(inserted_df, allowMissingColumns=True)
    metadata = {
        "log": log,
        "extract": batch_no,
        "versions": commit["versions"] | versions,
    }
    with outputs.batch(dump_names, spec.describe(), part_files, **metadata) as path:
        write_in_order(
            output_df, ["row_no", *_POSITION_COLUMNS], path, spec.template, batch_no
        )
        _write_log(old_log.filter(~is_changed).union(new_log), outputs.folder.path(log))


def read_batch_commit_metadata(outputs: OutputFolder) -> dict[int, dict]:
    """Return the latest commit entry for each batch of dumps, keyed by its original batch number."""
    return {
        commit["extract"]: commit for commit in outputs.notes() if "extract" in commit
    }


def read_lineage(outputs: OutputFolder) -> DataFrame:
    """Return the ``rows`` count per ``csv_name`` and ``outfile``. Filtered-out rows have a null ``outfile``."""
    return _read_logs(
        outputs,
        [commit["log"] for commit in read_batch_commit_metadata(outputs).values()],
    ).drop("dump_no")


def read_run_log(outputs: OutputFolder) -> DataFrame:
    """Return ``rows_read``, ``rows_kept`` and ``outputs_written`` for every ingested dump, including empty ones."""
    return (
        read_lineage(outputs)
        .groupBy("csv_name")
        .agg(*_row_count_aggregates(), count(OUTFILE).alias("outputs_written"))
    )


def _row_count_aggregates() -> list[Column]:
    return [
        F.sum("rows").alias("rows_read"),
        F.sum(nvl2(OUTFILE, "rows", lit(0))).alias("rows_kept"),
    ]


def _select_output_rows(staged_df: DataFrame, spec: ExtractSpec) -> DataFrame:
    return staged_df.dropna(subset=OUTFILE).select(
        "csv_name", *spec.schema.names, OUTFILE, "piece", "line_no"
    )


def _with_dump_number(df: DataFrame, dump_names: Sequence[str]) -> DataFrame:
    """Add a ``dump_no`` column. ``dump_names`` covers a single batch, so the lookup is small enough to broadcast."""
    lookup_df = create_listing_df(
        df.sparkSession, csv_name=dump_names, dump_no=map(str, range(len(dump_names)))
    )
    return df.join(
        broadcast(lookup_df.withColumn("dump_no", col("dump_no").cast("int"))),
        "csv_name",
    )


def _count_rows_by_dump_and_output(
    staged_df: DataFrame, staged_dumps: Sequence[str], batch_dumps: Sequence[str]
) -> DataFrame:
    zero_counts = create_listing_df(
        staged_df.sparkSession, csv_name=staged_dumps
    ).select("csv_name", lit(None), lit(0))
    counts_df = staged_df.select("csv_name", OUTFILE, "rows").union(zero_counts)
    return (
        _with_dump_number(counts_df, batch_dumps)
        .groupBy("csv_name", "dump_no", OUTFILE)
        .agg(F.sum("rows").alias("rows"))
    )


def _new_log_path() -> str:
    return f"_log/{uuid.uuid4().hex}"


def _write_log(log: DataFrame, path: str) -> RowCounts:
    totals = Observation()
    log.observe(totals, *_row_count_aggregates()).write.parquet(path)
    return RowCounts(**totals.get)


def _read_logs(outputs: OutputFolder, log_paths: Sequence[str]) -> DataFrame:
    reader = outputs.folder.spark.read.schema(_LOG_SCHEMA)
    return reader.parquet(
        *(literal_path(outputs.folder.path(log)) for log in log_paths)
    )
