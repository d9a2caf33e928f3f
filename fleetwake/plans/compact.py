"""Remove the duplicate rows that repeated appends left in outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.sinks.outputs import OUTFILE, OutputFolder
from fleetwake.workspace import cached, materialize

OUTPUTS_PER_BATCH = 5000


def compact_outputs(
    outputs: OutputFolder,
    spec: ExtractSpec = STANDARD_EXTRACT,
    outputs_per_batch: int = OUTPUTS_PER_BATCH,
) -> DataFrame:
    """Deduplicate and rewrite each output that contains duplicate rows, committing in batches.

    Returns each output's ``rows_before``, ``rows_after`` as counted in the rewritten files, and ``max_copies``
    of any row. New files are written before the old ones are deleted, so an interruption loses no data.
    """
    batches = list(batched(outputs.folders(), outputs_per_batch)) or [()]
    return reduce(
        DataFrame.union, [_compact(outputs, folders, spec) for folders in batches]
    )


def _compact(
    outputs: OutputFolder, folders: Sequence[str], spec: ExtractSpec
) -> DataFrame:
    df = outputs.read(spec.schema, spec.template, folders)
    with cached(df.groupBy(df.columns).agg(count("*").alias("_copies"))) as distinct_df:
        counts_df = distinct_df.groupBy(OUTFILE).agg(
            F.sum("_copies").alias("rows_before"), F.max("_copies").alias("max_copies")
        )
        before_df = materialize(counts_df, "compaction")
        affected_outputs_df = before_df.filter(col("max_copies") > 1).select(OUTFILE)
        if affected_folders := outputs.folders(affected_outputs_df):
            deduped_df = distinct_df.join(
                broadcast_if_small(affected_outputs_df), OUTFILE, "left_semi"
            ).drop("_copies")
            outputs.replace(deduped_df, outputs.parts(affected_folders), spec.template)
    after_df = (
        outputs.read(spec.schema, spec.template, affected_folders)
        .groupBy(OUTFILE)
        .count()
    )
    rows_after = coalesce("count", "rows_before").alias("rows_after")
    return before_df.join(after_df, OUTFILE, "left").select(
        OUTFILE, "rows_before", rows_after, "max_copies"
    )
