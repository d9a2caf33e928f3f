"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. In every stage:

* Null text is treated as empty, and text is evaluated in full regardless of length.
* IDs may be null or duplicated; each stage documents how it handles those rows.
* Empty input produces empty output.
* Input columns are preserved whatever their names, except in the last stage, which ignores extra columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetwake.files import Folder
from fleetwake.llm.batches import limit_arrow_batch_size
from fleetwake.llm.decontamination import drop_contaminated, find_leaks
from fleetwake.llm.jaccard import drop_near_duplicates
from fleetwake.llm.queries import TOXIC_FROM, standard_mix, write_and_verify_tokens
from fleetwake.llm.stages import StageCheckpoints, release_driver_resources
from fleetwake.llm.toxicity import drop_toxic, train_classifier
from fleetwake.sources.tables import read_table
from fleetwake.workspace import resolve_output_folder

TOKENS = "tokens"

_INPUTS = ("documents.parquet", "labels.parquet", "benchmark.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on their labels. Identical texts get the same result."""
    _begin_stage(spark)
    return drop_toxic(
        docs,
        train_classifier(docs, read_table(spark, sf_dir, "labels"), "toxic"),
        TOXIC_FROM,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Texts with no words form a single cluster.

    The row with the lowest ID is kept (nulls last), with ties broken by the lowest text digest.
    """
    _begin_stage(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of ID. An empty benchmark drops nothing."""
    _begin_stage(spark)
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count, dropping texts with no words.

    Repeated documents keep their ID, and null counts as its own source. The document that exhausts a source's
    word budget is truncated, along with any identical rows, and ``n_chars`` is recomputed to match.
    """
    _begin_stage(spark)
    mixed = standard_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files in ID order and summarise each row from the files."""
    _begin_stage(spark)
    return write_and_verify_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    keep_stages: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage to read.

    Token files are written to ``<out_dir>/tokens``, or to scratch space if ``out_dir`` is not set. Reusing the
    directory of an interrupted run resumes after its last completed stage, provided the input tables are unchanged.
    A stage's checkpoint is deleted once the next stage completes, unless ``keep_stages`` is set.
    """
    input_dir = Folder(spark, sf_dir)
    versions = {
        input_dir.path(
            name
        ): f"{input_dir.version(name)}, {input_dir.size(name)} in all"
        for name in _INPUTS
    }
    checkpoints = StageCheckpoints(
        spark, resolve_output_folder(spark, out_dir), versions, keep_stages
    )

    def run_stage(stage: Callable[..., DataFrame], files_dir: str) -> DataFrame:
        docs = (
            checkpoints.rows()
            if checkpoints.finished
            else read_table(spark, sf_dir, "documents")
        )
        return (
            stage(spark, docs, sf_dir, f"{files_dir}/{TOKENS}")
            if stage is write_tokens
            else stage(spark, docs, sf_dir)
        )

    for name, stage in STAGES[len(checkpoints.finished) :]:
        checkpoints.run(name, partial(run_stage, stage))
    return checkpoints.rows()


def _begin_stage(spark: SparkSession) -> None:
    limit_arrow_batch_size(spark)
    release_driver_resources(spark)
