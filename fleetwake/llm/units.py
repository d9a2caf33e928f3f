"""Count text units, such as words, and look them up in tables too large to broadcast.

Joining every occurrence to a lookup table would shuffle many times the corpus size and skew on frequent
units. Instead, documents are hash-partitioned into blocks, and only each block's distinct units are
joined to the table. Even the most frequent unit then has at most one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from fleetwake.llm.batches import (
    TextArray,
    WordBatch,
    slice_by_bytes,
    split_words,
    segment_sums,
)
from fleetwake.llm.documents import DocumentFields

BLOCK_BYTES = 16 << 20

UnitExtractor = Callable[[WordBatch], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 2 << 20


class UnitLookupTable(NamedTuple):
    """Numeric ``values`` keyed by ``unit``. ``cut`` extracts the units and per-text offsets from a batch of texts."""

    cut: UnitExtractor
    values: DataFrame


def count_units(
    docs: DataFrame,
    extractor: UnitExtractor,
    unit_type: str,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return each distinct ``unit`` with its ``count`` across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = [
                pa.Table.from_struct_array(extractor(words)[0].value_counts())
                for words in _tokenize_in_batches(batch["text"])
            ]
            merged = (
                pa.concat_tables(counts)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from pa.table(
                {"unit": merged["values"], "count": merged["counts_sum"]}
            ).to_batches()

    partial_counts = docs.select(fields.whole_text()).mapInArrow(
        count_partition, f"unit {unit_type}, count bigint"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def sum_unit_values(
    docs: DataFrame,
    tables: Sequence[UnitLookupTable],
    fields: DocumentFields = DocumentFields(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and every lookup value column summed over the text's units.

    Units missing from a table contribute zero. The texts are shuffled once, regardless of the number of tables.
    """
    texts = docs.select(fields.doc_id(), fields.whole_text())
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))

    lookups = [
        _lookup_units_by_block(blocks, table).withColumnRenamed("unit", f"unit_{i}")
        for i, table in enumerate(tables)
    ]
    table_specs = [(table.cut, table.values.drop("unit").columns) for table in tables]

    def sum_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        rows_by_table = [
            lookup_rows.filter(lookup_rows[f"unit_{i}"].is_valid()).combine_chunks()
            for i in range(len(table_specs))
        ]
        chunks = []
        for words in _tokenize_in_batches(block["text"]):
            sums = {"n_words": np.diff(words.bounds)}
            for i, (extractor, value_cols) in enumerate(table_specs):
                units, offsets = extractor(words)
                indices = pc.index_in(units, value_set=rows_by_table[i][f"unit_{i}"])
                sums |= {
                    name: segment_sums(
                        rows_by_table[i][name].take(indices).fill_null(0).to_numpy(),
                        offsets,
                    )
                    for name in value_cols
                }
            chunks.append(pa.table(sums))
        return pa.concat_tables(chunks).add_column(0, "doc_id", block["doc_id"])

    value_fields = [
        field for table in tables for field in table.values.drop("unit").schema
    ]
    schema = StructType(
        [*StructType.fromDDL("doc_id bigint, n_words bigint"), *value_fields]
    ).toNullable()
    combined_lookups = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), lookups
    )
    return (
        blocks.groupBy("block")
        .cogroup(combined_lookups.groupBy("asker"))
        .applyInArrow(sum_block, schema)
    )


def _lookup_units_by_block(blocks: DataFrame, table: UnitLookupTable) -> DataFrame:
    """Join each block's distinct units to the lookup table. The ``asker`` column holds the block id."""
    extractor = table.cut

    def extract_distinct_units(block: pa.Table) -> pa.Table:
        units = pa.chunked_array(
            [
                extractor(words)[0].unique()
                for words in _tokenize_in_batches(block["text"])
            ]
        ).unique()
        return pa.table(
            {"asker": pa.repeat(block["block"][0], len(units)), "unit": units}
        )

    unit_type = table.values.schema["unit"].dataType.simpleString()
    return (
        blocks.groupBy("block")
        .applyInArrow(extract_distinct_units, f"asker bigint, unit {unit_type}")
        .join(table.values, "unit")
    )


def _tokenize_in_batches(texts: TextArray) -> Iterator[WordBatch]:
    return (split_words(texts[rows]) for rows in slice_by_bytes(texts, _SLICE_BYTES))
