"""Test helpers for generating synthetic corpora and querying them with DuckDB."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TABLES = ("documents", "pages", "labels", "benchmark")

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row name digest key size offset block node score label draw unit count epochs verdict _place _range "
    "doc lines dropped n_dropped conv rows section"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo che dan ell ist ung äö ñe".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int = 0) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = False
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, coalesced to three partitions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return _create_df(spark, rows, schema, add_conflicting_columns)


def pages(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = False
) -> DataFrame:
    return _create_df(
        spark,
        rows,
        pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
        add_conflicting_columns,
    )


def turns(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = False
) -> DataFrame:
    """Create a DataFrame of ``(conv_id, turn, role, text)`` rows."""
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    return _create_df(spark, rows, schema, add_conflicting_columns)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.create_function(
            "base32", lambda data: base64.b32encode(data).decode(), ["BLOB"], "VARCHAR"
        )
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: pa.Schema,
    add_conflicting_columns: bool,
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).coalesce(3)
    return (
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else df
    )
