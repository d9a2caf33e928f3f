"""Join and query plan helpers that stay efficient under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fleetwake.functions.values import ColumnLike, quoted_col
from fleetwake.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20

_FIELD_BYTES = 8
_SIEVE_BLOCK_BITS, _SIEVE_WORDS = 19, 4


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within both limits; otherwise return it unchanged.

    A row count alone is not enough, because a malformed text field can be arbitrarily long.
    """
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(0).cast("bigint"))
    row_count, total_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return broadcast(df) if row_count <= max_rows and total_bytes <= max_bytes else df


def sealed(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimization barrier.

    Spark pushes each consumer's projections and filters down into a DataFrame, and so scans and shuffles it
    once per consumer. Behind the barrier, the subplan is identical for all consumers and can be reused.

    Code generation also emits a separate method at each barrier. This matters for long chains of expressions:
    the JVM does not JIT-compile methods larger than 8,000 bytes, so they run several times slower.
    """
    return df.select(inline(array(struct("*"))))


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates without sending a skewed group through a single task.

    Adaptive query execution (AQE) splits a skewed join partition only if no operator before or after the join
    relies on its partitioning, as an aggregation on the same keys does. The barriers hide that partitioning.
    """
    return sealed(sealed(rows).join(sealed(aggregates), list(keys), how))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_lane: int = 200
) -> DataFrame:
    """Inner join with salting, for keys that produce far more output rows than input rows. ``left`` is read twice.

    AQE detects skew by input size and would not split such a key. Each key's left rows are therefore hashed
    into salt buckets of about ``rows_per_lane`` rows, and its right rows are replicated to every bucket.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_lane).alias("_lanes")
    )
    hot_keys = broadcast_if_small(
        materialize(salt_counts.filter("_lanes > 1"), "lanes")
    )
    num_salts = nvl("_lanes", lit(1))
    left = left.join(hot_keys, list(keys), "left").withColumn(
        "_lane", pmod(xxhash64(*left.columns), num_salts)
    )
    right = right.join(hot_keys, list(keys), "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    salted_keys = [*keys, "_lane"]
    return (
        repartition_by_keys(left.drop("_lanes"), *salted_keys)
        .join(right.drop("_lanes").hint("merge"), salted_keys)
        .drop("_lane")
    )


def split_by_candidate_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], repeated: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``lookup_df`` and those whose key is not.

    With ``repeated``, only keys that occur more than once in ``lookup_df`` count. Null is treated as a regular key.

    The key hashes are aggregated into a Bloom filter, a table of at most 21 MB regardless of key count, so it can
    always be broadcast. The candidate rows still need an exact join: the false positive rate is under 1% with
    ten million keys, and rises with more keys.
    """

    def get_block_and_masks(key_hash: Column) -> tuple[Column, dict[str, Column]]:
        one = lit(1).cast("bigint")
        positions = (shiftright(key_hash, 6 * n) for n in range(_SIEVE_WORDS))
        masks = (
            call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))
            for position in positions
        )
        return shiftrightunsigned(key_hash, 64 - _SIEVE_BLOCK_BITS), {
            f"_word{n}": mask for n, mask in enumerate(masks)
        }

    hashes = lookup_df.to(rows.select(*keys).schema.toNullable()).select(
        xxhash64(*keys).alias("hash")
    )
    if repeated:
        hashes = hashes.groupBy("hash").count().filter(col("count") > 1)
    block, masks = get_block_and_masks(col("hash"))
    # The optimizer infers no null filter for non-nullable words, so both joins can reuse one broadcast.
    words = (coalesce(bit_or(mask), lit(0)).alias(word) for word, mask in masks.items())
    bloom_filter = broadcast(hashes.groupBy(block.alias("_block")).agg(*words))
    block, masks = get_block_and_masks(xxhash64(*keys))
    might_contain = [
        block == col("_block"),
        *(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
    ]
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def repartition_by_keys(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition small but compute-heavy rows across all shuffle partitions.

    AQE coalesces partitions by size and would put them in one task; an explicit partition count prevents that.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes. Nested values are measured by their JSON representation."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(_FIELD_BYTES)
    return zeroifnull(octet_length(value)) + _FIELD_BYTES
