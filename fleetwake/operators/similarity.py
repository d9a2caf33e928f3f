"""Exact similarity join of small sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from fleetwake.operators.joins import join_group_aggregates
from fleetwake.workspace import materialize


def find_similar_sets(
    members_df: DataFrame, key_col: str, item_col: str, threshold: float
) -> DataFrame:
    """Find all pairs ``<key_col>_a < <key_col>_b`` whose item sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``members_df`` has one row per key and item, and few items per key. Prefix filtering compares sets only if
    they share one of their rarest items, as every similar pair must (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). An item common to most sets therefore generates no candidate pairs.
    """
    members_df = materialize(members_df.select(key_col, item_col), "set-members")
    frequencies_df = members_df.groupBy(item_col).count()
    items_by_frequency = sort_array(collect_list(struct("count", item_col)))[item_col]
    sets_df = (
        join_group_aggregates(members_df, frequencies_df, [item_col])
        .groupBy(key_col)
        .agg(items_by_frequency.alias("items"))
    )

    def explode_prefix_items(side: str, min_overlap_ratio: float) -> DataFrame:
        max_unmatched = size("items") - ceil(
            size("items") * min_overlap_ratio - 1e-9
        ).cast("int")
        return sets_df.select(
            struct(key_col, "items").alias(side),
            explode(F.slice("items", 1, max_unmatched + 1)).alias(item_col),
        )

    def build_sort_key(side: str) -> Column:
        return struct(
            size(f"{side}.items").alias("size"), col(side)[key_col].alias("key")
        )

    candidates_df = (
        explode_prefix_items("smaller", 2 * threshold / (1 + threshold))
        .join(explode_prefix_items("larger", threshold), item_col)
        .filter(build_sort_key("smaller") < build_sort_key("larger"))
        .withColumn("shared", array_intersect("smaller.items", "larger.items"))
    )
    left_key = col("smaller")[key_col]
    right_key = col("larger")[key_col]
    similarity = size("shared") / (
        size("smaller.items") + size("larger.items") - size("shared")
    )
    # A pair can match on several items; deduplicate by keeping only the match on its rarest shared item.
    return candidates_df.filter(
        (col("shared")[0] == col(item_col)) & (similarity >= threshold)
    ).select(
        least(left_key, right_key).alias(f"{key_col}_a"),
        greatest(left_key, right_key).alias(f"{key_col}_b"),
        similarity.alias("similarity"),
    )
