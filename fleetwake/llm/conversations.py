"""Utilities for grouping conversation turns, stored one per row, into ordered sections of bounded size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fleetwake.functions.values import quoted_col, floor_div
from fleetwake.llm.offsets import with_offsets
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.workspace import materialize

SECTION_TURNS = 1024


class TurnFields(NamedTuple):
    """Input column names for a conversation turn."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def conv(self) -> Column:
        """Return the conversation id as a null-safe struct join key, so rows with a null id form one conversation."""
        return struct(
            quoted_col(self.conversation).cast("bigint").alias("conv_id")
        ).alias("conv")

    def row(self) -> Column:
        """Return a struct that sorts by ``turn``, ``role`` and ``text``. A null role or text becomes an empty string."""
        role, text = (
            make_valid_utf8(coalesce(quoted_col(name), lit("")))
            for name in (self.role, self.text)
        )
        turn = quoted_col(self.turn).cast("bigint")
        return struct(turn.alias("turn"), role.alias("role"), text.alias("text")).alias(
            "row"
        )


class ConversationSections(NamedTuple):
    """DataFrames with columns ``conv``, a zero-based ``section`` number, and the section's sorted ``rows``.

    ``whole`` holds the conversations that fit in one section. ``split`` holds the rest, or is None if there are none.
    """

    whole: DataFrame
    split: DataFrame | None

    def all(self) -> DataFrame:
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def group_into_sections(
    turns: DataFrame, section_turns: int = SECTION_TURNS, weight: Column | None = None
) -> ConversationSections:
    """Sort each ``conv`` by its ``row`` values, nulls first, and group them into sections of ``section_turns`` turns.

    A conversation that fits in one section takes one shuffle. A longer one is numbered by a distributed range sort.
    If ``weight`` is given, each row counts as that many turns, and section numbers may have gaps.
    """
    if section_turns < 1:
        raise ValueError("a section must have room for a turn")
    sorted_rows = sort_array(collect_list("row")).alias("rows")
    weight = lit(1) if weight is None else weight

    def collect_single_section(df: DataFrame) -> DataFrame:
        return df.groupBy("conv").agg(
            lit(0).cast("bigint").alias("section"), sorted_rows
        )

    sizes = turns.groupBy("conv").agg(F.sum(weight).alias("size"))
    long_convs = materialize(
        sizes.filter(col("size") > section_turns).select("conv"), "long-conversations"
    )
    if long_convs.isEmpty():
        return ConversationSections(collect_single_section(turns), None)
    long_convs = broadcast_if_small(long_convs)
    # Duplicate rows can go in any order, so a unique tiebreaker lets a large run of them span several range partitions.
    long_turns = turns.join(long_convs, "conv", "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered = with_offsets(
        materialize(long_turns, "long-turns"),
        weight,
        order=["row", "copy"],
        within=["conv"],
    )
    sections = numbered.groupBy(
        "conv", floor_div(col("offset"), section_turns).alias("section")
    ).agg(sorted_rows)
    return ConversationSections(
        collect_single_section(turns.join(long_convs, "conv", "left_anti")),
        materialize(sections, "sections"),
    )
