"""Detect faults in conversations and repair their structure with minimum-cost edits.

Turns are grouped once into bounded-size sections, and Spark encodes each turn as two characters: its role initial and
its fault code. Only these codes are sent to Python, where :mod:`edit_plans` computes an edit script for Spark to apply.
For a multi-section conversation, only the codes are collected into one row, about twice the length of its audit string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from fleetwake.functions.values import floor_div
from fleetwake.llm.conversations import SECTION_TURNS, TurnFields, group_into_sections
from fleetwake.llm.documents import short_digest
from fleetwake.llm.edit_plans import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    EditPlanner,
)
from fleetwake.operators.joins import join_group_aggregates, sealed
from fleetwake.workspace import materialize

_FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_SECTION_KEYS = ["conv", "section"]
# When sizing sections, each multiple of this many bytes of text counts as one extra turn.
_BYTES_PER_TURN = 16 << 10
_PLAN_TYPE = pa.struct({"cost": pa.int64(), "scripts": pa.list_(pa.string())})


class Repairs(NamedTuple):
    """Repair results. ``sections`` holds each ``conv``'s ordered ``mended`` turns, split by ``section`` unless ``is_whole``."""

    sections: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text`` and ``edit``."""
        rows = self.sections.select(
            "conv", "turns_before", posexplode("mended").alias("place", "row")
        )
        return rows.select(
            "conv.conv_id", (col("turns_before") + col("place")).alias("turn"), "row.*"
        )

    def report(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing turn numbers, and is null if the count overflows 64 bits.
        ``blank``, ``duplicate`` and ``truncated`` count rows, and ``illegal`` counts invalid role transitions between
        adjacent turns. ``audit`` lists the edits in order by their initials: Keep, Rerole, Delete and Insert.
        """
        summary = self.sections.groupBy("conv").agg(
            F.sum("gaps").try_cast("bigint").alias("gaps"),
            *(
                F.sum(regexp_count("faults", lit(code))).alias(name)
                for name, code in _FAULTS.items()
            ),
            regexp_count(_concat_sections_agg("initials"), lit("(?=..)(?!su|ua|au)."))
            .cast("bigint")
            .alias("illegal"),
            F.max("cost").alias("cost"),
            _to_edit_codes(_concat_sections_agg("script")).alias("audit"),
        )
        return summary.select("conv.conv_id", *summary.columns[1:])


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    fields: TurnFields = TurnFields(),
    section_turns: int = SECTION_TURNS,
) -> Repairs:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    Roles are identified by their first letter. Each row gets the first matching fault: *blank* if it contains only
    whitespace, *duplicate* if an earlier row has the same role and text, and *truncated* unless it ends in ``.``, ``!``
    or ``?``. Blank and duplicate rows are always deleted. Ties in cost are broken by the smallest audit string.

    Rows are ordered by turn number (nulls first), then by role and text; a repeated row counts as a duplicate.
    A null role or text is treated as empty, and rows with a null conversation id form one conversation. Texts are
    compared in full regardless of length, other columns are ignored, and empty input produces no rows.
    ``section_turns`` bounds task memory and does not affect the result.
    """
    weight = 1 + floor_div(octet_length("row.text"), _BYTES_PER_TURN)
    sections = group_into_sections(
        turns.select(fields.conv(), fields.row()), section_turns, weight
    )
    unsplit = _detect_faults(
        _with_digests(sections.whole).withColumn("seen", array().cast("array<binary>"))
    )
    unsplit = unsplit.withColumn(
        "plan", _plan_edits(array(struct("initials", "faults")), costs)
    )
    repaired = _apply_edit_scripts(
        unsplit.selectExpr(
            "*", "plan.cost", "plan.scripts[0] AS script", "true AS is_whole"
        ).withColumns(
            {
                "turns_before": lit(0).cast("bigint"),
                "previous_turn": lit(None).cast("bigint"),
            }
        )
    )
    if sections.split is not None:
        repaired = repaired.union(
            _apply_edit_scripts(_plan_long_conversations(sections.split, costs))
        )
    return Repairs(materialize(repaired, "repairs"))


def _plan_long_conversations(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute one edit plan per multi-section conversation and join each section to its part of the script."""
    sections = _with_digests(sections)
    digests = sections.select(*_SECTION_KEYS, explode("digests").alias("digest"))
    first_seen = digests.groupBy("conv", "digest").agg(F.min("section").alias("first"))
    duplicates = join_group_aggregates(digests, first_seen, ["conv", "digest"]).filter(
        col("first") < col("section")
    )
    seen_digests = duplicates.groupBy(_SECTION_KEYS).agg(
        collect_set("digest").alias("seen")
    )
    sections = sections.join(seen_digests, _SECTION_KEYS, "left").withColumn(
        "seen", coalesce("seen", array())
    )
    sections = materialize(_detect_faults(sections), "diagnoses")

    section_codes = sort_array(
        collect_list(struct("section", "initials", "faults"))
    ).alias("letters")
    plans = (
        sections.groupBy("conv")
        .agg(section_codes)
        .withColumn("plan", _plan_edits(col("letters"), costs))
    )
    section_script = inline(arrays_zip("letters.section", "plan.scripts")).alias(
        "section", "script"
    )
    section_window = Window.partitionBy("conv").orderBy("section")
    n_turns = regexp_count("script", lit("[^D]"))
    scripts = (
        plans.select("conv", "plan.cost", section_script)
        .join(
            sections.select(*_SECTION_KEYS, array_max("rows.turn").alias("last_turn")),
            _SECTION_KEYS,
        )
        .withColumn("turns_before", F.sum(n_turns).over(section_window) - n_turns)
        .withColumn("previous_turn", lag("last_turn").over(section_window))
    )
    return sections.join(scripts, _SECTION_KEYS).withColumn("is_whole", lit(False))


def _with_digests(sections: DataFrame) -> DataFrame:
    digests = transform(
        "rows",
        lambda row: short_digest(concat_ws(":", length(row.role), row.role, row.text)),
    )
    return sections.withColumn("digests", digests)


def _detect_faults(sections: DataFrame) -> DataFrame:
    """Add role ``initials`` and ``faults``. Duplicates are found from ``digests`` and those ``seen`` in earlier sections."""

    def role_initial(row: Column) -> Column:
        letter = left(row.role, lit(1))
        return when(letter.isin("s", "u", "a"), letter).otherwise("?")

    def fault_code(row: Column, idx: Column) -> Column:
        last_char = right(rtrim(row.text, lit(" \t\n\v\f\r")), lit(1))
        digest = get("digests", idx)
        is_duplicate = (array_position("digests", digest) <= idx) | array_contains(
            "seen", digest
        )
        non_blank_code = (
            when(is_duplicate, DUPLICATE)
            .when(last_char.isin(*".!?"), SOUND)
            .otherwise(TRUNCATED)
        )
        return when(row.text.rlike(r"\S"), non_blank_code).otherwise(BLANK)

    initials, faults = (
        array_join(transform("rows", encode), "")
        for encode in (role_initial, fault_code)
    )
    return sealed(sections).select(
        *_SECTION_KEYS, "rows", initials.alias("initials"), faults.alias("faults")
    )


def _plan_edits(sections: Column, costs: EditCosts) -> Column:
    """Compute a conversation's minimum ``cost`` and per-section edit ``scripts`` from its role and fault codes."""

    @arrow_udf("cost bigint, scripts array<string>")
    def cheapest_edits(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)
        for initials, faults in batches:
            conversations = map(zip, initials.to_pylist(), faults.to_pylist())
            yield pa.array(
                [planner.plan(list(section_codes)) for section_codes in conversations],
                _PLAN_TYPE,
            )

    return cheapest_edits(sections["initials"], sections["faults"])


def _apply_edit_scripts(sections: DataFrame) -> DataFrame:
    """Apply each section's edit ``script`` to its ``rows``."""

    def apply_row_edits(ops: Column, row: Column) -> Column:
        def build_turn(op: Column) -> Column:
            role = (
                when(op == "K", row.role)
                .when(op.isin("U", "u"), "user")
                .otherwise("assistant")
            )
            text = when(op.isin("u", "a"), "").otherwise(row.text)
            return struct(
                role.alias("role"), text.alias("text"), _to_edit_codes(op).alias("edit")
            )

        return transform(regexp_extract_all(ops, lit("[^D]"), 0), build_turn)

    ops_per_row = regexp_extract_all("script", lit("[ua]*[KDUA]|[ua]+"), 0)
    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("previous_turn")))
    )
    gaps = (
        array_max(turn_numbers).cast("decimal(20)")
        - array_min(turn_numbers)
        + 1
        - size(turn_numbers)
    )
    return sections.select(
        *(
            *_SECTION_KEYS,
            "is_whole",
            "turns_before",
            "initials",
            "faults",
            "script",
            "cost",
        ),
        zeroifnull(gaps).alias("gaps"),
        flatten(zip_with(ops_per_row, "rows", apply_row_edits)).alias("mended"),
    )


def _concat_sections_agg(col_name: str) -> Column:
    """Return an aggregate that concatenates a string column across a conversation's sections, in section order."""
    return array_join(
        sort_array(collect_list(struct("section", col_name)))[col_name], ""
    )


def _to_edit_codes(script: Column) -> Column:
    return translate(script, "UAua", "RRII")
