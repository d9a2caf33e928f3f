"""Mix sources to target weights with exact word budgets, using only DataFrame operations.

Each document gets a hash as a pseudorandom sort key. A source's budget is filled with full epochs over the source,
then with its documents in key order until the budget is exhausted. That cutoff is found with a prefix sum over
keys and sizes. A document's allocation then depends only on its key, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetwake.functions.values import holds
from fleetwake.llm.documents import WHITESPACE, DocumentFields, word_count
from fleetwake.llm.offsets import with_offsets
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has each source's ``source_size``, ``target``, full ``epochs`` and cutoff."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    key: Column
    fields: DocumentFields

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken`` across all epochs."""
        size = col("size")
        last_epoch = when(col("key") < col("cut_key"), size).when(
            col("key") == col("cut_key"), _words_at_cutoff(size)
        )
        taken = (col("epochs") * size + zeroifnull(last_epoch)).alias("taken")
        return self._placed(self.sizes).select(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset in the input schema, with one row for each time a document is sampled.

        The document at a source's cutoff is truncated after the last word that fits the budget.
        """
        text = self.fields.whole_text()
        source = self.fields.source_name()
        rows = self.docs.select(struct("*").alias("row"), self.key, source, text)
        n_words = _words_at_cutoff(word_count("text")).cast("int")
        tokens = split(
            "text", lit(f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])"), n_words + 1
        )
        truncated = col("row").withField(
            f"`{self.fields.text}`", array_join(F.slice(tokens, 1, n_words), "")
        )
        at_cutoff = col("key") == col("cut_key")
        in_partial_epoch = when(at_cutoff, n_words > 0).otherwise(
            col("key") < col("cut_key")
        )
        return (
            self._placed(rows.filter(col("text").rlike(f"[^{WHITESPACE}]")))
            .withColumn(
                "times", col("epochs") + zeroifnull(in_partial_epoch.cast("int"))
            )
            .withColumn(
                "epoch", explode(when(col("times") > 0, sequence(lit(1), "times")))
            )
            .select(
                when(at_cutoff & (col("epoch") > col("epochs")), truncated)
                .otherwise(col("row"))
                .alias("row")
            )
            .select("row.*")
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Join source statistics. Duplicates at a cutoff that does not divide evenly are numbered by ``offset``."""
        rows = _join_source_stats(rows, self.sources)
        has_remainder = col("spare_words") > 0
        if self.sources.filter(has_remainder).isEmpty():
            return rows.withColumn("offset", lit(0))
        at_cutoff = holds(has_remainder & (col("key") == col("cut_key")))
        duplicates = materialize(
            rows.filter(at_cutoff).withColumn("repeat", monotonically_increasing_id()),
            "repeats",
        )
        numbered = with_offsets(
            duplicates, lit(1), order=["repeat"], within=["source"]
        ).drop("repeat")
        return (
            rows.filter(~at_cutoff).withColumn("offset", lit(0)).unionByName(numbered)
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    fields: DocumentFields = DocumentFields(),
) -> MixPlan:
    """Allocate ``share`` of the total word count across sources by weight, and find each source's cutoff.

    Targets are capped at ``max_epochs`` times the source's size; the excess is redistributed to the other sources by
    weight. Each source contributes exactly its target, rounded to a whole word. Null is treated as a regular source,
    and texts without words contribute nothing. Rows with the same id and text share a key; if the cutoff falls on
    that key, they split the remaining budget evenly, to within one word. The mix is deterministic for the same
    documents and seed.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    key = xxhash64(lit(seed), fields.doc_id(), fields.whole_text()).alias("key")
    size = word_count(fields.whole_text()).alias("size")
    sizes = materialize(
        docs.select(fields.doc_id(), fields.source_name(), key, size), "sizes"
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = materialize(
        _allocate_budgets(materialize(weighting(totals), "weights"), share, max_epochs),
        "budgets",
    )

    key_sizes = sizes.filter(col("size") > 0).groupBy("source", "key")
    key_sizes = key_sizes.agg(F.sum("size").alias("size"), count("*").alias("repeats"))
    cutoffs = (
        _join_source_stats(
            with_offsets(key_sizes, "size", order=["key"], within=["source"]), budgets
        )
        .withColumn("cut_words", col("rest") - col("offset"))
        .filter((col("cut_words") >= 0) & (col("cut_words") < col("size")))
        .withColumn("spare_words", col("cut_words") % col("repeats"))
        .selectExpr(
            "source AS cut_source",
            "key AS cut_key",
            "size AS cut_size",
            "cut_words",
            "spare_words",
        )
    )
    sources = budgets.join(
        cutoffs, col("source").eqNullSafe(col("cut_source")), "left"
    ).drop("cut_source")
    return MixPlan(docs, sizes, materialize(sources, "mix"), key, fields)


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_offsets(sources, lit(1), order=[asc_nulls_last("source")])
        weight_index = (col("offset") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        ).drop("offset")

    return assign_weights


def _allocate_budgets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate budgets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    total_words, min_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.min(weight))
    ).first()
    if min_weight < 0:
        raise ValueError("weights must not be negative")
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (share * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= rate
        ):
            break
        rate = next_rate
    target = least(cap, weight * rate)
    budget = least(F.round(target).cast("bigint"), floor(cap))
    size = greatest("source_size", lit(1))
    epochs = call_function("div", budget, size)
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": budget % size}
    )


def _words_at_cutoff(size: Column) -> Column:
    """Return the number of words that a document at the cutoff contributes to the final, partial epoch."""
    extra_word = (col("offset") < col("spare_words")).cast("int")
    return call_function("div", size * col("cut_words"), col("cut_size")) + extra_word


def _join_source_stats(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join per-source statistics onto rows. If they are too large to broadcast, Spark splits any skewed source."""
    source_stats = broadcast_if_small(sources.withColumnRenamed("source", "of_source"))
    return rows.join(source_stats, col("source").eqNullSafe(col("of_source"))).drop(
        "of_source"
    )
