"""As-of join: match each left row to the right row nearest in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from fleetwake.functions.times import seconds_between
from fleetwake.operators.sequences import scan_by_time, next_non_null, previous_non_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    tolerance_s: float,
    look_ahead: bool = False,
    time: str = "tst",
) -> DataFrame:
    """Add ``match`` to ``left``: a struct of ``time`` and ``value_cols`` from the nearest right row with the same keys.

    The right row must be at or before the left row, or on either side with ``look_ahead``, and at most
    ``tolerance_s`` away; ``match`` is null if there is none. Ties are broken by earliest time, then by
    smallest values. Keys and times must not be null.

    Both sides are merged into one timeline of distinct timestamps, so no left row is compared with
    more than two right rows, and duplicate left rows share one lookup.
    """
    join_keys = [*keys, time]
    timeline = (
        left.select(*join_keys, lit(True).alias("_asked"))
        .unionByName(
            right.select(*join_keys, struct(time, *value_cols).alias("_fact")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(F.max("_asked").alias("_asked"), F.min("_fact").alias("_fact"))
    )
    scans = {"_earlier": previous_non_null("_fact")} | (
        {"_later": next_non_null("_fact")} if look_ahead else {}
    )

    def build_candidate(name: str) -> Column:
        time_diff_s = F.abs(seconds_between(col(name)[time], time))
        return when(
            time_diff_s <= tolerance_s,
            struct(time_diff_s.alias("away_s"), col(name).alias("fact")),
        )

    nearest = least(*map(build_candidate, ["_fact", *scans]))["fact"]
    matches = (
        scan_by_time(timeline, keys, time, **scans)
        .filter("_asked")
        .select(*join_keys, nearest.alias("match"))
    )
    return left.join(matches, join_keys)
