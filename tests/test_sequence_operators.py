"""Tests for the large-group operators, checked against plain Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from fleetwake.operators import quantiles
from fleetwake.operators.asof import asof_join
from fleetwake.operators.runs import find_runs
from fleetwake.operators.sequences import (
    scan_by_order,
    scan_by_time,
    next_non_null,
    group_sum,
    ordered_scan,
    previous_non_null,
    row_number,
    running_sum,
)
from tests.support import collect_sorted_rows


def generate_random_groups(seed: int, values: list) -> dict[str | None, list[tuple]]:
    rng = random.Random(seed)
    sizes = {"large": 150, "sparse": 9, "single": 1, None: 20}
    return {
        key: [(t, rng.choice(values)) for t in sorted(rng.sample(range(-100, 100), n))]
        for key, n in sizes.items()
    }


def make_groups_df(spark, groups):
    return spark.createDataFrame(
        [(k, *row) for k, rows in groups.items() for row in rows],
        "key string, t int, v int",
    )


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_ordered_scan_is_independent_of_chunk_width(spark, chunk_width):
    groups = generate_random_groups(1, [None] * 6 + [1, 2, -3])
    expected = set()
    for key, rows in groups.items():
        for index, (t, v) in enumerate(rows):
            before, after = (
                [x for _, x in part if x is not None]
                for part in (rows[:index], rows[index + 1 :])
            )
            running_total = sum(before) + (v or 0)
            expected.add(
                (
                    key,
                    t,
                    [None, *before][-1],
                    [*after, None][0],
                    index + 1,
                    running_total,
                    running_total + sum(after),
                )
            )

    amount = coalesce("v", lit(0))
    steps = {"a": previous_non_null("v"), "b": next_non_null("v"), "c": row_number()}
    steps |= {"d": running_sum(amount), "e": group_sum(amount)}
    result = ordered_scan(
        make_groups_df(spark, groups),
        ["key"],
        ["t"],
        floor(col("t") / chunk_width),
        **steps,
    )
    assert sorted(
        collect_sorted_rows(result.select("key", "t", *steps)), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_find_runs_merges_runs_across_chunks(spark, chunk_width):
    groups = generate_random_groups(2, [1] * 5 + [2])
    runs = [
        (key, list(run))
        for key, rows in groups.items()
        for _, run in itertools.groupby(rows, lambda row: row[1])
    ]
    scanned_df = ordered_scan(
        make_groups_df(spark, groups),
        ["key"],
        ["t"],
        floor(col("t") / chunk_width),
        was=previous_non_null("v"),
    )
    result = find_runs(
        scanned_df,
        ["key"],
        ~col("v").eqNullSafe(col("was")),
        "t",
        length=(F.sum, lit(1)),
    )
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(
        ((k, r[0][0], r[-1][0], len(r)) for k, r in runs), key=repr
    )


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(20_000).selectExpr(
        "id < 0 AS key", "timestamp_seconds(id * 60) AS tst"
    )
    partition_stats = (
        scan_by_time(df, ["key"], n=row_number())
        .groupBy(spark_partition_id())
        .agg(count("n"), F.max("n"))
    )
    _, sizes, max_row_numbers = zip(*partition_stats.collect())
    assert max(sizes) < 20_000 / 4
    assert max(max_row_numbers) == 20_000


def test_non_null_lookups_are_correct_when_chunk_spills_to_disk(spark, configure):
    conf_prefix = "spark.sql.windowExec.buffer"
    configure(
        {
            f"{conf_prefix}.in.memory.threshold": 10,
            f"{conf_prefix}.spill.threshold": 300,
        }
    )
    df = spark.range(3000).selectExpr(
        "id < 0 AS key", "id", "IF(id % 7 = 0, struct(string(id) AS text), NULL) AS v"
    )
    result = ordered_scan(
        df,
        ["key"],
        ["id"],
        floor(col("id") / 1000),
        a=previous_non_null("v"),
        b=next_non_null("v"),
    )
    text_by_id = {n: str(n) for n in range(0, 3000, 7)}
    expected = [
        (n, text_by_id.get((n - 1) // 7 * 7), text_by_id.get(n // 7 * 7 + 7))
        for n in range(3000)
    ]
    assert (
        collect_sorted_rows(result.select("id", col("a.text").alias("a"), "b.text"))
        == expected
    )


def test_strings_are_numbered_in_code_point_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    words = ["".join(letters) for letters in itertools.product("a Z0ä￮🚋", repeat=2)]
    numbered_df = scan_by_order(
        spark.createDataFrame([(word,) for word in words], "w string"),
        [],
        ["w"],
        n=row_number(),
    )
    assert collect_sorted_rows(numbered_df) == list(
        zip(sorted(words), itertools.count(1))
    )


def test_percentiles_are_exact(spark):
    groups = generate_random_groups(3, [None, -40, 0, 0, 0, 5, 6, 7, 90, 1000]) | {
        "single": [(0, 5)],
        "empty": [(0, None)],
    }
    probabilities = [0, 0.1, 0.5, 0.95, 1]
    statistics = [
        *map(quantiles.percentile, probabilities),
        quantiles.mean(),
        quantiles.excess_over_percentile(0.1),
    ]
    result = (
        quantiles.rank_values(make_groups_df(spark, groups), ["key"], "v", step=4)
        .groupBy("key")
        .agg(*statistics)
    )
    actual = {row[0]: list(row[1:]) for row in result.collect()}
    assert actual.pop("empty") == [None] * 7
    assert len(actual) == 4
    for key, statistics in actual.items():
        values = np.array([v for _, v in groups[key] if v is not None])
        excess = np.maximum(values - np.quantile(values, 0.1), 0).sum()
        assert statistics == pytest.approx(
            [*np.quantile(values, probabilities), values.mean(), excess]
        )


@pytest.mark.parametrize("look_ahead", [False, True])
def test_asof_join_matches_nearest_row(spark, look_ahead):
    rng = random.Random(4)
    left_rows, right_rows = (
        [
            (rng.choice("ab"), 600 * rng.randrange(90), rng.randrange(9))
            for _ in range(n)
        ]
        for n in (150, 50)
    )

    def find_nearest(key, t):
        candidates = [
            (abs(t - right_t), right_t, v)
            for k, right_t, v in right_rows
            if k == key and -1200 * look_ahead <= t - right_t <= 1200
        ]
        return min(candidates)[1:] if candidates else (None, None)

    def make_timestamped_df(data):
        return spark.createDataFrame(data, "key string, t int, v int").withColumn(
            "tst", timestamp_seconds("t")
        )

    joined_df = asof_join(
        make_timestamped_df(left_rows),
        make_timestamped_df(right_rows),
        ["key"],
        ["v"],
        1200,
        look_ahead,
    )
    actual = collect_sorted_rows(
        joined_df.select("key", "t", unix_seconds("match.tst"), "match.v")
    )
    assert actual == [
        (key, t, *find_nearest(key, t)) for key, t, _ in sorted(left_rows)
    ]
