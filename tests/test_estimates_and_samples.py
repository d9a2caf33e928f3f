"""Tests that check approximate aggregates and random samples against exact results."""

import math
from collections import Counter

from fleetwake.analytics.journeys import sample_journeys_by_route
from fleetwake.queries import housekeeping, maps
from fleetwake.queries.sql_terms import EVENT_CTES, JOURNEY_KEYS_SQL
from fleetwake.sources.tables import read_archive, read_events
from tests.support import collect_sorted_rows, run_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""{EVENT_CTES}
        SELECT ['day', 'route', '', 'all'][grouping(route, oday) + 1] AS level, route, oday,
            count(*) AS row_count, count(DISTINCT uuid) AS messages, count(DISTINCT oper || '/' || veh) AS vehicles
        FROM events WHERE route IS NOT NULL AND oday IS NOT NULL GROUP BY ROLLUP (route, oday)""",
        data_dir,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(maps.approx_active_counts(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[4:], exact_row[4:])
        )


def test_speed_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        f"""{EVENT_CTES}
        SELECT route, dir, hour(tst) AS utc_hour, list(spd) AS speeds FROM events
        WHERE event_type = 'VP' AND route IS NOT NULL AND dir IS NOT NULL AND tst IS NOT NULL AND spd BETWEEN 0 AND 60
        GROUP BY ALL""",
        data_dir,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(maps.approx_speed_percentiles(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        speeds = exact_row[3]
        assert approx_row[:4] == (*exact_row[:3], len(speeds))
        for quantile, estimate in zip((0.15, 0.5, 0.85), approx_row[4:], strict=True):
            assert estimate in speeds
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.01) * len(speeds) + 1
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.01) * len(speeds) - 1
            )


def test_samples_ten_percent_of_journeys_per_route_and_writes_all_their_events(
    spark, data_dir, target
):
    journey_counts = run_sql(
        f"{EVENT_CTES} SELECT {JOURNEY_KEYS_SQL}, count(*) AS n FROM journey_rows GROUP BY ALL",
        data_dir,
    )
    rows_per_journey = {row[:6]: row[6] for row in collect_sorted_rows(journey_counts)}
    journeys_per_route = Counter(journey[1] for journey in rows_per_journey)

    sampled_rows = collect_sorted_rows(
        housekeeping.sample_journeys(spark, data_dir, str(target))
    )
    assert Counter(row[1] for row in sampled_rows) == {
        route: math.ceil(n / 10) for route, n in journeys_per_route.items()
    }
    assert all(
        row[6:] == (rows_per_journey[row[:6]], journeys_per_route[row[1]])
        for row in sampled_rows
    )

    written_df = spark.read.parquet(f"{target}/events")
    assert written_df.count() == sum(row[6] for row in sampled_rows)
    assert written_df.exceptAll(read_archive(spark, data_dir)).isEmpty()


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, sample_dir):
    def collect_sample(events_df, seed=0):
        return collect_sorted_rows(
            sample_journeys_by_route(events_df, seed=seed).drop("row_count")
        )

    events_df = read_events(spark, sample_dir)
    assert (
        collect_sample(events_df.union(events_df).repartition(5))
        == collect_sample(events_df)
        != collect_sample(events_df, seed=1)
    )
