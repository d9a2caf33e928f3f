"""Evaluate the models on held-out days or on synthetic tracks with known ground truth."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetwake.models import (
    late_finish,
    outliers,
    route_recognition,
    route_shapes,
    run_times,
    smoothing,
    stop_types,
)
from fleetwake.queries import models
from fleetwake.queries.sql_terms import EVENT_CTES, JOURNEY_KEYS_SQL
from fleetwake.sources.tables import read_events
from tests.support import (
    DAY_MS,
    ODAY_MS,
    assert_same_table,
    make_events_df,
    make_message,
    collect_sorted_rows,
    run_sql,
)

PREDICTION_PERIOD_FILTER = f"oday >= DATE '{models.FIRST_PREDICTED_DAY}'"
DEGREES_PER_METRE = 1 / 111_195
LONGITUDE_SCALE = math.cos(math.radians(57.2))


@pytest.fixture(scope="module")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def position(north_m: float, east_m: float) -> dict:
    return {
        "lat": 57.2 + north_m * DEGREES_PER_METRE,
        "long": 25.6 + east_m * DEGREES_PER_METRE / LONGITUDE_SCALE,
    }


def distance_metres(lat: float, long: float, reference: dict) -> float:
    return (
        math.hypot(lat - reference["lat"], (long - reference["long"]) * LONGITUDE_SCALE)
        / DEGREES_PER_METRE
    )


def test_run_time_predictions_outperform_median_baseline(spark, large_dir):
    result = models.predict_run_times(spark, large_dir).toArrow()
    holdout_hops = run_sql(
        f"{EVENT_CTES} SELECT * RENAME (run_s AS actual_s) FROM hops WHERE {PREDICTION_PERIOD_FILTER}",
        large_dir,
    )
    assert_same_table(result.drop_columns("predicted_s"), holdout_hops)
    ((median,),) = collect_sorted_rows(
        run_sql(
            f"{EVENT_CTES} SELECT median(run_s) FROM hops WHERE NOT {PREDICTION_PERIOD_FILTER}",
            large_dir,
        )
    )
    actual = result["actual_s"].to_numpy()
    predicted = result["predicted_s"].to_numpy()
    assert (predicted > 0).all()
    assert np.abs(predicted - actual).mean() < 0.55 * np.abs(median - actual).mean()


def test_late_finish_scores_have_high_auc(spark, large_dir):
    result = models.predict_late_finish(spark, large_dir).toArrow()
    labels_sql = f"""{EVENT_CTES}
        SELECT {JOURNEY_KEYS_SQL}, last(dl ORDER BY tst, dl) <= -120 AS finished_late
        FROM journey_rows WHERE event_type = 'VP' AND dl IS NOT NULL AND {PREDICTION_PERIOD_FILTER}
        GROUP BY ALL HAVING max(tst) > min(tst) + INTERVAL 120 SECOND"""
    assert_same_table(result.drop_columns("late_score"), run_sql(labels_sql, large_dir))
    scores = result["late_score"].to_numpy()
    is_late = result["finished_late"].to_numpy()
    assert ((scores >= 0) & (scores <= 1)).all()
    area_under_curve = (
        np.sign(scores[is_late][:, None] - scores[~is_late]).mean() + 1
    ) / 2
    assert area_under_curve > 0.9


def test_late_score_does_not_leak_data_after_cutoff(spark):
    def make_journey(veh, days_ago, *delays):
        return [
            make_message(60 * n, veh=veh, oday=ODAY_MS - days_ago * DAY_MS, dl=dl)
            for n, dl in enumerate(delays)
        ]

    train_rows = make_journey(1, 1, 0, 0, 0, 0) + make_journey(
        2, 1, -90, -100, -110, -300
    )
    test_rows = (
        make_journey(3, 0, 0, -9, -50, 0)
        + make_journey(4, 0, 0, -9, -50, -900)
        + make_journey(5, 0, 0, -9, -99, 0)
    )
    too_short_rows = make_journey(6, 0, 0, 0, 0)
    result = late_finish.predict_late_finish(
        make_events_df(spark, train_rows + test_rows + too_short_rows), "2024-10-29"
    )
    on_time_finish, delayed_finish, larger_initial_delay = collect_sorted_rows(
        result.select("veh", "finished_late", "late_score")
    )
    assert (on_time_finish[1], delayed_finish[1]) == (False, True)
    assert on_time_finish[2] == delayed_finish[2] < larger_initial_delay[2]


def test_infers_routes_from_positions(spark, large_dir):
    result = models.infer_route_from_track(spark, large_dir).toArrow()
    tracks_sql = f"""{EVENT_CTES}, tracks AS (SELECT {JOURNEY_KEYS_SQL} FROM journey_fixes GROUP BY ALL HAVING count(*) >= 10)
        SELECT *, route IN (SELECT route FROM tracks WHERE NOT {PREDICTION_PERIOD_FILTER}) AS route_known FROM tracks WHERE {PREDICTION_PERIOD_FILTER}"""
    assert_same_table(
        result.drop_columns("predicted_route"), run_sql(tracks_sql, large_dir)
    )
    known_routes = result.to_pandas().query("route_known")
    assert (known_routes.predicted_route == known_routes.route).mean() > 0.9


def test_route_inference_ignores_incorrect_route_label(spark):
    def make_track(route, veh, days_ago, east_m):
        oday_ms = ODAY_MS - days_ago * DAY_MS
        return [
            make_message(
                10 * n, route=route, veh=veh, oday=oday_ms, **position(100 * n, east_m)
            )
            for n in range(10)
        ]

    train_rows = (
        make_track("west", 1, 1, 0)
        + make_track("west", 2, 1, 0)
        + make_track("east", 3, 1, 900)
    )
    test_rows = make_track("west", 4, 0, 900) + make_track("new", 5, 0, 50_000)
    result = route_recognition.infer_route_from_track(
        make_events_df(spark, train_rows + test_rows), "2024-10-29"
    )
    assert collect_sorted_rows(
        result.select("veh", "route_known", "predicted_route")
    ) == [(4, True, "east"), (5, False, "west")]


def test_models_handle_empty_training_data(spark, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    assert {
        row.predicted_s
        for row in run_times.predict_run_times(events_df, "0001-01-01").collect()
    } == {90.0}
    assert all(
        0 < row.late_score < 1
        for row in late_finish.predict_late_finish(events_df, "0001-01-01").collect()
    )
    inferred_df = route_recognition.infer_route_from_track(events_df, "0001-01-01")
    assert collect_sorted_rows(
        inferred_df.select("route_known", "predicted_route").distinct()
    ) == [(False, None)]


def test_stop_clusters_converge_and_explain_half_the_variance(spark, data_dir):
    result = models.cluster_stops(spark, data_dir).toArrow()
    profiles_sql = f"""{EVENT_CTES}
        SELECT stop, count(*) AS visits, count(DISTINCT route) AS routes, median(dwell_s) AS median_dwell_s
        FROM visits WHERE dwell_s BETWEEN 0 AND 1800 GROUP BY stop"""
    assert_same_table(
        result.drop_columns("cluster_id"), run_sql(profiles_sql, data_dir)
    )

    stops = result.to_pandas()
    features = np.column_stack(
        [np.log(stops.visits), np.log(stops.routes), stops.median_dwell_s]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(stops.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [features[stops.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stops.cluster_id).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize(
    ("dwells", "clusters"), [([], 0), ([5, 5], 1), ([5, 5, 9, 90], 3)]
)
def test_cluster_count_is_limited_by_distinct_stop_profiles(spark, dwells, clusters):
    rows = [
        make_message(s, event_type, stop=n)
        for n, dwell in enumerate(dwells)
        for s, event_type in ((0, "ARS"), (dwell, "PDE"))
    ]
    result = stop_types.cluster_stops(make_events_df(spark, rows))
    assert {row.cluster_id for row in result.collect()} == set(range(clusters))


def true_road_position(distance_m: float) -> dict:
    """Return the ground-truth position and heading on a road that runs 1,000 m north and then east."""
    return position(min(distance_m, 1000), max(distance_m - 1000, 0)) | {
        "hdg": 0 if distance_m < 1000 else 90
    }


def generate_noisy_journey(
    rng: random.Random, veh: int, speed: float = 10, length_m: float = 2000
) -> list[dict]:
    rows = []
    for n in range(round(length_m / speed / 5) + 1):
        true_position = true_road_position(n * 5 * speed)
        noisy_position = {
            "lat": true_position["lat"] + rng.gauss(0, 5) * DEGREES_PER_METRE,
            "long": true_position["long"]
            + rng.gauss(0, 5) * DEGREES_PER_METRE / LONGITUDE_SCALE,
        }
        rows.append(
            make_message(
                5 * n - 100,
                veh=veh,
                spd=speed,
                odo=round(n * 5 * speed),
                dl=0,
                **true_position | noisy_position,
            )
        )
    return rows


def test_smoothing_halves_median_error_and_corrects_faulty_fixes(spark):
    rng = random.Random(1)
    journeys = [generate_noisy_journey(rng, veh) for veh in range(8)]
    faulty_journey = journeys[0]
    faulty_journey[8]["lat"] += 0.02
    faulty_journey[13] |= {"lat": None, "long": None, "hdg": None}
    for frozen_fix in faulty_journey[31:34]:
        frozen_fix |= {
            "lat": faulty_journey[30]["lat"],
            "long": faulty_journey[30]["long"],
        }
    rows = [row for journey in journeys for row in journey]

    result = collect_sorted_rows(
        smoothing.smooth_tracks(
            make_events_df(spark, [*rows, *rows, make_message(veh=9, lat=None)])
        )
    )
    assert result.pop()[3:] == (None, None, None, 0)
    errors = [
        distance_metres(*smoothed[3:5], true_road_position(row["odo"]))
        for smoothed, row in zip(result, rows, strict=True)
    ]
    raw_errors = [
        distance_metres(row["lat"], row["long"], true_road_position(row["odo"]))
        for row in rows
        if row["lat"]
    ]
    assert np.median(errors) < 0.5 * np.median(raw_errors)
    assert max(errors) < 20


def test_route_shape_is_robust_to_partial_journeys(spark):
    rng = random.Random(2)
    rows = [
        row
        for veh in range(9)
        for row in generate_noisy_journey(rng, veh, speed=(8, 10, 16)[veh % 3])
    ]
    rows += generate_noisy_journey(rng, 20, length_m=600)
    shape = sorted(
        route_shapes.infer_route_shapes(
            make_events_df(spark, rows), points=21
        ).collect()
    )
    assert [(point.point_no, point.journeys) for point in shape] == [
        (n, 10) for n in range(1, 22)
    ]
    assert (
        max(
            distance_metres(p.lat, p.long, true_road_position(100 * n))
            for n, p in enumerate(shape)
        )
        < 25
    )
    assert shape[-1].along_m == pytest.approx(2000, rel=0.02)


def test_injected_outliers_rank_highest_with_expected_reasons(spark):
    rng = random.Random(3)
    rows = [row for veh in range(12) for row in generate_noisy_journey(rng, veh)]
    rows += [
        row | {"long": row["long"] + 0.05} for row in generate_noisy_journey(rng, 20)
    ]
    rows += generate_noisy_journey(rng, 21, speed=2.5)
    rows += [row | {"spd": 300.0} for row in generate_noisy_journey(rng, 22)]
    rows += [
        row | {"tst": row["odo"] * 100} if row["odo"] > 1500 else row
        for row in generate_noisy_journey(rng, 23)
    ]
    ranked_df = outliers.rank_journey_outliers(make_events_df(spark, rows))
    assert collect_sorted_rows(
        ranked_df.filter(col("unusual_rank") <= 4).select("veh", "reason")
    ) == [
        (20, "off_path_share"),
        (21, "duration_s"),
        (22, "bad_speed_share"),
        (23, "wrong_clock_share"),
    ]
    assert collect_sorted_rows(
        ranked_df.filter(col("score") < 3).select("unusual_rank")
    ) == [(n,) for n in range(5, 17)]


def test_journey_without_position_messages_is_top_outlier(spark):
    rng = random.Random(3)
    rows = [row for veh in range(6) for row in generate_noisy_journey(rng, veh)] + [
        make_message(0, "ARS", veh=9)
    ]
    ranked_rows = collect_sorted_rows(
        outliers.rank_journey_outliers(make_events_df(spark, rows)).select(
            "unusual_rank", "veh", "reason"
        )
    )
    assert len(ranked_rows) == 7 and ranked_rows[0] == (1, 9, "unlocated_share")


def test_infers_shape_for_150_metre_route(spark):
    rows = [make_message(30 * n, **true_road_position(50 * n)) for n in range(4)]
    shape = sorted(
        route_shapes.infer_route_shapes(make_events_df(spark, rows), points=4).collect()
    )
    assert [point.along_m for point in shape] == pytest.approx([0, 50, 100, 150], abs=1)
