import math
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import GroupedData

from fleetwake.analytics import simplify
from fleetwake.analytics.simplify import simplify_tracks
from fleetwake.queries import journeys
from fleetwake.queries.sql_terms import EVENT_CTES
from tests.support import at, make_events_df, make_message, collect_sorted_rows, run_sql


def reference_douglas_peucker(track: list[tuple]) -> list[tuple]:
    """Simplify a track of ``(tst, lat, long)`` fixes with the standard recursive Douglas-Peucker algorithm."""
    long_scale = math.cos(math.radians(track[0][1]))
    projected = [
        complex(111195 * long * long_scale, 111195 * lat) for _, lat, long in track
    ]

    def distance_to_segment(point: complex, a: complex, b: complex) -> float:
        fraction = min(max(((point - a) / (b - a)).real, 0), 1) if a != b else 0
        return abs(point - a - fraction * (b - a))

    def find_split_indices(first: int, last: int) -> list[int]:
        distances = {
            index: distance_to_segment(
                projected[index], projected[first], projected[last]
            )
            for index in range(first + 1, last)
        }
        max_distance = max(distances.values(), default=0)
        if max_distance <= 10:
            return []
        split_index = min(
            index
            for index, distance in distances.items()
            if distance >= max_distance - 1e-6
        )
        return [
            *find_split_indices(first, split_index),
            split_index,
            *find_split_indices(split_index, last),
        ]

    kept_indices = sorted({0, len(track) - 1, *find_split_indices(0, len(track) - 1)})
    return [
        (track[index][0], point_no, *track[index][1:])
        for point_no, index in enumerate(kept_indices, 1)
    ]


def test_simplified_tracks_match_reference(spark, data_dir):
    tracks = defaultdict(list)
    for row in collect_sorted_rows(
        run_sql(f"{EVENT_CTES} FROM journey_fixes", data_dir)
    ):
        tracks[row[:6]].append(row[6:])
    expected = [
        (*journey, *point)
        for journey, track in tracks.items()
        for point in reference_douglas_peucker(track)
    ]
    assert collect_sorted_rows(journeys.simplify_tracks(spark, data_dir)) == expected


def test_tracks_exceeding_section_limit_match_reference(spark):
    rng = random.Random(1)
    shapes = {
        "arc": [
            (57.2 + 0.01 * math.sin(n / 30) + rng.gauss(0, 1e-4), 25.6 + n * 2e-4)
            for n in range(90)
        ],
        "loop": [
            (57.2 + 0.01 * math.sin(a), 25.6 + 0.02 * math.cos(a))
            for a in map(math.radians, range(0, 361, 6))
        ],
        "plateau": [
            (57.2 + 0.001 * (20 <= n < 40), 25.6 + n * 2e-4) for n in range(60)
        ],
        "short": [(57.2, 25.6), (57.21, 25.6), (57.2, 25.61)],
        "straight": [(57.2, 25.6 + n * 2e-4) for n in range(50)],
    }
    rows = [
        make_message(100 * n, route=r, lat=lat, long=long)
        for r in shapes
        for n, (lat, long) in enumerate(shapes[r])
    ]
    result = simplify_tracks(make_events_df(spark, rows), max_section_fixes=30)
    assert collect_sorted_rows(
        result.select("route", "tst", "point_no", "lat", "long")
    ) == [
        (route, *point)
        for route, shape in shapes.items()
        for point in reference_douglas_peucker(
            [(at(100 * n), *coords) for n, coords in enumerate(shape)]
        )
    ]


def test_looping_tracks_at_ten_times_section_limit_take_fixed_number_of_passes(spark):
    rng = random.Random(2)
    circle = [
        (57.2 + 0.01 * math.sin(a), 25.6 + 0.02 * math.cos(a))
        for a in map(math.radians, range(0, 360, 30))
    ]
    shapes = {
        "laps": [circle[n % 12] for n in range(500)],
        "noisy": [
            (circle[n % 12][0] + rng.gauss(0, 1e-4), circle[n % 12][1])
            for n in range(500)
        ],
        "parked": [circle[0]] * 500,
        "shuttle": [(57.2, 25.6 + abs(n % 10 - 5) * 1e-3) for n in range(500)],
    }
    rows = [
        make_message(10 * n, route=r, lat=lat, long=long)
        for r in shapes
        for n, (lat, long) in enumerate(shapes[r])
    ]
    with mock.patch.object(
        simplify, "materialize", side_effect=simplify.materialize
    ) as materialize_spy:
        result = simplify_tracks(make_events_df(spark, rows), max_section_fixes=50)
    assert materialize_spy.call_count == 4
    assert collect_sorted_rows(
        result.select("route", "tst", "point_no", "lat", "long")
    ) == [
        (route, *point)
        for route, shape in shapes.items()
        for point in reference_douglas_peucker(
            [(at(10 * n), *coords) for n, coords in enumerate(shape)]
        )
    ]


def test_very_long_tracks_are_split_in_independent_groups_of_bounded_size(spark):
    rng = random.Random(3)
    circle = [
        (57.2 + 0.01 * math.sin(a), 25.6 + 0.02 * math.cos(a))
        for a in map(math.radians, range(0, 360, 30))
    ]
    shapes = {
        "arc": [
            (57.2 + 0.05 * math.sin(n / 160) + rng.gauss(0, 1e-4), 25.6 + n * 2e-4)
            for n in range(501)
        ],
        "laps": [circle[n % 12] for n in range(400)],
        "parked": [circle[0]] * 600,
        "plateau": [
            (57.2 + 0.001 * (201 <= n < 300), 25.6 + n * 2e-4) for n in range(450)
        ],
    }
    rows = [
        make_message(10 * n, route=r, lat=lat, long=long)
        for r in shapes
        for n, (lat, long) in enumerate(shapes[r])
    ]
    with mock.patch.object(
        GroupedData, "applyInArrow", autospec=True, side_effect=GroupedData.applyInArrow
    ) as apply_spy:
        result = simplify_tracks(make_events_df(spark, rows), max_section_fixes=4)
    group_sizes = [
        row["count"]
        for call in apply_spy.call_args_list
        for row in call.args[0].count().collect()
    ]
    assert len(group_sizes) > len(shapes) and max(group_sizes) <= 132
    assert collect_sorted_rows(
        result.select("route", "tst", "point_no", "lat", "long")
    ) == [
        (route, *point)
        for route, shape in shapes.items()
        for point in reference_douglas_peucker(
            [(at(10 * n), *coords) for n, coords in enumerate(shape)]
        )
    ]


def laps(
    num_fixes: int, fixes_per_lap: int, noise: float = 0, shrink: float = 0
) -> list[tuple]:
    rng, track = random.Random(num_fixes), []
    for n in range(num_fixes):
        angle = 2 * math.pi * (n % fixes_per_lap) / fixes_per_lap
        radius = 0.01 * (1 - shrink * n / num_fixes)
        track.append(
            (
                n,
                57.2 + radius * math.sin(angle) + rng.gauss(0, noise),
                25.6 + 2 * radius * math.cos(angle),
            )
        )
    return track


def vectorized_kept_indices(track: list[tuple]) -> list[int]:
    _, lat, long = np.array(track).T
    x = 111195 * long * math.cos(math.radians(lat[0]))
    y = 111195 * lat
    return np.flatnonzero(
        simplify._douglas_peucker(x, y, np.array([0]), np.array([len(x) - 1]), 10)
    ).tolist()


@pytest.mark.parametrize("rounds", [1, 24])
def test_hull_tree_split_points_match_reference(monkeypatch, rounds):
    monkeypatch.setattr(simplify, "_ROUNDS_BEFORE_HULLS", rounds)
    parked_track = [*laps(1500, 30), *((n, 57.2, 25.6) for n in range(1500, 2200))]
    for track in (
        laps(2500, 25),
        laps(2200, 40, noise=1e-4),
        laps(2300, 37, shrink=0.9),
        laps(600, 2),
        parked_track,
    ):
        assert vectorized_kept_indices(track) == [
            index for index, *_ in reference_douglas_peucker(track)
        ]


def test_distance_computations_per_fix_scale_with_tree_depth():
    distances_per_fix = []
    for num_fixes in (10_000, 320_000):
        with mock.patch.object(
            simplify, "_offsets", side_effect=simplify._offsets
        ) as offsets_spy:
            vectorized_kept_indices(laps(num_fixes, 25))
        distances_per_fix.append(
            sum(len(call.args[0]) for call in offsets_spy.call_args_list) / num_fixes
        )
    assert distances_per_fix[1] < 2.5 * distances_per_fix[0]


def get_section_starts(
    track: list[tuple], max_fixes: int, chunk_fixes: int = 8192
) -> list[int]:
    """Return the start index of each section when a single task splits the track."""
    _, lat, long = np.array(track).T
    points = 111195 * (long * math.cos(math.radians(lat[0])) + 1j * lat)
    chunks = enumerate(np.split(points, range(chunk_fixes, len(points), chunk_fixes)))
    section = simplify._PartiallyLoadedSection(
        ({"chunk": n, "places": c.tobytes(), "is_far": False} for n, c in chunks),
        chunk_fixes,
    )
    return sorted(
        first for first, *_ in section.parts(0, len(track) - 1, 10, max_fixes)
    )


def test_minimum_size_sections_start_at_reference_split_points():
    for track in (
        laps(2500, 25),
        laps(2200, 40, noise=1e-4),
        laps(2300, 37, shrink=0.9),
    ):
        assert (
            get_section_starts(track, 2, chunk_fixes=300)
            == [index for index, *_ in reference_douglas_peucker(track)][:-1]
        )


def test_splitting_laps_scans_less_than_half_a_chunk_per_split():
    with mock.patch.object(
        simplify, "_offsets", side_effect=simplify._offsets
    ) as offsets_spy:
        num_splits = len(get_section_starts(laps(40_000, 25), 16_384))
    assert (
        num_splits > 1000
        and sum(len(call.args[0]) for call in offsets_spy.call_args_list) / num_splits
        < 8192 / 2
    )


def test_track_with_few_splits_skips_hull_computation():
    with mock.patch.object(simplify, "_hull") as hull_mock:
        assert len(get_section_starts(laps(40_000, 50_000), 5000)) > 4
    hull_mock.assert_not_called()


def test_rejects_max_section_fixes_below_two(spark):
    with pytest.raises(ValueError):
        simplify_tracks(make_events_df(spark, [make_message()]), max_section_fixes=1)
