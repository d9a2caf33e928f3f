"""Tests for zone passages on synthetic data. Coordinates are (north, east) grid steps of about ten metres."""

import json
import random
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from fleetwake.analytics.zones import read_zones, zone_passages, create_zones_df
from tests.support import at, make_events_df, make_message, collect_sorted_rows

GRID_STEP_DEGREES = 2**-13
SQUARE = [(0, 0), (0, 10), (10, 10), (10, 0)]
CONCAVE_POLYGON = [(0, 0), (0, 10), (10, 10), (5, 5), (10, 0)]


def grid_to_degrees(north: float, east: float) -> tuple[float, float]:
    return 57 + north * GRID_STEP_DEGREES, -25 + east * GRID_STEP_DEGREES


def passages(spark, tracks: dict[int, list[tuple]], zones) -> list[tuple]:
    """Collect the zone passages for tracks of ``(seconds, north, east)`` GPS fixes, duplicating every input message."""
    if isinstance(zones, dict):
        zones = create_zones_df(
            spark,
            {
                name: [grid_to_degrees(*vertex) for vertex in vertices]
                for name, vertices in zones.items()
            },
        )
    fixes = [
        (veh, s, *grid_to_degrees(*position))
        for veh, track in tracks.items()
        for s, *position in track
    ]
    events_df = make_events_df(
        spark,
        [make_message(s, veh=veh, lat=lat, long=long) for veh, s, lat, long in fixes]
        * 2,
    )
    rows = collect_sorted_rows(
        zone_passages(events_df, zones).select(
            "zone", "veh", "first_tst", "last_tst", "fixes", "inside_s"
        )
    )
    return [(*row[:5], row[5] and round(row[5], 6)) for row in rows]


def reference_passages(track: list[tuple], vertices: list[tuple]) -> list[tuple]:
    """Compute the expected passages of one track through one polygon using exact rational arithmetic."""
    edges = list(pairwise([*vertices, vertices[0]]))

    def cross(a: tuple, b: tuple, c: tuple) -> Fraction:
        return Fraction((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))

    def is_inside(p: tuple) -> bool:
        crossings = sum(
            a[1] <= p[1] < b[1] and cross(a, b, p) > 0
            for edge in edges
            for a, b in (edge, edge[::-1])
        )
        return crossings % 2 == 1 or any(
            cross(a, b, p) == 0 and min(a, b) <= p <= max(a, b) for a, b in edges
        )

    def seconds_to_boundary(inside_idx: int, outside_idx: int) -> Fraction | None:
        if (
            not 0 <= outside_idx < len(track)
            or (gap_s := abs(track[inside_idx][0] - track[outside_idx][0])) > 60
        ):
            return None
        p = track[inside_idx][1:]
        q = track[outside_idx][1:]
        intersections = {
            cross(a, b, p) / (cross(a, b, p) - cross(a, b, q))
            for a, b in edges
            if cross(a, b, p) != cross(a, b, q)
        }
        intervals = pairwise(
            sorted(t for t in {*intersections, Fraction(0), Fraction(1)} if 0 <= t <= 1)
        )
        midpoints = (
            (low, tuple(x + (low + high) / 2 * (y - x) for x, y in zip(p, q)))
            for low, high in intervals
        )
        return gap_s * next(
            low for low, midpoint in midpoints if not is_inside(midpoint)
        )

    expected = []
    for inside, indices in groupby(
        range(len(track)), lambda i: is_inside(track[i][1:])
    ):
        if inside:
            first, *_, last = list(indices) * 2
            durations = [
                seconds_to_boundary(first, first - 1),
                track[last][0] - track[first][0],
                seconds_to_boundary(last, last + 1),
            ]
            inside_s = None if None in durations else round(float(sum(durations)), 6)
            expected.append(
                (at(track[first][0]), at(track[last][0]), last - first + 1, inside_s)
            )
    return expected


def test_passages_match_hand_computed_values(spark):
    tracks = {
        1: [(0, 2, -2), (10, 2, 2), (20, 2, 9), (30, 2, 13)],
        2: [(0, 8, -1), (10, 8, 9), (20, 8, 11)],
        3: [(0, 5, -1), (10, 5, 9), (20, 5, 11)],
        4: [(0, -1, 5), (10, 0, 5), (20, -1, 6)],
        5: [
            (0, 0, -5),
            (60, 0, 5),
            (120, 0, 15),
            (181, 0, 5),
            (190, 0, -5),
            (200, 1, 1),
        ],
        6: [(0, 2, -500), (10, 2, 2), (20, 2, 12), (30, 2, -2)],
    }
    assert [
        row[1:] for row in passages(spark, tracks, {"notched": CONCAVE_POLYGON})
    ] == [
        (1, at(10), at(20), 2, 17.5),
        (2, at(10), at(10), 1, 6.0),
        (3, at(10), at(10), 1, 14.0),
        (4, at(10), at(10), 1, 0.0),
        (5, at(60), at(60), 1, 60.0),
        (5, at(181), at(181), 1, None),
        (5, at(200), at(200), 1, None),
        (6, at(10), at(10), 1, None),
    ]


def test_random_tracks_through_overlapping_zones_match_reference(spark):
    rng, tracks = random.Random(0), {}
    zones = {
        "all": [(-900, -900), (-900, 2000), (2000, -900)],
        "notched": CONCAVE_POLYGON,
        "square": [*SQUARE, SQUARE[0]],
    }
    for i in range(25):
        extent = rng.choice([3, 8, 14])
        zones[f"z{i:02}"] = rng.sample(
            [(n, e) for n in range(-extent, extent) for e in range(-extent, extent)], 5
        )
    for veh in range(3):
        seconds = sorted(rng.sample(range(0, 8000, 5), 250))
        tracks[veh] = [
            (s, rng.randint(-3, 3) + s // 900 - 4, rng.randint(-4, 4) + 3 * veh)
            for s in seconds
        ]
    assert passages(spark, tracks, zones) == [
        (zone, veh, *passage)
        for zone in zones
        for veh in tracks
        for passage in reference_passages(tracks[veh], zones[zone])
    ]


def test_geojson_zones_support_holes_and_multipolygons(spark, tmp_path):
    def make_ring(vertices: list[tuple], east_offset: int = 0) -> list[tuple]:
        return [
            grid_to_degrees(north, east + east_offset)[::-1]
            for north, east in [*vertices, vertices[0]]
        ]

    geometries = {
        "ring road": (
            "Polygon",
            [make_ring(SQUARE), make_ring([(2, 2), (2, 8), (8, 8), (8, 2)])],
        ),
        "twins": ("MultiPolygon", [[make_ring(SQUARE, -12)], [make_ring(SQUARE, 12)]]),
    }
    features = [
        {"properties": {"name": n}, "geometry": {"type": t, "coordinates": c}}
        for n, (t, c) in geometries.items()
    ]
    (tmp_path / "zones.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    track = [(10 * i, 5, east) for i, east in enumerate([-3, 1, 5, 9, 13])]
    assert [
        (row[0], row[5])
        for row in passages(
            spark, {1: track}, read_zones(spark, tmp_path / "zones.json")
        )
    ] == [
        *[("ring road", 5.0)] * 2,
        *[("twins", None)] * 2,
    ]


def test_no_zones_yield_no_passages_and_invalid_zones_are_rejected(spark):
    assert passages(spark, {1: [(0, 1, 1)]}, {}) == []
    zone_df = create_zones_df(spark, {"twice": SQUARE})
    for zones in (
        {"line": [(0, 0), (1, 1), (0, 0)]},
        {"far": [(0, 0), (0, 1), (1e9, 0)]},
        zone_df.union(zone_df),
    ):
        with pytest.raises(ValueError, match="three corners"):
            passages(spark, {1: [(0, 1, 1)]}, zones)
