"""Tests for building and publishing timetables from a few synthetic journeys."""

import datetime

import pytest

from fleetwake.plans.timetable import build_observed_timetable, publish_timetable
from tests.support import (
    DAY_MS,
    ODAY_MS,
    make_events_df,
    killed_at_move,
    make_message,
    read_lines,
    collect_sorted_rows,
    list_visible_names,
)

DAY = datetime.date(2024, 10, 29)
STOP_EVENTS = [
    *[make_message(0.9, "ARS", stop=7, lat=57.0)] * 3,
    make_message(100.2, "PDE", stop=7, lat=57.5),
    make_message(60, "PDE", stop=3),
    make_message(60, "ARS", stop=4),
    make_message(50, "PDE", stop=4),
    make_message(70, "ARS", stop=5, lat=None),
    make_message(13 * 3600, "ARS", stop=6),
    make_message(37 * 3600, "PDE", stop=6, lat=1.0),
    make_message(0, "ARS", stop=7, veh=None, lat=57.125),
    make_message(0, "ARS", stop=8, veh=2),
]


def test_stop_times_are_ordered_and_non_decreasing(spark, target):
    timetable = publish_timetable(
        make_events_df(spark, STOP_EVENTS), f"{target}/monday"
    )
    assert collect_sorted_rows(timetable.calls()) == [
        (DAY, "1056", 1, "14:00", 7, 101, *stop_time, 25.6)
        for stop_time in [
            (1, 7, "14:00:00", "14:01:40", 57.125),
            (2, 3, "14:01:40", "14:01:40", 57.2),
            (3, 4, "14:01:40", "14:01:40", 57.2),
            (4, 6, "27:00:00", "27:00:00", 57.2),
        ]
    ]
    assert (
        list_visible_names(target / "monday") == ["stop_times", "stops", "trips"]
        and timetable.trips.count() == 1
    )
    expected_stop_lines = {
        "stop_id,stop_lat,stop_lon",
        "3,57.2,25.6",
        "4,57.2,25.6",
        "6,57.2,25.6",
        "7,57.125,25.6",
    }
    assert set(read_lines(target / "monday" / "stops")) == expected_stop_lines
    with pytest.raises(FileExistsError):
        publish_timetable(make_events_df(spark, STOP_EVENTS), f"{target}/monday")


def test_times_are_continuous_across_dst_and_special_route_names_round_trip(
    spark, target
):
    # DST ends at 01:00 UTC on 27 October, one hour after 02:00:00 in this operating day's timetable.
    routes = ["", "NA", "01056", 'a,"b"\n']
    dst_day_fields = {"oday": ODAY_MS - 2 * DAY_MS, "event_type": "ARS"}
    rows = [
        make_message((2 * n - 60) * 3600, stop=n, route=route, **dst_day_fields)
        for route in routes
        for n in (0, 1)
    ]
    timetable = publish_timetable(make_events_df(spark, rows), f"{target}/sunday")
    expected = sorted(
        (route, time) for route in routes for time in ("02:00:00", "04:00:00")
    )
    assert (
        collect_sorted_rows(timetable.calls().select("route", "arrival_time"))
        == expected
    )
    combined_timetable = build_observed_timetable(
        make_events_df(spark, STOP_EVENTS + rows[::-1])
    )
    assert set(collect_sorted_rows(timetable.trips)) < set(
        collect_sorted_rows(combined_timetable.trips)
    )


def test_check_rejects_referential_integrity_violations(spark):
    timetable = build_observed_timetable(make_events_df(spark, STOP_EVENTS))
    invalid_cases = {
        "stop_id 3 is listed 0": timetable._replace(
            stops=timetable.stops.filter("stop_id != 3")
        ),
        "has 0 stop times": timetable._replace(
            stop_times=timetable.stop_times.filter("stop_id != 3")
        ),
        "trip_id .* is listed 2": timetable._replace(
            trips=timetable.trips.union(timetable.trips)
        ),
    }
    for error_pattern, invalid_timetable in invalid_cases.items():
        with pytest.raises(ValueError, match=error_pattern):
            invalid_timetable.check()


def test_interrupted_run_publishes_nothing_and_empty_input_gives_empty_timetable(
    spark, target
):
    with killed_at_move(0):
        publish_timetable(make_events_df(spark, STOP_EVENTS), f"{target}/monday")
    assert list_visible_names(target) == []
    assert (
        publish_timetable(make_events_df(spark, []), f"{target}/monday")
        .calls()
        .collect()
        == []
    )
