"""Tests for streaming jobs with late and duplicate rows, restarting the query between batches."""

import math
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from fleetwake.operators.extract import STANDARD_EXTRACT
from fleetwake.plans.extract import daily_extract
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.streaming import alerts, live_tables, messages, sessions
from fleetwake.streaming.common import (
    read_event_stream,
    run_available_now,
    create_streaming_session,
)
from fleetwake.streaming.extract import stream_extract
from tests.support import (
    DAY_MS,
    NOON_MS,
    ODAY_MS,
    at,
    make_message,
    make_raw_table,
    collect_sorted_rows,
    snapshot_folder,
    upload_dump,
    list_visible_names,
)


def delete_last_commit(target) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = target / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, store, target):
    """Return a function that runs a job over input batches, simulating a crash before the last to force a replay."""
    session = create_streaming_session(spark, state_partitions=2)

    def run(job, *batches):
        for index, rows in enumerate(batches):
            pq.write_table(make_raw_table(rows), store / f"{index}.parquet")
            if index == len(batches) - 1:
                delete_last_commit(target)
            run_available_now(
                job(
                    read_event_stream(session, str(store), files_per_batch=1),
                    str(target),
                )
            )
        return str(target)

    return run


def test_streaming_session_inherits_caller_config_without_modifying_it(
    spark, configure
):
    configure({"spark.sql.ansi.enabled": "false"})
    assert (
        create_streaming_session(spark, 3).conf.get("spark.sql.ansi.enabled") == "false"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_each_dump_is_extracted_once_by_stream_or_batch(spark, store, target):
    feeds = ("positions,/doors [2]/,absent", "vp,door,none")

    def run_stream_extract():
        run_available_now(
            stream_extract(spark, *feeds, str(store), str(target), dumps_per_batch=2)
        )

    upload_dump(store, "positions/2024-10-28-23", make_message(veh=1))
    daily_extract(spark, "2024-10-28", *feeds, store, target)
    upload_dump(
        store,
        "positions/2024-10-29-00",
        make_message(veh=2),
        make_message(veh=2),
        make_message(route="2550"),
    )
    for invalid_name in ("2024-10-29-24", "2024-02-30-01", "old/2024-10-29-02"):
        upload_dump(store, f"positions/{invalid_name}", make_message(veh=9))
    run_stream_extract()
    upload_dump(store, "doors [2]/2024-10-29-00", make_message(veh=3))
    run_stream_extract()
    delete_last_commit(target)
    run_stream_extract()

    assert (
        daily_extract(spark, "2024-10-29", *feeds, store, target).dumps_extracted == 0
    )
    assert collect_sorted_rows(
        OutputFolder(spark, target).read(STANDARD_EXTRACT.schema).select("veh")
    ) == [(1,), (2,), (2,), (3,)]


def test_dedupe_drops_arbitrarily_late_duplicates(spark, feed):
    missing_key_rows = [
        make_message(),
        make_message(dl=1),
        make_message(math.nan, uuid="c"),
    ]
    first_batch = [
        make_message(uuid="a", dl=1),
        make_message(uuid="a", dl=1),
        make_message(1e8, uuid="b"),
        *missing_key_rows,
    ]
    later_batch = [
        make_message(uuid="a", dl=2),
        make_message(uuid="A"),
        make_message(-1e8, uuid="a"),
        *missing_key_rows,
    ]
    table_path = feed(messages.stream_dedupe, first_batch, later_batch)
    assert messages.read_messages(spark, table_path, set_aside=True).count() == len(
        missing_key_rows
    )
    assert collect_sorted_rows(
        messages.read_messages(spark, table_path).select("uuid", "tst", "dl")
    ) == [
        ("A", at(0), None),
        ("a", at(-1e8), None),
        ("a", at(0), 1),
        ("b", at(1e8), None),
    ]


def test_arrivals_match_door_openings_in_either_order(spark, feed):
    first_batch = [
        make_message(0, "ARS", stop=1),
        make_message(530, "DOO", stop=2),
        make_message(900, "ARS", stop=3),
    ]
    later_batch = [
        *first_batch,
        make_message(500, "ARS", stop=2),
        *(make_message(s, "DOO", stop=1) for s in (-1, 0, 60, 61, 900)),
    ]
    matches_df = messages.read_arrival_door_matches(
        spark, feed(messages.stream_arrival_door_match, first_batch, later_batch)
    )
    assert collect_sorted_rows(matches_df.select("stop", "lag_s")) == [
        (1, 0.0),
        (1, 60.0),
        (2, 30.0),
        (3, None),
    ]


def test_matches_are_unaffected_within_state_ttl(spark, feed):
    first_batch = [
        make_message(0, "ARS", stop=1),
        make_message(530, "DOO", stop=2),
        make_message(1e8, "ARS", stop=3),
    ]
    later_batch = [
        *first_batch,
        make_message(500, "ARS", stop=2),
        make_message(60, "DOO", stop=1),
    ]
    table_path = feed(
        partial(messages.stream_arrival_door_match, memory_s=3600),
        first_batch,
        later_batch,
    )
    matches_df = messages.read_arrival_door_matches(spark, table_path)
    assert collect_sorted_rows(matches_df.select("stop", "lag_s")) == [
        (1, 60.0),
        (2, 30.0),
        (3, None),
    ]


@pytest.mark.parametrize(
    "job", [messages.stream_dedupe, messages.stream_arrival_door_match]
)
def test_state_ttl_evicts_state_without_dropping_late_rows(spark, store, target, job):
    events_df = read_event_stream(
        create_streaming_session(spark, state_partitions=1), str(store)
    )

    def run_batch(stop: int, event_time_s: float) -> list[int]:
        stop_events = [
            make_message(event_time_s, event_type, uuid=event_type, stop=stop)
            for event_type in ("ARS", "DOO")
        ]
        pq.write_table(make_raw_table(stop_events), store / f"{stop}.parquet")
        query = (
            job(events_df, str(target), memory_s=1).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]

    initial_state_row_counts = run_batch(1, 1e8)
    time.sleep(2)
    assert run_batch(2, -1e8) == initial_state_row_counts
    assert collect_sorted_rows(spark.read.parquet(str(target)).select("stop")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_older_position_does_not_overwrite_newer(spark, feed):
    first_batch = [
        make_message(10, veh=1, dl=1),
        make_message(10, veh=2, dl=1),
        make_message(10, veh=3, route=None),
    ]
    later_batch = [
        make_message(5, veh=1, dl=2),
        make_message(20, veh=1, lat=None),
        make_message(11, veh=2, dl=2),
        make_message(10, veh=3, dl=2),
    ]
    table = live_tables.open_latest_positions_table(
        spark, feed(live_tables.stream_latest_position, first_batch, later_batch)
    )
    assert collect_sorted_rows(table.read().select("veh", "tst", "dl")) == [
        (1, at(10), 1),
        (2, at(11), 2),
        (3, at(10), 2),
    ]


@pytest.mark.parametrize("memory_s", [None, 3600])
def test_route_activity_counts_distinct_vehicles_across_batches(spark, feed, memory_s):
    first_batch = [make_message(0, spd=10.0), make_message(300, spd=math.nan, veh=None)]
    later_batch = [
        make_message(299, spd=20.0),
        make_message(1, veh=2),
        make_message(2, veh=3, spd=1.0, received_at=NOON_MS + 602_001),
    ]
    job = partial(live_tables.stream_route_activity, memory_s=memory_s)
    table = live_tables.open_route_activity_table(
        spark, feed(job, first_batch, later_batch)
    )
    assert collect_sorted_rows(table.read().drop("route")) == [
        (at(0), 3, 1, 2, 15.0),
        (at(300), 1, 0, 0, None),
    ]


def test_route_activity_state_ttl_evicts_vehicles_but_preserves_counts(
    spark, store, target
):
    events_df = read_event_stream(
        create_streaming_session(spark, state_partitions=1), str(store)
    )

    def run_batch(vehicles: range) -> list[int]:
        pq.write_table(
            make_raw_table([make_message(0, veh=veh) for veh in vehicles]),
            store / f"{vehicles.start}.parquet",
        )
        query = (
            live_tables.stream_route_activity(events_df, str(target), memory_s=1)
            .trigger(once=True)
            .start()
        )
        query.awaitTermination()
        return sorted(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert run_batch(range(20)) == [1, 20]
    time.sleep(3)
    run_batch(range(20, 21))
    assert max(run_batch(range(21, 22))) <= 2
    activity_df = live_tables.open_route_activity_table(spark, str(target)).read()
    assert collect_sorted_rows(activity_df.select("timely_rows", "vehicles")) == [
        (22, 22)
    ]


def test_late_message_merges_two_sessions(spark, feed):
    first_batch = [
        make_message(0),
        make_message(600, route="1059"),
        make_message(901),
        make_message(9000),
    ]
    later_batch = [make_message(300, route=None), make_message(300), make_message(-5)]
    sessions_df = sessions.read_vehicle_sessions(
        spark, feed(sessions.stream_vehicle_sessions, first_batch, later_batch)
    )
    assert collect_sorted_rows(sessions_df.drop("oper", "veh")) == [
        (at(-5), at(600), 5, 2),
        (at(901), at(901), 1, 1),
        (at(9000), at(9000), 1, 1),
    ]


def test_late_readings_split_and_cancel_alerts(spark, feed):
    first_batch = [
        make_message(s, veh=1, dl=dl)
        for s, dl in ((0, -179), (10, -180), (20, -121), (40, -400))
    ]
    first_batch += [make_message(veh=2, dl=-200), make_message(veh=3, dl=-200)]
    later_batch = [make_message(30, veh=1, dl=-120), make_message(veh=2, dl=0)]
    table = alerts.open_alert_table(
        spark,
        feed(alerts.stream_delay_alerts, first_batch, [make_message()], later_batch),
    )
    assert collect_sorted_rows(
        table.read().select("veh", "opened_at", "closed_at", "readings", "worst_dl")
    ) == [
        (1, at(10), at(30), 2, -180),
        (1, at(40), None, 1, -400),
        (3, at(0), None, 1, -200),
    ]


def test_session_spans_midnight(spark, feed):
    first_batch = [
        make_message(43_000),
        make_message(43_500, route="1059"),
        make_message(43_199, veh=2),
    ]
    later_batch = [make_message(43_200)]
    sessions_df = sessions.read_vehicle_sessions(
        spark, feed(sessions.stream_vehicle_sessions, first_batch, later_batch)
    )
    assert collect_sorted_rows(sessions_df.drop("oper")) == [
        (2, at(43_199), at(43_199), 1, 1),
        (101, at(43_000), at(43_500), 3, 2),
    ]


@pytest.mark.parametrize(
    ("job", "elsewhere", "folders"),
    [
        (sessions.stream_vehicle_sessions, {"tst": 5.0}, ["day=2024-10-29"]),
        (
            alerts.stream_delay_alerts,
            {"start": "15:00"},
            ["readings/wave=2024-10-29_14"],
        ),
        (
            alerts.stream_delay_alerts,
            {"oday": ODAY_MS - DAY_MS},
            ["alerts/oday=2024-10-29"],
        ),
    ],
)
def test_batch_does_not_read_or_write_unaffected_partitions(
    spark, store, target, job, elsewhere, folders
):
    def run_batch(name: str, rows: list[dict]) -> None:
        pq.write_table(make_raw_table(rows), store / f"{name}.parquet")
        run_available_now(job(read_event_stream(spark, str(store)), str(target)))

    run_batch("first", [make_message(dl=-200)])
    # Corrupt the existing files so that any attempt to read them fails the stream.
    for folder in folders:
        (target / folder / list_visible_names(target / folder)[0]).write_bytes(
            b"not to be read"
        )
    before = [snapshot_folder(target / folder) for folder in folders]
    run_batch(
        "later",
        [
            make_message(dl=-200) | elsewhere,
            make_message(3 * 86_400, oday=ODAY_MS + 3 * DAY_MS),
        ],
    )
    assert [snapshot_folder(target / folder) for folder in folders] == before


def test_reading_files_are_compacted_without_changing_alerts(
    spark, monkeypatch, target, feed
):
    monkeypatch.setattr(alerts, "_MAX_FILES", 1)
    table = alerts.open_alert_table(
        spark,
        feed(
            alerts.stream_delay_alerts, *([make_message(n, dl=-200)] for n in range(3))
        ),
    )
    assert collect_sorted_rows(table.read().select("readings")) == [(3,)]
    assert len(list_visible_names(target / "readings/wave=2024-10-29_14")) == 1
