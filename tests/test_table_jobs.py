"""Tests for jobs that maintain or write Parquet tables. The malformed input lines are synthetic."""

import math
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, nullif

from fleetwake.analytics.quality import violating_rows
from fleetwake.operators import joins
from fleetwake.plans import upsert
from fleetwake.plans.daily_report import DailyReport
from fleetwake.plans.housekeeping import dedupe_events, downsample_old_positions
from fleetwake.plans.load import EventWarehouse
from fleetwake.plans.selection import DumpSelection
from fleetwake.plans.upsert import MessageArchive
from fleetwake.schema import RAW_COLUMNS
from fleetwake.sinks import keyed
from fleetwake.sinks.keyed import KeyedTable
from fleetwake.sinks.split import PartitionedTable
from tests.support import (
    DAY_MS,
    ODAY_MS,
    assert_same_table,
    at,
    dump_line,
    killed_at_move,
    make_message,
    make_raw_df,
    make_raw_table,
    collect_sorted_rows,
    snapshot_folder,
    upload_dump,
    list_visible_names,
    write_lines,
)


def test_load_quarantines_malformed_lines_unchanged(spark, store, target):
    valid_line = dump_line(make_message(spd="fast", headsign='"east, gate"'))
    invalid_lines = {
        f"{valid_line},": "wrong_field_count",
        dump_line(make_message(oday="NaN", dir=None)): "missing_oday",
    }
    invalid_lines |= {
        dump_line(make_message(dir="N")): "missing_dir",
        " junk ": "wrong_field_count",
    }
    invalid_lines |= {
        valid_line + "," * 300_000: "wrong_field_count",
        "\t": "wrong_field_count",
    }
    write_lines(
        store / "feed/2024-10-29-12.csv", [valid_line, "", valid_line, *invalid_lines]
    )
    warehouse = EventWarehouse(spark, target)
    dumps = DumpSelection(spark, store, "2024-10-29", blob_prefixes="feed")

    assert warehouse.events().count() == 0
    assert warehouse.load(dumps) == 1
    assert warehouse.events().columns == [*RAW_COLUMNS, "csv_name"]
    assert (
        collect_sorted_rows(warehouse.events().select("tst", "spd", "csv_name"))
        == [(at(0), None, "vp_2024-10-29-12.csv")] * 2
    )
    assert list_visible_names(target / "table=events") == ["oday=2024-10-29"]
    assert collect_sorted_rows(
        warehouse.quarantine().select("line_text", "verdict")
    ) == sorted(invalid_lines.items())

    before = snapshot_folder(target)
    assert EventWarehouse(spark, target).load(dumps) == 0
    assert snapshot_folder(target) == before


def test_daily_report_refreshes_only_days_with_new_rows(spark, tmp_path, store, target):
    warehouse = EventWarehouse(spark, target)
    dumps = DumpSelection(spark, store, "2024-10-29", blob_prefixes="feed")
    report = DailyReport(warehouse, str(tmp_path / "report"))
    initial_rows = [
        make_message(0, dl=-200),
        make_message(5, "ARS", stop=1),
        make_message(veh=2, dl=-180),
        make_message(route=None),
    ]
    upload_dump(
        store,
        "feed/2024-10-29-01",
        *initial_rows,
        make_message(oday=ODAY_MS - DAY_MS, dl=-181),
    )
    warehouse.load(dumps)
    assert report.catch_up() == ["2024-10-28", "2024-10-29"]

    # Corrupt the earlier day's partition to verify that it is not read again.
    next(target.glob("table=events/oday=2024-10-28/*.parquet")).write_bytes(b"")
    upload_dump(
        store,
        "feed/2024-10-29-02",
        make_message(0, dl=0),
        make_message(9, "PDE", stop=1),
        make_message(9, "PDE", stop=2),
    )
    warehouse.load(dumps)
    with killed_at_move(0):
        report.catch_up()
    assert report.catch_up() == ["2024-10-29"] and report.catch_up() == []
    expected = [("1056", 1, 1, 0, 1, 1), (None, 1, 0, 0, 0, 2), ("1056", 6, 2, 2, 0, 2)]
    assert [row[1:] for row in collect_sorted_rows(report.read())] == expected
    report.renew("2024-10-29", "2024-12-31", run=9)
    assert [row[-1] for row in collect_sorted_rows(report.read())] == [1, 9, 9]


def test_multi_date_merge_performs_one_archive_lookup(spark, store, target):
    for day, received_times in ((28, (5, 1)), (29, (4, 2)), (30, (5, 3))):
        rows = (
            make_message(uuid=uuid, received_at=received_at, dl=-day)
            for uuid, received_at in zip("ab", received_times)
        )
        upload_dump(store, f"feed/2024-10-{day}-00", *rows)
    archive = MessageArchive(spark, target)
    with mock.patch.object(
        KeyedTable, "lookup", autospec=True, side_effect=KeyedTable.lookup
    ) as lookup_spy:
        archive.merge(DumpSelection(spark, store, "2024-10-28", "2024-10-30", "feed"))
    assert lookup_spy.call_count == 1
    assert collect_sorted_rows(archive.messages().select("uuid", "dl")) == [
        ("a", -28),
        ("b", -30),
    ]


def test_merge_keeps_latest_delivery_in_any_order_and_after_crash(spark, store, target):
    def make_delivery(uuid, received_at, dl, version=1):
        return make_message(uuid=uuid, received_at=received_at, dl=dl, version=version)

    def merge(day):
        MessageArchive(spark, target).merge(
            DumpSelection(spark, store, day, blob_prefixes="feed")
        )

    def read_archive():
        return collect_sorted_rows(
            MessageArchive(spark, target).messages().select("uuid", "dl", "action")
        )

    initial_rows = [
        make_delivery("tie", 5, 1),
        make_delivery("old", math.nan, 1),
        make_delivery("old", 1, 0),
        make_delivery(None, 1, 1),
    ]
    upload_dump(
        store,
        "feed/2024-10-29-00",
        make_delivery("tie", 5, 2, version=9),
        make_delivery("new", 7, 2),
        make_delivery(None, 1, 2),
    )
    upload_dump(
        store,
        "feed/2024-10-30-00",
        make_delivery("old", 2, 3),
        make_delivery("new", 7, 3, version=None),
    )
    MessageArchive(spark, target).seed(make_raw_df(spark, initial_rows))

    with killed_at_move(1):
        merge("2024-10-29")
    assert read_archive() == [("old", 0, "unchanged"), ("tie", 1, "unchanged")]

    for day in ("2024-10-30", "2024-10-29", "2024-10-30"):
        merge(day)
    assert read_archive() == [
        ("new", 2, "inserted"),
        ("old", 3, "updated"),
        ("tie", 1, "unchanged"),
    ]
    assert collect_sorted_rows(
        MessageArchive(spark, target).set_aside().select("dl")
    ) == [(1,), (2,)]


@pytest.mark.parametrize("overfull_sieve", [False, True])
def test_only_deliveries_with_duplicate_keys_are_ranked(
    spark, store, target, monkeypatch, overfull_sieve
):
    def make_deliveries(start, end, received_at):
        return [
            make_message(uuid=f"m{n:04d}", received_at=received_at, veh=n)
            for n in range(start, end)
        ]

    def first_per_key_spy(df, *args, first_per_key=upsert.first_per_key):
        ranked_counts.append(df.count())
        return first_per_key(df, *args)

    ranked_counts = []
    monkeypatch.setattr(upsert, "first_per_key", first_per_key_spy)
    if overfull_sieve:
        monkeypatch.setattr(joins, "_SIEVE_BLOCK_BITS", 1)
        monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    upload_dump(
        store,
        "feed/2024-10-29-00",
        *make_deliveries(0, 5, 1),
        *make_deliveries(190, 400, 3),
    )
    upload_dump(store, "feed/2024-10-30-00", *make_deliveries(390, 500, 4))
    archive = MessageArchive(spark, target)
    archive.seed(
        make_raw_df(spark, make_deliveries(0, 200, 1) + make_deliveries(0, 10, 2))
    )
    archive.merge(DumpSelection(spark, store, "2024-10-29", "2024-10-30", "feed"))

    assert sum(ranked_counts) > 100 if overfull_sieve else ranked_counts == [20, 35]
    key_ranges = [
        (0, 10, 2, "unchanged"),
        (10, 190, 1, "unchanged"),
        (190, 200, 3, "updated"),
    ]
    key_ranges += [(200, 390, 3, "inserted"), (390, 500, 4, "inserted")]
    expected = [
        (f"m{n:04d}", n, *values)
        for start, end, *values in key_ranges
        for n in range(start, end)
    ]
    assert (
        collect_sorted_rows(
            archive.messages().select("uuid", "veh", "received_at", "action")
        )
        == expected
    )


@pytest.mark.parametrize("block_bits", [19, 1])
def test_key_prefilter_does_not_change_keyed_table_results(
    spark, target, monkeypatch, block_bits
):
    def make_df(start, end, value):
        return spark.range(start, end).select(
            nullif("id", lit(250)).alias("key"), lit(value).alias("value")
        )

    table = KeyedTable(spark, target, ["key"])
    table.create("value string, key bigint")
    table.upsert(make_df(0, 300, "a"))
    table.upsert(make_df(200, 400, "b"), withdrawn=make_df(0, 50, None))
    keys_df = spark.range(0, 500, 3).select(col("id").cast("int").alias("key"))
    all_rows = collect_sorted_rows(table.read())
    matched_rows = collect_sorted_rows(table.lookup(keys_df))
    monkeypatch.setattr(keyed, "_SMALL_CHANGES_BYTES", 0)
    monkeypatch.setattr(joins, "_SIEVE_BLOCK_BITS", block_bits)
    assert collect_sorted_rows(table.read()) == all_rows and len(all_rows) == 351
    assert (
        collect_sorted_rows(table.lookup(keys_df, many=True)) == matched_rows
        and len(matched_rows) == 117
    )


def test_merge_ingests_only_new_dumps(spark, store, target):
    dumps = DumpSelection(spark, store, "2024-10-29", blob_prefixes="feed")
    upload_dump(store, "feed/2024-10-29-05", make_message(uuid="a"))
    assert MessageArchive(spark, target).merge(dumps) == 1

    before = snapshot_folder(target)
    assert MessageArchive(spark, target).merge(dumps) == 0
    assert snapshot_folder(target) == before

    upload_dump(store, "feed/2024-10-29-01", make_message(uuid="b"))
    assert MessageArchive(spark, target).merge(dumps) == 1
    assert collect_sorted_rows(
        MessageArchive(spark, target).messages().select("uuid")
    ) == [("a",), ("b",)]


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, target):
    def make_df(first, last, value):
        return spark.range(first, last + 1, numPartitions=1).selectExpr(
            "id AS key", f"{value} AS value"
        )

    table = KeyedTable(spark, target, ["key"], max_changes=2)
    table.create("key bigint, value string")
    table.upsert(make_df(1, 5000, "sha(string(id))"))
    (base_snapshot,) = list_visible_names(target / "data")

    table.upsert(make_df(1, 2, "'b'"), withdrawn=make_df(3, 4, "NULL"))
    table.upsert(make_df(2, 2, "'c'"))
    table.upsert(make_df(4, 4, "'d'"))
    assert len(table.superseded()) == 4 and not any(
        path.endswith(base_snapshot) for path in table.superseded()
    )
    current_rows = collect_sorted_rows(KeyedTable(spark, target, ["key"]).read())
    assert len(current_rows) == 4999 and current_rows[:3] == [
        (1, "b"),
        (2, "c"),
        (4, "d"),
    ]
    assert (
        collect_sorted_rows(table.lookup(make_df(1, 4, "NULL").select("key")))
        == current_rows[:3]
    )


def test_keyed_table_applies_inserts_updates_and_deletes(spark, target):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value string")

    table = KeyedTable(spark, target, ["key"], max_changes=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create("key int, value string")
    assert table.read().collect() == []

    table.upsert(make_df((1, "a"), (2, "a"), (3, "a")), batch_id=0)
    table.upsert(
        make_df((2, "b"), (4, "b")), withdrawn=make_df((2, None), (3, None)), batch_id=1
    )
    table.upsert(make_df((1, "a repeated batch")), batch_id=1)
    table.upsert(make_df((4, None)))
    assert collect_sorted_rows(KeyedTable(spark, target, ["key"]).read()) == [
        (1, "a"),
        (2, "b"),
        (4, None),
    ]
    assert collect_sorted_rows(
        table.lookup(make_df((2, ""), (3, ""), (9, "")).select("key"))
    ) == [(2, "b")]
    assert table.superseded() == []

    table.upsert(make_df((3, "c")))
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
    ]
    assert len(table.superseded()) == 4
    assert table.has_batch(1) and not table.has_batch(2)


def test_dedupe_keeps_first_delivery_intact_and_quarantines_invalid_keys(spark, target):
    retained_rows = [
        make_message(uuid="b", received_at=1, dl=1),
        make_message(event_type="vp"),
    ]
    duplicate_rows = [
        retained_rows[0],
        *(
            make_message(uuid=u, received_at=r)
            for u, r in (("a", math.nan), (None, 1), ("c", 1))
        ),
    ]
    invalid_key_rows = [
        make_message(veh=None),
        make_message(tst=1e300),
        make_message(event_type=None),
    ]
    report = dedupe_events(
        make_raw_df(spark, duplicate_rows + invalid_key_rows + retained_rows),
        str(target),
    )
    counts_df = report.select("event_type", "uuid", "copies", "distinct_uuids")
    assert collect_sorted_rows(counts_df) == [("VP", "b", 5, 3), ("vp", None, 1, 0)]
    assert_same_table(
        spark.read.parquet(f"{target}/events"), make_raw_table(retained_rows)
    )
    assert_same_table(
        spark.read.parquet(f"{target}/set_aside"), make_raw_table(invalid_key_rows)
    )


def test_downsampling_keeps_rows_intact_and_is_idempotent(spark, target):
    recent_row = make_message(oday=ODAY_MS + DAY_MS)
    retained_rows = [
        make_message(1, dl=5),
        make_message(60),
        make_message(2, veh=5),
        make_message(2, "ARS"),
        make_message(3, oday=None),
        recent_row,
        recent_row,
    ]
    report = downsample_old_positions(
        make_raw_df(spark, [make_message(59.999), *retained_rows, retained_rows[1]]),
        "2024-10-30",
        f"{target}/once",
    )
    assert [row[1:] for row in collect_sorted_rows(report)] == [
        (1, 1, 1),
        (6, 4, 3),
        (2, 2, 2),
    ]
    downsampled_df = spark.read.parquet(f"{target}/once").drop("operating_day")
    assert_same_table(downsampled_df, make_raw_table(retained_rows))
    rerun_report = downsample_old_positions(
        downsampled_df, "2024-10-30", f"{target}/twice"
    )
    assert all(row.rows_before == row.rows_after for row in rerun_report.collect())


def test_violating_row_is_reported_once_with_all_failed_rules(spark):
    rows = [
        make_message(veh=1, spd=60.0),
        make_message(veh=2, spd=math.nan),
        make_message(veh=3, dir=0, spd=-1.0, lat=0.0, long=0.0),
    ]
    violations_df = violating_rows(make_raw_df(spark, rows)).select(
        "veh", "broken_rules"
    )
    assert collect_sorted_rows(violations_df) == [
        (3, ["bad_dir", "no_position", "bad_speed"])
    ]


def test_partitioned_table_archives_earlier_runs_and_deletes_own_superseded_files(
    spark, target
):
    for states in ([1], [2, 3, 4]):
        table = PartitionedTable(spark, str(target), "day string, state int", "day")
        for state in states:
            table.write(
                spark.sql(f"SELECT 'monday' AS day, {state} AS state"),
                replacing=["monday"],
            )
    archived_files = [str(file) for file in target.glob("_*/**/*.parquet")]
    assert collect_sorted_rows(table.read()) == [("monday", 4)] and collect_sorted_rows(
        spark.read.parquet(*archived_files)
    ) == [(1,)]
