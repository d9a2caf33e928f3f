import pytest

from fleetwake.operators.extract import (
    EXTRACT_COLUMNS,
    STANDARD_EXTRACT,
    ExtractSpec,
    extract_rows,
)
from fleetwake.operators.requests import InvalidRequestError
from fleetwake.plans.compact import compact_outputs
from fleetwake.plans.extract import ExtractReport, backfill, daily_extract, diff_outputs
from fleetwake.plans.refresh import reconcile_refresh_counts, refresh_extract
from fleetwake.plans.selection import DumpSelection
from fleetwake.sinks.lineage import read_run_log, sift_lines
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.streaming.common import run_available_now
from fleetwake.streaming.extract import stream_extract
from tests.support import (
    DAY_MS,
    ODAY_MS,
    killed_at_move,
    make_message,
    make_raw_df,
    read_lines,
    collect_sorted_rows,
    snapshot_folder,
    upload_dump,
    list_visible_names,
    write_lines,
)

FEEDS = ("positions,/doors/", "vp,door")
MAIN_OUTFILE = "hfp_2024-10-29_1056_1.csv.gz"
PREVIOUS_DAY_OUTFILE = "hfp_2024-10-28_1059_2.csv.gz"


@pytest.fixture(autouse=True)
def dumps(store):
    upload_dump(
        store,
        "positions/2024-10-29-00",
        make_message(veh=1),
        make_message(veh=2, oday=ODAY_MS - DAY_MS, route="1059", dir=2),
    )
    upload_dump(
        store,
        "doors/2024-10-29-00",
        make_message(veh=1),
        make_message(veh=9, route="2550"),
    )
    upload_dump(store, "doors/2024-10-29-01")
    upload_dump(store, "positions/2024-10-30-00", make_message(veh=3))
    upload_dump(store, "positions/old/2024-10-29-01", make_message(veh=9))


def held(spark, target) -> list[tuple]:
    return collect_sorted_rows(
        OutputFolder(spark, target)
        .read(STANDARD_EXTRACT.schema)
        .select("outfile", "veh")
    )


def test_rows_are_partitioned_by_operating_day(spark, store, target):
    assert daily_extract(spark, "2024-10-29", *FEEDS, store, target) == ExtractReport(
        48, 3, 3, 4, 3
    )
    assert held(spark, target) == [
        (PREVIOUS_DAY_OUTFILE, 2),
        (MAIN_OUTFILE, 1),
        (MAIN_OUTFILE, 1),
    ]
    assert read_lines(target / f"outfile={PREVIOUS_DAY_OUTFILE}") == [
        ",".join(EXTRACT_COLUMNS),
        "VP,1059,2,7,2,2024-10-28,14:00,,2024-10-29T12:00:00.000Z,,,57.2,25.6,,,,",
    ]


def read_vehicle_ids(target, outfile: str = MAIN_OUTFILE) -> list[int]:
    return [
        int(line.split(",")[4])
        for line in read_lines(target / f"outfile={outfile}")
        if line.startswith("VP")
    ]


def test_run_log_records_counts_per_dump(spark, store, target):
    daily_extract(spark, "2024-10-29", *FEEDS, store, target)
    assert collect_sorted_rows(read_run_log(OutputFolder(spark, target))) == [
        ("door_2024-10-29-00.csv", 2, 1, 1),
        ("door_2024-10-29-01.csv", 0, 0, 0),
        ("vp_2024-10-29-00.csv", 2, 2, 2),
    ]


def test_rows_are_ordered_by_date_feed_hour_and_line_across_tasks_and_batches(
    spark, configure, store, target
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    vehicle_ids = [10 + n * 37 % 101 for n in range(600)]
    upload_dump(
        store,
        "positions/2024-10-29-05",
        *(make_message(-n, veh=veh) for n, veh in enumerate(vehicle_ids)),
    )
    backfill(
        spark, "2024-10-29", "2024-10-30", *FEEDS, store, target, dumps_per_batch=4
    )
    assert (
        read_vehicle_ids(target) == [1, *vehicle_ids, 1, 3]
        and len(list_visible_names(target / f"outfile={MAIN_OUTFILE}")) > 4
    )
    numbered_df = (
        OutputFolder(spark, target)
        .read_numbered(STANDARD_EXTRACT.schema)
        .filter(f"outfile = '{MAIN_OUTFILE}'")
    )
    assert collect_sorted_rows(numbered_df.select("row_no", "veh")) == list(
        enumerate([1, *vehicle_ids, 1, 3], 1)
    )


@pytest.mark.parametrize("move", [None, 0, 1, 3])
def test_changed_dump_is_reported_and_refreshed_in_place_even_after_crash(
    spark, store, target, move
):
    def run_refresh():
        return refresh_extract(
            DumpSelection(spark, store, *date_range, *FEEDS),
            OutputFolder(spark, target),
        )

    date_range = ("2024-10-29", "2024-10-30")
    other_outfile = "hfp_2024-10-29_1056_2.csv.gz"
    upload_dump(
        store,
        "positions/2024-10-29-07",
        make_message(veh=70),
        make_message(veh=71),
        make_message(veh=72, route="1059"),
    )
    backfill(spark, *date_range, *FEEDS, store, target, dumps_per_batch=4)
    previous_day_snapshot = snapshot_folder(target / f"outfile={PREVIOUS_DAY_OUTFILE}")
    upload_dump(
        store,
        "positions/2024-10-29-07",
        make_message(veh=75),
        make_message(veh=73, dir=2),
        *[make_message(veh=74)] * 2,
    )
    assert backfill(spark, *date_range, *FEEDS, store, target).changed == (
        "vp_2024-10-29-07.csv",
    )
    if move is not None:
        with killed_at_move(move):
            run_refresh()
    report = run_refresh()
    assert (read_vehicle_ids(target), read_vehicle_ids(target, other_outfile)) == (
        [1, 75, 74, 74, 1, 3],
        [73],
    )
    assert (
        len(held(spark, target)) == 8
        and snapshot_folder(target / f"outfile={PREVIOUS_DAY_OUTFILE}")
        == previous_day_snapshot
    )
    if move is None:
        reconciliation_df = reconcile_refresh_counts(
            report, OutputFolder(spark, target).read(STANDARD_EXTRACT.schema)
        )
        assert [row[1:] for row in collect_sorted_rows(reconciliation_df)] == [
            (1, 0, 0, 1),
            (5, 2, 3, 6),
            (0, 0, 1, 1),
            (1, 1, 0, 0),
        ]
        assert ("vp_2024-10-29-07.csv", 4, 4, 2) in collect_sorted_rows(
            read_run_log(OutputFolder(spark, target))
        )
    before = snapshot_folder(target)
    assert run_refresh().changed == [] and snapshot_folder(target) == before


def test_refresh_applies_corrections_to_both_backfilled_and_streamed_dumps(
    spark, store, target
):
    def run_all_jobs() -> list[str]:
        backfill(spark, "2024-10-29", "2024-10-29", *FEEDS, store, target)
        run_available_now(
            stream_extract(spark, *FEEDS, str(store), str(target), dumps_per_batch=2)
        )
        selection = DumpSelection(spark, store, "2024-10-29", "2024-10-30", *FEEDS)
        return refresh_extract(selection, OutputFolder(spark, target)).changed

    upload_dump(store, "doors/2024-10-30-01")
    write_lines(store / "doors/2024-10-30-02.csv", ["", "  "])
    assert run_all_jobs() == [] and read_vehicle_ids(target) == [1, 1, 3]

    # The first two corrections leave the file size unchanged; the others add rows to dumps that had none.
    upload_dump(
        store,
        "doors/2024-10-29-00",
        make_message(veh=4),
        make_message(veh=9, route="2550"),
    )
    for veh, blob_name in enumerate(
        ["positions/2024-10-30-00", "doors/2024-10-30-01", "doors/2024-10-30-02"], 5
    ):
        upload_dump(store, blob_name, make_message(veh=veh))
    assert len(run_all_jobs()) == 4 and sorted(read_vehicle_ids(target)) == [
        1,
        4,
        5,
        6,
        7,
    ]
    before = snapshot_folder(target)
    assert run_all_jobs() == [] and snapshot_folder(target) == before


def test_stream_does_not_read_already_backfilled_dumps(spark, store, target):
    daily_extract(spark, "2024-10-29", *FEEDS, store, target)
    # Write an invalid checksum so that any attempt to read the dump fails.
    (store / "positions" / ".2024-10-29-00.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    with pytest.raises(Exception, match="Checksum"):
        spark.read.text(f"{store}/positions/2024-10-29-00.csv").collect()
    run_available_now(stream_extract(spark, *FEEDS, str(store), str(target)))
    assert read_vehicle_ids(target) == [1, 1, 3]


def test_lines_without_a_selected_route_are_only_counted(spark, store, target):
    upload_dump(
        store,
        "positions/2024-10-31-00",
        make_message(),
        *(make_message(n, route="2550") for n in range(500)),
    )
    selection = DumpSelection(spark, store, "2024-10-31", None, *FEEDS)
    with sift_lines(
        OutputFolder(spark, target),
        selection.store.lines(selection.available()),
        STANDARD_EXTRACT,
    ) as filtered_df:
        assert collect_sorted_rows(filtered_df.select("outfile", "rows")) == [
            (None, 500),
            (MAIN_OUTFILE, 1),
        ]


def test_refresh_rejects_compacted_output(spark, store, target):
    daily_extract(spark, "2024-10-29", *FEEDS, store, target)
    compact_outputs(OutputFolder(spark, target))
    upload_dump(store, "doors/2024-10-29-00", make_message(veh=8))
    with pytest.raises(ValueError, match="compacted or edited"):
        refresh_extract(
            DumpSelection(spark, store, "2024-10-29", None, *FEEDS),
            OutputFolder(spark, target),
        )
    assert read_vehicle_ids(target) == [1]


def test_rerun_extracts_only_new_dumps(spark, store, target):
    daily_extract(spark, "2024-10-30", *FEEDS, store, target)
    daily_extract(spark, "2024-10-29", *FEEDS, store, target)
    before = snapshot_folder(target)
    assert (
        daily_extract(spark, "2024-10-29", *FEEDS, store, target).dumps_extracted == 0
    )
    assert snapshot_folder(target) == before

    upload_dump(store, "positions/2024-10-29-23", make_message(veh=4))
    assert (
        daily_extract(spark, "2024-10-29", *FEEDS, store, target).dumps_extracted == 1
    )
    assert held(spark, target) == [
        (PREVIOUS_DAY_OUTFILE, 2),
        (MAIN_OUTFILE, 1),
        (MAIN_OUTFILE, 1),
        (MAIN_OUTFILE, 3),
        (MAIN_OUTFILE, 4),
    ]

    with pytest.raises(ValueError, match="other settings"):
        daily_extract(
            spark, "2024-10-29", *FEEDS, store, target, ExtractSpec(routes=["2550"])
        )


def test_date_without_dumps_writes_nothing(spark, store, target):
    assert daily_extract(spark, "2020-01-01", *FEEDS, store, target) == ExtractReport(
        48, 0, 0
    )
    assert list(target.iterdir()) == [] == held(spark, target)


def test_invalid_arguments_fail_fast(spark, store, target):
    with pytest.raises(InvalidRequestError, match="bad_date"):
        daily_extract(spark, "2024-10", *FEEDS, store, target)
    with pytest.raises(InvalidRequestError, match="unequal_lists"):
        daily_extract(spark, "2024-10-29", "positions,doors", "vp", store, target)
    with pytest.raises(FileNotFoundError):
        daily_extract(spark, "2024-10-29", *FEEDS, store, target / "absent")
    assert list(target.iterdir()) == []


@pytest.mark.parametrize("move", range(5))
def test_backfill_resumes_after_crash_without_data_loss_or_duplicates(
    spark, store, target, move
):
    def run_backfill():
        backfill(
            spark, "2024-10-29", "2024-10-30", *FEEDS, store, target, dumps_per_batch=2
        )

    with killed_at_move(move):
        run_backfill()
    run_backfill()
    assert held(spark, target) == [
        (PREVIOUS_DAY_OUTFILE, 2),
        (MAIN_OUTFILE, 1),
        (MAIN_OUTFILE, 1),
        (MAIN_OUTFILE, 3),
    ]


def test_second_concurrent_writer_is_rejected(spark, target):
    df = extract_rows(make_raw_df(spark, [make_message(veh=1)]))
    first_writer = OutputFolder(spark, target)
    second_writer = OutputFolder(spark, target)
    first_writer.append(df, sources=["a"])
    with pytest.raises(RuntimeError, match="another run"):
        second_writer.append(df, sources=["a"])
    assert held(spark, target) == [(MAIN_OUTFILE, 1)]


def test_diff_classifies_outputs_as_created_appended_or_untouched(spark, store, target):
    outputs = OutputFolder(spark, target)
    outputs.append(
        extract_rows(make_raw_df(spark, [make_message(veh=1), make_message(dir=2)]))
    )
    before_df = outputs.read(STANDARD_EXTRACT.schema)
    daily_extract(spark, "2024-10-29", *FEEDS, store, target)
    assert collect_sorted_rows(
        diff_outputs(before_df, outputs.read(STANDARD_EXTRACT.schema))
    ) == [
        (PREVIOUS_DAY_OUTFILE, 0, 1, 1, "created"),
        (MAIN_OUTFILE, 1, 2, 3, "appended"),
        ("hfp_2024-10-29_1056_2.csv.gz", 1, 0, 1, "untouched"),
    ]


def test_single_file_outputs_can_be_migrated_and_appended_to(spark, store, target):
    write_lines(
        target / MAIN_OUTFILE,
        [",".join(EXTRACT_COLUMNS), "VP,1056,1,7,8,2024-10-29,,,,,,,,,,TRUE,"],
    )
    write_lines(target / "notes.txt", ["not an output"])
    assert OutputFolder(spark, target).adopt_single_files() == [MAIN_OUTFILE]
    daily_extract(spark, "2024-10-30", *FEEDS, store, target)
    assert held(spark, target) == [(MAIN_OUTFILE, 3), (MAIN_OUTFILE, 8)]


@pytest.fixture
def bloated(spark, target):
    outputs = OutputFolder(spark, target)
    duplicate = make_message(veh=1, spd=float("nan"))
    outputs.append(
        extract_rows(
            make_raw_df(
                spark,
                [duplicate, duplicate, make_message(veh=2), make_message(veh=5, dir=2)],
            )
        )
    )
    outputs.append(extract_rows(make_raw_df(spark, [duplicate])))
    return outputs


def test_compaction_rewrites_only_outputs_with_duplicates(spark, target, bloated):
    clean_outfile = "hfp_2024-10-29_1056_2.csv.gz"
    before = snapshot_folder(target / f"outfile={clean_outfile}")
    assert collect_sorted_rows(compact_outputs(bloated, outputs_per_batch=1)) == [
        (MAIN_OUTFILE, 4, 2, 3),
        (clean_outfile, 1, 1, 1),
    ]
    assert snapshot_folder(target / f"outfile={clean_outfile}") == before
    assert len(list_visible_names(target / f"outfile={MAIN_OUTFILE}")) == 1
    assert collect_sorted_rows(compact_outputs(bloated)) == [
        (MAIN_OUTFILE, 2, 2, 1),
        (clean_outfile, 1, 1, 1),
    ]


@pytest.mark.parametrize("move", range(4))
def test_crash_during_compaction_loses_no_rows(spark, target, bloated, move):
    with killed_at_move(move):
        compact_outputs(bloated)
    assert {
        line.split(",")[4] for line in read_lines(target / f"outfile={MAIN_OUTFILE}")
    } == {"veh", "1", "2"}
    compact_outputs(OutputFolder(spark, target))
    assert [veh for _, veh in held(spark, target)] == [1, 2, 5]


def test_read_returns_no_duplicates_after_crash_between_compaction_moves(
    spark, target, bloated
):
    with killed_at_move(2):
        compact_outputs(bloated)
    assert len(read_vehicle_ids(target)) == 6
    assert [veh for _, veh in held(spark, target)] == [1, 2, 5]
    assert len(read_vehicle_ids(target)) == 2


def test_compaction_preserves_output_name_exceeding_filesystem_limit(spark, target):
    outputs = OutputFolder(spark, target)
    route = "+" * 300
    outputs.append(
        extract_rows(
            make_raw_df(spark, [make_message(route=route)] * 2),
            ExtractSpec(routes=None),
        )
    )
    assert collect_sorted_rows(compact_outputs(outputs)) == [
        (f"hfp_2024-10-29_{route}_1.csv.gz", 2, 1, 2)
    ]
