"""Tests for the mirror jobs. The corrupted copies used here are synthetic."""

import pytest

from fleetwake.operators.requests import InvalidRequestError
from fleetwake.plans import mirror as jobs
from fleetwake.plans.selection import DumpSelection
from fleetwake.sinks.mirror import Mirror
from fleetwake.sinks.outputs import OutputFolder
from tests.support import (
    dump_line,
    killed_at_move,
    make_message,
    read_lines,
    collect_sorted_rows,
    snapshot_folder,
    list_visible_names,
    write_lines,
)

DAY = "2024-10-29"
LINES = ["z", "", 'a "b,', "  ", "z", "Žemė\t🚋"]


def name(hour: int) -> str:
    return f"vp_{DAY}-{hour:02d}.csv"


def put(store, hour: int, lines):
    return write_lines(store / f"csv/VehiclePosition/{DAY}-{hour:02d}.csv", lines)


@pytest.fixture
def dumps(spark, store):
    return DumpSelection(spark, store, DAY)


@pytest.fixture
def mirror(spark, target):
    return Mirror(spark, target)


def test_copies_only_pending_dumps_and_preserves_lines(spark, store, target, mirror):
    for hour, lines in enumerate([LINES, [], LINES, LINES]):
        put(store, hour, lines)
    for file_name in (name(2), f"{name(3)}.gz", name(4)):
        write_lines(target / file_name, ["cut short"])
    existing = snapshot_folder(target)

    report = jobs.mirror_raw(spark, DAY, store, "/csv/VehiclePosition/", "vp", target)
    assert (report.copied, report.present) == ([name(0), name(1)], [name(2), name(3)])
    assert report.missing == [name(hour) for hour in range(4, 24)]
    assert (target / f"{name(0)}.gz").is_file()
    assert (
        read_lines(target / f"{name(0)}.gz"),
        read_lines(target / f"{name(1)}.gz"),
    ) == (LINES, [])
    assert existing.items() <= snapshot_folder(target).items()
    assert collect_sorted_rows(jobs.build_mirror_inventory(report, mirror))[:6] == [
        (name(0), "pending", 6, 15),
        (name(1), "pending", 0, 0),
        (name(2), "present", 1, 9),
        (name(3), "present", 1, 9),
        (name(4), "missing", 1, 9),
        (name(5), "missing", None, None),
    ]

    after_first_run = snapshot_folder(target)
    assert (
        jobs.mirror_raw(spark, DAY, store, "csv/VehiclePosition", "vp", target).copied
        == []
    )
    assert snapshot_folder(target) == after_first_run


def test_rejects_invalid_arguments(spark, store, target):
    with pytest.raises(InvalidRequestError):
        jobs.mirror_raw(spark, [DAY, DAY], store, "csv", "vp", target)
    with pytest.raises(FileNotFoundError):
        jobs.mirror_raw(spark, DAY, store, "csv", "vp", target / "absent")


@pytest.mark.parametrize("prefixes", [",vp", "_a,vp", ".a,vp", "a/b,vp"])
def test_rejects_prefix_that_would_hide_files_before_writing(
    spark, store, target, prefixes
):
    put(store, 0, LINES)
    with pytest.raises(InvalidRequestError, match="unusable_prefix"):
        jobs.mirror_raw(
            spark, DAY, store, ["csv/VehiclePosition"] * 2, prefixes, target
        )
    assert list(target.iterdir()) == []


def test_preserves_and_verifies_byte_order_marks_and_carriage_returns(
    configure, store, target, dumps, mirror
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    lines_by_hour = [
        ["\ufeffa\rb", "c\r", "\ufeffd"],
        ["\ufeff", *map(str, range(1500))],
        ["\ufeffa"],
    ]
    for hour, lines in enumerate(lines_by_hour):
        put(store, hour, lines)
    write_lines(target / name(2), ["a"])
    jobs.update_mirror(dumps, mirror)
    assert [
        row[5] for row in collect_sorted_rows(jobs.verify_mirror(dumps, mirror, True))
    ] == ["intact", "intact", "different"]
    assert [
        read_lines(target / f"{name(hour)}.gz") for hour in range(3)
    ] == lines_by_hour
    assert collect_sorted_rows(mirror.measure([name(0)])) == [(name(0), 3, 8)]


def test_copies_large_dump_as_ordered_part_files(
    spark, configure, tmp_path, store, target, dumps, mirror
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    lines = [f"{number * 7919 % 1000} line" for number in range(3000)]
    put(store, 0, lines)
    jobs.update_mirror(dumps, mirror)
    assert len(list_visible_names(target / f"{name(0)}.gz")) > 10
    assert read_lines(target / f"{name(0)}.gz") == lines
    assert collect_sorted_rows(mirror.measure([name(0)]).drop("char_count")) == [
        (name(0), 3000)
    ]

    (tmp_path / "second").mkdir()
    jobs.update_mirror(dumps.read_from(mirror), Mirror(spark, tmp_path / "second"))
    assert read_lines(tmp_path / "second" / f"{name(0)}.gz") == lines


@pytest.mark.parametrize("move", [0, 2])
def test_interrupted_run_leaves_no_partial_copies(store, target, dumps, mirror, move):
    for hour in range(3):
        put(store, hour, LINES)
    with killed_at_move(move):
        jobs.update_mirror(dumps, mirror)
    assert [
        read_lines(target / file_name) for file_name in list_visible_names(target)
    ] == [LINES] * move
    assert len(jobs.update_mirror(dumps, mirror).copied) == 3 - move
    assert [
        read_lines(target / file_name) for file_name in list_visible_names(target)
    ] == [LINES] * 3


def test_detects_and_replaces_corrupted_copies(store, target, dumps, mirror):
    for hour in range(6):
        put(store, hour, LINES if hour != 4 else [])
    intact_path = write_lines(target / f"{name(0)}.gz", LINES[::-1])
    write_lines(target / name(1), LINES[:4])
    write_lines(target / f"{name(2)}.gz", [*LINES[1:], "", "extra"])
    (target / f"{name(3)}.gz").write_bytes(intact_path.read_bytes()[:11])
    write_lines(target / name(4), [])
    orphan_path = write_lines(target / name(9), ["the store has lost this hour"])
    before_repair = snapshot_folder(target)

    assert collect_sorted_rows(
        jobs.verify_mirror(dumps, mirror, repair=True).drop("torn_end")
    ) == [
        (name(0), 6, 6, 0, 0, "intact"),
        (name(1), 6, 4, 2, 0, "incomplete"),
        (name(2), 6, 7, 1, 2, "different"),
        (name(3), 6, 0, 6, 0, "incomplete"),
        (name(4), 0, 0, 0, 0, "intact"),
    ]
    assert [row.verdict for row in jobs.verify_mirror(dumps, mirror).collect()] == [
        "intact"
    ] * 5
    assert all(
        snapshot_folder(target)[path] == before_repair[path]
        for path in (intact_path, orphan_path)
    )
    assert sorted(path.name for path in target.glob("_replaced/*/vp*")) == [
        f"{name(2)}.gz",
        f"{name(3)}.gz",
    ]


def test_replaces_copy_with_truncated_gzip_trailer(store, target, dumps, mirror):
    for hour in range(2):
        put(store, hour, LINES)
    intact_path = write_lines(target / f"{name(0)}.gz", LINES)
    (target / f"{name(1)}.gz").write_bytes(intact_path.read_bytes()[:-3])

    assert collect_sorted_rows(jobs.verify_mirror(dumps, mirror, repair=True)) == [
        (name(0), 6, 6, 0, 0, "intact", False),
        (name(1), 6, 6, 0, 0, "intact", True),
    ]
    assert read_lines(target / f"{name(1)}.gz") == LINES
    assert [path.name for path in target.glob("_replaced/*/vp*")] == [f"{name(1)}.gz"]


@pytest.mark.parametrize("lines", [LINES, []], ids=["some lines", "no lines"])
def test_mirror_path_may_contain_glob_characters(spark, store, target, dumps, lines):
    folder = target / "raw [1] {a,b} 100%*"
    folder.mkdir()
    put(store, 0, lines)
    jobs.update_mirror(dumps, Mirror(spark, folder))
    assert read_lines(folder / f"{name(0)}.gz") == lines


def test_conversion_reads_one_copy_per_hour(tmp_path, target, mirror):
    file_names = [
        f"{name(0)}.gz",
        name(0),
        "vp_2020-02-29-23.csv",
        "vp_2021-02-29-23.csv",
        f"x{name(1)}",
        name(24),
    ]
    for veh, file_name in enumerate(file_names):
        write_lines(
            target / file_name,
            [
                dump_line(make_message(0.0019, veh=veh, headsign='"Töölö, ""east"""')),
                "",
            ],
        )
    converted_df = jobs.convert_mirror(
        mirror, ["vp"], tmp_path / "events.csv.gz", dumps_per_batch=1
    )
    assert collect_sorted_rows(
        converted_df.select("veh", "oday", "tst", "headsign")
    ) == [
        (veh, "2024-10-29", "2024-10-29T12:00:00.001Z", 'Töölö, "east"')
        for veh in (0, 2)
    ]


def test_extract_reads_existing_and_new_copies_once(
    spark, monkeypatch, tmp_path, store, target, dumps, mirror
):
    line = dump_line(make_message())
    put(store, 0, [line] * 4)
    put(store, 1, [line] * 8)
    write_lines(target / name(0), [line])
    write_lines(target / f"{name(2)}.gz", [line] * 2)
    (tmp_path / "out").mkdir()
    outputs = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_rows(jobs.mirror_then_extract(dumps, mirror, outputs)) == [
        ("hfp_2024-10-29_1056_1.csv.gz", 11, 8, 3)
    ]
    monkeypatch.delattr(Mirror, "lines")
    assert collect_sorted_rows(jobs.mirror_then_extract(dumps, mirror, outputs)) == [
        ("hfp_2024-10-29_1056_1.csv.gz", 11, 0, 3)
    ]
