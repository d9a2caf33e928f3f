import pytest

from fleetwake.cli import main
from tests.support import (
    DAY_MS,
    ODAY_MS,
    make_message,
    read_lines,
    collect_sorted_rows,
    upload_dump,
    list_visible_names,
    write_lines,
)


def test_mirror_then_extract_with_options(spark, tmp_path, store, target, capsys):
    upload_dump(
        store,
        "feed/2024-10-30-05",
        make_message(route="2550", event_type="DEP"),
        make_message(),
    )
    (tmp_path / "mirror").mkdir()
    selection_args = ["2024-10-29", "feed", "vp", "--until", "2024-10-30"]
    main(
        [
            "mirror",
            *selection_args,
            "--store",
            str(store),
            "--target",
            f"{tmp_path}/mirror",
        ]
    )
    extract_args = [
        "--routes",
        "2550",
        "--event-types",
        "all",
        "--columns",
        "route,tst",
        "--template",
        "{route}.csv",
    ]
    main(
        [
            "extract",
            *selection_args,
            "--from-mirror",
            f"{tmp_path}/mirror",
            "--target",
            str(target),
            *extract_args,
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "1 copied, 0 present, 47 missing",
        "1 extracted, 1 available, 48 tried",
        "2 rows read, 1 kept",
    ]
    assert read_lines(target / "outfile=2550.csv") == [
        "route,tst",
        "2550,2024-10-29T12:00:00.000Z",
    ]


def test_report_saves_all_rows(spark, sample_dir, target):
    main(
        [
            "report",
            "run_request_checks",
            "--tables",
            sample_dir,
            "--save",
            f"{target}/checks",
        ]
    )
    requests_df = spark.read.parquet(f"{sample_dir}/run_requests.parquet")
    assert spark.read.parquet(f"{target}/checks").count() == requests_df.count()


def test_invalid_argument_exits_with_error_message(spark, store, target, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["extract", "2024-13-01", "--store", str(store), "--target", str(target)])
    assert "bad_date" in capsys.readouterr().err


def test_saved_findings_are_complete_and_reflect_pre_repair_state(
    spark, tmp_path, store, target
):
    upload_dump(store, "feed/2024-10-29-05", make_message())
    write_lines(target / "vp_2024-10-29-05.csv", [])
    common_args = [
        "2024-10-21",
        "feed",
        "vp",
        "--until",
        "2024-10-30",
        "--store",
        str(store),
        "--target",
        str(target),
    ]
    main(["verify", *common_args, "--repair", "--save", f"{tmp_path}/findings"])
    main(["status", *common_args, "--save", f"{tmp_path}/status"])
    main(["compact", "--target", str(store), "--save", f"{tmp_path}/compaction"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/findings").select("verdict")
    ) == [("incomplete",)]
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("status", "compaction")
    ] == [10, 0]


def test_reports_filter_loaded_data_by_date_range(spark, tmp_path, store, target):
    upload_dump(
        store,
        "feed/2024-10-29-05",
        *(make_message(n, oday=ODAY_MS + n * DAY_MS) for n in (-1, 0, 0, 1)),
    )
    path_args = [
        "--store",
        str(store),
        "--target",
        str(target),
        "--daily-report",
        f"{tmp_path}/daily",
    ]
    main(["load", "2024-10-29", "feed", "vp", *path_args])
    assert len(list_visible_names(tmp_path / "daily")) == 3
    selection_args = [
        "--loaded",
        str(target),
        "--since",
        "2024-10-29",
        "--until",
        "2024-10-29",
    ]
    main(
        [
            "report",
            "output_group_names",
            *selection_args,
            "--save",
            f"{tmp_path}/groups",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/groups").select("oday")
    ) == [("2024-10-29",)]
    main(["report", "dedupe_events", *selection_args, "--out-dir", f"{tmp_path}/clean"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/clean/events").select("oday")
    ) == [(ODAY_MS,)]
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "report",
                "output_group_names",
                *selection_args,
                "--from-day",
                "2024-10-29",
            ]
        )
