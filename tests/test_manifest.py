import datetime

import pytest

from fleetwake.operators.manifest import (
    availability_report,
    build_hourly_manifest,
    find_outages,
)
from fleetwake.operators.requests import (
    InvalidRequestError,
    Feed,
    check_request,
    check_requests,
    pair_feeds,
    parse_day,
)
from fleetwake.plans.mirror import get_mirror_status
from fleetwake.plans.selection import DumpSelection
from fleetwake.sinks.mirror import Mirror
from fleetwake.sources.tables import read_table
from tests.support import collect_sorted_rows, write_lines


@pytest.mark.parametrize("day", ["2024-11-03", datetime.date(2024, 11, 3)])
def test_manifest_has_24_hours_on_dst_transition_day(spark, tmp_path, day):
    rows = build_hourly_manifest(
        spark, day, "https://example.invalid/dumps/", f"{tmp_path}/"
    ).collect()
    assert [row.date_hour_str for row in rows] == [
        f"2024-11-03-{hour:02d}" for hour in range(24)
    ]
    assert rows[3].csv_name == "vp_2024-11-03-03.csv"
    assert rows[3].local_path == f"{tmp_path}/vp_2024-11-03-03.csv"
    assert (
        rows[3].full_url
        == "https://example.invalid/dumps/csv/VehiclePosition/2024-11-03-03.csv"
    )


@pytest.mark.parametrize(
    "day",
    [
        ["2020-01-01", "2020-01-02"],
        12,
        None,
        "2020-01",
        "20200101",
        "2020-13-45",
        datetime.datetime(2020, 1, 1),
    ],
)
def test_parse_day_rejects_invalid_input(day):
    with pytest.raises(InvalidRequestError, match="bad_date"):
        parse_day(day)


def test_rejects_reversed_date_range_and_missing_target(spark, tmp_path):
    with pytest.raises(InvalidRequestError, match="before"):
        build_hourly_manifest(
            spark, "2020-01-02", "store", str(tmp_path), last_day="2020-01-01"
        )
    with pytest.raises(FileNotFoundError):
        build_hourly_manifest(spark, "2020-01-01", "store", str(tmp_path / "absent"))


def test_feeds_are_paired_by_position():
    assert pair_feeds("a,b,", ["x", "y"]) == [Feed("a", "x"), Feed("b", "y")]


def test_batch_validation_matches_single_request_validation(spark, awkward_dir):
    def get_verdict(row) -> str:
        try:
            check_request(
                row.run_date,
                row.blob_prefixes,
                row.result_prefixes,
                row.storage_url,
                row.target_dir,
            )
        except InvalidRequestError as error:
            return error.verdict
        return "ok"

    requests_df = read_table(spark, awkward_dir, "run_requests")
    expected_verdicts = {
        row.request_id: get_verdict(row) for row in requests_df.collect()
    }
    assert len(set(expected_verdicts.values())) == 7
    assert {
        row.request_id: row.verdict for row in check_requests(requests_df).collect()
    } == expected_verdicts


def test_classifies_each_hour_as_missing_present_or_pending(spark, tmp_path):
    for hour in range(4, 24):
        write_lines(
            tmp_path / f"store/csv/VehiclePosition/2020-09-21-{hour:02d}.csv", []
        )
    for suffix in (
        "03.csv",
        "04.csv",
        "05.csv",
        "06.csv.gz",
        "07.csv.gz",
        "08.csv",
        "08.csv.gz",
        "09.csv.tmp",
    ):
        write_lines(tmp_path / f"mirror/vp_2020-09-21-{suffix}", [])
    status_df = get_mirror_status(
        DumpSelection(spark, tmp_path / "store", "2020-09-21"),
        Mirror(spark, tmp_path / "mirror"),
    )

    (report,) = availability_report(status_df).collect()
    assert report[2:7] == (24, 20, 4, 5, 15)
    assert report.missing_names.split("\n") == [
        f"vp_2020-09-21-{hour:02d}.csv" for hour in range(4)
    ]
    assert collect_sorted_rows(find_outages(status_df)) == [
        ("vp", "2020-09-21-00", "2020-09-21-03", 4, 1)
    ]
