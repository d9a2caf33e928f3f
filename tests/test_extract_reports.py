"""Tests for the reports used to choose an extract's filters and schedule."""

import math

from fleetwake.operators.dump_reports import operating_day_readiness
from fleetwake.operators.extract import WHOLE_ARCHIVE, ExtractSpec, count_near_misses
from tests.support import at, dump_line, make_message, make_raw_df, collect_sorted_rows


def test_near_miss_is_counted_once_under_first_matching_reason(spark):
    rows = [
        make_message(route=route)
        for route in ("1056", "1056 3", "1056 3", "01056", "10560", "2550", "M1", None)
    ]
    rows += [
        make_message(0, "vp", route="1059B"),
        make_message(0, " vp", dir=None),
        make_message(0, "TLR"),
        make_message(oday=math.nan),
    ]
    raw_df = make_raw_df(spark, rows)
    assert collect_sorted_rows(count_near_misses(raw_df)) == [
        ("01056", "VP", "route_variant", 1),
        ("1056", " vp", "type_spelling", 1),
        ("1056", "VP", "missing_key", 1),
        ("1056 3", "VP", "route_variant", 2),
        ("1059B", "vp", "route_variant", 1),
    ]
    assert collect_sorted_rows(count_near_misses(raw_df, WHOLE_ARCHIVE)) == [
        (None, "VP", "missing_key", 1),
        ("1056", " vp", "missing_key", 1),
        ("1056", "VP", "missing_key", 1),
    ]
    assert (
        collect_sorted_rows(count_near_misses(raw_df, ExtractSpec(routes=["M2"]))) == []
    )


def test_readiness_orders_dumps_by_upload_time_not_dump_hour(spark):
    uploads = [("a", at(9)), ("b", at(1)), ("c", at(5))]
    dumps_df = spark.createDataFrame(
        uploads, "csv_name string, modified_at timestamp_ntz"
    )
    lines = [
        (name, dump_line(make_message()))
        for name, row_count in (("a", 1), ("b", 90), ("c", 9))
        for _ in range(row_count)
    ]
    lines = spark.createDataFrame(
        [*lines, ("a", dump_line(make_message(oday=None)))],
        "csv_name string, line_text string",
    )
    assert collect_sorted_rows(operating_day_readiness(dumps_df, lines)) == [
        (at(0).date(), 100, 3, at(1), at(5), at(9))
    ]
