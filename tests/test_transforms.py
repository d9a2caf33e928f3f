import math

import pytest

from fleetwake.functions.names import render_output_name, template_columns, trim_slashes
from fleetwake.operators import transforms
from fleetwake.operators.extract import (
    EXTRACT_COLUMNS,
    ExtractSpec,
    extract_lines,
    extract_rows,
)
from fleetwake.schema import (
    resolve_column_types,
    event_schema,
    export_schema,
    raw_schema,
)
from tests.support import dump_line, make_message, make_raw_df, collect_sorted_rows


def test_raw_schema_has_44_columns_in_file_order():
    names = raw_schema().fieldNames()
    assert len(set(names)) == 44
    assert (names[0], names[27], names[28], names[43]) == (
        "acc",
        "route_id",
        "route",
        "version",
    )


@pytest.mark.parametrize("columns", [["speed"], {"spd": "decimal"}])
def test_rejects_unknown_columns_and_types(columns):
    with pytest.raises(ValueError):
        resolve_column_types(columns)


def test_datetime_columns_are_cast_and_formatted_in_place(spark):
    events_df = transforms.cast_datetime_columns(make_raw_df(spark, [make_message()]))
    assert events_df.schema == event_schema()
    assert transforms.format_datetime_columns(events_df).schema == export_schema()


def test_cast_ignores_missing_and_duplicate_column_names(spark):
    partial_df = make_raw_df(spark, [make_message()]).drop("received_at", "tst", "oday")
    assert (
        transforms.cast_datetime_columns(partial_df).collect() == partial_df.collect()
    )
    assert (
        dict(transforms.cast_datetime_columns(partial_df, ["tsi", "tsi"], []).dtypes)[
            "tsi"
        ]
        == "timestamp"
    )


def test_rejects_invalid_datetime_casts(spark):
    raw_df = make_raw_df(spark, [make_message()])
    with pytest.raises(TypeError, match="tst:timestamp"):
        transforms.cast_datetime_columns(transforms.cast_datetime_columns(raw_df))
    with pytest.raises(TypeError, match="start:string"):
        transforms.cast_datetime_columns(raw_df, ["start"])
    with pytest.raises(ValueError, match="both"):
        transforms.cast_datetime_columns(raw_df, ["tst"], ["tst"])


def test_formats_all_datetime_columns_regardless_of_name(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2024-03-10 02:30:00Z' AS `a.b`, 1 AS n, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS wall,"
        " DATE '2024-03-10' AS day"
    )
    formatted_df = transforms.format_datetime_columns(df, "d.M. HH:mm", "yy/MM")
    assert formatted_df.first().asDict() == {
        "a.b": "10.3. 02:30",
        "n": 1,
        "wall": "10.3. 02:30",
        "day": "24/03",
    }


def test_extract_filters_by_exact_match_and_keeps_duplicates(spark):
    excluded_messages = [
        *(make_message(route=route) for route in (None, "01056", "1056 3", "1059B")),
        *(make_message(event_type=event_type) for event_type in (None, "vp", "DEP")),
        *(make_message(oday=oday) for oday in (None, math.nan, math.inf, 1e300)),
        make_message(dir=None),
    ]
    matching_messages = [
        make_message(),
        make_message(),
        make_message(route="1059", dir=0, tst=math.nan),
    ]
    result_df = extract_rows(make_raw_df(spark, matching_messages + excluded_messages))
    assert tuple(result_df.columns) == EXTRACT_COLUMNS
    assert collect_sorted_rows(result_df.select("route", "dir", "oday", "tst")) == [
        ("1056", 1, "2024-10-29", "2024-10-29T12:00:00.000Z"),
        ("1056", 1, "2024-10-29", "2024-10-29T12:00:00.000Z"),
        ("1059", 0, "2024-10-29", None),
    ]


def test_prefiltering_lines_before_parsing_preserves_results(spark):
    routes = ['"1056"', " 1056 ", "21056", "2550", '"5""A"']
    lines_df = spark.createDataFrame(
        [(dump_line(make_message(route=route)),) for route in routes],
        "line_text string",
    )
    assert collect_sorted_rows(extract_lines(lines_df).select("route")) == [
        ("1056",),
        ("1056",),
    ]
    assert collect_sorted_rows(
        extract_lines(lines_df, ExtractSpec(routes=['5"A'])).select("route")
    ) == [('5"A',)]


def test_extract_spec_is_validated_on_construction():
    with pytest.raises(ValueError, match="not extracted"):
        ExtractSpec(template="{headsign}.csv")
    with pytest.raises(ValueError, match="not columns"):
        ExtractSpec(required=["day"])
    with pytest.raises(TypeError):
        ExtractSpec(routes="1056")


@pytest.mark.parametrize(
    "template", ["{}.csv", "{route:>5}.csv", "{route!r}.csv", "{route"]
)
def test_template_placeholders_must_be_plain_names(template):
    with pytest.raises(ValueError):
        template_columns(template)


def test_renders_template_from_row_values(spark):
    df = spark.sql("SELECT '01056' AS route, 2 AS dir, NULL AS stop")
    assert (
        df.select(render_output_name("{{%s}}_{route}_{dir}_{stop}")).first()[0]
        == "{%s}_01056_2_NA"
    )


def test_trims_at_most_one_slash_from_each_end(spark):
    cases = {
        "/a/": ("a", "/a"),
        "//a//": ("/a/", "//a/"),
        "/": ("", ""),
        "a/\n": ("a/\n", "a/\n"),
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    result_df = df.select(
        "text", trim_slashes("text"), trim_slashes("text", leading=False)
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == cases
