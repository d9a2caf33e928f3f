"""Tests for reading dumps. The malformed lines used here are synthetic."""

import math

import pyarrow as pa
import pytest

from fleetwake.functions.fields import split_fields
from fleetwake.operators.dump_reports import summarize_parse_problems
from fleetwake.schema import raw_schema
from fleetwake.sources.dumps import (
    DumpFile,
    parse_lines,
    scan_columns,
    scan_lines,
    scan_manifest,
    scan_raw,
)
from tests.support import (
    dump_line,
    make_message,
    read_lines,
    collect_sorted_rows,
    write_lines,
)

# Column name -> {raw field text: expected parsed value}.
FIELDS = {
    "desi": {
        "59": 59,
        " +7 ": 7,
        '"-0"': 0,
        "59B": None,
        "6.0": None,
        "2147483648": None,
        '" 2"': None,
        "NA": None,
    },
    "dir": dict.fromkeys(
        [
            "2\t",
            "\t2",
            "\x012",
            "2\r",
            "2\x85",
            "٢",
            "１２",
            "1_0",
            "+-1",
            "1 2",
            "\x7f2",
            "1e3",
        ]
    ),
    "route": {
        text: text for text in ("1056\t", "\x011056", "\t", "a\rb", "\0", "\ufeff1")
    },
    "spd": {
        **{
            "1e3": 1000.0,
            ".5": 0.5,
            "5.": 5.0,
            "Inf": math.inf,
            "-Inf": -math.inf,
            "NaN": math.nan,
        },
        **dict.fromkeys(
            [
                "1d",
                "0x1p3",
                "nan",
                "Infinity",
                "+Inf",
                "-",
                "1e",
                '"1,5"',
                "7.5 m/s",
                "",
                "1\t",
                "1\r",
            ]
        ),
    },
    "drst": {
        "true": True,
        "T": True,
        "1": True,
        "FALSE": False,
        "f": False,
        "0": False,
        "yes": None,
        "n": None,
    },
    "headsign": {
        **{
            "1006 3": "1006 3",
            ' "a,""b""" ': 'a,"b"',
            '" x "': " x ",
            "Töölö\\": "Töölö\\",
        },
        **dict.fromkeys(['""', '"NA"']),
    },
}


@pytest.fixture(params=["files", "lines"])
def read(request, spark):
    """Return the file-based or line-based dump reader. Both must produce the same results."""
    if request.param == "files":
        return lambda path: scan_raw(spark, str(path))

    def read_from_lines(path):
        lines_df = spark.createDataFrame(pa.table({"line_text": read_lines(path)}))
        return parse_lines(lines_df).drop("line_text")

    return read_from_lines


def test_unparsable_field_becomes_null_without_dropping_row(read, tmp_path):
    cases = [
        (name, text, value)
        for name, values in FIELDS.items()
        for text, value in values.items()
    ]
    lines = [
        dump_line({name: text, "version": case_id})
        for case_id, (name, text, _) in enumerate(cases)
    ]
    rows_by_case = {
        row.version: row
        for row in read(write_lines(tmp_path / "dump.csv", lines)).collect()
    }
    actual = [
        (name, text, rows_by_case[case_id][name])
        for case_id, (name, text, _) in enumerate(cases)
    ]
    assert list(map(repr, actual)) == list(map(repr, cases))


def test_short_long_and_blank_lines(read, tmp_path):
    full_line = dump_line({"acc": 1, "vehicle_number": 5, "version": 2})
    lines = [
        full_line,
        full_line.rpartition(",")[0],
        f"{full_line},surplus",
        "",
        "   ",
        "# junk",
        "2" + "," * 300_000,
    ]
    df = read(write_lines(tmp_path / "dump.csv.gz", lines))
    assert df.schema == raw_schema()
    assert collect_sorted_rows(df.select("acc", "vehicle_number", "version")) == [
        (None, None, None),
        (1.0, 5, None),
        (1.0, 5, 2),
        (1.0, 5, 2),
        (2.0, None, None),
    ]


def test_only_empty_or_space_only_lines_are_skipped(read, tmp_path):
    lines = ["\t", "\0\0", "\x1a", " \t ", "1", "2\r", "", "  ", " \r"]
    assert collect_sorted_rows(
        read(write_lines(tmp_path / "dump.csv", lines)).select("acc")
    ) == [(None,)] * 4 + [(1.0,), (2.0,)]


def test_extra_fields_are_ignored_regardless_of_count_or_quoting(read, tmp_path):
    line = (
        dump_line({"acc": 1, "headsign": '"a,b"', "version": 2}) + ',"x,y", z' * 150_000
    )
    df = read(write_lines(tmp_path / "dump.csv", [line]))
    assert collect_sorted_rows(df.select("acc", "headsign", "version")) == [
        (1.0, "a,b", 2)
    ]


def test_parse_report_counts_only_values_rejected_by_reader_as_unparsable(spark):
    lines_df = spark.createDataFrame(
        [(dump_line({"dir": text}),) for text in [*FIELDS["dir"], " 2 "]],
        "line_text string",
    )
    report = summarize_parse_problems(lines_df).filter("column_name = 'dir'").first()
    assert (report.unparsable, report.parsed) == (len(FIELDS["dir"]), 1)


def test_type_overrides_preserve_values_that_default_types_reject(spark, tmp_path):
    path = write_lines(
        tmp_path / "dump.csv",
        [dump_line(make_message(desi="59B", odo=4294967295, dl="late"))],
    )
    df = scan_columns(
        spark, str(path), {"route": None, "odo": "bigint", "desi": "string"}
    )
    assert df.dtypes == [("route", "string"), ("odo", "bigint"), ("desi", "string")]
    assert collect_sorted_rows(df) == [("1056", 4294967295, "59B")]


def test_rows_are_tagged_with_source_dump_regardless_of_path(spark, tmp_path):
    folder = tmp_path / "odd.csv [1] {a,b} 100%"
    paths = {
        "vp_2024-10-29-05.csv": folder / "a" / "2024-10-29-05.csv",
        "s_e_2024-10-29-05.csv": folder / "b" / "2024-10-29-05.csv",
        "vp_2024-10-29-06.csv": folder / "vp_2024-10-29-06.csv.gz",
    }
    files = [
        DumpFile(name, str(write_lines(path, [dump_line({"uuid": name})])))
        for name, path in paths.items()
    ]
    assert collect_sorted_rows(scan_manifest(spark, files, ["uuid"])) == sorted(
        (name, name) for name in paths
    )


def test_empty_file_list_returns_empty_dataframe(spark):
    assert scan_manifest(spark, []).columns == [*raw_schema().names, "csv_name"]
    assert scan_manifest(spark, []).collect() == scan_lines(spark, []).collect() == []


def test_quoted_commas_do_not_split_fields(spark):
    cases = {
        "": [""],
        "a,b": ["a", "b"],
        ",,,,": [""] * 3,
        '"a,b","c,""d,"': ["a,b", 'c,"d,'],
    }
    cases |= {
        ' "a,b" ,c': ["a,b", "c"],
        '5" b ,c': ['5" b', "c"],
        '"' + 'x,""' * 9000 + '",y': ['x,"' * 9000, "y"],
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert dict(lines_df.select("line", split_fields("line", 3)).collect()) == cases
