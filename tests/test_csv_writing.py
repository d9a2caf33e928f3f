import bz2
import math

import pytest
from pyspark.sql.functions import col, count_distinct, when

from fleetwake.sinks import delimited
from fleetwake.sinks.delimited import QUOTING_MODES, read_csv, read_records, write_csv
from fleetwake.sinks.outputs import write_partitioned
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_table,
    make_events_df,
    make_message,
    read_lines,
    collect_sorted_rows,
    list_visible_names,
)


def test_new_output_has_header_and_formatted_values(spark, target):
    events_df = make_events_df(
        spark, [make_message(n, tsi=1730203200 + n) for n in range(5)]
    ).coalesce(1)
    write_csv(
        events_df.select("tst", "oday", "route", "stop", "tsi", "lat"),
        target / "out.csv.gz",
    )
    lines = read_lines(target / "out.csv.gz")
    assert len(lines) == 6
    assert lines[:2] == [
        "tst,oday,route,stop,tsi,lat",
        "2024-10-29T12:00:00.000Z,2024-10-29,1056,,1730203200,57.2",
    ]


def test_second_write_appends(spark, target):
    for _ in range(2):
        write_csv(spark.range(5), target / "out.csv")
    assert collect_sorted_rows(
        read_csv(spark, target / "out.csv", "id bigint")
    ) == sorted([(n,) for n in range(5)] * 2)


def test_compression_codec_is_inferred_from_extension(spark, target):
    write_csv(spark.range(1).coalesce(1), target / "out.csv.bz2")
    (part_file,) = (target / "out.csv.bz2").glob("part-*")
    assert bz2.decompress(part_file.read_bytes()) == b"id\n0\n"
    with pytest.raises(ValueError, match="xz"):
        write_csv(spark.range(1), target / "out.csv.xz")


def test_edge_case_values_round_trip(spark, target):
    texts = [*EDGE_CASE_TEXTS, '"', '""', "a\r\nb", "\t", '\\"', ",\0", "x" * 50_000]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e300,
        1e-7,
        0.1 + 0.2,
        1e15,
        -5.0,
        0.0,
        -0.0,
    ]
    rows = [(text, numbers[n % len(numbers)], text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number double, last string")
    write_csv(df, target / "out.csv.gz")
    assert repr(
        collect_sorted_rows(
            read_csv(spark, target / "out.csv.gz", df.schema, null_marker=None)
        )
    ) == repr(collect_sorted_rows(df))


@pytest.mark.parametrize("quote", QUOTING_MODES)
@pytest.mark.parametrize("columns", [["number"], ["text"], ["number", "text"]])
def test_all_null_row_round_trips_in_every_quoting_mode(spark, target, quote, columns):
    df = spark.sql("VALUES (1, 'a'), (NULL, NULL) AS rows(number, text)").select(
        columns
    )
    write_csv(df, target / "out.csv", quote=quote)
    assert collect_sorted_rows(
        read_csv(spark, target / "out.csv", df.schema)
    ) == collect_sorted_rows(df)


def test_empty_string_reads_as_null_when_null_marker_is_set(spark, target):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "NA"), (4, " NA"), (5, "a;b")], "n int, text string"
    )
    write_csv(df, target / "out.csv", delimiter=";", null_marker="NA")
    result_df = read_csv(
        spark, target / "out.csv", df.schema, delimiter=";", null_marker="NA"
    )
    assert collect_sorted_rows(result_df) == [
        (1, None),
        (2, None),
        (3, None),
        (4, " NA"),
        (5, "a;b"),
    ]


@pytest.mark.parametrize(
    ("quote", "line"),
    [
        ("needed", '#1,"5"" gauge",2'),
        ("all", '"#1","5"" gauge",2'),
        ("none", '#1,5" gauge,2'),
    ],
)
def test_quoting_modes(spark, target, quote, line):
    write_csv(
        spark.sql("""SELECT '#1' AS a, '5" gauge' AS b, 2 AS c"""),
        target / "out.csv",
        quote=quote,
    )
    assert read_lines(target / "out.csv")[1] == line


def test_only_strings_are_quoted_and_every_part_file_has_header(
    spark, configure, monkeypatch, target
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr(delimited, "MAX_ROWS_PER_FILE", 2)
    expected_records = {
        (-1, "01056", True): '-1,"01056",TRUE',
        (None, "", None): ',"",',
        (2, None, False): "2,,FALSE",
        (3, ' a"\n\n\r\nb\\', None): '3," a""\n\n\r\nb\\",',
        (4, "n", None): '4,"n",',
    }
    df = spark.createDataFrame(
        list(expected_records), "n int, text string, flag boolean"
    ).coalesce(1)
    write_csv(df, target / "out.csv.gz", quote="all")
    assert read_lines(target / "out.csv.gz").count('"n","text","flag"') == 3
    assert collect_sorted_rows(read_records(spark, target / "out.csv.gz")) == sorted(
        (record,) for record in expected_records.values()
    )
    assert_same_table(
        read_csv(spark, target / "out.csv.gz", df.schema, null_marker=None), df
    )


def test_table_rows_are_written_in_timestamp_order(spark, target):
    events_df = make_events_df(spark, [make_message(n * 7 % 10) for n in range(10)])
    write_partitioned(events_df.select("dir", "tst"), target, "{dir}")
    assert read_lines(target / "outfile=1")[1:] == [
        f"1,2024-10-29T12:00:0{n}.000Z" for n in range(10)
    ]


def test_rejects_unquoted_delimiter_and_unknown_quoting_mode(spark, target):
    with pytest.raises(Exception, match="cannot be written without quotes"):
        write_csv(
            spark.sql("SELECT 'a|b' AS text"),
            target / "out.csv",
            delimiter="|",
            quote="none",
        )
    with pytest.raises(ValueError, match="quote must be"):
        write_csv(spark.range(1), target / "out.csv", quote="some")


def test_writes_one_partition_per_key_and_retains_key_columns(spark, target):
    routes = [
        "1056",
        "01056",
        *(text for text in EDGE_CASE_TEXTS if text is not None),
        "../up",
        "+" * 75,
        "ä" * 300,
    ]
    df = spark.createDataFrame(
        [(route, 1) for route in routes], "route string, dir int"
    )
    result_df = write_partitioned(df, target, "r_{route}_{dir}.csv.gz")
    assert_same_table(result_df.drop("outfile"), df)
    outfile_by_route = dict(result_df.select("route", "outfile").collect())
    assert all(
        name == f"r_{route}_1.csv.gz" for route, name in outfile_by_route.items()
    )
    assert (
        len(set(outfile_by_route.values()))
        == len(list_visible_names(target))
        == len(routes)
    )
    assert read_lines(target / "outfile=r_01056_1.csv.gz") == ["route,dir", "01056,1"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, target):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    route = when(col("id") % 1000 == 0, "quiet").otherwise("busy")
    result_df = write_partitioned(
        spark.range(0, 50_000, 1, 8).withColumn("route", route),
        target,
        "{route}.csv.gz",
    )
    assert len(list_visible_names(target / "outfile=busy.csv.gz")) > 2
    assert collect_sorted_rows(
        result_df.groupBy("route").agg(count_distinct("id"))
    ) == [("busy", 49_950), ("quiet", 50)]
