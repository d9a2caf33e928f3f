"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, desc

from fleetwake import workspace
from fleetwake.operators.dump_reports import summarize_parse_problems
from fleetwake.operators.extract import EXTRACT_COLUMNS, WHOLE_ARCHIVE, extract_lines
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.operators.ranking import first_per_key
from fleetwake.plans.load import validate_lines
from fleetwake.queries import exports, journeys, models, quality, service, stops
from fleetwake.sources.dumps import DumpFile, scan_lines, scan_raw
from fleetwake.sources.tables import Tables
from tests.support import make_message, upload_dump


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {"spark.sql.adaptive.enabled": False, "spark.sql.maxMetadataStringLength": 5000}
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_extract_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, plan_of, sample_dir
):
    plan = plan_of(exports.archive_extract(spark, sample_dir))
    assert plan.partition("ReadSchema: ")[2].count(":") == len(EXTRACT_COLUMNS)
    assert "In(route, [1056,1059])" in plan and "In(event_type, " in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_lines_are_prefiltered_by_route_and_parsed_once_in_jvm(spark, plan_of, store):
    plan = plan_of(
        extract_lines(
            spark.read.text(str(upload_dump(store, "dump", make_message()))).toDF(
                "line_text"
            )
        )
    )
    assert plan.count("array_join") == 1
    assert "Contains(value" in plan.partition("array_join")[2]
    assert "Exchange" not in plan and "Python" not in plan


def test_date_range_filter_is_pushed_down_to_scan(spark, plan_of, sample_dir):
    report_df = service.route_punctuality(
        spark, Tables(sample_dir, first_day="2024-10-23", last_day="2024-10-24")
    )
    pushed_filters = plan_of(report_df).partition("PushedFilters: ")[2]
    assert (
        "GreaterThanOrEqual(oday,1.7296416E12)" in pushed_filters
        and "LessThan(oday,1.7298144E12)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.frozen_positions,
        quality.vehicle_sensor_health,
        journeys.peak_vehicles_in_service,
        journeys.standstill_episodes,
        service.link_run_times,
        stops.door_open_spells,
    ],
)
def test_chunked_windows_scan_once_and_avoid_single_partition(
    spark, plan_of, sample_dir, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        keyword in plan
        for keyword in (
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
            "Python",
            "headsign",
        )
    )


def test_wide_plan_codegen_stays_within_jit_method_size_limit(
    spark, configure, capsys, sample_dir, store
):
    configure({"spark.sql.adaptive.enabled": False})
    path = str(upload_dump(store, "2024-10-29-00", make_message()))
    lines_df = scan_lines(spark, [DumpFile("vp_2024-10-29-00.csv", path)])
    dump_dfs = [
        scan_raw(spark, path),
        extract_lines(lines_df, WHOLE_ARCHIVE),
        validate_lines(lines_df),
        summarize_parse_problems(lines_df),
    ]
    for df in [*dump_dfs, models.smooth_tracks(spark, sample_dir)]:
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            <= 8000
        )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(first_per_key(spark.range(100), [col("id") % 2], [desc("id")]))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_broadcasts_only_tables_within_row_limit(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for max_rows, expected in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expected


@pytest.mark.parametrize("value", ["repeat('ä', 500)", "array(repeat('ä', 500))"])
def test_broadcasts_only_tables_within_byte_limit(spark, configure, plan_of, value):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    wide_df = spark.range(3).selectExpr("id", f"IF(id > 0, {value}, NULL) AS value")
    for max_bytes, expected in ((2100, True), (2000, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(wide_df, max_bytes=max_bytes), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expected


def test_join_group_aggregates_splits_skewed_partition(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "IF(id % 50 = 0, id, -1) AS key"
    )
    result = (
        join_group_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .max("id")
    )
    assert min(result.collect()) == (-1, 49_000, 49_999)
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_collect_listing_raises_instead_of_truncating(spark):
    assert len(workspace.collect_listing(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 4"):
        workspace.collect_listing(spark.range(5), max_rows=4)


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in files
    )
