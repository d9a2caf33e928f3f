"""Write deduplicated, downsampled or sampled copies of the archive to ``out_dir`` or a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import journeys
from fleetwake.operators.requests import Day
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.plans import housekeeping
from fleetwake.queries.sql_terms import EVENT_CTES
from fleetwake.sinks.tables import write_table
from fleetwake.sources.tables import read_archive
from fleetwake.workspace import resolve_output_folder


def dedupe_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated events and report how many times each was delivered."""
    return housekeeping.dedupe_events(
        read_archive(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


DEDUPE_EVENTS_SQL = f"""{EVENT_CTES}
SELECT oper, veh, event_type, tst, first(uuid ORDER BY received_at NULLS LAST, uuid NULLS LAST) AS uuid,
    min(received_at) AS received_at, count(*) AS copies, count(DISTINCT uuid) AS distinct_uuids
FROM vehicle_rows WHERE event_type IS NOT NULL GROUP BY oper, veh, event_type, tst"""


def thin_old_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: Day = "2024-10-26",
) -> DataFrame:
    """Write the archive with old positions downsampled to one per vehicle per minute, and return daily row counts."""
    path = f"{resolve_output_folder(spark, out_dir)}/events"
    return housekeeping.downsample_old_positions(
        read_archive(spark, data_dir), before, path
    )


THIN_OLD_POSITIONS_SQL = f"""{EVENT_CTES},
marked AS (
    SELECT oday, event_type,
        row_number() OVER (PARTITION BY oday, oper, veh, event_type, date_trunc('minute', tst) ORDER BY tst) = 1
        OR NOT coalesce(event_type = 'VP' AND oday < DATE '2024-10-26', false)
        OR oper IS NULL OR veh IS NULL OR tst IS NULL AS stays
    FROM events)
SELECT oday, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (stays AND event_type = 'VP') AS vp_after
FROM marked GROUP BY oday"""


def sample_journeys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows for a deterministic 10% sample of each route's journeys, and return the sampled journeys."""
    raw_df = read_archive(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    sampled_df = write_table(
        journeys.sample_journeys_by_route(cast_datetime_columns(raw_df)),
        f"{folder}/journeys",
    )
    write_table(journeys.filter_by_journeys(raw_df, sampled_df), f"{folder}/events")
    return sampled_df
