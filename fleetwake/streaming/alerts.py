"""Alerts for journeys that fall behind schedule."""

from __future__ import annotations

import posixpath
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, regexp_extract, when
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.analytics.basics import is_event_type, filter_timestamped_events
from fleetwake.functions.times import format_date
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.sequences import scan_by_time, next_non_null, previous_non_null
from fleetwake.schema import JOURNEY_KEYS
from fleetwake.sinks.split import PartitionedTable
from fleetwake.streaming.common import for_each_batch
from fleetwake.workspace import cached

_SCHEMA = (
    "oday date, route string, dir int, start string, oper int, veh int, "
    "opened_at timestamp, closed_at timestamp, readings bigint, worst_dl int"
)
_READINGS = "oday date, route string, dir int, start string, oper int, veh int, tst timestamp, dl int, wave string"

# A partition of the readings table is compacted into one file once it exceeds this many files.
_MAX_FILES = 16


def detect_delay_alerts(
    readings: DataFrame, open_at_dl: int = -180, close_at_dl: int = -120
) -> DataFrame:
    """Detect delay alerts per journey. An alert opens at ``dl <= open_at_dl`` and closes at ``dl >= close_at_dl``.

    The thresholds provide hysteresis: a reading between them keeps the state set by the last
    reading outside that range.
    """
    alert_state = when(col("dl") <= open_at_dl, True).when(
        col("dl") >= close_at_dl, False
    )
    return (
        scan_by_time(
            readings,
            JOURNEY_KEYS,
            was_open=previous_non_null(alert_state),
            closed_at=next_non_null(when(~alert_state, col("tst"))),
        )
        .filter(coalesce(alert_state, "was_open"))
        .groupBy(*JOURNEY_KEYS, "closed_at")
        .agg(
            F.min("tst").alias("opened_at"),
            count("*").alias("readings"),
            F.min("dl").alias("worst_dl"),
        )
        .select(*JOURNEY_KEYS, "opened_at", "closed_at", "readings", "worst_dl")
    )


def open_alert_table(spark: SparkSession, target_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{target_dir}/alerts", _SCHEMA, "oday")


def stream_delay_alerts(
    events: DataFrame, target_dir: str, open_at_dl: int = -180, close_at_dl: int = -120
) -> DataStreamWriter:
    """Incrementally update the alert table.

    A late reading can split, merge or cancel much older alerts, so readings are stored and each micro-batch
    recomputes alerts for the affected journeys only. Readings are partitioned by ``wave`` (operating day and
    journey start hour), so a live batch reads only the few partitions with active journeys.
    """
    alerts = open_alert_table(events.sparkSession, target_dir)
    history = PartitionedTable(
        events.sparkSession, f"{target_dir}/readings", _READINGS, "wave"
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= alerts.progress:
            return
        with cached(_deduplicate_readings(batch_df)) as new_readings:
            partitions = history.values_in(new_readings)
            affected_journeys = broadcast_if_small(
                new_readings.select(*JOURNEY_KEYS).distinct()
            )
            if batch_id > history.progress:
                _append_history(history, new_readings, partitions, batch_id)
            readings = _deduplicate_readings(
                history.read(partitions).join(
                    affected_journeys, list(JOURNEY_KEYS), "left_semi"
                )
            )
            days = sorted({partition.partition("_")[0] for partition in partitions})
            unaffected_alerts = alerts.read(days).join(
                affected_journeys, list(JOURNEY_KEYS), "left_anti"
            )
            alerts.write(
                detect_delay_alerts(readings, open_at_dl, close_at_dl).unionByName(
                    unaffected_alerts
                ),
                days,
                batch_id,
            )

    partition_col = concat_ws(
        "_", format_date("oday"), regexp_extract("start", "^[0-9]{0,2}", 0)
    ).alias("wave")
    delays = (
        filter_timestamped_events(events, [*JOURNEY_KEYS, "dl"])
        .filter(is_event_type("VP"))
        .select(*JOURNEY_KEYS, "tst", "dl", partition_col)
    )
    return for_each_batch(delays, target_dir, update_alerts)


def _append_history(
    history: PartitionedTable,
    new_readings: DataFrame,
    partitions: list[str],
    batch_id: int,
) -> None:
    file_counts = Counter(
        posixpath.dirname(file).partition("=")[2] for file in history.files(partitions)
    )
    partitions_to_compact = [
        partition for partition in partitions if file_counts[partition] > _MAX_FILES
    ]
    history.write(
        new_readings.unionByName(history.read(partitions_to_compact)),
        partitions_to_compact,
        batch_id,
    )


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*JOURNEY_KEYS, "tst", "wave").agg(F.max("dl").alias("dl"))
