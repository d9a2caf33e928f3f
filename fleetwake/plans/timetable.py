"""Publish the service actually operated as a timetable, for journey planners and accessibility studies.

A timetable is a folder with three CSV outputs, which use GTFS column names where available:

``stops``
    One row per stop served, with its coordinates.
``trips``
    One row per journey that served at least two stops. Its ID is a hash of the journey key, so it is stable across runs.
``stop_times``
    One row per stop call. Times are measured from local noon minus 12 hours on the operating day, so they stay
    continuous past midnight and across daylight saving time transitions.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    greatest,
    left,
    lit,
    sha2,
    to_json,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from fleetwake.analytics.basics import (
    is_event_type,
    filter_within_operating_day,
    visits,
)
from fleetwake.files import Folder, WorkFolder
from fleetwake.functions.geo import has_valid_coordinates
from fleetwake.functions.times import HOUR_S, time_bucket, utc_timestamp_from_date
from fleetwake.functions.values import floor_div
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.quantiles import compute_medians
from fleetwake.operators.sequences import (
    max_before,
    group_sum,
    ordered_scan,
    row_number,
)
from fleetwake.schema import JOURNEY_KEYS, LOCAL_ZONE
from fleetwake.sinks.delimited import read_csv, write_csv
from fleetwake.workspace import materialize

_SCHEMAS = {
    "stops": "stop_id int, stop_lat double, stop_lon double",
    "trips": "trip_id string, service_date string, route_id string, dir int, start string, oper int, veh int",
    "stop_times": "trip_id string, arrival_time string, departure_time string, stop_id int, stop_sequence int",
}
_NOON_S = 12 * HOUR_S


class Timetable(NamedTuple):
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame

    def check(self) -> None:
        """Check referential integrity: stop and trip IDs must be unique, non-null and match those in ``stop_times``."""
        for key, parent_df in (("stop_id", self.stops), ("trip_id", self.trips)):
            references_df = self.stop_times.selectExpr(key, "0 AS rows", "1 AS calls")
            keys_df = parent_df.selectExpr(key, "1 AS rows", "0 AS calls").union(
                references_df
            )
            totals_df = keys_df.groupBy(key).agg(
                F.sum("rows").alias("rows"), F.sum("calls").alias("calls")
            )
            if violation := totals_df.filter(
                f"rows != 1 OR calls = 0 OR {key} IS NULL"
            ).first():
                raise ValueError(
                    f"{key} {violation[key]} is listed {violation.rows} times and has {violation.calls} stop times"
                )

    def calls(self) -> DataFrame:
        """Return the stop times joined with their journey keys and stop coordinates."""
        trips_df = self.trips.withColumns(
            {"oday": col("service_date").cast("date"), "route": col("route_id")}
        )
        return (
            self.stop_times.join(trips_df, "trip_id")
            .join(broadcast_if_small(self.stops), "stop_id")
            .withColumnsRenamed({"stop_id": "stop", "stop_lon": "stop_long"})
            .select(
                *JOURNEY_KEYS,
                "stop_sequence",
                "stop",
                "arrival_time",
                "departure_time",
                "stop_lat",
                "stop_long",
            )
        )


def build_observed_timetable(events: DataFrame, zone: str = LOCAL_ZONE) -> Timetable:
    """Build a timetable from arrival and departure events whose timestamps fall within their operating day.

    A stop's location is the median of its events' distinct coordinates; stops without valid coordinates are dropped.
    If only the arrival or the departure is known, it is used for both. Times are truncated to seconds and clamped
    to be non-decreasing within a trip.
    """
    stop_events_df = filter_within_operating_day(events).filter(
        is_event_type("ARS", "PDE") & col("stop").isNotNull()
    )
    coords_df = (
        stop_events_df.filter(has_valid_coordinates())
        .select("stop", "lat", "long")
        .distinct()
    )
    stops_df = materialize(
        compute_medians(
            coords_df, ["stop"], {"stop_lat": "lat", "stop_lon": "long"}, step=1e-5
        ),
        "stops",
    )

    time_cols = {
        "arrival": coalesce("arrival", "departure"),
        "departure": coalesce("departure", "arrival"),
    }
    visits_df = (
        visits(stop_events_df)
        .join(broadcast_if_small(stops_df.select("stop")), "stop", "left_semi")
        .withColumns(time_cols)
    )
    window_aggs = {
        "number": row_number(),
        "calls": group_sum(lit(1)),
        "so_far": max_before(greatest(*time_cols)),
    }
    calls_df = ordered_scan(
        visits_df.drop("dwell_s"),
        JOURNEY_KEYS,
        ["arrival", "stop"],
        time_bucket("arrival", HOUR_S),
        **window_aggs,
    )
    calls_df = materialize(
        calls_df.filter("calls >= 2").withColumn("trip_id", _trip_id()), "calls"
    )

    arrival, departure = (
        _format_service_time(greatest("so_far", "arrival", time_col), zone)
        for time_col in time_cols
    )
    tables = (
        stops_df.join(calls_df.select("stop").distinct(), "stop").select(
            "stop", "stop_lat", "stop_lon"
        ),
        calls_df.filter("number = 1").select(
            "trip_id", col("oday").cast("string"), *JOURNEY_KEYS[1:]
        ),
        calls_df.select(
            "trip_id", arrival, departure, "stop", col("number").cast("int")
        ),
    )
    column_names = (
        [column.split()[0] for column in schema.split(",")]
        for schema in _SCHEMAS.values()
    )
    return Timetable(
        *(table.toDF(*names) for table, names in zip(tables, column_names))
    )


def publish_timetable(
    events: DataFrame, path: str, zone: str = LOCAL_ZONE
) -> Timetable:
    """Write the result of :func:`build_observed_timetable` to the new folder ``path`` and read it back.

    The files are staged, checked for referential integrity and published with a single rename, so readers never
    see a partial timetable.
    """
    spark, (parent_uri, name) = events.sparkSession, posixpath.split(
        Folder(events.sparkSession, path).uri
    )
    if (parent := Folder(spark, parent_uri).require()).exists(name):
        raise FileExistsError(parent.path(name))
    staging = WorkFolder(parent)
    try:
        for table_name, df in zip(_SCHEMAS, build_observed_timetable(events, zone)):
            write_csv(df, staging.path(f"timetable/{table_name}"))
        read_timetable(spark, staging.path("timetable")).check()
        parent.move(f"{staging.name}/timetable", name)
    finally:
        staging.remove()
    return read_timetable(spark, path)


def read_timetable(spark: SparkSession, path: str) -> Timetable:
    return Timetable(
        *(
            read_csv(spark, f"{path}/{name}", schema, null_marker=None)
            for name, schema in _SCHEMAS.items()
        )
    )


def _trip_id() -> Column:
    return left(
        sha2(to_json(array(*(col(name).cast("string") for name in JOURNEY_KEYS))), 256),
        lit(32),
    )


def _format_service_time(timestamp: Column, zone: str) -> Column:
    """Format a timestamp as ``HH:mm:ss`` since the operating day's local noon minus 12 hours, negative if earlier."""
    noon = to_utc_timestamp(utc_timestamp_from_date("oday", lit(_NOON_S)), zone)
    elapsed = time_bucket(timestamp, 1) - unix_seconds(noon) + _NOON_S
    sign = when(elapsed < 0, "-").otherwise("")
    seconds = F.abs(elapsed)
    hours = floor_div(seconds, HOUR_S)
    minutes = floor_div(seconds, 60) % 60
    return format_string("%s%02d:%02d:%02d", sign, hours, minutes, seconds % 60)
