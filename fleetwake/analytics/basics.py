"""Shared definitions and helpers for the analytics modules.

vehicle
    Identified by operator and vehicle number. Vehicle numbers are not unique across operators.
journey
    One vehicle running one planned trip (operating day, route, direction and start time).
fix
    A vehicle's GPS position at a timestamp, from position (VP) messages with valid coordinates.
reading
    A sensor value at a timestamp within a journey, from its position messages.
visit
    A journey's time at a stop, from its earliest arrival (ARS) to its latest departure (PDE).
hop
    The segment between two consecutive visits.

Messages can be duplicated or arrive out of order, so each term is defined by a min or max aggregate. This makes
results independent of duplicates and row order, and lets Spark partially aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, shiftleft, struct, when

from fleetwake.functions.geo import distance_m, has_valid_coordinates
from fleetwake.functions.times import HOUR_S, seconds_between, time_bucket, utc_date
from fleetwake.operators.sequences import next_non_null, ordered_scan
from fleetwake.operators.transforms import require_keys
from fleetwake.schema import JOURNEY_KEYS

MAX_SPEED_M_S = 60
MAX_RIDE_S = 7200
MAX_DWELL_S = 1800


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def filter_timestamped_events(
    events: DataFrame, keys: Sequence[str] = JOURNEY_KEYS
) -> DataFrame:
    """Keep rows that have a timestamp and a value for every key column (the journey keys by default)."""
    return require_keys(events, [*keys, "tst"])


def is_within_operating_day() -> Column:
    """Check that the timestamp's UTC date is the operating day or the day after, as expected of a working clock."""
    return datediff(utc_date("tst"), "oday").between(0, 1)


def filter_within_operating_day(events: DataFrame) -> DataFrame:
    """Drop rows whose timestamp is inconsistent with their operating day, which indicates a faulty clock."""
    return events.filter(is_within_operating_day())


def gps_fix_agg() -> Column:
    """Aggregate the rows of one timestamp into a GPS fix: a struct of ``tst``, ``lat`` and ``long``."""
    return F.min(
        when(
            is_event_type("VP") & has_valid_coordinates(), struct("tst", "lat", "long")
        )
    )


def fixes(events: DataFrame, keys: Sequence[str] = JOURNEY_KEYS) -> DataFrame:
    """Return one ``fix`` per key and ``tst``, resolving conflicts by lowest latitude, then lowest longitude."""
    positions = filter_timestamped_events(events, keys).filter(
        is_event_type("VP") & has_valid_coordinates()
    )
    return positions.groupBy("tst", *keys).agg(
        F.min(struct("tst", "lat", "long")).alias("fix")
    )


def implied_speed(from_fix: str, to_fix: str) -> Column:
    """Compute the speed in metres per second from one fix to a later one."""
    return distance_m(from_fix, to_fix) / seconds_between(
        f"{from_fix}.tst", f"{to_fix}.tst"
    )


def step_m(from_fix: str, to_fix: str, max_gap_s: float | None = None) -> Column:
    """Compute the distance between two fixes, or 0 for a null fix, an implausible speed or a gap over ``max_gap_s``."""
    is_plausible = implied_speed(from_fix, to_fix) <= MAX_SPEED_M_S
    if max_gap_s is not None:
        is_plausible &= seconds_between(f"{from_fix}.tst", f"{to_fix}.tst") <= max_gap_s
    return when(is_plausible, distance_m(from_fix, to_fix)).otherwise(0.0)


def readings(events: DataFrame, column: str) -> DataFrame:
    """Return the maximum value of ``column`` per journey and ``tst``."""
    valid_events = require_keys(
        filter_timestamped_events(events).filter(is_event_type("VP")), [column]
    )
    return valid_events.groupBy(*JOURNEY_KEYS, "tst").agg(F.max(column).alias(column))


def event_timestamp(event_type: str) -> Column:
    return when(is_event_type(event_type), col("tst"))


def visits(events: DataFrame, with_doors: bool = False) -> DataFrame:
    """Return one row per journey and stop, with ``arrival``, ``departure`` or both, and ``dwell_s`` between them."""
    time_aggs = {"arrival": (F.min, "ARS"), "departure": (F.max, "PDE")}
    if with_doors:
        time_aggs |= {"doors_opened": (F.min, "DOO"), "doors_closed": (F.max, "DOC")}
    return (
        filter_timestamped_events(events, [*JOURNEY_KEYS, "stop"])
        .filter(is_event_type(*(event_type for _, event_type in time_aggs.values())))
        .groupBy(*JOURNEY_KEYS, "stop")
        .agg(
            *(
                agg_fn(event_timestamp(event_type)).alias(name)
                for name, (agg_fn, event_type) in time_aggs.items()
            )
        )
        .filter(coalesce("arrival", "departure").isNotNull())
        .withColumn("dwell_s", seconds_between("arrival", "departure"))
    )


def dwells(events: DataFrame) -> DataFrame:
    """Return the visits with a dwell time between 0 and ``MAX_DWELL_S``."""
    return visits(events).filter(col("dwell_s").between(0, MAX_DWELL_S))


def hops(events: DataFrame) -> DataFrame:
    """Return each journey's segments between consecutive visits that have both an arrival and a departure."""
    complete_visits = visits(events).filter(col("dwell_s").isNotNull())
    next_visit = next_non_null(struct("stop", "arrival"))
    return (
        ordered_scan(
            complete_visits,
            JOURNEY_KEYS,
            ["arrival", "stop"],
            time_bucket("arrival", HOUR_S),
            onward=next_visit,
        )
        .select(
            *JOURNEY_KEYS,
            col("stop").alias("from_stop"),
            col("onward.stop").alias("to_stop"),
            "departure",
            seconds_between("departure", "onward.arrival").alias("run_s"),
        )
        .filter((col("run_s") > 0) & (col("run_s") <= MAX_RIDE_S))
    )


def vehicle_id() -> Column:
    """Pack the operator and vehicle number into one bigint for distinct counts; null if either is null."""
    return shiftleft(col("oper").cast("bigint"), 32).bitwiseOR(
        col("veh").cast("bigint").bitwiseAND(0xFFFFFFFF)
    )
