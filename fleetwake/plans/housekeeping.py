"""Jobs that write a deduplicated or downsampled copy of the archive. Retained rows are not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    xxhash64,
)

from fleetwake.functions.times import millis_to_date, millis_to_timestamp, time_bucket
from fleetwake.functions.values import holds, nulls_last_sort_key
from fleetwake.operators.ranking import first_per_key
from fleetwake.operators.requests import Day, day_literal
from fleetwake.operators.transforms import has_valid_values
from fleetwake.schema import VEHICLE_KEYS
from fleetwake.sinks.tables import write_table


def dedupe_events(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first delivery whether or not the duplicates share a message ID.

    The event key is the vehicle, event type and timestamp. Writes the tables ``events`` and ``set_aside``
    (rows with a missing or invalid key), and returns each event's number of copies and distinct message IDs.
    """
    has_valid_key = has_valid_values(raw_df, [*VEHICLE_KEYS, "event_type", "tst"])
    valid_df = raw_df.filter(has_valid_key)
    event_keys = [*VEHICLE_KEYS, "event_type", millis_to_timestamp("tst").alias("tst")]
    delivery_order = [
        *nulls_last_sort_key("received_at", millis_to_timestamp("received_at")),
        *nulls_last_sort_key("uuid"),
    ]

    # Break remaining ties with a row hash so that the result does not depend on input order.
    write_table(
        first_per_key(
            valid_df, event_keys, [*delivery_order, xxhash64(*raw_df.columns)]
        ),
        f"{out_dir}/events",
    )
    write_table(raw_df.filter(~has_valid_key), f"{out_dir}/set_aside")

    # Counting distinct IDs requires a second shuffle, so it is done separately from the wide rows.
    counts_df = valid_df.groupBy(*event_keys).agg(
        F.min(struct(*delivery_order)).alias("first"),
        count("*").alias("copies"),
        count_distinct("uuid").alias("distinct_uuids"),
    )
    return counts_df.select(
        *VEHICLE_KEYS,
        "event_type",
        "tst",
        "first.uuid",
        "first.received_at",
        "copies",
        "distinct_uuids",
    )


def downsample_old_positions(
    raw_df: DataFrame, cutoff_day: Day, path: str, interval_s: int = 60
) -> DataFrame:
    """Keep only each vehicle's first position per ``interval_s`` seconds for operating days before ``cutoff_day``.

    All other rows are retained. Writes a table partitioned by ``operating_day``, the date of ``oday``, and
    returns each day's row counts before and after.
    """
    dated_df = raw_df.withColumn("operating_day", millis_to_date("oday"))
    is_position = col("event_type") == "VP"
    should_downsample = holds(
        is_position
        & has_valid_values(raw_df, [*VEHICLE_KEYS, "tst"])
        & (col("operating_day") < day_literal(cutoff_day))
    )
    bucket = time_bucket(millis_to_timestamp("tst"), interval_s)
    downsampled_df = first_per_key(
        dated_df.filter(should_downsample),
        [bucket, "operating_day", *VEHICLE_KEYS],
        ["tst"],
    )
    written_df = write_table(
        dated_df.filter(~should_downsample).union(downsampled_df),
        path,
        split_by="operating_day",
    )

    def tag_rows(df: DataFrame, is_after: bool) -> DataFrame:
        return df.select(
            col("operating_day").alias("oday"),
            "event_type",
            lit(is_after).alias("after"),
        )

    return (
        tag_rows(dated_df, False)
        .union(tag_rows(written_df, True))
        .groupBy("oday")
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
            count_if(col("after") & is_position).alias("vp_after"),
        )
    )
