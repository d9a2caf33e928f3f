"""Upsert messages into an archive that keeps the latest delivery for each message ID."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, substring, when

from fleetwake.files import Folder, literal_path
from fleetwake.functions.times import millis_to_timestamp
from fleetwake.operators.joins import split_by_candidate_keys
from fleetwake.operators.ranking import first_per_key
from fleetwake.plans.selection import DumpSelection
from fleetwake.schema import RAW_COLUMNS, raw_schema
from fleetwake.sinks.batches import BatchFolder
from fleetwake.sinks.keyed import KeyedTable
from fleetwake.workspace import cached, written_for_now

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"

_SEED = "initial archive"


class MessageArchive:
    """An existing folder with a ``messages`` table and a ``set_aside`` table that quarantines rows without an ID.

    In addition to the 44 raw columns, each message has an ``action``: its change type relative to the initial archive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path).require()
        self._messages = KeyedTable(spark, self._folder.path("messages"), ["uuid"])
        self._messages.create(raw_schema().add("action", "string"))
        self._set_aside = BatchFolder(spark, self._folder.create("set_aside"))

    def seed(self, raw_df: DataFrame) -> None:
        """Seed the archive with existing events, unless it is already initialized."""
        self._put_aside(raw_df.withColumn("csv_name", lit(_SEED)), [_SEED])
        if self._messages.is_unwritten():
            self._messages.upsert(
                get_latest_deliveries(raw_df).withColumn("action", lit(UNCHANGED))
            )

    def merge(self, dumps: DumpSelection) -> int:
        """Upsert new dumps one file date at a time, and return the number of dumps merged.

        Dates can be merged in any order. Existing messages are looked up once per batch of dumps, and each
        date is then committed separately. If there are no new dumps, neither dumps nor messages are read.
        """
        merged_names = self._messages.sources()
        pending = [
            dump for dump in dumps.available() if dump.csv_name not in merged_names
        ]
        for batch in dumps.in_batches(pending):
            with (
                cached(dumps.store.rows(batch)) as incoming_df,
                written_for_now(
                    self._standing(incoming_df), self._folder
                ) as existing_df,
                written_for_now(
                    _select_upsert_rows(incoming_df, existing_df),
                    self._folder,
                    "file_date",
                    rebalance=False,
                ) as upserts_df,
            ):
                self._put_aside(incoming_df, [dump.csv_name for dump in batch])
                for date, daily_dumps in groupby(
                    batch, key=lambda dump: dump.date_hour_str[:10]
                ):
                    names = [dump.csv_name for dump in daily_dumps]
                    self._messages.upsert(
                        upserts_df.filter(col("file_date") == date), sources=names
                    )
        return len(pending)

    def messages(self) -> DataFrame:
        return self._messages.read()

    def set_aside(self) -> DataFrame:
        schema = raw_schema().add("csv_name", "string")
        return self._folder.spark.read.schema(schema).parquet(
            literal_path(self._set_aside.folder.uri)
        )

    def _standing(self, rows: DataFrame) -> DataFrame:
        """Look up the action and sort key of stored messages matching ``rows``, reading only the required columns."""
        existing_df = self._messages.lookup(rows.select("uuid").dropna(), many=True)
        return existing_df.select(
            "uuid",
            "action",
            _delivery_sort_key(col("action") == UNCHANGED).alias("held"),
        )

    def _put_aside(self, rows: DataFrame, csv_names: Sequence[str]) -> None:
        if new_names := self._set_aside.unseen(csv_names):
            with self._set_aside.batch(new_names) as path:
                rows.filter(
                    col("uuid").isNull() & col("csv_name").isin(new_names)
                ).write.parquet(path)


def get_latest_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the last received row for each message ID, breaking ties by highest ``version``, then ``dl``."""
    keyed_df = raw_df.dropna(subset="uuid").select(*RAW_COLUMNS)
    candidates_df, unique_df = split_by_candidate_keys(
        keyed_df, keyed_df, ["uuid"], repeated=True
    )
    return unique_df.unionByName(
        first_per_key(candidates_df, ["uuid"], [_delivery_sort_key(lit(False)).desc()])
    )


def _select_upsert_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Select, per file date, the deliveries that supersede both the stored row and those from earlier dates.

    New messages with a single delivery need no comparison, so only potential duplicates are shuffled.
    Rows are deduplicated per message and date before dates are compared, which keeps window partitions small.
    """
    file_date = substring("csv_name", -len("yyyy-MM-dd-HH.csv"), len("yyyy-MM-dd"))
    incoming_df = rows.dropna(subset="uuid").select(
        *RAW_COLUMNS, file_date.alias("file_date")
    )
    candidates_df, unique_df = split_by_candidate_keys(
        incoming_df,
        incoming_df.select("uuid").union(existing_df.select("uuid")),
        ["uuid"],
        repeated=True,
    )
    sort_key = _delivery_sort_key(lit(False))
    window = Window.partitionBy("uuid").orderBy("file_date")
    max_prior_key = greatest(
        "held", F.max(sort_key).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    action = when(col("action") != INSERTED, UPDATED).otherwise(INSERTED)
    return (
        first_per_key(candidates_df, ["uuid", "file_date"], [sort_key.desc()])
        .join(existing_df, "uuid", "left")
        .withColumn("best", max_prior_key)
        .filter(col("best").isNull() | (sort_key > col("best")))
        .select(*RAW_COLUMNS, action.alias("action"), "file_date")
        .unionByName(unique_df.withColumn("action", lit(INSERTED)))
    )


def _delivery_sort_key(from_initial_archive: Column) -> Column:
    """Build the sort key that orders a message's deliveries. Nulls sort lowest."""
    received_at = millis_to_timestamp("received_at").alias("received_at")
    return struct(received_at, from_initial_archive.alias("initial"), "version", "dl")
