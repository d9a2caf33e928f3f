"""Load dumps into a typed table partitioned by operating day, and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from fleetwake.files import Folder, literal_path
from fleetwake.operators.requests import Day, parse_day
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.plans.selection import DumpSelection
from fleetwake.schema import RAW_COLUMNS, event_schema
from fleetwake.sinks.batches import BatchFolder
from fleetwake.sources.dumps import parse_lines

LOADED = "loaded"
EVENTS_TABLE = "table=events"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, cast datetime columns and add a validation ``verdict``. Only rejected lines keep their raw text.

    Lines with the wrong field count are rejected because their values may be in the wrong columns. An invalid
    value in any field other than the operating day or direction becomes null without rejecting the line.
    """
    verdict = (
        when(col("fields") != len(RAW_COLUMNS), "wrong_field_count")
        .when(col("oday").isNull(), "missing_oday")
        .when(col("dir").isNull(), "missing_dir")
        .otherwise(LOADED)
    )
    parsed_df = cast_datetime_columns(
        parse_lines(lines.select("csv_name", "line_text"), count_as="fields")
    )
    parsed_df = parsed_df.withColumn("verdict", verdict).drop("fields")
    return parsed_df.withColumn(
        "line_text", when(col("verdict") != LOADED, col("line_text"))
    )


class EventWarehouse(BatchFolder):
    """An existing folder with the Parquet tables ``table=events``, split by ``oday``, and ``table=quarantine``."""

    def load(self, dumps: DumpSelection) -> int:
        """Incrementally load new dumps and return how many were loaded.

        A single write populates both tables, so each line is read once and both are updated in the same commit.
        """
        dumps_by_name = {dump.csv_name: dump for dump in dumps.available()}
        pending_names = self.unseen(dumps_by_name)
        is_loaded = col("verdict") == LOADED
        partition_cols = {
            "table": when(is_loaded, "events").otherwise("quarantine"),
            "oday": when(is_loaded, col("oday")),
        }
        for batch in dumps.in_batches([dumps_by_name[name] for name in pending_names]):
            validated_df = validate_lines(dumps.store.lines(batch)).withColumns(
                partition_cols
            )
            with self.batch(
                [dump.csv_name for dump in batch], days=(days := [])
            ) as path:
                validated_df.hint("rebalance", *partition_cols).write.partitionBy(
                    *partition_cols
                ).parquet(path)
                days += _list_partition_days(Folder(self.folder.spark, path))
        return len(pending_names)

    def events(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return the loaded events. If ``days`` is given, list and read only those partitions, which must exist."""
        subdirs = (
            [""] if days is None else [f"{EVENTS_TABLE}/oday={day}" for day in days]
        )
        return (
            self._read(subdirs)
            .filter(col("table") == "events")
            .select(*RAW_COLUMNS, "csv_name")
        )

    def days_held(self, first_day: Day, last_day: Day) -> list[str]:
        return [
            day
            for day in _list_partition_days(self.folder)
            if str(parse_day(first_day)) <= day <= str(parse_day(last_day))
        ]

    def days_loaded(self, after_batch: int = 0) -> list[str]:
        """Return the operating days that received rows after the first ``after_batch`` batches."""
        return sorted(
            {
                day
                for metadata in self.notes()[after_batch:]
                for day in metadata.get("days", ())
            }
        )

    def quarantine(self) -> DataFrame:
        return (
            self._read()
            .filter(col("table") == "quarantine")
            .select("csv_name", "verdict", "line_text")
        )

    def verdict_counts(self) -> DataFrame:
        """Count lines by dump and verdict across both tables."""
        return (
            self._read()
            .groupBy("csv_name", "verdict")
            .agg(count("*").alias("line_count"))
        )

    def _read(self, subdirs: Sequence[str] = ("",)) -> DataFrame:
        schema = event_schema()
        for name in ("csv_name", "verdict", "line_text", "table"):
            schema.add(name, "string")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(
            *(literal_path(self.folder.path(name)) for name in subdirs)
        )


def _list_partition_days(warehouse: Folder) -> list[str]:
    return [name.removeprefix("oday=") for name in warehouse.names(EVENTS_TABLE)]
