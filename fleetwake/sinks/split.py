"""A plain Parquet table partitioned by one column, with partition-level updates."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetwake.files import Folder, literal_path
from fleetwake.sinks.batches import BatchFolder
from fleetwake.workspace import collect_listing


class PartitionedTable(BatchFolder):
    """A partitioned table. Partition values must be non-null dates or strings that need no path escaping.

    Files written earlier in the same run are deleted when replaced, so long-running streams do not accumulate them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ) -> None:
        super().__init__(spark, Folder(spark, path).create())
        self._schema = StructType.fromDDL(schema)
        self._column = partition_column
        self._part_name = f"part-{uuid.uuid4().hex}"

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as sorted strings."""
        return sorted(
            value
            for (value,) in collect_listing(
                df.select(col(self._column).cast("string")).distinct()
            )
        )

    def files(self, partition_values: Iterable[str]) -> list[str]:
        return self.folder.entries(
            [f"{self._column}={value}" for value in partition_values]
        )

    def read(self, partition_values: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others."""
        paths = (
            [self.folder.uri]
            if partition_values is None
            else map(self.folder.path, self.files(partition_values))
        )
        reader = self.folder.spark.read.schema(self._schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(*map(literal_path, paths)).select(self._schema.names)

    def write(
        self, df: DataFrame, replacing: Sequence[str] = (), progress: int | None = None
    ) -> None:
        """Write ``df``, overwriting the partitions in ``replacing``, and record ``progress`` in the same commit."""
        progress = self.progress if progress is None else progress
        with self.batch(replaces=self.files(replacing), progress=progress) as path:
            writer = (
                df.to(self._schema)
                .hint("rebalance", self._column)
                .write.partitionBy(self._column)
            )
            writer.option("mapreduce.output.basename", self._part_name).parquet(path)

    @property
    def progress(self) -> int:
        """The last committed source offset, such as a streaming batch ID, or -1 if there is none."""
        return self.last_note.get("progress", -1)

    def _is_disposable(self, files: list[str]) -> bool:
        return all(
            posixpath.basename(file).startswith(self._part_name) for file in files
        )
