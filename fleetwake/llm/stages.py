"""Stage checkpointing and resource cleanup for long-running, resumable jobs."""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake.files import Folder, WorkFolder, literal_path
from fleetwake.sinks.batches import CommitLog
from fleetwake.sinks.tables import write_table


def release_driver_resources(spark: SparkSession) -> None:
    """Release driver resources held by earlier stages, so that a job needs no more memory than its largest stage.

    Spark removes a query's broadcasts and shuffle files only after its plan is garbage collected, first in Python and
    then in the JVM. By default, Spark's periodic GC runs only every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class StageCheckpoints:
    """A checkpoint folder for sequential stages. A stage is finished once it is recorded in the commit log.

    ``inputs`` describes what the job reads. A folder created with different inputs is rejected, because its checkpoints
    belong to another job. Unless ``keep_all`` is set, rows written by this run are deleted once the next stage finishes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: dict[str, str],
        keep_all: bool = False,
    ) -> None:
        self.folder = Folder(spark, path).require()
        self._inputs = inputs
        self._keep_all = keep_all
        self._log = CommitLog(self.folder)
        self._written = None
        self._last = self._log.last() or {"inputs": inputs, "finished": []}
        if self._last["inputs"] != inputs:
            raise ValueError(
                f"{self.folder.uri} holds a run over other inputs: {self._last['inputs']}"
            )
        if self.finished:
            self._publish()

    @property
    def finished(self) -> list[str]:
        return self._last["finished"]

    def rows(self) -> DataFrame:
        """Read the output of the last finished stage."""
        path = literal_path(self.folder.path(f"{self._last['folder']}/rows"))
        return self.folder.spark.read.schema(
            StructType.fromJson(self._last["schema"])
        ).parquet(path)

    def run(self, name: str, stage_fn: Callable[[str], DataFrame]) -> None:
        """Run a stage and checkpoint its rows.

        ``stage_fn`` receives a staging path for any extra files, which are moved into this folder after the commit.
        """
        work_folder = WorkFolder(self.folder, f"stages/{name}")
        try:
            output_df = write_table(
                stage_fn(work_folder.create("files")), work_folder.path("rows")
            )
        except Exception:
            work_folder.remove()
            raise
        self._last = self._last | {
            "finished": [*self.finished, name],
            "folder": work_folder.name,
        }
        self._last["schema"] = output_df.schema.jsonValue()
        self._log.append(self._last)
        self._publish()
        if self._written and not self._keep_all:
            self._written.remove()
        self._written = work_folder

    def _publish(self) -> None:
        staging_dir = f"{self._last['folder']}/files"
        self.folder.move_all(
            (f"{staging_dir}/{name}", name) for name in self.folder.names(staging_dir)
        )
