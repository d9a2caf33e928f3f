"""A merge-on-read Parquet table that supports upserts and deletes by key.

An update writes only the changed rows as a delta layer, so its cost is independent of table size. Readers merge
the deltas with the base snapshot, which is rewritten only once they reach a significant fraction of its size. Each
version is committed with a single log entry, so an interrupted update leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from fleetwake.files import Folder, WorkFolder, literal_path
from fleetwake.operators.joins import split_by_candidate_keys
from fleetwake.operators.ranking import first_per_key
from fleetwake.sinks.batches import CommitLog

_DATA = "data"
_VERSION, _WITHDRAWN = "_version", "_withdrawn"

# Compact deltas into the base snapshot at this fraction of its size, which limits write amplification to 6x.
_FOLD_SHARE = 0.2
# Spark broadcasts the keys of deltas up to this size. For larger ones it would shuffle the entire base snapshot.
_SMALL_CHANGES_BYTES = 10 << 20


class KeyedTable:
    """A table with one row per non-null key. ``max_changes`` is the number of deltas that triggers compaction."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ) -> None:
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self._max_changes = max_changes
        self._log = CommitLog(self._folder)
        # "layers" lists the base snapshot folder, followed by the delta folders written since.
        self._state = self._log.last() or {"schema": None, "layers": [], "batch_id": -1}

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if self._state["schema"] is None:
            self._commit(
                schema=(
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                ).jsonValue()
            )

    def is_unwritten(self) -> bool:
        return not self._state["layers"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed. Spark replays the last batch after a crash."""
        return self._state["batch_id"] >= batch_id

    def sources(self) -> set[str]:
        """Return all sources recorded in the commit log."""
        return {
            name for commit in self._log.notes() for name in commit.get("sources", ())
        }

    def read(self) -> DataFrame:
        layers = self._state["layers"]
        columns = self._schema().names
        base_df = self._scan(layers[:1])
        delta_df = self._scan(layers[1:])
        if len(layers) < 2:
            return base_df.select(columns)
        changed_keys = delta_df.select(*self._keys)
        if sum(map(self._folder.size, layers[1:])) <= _SMALL_CHANGES_BYTES:
            unchanged_df = base_df.join(changed_keys, self._keys, "left_anti")
        else:
            candidate_df, unmatched_df = split_by_candidate_keys(
                base_df, changed_keys, self._keys
            )
            unchanged_df = unmatched_df.unionByName(
                candidate_df.join(changed_keys, self._keys, "left_anti")
            )
        return unchanged_df.select(columns).union(self._newest(delta_df))

    def lookup(self, keys_df: DataFrame, many: bool = False) -> DataFrame:
        """Return the rows that match ``keys_df``, which contains some or all of the key columns.

        Set ``many`` if the keys may be too large to broadcast. The table is then prefiltered to reduce the shuffle.
        """
        rows = self._scan(self._state["layers"])
        if many:
            rows = split_by_candidate_keys(rows, keys_df, keys_df.columns)[0]
            keys_df = keys_df.distinct()
        return self._newest(rows.join(keys_df, keys_df.columns, "left_semi"))

    def upsert(
        self,
        rows: DataFrame,
        withdrawn: DataFrame | None = None,
        batch_id: int | None = None,
        sources: Sequence[str] = (),
    ) -> None:
        """Atomically delete the keys in ``withdrawn``, upsert ``rows`` and record their ``sources``."""
        if batch_id is not None and self.has_batch(batch_id):
            # Spark only commits streaming state once the micro-batch has been fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        layer_df = rows.to(self._schema())
        if not self.is_unwritten():
            if withdrawn is not None:
                tombstones_df = withdrawn.select(
                    *self._keys, lit(True).alias(_WITHDRAWN)
                )
                layer_df = layer_df.unionByName(tombstones_df, allowMissingColumns=True)
            layer_df = layer_df.withColumn(_VERSION, lit(self._log.length))
        progress = {} if batch_id is None else {"batch_id": batch_id}
        self._commit(
            layers=[*self._state["layers"], self._write(layer_df)],
            sources=list(sources),
            **progress,
        )
        if len(self._state["layers"]) > self._max_changes:
            self._combine_changes()

    def fold(self) -> None:
        """Compact the table by writing its current rows as a new base snapshot."""
        self._commit(layers=[self._write(self.read())])

    def superseded(self) -> list[str]:
        """List data folders that the current version does not reference. The owner may delete them between runs."""
        names = (f"{_DATA}/{name}" for name in self._folder.names(_DATA))
        return [
            self._folder.path(name)
            for name in names
            if name not in self._state["layers"]
        ]

    def _combine_changes(self) -> None:
        """Compact the deltas into the base snapshot if they are large enough; otherwise merge them into one delta."""
        base_layer, *delta_layers = self._state["layers"]
        if sum(map(self._folder.size, delta_layers)) >= _FOLD_SHARE * self._folder.size(
            base_layer
        ):
            self.fold()
        else:
            self._commit(
                layers=[
                    base_layer,
                    self._write(self._last_changes(self._scan(delta_layers))),
                ]
            )

    def _schema(self) -> StructType:
        if self._state["schema"] is None:
            raise FileNotFoundError(f"no table at {self._folder.uri}")
        return StructType.fromJson(self._state["schema"]).toNullable()

    def _scan(self, layers: Sequence[str]) -> DataFrame:
        """Read the given layers. The version and tombstone columns are null for rows of the base snapshot."""
        reader = self._folder.spark.read.schema(
            self._schema().add(_VERSION, "integer").add(_WITHDRAWN, "boolean")
        )
        rows = reader.parquet(
            *(literal_path(self._folder.path(layer)) for layer in layers)
        )
        return rows if layers else rows.limit(0)

    def _last_changes(self, rows: DataFrame) -> DataFrame:
        """Return the latest record for each key, which may be a tombstone."""
        return first_per_key(rows, self._keys, [desc(_VERSION), _WITHDRAWN])

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            self._last_changes(rows)
            .filter(col(_WITHDRAWN).isNull())
            .select(self._schema().names)
        )

    def _write(self, rows: DataFrame) -> str:
        layer_folder = WorkFolder(self._folder, _DATA)
        rows.write.mode("append").parquet(layer_folder.uri)
        return layer_folder.name

    def _commit(self, **updates) -> None:
        self._log.append(self._state | updates)
        self._state |= updates
