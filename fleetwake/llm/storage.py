"""Binary files that tasks write to and read from shared storage.

Each task attempt writes uniquely named files and returns rows that describe them. Spark commits one
attempt's rows to the folder's manifest, and readers use only the files listed there. Files left by failed or
speculative attempts are therefore never read, and a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from fleetwake.files import Folder
from fleetwake.operators.joins import repartition_by_keys
from fleetwake.taskfiles import open_file

MANIFEST = "manifest"

_FILE_SPLIT_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10


def require_no_existing_output(folder: Folder) -> Folder:
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.path(MANIFEST))
    return folder


def read_exactly(file: pa.NativeFile, position: int, length: int) -> bytes:
    if min(position, length) < 0 or position + length > file.size():
        raise ValueError(f"{length} bytes from byte {position} on lie outside the file")
    return file.read_at(length, position)


def partition_by_file_split(ranges: DataFrame) -> DataFrame:
    """Repartition and sort ``(file, position, length)`` rows by file split, so large files are read in parallel."""
    split_index = floor(col("position") / _FILE_SPLIT_BYTES)
    return repartition_by_keys(ranges, "file", split_index).sortWithinPartitions(
        "file", "position"
    )


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Yield each row of :func:`partition_by_file_split` with its bytes, coalescing nearby ranges into one read."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for uri, file_rows in groupby(rows, lambda row: row["file"]):
        with open_file(uri) as file:
            for group in _coalesce_ranges(file_rows):
                start = group[0]["position"]
                data = read_exactly(file, start, max(map(_range_end, group)) - start)
                yield from (
                    (row, data[row["position"] - start : _range_end(row) - start])
                    for row in group
                )


def _coalesce_ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    group = []
    for row in rows:
        if group and (
            row["position"] - _range_end(group[-1]) > _MAX_GAP_BYTES
            or _range_end(row) - _range_end(group[0]) > _FILE_SPLIT_BYTES
        ):
            yield group
            group = []
        group.append(row)
    yield group


def _range_end(row: dict) -> int:
    return row["position"] + row["length"]
