"""Test data builders and result comparison helpers."""

from __future__ import annotations

import datetime
import gzip
import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwake.files import Folder
from fleetwake.operators.transforms import cast_datetime_columns
from fleetwake.schema import RAW_COLUMNS, raw_schema

TABLES = (
    "vehicle_events dump_lines source_blobs store_responses mirror_files mirror_lines past_extracts "
    "published_extracts feeds run_requests"
).split()

DAY_MS = 86_400_000
ODAY_MS = 1_730_160_000_000  # 2024-10-29
NOON_MS = ODAY_MS + DAY_MS // 2


def make_message(offset_s: float = 0, event_type: str | None = "VP", **values) -> dict:
    """Build a raw row for a default journey, ``offset_s`` seconds after noon. Unspecified columns are null."""
    journey = {
        "oday": ODAY_MS,
        "route": "1056",
        "dir": 1,
        "start": "14:00",
        "oper": 7,
        "veh": 101,
    }
    return (
        journey
        | {
            "event_type": event_type,
            "tst": NOON_MS + offset_s * 1000,
            "lat": 57.2,
            "long": 25.6,
        }
        | values
    )


def make_raw_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), to_arrow_schema(raw_schema()))


def make_raw_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(messages))


def make_events_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return cast_datetime_columns(make_raw_df(spark, messages))


def dump_line(values: dict) -> str:
    """Format the values as a CSV line without adding quotes, leaving all other fields empty."""
    return ",".join(
        "" if values.get(name) is None else str(values[name]) for name in RAW_COLUMNS
    )


def write_lines(path: Path, lines: Iterable[str]) -> Path:
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return path


def upload_dump(store: Path, blob_name: str, *messages: dict) -> Path:
    """Put a dump such as ``positions/2024-10-29-05`` in a store."""
    return write_lines(store / f"{blob_name}.csv", map(dump_line, messages))


class SimulatedCrash(BaseException):
    """Simulates process termination, bypassing the library's error handling."""


@contextmanager
def killed_at_move(number: int) -> Iterator[None]:
    """Crash the enclosed job just before the ``Folder.move`` call with zero-based index ``number``."""
    move_counter = itertools.count()
    original_move = Folder.move

    def move_or_crash(folder: Folder, source: str, destination: str) -> None:
        if next(move_counter) >= number:
            raise SimulatedCrash
        original_move(folder, source, destination)

    with mock.patch.object(Folder, "move", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def snapshot_folder(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and content of every file under a folder, recursively."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_lines(path: Path) -> list[str]:
    """Read the lines of a file, or of a folder's non-hidden files in name order."""
    if path.is_dir():
        return [
            line
            for part in list_visible_names(path)
            for line in read_lines(path / part)
        ]
    content = path.read_bytes()
    return (
        (gzip.decompress(content) if path.suffix == ".gz" else content)
        .decode()
        .split("\n")[:-1]
    )


def list_visible_names(folder: Path) -> list[str]:
    return sorted(
        entry.name
        for entry in folder.iterdir()
        if not entry.name.startswith(("_", "."))
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows, with timestamps as naive UTC regardless of the session or system time zone."""
    table = _to_naive_timestamps(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp of ``make_message(seconds)`` as :func:`collect_sorted_rows` represents it."""
    return datetime.datetime(2024, 10, 29, 12) + datetime.timedelta(seconds=seconds)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = _to_naive_timestamps(actual), _to_naive_timestamps(expected)
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nwanted\n{expected.schema}"
    # Compare timestamps as integers, because Python's datetime cannot represent values just past the year 9999.
    for got, wanted in zip(
        *(
            collect_sorted_rows(_cast_timestamps(pa.int64(), table))
            for table in (actual, expected)
        )
    ):
        assert all(map(_values_match, got, wanted)), f"\n   got {got}\nwanted {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, wanted {expected.num_rows}"


def _to_naive_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    return _cast_timestamps(
        pa.timestamp("us"),
        result.toArrow() if isinstance(result, DataFrame) else result,
    )


def _cast_timestamps(target_type: pa.DataType, table: pa.Table) -> pa.Table:
    column_types = [
        target_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return list(map(value_key, row))
