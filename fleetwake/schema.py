"""Schemas and grouping keys for vehicle messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 44 fields of a dump line with their types, in file order. Dumps have no header, so fields are
# identified by position only. The order is not alphabetical: route_id comes before route.
RAW_COLUMNS = {
    "acc": "double",
    "desi": "int",
    "dir": "int",
    "direction_id": "int",
    "dl": "int",
    "dr_type": "string",
    "drst": "boolean",
    "event_type": "string",
    "geohash_level": "int",
    "hdg": "int",
    "headsign": "string",
    "is_ongoing": "boolean",
    "journey_start_time": "string",
    "journey_type": "string",
    "jrn": "int",
    "lat": "double",
    "line": "int",
    "loc": "string",
    "long": "double",
    "mode": "string",
    "next_stop_id": "int",
    "occu": "int",
    "oday": "double",
    "odo": "int",
    "oper": "int",
    "owner_operator_id": "string",
    "received_at": "double",
    "route_id": "string",
    "route": "string",
    "seq": "int",
    "spd": "double",
    "start": "string",
    "stop": "int",
    "topic_latitude": "double",
    "topic_longitude": "double",
    "topic_prefix": "string",
    "topic_version": "string",
    "tsi": "double",
    "tst": "double",
    "unique_vehicle_id": "string",
    "uuid": "string",
    "veh": "int",
    "vehicle_number": "int",
    "version": "int",
}

# Columns stored as epoch milliseconds, grouped by logical type.
TIMESTAMP_COLUMNS = ("received_at", "tst")
DATE_COLUMNS = ("oday",)

VEHICLE_KEYS = ("oper", "veh")
LINE_KEYS = ("route", "dir")
TRIP_KEYS = ("oday", *LINE_KEYS, "start")
JOURNEY_KEYS = (*TRIP_KEYS, *VEHICLE_KEYS)

# Time zone of the transit network's timetables.
LOCAL_ZONE = "Europe/Riga"

_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

ColumnSelection = Iterable[str] | Mapping[str, str | None] | None


def resolve_column_types(columns: ColumnSelection = None) -> dict[str, str]:
    """Resolve a selection of raw columns to ``{name: type}``, preserving the given order.

    ``columns`` is a list of names or a mapping from name to type (``None`` for the default type). If
    omitted, all 44 columns are selected.
    """
    if columns is None:
        return dict(RAW_COLUMNS)
    requested = (
        dict(columns) if isinstance(columns, Mapping) else dict.fromkeys(columns)
    )
    if unknown := [name for name in requested if name not in RAW_COLUMNS]:
        raise ValueError(f"not columns of a dump: {unknown}")
    column_types = {
        name: dtype or RAW_COLUMNS[name] for name, dtype in requested.items()
    }
    if unknown := sorted(set(column_types.values()) - set(_SPARK_TYPES)):
        raise ValueError(
            f"unsupported types {unknown}; choose from {list(_SPARK_TYPES)}"
        )
    return column_types


def raw_schema(columns: ColumnSelection = None) -> StructType:
    """Return the schema of raw dump rows, with time columns as epoch milliseconds."""
    return StructType(
        [
            StructField(name, _SPARK_TYPES[dtype])
            for name, dtype in resolve_column_types(columns).items()
        ]
    )


def event_schema() -> StructType:
    """Return the event schema, with time columns as timestamps and dates."""
    time_types = dict.fromkeys(TIMESTAMP_COLUMNS, TimestampType()) | dict.fromkeys(
        DATE_COLUMNS, DateType()
    )
    return StructType(
        [
            StructField(field.name, time_types.get(field.name, field.dataType))
            for field in raw_schema()
        ]
    )


def export_schema(columns: ColumnSelection = None) -> StructType:
    """Return the schema of CSV outputs, with time columns as ISO 8601 strings."""
    time_cols = TIMESTAMP_COLUMNS + DATE_COLUMNS
    return raw_schema(
        {
            name: "string" if name in time_cols else dtype
            for name, dtype in resolve_column_types(columns).items()
        }
    )
