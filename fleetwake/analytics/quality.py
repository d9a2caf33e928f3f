"""Data quality checks for the archive: column profiling, validation rules, latency and sensor health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    inline,
    length,
    lit,
    lpad,
    size,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwake.analytics.basics import (
    MAX_SPEED_M_S,
    is_event_type,
    filter_timestamped_events,
)
from fleetwake.functions.geo import has_valid_coordinates
from fleetwake.functions.times import (
    DAY_S,
    HOUR_S,
    micros_between,
    millis_to_date,
    seconds_between,
    time_bucket_start,
)
from fleetwake.functions.values import finite_or_null, holds, is_finite
from fleetwake.operators.asof import asof_join
from fleetwake.operators.joins import broadcast_if_small, sealed
from fleetwake.operators.quantiles import percentile, rank_values, value_count
from fleetwake.operators.transforms import has_valid_values, require_keys
from fleetwake.schema import RAW_COLUMNS, VEHICLE_KEYS
from fleetwake.workspace import materialize

_MINUTE_MS = 60_000


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each column per operating day: null, non-finite and exact distinct counts, min, max and max length."""

    def format_stack_row(index: int, name: str, dtype: str) -> str:
        number_sql, text_sql = (
            ("NULL", f"`{name}`") if dtype == "string" else (f"`{name}`", "NULL")
        )
        return f"{index}, double({number_sql}), string({text_sql})"

    stack_args = ", ".join(
        format_stack_row(index, *column)
        for index, column in enumerate(RAW_COLUMNS.items())
    )
    stacked = raw.select(
        millis_to_date("oday").alias("oday"),
        expr(f"stack({len(RAW_COLUMNS)}, {stack_args}) AS (index, number, text)"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_numeric = lit([dtype in ("int", "double") for dtype in RAW_COLUMNS.values()])[
        col("index")
    ]
    return (
        stacked.groupBy("oday", "index", "number", "text")
        .count()
        .groupBy("oday", lit(list(RAW_COLUMNS))[col("index")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("number").isNull() & col("text").isNull()).alias(
                "null_count"
            ),
            count_rows_where(~is_finite("number")).alias("nonfinite_count"),
            (count(finite_or_null("number")) + count("text")).alias("distinct_count"),
            F.min(when(is_numeric, finite_or_null("number"))).alias("min_value"),
            F.max(when(is_numeric, finite_or_null("number"))).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def event_rules(raw: DataFrame) -> dict[str, Column]:
    """Map each validation rule name to a condition that is true when a row violates the rule."""
    has_tst = has_valid_values(raw, ["tst"])
    rules = {
        "missing_oday": ~has_valid_values(raw, ["oday"]),
        "missing_dir": col("dir").isNull(),
        "missing_tst": ~has_tst,
        "bad_dir": ~col("dir").isin(1, 2),
        "no_position": ~has_valid_coordinates(),
        "bad_speed": ~finite_or_null("spd").between(0, MAX_SPEED_M_S),
        "tsi_mismatch": finite_or_null("tsi")
        != floor(when(has_tst, col("tst")) / 1000),
        "day_mismatch": ~datediff(millis_to_date("tst"), millis_to_date("oday")).isin(
            0, 1
        ),
    }
    return {name: holds(is_violated) for name, is_violated in rules.items()}


def violating_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, adding the names of those rules as ``broken_rules``."""
    violated_rules = array_compact(
        array(
            *(when(is_violated, name) for name, is_violated in event_rules(raw).items())
        )
    )
    return raw.withColumn("broken_rules", violated_rules).filter(
        size("broken_rules") > 0
    )


def violations_by_operator(raw: DataFrame) -> DataFrame:
    """Count violations per operator and rule."""
    rules = event_rules(raw)
    return (
        raw.groupBy("oper")
        .agg(
            count("*").alias("rows_checked"),
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        )
        .unpivot(["oper", "rows_checked"], list(rules), "rule_name", "violations")
        .select("oper", "rule_name", "rows_checked", "violations")
        .withColumn("share", col("violations") / col("rows_checked"))
    )


def topic_payload_mismatches(events: DataFrame) -> DataFrame:
    """Count mismatches between message topic and payload, per vehicle and field."""
    oper = col("oper").cast("string")
    mismatch_conditions = {
        "route": col("route") != col("route_id"),
        "dir": col("dir") != col("direction_id"),
        "veh": col("veh") != col("vehicle_number"),
        "start": col("start") != substring("journey_start_time", 1, 5),
        "oper": when(length(oper) < 4, lpad(oper, 4, "0")).otherwise(oper)
        != col("owner_operator_id"),
    }
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            count(mismatch).alias("compared"),
            count_if(mismatch).alias("mismatches"),
            F.min(when(mismatch, col("tst"))).alias("first_mismatch"),
        )
        for name, mismatch in mismatch_conditions.items()
    ]
    per_vehicle = (
        require_keys(events, VEHICLE_KEYS)
        .groupBy(*VEHICLE_KEYS)
        .agg(array(*field_stats).alias("findings"))
    )
    return per_vehicle.select(*VEHICLE_KEYS, inline("findings")).filter(
        col("mismatches") > 0
    )


def delivery_latency(
    events: DataFrame, late_threshold_ms: float = _MINUTE_MS
) -> DataFrame:
    """Summarise the latency from event time to server receipt, per operator and hour of receipt."""
    deliveries = require_keys(events, ["tst", "received_at"]).select(
        "oper",
        time_bucket_start("received_at", HOUR_S).alias("received_hour"),
        (micros_between("tst", "received_at") / 1000).alias("latency_ms"),
    )
    keys = ["oper", "received_hour"]
    return (
        rank_values(deliveries, keys, "latency_ms", step=10 * _MINUTE_MS)
        .groupBy(*keys)
        .agg(
            value_count().alias("deliveries"),
            percentile(0.5).alias("median_ms"),
            percentile(0.95).alias("p95_ms"),
            F.max("value").alias("max_ms"),
            value_count(col("value") > late_threshold_ms).alias("late_count"),
            value_count(col("value") < 0).alias("early_count"),
        )
    )


def vehicle_sensor_health(
    events: DataFrame, lag_range_ms: tuple[float, float] = (-2000, 5000)
) -> DataFrame:
    """Compute the share of reports with valid data from each sensor per vehicle and day, and flag clock skew."""
    keys = [*VEHICLE_KEYS, "oday"]
    sensor_checks = {
        "located": has_valid_coordinates(),
        "door": col("drst").isNotNull(),
        "occu": col("occu").isNotNull(),
    }
    reports = (
        filter_timestamped_events(events, keys)
        .filter(is_event_type("VP"))
        .groupBy(*keys, "tst")
        .agg(
            F.min("received_at").alias("received_at"),
            *(
                bool_or(is_valid).alias(name)
                for name, is_valid in sensor_checks.items()
            ),
        )
    )
    lag_ms = micros_between("tst", "received_at") / 1000
    counts = {"reports": count("*")} | {name: count_if(name) for name in sensor_checks}
    return (
        rank_values(reports, keys, lag_ms, step=10 * _MINUTE_MS, **counts)
        .groupBy(*keys)
        .agg(
            F.sum("reports").alias("reports"),
            *(
                (F.sum(name) / F.sum("reports")).alias(f"{name}_share")
                for name in sensor_checks
            ),
            percentile(0.5).alias("median_lag_ms"),
        )
        .withColumn(
            "clock_suspect", holds(~col("median_lag_ms").between(*lag_range_ms))
        )
    )


def repair_missing_keys(events: DataFrame, tolerance_s: float = 300) -> DataFrame:
    """Return rows missing ``oday`` or ``dir``, imputed from the nearest complete row by vehicle, route and start."""
    keys = [*VEHICLE_KEYS, "route", "start"]
    rows = filter_timestamped_events(events, keys).select(
        "uuid", *keys, "tst", "oday", "dir"
    )
    is_complete = has_valid_values(rows, ["oday", "dir"])
    matched = asof_join(
        rows.filter(~is_complete),
        rows.filter(is_complete),
        keys,
        ["oday", "dir"],
        tolerance_s,
        look_ahead=True,
    )
    return matched.select(
        "uuid",
        *keys,
        "tst",
        coalesce("oday", "match.oday").alias("oday"),
        coalesce("dir", "match.dir").alias("dir"),
        col("match").isNotNull().alias("repaired"),
    )


def repair_event_times(
    events: DataFrame, max_clock_skew_s: float = 2 * DAY_S, tolerance_s: float = 300
) -> DataFrame:
    """Return rows whose event time is null or too far from ``received_at``, with an estimated ``repaired_tst``.

    The estimate is ``received_at`` minus the latency of the vehicle's nearest valid message within
    ``tolerance_s``. If there is no such message, it falls back to ``received_at`` and ``latency_ms`` is null.
    """
    rows = require_keys(events, [*VEHICLE_KEYS, "received_at"]).select(
        "uuid", *VEHICLE_KEYS, "received_at", "tst"
    )
    has_valid_tst = holds(
        F.abs(seconds_between("tst", "received_at")) <= max_clock_skew_s
    )
    valid_rows = rows.filter(has_valid_tst).withColumn(
        "latency_us", micros_between("tst", "received_at")
    )
    invalid_rows = rows.filter(~has_valid_tst)
    matched = asof_join(
        invalid_rows,
        valid_rows,
        VEHICLE_KEYS,
        ["latency_us"],
        tolerance_s,
        look_ahead=True,
        time="received_at",
    )
    repaired_tst = timestamp_micros(
        unix_micros("received_at") - coalesce("match.latency_us", lit(0))
    )
    latency_ms = col("match.latency_us") / 1000
    return matched.select(
        *rows.columns,
        repaired_tst.alias("repaired_tst"),
        latency_ms.alias("latency_ms"),
    )


def message_corrections(raw: DataFrame) -> DataFrame:
    """Count, per column, the duplicated messages whose deliveries have conflicting values.

    This shows the impact of keeping the first versus the latest delivery when deduplicating. Duplicate IDs
    are identified first, so only their rows are compared column by column.
    """
    duplicate_ids = (
        raw.dropna(subset="uuid").groupBy("uuid").count().filter(col("count") > 1)
    )
    duplicate_ids = broadcast_if_small(
        materialize(duplicate_ids.select("uuid"), "repeated-ids")
    )
    columns = [name for name in RAW_COLUMNS if name != "uuid"]
    conflict_flags = [
        expr(f"min(`{c}`) < max(`{c}`) OR count(`{c}`) NOT IN (0, count(*)) AS `{c}`")
        for c in columns
    ]
    return (
        raw.join(duplicate_ids, "uuid", "left_semi")
        .transform(sealed)
        .groupBy("uuid")
        .agg(*conflict_flags)
        .unpivot([], columns, "column_name", "differs")
        .groupBy("column_name")
        .agg(
            count("*").alias("repeated_messages"),
            count_if("differs").alias("changed_messages"),
        )
    )
