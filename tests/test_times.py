import datetime
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, to_date

from fleetwake.functions import times
from tests.support import collect_sorted_rows

# Maps epoch milliseconds to the expected UTC timestamp.
VALID_TIMESTAMPS = {
    1600657201019: "2020-09-21T03:00:01.019000",
    1600657201001: "2020-09-21T03:00:01.001000",
    1600657201019.5: "2020-09-21T03:00:01.019500",
    1600646400000: "2020-09-21T00:00:00.000000",
    1600646399999: "2020-09-20T23:59:59.999000",
    1603589400000: "2020-10-25T01:30:00.000000",
    1585452600000: "2020-03-29T03:30:00.000000",
    -1: "1969-12-31T23:59:59.999000",
    -0.5: "1969-12-31T23:59:59.999500",
    0.0007: "1970-01-01T00:00:00.000001",
    -62135596800000: "0001-01-01T00:00:00.000000",
    253402300799999: "9999-12-31T23:59:59.999000",
}
INVALID_EPOCH_MILLIS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e300,
    -62135596800001.0,
    253402300800000.0,
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "America/Los_Angeles"])
def test_conversions_and_formats_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamp = times.millis_to_timestamp("ms")
    date = times.millis_to_date("ms")
    result = spark.createDataFrame(
        [(float(ms),) for ms in VALID_TIMESTAMPS], "ms double"
    ).select(
        timestamp.alias("instant"),
        date.alias("date"),
        times.format_timestamp(timestamp).alias("iso"),
        times.format_date(date).alias("iso_date"),
        times.format_timestamp(timestamp, "yyyy/HH:mm:ss").alias("custom"),
        times.format_date(date, "yyyyMMdd").alias("custom_date"),
    )

    def make_expected_row(iso_string):
        parsed = datetime.datetime.fromisoformat(iso_string)
        custom_formatted = (
            f"{iso_string[:4]}/{iso_string[11:19]}",
            iso_string[:10].replace("-", ""),
        )
        return (
            parsed,
            parsed.date(),
            f"{iso_string[:23]}Z",
            iso_string[:10],
            *custom_formatted,
        )

    assert collect_sorted_rows(result) == sorted(
        map(make_expected_row, VALID_TIMESTAMPS.values())
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_epoch_millis_return_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame([(ms,) for ms in INVALID_EPOCH_MILLIS], "ms double")
    timestamp = times.millis_to_timestamp("ms")
    formatted_cols = [
        times.format_timestamp(timestamp),
        times.format_timestamp(timestamp, "HH"),
    ]
    assert set(
        df.select(timestamp, times.millis_to_date("ms"), *formatted_cols).collect()
    ) == {(None,) * 4}


def test_integer_milliseconds_do_not_overflow(spark):
    formatted_col = times.format_timestamp(times.millis_to_timestamp(lit(86_400_000)))
    assert spark.range(1).select(formatted_col).first()[0] == "1970-01-02T00:00:00.000Z"


@pytest.mark.parametrize("convert", [times.millis_to_timestamp, times.millis_to_date])
@pytest.mark.parametrize(
    "value", ["'1600646400000'", "TIMESTAMP '2020-09-21 00:00:00'", "DATE '2020-09-21'"]
)
def test_conversions_reject_non_numeric_input(spark, convert, value):
    with pytest.raises(PySparkException):
        spark.sql(f"SELECT {value} AS value").select(convert("value")).collect()


def test_planned_start_handles_dst_transitions(spark):
    cases = {
        ("2024-10-22", "04:00"): "2024-10-22T01:00:00.000Z",
        ("2024-10-22", "03:59"): "2024-10-23T00:59:00.000Z",
        ("2024-10-26", "03:30"): "2024-10-27T00:30:00.000Z",
        ("2024-10-27", "04:00"): "2024-10-27T02:00:00.000Z",
        ("2024-03-30", "03:30"): "2024-03-31T01:30:00.000Z",
        **{
            ("2024-10-22", start): None
            for start in ("24:00", "7:05", "07:05:00", "07:05\n", "")
        },
    }
    start = times.planned_start(to_date("oday"), "start", "Europe/Riga")
    result = spark.createDataFrame(list(cases), "oday string, start string").select(
        "*", times.format_timestamp(start)
    )
    assert {row[:2]: row[2] for row in result.collect()} == cases
