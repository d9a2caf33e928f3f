"""Small, seeded synthetic tables that cover the edge cases each format allows.

Values are drawn from short lists so that ties, duplicates and boundary values are common. Journeys cross hour
boundaries, DST transitions, the Unix epoch, the antimeridian and the pole, and CSV lines are deliberately corrupted.
"""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwake.operators.extract import STANDARD_EXTRACT
from fleetwake.schema import RAW_COLUMNS
from tests.support import DAY_MS, ODAY_MS, make_raw_table

HOUR_MS = DAY_MS // 24
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " padded ",
    'say "when"',
    "a,b;c",
    "a/b=%41+",
    "#1",
    "back\\",
    "Žemė 🚋",
    "two\nlines",
]
EDGE_CASE_VALUES = {
    "int": [None, 0, -1, 2**31 - 1, -(2**31), 101, 360, 12345],
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e300,
        -1.0,
        0.0,
        0.5,
        253402300799999.0,
        253402300800000.0,
    ],
    "boolean": [None, True, False],
    "string": EDGE_CASE_TEXTS,
}
EDGE_CASE_FIELDS = [
    *("", " ", "NA", '"NA"', '""', "na", "null"),
    *(" 2 ", '"2"', ' "2" ', '" 2"', "+2", "-0", "007"),
    *("6.0", "1e3", "1E+3", ".5", "5.", ".", "-", "1e", "1d", "2f", "0x1p3"),
    *("NaN", "nan", "Inf", "-Inf", "+Inf", "Infinity"),
    *("1_000", "2147483647", "2147483648", "-2147483648"),
    *("T", "tRuE", "F", "yes", "n"),
    *('"1,5"', '"a ""b"", c"', "1056", "ä"),
    *("2\t", "\t", "\x011056", "1056\t", "٢", "１２", "2\x85", "a\rb", "\ufeff2"),
]
# Maps the gap between consecutive messages, in milliseconds, to its sampling weight.
GAP_MS_WEIGHTS = {
    0: 20,
    0.5: 1,
    5000: 50,
    15_000: 20,
    30_000: 6,
    60_000: 3,
    300_000: 1,
    2 * HOUR_MS: 0.5,
}
START_COORDINATES = [
    (57.2, 25.6),
    (57.2, 25.6),
    (57.2, 25.6),
    (-0.0012, -0.0012),
    (-16.5, 179.999),
    (89.9985, 10.0),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    messages = [row for _ in range(70) for row in _generate_journey(rng)]
    rng.shuffle(messages)
    tables = {
        "vehicle_events": make_raw_table(messages),
        "run_requests": _generate_requests(rng),
        **_files(rng, messages),
    }
    tables["past_extracts"] = tables["published_extracts"] = _generate_past_extracts(
        rng, messages
    )
    tables["store_responses"] = _generate_responses(
        rng, tables["source_blobs"]["blob_path"].to_pylist()
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def _generate_journey(rng: random.Random) -> list[dict]:
    oday = rng.choice(
        [ODAY_MS] * 4 + [ODAY_MS - 3 * DAY_MS, ODAY_MS - 213 * DAY_MS, -DAY_MS]
    )
    journey_key = {
        "oday": oday,
        "route": rng.choice(["1056", "1056", "1056", "1059", "01056", "1056 3"]),
        "dir": rng.choice([1, 1, 2]),
        "start": rng.choice(["03:30", "03:59", "04:00", "23:59", "24:00", "7:05"]),
        "oper": rng.choice([7, 7, 22]),
        "veh": rng.choice([101, 102, 103]),
    }
    event_time_ms = oday + rng.choice([12, 24]) * HOUR_MS - 15_000 * rng.randrange(40)
    (lat, long), stop, odo, dl, spd, rows = (
        rng.choice(START_COORDINATES),
        rng.randrange(4),
        0,
        -150,
        0.0,
        [],
    )
    for _ in range(rng.choice([1, 2, 40, 80, 120])):
        event_time_ms += rng.choices(
            list(GAP_MS_WEIGHTS), list(GAP_MS_WEIGHTS.values())
        )[0]
        if rng.random() < 0.3:
            lat = round(lat + rng.choice([-0.0002, 0, 0.0002, 0.0004]), 6)
            long = round((long + rng.choice([0, 0.0004]) + 180) % 360 - 180, 6)
            stop = (stop + (rng.random() < 0.4)) % 9
            spd = rng.choice([0.0, 0.0, 0.4, 0.5, 2.0, 9.0, 60.0])
            odo = rng.choice([odo + 40] * 5 + [0])
            dl = rng.choice([-3601, -181, -180, -150, -120, 0, 60, 61])
        row = journey_key | {
            "event_type": rng.choice(
                ["VP"] * 10
                + ["ARS", "PDE", "DOO"] * 2
                + ["DOC", "PAS", "TLR", "TLA", "vp"]
            ),
            "journey_type": rng.choice(["journey", "journey", "deadrun"]),
            "tst": event_time_ms,
            "tsi": event_time_ms // 1000,
            "received_at": event_time_ms
            + rng.choice([-1, 0, 250, 60_000, 60_001, 600_000, 600_001]),
            "uuid": f"id-{rng.randrange(3000)}",
            "lat": lat - rng.choice([0] * 30 + [0.5]),
            "long": long,
            "stop": rng.choice([stop, stop, None]),
            "hdg": rng.choice([0, 44, 45, 134, 135, 224, 225, 314, 315, 359]),
            "occu": rng.choice([None, 0, 79, 80, 100]),
            "headsign": rng.choice(EDGE_CASE_TEXTS),
            "version": rng.choice([None, 1, 2]),
            **{
                "spd": spd,
                "odo": odo,
                "dl": dl,
                "drst": False,
                "direction_id": 1,
                "vehicle_number": 101,
            },
            **{
                "route_id": journey_key["route"],
                "journey_start_time": "03:30:00",
                "owner_operator_id": "0007",
            },
        }
        row |= {
            name: rng.choice(EDGE_CASE_VALUES[dtype])
            for name, dtype in RAW_COLUMNS.items()
            if rng.random() < 0.015
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_csv_line(rng: random.Random, message: dict) -> str:
    def format_field(value) -> str:
        if rng.random() < 0.06:
            return rng.choice(EDGE_CASE_FIELDS)
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    fields = [format_field(message.get(name)) for name in RAW_COLUMNS] + [
        "surplus",
        '"more, still"',
    ]
    if rng.random() < 0.03:
        return rng.choice(["", "   ", ",", "# no data", '"x"', "\t", "\0\0", "\x1a"])
    return ",".join(fields[: rng.choice([44] * 12 + [1, 29, 43, 45, 46])])


def _files(rng: random.Random, messages: list[dict]) -> dict[str, pa.Table]:
    feeds = {
        "vp": "csv/Positions",
        "v_p": "/csv/Stop [calls]/",
        "Vp": "csv/Positions/",
        "none": "csv/Nothing",
    }
    hours = [
        "2024-10-28-23",
        "2024-10-29-00",
        "2024-10-29-01",
        "2024-10-29-23",
        "2024-10-31-05",
    ]
    blobs = [
        f"csv/{folder}/{hour}.csv"
        for folder in ("Positions", "Stop [calls]")
        for hour in hours
    ]
    invalid_names = [
        "2024-10-29-24.csv",
        "2024-02-30-01.csv",
        "2024-10-29-02.csv.tmp",
        "old/2024-10-29-03.csv",
    ]
    blobs += [f"csv/Positions/{name}" for name in invalid_names] + [
        "csv/positions/2024-10-29-04.csv"
    ]
    blob_lines = {
        path: [
            _generate_csv_line(rng, rng.choice(messages))
            for _ in range(rng.choice([0, 70, 70, 70]))
        ]
        for path in blobs
    }
    blob_lines["csv/Positions/2024-10-29-09.csv"] = [
        _generate_csv_line(rng, messages[0])
    ]

    first_dump, second_dump, third_dump = (
        blob_lines[f"csv/Positions/{hour}.csv"] for hour in hours[:3]
    )
    mirror_lines = {
        f"vp_{hours[0]}.csv.gz": first_dump[::-1],
        f"vp_{hours[0]}.csv": first_dump[:3],
        f"vp_{hours[1]}.csv": second_dump[:-5],
        f"vp_{hours[2]}.csv.gz": third_dump[5:] + third_dump[5:9] + [""],
        f"v_p_{hours[3]}.csv.gz": [],
        "vp_2024-10-30-12.csv": second_dump + first_dump,
        "vp_2020-02-29-12.csv.gz": third_dump,
        **dict.fromkeys(
            [
                "vp_2023-02-29-12.csv",
                "xvp_2024-10-29-23.csv",
                "vp_2024-10-29-23.csv.gz.gz",
            ],
            first_dump[:2],
        ),
    }
    first_upload = datetime.datetime(2024, 10, 29, tzinfo=datetime.UTC)
    upload_times = [first_upload + datetime.timedelta(hours=12 * n) for n in range(6)]

    def make_listing_table(column: str, names) -> pa.Table:
        return pa.table(
            {
                column: list(names),
                "modified_at": [rng.choice(upload_times) for _ in names],
            }
        )

    def make_lines_table(column: str, files: dict[str, list[str]]) -> pa.Table:
        pairs = [(name, text) for name, texts in files.items() for text in texts]
        rows = [
            {"line_id": 3 * n, column: name, "line_text": text}
            for n, (name, text) in enumerate(pairs)
        ]
        return pa.Table.from_pylist(rng.sample(rows, len(rows)))

    locations = {
        "storage_url": ["https://store.example.invalid/x/"] * 4,
        "target_dir": ["/raw", "/raw/", "/raw//", "/"],
    }
    return {
        "feeds": pa.table(
            {
                "result_prefix": list(feeds),
                "blob_prefix": list(feeds.values()),
                **locations,
            }
        ),
        "source_blobs": make_listing_table("blob_path", blobs),
        "dump_lines": make_lines_table("blob_path", blob_lines),
        "mirror_files": make_listing_table("file_name", mirror_lines),
        "mirror_lines": make_lines_table("file_name", mirror_lines),
    }


def _generate_past_extracts(rng: random.Random, messages: list[dict]) -> pa.Table:
    def to_extract_row(row: dict) -> dict:
        keys = {
            "event_type": "VP",
            "route": rng.choice(["1056", "1059"]),
            "dir": rng.choice([0, 1]),
        }
        return (
            row | keys | {"oday": rng.choice(["2024-10-20", "2024-10-29"]), "tst": None}
        )

    rows = [to_extract_row(row) for row in messages[:200]]
    return pa.Table.from_pylist(
        rows + rows[:3] * 2, to_arrow_schema(STANDARD_EXTRACT.schema)
    )


def _generate_responses(rng: random.Random, blobs: list[str]) -> pa.Table:
    choices = {
        "blob_path": [
            *blobs,
            "csv/Positions/2024-10-30-07.csv",
            "csv/Nothing/2024-10-30-07.csv",
        ],
        "request": ["probe", "fetch", "fetch", "Fetch"],
        "status": [200] * 8
        + [None, None, 204, 301, 403, 404, 408, 410, 429, 500, 599, 600],
        "broken": [None, False, True],
    }
    columns = {name: rng.choices(values, k=120) for name, values in choices.items()}
    return pa.table(
        {
            "response_id": range(120),
            **columns,
            "status": pa.array(columns["status"], pa.int32()),
        }
    )


def _generate_requests(rng: random.Random) -> pa.Table:
    prefix_lists = [
        None,
        "",
        ",",
        ",,",
        "a",
        "a,",
        "a,,",
        "a,b",
        "a,b",
        "a,a",
        "a,A",
        "//a/, b//",
        "/,//",
    ]
    dates = ["2024-02-29"] * 8 + [
        None,
        "",
        "2023-02-29",
        "2024-2-09",
        " 2024-02-09",
        "2024-02-09\n",
        "２０２４-02-09",
    ]
    locations = [None, "", "/", "//x//", "x/\n"] + [
        "https://store.example.invalid/"
    ] * 8
    choices = {
        "run_date": dates,
        "blob_prefixes": prefix_lists,
        "result_prefixes": prefix_lists,
    }
    choices |= {"storage_url": locations, "target_dir": locations}
    return pa.table(
        {"request_id": range(600)}
        | {name: rng.choices(values, k=600) for name, values in choices.items()}
    )
