"""Check each report against hand-computed results on small synthetic inputs covering boundary values and ties.

Timestamps are given as seconds after noon, and numbers are rounded to three decimals.
"""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwake.analytics.service import stop_pair_travel_times
from fleetwake.cli import reports
from fleetwake.operators.extract import STANDARD_EXTRACT
from tests.support import (
    DAY_MS,
    NOON_MS,
    ODAY_MS,
    at,
    dump_line,
    make_events_df,
    make_raw_table,
    collect_sorted_rows,
)
from tests.support import make_message as m


class ReportCase(NamedTuple):
    """A report test case. ``given`` is the input: a list of messages or a dict of tables keyed by name."""

    given: list[dict] | dict[str, pa.Table]
    columns: str
    expected: list[tuple]
    where: str = "true"


def latitude_at_offset(metres: float) -> float:
    return 57.2 + math.degrees(metres / 6_371_000)


def make_stop_visit(
    stop: int, arrival_s: float, departure_s: float, **overrides
) -> list[dict]:
    return [
        m(arrival_s, "ARS", stop=stop, **overrides),
        m(departure_s, "PDE", stop=stop, **overrides),
    ]


def rides(*hops: tuple[int, int, float]) -> list[dict]:
    """Build stop events for each ``(from_stop, to_stop, seconds)`` hop, using a separate vehicle per hop."""
    return [
        row
        for veh, (from_stop, to_stop, run_s) in enumerate(hops)
        for row in make_stop_visit(from_stop, -9, 0, veh=veh)
        + make_stop_visit(to_stop, run_s, run_s + 5, veh=veh)
    ]


def store(
    dumps: dict[str, list], mirrored_files: tuple[str, ...] = ()
) -> dict[str, pa.Table]:
    """Build input tables for feeds a, b and c from a mapping of blob names (e.g. ``a/29-05``) to lines or messages."""
    blobs = {
        f"{name[0]}/2024-10-{name[2:]}.csv": lines for name, lines in dumps.items()
    }
    lines = [
        (path, line if isinstance(line, str) else dump_line(line))
        for path in blobs
        for line in blobs[path]
    ]
    return {
        "feeds": pa.table(
            dict.fromkeys(
                ["result_prefix", "blob_prefix", "storage_url", "target_dir"],
                list("abc"),
            )
        ),
        "source_blobs": pa.table({"blob_path": list(blobs)}),
        "mirror_files": pa.table({"file_name": ["notes.txt", *mirrored_files]}),
        "dump_lines": pa.table(
            list(map(list, zip(*lines, ("unlisted", "1")))), ["blob_path", "line_text"]
        ),
    }


def make_published_extracts(*vehicles: int) -> pa.Table:
    rows = [
        m(veh=veh, oday="2024-10-29", tst="2024-10-29T12:00:00.000Z")
        for veh in vehicles
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(STANDARD_EXTRACT.schema))


QUALITY_RULES = "bad_dir bad_speed day_mismatch missing_dir missing_oday missing_tst no_position tsi_mismatch".split()

CASES = {
    "stage_counts": ReportCase(
        store(
            {
                "a/29-00": [
                    "",
                    " ",
                    "\t",
                    "1056",
                    m(route="01056"),
                    m(0, "vp"),
                    m(oday="NaN"),
                ]
                + [m(), m(oday=ODAY_MS + 1)],
                "a/29-01": [],
                "a/29-02": [
                    m(route=' "1059" '),
                    m(route="1059\t"),
                    m(dir=2),
                    m(dir="2.0"),
                ],
                "a/29-24": [m()],
            }
        ),
        "rows_read after_route after_type rows_kept outputs_touched",
        [(0, 0, 0, 0, 0), (4, 3, 3, 2, 2), (7, 4, 3, 2, 1)],
    ),
    "parse_problem_report": ReportCase(
        store({"a/29-00": ["NaN,x,6.0", ' "NA" , "y" ,b', "1", ",y,a", ',x,"2"', " "]}),
        "column_name absent empty unparsable parsed commonest_bad",
        [
            ("acc", 0, 3, 0, 2, None),
            ("desi", 1, 0, 4, 0, "x"),
            ("dir", 1, 0, 3, 1, "6.0"),
        ],
        "position <= 3",
    ),
    "operating_day_lineage": ReportCase(
        store(
            {
                "a/28-23": [m()],
                "a/29-03": [m(), m()],
                "a/29-07": [m()],
                "a/29-09": [m(oday=None)],
            }
        ),
        "days_after row_count first_hour last_hour share",
        [(-1, 1, 23, 23, 0.25), (0, 3, 3, 7, 0.75)],
    ),
    "cross_feed_overlap": ReportCase(
        store(
            {
                "a/29-00": [m(uuid=uuid) for uuid in "xxyz"],
                "b/30-05": [m(uuid=uuid) for uuid in ("x", "Y", None)],
            }
        ),
        "feed_a feed_b messages_a messages_b messages_shared",
        [("a", "b", 3, 2, 1), ("a", "c", 3, 0, 0), ("b", "c", 2, 0, 0)],
    ),
    "dump_coverage": ReportCase(
        store(
            {
                "a/29-12": [
                    m(),
                    *(
                        m(received_at=NOON_MS + ms)
                        for ms in (0, 59_999, 3_599_999, 3_600_000)
                    ),
                ]
            }
        ),
        "row_count misfiled_rows minutes_covered first_received last_received",
        [(5, 1, 2, 0, 3599.999)],
    ),
    "missing_hour_runs": ReportCase(
        store(
            {"a/28-00": [], "a/29-22": []},
            ("a_2024-10-28-05.csv", "a_2024-10-28-05.csv.gz"),
        ),
        "result_prefix first_hour hours hours_mirrored",
        [
            ("a", "2024-10-28-01", 45, 1),
            ("a", "2024-10-29-23", 1, 0),
            *((feed, "2024-10-28-00", 48, 0) for feed in "bc"),
        ],
    ),
    "availability_report": ReportCase(
        store(
            {"a/29-00": [], "a/29-01": []},
            ("a_2024-10-29-01.csv.gz", "a_2024-10-29-02.csv", "A_2024-10-29-00.csv"),
        ),
        "files_tried files_available files_missing files_present files_pending present_names",
        [*[(24, 0, 24, 0, 0, "")] * 2, (24, 2, 22, 1, 1, "a_2024-10-29-01.csv")],
    ),
    "output_group_names": ReportCase(
        [
            m(),
            m(oday=ODAY_MS + 1),
            m(oday=ODAY_MS - 1),
            m(dir=10),
            m(dir=2),
            m(route="01056"),
        ]
        + [m(route="1056 3", dir=-1), m(oday=math.nan), m(route=None)],
        "group_no outfile",
        [
            (number, f"hfp_2024-10-{name}.csv.gz")
            for number, name in enumerate(
                [
                    "29_01056_1",
                    "28_1056_1",
                    "29_1056_1",
                    "29_1056_2",
                    "29_1056_10",
                    "29_1056 3_-1",
                ],
                1,
            )
        ],
    ),
    "extract_reconciliation": ReportCase(
        {
            "vehicle_events": make_raw_table(m(veh=n) for n in (1, 1, 2, 3)),
            "published_extracts": make_published_extracts(1, 1, 1, 4, 4),
        },
        "in_both only_in_archive only_in_output repeats",
        [(1, 2, 1, 3)],
    ),
    "export_quoted_text": ReportCase(
        [m(0.0019, route="01056", headsign=' 5" \\', dl=-3, uuid="", oday=math.nan)],
        "record",
        [('"","01056",1,7,101,,"2024-10-29T12:00:00.001Z"," 5"" \\",-3',)],
    ),
    "column_profile": ReportCase(
        [
            m(spd=0.0, headsign="a"),
            m(spd=-0.0, headsign="A"),
            m(spd=math.nan, headsign="🚋🚋"),
            m(),
            m(spd=2.5),
        ],
        "row_count null_count nonfinite_count distinct_count min_value max_value max_length",
        [(5, 1, 1, 2, 0, 2.5, None), (5, 2, 0, 3, None, None, 2)],
        "column_name IN ('spd', 'headsign')",
    ),
    "event_rule_violations": ReportCase(
        [
            m(spd=60, tsi=NOON_MS // 1000),
            m(spd=60.1, dir=0),
            m(dir=None, lat=0, long=0),
            m(129_599.999),
            m(129_600),
        ]
        + [m(0.999, tsi=NOON_MS // 1000 + 1), m(math.nan, oday=None)],
        "rule_name rows_checked violations",
        [(rule, 7, 1) for rule in QUALITY_RULES],
    ),
    "topic_payload_mismatches": ReportCase(
        [
            m(
                5,
                route_id="1056 ",
                owner_operator_id="0007",
                journey_start_time="14:00:59",
            ),
            m(3, route_id="1056 "),
        ]
        + [m(1, route_id="1056"), m(tst=None, direction_id=2)],
        "field_name compared mismatches first_mismatch",
        [("dir", 1, 1, None), ("route", 3, 2, 3)],
    ),
    "delivery_latency": ReportCase(
        [
            m(tst=NOON_MS - latency, received_at=NOON_MS)
            for latency in (-1, 0, 60_000, 60_001)
        ],
        "received_hour deliveries median_ms p95_ms max_ms late_count early_count",
        [(0, 4, 30_000, 60_000.85, 60_001, 1, 1)],
    ),
    "vehicle_sensor_health": ReportCase(
        [
            m(received_at=NOON_MS + 5000, drst=False),
            m(lat=None, received_at=NOON_MS + 9000),
        ]
        + [
            m(10, lat=None, occu=0, received_at=NOON_MS + 15_000),
            m(veh=2, received_at=NOON_MS - 2001),
            m(veh=3),
        ],
        "reports located_share door_share occu_share median_lag_ms clock_suspect",
        [
            (1, 1, 0, 0, None, False),
            (1, 1, 0, 0, -2001, True),
            (2, 0.5, 0.5, 0.5, 5000, False),
        ],
    ),
    "repair_missing_keys": ReportCase(
        [
            m(0, dir=2),
            m(600),
            m(300, dir=None),
            m(900, oday=None, dir=2),
            m(900.001, dir=None),
        ],
        "tst dir repaired",
        [(300, 2, True), (900, 2, True), (900.001, None, False)],
    ),
    "repair_event_times": ReportCase(
        [
            m(tst=tst, received_at=NOON_MS + ms)
            for tst, ms in ((NOON_MS, 2000), (5, 302_000), (None, 302_001))
        ],
        "repaired_tst latency_ms",
        [(300, 2000), (302.001, None)],
    ),
    "message_corrections": ReportCase(
        [m(uuid=uuid, dl=dl) for uuid, dl in zip("aabbccd", (1, 2, 1, None, 1, 1, 1))],
        "column_name repeated_messages changed_messages",
        [("dl", 3, 2), ("route", 3, 0)],
        "column_name IN ('dl', 'route')",
    ),
    "signal_gaps": ReportCase(
        [
            m(0),
            m(60),
            m(121, lat=None),
            *make_stop_visit(1, 60, 90),
            *make_stop_visit(2, 90, 121),
        ],
        "gap_start gap_end gap_s other_messages",
        [(60, 121, 61, 1)],
    ),
    "position_jumps": ReportCase(
        [
            m(10 * n, lat=latitude_at_offset(metres))
            for n, metres in enumerate((0, 610, 0, 590, 9000))
        ],
        "tst speed_in speed_out",
        [(10, 61, 61)],
    ),
    "frozen_positions": ReportCase(
        [
            m(0, spd=2),
            m(15, spd=2.1),
            m(30),
            m(0, veh=2, spd=5),
            m(29.9, veh=2),
            m(0, veh=3, spd=2),
            m(60, veh=3),
        ],
        "frozen_from frozen_to fixes max_spd",
        [(0, 30, 3, 2.1)],
    ),
    "odometer_check": ReportCase(
        [
            m(s, odo=odo, lat=latitude_at_offset(metres))
            for s, odo, metres in (
                (0, 100, 0),
                (10, 150, 100),
                (10, 200, 100),
                (20, 0, 200),
            )
        ]
        + [m(30, odo=50, lat=latitude_at_offset(5000)), m(veh=2, odo=1)],
        "odo_m resets track_m ratio",
        [(150, 1, 200, 0.75)],
    ),
    "double_signed_trips": ReportCase(
        [
            m(0, veh=1),
            m(10, veh=1),
            m(10, veh=2),
            m(20, veh=2),
            m(20, veh=2),
            m(11, oper=8, veh=1),
            m(start="15:00"),
        ],
        "oper veh vehicles message_times is_primary overlaps_primary",
        [
            (7, 1, 3, 2, True, True),
            (7, 2, 3, 2, False, True),
            (8, 1, 3, 1, False, False),
        ],
    ),
    "journey_summary": ReportCase(
        [
            m(0, occu=3),
            m(10, lat=latitude_at_offset(100)),
            m(11, lat=latitude_at_offset(1000)),
            *make_stop_visit(1, 20, 30),
            m(-43_201, occu=99),
        ],
        "first_tst last_tst duration_s fixes stops_served distance_m max_occu",
        [(0, 30, 30, 3, 1, 100, 3)],
    ),
    "start_delays": ReportCase(
        [
            m(start="03:30", oday=ODAY_MS - 3 * DAY_MS),
            m(-35_990, "PDE", start="04:00"),
            m(0, "PDE", start="7:05"),
        ],
        "start planned_start delay_s",
        [("03:30", -214_200, None), ("04:00", -36_000, 10), ("7:05", None, None)],
    ),
    "vehicle_layovers": ReportCase(
        [
            m(0, dl=1),
            m(100, dl=-5),
            m(100, dl=-9),
            m(90, "ARS", route="1059"),
            m(95, dl=7, route="1059"),
        ],
        "journey_no first_dl previous_route previous_last_dl layover_s",
        [(1, 1, None, None, None), (2, 7, "1056", -5, -10)],
    ),
    "peak_vehicles_in_service": ReportCase(
        [
            m(0),
            m(10),
            m(5, start="15:00"),
            m(8, start="15:00"),
            m(10, veh=2),
            m(20, veh=2),
            m(20, veh=3),
        ],
        "journeys vehicles peak_vehicles peak_at",
        [(4, 3, 2, 10)],
    ),
    "dead_running": ReportCase(
        [
            m(0),
            m(60, lat=latitude_at_offset(100), journey_type="journey"),
            m(70, lat=latitude_at_offset(400)),
            m(131, lat=latitude_at_offset(500)),
        ],
        "service_m dead_m dead_share",
        [(100, 300, 0.75)],
    ),
    "resample_tracks": ReportCase(
        [m(10, lat=57.0), m(70, lat=57.6), m(135, lat=58.0)],
        "tick lat interpolated",
        [
            (15, 57.05, True),
            (30, 57.2, True),
            (45, 57.35, True),
            (60, 57.5, True),
            (135, 58, False),
        ],
    ),
    "standstill_episodes": ReportCase(
        [m(s, spd=spd) for s, spd in ((0, 0), (30, 0.49), (61, 0), (80, 0), (90, 0.5))]
        + [m(30, "DOO", stop=1), m(0, veh=2, spd=0), m(20, veh=2, spd=0)],
        "began ended duration_s at_stop",
        [(0, 20, 20, False), (0, 30, 30, True)],
    ),
    "stop_visits": ReportCase(
        [
            *make_stop_visit(2, 10, 20),
            *make_stop_visit(2, 50, 60),
            m(10, "PDE", stop=1),
            m(12, "DOO", stop=2),
            m(5, "DOC", stop=3),
        ]
        + make_stop_visit(4, 100, 90),
        "stop visit_no arrival doors_opened doors_closed departure dwell_s",
        [
            (1, 1, None, None, None, 10, None),
            (2, 2, 10, 12, None, 60, 50),
            (4, 3, 100, None, None, 90, -10),
        ],
    ),
    "door_open_spells": ReportCase(
        [
            m(10, "DOO", stop=5),
            m(10, "DOO", stop=4),
            *(m(s, "DOO") for s in (15, 30, 40)),
        ]
        + [m(s, "DOC") for s in (0, 20, 30)],
        "opened_at closed_at open_s stop",
        [(10, 20, 10, 4), (30, 30, 0, None), (40, None, None, None)],
    ),
    "dwell_time_profile": ReportCase(
        [
            row
            for veh, dwell in enumerate((-1, 0, 10, 1800, 1801))
            for row in make_stop_visit(1, 0, dwell, veh=veh)
        ],
        "local_hour visits mean_s median_s p90_s",
        [(14, 3, 603.333, 10, 1442)],
    ),
    "stop_locations": ReportCase(
        [
            m(0, "DOO", stop=1, lat=latitude_at_offset(metres))
            for metres in (1, 1, 1, 20, 40, 100)
        ],
        "points far_points max_offset_m",
        [(4, 1, 70)],
    ),
    "match_nearest_stop": ReportCase(
        [
            m(0, "DOO", stop=2),
            m(0, "DOO", stop=1),
            m(0, "DOO", stop=3, lat=latitude_at_offset(150)),
        ]
        + [
            m(n, lat=latitude_at_offset(metres))
            for n, metres in enumerate((10, 80, 249.9, 250.1))
        ],
        "tst nearest_stop distance_m",
        [(0, 1, 10), (1, 3, 70), (2, 3, 99.9), (3, None, None)],
    ),
    "locate_stop_events": ReportCase(
        [m(0), *(m(s, "ARS", lat=None) for s in (-1, 0, 30, 30.001))],
        "tst fix_tst",
        [(-1, None), (0, 0), (30, 0), (30.001, None)],
    ),
    "stop_network_components": ReportCase(
        rides((5, 3, 10), (4, 3, 7200), (8, 9, 10), (9, 5, 7201)),
        "stop component component_size",
        [(3, 3, 3), (4, 3, 3), (5, 3, 3), (8, 8, 2), (9, 8, 2)],
    ),
    "fastest_times_from_hub": ReportCase(
        rides((1, 2, 100), (1, 2, 200), (2, 3, 10), (1, 3, 500), (4, 3, 5)),
        "stop hub ride_s",
        [(1, 1, 0), (2, 1, 150), (3, 1, 160)],
    ),
    "link_run_times": ReportCase(
        rides(*((1, 2, s) for s in (0, 100, 200, 7200, 7201))),
        "hops p10_s median_s p90_s lost_s",
        [(3, 120, 200, 5800, 7160)],
    ),
    "stop_pair_travel_times": ReportCase(
        [
            *make_stop_visit(1, -5, 0),
            *make_stop_visit(2, 100, 110),
            *make_stop_visit(3, 7200, 7205),
            *make_stop_visit(4, 7311, 7320),
        ]
        + [
            *make_stop_visit(1, -5, 0, route="1059"),
            *make_stop_visit(2, 200, 200, route="1059"),
        ],
        "from_stop to_stop rides routes min_s median_s p95_s",
        [
            (1, 2, 2, 2, 100, 150, 195),
            (1, 3, 1, 1, *[7200] * 3),
            (2, 3, 1, 1, *[7090] * 3),
            (3, 4, 1, 1, *[106] * 3),
        ],
    ),
    "route_time_profile": ReportCase(
        [
            m(0, drst=True),
            *(
                m(s, odo=odo)
                for s, odo in (
                    (0, 0),
                    (10, 0),
                    (40, 0),
                    (50, 100),
                    (81, 150),
                    (91, 150),
                )
            ),
        ]
        + [
            m(0, veh=2, odo=99),
            m(20, veh=2, odo=120),
            m(0, veh=3, odo=5),
            m(5, veh=3, odo=9),
            m(900, veh=3, odo=8),
        ],
        "section_m journeys doors_s held_s driving_s",
        [(0, 2, 5, 15, 15), (100, 1, 0, 10, 0)],
    ),
    "stop_headways": ReportCase(
        [
            m(s, "ARS", stop=1, veh=veh)
            for veh, s in ((1, 0), (1, 500), (2, 0), (3, 120), (4, 241))
        ]
        + [m(0, "ARS", stop=2, veh=veh) for veh in (1, 2)],
        "stop headways mean_s max_s bunched mean_wait_s",
        [(1, 3, 80.333, 121, 2, 60.251), (2, 1, 0, 0, 1, None)],
    ),
    "route_punctuality": ReportCase(
        [
            m(0, "PDE", stop=stop, dl=dl)
            for stop, dl in (
                *enumerate((60, 61, -180, -181, -3601)),
                (9, 0),
                (9, -3600),
            )
        ],
        "level departures early on_time late mean_delay_s",
        [(level, 5, 1, 2, 2, 768) for level in ("all", "day", "operator", "route")],
    ),
    "traffic_light_requests": ReportCase(
        [
            *(m(s, "TLR") for s in (0, 10, 100, 200)),
            *(m(s, "TLA") for s in (70, 100, 261)),
        ],
        "requests answered mean_answer_s max_answer_s",
        [(4, 2, 30, 60)],
    ),
    "occupancy_profile": ReportCase(
        [
            m(0, "PDE", stop=stop, veh=veh, occu=occu)
            for stop, veh, occu in ((1, 1, 80), (1, 1, 101), (1, 2, 79))
        ]
        + [m(0, "PDE", stop=2, veh=1, occu=100), m(0, "PDE", stop=2, veh=2, occu=59)],
        "stop departures mean_occu max_occu crowded_share is_peak",
        [(1, 2, 79.5, 80, 0.5, True), (2, 2, 79.5, 100, 0.5, False)],
    ),
    "route_stop_patterns": ReportCase(
        [
            m(0, event_type, stop=stop, veh=veh)
            for veh in (1, 2)
            for event_type, stop in (("ARS", 10), ("PAS", 9), ("DOO", 8))
        ]
        + [
            m(0, "PDE", stop=10, veh=3),
            m(1, "PDE", stop=9, veh=3),
            m(0, "ARS", stop=1, veh=4),
            m(veh=5),
        ],
        "pattern_rank pattern stops journeys share",
        [(1, "9>10", 2, 2, 0.5), (2, "10>9", 2, 1, 0.25), (3, "1", 1, 1, 0.25)],
    ),
    "transfer_waits": ReportCase(
        [m(0, "ARS", stop=1), m(100, "PDE", stop=1, dir=2)]
        + [
            m(s, "PDE", stop=1, veh=s, route=route)
            for route, s in zip("AAABC", (59, 60, 70, 1800, 1801))
        ],
        "to_route connections mean_wait_s max_wait_s",
        [("A", 1, 60, 60), ("B", 1, 1800, 1800)],
    ),
    "vehicle_bunching": ReportCase(
        [m(0, veh=1), m(30, veh=1), m(0, veh=3, dir=2)]
        + [
            m(s, veh=2, lat=latitude_at_offset(metres))
            for s, metres in ((29, 301), (30, 299), (59, 5000))
        ],
        "veh slots bunched_slots first_bunched",
        [(1, 2, 1, 30), (2, 2, 1, 30), (3, 1, 0, None)],
    ),
    "speed_grid": ReportCase(
        [
            *[m(hdg=44, spd=1.9)] * 2,
            m(hdg=315, spd=2, veh=2),
            m(hdg=45, spd=60, lat=-6e-7),
            m(hdg=360, spd=5),
        ],
        "cell_lat cell_long heading samples vehicles mean_spd slow_share",
        [(-1, 12_800, "E", 1, 1, 60, 0), (57_200, 12_800, "N", 2, 2, 1.95, 0.5)],
    ),
    "overlapping_routes": ReportCase(
        [
            m(route=route, lat=57.2 + 0.002 * cell)
            for route, cells in {
                "A": [0, 1],
                "B": [0, 1, 2, 3],
                "C": [1, 2, 4],
                "D": [0] * 100 + [9],
            }.items()
            for cell in cells
        ],
        "route_a route_b similarity",
        [("A", "B", 0.5), ("A", "D", 0.5)],
    ),
    "approx_busiest_cells": ReportCase(
        [
            *[m()] * 991,
            *[m(lat=57.2011)] * 5,
            *[m(long=25.6021)] * 4,
            *[m(lat=0, long=0)] * 900,
        ],
        "cell_lat cell_long estimated_rows total_rows",
        [(57_200, 12_800, 991, 1000), (57_201, 12_800, 5, 1000)],
    ),
    "request_manifests": ReportCase(
        {
            "run_requests": pa.table(
                {
                    "request_id": [1, 2, 3],
                    "run_date": ["2024-02-29", "2023-02-29", "2024-02-29"],
                    "blob_prefixes": ["/a/,b//", "a", "a,b"],
                    "result_prefixes": ["x,y", "x", "x"],
                    "storage_url": ["s/"] * 3,
                    "target_dir": ["/t/"] * 3,
                }
            )
        },
        "request_id feed_no local_path full_url",
        [
            (1, 1, "/t/x_2024-02-29-23.csv", "s/a/2024-02-29-23.csv"),
            (1, 2, "/t/y_2024-02-29-23.csv", "s/b//2024-02-29-23.csv"),
        ],
        "date_hour_str >= '2024-02-29-23' OR request_id > 1",
    ),
    "slow_traffic_hotspots": ReportCase(
        [
            m(
                veh=veh,
                spd=2 if (north, veh) == (2, 1) else 1.9,
                lat=57.2 + north * 2e-4,
                long=25.6 + east * 4e-4,
            )
            for north, east in ((0, 1), (1, 0), (2, 0), (3, 0))
            for veh in (1, 2)
        ],
        "cell_lat hotspot_lat hotspot_long hotspot_cells",
        [
            (286_000, 286_000, 64_001, 2),
            (286_001, 286_000, 64_001, 2),
            (286_003, 286_003, 64_000, 1),
        ],
    ),
}


def plain(value):
    if isinstance(value, datetime.datetime):
        value = (value - at(0)).total_seconds()
    return round(value, 3) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future of the result rows per selected case. Small queries leave most cores idle, so run them concurrently."""

    def run_case(name: str, folder) -> list[tuple]:
        inputs, columns, _, where = CASES[name]
        for table_name, table in (
            inputs
            if isinstance(inputs, dict)
            else {"vehicle_events": make_raw_table(inputs)}
        ).items():
            pq.write_table(
                table, folder / f"{table_name}.parquet", write_statistics=False
            )
        return collect_sorted_rows(
            reports()[name](spark, str(folder)).filter(where).select(columns.split())
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    names = (item.callspec.params["name"] for item in selected_tests)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert [tuple(map(plain, row)) for row in results[name].result()] == CASES[
        name
    ].expected


def test_splitting_journey_into_buckets_counts_each_ride_once(spark):
    events_df = make_events_df(
        spark,
        [
            row
            for stop in range(30)
            for row in make_stop_visit(stop, 500 * stop, 500 * stop + 10)
        ],
    )
    travel_times_df = stop_pair_travel_times(events_df, calls_per_lane=4).select(
        "from_stop", "to_stop", "rides", "min_s"
    )
    assert collect_sorted_rows(travel_times_df) == [
        (a, b, 1, 500 * (b - a) - 10)
        for a in range(30)
        for b in range(a + 1, min(a + 15, 30))
    ]
