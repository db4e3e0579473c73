"""A small synthetic network in which every data quality issue the sources allow occurs frequently.

Low-cardinality keys make collisions common. Any value can be null and any row can be duplicated. Numbers include
threshold values, NaN and infinity, and strings include blank, quoted and accented values. Timestamps fall on
boundaries, before the Unix epoch and in New York's spring daylight saving time gap.
"""

import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import product

from hfc_analytics import schemas
from tests.support import INF, NAN, jan

HUBS = ["h1", "H1", ""]
CMTS = ["c1", "c1 ", "é"]
DOMAINS = ["m1", "m 2", ""]
CHANNELS = ["us2", "us10", "US2", "", "a,b", "us3"]
NODES = [
    "n2",
    "n10",
    "NA",
    "007",
    "7",
    "",
    'q"uo,te',
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f4e1",
]
MODEMS = [f"02:{i:02x}" for i in range(40)] + ["02:0A", ""]
PATHS = [
    "",
    " ",
    "NA",
    "null",
    "007",
    ' a,"b" ',
    "back\\slash\\",
    "line\nfeed",
    "cr\r\nlf\r",
    "#x",
    "ñ" * 2000,
]
DAYS = [jan(day) for day in range(17, 31) if day != 24]
EDGE_CASE_TIMESTAMPS = [
    jan(22, "06:00"),
    jan(22, "05:59:59.999999"),
    jan(29, "06:00"),
    jan(29, "06:00:00.000001"),
    jan(15, "06:00"),
    datetime(1969, 12, 31, 23, 50, 0, 500000),
    datetime(1970, 1, 1, 0, 3),
    datetime(2023, 3, 12, 1, 55),
    datetime(2023, 3, 12, 2, 5),
    datetime(2023, 3, 12, 3, 5),
]
# Synthetic feed lines, deliberately malformed for the tests.
MALFORMED_LINES = [
    None,
    "",
    " ",
    ",,,,",
    "HUB_ID,CMTS_ID,CABLE_MAC,SCQAM_UTILIZATION,START_TIME",
    "hub_id,cmts_id,cable_mac,scqam_utilization,start_time",
    "h,c,m,1,2,2024-01-28 00:00:00",
    "h,c,2024-01-28 00:00:00",
    *(
        f"h,c,m,{value},2024-01-28 00:00:00"
        for value in ("NaN", "18%", "1e3", "+1", ".5", "5.", " 5", "5\n", "٣")
    ),
    *(
        f"h,c,m,{value},{timestamp}"
        for value in ("5", "x")
        for timestamp in (
            "2023-02-29 00:00:00",
            "2024-13-01 00:00:00",
            "2024-01-28 24:00:00",
            "2024-01-28 23:59:60",
            "0000-01-01 00:00:00",
            "2024-01-28T00:00:00",
            "2024-01-28 00:00:00\n",
            "2024-01-28 00:00:00.5",
            "2024-1-28 00:00:00",
        )
    ),
]


def generate_edge_case_network(seed: int = 1) -> dict[schemas.SourceTable, list[tuple]]:
    """Generate edge-case rows for every source table."""
    rng = random.Random(seed)
    choice = rng.choice

    def inject_nulls_and_duplicates(rows: Iterator[tuple]) -> list[tuple]:
        rows_with_nulls = [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in rows
        ]
        dirty_rows = rows_with_nulls + rng.sample(
            rows_with_nulls, len(rows_with_nulls) // 8
        )
        rng.shuffle(dirty_rows)
        return dirty_rows

    def choose_cmts_and_domain(modem: str) -> tuple[str, str]:
        index = MODEMS.index(modem)
        return (
            (CMTS[index % 3], DOMAINS[index // 3 % 3])
            if rng.random() < 0.9
            else (choice(CMTS), choice(DOMAINS))
        )

    def generate_modem_days(row_counts: list[int]) -> Iterator[tuple[date, str]]:
        return (
            (day, modem)
            for day, modem in product(DAYS, MODEMS)
            for _ in range(choice(row_counts))
        )

    def generate_utilization() -> float:
        return (
            choice([NAN, -1.0, 80.0, 80.25, 255.0])
            if rng.random() < 0.1
            else rng.randrange(120, 160) / 4
        )

    def generate_samples(*series_keys: list) -> Iterator[tuple]:
        offsets = [
            timedelta(minutes=minutes) for minutes in (0, 14, 20, 34, 40, 50, 70, 100)
        ]
        for series in product(*series_keys):
            for day, offset in product(range(8, 31), offsets):
                if rng.random() < 0.7:
                    timestamp = (
                        jan(day, "23:10")
                        + offset
                        + timedelta(microseconds=choice([0, 0, 0, 1, 999_999]))
                    )
                    value = generate_utilization() + (50 if day % 7 == 3 else 0)
                    yield (
                        HUBS[0] if rng.random() < 0.9 else choice(HUBS)
                    ), *series, value, timestamp
                    if rng.random() < 0.1:
                        yield choice(HUBS), *series, value + 1, timestamp
            yield from (
                (choice(HUBS), *series, choice([90.0, 20.0]), timestamp)
                for timestamp in EDGE_CASE_TIMESTAMPS
            )
        first_series = [keys[0] for keys in series_keys]
        yield from (
            ("overflowing", *first_series, value, jan(23, "12:00"))
            for value in (INF, -INF, 1e19)
        )

    def generate_readings() -> Iterator[tuple]:
        for day, modem in generate_modem_days([0, 1, 2, 2, 3, 3, 4, 8, 9]):
            cer = choice([0.0] * 20 + [0.25, 0.26, 1.0, 1.01, NAN, INF])
            ccer = choice([0.0] * 20 + [5.0, 5.01, 50.0, 50.01, NAN, -INF])
            signal_metrics = choice([NAN, 28.5, 30.0, 33.1, 36.7]), choice(
                [NAN, 40.0, 43.25, 51.5]
            )
            service_state = choice(
                ["none(0)"] * 60 + ["None(0)", "none(0) ", "partial(2)"]
            )
            yield day, choice(PATHS), *choose_cmts_and_domain(modem), modem, choice(
                CHANNELS
            ), cer, ccer, *signal_metrics, service_state

    def generate_plant_records() -> Iterator[tuple]:
        timestamps = [
            jan(day, time) for day in (3, 10, 18, 25) for time in ("00:00", "22:00")
        ]
        old_node_names = [f"old{i}" for i in range(25)]
        for cmts, channel in product(CMTS, CHANNELS):
            for _ in range(4):
                yield cmts, channel, choice(old_node_names), choice(
                    ["UP"] * 6 + ["DOWN", "up", "UP "]
                ), choice(timestamps)
            for _ in range(choice([0, 1, 2])):
                yield cmts, channel, choice(NODES), "UP", jan(
                    28 if cmts == CMTS[2] else 30, "22:00"
                )

    speeds = [0, 1, 100_000_000, 300_000_000, 5_000_000_000]
    downstream_samples = inject_nulls_and_duplicates(generate_samples(CMTS, DOMAINS))
    return {
        schemas.READINGS: inject_nulls_and_duplicates(generate_readings()),
        schemas.STATUS: inject_nulls_and_duplicates(
            (
                day,
                choose_cmts_and_domain(modem)[0],
                modem,
                choice([0, 96] if day.day in (19, 20, 21) else [0, 50, 96, 96, 96]),
                resets,
            )
            for day, modem in generate_modem_days([0, 1, 1, 1, 1, 2, 3])
            for resets in [choice([-1, 0, 0, 0, 0, 3, 4])]
        ),
        schemas.PROFILES: inject_nulls_and_duplicates(
            (day, *choose_cmts_and_domain(modem), modem, choice(speeds), choice(speeds))
            for day, modem in generate_modem_days([0, 1, 1, 2])
        ),
        schemas.ATTRIBUTES: inject_nulls_and_duplicates(
            (
                choice(MODEMS),
                choice(
                    ["docsis20", "docsis30", "docsis31", "docsis40", "DOCSIS20", ""]
                ),
            )
            for _ in range(60)
        ),
        schemas.UP_SAMPLES: inject_nulls_and_duplicates(
            generate_samples(CMTS, DOMAINS, [1, 2])
        ),
        schemas.DOWN_SAMPLES: downstream_samples,
        schemas.MINISLOTS: inject_nulls_and_duplicates(
            (
                jan(rng.randint(1, 30)),
                choice(CMTS),
                choice(DOMAINS),
                choice(CHANNELS),
                generate_utilization(),
            )
            for _ in range(900)
        ),
        schemas.UP_CHANNELS: inject_nulls_and_duplicates(
            (choice(CMTS), choice(DOMAINS), choice([1, 2]), choice(CHANNELS))
            for _ in range(70)
        ),
        schemas.DOWN_CHANNELS: inject_nulls_and_duplicates(
            (
                choice(CMTS),
                choice(DOMAINS),
                choice(CHANNELS),
                choice([6_000_000, 96_000_000, 0, -1]),
            )
            for _ in range(50)
        ),
        schemas.NODE_MAP: [
            *inject_nulls_and_duplicates(
                (choice(CMTS), choice(CHANNELS), choice(NODES)) for _ in range(24)
            ),
            (CMTS[0], None, "no channel"),
            (None, None, "no CMTS"),
            (CMTS[0], CHANNELS[3], None),
        ],
        schemas.PLANT_MAP: inject_nulls_and_duplicates(generate_plant_records()),
        schemas.FEED_LINES: _generate_feed_lines(rng, downstream_samples),
    }


def _generate_feed_lines(
    rng: random.Random, downstream_samples: list[tuple]
) -> list[tuple]:
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.5, 0, 60, 60, 61.5, 900, 3600, 90_000)
    ]
    lines = [
        (
            event_time + rng.choice(delays),
            ",".join("" if value is None else str(value) for value in fields)
            + f",{truncated_time}",
        )
        for *fields, event_time in downstream_samples
        if event_time and event_time >= jan(28, "00:00")
        for truncated_time in [event_time.replace(microsecond=0)]
    ]
    edge_case_lines = [
        "h,c,m,-0007.50,0001-01-01 00:00:00",
        "line\nfeed,c,m,,2023-03-12 02:30:00",
    ]
    lines += [(jan(29, "12:00"), line) for line in MALFORMED_LINES + edge_case_lines]
    lines.append((datetime(2024, 2, 2), "h,c,m,1,9999-12-31 23:59:59"))
    return [(line_number, *line) for line_number, line in enumerate(lines)]
