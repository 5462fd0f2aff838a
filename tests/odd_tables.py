"""Small synthetic test tables covering boundary values, nulls, duplicates and malformed text."""

import gzip
import json
import math
from functools import cache
from random import Random

from tests.building import (
    MIDNIGHT,
    announcement_payload,
    at,
    record_line,
    gzip_lines,
    make_reading,
    recommendation_payload,
    record_file_name,
    step_message,
    make_bucket_object,
)

HOT_ACCOUNT = "00"
ACCOUNTS = [
    HOT_ACCOUNT,
    HOT_ACCOUNT,
    HOT_ACCOUNT,
    "111",
    "",
    " a",
    "A",
    "a",
    'q"\\é😀',
    "*",
]
REPLIES = [
    None,
    "",
    " \t\r\n",
    "Walk.",
    'Two\nlines, "quoted" \\ 😀',
    "long " * 3_000,
    "\u00a0",
]

EDGE_CASE_LINES = [
    "",
    " \t\r",
    "{bad json",
    "[1]",
    "7",
    "null",
    '"text"',
    f"[{record_line('a', 0)}]",
    record_line("a", 0) + record_line("a", 1),
    record_line("a", 0) + ",1",
    record_line("a", 0) + "]",
    record_line("a", 0)[:-1] + ",}",
    record_line("a", 0).replace('"', "'"),
    "\ufeff" + record_line("a", 0),
    f"  {record_line('a', 2)} \r",
    record_line(7, 0),
    record_line(None, 0),
    record_line("a", 3, 1.0),
    record_line("a", 3, "3"),
    record_line("a", 3, True),
    record_line("a", 3, 2**63),
    record_line("a", 4, 1, "100"),
    record_line("a", 4, 1, math.nan),
    record_line("a", 4, 1, [100]),
    record_line("a", 5, None, None),
    record_line("a", 6, 1, 100).replace("100}", "1e999}"),
    record_line("a", 7, 1, 100).replace("100}", "1.5E2}"),
    record_line("a", -MIDNIGHT),
    record_line("a", -MIDNIGHT - 1),
    record_line("a", 4_102_444_800 - MIDNIGHT),
    record_line("a", 8).replace("account", "Account"),
    record_line("a", 9).replace("account", "\\u0061ccount"),
    record_line("a", 10)[:-1]
    + ', "account": "again", "more": {"account": 1}, "ok": true, "": []}',
    '{"time": 1741478411.0000005, "account": "a"}',
    '{"account": "a", "time": "1741478400"}',
    '{"account": "a"}',
    "{}",
]

EDGE_CASE_TIMESTAMPS = [
    "2025-03-09T00:00:00.5Z",
    "2025-03-09T05:30:00.123456+05:30",
    "2025-03-08T23:30:00-00:30",
    "2024-02-29T00:00:00",
    "2025-02-29T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09T00:00:60",
    "2025-03-09 00:00:00",
    "2025-03-09T00:00:00.1234567",
    "2025-03-09T00:00:00+0530",
    "2025-03-09T00:00:00\n",
    "2025-03-09",
    1741478400,
]


@cache
def odd_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return shuffled edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    readings, objects = _readings(rng), _objects(rng)
    tables = {
        "readings": readings,
        "record_lines": _record_lines(rng, readings),
        "bucket_objects": objects,
        "announcements": _deliveries(rng, _announcements(rng, objects)),
        "step_messages": _deliveries(rng, _step_messages(rng)),
        "recommendation_messages": _deliveries(rng, _recommendation_messages(rng)),
        "stored_recommendations": _stored_recommendations(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _readings(rng: Random) -> list[tuple]:
    rows = []
    for account in ACCOUNTS:
        level, pace = 100.0, 0
        for seconds in range(-50_400, 9_000, 300):
            if rng.random() < 0.15:
                level = rng.choice(
                    [53.9, 54.0, 69.9, 70.0, 100.05, 140.0, 180.0, 195.0, 250.1]
                )
                pace = rng.choice([0, 0, 0, 20, 299, 300, 900 * (account != "a")])
            if account == "A" and seconds // 3_000 % 3 == 0 or rng.random() < 0.05:
                continue
            time = seconds + rng.choice([0, 0, 0.25, 60, 299.999])
            steps = rng.choice([pace] * 20 + [None, -5])
            edge_case_levels = [
                None,
                math.nan,
                math.inf,
                0.0,
                999.0,
                level + rng.random(),
            ]
            delay = rng.choice(
                [0, 1, 299, 300, 360, 600, 900, 1_200, 90_000, -180, -181]
            )
            measured_level = rng.choice([level] * 60 + edge_case_levels)
            rows.append(
                make_reading(account, time, steps, measured_level, seconds + delay)
            )
    rows += [make_reading("no levels", n * 300, n, None) for n in range(20)]
    rows += [make_reading("no steps", n * 300, None, 80.0 + n) for n in range(20)]
    rows += [make_reading("constant", n * 300, 5, 100.1) for n in range(30)]
    rows += [make_reading("night walk", n * 300, 400, 60.0 + n) for n in range(-2, 1)]
    rows += [
        make_reading("gaps", seconds) for seconds in (-1_800, 0, 1_800.5, 3_900, 5_700)
    ]
    rows += [
        make_reading("below zero", 0, -3, -0.04),
        make_reading("silent", -87_300, None, None),
    ]
    rows += [make_reading("ahead", 365 * 86_400, received=0), make_reading(None, 0)]
    edge_case_times = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        4_102_444_799.5,
        4_102_444_800.0,
        1.7e12,
    ]
    rows += [("clock", time, 1, 100.0, at(0)) for time in edge_case_times]
    resent_rows = [
        (*row[:2], rng.choice([row[2], None, 1]), rng.choice([row[3], None]), row[4])
        for row in rng.sample(rows, 100)
    ]
    late_rows = [(*row[:4], at(100_000)) for row in rng.sample(rows, 30)]
    return (
        rows
        + resent_rows
        + late_rows
        + rng.sample(rows, 100)
        + [make_reading(HOT_ACCOUNT, 0, 1)] * 300
    )


def _record_lines(rng: Random, readings: list[tuple]) -> list[tuple]:
    known_account_readings = [row for row in readings if row[0] in ACCOUNTS]
    lines = [
        record_line(
            account, time - MIDNIGHT + rng.choice([0, 0, 7, 70_000]), steps, level
        )
        for account, time, *_ in rng.sample(known_account_readings, 60)
        + [make_reading(HOT_ACCOUNT, 0)]
        for steps, level in rng.sample([(None, 90.5), (4, None), (9, 120)], 2)
    ]
    file_names = [
        record_file_name(1, 11, 0),
        record_file_name(0, 0, 0),
        record_file_name(0, 0, 60) + ".tmp",
        "notes",
    ]
    return [
        (rng.choice(file_names), n, line)
        for n, line in enumerate(lines + EDGE_CASE_LINES, start=1)
    ]


def _objects(rng: Random) -> list[tuple]:
    def make_lines(seconds: int) -> list[str]:
        account = rng.choice(ACCOUNTS)
        level = rng.choice([None, 0, 69.9, 70, 140, 140.1])
        return [
            record_line(
                account, seconds + offset, rng.choice([0, 0, 7, -2, None]), level
            )
            for offset in rng.choices([0, 0.5, 59.999], k=rng.randint(1, 3))
        ]

    devices = [(1, 11), (11, 1), ("07", 5), (7, "05"), (0, 0), (31, 9), (32, 9)]
    rows = [
        make_bucket_object(
            record_file_name(*device, seconds),
            gzip_lines(*make_lines(seconds)),
            seconds - rng.choice([600, 180, 120.000001, 60, 0, -1]),
        )
        for device in devices
        for seconds in [-3_660, -3_600, *range(-600, 600, 60), 181, 3_720, 3_721]
        if rng.random() < 0.8
    ]
    valid_gzip = gzip_lines(record_line("a", 0, 5))
    contents = [
        None,
        b"",
        gzip.compress(b""),
        gzip.compress(b"\n"),
        valid_gzip[:-3],
        valid_gzip[:-8] + bytes(8),
        valid_gzip + b"\0",
        valid_gzip + valid_gzip,
        record_line("a", 0).encode(),
        gzip.compress(
            f"{record_line('a?', 0)}\n{record_line('a', 1)}".encode().replace(
                b"?", b"\xff"
            )
        ),
        gzip_lines(*EDGE_CASE_LINES),
        gzip_lines(
            *(
                record_line(HOT_ACCOUNT, n % 900, n, rng.uniform(50, 200))
                for n in range(2_500)
            )
        ),
    ]
    rows += [
        make_bucket_object(record_file_name(2, n, 0), content)
        for n, content in enumerate(contents)
    ]
    name = record_file_name(3, 3, 60)
    edge_case_names = [
        "",
        "notes.gz",
        f"old/{name}",
        f"{name}.tmp",
        f"{name}/",
        name.upper(),
        f"/{name}",
    ]
    edge_case_names += [f"records_3_3_{'9' * digits}.gz" for digits in (18, 19)]
    rows += [
        make_bucket_object(file_name, valid_gzip)
        for file_name in [name, *edge_case_names]
    ]
    return [
        *rows,
        make_bucket_object(name, gzip_lines(record_line("b", 0, 1)), bucket="other"),
    ]


def _announcements(rng: Random, objects: list[tuple]) -> list[tuple]:
    file_names = [object_name.removeprefix("data/") for _, object_name, *_ in objects]
    name = record_file_name(3, 3, 60)
    payloads = [
        announcement_payload(name)
        for name in file_names[5:] + rng.sample(file_names, 10) + ["gone.gz"]
    ]
    payloads += [announcement_payload(name)] * 60
    payloads += [
        announcement_payload(name, event_time=time) for time in EDGE_CASE_TIMESTAMPS
    ]
    payloads += [
        announcement_payload(name, bucket_name="other", account_id=7, extra=[1]),
        announcement_payload(name, folder_name="data/"),
        announcement_payload(name, bucket_name=None),
        announcement_payload(name, file_name=3),
        announcement_payload(name)[:-1],
        announcement_payload(name) + "x",
        json.dumps(announcement_payload(name)),
    ]
    return [
        (rng.choice([-3_700, -600, -0.5, 0, 299.9, 300, 600]), payload)
        for payload in payloads
    ]


def _step_messages(rng: Random) -> list[tuple]:
    valid = step_message("a", 1)
    payloads = [
        step_message(rng.choice(ACCOUNTS), rng.randint(-5, 900)) for _ in range(150)
    ]
    payloads += [
        json.loads(valid),
        json.dumps(valid),
        valid[:-1],
        f" {valid}\n",
        valid + valid,
    ]
    payloads += [step_message("lone", 1), step_message(None, 1), step_message("a", 1.0)]
    return [(_publish_time(rng), payload) for payload in payloads]


def _recommendation_messages(rng: Random) -> list[tuple]:
    levels = [0, 0.0, -1.5, 69.99999, 70, 140, 140.00001, "99", None]
    payloads = [
        recommendation_payload(
            *map(rng.choice, [ACCOUNTS, [0, 0, 35, 80, -2, 1.5], levels, REPLIES])
        )
        for _ in range(400)
    ]
    return [(_publish_time(rng), payload) for payload in payloads]


def _publish_time(rng: Random) -> float:
    return rng.randrange(-12, 12) * 300 + rng.choice([0, 0, 0.000001, 17])


def _deliveries(rng: Random, messages: list[tuple]) -> list[tuple]:
    """Add payloads that are invalid on every topic, assign message IDs and simulate redeliveries."""
    messages = messages + [(0, payload) for payload in (None, "", "[]", "{}", "null")]
    rows = [(n, at(seconds), payload) for n, (seconds, payload) in enumerate(messages)]
    return rows + rng.choices(rows, k=30) + [rows[0]] * 40


def _stored_recommendations(rng: Random) -> list[tuple]:
    column_values = [
        [*ACCOUNTS, None],
        [at(seconds) for seconds in (-86_400, -300, 0, 300, 301)],
        [None, 0, 0, 20, -5],
        [None, math.nan, math.inf, 0.0, 69.9999999, 70.0, 100.4, 140.0, 10_001.0, -1.0],
        REPLIES,
        [at(400), at(401)],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(250)]
    return rows + rng.sample(rows, 20)
