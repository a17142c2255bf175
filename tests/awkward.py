"""Small synthetic input tables covering boundary values, adversarial strings and hot keys."""

import math
import random
from datetime import date, datetime, timedelta

from ridelens.operators.deliveries import HEADER
from ridelens.schemas import MEASURES
from tests.support import workbook

ROUTES = [
    "41S Tarnwick",
    "41S Tarnwick Express",
    "41N Quillmere",
    "41s tarnwick",
    "41S Tarnwick ",
    "Pr\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Pre\N{COMBINING ACUTE ACCENT}",
    'a/b=c%20, "d"\\',
    "two\nlines",
    "\N{BUS}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "morning",
    "007",
    "long note " * 60,
    " ",
    "",
]
STOPS = [
    "Mill St.",
    "mill st.",
    "Mill St. ",
    "`Quay`",
    "one\r\ntwo",
    "lone\rreturn",
    '"',
    "#1",
    "null",
    "007",
    "",
]
RIDERS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1, *range(1, 40)]

# Dates covering a leap day, both DST transitions, October in two different years, and ISO week 53 across New Year.
DAYS = [
    start + timedelta(offset)
    for start in (
        date(2019, 10, 5),
        date(2020, 2, 27),
        date(2020, 10, 3),
        date(2020, 10, 28),
        date(2020, 12, 26),
    )
    for offset in range(12)
]

BAD_DATES = [
    "",
    " ",
    "2021-02-30",
    "2021-3-1",
    "2021-03/01",
    "0000-01-03",
    "2021-03-01T08",
    "\t2021-03-01",
    None,
]
BAD_TIMES = [
    "",
    " ",
    "24:00",
    "8:60",
    "8:5",
    "008:00",
    "8:00:60",
    "8:00\n",
    "8:00 AM",
    None,
]
BAD_TIMES += ["\N{FULLWIDTH DIGIT EIGHT}:00", "\N{NO-BREAK SPACE}8:00"]


def tables():
    """Generate the rows for each input table, keyed by table name."""
    rng = random.Random(7)
    fare_taps = [(object_id, *_make_raw_tap(rng)) for object_id in range(4000)]
    return {
        "fare_taps": fare_taps,
        "tap_updates": [
            _make_update(rng, update_id, fare_taps)
            for update_id in rng.sample(range(500), 500)
        ],
        "tap_files": _make_tap_files(rng),
        "boardings": _make_boardings(rng),
        "timetable_cells": _make_timetable(rng),
        "timetable_workbooks": _make_workbooks(),
        "daily_weather": [_make_weather_row(rng, day) for day in DAYS if day.day != 9],
    }


def _random_route(rng):
    return rng.choices(ROUTES, [30, 14, 12] + [1] * (len(ROUTES) - 3))[0]


def _random_seconds(rng):
    base_seconds = rng.choice(
        [6 * 3600, 8 * 3600, 12 * 3600, 23 * 3600, rng.randrange(600, 85000)]
    )
    return base_seconds + rng.choice(
        [-600, -301, -300, -299, -1, 0, 0, 1, 59, 299, 300, 599]
    )


def _format_time_randomly(rng, seconds):
    hour = seconds // 3600
    minute = seconds // 60 % 60
    second = seconds % 60
    return rng.choice(["{:02}:{:02}:{:02}", " {}:{:02}:{:02} ", "{}:{:02}"]).format(
        hour, minute, second
    )


def _make_raw_tap(rng):
    is_hot_key = rng.random() < 1 / 3
    rider, route, day = (
        (7, ROUTES[0], DAYS[2])
        if is_hot_key
        else (rng.choice(RIDERS[:9]), _random_route(rng), rng.choice(DAYS))
    )
    raw_date = rng.choice([f"{day}", f" {day} ", f"{day:%Y/%m/%d}", f"{day} any\ntext"])
    tap = [
        rng.randrange(3000),
        rider,
        route,
        raw_date,
        _format_time_randomly(rng, _random_seconds(rng)),
    ]
    for field_idx, invalid_values in enumerate(
        [[None], [None], [None], BAD_DATES, BAD_TIMES]
    ):
        if rng.random() < 0.03:
            tap[field_idx] = rng.choice(invalid_values)
    return tap


def _make_update(rng, update_id, fare_taps):
    received_at = datetime(2022, 3, 12) + timedelta(
        hours=rng.choice([0, 23.99, 26.5, 50])
    )
    unchanged_tap = rng.choice(fare_taps)
    changed_tap = (
        rng.choice([5, rng.randrange(4000), rng.randrange(4000, 4100)]),
        *_make_raw_tap(rng),
    )
    return (
        update_id,
        received_at,
        *(unchanged_tap if rng.random() < 0.1 else changed_tap),
    )


def _make_tap_files(rng):
    ids = ["1", "007", '"12"', "", '""', str(2**63 - 1)] * 5 + [
        str(2**63),
        "-1",
        "+1",
        " 1",
        "1.0",
        "x",
    ]
    routes = [
        "A",
        " A ",
        "",
        '"B, C"',
        '"say ""hi"""',
        '""""',
        "a\rb",
        "x" * 9000,
        'a"b',
        '"open',
        '"a"b',
        "a,b",
    ]
    days = [
        "2022-03-08",
        " 2022/03/09 ",
        '"2022-03-13 a,b"',
        "",
        "1970-01-01",
        "2022-02-30",
        " ",
    ]
    times = ["8:05", "23:59:59", '" 00:00 "', "", "08:05:09", "25:00"]

    def make_csv_body(line_sep):
        lines = [
            ",".join(map(rng.choice, (ids, ids, ids, routes, days, times)))
            for _ in range(60)
        ]
        return line_sep.join(
            [
                *lines,
                "",
                "1,2,3",
                " ",
                ",,,,,",
                HEADER,
                '1,2,3,"cut',
                'here",2022-03-08,8:00',
                lines[0],
            ]
        )

    bom = "\N{BYTE ORDER MARK}"
    base_csv = HEADER + "\n" + make_csv_body("\n")
    contents = [
        base_csv,
        bom + HEADER + "\r\n" + make_csv_body("\r\n") + "\r\n",
        "\n\r\n" + base_csv,
        base_csv,
        "",
        "",
        bom,
        HEADER,
    ]
    contents += [
        HEADER.lower() + "\n" + make_csv_body("\n"),
        bom + bom + base_csv,
        HEADER + "\r",
        HEADER + "\n1,2,3,A,,8:00\r",
    ]
    return [
        (100 - index, f"taps_{index % 3}.csv", content)
        for index, content in enumerate(contents)
    ]


def _make_boardings(rng):
    rides = [
        (
            rng.randrange(9000),
            rng.choice(RIDERS),
            _random_route(rng),
            rng.choice(DAYS),
            _random_seconds(rng),
            rng.choice(STOPS),
        )
        for _ in range(3000)
    ]
    night_rides = [
        (2**63 - 1, 99, "Owl", DAYS[0], seconds, STOPS[0])
        for seconds in (0, 86280, 86399)
    ]
    return (
        rides
        + rides[:50]
        + night_rides
        + [(5, 7, ROUTES[0], DAYS[2], 30000, STOPS[0])] * 1500
    )


def _make_timetable(rng):
    cells = [("41s tarnwick", 0, 0, STOPS[0], "--")]
    for route in ROUTES[:3] + ROUTES[5:]:
        for trip in rng.sample(range(20), 16):
            for stop in range(4):
                seconds = (
                    6 * 3600 + trip * 3000 + stop * rng.choice([30, 1000, 1500])
                ) % 86400
                raw_time = _format_time_randomly(
                    rng,
                    (
                        seconds - 43200
                        if seconds >= 13 * 3600 and route != "007"
                        else seconds
                    ),
                )
                raw_time = rng.choice(
                    [raw_time] * 8 + [rng.choice(BAD_TIMES), f"{raw_time}*"]
                )
                cells.append(
                    (
                        route,
                        trip,
                        stop,
                        STOPS[(len(route) + stop % 3) % len(STOPS)],
                        raw_time,
                    )
                )
    return cells


def _make_workbooks():
    grid = [
        ["Title"],
        ["Mill", "Quay"],
        ["11:45", 0.5],
        ["12:15", "--"],
        ["1:15", 1 / 24],
    ]
    valid_xlsx = workbook(
        {
            ROUTES[0]: grid,
            "New": grid,
            "Notes": [["Title"], ["Remark"], ["No times here"]],
        }
    )
    contents = [valid_xlsx, valid_xlsx, valid_xlsx[:200], b"", workbook({})]
    return [
        (workbook_id, "book.xlsx", datetime(2022, 1, 1), content)
        for workbook_id, content in enumerate(contents)
    ]


def _make_weather_row(rng, day):
    missing_values = [None, math.nan, -math.inf]
    measures = {
        name: rng.choice([rng.randrange(-40, 120) / 4] * 12 + missing_values)
        for name in MEASURES
    }
    measures.update(
        max_relative_humidity=100.0,
        avg_wind_speed=None,
        snow=rng.choice([0.0, 0.0, 2.5, None]),
    )
    if day.isocalendar().week == 53:
        measures["avg_visibility"] = math.inf
    return (
        day,
        *measures.values(),
        rng.choice(["06:28:00", " 7:01 ", *BAD_TIMES[:3], None]),
    )
