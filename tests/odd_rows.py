"""Builders for a small test warehouse of edge cases and malformed records.

All data is synthetic, including the corrupted lines and bytes. Keys and timestamps have low
cardinality, so that ties, duplicates and gaps exactly at each time threshold are common.
"""

import random
from datetime import date
from pathlib import Path

from footfall.functions.time import MAX_EPOCH_SECONDS
from footfall.sources.warehouse import SCHEMAS
from tests.rows import add_parquet_file, log_line

# 2025-02-27 23:00 UTC, so that the rows cross midnight.
START = 1_740_697_200
IDS = [1, 1, 1, 1, 2, 2, 9, 10, 0, -1, 2**63 - 1, -(2**63)]
ADDRESSES = ["192.0.2.1"] * 8 + ["192.0.2.2", "2001:db8::1", "", "unknown"]
URLS = [
    "/",
    "/",
    "/a",
    "/A",
    "/a?x=1",
    "?",
    "/b.JS",
    "/b.js?v=2",
    "/b.jſ",
    "/%s",
    "/ｚ",
    "/😀",
]

BAD_ITEM_LINES = [
    "",
    " ",
    ",,,,",
    "user,item,category,behavior,time",
    "1,2,3,pv",
    "1,2,3,pv,",
    "1;2;3;pv;5",
    '"1",2,3,pv,5',
    "1, 2,3,pv,5",
    "1,2.0,3,pv,5",
    "1,２,3,pv,5",
    "+,2,3,pv,5",
    "\ufeff1,2,3,pv,5",
    "9223372036854775808,2,3,pv,5",
    "1,2,2147483648,pv,5",
    "1,2,3,pv,-1",
    "1,2,3,pv,5\u2028",
    f"1,2,3,pv,{MAX_EPOCH_SECONDS + 1}",
]
UNUSUAL_ITEM_LINES = [
    "+1,000000000000000000000002,-2147483648,pv,-0",
    "1,2,3,,7,extra,",
    f"1,2,3,pv,{MAX_EPOCH_SECONDS}",
]
BAD_LOG_LINES = [
    "",
    "      ",
    "192.0.2.1 - - 28/02/2025:10:00:00 +0000 GET",
    "192.0.2.1 - - 28/02/2025:10:00:00 +0000 GET ",
    "192.0.2.1  - - 28/02/2025:10:00:00 +0000 GET /",
    "192.0.2.1\t-\t-\t28/02/2025:10:00:00\t+0000\tGET\t/",
    *(
        f"192.0.2.1 - - {time} +0000 GET /"
        for time in (
            "29/02/2025:10:00:00",
            "00/13/2025:10:00:00",
            "28/2/2025:10:00:00",
            "28/Feb/2025:10:00:00",
            "28/02/2025:24:00:00",
            "28/02/2025:23:59:60",
            "28/02/2025:1０:00:00",
            "28/02/2025:10:00:00\u0085",
            "31/12/1969:23:59:59",
            "01/01/2100:00:00:00",
        )
    ),
]
UNUSUAL_LOG_LINES = [
    "   29/02/2024:10:00:00   /",
    "192.0.2.1 7 x 27/02/2025:23:00:00 +0800 GET /a HTTP/1.1 200",
    log_line(0),
    log_line(MAX_EPOCH_SECONDS),
]


def _random_times(
    rng: random.Random, count: int, thresholds: list[int], pause_every: int = 12
) -> list[int]:
    """Generate mostly ascending epoch seconds, with gaps near each threshold and some late events."""
    times, current_time = [], START
    for _ in range(count):
        gap = rng.choice(thresholds) + rng.choice([-1, 0, 1])
        current_time += (
            gap if rng.randrange(pause_every) == 0 else rng.choice([0, 0, 0, 1])
        )
        times.append(
            current_time - rng.choice([0] * 30 + [9, 10, 11, 15, 69, 70, 4000])
        )
    return times


def _with_seq(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    numbered_rows = [(i * 7 - 1000, *row) for i, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _random_records(
    rng: random.Random, times: list[int], *choices: list
) -> list[tuple]:
    boundary_times = (
        [0] * 20 + [-1, MAX_EPOCH_SECONDS + 1, 2**62] + [MAX_EPOCH_SECONDS] * 20
    )
    rows = [(*map(rng.choice, choices), time) for time in times + boundary_times]
    return _with_seq(
        rng, [[None if rng.random() < 0.02 else v for v in row] for row in rows]
    )


def build_edge_case_warehouse(warehouse_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    behaviors = ["pv"] * 9 + ["cart", "cart", "buy", "fav", "PV", " pv", ""]
    times = _random_times(
        rng, 900, [60, 60, 300, 300, 900, 1800, 3600]
    ) + _random_times(rng, 60, [86400], 6)
    item_events = _random_records(rng, times, IDS, IDS, [1, 1, 2, 3, 4, -5], behaviors)

    csv_lines = [",".join(map(str, row[1:])) for row in item_events]
    new_lines = [
        f"{rng.choice(IDS)},77,1,pv,{time}" for time in _random_times(rng, 60, [300])
    ]
    item_lines = (
        csv_lines[:300]
        + csv_lines[:20]
        + new_lines[:40]
        + BAD_ITEM_LINES
        + UNUSUAL_ITEM_LINES
    )
    payloads = [line.encode() for line in item_lines[150:] + new_lines[30:]]
    payloads += [
        None,
        b"1,2,3,p\xffv,5",
        b"1,2,3,\xed\xa0\x80,5",
        b"\x00 1\t,2 , 3,\x1fpv ,5\r\n",
    ]
    topic_records = [
        (100 + i % 3, i // 3, None, payload, START + i)
        for i, payload in enumerate(payloads)
    ]

    urls = URLS + [f"/item/{number}" for number in range(60)]
    methods = ["GET"] * 12 + ["POST", "get"]
    access_lines = [
        log_line(time, rng.choice(urls), rng.choice(ADDRESSES), rng.choice(methods))
        for time in _random_times(rng, 700, [5, 60, 300, 300, 1800], pause_every=40)
    ]
    # Five requests in a minute reach 4x the trailing mean after 12 earlier requests, but not 13.
    for url, baseline_count in (("/spike", 12), ("/busy", 13)):
        access_lines += [log_line(START, url)] * baseline_count + [
            log_line(START + 600, url)
        ] * 5
    statuses = ["error"] * 12 + ["success", "success", "ERROR", ""]
    event_types = ["create", "create", "pay", "pay", "cancel", "Pay"]
    account_ids = IDS + [1] * 8 + list(range(20, 28))
    rows_by_table = {
        "item_events": item_events,
        "item_lines": _with_seq(rng, list(zip(item_lines))),
        "item_topic": topic_records + topic_records[::10],
        "access_lines": _with_seq(
            rng, list(zip(BAD_LOG_LINES + access_lines + UNUSUAL_LOG_LINES))
        ),
        "login_events": _random_records(
            rng,
            _random_times(rng, 800, [5, 5, 30, 60, 300, 600]),
            account_ids,
            ADDRESSES,
            statuses,
        ),
        "order_events": _random_records(
            rng, _random_times(rng, 500, [60, 900], pause_every=5), IDS, event_types
        ),
        "account_reviews": [
            (1, 1, date(2025, 2, 27), True),
            (2, 2, date(2025, 2, 27), None),
        ],
    }
    for name, rows in rows_by_table.items():
        add_parquet_file(warehouse_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(warehouse_dir)


def build_empty_warehouse(warehouse_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        add_parquet_file(warehouse_dir / f"{name}.parquet", schema, [])
    return str(warehouse_dir)
