"""Generate a small export of edge-case values with frequent nulls, ties and key collisions.

All data is synthetic, including the deliberately malformed timestamps and pages.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from chartlake.sources.exports import EXPORTED_TABLES
from tests.builders import make_arrow_table, jan, utc

TAGS = [
    *[
        "music",
        "Music",
        "MUSIC",
        "music ",
        "live",
        "hip hop",
        "hip_hop",
        "Hip\nHop",
        "",
        "()",
    ],
    *[
        "top (10), a=b",
        "vol. 2",
        "a\tb",
        "Żółć",
        "żółć",
        "музыка",
        "🔥",
        "～",
        "the",
        "it's",
    ],
]
MANY_TAGS = [f"rare {n}" for n in range(90)]
TITLES = [
    None,
    "",
    " ",
    "X",
    "🔥",
    "Alpha",
    "alpha",
    "Alpha ",
    "Beta",
    "～ wide",
    "🔥 hot",
]
COUNTS = [None, -1, 0, 5, 5, 7, 100, 2_000_000_000]
INVALID_TIMESTAMPS = [None, "", "unknown", "29/01/2024 08:00", "2024-13-41 25:61:00"]
QUEUE_ITEM_NAMES = [
    "plain.orc",
    "007",
    "with space",
    "a/b=c%20",
    "_hidden",
    "[*]{x}",
    "",
    "bad tag",
    "bad day",
]
DAYS = [3, 15, 16, 21, 22, 23, 25, 26, 27, 28, 29, 29, 29, 30]


def write_export(export_dir: Path, empty: bool = False, seed: int = 7) -> str:
    rng = random.Random(seed)
    snapshots = _make_snapshots(rng, 400)
    tables = {
        "video_snapshots": snapshots + snapshots[:25],
        "staged_snapshots": _make_snapshots(rng, 40) + snapshots[:10] * 2,
        "legacy_snapshots": [
            _add_legacy_columns(row)
            for row in _make_snapshots(rng, 30) + snapshots[20:30] * 2
        ],
        "category_snapshots": [_make_category(rng) for _ in range(70)],
        "stop_words": [{"word": word} for word in ("IT'S", "top", "top", "Vol")],
        "chart_pages": _make_pages(rng, _make_chart_item),
        "category_pages": _make_pages(rng, _make_category_item),
        "tag_queue": _make_queue_rows(rng),
        "interest_responses": [
            _make_response(rng, n) for n in rng.sample(range(900), 150)
        ],
        "trend_puts": [
            row
            for n in range(140)
            for row in [_make_put(rng, n)] * rng.choice([1, 1, 2])
        ],
    }
    tables["legacy_categories"] = [
        _add_legacy_columns(_make_category(rng)) for _ in range(20)
    ]
    for name, rows in tables.items():
        table = make_arrow_table(EXPORTED_TABLES[name], [] if empty else rows)
        pq.write_table(table, export_dir / f"{name}.parquet", row_group_size=100)
    return str(export_dir)


def _random_timestamp(rng: random.Random, day: int) -> str | None:
    minutes = rng.choice([0, 0, 20, 40, 60, 121, 720, 720, 1439])
    timestamp = datetime(2024, 1, day) + timedelta(minutes=minutes)
    variants = [
        f"{timestamp}",
        f"{timestamp}",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.123Z",
        f"{timestamp + timedelta(hours=1):%Y-%m-%dT%H:%M:%S}+01:00",
    ]
    return (
        rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.08 else rng.choice(variants)
    )


def _make_snapshots(rng: random.Random, num_rows: int) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        day = rng.choice(DAYS)
        video_id = rng.choice(
            ["hot"] * 14 + ["wide", "Hot"] + [f"v{k}" for k in range(26)]
        )
        tag_pool = (
            MANY_TAGS if video_id in ("hot", "wide") and rng.random() < 0.5 else TAGS
        )
        tags = ";".join(
            rng.choices(tag_pool, k=rng.randint(0, 30 if tag_pool is MANY_TAGS else 3))
        )
        rows.append(
            {
                "id": video_id,
                "title": None if video_id == "v1" else rng.choice(TITLES),
                "published_at": _random_timestamp(rng, rng.choice([2, 14, 29])),
                "channel_id": rng.choice([None, "", "c1", "C1", "c2", video_id]),
                "description": rng.choice([None, "", 'two\nlines "quoted"']),
                "channel_title": rng.choice([None, None, "One", "one"]),
                "tags": None if rng.random() < 0.1 else tags,
                "category_id": rng.choice(
                    [None, "", "1", "10", "10", "010", "2", "99"]
                ),
                "default_audio_language": rng.choice(
                    [None, None, "", "en", "EN", "pl"]
                ),
                "public_stats_viewable": rng.choice([None, "true", "false"]),
                "view_count": None if video_id == "v2" else rng.choice(COUNTS),
                "like_count": rng.choice(COUNTS),
                "comment_count": rng.choice(COUNTS),
                "fetch_time": _random_timestamp(rng, day - rng.choice([0, 0, 0, 0, 1])),
                "partition_dt": jan(day).isoformat(),
            }
        )
    return rows


def _add_legacy_columns(row: dict) -> dict:
    return {**{name.replace("_", ""): value for name, value in row.items()}, **row}


def _make_category(rng: random.Random) -> dict:
    return {
        "id": rng.choice(["1", "10", "10", "2"]),
        "title": rng.choice([None, "", "Music", "Music", "music", "Gaming"]),
        "fetch_time": _random_timestamp(rng, rng.choice(DAYS[1:])),
    }


def _make_chart_item(rng: random.Random) -> dict:
    counts = ["12", "0", "007", "n/a", "", "1,204", "-1", "9" * 18, "9" * 19, None]
    snippet = {
        "title": rng.choice(TITLES),
        "tags": rng.choices(TAGS, k=rng.randint(0, 3)),
    }
    return {
        "id": rng.choice(["a", "A", "b", "c", None]),
        "snippet": _sample_fields(
            rng, {**snippet, "categoryId": "10", "extra": {"tags": ["no"]}}
        ),
        "status": _sample_fields(rng, {"publicStatsViewable": rng.random() < 0.5}),
        "statistics": _sample_fields(
            rng, {f"{k}Count": rng.choice(counts) for k in ("view", "like")}
        ),
    }


def _make_category_item(rng: random.Random) -> dict:
    snippet = {
        "title": rng.choice(TITLES),
        "assignable": rng.random() < 0.5,
        "channelId": "c",
    }
    return {
        "id": rng.choice(["1", "10", None]),
        "snippet": _sample_fields(rng, snippet),
    }


def _sample_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.85}


def _make_pages(rng: random.Random, make_item) -> list[tuple]:
    def make_payload() -> str:
        items = [
            rng.choice([_sample_fields(rng, make_item(rng))] * 8 + [None, 3])
            for _ in range(rng.randint(0, 14))
        ]
        return json.dumps(
            {"kind": "list", "items": items}, indent=rng.choice([None, 1])
        )

    valid = make_payload()
    malformed = [
        None,
        "",
        "<html>",
        "[]",
        '{"error":{}}',
        '{"items":{}}',
        valid[:-1],
        valid + " x",
    ]
    pages = [
        (_random_timestamp(rng, 30), payload)
        for payload in [make_payload() for _ in range(20)] + malformed
    ]
    return [(n, *page) for n, page in enumerate(pages + pages[:4])]


def _make_queue_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "item": item,
            "partition_dt": jan(rng.choice([26, 27, 29])),
            "tag": rng.choice(TAGS),
        }
        for item in QUEUE_ITEM_NAMES
        for _ in range(8)
    ]
    invalid_rows = [
        {"item": "bad tag", "partition_dt": jan(25)},
        {"item": "bad day", "tag": "live"},
    ]
    return rows + rows[:5] + invalid_rows + [{"item": "all null"}]


def _make_response(rng: random.Random, response_id: int) -> dict:
    day = jan(rng.choice([26, 27, 29]))
    start = utc(f"{day - timedelta(days=6)}")
    hours = rng.sample([-1, 0, 1, 2, 100, 167, 168], rng.randint(0, 5))
    points = [
        (start + timedelta(hours=h), rng.choice([None, 0, 7, 100]), False)
        for h in hours
    ]
    return {
        "response_id": response_id,
        "keyword": rng.choice(TAGS),
        "timeframe": rng.choice(
            [f"{start:%Y-%m-%d}T00 {day}T23"] * 9 + [f"{day}T00 {day}T23", "x"]
        ),
        "attempt": rng.randint(1, 7),
        "status": rng.choice([200, 200, 200, 429, None]),
        "points": None if rng.random() < 0.1 else points,
    }


def _make_put(rng: random.Random, put_id: int) -> dict:
    day = jan(rng.choice([22, 23, 25, 26, 27, 28, 29, 29]))
    tag = rng.choice(["music", "music", "Music", "live", "hip_hop", "", "żółć", "a_b"])
    row_key = rng.choice([f"{day}_{tag}"] * 15 + ["no day", "2024-02-30_music"])
    start = utc(f"{day}") - timedelta(hours=rng.choice([0, 30, 30, 60]))
    cell_values = [
        "0",
        "1",
        "2",
        "3",
        "9",
        "007",
        "60",
        "100",
        "nan",
        "<1",
        "",
        None,
        "1000",
        "-5",
    ]
    cells = [
        (f"value:{start + timedelta(hours=h):%Y-%m-%d_%H}", rng.choice(cell_values))
        for h in range(rng.choice([0, 3, 45]))
    ]
    invalid_cells = [
        ("value:unknown", "5"),
        ("meta:note", "5"),
        ("value:2024-02-30_01", "5"),
    ]
    cells += rng.sample(invalid_cells, rng.randint(0, 2))
    return {
        "put_id": put_id,
        "row_key": row_key,
        "put_time": utc("2024-01-30") + timedelta(hours=rng.randint(0, 2)),
        "meta": rng.choice([None, {"date": f"{day}", "tag": f"{tag}{put_id}"}, {}]),
        "cells": None if rng.random() < 0.05 else rng.sample(cells, len(cells)),
    }
