"""Generate small input tables with many ties, nulls, duplicates and malformed values.

All content, including the corrupted documents, is synthetic. Values are sampled from short lists
so that edge cases that are rare in real data often occur together.
"""

import datetime as dt
import itertools
import random

from tests.building import (
    at,
    category_file,
    bronze_file,
    bronze_item,
    page,
    run,
    snapshot_path,
)

CHARTS = {1: "PL", 2: "PL", 3: "DE", 4: "FR", 5: "IT", 6: "ZZ"}
DAYS = [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 15, 16, 17, 18, 19]

VIDEO_IDS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "é",
    "～",
    "😀",
    *(f"v{number}" for number in range(50)),
]
TITLES = [None, "", "Song", "Song", "Song", "song", 'Say "hi" \\ żółć 🎧', "é", "é"]
CHANNEL_IDS = [None, "", "Studio", *(f"c{number}" for number in range(14))]
CHANNEL_TITLES = [None, "", "Studio", "studio", "Studio ", "c1"]
CATEGORY_IDS = [None, "", "1", "1", "1", "01", "2", "2", "3", "4", "5", "6", "77"]
TAGS = [
    None,
    "",
    " ",
    "Pop",
    " pop ",
    "POP",
    "\tpop",
    "Żółw",
    "żółw",
    "a|b",
    *"abcdefgh",
]
BAD_COUNTERS = [
    None,
    None,
    "",
    "n/a",
    "1,204",
    "12.4K",
    "1.0",
    "1e3",
    "3 500",
    "9" * 20,
    "\x017",
]
COUNTERS = [
    "0",
    "7",
    "7",
    " 7 ",
    "\t07\n",
    "40",
    "100",
    "100000",
    "1000000",
    "5000000000",
]
PUBLISH_TIMES = [
    *(None, "", "unknown", "31/01/2025 18:00", "2025", "2025-02-30T10:00:00Z", "now"),
    *("2025-02-28T05:00:00Z", "2025-02-28T04:59:59.750Z", "2025-03-03T01:30:00+02:00"),
    *("2025-03-02T23:30:00", "2025-02-23T20:00:00-0500", "2025-03-25T00:00:00Z"),
]
DURATIONS = [
    *(
        None,
        "",
        "P",
        "PT",
        "P1DT",
        "pt5s",
        " PT5S",
        "PT5S\n",
        "4:20",
        "PT1234567890S",
        "PT1.5S",
    ),
    *(
        "P0D",
        "PT0S",
        "PT60S",
        "PT1M1S",
        "PT20M",
        "PT20M1S",
        "P1DT2H3M4S",
        "P999999999D",
    ),
]
NON_SNAPSHOT_PATHS = [
    "notes.txt",
    "9999/trending_videos_050000.json",
    "20250330/trending_videos_050000.json",
    "2025-04-31/trending_videos_050000.json",
    "2025-3-30/trending_videos_050000.json",
    "2025-03-30/old/trending_videos_050000.json",
    "2025-03-30/trending_videos_050000.json.tmp",
    "2025-03-30/Trending_videos_050000.json",
    "/trending_videos_050000.json",
]
MALFORMED_DOCUMENTS = [
    *(
        "",
        " \n\t",
        "<html></html>",
        "null",
        "7",
        '"text"',
        '[{"id": "cut"',
        "{'items': []}",
    ),
    *(
        '[{"id": "x"}] and more',
        '{"items": []}{"items": []}',
        '{"items": [{"id": "cut"}]',
    ),
    *(
        '[{"id": "x"}, null]',
        '[{"id": "x"}, 1, {"id": "y"}]',
        '[[{"id": "x"}]]',
        '["{}"]',
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all five input tables, each with its rows in random order."""
    rng = random.Random(seed)
    runs, pages = _generate_fetches(rng)
    tables = {
        "bronze_items": _generate_items(rng),
        "bronze_files": _files(rng),
        "ingest_runs": runs,
        "api_pages": pages,
        "category_files": _generate_category_files(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_raw_item(rng: random.Random) -> dict:
    def sample_counter() -> str | None:
        return rng.choice(BAD_COUNTERS if rng.random() < 0.25 else COUNTERS)

    channel_id = rng.choice(CHANNEL_IDS)
    is_renamed = rng.random() < 0.015
    parts = {
        "snippet": {
            "title": rng.choice(TITLES),
            "description": rng.choice([None, "", "two\nlines"]),
            "publishedAt": rng.choice(PUBLISH_TIMES),
            "channelId": channel_id,
            "channelTitle": rng.choice(CHANNEL_TITLES) if is_renamed else channel_id,
            "categoryId": rng.choice(CATEGORY_IDS),
            "tags": (
                None if rng.random() < 0.1 else rng.choices(TAGS, k=rng.randrange(7))
            ),
        },
        "statistics": {
            "viewCount": sample_counter(),
            "likeCount": sample_counter(),
            "commentCount": sample_counter(),
        },
        "contentDetails": {"duration": rng.choice(DURATIONS)},
    }
    video_id = rng.choice(VIDEO_IDS[: rng.choice([10, len(VIDEO_IDS)])])
    return {
        "id": video_id,
        **{k: None if rng.random() < 0.05 else v for k, v in parts.items()},
    }


def _generate_items(rng: random.Random) -> list[dict]:
    rows = []
    entry_ids = iter(rng.sample(range(10_000), 10_000))
    for (chart_id, region_code), day_of_month in itertools.product(
        CHARTS.items(), DAYS
    ):
        for hours in rng.sample([0, 5, 17, 23.9999], rng.choice([0, 1, 1, 1, 2])):
            run_ts = at(day_of_month, hours)
            landed_at = run_ts + dt.timedelta(days=rng.choice([0] * 9 + [1, 2]))
            for item_no in range(1, rng.randrange(2, 12)):
                row = bronze_item(
                    next(entry_ids),
                    run_ts,
                    _generate_raw_item(rng),
                    landed_at=landed_at,
                )
                row |= {
                    "chart_id": chart_id,
                    "region_code": region_code,
                    "item_no": item_no,
                }
                rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


def _files(rng: random.Random) -> list[dict]:
    snapshot_paths = [
        snapshot_path(n, suffix) for n in (18, 20, 21) for suffix in ("050000", "", "x")
    ]
    edge_case_contents = itertools.cycle(
        [*MALFORMED_DOCUMENTS, '{"error": {"code": 403}}', "[]", " [ ] ", "[{}]"]
    )
    schema_drift = {
        "statistics": {"viewCount": 12, "likeCount": 1.5},
        "extra": {"on": True, "deep": {"a": 1}},
    }
    rows = []
    for chart_id, path in itertools.product(
        CHARTS, snapshot_paths + NON_SNAPSHOT_PATHS
    ):
        items = [
            _generate_raw_item(rng) | (schema_drift if rng.random() < 0.1 else {})
            for _ in range(5)
        ]
        content = (
            next(edge_case_contents)
            if path in snapshot_paths and rng.random() < 0.45
            else items
        )
        chart = {"chart_id": chart_id, "region_code": CHARTS[chart_id]}
        landed_at = at(rng.choice([18, 20, 21]), rng.choice([0, 23.9999, 24]))
        rows.append(bronze_file(len(rows), path, content, landed_at=landed_at, **chart))
    return rows


def _generate_fetches(rng: random.Random) -> tuple[list[dict], list[dict]]:
    runs, pages = [], []
    for run_id in range(120):
        chart_id = rng.choice(list(CHARTS))
        run_ts = at(rng.choice([22, 23]), rng.choice([0, 5, 5.0001, 23.9999]))
        if rng.random() < 0.95:
            runs.append(run(run_id, run_ts, chart_id, CHARTS[chart_id]))
        for page_no in range(rng.randrange(6)):
            items = [_generate_raw_item(rng) for _ in range(rng.randrange(4))]
            items = rng.choice([items] * 8 + [None, "none", [*items, None, 7, "text"]])
            logged_at = run_ts + dt.timedelta(
                seconds=rng.choice([-1, 0, 30, 30, 600, 600.001])
            )
            next_page_token = rng.choice(["next"] * 5 + [None, ""])
            faults = [
                {"http_status": rng.choice([None, 399, 400, 500])},
                {"body": rng.choice([None, "{}", "[]", *MALFORMED_DOCUMENTS])},
            ]
            fault = rng.choice([{}] * 10 + faults)
            row = page(
                run_id, page_no, items, next_page_token, logged_at=logged_at, **fault
            )
            pages += [row] * rng.choice([1] * 10 + [0, 2, 3])
    return runs, pages


def _generate_category_files() -> list[dict]:
    shared_categories = [("1", "Songs"), ("3", "D.I.Y."), ("4", "Songs")]
    file_to_truncate = category_file("IT", *shared_categories)
    return [
        category_file(
            "PL", *shared_categories, ("2", "Games"), ("5", None), ("9", "Unused")
        ),
        category_file(
            "DE",
            *shared_categories,
            ("2", "games"),
            ("5", "Küche"),
            ("6", "Shows & Stage"),
        ),
        category_file("FR"),
        file_to_truncate | {"content": file_to_truncate["content"][:-2]},
    ]
