"""A small edge-case dataset covering ties, nulls, duplicates, hot keys and boundary timestamps.

All data is synthetic, including the malformed files and timestamps.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import fact_row

# Includes strings that sort differently by code point than by UTF-16 code unit or locale.
EDGE_CASE_STRINGS = [None, "", " ", "é", "Z", "～", "\U0001f600"]

USER_IDS = [f"{i:x}u" for i in range(40)] + ["0U", "0u ", *EDGE_CASE_STRINGS]
CONTENT_IDS = [f"c{i}" for i in range(70)] + EDGE_CASE_STRINGS
EVENT_TYPES = (
    ["like"] * 8
    + ["comment", "share", "follow"] * 3
    + ["post", "LIKE", " like", "poſt", "réaction", "", None]
)
DEVICES = ["iOS", "Android", "Web"] * 3 + [
    "ios",
    " Web ",
    "\tWeb",
    "ıOS",
    "平板",
    "",
    None,
]
REGIONS = ["US", "DE", "NA"] * 4 + [
    "us",
    " US",
    "USA",
    "US\n",
    "ß",
    "",
    None,
    None,
    None,
]

# Dates around year-end, the model cutoffs, and clock changes in New York and Apia.
DAYS = [
    datetime(2025, 11, 2),
    datetime(2025, 11, 30),
    datetime(2025, 12, 1),
    datetime(2026, 3, 8),
]
DAYS += [
    datetime(2025, 12, 27) + timedelta(days)
    for days in (0, 1, 2, 4, 5, 6, 20, 29, 30, 31, 36, 44)
]

# Intervals at, just below and just above the burst, co-occurrence, session and one-day thresholds.
TIME_DELTAS = [
    timedelta(seconds=seconds, microseconds=offset_micros)
    for seconds in (0, 0, 5, 60, 300, 600, 1800, 3600, 86400)
    for offset_micros in (0, 0, 1, -1)
]

TIMESTAMP_STRINGS = [
    None,
    "",
    " ",
    "2026-03-08T02:30:00",
    "2011-12-30 10:00:00",
    "2024-02-29T23:59:59.9999999",
    "1969-12-31T23:59:59.999999999Z",
    "0001-01-01T00:00:00",
    "9999-12-31T23:59:59.5-08:00",
    "2026-02-29T00:00:00",
    "2026-01-01T24:00:00",
    "2026-01-01T10:00:60",
    "0000-01-01T00:00:00",
    "2026-01-01T10:00:00.",
    "2026-01-01T10:00:001",
    "2026-01-01T10:00:00\n",
    " 2026-01-01T10:00:00",
    "2026-01-01t10:00:00",
    "2026-01-01T10:00:00+0530",
    "2026-01-01T10:00",
    "2026-01-01",
    "２０２６-01-01T10:00:00",
]

MALFORMED_BODIES = [
    "",
    " \n",
    "null",
    "upload failed",
    '{"event_id": "lone"}',
    '[{"event_id": "cut"',
    '[{"event_id": "a"}] trailing',
    '[{"event_id": "a"}][{"event_id": "b"}]',
    '[{"event_id": "a"}],[{"event_id": "b"}]',
    '[{"event_id": "a"}]]',
    '[{}]], "items": [[{}], [{"event_id": "a"}]',
    '[{"event_id": "a"}, null]',
    '[{"event_id": "a"}, 1]',
    '[{"event_id": "a"},]',
    '[[{"event_id": "a"}]]',
    '["{}"]',
    "[{'event_id': 'a'}]",
    '[{"event_id": "line\nbreak"}]',
    '{"event_id": "a"}\n{"event_id": "b"}\n',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    fact_rows = [
        fact_row(*event[:5]) for event in _generate_skewed_events(rng, 1500)
    ] + _generate_pattern_events()
    fact_rows += [
        (*row[:5], date_key)
        for row, date_key in zip(fact_rows, [None, "20991231", "a/b=c d%"])
    ]
    staged_rows = _generate_skewed_events(rng, 900)
    user_platforms = {
        (event[1], *reversed(event[5] or (None, None)))
        for event in _generate_skewed_events(rng, 150)
    }
    user_regions = sorted(
        {row[:2] for row in user_platforms} | {("idle", "FR")}, key=str
    )
    return {
        "fact_events": fact_rows,
        "staged_events": staged_rows
        + [("untimed", "never", "like", "c1", None, ("Web", "US"))],
        "raw_events": _generate_deliveries(rng),
        "raw_batches": _generate_batch_files(rng),
        "dim_users": [
            (*pair, rng.choice(["Domestic", "International"]))
            for pair in user_regions[2:]
        ],
        "dim_user_platforms": sorted(user_platforms, key=str),
        "account_labels": [
            (user_id, rng.choice([0, 0, 0, 1, 2, None]))
            for user_id in USER_IDS
            if user_id is not None
        ],
    }


def _generate_skewed_events(rng: random.Random, count: int) -> list[tuple]:
    """Generate staged events where one user ID, content ID and event ID each account for about a third of the rows."""

    def skewed_choice(hot_key: str, other_keys: list) -> str | None:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    events = []
    timestamp = DAYS[0]
    user_id = USER_IDS[0]
    for _ in range(count):
        timestamp = (
            rng.choice(DAYS)
            if rng.random() < 0.08
            else timestamp + rng.choice(TIME_DELTAS)
        )
        user_id = skewed_choice("bot", USER_IDS) if rng.random() < 0.5 else user_id
        metadata = (
            None if rng.random() < 0.05 else (rng.choice(DEVICES), rng.choice(REGIONS))
        )
        event_id = skewed_choice("", [f"e{i}" for i in range(1000)])
        event_time = None if rng.random() < 0.03 else timestamp
        event = (
            event_id,
            user_id,
            rng.choice(EVENT_TYPES),
            skewed_choice("viral", CONTENT_IDS),
            event_time,
            metadata,
        )
        events += [event] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(events)
    return events


def _generate_pattern_events() -> list[tuple]:
    """Generate bursts across a block boundary, borderline co-occurrences, near-duplicates and an isolated chain."""
    boundary, rows = datetime(2026, 1, 1), []
    for user_id, offset in [("burst", -1), ("no burst", 0)]:
        timestamps = (
            [boundary - timedelta(seconds=30)]
            + [boundary] * 8
            + [boundary + timedelta(seconds=30, microseconds=offset)]
        )
        rows += [
            fact_row(f"b{i}", user_id, "like", None, timestamp)
            for i, timestamp in enumerate(timestamps)
        ]
    followers = [
        ("lead", 0, 12),
        ("close", 300e6, 10),
        ("five", -300e6, 5),
        ("slow", 300e6 + 1, 11),
    ]
    for i in range(12):
        timestamp = boundary + timedelta(seconds=97 * i)
        for user_id, lag, content_count in followers:
            if i < content_count:
                rows.append(
                    fact_row(
                        "k",
                        user_id,
                        "share",
                        f"c{i}",
                        timestamp + timedelta(microseconds=lag),
                    )
                )
    for i in range(6):
        rows.append(fact_row("p", f"chain{i}", "post", f"link{i}", None))
        rows.append(fact_row("r", f"chain{i + 1}", "follow", f"link{i}", boundary))
    return rows


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    start_time = datetime(2026, 2, 20)
    batch_times = [
        start_time + timedelta(days=3 * day, microseconds=offset)
        for day in range(12)
        for offset in (0, 7)
    ]
    lags = [
        *TIME_DELTAS,
        *(timedelta(days=30) + delta for delta in TIME_DELTAS[:4]),
        timedelta(days=-365),
    ]
    rows = []
    for event in _generate_skewed_events(rng, 500):
        batch_time = rng.choice(batch_times)
        raw_time = (
            rng.choice(TIMESTAMP_STRINGS)
            if rng.random() < 0.25
            else (batch_time - rng.choice(lags)).isoformat()
        )
        event_id = None if rng.random() < 0.05 else event[0]
        rows += [(event_id, *event[1:4], raw_time, event[5], batch_time)] * rng.choice(
            [1, 1, 1, 2]
        )
    return rows


def _generate_batch_files(rng: random.Random) -> list[tuple]:
    extra_fields = {
        "app_version": ["1.0", None],
        "caption": ['she said "hi"\\\n\U0001f600 ', "[1]", '},\n{"event_id": "x'],
        "retry": [1, 0.5, True, "2", "true", None],
        "tags": [[], ["a", "b"], None],
        "origin": [{"event_id": "inner", "metadata": {"device": "inner"}}],
        "Caption": ["another key"],
        "odd key.`": [0],
        "file_name": ["not this file"],
    }
    bodies = ["[]", " [\n] ", "[{}]", *MALFORMED_BODIES]
    raw_events = _generate_deliveries(rng)
    for start in range(0, 300, 20):
        records = []
        for *fields, metadata, _ in raw_events[start : start + 20]:
            event = dict(
                zip(
                    ("event_id", "user_id", "event_type", "content_id", "timestamp"),
                    fields,
                )
            )
            event["metadata"] = metadata and dict(
                zip(("device", "region", "network"), (*metadata, "wifi"))
            )
            event |= {
                key: rng.choice(values)
                for key, values in extra_fields.items()
                if rng.random() < 0.3
            }
            records.append(
                {
                    key: value
                    for key, value in event.items()
                    if value is not None or rng.random() < 0.5
                }
            )
        bodies.append(
            json.dumps(
                records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
            )
        )
    files = [
        (f"events_202605{i % 28 + 1:02}{i:06}.json", body)
        for i, body in enumerate(bodies)
    ]
    edge_case_names = [
        "copy.json.tmp",
        "copy.JSON",
        "a b+c%20[1]é.json",
        "../up.json",
        "_hidden.json",
        "zcopy.json",
    ]
    return files + [(name, bodies[-1]) for name in edge_case_names]
