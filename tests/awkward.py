"""Generate a small synthetic snapshot with edge cases: nulls, ties, duplicates and hot keys.

Timestamps lie on a coarse grid spanning a month end and a daylight saving time transition, so the
data includes equal timestamps and gaps of exactly 30 minutes, one hour and seven days.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.support import time_at, line, make_product, write_snapshot
from tillhouse.vocabulary import CATEGORIES, EVENT_TYPES, REQUIRED_KEYS

_BATCH_IDS = ("20260730", "20260731", "20260801", "20260801T120000", "20260802")
_FILE_NAMES = (
    *(f"events_{batch_id}.jsonl" for batch_id in _BATCH_IDS),
    "events.jsonl",
    "notes.txt",
)
_MALFORMED_LINES = (
    "",
    " \t",
    "{}",
    "[]",
    "7",
    "null",
    '"ping"',
    '{"event_id": "cut',
    "{'a': 1}",
)
_CATALOG_CSV_LINES = (
    "product_id,product_category,price",
    "p0,electronics,10.0",
    "p0,electronics,10.0",
    '"p1","garden, tools","12.5"',
    'p2,"24"" screens",n/a',
    "",
    ",,",
    " p3 ,bücher ,0",
    "p4,books",
    "p5,books,1,99",
)


def write_edge_case_snapshot(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    return write_snapshot(
        output_dir,
        raw_events=[_random_event(rng, f"e{n}") for n in range(900)],
        event_feed=[_random_delivery(rng, n) for n in rng.sample(range(1000), 500)],
        landing_files=[
            {"file_name": name, "landed_at": time_at(days=rng.randrange(40))}
            for name in (*_FILE_NAMES, "events_20260803.jsonl")
        ],
        landing_lines=[
            {
                "line_id": n,
                "file_name": rng.choice(_FILE_NAMES),
                "line_text": _random_json_line(rng),
            }
            for n in rng.sample(range(1000), 400)
        ],
        quarantined_events=2 * [_random_quarantine_row(rng) for _ in range(60)],
        ingest_runs=2 * [_random_ingest_run(rng) for _ in range(15)],
        products=[
            *(
                make_product(f"p{n}", CATEGORIES[n % 2], 10.0 + n % 3)
                for n in range(18)
            ),
            make_product("p0", CATEGORIES[0], 10.0),
            make_product("p1", "Books", None),
            make_product("p2", None, 0.0),
            make_product("p18", None, None),
            make_product("", 'say "hi", twice', 0.1),
            make_product(None),
        ],
        catalog_lines=reversed(
            [
                {"line_no": n, "line_text": text}
                for n, text in enumerate(_CATALOG_CSV_LINES, 5)
            ]
        ),
    )


def _usual_or_rare(rng: random.Random, usual_value, *rare_values):
    return rng.choice(rare_values) if rng.random() < 0.06 else usual_value


def _skewed_id(rng: random.Random, prefix: str, number: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else number}"


def _random_event(rng: random.Random, event_id: str | None) -> dict:
    session_idx = rng.randrange(120)
    event_ts = time_at(
        days=session_idx // 3 - 10, hours=11, minutes=15 * rng.randrange(9)
    )
    return {
        "event_id": event_id,
        "event_type": _usual_or_rare(
            rng, rng.choice(EVENT_TYPES), None, "refund", " Purchase "
        ),
        "user_id": _usual_or_rare(
            rng, _skewed_id(rng, "u", session_idx % 50), None, "", "U1", "u7", "ü"
        ),
        "session_id": _usual_or_rare(rng, _skewed_id(rng, "s", session_idx), None, ""),
        "product_id": _usual_or_rare(
            rng, _skewed_id(rng, "p", rng.randrange(21)), None, "", "p1 "
        ),
        "product_category": _usual_or_rare(
            rng, rng.choice(CATEGORIES), None, "", "Bücher"
        ),
        "price": _usual_or_rare(rng, rng.choice([0.0, 9.5, 10.0, 12.25]), None, -5.0),
        "quantity": _usual_or_rare(rng, rng.choice([1, 2]), None, 0, -1),
        "event_ts": _usual_or_rare(
            rng, event_ts, None, time_at(days=-60), event_ts + timedelta(microseconds=1)
        ),
    }


def _random_incoming_id(rng: random.Random) -> str | None:
    return _usual_or_rare(
        rng, _skewed_id(rng, "n", rng.randrange(500)), None, "e1", "e2", "e3"
    )


def _random_delivery(rng: random.Random, feed_id: int) -> dict:
    event = _random_event(rng, _random_incoming_id(rng))
    delay = timedelta(
        minutes=rng.choice([0, 0, 60, 61, -10, -11, 336 * 60, 336 * 60 + 1])
    )
    return {
        "feed_id": feed_id,
        "received_at": (event["event_ts"] or time_at()) + delay,
        **event,
    }


def _random_json_line(rng: random.Random) -> str:
    event = _random_event(rng, _random_incoming_id(rng))
    event_ts = event.pop("event_ts")
    utc_offset = rng.choice(["+00:00", "Z", "", "+05:30", "-08:00"])
    timestamp = event_ts and event_ts.isoformat() + utc_offset
    event["timestamp"] = _usual_or_rare(rng, timestamp, "2026-02-30T10:00:00", 5)
    event["price"] = _usual_or_rare(rng, event["price"], "9.5", True, float("nan"), 7)
    event["quantity"] = _usual_or_rare(rng, event["quantity"], "2", 2.5, 1.5, 0.25)
    event |= _usual_or_rare(
        rng, {}, {"context": {"price": -1}}, {"tags": ["a"]}, {"Price": "n/a"}
    )
    omitted_keys = _usual_or_rare(
        rng, [], rng.sample([*REQUIRED_KEYS, "price"], 2), ["product_category"]
    )
    text = line(**event, without=omitted_keys)
    return _usual_or_rare(
        rng, text, *_MALFORMED_LINES, f"  {text} ", f"{text} x", text + text
    )


def _random_quarantine_row(rng: random.Random) -> dict:
    repairable_line = line(
        f"q{rng.randrange(8)}", " Purchase", quantity=rng.randrange(3)
    )
    uncategorized_line = line(
        f"q{rng.randrange(8)}", without=["product_category"], product_id="p2"
    )
    messages = (
        "unknown event_type: 'x'",
        "event e1 has negative price",
        "malformed json",
        None,
    )
    return {
        "event_id": rng.choice(["q1", None]),
        "raw_event": rng.choice(
            [_random_json_line(rng), repairable_line, uncategorized_line]
        ),
        "error_message": rng.choice(messages),
        "quarantined_at": _usual_or_rare(rng, time_at(days=rng.randrange(12)), None),
    }


def _random_ingest_run(rng: random.Random) -> dict:
    batch_id = rng.choice(_BATCH_IDS[:2])
    loaded = rng.choice([0, 31])
    rejected = rng.choice([0, 1])
    return {
        "batch_id": rng.choice([batch_id, f"events_{batch_id}", None]),
        "source_file": rng.choice([f"raw/events_{batch_id}.jsonl", None]),
        "events_read": rng.choice([loaded + rejected, loaded + rejected, 99, None]),
        "events_loaded": loaded,
        "duplicates": 0,
        "rejected": _usual_or_rare(rng, rejected, None),
        "ingested_at": rng.choice(
            [time_at(days=rng.randrange(10)), time_at(days=3), None]
        ),
    }
