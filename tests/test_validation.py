"""Tests for the event validation rules. Malformed lines are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime

from tests.support import (
    assert_same_rows,
    make_deliveries,
    event,
    make_df,
    line,
    values,
)
from tillhouse.functions.times import parse_iso
from tillhouse.ingestion.land import to_json_line
from tillhouse.ingestion.validate import RULES, validate_feed, validate_lines
from tillhouse.profiling.landed import detect_schema_drift
from tillhouse.sources.tables import EVENT_FEED, create_literal_df
from tillhouse.vocabulary import EVENT_TYPES, REQUIRED_KEYS

INFINITIES = ("Infinity", "+Infinity", "-Infinity", "+INF", "-INF")
EXPECTED_MESSAGES = {
    line("a"): None,
    line("a", "purchase", price=0): None,
    line("a", "purchase", quantity=2.0, note={"price": -1}): None,
    line("a", price=-5, quantity="many"): None,
    line("a", user_id=None, session_id=None, product_id=None, timestamp=None): None,
    line("a", "purchase", price=-1)[:-1] + ', "price": 1}': None,
    line("a").replace("event_id", "event\\u005fid"): None,
    f" \t{line('a')} \r": None,
    line("a")[:-1]: "malformed json",
    line("a") + " again": "malformed json",
    line("a") + "}": "malformed json",
    line("a") + line("b"): "malformed json",
    line("a") + "," + line("b"): "malformed json",
    line("a") + ',{"_seal":"0"}]}': "malformed json",
    line("a").replace('"', "'"): "malformed json",
    f"[{line('a')}]": "not an object",
    "null": "not an object",
    "NaN": "not an object",
    '""': "not an object",
    '"ping"': "not an object",
    line(
        "a", without=["timestamp", "user_id"]
    ): "event a missing fields: ['user_id', 'timestamp']",
    line("a", without=["event_id"]): "event <unknown> missing fields: ['event_id']",
    line(None, "refund", without=["user_id"]): "event None missing fields: ['user_id']",
    line("a", "Purchase"): "unknown event_type: 'Purchase'",
    line("a", "100%s"): "unknown event_type: '100%s'",
    line("a", None): "unknown event_type: None",
    line(
        "a", "purchase", without=["quantity"]
    ): "event a is purchase but missing price/quantity",
    line("a", "purchase", price=None): "invalid price",
    line("a", "purchase", price="9.99"): "invalid price",
    line("a", "purchase", price=True): "invalid price",
    line("a", "purchase", price=math.nan): "invalid price",
    line("a", "purchase", price=1).replace(": 1,", ": 1e400,"): "invalid price",
    line("a", "purchase", price=math.inf): "malformed json",
    **{f'{line("a")[:-1]}, "x": [{token}]}}': "malformed json" for token in INFINITIES},
    **dict.fromkeys(INFINITIES, "malformed json"),
    line("a", note='"-Infinity\\', INF="+INF"): None,
    line("a")[:-1] + ', "price": {"a":1,"a":2}}': None,
    line("a", "purchase")[:-1] + ', "price": {"a":1,"a":2}}': "invalid price",
    line("a", "purchase")[:-1] + ', "quantity": [{"a":1,"a":2}]}': "invalid quantity",
    line("a", without=["user_id"])[:-1]
    + ', "price": {"a":1,"a":2}}': ("event a missing fields: ['user_id']"),
    line("a", "add_to_cart", price=-0.01, quantity=None): "event a has negative price",
    line("a", "purchase", quantity=[1]): "invalid quantity",
    line(
        "a", "purchase", quantity=0, timestamp="soon"
    ): "event a has non-positive quantity",
    line(None, timestamp=1784880900123): "invalid timestamp",
    line(None): "null event_id",
}

EXPECTED_TIMESTAMPS = {
    "2026-03-08T02:30:00+00:00": datetime(2026, 3, 8, 2, 30),
    "2026-03-08T02:30:00.000123Z": datetime(2026, 3, 8, 2, 30, 0, 123),
    "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    "2026-03-08T02:30:59.5+05:30": datetime(2026, 3, 7, 21, 0, 59, 500_000),
    "2026-03-08T22:30:00.123456789-03:30": datetime(2026, 3, 9, 2, 0, 0, 123_456),
    "2026-03-08 02:30-01": datetime(2026, 3, 8, 3, 30),
    "20260308T023000+0100": datetime(2026, 3, 8, 1, 30),
    "2026-03-08T10": datetime(2026, 3, 8, 10),
    "2026-03-08T10-0330": datetime(2026, 3, 8, 13, 30),
    "2026-067T10:00:00": datetime(2026, 3, 8, 10),
    "2024366T1000Z": datetime(2024, 12, 31, 10),
    "2026-W10-7T10:00:00": datetime(2026, 3, 8, 10),
    "2026W011T00": datetime(2025, 12, 29),
    "2026-W53-5T00:00": datetime(2027, 1, 1),
    "2025-W53-1T00:00": None,
    "2026-W00-7T00:00": None,
    "2026-366T10:00": None,
    "2026-000T10:00": None,
    "2026-0308T02:3000": None,
    "20260308T02:30:00": None,
    "2026-02-30T10:00:00+00:00": None,
    "2026-02-30T10:00:00+01:00": None,
    "2026-03-08T25:00:00Z": None,
    "2026-03-08T10:00:00+25:00": None,
    "2026-03-08": None,
    "08.03.2026 9:30": None,
    "now": None,
    "": None,
}


def make_lines_df(spark, lines):
    return create_literal_df(
        spark, [("b", text) for text in lines], "batch_id string, line_text string"
    )


def make_corrupted_lines(count):
    """Yield JSON lines with up to two characters randomly dropped, duplicated or replaced."""
    rng = random.Random(3)
    for _ in range(count):
        chars = list(
            line("a", rng.choice(EVENT_TYPES), timestamp=None, x=[{"y": 'q"\\'}, False])
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars))
            chars[index] = rng.choice(["", 2 * chars[index], *'{}[]",:\\-0 '])
        yield "".join(chars)


def parsed_or_error(text):
    try:
        return json.loads(text, parse_constant={"NaN": math.nan}.__getitem__)
    except (json.JSONDecodeError, KeyError) as error:
        return error


def test_error_message_comes_from_first_failed_rule(spark):
    results = values(
        validate_lines(make_lines_df(spark, EXPECTED_MESSAGES)),
        "line_text",
        "error_message",
        "verdict",
    )
    assert {text: message for text, message, _ in results} == EXPECTED_MESSAGES
    assert {verdict for *_, verdict in results} == {
        "valid",
        *(rule.verdict for rule in RULES),
    }


def test_blank_lines_are_skipped(spark):
    assert validate_lines(make_lines_df(spark, ["", "  ", "\t \r", " "])).isEmpty()


def test_price_and_quantity_are_null_unless_numeric(spark):
    lines = [
        line("a", "purchase", price=7, quantity=2.5),
        line("b", "purchase", price=1e3, quantity=3.5),
        line("c", price=-5.5, quantity="2"),
        line("d", price="1", quantity=0),
    ]
    results = values(
        validate_lines(make_lines_df(spark, lines)), "event_id", "price", "quantity"
    )
    assert results == [
        ("a", 7.0, 2),
        ("b", 1000.0, 4),
        ("c", -5.5, None),
        ("d", None, 0),
    ]


def test_long_lines_are_parsed_without_truncation(spark):
    lines = [line("a", user_id="ü" * 300_000), line("b", user_id="ü" * 300_000) + "!"]
    validated_df = validate_lines(make_lines_df(spark, lines)).selectExpr(
        "verdict", "length(user_id)"
    )
    assert values(validated_df) == [("malformed_json", None), ("valid", 300_000)]


def test_timestamps_are_normalized_to_utc(spark):
    parsed_df = make_lines_df(spark, EXPECTED_TIMESTAMPS).select(
        "line_text", parse_iso("line_text")
    )
    assert dict(parsed_df.collect()) == EXPECTED_TIMESTAMPS


def test_corrupt_line_detection_matches_strict_parser(spark):
    validated_df = validate_lines(make_lines_df(spark, make_corrupted_lines(3000)))
    for text, verdict in values(validated_df, "line_text", "verdict"):
        parsed = parsed_or_error(text)
        is_object = isinstance(parsed, dict)
        assert (verdict == "malformed_json") == isinstance(parsed, Exception), text
        assert (verdict == "missing_fields") == (
            is_object and not parsed.keys() >= {*REQUIRED_KEYS}
        )


def test_schema_profile_matches_strict_parser(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    lines = [
        *make_corrupted_lines(1000),
        *EXPECTED_MESSAGES,
        "{}",
        '{"": {"a": 1, "a": 2}, "b": 1, "b": true}',
    ]
    objects = [
        parsed for parsed in map(parsed_or_error, lines) if isinstance(parsed, dict)
    ]
    counts = Counter(
        (k, type_names.get(type(v), "number"))
        for obj in objects
        for k, v in obj.items()
    )
    expected = [
        ("b", *key_and_type, n, n / len(objects), "b")
        for key_and_type, n in counts.items()
    ]
    assert_same_rows(
        detect_schema_drift(make_lines_df(spark, lines)).collect(), expected
    )


def test_duplicate_key_inside_price_preserves_other_fields(spark):
    text = line("a", quantity=3)[:-1] + ', "price": {"a":1,"a":2}}'
    validated_df = validate_lines(make_lines_df(spark, [text]))
    assert values(validated_df, "event_id", "price", "quantity") == [("a", None, 3)]


def test_infinite_price_is_valid_in_feed_but_invalid_as_json_line(spark):
    feed_df = make_df(
        spark, EVENT_FEED, make_deliveries(event("a", "purchase", price=math.inf))
    )
    assert values(validate_feed(feed_df), "verdict") == ["valid"]
    lines_df = feed_df.select(to_json_line().alias("line_text"))
    assert values(validate_lines(lines_df), "verdict") == ["invalid_price"]


def test_feed_validation_matches_json_line_validation(spark):
    deliveries = make_deliveries(
        event("a"),
        event("b", "purchase", price=math.nan),
        event("c", "purchase", price=-1.0),
        event("d", "add_to_cart", quantity=0),
        event("e", "refund"),
        *(event("f", "purchase") | {name: None} for name in event("f")),
    )
    feed_df = make_df(spark, EVENT_FEED, deliveries)
    lines_df = feed_df.select("feed_id", to_json_line().alias("line_text"))
    columns = ("feed_id", "verdict", "error_message")
    assert values(validate_feed(feed_df), *columns) == values(
        validate_lines(lines_df), *columns
    )
