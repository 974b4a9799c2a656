"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    make_deliveries,
    event,
    line,
    make_product,
    write_snapshot,
)
from tillhouse.registry import QUERIES

MARCH_2 = date(2026, 3, 2)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on a snapshot of the given rows."""
    return lambda name, **rows_by_table: QUERIES[name](
        spark, write_snapshot(tmp_path, **rows_by_table)
    ).collect()


def events(*overrides: dict) -> list[dict]:
    return [event(f"e{n}", **fields) for n, fields in enumerate(overrides)]


def step(event_type, session_id, product_id="p1", **offset) -> dict:
    fields = {
        "event_type": event_type,
        "session_id": session_id,
        "product_id": product_id,
    }
    return {**fields, "event_ts": time_at(**offset)}


def make_ingest_run(batch_id, read, loaded, duplicates, rejected, ingested_at) -> dict:
    counters = {"events_read": read, "events_loaded": loaded, "duplicates": duplicates}
    return {
        "batch_id": batch_id,
        **counters,
        "rejected": rejected,
        "ingested_at": ingested_at,
    }


SESSIONS = events(
    *4 * [{"session_id": "four"}],
    *({"session_id": "five", "event_ts": time_at(minutes=n)} for n in range(5)),
    *(
        {"session_id": "shared", "user_id": user, "event_ts": None}
        for user in ("u1", "")
    ),
    *({"session_id": "alone", "user_id": user} for user in ("u2", None)),
    *6 * [{"session_id": None}],
)


def test_session_integrity(report):
    assert_same_rows(
        report("session_integrity", raw_events=SESSIONS),
        [
            ("five", 5, 1, False, True, time_at(), time_at(minutes=4)),
            ("shared", 2, 2, True, False, None, None),
        ],
    )


def test_session_length_histogram(report):
    expected = [(2, 2, 0.5, 0.5), (4, 1, 0.25, 0.75), (5, 1, 0.25, 1.0)]
    assert_same_rows(report("session_length_histogram", raw_events=SESSIONS), expected)


def test_user_activity_skew_rounds_tiers_up(report):
    users = [*9 * ["busy"], *"abcdefghijk", None]
    assert_same_rows(
        report(
            "user_activity_skew",
            raw_events=events(*({"user_id": user} for user in users)),
        ),
        [
            ("top_1", 1, 9, 0.45),
            ("top_10", 10, 18, 0.9),
            ("top_100", 12, 20, 1.0),
            ("top_1_percent", 1, 9, 0.45),
            ("top_10_percent", 2, 10, 0.5),
        ],
    )


def test_category_ties_are_broken_by_lowest_code_point(report):
    rows = events(
        *({"product_category": c} for c in ("books", "books", "Toys", "Toys", "", None))
    )
    assert report("product_category_conflicts", raw_events=rows) == [
        ("p1", 3, 5, "Toys", 3)
    ]
    assert report("user_category_affinity", raw_events=rows) == [
        ("u1", 5, 3, "Toys", 2, 0.4)
    ]


def test_event_type_mix(report):
    rows = events({}, {}, {}, {"event_type": None}, {"event_ts": None})
    assert_same_rows(
        report("event_type_mix", raw_events=rows),
        [
            (MARCH_2, "page_view", 3, 0.75, 0.8),
            (MARCH_2, None, 1, 0.25, 0.2),
            (None, "page_view", 1, 1.0, 0.8),
        ],
    )


def test_out_of_order_events_compares_only_with_previous_delivery(report):
    timestamps = [
        time_at(seconds=9),
        time_at(seconds=9),
        None,
        time_at(seconds=0.5),
        time_at(seconds=1),
    ]
    feed = make_deliveries(*events(*({"event_ts": ts} for ts in timestamps)))
    expected = [(3, "s1", "e3", time_at(seconds=0.5), time_at(seconds=9), 8.5)]
    assert report("out_of_order_events", event_feed=feed) == expected


def test_date_coverage_bounds_are_inclusive(report):
    timestamps = [time_at(hours=-336), time_at(hours=-336, microseconds=-1), None]
    timestamps += [time_at(minutes=10), time_at(minutes=10, microseconds=1)]
    feed = make_deliveries(
        *events(*({"event_ts": ts, "received_at": time_at()} for ts in timestamps))
    )
    expected = [(MARCH_2, 5, 1, 2, date(2026, 2, 16), MARCH_2, 1, 1)]
    assert report("date_coverage", event_feed=feed) == expected


def test_funnel_window_lower_bound_is_exclusive(report):
    rows = events(
        step("page_view", "today"),
        step("add_to_cart", "today"),
        step("page_view", "inside", days=-2),
        step("purchase", "edge", days=-3),
        step("purchase", "edge", days=-1),
        step("page_view", "old", days=-14),
        {"session_id": "untimed", "event_ts": None},
    )
    assert_same_rows(
        report("funnel_totals", raw_events=rows),
        [
            (0, 0, 0, 0, 0, None, None),
            (3, 2, 2, 1, 0, 0.5, 0.0),
            (14, 3, 2, 1, 1, 0.5, 1.0),
            (30, 4, 3, 1, 1, 1 / 3, 1.0),
        ],
    )


def test_recent_runs_warning_covers_only_returned_runs(report):
    runs = [
        *19 * [make_ingest_run("b", 0, 0, 0, 0, time_at())],
        make_ingest_run("a", 20_000, 19_999, 0, 1, time_at()),
    ]
    actual = sorted(
        report(
            "recent_runs", ingest_runs=[*runs, make_ingest_run("0", 1, 0, 0, 1, None)]
        )
    )
    assert actual[0] == (1, "a", 20_000, 19_999, 0, 1, 0.0001, time_at(), 0.0001, True)
    assert actual[1:] == [
        (n, "b", 0, 0, 0, 0, None, time_at(), 0.0001, True) for n in range(2, 21)
    ]


def test_preview_report_sorts_by_count_descending(report):
    purchases = [
        {"product_category": name, "event_type": "purchase"}
        for name in [None, *"zzedc"]
    ]
    assert report("preview_report", raw_events=events(*purchases, {})) == [
        ("total", "total_events", 7),
        ("total", "unique_sessions", 1),
        ("total", "unique_users", 1),
        ("total", "quarantined", 0),
        ("event_type", "purchase", 6),
        ("event_type", "page_view", 1),
        ("top_category", "z", 2),
        *(("top_category", name, 1) for name in ("books", "c", "d", "e")),
    ]


def test_rebuild_diff_uses_stored_event_date(report):
    texts = [
        line("e0"),
        line("e1", timestamp="2026-03-03T00:00:00"),
        line("new", timestamp=None),
    ]
    batch_fields = {"file_name": "events_1.jsonl"}
    lines = [
        {**batch_fields, "line_id": n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    actual = report("rebuild_diff", raw_events=events({}, {}, {}), landing_lines=lines)
    assert_same_rows(actual, [(MARCH_2, 1, 0, 1, 1), (None, 0, 1, 0, 0)])


def test_catalog_drift_counts_duplicates(report):
    texts = [
        "product_id,product_category,price",
        "p1,books,10",
        'p2,"books",n/a',
        "p3,books",
    ]
    lines = [{"line_no": n, "line_text": text} for n, text in enumerate(texts)]
    stored_products = [
        make_product("p1"),
        make_product("p2"),
        *2 * [make_product("p2", price=None)],
    ]
    actual = report("catalog_drift", products=stored_products, catalog_lines=lines)
    assert_same_rows(actual, [("p2", "books", 10.0, 1, 0), ("p2", "books", None, 2, 1)])


def test_revenue_reconciliation(report):
    purchases = [("p1", 1), ("p2", 2), ("p9", 4), (None, None)]
    rows = events(
        *(
            {"event_type": "purchase", "product_id": p, "quantity": n}
            for p, n in purchases
        )
    )
    catalog = [make_product("p1"), *3 * [make_product("p2")], make_product(None)]
    actual = report("revenue_reconciliation", raw_events=rows, products=catalog)
    assert actual == [(MARCH_2, 70.0, 70.0, 2, 40.0, 40.0)]


def test_audit_reconciliation_assigns_reject_to_first_run_at_or_after_it(report):
    runs = [
        make_ingest_run("a", 3, 1, 1, 1, time_at()),
        make_ingest_run("b", 9, 1, 1, 3, time_at(hours=1)),
    ]
    timestamps = [time_at(), time_at(microseconds=1), time_at(hours=2), None]
    rejects = [{"raw_event": "{}", "quarantined_at": ts} for ts in timestamps]
    assert_same_rows(
        report("audit_reconciliation", ingest_runs=runs, quarantined_events=rejects),
        [
            (time_at(), 1, 1, 1, 0, 0),
            (time_at(hours=1), 1, 3, 1, -2, 1),
            (None, 0, 0, 2, 2, 0),
        ],
    )


def test_ordered_funnel_treats_equal_timestamps_as_in_order(report):
    stages = ("page_view", "add_to_cart", "purchase")
    session_offsets = {
        "instant": (0, 0, 0),
        "slow": (0, 5, 9),
        "early": (0, 2, 1),
        "blind": (1, 0, 2),
    }
    rows = [
        step(t, name, seconds=s)
        for name, offsets in session_offsets.items()
        for t, s in zip(stages, offsets)
    ]
    assert report("ordered_funnel", raw_events=events(*rows)) == [
        (MARCH_2, 4, 4, 3, 2, 4.5)
    ]


def test_cart_is_abandoned_unless_product_is_purchased_at_or_after_add(report):
    rows = events(
        step("add_to_cart", "bought"),
        step("purchase", "bought"),
        *2 * [step("add_to_cart", "left")],
        step("purchase", "left", microseconds=-1),
        step("purchase", "left", "p2", minutes=1),
    )
    assert report("cart_abandonment", raw_events=rows) == [("p1", 2, 1, 0.5, 20.0)]


def test_attribution_window_is_168_hours_inclusive_and_ties_use_lowest_id(report):
    rows = events(
        step("page_view", "s2"),
        step("page_view", "s1"),
        step("purchase", "s1", hours=168),
        step("purchase", "s1", hours=168, microseconds=1),
        step("purchase", "s2"),
    )
    assert_same_rows(
        report("purchase_attribution", raw_events=rows),
        [
            ("e2", "e0", 604_800.0, False),
            ("e3", None, None, None),
            ("e4", "e0", 0.0, True),
        ],
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(report):
    offset = {"minutes": 60, "microseconds": 1}
    rows = events(
        step("page_view", "s1"),
        step("purchase", "s2", minutes=30),
        step("purchase", None, **offset),
    )
    assert_same_rows(
        report("sessionize_by_gap", raw_events=rows),
        [
            ("u1", time_at(), time_at(minutes=30), 2, 1, 2),
            ("u1", time_at(**offset), time_at(**offset), 1, 1, 0),
        ],
    )
