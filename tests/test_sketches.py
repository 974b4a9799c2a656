"""Tests that compare sketch-based estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tests.support import time_at, event, write_snapshot
from tillhouse.analytics import queries
from tillhouse.vocabulary import CATEGORIES


@pytest.fixture(scope="module")
def events():
    """Generate events whose distinct ID count exceeds the sketch capacity.

    The data includes a few heavy hitters, nulls and empty strings.
    """
    rng = random.Random(1)
    return [
        event(
            f"e{n}",
            rng.choice(["purchase", "purchase", "page_view", None]),
            user_id=rng.choice([None, "", *6 * [f"u{int(rng.paretovariate(0.3))}"]]),
            session_id=rng.choice([None, f"s{n % 25}", *18 * [f"s{n}"]]),
            product_id=f"p{rng.randrange(700)}",
            product_category=rng.choice([*CATEGORIES[:2], "Books", None]),
            price=rng.choice([None, -1.0, 0.0, 5.0, *6 * [rng.lognormvariate(3, 1)]]),
            quantity=rng.choice([None, 0, 1, 1, 1, 2]),
            event_ts=rng.choice(
                [None, *9 * [time_at(days=rng.choice([-50, 0, 1, 13, 14, 29, 30]))]]
            ),
        )
        for n in range(60_000)
    ]


@pytest.fixture(scope="module")
def snapshot(events, tmp_path_factory):
    return str(write_snapshot(tmp_path_factory.mktemp("sketched"), raw_events=events))


def test_rolling_distinct_counts_are_within_five_percent(spark, events, snapshot):
    events_by_date = defaultdict(list)
    for row in events:
        if row["event_ts"]:
            events_by_date[row["event_ts"].date()].append(row)

    actual = queries.approx_window_uniques(spark, snapshot).collect()

    assert sorted(row[:2] for row in actual) == sorted(
        product(events_by_date, (1, 14, 30))
    )
    for end_date, window_days, count, *estimates in actual:
        window_rows = [
            row
            for n in range(window_days)
            for row in events_by_date.get(end_date - timedelta(n), [])
        ]
        exact_counts = [
            len({row[key] for row in window_rows} - {None})
            for key in ("user_id", "session_id")
        ]
        assert count == len(window_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, events, snapshot):
    amounts = defaultdict(list)
    for row in events:
        category = row["product_category"]
        price = row["price"]
        quantity = row["quantity"]
        if (
            row["event_type"] == "purchase"
            and price is not None
            and price >= 0
            and quantity
        ):
            for group in ("all", category if category in CATEGORIES else "other"):
                amounts[group].append(price * quantity)

    actual = queries.approx_purchase_quantiles(spark, snapshot).collect()

    assert {row[0]: row[1] for row in actual} == {
        group: len(v) for group, v in amounts.items()
    }
    for group, count, *estimates in actual:
        sorted_amounts = sorted(amounts[group])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(
    spark, events, snapshot
):
    actual = queries.approx_heavy_hitters(spark, snapshot).collect()
    for column in ("user_id", "session_id", "product_id"):
        exact_counts = Counter(row[column] for row in events if row[column] is not None)
        reported = {row.key_value: row for row in actual if row.key_column == column}
        total = exact_counts.total()
        assert {
            value for value, n in exact_counts.items() if n >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total_events == total
            assert (
                exact_counts[value]
                >= 0.001 * total
                >= abs(row.approx_events - exact_counts[value])
            )
