"""Tests that cart outcomes do not depend on how clean events are split into loads and triggers."""

from unittest import mock

import pytest

from tests.support import time_at, event, make_df, values
from tillhouse.sources import warehouse as storage
from tillhouse.sources.warehouse import LoadId
from tillhouse.streaming import carts
from tillhouse.streaming.clean import CLEAN_EVENTS
from tillhouse.streaming.runtime import AVAILABLE_NOW


def make_cart_event(event_id, minute, **overrides):
    return event(
        event_id, "add_to_cart", **{"event_ts": time_at(minutes=minute), **overrides}
    )


def make_purchase_event(event_id, minute, **overrides):
    return event(
        event_id, "purchase", **{"event_ts": time_at(minutes=minute), **overrides}
    )


def append_clean_events(warehouse, *events):
    load_id = LoadId("feed", str(warehouse.manifest(CLEAN_EVENTS).version))
    warehouse.append(
        CLEAN_EVENTS, make_df(warehouse.spark, CLEAN_EVENTS, events), load_id
    )


def run_cart_outcomes_stream(warehouse):
    carts.start_cart_outcomes(warehouse, AVAILABLE_NOW).awaitTermination()


def test_micro_batch_processes_its_events_only_once(warehouse):
    append_clean_events(warehouse, make_cart_event("earlier", 0, session_id="s2"))
    run_cart_outcomes_stream(warehouse)
    append_clean_events(
        warehouse, make_cart_event("cart", 0), make_purchase_event("bought", 5)
    )

    with mock.patch.object(carts, "salted_join", wraps=carts.salted_join) as join_spy:
        run_cart_outcomes_stream(warehouse)

    assert values(join_spy.call_args.args[0], "event_id") == ["earlier"]
    outcomes = values(
        warehouse.read(carts.CART_OUTCOMES), "cart_event_id", "purchase_event_id"
    )
    assert outcomes == [("cart", "bought"), ("earlier", None)]


@pytest.mark.parametrize(
    "parts_per_tier", [16, 2], ids=["separate loads", "merged loads"]
)
def test_matching_handles_late_tied_duplicate_and_incomplete_events(
    warehouse, monkeypatch, small_slices, parts_per_tier
):
    monkeypatch.setattr(storage, "_PARTS_PER_TIER", parts_per_tier)
    hot_key_carts = [
        make_cart_event(f"guest-{n:02d}", n, session_id="guest") for n in range(60)
    ]
    append_clean_events(
        warehouse,
        *(make_cart_event("improved", 0), make_purchase_event("slow", 20)),
        *(make_cart_event("settled", 100), make_purchase_event("quick", 101)),
        *(make_cart_event("tied", 200), make_purchase_event("tie-b", 210)),
        *(make_purchase_event("ahead", 330), make_cart_event("at-midnight", 719)),
        *hot_key_carts,
    )
    run_cart_outcomes_stream(warehouse)
    append_clean_events(
        warehouse,
        *(
            make_purchase_event("sooner", 10),
            make_purchase_event("later", 102),
            make_purchase_event("tie-a", 210),
        ),
        *(
            make_cart_event("late", 300),
            make_cart_event("late", 300),
            make_purchase_event("next-day", 721),
        ),
        *(
            make_cart_event("no-session", 0, session_id=None),
            make_purchase_event("nobody's", 1, session_id=None),
        ),
        *(
            make_cart_event("no-time", 0, event_ts=None),
            make_purchase_event("shared", 45, session_id="guest"),
        ),
    )
    append_clean_events(warehouse, event("view"))
    run_cart_outcomes_stream(warehouse)
    append_clean_events(warehouse)
    run_cart_outcomes_stream(warehouse)

    assert values(
        carts.read_latest_outcomes(warehouse), "cart_event_id", "purchase_event_id"
    ) == [
        ("at-midnight", "next-day"),
        *((f"guest-{n:02d}", "shared" if 15 <= n <= 45 else None) for n in range(60)),
        ("improved", "sooner"),
        ("late", "ahead"),
        ("no-session", None),
        ("no-time", None),
        ("settled", "quick"),
        ("tied", "tie-a"),
    ]
