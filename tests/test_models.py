"""Tests for staging views, full builds and incremental refreshes."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    time_at,
    make_deliveries,
    event,
    get_file_mtimes,
    make_df,
    make_product,
    make_staged_events,
    stopping_after,
    store,
    values,
)
from tillhouse.dashboard import panels
from tillhouse.ingestion.load import load_feed
from tillhouse.models import marts, refresh
from tillhouse.models.build import (
    FUNNEL_MART,
    MARTS,
    PRODUCT_MART,
    build_models,
    read_models,
)
from tillhouse.models.products import load_products
from tillhouse.models.staging import STG_EVENTS
from tillhouse.sources.tables import (
    DAILY_REVENUE,
    EVENT_FEED,
    FUNNEL_CONVERSION,
    PRODUCTS,
    TOP_PRODUCTS,
)

MARCH_1, MARCH_2, MARCH_3, MARCH_4 = (date(2026, 3, day) for day in (1, 2, 3, 4))


@pytest.fixture
def shop(spark, warehouse):
    """Return a warehouse with two products, two purchases a day apart and one with a null timestamp."""
    load_products(
        warehouse,
        make_df(spark, PRODUCTS, [make_product("p1"), make_product("p2", "beauty")]),
    )
    store(
        warehouse,
        event("a", "purchase"),
        event("b", "purchase", session_id="s2", event_ts=time_at(days=1)),
        event("c", "purchase", session_id=None, event_ts=None),
    )
    return warehouse


def assert_equals_full_build(warehouse):
    for mart in MARTS:
        assert_same_rows(
            warehouse.read(mart.table).collect(), mart.compute(warehouse).collect()
        )


def test_session_spanning_midnight_counts_once_on_start_date(spark):
    events = [
        event("a", event_ts=time_at(hours=11, minutes=59)),
        event("b", "purchase", event_ts=time_at(hours=12, minutes=1)),
    ]
    funnel_df = marts.funnel_conversion(make_staged_events(spark, events))
    assert values(funnel_df) == [(MARCH_2, 1, 1, 0, 1, 0.0, None)]
    assert values(marts.daily_revenue(make_staged_events(spark, events))) == [
        (MARCH_3, 1, 1, 10.0)
    ]


def test_product_mart_uses_catalog_category_and_event_price(spark):
    events = [
        event("a", "purchase", product_category="wrong", price=4.0, quantity=3),
        event("b", "purchase", product_id="unlisted"),
    ]
    mart_df = marts.top_products(
        make_staged_events(spark, events),
        make_df(spark, PRODUCTS, [make_product(price=99.0)]),
    )
    assert values(mart_df) == [(MARCH_2, "p1", "books", 1, 3, 12.0)]


def test_staging_view_reflects_source_table_changes(spark, warehouse):
    STG_EVENTS.define(warehouse)
    assert spark.table("stg_events").isEmpty()
    store(warehouse, event("a", "refund"))
    assert values(spark.table("stg_events"), "event_type", "event_at") == [
        ("refund", time_at())
    ]


def test_build_overwrites_marts_and_read_returns_sorted_rows(shop):
    build_models(shop)
    store(shop, event("d", "purchase", product_id="p2", quantity=5))
    build_models(shop)
    rows = PRODUCT_MART.read(shop).select("event_date", "gross_revenue").collect()
    assert rows == [(MARCH_2, 50.0), (MARCH_2, 10.0), (MARCH_3, 10.0), (None, 10.0)]


def test_product_mart_build_fails_without_product_dimension(warehouse):
    with pytest.raises(FileNotFoundError):
        build_models(warehouse)
    assert not warehouse.exists(TOP_PRODUCTS)


def test_read_failure_during_rebuild_preserves_existing_mart(shop):
    build_models(shop)
    failing_df = STG_EVENTS.read(shop).withColumn(
        "price", raise_error("unreadable").cast("double")
    )
    with pytest.raises(Exception, match="unreadable"):
        shop.replace(DAILY_REVENUE, marts.daily_revenue(failing_df))
    assert shop.read(DAILY_REVENUE).count() == 3


def test_dashboard_supports_custom_window_and_is_read_only(shop, tmp_path):
    build_models(shop)
    mtimes_before = get_file_mtimes(tmp_path)
    panel_rows = {
        title: values(df)
        for title, df in panels.build_panels(read_models(shop), 1).items()
    }
    assert panel_rows["Headline"] == [(1, 10.0, 1, 1, 1.0)]
    assert panel_rows["Revenue by day"] == [(MARCH_3, 1, 1, 10.0)]
    assert panel_rows["Best sellers"] == [(1, "p1", "books", 1, 1, 10.0)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_rewrites_only_affected_dates_and_is_idempotent(spark, shop, tmp_path):
    duplicate_event = event("b", "purchase")
    late_event = event("d", "purchase")
    new_event = event("e", "purchase", event_ts=time_at(days=2))
    feed_df = make_df(
        spark, EVENT_FEED, make_deliveries(duplicate_event, late_event, new_event)
    )
    refresh.refresh_marts(shop)
    original_locations = {
        mart: shop.manifest(mart.table).parts[0].location for mart in MARTS
    }
    mtimes_before = get_file_mtimes(tmp_path).items()

    load_feed(shop, feed_df)
    assert values(refresh.refresh_revenue(shop)) == [
        (MARCH_2, "updated"),
        (MARCH_4, "inserted"),
    ]
    refresh.refresh_marts(shop)
    assert_equals_full_build(shop)

    assert load_feed(shop, feed_df).isEmpty()
    refresh.refresh_marts(shop)
    assert_equals_full_build(shop)
    assert mtimes_before <= get_file_mtimes(tmp_path).items()
    for mart in MARTS:
        original_part, incremental_part = shop.manifest(mart.table).parts
        incremental_df = shop.folder(mart.table).read([incremental_part])
        assert original_part.location == original_locations[mart]
        assert MARCH_3 not in values(incremental_df, mart.table.date_column)


def test_late_events_reassign_session_dates_and_remove_empty_dates(shop):
    refresh.refresh_funnel(shop)
    earlier_ts = time_at(days=-1)
    store(
        shop,
        event("d", event_ts=earlier_ts),
        event("e", session_id=None, event_ts=earlier_ts),
    )

    assert values(refresh.refresh_funnel(shop)) == [
        (MARCH_1, 2),
        (MARCH_2, 0),
        (None, 0),
    ]

    funnel_df = shop.read(FUNNEL_CONVERSION)
    assert values(funnel_df, "session_date", "total_sessions") == [
        (MARCH_1, 2),
        (MARCH_3, 1),
    ]


def test_session_spanning_multiple_refreshes_counts_once(shop):
    for n, event_type in enumerate(["page_view", "add_to_cart", "page_view"]):
        sessions = enumerate(["s1", "", None])
        overrides = {"event_type": event_type, "event_ts": time_at(days=-(n % 2))}
        store(
            shop,
            *(
                event(f"{n}-{k}", session_id=session_id, **overrides)
                for k, session_id in sessions
            ),
        )
        refresh.refresh_funnel(shop)
        assert values(shop.read(FUNNEL_CONVERSION)) == values(FUNNEL_MART.compute(shop))


@pytest.mark.parametrize(
    "write, table",
    [("append", refresh.PARTIAL_SESSIONS), ("replace_dates", FUNNEL_CONVERSION)],
)
def test_refresh_retry_after_crash_does_not_double_count(shop, write, table):
    refresh.refresh_marts(shop)
    store(shop, event("d", "purchase", session_id="s3"))
    with pytest.raises(SimulatedCrash), stopping_after(write, table.name):
        refresh.refresh_marts(shop)
    refresh.refresh_marts(shop)
    assert_equals_full_build(shop)


def test_refresh_detects_catalog_changes(spark, shop):
    refresh.refresh_products(shop)
    load_products(shop, make_df(spark, PRODUCTS, [make_product("p1", "apparel")]))
    refresh.refresh_products(shop)
    assert values(shop.read(TOP_PRODUCTS), "product_category") == 3 * ["apparel"]


def test_full_builds_and_refreshes_can_alternate(shop):
    refresh.refresh_marts(shop)
    store(shop, event("d", "purchase", session_id="s3"))
    build_models(shop)
    store(shop, event("e", "purchase", session_id="s4"))
    refresh.refresh_marts(shop)
    assert_equals_full_build(shop)
    assert all(
        len(shop.manifest(mart.table).parts) == 2 for mart in MARTS
    ), "patched, not rebuilt"
