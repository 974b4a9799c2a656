"""Tests for data quality checks and monitors, using individually injected faults."""

from datetime import date

from tests.support import (
    time_at,
    event,
    make_df,
    make_product,
    make_staged_events,
    store,
    values,
)
from tillhouse.models.build import build_models, read_models
from tillhouse.quality import checks, monitors, reconcile, suite
from tillhouse.quality.suite import DataTest
from tillhouse.sources.tables import DAILY_REVENUE, LANDING_FILES, PRODUCTS


def test_unvalidated_events_fail_only_the_expected_data_tests(spark, warehouse):
    store(
        warehouse,
        event("twice"),
        event("no-user", user_id=None),
        event("refund", "refund"),
    )
    store(
        warehouse,
        event("twice", user_id="someone else"),
        event("none-bought", "purchase", quantity=0),
        event("unlisted", product_id="p9"),
        *(
            event(f"agreed-{n}", product_id="p2", product_category="beauty")
            for n in range(3)
        ),
    )
    build_models(
        warehouse, make_df(spark, PRODUCTS, [make_product("p1"), make_product("p2")])
    )

    result = suite.run_tests(warehouse)

    assert result.failed == {
        DataTest("stg_events", "unique", "event_id"): 1,
        DataTest("stg_events", "not_null", "user_id"): 1,
        DataTest("stg_events", "accepted_values", "event_type"): 1,
        DataTest("stg_events", "cart_values"): 1,
        DataTest("stg_events", "relationships", "product_id"): 1,
        DataTest("stg_events", "category_match"): 1,
    }
    assert values(warehouse.read(suite.DATA_TEST_RESULTS), "run_passed") == 31 * [False]
    duplicates_df = checks.summarize_duplicates(
        read_models(warehouse)["stg_events"], "event_id"
    )
    assert values(duplicates_df) == [("twice", 2, 2)]


def test_late_events_make_existing_mart_dates_stale(spark, warehouse):
    store(warehouse, event("a", "purchase"))
    build_models(warehouse, make_df(spark, PRODUCTS, [make_product()]))
    store(warehouse, event("b", event_ts=time_at(days=-1)), event("c", "purchase"))
    assert values(reconcile.find_stale_dates(warehouse)) == [
        ("daily_revenue", date(2026, 3, 2), 0, 0, 1),
        ("funnel_conversion", date(2026, 3, 1), 1, 0, 0),
        ("funnel_conversion", date(2026, 3, 2), 0, 1, 0),
        ("top_products", date(2026, 3, 2), 0, 0, 1),
    ]


def test_detects_volume_drop_and_spike_against_trailing_week(spark):
    daily_counts = [*7 * [4], 0, 2, 8, 9]
    day_offsets = [day for day, count in enumerate(daily_counts) for _ in range(count)]
    events_df = make_staged_events(
        spark,
        [
            event(f"e{n}", event_ts=time_at(days=day))
            for n, day in enumerate(day_offsets)
        ],
    )
    statuses = [
        status for *_, status in values(monitors.detect_volume_anomalies(events_df))
    ]
    assert statuses == [*7 * ["unknown"], "low", "normal", "normal", "high"]


def test_mart_is_stale_when_two_days_behind_latest_batch(spark):
    marts = {
        DAILY_REVENUE: make_df(spark, DAILY_REVENUE, [{"event_date": time_at().date()}])
    }

    def is_stale(file_name, lag_days):
        file_rows = [{"file_name": file_name, "landed_at": time_at(days=lag_days)}]
        files_df = make_df(spark, LANDING_FILES, file_rows)
        return (
            monitors.mart_freshness(marts, make_staged_events(spark, []), files_df)
            .first()
            .stale
        )

    assert not is_stale("events_1.jsonl", 1)
    assert is_stale("events_1.jsonl", 2)
    assert is_stale("no-batch.txt", 0)
