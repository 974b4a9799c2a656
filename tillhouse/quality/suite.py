"""Data test definitions and a runner that evaluates them all in two scans of the events."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tillhouse.functions.measures import sum_columns
from tillhouse.functions.times import utc_now
from tillhouse.models.build import read_models
from tillhouse.quality import checks
from tillhouse.sources.lookup import repeated_keys
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import RAW_EVENTS, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vocabulary import CATEGORIES, EVENT_TYPES

# Columns to test, keyed by model.
UNIQUE = {
    "stg_events": "event_id",
    "daily_revenue": "event_date",
    "funnel_conversion": "session_date",
    "products": "product_id",
}
NOT_NULL = {
    "stg_events": ("event_id", "event_type", "user_id", "session_id", "product_id"),
    "stg_quarantined_events": ("error_message", "quarantined_at"),
    "stg_ingest_runs": ("batch_id", "events_read", "ingested_at"),
    "daily_revenue": ("event_date", "gross_revenue"),
    "funnel_conversion": ("session_date", "total_sessions", "sessions_with_page_view"),
    "top_products": ("event_date", "product_id", "gross_revenue"),
    "products": ("product_id", "product_category", "price"),
}
ACCEPTED_VALUES = {
    "stg_events": ("event_type", EVENT_TYPES),
    "products": ("product_category", CATEGORIES),
}
PRODUCT_MART_GRAIN = ("event_date", "product_id")

DATA_TEST_RESULTS = Table(
    "data_test_results",
    {
        "model": "string",
        "test": "string",
        "column_name": "string",
        "failures": "bigint",
        "run_passed": "boolean",
        "tested_at": "timestamp_ntz",
    },
)


class DataTestsFailed(RuntimeError):
    """Raised when at least one data test fails."""


class DataTest(NamedTuple):
    """Identifies a data test. ``column_name`` is empty for tests that apply to whole rows."""

    model: str
    test: str
    column_name: str = ""

    def __str__(self) -> str:
        return f"{self.model}.{self.test}({self.column_name})"


@dataclass(frozen=True)
class SuiteResult:
    """The recorded results of all tests, and the failure count of each failed test."""

    results: DataFrame
    failed: Mapping[DataTest, int]

    @property
    def passed(self) -> bool:
        return not self.failed

    def summary(self) -> str:
        details = "; ".join(
            f"{test}: {failures}" for test, failures in self.failed.items()
        )
        return (
            f"{len(self.failed)} data tests failed: {details}"
            if details
            else "data tests passed"
        )

    def raise_if_failed(self) -> None:
        """Raise if any test failed, for schedulers that detect task failure by exception."""
        if self.failed:
            raise DataTestsFailed(self.summary())


def run_tests(warehouse: Warehouse) -> SuiteResult:
    """Run every test on the built models, even if some fail, and record the results."""
    counts = count_failures(
        read_models(warehouse), repeated_keys(warehouse, RAW_EVENTS)
    )
    failed = {test: failures for test, failures in counts.items() if failures}
    run_metadata = (not failed, utc_now())
    results = warehouse.record(
        DATA_TEST_RESULTS, [(*test, n, *run_metadata) for test, n in counts.items()]
    )
    return SuiteResult(results.drop("run_passed", "tested_at"), failed)


def count_failures(
    models: Mapping[str, DataFrame], duplicate_ids: DataFrame | None = None
) -> dict[DataTest, int]:
    """Return the failure count of each declared test.

    The events are scanned once for duplicate ids, and once for a profile used by all other tests.
    Callers that can find duplicate event ids more cheaply can pass them as ``duplicate_ids``.
    """
    all_tests, failure_dfs = [], []
    with materialized(_profile_events(models["stg_events"])) as profile:
        for model in NOT_NULL:
            tests = _build_row_tests(model)
            all_tests += tests
            counts_df = (
                profile if model == "stg_events" else models[model].agg(*_counts(tests))
            )
            stack_args = ", ".join(
                f"'{test}', failures_{i}" for i, test in enumerate(tests)
            )
            failure_dfs.append(
                counts_df.selectExpr(
                    f"stack({len(tests)}, {stack_args}) AS (test, failures)"
                )
            )
        for test, failing_rows, weight in _build_table_tests(
            models, profile, duplicate_ids
        ):
            all_tests.append(test)
            failure_dfs.append(failing_rows.selectExpr(f"'{test}'", weight))
        totals = dict(
            reduce(DataFrame.union, failure_dfs)
            .groupBy("test")
            .sum("failures")
            .collect()
        )
    return {test: totals.get(str(test), 0) for test in sorted(all_tests)}


def count_failures_by_batch(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count the stored events that fail the event tests per batch, to trace failures to a source.

    Events that did not come from a landed batch are counted under a null ``batch_id``.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in NOT_NULL["stg_events"])
    category = struct("product_category")
    event_counts = events.groupBy(
        "batch_id", "product_id", category.alias("claimed")
    ).agg(
        expr("count(*) AS events"),
        expr(f"count_if({has_null}) AS with_nulls"),
        expr(f"count_if({checks.HAS_BAD_CART_VALUES}) AS bad_cart_values"),
    )
    catalog_categories = products.groupBy("product_id").agg(
        F.min(category).alias("lowest"), F.max(category).alias("highest")
    )
    failure_counts = event_counts.join(
        catalog_categories, "product_id", "left"
    ).selectExpr(
        "*",
        "if(product_id IS NOT NULL AND lowest IS NULL, events, 0) AS unknown_products",
        "if(claimed != lowest OR claimed != highest, events, 0) AS wrong_categories",
    )
    return failure_counts.groupBy("batch_id").agg(
        *sum_columns(
            "events",
            "with_nulls",
            "bad_cart_values",
            "unknown_products",
            "wrong_categories",
        )
    )


def _build_row_tests(model: str) -> dict[DataTest, str]:
    """Map each row-level test of ``model`` to the SQL condition that matches failing rows."""
    tests = {
        DataTest(model, "not_null", name): f"{name} IS NULL" for name in NOT_NULL[model]
    }
    if model == "stg_events":
        tests[DataTest(model, "cart_values")] = checks.HAS_BAD_CART_VALUES
    return tests


def _counts(tests: Mapping[DataTest, str]) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS failures_{i}")
        for i, condition in enumerate(tests.values())
    ]


def _profile_events(events: DataFrame) -> DataFrame:
    """Count events and row-level test failures by product, category and event type."""
    grouped = events.groupBy("product_id", "product_category", "event_type")
    return grouped.agg(
        count("*").alias("events"), *_counts(_build_row_tests("stg_events"))
    )


def _build_table_tests(
    models: Mapping[str, DataFrame], profile: DataFrame, duplicate_ids: DataFrame | None
) -> Iterator[tuple[DataTest, DataFrame, str]]:
    """Yield each table-level test, its failing rows and a SQL expression for failures per row."""
    products = models["products"]
    for model, key in UNIQUE.items():
        is_precomputed = model == "stg_events" and duplicate_ids is not None
        duplicates = (
            duplicate_ids
            if is_precomputed
            else checks.find_duplicate_values(models[model], key)
        )
        yield DataTest(model, "unique", key), duplicates, "1L"
    for model, (column, accepted_values) in ACCEPTED_VALUES.items():
        df = profile if model == "stg_events" else models[model]
        invalid_values = checks.find_unaccepted_values(df, column, accepted_values)
        yield DataTest(model, "accepted_values", column), invalid_values, "1L"
    events_per_product = (
        profile.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(*sum_columns("events"))
    )
    orphans = events_per_product.join(products, "product_id", "left_anti")
    yield DataTest("stg_events", "relationships", "product_id"), orphans, "events"
    mismatches = checks.find_category_mismatches(profile, products, weight="events")
    yield DataTest("stg_events", "category_match"), mismatches, "1L"
    grain_violations = checks.find_duplicate_keys(
        models["top_products"], PRODUCT_MART_GRAIN
    )
    yield DataTest("top_products", "grain"), grain_violations, "1L"
