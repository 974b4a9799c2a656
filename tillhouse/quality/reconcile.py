"""Reconciliations that compare two sources of the same data and report the differences."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.models.build import MARTS, Mart
from tillhouse.models.marts import aggregate_product_sales
from tillhouse.models.products import deduplicate_products
from tillhouse.operators.ordered import as_of_join
from tillhouse.sources.tables import COUNTER_COLUMNS, EVENT_COLUMNS
from tillhouse.sources.warehouse import Warehouse

# Relative tolerance for rounding differences between two sums of the same doubles.
_FLOAT_TOLERANCE = 1e-9


def find_stale_dates(warehouse: Warehouse) -> DataFrame:
    """Return the dates on which a stored mart differs from a recomputation from stored events.

    Unlike a freshness check, this catches late-arriving events missing from older mart dates.
    """
    diffs = [
        _diff_mart(mart, warehouse.read(mart.table), mart.compute(warehouse))
        for mart in MARTS
    ]
    return reduce(DataFrame.unionByName, diffs)


def diff_event_tables(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count the events that a rebuild would remove, add, keep or change, per event date."""
    payload = struct(*[name for name in EVENT_COLUMNS if name != "event_id"])
    old, new = col("old"), col("new")
    joined = stored.select("event_id", payload.alias("old")).join(
        rebuilt.select("event_id", payload.alias("new")), "event_id", "full"
    )
    return joined.groupBy(
        coalesce(old, new).event_ts.cast("date").alias("event_date")
    ).agg(
        count_if(new.isNull()).alias("only_stored"),
        count_if(old.isNull()).alias("only_rebuilt"),
        count_if(old == new).alias("identical"),
        count_if(old != new).alias("changed"),
    )


def catalog_drift(stored_products: DataFrame, seed_products: DataFrame) -> DataFrame:
    """Return product rows whose counts differ between the stored dimension and the seed file."""
    in_file = col("in_file")
    return (
        stored_products.withColumn("in_file", lit(False))
        .unionByName(seed_products.withColumn("in_file", lit(True)))
        .groupBy(*stored_products.columns)
        .agg(
            count_if(~in_file).alias("stored_copies"),
            count_if(in_file).alias("file_copies"),
        )
        .filter(col("stored_copies") != col("file_copies"))
    )


def reconcile_revenue(events: DataFrame, products: DataFrame) -> DataFrame:
    """Break down the daily difference between the revenue mart and product mart totals.

    The product mart drops purchases of products missing from the catalog and overcounts those with
    duplicate catalog rows: product_total = daily_total - unlisted_revenue + overcounted_revenue.
    """
    revenue = col("gross_revenue")
    listing_count = col("listings")
    sales = aggregate_product_sales(events).join(
        deduplicate_products(products), "product_id", "left"
    )
    return sales.groupBy("event_date").agg(
        sum_or_zero(revenue).alias("daily_total"),
        sum_or_zero(revenue * listing_count).alias("product_total"),
        sum_or_zero(when(listing_count.isNull(), col("num_purchases"))).alias(
            "unlisted_purchases"
        ),
        sum_or_zero(when(listing_count.isNull(), revenue)).alias("unlisted_revenue"),
        sum_or_zero(revenue * (listing_count - 1)).alias("overcounted_revenue"),
    )


def reconcile_quarantine_counts(runs: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compare the reject count at each audit timestamp with the quarantine rows that precede it.

    A run writes its rejects just before its audit row, so each quarantine row is matched to the
    next audit timestamp. Unreported rows indicate a run that stopped before writing its audit row.
    Rows with no timestamp or no subsequent run are grouped under a null ``ingested_at``.
    """
    read, loaded, duplicates, rejected = map(col, COUNTER_COLUMNS)
    is_balanced = coalesce(read == loaded + duplicates + rejected, lit(False))
    reported_counts = runs.select(
        "ingested_at", "rejected", is_balanced.alias("adds_up")
    )
    quarantine_counts = quarantined.groupBy(col("quarantined_at").alias("at")).count()
    run_times = runs.select(col("ingested_at").alias("at")).distinct()
    actual_counts = as_of_join(
        quarantine_counts, run_times, [], "at", forward=True
    ).select(col("match.at").alias("ingested_at"), "count")
    return (
        reported_counts.unionByName(actual_counts, allowMissingColumns=True)
        .groupBy("ingested_at")
        .agg(
            count("adds_up").alias("runs"),
            sum_or_zero(rejected).alias("reported_rejects"),
            sum_or_zero("count").alias("quarantined_rows"),
            (sum_or_zero("count") - sum_or_zero(rejected)).alias("unreported_rows"),
            count_if(~col("adds_up")).alias("unbalanced_runs"),
        )
    )


def _diff_mart(mart: Mart, stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    keys = [mart.table.date_column, *mart.within_day]
    measures = {
        name: data_type
        for name, data_type in mart.table.columns.items()
        if name not in keys
    }

    def build_match_condition(name: str) -> str:
        tolerance = _FLOAT_TOLERANCE if measures[name] == "double" else 0
        is_close = (
            f"abs(old.{name} - new.{name}) <= {tolerance} * (1 + abs(new.{name}))"
        )
        return f"(old.{name} <=> new.{name} OR ({is_close}) IS TRUE)"

    key_expr = f"struct({', '.join(keys)}) AS key"
    measures_expr = f"struct({', '.join(measures)})"
    return (
        stored.selectExpr(key_expr, f"{measures_expr} AS old")
        .join(recomputed.selectExpr(key_expr, f"{measures_expr} AS new"), "key", "full")
        .filter(f"NOT ({' AND '.join(map(build_match_condition, measures))})")
        .groupBy(
            lit(mart.table.name).alias("model"), col("key")[keys[0]].alias("mart_date")
        )
        .agg(
            expr("count_if(old IS NULL) AS missing_rows"),
            expr("count_if(new IS NULL) AS surplus_rows"),
            expr("count_if(old IS NOT NULL AND new IS NOT NULL) AS changed_rows"),
        )
    )
