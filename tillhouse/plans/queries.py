"""Entry points that run the end-to-end and repair jobs against a snapshot folder."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillhouse.functions.measures import sum_columns
from tillhouse.functions.times import to_utc_date
from tillhouse.ingestion import load
from tillhouse.models.build import MARTS
from tillhouse.models.products import load_products
from tillhouse.plans import repairs, runs
from tillhouse.snapshot import Snapshot
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import (
    DAILY_REVENUE,
    EVENT_COLUMNS,
    FUNNEL_CONVERSION,
    RAW_EVENTS,
    TOP_PRODUCTS,
)

# Maps each column of the revalidation report to the validation verdicts it counts.
_FAULTS = {
    "unknown_type": ["unknown_event_type"],
    "missing_values": ["missing_price_quantity"],
    "bad_price": ["invalid_price", "negative_price"],
    "bad_quantity": ["non_positive_quantity"],
}


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline against the snapshot's warehouse and return the run report."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    landing_folder = create_scratch_folder(spark, "landing")
    result = runs.daily_run(warehouse, snapshot.feed, landing_folder, snapshot.products)
    return runs.report(warehouse, result)


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an empty warehouse from the landed files and return daily revenue and sessions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    runs.rebuild(warehouse, snapshot.restore_landed_files(), snapshot.products)
    revenue = warehouse.read(DAILY_REVENUE)
    funnel = warehouse.read(FUNNEL_CONVERSION)
    return revenue.join(
        funnel, revenue.event_date.eqNullSafe(funnel.session_date), "full"
    ).select(
        coalesce("event_date", "session_date").alias("mart_date"),
        "num_purchases",
        "num_purchasing_users",
        "gross_revenue",
        "total_sessions",
        "sessions_with_purchase",
    )


def retract_batches(
    spark: SparkSession,
    data_dir: str,
    batch_ids: tuple[str, ...] = ("20260731", "20260811"),
) -> DataFrame:
    """Ingest all batches, retract ``batch_ids`` and return the outcome of every loaded event."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    landing_folder = snapshot.restore_landed_files()
    load_products(warehouse, snapshot.products)
    load.replay(warehouse, landing_folder)
    parts_before = warehouse.manifest(RAW_EVENTS).parts
    outcomes = repairs.retract_batches(warehouse, landing_folder, batch_ids)
    table_folder = warehouse.folder(RAW_EVENTS)
    parts_after = warehouse.manifest(RAW_EVENTS).parts
    # Parts that were not rewritten contain only kept events, so they can skip the join.
    unchanged = table_folder.read(
        [part for part in parts_after if part in parts_before]
    )
    rewritten = table_folder.read(
        [part for part in parts_after if part not in parts_before]
    )
    return (
        outcomes.join(rewritten.select(*EVENT_COLUMNS), "event_id", "full")
        .unionByName(unchanged.select(*EVENT_COLUMNS), allowMissingColumns=True)
        .fillna({"outcome": "kept"})
    )


def revalidate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored events that fail validation and return the impact per date."""
    warehouse = Snapshot(spark, data_dir).warehouse_with(*MARTS)
    revenue_before = materialize(warehouse.read(DAILY_REVENUE), "revenue")
    quarantined = repairs.revalidate(warehouse)
    event_date = to_utc_date("event_ts").alias("event_date")
    report_inputs = [
        quarantined.select(event_date, "verdict"),
        warehouse.read(RAW_EVENTS).select(event_date, lit("kept").alias("verdict")),
        revenue_before.selectExpr("event_date", "gross_revenue AS revenue_before"),
        warehouse.read(DAILY_REVENUE).selectExpr(
            "event_date", "gross_revenue AS revenue_after"
        ),
        warehouse.read(FUNNEL_CONVERSION).selectExpr(
            "session_date AS event_date", "total_sessions AS sessions_after"
        ),
        warehouse.read(TOP_PRODUCTS).selectExpr(
            "event_date", "gross_revenue AS product_revenue_after"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy("event_date")
        .agg(
            *[
                count_if(col("verdict").isin(verdicts)).alias(name)
                for name, verdicts in _FAULTS.items()
            ],
            count_if(col("verdict") == "kept").alias("kept_events"),
            *sum_columns(
                "revenue_before",
                "revenue_after",
                "sessions_after",
                "product_revenue_after",
            ),
        )
    )
