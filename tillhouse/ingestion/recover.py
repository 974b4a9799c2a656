"""Recover quarantined events that can be repaired using existing warehouse data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, trim, when

from tillhouse.ingestion.load import append_new_events
from tillhouse.ingestion.validate import is_valid, apply_rules, parse_lines
from tillhouse.models.products import deduplicate_products
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import QUARANTINE
from tillhouse.sources.warehouse import Warehouse


def replay_quarantine(warehouse: Warehouse, products_df: DataFrame) -> DataFrame:
    """Repair quarantined events, then load and return the new ones that now pass validation.

    Two repairs are applied: the event type is trimmed and lowercased, and a missing category is
    filled from the product catalog. If an event has several valid versions, the earliest
    quarantined is kept. The quarantine table is a historical record and is not modified; replaying
    it again loads nothing.
    """
    lines_df = (
        warehouse.read(QUARANTINE)
        .groupBy(col("raw_event").alias("line_text"))
        .agg(F.min("quarantined_at").alias("quarantined_at"))
    )
    order_by = ["quarantined_at IS NULL", "quarantined_at", "line_text"]
    with materialized(parse_lines(lines_df)) as parsed_df:
        valid_df = apply_rules(_repair_events(parsed_df, products_df)).filter(
            is_valid()
        )
        return append_new_events(
            warehouse, valid_df.withColumn("batch_id", lit(None)), order_by
        )


def _repair_events(parsed_df: DataFrame, products_df: DataFrame) -> DataFrame:
    catalog_df = deduplicate_products(products_df).select(
        "product_id", col("product_category").alias("listed_category")
    )
    catalog_category = col("listed_category")
    missing_keys = col("missing_keys")
    can_fill_category = (
        missing_keys == "'product_category'"
    ) & catalog_category.isNotNull()
    repaired_columns = {
        "event_type": lower(trim("event_type")),
        "product_category": when(can_fill_category, catalog_category).otherwise(
            col("product_category")
        ),
        "missing_keys": when(can_fill_category, "").otherwise(missing_keys),
    }
    return salted_join(parsed_df, catalog_df, ["product_id"], "left").withColumns(
        repaired_columns
    )
