"""Data quality checks. Each returns its failures, so an empty result means the check passed.

Strings are compared exactly. Nulls pass, except in the not-null check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from tillhouse.models.products import count_listings
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import CART_EVENT_TYPES

# Matches cart and purchase events with a price or quantity that validation would have rejected.
HAS_BAD_CART_VALUES = (
    f"event_type IN {CART_EVENT_TYPES}"
    " AND (price IS NULL OR price < 0 OR quantity IS NULL OR quantity <= 0)"
)


def find_duplicate_keys(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return composite keys that occur in more than one row. Null counts as a key value."""
    counts = df.groupBy(*grain).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > 1)


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once."""
    return find_duplicate_keys(df.filter(col(key).isNotNull()), [key])


def summarize_duplicates(
    df: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the row count (``copies``) and distinct row count (``variants``) per duplicate key.

    Unless ``duplicate_keys`` is given, duplicates are found from the key column alone. They are
    materialized so Spark knows how few there are and never shuffles full rows of a healthy table.
    """
    duplicate_keys = (
        find_duplicate_values(df, key) if duplicate_keys is None else duplicate_keys
    )
    duplicate_keys = materialize(duplicate_keys.select(key), "repeated-keys")
    variants = df.groupBy(*df.columns).count().join(duplicate_keys, key, "left_semi")
    return variants.groupBy(col(key).alias("key_value")).agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing those columns in ``null_columns``."""
    null_columns = concat_ws(",", *[when(col(name).isNull(), name) for name in columns])
    has_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return df.filter(has_null).withColumn("null_columns", null_columns)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the values of ``column`` that are not in ``accepted_values``, with row counts."""
    invalid_rows = df.filter(~col(column).isin(*accepted_values))
    return invalid_rows.groupBy(col(column).alias("bad_value")).agg(
        count("*").alias("row_count")
    )


def find_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null foreign ``key`` has no match in ``parents``."""
    parent_keys = parents.select(key, lit(True).alias("_known")).distinct()
    joined = salted_join(df.filter(col(key).isNotNull()), parent_keys, [key], "left")
    return joined.filter("_known IS NULL").select(*df.columns)


def find_category_mismatches(
    events: DataFrame, products: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return event categories that differ from the product's category in the catalog.

    Comparing with the catalog also catches products whose events all have the same wrong category.
    ``weight`` is a SQL expression for the number of events each row of ``events`` represents.
    """
    event_categories = events.groupBy(
        "product_id", col("product_category").alias("event_category")
    ).agg(expr(f"sum({weight}) AS count"))
    catalog_categories = count_listings(products).withColumnRenamed(
        "product_category", "catalog_category"
    )
    return (
        event_categories.join(catalog_categories, "product_id")
        .filter(~col("event_category").eqNullSafe(col("catalog_category")))
        .withColumn("event_count", col("count") * col("listings"))
        .select("product_id", "event_category", "catalog_category", "event_count")
    )
