"""Measures and predicates shared by marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when, xxhash64

from tillhouse.vocabulary import CATEGORIES

OTHER_CATEGORY = "other"


def is_event_type(event_type: str) -> Column:
    """Check whether an event has exactly this type; null if the event's type is null."""
    return expr(f"event_type = '{event_type}'")


def event_amount() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return expr("price * quantity")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide at full precision, returning null when ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio rounded half up to four decimal places, as published in the marts."""
    return F.round(safe_divide(numerator, denominator), 4)


def checksum_agg(column: Column | str) -> Column:
    """Aggregate a string column into an order-independent checksum."""
    return F.sum(xxhash64(column).cast("decimal(38,0)"))


def revenue_desc(column: str = "gross_revenue") -> Column:
    """Sort by revenue descending, rounded to cents so floating-point error cannot break ties."""
    return F.round(column, 2).desc_nulls_last()


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def category_or_other() -> Column:
    """Return the event's category if it is in ``CATEGORIES``, otherwise 'other'."""
    category = col("product_category")
    return when(category.isin(*CATEGORIES), category).otherwise(OTHER_CATEGORY)
