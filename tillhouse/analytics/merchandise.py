"""Product analytics: category revenue, pricing, best sellers, co-purchases and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import (
    all_not_null,
    revenue_desc,
    safe_divide,
    sum_or_zero,
)
from tillhouse.models.marts import aggregate_product_sales, select_purchases
from tillhouse.models.products import deduplicate_products
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.ordered import Ordered
from tillhouse.operators.pagerank import page_rank
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def filter_valid_purchases(events: DataFrame) -> DataFrame:
    """Return purchases with a non-negative price and a positive quantity."""
    return select_purchases(events).filter((col("price") >= 0) & (col("quantity") > 0))


def category_revenue_to_date(product_mart: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-calendar-day and month-to-date revenue per category."""
    daily_revenue = (
        product_mart.filter(all_not_null("event_date"))
        .groupBy("product_category", "event_date")
        .agg(sum_or_zero("gross_revenue").alias("gross_revenue"))
    )
    day = unix_date("event_date")
    week = (
        Window.partitionBy("product_category")
        .orderBy(day)
        .rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    month = Window.partitionBy(
        "product_category", trunc("event_date", "month")
    ).orderBy(day)
    revenue = F.sum("gross_revenue")
    sums = {
        "revenue_7_days": revenue.over(week),
        "revenue_month_to_date": revenue.over(month),
    }
    return daily_revenue.withColumns(sums)


def list_price_gap(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the prices paid for each product with its lowest list price."""
    price = col("price")
    list_price = col("list_price")
    count = col("count")
    price_points = (
        filter_valid_purchases(events)
        .groupBy("product_id", "price")
        .agg(F.count("*").alias("count"), F.sum("quantity").alias("units"))
    )
    list_prices = deduplicate_products(products).filter(all_not_null("list_price"))
    return (
        price_points.join(list_prices, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum(count).alias("purchases"),
            sum_or_zero(when(price < list_price, count)).alias("below_list"),
            sum_or_zero(when(price > list_price, count)).alias("above_list"),
            F.sum(price * col("units")).alias("gross_revenue"),
            F.sum(list_price * col("units")).alias("list_revenue"),
        )
        .withColumn("paid_share", safe_divide("gross_revenue", "list_revenue"))
    )


def category_best_sellers(
    events: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each catalog category's top products of the last seven days, with prior-week rank.

    To avoid sorting the prior week, a top product's previous rank is computed by counting the
    products that sort at or before it, which costs ``limit`` comparisons per product.
    """
    catalog = deduplicate_products(products).filter(all_not_null("product_category"))
    sales = aggregate_product_sales(events).join(catalog, "product_id")
    age_days = datediff(sales.agg(F.max("event_date")).scalar(), "event_date")
    revenue = zeroifnull("gross_revenue")
    is_current_week = col("age") < _DAYS_PER_WEEK
    weekly_revenue = materialize(
        sales.withColumn("age", age_days)
        .filter(col("age") < 2 * _DAYS_PER_WEEK)
        .groupBy("product_category", "product_id")
        .agg(
            F.sum(when(is_current_week, revenue)).alias("gross_revenue"),
            F.sum(when(~is_current_week, revenue)).alias("previous_revenue"),
        ),
        "two-weeks",
    )
    top_products = top_n_per_group(
        weekly_revenue.filter(all_not_null("gross_revenue")),
        ["product_category"],
        [revenue_desc(), "product_id"],
        limit,
        "revenue_rank",
    )
    has_previous = all_not_null("previous_revenue")
    sort_key = struct((-F.round("previous_revenue", 2)).alias("less"), "product_id")
    peers = weekly_revenue.select(
        "product_category", when(has_previous, sort_key).alias("rival")
    )
    previous_rank = when(has_previous, count_if(col("rival") <= sort_key).cast("int"))
    output_columns = ["product_category", "revenue_rank", "product_id", "gross_revenue"]
    return (
        peers.join(top_products, "product_category")
        .groupBy(*output_columns, "previous_revenue")
        .agg(previous_rank.alias("previous_rank"))
        .select(*output_columns, "previous_rank", "previous_revenue")
    )


def product_co_purchases(events: DataFrame) -> DataFrame:
    """Return product pairs purchased together in at least two sessions, one row per direction.

    ``confidence`` is the fraction of the first product's baskets that also contain the other
    product. ``lift`` is confidence divided by the other product's support across all baskets.
    """
    purchases = select_purchases(events).filter(
        all_not_null("session_id", "product_id")
    )
    basket_items = materialize(
        purchases.select("session_id", "product_id").distinct().toDF("basket", "item"),
        "baskets",
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    directed_pairs = find_frequent_pairs(basket_items).selectExpr(
        "stack(2, item, other, baskets, other_baskets, other, item, other_baskets, baskets)"
        " AS (product_id, other_product_id, with_product, with_other)",
        "together",
    )
    confidence = safe_divide("together", "with_product")
    return directed_pairs.select(
        "product_id",
        "other_product_id",
        col("together").alias("baskets_together"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("with_other", total_baskets)).alias("lift"),
    )


def product_pagerank(events: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph of within-session product transitions."""
    product_events = events.filter(all_not_null("session_id", "product_id", "event_at"))
    source = coalesce("previous_product", "product_id")
    edges = materialize(
        Ordered(product_events, ["session_id"], ["event_at", "event_id"])
        .last_before("previous_product", col("product_id"))
        .rows()
        .groupBy(source.alias("source"), col("product_id").alias("target"))
        .agg(count_if(source != col("product_id")).alias("weight")),
        "moves",
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(F.sum("weight"))
    return in_weights.join(page_rank(edges), "node").toDF(
        "product_id", "incoming_moves", "score"
    )
