"""The product dimension: the source of truth for product attributes, overriding event values.

No primary key is enforced. A product may be listed twice or under two categories, so joins use
``count_listings`` or ``deduplicate_products``, which define how duplicates are handled.

Joins with the dimension have no broadcast hint. Spark broadcasts it while its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. Events are pre-aggregated
wherever possible, so a best-selling product does not skew that shuffle.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from tillhouse.functions.measures import checksum_agg
from tillhouse.sources import catalog
from tillhouse.sources.tables import PRODUCTS, Table
from tillhouse.sources.warehouse import Warehouse

SEED_REJECTS = Table("product_seed_rejects", {"line_text": "string"})

_log = logging.getLogger(__name__)


def load_products(warehouse: Warehouse, products: DataFrame) -> None:
    """Overwrite the product dimension."""
    warehouse.replace(PRODUCTS, products)


def load_seed(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the dimension from a CSV seed file; store and return the rejected lines."""
    products, rejects = catalog.read_seed(warehouse.spark, path)
    load_products(warehouse, products)
    warehouse.replace(SEED_REJECTS, rejects)
    if reject_count := rejects.count():
        _log.warning(
            "%d catalog lines were left out; see table %s",
            reject_count,
            SEED_REJECTS.name,
        )
    return warehouse.read(SEED_REJECTS)


def read_products(warehouse: Warehouse) -> DataFrame:
    """Read the dimension. Raise if it is not loaded, as joins would silently drop every sale."""
    warehouse.require(PRODUCTS)
    return warehouse.read(PRODUCTS)


def compute_fingerprint(products: DataFrame) -> str:
    """Return a checksum of the dimension's rows for change detection."""
    return str(
        products.agg(checksum_agg(to_json(struct(*PRODUCTS.columns)))).first()[0]
    )


def count_listings(products: DataFrame) -> DataFrame:
    """Count catalog rows per product and category."""
    return products.groupBy("product_id", "product_category").agg(
        count("*").alias("listings")
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per product: its minimum non-null category and price, and listing count."""
    return products.groupBy("product_id").agg(
        F.min("product_category").alias("product_category"),
        F.min("price").alias("list_price"),
        count("*").alias("listings"),
    )
