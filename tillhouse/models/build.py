"""Full build: load the product dimension, define the staging views and overwrite every mart."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, lit

from tillhouse.models import marts
from tillhouse.models.products import compute_fingerprint, load_products, read_products
from tillhouse.models.staging import STG_EVENTS, VIEWS, StagingView
from tillhouse.sources.manifest import Part
from tillhouse.sources.tables import (
    DAILY_REVENUE,
    FUNNEL_CONVERSION,
    PRODUCTS,
    RAW_EVENTS,
    TOP_PRODUCTS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A mart table and its ``model``. ``within_day`` lists the key columns other than the date.

    The model takes the staged events and, if ``uses_catalog`` is set, the product dimension.
    """

    table: Table
    model: Callable[..., DataFrame]
    uses_catalog: bool = False
    within_day: tuple[str, ...] = ()

    def compute(
        self, warehouse: Warehouse, events: DataFrame | None = None
    ) -> DataFrame:
        """Compute the mart's rows from ``events``, which defaults to all stored events."""
        events = warehouse.read(RAW_EVENTS) if events is None else events
        dimensions = [read_products(warehouse)] if self.uses_catalog else []
        return self.model(STG_EVENTS.over(events), *dimensions)

    def catalog_edition(self, warehouse: Warehouse) -> str | None:
        return (
            compute_fingerprint(read_products(warehouse)) if self.uses_catalog else None
        )

    def stage(self, warehouse: Warehouse) -> tuple[Part, dict]:
        """Write the full mart without committing; return the part and its input versions."""
        manifest = warehouse.manifest(RAW_EVENTS)
        metadata = {
            "events": manifest.version,
            "catalog": self.catalog_edition(warehouse),
        }
        df = self.compute(warehouse, warehouse.read(RAW_EVENTS, manifest))
        return (
            warehouse.stage(self.table, df.sortWithinPartitions(*self._order())),
            metadata,
        )

    def build(self, warehouse: Warehouse) -> None:
        """Rebuild and overwrite the entire mart."""
        warehouse.replace(self.table, *self.stage(warehouse))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the mart ordered by date, then by revenue descending."""
        return warehouse.read(self.table).orderBy(*self._order())

    def _order(self) -> list[Column]:
        by_date, *by_key = map(
            asc_nulls_last, (self.table.date_column, *self.within_day)
        )
        return [by_date, desc("gross_revenue"), *by_key] if by_key else [by_date]


REVENUE_MART = Mart(DAILY_REVENUE, marts.daily_revenue)
FUNNEL_MART = Mart(FUNNEL_CONVERSION, marts.funnel_conversion)
PRODUCT_MART = Mart(
    TOP_PRODUCTS,
    marts.top_products,
    uses_catalog=True,
    within_day=("product_id", "product_category"),
)
MARTS = (REVENUE_MART, FUNNEL_MART, PRODUCT_MART)


def build_models(warehouse: Warehouse, products: DataFrame | None = None) -> None:
    """Build all models in dependency order, stopping at the first failure.

    If given, ``products`` overwrites the dimension first; otherwise the stored dimension is used.
    """
    if products is not None:
        load_products(warehouse, products)
    build_marts(warehouse, MARTS, VIEWS)


def build_marts(
    warehouse: Warehouse,
    selected_marts: Sequence[Mart],
    views: Sequence[StagingView] = (),
) -> None:
    """Define ``views`` and stage ``selected_marts`` concurrently, then commit the marts in order.

    If a model fails, no subsequent mart is committed.
    """
    # Worker threads inherit the caller's job group, so cancelling it also cancels their jobs.
    with_job_group = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor() as pool:
        view_futures = [
            pool.submit(with_job_group(view.define), warehouse) for view in views
        ]
        mart_futures = [
            pool.submit(with_job_group(mart.stage), warehouse)
            for mart in selected_marts
        ]
        for view_future in view_futures:
            view_future.result()
        for mart, mart_future in zip(selected_marts, mart_futures):
            warehouse.replace(mart.table, *mart_future.result())


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the dimension, staging views and marts, keyed by name. All must already be built."""
    warehouse.require(PRODUCTS, *(mart.table for mart in MARTS))
    return {
        PRODUCTS.name: warehouse.read(PRODUCTS),
        **{view.name: view.read(warehouse) for view in VIEWS},
        **{mart.table.name: warehouse.read(mart.table) for mart in MARTS},
    }


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return each model's materialization, row count and, where applicable, total gross revenue."""
    materializations = {PRODUCTS.name: "seed", **{view.name: "view" for view in VIEWS}}

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        revenue = F.sum("gross_revenue") if "gross_revenue" in df.columns else lit(None)
        return df.agg(
            lit(name).alias("model"),
            lit(materializations.get(name, "table")).alias("materialized"),
            count("*").alias("row_count"),
            revenue.cast("double").alias("gross_revenue"),
        )

    summaries = [
        summarize_model(name, df) for name, df in read_models(warehouse).items()
    ]
    return reduce(DataFrame.unionByName, summaries)
