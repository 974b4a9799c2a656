"""Table names and schemas. All timestamps are ``timestamp_ntz`` values in UTC."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.vocabulary import TEXT_KEYS


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema and physical file layout.

    A mart's rows can be overwritten by ``date_column``. The parts of an append-only table are
    bucketed and sorted, and can be pruned by the date of the ``dated_by`` timestamp column. If
    ``is_followed`` is set, streaming queries read the table's loads directly from its directory.
    """

    name: str
    columns: Mapping[str, str]
    date_column: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    is_followed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema exactly."""
        return df.selectExpr(
            *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.columns.items()]
        )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a file listing, via Arrow so it needs no Python worker."""
    schema = ddl_to_arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


EVENT_COLUMNS = {
    **dict.fromkeys(TEXT_KEYS, "string"),
    "price": "double",
    "quantity": "int",
    "event_ts": "timestamp_ntz",
}
COUNTER_COLUMNS = ("events_read", "events_loaded", "duplicates", "rejected")

# Append-only tables. ``batch_id`` identifies the landing batch that a row came from, if any.
RAW_EVENTS = Table(
    "raw_events",
    {**EVENT_COLUMNS, "batch_id": "string"},
    bucket_by="event_id",
    sort_by=("event_type", "event_ts"),
    dated_by="event_ts",
)
QUARANTINE = Table(
    "quarantined_events",
    {
        "event_id": "string",
        "raw_event": "string",
        "error_message": "string",
        "quarantined_at": "timestamp_ntz",
        "batch_id": "string",
    },
)
INGEST_RUNS = Table(
    "ingest_runs",
    {
        "batch_id": "string",
        "source_file": "string",
        **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
        "ingested_at": "timestamp_ntz",
        "oversized_quantities": "bigint",
    },
)
RETRACTIONS = Table(
    "retracted_batches", {"batch_id": "string", "retracted_at": "timestamp_ntz"}
)

# The product dimension and the marts, which are overwritten on refresh.
PRODUCTS = Table(
    "products",
    {"product_id": "string", "product_category": "string", "price": "double"},
)
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "event_date": "date",
        "num_purchases": "bigint",
        "num_purchasing_users": "bigint",
        "gross_revenue": "double",
    },
    date_column="event_date",
)
FUNNEL_CONVERSION = Table(
    "funnel_conversion",
    {
        "session_date": "date",
        "total_sessions": "bigint",
        "sessions_with_page_view": "bigint",
        "sessions_with_add_to_cart": "bigint",
        "sessions_with_purchase": "bigint",
        "view_to_cart_rate": "double",
        "cart_to_purchase_rate": "double",
    },
    date_column="session_date",
)
TOP_PRODUCTS = Table(
    "top_products",
    {
        "event_date": "date",
        "product_id": "string",
        "product_category": "string",
        "num_purchases": "bigint",
        "units_sold": "bigint",
        "gross_revenue": "double",
    },
    date_column="event_date",
)

# External inputs to the warehouse, with the schemas used to archive them in a snapshot.
EVENT_FEED = Table(
    "event_feed", {"feed_id": "bigint", "received_at": "timestamp_ntz", **EVENT_COLUMNS}
)
LANDING_FILES = Table(
    "landing_files", {"file_name": "string", "landed_at": "timestamp_ntz"}
)
LANDING_LINES = Table(
    "landing_lines", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)
CATALOG_LINES = Table("catalog_lines", {"line_no": "bigint", "line_text": "string"})
