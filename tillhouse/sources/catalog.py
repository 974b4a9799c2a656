"""The product catalog as a CSV seed file with the header ``product_id,product_category,price``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_csv,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
)

from tillhouse.functions.csv_text import (
    parse_decimal,
    format_plain_decimal,
    quote_field,
)
from tillhouse.operators.ordered import Ordered
from tillhouse.sources.files import FileSystem, escape_glob
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import CATALOG_LINES, PRODUCTS, create_literal_df

_SEED_SCHEMA = (
    "product_id string, product_category string, price string, line_text string"
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "line_text"}


def read_seed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return a seed file's products and its malformed lines (those without exactly three fields).

    Strings are kept as written. Duplicates, missing ids and unknown categories are left for the
    data tests to report. A price that is not a valid decimal becomes null.
    """
    csv_df = spark.read.csv(
        escape_glob(path), schema=_SEED_SCHEMA, header=True, **_CSV_OPTIONS
    )
    # Materialize to prevent column pruning: field counts are only checked if all columns are read.
    records = materialize(csv_df, "seed")
    return _parse_products(records), records.filter("line_text IS NOT NULL").select(
        "line_text"
    )


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Parse products as :func:`read_seed` does, from rows of ``line_no`` and ``line_text``."""
    header_line_no = lines.agg(F.min("line_no")).scalar()
    body = lines.filter(
        (col("line_no") > header_line_no) & col("line_text").rlike(r"\S")
    )
    return _parse_products(
        body.select(inline(array(from_csv("line_text", _SEED_SCHEMA, _CSV_OPTIONS))))
    )


def export_seed(products: DataFrame, path: str) -> DataFrame:
    """Write ``products`` to a single seed file and return its numbered lines.

    Rows are sorted on all columns, so the output is byte-for-byte deterministic. A product with a
    line break in a field spans multiple lines.
    """
    lines = materialize(_format_seed_lines(products), "seed-lines").orderBy("line_no")
    FileSystem(products.sparkSession, path).write_lines(path, lines.select("line_text"))
    return lines


def _parse_products(records: DataFrame) -> DataFrame:
    valid_records = records.filter("line_text IS NULL").drop("line_text")
    return valid_records.withColumn("price", parse_decimal(col("price")))


def _format_seed_lines(products: DataFrame) -> DataFrame:
    nulls_last_keys = [
        struct(col(name).isNull(), name).alias(name) for name in PRODUCTS.columns
    ]
    line_text = concat_ws(
        ",",
        quote_field(col("product_id")),
        quote_field(col("product_category")),
        coalesce(format_plain_decimal(col("price")), lit("")),
    )
    lines = split(line_text, "\n").alias("lines")
    body = (
        Ordered(
            products.select(struct(*nulls_last_keys).alias("place"), lines),
            [],
            ["place"],
        )
        .sum_before("lines_above", size("lines"))
        .rows()
        .select("lines_above", posexplode("lines").alias("within", "line_text"))
        .selectExpr("lines_above + within + 2 AS line_no", "line_text")
    )
    header = [(1, ",".join(PRODUCTS.columns))]
    return create_literal_df(
        products.sparkSession, header, CATALOG_LINES.ddl
    ).unionByName(body)
