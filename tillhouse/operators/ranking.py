"""Top-N and first-row selection, globally or per group."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Return ``columns`` from each key's first row by ascending ``order_by`` (SQL expressions).

    Using an aggregate deduplicates map-side before the shuffle, however many rows share a key.
    """
    value_cols = ", ".join(name for name in columns if name != key)
    first_row = expr(
        f"min_by(struct({value_cols}), struct({', '.join(order_by)})) AS _first"
    )
    return df.groupBy(key).agg(first_row).select(key, "_first.*")


def top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in ``rank_col``. Limits before windowing."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def most_common(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per key as ``top_value``, with its count as ``top_rows``.

    Also returns the key's row count (``rows``) and distinct value count (``values``). Ties are
    broken by the smallest value.
    """
    counts = df.groupBy(key, value_col).agg(count("*").alias("_rows"))
    return counts.groupBy(key).agg(
        F.sum("_rows").alias("rows"),
        count("*").alias("values"),
        min_by(value_col, struct(-col("_rows"), value_col)).alias("top_value"),
        F.max("_rows").alias("top_rows"),
    )
