"""Add group aggregates to each row, using salting so that no task has to hold a whole group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, pmod, xxhash64

from tillhouse.session import get_partition_count


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add a column per aggregation, given as a function (``F.sum``, ``F.min``, ``F.max``) and input.

    Groups are salted by the ``salt_by`` column. One partial aggregate per salt is merged, and the
    result is joined back on the salted key. ``keys`` must not be null. ``df`` is scanned twice.
    """
    salt = pmod(xxhash64(salt_by), get_partition_count(df.sparkSession))
    salted = df.withColumn("_salt", salt)
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    group_window = Window.partitionBy(*keys)
    totals = {
        name: agg_fn(col(name)).over(group_window)
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(subtotals.withColumns(totals), [*keys, "_salt"]).drop("_salt")
