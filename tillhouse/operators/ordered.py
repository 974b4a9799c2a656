"""Skew-tolerant running aggregates, as-of joins and medians that split hot keys across tasks."""

import copy
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import all_not_null
from tillhouse.functions.times import interval_since_epoch
from tillhouse.operators.skew import HotKeys


class Ordered:
    """Builder for running aggregates partitioned by ``keys`` and sorted ascending by ``order_by``.

    Without hot keys this is a regular window. Hot keys are range-partitioned into slices: the
    window runs within each slice, and the result is combined with the aggregate of the preceding
    slices, computed from one summary row per slice. With no keys, the whole DataFrame is treated
    as a single key.

    Rows that tie on ``order_by`` stay in one slice, so append a hash column if ties are common.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot_keys = HotKeys(df, keys, order_by)
        self._rows = self._hot_keys.with_slice(df, "_slice") if self._hot_keys else df

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_slice")

    def last_before(self, output_col: str, value: Column) -> "Ordered":
        """Add the last non-null ``value`` over the key's preceding rows."""
        slice_last = max_by(value, when(value.isNotNull(), struct(*self._order)))
        return self._running(
            output_col, value, lambda v: last(v, ignorenulls=True), slice_last, coalesce
        )

    def min_before(self, output_col: str, value: Column) -> "Ordered":
        """Add the minimum ``value`` over the key's preceding rows."""
        return self._running(output_col, value, F.min, F.min(value), least)

    def sum_before(self, output_col: str, value: Column) -> "Ordered":
        """Add the sum of ``value`` over the key's preceding rows, or 0 for the first row."""

        def add(slice_sum: Column, offset: Column) -> Column:
            return zeroifnull(slice_sum) + zeroifnull(offset)

        return self._running(output_col, value, F.sum, F.sum(value), add)

    def _running(
        self,
        output_col: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> "Ordered":
        if self._hot_keys:
            slice_keys = [*self._keys, "_slice"]
            windowed = self._rows.withColumn(
                output_col,
                agg_fn(value).over(_preceding_rows_window(slice_keys, self._order)),
            )
            prefix_agg = agg_fn(col("_total")).over(
                _preceding_rows_window(self._keys, ["_slice"])
            )
            prefix_df = (
                self._rows.filter(self._hot_keys.is_hot())
                .groupBy(*slice_keys)
                .agg(slice_agg.alias("_total"))
                .select(
                    struct(*slice_keys).alias("_group"), prefix_agg.alias("_carried")
                )
            )
            # Safe to broadcast: at most two rows per split point, bounded by the partition count.
            df = (
                windowed.join(
                    broadcast(prefix_df), struct(*slice_keys) == col("_group"), "left"
                )
                .withColumn(output_col, combine_fn(col(output_col), col("_carried")))
                .drop("_group", "_carried")
            )
        else:
            windowed = agg_fn(value).over(
                _preceding_rows_window(self._keys, self._order)
            )
            df = self._rows.withColumn(output_col, combine_fn(windowed, lit(None)))
        result = copy.copy(self)
        result._rows = df
        return result


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Match each ``left`` row to the nearest ``right`` row with the same key at or before its time.

    With ``forward``, match the nearest row at or after it instead. The added ``match`` column is a
    struct of the non-key columns of ``right``; ties are broken by the smallest struct. Null keys
    and timestamps never match. Both sides are unioned and sorted by time, which avoids generating
    candidate pairs.
    """
    is_joinable = all_not_null(*keys, time_col)
    payload = struct(*[name for name in right.columns if name not in keys])
    right_payloads = right.filter(is_joinable).select(
        *keys, time_col, payload.alias("_offer")
    )
    sort_time = (
        -interval_since_epoch(time_col) if forward else interval_since_epoch(time_col)
    )
    # Rows with equal timestamps can be in any order. The hash lets them be split across slices too.
    tiebreaker = F.hash(*left.columns, "_offer")
    unioned = (
        left.filter(is_joinable)
        .unionByName(right_payloads, allowMissingColumns=True)
        .withColumns(
            {"_clock": sort_time, "_asks": isnull("_offer"), "_scatter": tiebreaker}
        )
    )
    nearest_first = struct((-col("_clock")).alias("age"), col("_offer").alias("offer"))
    match = col("_nearest.offer")
    if within is not None:
        match = when(col("_clock") + col("_nearest.age") <= lit(within), match)
    matched = (
        Ordered(unioned, keys, ["_clock", "_asks", "_scatter"])
        .min_before("_nearest", when(~col("_asks"), nearest_first))
        .rows()
        .filter("_asks")
        .select(*left.columns, match.alias("match"))
    )
    return matched.unionByName(left.filter(~is_joinable), allowMissingColumns=True)


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the ``median`` of non-null ``value_col`` per key, using ``weight_col`` as frequency.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This version ranks
    the values and averages the middle two. ``counts`` is scanned several times, so it should be
    materialized.
    """
    values = counts.filter(col(value_col).isNotNull()).select(
        *keys, value_col, weight_col
    )
    # Total rows have a null value, so they sort first per key and are forward-filled without a join.
    totals = values.groupBy(*keys).agg(F.sum(weight_col).alias("_all"))
    ranked = (
        Ordered(values.unionByName(totals, allowMissingColumns=True), keys, [value_col])
        .last_before("_size", col("_all"))
        .sum_before("_below", col(weight_col))
        .rows()
    )
    weight_below = col("_below")
    total_weight = col("_size")
    spans_midpoint = (2 * weight_below <= total_weight) & (
        total_weight <= 2 * (weight_below + col(weight_col))
    )
    return (
        ranked.filter(spans_midpoint).groupBy(*keys).agg(avg(value_col).alias("median"))
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
