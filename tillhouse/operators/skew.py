"""Detect hot keys and split them across tasks to mitigate data skew.

A guest account or a placeholder session can account for a third of all rows. Hot keys are detected
from a sample whose size depends on the number of shuffle partitions, not on the data volume. The
sample only affects partitioning; results never depend on it.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.session import get_partition_count

MIN_SLICE_ROWS_SETTING = "spark.tillhouse.minSliceRows"

_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 50
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _SplitPoint(NamedTuple):
    """A sampled row at which a hot key is split. ``position`` is its sort key as JSON."""

    key_hash: int
    number: int
    position: str


class HotKeys:
    """The hot values of ``keys`` in ``df``, and their split points in ``order_by`` order.

    A slice is the range between two split points and is a fraction of a shuffle partition in size.
    There are at most about eight split points per partition, and none if no key is hot. With no
    keys, all rows are treated as a single key.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ):
        self._keys = list(keys)
        self._hash = f"xxhash64({', '.join(['0', *keys])})"
        self._position = (
            f"struct({', '.join([f'{self._hash} AS key_hash', *order_by])})"
        )
        self._cuts = self._find_cuts(df)

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. Requires at least one hot key."""
        hashes = ", ".join(sorted({f"{split.key_hash}L" for split in self._cuts}))
        return expr(f"{self._hash} IN ({hashes})")

    def join(self, many: DataFrame, few: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join, salting the hot keys of ``many`` to spread them across tasks.

        Only the hot-key rows of ``few`` are replicated. The salt is a deterministic hash of the
        row, so a retried task sends every row to the same partition.
        """
        if not self:
            return many.join(few, self._keys, how)
        max_splits = max(Counter(split.key_hash for split in self._cuts).values())
        salt_buckets = when(self.is_hot(), max_splits + 1).otherwise(1)
        salted = many.withColumn("_salt", pmod(F.hash(*many.columns), salt_buckets))
        replicated = few.withColumn(
            "_salt", explode(sequence(lit(0), salt_buckets - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def with_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice index: the number of split points at or before a row, or null if not hot.

        Uses binary search. Each step compares the row with the middle split point of the remaining
        range and appends the result to the index as its next bit.
        """
        initial_cols = {
            output_col: when(self.is_hot(), 0),
            "_position": expr(self._position),
        }
        indexed = df.withColumns(initial_cols)
        positions_type = ArrayType(indexed.schema["_position"].dataType)
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots_json = ",".join(
                split.position for split in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivot = get(
                from_json(lit(f"[{pivots_json}]"), positions_type, _JSON_OPTIONS),
                output_col,
            )
            next_bit = when(pivot <= col("_position"), 1).otherwise(0)
            indexed = indexed.withColumn(output_col, col(output_col) * 2 + next_bit)
        return indexed.drop("_position")

    def _find_cuts(self, df: DataFrame) -> list[_SplitPoint]:
        spark, row_count = df.sparkSession, df.count()
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))
        )
        slice_rows = max(
            min_slice_rows,
            row_count // (_SLICES_PER_PARTITION * get_partition_count(spark)),
        )
        if row_count <= slice_rows:
            return []
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        key_window = Window.partitionBy("position.key_hash").orderBy("position")
        split_points = (
            df.sample(fraction=stride / slice_rows, seed=1)
            .selectExpr(f"{self._position} AS position")
            .withColumn("number", row_number().over(key_window))
            .filter(col("number") % stride == 0)
            .select("position.key_hash", "number", to_json("position", _JSON_OPTIONS))
        )
        return sorted(_SplitPoint(*row) for row in split_points.collect())


def salted_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off :meth:`HotKeys.join`. ``many`` is rescanned to detect its hot keys."""
    return HotKeys(many, keys).join(many, few, how)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cores so expensive per-row work uses every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
