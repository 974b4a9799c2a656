"""Key lookups and duplicate detection on bucketed tables that are too large to shuffle."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, octet_length

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.bloom import BloomFilter
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Size limit for a hash table of keys that is broadcast or built by one task, and the overhead per
# entry, excluding the key string.
_MAX_HASH_TABLE_BYTES = 64 * 2**20
_ENTRY_BYTES = 64


class KeyVolume(NamedTuple):
    """The number of rows to look up and the total size of their keys in bytes."""

    rows: int
    text_bytes: int


def measure_key_volume(df: DataFrame, key: str) -> KeyVolume:
    return KeyVolume(*df.agg(count("*"), sum_or_zero(octet_length(key))).first())


def find_stored(
    warehouse: Warehouse,
    table: Table,
    lookup_df: DataFrame,
    key_volume: KeyVolume | None = None,
) -> DataFrame:
    """Return the table's rows whose key is in ``lookup_df``, plus very rare hash collisions.

    Bucketed data is scanned but never shuffled. Unless the key set is very large, it is not sorted
    either: the semi join uses a broadcast of 8-byte key hashes, or one hash table per bucket.
    Unbucketed rows are shuffled only if they pass a Bloom filter. Pass ``key_volume``, if known,
    to avoid an extra scan of ``lookup_df``.
    """
    bucketed_df, unbucketed_df = warehouse.read_bucketed(table)
    if bucketed_df is None and unbucketed_df is None:
        return warehouse.read(table)
    key = table.bucket_by
    num_keys, key_bytes = key_volume or measure_key_volume(lookup_df, key)
    keys_df, join_on = lookup_df.select(key).distinct(), key
    can_broadcast = num_keys * _ENTRY_BYTES <= _MAX_HASH_TABLE_BYTES
    if unbucketed_df is not None and not can_broadcast:
        unbucketed_df = BloomFilter(lookup_df, [key]).possible_hits(unbucketed_df)
    if can_broadcast:
        keys_df = broadcast(lookup_df.selectExpr(f"xxhash64({key}) AS key_hash"))
        join_on = expr(f"xxhash64({key}) = key_hash")
    elif num_buckets := warehouse.manifest(table).buckets:
        # Match the bucketing, or Spark shuffles the table when shuffle partitions exceed buckets.
        keys_df = keys_df.repartition(num_buckets, key)
        if num_keys * _ENTRY_BYTES + key_bytes <= _MAX_HASH_TABLE_BYTES * num_buckets:
            keys_df = keys_df.hint("shuffle_hash")
    scans = [df for df in (bucketed_df, unbucketed_df) if df is not None]
    return reduce(
        DataFrame.unionByName, [df.join(keys_df, join_on, "semi") for df in scans]
    )


def repeated_keys(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the non-null keys that occur more than once in the table.

    Bucketed data is aggregated without a shuffle. Unbucketed rows are then looked up against it.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(table.bucket_by)
            .count()
            .filter("count > 1")
            .drop("count")
            .dropna()
        )

    bucketed_df, unbucketed_df = warehouse.read_bucketed(table)
    if bucketed_df is None:
        return find_duplicate_keys(warehouse.read(table))
    if unbucketed_df is None:
        return find_duplicate_keys(bucketed_df)
    return (
        find_duplicate_keys(bucketed_df)
        .union(find_duplicate_keys(find_stored(warehouse, table, unbucketed_df)))
        .distinct()
    )
