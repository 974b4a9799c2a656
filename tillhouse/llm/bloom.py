"""A blocked Bloom filter, and a join that uses it to keep unmatched rows out of the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.bloom import MAX_BLOCKS, BloomFilter

__all__ = ["MAX_BLOCKS", "BloomFilter", "sparse_join"]


def sparse_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, shuffling only the ``left`` rows that may match.

    Useful when ``left`` has wide rows, such as document text, and few of them match ``right``.
    """
    bloom = BloomFilter(right, keys)
    joined = bloom.possible_hits(left).join(right, list(keys), how)
    if how in ("left", "left_anti"):
        return bloom.certain_misses(left).unionByName(joined, allowMissingColumns=True)
    return joined
