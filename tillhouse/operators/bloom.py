"""A blocked Bloom filter for dropping rows with non-matching keys before a shuffle.

Each key hashes to one 512-bit block (a cache line) and sets one bit in each of its eight words.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32


class BloomFilter:
    """A Bloom filter on the ``keys`` of ``build_df``, which is read twice and should be persisted.

    The filter is a table with one row per block, built by an aggregation and probed by a broadcast
    join. It uses 16 bits per key, for a false positive rate of about 0.1%, but never exceeds
    ``max_blocks`` (32 MB by default). Beyond that, more keys only raise the false positive rate.
    Null is treated like any other key.
    """

    def __init__(
        self, build_df: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
    ):
        self._fields = [build_df.schema[key] for key in keys]
        self._block_count = min(max_blocks, build_df.count() // _KEYS_PER_BLOCK + 1)
        block, masks = self._address(build_df)
        words = [bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks)]
        self._blocks = build_df.groupBy(block.alias("block")).agg(*words)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return every row whose key is in the filter, plus any false positives."""
        return self._probe(df, "left_semi")

    def certain_misses(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent: the complement of :meth:`possible_hits`."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block, masks = self._address(df)
        bit_checks = [
            self._blocks[word].bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, masks)
        ]
        is_hit = reduce(and_, bit_checks, self._blocks["block"] == block)
        return df.join(broadcast(self._blocks), is_hit, how)

    def _address(self, df: DataFrame) -> tuple[Column, list[Column]]:
        """Return the block index of each row's key and a bit mask for each word of that block."""
        block_hash = xxhash64(
            *[df[field.name].cast(field.dataType) for field in self._fields]
        )
        bit_hash = xxhash64(block_hash)
        offsets = [
            shiftright(bit_hash, 6 * i).bitwiseAND(63)
            for i in range(len(_WORD_COLUMNS))
        ]
        one = lit(1).cast("long")
        masks = [
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        ]
        return pmod(block_hash, self._block_count), masks
