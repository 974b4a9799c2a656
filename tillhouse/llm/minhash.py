"""Shingle sets, MinHash signatures and parity bitmaps for near-duplicate detection.

MinHash signatures use one-permutation hashing with optimal densification: Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017). Parity bitmaps give a lower bound on
the Hamming distance between two sets: Sandes, Teodoro and Melo, "Bitmap Filter" (2020).
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    update_hashes,
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.words import Words

NUM_BINS = 256
PARITY_BITS = 2048

_MAX_FALSE_NEGATIVE_RATE = 1e-5


def rows_per_band(threshold: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at ``threshold``."""
    widths = range(1, NUM_BINS + 1)
    valid_widths = [
        r
        for r in widths
        if (1 - threshold**r) ** (NUM_BINS // r) <= _MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


class ShingleSets:
    """Sorted, distinct 64-bit hashes of each text's shingles (n-grams of ``length`` words).

    ASCII letters are lowercased. A text with fewer than ``length`` words yields one shingle, and
    a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, length: int):
        words = Words(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - length + 1, words.counts > 0)
        hashes = words.run_hashes(length)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ]
        for start, stop in pairwise(counts_to_offsets(shingle_counts).tolist()):
            hashes[start:stop].sort()
        row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        is_first = run_start_mask(row_indices, hashes)
        self._hashes = hashes[is_first]
        self._rows = row_indices[is_first]
        self.sizes = np.bincount(self._rows, minlength=len(texts))

    def members(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes), self._hashes.view(np.int64)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        bounds = pairwise(counts_to_offsets(self.sizes).tolist())
        return pa.array(
            [
                xxhash.xxh3_128_digest(self._hashes[start:stop])
                for start, stop in bounds
            ],
            pa.binary(),
        )

    def parities(self) -> pa.Array:
        """Return a parity bitmap for each set, in which every shingle toggles one bit.

        The Hamming distance between two bitmaps is at most the size of the sets' symmetric
        difference.
        """
        bit_indices = self._rows * PARITY_BITS + (
            self._hashes % np.uint64(PARITY_BITS)
        ).astype(np.int64)
        toggle_counts = np.bincount(
            bit_indices, minlength=len(self.sizes) * PARITY_BITS
        ).astype(np.uint8)
        packed = np.packbits(toggle_counts.reshape(-1, PARITY_BITS) & 1, axis=1)
        return pa.array(map(bytes, packed), pa.binary())

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature: the minimum hash in each bin of the hash range.

        Densification fills an empty bin by probing other bins, in an order that depends only on
        its index, and copying the value of the first one that was originally non-empty.
        """
        bins = (self._hashes // np.uint64(2**64 // NUM_BINS)).astype(np.int64)
        flat_indices = self._rows * NUM_BINS + bins
        is_bin_min = run_start_mask(flat_indices)
        signatures = np.zeros(len(self.sizes) * NUM_BINS, np.uint64)
        signatures[flat_indices[is_bin_min]] = self._hashes[is_bin_min]
        is_filled = np.zeros(len(signatures), bool)
        is_filled[flat_indices] = True
        empty_bins = np.flatnonzero(~is_filled & np.repeat(self.sizes > 0, NUM_BINS))
        probe_hashes = np.arange(NUM_BINS, dtype=np.uint64)
        for attempt in count(1):
            if not len(empty_bins):
                return signatures.reshape(-1, NUM_BINS)
            probe_hashes = update_hashes(probe_hashes, np.uint64(attempt))
            probe_offsets = (probe_hashes % np.uint64(NUM_BINS)).astype(
                np.int64
            ) - np.arange(NUM_BINS)
            probed_bins = empty_bins + probe_offsets[empty_bins % NUM_BINS]
            is_hit = is_filled[probed_bins]
            signatures[empty_bins[is_hit]] = signatures[probed_bins[is_hit]]
            empty_bins = empty_bins[~is_hit]

    def buckets(self, band_width: int) -> pa.ListArray:
        """Return one LSH bucket hash for each band of ``band_width`` signature bins."""
        num_bands = NUM_BINS // band_width
        signatures = self.signatures()
        hashes = np.arange(num_bands, dtype=np.uint64)
        for row in range(band_width):
            hashes = update_hashes(
                hashes, signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        offsets = np.arange(len(self.sizes) + 1) * num_bands
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64).ravel())
