"""An FM-index over a sequence of integer symbols, with vectorized search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010).
"""

import numpy as np

from tillhouse.llm.batches import run_start_mask, counts_to_offsets

SEPARATOR = 0

_LANE_DEPTHS = 8


class WaveletTree:
    """An entropy-compressed sequence that supports rank queries.

    Frequent symbols have shorter codes, so they occupy fewer levels and are faster to query. The
    nodes of each level are concatenated into one packed bit vector and need no pointers. See
    "The Wavelet Matrix: An Efficient Wavelet Tree for Large Alphabets" (2015).
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._codes, self._lengths = _build_shannon_codes(counts)
        self._levels, codes = [], self._codes[symbols]
        for level in range(self._lengths.max()):
            codes = codes[: counts[self._lengths > level].sum()]
            bits = (codes >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = counts_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, ones_before, len(bits) - int(ones_before[-1])))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        leaf_starts = self._descend(np.arange(len(counts)), np.zeros_like(counts))
        self._leaf_to_sorted = (counts_to_offsets(counts)[:-1] - leaf_starts).astype(
            np.int32
        )

    @property
    def coded_bits(self) -> int:
        """The total size of all levels' bit vectors, in bits."""
        return sum(64 * len(words) for words, _, _ in self._levels)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank at its position plus the count of all smaller symbols."""
        return self._descend(symbols, positions) + self._leaf_to_sorted[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the corresponding positions in the leaves of ``symbols``."""
        order = np.argsort(self._lengths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=-1)
        codes = self._codes[symbols]
        first_active = np.searchsorted(
            self._lengths[symbols], np.arange(len(self._levels)), "right"
        )
        for level, (words, ones_before, zeros) in enumerate(self._levels):
            pos = positions[..., first_active[level] :]
            word_index = pos >> 6
            low_mask = ((1 << (pos & 63)) - 1).view(np.uint64)
            ones = ones_before.take(word_index) + np.bitwise_count(
                words.take(word_index) & low_mask
            )
            pos[:] = np.where(
                codes[first_active[level] :] >> level & 1, zeros + ones, pos - ones
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[..., order] = positions
        return leaf_positions


class FmIndex:
    """An index for matches of up to ``depth`` symbols in ``text``, never spanning a ``SEPARATOR``.

    The text and its suffix array are discarded. The index stores the Burrows-Wheeler transform in
    a wavelet tree, and the longest common prefix (LCP) array used to shorten a failed match.
    """

    def __init__(self, text: np.ndarray, depth: int):
        text = np.append(text, SEPARATOR).astype(np.int64)
        suffix_array = _build_suffix_array(text, depth)
        self._depth = depth
        self._size = len(text)
        self._largest = text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = _build_lcp_array(text, suffix_array, depth)
        # LCP intervals (suffixes that branch after a shared prefix), keyed by length and first row.
        keys, stops = [[0]], [[self._size]]
        for length in range(1, depth):
            edges = np.flatnonzero(np.diff(self._common >= length))
            branching = (
                np.searchsorted(edges[::2], np.flatnonzero(self._common == length)) - 1
            )
            first_rows, last_rows = edges.reshape(-1, 2)[
                branching[run_start_mask(branching)]
            ].T
            keys.append(length * self._size + first_rows)
            stops.append(last_rows + 1)
        self._interval_keys = np.concatenate(keys)
        self._interval_stops = np.concatenate(stops)

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return the longest match length from each position in ``query``, capped at ``depth``.

        The query is split into overlapping chunks (lanes), which run backward search in lockstep.
        """
        query = np.where(query <= self._largest, query, SEPARATOR)
        statistics = np.zeros(len(query), np.int64)
        lane_size = _LANE_DEPTHS * self._depth
        lane_starts = np.arange(0, len(query), lane_size)
        pos = np.minimum(lane_starts + lane_size + self._depth - 2, len(query) - 1)
        rows = np.repeat([[0], [self._size]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int64)
        while len(pos):
            symbols = query[pos]
            extended = self._transform.sorted_rank(symbols, rows)
            can_extend = (extended[0] < extended[1]) & (symbols != SEPARATOR)
            should_reset = (symbols == SEPARATOR) | (~can_extend & (length == 0))
            should_advance = can_extend | should_reset
            rows, length = np.where(can_extend, extended, rows), length + can_extend
            should_record = can_extend & (pos < lane_starts + lane_size)
            statistics[pos[should_record]] = length[should_record]
            # A match that cannot be extended falls back to its parent LCP interval, which
            # represents its longest prefix with more occurrences.
            parent_lcp = self._common[rows].max(axis=0)
            length = np.where(
                can_extend,
                np.minimum(length, self._depth - 1),
                parent_lcp * ~should_reset,
            )
            should_widen = length <= parent_lcp
            rows[:, should_widen] = self._interval(
                length[should_widen], rows[0, should_widen]
            )
            pos = pos - should_advance
            if not (is_active := pos >= lane_starts).all():
                pos, lane_starts, rows, length = (
                    x[..., is_active] for x in (pos, lane_starts, rows, length)
                )
        return statistics

    def _interval(self, length: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Return the row range of suffixes sharing their first ``length`` symbols with ``row``."""
        index = (
            np.searchsorted(self._interval_keys, length * self._size + row, "right") - 1
        )
        return np.stack(
            [self._interval_keys[index] % self._size, self._interval_stops[index]]
        )


def _build_shannon_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's Shannon code (least significant bit first) and code length.

    Codes that terminate at a level are the largest at that level, so their symbols sort last and
    can be truncated from the next one.
    """
    weights = np.maximum(counts, 1)
    lengths = np.ceil(np.log2(weights.sum() / weights)).astype(np.int8)
    codes = np.zeros(len(counts), np.int32)
    free_codes = np.zeros(1, np.int32)
    for level in range(lengths.max()):
        leaf_symbols = np.flatnonzero(lengths == level + 1)
        child_codes = np.concatenate([free_codes, free_codes | 1 << level])
        free_codes, codes[leaf_symbols] = np.split(
            child_codes, [len(child_codes) - len(leaf_symbols)]
        )
    return codes, lengths


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first ``depth`` symbols, using prefix doubling."""
    ranks, span = text, 1
    while span < depth:
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-span] = ranks[span:] + 1
        ranks = np.unique(ranks * (ranks.max() + 2) + next_ranks, return_inverse=True)[
            1
        ]
        span *= 2
    return np.argsort(ranks)


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's LCP length with the previous row, capped at ``depth``. Both ends are 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(-depth - 1))
    rows = np.arange(1, len(text))
    for offset in range(depth):
        symbols = text[suffix_array[rows] + offset]
        rows = rows[
            (symbols == text[suffix_array[rows - 1] + offset]) & (symbols != SEPARATOR)
        ]
        lcp[rows] += 1
    return lcp
