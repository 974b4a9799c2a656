"""Memory-bounded iteration over a task's Arrow batches, and related NumPy array helpers."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_BATCH_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of texts takes up to 64 MB, and each task holds several copies off-heap.
    The setting is not restored, because Spark reads it only when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, _MAX_BATCH_BYTES)


def slice_text_batches(
    batches: Batches, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_bytes`` of ``text`` plus one row. Rows are never split.

    Each row adds a fixed overhead, which also bounds the row count when texts are very short.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in _run_bounds(counts_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks and would retain freed memory. The system pool covers NumPy.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_sorted_batches(
    batches: Batches, key: str
) -> Iterator[tuple[object, Batches]]:
    """Yield each value of the sorted, non-null column ``key`` with an iterator of its batches."""

    def split_by_key():
        for batch in batches:
            values = batch[key].to_numpy(zero_copy_only=False)
            for start, stop in _run_bounds(values):
                yield values[start], batch.slice(start, stop - start)

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any of ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit sequence ``hashes`` after mixing one element of ``values`` into each."""
    mixed = (hashes + values) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def _run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])
