"""Pack document pieces into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Pieces are hash
partitioned into shards, and each shard is packed independently. Every shard sees the full length
distribution, so sharding costs little more than one partially filled sequence per shard.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import counts_to_offsets
from tillhouse.sources.scratch import materialize

_SEQUENCES_PER_SHARD = 2**32


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    Each piece must have a ``length`` from 1 to ``capacity``; any other value, including null,
    raises an error. Only lengths are sent to the packer, about ``shard_pieces`` at a time.
    Sequence ids are not consecutive.

    Edge cases: every row is packed, including duplicates. Pieces of equal length are assigned in
    pseudo-random order, so duplicates do not cluster in one sequence. Other columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. The input may be
    empty.
    """
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("serial"),
        col("length").cast("long"),
        struct("*").alias("row"),
    )
    # Materialize so that the generated row ids stay stable even if an executor is lost.
    materialized = materialize(with_row_ids, "pieces")
    shard = pmod(F.hash("serial"), materialized.count() // shard_pieces + 1)

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("lot", "ascending")])
        bins = list(best_two_fit(rows["length"].fill_null(0).to_numpy(), capacity))
        piece_counts = [len(contents) for contents in bins]
        lengths = np.concatenate(bins)
        bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
        shard_offsets = counts_to_offsets(lengths)[:-1]
        offsets = (
            shard_offsets - shard_offsets[counts_to_offsets(piece_counts)[bin_indices]]
        )
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = key[0].as_py() * _SEQUENCES_PER_SHARD + bin_indices[length_order]
        assignment_columns = {
            "sequence_id": sequence_ids,
            "offset": offsets[length_order],
        }
        return pa.table({"serial": rows["serial"], **assignment_columns})

    assignments = (
        materialized.select(
            shard.alias("shard"), "serial", "length", xxhash64("serial").alias("lot")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return materialized.join(assignments, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and ``documents``.

    ``documents`` lists each piece's ``offset``, ``length`` and ``doc_id``, for attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "documents"
            ),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into bins of size ``capacity`` and yield the lengths in each bin.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then
    swapped for the best-fitting pair of unpacked pieces, if that leaves less unused space.
    """
    lengths = np.asarray(lengths, np.int64)
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _LengthCounts(lengths, capacity)
    while unpacked.longest(capacity):
        contents, free_space = [], capacity
        while length := unpacked.longest(free_space):
            contents.append(unpacked.take(length))
            free_space -= length
        if free_space and len(contents) > 1:
            pair = unpacked.best_pair(free_space + contents[-1])
            if sum(pair) > contents[-1]:
                unpacked.put_back(contents.pop())
                contents += [unpacked.take(length) for length in pair]
        yield contents


class _LengthCounts:
    """Counts of unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self._lengths, free_space)
        return self._lengths[index - 1] if index else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two available lengths with the largest sum that fits in ``free_space``.

        Ties go to the most balanced pair. Returns an empty tuple if no pair fits.
        """
        lengths = np.flatnonzero(self._counts[: free_space + 1])
        shorter = lengths[2 * lengths <= free_space][::-1]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1
