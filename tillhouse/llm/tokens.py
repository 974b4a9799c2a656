"""Tokenize documents and split the token ids into pieces of bounded length."""

from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    Batches,
    limit_batch_bytes,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tillhouse.llm.words import Words, text_or_empty

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2**20
_MAX_CHUNKS = 64
_WORDS_PER_CALL = 32
_SLICE_BYTES = 2**22


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). ``tokenizer_path`` is a ``tokenizers``
    library file. It is read only on the driver, and its content is broadcast to the executors.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. Each worker then caches
    the encoding of each word, which gives the same ids several times faster.

    Edge cases: null or empty text yields only ``end_id``. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are ignored, and the input may be empty.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for a token")
    tokenizer_json = Path(tokenizer_path).read_bytes()
    if by_word:
        _require_word_independence(Tokenizer.from_buffer(tokenizer_json))
    limit_batch_bytes(docs.sparkSession)
    # Safe to broadcast: the vocabulary size does not depend on the corpus size.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"json": tokenizer_json, "by_word": by_word}
    )
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_tokenize_batches, shared=shared, max_length=max_length, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _get_encoder(shared: dict) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return the encoder, cached in the worker's copy of the broadcast for reuse by later tasks."""
    if "encoder" not in shared:
        tokenizer = Tokenizer.from_buffer(shared["json"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoder = partial(_encode_texts, tokenizer)
        shared["encoder"] = (
            _WordEncoder(tokenizer) if shared["by_word"] else text_encoder
        )
    return shared["encoder"]


def _tokenize_batches(
    batches: Batches, shared: Broadcast, max_length: int, end_id: int
) -> Batches:
    encode = _get_encoder(shared.value)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], end_id).astype(ID_TYPE),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // max_length)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        pieces = concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[rows] - pieces * max_length, max_length)
        piece_bytes = [
            part.tobytes() for part in np.split(ids, counts_to_offsets(lengths)[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": pieces * max_length,
                "length": lengths,
                "ids": pa.array(piece_bytes, pa.binary()),
            }
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the offset of each text."""
    id_lists = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    ids = [np.array(text_ids, ID_TYPE) for text_ids in id_lists]
    return np.concatenate(ids), counts_to_offsets([len(text_ids) for text_ids in ids])


class _WordEncoder:
    """Equivalent of :func:`_encode_texts` backed by a bounded cache of per-word token ids.

    The cache grows by appending chunks, which avoids copying it on every call.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        dict_encoded = words.strings.dictionary_encode()
        # Look up the large cache in the batch's small dictionary to keep the hash table small.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_hits = dict_indices.drop_null().to_numpy()
        lookup_indices = np.full(len(dict_encoded.dictionary), -1)
        lookup_indices[cache_hits] = np.arange(len(cache_hits))
        new_words = dict_encoded.dictionary.filter(lookup_indices < 0)
        lookup_indices[lookup_indices < 0] = len(cache_hits) + np.arange(len(new_words))
        new_ids = self._encode(new_words)
        lookup_table = pa.concat_arrays(
            [*self._ids.filter(dict_indices.is_valid()).chunks, new_ids]
        )
        if num_to_cache := min(len(new_words), _REMEMBERED_WORDS - len(self._words)):
            self._words = _append_chunk(self._words, new_words[:num_to_cache])
            self._ids = _append_chunk(self._ids, new_ids[:num_to_cache])
        ids_per_word = lookup_table.take(lookup_indices).take(dict_encoded.indices)
        counts = ids_per_word.value_lengths().to_numpy()
        return (
            ids_per_word.flatten().to_numpy(),
            counts_to_offsets(counts)[words.offsets],
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        ids, word_indices = array("I"), array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
            word_indices.fromlist([start + word_id for word_id in encoded.word_ids])
        offsets = np.searchsorted(word_indices, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids, np.uint32))


def _append_chunk(column: pa.ChunkedArray, chunk: pa.Array) -> pa.ChunkedArray:
    chunks = [*column.chunks, chunk]
    return pa.chunked_array(
        chunks if len(chunks) <= _MAX_CHUNKS else [pa.concat_arrays(chunks)]
    )


def _require_word_independence(tokenizer: Tokenizer) -> None:
    sample = pa.array(["One two,\nthree  4\t'five"])
    if not np.array_equal(
        _WordEncoder(tokenizer)(sample)[0], _encode_texts(tokenizer, sample)[0]
    ):
        raise ValueError(
            "this tokenizer encodes whitespace, so it cannot be applied word by word"
        )
