"""Whitespace tokenization: words are delimited by spaces, tabs and ASCII line breaks."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    translate,
)

from tillhouse.llm.batches import update_hashes, counts_to_offsets

_WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{_WHITESPACE}]+")).cast("long")


def without_whitespace(text: Column) -> Column:
    # Nearly all whitespace is spaces, and a plain replace removes those much faster than a regex.
    return regexp_replace(replace(text, lit(" ")), f"[{_WHITESPACE}]+", "")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


class Words:
    """A batch of tokenized texts, flattened into one array of words. A null text has no words.

    Text ``i`` has ``counts[i]`` words, starting at ``strings[offsets[i]]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.strings = word_lists.flatten()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = counts_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.strings)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        encoded = self.strings.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        # Zero-pad between texts so that n-grams do not cross text boundaries.
        positions = np.arange(len(self)) + ngram_size * self.rows()
        size = len(self) + ngram_size * len(self.counts)
        padded = np.zeros(size + ngram_size, np.uint64)
        padded[positions] = vocab_hashes[encoded.indices.to_numpy()]
        hashes = np.zeros(size, np.uint64)
        for shift in range(ngram_size):
            hashes = update_hashes(hashes, padded[shift : shift + size])
        return hashes[positions]

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, taking ``counts[i]`` for text ``i``."""
        offsets = pa.array(counts_to_offsets(counts), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.strings.take(indices)), " "
        )
