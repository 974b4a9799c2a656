"""Tests for substring deduplication against a brute-force reference. Inline texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from tillhouse.llm.substring_dedup import remove_repeated_spans, repeated_spans


def brute_force_substring_dedup(texts, window):
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), deduped_text))
    return expected


@settings(deadline=None, database=None)
@given(
    sequence=st.lists(st.integers(0, 2) | st.integers(0, 40), min_size=1, max_size=200)
)
def test_wavelet_tree_ranks_match_brute_force(sequence):
    symbols, positions = np.indices([max(sequence) + 1, len(sequence) + 1]).reshape(
        2, -1
    )
    smaller_counts = np.searchsorted(sorted(sequence), symbols)
    equal_counts = [
        sequence[:pos].count(symbol) for symbol, pos in zip(symbols.tolist(), positions)
    ]
    actual = WaveletTree(np.array(sequence)).sorted_rank(symbols, positions)
    assert actual.tolist() == (smaller_counts + equal_counts).tolist()


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    symbols = np.random.default_rng(1).zipf(1.5, 100_000) % 2**12
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert WaveletTree(symbols).coded_bits / len(symbols) < entropy + 1 < 6


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.lists(st.integers(0, 3)),
    rest=st.lists(st.integers(0, 4)),
    depth=st.integers(1, 9),
    repeats=st.integers(1, 8),
)
def test_matching_statistics_match_brute_force(text, rest, depth, repeats):
    text, query = text * repeats, (text + rest) * 2

    def longest_match_length(start):
        prefixes = (bytes(query[start : start + length]) for length in range(depth + 1))
        return max(
            len(prefix)
            for prefix in prefixes
            if SEPARATOR not in prefix and prefix in bytes(text)
        )

    actual = FmIndex(np.array(text, int), depth).matching_statistics(
        np.array(query, int)
    )
    assert actual.tolist() == [
        longest_match_length(start) for start in range(len(query))
    ]


@pytest.mark.parametrize(
    "window, alphabet", [(1, range(900)), (4, "abcde"), (13, "ab")]
)
def test_matches_brute_force_with_frequent_anchor_collisions(spark, window, alphabet):
    rng = random.Random(window)
    word_lists = [rng.choices(alphabet, k=rng.randrange(70)) for _ in range(69)]
    texts = {
        doc_id: " ".join(map(str, words)) for doc_id, words in enumerate(word_lists, -9)
    }
    result_df = remove_repeated_spans(documents(spark, texts), window, shard_words=200)
    assert values(result_df) == brute_force_substring_dedup(texts, window)


def test_deduplicates_passage_shared_by_most_documents(spark, small_slices):
    rng = random.Random(1)
    passage = random_words(rng, 60)
    word_lists = (
        random_words(rng, n % 9)
        + apply_random_edits(rng, passage, n % 3)
        + random_words(rng, 20)
        for n in range(700)
    )
    texts = dict(enumerate(map(" ".join, word_lists)))
    assert values(
        remove_repeated_spans(documents(spark, texts), 13)
    ) == brute_force_substring_dedup(texts, 13)


def test_spans_are_maximal_and_require_a_full_window(spark):
    original = [f"w{n}" for n in range(200)]
    words_by_id = {
        1: original,
        2: ["x", *original[:49], "y", *original[100:150]],
        3: [*original[120:], *original[:60]],
    }
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    )
    assert values(repeated_spans(docs)) == [(2, 51, 101), (3, 0, 140)]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    texts = {1: None, 2: "", 3: " a\tb\nc  d ", 4: "a b c D", 5: "x " * 5_000}
    texts |= {6: long_text, 7: f"{long_text} end"}
    docs = documents(spark, [*texts.items(), (4, texts[4]), (None, "a b  c")])
    expected = [
        *sorted([*brute_force_substring_dedup(texts, 3), (4, 4, 3, "D")]),
        (None, 3, 0, "a b c"),
    ]
    assert values(remove_repeated_spans(docs, 3)) == expected


def test_different_texts_with_same_id_are_processed_separately(spark):
    rows = [(1, "a b c d e f"), (1, "p q r"), (2, "x y z c d e f"), (2, "p q r s")]
    docs = documents(spark, rows)
    assert values(remove_repeated_spans(docs, 3), "text") == [
        "a b c d e f",
        "p q r",
        "s",
        "x y z",
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_spans(documents(spark, {}))) == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.repeated_passages(spark, str(data_dir)), "repeated_passages", data_dir
    )
