"""Tests for tokenization and sequence packing. Inline texts are synthetic."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_words, with_conflicting_columns
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from tillhouse.llm.tokens import ID_TYPE, tokenize_documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's İstanbul, ΟΔΟΣ 12.5\u00a0e\u0301 \u0301x\x1cy\u0085z 😀 日本語 <|endoftext|>!",
    "x" * 5_000,
    " ".join(random_words(random.Random(1), 20_000)),
]


def assert_contiguous_offsets(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_replaces_smallest_piece_with_better_fitting_pair():
    # First-fit decreasing alone would need a third bin.
    assert list(best_two_fit([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]
    assert list(best_two_fit([6, 3, 2], 10)) == [[6, 3], [2]]


@pytest.mark.parametrize("seed", range(20))
def test_packs_every_length_exactly_once(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed, 60) for _ in range(rng.randrange(200))]
    bins = list(best_two_fit(lengths, 100))
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(sum(contents) <= 100 for contents in bins)


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError):
        list(best_two_fit([length], 10))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_round_trip_through_packed_sequences(
    spark, tokenizer_folder, name, by_word
):
    path = str(tokenizer_folder / f"{name}.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_documents(documents(spark, rows), path, 64, 7, by_word), 64
    )
    sequences = {
        seq_id: np.frombuffer(ids, ID_TYPE)
        for seq_id, ids, _ in assemble_sequences(packed_df).collect()
    }

    pieces = packed_df.collect()
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset :][: p.length].tolist(),
        )
        for p in pieces
    ]

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_contiguous_offsets(pieces, 64)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tokenizer_folder):
    path = str(tokenizer_folder / "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="whitespace"):
        tokenize_documents(documents(spark, {}), path, 8, 0, by_word=True)


def test_sharding_adds_few_sequences_and_preserves_extra_columns(spark):
    base_df = with_conflicting_columns(spark.range(6_000)).drop("length")
    pieces_df = base_df.selectExpr("*", "pmod(hash(id), 200) + 1 AS length")
    packed = pack_pieces(pieces_df, 256, shard_pieces=2_000).collect()
    assert (
        sorted(row.id for row in packed) == list(range(6_000))
        and packed[0].serial == "mine"
    )
    assert (
        assert_contiguous_offsets(packed, 256)
        <= 1.005 * sum(row.length for row in packed) / 256
    )


def test_empty_input_returns_no_rows(spark, tokenizer_folder):
    assert (
        values(
            pack_pieces(
                queries.training_pieces(documents(spark, {}), tokenizer_folder), 8
            )
        )
        == []
    )


def test_packing_is_lossless_and_near_optimal_on_sample_data(
    spark, sample_data, tokenizer_folder
):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed = queries.packed_pieces(spark, data_dir).collect()
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in packed) == expected
    assert (
        assert_contiguous_offsets(packed, 2048)
        <= math.ceil(sum(row.length for row in packed) / 2048) + 1
    )
