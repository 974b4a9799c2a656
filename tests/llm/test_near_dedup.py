"""Tests for near-duplicate detection against an all-pairs reference. Inline texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, apply_random_edits, random_words, split_words
from tests.support import values
from tillhouse.llm import near_dedup, queries
from tillhouse.llm.minhash import ShingleSets
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicates


def brute_force_near_duplicates(texts, shingle_words, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_words]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            continue
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                key: low if root == high else root for key, root in component.items()
            }
    return sorted(
        (key, len(shingles[key]), root, key == root) for key, root in component.items()
    )


def make_similar_texts(seed, count, size):
    """Generate ``count`` groups of ``size`` texts with similarities around the threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        variants = [random_words(rng, rng.randint(30, 120))]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("length, percent", [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, small_slices, length, percent):
    texts = make_similar_texts(length, count=4, size=70)
    result_df = near_duplicates(
        documents(spark, texts), length, percent / 100, tile_rows=16
    )
    assert values(result_df) == brute_force_near_duplicates(texts, length, percent)


def test_no_edges_are_missed_when_bucket_centre_is_dissimilar(spark, monkeypatch):
    def assign_single_bucket(sketches_df):
        return sketches_df.selectExpr("0L AS bucket", "doc_id", "-9L AS centre")

    monkeypatch.setattr(near_dedup, "_bucket_members", assign_single_bucket)
    texts = {-9: "nothing like the rest", **make_similar_texts(1, count=3, size=40)}
    assert values(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5, 80)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    comparison_counts = []
    confirm = near_dedup._confirmed

    def count_and_confirm(edges_df, *args):
        comparison_counts.append(edges_df.distinct().count())
        return confirm(edges_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    original = random_words(rng, 200)
    docs = documents(
        spark, {n: " ".join(apply_random_edits(rng, original, 1)) for n in range(1_000)}
    )
    assert values(near_duplicates(docs), "component_id") == 1_000 * [0]
    assert sum(comparison_counts) < 10_000


def test_handles_edge_case_rows(spark):
    long_doc = random_words(random.Random(3), 100_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "Two words",
        5: "two\tWORDS ",
        6: "É",
        7: "é",
        8: "two",
    }
    texts |= {
        9: " ".join(long_doc),
        10: " ".join(long_doc[:70_000]),
        11: " ".join(long_doc[9_000:]),
    }
    docs = documents(spark, [*texts.items(), (5, texts[5]), (None, "two words")])
    expected = brute_force_near_duplicates(texts, 5, 80)
    assert values(near_duplicates(docs)) == sorted([*expected, (5, 1, 4, False)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [1, 2, 3, 4, 6, 7, 8, 9, 10, None]


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicates(documents(spark, {}))) == []


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_signatures_estimate_similarity_even_when_most_bins_are_empty(size):
    starts = [pair * 10**5 + shift for pair in range(60) for shift in (0, size // 2)]
    texts = [" ".join(map(str, range(start, start + size))) for start in starts]
    signatures = ShingleSets(pa.array(texts), 1).signatures()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        1 / 3, abs=0.02
    )


def test_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert values(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force_near_duplicates(texts, 3, 85)
