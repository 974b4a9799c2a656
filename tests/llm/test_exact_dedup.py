"""Tests for exact deduplication. Inline texts are synthetic."""

from tests.llm.corpora import assert_matches_sql, documents
from tests.support import values
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillhouse.llm.words import without_whitespace

LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, " a\tb\n"),
    (3, "a\x0b\x0c\rb"),
    (4, "a\u00a0b"),
    (5, None),
    (6, ""),
    (7, LONG_TEXT + "x"),
    (8, LONG_TEXT + "y"),
    (9, "twice"),
    (9, "twice"),
    (9, "same id"),
    (None, "twice"),
    (None, "no id"),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    assert values(exact_duplicates(documents(spark, EDGE_CASE_ROWS))) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (9, 9, 3, False),
        (9, 9, 3, True),
        (None, 9, 3, False),
        (None, None, 1, True),
    ]


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    expected_df = documents(
        spark, [EDGE_CASE_ROWS[n] for n in (1, 3, 4, 6, 7, 8, 10, 12)]
    )
    assert values(deduped_df) == values(expected_df)


def test_candidate_filter_selects_only_texts_with_same_length_and_prefix(spark):
    texts = {1: "abc", 2: "abd", 3: "longer", 4: 100 * "x" + "1", 5: 100 * "x" + "2"}
    docs = documents(spark, texts)
    candidate_filter = exact_dedup._build_candidate_filter(docs, without_whitespace)
    assert values(candidate_filter.possible_hits(docs), "doc_id") == [4, 5]


def test_supports_comparison_without_normalization(spark):
    docs = documents(spark, {1: "a b", 2: "ab", 3: "ab"})
    assert values(exact_duplicates(docs, lambda text: text), "keep_id") == [1, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert values(exact_duplicates(documents(spark, {}))) == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.exact_duplicates(spark, str(data_dir)), "exact_duplicates", data_dir
    )
