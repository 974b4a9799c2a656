"""Tests for the toxicity classifier, using synthetic texts and placeholder toxic words."""

import random

import pytest

from tests.llm.corpora import documents, random_words
from tests.support import values
from tillhouse.llm import queries, toxicity
from tillhouse.sources.tables import create_literal_df

TOXIC_WORDS = ["grubz", "fjdhq", "bzzgöh"]


def make_labels_df(spark, labels):
    return create_literal_df(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    word_lists = (
        [*random_words(rng, 60), *rng.choices(TOXIC_WORDS, k=2 * (n % 6 == 0))]
        for n in range(600)
    )
    rows = [
        *enumerate(map(" ".join, word_lists)),
        (600, None),
        (601, "grubz"),
        (None, "grubz"),
    ]
    labels = [
        *((n, int(n % 6 == 0)) for n in range(600)),
        (600, 0),
        (601, None),
        (None, 0),
        (0, 1),
    ]
    return toxicity.train(documents(spark, rows), make_labels_df(spark, labels))


def test_drops_texts_with_one_toxic_word_and_keeps_clean_texts_of_any_length(
    spark, model
):
    clean_text, long_text = (
        " ".join(random_words(random.Random(2), count)) for count in (200, 100_000)
    )
    texts = {
        1: None,
        2: "",
        3: long_text,
        4: clean_text,
        5: f"{clean_text} GRUBZ!",
        6: "(Bzzgöh)",
    }
    docs_df = documents(spark, [*texts.items(), (4, clean_text), (None, "mi")])

    filtered_df = model.drop_toxic(docs_df, queries.TOXICITY_THRESHOLD)

    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        1,
        2,
        3,
        4,
        4,
        None,
    ]


def test_scores_long_text_without_truncation(spark, model):
    long_text = " ".join(random_words(random.Random(2), 100_000))
    docs_df = documents(
        spark, {1: long_text, 2: f"{long_text} grubz", 3: f"grubz {long_text}"}
    )
    scores = dict(values(model.score(docs_df), "doc_id", "score"))
    assert scores[1] < scores[2] == scores[3]


def test_score_depends_only_on_text(spark, model):
    docs_df = documents(
        spark, {1: "gru", 2: "bz", 3: "grubz", 4: "", 5: None, 6: "gru"}
    )
    single_partition_scores = values(
        model.score(docs_df.coalesce(1)), "doc_id", "score"
    )
    assert single_partition_scores == values(
        model.score(model.score(docs_df.repartition(6))), "doc_id", "score"
    )
    scores = dict(single_partition_scores)
    assert 0 < scores[4] == scores[5] < scores[3] < 1 and scores[1] == scores[6]


@pytest.mark.parametrize(
    "flags, expected", [([], 0.1), ([(1, 0)], 0.05), ([(1, 1), (2, 1)], 0.7)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, flags, expected):
    docs_df = documents(spark, {1: "some text", 2: None})
    model = toxicity.train(docs_df, make_labels_df(spark, flags))
    assert values(model.score(docs_df), "score") == pytest.approx(2 * [expected])


def test_empty_input_returns_no_rows(spark, model):
    assert values(model.score(documents(spark, {}))) == []


def test_held_out_precision_and_recall_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = values(held_out_df, "toxic", "predicted")
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
