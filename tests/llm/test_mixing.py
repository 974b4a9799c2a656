"""Tests for weighted source mixing. Inline texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns, split_words
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix,
    build_mix_plan,
)
from tillhouse.sources.tables import create_literal_df


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, text string")
    )


def make_weights_df(spark, weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def reference_targets(sizes):
    """Compute targets by iteratively capping sources at 3x their size and reallocating the rest."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


def assert_meets_targets(plan_df, rows):
    sizes = defaultdict(int)
    by_source = defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    for row in plan_df.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        assert max(r.copies for r in source_rows) <= min(
            3, min(r.copies for r in source_rows) + 1
        )


def test_plan_meets_targets_with_edge_cases_and_skewed_source(spark, small_slices):
    rng = random.Random(1)
    names = [None, "", "B", "a", "\uffff", "😀", *(f"s{n}" for n in range(40))]
    sources = [
        *rng.choices(names, [0.85**n for n in range(len(names))], k=900),
        *450 * ["hot"],
    ]
    rows = [
        (n, source, "word " * rng.randrange(30)) for n, source in enumerate(sources)
    ]
    rows += [
        (-1, "silent", None),
        (-2, "silent", " "),
        (None, "a", "no id"),
        rows[0],
        rows[0],
    ]
    rows += [(-3, "long", "w " * 5_000)]
    docs = make_corpus_df(spark, rows)
    assert_meets_targets(
        build_mix_plan(docs, assign_round_robin_weights(docs, (5, 2, 1))), rows
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, configure):
    docs = make_corpus_df(
        spark, [(n, "abbbbbcd"[n % 8], "word " * (n % 7 + 1)) for n in range(400)]
    )
    weights_df = make_weights_df(spark, {"a": 1, "b": 2, "c": 0})
    planned_copies = {
        row.doc_id: row.copies
        for row in build_mix_plan(docs, weights_df).collect()
        if row.copies
    }
    configure("spark.sql.shuffle.partitions", "3")

    mixed_df = mix(docs.repartition(5), weights_df)

    assert (
        mixed_df.columns == docs.columns
        and Counter(values(mixed_df, "doc_id")) == planned_copies
    )
    # Source "a" is upsampled from 1/8 to 1/3 of the corpus, and source "b" from 5/8 to 2/3.
    epochs = {("abbbbbcd"[n % 8], copies) for n, copies in planned_copies.items()}
    assert epochs == {("a", 2), ("a", 3), ("b", 1), ("b", 2)}


def test_samples_documents_in_proportion_to_quality(spark):
    text_expr = "elt(int(id % 4) + 1, '1', '4', '0', 'none') AS text"
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'s' AS source", text_expr)
    config = MixConfig(budget=0.025, quality=lambda text: text.try_cast("double"))
    counts = Counter(
        values(mix(docs, make_weights_df(spark, {"s": 1}), config), "text")
    )
    assert (
        counts.keys() == {"1", "4"}
        and counts.total() == 1_000
        and 750 < counts["4"] < 840
    )


def test_different_seeds_sample_different_documents(spark):
    docs = make_corpus_df(spark, [(n, "s", "w") for n in range(99)])
    weights_df = make_weights_df(spark, {"s": 1})
    first_plan, second_plan = (
        build_mix_plan(docs, weights_df, MixConfig(0.5, seed=seed)) for seed in (1, 2)
    )
    assert values(first_plan.filter(col("taken") > 0)) != values(
        second_plan.filter(col("taken") > 0)
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert values(build_mix_plan(docs, assign_round_robin_weights(docs, (1,)))) == []


def test_plan_meets_targets_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "source", "text"
    )
    assert_meets_targets(queries.source_mix(spark, data_dir), rows)
