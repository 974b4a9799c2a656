"""Tests for the Bloom filter and salted group aggregation shared by the operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, spark_partition_id

from tests.llm.corpora import with_conflicting_columns
from tests.support import values
from tillhouse.llm.bloom import BloomFilter, sparse_join
from tillhouse.llm.groups import with_group_totals


def test_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(20_000), ["id"])
    hits_df = bloom.possible_hits(spark.range(120_000).selectExpr("int(id) AS id"))
    true_positives, false_positives = hits_df.agg(
        count_if(hits_df.id < 20_000), count_if(hits_df.id >= 20_000)
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 300


def test_saturated_filter_still_splits_rows_into_hits_and_misses(spark):
    bloom = BloomFilter(spark.range(300), ["id"], max_blocks=2)
    df = spark.range(2_000)
    hits = values(bloom.possible_hits(df), "id")
    misses = values(bloom.certain_misses(df), "id")
    assert (
        sorted(hits + misses) == list(range(2_000))
        and misses[0] >= 300
        and len(hits) > 500
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    left_df = with_conflicting_columns(
        spark.range(200).selectExpr("nullif(id % 50, 7) AS id")
    )
    right_df = spark.range(10).selectExpr("nullif(id * 3, 6) AS id", "id AS value")
    assert values(sparse_join(left_df, right_df, ["id"], how)) == values(
        left_df.join(right_df, "id", how)
    )


def test_group_totals_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(900).selectExpr("id", "greatest(id, 299) AS team")
    totals_df = with_group_totals(df, ["team"], "id", size=(F.sum, lit(1)))
    rows = totals_df.select("team", "size", spark_partition_id()).collect()
    assert all(size == (300 if team == 299 else 1) for team, size, _ in rows)
    assert len({partition_id for team, _, partition_id in rows if team == 299}) > 3
