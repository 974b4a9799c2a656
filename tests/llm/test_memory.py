"""Tests for Python worker memory usage. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.support import values
from tillhouse.llm import near_dedup, queries, tokens, toxicity

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MODEL = toxicity.ToxicityModel(
    toxicity.Vocabulary(np.ones(1, int), np.ones(1)), np.ones(1), 0.0
)
OPERATORS = {
    "score": MODEL.score,
    "drop toxic": lambda docs: MODEL.drop_toxic(docs, 0.3),
    "near duplicates": near_dedup.near_duplicates,
    "tokenize": queries.training_pieces,
}


@pytest.fixture
def tokenizer(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))


def make_long_texts_df(spark, num_rows):
    exprs = ["id AS doc_id", "repeat(concat(id + 1000, ' '), 10000) AS text"]
    return spark.range(num_rows, numPartitions=1).selectExpr(*exprs)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_limit_arrow_batch_size_for_long_texts(
    spark, configure, tokenizer_folder, name
):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    configure(BATCH_BYTES_CONF, "1")
    spark.conf.unset(BATCH_BYTES_CONF)
    OPERATORS[name](make_long_texts_df(spark, 1))
    batch_sizes = values(
        make_long_texts_df(spark, 400).mapInArrow(measure_batches, "size long"), "size"
    )
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 3_000_000


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_CONF, "12345")
    configured_size = spark.conf.get(BATCH_BYTES_CONF)
    MODEL.score(make_long_texts_df(spark, 1))
    assert spark.conf.get(BATCH_BYTES_CONF) == configured_size


def test_encoding_new_word_does_not_copy_word_cache(tokenizer):
    encode = tokens._WordEncoder(tokenizer)
    encode(pa.array([" ".join(f"w{n}" for n in range(20_000))]))
    cached_arrays = (encode._words, encode._ids)
    bytes_before = pa.total_allocated_bytes()
    encode(pa.array(["w1 unseen"]))
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 10
    )


def test_token_ids_remain_correct_as_word_cache_fills(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    encode = tokens._WordEncoder(tokenizer)
    for _ in range(300):
        text = " ".join(f"w{rng.randrange(1_000)}" for _ in range(rng.randrange(12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text]))[0].tolist() == expected
    assert len(encode._words) == 500
