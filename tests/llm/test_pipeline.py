"""End-to-end tests for the corpus pipeline. The texts and placeholder toxic word are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, random_words, with_conflicting_columns
from tests.support import values
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import ddl_to_arrow_schema


def write_corpus(output_dir, docs, labels):
    for name, rows, ddl in [
        ("documents", docs, "source string, doc_id long, text string"),
        ("labels", labels, "doc_id long, toxic int"),
    ]:
        schema = ddl_to_arrow_schema(ddl)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, tokenizer_folder):
    rng = random.Random(1)
    words = {n: random_words(rng, 150) + ["grubz"] * (n % 5 == 0) for n in range(200)}
    words |= {
        201: words[1],
        202: apply_random_edits(rng, words[2], 1),
        203: random_words(rng, 5_000),
    }
    rows = [("abbc"[n % 4], n, " ".join(doc_words)) for n, doc_words in words.items()]
    rows += [(None, 204, None), ("a", 206, ""), ("a", None, "no id"), rows[3]]
    data_dir = write_corpus(tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(150)])
    input_df = docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    id_counts = [Counter(values(docs, "doc_id"))]

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        id_counts.append(Counter(values(docs, "doc_id")))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)

    assert set(id_counts[0] - id_counts[1]) == set(range(0, 200, 5))
    assert set(id_counts[1] - id_counts[2]) == {3, 201, 206}
    assert set(id_counts[2] - id_counts[3]) == {202}
    assert set(id_counts[4]) < set(id_counts[3]) and max(id_counts[4].values()) == 3
    assert Counter(values(packed_df.filter("piece = 0"), "doc_id")) == id_counts[4]


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_folder):
    assert values(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
