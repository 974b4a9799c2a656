"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tillhouse.sources.tables import create_literal_df
from tillhouse.specs import load_spec_sql

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = """
    _salt anchor block component copies count digest end host kept key kind length names offset
    origin path place pool position prefix rank root row rule serial shard size slice spans start
    target verdict word_0
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "nü", "pe", "ra", "sé", "to", "vu", "we", "xi", "yo"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return edited_words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that clash with internal column names."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def assert_matches_sql(df: DataFrame, spec_name: str, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_same_rows(
            df.collect(), conn.execute(load_spec_sql(spec_name)).fetchall()
        )
