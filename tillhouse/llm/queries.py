"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, lit, sha2, struct

from tillhouse.llm import (
    exact_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    substring_dedup,
    toxicity,
    url_filter,
)
from tillhouse.llm.tokens import tokenize_documents
from tillhouse.llm.words import text_or_empty, without_whitespace

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    ("org/", url_filter.ALLOW),
    ("example.org/es/", url_filter.BLOCK),
    ("example.org/en/1", url_filter.BLOCK),
    ("com/fr/", url_filter.ALLOW),
    ("com/de/", url_filter.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces that each fit in one training sequence.

    ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``.
    """
    path = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize_documents(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its longest matching rule, and whether it is allowed."""
    rule_structs = [struct(lit(url), lit(verdict)) for url, verdict in URL_RULES]
    rules = spark.tvf.inline(array(*rule_structs)).toDF("url", "verdict")
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component at 85% three-word shingle similarity."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicates(docs, shingle_words=3, similarity=0.85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take per document, with round-robin source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.build_mix_plan(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a text digest."""
    cleaned = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy and text digest, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(without_whitespace(text_or_empty()), 256)
    digests = docs.select("doc_id", digest.alias("digest")).groupBy("doc_id")
    return exact_dedup.exact_duplicates(docs).join(
        digests.agg(F.min("digest").alias("text_sha256")), "doc_id", "left"
    )
