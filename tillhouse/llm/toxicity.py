"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes.

Features are binary within-word n-grams, weighted by their log-count ratio between toxic and clean
texts. See Wang and Manning, "Baselines and Bigrams" (2012). The scaling lowers the effective
penalty on discriminative n-grams, while regularisation drives most other weights to zero. Vectors
are normalised to roughly unit length, so that one insult flags a typical text and weak signals in a
long text do not accumulate. A single insult in a book-length text raises its score, but may not be
enough to classify it as toxic.

Edge cases: null text is treated as empty, and empty text gets the intercept-only score. Long texts
are never truncated. Every row is scored from its text alone, including duplicates. In training,
rows with a null id or label are ignored and examples are deduplicated. If the training data is
empty or has only one class, every text gets the smoothed fraction of toxic examples.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    lit,
    log,
    octet_length,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import (
    Batches,
    run_start_mask,
    limit_batch_bytes,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tillhouse.llm.bloom import sparse_join
from tillhouse.llm.words import Words, text_or_empty
from tillhouse.sources.scratch import materialize

_GRAM_LENGTHS = range(4, 11)
_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_BITS = 21
# Pseudo-count added to each n-gram's document frequency, split in proportion to the class sizes.
_SMOOTHING = 5
_MIN_RATIO = 1.0
# Added to a vector's squared norm, so that normalisation does not amplify a few weak n-grams.
_NORM_FLOOR = 30.0
_TRAINING_BYTES_PER_TASK = 2**22
_COUNTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the selected n-grams, in ascending order, and their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as rows, columns and values (COO), in row-major order."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.grams >> 32 - _PREFILTER_BITS] = True
        rows, grams = _hash_ngrams_by_text(
            texts, lambda hashes: prefilter.take(hashes >> 32 - _PREFILTER_BITS)
        )
        columns = np.searchsorted(self.grams[:-1], grams)
        in_vocabulary = self.grams[columns] == grams
        rows = rows[in_vocabulary]
        columns = columns[in_vocabulary]
        values = self.ratios[columns]
        return (
            rows,
            columns,
            values / np.sqrt(np.bincount(rows, values**2)[rows] + _NORM_FLOOR),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per vocabulary n-gram. Its size does not grow with the corpus."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1 to ``docs``, replacing any existing one."""
        limit_batch_bytes(docs.sparkSession)
        return docs.withColumn("score", self._probability())

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
        limit_batch_bytes(docs.sparkSession)
        return docs.where(self._probability() < threshold)

    def _probability(self) -> Column:
        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                margins = [np.zeros(0)]
                for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                    rows, columns, values = self.vocabulary.features(batch["text"])
                    margins.append(
                        np.bincount(rows, values * self.weights[columns], len(batch))
                    )
                yield pa.array(
                    np.exp(-np.logaddexp(0, -np.concatenate(margins) - self.intercept))
                )

        return toxicity(text_or_empty())


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_grams: int = 16_000,
    penalty: float = 0.04,
) -> ToxicityModel:
    """Train a model on the texts in ``docs``, joined by id to the ``toxic`` flag in ``labels``.

    At most ``max_rows`` labelled documents are sampled by a hash of the id. The candidate features
    are the ``max_grams`` n-grams most strongly associated with toxic texts. ``penalty`` is the
    regularisation strength, roughly the loss added per unit of weight.
    """
    limit_batch_bytes(docs.sparkSession)
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = sparse_join(texts, materialize(sample, "labels"), ["doc_id"])
    examples = materialize(labelled.select("text", "toxic").distinct(), "examples")
    num_toxic, num_clean, total_bytes = examples.agg(
        count_if("toxic"), count_if(~col("toxic")), F.sum(octet_length("text"))
    ).first()
    examples = examples.repartition((total_bytes or 0) // _TRAINING_BYTES_PER_TASK + 1)
    vocabulary = _select_vocabulary(examples, num_toxic, num_clean, max_grams)
    if not len(vocabulary.grams):
        return ToxicityModel(
            vocabulary,
            np.zeros(0),
            float(np.log((num_toxic + 0.1) / (num_clean + 0.9))),
        )
    regression = LogisticRegression(
        regParam=penalty / (num_toxic + num_clean),
        elasticNetParam=0.8,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(_vectorize(examples, vocabulary))
    return ToxicityModel(vocabulary, model.coefficients.toArray(), model.intercept)


def _select_vocabulary(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> Vocabulary:
    """Select the n-grams most over-represented in toxic texts, ranked by chi-squared."""
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    num_examples = num_toxic + num_clean
    toxic_rate = try_divide(in_toxic, lit(num_toxic))
    clean_rate = try_divide(in_clean, lit(num_clean))
    prior = _SMOOTHING / max(num_examples, 1)
    doc_freq = in_toxic + in_clean
    chi2_score = try_divide(
        (toxic_rate - clean_rate) ** 2, doc_freq * (num_examples - doc_freq)
    )
    top_grams = (
        examples.mapInArrow(_count_ngrams, "gram long, in_clean long, in_toxic long")
        .groupBy("gram")
        .agg(F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic"))
        .withColumn("ratio", log((toxic_rate + prior) / (clean_rate + prior)))
        .where(col("ratio") > _MIN_RATIO)
        .orderBy(chi2_score.desc(), "gram")
        .limit(limit)
        .select("gram", "ratio")
    )
    gram_ratios = np.array(sorted(top_grams.collect())).reshape(-1, 2)
    return Vocabulary(gram_ratios[:, 0].astype(np.int64), gram_ratios[:, 1])


def _count_ngrams(batches: Batches) -> Batches:
    """Count the clean and toxic texts in this partition that contain each n-gram."""
    grams_by_class = [[np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]]
    for batch in slice_text_batches(batches, 2**18):
        rows, grams = _hash_ngrams_by_text(batch["text"])
        labels = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        for label, class_grams in enumerate(grams_by_class):
            class_grams.append(grams[labels == label].astype(np.uint32))
    for label in (1, 0):
        grams, counts = np.unique(
            np.concatenate(grams_by_class.pop()), return_counts=True
        )
        for start in range(0, len(grams), _COUNTS_PER_BATCH):
            chunk = slice(start, start + _COUNTS_PER_BATCH)
            class_counts = {
                "in_clean": counts[chunk] * (1 - label),
                "in_toxic": counts[chunk] * label,
            }
            yield pa.record_batch(
                {"gram": grams[chunk].astype(np.int64), **class_counts}
            )


def _vectorize(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Convert each example to a ``label`` and a sparse ``features`` vector."""

    def vectorize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, columns, values = vocabulary.features(batch["text"])
            offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            fields = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), len(vocabulary.grams), np.int32),
                pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, values),
            ]
            features = pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )
            yield pa.record_batch({"label": batch["toxic"], "features": features}).cast(
                arrow_schema
            )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)
    return materialize(examples.mapInArrow(vectorize, schema), "features")


def _hash_ngrams_by_text(
    texts: pa.Array, hash_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs in ascending order."""
    words = Words(texts)
    dict_encoded = words.strings.dictionary_encode()
    word_indices, grams = _hash_ngrams_by_word(dict_encoded.dictionary, hash_filter)
    counts = np.bincount(word_indices, minlength=len(dict_encoded.dictionary))
    codes = dict_encoded.indices.to_numpy()
    occurrences = grams[concat_ranges(counts_to_offsets(counts)[codes], counts[codes])]
    return _distinct_pairs(np.repeat(words.rows(), counts[codes]), occurrences)


def _hash_ngrams_by_word(
    words: pa.Array, hash_filter: Callable[[np.ndarray], np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (word index, n-gram hash) pairs in ascending order.

    Words are lowercased and padded with spaces, and ASCII punctuation is replaced with spaces.
    """
    lowered = pc.utf8_lower(words)
    padded_lengths = pc.utf8_length(lowered).to_numpy() + 2
    padded = "".join(map(" {} ".format, lowered.to_numpy(zero_copy_only=False)))
    codepoints = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_word_char = (
        (codepoints > 127) | (codepoints - ord("a") < 26) | (codepoints - ord("0") < 10)
    )
    codepoints = np.where(is_word_char, codepoints, ord(" "))
    char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), padded_lengths)
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    word_indices = []
    grams = []
    for length in range(1, _GRAM_LENGTHS.stop):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + codepoints[length - 1 :]
        ) * _MULTIPLIER
        if length in _GRAM_LENGTHS:
            within_word = char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            starts = np.flatnonzero(
                within_word & hash_filter(hashes) if hash_filter else within_word
            )
            word_indices.append(char_to_word[starts])
            grams.append(hashes[starts])
    return _distinct_pairs(np.concatenate(word_indices), np.concatenate(grams))


def _distinct_pairs(
    indices: np.ndarray, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(indices.astype(np.int64) << 32 | grams)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 2**32 - 1
