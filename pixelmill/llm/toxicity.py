"""Toxicity scores from document labels by multiple-instance learning.

A label says whether a document holds something toxic, not where. Each sentence gets its own
probability from its words, and a document is toxic if any sentence is: the sentence
probabilities are combined by noisy-or, 1 - prod(1 - p). The word weights are trained through
that combination from document labels alone, and the sentence probabilities then show where the
offending text stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .batches import column_array, string_hashes, text_slices, words
from .language import held_out

TOXIC_FROM = 0.7

# Labelled documents of each class that a fit uses at most, picked by a hash of their key.
TRAINING_DOCUMENTS = 1500

# Longer texts are not learned from, so the driver holds a bounded number of bytes in training.
TRAINING_TEXT_BYTES = 1 << 16

# A feature takes part if it stands in this many labelled documents at least.
MIN_DOCUMENTS = 2

# Lengths of the word beginnings that are features beside the whole word.
STEM_LETTERS = (4, 5, 6, 7, 8)
PASSES = 300
PENALTY = 0.2


@dataclass
class SentenceModel:
    """Log-odds of a sentence being toxic: ``bias`` plus the weight of each of its words.
    Words are kept as sorted hashes; words that are not listed weigh nothing."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, sentence number and code of every word, and the features of each code.

    Sentences end at . ! ? or a line's end. The features are hashes of the word and of its
    beginnings, one column each, so that all forms of an offensive stem count as one. Words are
    compared in lower case without the punctuation around them.
    """
    marked = pc.replace_substring(pc.fill_null(texts, ""), "\n", " \x00 ")
    rows, codes, distinct = words(marked)
    ends = pc.match_substring_regex(distinct, "[.!?]['\")\\]]*$|^\x00$").to_numpy(
        zero_copy_only=False)[codes]
    plain = pc.utf8_lower(pc.replace_substring_regex(distinct, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$",
                                                     ""))
    features = np.stack([string_hashes(plain)] + [
        string_hashes(pc.utf8_slice_codeunits(plain, 0, n)) for n in STEM_LETTERS], axis=1)
    blank = (pc.binary_length(plain).to_numpy() == 0)[codes]
    sentence = np.cumsum(ends) - ends
    if len(rows):
        first = np.searchsorted(rows, np.arange(len(texts)))
        sentence = sentence - np.append(sentence, 0)[first][rows]
    return rows[~blank], sentence[~blank], codes[~blank], features


def _instances(rows: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the (row, sentence) pairs: the pair of each word, and the row of each pair."""
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(sentences) != 0)
    return np.cumsum(new) - 1, rows[new]


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of two arrays of small whole numbers, in order."""
    width = int(second.max(initial=0)) + 1
    return np.divmod(np.unique(first.astype(np.int64) * width + second), width)


def train_sentence_model(texts: pa.Array, labels: np.ndarray, passes: int = PASSES
                         ) -> SentenceModel:
    """Fit word weights by gradient descent on the noisy-or likelihood of the labels.

    A word's weight may only raise a sentence's probability, and a penalty on each weight keeps
    words at zero unless the labels speak for them.
    """
    rows, sentences, codes, features = sentence_words(texts)
    instance, owner = _instances(rows, sentences)
    vocabulary, features_of = np.unique(features, return_inverse=True)
    features_of = features_of.reshape(features.shape)
    word, doc = _distinct_pairs(codes, rows)
    pairs = _distinct_pairs(features_of[word].ravel(), np.repeat(doc, features.shape[1]))
    spread = np.bincount(pairs[0], minlength=len(vocabulary))
    toxic = np.bincount(pairs[0], labels[pairs[1]], len(vocabulary))
    # Only words that are more common among toxic documents can get a weight above zero.
    useful = (spread >= MIN_DOCUMENTS) & (toxic > spread * labels.mean())
    place = np.cumsum(useful) - 1
    inside, word = _distinct_pairs(instance, codes)
    at, column = np.nonzero(useful[features_of][word])
    inside, word = _distinct_pairs(inside[at], place[features_of[word[at], column]])
    weights, bias = np.zeros(int(useful.sum())), -6.0
    velocity = np.zeros_like(weights)
    rate_of = 1.0 / np.sqrt(np.maximum(spread[useful], 1.0))
    for _ in range(passes):
        odds = bias + np.bincount(inside, weights[word], len(owner))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))
        whole = np.clip(-np.expm1(clean), 1e-6, 1)
        # Derivative of the log-likelihood by each sentence's log-odds.
        pull = np.where(labels[owner] > 0, (1 - whole[owner]) / whole[owner], -1.0) * p
        slope = np.bincount(word, pull[inside], len(weights))
        velocity = 0.9 * velocity + 0.1 * slope
        weights = np.clip(weights + 2.0 * rate_of * (velocity - PENALTY), 0, 14)
    found = weights > 0.05
    return SentenceModel(vocabulary[useful][found], weights[found], bias)


def score_sentences(texts: pa.Array, model: SentenceModel
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, sentence number and probability of every sentence that holds a weighted word."""
    rows, sentences, codes, features = sentence_words(texts)
    if not len(model.hashes) or not len(rows):
        return rows[:0], sentences[:0], np.zeros(0)
    at = np.minimum(np.searchsorted(model.hashes, features), len(model.hashes) - 1)
    hits = model.hashes[at] == features
    word = np.flatnonzero(hits.any(axis=1)[codes])
    if not len(word):
        return rows[:0], sentences[:0], np.zeros(0)
    instance, owner = _instances(rows[word], sentences[word])
    first = np.searchsorted(instance, np.arange(len(owner)))
    # A feature counts once in a sentence, as in training.
    word_of, column = np.nonzero(hits[codes[word]])
    inside, feature = _distinct_pairs(instance[word_of], at[codes[word[word_of]], column])
    odds = model.bias + np.bincount(inside, model.weights[feature], len(owner))
    return owner, sentences[word[first]], 1 / (1 + np.exp(-odds))


def score_texts(texts: DataFrame, model: SentenceModel | None, text_column: str = "text"
                ) -> DataFrame:
    """Add ``score`` and ``offending`` to every row: the numbers (from 0) of the sentences that
    are more likely toxic than not. Sentences without a weighted word count as clean, so null,
    empty and wordless texts score 0, as does everything if nothing was learned."""
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(
        model or SentenceModel(np.zeros(0, np.uint64), np.zeros(0), 0.0))
    names = [n for n in texts.columns if n != text_column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema
                          if f.name != text_column), "score double", "offending array<int>"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, text_column):
            owner, sentence, p = score_sentences(column_array(table, text_column), shared.value)
            clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), table.num_rows)
            bad = p >= 0.5
            counts = np.bincount(owner[bad], minlength=table.num_rows)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                pa.array(sentence[bad], pa.int32()))
            out = table.select(names)
            out = out.append_column("score", pa.array(np.clip(-np.expm1(clean), 0, 1)))
            yield from out.append_column("offending", lists).to_batches()

    return texts.mapInArrow(score, schema)


def training_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS
                       ) -> tuple[pa.Array, np.ndarray] | None:
    """Texts and labels of at most about ``most`` documents of each class, picked by a hash of
    the id. Rows without an id or a label, and texts above ``TRAINING_TEXT_BYTES``, take no part; a
    document labelled twice is toxic if any of its labels says so."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id", 3, 1)).groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic")).filter(F.col("doc_id").isNotNull())
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    rate = F.when(F.col("toxic") == 1, min(1.0, most / counts[1])).otherwise(
        min(1.0, most / counts[0]))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.filter(draw < rate)
    # The draw bounds the chosen ids, so the texts stay where they are.
    rows = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= TRAINING_TEXT_BYTES).join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic").toArrow()
    if not rows.num_rows:
        return None
    return (column_array(rows.combine_chunks(), "text"),
            rows["toxic"].to_numpy().astype(np.float64))


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document. A third of the documents, set by a checksum of the id, is
    never learned from; ``held_out`` marks it."""
    sample = training_documents(docs, labels)
    model = train_sentence_model(*sample) if sample else None
    marked = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text")
    return score_texts(marked, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "offending")


def rate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Rate every document of the ``documents`` table, learning from the ``labels`` table."""
    return rate_toxicity(spark.read.parquet(table_path(root, "documents")),
                         spark.read.parquet(table_path(root, "labels")))
