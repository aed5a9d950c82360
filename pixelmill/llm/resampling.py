"""Draws the documents that look most like a target collection: importance resampling.

Runs of words are hashed into buckets. A bucket's gain is the log of how much more common it is in the
target than in the corpus, a document's weight is the sum of its gains, and Gumbel noise on the weights
turns a top-k into a draw without replacement.

Hashes come from an Aho-Corasick automaton. Its dictionary holds words with a blank on either side,
each with its CRC-32 and length, so one scan of a text gives the checksums of its words in order.
The checksum of a run follows from those of neighbouring words; the run is never written out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_positions
from ..session import checkpoint_root, ship_package
from ..sources.tables import table_path
from .batches import column_array, text_slices

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bounds of a task's dictionary. Words beyond them are read from the gaps between the matches.
DICTIONARY_WORDS, DICTIONARY_LETTERS = 1 << 16, 40

# Stands between texts. It is no word character and no blank.
MARK = "\n"


def _shift_tables() -> list[np.ndarray]:
    """For each k, what 2**k zero bytes after a text do to its CRC-32, as four tables by byte."""
    def columns_to_tables(columns: list[int]) -> np.ndarray:
        tables = np.zeros((4, 256), np.uint32)
        for bit, column in enumerate(columns):
            byte, place = divmod(bit, 8)
            tables[byte] ^= np.where(np.arange(256) >> place & 1, np.uint32(column), np.uint32(0))
        return tables

    start = zlib.crc32(b"\0")
    # crc32 inverts its state before and after; the difference to a zero state is linear.
    tables = [columns_to_tables([zlib.crc32(b"\0", 1 << bit) ^ start for bit in range(32)])]
    while len(tables) < 31:
        tables.append(columns_to_tables(
            [int(shift(shift(np.array([1 << bit], np.uint32), tables[-1]), tables[-1])[0])
             for bit in range(32)]))
    return tables


def shift(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255]
            ^ tables[3][crcs >> 24])


SHIFTS = _shift_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from the checksums of both and the second's length in bytes."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        first = np.where(lengths >> power & 1, shift(first, SHIFTS[power]), first)
    return first ^ second


class WordScanner:
    """Finds the checksums of all words of texts in which single blanks stand between words.

    The dictionary comes from the first texts that the scanner sees. It only saves time: words that
    it lacks are found between the matches.
    """

    def __init__(self, text: str):
        self.automaton = ahocorasick.Automaton()
        crcs, lengths = [0], [0]
        self.automaton.add_word(f" {MARK} ", 0)
        for word in dict.fromkeys(text.split(" ")):
            if 0 < len(word) <= DICTIONARY_LETTERS and word != MARK:
                self.automaton.add_word(f" {word} ", len(crcs))
                crcs.append(zlib.crc32(word.encode()))
                lengths.append(len(word.encode()))
                if len(crcs) > DICTIONARY_WORDS:
                    break
        self.automaton.make_automaton()
        self.crcs, self.lengths = np.array(crcs, np.uint32), np.array(lengths)
        self.letters = np.array([len(k) - 2 for k, _ in sorted(
            self.automaton.items(), key=lambda item: item[1])])

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, checksum and length in bytes of every word, in order. ``text`` begins and
        ends with a blank and holds a mark, as a word of its own, after each text."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64)
        ends, entries = found[::2], found[1::2]
        crcs, lengths = self.crcs[entries], self.lengths[entries]
        # A match begins at the blank where the one before it ended, unless unknown words lie between.
        begins = ends - self.letters[entries] - 1
        before = np.concatenate([[0], ends[:-1]])
        gaps = np.flatnonzero(begins > before)
        if len(gaps):
            missed = [text[a + 1:b].split(" ") for a, b in zip(
                before[gaps].tolist(), begins[gaps].tolist(), strict=True)]
            at = np.repeat(gaps, [len(words) for words in missed])
            coded = [word.encode() for words in missed for word in words]
            entries = np.insert(entries, at, -1)
            crcs = np.insert(crcs, at, [zlib.crc32(word) for word in coded])
            lengths = np.insert(lengths, at, [len(word) for word in coded])
        marks = entries == 0
        return (np.cumsum(marks) - marks)[~marks], crcs[~marks], lengths[~marks]


def plain_text(texts: pa.Array) -> str:
    """All texts in one: A-Z in lower case, one blank between words, a mark after each text."""
    flat = pc.utf8_trim(pc.replace_substring_regex(
        pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS, " "), " ")
    return "".join([" ", *(f"{text} {MARK} " if text else f"{MARK} " for text in flat.to_pylist())])


def run_buckets(texts: Iterator[pa.Array], longest: int, buckets: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each array of texts: the number of words in every text, then the text number and the
    bucket of every run of up to ``longest`` words."""
    scanner = None
    blank = zlib.crc32(b" ")
    for array in texts:
        text = plain_text(array)
        scanner = scanner or WordScanner(text)
        rows, words, lengths = scanner.scan(text)
        owners, found, runs = [rows], [words], words
        # A blank before each word belongs to the longer run.
        spaced = joined_crcs(np.full(len(words), blank, np.uint32), words, lengths)
        for size in range(2, longest + 1):
            runs = joined_crcs(runs[:-1], spaced[size - 1:], lengths[size - 1:] + 1)
            whole = rows[size - 1:] == rows[:len(runs)]
            owners.append(rows[size - 1:][whole])
            found.append(runs[whole])
        yield (np.bincount(rows, minlength=len(array)), np.concatenate(owners),
               np.concatenate(found) % buckets)


def bucket_counts(texts: DataFrame, text_column: str = "text", longest: int = LONGEST_RUN,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts together."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        arrays = (column_array(t, text_column) for t in text_slices(batches, text_column))
        for _, _, found in run_buckets(arrays, longest, buckets):
            total += np.bincount(found, minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full, "n": total[full]})

    total = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy(
            "bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * log(share in the target / share in the corpus)), each count raised by one."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def text_weights(docs: DataFrame, gains: np.ndarray, text_column: str = "text",
                 longest: int = LONGEST_RUN) -> DataFrame:
    """Replace the text of every row by ``n_words``, ``n_features``, its runs, and ``weight``, the
    sum of their gains."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(gains)
    others = [f for f in docs.schema if f.name != text_column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others),
                        "n_words long, n_features long, weight long"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, tables = shared.value, []

        def arrays() -> Iterator[pa.Array]:
            for table in text_slices(batches, text_column):
                tables.append(table.select([f.name for f in others]))
                yield column_array(table, text_column)

        for words, rows, found in run_buckets(arrays(), longest, len(gains)):
            out, n = tables.pop(), len(words)
            # Sums in doubles are exact here: gains are whole and far below 2**53 together.
            weight = np.bincount(rows, gains[found], n).astype(np.int64)
            for name, values in (("n_words", words), ("n_features", np.bincount(rows, minlength=n)),
                                 ("weight", weight)):
                out = out.append_column(name, pa.array(values, pa.int64()))
            yield from out.to_batches()

    return docs.mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``n_features``, ``weight`` and ``score`` of every document, and ``rank``, from 1, of those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the
    highest scores; ties go to the lower id. A score is the weight plus noise that depends on the
    seed and the id alone. Null and empty texts have no features and weigh 0. A missing id counts
    as an empty one. Rows that repeat an id are scored, and may be drawn, one by one. Without a
    target text all buckets gain by the corpus alone. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_column, longest, buckets),
                         bucket_counts(target, text_column, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    weighed = text_weights(docs.select(id_column, text_column), gains, text_column, longest)
    scored = weighed.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))).withColumn(
        "__out", F.col("n_words") < least_words).withColumn("__down", -F.col("score")).checkpoint()
    drawn = scored.filter(~F.col("__out")).count() * percent // 100
    return with_positions(scored, ["__out", "__down", id_column], pos_col="__pos").select(
        id_column, "n_features", "weight", "score",
        F.when(F.col("__pos") < drawn, F.col("__pos") + 1).alias("rank"))


def resample_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table by its likeness to the ``benchmark`` texts."""
    return resample(spark.read.parquet(table_path(root, "documents")),
                    spark.read.parquet(table_path(root, "benchmark")))
