"""Compresses vectors to short codes: one codebook entry for each part of a vector.

The codebooks are trained by Lloyd's rounds in whole numbers, so they do not depend on how the rows
are dealt to machines. The nearest entry of a part is found the LAESA way. The distances from every
part to a few fixed pivots are computed once and kept with the rows. In each round only the entries
are measured against the pivots; by the triangle inequality the difference of the two distances is
a lower bound, which says in what order to try the entries and when to stop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from ..sources.tables import table_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
SCALE = 4096

# Whole components are kept within these bounds, so that squared distances fit into 64 bits.
LARGEST = 1 << 27

# Share of a distance by which rounding may have changed a bound: pivot distances are stored as
# 32-bit floats.
ROUNDING = 2.0 ** -21

# Shares into which the rows of one label are dealt when they meet the label's total.
LABEL_SHARES = 64


@dataclass
class Codebooks:
    """``entries`` has the axes part, entry, component; ``pivots`` part, pivot, component."""

    entries: np.ndarray
    pivots: np.ndarray

    @classmethod
    def start(cls, seeds: np.ndarray, parts: int, pivots: int) -> Codebooks:
        """Codebooks from the first vectors. The pivots are entries too, each one the farthest
        from those before it."""
        entries = seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2)
        chosen = np.zeros((parts, 1), np.int64)
        while chosen.shape[1] < min(pivots, len(seeds)):
            apart = _squares(entries[:, :, None], np.take_along_axis(
                entries, chosen[:, :, None], axis=1)[:, None]).min(axis=2)
            chosen = np.hstack([chosen, apart.argmax(axis=1)[:, None]])
        return cls(entries, np.take_along_axis(entries, chosen[:, :, None], axis=1))

    def to_pivots(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every part (row, part) to each pivot of its place."""
        return np.sqrt(_squares(vectors[:, :, None], self.pivots[None]))

    def assign(self, vectors: np.ndarray, to_pivots: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest entry of every part, its squared distance, and how many distances were computed.

        Entries are tried from the lowest bound up, until the next bound exceeds the distance
        found. Of equally near entries the first is taken.
        """
        rows, parts, _ = vectors.shape
        items = vectors.reshape(rows * parts, -1)
        part = np.tile(np.arange(parts), rows)
        from_entries = np.sqrt(_squares(self.entries[:, :, None], self.pivots[:, None]))
        bounds = np.zeros((rows, parts, self.entries.shape[1]))
        for pivot in range(self.pivots.shape[1]):
            near, far = to_pivots[:, :, pivot, None], from_entries[None, :, :, pivot]
            np.maximum(bounds, np.abs(near - far) - (near + far) * ROUNDING, out=bounds)
        bounds = bounds.reshape(rows * parts, -1)
        order = np.argsort(bounds, axis=1, kind="stable")
        best = np.full(len(items), np.iinfo(np.int64).max)
        choice = np.full(len(items), self.entries.shape[1])
        going, computed = np.arange(len(items)), 0
        for turn in range(self.entries.shape[1]):
            entry = order[going, turn]
            near = bounds[going, entry] <= np.sqrt(best[going])
            going, entry = going[near], entry[near]
            if not len(going):
                break
            found = _squares(items[going], self.entries[part[going], entry])
            computed += len(going)
            better = (found < best[going]) | (found == best[going]) & (entry < choice[going])
            best[going[better]], choice[going[better]] = found[better], entry[better]
        return choice.reshape(rows, parts), best.reshape(rows, parts), computed

    def digest(self) -> str:
        """SHA-256 of all entries, written in decimals with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def _lists(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str,
                  scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` as whole numbers floor(scale * x), of the rows whose vector is
    neither null nor holds a null or non-finite value."""
    value = F.col(vector_column)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.filter(value.isNotNull() & usable).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole.alias("vector"))


def _with_pivots(whole: DataFrame, books: Codebooks, width: int) -> DataFrame:
    """The rows with the distances of their parts to the pivots, as a table in the shared folder."""
    spark, parts = whole.sparkSession, books.entries.shape[0]
    shared = spark.sparkContext.broadcast(books)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _lists(batch["vector"], parts, width // parts).astype(np.int64)
                found = shared.value.to_pivots(vectors).astype(np.float32)
                lists = pa.FixedSizeListArray.from_arrays(
                    pa.array(found.ravel()), found[0].size).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    path = scratch_path(spark, "parts")
    whole.mapInArrow(measure, f"{schema}, to_pivots array<float>").write.parquet(path)
    return spark.read.parquet(path)


def _assigned(batches: Iterator[pa.RecordBatch], books: Codebooks
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Every batch with its whole vectors, the entry of each part and the squared distances."""
    parts, _, width = books.entries.shape
    for batch in batches:
        if batch.num_rows:
            vectors = _lists(batch["vector"], parts, width).astype(np.int64)
            to_pivots = _lists(batch["to_pivots"], parts, -1).astype(np.float64)
            yield batch, vectors, *books.assign(vectors, to_pivots)[:2]


def _next_entries(table: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry becomes the mean, rounded down, of the parts that are nearest to it."""
    shared = table.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, entries, width = books.entries.shape
        sums = np.zeros((parts * entries, width), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for _, vectors, choice, _ in _assigned(batches, books):
            at = (choice + np.arange(parts) * entries).ravel()
            np.add.at(sums, at, vectors.reshape(len(at), width))
            counts += np.bincount(at, minlength=len(counts))
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(sums.size), "total": sums.ravel(), "n": np.repeat(counts, width)})

    totals = table.select("vector", "to_pivots").mapInArrow(
        add_up, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
    entries = books.entries.copy()
    for row in totals.collect():  # one row per component of the codebooks
        entries.flat[row["place"]] = row["total"] // row["n"]
    return Codebooks(entries, books.pivots)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> DataFrame:
    """Code of every vector: two hex digits for the entry of each part, with ``error``, its squared
    distance from the vector that the code stands for, ``label_error``, the sum of the errors of all
    rows with the same label, and ``codebooks_sha256``, which names the codebooks used.

    The codebooks start as the parts of the vectors with the lowest ids; a repeated id counts once.
    Vectors that are null or hold a null or non-finite value are left out. Shorter vectors are
    filled up with zeros, as are all if the length is no multiple of ``parts``. Null labels are one
    label. A table without a usable vector gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors, id_column, vector_column, label_column, scale)
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0), F.lit(width) - F.size("vector"))))
    seeds = whole.filter("id IS NOT NULL").groupBy("id").agg(
        F.min("vector").alias("vector")).orderBy("id").limit(entries).collect()
    first = np.array([row["vector"] for row in seeds] or [[0] * width], np.int64)
    books = Codebooks.start(first, parts, PIVOTS)
    table = _with_pivots(whole, books, width)
    for _ in range(rounds):
        books = _next_entries(table, books)
    shared = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, choice, squares in _assigned(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([bytes(row).hex() for row in choice.astype(
                    np.uint8)]), pa.array(squares.sum(axis=1))], names=["id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in table.schema}
    coded = table.mapInArrow(
        encode, f"id {types['id']}, label {types['label']}, code string, error long").checkpoint()
    # The rows of a label are dealt into shares, each of which gets a copy of the total.
    totals = coded.groupBy(F.col("label").alias("__label")).agg(
        F.sum("error").alias("label_error")).withColumn(
        "__share", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    share = F.pmod(F.xxhash64("id", "code"), F.lit(LABEL_SHARES))
    return coded.withColumn("share", share).join(
        totals, F.col("label").eqNullSafe(F.col("__label")) & (F.col("share") == F.col("__share"))
    ).select(F.col("id").alias(id_column), "code", "error", "label_error",
             F.lit(books.digest()).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Compress the whole ``embeddings`` table to eight entries a vector."""
    return compress_vectors(spark.read.parquet(table_path(root, "embeddings")))
