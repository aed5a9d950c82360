"""Classes of near copies among documents, by weighted MinHash of five-word runs.

DartMinHash draws the signature of a weighted set in time that hardly depends on its size: each
element's weight is a strip on which darts land at random ranks, the same ones in every document.
A document throws the darts of its elements up to a rank limit, sends each to one of the
signature's coordinates, and keeps the earliest dart there. Two signatures agree in a coordinate
with the probability of the documents' weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_root, ship_package
from ..sources.tables import table_path
from .batches import column_array, mix, shingles, text_slices, word_hashes

SIMILARITY = 0.8
RUN_WORDS = 5
COORDINATES = 128
# Coordinates that must agree for two documents to meet, and how many groups of that length.
BANDS = {4: 16, 8: 8}
# Leaders that the members of a bucket are compared with, one after the other.
TURNS = 2
# Shares of agreeing coordinates that settle a pair: nearly four standard errors from the limit.
SURELY, SURELY_NOT = 0.92, 0.66


def word_runs(texts: pa.Array, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter text is one run of all its words."""
    rows, hashes = word_hashes(texts)
    starts, runs = shingles(rows, hashes, size)
    count = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(count) - count
    short = count[rows] < size
    whole = np.zeros(len(texts), np.uint64)
    place = (np.arange(len(rows)) - first[rows]).astype(np.uint64)
    np.add.at(whole, rows[short], mix(hashes[short] + place[short]))
    few = np.flatnonzero((count > 0) & (count < size))
    return np.concatenate([rows[starts], few]), np.concatenate([runs, mix(whole[few])])


def strips(rows: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Tell the repeats of an element in a row apart, so that its n-th copy is its n-th strip of
    weight 1. Returns one hash for each strip."""
    keys = mix(elements ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    copy = np.empty(len(keys), np.uint64)
    copy[order] = (np.arange(len(keys)) - start).astype(np.uint64)
    return mix(elements + copy * np.uint64(0x9E3779B97F4A7C15))


def dart_signatures(rows: np.ndarray, elements: np.ndarray, count: int, k: int = COORDINATES,
                    part: np.ndarray | None = None, reach: float = 1.0) -> np.ndarray:
    """Earliest dart rank in each of ``k`` coordinates, for ``count`` rows.

    ``elements`` are strip hashes; ``part`` is how much of its strip an element's weight covers
    (all of it by default). Rows without elements get infinite ranks.
    """
    part = np.ones(len(rows)) if part is None else part
    weight = np.bincount(rows, part, count)
    # k ln k + 2k darts leave a coordinate empty in about one row of eight; those throw again.
    limit = reach * (k * np.log(k) + 2 * k) / np.maximum(weight, 1e-9)
    best = np.full(count * k, np.inf)
    state, at, rank = elements, np.arange(len(rows)), np.zeros(len(rows))
    while len(at):
        state = mix(state + np.uint64(0xD1B54A32D192ED03))
        chance = (state >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        near = np.flatnonzero(chance > np.exp(rank - limit[rows[at]]))
        state, at = state[near], at[near]
        rank = rank[near] - np.log(chance[near])
        more = mix(state ^ np.uint64(0xA0761D6478BD642F))
        lands = (more >> np.uint64(40)).astype(np.float64) * 2.0 ** -24 < part[at]
        cell = rows[at] * k + (more % np.uint64(k)).astype(np.int64)
        np.minimum.at(best, cell[lands], rank[lands])
    best = best.reshape(count, k)
    gaps = np.isinf(best).any(axis=1) & (weight > 0)
    if gaps.any():
        again = np.flatnonzero(gaps[rows])
        place = np.cumsum(gaps) - 1
        best[gaps] = dart_signatures(place[rows[again]], elements[again], int(gaps.sum()), k,
                                     part[again], 2 * reach)
    return best


def weighted_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the word runs of two columns of texts."""
    sides = []
    for texts in (left, right):
        rows, runs = word_runs(texts)
        sides.append((rows, mix(runs ^ mix(rows.astype(np.uint64)))))
    keys, codes = np.unique(np.concatenate([s[1] for s in sides]), return_inverse=True)
    row = np.zeros(len(keys), np.int64)
    row[codes] = np.concatenate([s[0] for s in sides])
    a, b = (np.bincount(c, minlength=len(keys))
            for c in (codes[:len(sides[0][0])], codes[len(sides[0][0]):]))
    shared = np.bincount(row, np.minimum(a, b), len(left))
    return shared / np.maximum(np.bincount(row, np.maximum(a, b), len(left)), 1)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``copy_of`` (a digest that equal texts share) and ``signature``, two bytes for each
    coordinate. Texts without a word get no signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            rows, runs = word_runs(column_array(table, "text"))
            ranks = dart_signatures(rows, strips(rows, runs), table.num_rows)
            codes = (mix(ranks.view(np.uint64)) >> np.uint64(48)).astype("<u2")
            known = np.isfinite(ranks[:, 0])
            signatures = [code.tobytes() if ok else None
                          for code, ok in zip(codes, known, strict=True)]
            yield from table.select(["id", "copy_of"]).append_column(
                "signature", pa.array(signatures, pa.binary())).to_batches()

    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    return docs.select("id", digest.alias("copy_of"), "text").mapInArrow(
        sketch, f"id {docs.schema['id'].dataType.simpleString()}, copy_of binary, signature binary")


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add a value of each end of a pair."""
    return pairs.join(values.select(F.col("id").alias("a"), F.col(name).alias("left")), "a").join(
        values.select(F.col("id").alias("b"), F.col(name).alias("right")), "b")


def bucket_members(sketches: DataFrame) -> DataFrame:
    """``id`` and ``bucket``, a row for each group of coordinates of each distinct text. Longer
    groups make finer buckets, where close relatives within a large family meet among themselves."""
    groups = [F.struct(F.lit(100 * size + i).alias("band"), F.substring(
        "signature", 2 * size * i + 1, 2 * size).alias("value"))
        for size, n in BANDS.items() for i in range(n)]
    return sketches.select("id", F.explode(F.array(*groups)).alias("group")).select(
        "id", F.xxhash64("group").alias("bucket"))


def with_leaders(members: DataFrame, turn: int) -> DataFrame:
    """Add ``leader`` and its class ``leader_root`` to the members of buckets that hold several
    classes, ``root``. The first turn takes the lowest id of a bucket, later ones draw one for
    each bucket, so a document left over meets many members of its family. A bucket of any size
    gives fewer pairs than members in each turn."""
    order = F.xxhash64("id", "bucket", F.lit(turn)) if turn else F.col("id")
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(order.alias("order"), "id", "root")).alias("first"),
        F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return members.join(leaders.select("bucket", F.col("first.id").alias("leader"),
                                       F.col("first.root").alias("leader_root")), "bucket")


def _with_root(rows: DataFrame, roots: DataFrame, column: str, name: str) -> DataFrame:
    """Add the class of the document in ``column``; a document without links is its own."""
    found = roots.select(F.col("node").alias(column), F.col("root").alias(name))
    return rows.join(found, column, "left").withColumn(name, F.coalesce(name, column))


def near_copy_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``class_id`` is the lowest id among its near copies, its own if
    it has none, and ``class_size`` the number of rows in the class.

    Documents are near copies if their runs of five words, counted with repeats, have a weighted
    Jaccard similarity of at least ``similarity``; classes are the connected components of that
    relation. Two documents of a large family that are each unlike all leaders of their buckets can
    stay apart. Case and white space do not matter. Texts without a word, null ones included, are
    copies of each other. Rows that share an id are one document. Rows without an id get no class, and
    an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wordless = F.col("signature").isNull()
    sketches = sketch_documents(texts).withColumn(
        "copy_of", F.when(wordless, F.lit(b"")).otherwise(F.col("copy_of"))).checkpoint()
    known = sketches.filter(F.col("id").isNotNull())
    first = known.groupBy("copy_of").agg(F.min(F.struct("id", "signature")).alias("first"))
    first = first.select("copy_of", "first.*")

    def agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(
                -1, COORDINATES) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array((left == right).mean(axis=1))], ["a", "b", "share"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "left"):
            alike = weighted_similarity(column_array(table, "left"), column_array(table, "right"))
            yield from table.select(["a", "b"]).filter(pa.array(alike >= similarity)).to_batches()

    kind = docs.schema[id_column].dataType.simpleString()
    members = bucket_members(first.filter(~wordless)).withColumn("root", F.col("id"))
    stars = None
    for turn in range(TURNS):
        members = with_leaders(members, turn).checkpoint()
        apart = members.filter(F.col("root") != F.col("leader_root")).select(
            F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
        pairs = _with_both(apart, first, "signature").mapInArrow(
            agreement, f"a {kind}, b {kind}, share double").filter(
            F.col("share") > SURELY_NOT).checkpoint()
        # Sure pairs are joined first; only pairs that would still join two classes need their texts.
        sure = pairs.filter(F.col("share") >= SURELY).select("a", "b")
        known_links = sure if stars is None else stars.union(sure)
        roots = connected_components(known_links, "a", "b")
        unsure = _with_root(_with_root(pairs, roots, "a", "a_root"), roots, "b", "b_root").filter(
            F.col("a_root") != F.col("b_root")).select("a", "b")
        links = _with_both(unsure, texts, "text").mapInArrow(
            compare, f"a {kind}, b {kind}")
        roots = connected_components(roots.union(links), "node", "root")
        stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        members = _with_root(members.select("id", "bucket"), roots, "id", "root")
    same_text = known.join(first.select("copy_of", F.col("id").alias("first")), "copy_of").groupBy(
        "id").agg(F.min("first").alias("first"))
    classes = same_text.join(roots, F.col("first") == F.col("node"), "left").select(
        "id", F.coalesce("root", "first").alias("class_id"))
    sized = classes.join(classes.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id")
    return sketches.select("id").join(sized, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("class_size", F.lit(1))).alias("class_size"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near copies: the one with the lowest id. Rows that share an
    id become one row; rows without an id all stay."""
    others = near_copy_classes(docs, id_column, text_column, similarity).filter(
        F.col(id_column) != F.col("class_id")).select(id_column).distinct()
    named = docs.filter(F.col(id_column).isNotNull()).join(others, id_column, "left_anti")
    return named.dropDuplicates([id_column]).select(docs.columns).union(
        docs.filter(F.col(id_column).isNull()))


def classify_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of every document of the ``documents`` table."""
    return near_copy_classes(spark.read.parquet(table_path(root, "documents")))
