"""Exact nearest vectors by inner product, with a KD-tree over each shard of the table.

Every shard becomes a tree of tight bounding boxes, cut at the median of its widest axis. Queries
travel in blocks. A block meets the trees one after the other and keeps each query's best scores
so far, so the k-th best score of earlier trees prunes the later ones.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path

SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERIES_PER_BLOCK = 256
SCALE = 64

# Whole numbers up to this size are exact in a double.
EXACT = 2.0 ** 53


@dataclass
class BoxTree:
    """A KD-tree in arrays. Node i spans rows ``start[i]`` to ``end[i]``, which lie within the box
    from ``low[i]`` to ``high[i]``; ``left[i]`` is -1 for a leaf, else its right child follows."""

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_ROWS) -> BoxTree:
        order = np.arange(len(ids))
        spans, left, low, high = [(0, len(ids))], [], [], []
        for start, end in spans:  # grows while it is read
            rows = vectors[order[start:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            width = high[-1] - low[-1]
            if end - start <= leaf or not width.any():
                left.append(-1)
                continue
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, width.argmax()], middle)]
            left.append(len(spans))
            spans += [(start, start + middle), (start + middle, end)]
        start, end = np.array(spans).T
        return cls(ids[order], vectors[order], start, end, np.array(left), np.stack(low),
                   np.stack(high))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with a row in each node's box."""
        return (np.maximum(queries, 0) @ self.high.T) + (np.minimum(queries, 0) @ self.low.T)

    def search(self, query: np.ndarray, own: int, bound: np.ndarray, k: int,
               best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Improve ``best`` (scores and ids, best first) by this tree's rows, nodes with the
        highest bound first. Stops where no row can reach the k-th best score; a row with an
        equal score is still looked at, since the smaller id wins."""
        scores, ids = best
        least = scores[-1] if len(scores) == k else -np.inf
        queue = [(-bound[0], 0)]
        while queue and -queue[0][0] >= least:
            _, node = heapq.heappop(queue)
            child = self.left[node]
            if child >= 0:
                for i in (child, child + 1):
                    if bound[i] >= least:
                        heapq.heappush(queue, (-bound[i], i))
                continue
            span = slice(self.start[node], self.end[node])
            found = self.vectors[span] @ query
            near = np.flatnonzero((found >= least) & (self.ids[span] != own))
            if len(near):
                scores = np.concatenate([scores, found[near]])
                ids = np.concatenate([ids, self.ids[span][near]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                least = scores[-1] if len(scores) == k else -np.inf
        return scores, ids


def whole_vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the usable rows, each component being floor(scale * x)."""
    keep, rows = [], []
    for i, vector in enumerate(batch["vector"]):
        values = vector.values
        if values is None or values.null_count:
            continue
        row = np.floor(scale * values.to_numpy().astype(np.float64))
        if np.isfinite(row).all():
            keep.append(i)
            rows.append(row)
    ids = pc.take(batch["id"], pa.array(keep, pa.int64())).to_numpy(zero_copy_only=False)
    width = max(map(len, rows), default=0)
    table = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        table[i, :len(row)] = row
    return ids.astype(np.int64), table


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in vectors], dtype=object)


def search_tree(ids: np.ndarray, queries: np.ndarray, tree: BoxTree, k: int, best: list) -> list:
    """Improve the best rows of each query by those of one more tree."""
    width = max(queries.shape[1], tree.vectors.shape[1])
    wide = _widen(queries, width)
    for name in ("vectors", "low", "high"):
        setattr(tree, name, _widen(getattr(tree, name), width))
    if width * np.abs(wide).max(initial=0) * np.abs(tree.vectors).max(initial=0) >= EXACT:
        # Python's whole numbers have no upper bound.
        wide = _whole(wide)
        for name in ("vectors", "low", "high"):
            setattr(tree, name, _whole(getattr(tree, name)))
    bounds = tree.bounds(wide)
    return [tree.search(query, own, bound, k, found)
            for query, own, bound, found in zip(wide, ids, bounds, best, strict=True)]


def _plant(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """One tree for every few thousand rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_ROWS):
            ids, vectors = whole_vectors(batch.slice(start, SHARD_ROWS), scale)
            if len(ids):
                yield pa.RecordBatch.from_pydict(
                    {"tree": pa.array([pickle.dumps(BoxTree.build(ids, vectors))], pa.binary())})


def _answer(batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Search block after block: a block's queries come first, then every tree in turn."""
    def result() -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in best]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(ids, sizes), pa.int64()),
            pa.array([r for n in sizes for r in range(1, n + 1)], pa.int32()),
            pa.array([int(i) for _, found in best for i in found], pa.int64()),
            pa.array([int(s) for scores, _ in best for s in scores], pa.int64())],
            names=["query_id", "rank", "vec_id", "score"])

    block, asked, best = None, [], []
    ids, queries = np.zeros(0, np.int64), np.zeros((0, 0))
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_tree = np.asarray(pc.is_valid(batch["tree"]))
        for i in range(batch.num_rows):
            if blocks[i] != block:
                if best:
                    yield result()
                block, asked, best = blocks[i], [], []
            if not is_tree[i]:
                asked.append(batch.slice(i, 1))
                continue
            if asked:
                ids, queries = whole_vectors(
                    pa.Table.from_batches(asked).combine_chunks().to_batches()[0], scale)
                asked, best = [], [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
            if best:
                best = search_tree(ids, queries, pickle.loads(batch["tree"][i].as_py()), k, best)
    if best:
        yield result()


def top_matches(vectors: DataFrame, is_query: Column, k: int, id_column: str,
                vector_column: str, scale: int = SCALE) -> DataFrame:
    """The k rows with the highest inner product for every query row: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Components are floor(scale * x), so scores are whole numbers and exact. Rows whose id or
    vector is null, or whose vector holds a null or non-finite value, take no part. A row is never a
    match of a query with its own id. Shorter vectors, empty ones too, count as 0 in the components
    they lack. If there are fewer than k other rows, all are returned; an empty table gives no
    rows. Copies of a query row are answered once.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    asking = rows.filter("asks").select("id", "vector").distinct()
    blocks = max(1, -(-asking.count() // QUERIES_PER_BLOCK))
    trees = rows.select("id", "vector").mapInArrow(lambda b: _plant(b, scale), "tree binary")
    meetings = trees.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast(rows.schema["vector"].dataType)
        .alias("vector"), "tree")
    questions = asking.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector",
        F.lit(None).cast("binary").alias("tree"))
    return (questions.union(meetings).repartition(blocks, "block")
            .sortWithinPartitions("block", F.col("tree").isNotNull())
            .mapInArrow(lambda b: _answer(b, k, scale),
                        "query_id long, rank int, vec_id long, score long"))


def match_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the ``embeddings`` table."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    return top_matches(table, F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")
