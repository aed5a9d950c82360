"""Finds passages that repeat across documents, also with small changes.

Each document gives seeds: hashes of six-word runs, the lowest of every window of neighbours. A
seed that stands elsewhere links its place to the first place in the corpus that has it. Where
neighbouring seeds lead to different documents, runs of three seeds are linked in the same way, so
that a passage put together from older parts is found too. The links
between two documents are chained in order, with a cost for gaps, and each chain is aligned with
the texts to find where the passage begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package
from ..sources.tables import table_path
from .batches import column_array, shingles, text_slices, word_hashes

SEED_WORDS = 6
WINDOW = 12
MIN_WORDS = 50
# Cost of each word that a chain skips in either document, against 1 for each word it matches.
GAP_COST = 0.25
# Words that a chain must cover: the texts may add up to a window of words on either side.
LEAST_CHAINED = MIN_WORDS - 2 * (WINDOW + SEED_WORDS)
# Part of a passage's words that must be equal.
MIN_MATCHED = 0.8

LINK_COLUMNS = "source long, doc long, x array<int>, y array<int>, n array<int>"


def choose_seeds(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the runs that are the lowest of some ``WINDOW`` neighbours in their row, or the
    lowest of a row that has fewer."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lowest = np.zeros(n, bool)
    row_of = np.searchsorted(starts, np.arange(n), side="right") - 1
    lowest[hashes == np.minimum.reduceat(hashes, starts)[row_of]] = True
    if n >= WINDOW:
        views = np.lib.stride_tricks.sliding_window_view
        inside = rows[:n - WINDOW + 1] == rows[WINDOW - 1:]
        window_low = np.where(inside, views(hashes, WINDOW).min(axis=1), np.uint64(0))
        padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), window_low,
                                 np.zeros(WINDOW - 1, np.uint64)])
        lowest |= views(padded, WINDOW).max(axis=1) == hashes
    return np.flatnonzero(lowest)


def seed_table(texts: DataFrame) -> DataFrame:
    """``seed``, ``doc`` and ``at`` (the number of the run's first word) of every seed."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            rows, hashes = word_hashes(column_array(table, "text"))
            starts, runs = shingles(rows, hashes, SEED_WORDS)
            chosen = choose_seeds(rows[starts], runs)
            row = rows[starts[chosen]]
            yield pa.RecordBatch.from_arrays([
                pa.array(runs[chosen].view(np.int64)), table["id"].combine_chunks().take(
                    pa.array(row)).cast(pa.int64()) if len(row) else pa.array([], pa.int64()),
                pa.array(starts[chosen] - np.searchsorted(rows, row), pa.int32())],
                names=["seed", "doc", "at"])

    return texts.mapInArrow(seeds, "seed long, doc long, at int")


class Fenwick:
    """Highest value among all entries up to a place, with the entry that has it."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: float, entry: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, entry))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain_blocks(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[list[int]]:
    """Chains of matched blocks that come in the same order in both documents, best first.

    Block i covers ``n[i]`` words from ``x[i]`` in one document and from ``y[i]`` in the other. A
    chain scores its matched words less the gaps; it starts anew where a gap costs more than all
    before it is worth.
    """
    by_end = np.argsort(x + n, kind="stable")
    ends = np.unique(y + n)
    tree, waiting = Fenwick(len(ends)), 0
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    for i in np.argsort(x, kind="stable"):
        while waiting < len(x) and x[by_end[waiting]] + n[by_end[waiting]] <= x[i]:
            j = by_end[waiting]
            tree.put(int(np.searchsorted(ends, y[j] + n[j])),
                     score[j] + GAP_COST * (x[j] + y[j] + 2 * n[j]), int(j))
            waiting += 1
        value, j = tree.up_to(int(np.searchsorted(ends, y[i], side="right")))
        value -= GAP_COST * (x[i] + y[i])
        score[i] = n[i] + max(value, 0)
        before[i] = j if value > 0 else -1
    used, chains = np.zeros(len(x), bool), []
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(int(i))
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the links of each pair of documents. Rows come sorted by pair and place; a pair's
    rows may lie in several batches."""
    held = None
    for batch in batches:
        table = np.stack([batch[c].to_numpy() for c in ("doc", "source", "at", "source_at")])
        held = table if held is None else np.concatenate([held, table], axis=1)
        last = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield from _chains_of(held[:, :cut])
            held = held[:, cut:]
    if held is not None and held.shape[1]:
        yield from _chains_of(held)


def _chains_of(links: np.ndarray) -> Iterator[pa.RecordBatch]:
    doc, source, x, y = links
    # Links on one diagonal that overlap or nearly touch form a block of equal words.
    new = np.ones(len(x), bool)
    new[1:] = ((np.diff(doc) != 0) | (np.diff(source) != 0) | (np.diff(x - y) != 0)
               | (np.diff(x) > SEED_WORDS))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(x)) - 1
    length = x[last] - x[first] + SEED_WORDS
    pair = np.flatnonzero(np.diff(doc[first], prepend=doc[0] - 1)
                          | np.diff(source[first], prepend=source[0] - 1))
    out: list[tuple] = []
    for a, b in zip(pair, np.append(pair[1:], len(first)), strict=True):
        bx, by, bn = x[first[a:b]], y[first[a:b]], length[a:b]
        for i, chain in enumerate(chain_blocks(bx, by, bn) if b - a > 1 else [[0]]):
            # Where one word repeats over and over, all its seeds lead to one place: the chain is
            # short, but the alignment will follow the words from there.
            covered = bn.sum() if i == 0 else bx[chain[-1]] + bn[chain[-1]] - bx[chain[0]]
            if covered >= LEAST_CHAINED:
                out.append((int(source[first[a]]), int(doc[first[a]]), bx[chain].tolist(),
                            by[chain].tolist(), bn[chain].tolist()))
    if out:
        columns = list(zip(*out, strict=True))
        numbers = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             *(pa.array(c, numbers) for c in columns[2:])], names=["source", "doc", "x", "y", "n"])


def align_chain(left: np.ndarray, right: np.ndarray, x: list[int], y: list[int], n: list[int]
                ) -> tuple[int, int, int, int, int]:
    """Extend every block of a chain over the equal words around it.

    Returns where the passage starts and ends in ``left`` and in ``right``, and its equal words.
    """
    matched, low_x, low_y = 0, 0, 0
    begin = (0, 0)
    for i, (at, to, size) in enumerate(zip(x, y, n, strict=True)):
        if i and at < low_x:
            # An earlier block was extended over this one.
            skip = min(low_x - at, size)
            at, to, size = at + skip, to + skip, size - skip
        room = max(0, min(at - low_x, to - low_y))
        differ = np.flatnonzero(left[at - room:at] != right[to - room:to])
        back = room - (differ[-1] + 1 if len(differ) else 0)
        end_x, end_y = at + size, to + size
        room = min(len(left) - end_x, len(right) - end_y)
        if i + 1 < len(x):
            room = max(0, min(room, y[i + 1] - end_y))
        differ = np.flatnonzero(left[end_x:end_x + room] != right[end_y:end_y + room])
        ahead = differ[0] if len(differ) else room
        if i == 0:
            begin = (at - back, to - back)
        matched += back + size + ahead
        low_x, low_y = end_x + ahead, end_y + ahead
    return begin[0], low_x, begin[1], low_y, matched


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in text_slices(batches, "left", 2 << 20):
        sides = []
        for name in ("left", "right"):
            rows, hashes = word_hashes(column_array(table, name))
            sides.append(np.split(hashes, np.searchsorted(rows, np.arange(1, table.num_rows))))
        found = [align_chain(*row) for row in zip(
            *sides, *(table[c].to_pylist() for c in ("x", "y", "n")), strict=True)]
        start, end, source_start, source_end, matched = np.array(found, np.int64).T
        keep = (end - start >= MIN_WORDS) & (matched >= MIN_MATCHED * (end - start))
        yield from pa.Table.from_arrays(
            [table["doc"], *(pa.array(c, pa.int32()) for c in (start, end)), table["source"],
             *(pa.array(c, pa.int32()) for c in (source_start, source_end, matched))],
            names=["doc", "start", "end", "source", "source_start", "source_end", "matched"]
        ).filter(pa.array(keep)).to_batches()


def run_links(shared: DataFrame) -> DataFrame:
    """Link runs of three neighbouring seeds that lead to different documents to the first place in
    the corpus that has the run. ``shared`` has the repeated seeds with the ``source`` of each."""
    order = Window.partitionBy("doc").orderBy("at")
    runs = shared.select("doc", F.struct("seed", "source", "at").alias("a"), *[
        F.lead(F.struct("seed", "source", "at"), i).over(order).alias(name)
        for i, name in ((1, "b"), (2, "c"))]).filter(
        (F.col("c.at") - F.col("a.at") <= 2 * WINDOW)
        & ((F.col("a.source") != F.col("b.source")) | (F.col("b.source") != F.col("c.source")))
    ).select("doc", F.xxhash64("a.seed", "b.seed", "c.seed").alias("run"),
             F.array("a.at", "b.at", "c.at").alias("places"))
    firsts = runs.groupBy("run").agg(
        F.min(F.struct("doc", "places")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return runs.join(firsts, "run").filter(F.struct("doc", "places") != F.col("first")).select(
        "doc", F.col("first.doc").alias("source"), F.inline(F.zip_with(
            "places", "first.places", lambda x, y: F.struct(x.alias("at"), y.alias("source_at")))))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                      ) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier place in the corpus.

    One row per passage: ``doc``, ``start`` and ``end`` (word numbers, the end not included), the
    ``source`` document with the lowest id that has it, ``source_start``, ``source_end``, and how
    many words are ``matched``; at least four in five are. Case and white space do not matter. A
    passage may repeat within one document. Null, empty and short texts have none, rows without an
    id take no part, and rows that share an id are compared with other documents only.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    seeds = seed_table(texts)
    firsts = seeds.groupBy("seed").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = seeds.join(firsts, "seed").select(
        "seed", "doc", "at", F.col("first.doc").alias("source"),
        F.col("first.at").alias("source_at")).checkpoint()
    links = shared.filter((F.col("doc") != F.col("source")) | (F.col("at") != F.col("source_at"))).select(
        "doc", "source", "at", "source_at").union(run_links(shared).select(
            "doc", "source", "at", "source_at")).withColumns(
        {name: F.col(name).cast("long") for name in ("at", "source_at")})
    chains = links.repartition("doc").sortWithinPartitions("doc", "source", "at", "source_at")
    chains = chains.mapInArrow(_chain_links, LINK_COLUMNS).checkpoint()
    once = texts.dropDuplicates(["id"])
    return chains.join(once.select(F.col("id").alias("doc"), F.col("text").alias("left")), "doc").join(
        once.select(F.col("id").alias("source"), F.col("text").alias("right")), "source").mapInArrow(
        _align, "doc long, start int, end int, source long, source_start int, source_end int, "
                "matched int")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given spans; what stands between other words stays."""
    places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    kept, done = [], 0
    for start, end in sorted(spans):
        if end <= done:
            continue
        begin = places[max(start, done)][0]
        kept.append(text[places[done][0] if done < len(places) and done else 0:begin])
        done = end
    if done < len(places):
        kept.append(text[places[done][0]:])
    return "".join(kept).strip()


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                              ) -> DataFrame:
    """The documents without the passages that repeat an earlier place; see ``repeated_passages``.
    All rows and other columns stay."""
    spans = repeated_passages(docs, id_column, text_column).groupBy(
        F.col("doc").alias("__doc")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda text, found: text if found is None else cut_words(
            text, [(s["start"], s["end"]) for s in found]))

    return docs.join(spans, F.col(id_column) == F.col("__doc"), "left").withColumn(
        text_column, F.when(F.col("__spans").isNull(), F.col(text_column)).otherwise(
            cut(text_column, "__spans"))).select(docs.columns)


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The repeated passages of the ``documents`` table."""
    return repeated_passages(spark.read.parquet(table_path(root, "documents"))).select(
        F.col("doc").alias("doc_id"), "start", "end", F.col("source").alias("source_doc_id"),
        "source_start", "source_end", "matched")
