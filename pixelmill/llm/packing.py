"""Packs documents into training sequences of a fixed length with almost no padding.

Whole windows are cut from long documents first. What remains of each document is packed by
minimum bin slack: for every sequence, a subset-sum over the remaining lengths finds the choice
that comes closest to the window. Each partition packs its own documents, so nothing moves
between machines.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .batches import column_array, text_slices
from .tokens import encoder

WINDOW = 1024
END_ID = 0

# Remainders a task keeps in memory to choose from; packing continues until this few are left.
CHOICE = 512

PIECE_COLUMNS = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                 "offset long, ids binary")


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to ``room`` as
    possible without exceeding it. ``counts`` holds the available pieces by length.

    Bit s of a layer says that the lengths seen so far can sum to s. The search stops at the
    first layer that reaches ``room``; the counts are read back from the last layer to the first.
    """
    mask = (1 << (room + 1)) - 1
    reached, layers = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        before = reached
        for _ in range(min(counts[length], room // length)):
            grown = reached | (reached << length) & mask
            if grown == reached:
                break
            reached = grown
        layers.append((length, before))
        if reached >> room & 1:
            break
    left, taken = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Pieces waiting for a sequence, and the sequences filled so far in one partition.

    A piece is (document, start, ids). Filled pieces come back as (piece, sequence, offset).
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.held = 0

    def add(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), []).append(piece)
        self.held += 1

    def _take(self, length: int) -> tuple:
        stack = self.waiting[length]
        piece = stack.pop()
        if not stack:
            del self.waiting[length]
        self.held -= 1
        return piece

    def emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield piece, self.sequence, offset
            offset += len(piece[2])
        self.sequence += 1

    def fill(self) -> list[tuple]:
        """The next full window, or everything that is left if that is less than a window."""
        longest = self._take(max(self.waiting))
        room = self.window - len(longest[2])
        counts = {length: len(stack) for length, stack in self.waiting.items()}
        chosen = [longest]
        for length, n in fill_window(counts, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= length * n
        if room and self.waiting:
            # Nothing that is left fits: cut the shortest piece and keep its other part.
            doc, start, ids = self._take(min(self.waiting))
            chosen.append((doc, start, ids[:room]))
            self.add((doc, start + room, ids[room:]))
        return chosen

    def drain(self, keep: int) -> Iterator[tuple]:
        """Fill windows until at most ``keep`` pieces wait. With ``keep`` 0 the last, partly
        filled window is cut into sequences whose lengths are powers of two."""
        while self.held > keep:
            chosen = self.fill()
            total = sum(len(ids) for _, _, ids in chosen)
            if total == self.window:
                yield from self.emit(chosen)
                continue
            while chosen:
                size = 1 << (total.bit_length() - 1)
                total -= size
                part, room = [], size
                while room:
                    doc, start, ids = chosen.pop(0)
                    part.append((doc, start, ids[:room]))
                    if len(ids) > room:
                        chosen.insert(0, (doc, start + room, ids[room:]))
                    room -= len(part[-1][2])
                yield from self.emit(part)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its ids (little-endian
    unsigned 32-bit), its sequence and its offset there.

    Every document is its token ids followed by ``end_id``; each id lies in exactly one piece.
    A null or empty text is the end id alone. Rows that repeat a document, or have no id, are
    packed like any other row. An empty table gives no rows. Each partition's last sequences may be
    shorter than the window; their lengths are powers of two. Sequence ids are unique and gapless
    within a partition, and stay the same when a lost task is run again over the same files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def rows(filled: list) -> pa.RecordBatch:
        pieces, sequences, offsets = zip(*filled, strict=True)
        return pa.RecordBatch.from_arrays([
            pa.array([p[0][0] for p in pieces], pa.int64()),
            pa.array([p[1] for p in pieces], pa.int64()),
            pa.array([len(p[2]) for p in pieces], pa.int64()),
            pa.array([p[0][1] for p in pieces], pa.int64()),
            pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
            pa.array([p[2].tobytes() for p in pieces], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for table in text_slices(batches, "text"):
            ids, starts = encode(column_array(table, "text"))
            filled = []
            for doc_id, a, b in zip(table["id"].to_pylist(), starts[:-1], starts[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                doc, whole = (doc_id, len(own)), len(own) // window * window
                for start in range(0, whole, window):
                    filled += packer.emit([(doc, start, own[start:start + window])])
                if whole < len(own):
                    packer.add((doc, whole, own[whole:]))
            filled += packer.drain(CHOICE)
            if filled:
                yield rows(filled)
        if filled := list(packer.drain(0)):
            yield rows(filled)

    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text")).mapInArrow(pack, PIECE_COLUMNS)


def training_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of ``pack_documents`` with their ids, and ``ids_crc32``, a checksum of the ids.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing plan of a corpus: ``training_pieces`` without the ids themselves."""
    return training_pieces(docs, tokenizer_path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document of the ``documents`` table."""
    return packed_pieces(spark.read.parquet(table_path(root, "documents")))
