"""Samples SentencePiece segmentations, and decodes them without loss.

Every text has many segmentations into vocabulary pieces. They form a lattice, and one of them is
drawn with the probability that the pieces' weights give it: forward filtering adds up the weight
of all ways to reach each byte of a word, backward sampling then walks from the word's end to its
start. Draws depend on the row's key alone, so a lost task or another partitioning gives the same
pieces. Lattices are built once for each distinct word of a slice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .batches import column_array, mix, text_slices

# SentencePiece writes a space as this character.
SPACE = "▁"
# Weight of a byte piece, which only spells characters that the vocabulary lacks.
BYTE_LOG_WEIGHT = -12.0
_FILTER_BITS = 22

_VOCABULARIES: dict[int, PieceVocabulary] = {}


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


class PieceVocabulary:
    """The pieces of a model, found by hashes of their bytes."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        plain, scores = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
                self.byte_ids[self.bytes_of[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                # A piece with a space inside would join two words.
                if b" " not in self.bytes_of[-1][1:]:
                    plain.append(i)
                    scores.append(model.get_score(i))
        scores = np.array(scores)
        if (scores == np.round(scores)).all():
            # Scores that count merges are ranks; frequencies fall with the rank by Zipf's law.
            rank = scores.max() - scores + 2
            scores = -np.log(rank) - np.log(np.log(len(rank) + 2))
        self.weights = np.full(len(self.bytes_of), BYTE_LOG_WEIGHT)
        self.weights[plain] = scores
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.longest = max(len(self.bytes_of[i]) for i in plain)
        self.powers = mix(np.arange(7000, 7001 + self.longest, dtype=np.uint64)) | np.uint64(1)
        hashes = np.array([sum(int(self.values[b]) * int(self.powers[k])
                               for k, b in enumerate(self.bytes_of[i])) % 2**64 for i in plain],
                          np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(self.hashes)] = True
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array([len(b) for b in self.bytes_of])

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that fit: where they start and end in ``data``, and their ids. ``ends`` has
        the end of each byte's word."""
        out = []
        at, hashes = np.arange(len(data)), np.zeros(len(data), np.uint64)
        heads = (data & 0xC0) != 0x80
        starts = np.flatnonzero(heads)
        char_end = np.append(starts[1:], len(data))[np.cumsum(heads) - 1]
        spelled = np.zeros(len(data), bool)
        at = starts
        hashes = hashes[:len(at)]
        for size in range(1, self.longest + 1):
            inside = at + size <= ends[at]
            at = at[inside]
            hashes = hashes[inside] + self.values[data[at + size - 1]] * self.powers[size - 1]
            near = np.flatnonzero(self.maybe[self._slot(hashes)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[near]
            begin = at[near[hit]]
            out.append((begin, begin + size, self.ids[place[hit]]))
            spelled[begin[char_end[begin] == begin + size]] = True
        alone = np.flatnonzero(~spelled[starts[np.cumsum(heads) - 1]])
        out.append((alone, alone + 1, self.byte_ids[data[alone]]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def vocabulary(model: bytes) -> PieceVocabulary:
    key = hash(model)
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = PieceVocabulary(model)
    return _VOCABULARIES[key]


def _filter_forward(begin: np.ndarray, end: np.ndarray, weight: np.ndarray, first: np.ndarray,
                    nodes: int) -> np.ndarray:
    """Log-weight of all ways from a word's start to each node. Edges come sorted by their end;
    ``first`` is the start node of each edge's word."""
    reach = np.zeros(nodes)
    step = end - first
    order = np.argsort(step, kind="stable")
    cuts = np.flatnonzero(np.diff(step[order], prepend=0))
    for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
        edge = order[a:b]
        value = reach[begin[edge]] + weight[edge]
        new = np.flatnonzero(np.diff(end[edge], prepend=-1))
        top = np.maximum.reduceat(value, new)
        sizes = np.diff(np.append(new, len(edge)))
        reach[end[edge[new]]] = top + np.log(np.add.reduceat(
            np.exp(value - np.repeat(top, sizes)), new))
    return reach


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: PieceVocabulary
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts in order, and the number of ids of each text."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    per_text = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    row = np.repeat(np.arange(len(texts)), per_text)
    spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
    lengths = np.asarray(pc.binary_length(spaced), dtype=np.int64)
    data = np.frombuffer(b"".join(spaced.cast(pa.binary()).to_pylist()), np.uint8)
    last = np.cumsum(lengths)
    begin, end, ids = pieces.edges(data, np.repeat(last, lengths))
    # Each word has one node more than it has bytes, so that no two words share one.
    word = np.repeat(np.arange(len(lengths)), lengths)[begin]
    begin, end, first = begin + word, end + word, (last - lengths + np.arange(len(lengths)))[word]
    order = np.argsort(end, kind="stable")
    begin, end, ids, first = begin[order], end[order], ids[order], first[order]
    reach = _filter_forward(begin, end, pieces.weights[ids], first, len(data) + len(lengths))
    share = np.exp(reach[begin] + pieces.weights[ids] - reach[end])
    # Sorted by end node, a node's number plus the running share finds a draw by one search.
    total = np.cumsum(share)
    new = np.flatnonzero(np.diff(end, prepend=-1))
    sizes = np.diff(np.append(new, len(end)))
    ladder = end + np.minimum(total - np.repeat(total[new] - share[new], sizes), 1 - 1e-9)
    ladder[new + sizes - 1] = end[new] + 1 - 1e-9

    node = (last + np.arange(len(lengths)))[codes]
    start = (last - lengths + np.arange(len(lengths)))[codes]
    place = np.arange(len(codes)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    state = mix(keys[row] + mix(place.astype(np.uint64)))
    active, drawn = np.arange(len(codes)), []
    while len(active):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        chance = (state >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 * (1 - 2e-9)
        edge = np.searchsorted(ladder, node + chance)
        drawn.append((active, ids[edge]))
        node = begin[edge]
        going = node > start[active]
        active, node, state = active[going], node[going], state[going]
    counts = np.zeros(len(codes), np.int64)
    for turn, (word, _) in enumerate(drawn):
        counts[word] = turn + 1
    stop = np.cumsum(counts)
    out = np.empty(int(counts.sum()), np.int32)
    for turn, (word, found) in enumerate(drawn):
        out[stop[word] - 1 - turn] = found
    return out, np.diff(_running(counts)[_running(per_text)])


def encode_texts(texts: DataFrame, model_path: str, key_column: str, text_column: str,
                 seed: int = 0) -> DataFrame:
    """``key`` and ``pieces``, one sampled segmentation of each text, seeded by the row's key.

    A null text gives null, an empty text no pieces. Rows with the same key and text get the same
    pieces; rows without a key share one. Characters that the vocabulary lacks are spelled in bytes.
    """
    spark = texts.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            column = column_array(table, "text")
            full = pc.fill_null(pc.greater(pc.binary_length(column), 0), False)
            ids, some = sample_pieces(column.filter(full), table["draw"].to_numpy().astype(
                np.int64).view(np.uint64)[full.to_numpy(zero_copy_only=False)], vocabulary(model.value))
            counts = np.zeros(len(column), np.int64)
            counts[full.to_numpy(zero_copy_only=False)] = some
            lists = pa.ListArray.from_arrays(pa.array(_running(counts), pa.int32()), pa.array(ids))
            lists = pc.if_else(column.is_null(), pa.scalar(None, lists.type), lists)
            yield from table.select(["key"]).append_column("pieces", lists).to_batches()

    key = F.col(key_column)
    kind = texts.schema[key_column].dataType.simpleString()
    return texts.select(key.alias("key"), F.xxhash64(key, F.lit(seed)).alias("draw"),
                        F.col(text_column).alias("text")).mapInArrow(
        encode, f"key {kind}, pieces array<int>")


def decode_texts(pieces: DataFrame, model_path: str) -> DataFrame:
    """``key`` and ``text``: the exact texts that ``encode_texts`` was given."""
    spark = pieces.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(model.value).bytes_of
        for batch in batches:
            # The first piece begins with the space that stands before every word.
            texts = [None if ids is None else b"".join([table[i] for i in ids])[1:].decode()
                     for ids in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string())],
                                             names=["key", "text"])

    kind = pieces.schema["key"].dataType.simpleString()
    return pieces.select("key", "pieces").mapInArrow(decode, f"key {kind}, text string")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One sampled segmentation of every document of the ``documents`` table, with the model
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(table_path(root, "documents")), path, "doc_id",
                        "text").withColumnRenamed("key", "doc_id")
