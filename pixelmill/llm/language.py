"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read each window of a text, one forwards and one backwards. A shared
output layer gives every byte position a probability for each language, and a document's
probabilities are the mean over all its positions. The network is trained in NumPy by
backpropagation through time on a bounded sample of labelled windows, then broadcast: its size
depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .batches import column_array, text_slices

UNKNOWN = "und"
HIDDEN = 8
# Bytes that are read as one sequence; the recurrent state starts anew in each window.
WINDOW = 64

# The training sample holds about this many windows of each language.
WINDOWS_PER_LANGUAGE = 1500
EPOCHS = 8
BATCH = 64
SEED = 11


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: bounded like tanh, at a fraction of its cost."""
    return np.divide(x, np.abs(x) + np.float32(1), out=x)


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of the squashing function, from its value."""
    return (1 - np.abs(y)) ** 2


@dataclass
class ByteNetwork:
    """Weights of the network. Each direction has ``inputs`` (3 gates x 256 bytes), ``state``
    (3 gates x hidden) and ``bias``; the gates are update, reset and candidate. Sequences lie
    side by side in the last axis of every array."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> ByteNetwork:
        weights = {}
        for way in ("forward", "backward"):
            weights[f"{way}_inputs"] = rng.normal(0, 0.5, (3 * hidden, 256))
            weights[f"{way}_state"] = rng.normal(0, hidden ** -0.5, (3 * hidden, hidden))
            weights[f"{way}_bias"] = np.zeros((3 * hidden, 1))
        weights["output"] = rng.normal(0, 0.3, (len(languages), 2 * hidden))
        weights["output_bias"] = np.zeros((len(languages), 1))
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, way: str, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte: (time, hidden, sequences) for ``steps`` in reading order."""
        table = self.weights[f"{way}_inputs"] + self.weights[f"{way}_bias"]
        recurrent = self.weights[f"{way}_state"]
        hidden = recurrent.shape[1]
        state = np.zeros((hidden, steps.shape[1]), np.float32)
        states = np.empty((len(steps), *state.shape), np.float32)
        for t, byte in enumerate(steps):
            given = table.take(byte, axis=1)
            gates = recurrent[:2 * hidden] @ state
            gates += given[:2 * hidden]
            gates = _squash(gates)
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            update, reset = gates[:hidden], gates[hidden:]
            new = recurrent[2 * hidden:] @ (reset * state)
            new += given[2 * hidden:]
            new = _squash(new)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = np.add(state, update * (new - state), out=states[t])
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = self.weights["output"] @ states + self.weights["output_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def positions(self, steps: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Language probabilities of every byte: (time, languages, sequences)."""
        keep = {} if keep is None else keep
        states = np.concatenate([
            self._read("forward", steps, keep.get("forward")),
            self._read("backward", steps[::-1], keep.get("backward"))[::-1]], axis=1)
        if keep:
            keep["states"] = states
        return self._probabilities(states)

    def gradients(self, steps: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        kept: dict = {"forward": [], "backward": []}
        error = self.positions(steps, kept)
        error[:, labels, np.arange(steps.shape[1])] -= 1
        error /= steps.size
        out = {"output": np.einsum("tkn,thn->kh", error, kept["states"]),
               "output_bias": error.sum(axis=(0, 2))[:, None]}
        back = self.weights["output"].T @ error
        hidden = back.shape[1] // 2
        for way, above, order in (("forward", back[:, :hidden], steps),
                                  ("backward", back[::-1, hidden:], steps[::-1])):
            recurrent = self.weights[f"{way}_state"]
            into_inputs = np.zeros((256, 3 * hidden), np.float32)
            into_state = np.zeros_like(recurrent)
            flow = np.zeros_like(above[0])
            for t in range(len(order) - 1, -1, -1):
                before, update, reset, new = kept[way][t]
                flow = flow + above[t]
                d_new = flow * update * _slope(new)
                d_update = flow * (new - before) * 0.5 * _slope(2 * update - 1)
                through = recurrent[2 * hidden:].T @ d_new
                d_reset = through * before * 0.5 * _slope(2 * reset - 1)
                d_gates = np.concatenate([d_update, d_reset])
                np.add.at(into_inputs, order[t], np.concatenate([d_gates, d_new]).T)
                into_state[:2 * hidden] += d_gates @ before.T
                into_state[2 * hidden:] += d_new @ (reset * before).T
                flow = (flow * (1 - update) + through * reset
                        + recurrent[:2 * hidden].T @ d_gates)
            out[f"{way}_inputs"], out[f"{way}_state"] = into_inputs.T, into_state
            out[f"{way}_bias"] = into_inputs.sum(axis=0)[:, None]
        return out


def train_network(windows: list[bytes], labels: list[str], hidden: int = HIDDEN,
                  epochs: int = EPOCHS, seed: int = SEED) -> ByteNetwork:
    """Fit a network to labelled windows of text with the Adam rule. Short windows are repeated
    up to the window length."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = ByteNetwork.start(languages, hidden, rng)
    data = np.stack([np.resize(np.frombuffer(w, np.uint8), WINDOW) for w in windows])
    target = np.searchsorted(languages, labels)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    # Small samples get more passes, so that every fit takes a similar number of steps.
    steps = epochs * max(1, -(-6000 // len(data))) * -(-len(data) // BATCH)
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(data), BATCH)
        found = network.gradients(data[chosen].T, target[chosen])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for name, gradient in found.items():
            gradient = np.clip(gradient, -1, 1)
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient ** 2
            network.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


def training_windows(labelled: DataFrame, text: str, language: str, key: str,
                     per_language: int = WINDOWS_PER_LANGUAGE) -> list[tuple[bytes, str]]:
    """About ``per_language`` windows of each language, picked by a hash of the row's key.

    Rows are counted first, so that every language gets its own sampling rate and only the chosen
    rows' texts are read. One window of bytes is taken from each row, at a place set by the hash.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return []
    rates = F.create_map(*[F.lit(x) for name, n in counts.items()
                           for x in (name, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("place")),
                   F.greatest(F.octet_length(text) - WINDOW, F.lit(1)))
    window = F.substring(F.encode(text, "UTF-8"), place.cast("int") + 1, F.lit(WINDOW))
    rows = labelled.filter(draw < rates[F.col(language)]).select(
        window.alias("window"), F.col(language).alias("language")).collect()
    return [(bytes(r["window"]), r["language"]) for r in rows]


def label_texts(texts: DataFrame, network: ByteNetwork | None, text_column: str = "text"
                ) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's pooled probability, to every row.

    Every byte of every text is labelled, in windows that are read side by side. A text that is
    null or has no letter gets ``und`` and score 0; so does every text if nothing was learned.
    """
    spark = texts.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(network)
    names = [n for n in texts.columns if n != text_column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema
                          if f.name != text_column), "lang_pred string", "score double"])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, text_column):
            column = pc.fill_null(column_array(table, text_column), "")
            language, score = label_documents(column, model.value)
            out = table.select(names)
            out = out.append_column("lang_pred", pa.array(language, pa.string()))
            yield from out.append_column("score", pa.array(score, pa.float64())).to_batches()

    return texts.mapInArrow(label, schema)


def label_documents(column: pa.Array, network: ByteNetwork | None) -> tuple[list, np.ndarray]:
    """Pooled language and probability of every text of an array without nulls."""
    lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
    if network is None:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    lengths = np.asarray(pc.binary_length(column), dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    pooled = np.zeros((len(column), len(network.languages)))
    # Windows of one text are equally long but for rounding, so that none is much shorter.
    parts = np.maximum(-(-lengths // WINDOW), 1)
    owner = np.repeat(np.arange(len(column)), parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = lengths[owner] * place // parts[owner]
    size = lengths[owner] * (place + 1) // parts[owner] - begin
    begin += offsets[owner]
    # Windows of the same length form one block, so nothing is padded.
    order = np.argsort(size, kind="stable")
    ends = np.flatnonzero(np.diff(size[order], append=-1)) + 1
    for first, last in zip([0, *ends[:-1]], ends, strict=True):
        length = size[order[first]]
        for at in range(first, last if length else first, 4096):
            block = order[at:min(at + 4096, last)]
            steps = data[begin[block] + np.arange(length)[:, None]]
            found = network.positions(steps).sum(axis=0)
            for k, share in enumerate(found):
                pooled[:, k] += np.bincount(owner[block], share, len(column))
    pooled /= np.maximum(lengths, 1)[:, None]
    best = pooled.argmax(axis=1)
    score = np.where(lettered, np.clip(pooled[np.arange(len(best)), best], 0, 1), 0.0)
    return [network.languages[k] if known else UNKNOWN
            for k, known in zip(best, lettered, strict=True)], score


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold; rows without a key belong to none."""
    remainder = F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))
    return F.coalesce(remainder == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, set by a checksum of the
    id, is never learned from; ``held_out`` marks it. Rows without an id are never learned from."""
    learnable = docs.filter(~held_out("doc_id", 5, 0) & F.col("doc_id").isNotNull()
                            & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = training_windows(learnable, "text", "lang", "doc_id")
    network = train_network([w for w, _ in sample], [x for _, x in sample]) if sample else None
    marked = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text")
    return label_texts(marked, network)


def identify_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document of the ``documents`` table."""
    return identify_languages(spark.read.parquet(table_path(root, "documents")))
