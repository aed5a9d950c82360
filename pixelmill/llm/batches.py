"""Arrow helpers of the text operators: bounded slices, words as dictionary codes, hashes.

Every function that runs inside a Spark task works on slices of a few megabytes of text, so a
worker's memory does not depend on how many rows a partition has. One row is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20

# Constants of the 64-bit finalizer of MurmurHash3.
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                size: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Regroup incoming batches into tables of about ``size`` bytes of ``column`` each."""
    held, held_bytes = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = (held_bytes + np.cumsum(lengths)) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            held.append(batch.slice(start, end - start))
            held_bytes += int(lengths[start:end].sum())
            if held_bytes >= size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def column_array(table: pa.Table, name: str) -> pa.Array:
    """One column of a combined table as a single array."""
    chunks = table[name].chunks
    return chunks[0] if len(chunks) == 1 else pa.concat_arrays(chunks) if chunks else pa.array(
        [], table[name].type)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string: random values of its bytes, weighted by position."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:][:len(strings) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    powers = mix(np.arange(1, (lengths.max() if len(lengths) else 0) + 2, dtype=np.uint64))
    byte_values = mix(np.arange(1000, 1256, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(byte_values[data] * (powers[place] | np.uint64(1)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + lengths.astype(np.uint64))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between white space: row number of each word, its code, and the distinct words."""
    flat = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[\t\n\x0b\x0c\r]", " ")
    lists = pc.split_pattern(flat, " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists)))
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        rows, codes = rows[keep], codes[keep]
    return rows, codes, coded.dictionary


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every word, in lower case."""
    rows, codes, distinct = words(texts)
    return rows, string_hashes(pc.utf8_lower(distinct))[codes]


def shingles(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` words within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += mix(hashes[i:i + n] + np.uint64(i * 0x9E3779B97F4A7C15 % 2**64))
    starts = np.flatnonzero(rows[:n] == rows[size - 1:])
    return starts, mix(total[starts])
