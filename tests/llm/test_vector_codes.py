"""Vector codes against a plain run of the same rounds in whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from pixelmill.llm import vector_codes

VECTOR = "vec_id long, embedding array<float>, label int, code string, id string"


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(code, error) of every id and the codebooks' checksum, one vector and entry at a time."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((squared(part, entry), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for vector in cut.values():
                groups[nearest(vector[p], book)[1]].append(vector[p])
            for k, members in groups.items():
                book[k] = tuple(sum(c) // len(members) for c in zip(*members, strict=True))
    result = {}
    for i, vector in cut.items():
        found = [nearest(part, book) for part, book in zip(vector, books, strict=True)]
        result[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (300, 16)).astype(np.float32)
    vectors[40:60] = vectors[40]  # repeated vectors tie
    vectors[60:70] = np.round(vectors[60:70], 1)
    good = [(int(i) * 3, v.tolist()) for i, v in enumerate(vectors)]
    labels = {i: None if i % 5 == 0 else i % 3 for i, _ in good}
    bad = [None, [None] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")]]
    rows = [(i, v, labels[i], "own", "own") for i, v in good]
    rows += [(-k - 1, v, 0, "own", "own") for k, v in enumerate(bad)]
    found = vector_codes.compress_vectors(
        spark.createDataFrame(rows, VECTOR).repartition(7)).collect()
    expected, digest = plain_codes(good)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}
    totals = defaultdict(int)
    for i, (_, error) in expected.items():
        totals[labels[i]] += error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)


def test_bounds_spare_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-4000, 4000, (16, 4, 2))
    vectors = centres[rng.integers(0, 16, 500)] + rng.integers(-50, 50, (500, 4, 2))
    books = vector_codes.Codebooks.start(centres.reshape(16, 8), 4, 4)
    choice, squares, computed = books.assign(
        vectors, books.to_pivots(vectors).astype(np.float32).astype(np.float64))
    every = ((vectors[:, :, None] - books.entries[None]) ** 2).sum(axis=-1)
    assert (choice == every.argmin(axis=2)).all() and (squares == every.min(axis=2)).all()
    assert computed < every.size / 4


def test_odd_tables(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTOR)).collect() == []
    rows = [(1, [], None, "", ""), (2, [0.5], None, "", ""), (2, [0.5], 1, "", ""),
            (None, [1e30, -1e30, 0.0], 1, "", "")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTOR)).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "2", "2", "None"]
    assert all(r.error >= 0 and len(r.code) == 16 for r in found)
