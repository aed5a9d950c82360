"""Importance resampling against a plain count of all runs of words. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pixelmill.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENT = "doc_id long, text string, score string, rank string, weight string"


def plain_runs(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)]


def bucket(run: str, buckets: int = 10_000) -> int:
    return zlib.crc32(run.encode()) % buckets


def made_up_texts(rng: random.Random, number: int) -> list[str]:
    words = ["".join(rng.choices("abcDEÉ9ß 漢", k=rng.randint(1, 7))) for _ in range(200)]
    return [rng.choice([" ", ", ", "--", "\n"]).join(rng.choices(words, k=rng.choice([3, 19, 20, 60])))
            for _ in range(number)]


ODD = [None, "", " .,\n", "x" * 300_000, "İ ǅ K", "one", "a\x00b\nc", "Same same SAME " * 30]


@pytest.mark.parametrize("dictionary_words", [3, 1 << 16])
def test_checksums_of_runs(monkeypatch, dictionary_words):
    monkeypatch.setattr(resampling, "DICTIONARY_WORDS", dictionary_words)
    texts = ODD + made_up_texts(random.Random(1), 40)
    halves = iter([pa.array(texts[:20], pa.string()), pa.array(texts[20:], pa.string())])
    start = 0
    for words, rows, found in resampling.run_buckets(halves, 3, 10_000):
        for i, n in enumerate(words):
            text = texts[start + i]
            assert n == len(plain_runs(text, 1))
            assert Counter(found[rows == i].tolist()) == Counter(map(bucket, plain_runs(text, 3)))
        start += len(words)
    assert start == len(texts)


def test_crc_of_joined_texts():
    rng = random.Random(2)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.choice([0, 1, 7, 70_000])))
             for _ in range(30)]
    found = resampling.joined_crcs(np.array([zlib.crc32(a) for a, _ in pairs], np.uint32),
                                   np.array([zlib.crc32(b) for _, b in pairs], np.uint32),
                                   np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_count(spark, longest):
    rng = random.Random(3)
    docs = list(enumerate(ODD + made_up_texts(rng, 150)))
    target = made_up_texts(random.Random(3), 20) + [None]
    table = spark.createDataFrame([(i, t, "own", "own", "own") for i, t in docs], DOCUMENT)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: r for r in resampling.resample(table.repartition(5), wanted, longest=longest).collect()}
    corpus = Counter(bucket(r) for _, t in docs for r in plain_runs(t, longest))
    likes = Counter(bucket(r) for t in target for r in plain_runs(t, longest))
    s, t = corpus.total(), likes.total()
    scores = {}
    for i, text in docs:
        runs = plain_runs(text, longest)
        weight = sum(math.floor(1000 * math.log(
            (likes[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(runs), weight, scores[i])
    able = [i for i, t in docs if len(plain_runs(t, 1)) >= 20]
    drawn = sorted(able, key=lambda i: (-scores[i], i))[:len(able) // 10]
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: k + 1 for k, i in enumerate(drawn)}


def test_repeated_and_missing_rows(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], DOCUMENT), target).collect() == []
    text = "word " * 25
    rows = [(1, text, "", "", "")] * 12 + [(None, text, "", "", ""), (None, None, "", "", "")]
    found = resampling.resample(spark.createDataFrame(rows, DOCUMENT), target).collect()
    assert len(found) == 14 and sum(r.rank is not None for r in found) == 1
