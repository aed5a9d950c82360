"""Almost look-alike images against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from helpers import IMAGE_SCHEMA, scene_rows
from pixelmill.operators import dedup


def drawn_image(bits):
    """A one-channel image whose bright pixels are the given bits, which hold a one and a zero."""
    return 8, len(bits) // 8, 1, [200 * b for b in bits]


def near_pairs(strings, most):
    first = {}
    for i, bits in sorted(strings.items()):
        first.setdefault(tuple(bits), i)
    pairs = {}
    for (a, i), (b, j) in combinations(first.items(), 2):
        distance = sum(x != y for x, y in zip(a, b, strict=False))
        if len(a) == len(b) and distance <= most:
            pairs[min(i, j), max(i, j)] = distance
    return pairs


@pytest.mark.parametrize("most", [1, 2, 4])
def test_equals_all_pairs_where_most_images_share_their_pieces(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "FEW", 4)
    rng = random.Random(most)
    # A family in which every image differs from one picture in a few places, beside unlike ones.
    picture = [rng.randint(0, 1) for _ in range(120)]
    strings = {}
    for i in range(120):
        bits = list(picture) if i % 4 else [rng.randint(0, 1) for _ in range(rng.choice([120, 16]))]
        for at in rng.sample(range(len(bits)), rng.randint(0, 3)):
            bits[at] ^= 1
        bits[:2] = 0, 1
        strings[i] = bits
    rows = scene_rows([(i, "a", "train", drawn_image(b)) for i, b in strings.items()]
                      + [(900, "a", "train", None), (5, "a", "train", drawn_image(strings[5]))])
    found = dedup.near_duplicates(spark.createDataFrame(rows, IMAGE_SCHEMA), most).collect()
    expected = near_pairs(strings, most)
    assert {(r.first_id, r.second_id): r.distance for r in found} == expected
    assert len(found) == len(expected) > 20


def test_empty_table(spark):
    assert dedup.near_duplicates(spark.createDataFrame([], IMAGE_SCHEMA)).collect() == []
