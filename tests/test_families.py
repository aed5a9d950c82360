"""Families of look-alike images, the folds made of them, and classes that contradict each other."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from pixelmill.plans import labelled

SCHEMA = ("image_id long, dataset string, split string, label array<int>, "
          "image struct<height:int,width:int,channels:int,pixels:array<int>>")


def drawn(bits):
    """A one-channel image whose bright pixels are the given bits, which hold a one and a zero."""
    return 8, len(bits) // 8, 1, [200 * b for b in bits]


def plain_families(strings):
    """The lowest id of each chain of close strings, by comparing all pairs."""
    family = {i: i for i in strings}
    changed = True
    while changed:
        changed = False
        for i, (group, a) in strings.items():
            for j, (other, b) in strings.items():
                if (group == other and len(a) == len(b) and family[j] < family[i]
                        and sum(x != y for x, y in zip(a, b, strict=True)) <= 2):
                    family[i], changed = family[j], True
    return family


@pytest.fixture()
def collection(spark, scratch):
    """A made-up collection: chains of pictures that change one or two pixels at a time."""
    rng = random.Random(5)
    strings, bits = {}, []
    for i in range(150):
        if i % 9 == 0:
            bits = [0, 1] + [rng.randint(0, 1) for _ in range(62)]
        elif i % 3:
            bits = list(bits)
            for at in rng.sample(range(2, 64), rng.randint(1, 2)):
                bits[at] ^= 1
        strings[1000 - i] = (rng.choice(["objects", "digits"]), bits)
    rows = [(i, f" {group.upper()}" if i % 2 else group, "train", [i % 2], drawn(bits))
            for i, (group, bits) in strings.items()]
    odd = [(2000, "objects", "train", [1, 2], drawn(bits)), (2001, "objects", "train", None, drawn(bits)),
           (2002, None, None, [3], drawn(bits)), (2003, "objects", "train", [1], None), rows[0], rows[0]]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{scratch}/labelled_images.parquet")
    return scratch, strings | {2002: (None, bits)}


@pytest.mark.parametrize("k", [1, 4])
def test_folds_keep_families_whole_and_sizes_close(spark, collection, k):
    folder, strings = collection
    found = labelled.leak_free_folds(spark, folder, k).collect()
    assert {r.image_id: r.family for r in found} == plain_families(strings)
    assert len(found) == len(strings)
    assert {r.image_id: r.dataset for r in found} == {i: group for i, (group, _) in strings.items()}
    folds, sizes, largest = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for r in found:
        folds[r.family].add(r.fold)
        sizes[r.dataset][r.fold] += 1
        largest[r.dataset][r.family] += 1
    assert all(len(f) == 1 for f in folds.values())
    for dataset, counts in sizes.items():
        assert set(counts) <= set(range(k))
        held = [counts[f] for f in range(k)]
        assert max(held) - min(held) <= max(largest[dataset].values())
    assert sorted(found) == sorted(labelled.leak_free_folds(spark, folder, k).collect())


def test_conflicts_name_every_class_of_a_picture(spark, collection):
    folder, strings = collection
    looks = defaultdict(set)
    for i, (group, bits) in strings.items():
        looks[group, tuple(bits)].add(i)
    expected = {min(ids): (group, len(ids), [0, 1]) for (group, _), ids in looks.items()
                if len({i % 2 for i in ids}) == 2}
    found = labelled.label_conflicts(spark, folder).collect()
    assert {r.first_id: (r.dataset, r.images, r.labels) for r in found} == expected
    assert expected


def test_empty_collection(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "labelled_images.parquet"))
    assert labelled.leak_free_folds(spark, scratch).count() == 0
    assert labelled.label_conflicts(spark, scratch).count() == 0
