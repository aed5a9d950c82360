"""Suggested exemplars against a plain search, with odd vectors and several passes."""

from __future__ import annotations

import numpy as np
import pytest

from pixelmill.operators import suggestions

LATENTS, MEMBERS = "vec_id long, z array<float>", "concept string, ord int, vec_id long"


@pytest.mark.parametrize("scale", [1, 2])
def test_equals_a_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr(suggestions, "CONCEPTS_A_PASS", 2)
    rng = np.random.default_rng(3)
    z = rng.integers(-3, 4, (60, 4)).astype(float)
    z[40:50] = z[3]
    z[5] = 0
    vectors = {i: (scale * v).tolist() for i, v in enumerate(z)}
    odd = {70: None, 71: [1.0], 72: [1.0, 2.0, None, 0.0], 73: [float("inf"), 0.0, 0.0, 1.0],
           74: [float("nan"), 0.0, 0.0, 1.0]}
    lists = {"a": [1, 2, 2, 70, 999], "b": [3], "c": [5, 73], "d": [7, 8, 40], "e": [9]}
    found = suggestions.suggest_exemplars(
        spark.createDataFrame([(c, i, v) for c, ids in lists.items() for i, v in enumerate(ids)],
                              MEMBERS),
        spark.createDataFrame(list((vectors | odd).items()), LATENTS).repartition(3), 12, 4).collect()
    expected = {}
    for concept in "abde":
        mean = np.mean([z[i] for i in lists[concept] if i < 60], axis=0)
        scores = {i: round(float(v @ mean / np.linalg.norm(v) / np.linalg.norm(mean)), 9)
                  for i, v in enumerate(z) if i not in lists[concept] and v.any()}
        for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:12], 1):
            expected[concept, rank] = scores[i]
    assert {(r.concept, r.rank): round(r.similarity, 9) for r in found} == expected
    assert all(r.vec_id not in lists[r.concept] for r in found)
    # The copies of a vector come in the order of their ids.
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.concept == "b"][:10] == list(
        range(40, 50))


def test_no_concepts(spark):
    latents = spark.createDataFrame([(1, [1.0] * 4)], LATENTS)
    members = spark.createDataFrame([], MEMBERS)
    assert suggestions.suggest_exemplars(members, latents, dim=4).count() == 0
