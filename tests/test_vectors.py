"""Concept means, recipe arithmetic and jitter on small vectors built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixelmill.operators import vectors as ov


def _tables(spark):
    members = spark.createDataFrame(
        [("a", 0, 1), ("a", 1, 2), ("a", 2, 2), ("b", 0, 3), ("c", 0, 4), ("d", 0, 99),
         ("e", 0, 5)], "concept string, ord int, vec_id long")
    latents = spark.createDataFrame(
        [(1, [0.0, 3.0]), (2, [3.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 3.0]),
         (5, [float("nan"), 1.0])], "vec_id long, z array<float>")
    return members, latents


def test_centroid_counts_repeats_twice(spark):
    members, latents = _tables(spark)
    g = ov.gather(members, latents, dim=2)
    cents = {r.concept: (r.members, r.centroid) for r in ov.centroids(g).collect()}
    assert cents["a"] == (3, [2.0, 1.0])
    assert "d" not in cents and "e" not in cents
    reasons = {r.concept: r.reason for r in g.where(F.col("reason").isNotNull()).collect()}
    assert reasons == {"d": "missing", "e": "bad_vector"}


def test_recipe_arithmetic_and_unknown_concepts(spark):
    members, latents = _tables(spark)
    recipes = spark.createDataFrame(
        [("r1", "a", 1.0), ("r1", "b", -1.0), ("r1", "c", 1.0),
         ("r2", "a", 1.0), ("r2", "D", -1.0), ("r2", "c", 1.0)],
        "recipe string, concept string, weight double")
    means = ov.centroids_long(ov.gather(members, latents, dim=2))
    results = {r.recipe: r.result for r in
               ov.to_array(ov.combine(recipes, means), ["recipe"], "result").collect()}
    assert results == {"r1": [1.0, 3.0]}


def test_jitter_adds_each_delta(spark):
    results = spark.createDataFrame([("r1", [1.0, 3.0])], "recipe string, result array<double>")
    noise = spark.createDataFrame([(1, [0.25, -0.25]), (2, [0.0, 0.1])],
                                  "variant int, delta array<double>")
    got = {r.variant: r.z for r in ov.jitter(results, noise).collect()}
    assert got == {1: [1.25, 2.75], 2: [1.0, 3.1]}


def test_sampled_latents_are_reproducible_and_in_range(spark):
    a = {r.vec_id: r.z for r in ov.sample_latents(spark, 50, seed=123).collect()}
    b = {r.vec_id: r.z for r in ov.sample_latents(spark, 50, seed=123).repartition(7).collect()}
    c = ov.sample_latents(spark, 50, seed=124).orderBy("vec_id").first().z
    assert a == b and sorted(a) == list(range(50))
    assert all(len(z) == 100 and all(-1 <= v < 1 for v in z) for z in a.values())
    assert c != a[0]


def test_too_many_noise_vectors_are_refused(spark, monkeypatch):
    monkeypatch.setattr(ov, "MAX_NOISE_VARIANTS", 1)
    results = spark.createDataFrame([("r1", [1.0])], "recipe string, result array<double>")
    noise = spark.createDataFrame([(1, [0.0]), (2, [0.1])], "variant int, delta array<double>")
    with pytest.raises(ValueError, match="more than 1"):
        ov.jitter(results, noise)
