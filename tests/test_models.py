"""Model jobs over the supplied weights: shapes, ranges and the two batch-norm modes."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pixelmill.functions import network as nw
from pixelmill.operators.moments import frechet
from pixelmill.plans import models


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_batch_statistics_normalize_the_batch():
    rng = np.random.default_rng(9)
    x = rng.normal(3.0, 2.0, size=(64, 4, 4, 5))
    w = {"bn/gamma": np.ones(5), "bn/beta": np.zeros(5), "bn/mean": np.zeros(5),
         "bn/var": np.ones(5)}
    y = nw.batch_norm(x, w, "bn", batch_stats=True)
    assert np.allclose(y.mean(axis=(0, 1, 2)), 0, atol=1e-9)
    assert np.allclose(y.var(axis=(0, 1, 2)), 1, atol=1e-3)
    assert np.allclose(nw.batch_norm(x, w, "bn"), x / np.sqrt(1 + nw.BN_EPSILON))


def test_generated_images_match_numpy(spark):
    rows = models.generate_images(spark, _root()).orderBy("vec_id").limit(5).collect()
    weights = nw.load_weights(spark.read.parquet(f"{_root()}/model_weights.parquet"),
                              models.GENERATOR)
    lat = {r.vec_id: r.z for r in spark.read.parquet(f"{_root()}/latents.parquet").collect()}
    z = np.array([lat[r.vec_id] for r in rows], dtype=np.float32)
    want = nw.generator_forward(z, weights).reshape(len(rows), -1)
    got = np.array([r.pixels for r in rows])
    assert got.shape == (5, 3072) and np.allclose(got, want, atol=1e-6)


def test_evaluation_in_both_modes(spark):
    plain = models.evaluate_model_pair(spark, _root(), b=32).orderBy("batch_id").collect()
    stats = models.evaluate_model_pair(spark, _root(), b=32, batch_stats=True) \
        .orderBy("batch_id").collect()
    assert [(r.batch_id, r.real, r.generated) for r in plain] == \
        [(r.batch_id, r.real, r.generated) for r in stats]
    assert all(r.real == r.generated == 32 for r in plain)
    assert all(np.isfinite([r.d_loss, r.g_loss]).all() for r in plain + stats)


def _table(spark, name):
    return spark.read.parquet(f"{_root()}/{name}.parquet")


def _networks(spark):
    return [nw.load_weights(_table(spark, "model_weights"), n)
            for n in (models.GENERATOR, models.DISCRIMINATOR)]


def test_losses_of_a_batch_equal_numpy(spark):
    found = {r.batch_id: r for r in models.evaluate_model_pair(spark, _root(), b=32, seed=3).collect()}
    generator, discriminator = _networks(spark)
    images = {r.image_id: r.image.pixels for r in _table(spark, "labelled_images").where(
        "lower(trim(dataset)) = 'objects' AND lower(trim(split)) = 'train'").collect()
        if r.image and r.image.pixels and len(r.image.pixels) == 3072
        and (r.image.height, r.image.width, r.image.channels) == (32, 32, 3)
        and None not in r.image.pixels and 0 <= min(r.image.pixels) and max(r.image.pixels) <= 255}
    order = sorted(images, key=lambda i: (hashlib.md5(f"3:0:{i}".encode()).hexdigest(), i))
    assert len(found) == len(order) // 32

    def draw(slot, i):
        text = hashlib.md5(f"evaluate:3:1:{slot}:{i}".encode()).hexdigest()
        return int(text[:8], 16) / 2 ** 32 * 2 - 1

    # The second batch: its images, and as many generated from the latents drawn for it.
    real = np.array([images[i] for i in order[32:64]]).reshape(32, 32, 32, 3) / 127.5 - 1
    z = np.array([[draw(slot, i) for i in range(100)] for slot in range(32)], np.float32)
    x = nw.discriminator_forward(real, discriminator)
    y = nw.discriminator_forward(nw.generator_forward(z, generator), discriminator)
    assert found[1].d_loss == pytest.approx(
        np.log1p(np.exp(-x)).mean() + np.log1p(np.exp(y)).mean(), abs=1e-4)
    assert found[1].g_loss == pytest.approx(np.log1p(np.exp(-y)).mean(), abs=1e-4)


def test_analogy_sheet_equals_numpy(spark):
    row = models.latent_analogy(spark, _root()).orderBy("recipe").first()
    vectors = {r.vec_id: np.array(r.z) for r in _table(spark, "latents").where("size(z) = 100").collect()}
    members, result = _table(spark, "concept_members").distinct().collect(), np.zeros(100)
    for part in _table(spark, "recipes").where(F.col("recipe") == row.recipe).collect():
        result += part.weight * np.mean([vectors[m.vec_id] for m in members
                                         if m.concept == part.concept and m.vec_id in vectors], axis=0)
    noise = {r.variant: np.array(r.delta) for r in _table(spark, "noise_vectors").collect()}
    z = np.array([result + noise.get(variant, 0) for variant in range(9)], np.float32)
    images = nw.generator_forward(z, _networks(spark)[0]).reshape(3, 3, 32, 32, 3)
    sheet = np.floor((images + 1) * 127.5).transpose(0, 2, 1, 3, 4)
    found = np.array(row.pixels).reshape(3, 32, 3, 32, 3)
    assert (row.images, row.height, row.width) == (9, 96, 96)
    # A value that lies on a whole number may round to either side.
    assert np.abs(found - sheet).max() <= 1 and (found == sheet).mean() > 0.999


def test_distance_of_generated_images(spark):
    row = models.frechet_distance(spark, _root()).first()
    generator, discriminator = _networks(spark)
    usable = [r.z for r in _table(spark, "latents").collect()
              if r.z and len(r.z) == 100 and None not in r.z and np.isfinite(r.z).all()]
    fakes = nw.discriminator_features(
        nw.generator_forward(np.array(usable, np.float32), generator), discriminator)
    assert row.generated == len(fakes) and row.real > 0
    cov = np.cov(fakes.reshape(len(fakes), -1).T)
    # The distance of the generated images from themselves is far below that from real ones.
    assert 0 <= frechet(np.zeros(len(cov)), cov, np.zeros(len(cov)), cov) < row.distance / 100


def test_weight_checks(spark):
    rows = {r.network: r for r in models.validate_weights(spark, _root()).collect()}
    assert set(rows) == {models.GENERATOR, models.DISCRIMINATOR}
    assert all(r.ok and r.bad_tensors == 0 for r in rows.values())


def test_feature_probe_both_classifiers(spark):
    for classifier in ("svm", "logistic"):
        row = models.discriminator_feature_probe(spark, _root(), classifier=classifier,
                                                 max_iter=5).first()
        assert row.train_rows > 0 and row.test_rows > 0 and 0.0 <= row.accuracy <= 1.0


def test_weights_over_the_size_limit_are_refused(spark, monkeypatch):
    monkeypatch.setattr(nw, "MAX_MODEL_VALUES", 10)
    with pytest.raises(ValueError, match="above 10"):
        nw.load_weights(spark.read.parquet(f"{_root()}/model_weights.parquet"), models.GENERATOR)
