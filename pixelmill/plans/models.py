"""Jobs that apply a supplied generator and discriminator to tables, and measure them.

Weights are read from the ``model_weights`` table (see :mod:`pixelmill.functions.network`).
The networks run in Arrow batches on the executors; rows are never collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions import pixels as fi
from ..functions.losses import bce_from_logits as bce
from ..functions.names import artifact_name
from ..functions.network import (Model, discriminator_forward, generator_forward,
                                 uniform_vector)
from ..operators import batching as ob
from ..operators import images as oi
from ..operators import labels as ol
from ..operators.moments import frechet, moments
from ..operators.sheets import tile
from ..operators.vectors import sample_latents, usable
from ..session import scratch_path, spread_for_compute
from ..sources.png_folder import write_png_folder
from ..sources.tables import read_table
from . import latents as plat

# Network names in the weights table and the side of the images they make and score.
GENERATOR = "generator32"
DISCRIMINATOR = "discriminator32"
SIDE = 32


def _weights(spark, root) -> DataFrame:
    return read_table(spark, root, "model_weights")


def validate_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per network: tensors, parameter total, tensors whose size disagrees with their shape
    (or whose shape is empty or holds a value below 1, or whose values hold NaN), and ok."""
    w = _weights(spark, root)
    product = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x)
    bad = ((F.size("shape") < 1) | F.exists("shape", lambda x: x.isNull() | (x < 1))
           | (F.size("values") != product) | F.exists("values", lambda x: F.isnan(x)))
    network = F.substring_index("name", "/", 1)
    return (w.groupBy(network.alias("network"))
            .agg(F.count(F.lit(1)).alias("tensors"),
                 F.sum(F.size("values")).cast("long").alias("parameters"),
                 F.count(F.when(bad, 1)).alias("bad_tensors"))
            .withColumn("ok", F.col("bad_tensors") == 0))


def generate_images(spark: SparkSession, root: str, network: str = GENERATOR) -> DataFrame:
    """(vec_id, height, width, pixels): the generator's RGB image, values in [-1, 1], for
    every usable latent vector. The network sets the size."""
    gen = Model(spark, _weights(spark, root), network)
    lat = spread_for_compute(read_table(spark, root, "latents").where(usable("z")))
    side = F.sqrt(F.size("pixels") / 3).cast("int")
    return lat.select("vec_id", gen.generate("z").alias("pixels")).select(
        "vec_id", side.alias("height"), side.alias("width"), "pixels")


def _object_images(spark, root, split: str | None = None) -> DataFrame:
    rows = ol.dataset_rows(read_table(spark, root, "labelled_images"), "objects", split)
    return oi.valid_images(rows, channels=(3,), height=SIDE, width=SIDE)


def score_images(spark: SparkSession, root: str, network: str = DISCRIMINATOR) -> DataFrame:
    """(image_id, logit): the discriminator's logit for every valid 32x32 object image."""
    disc = Model(spark, _weights(spark, root), network)
    rows = _object_images(spark, root)
    return rows.select("image_id", disc.score(fi.normalize_values("image.pixels")).alias("logit"))


SCORED_SCHEMA = "batch_id long, slot int, is_real boolean, logit double"


def _batch_scorer(gen_handle, disc_handle, generated: bool):
    """Score one whole batch with batch-norm statistics of that batch, as training does."""
    def score_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        column = pdf["z"] if generated else pdf["pixels"]
        x = np.stack([np.asarray(v, dtype=np.float64) for v in column])
        if generated:
            images = generator_forward(x, gen_handle.value, batch_stats=True)
        else:
            images = x.reshape(len(pdf), SIDE, SIDE, 3)
        logits = discriminator_forward(images, disc_handle.value, batch_stats=True)
        return pd.DataFrame({"batch_id": pdf["batch_id"], "slot": pdf["slot"],
                             "is_real": not generated, "logit": logits})
    return score_batch


def evaluate_model_pair(spark: SparkSession, root: str, b: int = 128, seed: int = 0,
                        batch_stats: bool = False) -> DataFrame:
    """Per batch of real object training images: generate as many images from latents drawn
    for that batch, score both sides, and report (batch_id, real, generated, d_loss, g_loss).

    The latent of generated slot s of batch k is uniform in [-1, 1) from a hash of
    (seed, k, s), so the evaluation repeats exactly and needs no driver-side sampling. By
    default batch norm runs in inference mode, so each image is scored on its own; with
    ``batch_stats`` each side of each batch (at most ``b`` rows) is run together and
    normalized by its own statistics, as during training.
    """
    weights = _weights(spark, root)
    gen, disc = Model(spark, weights, GENERATOR), Model(spark, weights, DISCRIMINATOR)
    rows = _object_images(spark, root, "train")
    placed = ob.assign_batches(rows.select("image_id"), b, shuffle=True, seed=seed)
    key = F.concat_ws(":", F.col("batch_id").cast("string"), F.col("slot").cast("string"))
    real_px = rows.join(placed, "image_id").select(
        "batch_id", "slot", fi.normalize_values("image.pixels").alias("pixels"))
    fake_z = spread_for_compute(
        placed.select("batch_id", "slot", uniform_vector(seed, "evaluate", key).alias("z")))
    if batch_stats:
        real = real_px.groupBy("batch_id").applyInPandas(
            _batch_scorer(gen.handle, disc.handle, False), SCORED_SCHEMA)
        fake = fake_z.groupBy("batch_id").applyInPandas(
            _batch_scorer(gen.handle, disc.handle, True), SCORED_SCHEMA)
    else:
        real = real_px.select("batch_id", "slot", F.lit(True).alias("is_real"),
                              disc.score("pixels").alias("logit"))
        fake = fake_z.select("batch_id", "slot", F.lit(False).alias("is_real"),
                             disc.score(gen.generate("z")).alias("logit"))
    x = F.col("logit")
    real_side, fake_side = F.col("is_real"), ~F.col("is_real")
    return (real.unionByName(fake).groupBy("batch_id")
            .agg(F.count(F.when(real_side, 1)).alias("real"),
                 F.count(F.when(fake_side, 1)).alias("generated"),
                 (F.avg(F.when(real_side, bce(x, F.lit(1.0))))
                  + F.avg(F.when(fake_side, bce(x, F.lit(0.0))))).alias("d_loss"),
                 F.avg(F.when(fake_side, bce(x, F.lit(1.0)))).alias("g_loss")))


def frechet_distance(spark: SparkSession, root: str) -> DataFrame:
    """(real, generated, distance): how far the generated images are from the real object training
    images, as the Frechet distance between their discriminator features.

    One image is generated for every usable latent vector. Without images on either side the distance
    is null.
    """
    weights = _weights(spark, root)
    gen, disc = Model(spark, weights, GENERATOR), Model(spark, weights, DISCRIMINATOR)
    real = oi.first_copies(read_table(spark, root, "labelled_images"))
    real = oi.valid_images(ol.dataset_rows(real, "objects", "train"), channels=(3,), height=SIDE,
                           width=SIDE)
    latents = spread_for_compute(read_table(spark, root, "latents").where(usable("z")))
    reals, *a = moments(real.select(disc.features(fi.normalize_values("image.pixels")).alias("features")))
    fakes, *b = moments(latents.select(disc.features(gen.generate("z")).alias("features")))
    distance = frechet(*a, *b) if reals and fakes else None
    return spark.range(1).select(F.lit(reals).cast("long").alias("real"),
                                 F.lit(fakes).cast("long").alias("generated"),
                                 F.lit(distance).cast("double").alias("distance"))


def _sheet_tiler(g: int):
    def tile_recipe(pdf: pd.DataFrame) -> pd.DataFrame:
        cells = pdf["variant"].astype(int).tolist()
        sheet = tile(cells, pdf["pixels"].tolist(), g, SIDE, SIDE)
        return pd.DataFrame({"recipe": [pdf["recipe"].iloc[0]], "images": [len(pdf)],
                             "height": [g * SIDE], "width": [g * SIDE],
                             "pixels": [sheet.ravel().astype(np.int32)]})
    return tile_recipe


def latent_analogy(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, images, height, width, pixels): each recipe's analogy vector and its eight
    jittered variants generated as images and tiled 3x3, variant 0 top left, as 8-bit RGB."""
    gen = Model(spark, _weights(spark, root), GENERATOR)
    variants = spread_for_compute(plat.union_variants(spark, root))
    images = variants.select("recipe", "variant", fi.generated_to_values(
        gen.generate(F.transform("z", lambda v: v.cast("float")))).alias("pixels"))
    return images.groupBy("recipe").applyInPandas(
        _sheet_tiler(3), "recipe string, images int, height int, width int, pixels array<int>")


def generation_gallery(spark: SparkSession, root: str, n: int = 500, seed: int = 123,
                       out_dir: str | None = None) -> DataFrame:
    """Sample n latents (seed 123 by default), generate an image for each and write them as
    ``face_0000.png`` ... into ``out_dir``; returns the written (name, content) rows."""
    gen = Model(spark, _weights(spark, root), GENERATOR)
    latents = sample_latents(spark, n, seed, purpose="gallery")
    images = latents.select("vec_id", fi.generated_to_values(gen.generate("z")).alias("pixels"))
    pngs = images.select(artifact_name("vec_id").alias("name"),
                         codecs.png_bytes(F.lit(SIDE), F.lit(SIDE), "pixels").alias("content"))
    pngs = pngs.checkpoint()
    write_png_folder(pngs, out_dir or scratch_path(spark, "gallery"))
    return pngs


def discriminator_feature_probe(spark: SparkSession, root: str, classifier: str = "logistic",
                                max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Train a linear classifier on the discriminator's last-convolution features of the
    object train split and report (train_rows, test_rows, accuracy) on the test split.

    ``classifier`` is ``"logistic"`` (multinomial logistic regression, one model) or ``"svm"``
    (one linear SVM per class against the rest: ten models, so about ten times the training
    passes). Features are computed once and checkpointed, so training passes do not rerun the
    network.
    """
    disc = Model(spark, _weights(spark, root), DISCRIMINATOR)
    rows = _object_images(spark, root).withColumn("label", ol.plain_label("label")) \
        .where(F.col("label").isNotNull())
    feats = rows.select(
        F.lower(F.trim("split")).alias("split"), F.col("label").cast("double").alias("label"),
        array_to_vector(disc.features(fi.normalize_values("image.pixels"))).alias("features")
    ).checkpoint()
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
    if classifier == "svm":
        estimator = OneVsRest(classifier=LinearSVC(maxIter=max_iter, regParam=reg),
                              parallelism=4)
    elif classifier == "logistic":
        estimator = LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial")
    else:
        raise ValueError(f"unknown classifier {classifier!r}; expected 'svm' or 'logistic'")
    model = estimator.fit(train)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        model.transform(test))
    counts = feats.groupBy().agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                                 F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    return counts.withColumn("accuracy", F.lit(float(accuracy)))
