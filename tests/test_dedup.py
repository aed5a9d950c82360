"""Dedup laws on planted look-alikes, and the incremental dedup across a restart."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import IMAGE_SCHEMA, scene_rows
from pixelmill.functions.pixels import is_valid_image
from pixelmill.operators import dedup as dd
from pixelmill.plans import scenes
from pixelmill.streaming.dedup import start_dedup_stream


def _images(spark):
    rng = np.random.default_rng(11)
    rows, next_id = [], 1
    for k in range(12):
        base = rng.integers(0, 200, 8 * 8 * 3)
        rows.append((next_id, "bedroom", "train", (8, 8, 3, base)))
        if k % 3 == 0:
            rows.append((next_id + 100, "bedroom", "train", (8, 8, 3, base + 30)))  # brighter copy
        if k % 4 == 0:
            changed = base.copy()
            changed[0] = 255 - changed[0] if changed[0] < 100 else 0
            rows.append((next_id + 200, "kitchen", "train", (8, 8, 3, changed)))
        next_id += 1
    rows.append((999, "kitchen", "train", None))
    rows.append((1, "bedroom", "train", (8, 8, 3, rows[0][3][3])))  # a repeated row
    return spark.createDataFrame(scene_rows(rows), IMAGE_SCHEMA)


def test_dedup_removes_shifted_copies_and_is_idempotent(spark):
    images = _images(spark)
    kept = {r.image_id for r in dd.dedup_images(images).collect()}
    assert not any(100 < i < 200 for i in kept)
    again = dd.dedup_images(images.join(spark.createDataFrame([(i,) for i in kept], "image_id long"),
                                        "image_id", "left_semi"))
    assert {r.image_id for r in again.collect()} == kept
    fps = [r.fingerprint for r in dd.dedup_images(images).collect()]
    assert len(fps) == len(set(fps))


def test_dedup_ignores_partitioning(spark):
    images = _images(spark)
    a = sorted(dd.dedup_images(images).collect())
    b = sorted(dd.dedup_images(images.repartition(7)).collect())
    assert a == b


def test_stream_restart_emits_each_fingerprint_once(spark, scratch):
    images = _images(spark)
    source = os.path.join(scratch, "source")
    parts = images.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(2):
        for f in os.listdir(f"{source}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{source}/part{i}/{f}", f"{flat}/p{i}-{f}")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    start_dedup_stream(spark, flat, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    parts[2].coalesce(1).write.parquet(f"{source}/part2")
    for f in os.listdir(f"{source}/part2"):
        if f.endswith(".parquet"):
            os.rename(f"{source}/part2/{f}", f"{flat}/p2-{f}")
    start_dedup_stream(spark, flat, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    emitted = [r.fingerprint for r in spark.read.parquet(sink).collect()]
    assert len(emitted) == len(set(emitted))
    batch = {r.fingerprint for r in dd.fingerprints(images.where(is_valid_image("image")))
             .collect()}
    assert set(emitted) == batch


def test_bounded_state_variant_runs(spark, scratch):
    rows = [(i, "bedroom", "train", (2, 2, 1, [9 if k == i % 3 else 0 for k in range(4)]))
            for i in range(6)]
    df = spark.createDataFrame(scene_rows(rows), IMAGE_SCHEMA).withColumn(
        "ingested_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    src = os.path.join(scratch, "src")
    df.coalesce(1).write.parquet(src)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    start_dedup_stream(spark, src, sink, ckpt, within="30 days").awaitTermination()
    emitted = [r.fingerprint for r in spark.read.parquet(sink).collect()]
    assert len(emitted) == len(set(emitted)) == 3


def test_distinct_estimate_within_five_percent(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    est = {r.category: r for r in scenes.estimate_distinct_fingerprints(spark, root).collect()}
    fps = dd.fingerprints(scenes.scenes(spark, root), keep=("category",))
    exact = {r.category: r.n for r in fps.groupBy(F.lower(F.trim("category")).alias("category"))
             .agg(F.countDistinct("fingerprint").alias("n")).collect()}
    assert set(est) == set(exact)
    for category, n in exact.items():
        assert abs(est[category].distinct_estimate - n) <= 0.05 * n
        assert 1 <= n <= est[category].images


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6), st.sampled_from([1, 3]),
                          st.integers(0, 2 ** 31), st.integers(1, 40)), min_size=1, max_size=12))
def test_dedup_laws_on_random_images(spark, specs):
    rows, shifted = [], set()
    for k, (h, w, c, seed, shift) in enumerate(specs):
        base = np.random.default_rng(seed).integers(0, 200, h * w * c)
        rows.append((k, "bedroom", "train", (h, w, c, base)))
        rows.append((1000 + k, "bedroom", "train", (h, w, c, base + shift)))
        shifted.add(1000 + k)
    images = spark.createDataFrame(scene_rows(rows), IMAGE_SCHEMA)
    kept = dd.dedup_images(images).collect()
    assert not {r.image_id for r in kept} & shifted
    assert len({r.fingerprint for r in kept}) == len(kept)
    again = dd.dedup_images(images.join(spark.createDataFrame([(r.image_id,) for r in kept],
                                                              "image_id long"), "image_id",
                                        "left_semi")).collect()
    assert sorted(again) == sorted(kept)
