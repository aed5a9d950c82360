"""Keeper corrections, growth by day and withdrawn days, each against a plain recount."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import IMAGE_SCHEMA, scene_rows
from pixelmill.operators import dedup
from pixelmill.streaming import corrections, fingerprint_growth, fingerprint_index

DAYS = [dt.date(2026, 1, d) for d in range(1, 7)]


@pytest.fixture(scope="module")
def scenes(spark):
    """Images that share a few dozen patterns, over six days, with repeated and invalid rows."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        pattern = rng.randrange(1, 60)
        bits = [200 * (pattern >> k & 1) for k in range(6)] + [200, 0]
        rows.append((i, rng.choice(["Cat", "cat ", "dog", None]), "train",
                     None if i % 37 == 0 else (2, 4, 1, bits)))
    rows += rows[:50]
    day = F.element_at(F.array(*[F.lit(str(d)) for d in DAYS]),
                       (F.col("image_id") * 7 % 11 % 6 + 1).cast("int"))
    return spark.createDataFrame(scene_rows(rows), IMAGE_SCHEMA).withColumn(
        "ingested_at", day.cast("timestamp_ntz")).checkpoint()


def recount(scenes):
    """(id, fingerprint, category, day) of every valid image."""
    rows = dedup.fingerprints(scenes, keep=("category", "ingested_at")).distinct().collect()
    return [(r.image_id, r.fingerprint, r.category and r.category.strip().lower(),
             r.ingested_at.date()) for r in rows]


def test_corrected_keepers_equal_a_batch_run(spark, scenes, scratch):
    source, log = f"{scratch}/source", f"{scratch}/log"
    expected = {r.fingerprint: r.image_id for r in dedup.dedup_images(scenes).collect()}
    # Higher ids arrive first, and the stream stops after each part.
    for low in (300, 150, 0, 0):
        part = scenes.where(F.col("image_id").between(low, low + 149))
        part.repartition(2).write.mode("append").parquet(source)
        corrections.start_keeper_log(spark, source, log, f"{scratch}/checkpoint", 1).awaitTermination()
    rows = spark.read.parquet(log)
    assert {r.fingerprint: r.image_id for r in corrections.last_keepers(rows).collect()} == expected
    history = defaultdict(list)
    for row in rows.collect():
        history[row.fingerprint].append((row.revision, row.image_id))
    for steps in history.values():
        revisions, ids = zip(*sorted(steps), strict=True)
        assert list(revisions) == list(range(1, len(steps) + 1))
        assert list(ids) == sorted(set(ids), reverse=True)
    assert max(map(len, history.values())) >= 3


def test_growth_counts_every_day(spark, scenes, scratch):
    folder = f"{scratch}/growth"
    for days in (DAYS[3:], DAYS[:3], DAYS[2:4]):
        fingerprint_growth.add_days(scenes, days, folder)
    found = {(r.category, r.day): r for r in fingerprint_growth.read_growth(spark, folder).collect()}
    images = recount(scenes)
    assert set(found) == {(c, d) for _, _, c, d in images}
    for (category, day), row in found.items():
        so_far = [(i, f) for i, f, c, d in images if c == category and d <= day]
        assert row.images == len(so_far)
        exact = len({f for _, f in so_far})
        assert abs(row.distinct_estimate - exact) <= 0.05 * exact


def test_a_withdrawn_day_leaves_index_and_growth(spark, scenes, scratch):
    index, growth = f"{scratch}/index", f"{scratch}/growth"
    left = scenes.where(F.to_date("ingested_at") != F.lit(DAYS[1]))
    for table in (scenes, left):
        days = DAYS if table is scenes else [DAYS[1]]
        fingerprint_index.merge_days(table, days, index)
        fingerprint_growth.add_days(table, days, growth)
    images = recount(left)
    found = {r.fingerprint: r.images for r in fingerprint_index.read_index(spark, index).collect()}
    assert found == {f: sum(g == f for _, g, _, _ in images) for f in {f for _, f, _, _ in images}}
    assert DAYS[1] not in {r.day for r in fingerprint_growth.read_growth(spark, growth).collect()}


def test_late_days_are_left_out_in_turn(scenes):
    found = {(r.fingerprint, r.late_day, r.old_keeper, r.new_keeper) for r in
             fingerprint_index.keeper_drift(fingerprint_index.slices(scenes)).collect()}
    images, expected = recount(scenes), set()
    for day in DAYS:
        for f in {f for _, f, _, d in images if d == day}:
            others = [i for i, g, _, d in images if g == f and d != day]
            lowest = min(i for i, g, _, _ in images if g == f)
            if others and min(others) > lowest:
                expected.add((f, day, min(others), lowest))
    assert found == expected and expected


def test_single_file_streams(spark, scenes, scratch):
    scenes.coalesce(1).write.parquet(f"{scratch}/one")
    name = next(f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet"))
    corrections.start_keeper_log(spark, f"file://{scratch}/one/{name}", f"{scratch}/log",
                                 f"{scratch}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{scratch}/log").count() == dedup.dedup_images(scenes).count()
