"""Labelled-collection jobs: splits, label rejects, validation heads, exemplar layout."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from pixelmill.operators.batching import shuffle_key
from pixelmill.plans import labelled, latents, prepare


def _root(scale="sf0.1"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_splits_partition_each_dataset(spark):
    table = labelled.labelled(spark, _root())
    for ds, splits in labelled.DATASET_SPLITS.items():
        ids = []
        for sp in splits:
            ids += [r.image_id for r in labelled.scan_dataset_split(spark, _root(), ds, sp).collect()]
        assert len(ids) == len(set(ids))
        known = table.where(f"lower(trim(dataset)) = '{ds}' AND split IS NOT NULL").count()
        assert len(ids) <= known


def test_flatten_labels_rejects_are_the_null_labels(spark):
    rows = labelled.flatten_labels(spark, _root()).collect()
    rejects = {r.image_id for r in labelled.flatten_labels_rejects(spark, _root()).collect()}
    assert rejects == {r.image_id for r in rows if r.label is None}


def test_classes_are_disjoint(spark):
    seen = set()
    for k in range(10):
        ids = {r.image_id for r in labelled.filter_by_class(spark, _root(), k).collect()}
        assert not ids & seen
        seen |= ids


def test_validation_split_disjoint(spark):
    over = labelled.validation_split(spark, _root(), n=50).collect()
    dis = labelled.validation_split(spark, _root(), n=50, disjoint=True).collect()
    head = {r.image_id for r in over if r.part == "validation"}
    assert len(head) == 50
    assert head <= {r.image_id for r in over if r.part == "train"}
    assert not head & {r.image_id for r in dis if r.part == "train"}
    assert len(dis) == len([r for r in over if r.part == "train"])


def test_prepare_labelled_outputs_agree(spark):
    kept = prepare.prepare_labelled(spark, _root()).collect()
    profile = {r.split: r.rows for r in prepare.prepare_labelled_profile(spark, _root()).collect()}
    rejects = prepare.prepare_labelled_rejects(spark, _root()).collect()
    assert sum(profile.values()) == len(kept)
    assert not {r.image_id for r in kept} & {r.image_id for r in rejects}
    assert all(len(r.pixels) == 3072 and 0 <= r.label <= 9 for r in kept)


def test_exemplar_matrix_matches_members(spark):
    root = _root()
    members = {(r.concept, r.ord): r.vec_id for r in
               spark.read.parquet(f"{root}/concept_members.parquet").collect()}
    recipes = {}
    for r in spark.read.parquet(f"{root}/recipes.parquet").collect():
        recipes.setdefault(r.recipe, []).append((r.weight, r.concept))
    for row in latents.exemplar_matrix(spark, root).collect():
        pos = sorted(c for w, c in recipes[row.recipe] if w == 1)
        neg = [c for w, c in recipes[row.recipe] if w == -1][0]
        assert row.a_vec == members.get((pos[0], row.ord))
        assert row.b_vec == members.get((neg, row.ord))
        assert row.c_vec == members.get((pos[1], row.ord))


def test_head_keeps_repeated_ids_in_order(spark):
    ids = spark.range(500).selectExpr("id * 7 % 300 AS image_id").repartition(5)
    ordered = sorted(r.image_id for r in ids.collect())
    got = sorted((r.pos, r.image_id) for r in labelled.head_ids(ids, 40).collect())
    assert got == list(enumerate(ordered[:40]))


def test_sample_takes_the_lowest_keys_of_each_class(spark):
    rows = spark.range(600).selectExpr("id AS image_id",
                                       "CAST(CASE WHEN id % 3 = 0 THEN 0 ELSE id % 10 END AS INT) AS label")
    rank = Window.partitionBy("label").orderBy(shuffle_key(3, F.col("label"), "image_id"))
    window = sorted(rows.withColumn("n", F.row_number().over(rank)).where("n <= 7").drop("n").collect())
    positions = sorted(labelled.sample_per_class(rows, 7, seed=3).collect())
    assert window == positions and len(window) == 7 * 10
