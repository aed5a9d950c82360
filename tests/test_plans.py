"""The physical plans keep the properties that matter at scale."""

from __future__ import annotations

import os

from pixelmill.operators.images import first_copies
from pixelmill.plans import labelled, latents, scenes, scores


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_dedup_prunes_columns_and_aggregates_before_the_shuffle(spark, capsys):
    plan = plan_of(scenes.dedup_images(spark, _root()), capsys)
    assert "ReadSchema: struct<image_id:bigint,image:struct<" in plan
    assert "category" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.split("\n\n")[0].count("ArrowEvalPython") == 1
    partial = plan.index("partial_min")
    assert plan.count("Exchange") >= 1 and "hashpartitioning(fingerprint" in plan
    assert partial < plan.rindex("Functions [1]: [min(")


def test_cross_split_hashes_each_image_once(spark, capsys):
    plan = plan_of(scenes.cross_split_duplicates(spark, _root()), capsys)
    assert plan.split("\n\n")[0].count("ArrowEvalPython") == 2


def test_class_sample_sends_no_class_to_one_task(spark, capsys):
    plan = plan_of(labelled.balanced_sample(spark, _root()), capsys)
    tree = plan.split("\n\n")[0]
    assert "hashpartitioning(label" not in tree


def test_scene_jobs_find_copies_without_grouping_images(spark, capsys):
    for job in (scenes.normalize_pixels, scenes.resize_bilinear, scenes.center_crop):
        tree = plan_of(job(spark, _root()), capsys).split("\n\n")[0]
        assert "SortAggregate" not in tree


def test_images_stay_in_place_while_copies_are_dropped(spark, capsys, tmp_path):
    spark.createDataFrame([(i // 2 if i < 6 else i, "x") for i in range(20)] + [(None, "x")] * 2,
                          "image_id long, image string").write.parquet(f"{tmp_path}/images")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Spark does not expect the repeated ids of a large table to be few.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = first_copies(spark.read.parquet(f"{tmp_path}/images"))
        assert "SortMergeJoin" not in plan_of(kept, capsys).split("\n\n")[0]
        assert sorted(r.image_id for r in kept.filter("image_id is not null").collect()) == [
            0, 1, 2, *range(6, 20)]
        assert kept.filter("image_id is null").count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_variants_go_through_the_recipes_once(spark, capsys):
    plan = plan_of(latents.union_variants(spark, _root()), capsys)
    assert plan.split("\n\n")[0].count("Union") == 1
    assert plan.count("ReadSchema: struct<variant:") == 1


def test_score_losses_read_only_their_columns(spark, capsys):

    plan = plan_of(scores.discriminator_loss(spark, _root()), capsys)
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<run_id:bigint,epoch:int,batch_id:bigint,slot:int,is_real:boolean,logit:double>"
