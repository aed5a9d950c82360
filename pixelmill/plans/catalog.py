"""Corpus-wide summaries across both image tables: what each holds, and what it sets aside.

Scene rows count once per image_id (repeated rows are copies); labelled rows once each. Each
summary is one pass over each table and a small grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pixels as fi
from ..operators import labels as ol
from ..sources.tables import read_table


def _scene_reasons(spark, root) -> DataFrame:
    scenes = read_table(spark, root, "scene_images")
    return scenes.select("image_id", "category", "split",
                         fi.image_reason("image").alias("reason")).dropDuplicates(["image_id"])


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, group, split, images, valid, invalid) over the scene and labelled tables."""
    scenes = _scene_reasons(spark, root).select(
        F.lit("scenes").alias("dataset"), F.lower(F.trim("category")).alias("group"),
        F.lower(F.trim("split")).alias("split"), "reason")
    labelled = read_table(spark, root, "labelled_images").select(
        "dataset", F.lit(None).cast("string").alias("group"),
        F.lower(F.trim("split")).alias("split"), fi.image_reason("image").alias("reason"))
    both = scenes.unionByName(labelled)
    return (both.groupBy("dataset", "group", "split")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"))
            .withColumn("invalid", F.col("images") - F.col("valid")))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """(source, reason, rows): rows each table sets aside by first failed check, before any
    training data is prepared. Labelled rows with a valid image may fail on their label."""
    scenes = _scene_reasons(spark, root).select(F.lit("scene_images").alias("source"), "reason")
    labelled = read_table(spark, root, "labelled_images").select(
        F.col("dataset").alias("source"),
        F.coalesce(fi.image_reason("image"), ol.label_reason("label")).alias("reason"))
    return (scenes.unionByName(labelled).where(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

def _reason_case() -> str:
    from .scenes import _REASON_CASE
    return _REASON_CASE


_LABEL_CASE = """CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN len(label) = 0 THEN 'empty_label'
    WHEN len(label) > 1 THEN 'many_labels'
    WHEN label[1] IS NULL OR label[1] < 0 OR label[1] > 9 THEN 'label_out_of_range'
  END"""

DATASET_CATALOG_SQL = f"""
WITH s AS (SELECT DISTINCT image_id, category, split, image FROM scene_images),
r AS (
  SELECT 'scenes' AS dataset, lower(trim(category)) AS "group", lower(trim(split)) AS split,
         {_reason_case()} AS reason FROM s
  UNION ALL
  SELECT dataset, NULL AS "group", lower(trim(split)) AS split, {_reason_case()} AS reason
  FROM labelled_images)
SELECT dataset, "group", split, count(*) AS images, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM r GROUP BY ALL
"""

QUARANTINE_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT image_id, image FROM scene_images),
r AS (
  SELECT 'scene_images' AS source, {_reason_case()} AS reason FROM s
  UNION ALL
  SELECT dataset AS source, coalesce({_reason_case()}, {_LABEL_CASE}) AS reason
  FROM labelled_images)
SELECT source, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
