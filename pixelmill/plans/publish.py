"""Publishes the scene corpus for all trainers: one clean version at a time, by category and split.

A version is a folder of its own. Only when it is complete does a row in the ``published`` table name
it, so readers see the old version or the new one, never a mixture, also if a run is killed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pixels import valid_fingerprint
from ..operators.images import first_copies
from ..operators.labels import named
from ..session import scratch_path
from ..sources.tables import read_table

GROUP = ["category", "split"]
HELD_OUT, TRAINING = "validation", "train"
VERSION_SCHEMA = "version string, published timestamp"


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    """Null is a category and a split of its own."""
    return left["category"].eqNullSafe(right["category"]) & left["split"].eqNullSafe(right["split"])


def corpus_outcomes(scenes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids to publish (image_id), and per category and split how many images have each outcome.

    An image is ``invalid``; or ``duplicates`` a lower id of its category and split; or ``leaked``, a
    validation image that looks like a training image of any category; else ``published``. Look-alikes
    are counted by group and fingerprint, so a placeholder that fills the table stays one row.
    """
    images = scenes.select("image_id", named("category").alias("category"),
                           named("split").alias("split"),
                           valid_fingerprint("image").alias("fingerprint")).distinct().checkpoint()
    kept = images.where("fingerprint IS NOT NULL").groupBy(*GROUP, "fingerprint").agg(
        F.min("image_id").alias("image_id"), F.count(F.lit(1)).alias("alike"))
    trained = kept.where(F.col("split") == TRAINING).select(
        "fingerprint", F.lit(True).alias("trained")).distinct()
    judged = kept.join(trained, "fingerprint", "left").withColumn("leaks", F.coalesce(
        F.col("trained") & (F.col("split") == HELD_OUT), F.lit(False))).checkpoint()
    valid = judged.groupBy(*GROUP).agg(
        F.sum(F.col("alike") - 1).alias("duplicates"), F.count_if("leaks").alias("leaked"),
        F.count_if(~F.col("leaks")).alias("published"))
    every = images.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("images"), F.count_if(F.col("fingerprint").isNull()).alias("invalid"))
    counts = every.join(valid, _same_group(every, valid), "left").select(
        every["category"], every["split"], "images", "invalid",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("duplicates", "leaked", "published")])
    return judged.where(~F.col("leaks")).select("image_id"), counts


def publish(scenes: DataFrame, folder: str) -> DataFrame:
    """Write the images worth training on as a new version under ``folder``; returns the counts.

    Older versions stay where they are, for trainers that still read them.
    """
    spark = scenes.sparkSession
    ids, counts = corpus_outcomes(scenes)
    version = uuid.uuid4().hex
    rows = first_copies(scenes).join(ids, "image_id", "left_semi").withColumns(
        {"category": named("category"), "split": named("split")})
    rows.hint("rebalance", *GROUP).write.partitionBy(*GROUP).parquet(f"{folder}/versions/{version}")
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published")) \
        .write.mode("append").parquet(f"{folder}/published")
    return counts


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a published corpus."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{folder}/published")
    except AnalysisException as missing:
        raise FileNotFoundError(f"no corpus has been published in {folder!r}") from missing
    newest = versions.agg(F.max_by("version", F.struct("published", "version"))).first()[0]
    return spark.read.option("recursiveFileLookup", "false").parquet(f"{folder}/versions/{newest}")


def publish_scene_corpus(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish the scene corpus; without ``folder``, under the shared checkpoint folder."""
    return publish(read_table(spark, root, "scene_images"), folder or scratch_path(spark, "corpus"))


# ---- the same counts as DuckDB SQL over the tables (each a view named after its table) --------

def _counts_sql() -> str:
    from .scenes import FINGERPRINTS_SQL
    return f"""
WITH f AS (SELECT DISTINCT image_id, fingerprint FROM ({FINGERPRINTS_SQL})),
i AS (SELECT image_id, lower(trim(category)) AS category, lower(trim(split)) AS split, fingerprint
      FROM (SELECT DISTINCT image_id, category, split FROM scene_images) LEFT JOIN f USING (image_id)),
o AS (SELECT *, CASE WHEN fingerprint IS NULL THEN 'invalid'
        WHEN image_id > min(image_id) OVER (PARTITION BY category, split, fingerprint) THEN 'duplicates'
        WHEN split = 'validation' AND fingerprint IN (
          SELECT fingerprint FROM i WHERE split = 'train' AND fingerprint IS NOT NULL) THEN 'leaked'
        ELSE 'published' END AS outcome FROM i)
SELECT category, split, count(*) AS images, count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'duplicates') AS duplicates,
       count(*) FILTER (outcome = 'leaked') AS leaked,
       count(*) FILTER (outcome = 'published') AS published
FROM o GROUP BY category, split
"""


PUBLISH_SCENE_CORPUS_SQL = _counts_sql()
