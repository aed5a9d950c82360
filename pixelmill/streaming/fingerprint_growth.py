"""How many distinct look-alike fingerprints each scene category has gathered, day by day.

Each day is summed up once: per category, the number of images and a HyperLogLog sketch of their
fingerprints. Sketches can be merged, so the growth over all days is read from the stored summaries,
and a new day never needs the images of earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import fingerprints
from ..operators.labels import named
from ..session import scratch_path
from ..sources.tables import read_table
from .fingerprint_index import arrival_days, on_days, store_days

# 2**13 registers: the estimate is within 5% of the truth with room to spare (one standard error is
# about 1%), in at most 8 KB per category and day.
SKETCH_SIZE = 13
SUMMARY_SCHEMA = "category string, images long, sketch binary, day date"


def add_days(scenes: DataFrame, days: list[dt.date], folder: str) -> None:
    """Sum up the images of the given days and put them in place of what is stored for these days."""
    if not days:
        return
    rows = fingerprints(scenes.where(on_days(days)), keep=("category", "ingested_at"))
    summary = rows.dropDuplicates(["image_id"]).groupBy(
        named("category").alias("category"), F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("images"), F.hll_sketch_agg("fingerprint", SKETCH_SIZE).alias("sketch"))
    store_days(summary, days, folder)


def read_growth(spark: SparkSession, folder: str) -> DataFrame:
    """(category, day, images, distinct_estimate): for each category and day with a valid image, all
    images up to that day and about how many distinct fingerprints they have."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(folder).where("sketch IS NOT NULL")
    # A category has one row a day here.
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "category", "day", F.sum("images").over(so_far).alias("images"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
        .alias("distinct_estimate"))


def fingerprint_growth(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sum up every day of the scene corpus and report the growth."""
    scenes = read_table(spark, root, "scene_images")
    folder = folder or scratch_path(spark, "growth")
    add_days(scenes, arrival_days(scenes), folder)
    return read_growth(spark, folder)
