"""A fingerprint index of the scene corpus, merged one arrival day at a time.

The index is a Parquet table partitioned by arrival day, holding per (day, fingerprint) the
lowest id, the number of ids and the first and last arrival. A run for a set of days replaces
exactly those day partitions (dynamic partition overwrite), so days may be merged in any order
and rerunning a day changes nothing. Reading the index combines the day slices per fingerprint;
every statistic is a min, max or sum, and an image id arrives on one day only (repeated rows
of an id are copies), so the combined counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import fingerprints
from ..session import scratch_path
from ..sources.tables import read_table


def on_days(days: list[dt.date], ts: str = "ingested_at"):
    """Rows whose timestamp falls on one of ``days``, as plain range comparisons on the column
    (one range per run of consecutive days) so the filter reaches the Parquet scan and skips
    row groups of other days."""
    spans: list[list[dt.date]] = []
    for d in sorted(set(days)):
        if spans and (d - spans[-1][1]).days == 1:
            spans[-1][1] = d
        else:
            spans.append([d, d])
    cond = F.lit(False)
    for first, last in spans:
        # bounds as text cast to a zone-less timestamp, so the session time zone plays no part
        start = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        cond = cond | ((F.col(ts) >= start) & (F.col(ts) < end))
    return cond


def day_slices(scenes: DataFrame, days: list[dt.date]) -> DataFrame:
    """(day, fingerprint, keeper, images, first_seen, last_seen) for the rows of ``days``."""
    return slices(scenes.where(on_days(days)))


def slices(scenes: DataFrame) -> DataFrame:
    """The day slices of all given rows."""
    fps = fingerprints(scenes, keep=("ingested_at",)).dropDuplicates(["image_id"])
    return (fps.groupBy(F.to_date("ingested_at").alias("day"), "fingerprint")
            .agg(F.min("image_id").alias("keeper"),
                 F.countDistinct("image_id").alias("images"),
                 F.min("ingested_at").alias("first_seen"),
                 F.max("ingested_at").alias("last_seen")))


def store_days(slices: DataFrame, days: list[dt.date], folder: str) -> None:
    """Replace the partitions of the given days in a table partitioned by ``day``; others stay.

    Each day gets a row without any other value, since an overwrite only replaces partitions that
    it has rows for: a day whose images were withdrawn loses its old slice too. Rows are rebalanced
    by day before writing: adaptive execution groups each day's rows into few files but splits a day
    holding a large share of all rows over several tasks.
    """
    marks = slices.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(day) for day in sorted(set(days))])).alias("day"))
    (slices.unionByName(marks, allowMissingColumns=True).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def merge_days(scenes: DataFrame, days: list[dt.date], index_dir: str) -> None:
    """Upsert the given days into the index: their partitions are replaced, others kept."""
    if days:
        store_days(day_slices(scenes, days), days, index_dir)


INDEX_SCHEMA = ("fingerprint string, keeper long, images long, first_seen timestamp_ntz, "
                "last_seen timestamp_ntz, day date")


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """One row per fingerprint: keeper, images, first_seen, last_seen over all merged days."""
    return (spark.read.schema(INDEX_SCHEMA).parquet(index_dir)
            .where("fingerprint IS NOT NULL").groupBy("fingerprint")
            .agg(F.min("keeper").alias("keeper"), F.sum("images").cast("long").alias("images"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


def keeper_drift(slices: DataFrame) -> DataFrame:
    """(fingerprint, late_day, old_keeper, new_keeper): fingerprints whose lowest id comes from one day
    and would be another one if that day were merged after all others.

    A fingerprint has one slice a day, so its sorted slices are as few as its days, and the first two
    tell both keepers.
    """
    keepers = slices.groupBy("fingerprint").agg(
        F.sort_array(F.collect_list(F.struct("keeper", "day"))).alias("k")).where(F.size("k") > 1)
    return keepers.select("fingerprint", F.col("k")[0]["day"].alias("late_day"),
                          F.col("k")[1]["keeper"].alias("old_keeper"),
                          F.col("k")[0]["keeper"].alias("new_keeper"))


def dedup_index_drift(spark: SparkSession, root: str) -> DataFrame:
    """What a late day changes in the index, for each day of the scene corpus in turn."""
    return keeper_drift(slices(read_table(spark, root, "scene_images")))


def arrival_days(scenes: DataFrame) -> list[dt.date]:
    """The distinct arrival days (a calendar's worth of values, not a per-row list)."""
    return sorted(r[0] for r in scenes.select(F.to_date("ingested_at")).distinct().collect()
                  if r[0] is not None)


def merge_fingerprint_index(spark: SparkSession, root: str,
                            index_dir: str | None = None) -> DataFrame:
    """Build the index by merging the arrival days in two runs, later days first, then rerun
    the first day, and return the combined index."""
    index_dir = index_dir or scratch_path(spark, "fingerprint-index")
    scenes = read_table(spark, root, "scene_images")
    days = arrival_days(scenes)
    half = len(days) // 2
    merge_days(scenes, days[half:], index_dir)
    merge_days(scenes, days[:half], index_dir)
    merge_days(scenes, days[:1], index_dir)
    return read_index(spark, index_dir)


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

def _index_sql() -> str:
    from ..plans.scenes import FINGERPRINTS_SQL
    return f"""
SELECT fingerprint, min(image_id) AS keeper, count(DISTINCT image_id) AS images,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM ({FINGERPRINTS_SQL}) JOIN (SELECT DISTINCT image_id, ingested_at FROM scene_images)
USING (image_id) GROUP BY fingerprint
"""


MERGE_FINGERPRINT_INDEX_SQL = _index_sql()


def _drift_sql() -> str:
    from ..plans.scenes import FINGERPRINTS_SQL
    return f"""
WITH f AS (SELECT DISTINCT fingerprint, image_id, CAST(ingested_at AS DATE) AS day
           FROM ({FINGERPRINTS_SQL}) JOIN scene_images USING (image_id)),
a AS (SELECT x.fingerprint, d.day AS late_day, min(image_id) AS new_keeper,
             min(image_id) FILTER (x.day <> d.day) AS old_keeper
      FROM f x JOIN (SELECT DISTINCT fingerprint, day FROM f) d USING (fingerprint)
      GROUP BY x.fingerprint, d.day)
SELECT fingerprint, late_day, old_keeper, new_keeper FROM a WHERE new_keeper < old_keeper
"""


# Leaves out each day in turn.
DEDUP_INDEX_DRIFT_SQL = _drift_sql()
