"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package

IMAGE_TYPE = "struct<height:int,width:int,channels:int,pixels:array<int>>"

# Table names the jobs read; each is one Parquet file or folder under the input root.
TABLES = ("scene_images", "labelled_images", "photo_files", "latents", "concept_members",
          "recipes", "noise_vectors", "disc_scores", "model_weights")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))
