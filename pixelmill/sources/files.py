"""Image files as tables of (path, modified, length, content).

A file listing table (the layout Spark's ``binaryFile`` source produces) is narrowed to the
image files of one folder or one folder tree by path rules, so the same jobs run on a listing
already stored as Parquet or on a folder read directly with :func:`read_image_folder`.

Selection rules: the file name ends in .jpg, .jpeg, .png or .bmp written all lower-case or all
upper-case, and does not start with '.'. The suffix only selects files; the format is told later
from the content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Image file suffixes accepted by the folder scans, all lower-case or all upper-case.
IMAGE_SUFFIX_PATTERN = r"\.(jpg|jpeg|png|bmp|JPG|JPEG|PNG|BMP)$"
IMAGE_GLOB = "*.{jpg,jpeg,png,bmp,JPG,JPEG,PNG,BMP}"


class NoImageFiles(FileNotFoundError):
    """The folder is missing or holds no image file."""


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_image_name(path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    name = _name(p)
    return name.rlike(IMAGE_SUFFIX_PATTERN) & ~name.startswith(".")


def in_folder(folder: str, recursive: bool, path="path") -> Column:
    """Paths directly in ``folder`` (or anywhere below it when ``recursive``)."""
    p = F.col(path) if isinstance(path, str) else path
    prefix = folder.rstrip("/") + "/"
    inside = p.startswith(prefix)
    if recursive:
        return inside
    return inside & ~F.substring(p, len(prefix) + 1, 1 << 30).contains("/")


def image_files(files: DataFrame, folder: str, recursive: bool = False) -> DataFrame:
    """Image files of ``folder`` from a listing; NoImageFiles if there are none.

    The emptiness check is one short action (at most one row is read), so a wrong folder
    fails fast instead of producing an empty training set.
    """
    picked = files.where(in_folder(folder, recursive) & is_image_name("path"))
    if picked.isEmpty():
        raise NoImageFiles(f"no image files in folder {folder!r}")
    return picked


def busiest_folder(files: DataFrame) -> str:
    """The folder that directly holds the most image files (ties: the smallest name).

    Used as the default folder when none is given; one small aggregate row reaches the driver.
    """
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    row = (files.where(is_image_name("path")).groupBy(parent.alias("folder"))
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "folder").first())
    if row is None:
        raise NoImageFiles("the file listing holds no image files")
    return row["folder"]


def common_folder(files: DataFrame) -> str:
    """The deepest folder that holds all image files, directly or further down.

    Used as the default root of a tree; only the first and the last path reach the driver, and
    what these two share, all paths between them share too.
    """
    ends = files.where(is_image_name("path")).agg(F.min("path"), F.max("path")).first()
    if ends[0] is None:
        raise NoImageFiles("the file listing holds no image files")
    return os.path.commonprefix(list(ends)).rpartition("/")[0]


def read_image_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """A folder read with Spark's ``binaryFile`` source as (path, modified, length, content).

    Spark skips names starting with '_' or '.', so this reader misses '_'-prefixed files that a
    listing-based scan keeps.
    """
    reader = (spark.read.format("binaryFile").option("pathGlobFilter", IMAGE_GLOB)
              .option("recursiveFileLookup", str(recursive).lower()))
    return reader.load(folder).withColumn("path", F.regexp_replace("path", "^file:", ""))
