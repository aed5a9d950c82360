"""Folders of JPEG photos (and whatever else the JVM's image readers know), decoded by Spark.

Spark's ``image`` source decodes in the JVM. It leaves bytes in blue-green-red order, marks files
that it cannot decode, and fills what a cut-off JPEG lacks with gray; here these become plain RGB
images and reasons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import build_list
from ..functions.geometry import resize_array
from ..session import ship_package
from .files import IMAGE_GLOB

# A JPEG ends with this marker, behind which some cameras leave a few more bytes.
JPEG_START, JPEG_END = b"\xff\xd8", b"\xff\xd9"
TAIL_BYTES = 4096


def _plain_path(path: str) -> Column:
    """One spelling of a local path, with or without a scheme and empty host."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/*", "/")


def read_photos(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """(path, image, reason) of every image file of a folder: ``image`` as Spark's ``image`` source
    gives it, ``reason`` null if it is whole, else ``undecodable`` or ``truncated``. Spark's file
    sources pass over files without any content."""
    ship_package(spark)
    options = {"pathGlobFilter": IMAGE_GLOB, "recursiveFileLookup": str(recursive).lower()}
    images = spark.read.format("image").options(**options).load(folder).select(
        _plain_path("image.origin").alias("path"), "image")
    files = spark.read.format("binaryFile").options(**options).load(folder).withColumn(
        "path", F.regexp_replace("path", "^file:/*", "/"))
    tail = F.substring("content", -TAIL_BYTES, TAIL_BYTES)
    cut = files.filter(F.startswith("content", F.lit(JPEG_START)) & ~F.contains(
        tail, F.lit(JPEG_END))).select("path", F.lit(True).alias("cut"))
    return images.join(cut, "path", "left").select(
        "path", "image", F.when(F.col("image.height") < 1, "undecodable").when(
            F.col("cut"), "truncated").alias("reason"))


def _training_pixels(height: pa.Array, width: pa.Array, channels: pa.Array, data: pa.Array,
                     size: pa.Array) -> pa.Array:
    out = []
    for h, w, c, raw, side in zip(height.to_pylist(), width.to_pylist(), channels.to_pylist(), data,
                                  size.to_pylist(), strict=True):
        img = np.frombuffer(raw.as_buffer(), np.uint8).reshape(h, w, c)
        # Blue, green and red come first; an alpha channel is dropped and gray is repeated.
        rgb = img[:, :, 2::-1] if c >= 3 else np.repeat(img, 3, axis=2)
        whole = np.floor(resize_array(rgb.astype(np.float64), side, side))
        out.append((np.float32(whole / 127.5) - np.float32(1)).astype(np.float32).ravel())
    return build_list(out, pa.float32())


_training_pixels_udf = F.arrow_udf(_training_pixels, T.ArrayType(T.FloatType()))


def training_pixels(size: int) -> Column:
    """The decoded ``image`` resized bilinearly to a square, fractions dropped, in [-1, 1]."""
    return _training_pixels_udf("image.height", "image.width", "image.nChannels", "image.data",
                                F.lit(size))
