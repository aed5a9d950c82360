"""Per-image operators over tables of images: checks, pixel maps, channel and shape changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import pixels as fi


# Repeated ids up to which they are broadcast: about 50 MB.
MOST_BROADCAST = 1_000_000


def once_per_id(df: DataFrame, id_col: str = "image_id") -> DataFrame:
    """One row per id where rows sharing an id are known copies of each other."""
    return df.dropDuplicates([id_col])


def first_copies(table: DataFrame, id_col: str = "image_id") -> DataFrame:
    """One row per id of a table read from files, where rows sharing an id are known copies.

    The copy to keep, the one whose place has the lowest hash, is found from ids and places
    alone, so images are not grouped or sorted. They move only where the repeated ids are too
    many to be broadcast. Those are counted first: a join planned without their number would
    shuffle the images before it learns that it need not.
    """
    placed = table.withColumn("__place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy(F.col(id_col).alias("__id")).agg(
        F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
    if repeated.count() <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    return (placed.join(repeated, F.col(id_col).eqNullSafe(F.col("__id")), "left")
            .where(F.col("__first").isNull() | (F.col("__place") == F.col("__first")))
            .select(table.columns))


def select_by_ids(images: DataFrame, ids: DataFrame, id_col: str = "image_id") -> DataFrame:
    """Rows of ``images`` whose id occurs in ``ids``; the id list is reduced to distinct ids
    first, so a list with repeats never multiplies rows."""
    return images.join(ids.select(id_col).distinct(), id_col, "left_semi")


def shape_checks(images: DataFrame, id_col: str = "image_id", image: str = "image",
                 channels=(1, 3, 4)) -> DataFrame:
    """(id, valid, reason) per distinct id; reason is the first failed check or null."""
    reason = fi.image_reason(image, channels)
    return (images.select(id_col, reason.alias("reason")).distinct()
            .select(id_col, F.col("reason").isNull().alias("valid"), "reason"))


def quarantine(images: DataFrame, image: str = "image", channels=(1, 3, 4),
               height: int | None = None, width: int | None = None) -> DataFrame:
    """Rows whose image fails a check, with the first reason, ready to be set aside."""
    return (images.withColumn("reason", fi.image_reason(image, channels, height, width))
            .where(F.col("reason").isNotNull()))


def valid_images(images: DataFrame, image: str = "image", channels=(1, 3, 4),
                 height: int | None = None, width: int | None = None) -> DataFrame:
    """Rows whose image passes every check (optionally of a required size and channels)."""
    return images.where(fi.is_valid_image(image, channels, height, width))


def threshold_at_mean(images: DataFrame, id_col: str = "image_id",
                      image: str = "image") -> DataFrame:
    """(id, bits): 1 where a pixel's brightness exceeds its image's mean brightness."""
    return images.select(id_col, fi.threshold_bits(image).alias("bits"))


def center_crop(images: DataFrame, side: int = 32, id_col: str = "image_id",
                image: str = "image") -> DataFrame:
    """(id, top, left, pixels) of the centred side x side square of images at least that big."""
    img = F.col(image)
    big = images.where((img["height"] >= side) & (img["width"] >= side))
    top = F.floor((img["height"] - side) / 2).cast("int")
    left = F.floor((img["width"] - side) / 2).cast("int")
    return big.select(id_col, top.alias("top"), left.alias("left"),
                      fi.center_crop_values(image, side).cast("array<int>").alias("pixels"))


def require_valid(images: DataFrame, image: str = "image", channels=(1, 3, 4),
                  height: int | None = None, width: int | None = None,
                  id_col: str = "image_id") -> DataFrame:
    """The rows unchanged, but the job fails at the first invalid image, naming its id and
    reason: the strict counterpart of :func:`quarantine`, for inputs that must be clean."""
    reason = fi.image_reason(image, channels, height, width)
    message = F.concat(F.lit("invalid image "), F.col(id_col).cast("string"), F.lit(": "),
                       reason)
    checked = images.withColumn("__reason", reason)
    return checked.where(F.when(F.col("__reason").isNull(), F.lit(True))
                         .otherwise(F.raise_error(message)).cast("boolean")) \
        .drop("__reason")
