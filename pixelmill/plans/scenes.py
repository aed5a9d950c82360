"""Jobs over the scene corpus: checks, pixel maps, fingerprints, dedup and its reports.

Scene rows sharing an ``image_id`` are copies. Jobs with narrow output compute per row and then
drop repeated narrow rows, which is cheaper than removing repeats from the wide rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pixels as fi
from ..functions.geometry import short_side_sizes, valid_resized
from ..operators import dedup as dd
from ..operators import images as oi
from ..operators.batching import assign_batches as batches_of
from ..operators.positions import with_batches
from ..sources.tables import read_table


def scenes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scene_images")


def validate_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Each scene image's validity and the first check it fails."""
    return oi.shape_checks(scenes(spark, root))


def scene_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid scene rows, once per id, with their reason, to be set aside."""
    return oi.once_per_id(oi.quarantine(scenes(spark, root)))


def _distinct_images(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, image) once per id."""
    return oi.first_copies(scenes(spark, root)).select("image_id", "image")


def _kept(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Valid scene pixels mapped to float32 in [-1, 1]."""
    out = _distinct_images(spark, root).select(
        "image_id", fi.checked_map("normalize").alias("pixels"))
    return _kept(out, "pixels")


def to_grayscale(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted channel mean of valid 1 or 3 channel scene images."""
    out = _distinct_images(spark, root).select(
        "image_id", "image.height", "image.width",
        fi.checked_map("channel_mean", channels=(1, 3)).alias("gray"))
    return _kept(out, "gray")


def threshold_at_mean(spark: SparkSession, root: str) -> DataFrame:
    """Bits of pixels brighter than their image's mean."""
    out = _distinct_images(spark, root).select("image_id", fi.checked_map("threshold").alias("bits"))
    return _kept(out, "bits")


def subsample_for_hash(spark: SparkSession, root: str) -> DataFrame:
    """64x64 images halved by keeping even rows and columns; other sizes unchanged."""
    img = F.col("image")
    is64 = (img["height"] == 64) & (img["width"] == 64)
    out = _distinct_images(spark, root).select(
        "image_id",
        F.when(is64, F.lit(32)).otherwise(img["height"]).alias("height"),
        F.when(is64, F.lit(32)).otherwise(img["width"]).alias("width"),
        fi.checked_map("subsample").alias("pixels"))
    return _kept(out, "pixels")


def average_hash(spark: SparkSession, root: str) -> DataFrame:
    """The look-alike fingerprint of each valid scene image."""
    return dd.fingerprints(scenes(spark, root)).distinct()


def resize_bilinear(spark: SparkSession, root: str, out_h: int = 64, out_w: int = 64) -> DataFrame:
    """Valid RGB scene images resized to out_h x out_w, ignoring aspect ratio."""
    out = _distinct_images(spark, root).select(
        "image_id", valid_resized("image", out_h, out_w, channels=(3,)).alias("pixels"))
    return _kept(out, "pixels")


def resize_short_side(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Valid RGB scene images scaled so the shorter side equals ``target``."""
    new_h, new_w = short_side_sizes(F.col("image.height"), F.col("image.width"), target)
    sized = _distinct_images(spark, root).select(
        "image_id", "image", new_h.alias("new_h"), new_w.alias("new_w"))
    out = sized.select("image_id", "new_h", "new_w",
                       valid_resized("image", F.col("new_h"), F.col("new_w"),
                                     channels=(3,)).alias("pixels"))
    return _kept(out, "pixels")


def center_crop(spark: SparkSession, root: str, side: int = 32) -> DataFrame:
    """The centred side x side square of valid scene images at least that large."""
    img = F.col("image")
    out = _distinct_images(spark, root).select(
        "image_id", F.floor((img["height"] - side) / 2).cast("int").alias("top"),
        F.floor((img["width"] - side) / 2).cast("int").alias("left"),
        fi.checked_center_crop("image", side).cast("array<int>").alias("pixels"))
    return _kept(out, "pixels")


def dedup_images(spark: SparkSession, root: str) -> DataFrame:
    """Scene images left after removing look-alikes: the lowest id per fingerprint."""
    return dd.dedup_images(scenes(spark, root))


def select_by_ids(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Scene rows whose id is in ``ids`` (an ``image_id`` column), once per id.

    Ids that match nothing give nothing, and a repeated id in the list never repeats a row.
    """
    rows = oi.first_copies(scenes(spark, root)).select("image_id", "category", "split", "image")
    return oi.select_by_ids(rows, ids)


def near_duplicates(spark: SparkSession, root: str, most: int = 2) -> DataFrame:
    """(first_id, second_id, distance): almost look-alikes, whose bits differ in up to ``most``
    places."""
    return dd.near_duplicates(scenes(spark, root), most)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints shared by several scene images, with keeper, size and category spread."""
    fps = dd.fingerprints(scenes(spark, root), keep=("category",))
    return dd.duplicate_groups(fps)


def cross_split_duplicates(spark: SparkSession, root: str, held_out: str = "validation",
                           train: str = "train") -> DataFrame:
    """Validation scene images whose fingerprint also occurs in the training split.

    Each split is selected before fingerprinting, so every image is hashed once.
    """
    table = scenes(spark, root)
    split = F.lower(F.trim("split"))
    return dd.cross_split_duplicates(dd.fingerprints(table.where(split == held_out)),
                                     dd.fingerprints(table.where(split == train)))


def estimate_distinct_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per category: image count and an estimate of its distinct fingerprints."""
    fps = dd.fingerprints(scenes(spark, root), keep=("category",))
    return dd.estimate_distinct(fps)


def category_dedup_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per category: images, valid ones, distinct fingerprints, duplicates and their rate."""
    rows = scenes(spark, root).select(
        "image_id", F.lower(F.trim("category")).alias("category"),
        fi.valid_fingerprint("image").alias("fingerprint")).distinct()
    counts = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("images"),
        F.count("fingerprint").alias("valid"),
        F.countDistinct("fingerprint").alias("fingerprints"))
    return (counts.withColumn("duplicates", F.col("valid") - F.col("fingerprints"))
            .withColumn("dup_rate", F.when(F.col("valid") > 0,
                                           F.col("duplicates") / F.col("valid"))))


def assign_batches(spark: SparkSession, root: str, batch_size: int = 128) -> DataFrame:
    """Valid scene images in id order cut into full batches, remainder dropped."""
    ids = oi.valid_images(scenes(spark, root)).select("image_id")
    return batches_of(ids, batch_size)


def dedup_batch_summary(spark: SparkSession, root: str, batch_size: int = 128) -> DataFrame:
    """After dedup, the full id-ordered batches: size, id sum, first and last id."""
    survivors = dd.dedup_images(scenes(spark, root)).select("image_id")
    batched = with_batches(survivors, ["image_id"], batch_size)
    return (batched.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.sum(F.col("image_id").cast("decimal(38,0)")).cast("decimal(38,0)")
                 .alias("id_sum"),
                 F.min("image_id").alias("first_id"), F.max("image_id").alias("last_id")))


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

# Distinct scene ids with a valid image: sizes at least 1, 1, 3 or 4 channels, full length,
# no null element, values 0 to 255.
VALID_SCENES_SQL = """
SELECT DISTINCT image_id, category, split, image FROM scene_images
WHERE image IS NOT NULL AND image.height >= 1 AND image.width >= 1
  AND image.channels IN (1, 3, 4) AND image.pixels IS NOT NULL
  AND len(image.pixels) = image.height * image.width * image.channels
  AND list_count(image.pixels) = len(image.pixels)
  AND coalesce(list_min(image.pixels) >= 0 AND list_max(image.pixels) <= 255, true)
"""

# Look-alike bits of the valid scene images as text, as (image_id, category, split, bits).
HASH_BITS_SQL = f"""
WITH v AS ({VALID_SCENES_SQL}),
sub AS (
  SELECT image_id, category, split, image.channels AS c,
    CASE WHEN image.height = 64 AND image.width = 64 THEN
      list_transform(range(32 * 32 * image.channels), lambda i: image.pixels[
        ((i // (32 * image.channels)) * 2 * 64 + ((i // image.channels) % 32) * 2)
          * image.channels + (i % image.channels) + 1])
    ELSE image.pixels END AS p
  FROM v),
s AS (
  SELECT image_id, category, split,
    CASE WHEN c = 3 THEN list_transform(range(len(p) // 3),
                           lambda j: p[3 * j + 1] + p[3 * j + 2] + p[3 * j + 3])
         ELSE p END AS s
  FROM sub),
b AS (SELECT *, list_sum(s) AS tot, len(s) AS n FROM s)
SELECT image_id, category, split, array_to_string(list_transform(s,
    lambda x: CASE WHEN x::BIGINT * n > tot THEN '1' ELSE '0' END), '') AS bits
FROM b
"""

# Their fingerprints, as (image_id, category, split, fingerprint).
FINGERPRINTS_SQL = f"""
SELECT image_id, category, split,
       md5(unbin(rpad(bits, CAST(((len(bits) + 7) // 8) * 8 AS INTEGER), '0'))) AS fingerprint
FROM ({HASH_BITS_SQL})
"""

AVERAGE_HASH_SQL = f"SELECT image_id, fingerprint FROM ({FINGERPRINTS_SQL})"

DEDUP_IMAGES_SQL = f"""
SELECT min(image_id) AS image_id, fingerprint FROM ({FINGERPRINTS_SQL}) GROUP BY fingerprint
"""

# All pairs of bit strings; for small tables.
NEAR_DUPLICATES_SQL = f"""
WITH b AS (SELECT min(image_id) AS id, bits, len(bits) AS n FROM ({HASH_BITS_SQL}) GROUP BY bits)
SELECT least(x.id, y.id) AS first_id, greatest(x.id, y.id) AS second_id,
       CAST(hamming(x.bits, y.bits) AS INTEGER) AS distance
FROM b x JOIN b y ON x.n = y.n AND x.id < y.id WHERE hamming(x.bits, y.bits) <= 2
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT fingerprint, count(*) AS images, min(image_id) AS keeper,
       count(DISTINCT lower(trim(category))) AS categories
FROM ({FINGERPRINTS_SQL}) GROUP BY fingerprint HAVING count(*) >= 2
"""

CROSS_SPLIT_DUPLICATES_SQL = f"""
WITH f AS (SELECT image_id, fingerprint, lower(trim(split)) AS sp FROM ({FINGERPRINTS_SQL})),
t AS (SELECT fingerprint, count(*) AS train_matches, min(image_id) AS first_train_id
      FROM f WHERE sp = 'train' GROUP BY fingerprint)
SELECT f.image_id, f.fingerprint, t.train_matches, t.first_train_id
FROM f JOIN t USING (fingerprint) WHERE f.sp = 'validation'
"""

CATEGORY_DEDUP_RATES_SQL = f"""
WITH ids AS (SELECT DISTINCT image_id, lower(trim(category)) AS category FROM scene_images),
f AS (SELECT image_id, fingerprint FROM ({FINGERPRINTS_SQL})),
j AS (SELECT ids.category, ids.image_id, f.fingerprint FROM ids LEFT JOIN f USING (image_id)),
g AS (SELECT category, count(*) AS images, count(fingerprint) AS valid,
             count(DISTINCT fingerprint) AS fingerprints FROM j GROUP BY category)
SELECT category, images, valid, fingerprints, valid - fingerprints AS duplicates,
       CASE WHEN valid > 0 THEN (valid - fingerprints) / valid END AS dup_rate
FROM g
"""

DEDUP_BATCH_SUMMARY_SQL = f"""
WITH s AS ({DEDUP_IMAGES_SQL}),
p AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos,
             count(*) OVER () AS n FROM s),
k AS (SELECT image_id, pos // 128 AS batch_id FROM p WHERE pos < n - n % 128)
SELECT batch_id, count(*) AS images, CAST(sum(image_id) AS DECIMAL(38, 0)) AS id_sum,
       min(image_id) AS first_id, max(image_id) AS last_id
FROM k GROUP BY batch_id
"""

ASSIGN_BATCHES_SQL = f"""
WITH v AS (SELECT image_id FROM ({VALID_SCENES_SQL})),
p AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos,
             count(*) OVER () AS n FROM v)
SELECT image_id, pos // 128 AS batch_id, CAST(pos % 128 AS INTEGER) AS slot
FROM p WHERE pos < n - n % 128
"""

# First failed image check, in order, or NULL for a valid image.
_REASON_CASE = """CASE
    WHEN image IS NULL THEN 'null_image'
    WHEN image.height IS NULL OR image.width IS NULL OR image.height < 1 OR image.width < 1
      THEN 'bad_size'
    WHEN image.channels IS NULL OR image.channels NOT IN (1, 3, 4) THEN 'bad_channels'
    WHEN image.pixels IS NULL
      OR len(image.pixels) <> image.height * image.width * image.channels THEN 'length_mismatch'
    WHEN list_count(image.pixels) <> len(image.pixels) THEN 'null_pixel'
    WHEN list_min(image.pixels) < 0 OR list_max(image.pixels) > 255 THEN 'out_of_range'
  END"""

VALIDATE_SHAPES_SQL = f"""
WITH d AS (SELECT DISTINCT image_id, image FROM scene_images),
r AS (SELECT image_id, {_REASON_CASE} AS reason FROM d)
SELECT image_id, reason IS NULL AS valid, reason FROM r
"""

SCENE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM scene_images),
r AS (SELECT *, {_REASON_CASE} AS reason FROM d)
SELECT image_id, category, split, image, ingested_at, reason FROM r WHERE reason IS NOT NULL
"""

NORMALIZE_PIXELS_SQL = f"""
SELECT image_id, list_transform(image.pixels,
    lambda x: CAST(CAST(x::DOUBLE / 127.5::DOUBLE AS FLOAT) - 1.0::FLOAT AS FLOAT)) AS pixels
FROM ({VALID_SCENES_SQL})
"""

THRESHOLD_AT_MEAN_SQL = f"""
WITH s AS (
  SELECT image_id, CASE WHEN image.channels = 3 THEN list_transform(range(len(image.pixels) // 3),
      lambda j: image.pixels[3 * j + 1] + image.pixels[3 * j + 2] + image.pixels[3 * j + 3])
    ELSE image.pixels END AS s
  FROM ({VALID_SCENES_SQL})),
b AS (SELECT image_id, s, list_sum(s) AS tot, len(s) AS n FROM s)
SELECT image_id, list_transform(s, lambda x: CASE WHEN x::BIGINT * n > tot THEN 1 ELSE 0 END)
    AS bits FROM b
"""

TO_GRAYSCALE_SQL = f"""
SELECT image_id, image.height AS height, image.width AS width,
  CASE WHEN image.channels = 3 THEN list_transform(range(len(image.pixels) // 3),
      lambda j: (image.pixels[3 * j + 1] + image.pixels[3 * j + 2] + image.pixels[3 * j + 3])
                / 3.0::DOUBLE)
    ELSE list_transform(image.pixels, lambda x: x::DOUBLE) END AS gray
FROM ({VALID_SCENES_SQL}) WHERE image.channels IN (1, 3)
"""

SUBSAMPLE_FOR_HASH_SQL = f"""
SELECT image_id,
  CASE WHEN image.height = 64 AND image.width = 64 THEN 32 ELSE image.height END AS height,
  CASE WHEN image.height = 64 AND image.width = 64 THEN 32 ELSE image.width END AS width,
  CASE WHEN image.height = 64 AND image.width = 64 THEN
    list_transform(range(32 * 32 * image.channels), lambda i: image.pixels[
      ((i // (32 * image.channels)) * 2 * 64 + ((i // image.channels) % 32) * 2)
        * image.channels + (i % image.channels) + 1])
  ELSE image.pixels END AS pixels
FROM ({VALID_SCENES_SQL})
"""

CENTER_CROP_SQL = f"""
WITH v AS (SELECT image_id, image, (image.height - 32) // 2 AS top, (image.width - 32) // 2 AS lft
           FROM ({VALID_SCENES_SQL}) WHERE image.height >= 32 AND image.width >= 32)
SELECT image_id, CAST(top AS INTEGER) AS top, CAST(lft AS INTEGER) AS left,
  list_transform(range(32 * 32 * image.channels), lambda i: image.pixels[
    ((top + i // (32 * image.channels)) * image.width + lft + (i // image.channels) % 32)
      * image.channels + (i % image.channels) + 1]) AS pixels
FROM v
"""


def _bilinear_sql(oh: str, ow: str, h: str = "image.height", w: str = "image.width",
                  pixels: str = "image.pixels") -> str:
    """A DuckDB list expression resizing an RGB image to oh x ow by the bilinear rule:
    per axis src = (dst + 0.5) * (in / out) - 0.5, taps max(floor(src), 0) and
    min(ceil(src), in - 1), upper weight src - floor(src); rows are blended, then columns."""
    sy = f"((i // ({ow} * 3)) + 0.5) * ({h}::DOUBLE / {oh}) - 0.5"
    sx = f"(((i // 3) % {ow}) + 0.5) * ({w}::DOUBLE / {ow}) - 0.5"
    y0, y1 = f"greatest(floor({sy}), 0)::BIGINT", f"least(ceil({sy}), {h} - 1)::BIGINT"
    x0, x1 = f"greatest(floor({sx}), 0)::BIGINT", f"least(ceil({sx}), {w} - 1)::BIGINT"
    fy, fx = f"({sy} - floor({sy}))", f"({sx} - floor({sx}))"

    def px(y: str, x: str) -> str:
        return f"{pixels}[({y} * {w} + {x}) * 3 + i % 3 + 1]::DOUBLE"

    def row(x: str) -> str:
        return f"({px(y0, x)} * (1 - {fy}) + {px(y1, x)} * {fy})"
    return (f"list_transform(range({oh} * {ow} * 3), lambda i: "
            f"CAST({row(x0)} * (1 - {fx}) + {row(x1)} * {fx} AS FLOAT))")


RESIZE_BILINEAR_SQL = f"""
SELECT image_id, {_bilinear_sql('64', '64')} AS pixels
FROM ({VALID_SCENES_SQL}) WHERE image.channels = 3
"""

RESIZE_SHORT_SIDE_SQL = f"""
WITH v AS (
  SELECT image_id, image,
         CAST(image.height * 32 // least(image.height, image.width) AS INTEGER) AS new_h,
         CAST(image.width * 32 // least(image.height, image.width) AS INTEGER) AS new_w
  FROM ({VALID_SCENES_SQL}) WHERE image.channels = 3)
SELECT image_id, new_h, new_w, {_bilinear_sql('new_h', 'new_w')} AS pixels FROM v
"""
