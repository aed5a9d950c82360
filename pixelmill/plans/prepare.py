"""Training-data presets: from raw tables to normalized, shuffled, full batches.

Every preset follows the same plan, which keeps wide pixel rows off the shuffles:

1. work out which rows qualify on narrow columns (ids, fingerprints, labels);
2. give the qualifying ids their (batch_id, slot) from a reproducible permutation, computed on
   ids alone (see :mod:`pixelmill.operators.positions`);
3. join the positions back to the raw rows and only then resize and normalize, so the float
   pixels are produced once, on the side of the join that holds the images.

Normalized pixels are float32(float32(v / 127.5) - 1). A batch holds exactly ``b`` rows and the
short remainder is dropped. With ``shuffle=False`` batches follow the order of ids or paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions import pixels as fi
from ..functions.geometry import image_struct, resized_center_crop, rgb_resized
from ..operators import batching as ob
from ..operators import images as oi
from ..operators import labels as ol
from ..session import scratch_path
from ..sources import files as sf
from ..sources import photos as sp
from ..sources.tables import read_table
from . import files as pf
from . import labelled as pl

# Training batch size of every preset; the short last batch is dropped.
BATCH = 128

# Consecutive batches that a written shard keeps together.
BATCH_RUN = 16

# Columns of a written shard; the epoch comes from the folder name.
SHARD_SCHEMA = "batch_id long, slot int, image_id long, pixels array<float>, epoch int"

# Presets selectable by name, as the command line offers them.
PRESET_NAMES = ("lsun", "faces", "imagenet", "cifar10", "svhn", "mnist")

# Splits of the house-digit preset; validation is the head of the train split.
SVHN_SPLITS = ("train", "test", "extra", "validation")


def _batched(ids: DataFrame, id_col: str, b: int, seed: int, shuffle: bool) -> DataFrame:
    return ob.assign_batches(ids, b, id_col, shuffle=shuffle, seed=seed)


# ---- scenes ---------------------------------------------------------------------------------

def _scene_rows(spark, root, category: str, split: str) -> DataFrame:
    """Rows of one category and split (repeated rows, which are copies, still repeated)."""
    rows = read_table(spark, root, "scene_images")
    return rows.where((ol.named("category") == category.strip().lower())
                      & (ol.named("split") == split.strip().lower())).select("image_id", "image")


def scene_quarantine(spark: SparkSession, root: str, category: str = "bedroom",
                     split: str = "train") -> DataFrame:
    """(image_id, reason) of the chosen scene rows whose image is set aside."""
    rows = _scene_rows(spark, root, category, split)
    return oi.quarantine(rows).select("image_id", "reason").distinct()


def prepare_scenes(spark: SparkSession, root: str, category: str = "bedroom",
                   split: str = "train", dedup: bool = True, b: int = BATCH,
                   seed: int = 0, size: int = 64, shuffle: bool = True) -> DataFrame:
    """(image_id, batch_id, slot, pixels): one scene category as normalized 64x64 batches.

    Valid images are made RGB and resized bilinearly. With dedup, resized values are clipped
    and rounded half to even, fingerprinted, and only the lowest id per fingerprint is kept;
    the fingerprint pass outputs one string per image, so dedup shuffles no pixels. Survivors
    are resized again after the join, which costs less than shuffling their float pixels.
    """
    table = _scene_rows(spark, root, category, split)
    rows = oi.valid_images(table)
    resized = rgb_resized("image", size, size)
    if dedup:
        rounded = fi.quantize_round_values(resized)
        # Copies share id and fingerprint, so the lowest id needs no removal of copies first.
        fps = rows.select("image_id", fi.fingerprint_of_rgb(rounded, size, size)
                           .alias("fingerprint"))
        ids = fps.groupBy("fingerprint").agg(F.min("image_id").alias("image_id"))
        values = fi.quantize_round_values(resized).cast("array<double>")
    else:
        ids = rows.select("image_id")
        values = resized.cast("array<double>")
    placed = _batched(ids, "image_id", b, seed, shuffle)
    # Only valid images have a position, so what the join lets through needs no second check.
    joined = oi.first_copies(table).join(placed, "image_id")
    return joined.select(
        "image_id", "batch_id", "slot", fi.normalize_values(values).alias("pixels"))


# ---- photo folders ----------------------------------------------------------------------------

def _decoded_in_place(files: DataFrame, placed: DataFrame) -> DataFrame:
    """Decoded images with their batch and slot. The compressed files cross the join, not the
    pixels, which are many times larger."""
    both = files.select("path", "content").join(placed, "path")
    return both.withColumn("d", codecs.decode_image("content")).select(
        "path", "batch_id", "slot", "d.height", "d.width", "d.pixels")


def faces_batches(files: DataFrame, folder: str, b: int = BATCH, seed: int = 0,
                  size: int = 64, shuffle: bool = True) -> DataFrame:
    """(path, batch_id, slot, pixels) from any file listing (path, content), for example a
    folder read with :func:`pixelmill.sources.files.read_image_folder`."""
    picked = sf.image_files(files, folder)
    decodable = pf.decoded(picked).where(F.col("reason").isNull())
    placed = _batched(decodable.select("path"), "path", b, seed, shuffle)
    images = _decoded_in_place(picked, placed)
    img = image_struct(F.col("height"), F.col("width"), 3, F.col("pixels"))
    truncated = fi.quantize_truncate_values(rgb_resized(img, size, size))
    return images.select(
        "path", "batch_id", "slot",
        fi.normalize_values(truncated.cast("array<double>")).alias("pixels"))


def prepare_faces(spark: SparkSession, root: str, folder: str | None = None, b: int = BATCH,
                  seed: int = 0, size: int = 64, shuffle: bool = True) -> DataFrame:
    """(path, batch_id, slot, pixels): a flat photo folder as normalized 64x64 batches.

    Decodable files are resized bilinearly, truncated to whole numbers without clipping, and
    normalized. A missing or empty folder is an error. Without ``folder``, the folder of the
    file table holding the most image files is used.
    """
    files = pf.photo_files(spark, root)
    return faces_batches(files, folder if folder is not None else sf.busiest_folder(files),
                         b, seed, size, shuffle)


def prepare_faces_rejects(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    files = pf.photo_files(spark, root)
    picked = sf.image_files(files, folder if folder is not None else sf.busiest_folder(files))
    return pf.decoded(picked).where(F.col("reason").isNotNull()).select("path", "reason")


def jpeg_photos(spark: SparkSession, folder: str, size: int = 64) -> DataFrame:
    """(name, height, width, pixels) of every whole photo directly in ``folder``: height and width as
    stored, pixels resized to ``size`` x ``size`` and normalized. Photos are decoded by the JVM, so
    JPEG files work; the files left out are in :func:`jpeg_photo_rejects`."""
    photos = sp.read_photos(spark, folder).where(F.col("reason").isNull())
    return photos.select(_file_name("path").alias("name"), "image.height", "image.width",
                         sp.training_pixels(size).alias("pixels"))


def jpeg_photo_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(name, reason) of the files in ``folder`` that cannot be decoded or are cut off."""
    return sp.read_photos(spark, folder).where(F.col("reason").isNotNull()).select(
        _file_name("path").alias("name"), "reason")


def jpeg_batches(spark: SparkSession, folder: str, b: int = BATCH, seed: int = 0, size: int = 64,
                 shuffle: bool = True) -> DataFrame:
    """(name, batch_id, slot, pixels): a folder of JPEG photos as normalized training batches, as
    :func:`faces_batches` makes them from a file listing."""
    photos = sp.read_photos(spark, folder).where(F.col("reason").isNull()).select(
        _file_name("path").alias("name"), "image")
    placed = _batched(photos.select("name"), "name", b, seed, shuffle)
    return photos.join(placed, "name").select(
        "name", "batch_id", "slot", sp.training_pixels(size).alias("pixels"))


def _file_name(path: str) -> Column:
    return F.regexp_extract(path, "([^/]*)$", 1)


def cropped_batches(files: DataFrame, tree_root: str, b: int = BATCH,
                    pre_resize: tuple[int, int] | None = (64, 64), target: int = 32,
                    seed: int = 0, shuffle: bool = True) -> DataFrame:
    """(path, batch_id, slot, pixels) of centre crops from any file listing (path, content)."""
    picked = sf.image_files(files, tree_root, recursive=True)
    decodable = pf.decoded(picked).where(F.col("reason").isNull())
    placed = _batched(decodable.select("path"), "path", b, seed, shuffle)
    images = _decoded_in_place(picked, placed)
    crop = resized_center_crop("height", "width", "pixels", target, pre_resize)
    return images.select(
        "path", "batch_id", "slot", fi.normalize_values(crop.cast("array<double>")).alias("pixels"))


def prepare_cropped(spark: SparkSession, root: str, tree_root: str | None = None,
                    b: int = BATCH, pre_resize: tuple[int, int] | None = (64, 64),
                    target: int = 32, seed: int = 0, shuffle: bool = True) -> DataFrame:
    """(path, batch_id, slot, pixels): a photo folder tree as normalized 32x32 centre crops.

    Each image is resized to ``pre_resize`` (if set), then its short side to ``target``, and
    the centred square is cut; the floats are never rounded before normalizing.
    """
    files = pf.photo_files(spark, root)
    return cropped_batches(files, tree_root if tree_root is not None
                           else sf.common_folder(files), b, pre_resize, target, seed, shuffle)


def prepare_cropped_rejects(spark: SparkSession, root: str,
                            tree_root: str | None = None) -> DataFrame:
    files = pf.photo_files(spark, root)
    picked = sf.image_files(files, tree_root if tree_root is not None
                            else sf.common_folder(files), recursive=True)
    return pf.decoded(picked).where(F.col("reason").isNotNull()).select("path", "reason")


# ---- labelled collection ----------------------------------------------------------------------

def _rgb32(rows: DataFrame) -> DataFrame:
    return oi.valid_images(rows, channels=(3,), height=32, width=32)


def labelled_quarantine(spark: SparkSession, root: str, dataset: str, split: str,
                        channels=(3,), height: int = 32, width: int = 32) -> DataFrame:
    """(image_id, reason) of the rows of a dataset split whose image is set aside."""
    rows = ol.dataset_rows(pl.labelled(spark, root), dataset, split)
    return oi.quarantine(rows, channels=channels, height=height, width=width) \
        .select("image_id", "reason")


def prepare_unlabelled_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, reason) of object training rows set aside for an image that is not a valid
    32x32 RGB image."""
    return labelled_quarantine(spark, root, "objects", "train")


def prepare_grayscale_quarantine(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """(image_id, reason) of handwritten rows set aside for an image that is not a valid
    28x28 one-channel image."""
    return labelled_quarantine(spark, root, "handwritten", split, channels=(1,), height=28,
                               width=28)


def prepare_unlabelled(spark: SparkSession, root: str, b: int = BATCH, seed: int = 0,
                       split: str = "train", shuffle: bool = True) -> DataFrame:
    """(image_id, batch_id, slot, pixels): valid object images, labels ignored."""
    rows = _rgb32(ol.dataset_rows(pl.labelled(spark, root), "objects", split))
    placed = _batched(rows.select("image_id"), "image_id", b, seed, shuffle)
    return rows.join(placed, "image_id").select(
        "image_id", "batch_id", "slot", fi.normalize_values("image.pixels").alias("pixels"))


def _labelled_checked(spark, root) -> DataFrame:
    rows = ol.dataset_rows(pl.labelled(spark, root), "objects")
    rows = rows.where(ol.named("split").isin("train", "test"))
    reason = F.coalesce(fi.image_reason("image", (3,), 32, 32), ol.label_reason("label"))
    return rows.withColumn("reason", reason)


def prepare_labelled(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, split, pixels, label): object train and test images, normalized, unbatched."""
    rows = _labelled_checked(spark, root).where(F.col("reason").isNull())
    return rows.select("image_id", F.lower(F.trim("split")).alias("split"),
                       fi.normalize_values("image.pixels").alias("pixels"),
                       ol.plain_label("label").alias("label"))


def prepare_labelled_rejects(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, split, reason) of object rows with an invalid image or label."""
    return _labelled_checked(spark, root).where(F.col("reason").isNotNull()) \
        .select("image_id", "split", "reason")


def prepare_labelled_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per split: kept rows and their shape (32, 32, 3)."""
    rows = _labelled_checked(spark, root).where(F.col("reason").isNull())
    return (rows.groupBy(F.lower(F.trim("split")).alias("split"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("split", "rows", F.lit(32).alias("height"), F.lit(32).alias("width"),
                    F.lit(3).alias("channels")))


def prepare_balanced(spark: SparkSession, root: str, split: str = "train",
                     num_labeled: int | None = None, b: int = BATCH, seed: int = 42,
                     validation_rows: int = 10000, classes: int = 10,
                     shuffle: bool = True) -> DataFrame:
    """(image_id, label, batch_id, slot, pixels): a house-digit split as normalized batches.

    ``validation`` is the head of the train split by id. With ``num_labeled``, each class keeps
    min(eligible, num_labeled // classes) rows, chosen reproducibly by the seed.
    """
    sp = split.strip().lower()
    if sp not in SVHN_SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {list(SVHN_SPLITS)}")
    digits = pl.labelled(spark, root)
    if sp == "validation":
        train = ol.dataset_rows(digits, "digits", "train")
        rows = train.join(pl.head_ids(train.select("image_id"), validation_rows)
                          .select("image_id"), "image_id", "left_semi")
    else:
        rows = ol.dataset_rows(digits, "digits", sp)
    rows = _rgb32(rows).withColumn("label", ol.plain_label("label", classes)) \
        .where(F.col("label").isNotNull())
    ids = rows.select("image_id", "label")
    if num_labeled is not None:
        ids = pl.sample_per_class(ids, num_labeled // classes, seed)
    placed = _batched(ids.select("image_id"), "image_id", b, seed, shuffle)
    return rows.join(placed, "image_id").select(
        "image_id", "label", "batch_id", "slot",
        fi.normalize_values("image.pixels").alias("pixels"))


def prepare_grayscale(spark: SparkSession, root: str, split: str = "train", b: int = BATCH,
                      seed: int = 0, target_size=None, shuffle: bool = True) -> DataFrame:
    """(image_id, batch_id, slot, pixels): valid 28x28 handwritten digits as three-channel
    normalized batches. ``target_size`` is accepted and ignored: these images are not resized."""
    rows = ol.dataset_rows(pl.labelled(spark, root), "handwritten", split)
    rows = oi.valid_images(rows, channels=(1,), height=28, width=28)
    placed = _batched(rows.select("image_id"), "image_id", b, seed, shuffle)
    rgb = fi.gray_to_rgb_values("image.pixels")
    return rows.join(placed, "image_id").select(
        "image_id", "batch_id", "slot", fi.normalize_values(rgb).alias("pixels"))


def prepare_unshuffled(spark: SparkSession, root: str, split: str = "train",
                       b: int = BATCH) -> DataFrame:
    """(dataset, image_id, batch_id, slot, pixels): the images of every labelled dataset as
    normalized batches in id order, so that an evaluation can be repeated batch by batch."""
    parts = {
        "objects": prepare_unlabelled(spark, root, b, split=split, shuffle=False),
        "digits": prepare_balanced(spark, root, split, b=b, shuffle=False),
        "handwritten": prepare_grayscale(spark, root, split, b, shuffle=False),
    }
    named = [rows.select(F.lit(name).alias("dataset"), "image_id", "batch_id", "slot", "pixels")
             for name, rows in parts.items()]
    return named[0].union(named[1]).union(named[2])


# ---- shards and presets by name ------------------------------------------------------------

def write_training_shards(spark: SparkSession, root: str, epochs: int = 10, b: int = BATCH,
                          seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Write ``epochs`` epochs of shuffled, normalized object-image batches as Parquet shards
    partitioned by epoch, and return the shards as read back.

    Each epoch's permutation is computed on ids; the pixels join once per (epoch, image).
    Runs of ``BATCH_RUN`` batches stay together and are sorted by slot, so each file holds whole
    batches that a trainer can stream in order. A rerun replaces all
    shards of the folder, also those of epochs that it does not produce.
    """
    target = out_dir or scratch_path(spark, "shards")
    rows = _rgb32(ol.dataset_rows(pl.labelled(spark, root), "objects", "train"))
    schedule = ob.epoch_schedule(rows.select("image_id"), epochs, b, seed)
    # Only valid images have a place, so the rows that the join lets through need no second check.
    raw = ol.dataset_rows(pl.labelled(spark, root), "objects", "train").select("image_id", "image")
    placed = schedule.join(raw, "image_id").repartition(
        "epoch", F.floor(F.col("batch_id") / BATCH_RUN)).sortWithinPartitions(
        "epoch", "batch_id", "slot")
    (placed.select("epoch", "batch_id", "slot", "image_id",
                   fi.normalize_values("image.pixels").alias("pixels"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("epoch").parquet(target))
    back = spark.read.schema(SHARD_SCHEMA).parquet(target)
    return back.select(F.col("epoch").cast("int"), "batch_id", "slot", "image_id", "pixels")


def prepare_by_name(spark: SparkSession, root: str, name: str = "cifar10",
                    **params) -> DataFrame:
    """(id, batch_id, slot, pixels) of a preset chosen by case-insensitive name.

    lsun: scenes; faces: a flat photo folder (``folder`` required); imagenet: a folder tree,
    centre-cropped; cifar10: unlabelled objects; svhn: house digits; mnist: handwritten digits.
    """
    key = name.strip().lower()
    if key == "lsun":
        out = prepare_scenes(spark, root, **params)
    elif key == "faces":
        if not params.get("folder"):
            raise ValueError("the faces preset needs a folder")
        out = prepare_faces(spark, root, **params)
    elif key == "imagenet":
        out = prepare_cropped(spark, root, **params)
    elif key == "cifar10":
        out = prepare_unlabelled(spark, root, **params)
    elif key == "svhn":
        out = prepare_balanced(spark, root, **params)
    elif key == "mnist":
        out = prepare_grayscale(spark, root, **params)
    else:
        raise ValueError(f"unknown dataset name {name!r}; expected one of {list(PRESET_NAMES)}")
    id_col = "path" if key in ("faces", "imagenet") else "image_id"
    return out.select(F.col(id_col).cast("string").alias("id"), "batch_id", "slot", "pixels")




# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

def _objects_checked_sql() -> str:
    from .scenes import _REASON_CASE
    rgb32 = (_REASON_CASE.replace("image.height < 1 OR image.width < 1",
                                  "image.height <> 32 OR image.width <> 32")
             .replace("image.channels NOT IN (1, 3, 4)", "image.channels <> 3"))
    return f"""
SELECT image_id, split, image, label, coalesce({rgb32}, CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN len(label) = 0 THEN 'empty_label'
    WHEN len(label) > 1 THEN 'many_labels'
    WHEN label[1] IS NULL OR label[1] < 0 OR label[1] > 9 THEN 'label_out_of_range'
  END) AS reason
FROM labelled_images
WHERE lower(trim(dataset)) = 'objects' AND lower(trim(split)) IN ('train', 'test')
"""


PREPARE_LABELLED_REJECTS_SQL = f"""
SELECT image_id, split, reason FROM ({_objects_checked_sql()}) WHERE reason IS NOT NULL
"""

PREPARE_LABELLED_PROFILE_SQL = f"""
SELECT lower(trim(split)) AS split, count(*) AS rows, 32 AS height, 32 AS width, 3 AS channels
FROM ({_objects_checked_sql()}) WHERE reason IS NULL GROUP BY 1
"""

PREPARE_LABELLED_SQL = f"""
SELECT image_id, lower(trim(split)) AS split,
       list_transform(image.pixels, lambda x: CAST(CAST(x::DOUBLE / 127.5::DOUBLE AS FLOAT)
                                                   - 1.0::FLOAT AS FLOAT)) AS pixels,
       label[1] AS label
FROM ({_objects_checked_sql()}) WHERE reason IS NULL
"""


def _quarantine_sql(where: str, size: int, channels: int, table: str = "labelled_images") -> str:
    from .scenes import _REASON_CASE
    case = (_REASON_CASE.replace("image.height < 1 OR image.width < 1",
                                 f"image.height <> {size} OR image.width <> {size}")
            .replace("image.channels NOT IN (1, 3, 4)", f"image.channels <> {channels}"))
    return f"""
SELECT image_id, reason FROM (SELECT image_id, {case} AS reason FROM {table} WHERE {where})
WHERE reason IS NOT NULL
"""


PREPARE_UNLABELLED_QUARANTINE_SQL = _quarantine_sql(
    "lower(trim(dataset)) = 'objects' AND lower(trim(split)) = 'train'", 32, 3)

PREPARE_GRAYSCALE_QUARANTINE_SQL = _quarantine_sql(
    "lower(trim(dataset)) = 'handwritten' AND lower(trim(split)) = 'train'", 28, 1)


def _scene_quarantine_sql() -> str:
    from .scenes import _REASON_CASE
    return f"""
SELECT DISTINCT image_id, reason FROM (
  SELECT image_id, {_REASON_CASE} AS reason FROM scene_images
  WHERE lower(trim(category)) = 'bedroom' AND lower(trim(split)) = 'train')
WHERE reason IS NOT NULL
"""


PREPARE_SCENES_QUARANTINE_SQL = _scene_quarantine_sql()


_NORMALIZED = ("list_transform({px}, lambda x: CAST(CAST(x::DOUBLE / 127.5::DOUBLE AS FLOAT) "
               "- 1.0::FLOAT AS FLOAT))")


def _batched_sql(rows: str, seed: int, extra: str = "") -> str:
    """Rows (with image_id) in md5('seed:0:id') order cut into full batches of 128."""
    return f"""
WITH r AS ({rows}),
p AS (SELECT *, row_number() OVER (ORDER BY md5('{seed}:0:' || image_id), image_id) - 1 AS pos,
             count(*) OVER () AS n FROM r)
SELECT image_id{extra}, pos // 128 AS batch_id, CAST(pos % 128 AS INTEGER) AS slot, pixels
FROM p WHERE pos < n - n % 128
"""


def _valid_sql(dataset: str, split: str, size: int, channels: int) -> str:
    return (f"lower(trim(dataset)) = '{dataset}' AND lower(trim(split)) = '{split}' "
            f"AND image IS NOT NULL AND image.height = {size} AND image.width = {size} "
            f"AND image.channels = {channels} AND image.pixels IS NOT NULL "
            f"AND len(image.pixels) = {size * size * channels} "
            f"AND list_count(image.pixels) = len(image.pixels) "
            f"AND list_min(image.pixels) >= 0 AND list_max(image.pixels) <= 255")


PREPARE_UNLABELLED_SQL = _batched_sql(
    f"SELECT image_id, {_NORMALIZED.format(px='image.pixels')} AS pixels FROM labelled_images "
    f"WHERE {_valid_sql('objects', 'train', 32, 3)}", 0)

PREPARE_BY_NAME_SQL = f"""
SELECT CAST(image_id AS VARCHAR) AS id, batch_id, slot, pixels FROM ({PREPARE_UNLABELLED_SQL})
"""

PREPARE_BALANCED_SQL = _batched_sql(
    f"SELECT image_id, label[1] AS label, {_NORMALIZED.format(px='image.pixels')} AS pixels "
    f"FROM labelled_images WHERE {_valid_sql('digits', 'train', 32, 3)} "
    f"AND label IS NOT NULL AND len(label) = 1 AND label[1] BETWEEN 0 AND 9", 42, ", label")

PREPARE_GRAYSCALE_SQL = _batched_sql(
    "SELECT image_id, " + _NORMALIZED.format(
        px="flatten(list_transform(image.pixels, lambda v: [v, v, v]))") + " AS pixels "
    f"FROM labelled_images WHERE {_valid_sql('handwritten', 'train', 28, 1)}", 0)

WRITE_TRAINING_SHARDS_SQL = f"""
WITH r AS (SELECT image_id, {_NORMALIZED.format(px='image.pixels')} AS pixels
           FROM labelled_images WHERE {_valid_sql('objects', 'train', 32, 3)}),
e AS (SELECT r.*, CAST(k AS INTEGER) AS epoch FROM r CROSS JOIN range(1, 11) AS t(k)),
p AS (SELECT *, row_number() OVER (PARTITION BY epoch
                                   ORDER BY md5('0:' || epoch || ':' || image_id), image_id) - 1
                  AS pos,
             count(*) OVER (PARTITION BY epoch) AS n FROM e)
SELECT epoch, pos // 128 AS batch_id, CAST(pos % 128 AS INTEGER) AS slot, image_id, pixels
FROM p WHERE pos < n - n % 128
"""


def _prepare_scenes_sql() -> str:
    from .scenes import VALID_SCENES_SQL, _bilinear_sql
    rgb = ("CASE image.channels WHEN 3 THEN image.pixels "
           "WHEN 1 THEN flatten(list_transform(image.pixels, lambda v: [v, v, v])) "
           "ELSE list_transform(range(image.height * image.width * 3), "
           "lambda i: image.pixels[(i // 3) * 4 + i % 3 + 1]) END")
    resized = _bilinear_sql("64", "64", "h", "w", "rgb")
    even = ("list_transform(range(32 * 32), lambda j: "
            "q[((j // 32) * 2 * 64 + (j % 32) * 2) * 3 + 1] "
            "+ q[((j // 32) * 2 * 64 + (j % 32) * 2) * 3 + 2] "
            "+ q[((j // 32) * 2 * 64 + (j % 32) * 2) * 3 + 3])")
    return f"""
WITH v AS (
  SELECT image_id, image.height AS h, image.width AS w, {rgb} AS rgb
  FROM ({VALID_SCENES_SQL})
  WHERE lower(trim(category)) = 'bedroom' AND lower(trim(split)) = 'train'),
r AS (SELECT image_id, list_transform({resized}, lambda f: round_even(
        least(greatest(f::DOUBLE, 0::DOUBLE), 255::DOUBLE), 0)::BIGINT) AS q FROM v),
s AS (SELECT image_id, q, {even} AS s FROM r),
b AS (SELECT image_id, q, array_to_string(list_transform(s, lambda x:
        CASE WHEN x * 1024 > list_sum(s) THEN '1' ELSE '0' END), '') AS bits FROM s),
f AS (SELECT image_id, q, md5(unbin(bits)) AS fingerprint FROM b),
k AS (SELECT min(image_id) AS image_id FROM f GROUP BY fingerprint),
n AS (SELECT f.image_id, {_NORMALIZED.format(px='f.q')} AS pixels
      FROM f JOIN k USING (image_id)),
p AS (SELECT *, row_number() OVER (ORDER BY md5('0:0:' || image_id), image_id) - 1 AS pos,
             count(*) OVER () AS cnt FROM n)
SELECT image_id, pos // 128 AS batch_id, CAST(pos % 128 AS INTEGER) AS slot, pixels
FROM p WHERE pos < cnt - cnt % 128
"""


PREPARE_SCENES_SQL = _prepare_scenes_sql()
