"""Jobs over the labelled collection: objects (32x32 RGB), house digits (32x32 RGB) and
handwritten digits (28x28 gray).

Each labelled row is unique by ``image_id``. Dataset and split names are compared after
trimming and lower-casing, so the raw names may differ in case or carry stray spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import pixels as fi
from ..operators import batching as ob
from ..operators import dedup as dd
from ..operators import labels as ol
from ..operators import sheets as osh
from ..operators.positions import with_positions
from ..sources.tables import read_table
from .scenes import FINGERPRINTS_SQL

# Splits each dataset offers; anything else is an error rather than an empty result.
DATASET_SPLITS = {
    "objects": ("train", "test"),
    "digits": ("train", "test", "extra"),
    "handwritten": ("train", "test"),
}

# Groups of tasks whose lowest ranks a sample merges first.
TASK_GROUPS = 64


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_images")


def check_split(dataset: str, split: str) -> tuple[str, str]:
    """Normalised (dataset, split), or a ValueError naming the unknown value."""
    ds, sp = dataset.strip().lower(), split.strip().lower()
    if ds not in DATASET_SPLITS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(DATASET_SPLITS)}")
    if sp not in DATASET_SPLITS[ds]:
        raise ValueError(f"unknown split {split!r} for dataset {ds!r}; "
                         f"expected one of {list(DATASET_SPLITS[ds])}")
    return ds, sp


def scan_dataset_split(spark: SparkSession, root: str, dataset: str = "objects",
                       split: str = "train") -> DataFrame:
    """Every row of one dataset and split, unchanged; unknown names raise ValueError."""
    ds, sp = check_split(dataset, split)
    return ol.dataset_rows(labelled(spark, root), ds, sp)


def project_examples(spark: SparkSession, root: str, with_label: bool = True) -> DataFrame:
    """(image_id, image, label): the image, or the image and its label, of every example."""
    label = F.col("label") if with_label else F.lit(None).cast("array<int>").alias("label")
    return labelled(spark, root).select("image_id", "image", label)


def flatten_labels(spark: SparkSession, root: str) -> DataFrame:
    """Object rows with the single class of their label list, null when malformed."""
    rows = ol.dataset_rows(labelled(spark, root), "objects")
    return rows.select("image_id", "split", ol.plain_label("label").alias("label"))


def flatten_labels_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Object rows whose label list is malformed, with the list as stored and the reason."""
    rows = ol.dataset_rows(labelled(spark, root), "objects")
    return (rows.select("image_id", "split", "label", ol.label_reason("label").alias("reason"))
            .where(F.col("reason").isNotNull()))


def filter_by_class(spark: SparkSession, root: str, k: int = 1,
                    split: str = "train") -> DataFrame:
    """House-digit images of one split whose label list is exactly [k]."""
    rows = ol.dataset_rows(labelled(spark, root), "digits", split)
    lab = ol.plain_label("label")
    return rows.where(lab == int(k)).select("image_id", lab.alias("label"))


def gray_to_rgb(spark: SparkSession, root: str) -> DataFrame:
    """Valid one-channel handwritten images with each value repeated into three channels."""
    rows = ol.dataset_rows(labelled(spark, root), "handwritten")
    out = rows.select("image_id", "image.height", "image.width",
                      fi.checked_map("gray_to_rgb", channels=(1,)).alias("pixels"))
    return out.where(F.col("pixels").isNotNull())


def _eligible_digits(spark, root, split: str, classes: int = 10) -> DataFrame:
    rows = ol.dataset_rows(labelled(spark, root), "digits", split)
    lab = ol.plain_label("label", classes)
    return rows.select("image_id", lab.alias("label")).where(F.col("label").isNotNull())


def class_counts(spark: SparkSession, root: str, dataset: str = "digits", split: str = "train",
                 num_labeled: int = 1000, classes: int = 10) -> DataFrame:
    """Per class: eligible rows and how many a balanced sample of num_labeled takes."""
    rows = ol.dataset_rows(labelled(spark, root), dataset, split)
    lab = ol.plain_label("label", classes)
    quota = num_labeled // classes
    counts = rows.select(lab.alias("label")).where(F.col("label").isNotNull()) \
        .groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("take", F.least(F.col("rows"), F.lit(quota).cast("long")))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count per dataset, split and image shape, names as stored."""
    return (labelled(spark, root)
            .groupBy("dataset", "split", F.col("image.height").alias("height"),
                     F.col("image.width").alias("width"), F.col("image.channels").alias("channels"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, dataset, label, image) of the rows with exactly one class."""
    rows = labelled(spark, root).select(
        "image_id", ol.named("dataset").alias("dataset"), ol.plain_label("label").alias("label"),
        "image")
    return rows.where(F.col("label").isNotNull())


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Look-alike images of a dataset that carry different classes: mistakes to settle before a
    classifier is trained or tested on them."""
    return dd.label_conflicts(dd.fingerprints(_classified(spark, root), keep=("dataset", "label")))


def leak_free_folds(spark: SparkSession, root: str, k: int = 5, most: int = 2) -> DataFrame:
    """(image_id, dataset, family, fold): each dataset in ``k`` folds for cross-validation, with
    near look-alikes in one fold, so that no test fold holds a picture of its training folds.

    Families are dealt in turn from the largest to the smallest, so the fold sizes of a dataset
    differ by no more than its largest family.
    """
    if k < 1:
        raise ValueError(f"there must be at least one fold, got {k}")
    families = dd.look_alike_families(_classified(spark, root), most).checkpoint()
    sizes = families.groupBy("dataset", "family").agg((-F.count(F.lit(1))).alias("smaller"))
    folds = with_positions(sizes, ["dataset", "smaller", "family"]).select(
        "family", (F.col("pos") % k).cast("int").alias("fold"))
    return families.join(folds, "family").select("image_id", "dataset", "family", "fold")


def head_ids(ids: DataFrame, n: int, id_col: str = "image_id") -> DataFrame:
    """(id, pos) of the first n rows in ascending id order, or all of them when fewer. Repeated
    ids each keep their place."""
    return with_positions(ids.select(id_col), [id_col]).where(F.col("pos") < n)


def head_slice(spark: SparkSession, root: str, dataset: str = "digits", split: str = "train",
               n: int = 10000) -> DataFrame:
    """The first n rows of a dataset split by image_id, with their 0-based place."""
    rows = ol.dataset_rows(labelled(spark, root), dataset, split)
    return head_ids(rows.select("image_id"), n)


def validation_split(spark: SparkSession, root: str, n: int = 10000,
                     disjoint: bool = False) -> DataFrame:
    """(image_id, part): the head of the digits train split as validation, the rest as train
    (or every row as train when ``disjoint`` is false, as the original loader does)."""
    ids = ol.dataset_rows(labelled(spark, root), "digits", "train").select("image_id")
    head = head_ids(ids, n).select("image_id")
    validation = head.withColumn("part", F.lit("validation"))
    train = ids.join(head, "image_id", "left_anti") if disjoint else ids
    return train.withColumn("part", F.lit("train")).unionByName(validation)


def sample_per_class(rows: DataFrame, quota: int, seed: int = 42, id_col: str = "image_id",
                     label: str = "label") -> DataFrame:
    """Up to ``quota`` rows per class, without replacement, reproducibly.

    Rows are ranked by ``md5('seed:class:id')``, so the choice depends only on the seed and the
    data. The lowest ranks are found twice, within groups of tasks and then within the class, so
    every task ships ``quota`` rows of a class at most and no table is sorted.
    """
    keyed = rows.withColumn("__key", ob.shuffle_key(seed, F.col(label), id_col)).withColumn(
        "__tasks", F.spark_partition_id() % TASK_GROUPS)
    for group in ([label, "__tasks"], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("__key", id_col))
        keyed = keyed.withColumn("__place", place).where(F.col("__place") <= quota)
    return keyed.select(*rows.columns)


def balanced_sample(spark: SparkSession, root: str, num_labeled: int = 1000, classes: int = 10,
                    split: str = "train", seed: int = 42) -> DataFrame:
    """min(eligible, num_labeled // classes) digit images per class, chosen reproducibly."""
    eligible = _eligible_digits(spark, root, split, classes)
    return sample_per_class(eligible, num_labeled // classes, seed).select("image_id", "label")


def _object_train_ids(spark, root) -> DataFrame:
    return ol.dataset_rows(labelled(spark, root), "objects", "train").select("image_id")


def shuffle_examples(spark: SparkSession, root: str, seed: int = 0, epoch: int = 0) -> DataFrame:
    """(image_id, pos): a reproducible permutation of the object training images."""
    return ob.shuffle_positions(_object_train_ids(spark, root), seed, epoch)


def epoch_schedule(spark: SparkSession, root: str, epochs: int = 10, batch_size: int = 128,
                   seed: int = 0) -> DataFrame:
    """Full shuffled batches of the object training images for each of ``epochs`` epochs."""
    return ob.epoch_schedule(_object_train_ids(spark, root), epochs, batch_size, seed)


def contact_sheets(spark: SparkSession, root: str, g: int = 4) -> DataFrame:
    """Valid 32x32 RGB object images in id order, tiled g x g per sheet."""
    rows = ol.dataset_rows(labelled(spark, root), "objects")
    # The check runs once; the sheets then take the images by their ids.
    valid = rows.where(fi.is_valid_image("image", channels=(3,), height=32, width=32))
    return osh.contact_sheets(rows.select("image_id", F.col("image.pixels").alias("pixels")),
                              ["image_id"], g, 32, 32, keep=valid.select("image_id").checkpoint())


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

# One well-formed class per row: a one-element list holding 0 to 9, else null.
_PLAIN_LABEL = ("CASE WHEN label IS NOT NULL AND len(label) = 1 AND label[1] BETWEEN 0 AND 9 "
                "THEN label[1] END")

SCAN_DATASET_SPLIT_SQL = """
SELECT image_id, dataset, split, image, label FROM labelled_images
WHERE lower(trim(dataset)) = 'objects' AND lower(trim(split)) = 'train'
"""

PROJECT_EXAMPLES_SQL = "SELECT image_id, image, label FROM labelled_images"

FLATTEN_LABELS_SQL = f"""
SELECT image_id, split, {_PLAIN_LABEL} AS label FROM labelled_images
WHERE lower(trim(dataset)) = 'objects'
"""

FILTER_BY_CLASS_SQL = f"""
SELECT image_id, {_PLAIN_LABEL} AS label FROM labelled_images
WHERE lower(trim(dataset)) = 'digits' AND lower(trim(split)) = 'train' AND {_PLAIN_LABEL} = 1
"""

GRAY_TO_RGB_SQL = """
SELECT image_id, image.height AS height, image.width AS width,
       flatten(list_transform(image.pixels, lambda x: [x, x, x])) AS pixels
FROM labelled_images
WHERE lower(trim(dataset)) = 'handwritten' AND image IS NOT NULL
  AND image.height >= 1 AND image.width >= 1 AND image.channels = 1
  AND image.pixels IS NOT NULL AND len(image.pixels) = image.height * image.width
  AND list_count(image.pixels) = len(image.pixels)
  AND coalesce(list_min(image.pixels) >= 0 AND list_max(image.pixels) <= 255, true)
"""

CLASS_COUNTS_SQL = f"""
SELECT label, count(*) AS rows, least(count(*), 100) AS take FROM (
  SELECT {_PLAIN_LABEL} AS label FROM labelled_images
  WHERE lower(trim(dataset)) = 'digits' AND lower(trim(split)) = 'train')
WHERE label IS NOT NULL GROUP BY label
"""

DATASET_PROFILE_SQL = """
SELECT dataset, split, image.height AS height, image.width AS width,
       image.channels AS channels, count(*) AS rows
FROM labelled_images GROUP BY ALL
"""

_DIGITS_TRAIN = ("SELECT image_id FROM labelled_images WHERE lower(trim(dataset)) = 'digits' "
                 "AND lower(trim(split)) = 'train'")

HEAD_SLICE_SQL = f"""
SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos
FROM ({_DIGITS_TRAIN}) QUALIFY pos < 10000
"""

VALIDATION_SPLIT_SQL = f"""
SELECT image_id, 'train' AS part FROM ({_DIGITS_TRAIN})
UNION ALL
SELECT image_id, 'validation' AS part FROM ({_DIGITS_TRAIN}) ORDER BY image_id LIMIT 10000
"""

FLATTEN_LABELS_REJECTS_SQL = """
SELECT image_id, split, label, CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN len(label) = 0 THEN 'empty_label'
    WHEN len(label) > 1 THEN 'many_labels'
    WHEN label[1] IS NULL OR label[1] < 0 OR label[1] > 9 THEN 'label_out_of_range'
  END AS reason
FROM labelled_images
WHERE lower(trim(dataset)) = 'objects'
  AND (label IS NULL OR len(label) <> 1 OR label[1] IS NULL OR label[1] NOT BETWEEN 0 AND 9)
"""

# Valid 32x32 RGB object images in id order, tiled 4 x 4 per sheet; empty cells are 0. Output
# value i of a 128x128x3 sheet sits at row i // 384, column (i // 3) % 128, channel i % 3.
CONTACT_SHEETS_SQL = """
WITH v AS (
  SELECT image_id, image.pixels AS p FROM labelled_images
  WHERE lower(trim(dataset)) = 'objects' AND image IS NOT NULL AND image.height = 32
    AND image.width = 32 AND image.channels = 3 AND image.pixels IS NOT NULL
    AND len(image.pixels) = 3072 AND list_count(image.pixels) = 3072
    AND list_min(image.pixels) >= 0 AND list_max(image.pixels) <= 255),
o AS (SELECT p, row_number() OVER (ORDER BY image_id) - 1 AS pos FROM v),
s AS (SELECT pos // 16 AS sheet_id, count(*) AS images,
             list(p ORDER BY pos) AS imgs, list(pos % 16 ORDER BY pos) AS cells
      FROM o GROUP BY 1)
SELECT sheet_id, CAST(images AS INTEGER) AS images, 128 AS height, 128 AS width,
  list_transform(range(128 * 128 * 3), lambda i: coalesce(
    imgs[list_position(cells, ((i // 384) // 32) * 4 + ((i // 3) % 128) // 32)][
      (((i // 384) % 32) * 32 + ((i // 3) % 128) % 32) * 3 + i % 3 + 1], 0)) AS pixels
FROM s
"""

# Reproducible orders are md5('seed:epoch:id') ascending, ties by id (never met in practice).
_OBJECT_TRAIN = ("SELECT image_id FROM labelled_images WHERE lower(trim(dataset)) = 'objects' "
                 "AND lower(trim(split)) = 'train'")

SHUFFLE_EXAMPLES_SQL = f"""
SELECT image_id, row_number() OVER (ORDER BY md5('0:0:' || image_id), image_id) - 1 AS pos
FROM ({_OBJECT_TRAIN})
"""

EPOCH_SCHEDULE_SQL = f"""
WITH e AS (SELECT o.image_id, CAST(k AS INTEGER) AS epoch
           FROM ({_OBJECT_TRAIN}) o CROSS JOIN range(1, 11) AS t(k)),
p AS (SELECT epoch, image_id,
             row_number() OVER (PARTITION BY epoch
                                ORDER BY md5('0:' || epoch || ':' || image_id), image_id) - 1 AS pos,
             count(*) OVER (PARTITION BY epoch) AS n
      FROM e)
SELECT epoch, pos // 128 AS batch_id, CAST(pos % 128 AS INTEGER) AS slot, image_id
FROM p WHERE pos < n - n % 128
"""

BALANCED_SAMPLE_SQL = f"""
WITH d AS (
  SELECT image_id, {_PLAIN_LABEL} AS label FROM labelled_images
  WHERE lower(trim(dataset)) = 'digits' AND lower(trim(split)) = 'train')
SELECT image_id, label FROM d WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label
                           ORDER BY md5('42:' || label || ':' || image_id), image_id) <= 100
"""

# Rows with one class in the form that the fingerprint statements read.
CLASSIFIED_SQL = """
scene_images AS (
  SELECT * REPLACE (lower(trim(split)) AS split), lower(trim(dataset)) AS category, label[1] AS class
  FROM labelled_images WHERE len(label) = 1 AND label[1] BETWEEN 0 AND 9)
"""

LABEL_CONFLICTS_SQL = f"""
WITH {CLASSIFIED_SQL},
c AS (SELECT DISTINCT image_id, category, class FROM scene_images),
f AS (SELECT DISTINCT image_id, category, fingerprint FROM ({FINGERPRINTS_SQL}))
SELECT category AS dataset, fingerprint, count(DISTINCT image_id) AS images,
       list_sort(list(DISTINCT class)) AS labels, min(image_id) AS first_id
FROM f JOIN c USING (image_id, category) GROUP BY ALL HAVING count(DISTINCT class) > 1
"""
