"""Removing look-alike images by fingerprint, and reports on the look-alike groups.

Matching is by fingerprint equality. The survivor of a group is its lowest id, a ``min``
aggregate that Spark combines inside each map task, so even a fingerprint held by a third of
all rows (a repeated placeholder) reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pixels import valid_fingerprint, valid_hash_words
from .components import connected_components

# Bit strings that share a key are compared with each other up to this many.
FEW = 32


def fingerprints(images: DataFrame, id_col: str = "image_id", image: str = "image",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, fingerprint, *keep) for every row with a valid image; repeated rows stay repeated.

    Pixels cross into Python once per row: the check and the hash run in the same pass, and
    only the 32-character fingerprint comes back.
    """
    fps = images.select(id_col, valid_fingerprint(image).alias("fingerprint"), *keep)
    return fps.where(F.col("fingerprint").isNotNull())


def dedup_survivors(fps: DataFrame, id_col: str = "image_id") -> DataFrame:
    """The lowest id of each fingerprint: (id, fingerprint), fingerprints unique."""
    return fps.groupBy("fingerprint").agg(F.min(id_col).alias(id_col)).select(id_col, "fingerprint")


def dedup_images(images: DataFrame, id_col: str = "image_id", image: str = "image") -> DataFrame:
    """Keep the first (lowest id) image of each fingerprint among the valid images."""
    return dedup_survivors(fingerprints(images, id_col, image), id_col)


def duplicate_groups(fps: DataFrame, id_col: str = "image_id",
                     category: str = "category") -> DataFrame:
    """Fingerprints held by two or more ids: size, keeper and the categories they span."""
    distinct = fps.select(id_col, "fingerprint",
                          F.lower(F.trim(category)).alias("__cat")).distinct()
    return (distinct.groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("images"), F.min(id_col).alias("keeper"),
                 F.countDistinct("__cat").alias("categories"))
            .where(F.col("images") >= 2))


def cross_split_duplicates(held_fps: DataFrame, train_fps: DataFrame,
                           id_col: str = "image_id") -> DataFrame:
    """Held-out images whose fingerprint also occurs among training images.

    Both inputs are (id, fingerprint) of one split each, fingerprinted separately so no image
    is hashed twice. The training side is first reduced to one row per fingerprint (count and
    lowest id), so the join never pairs images and a hot fingerprint stays one row.
    """
    train_side = (train_fps.select(id_col, "fingerprint").distinct().groupBy("fingerprint")
                  .agg(F.count(F.lit(1)).alias("train_matches"),
                       F.min(id_col).alias("first_train_id")))
    held = held_fps.select(id_col, "fingerprint").distinct()
    return held.join(train_side, "fingerprint").select(
        id_col, "fingerprint", "train_matches", "first_train_id")


def estimate_distinct(fps: DataFrame, group: str = "category", id_col: str = "image_id",
                      rsd: float = 0.01) -> DataFrame:
    """Per group: exact image count and a HyperLogLog estimate of distinct fingerprints.

    The estimate needs a few kilobytes per group whatever the data size, which is how large
    the dedup state of a group will grow.
    """
    g = F.lower(F.trim(group)).alias("category")
    # Distinct rows first: next to an exact distinct count, every image would carry a sketch.
    return (fps.select(g, id_col, "fingerprint").distinct()
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.approx_count_distinct("fingerprint", rsd).cast("double")
                 .alias("distinct_estimate")))


def _split_further(members: DataFrame, most: int) -> DataFrame:
    """Each row once for each of ``most`` + 1 pieces of ``rest``: the piece moves into the key.

    Strings that differ in up to ``most`` places are equal in one of the pieces at least.
    """
    n, pieces = F.size("rest"), most + 1
    start = F.floor(F.col("i") * n / pieces).cast("int")
    end = F.floor((F.col("i") + 1) * n / pieces).cast("int")
    return members.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(most)))).select(
        "id", "words", F.xxhash64("key", "i", F.slice("rest", start + 1, end - start)).alias("key"),
        F.concat(F.slice("rest", F.lit(1), start), F.slice("rest", end + 1, n - end)).alias("rest"))


def near_duplicates(images: DataFrame, most: int = 2, id_col: str = "image_id",
                    image: str = "image") -> DataFrame:
    """(first_id, second_id, distance): pairs of look-alike bit strings that differ in 1 to ``most``
    places. Images with equal bits count as one, under their lowest id; invalid images take no part.
    """
    words = images.select(F.col(id_col).alias("id"), valid_hash_words(image).alias("words"))
    strings = words.where(F.col("words").isNotNull()).groupBy("words").agg(F.min("id").alias("id"))
    return near_pairs(strings.withColumn("key", F.col("words")[0].cast("long")), most)


def near_pairs(strings: DataFrame, most: int) -> DataFrame:
    """(first_id, second_id, distance): pairs of bit strings that differ in 1 to ``most`` places.

    ``strings`` has ``id``, ``words`` (see ``functions.pixels.valid_hash_words``), and ``key``, a
    number that strings to be compared share; it must tell lengths apart. The bits are cut into ``most`` + 1 pieces, of which a close pair shares one, so only strings with
    an equal piece meet. Where many share a piece, the other bits are cut again in the same way, until
    few are left; no group of strings has to be compared as a whole.
    """
    members = strings.select(
        "id", "words", "key",
        F.slice("words", F.lit(2), F.size("words") - 1).alias("rest"))
    differing = F.aggregate(F.zip_with("words", "other_words", lambda a, b: F.bit_count(
        a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    found = None
    while True:
        members = _split_further(members, most).checkpoint()
        sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        members = members.join(sizes, "key").checkpoint()
        # With no more words than pieces, only a few bits are left in which strings can differ.
        ready = (F.col("n") <= FEW) | (F.size("rest") <= most)
        few = members.where(ready)
        pairs = few.select("key", "id", "words").join(few.select(
            "key", F.col("id").alias("other"), F.col("words").alias("other_words")), "key").where(
            F.col("id") < F.col("other")).select(
            F.col("id").alias("first_id"), F.col("other").alias("second_id"),
            differing.alias("distance")).where(F.col("distance").between(1, most))
        found = pairs if found is None else found.union(pairs)
        members = members.where(~ready).drop("n")
        if members.isEmpty():
            return found.distinct()


def look_alike_families(images: DataFrame, most: int = 2, group: str = "dataset",
                        id_col: str = "image_id", image: str = "image") -> DataFrame:
    """(id, group, family) of every valid image: images of a group whose bits differ in up to ``most``
    places are linked, and chains of links form a family, named by its lowest id.

    Rows that share an id count as one image.
    """
    looks = images.select(id_col, group, valid_hash_words(image).alias("words")).where(
        F.col("words").isNotNull()).groupBy(id_col).agg(
        F.min(F.struct(group, "words")).alias("look")).select(id_col, "look.*").checkpoint()
    strings = looks.groupBy(group, "words").agg(F.min(id_col).alias("id")).checkpoint()
    links = near_pairs(strings.withColumn("key", F.xxhash64(group, F.col("words")[0])), most)
    roots = connected_components(links, "first_id", "second_id")
    families = strings.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col(group).alias("__group"), F.col("words").alias("__words"),
        F.coalesce("root", "id").alias("family"))
    return looks.join(families, F.col(group).eqNullSafe(F.col("__group"))
                      & (F.col("words") == F.col("__words"))).select(id_col, group, "family")


def label_conflicts(fps: DataFrame, group: str = "dataset", label: str = "label",
                    id_col: str = "image_id") -> DataFrame:
    """Fingerprints that carry two or more labels within a group: how many images hold each, the
    labels in order, and the lowest id."""
    return fps.groupBy(group, "fingerprint").agg(
        F.countDistinct(id_col).alias("images"), F.array_sort(F.collect_set(label)).alias("labels"),
        F.min(id_col).alias("first_id")).where(F.size("labels") > 1)
