"""Latent vectors as tables: usability checks, exemplar lookup, per-concept means and signed
combinations.

Vectors are averaged and combined element-wise in long form: each vector is exploded to
(position, value) rows and aggregated by key and position. The aggregates combine partially
inside each map task, so a concept or recipe with very many rows never gathers its vectors in
one place; only the final 100-value result is put back together as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import uniform_vector

# Largest noise table attached to every result; it is fixed in size, not grown with the data.
MAX_NOISE_VARIANTS = 1000


def vector_reason(z="z", dim: int = 100, check_range: bool = False) -> Column:
    """First reason a vector is unusable: 'null', 'wrong_length', 'nan' (a NaN or null
    element), optionally 'out_of_range' (outside [-1, 1)); null when usable."""
    v = F.col(z) if isinstance(z, str) else z
    reason = (F.when(v.isNull(), F.lit("null"))
              .when(F.size(v) != dim, F.lit("wrong_length"))
              .when(F.exists(v, lambda x: x.isNull() | F.isnan(x)), F.lit("nan")))
    if check_range:
        reason = reason.when(F.exists(v, lambda x: (x < -1) | (x >= 1)), F.lit("out_of_range"))
    return reason


def usable(z="z", dim: int = 100) -> Column:
    return vector_reason(z, dim).isNull()


def gather(members: DataFrame, latents: DataFrame, dim: int = 100) -> DataFrame:
    """Members joined to their latent: (concept, ord, vec_id, z, reason).

    ``reason`` is 'missing' (no latent with that id), 'bad_vector' (unusable z) or null.
    Repeated members stay repeated: one row per (concept, ord). The join is left to the
    optimizer: adaptive execution broadcasts whichever side turns out small.
    """
    lat = latents.select("vec_id", "z", usable("z", dim).alias("__ok"))
    joined = members.select("concept", "ord", "vec_id").join(lat, "vec_id", "left")
    reason = (F.when(F.col("__ok").isNull(), F.lit("missing"))
              .when(~F.col("__ok"), F.lit("bad_vector")))
    return joined.select("concept", "ord", "vec_id", "z", reason.alias("reason"))


def long_form(vectors: DataFrame, keys: list[str], z: str = "z") -> DataFrame:
    """(keys..., pos, value) with one row per element, values as doubles."""
    return vectors.select(*keys, F.posexplode(z).alias("pos", "value")) \
        .withColumn("value", F.col("value").cast("double"))


def to_array(long: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Reassemble (keys..., pos, value) rows into one position-ordered array per key."""
    return (long.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("__pv"))
            .select(*keys, F.transform("__pv", lambda e: e["value"]).alias(out)))


def centroids_long(gathered: DataFrame) -> DataFrame:
    """(concept, pos, value, members): element-wise means of each concept's usable members."""
    ok = gathered.where(F.col("reason").isNull())
    return (long_form(ok, ["concept"])
            .groupBy("concept", "pos")
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("members")))


def centroids(gathered: DataFrame) -> DataFrame:
    """(concept, members, centroid) for each concept with at least one usable member."""
    means = centroids_long(gathered)
    counts = means.groupBy("concept").agg(F.max("members").alias("members"))
    return counts.join(to_array(means.drop("members"), ["concept"], "centroid"), "concept")


def unknown_concept_recipes(recipes: DataFrame, centroid_concepts: DataFrame) -> DataFrame:
    """(recipe, concept) rows naming a concept that has no vector."""
    return recipes.select("recipe", "concept").join(centroid_concepts, "concept", "left_anti")


def combine(recipes: DataFrame, means_long: DataFrame) -> DataFrame:
    """(recipe, pos, value): the weighted sum of concept vectors for complete recipes only."""
    concepts = means_long.select("concept").distinct()
    incomplete = unknown_concept_recipes(recipes, concepts).select("recipe").distinct()
    complete = recipes.join(incomplete, "recipe", "left_anti")
    return (complete.join(means_long.select("concept", "pos", "value"), "concept")
            .groupBy("recipe", "pos")
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value")))


def jitter(results: DataFrame, noise: DataFrame, vec: str = "result") -> DataFrame:
    """(recipe, variant, z): each result plus each noise delta, element-wise, unclipped.

    The noise table is a small fixed set of shared vectors. Its variant numbers are read
    once (checked against ``MAX_NOISE_VARIANTS``) and attached to every result, and the deltas
    then arrive by an equi-join on the variant, broadcast because its size is bounded.
    """
    variants = [r[0] for r in noise.select("variant").distinct().limit(MAX_NOISE_VARIANTS + 1)
                .collect()]
    if len(variants) > MAX_NOISE_VARIANTS:
        raise ValueError(f"more than {MAX_NOISE_VARIANTS} noise vectors")
    tagged = results.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in sorted(variants)]
                                                             or [F.lit(None).cast("int")])))
    deltas = F.broadcast(noise.select("variant", "delta"))
    return tagged.join(deltas, "variant").select(
        "recipe", F.col("variant").cast("int").alias("variant"),
        F.zip_with(vec, "delta", lambda a, d: a.cast("double") + d).alias("z"))


def sample_latents(spark: SparkSession, n: int, seed: int = 123, dim: int = 100,
                   purpose: str = "latents") -> DataFrame:
    """(vec_id, z): n latent vectors uniform in [-1, 1), vec_id 0 to n - 1.

    Each value comes from a hash of (purpose, seed, vec_id, position), so the sample is the
    same on any cluster and in any partitioning, and rows are generated where they are used.
    """
    ids = spark.range(int(n)).withColumnRenamed("id", "vec_id")
    return ids.select("vec_id", uniform_vector(seed, purpose, F.col("vec_id"), dim).alias("z"))
