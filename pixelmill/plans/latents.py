"""Jobs over latent vectors: checks, file names, pixel views, exemplar lookups, concept means,
recipe arithmetic and jittered variants for generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pixels as fi
from ..functions.names import artifact_name
from ..operators import suggestions
from ..operators import vectors as ov
from ..sources.tables import read_table

# Length of a latent vector fed to the generator.
Z_DIM = 100


def _t(spark, root, name) -> DataFrame:
    return read_table(spark, root, name)


def validate_latents(spark: SparkSession, root: str, dim: int = Z_DIM) -> DataFrame:
    """(vec_id, valid, reason): whether each vector can feed the generator, and why not."""
    reason = ov.vector_reason("z", dim, check_range=True)
    return _t(spark, root, "latents").select("vec_id", reason.isNull().alias("valid"),
                                              reason.alias("reason"))


def artifact_names(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, image_name): 'face_' + id zero-padded to at least 4 digits + '.png'."""
    return _t(spark, root, "latents").select("vec_id", artifact_name("vec_id").alias("image_name"))


def denormalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Each vector read as tanh-range pixels, back to 8-bit by scale, clip and truncate."""
    lat = _t(spark, root, "latents").where(F.col("z").isNotNull())
    return lat.select("vec_id", fi.denormalize_values("z").alias("pixels"))


def generated_to_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Each vector read as generator output, to 8-bit values without clipping."""
    lat = _t(spark, root, "latents").where(F.col("z").isNotNull())
    return lat.select("vec_id", fi.generated_to_values("z").alias("pixels"))


def _gathered(spark, root) -> DataFrame:
    return ov.gather(_t(spark, root, "concept_members"), _t(spark, root, "latents"))


def gather_exemplars(spark: SparkSession, root: str) -> DataFrame:
    """(concept, ord, vec_id, z) of every member with a usable latent, repeats kept."""
    return _gathered(spark, root).where(F.col("reason").isNull()).drop("reason")


def gather_exemplars_rejects(spark: SparkSession, root: str) -> DataFrame:
    """(concept, ord, vec_id, reason) of members whose vector is missing or unusable."""
    return _gathered(spark, root).where(F.col("reason").isNotNull()).drop("z")


def check_concept_members(spark: SparkSession, root: str) -> DataFrame:
    """Per concept: members, distinct ids, repeats, missing and bad vectors, and a verdict."""
    g = _gathered(spark, root)
    out = g.groupBy("concept").agg(
        F.count(F.lit(1)).alias("members"),
        F.countDistinct("vec_id").alias("distinct_ids"),
        F.count(F.when(F.col("reason") == "missing", 1)).alias("missing"),
        F.count(F.when(F.col("reason") == "bad_vector", 1)).alias("bad_vector"))
    out = (out.withColumn("repeated", F.col("members") - F.col("distinct_ids"))
           .withColumn("usable", F.col("members") - F.col("missing") - F.col("bad_vector")))
    ok = (F.col("usable") >= 1) & (F.col("missing") == 0) & (F.col("bad_vector") == 0)
    return out.select("concept", "members", "distinct_ids", "repeated", "missing",
                      "bad_vector", "usable", ok.alias("ok"))


def concept_centroids(spark: SparkSession, root: str) -> DataFrame:
    """(concept, members, centroid): the mean of each concept's usable exemplar vectors."""
    return ov.centroids(_gathered(spark, root))


def suggest_exemplars(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(concept, rank, vec_id, similarity): the ``k`` latents most like a concept's exemplars, for a
    person to choose further ones from."""
    return suggestions.suggest_exemplars(_t(spark, root, "concept_members"),
                                         _t(spark, root, "latents"), k, Z_DIM)


def _recipe_results(spark, root) -> DataFrame:
    means = ov.centroids_long(_gathered(spark, root))
    return ov.to_array(ov.combine(_t(spark, root, "recipes"), means), ["recipe"], "result")


def concept_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, result): the signed sum of a recipe's concept vectors, e.g. a - b + c."""
    return _recipe_results(spark, root)


def concept_arithmetic_report(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, concept) of recipes left out because a concept has no usable vector."""
    means = ov.centroids_long(_gathered(spark, root))
    return ov.unknown_concept_recipes(_t(spark, root, "recipes"),
                                      means.select("concept").distinct())


def jitter_latents(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, variant, z): every recipe result plus each shared noise vector."""
    return ov.jitter(_recipe_results(spark, root), _t(spark, root, "noise_vectors"))


def union_variants(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, variant, z): variant 0 is the exact result, 1 to 8 its jittered neighbours."""
    still = spark.range(1).select(F.lit(0).alias("variant"),
                                  F.array_repeat(F.lit(0.0), Z_DIM).alias("delta"))
    noise = _t(spark, root, "noise_vectors").select("variant", "delta")
    return ov.jitter(_recipe_results(spark, root), still.unionByName(noise))


def exemplar_matrix(spark: SparkSession, root: str) -> DataFrame:
    """(recipe, ord, a_vec, b_vec, c_vec): a recipe's three exemplar lists side by side.

    Only recipes of the form a - b + c qualify; ``a`` is the positive concept whose name sorts
    first, ``c`` the other positive one and ``b`` the negative one.
    """
    recipes = _t(spark, root, "recipes")
    members = _t(spark, root, "concept_members").select("concept", "ord", "vec_id")
    w = F.col("weight")
    shapes = (recipes.groupBy("recipe")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(w == 1, 1)).alias("pos"),
                   F.count(F.when(w == -1, 1)).alias("neg"),
                   F.min(F.when(w == 1, F.col("concept"))).alias("a"),
                   F.max(F.when(w == 1, F.col("concept"))).alias("c"),
                   F.max(F.when(w == -1, F.col("concept"))).alias("b"))
              .where((F.col("n") == 3) & (F.col("pos") == 2) & (F.col("neg") == 1)
                     & (F.col("a") != F.col("c"))))
    roles = shapes.select("recipe", F.explode(F.array(
        F.struct(F.lit("a").alias("role"), F.col("a").alias("concept")),
        F.struct(F.lit("b").alias("role"), F.col("b").alias("concept")),
        F.struct(F.lit("c").alias("role"), F.col("c").alias("concept")))).alias("r")
    ).select("recipe", "r.role", "r.concept")
    known = members.select("concept").distinct()
    lacking = roles.join(known, "concept", "left_anti").select("recipe").distinct()
    roles = roles.join(lacking, "recipe", "left_anti")
    placed = roles.join(members, "concept")
    return (placed.groupBy("recipe", "ord").pivot("role", ["a", "b", "c"]).agg(F.first("vec_id"))
            .select("recipe", "ord", F.col("a").alias("a_vec"), F.col("b").alias("b_vec"),
                    F.col("c").alias("c_vec")))


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

# Latents usable as generator input: 100 values, none null or NaN.
_USABLE = ("z IS NOT NULL AND len(z) = 100 AND list_count(z) = 100 "
           "AND NOT list_bool_or(list_transform(z, lambda x: isnan(x)))")

VALIDATE_LATENTS_SQL = """
SELECT vec_id, reason IS NULL AS valid, reason FROM (
  SELECT vec_id, CASE
    WHEN z IS NULL THEN 'null'
    WHEN len(z) <> 100 THEN 'wrong_length'
    WHEN list_count(z) <> len(z) OR list_bool_or(list_transform(z, lambda x: isnan(x))) THEN 'nan'
    WHEN list_min(z) < -1 OR list_max(z) >= 1 THEN 'out_of_range'
  END AS reason FROM latents)
"""

ARTIFACT_NAMES_SQL = "SELECT vec_id, printf('face_%04d.png', vec_id) AS image_name FROM latents"

DENORMALIZE_PIXELS_SQL = """
SELECT vec_id, list_transform(z, lambda v: CASE WHEN v IS NULL OR isnan(v) THEN NULL ELSE
    CAST(floor(least(greatest((v::DOUBLE + 1) * 127.5::DOUBLE, 0::DOUBLE), 255::DOUBLE))
         AS INTEGER) END) AS pixels
FROM latents WHERE z IS NOT NULL
"""

GENERATED_TO_PIXELS_SQL = """
SELECT vec_id, list_transform(z, lambda v: CASE WHEN v IS NULL OR isnan(v) THEN NULL ELSE
    CAST(floor((v::DOUBLE + 1) * 127.5::DOUBLE) AS INTEGER) END) AS pixels
FROM latents WHERE z IS NOT NULL
"""

GATHER_EXEMPLARS_SQL = f"""
SELECT m.concept, m.ord, m.vec_id, l.z
FROM concept_members m JOIN (SELECT * FROM latents WHERE {_USABLE}) l USING (vec_id)
"""

CHECK_CONCEPT_MEMBERS_SQL = f"""
WITH j AS (
  SELECT m.concept, m.vec_id,
         CASE WHEN l.vec_id IS NULL THEN 'missing'
              WHEN NOT coalesce({_USABLE.replace('z', 'l.z')}, false) THEN 'bad_vector' END AS reason
  FROM concept_members m LEFT JOIN latents l USING (vec_id)),
g AS (
  SELECT concept, count(*) AS members, count(DISTINCT vec_id) AS distinct_ids,
         count(*) FILTER (WHERE reason = 'missing') AS missing,
         count(*) FILTER (WHERE reason = 'bad_vector') AS bad_vector
  FROM j GROUP BY concept)
SELECT concept, members, distinct_ids, members - distinct_ids AS repeated, missing, bad_vector,
       members - missing - bad_vector AS usable,
       (members - missing - bad_vector) >= 1 AND missing = 0 AND bad_vector = 0 AS ok
FROM g
"""

_CENTROIDS_LONG = f"""
WITH g AS ({GATHER_EXEMPLARS_SQL}),
e AS (SELECT concept, unnest(range(len(z))) AS pos, unnest(z)::DOUBLE AS v FROM g)
SELECT concept, pos, avg(v) AS v, count(*) AS members FROM e GROUP BY concept, pos
"""

CONCEPT_CENTROIDS_SQL = f"""
SELECT concept, max(members) AS members, list(v ORDER BY pos) AS centroid
FROM ({_CENTROIDS_LONG}) GROUP BY concept
"""

_RESULTS = f"""
WITH c AS ({_CENTROIDS_LONG}),
bad AS (SELECT DISTINCT recipe FROM recipes WHERE concept NOT IN (SELECT concept FROM c)),
r AS (SELECT * FROM recipes WHERE recipe NOT IN (SELECT recipe FROM bad))
SELECT recipe, list(v ORDER BY pos) AS result FROM (
  SELECT r.recipe, c.pos, sum(r.weight * c.v) AS v FROM r JOIN c USING (concept)
  GROUP BY r.recipe, c.pos) GROUP BY recipe
"""

CONCEPT_ARITHMETIC_SQL = _RESULTS

JITTER_LATENTS_SQL = f"""
SELECT recipe, variant, list_transform(range(len(result)),
         lambda i: result[i + 1] + delta[i + 1]) AS z
FROM ({_RESULTS}) CROSS JOIN noise_vectors
"""

UNION_VARIANTS_SQL = f"""
SELECT recipe, 0 AS variant, result AS z FROM ({_RESULTS})
UNION ALL {JITTER_LATENTS_SQL}
"""

EXEMPLAR_MATRIX_SQL = """
WITH s AS (
  SELECT recipe, min(concept) FILTER (WHERE weight = 1) AS a,
         max(concept) FILTER (WHERE weight = 1) AS c,
         max(concept) FILTER (WHERE weight = -1) AS b
  FROM recipes GROUP BY recipe
  HAVING count(*) = 3 AND count(*) FILTER (WHERE weight = 1) = 2
     AND count(*) FILTER (WHERE weight = -1) = 1),
k AS (SELECT * FROM s WHERE a <> c AND a IN (SELECT concept FROM concept_members)
      AND b IN (SELECT concept FROM concept_members) AND c IN (SELECT concept FROM concept_members)),
o AS (SELECT DISTINCT k.recipe, m.ord FROM k JOIN concept_members m
      ON m.concept IN (k.a, k.b, k.c))
SELECT o.recipe, o.ord,
  (SELECT vec_id FROM concept_members m WHERE m.concept = k.a AND m.ord = o.ord) AS a_vec,
  (SELECT vec_id FROM concept_members m WHERE m.concept = k.b AND m.ord = o.ord) AS b_vec,
  (SELECT vec_id FROM concept_members m WHERE m.concept = k.c AND m.ord = o.ord) AS c_vec
FROM o JOIN k USING (recipe)
"""

CONCEPT_ARITHMETIC_REPORT_SQL = f"""
SELECT concept, recipe FROM recipes
WHERE concept NOT IN (SELECT DISTINCT concept FROM ({GATHER_EXEMPLARS_SQL}))
"""

GATHER_EXEMPLARS_REJECTS_SQL = f"""
SELECT m.concept, m.ord, m.vec_id,
       CASE WHEN l.vec_id IS NULL THEN 'missing' ELSE 'bad_vector' END AS reason
FROM concept_members m LEFT JOIN latents l USING (vec_id)
WHERE l.vec_id IS NULL OR NOT coalesce({_USABLE.replace('z', 'l.z')}, false)
"""

SUGGEST_EXEMPLARS_SQL = """
WITH ok AS (
  SELECT vec_id, list_transform(z, lambda x: x::DOUBLE) AS z FROM latents
  WHERE len(z) = 100 AND len(list_filter(z, lambda x: isfinite(x))) = 100
    AND len(list_filter(z, lambda x: x <> 0)) > 0),
m AS (SELECT concept, pos, avg(z[pos]) AS v
      FROM concept_members JOIN ok USING (vec_id), range(1, 101) t(pos) GROUP BY concept, pos),
c AS (SELECT concept, list(v ORDER BY pos) AS centroid FROM m GROUP BY concept
      HAVING max(abs(v)) > 0),
s AS (SELECT concept, vec_id, list_cosine_similarity(z, centroid) AS similarity FROM c, ok
      WHERE NOT EXISTS (FROM concept_members l WHERE l.concept = c.concept AND l.vec_id = ok.vec_id))
SELECT concept, row_number() OVER (PARTITION BY concept ORDER BY similarity DESC, vec_id) AS rank,
       vec_id, similarity
FROM s QUALIFY rank <= 10
"""
