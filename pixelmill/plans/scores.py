"""Jobs over discriminator scores: per-image cross-entropy, per-batch losses, per-epoch means
and a report of the scores a loss job has to set aside.

Rows that agree on (batch_id, is_real, slot) are copies, so removing repeats hashes only those
three columns. Every loss is a partial aggregate combined inside the map tasks; a run or epoch
holding most of the rows still reaches the shuffle as one row per task and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.losses import bce_from_logits as bce
from ..functions.losses import is_finite
from ..operators.batching import unbatch as unbatch_rows
from ..operators.positions import running_totals
from ..sources.tables import read_table

SCORE_KEY = ["batch_id", "is_real", "slot"]

# Logits above this magnitude are counted as extreme in the quality report.
EXTREME_LOGIT = 100.0


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "disc_scores")


def distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores(spark, root).dropDuplicates(SCORE_KEY)


def bce_from_logits(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, slot, is_real, loss): cross-entropy of each logit against its target."""
    s = distinct_scores(spark, root)
    target = F.col("is_real").cast("double")
    loss = F.when(is_finite("logit"), bce(F.col("logit"), target))
    return s.select("batch_id", "slot", "is_real", loss.alias("loss"))


def batch_losses(s: DataFrame) -> DataFrame:
    """(run_id, epoch, batch_id, finite, d_loss, g_loss) for every batch, losses over its
    finite logits only (``finite`` counts them; a side without one gives a null loss)."""
    x = F.col("logit")
    ok = is_finite("logit")
    real, fake = ok & F.col("is_real"), ok & ~F.col("is_real")
    return (s.groupBy("run_id", "epoch", "batch_id")
            .agg(F.count(F.when(ok, 1)).alias("finite"),
                 (F.avg(F.when(real, bce(x, F.lit(1.0))))
                  + F.avg(F.when(fake, bce(x, F.lit(0.0))))).alias("d_loss"),
                 F.avg(F.when(fake, bce(x, F.lit(1.0)))).alias("g_loss")))


def discriminator_loss(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, epoch, batch_id, d_loss): mean BCE of real rows against 1 plus generated
    rows against 0, each side averaged over its own count; batches with a finite logit."""
    losses = batch_losses(distinct_scores(spark, root)).where(F.col("finite") > 0)
    return losses.select("run_id", "epoch", "batch_id", "d_loss")


def generator_loss(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, epoch, batch_id, g_loss): mean BCE of generated rows against 1; batches with a
    finite logit."""
    losses = batch_losses(distinct_scores(spark, root)).where(F.col("finite") > 0)
    return losses.select("run_id", "epoch", "batch_id", "g_loss")


def epoch_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: its batch count and the unweighted means of the non-null batch
    losses, each batch weighing the same whatever its size."""
    per_batch = batch_losses(distinct_scores(spark, root))
    out = per_batch.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("batches"), F.avg("d_loss").alias("d_mean"),
        F.avg("g_loss").alias("g_mean"))
    report = F.format_string("d_loss: %.4f, g_loss: %.4f", F.col("d_mean"), F.col("g_mean"))
    return out.withColumn("report", report)


def score_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: rows, repeats, null/NaN/infinite/extreme logits, batches and
    batches whose real and generated counts differ."""
    raw = scores(spark, root).groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("rows"))
    x = F.col("logit")
    per_batch = (distinct_scores(spark, root)
                 .groupBy("run_id", "epoch", "batch_id")
                 .agg(F.count(F.lit(1)).alias("distinct_rows"),
                      F.count(F.when(x.isNull(), 1)).alias("null_logit"),
                      F.count(F.when(F.isnan(x), 1)).alias("nan_logit"),
                      F.count(F.when(F.abs(x) == float("inf"), 1)).alias("inf_logit"),
                      F.count(F.when(is_finite("logit") & (F.abs(x) > EXTREME_LOGIT), 1))
                      .alias("extreme"),
                      F.count(F.when(F.col("is_real"), 1)).alias("real"),
                      F.count(F.when(~F.col("is_real"), 1)).alias("fake")))
    per_epoch = per_batch.groupBy("run_id", "epoch").agg(
        F.sum("distinct_rows").alias("distinct_rows"), F.sum("null_logit").alias("null_logit"),
        F.sum("nan_logit").alias("nan_logit"), F.sum("inf_logit").alias("inf_logit"),
        F.sum("extreme").alias("extreme"), F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("real") != F.col("fake"), 1)).alias("uneven_batches"))
    return (raw.join(per_epoch, ["run_id", "epoch"])
            .select("run_id", "epoch", "rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
                    "null_logit", "nan_logit", "inf_logit", "extreme", "batches",
                    "uneven_batches"))


def separation(s: DataFrame) -> DataFrame:
    """(run_id, epoch, auc, real_accuracy, generated_accuracy) from distinct scores.

    ``auc`` is the share of (real, generated) pairs of a run and epoch in which the real logit is
    higher, equal ones counting one half. No pairs are made: equal logits are counted together, and
    a running total says how many generated rows lie below them. The accuracies take logits above 0
    for real. A measure whose side has no finite logit is null.
    """
    group = ["run_id", "epoch"]
    real = F.count_if("is_real")
    counts = s.where(is_finite("logit")).groupBy(*group, "logit").agg(
        real.alias("real"), (F.count(F.lit(1)) - real).alias("generated"))
    below = running_totals(counts, "generated", ["logit"], group, "below")
    above_zero = F.col("logit") > 0
    wins = F.sum(F.col("real").cast("double") * (F.col("below") + F.col("generated") / 2))
    reals, fakes = F.sum("real").cast("double"), F.sum("generated").cast("double")
    return below.groupBy(*group).agg(
        F.try_divide(wins, reals * fakes).alias("auc"),
        F.try_divide(F.sum(F.when(above_zero, F.col("real")).otherwise(0)), reals)
        .alias("real_accuracy"),
        F.try_divide(F.sum(F.when(above_zero, 0).otherwise(F.col("generated"))), fakes)
        .alias("generated_accuracy"))


def discriminator_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well the discriminator tells real from generated images, per run and epoch."""
    return separation(distinct_scores(spark, root))


def unbatch(batches: DataFrame) -> DataFrame:
    """(batch_id, is_real, slot, logit): batched logit arrays back to one row per image."""
    return unbatch_rows(batches, ("batch_id", "is_real"), "logits", "slot", "logit") \
        .withColumn("slot", F.col("slot").cast("int"))


# ---- the same results as DuckDB SQL over the tables (each a view named after its table) -----

_FINITE = "logit IS NOT NULL AND NOT isnan(logit) AND NOT isinf(logit)"


def _bce_sql(y: str) -> str:
    return f"(greatest(logit, 0) - logit * {y} + ln(1 + exp(-abs(logit))))"


BCE_FROM_LOGITS_SQL = f"""
SELECT batch_id, slot, is_real,
       CASE WHEN {_FINITE} THEN {_bce_sql('CAST(is_real AS DOUBLE)')} END AS loss
FROM (SELECT DISTINCT * FROM disc_scores)
"""

_BATCH_LOSSES = f"""
SELECT run_id, epoch, batch_id,
       avg({_bce_sql('1')}) FILTER (WHERE is_real)
         + avg({_bce_sql('0')}) FILTER (WHERE NOT is_real) AS d_loss,
       avg({_bce_sql('1')}) FILTER (WHERE NOT is_real) AS g_loss
FROM (SELECT DISTINCT * FROM disc_scores) WHERE {_FINITE}
GROUP BY run_id, epoch, batch_id
"""

DISCRIMINATOR_LOSS_SQL = f"SELECT run_id, epoch, batch_id, d_loss FROM ({_BATCH_LOSSES})"

GENERATOR_LOSS_SQL = f"SELECT run_id, epoch, batch_id, g_loss FROM ({_BATCH_LOSSES})"

EPOCH_LOSS_SUMMARY_SQL = f"""
WITH b AS (SELECT DISTINCT run_id, epoch, batch_id FROM disc_scores),
l AS ({_BATCH_LOSSES})
SELECT run_id, epoch, count(*) AS batches, avg(d_loss) AS d_mean, avg(g_loss) AS g_mean,
       printf('d_loss: %.4f, g_loss: %.4f', avg(d_loss), avg(g_loss)) AS report
FROM b LEFT JOIN l USING (run_id, epoch, batch_id) GROUP BY run_id, epoch
"""

SCORE_QUALITY_REPORT_SQL = """
WITH raw AS (SELECT run_id, epoch, count(*) AS rows FROM disc_scores GROUP BY ALL),
d AS (SELECT DISTINCT * FROM disc_scores),
b AS (
  SELECT run_id, epoch, batch_id, count(*) AS n,
         count(*) FILTER (WHERE logit IS NULL) AS null_logit,
         count(*) FILTER (WHERE isnan(logit)) AS nan_logit,
         count(*) FILTER (WHERE isinf(logit)) AS inf_logit,
         count(*) FILTER (WHERE NOT isnan(logit) AND NOT isinf(logit) AND abs(logit) > 100)
           AS extreme,
         count(*) FILTER (WHERE is_real) AS real, count(*) FILTER (WHERE NOT is_real) AS fake
  FROM d GROUP BY ALL)
SELECT raw.run_id, raw.epoch, raw.rows, raw.rows - sum(n) AS repeats,
       sum(null_logit) AS null_logit, sum(nan_logit) AS nan_logit, sum(inf_logit) AS inf_logit,
       sum(extreme) AS extreme, count(*) AS batches,
       count(*) FILTER (WHERE real <> fake) AS uneven_batches
FROM raw JOIN b USING (run_id, epoch) GROUP BY raw.run_id, raw.epoch, raw.rows
"""

DISCRIMINATOR_AUC_SQL = f"""
WITH c AS (
  SELECT run_id, epoch, logit, count(*) FILTER (WHERE is_real) AS r,
         count(*) FILTER (WHERE NOT is_real) AS g
  FROM (SELECT DISTINCT * FROM disc_scores) WHERE {_FINITE} GROUP BY ALL),
w AS (SELECT *, sum(g) OVER (PARTITION BY run_id, epoch ORDER BY logit) - g AS below FROM c)
SELECT run_id, epoch, sum(r * (below + g / 2)) / nullif(sum(r) * sum(g), 0) AS auc,
       sum(r) FILTER (WHERE logit > 0) / nullif(sum(r), 0) AS real_accuracy,
       sum(g) FILTER (WHERE logit <= 0) / nullif(sum(g), 0) AS generated_accuracy
FROM w GROUP BY run_id, epoch
"""
