"""Batch and epoch losses on small score tables written here."""

from __future__ import annotations

from pixelmill.plans import scores

SCHEMA = "run_id long, epoch int, batch_id long, slot int, is_real boolean, logit double"


def _root(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/disc_scores.parquet")
    return scratch


def test_losses_examples(spark, scratch):
    rows = [(1, 1, 0, 0, True, 2.0), (1, 1, 0, 0, False, -2.0),
            (1, 1, 1, 0, True, 0.0), (1, 1, 1, 1, True, 0.0),
            (1, 1, 1, 0, False, 0.0), (1, 1, 1, 1, False, 0.0),
            (1, 1, 1, 1, False, 0.0),  # an exact repeat, counted once
            (1, 1, 1, 2, False, float("nan")), (1, 1, 1, 3, True, None),
            (1, 1, 1, 4, True, float("inf"))]
    root = _root(spark, scratch, rows)
    d = {r.batch_id: round(r.d_loss, 6) for r in scores.discriminator_loss(spark, root).collect()}
    g = {r.batch_id: round(r.g_loss, 6) for r in scores.generator_loss(spark, root).collect()}
    assert d == {0: 0.253856, 1: 1.386294}
    assert g == {0: 2.126928, 1: 0.693147}
    summary = scores.epoch_loss_summary(spark, root).first()
    assert (summary.batches, round(summary.d_mean, 6), round(summary.g_mean, 6)) == \
        (2, 0.820075, 1.410038)
    assert summary.report == "d_loss: 0.8201, g_loss: 1.4100"
    q = scores.score_quality_report(spark, root).first()
    assert (q.rows, q.repeats, q.null_logit, q.nan_logit, q.inf_logit, q.batches) == \
        (10, 1, 1, 1, 1, 2)


def test_one_sided_batch_gives_null_loss(spark, scratch):
    root = _root(spark, scratch, [(1, 1, 5, 0, True, 1.0)])
    row = scores.discriminator_loss(spark, root).first()
    assert row.d_loss is None


def test_epoch_counts_a_batch_without_finite_logits(spark, scratch):
    rows = [(1, 1, 0, 0, True, 2.0), (1, 1, 0, 0, False, -2.0),
            (1, 1, 1, 0, True, float("nan")), (1, 1, 1, 0, False, None)]
    root = _root(spark, scratch, rows)
    assert {r.batch_id for r in scores.discriminator_loss(spark, root).collect()} == {0}
    summary = scores.epoch_loss_summary(spark, root).first()
    assert summary.batches == 2 and round(summary.d_mean, 6) == 0.253856
