"""How well scores separate real from generated images, against all pairs of rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pixelmill.plans import scores

SCORE = "run_id long, epoch int, is_real boolean, logit double"


def measures(spark, rows):
    found = scores.separation(spark.createDataFrame(rows, SCORE).repartition(5)).collect()
    return {(r.run_id, r.epoch): (r.auc, r.real_accuracy, r.generated_accuracy) for r in found}


def test_example_and_missing_sides(spark):
    rows = [(1, 1, True, 2.0), (1, 1, True, 0.0), (1, 1, False, 0.0), (1, 1, False, -1.0),
            (1, 2, True, 3.0), (1, 2, False, float("nan")), (2, 1, False, float("inf")),
            (2, 1, True, None)]
    assert measures(spark, rows) == {(1, 1): (0.875, 0.5, 1.0), (1, 2): (None, 1.0, None)}


def test_equals_all_pairs_and_keeps_its_laws(spark):
    rng = random.Random(1)
    rows = [(1, 1 + (i % 5 == 0), rng.random() < 0.4, float(rng.randint(-30, 30))) for i in range(900)]
    found = measures(spark, rows)
    for epoch in (1, 2):
        real = [x for _, e, r, x in rows if e == epoch and r]
        fake = [x for _, e, r, x in rows if e == epoch and not r]
        wins = sum((a > b) + (a == b) / 2 for a in real for b in fake)
        assert found[1, epoch][0] == pytest.approx(wins / len(real) / len(fake))
    raised = measures(spark, [(r, e, real, x + 7) for r, e, real, x in rows])
    swapped = measures(spark, [(r, e, not real, x) for r, e, real, x in rows])
    for key, (auc, *_) in found.items():
        assert raised[key][0] == pytest.approx(auc) and swapped[key][0] == pytest.approx(1 - auc)


def test_running_totals_over_many_partitions(spark):
    from pixelmill.operators.positions import running_totals
    rows = spark.range(2000).select((F.col("id") % 3 == 0).alias("g"), "id", (F.col("id") % 7).alias("v"))
    found = running_totals(rows, "v", ["id"], ["g"]).collect()
    before = {True: 0, False: 0}
    for row in sorted(found, key=lambda r: r.id):
        assert row.before == before[row.g]
        before[row.g] += row.v
    assert len(found) == 2000
