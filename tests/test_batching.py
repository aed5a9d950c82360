"""Laws of the positional operators: full batches, permutations, partition independence."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelmill.operators import batching as ob
from pixelmill.operators.positions import with_positions


@pytest.mark.parametrize("n,batches", [(127, 0), (128, 1), (300, 2)])
def test_full_batches_only(spark, n, batches):
    ids = spark.range(n).withColumnRenamed("id", "image_id")
    out = ob.assign_batches(ids, 128).collect()
    assert len(out) == batches * 128
    assert len({r["batch_id"] for r in out}) == batches
    assert sorted(r["image_id"] for r in out) == list(range(batches * 128))
    assert all(r["slot"] == r["image_id"] % 128 for r in out)


def test_shuffle_is_a_reproducible_permutation(spark):
    ids = spark.range(1000).withColumnRenamed("id", "image_id")
    a = {r[0]: r[1] for r in ob.shuffle_positions(ids, seed=7).collect()}
    b = {r[0]: r[1] for r in ob.shuffle_positions(ids.repartition(13), seed=7).collect()}
    c = {r[0]: r[1] for r in ob.shuffle_positions(ids, seed=8).collect()}
    assert sorted(a.values()) == list(range(1000))
    assert a == b
    assert a != c


def test_epoch_schedule_laws(spark):
    ids = spark.range(300).withColumnRenamed("id", "image_id")
    rows = ob.epoch_schedule(ids, epochs=3, batch_size=64, seed=1).collect()
    assert len(rows) == 3 * 256
    assert len({(r.epoch, r.batch_id, r.slot) for r in rows}) == len(rows)
    for e in (1, 2, 3):
        ids_e = [r.image_id for r in rows if r.epoch == e]
        assert len(ids_e) == len(set(ids_e)) == 256
    first = [r.image_id for r in sorted(rows, key=lambda r: (r.epoch, r.batch_id, r.slot))
             if r.epoch == 1]
    second = [r.image_id for r in sorted(rows, key=lambda r: (r.epoch, r.batch_id, r.slot))
              if r.epoch == 2]
    assert first != second


def test_positions_with_a_crowded_group(spark):
    # one group holds most rows, as a hot key would
    df = spark.range(5000).select(F.col("id").alias("image_id"),
                                  F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 10)
                                  .alias("g"))

    out = with_positions(df, ["image_id"], ["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.image_id, r.pos))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 10 ** 12), min_size=0, max_size=300, unique=True),
       st.integers(1, 9), st.integers(1, 50))
def test_positions_equal_row_number_whatever_the_partitioning(spark, ids, parts, b):
    df = spark.createDataFrame([(i,) for i in ids], "image_id long").repartition(parts)
    got = {r.image_id: r.pos for r in with_positions(df, ["image_id"]).collect()}
    assert got == {i: p for p, i in enumerate(sorted(ids))}
    batches = ob.assign_batches(df, b).collect()
    assert len(batches) == len(ids) - len(ids) % b


def test_rows_without_a_group_keep_their_places(spark):
    rows = [(i, None if i % 3 == 0 else i % 3) for i in range(60)]
    df = spark.createDataFrame(rows, "image_id long, label int").repartition(6)
    got = {r.image_id: r.pos for r in with_positions(df, ["image_id"], ["label"]).collect()}
    assert got == {i: i // 3 for i in range(60)}
