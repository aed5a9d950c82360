"""Jobs that write: PNG files, training shards, the day-merged index and the photo stream."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from pixelmill.plans import labelled, prepare, scenes
from pixelmill.streaming import fingerprint_index as fx


def _root(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_shards_rerun_replaces(spark, scratch):
    out = os.path.join(scratch, "shards")
    first = prepare.write_training_shards(spark, _root("sf0.1"), epochs=3, out_dir=out)
    n = first.count()
    again = prepare.write_training_shards(spark, _root("sf0.1"), epochs=3, out_dir=out)
    rows = again.select("epoch", "batch_id", "slot", "image_id").collect()
    assert len(rows) == n and n % 128 == 0 and n > 0
    assert len({(r.epoch, r.batch_id, r.slot) for r in rows}) == n
    for e in (1, 2, 3):
        ids = [r.image_id for r in rows if r.epoch == e]
        assert len(ids) == len(set(ids)) == n // 3
    assert sorted(d for d in os.listdir(out) if d.startswith("epoch=")) == \
        ["epoch=1", "epoch=2", "epoch=3"]


def test_index_merge_order_and_rerun(spark, scratch):
    table = scenes.scenes(spark, _root())
    days = fx.arrival_days(table)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    fx.merge_days(table, days, a)
    for d in reversed(days[::7]):
        fx.merge_days(table, [d], b)
    rest = [d for d in days if d not in days[::7]]
    fx.merge_days(table, rest, b)
    fx.merge_days(table, days[3:9], b)
    got_a = sorted(fx.read_index(spark, a).collect())
    got_b = sorted(fx.read_index(spark, b).collect())
    assert got_a == got_b
    assert len({r.fingerprint for r in got_a}) == len(got_a)


def test_day_filter_bounds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 23, 59, 59),), (dt.datetime(2026, 1, 2, 0, 0),),
         (dt.datetime(2026, 1, 3, 12, 0),), (dt.datetime(2026, 1, 5, 0, 0),)],
        "ingested_at timestamp_ntz")
    got = df.where(fx.on_days([dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 5)]))
    assert got.count() == 3


def test_contact_sheet_cells(spark):
    sheets = labelled.contact_sheets(spark, _root(), g=2).orderBy("sheet_id").collect()
    objects = (labelled.labelled(spark, _root())
               .where((F.lower(F.trim("dataset")) == "objects") & F.col("image").isNotNull()
                      & (F.size("image.pixels") == 3072))
               .orderBy("image_id").collect())
    valid = [r for r in objects if all(v is not None and 0 <= v <= 255 for v in r.image.pixels)
             and r.image.height == 32 and r.image.width == 32 and r.image.channels == 3]
    assert sum(s.images for s in sheets) == len(valid)
    for p, row in enumerate(valid[:9]):
        sheet = np.array(sheets[p // 4].pixels).reshape(64, 64, 3)
        r, c = divmod(p % 4, 2)
        assert sheet[r * 32:(r + 1) * 32, c * 32:(c + 1) * 32].ravel().tolist() == \
            row.image.pixels


def test_day_filter_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 0, 30),), (dt.datetime(2026, 1, 1, 23, 30),)],
                               "ingested_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.where(fx.on_days([dt.date(2026, 1, 2)])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.ingested_at for r in rows] == [dt.datetime(2026, 1, 2, 0, 30)]
