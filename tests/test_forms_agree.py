"""The Arrow-batched pixel maps agree with the same formulas written as Spark expressions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelmill.functions import pixels as fi

values = st.lists(st.lists(st.integers(0, 255), min_size=0, max_size=40), min_size=1, max_size=8)
floats = st.lists(st.lists(st.floats(-3, 300, allow_nan=False, width=32), min_size=0, max_size=40),
                  min_size=1, max_size=8)


@settings(max_examples=20, deadline=None)
@given(values)
def test_normalize(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "p array<int>")
    expr = F.transform("p", lambda x: ((x / F.lit(127.5)).cast("float") - F.lit(1.0).cast("float"))
                       .cast("float"))
    got = df.select(fi.normalize_values("p").alias("a"), expr.alias("b")).collect()
    assert all(r.a == r.b for r in got)


@settings(max_examples=20, deadline=None)
@given(floats)
def test_quantizers(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "v array<double>")
    rounded = F.transform("v", lambda x: F.bround(F.least(F.greatest(x, F.lit(0.0)),
                                                            F.lit(255.0)), 0).cast("int"))
    floored = F.transform("v", lambda x: F.floor(x).cast("int"))
    got = df.select(fi.quantize_round_values("v").alias("a"), rounded.alias("b"),
                    fi.quantize_truncate_values("v").alias("c"), floored.alias("d")).collect()
    assert all(r.a == r.b and r.c == r.d for r in got)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.floats(-2, 2, allow_nan=False, width=32), max_size=30),
                min_size=1, max_size=8))
def test_denormalize(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "v array<double>")
    expr = F.transform("v", lambda x: F.floor(F.least(F.greatest((x + 1) * 127.5, F.lit(0.0)),
                                                      F.lit(255.0))).cast("int"))
    got = df.select(fi.denormalize_values("v").alias("a"), expr.alias("b")).collect()
    assert all(r.a == r.b for r in got)
