"""Expected values of the pixel functions on small images built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pixelmill.functions import pixels as fi
from pixelmill.functions.geometry import resize_array, resize_values, short_side_sizes
from pixelmill.functions.geometry import image_struct
from pixelmill.functions.losses import bce_from_logits
from pixelmill.operators.images import require_valid


def one(spark, values, dtype="array<double>"):
    return spark.createDataFrame([(values,)], f"v {dtype}")


def test_normalize_ends(spark):
    out = one(spark, [0, 255], "array<int>").select(fi.normalize_values("v")).first()[0]
    assert out == [-1.0, 1.0]


def test_denormalize_clips_and_truncates(spark):
    out = one(spark, [-2.0, -1.0, 0.0, 1.0, 2.0, float("nan")]) \
        .select(fi.denormalize_values("v")).first()[0]
    assert out == [0, 0, 127, 255, 255, None]


def test_normalize_then_denormalize_changes_63_values(spark):
    df = one(spark, list(range(256)), "array<int>")
    back = df.select(fi.denormalize_values(fi.normalize_values("v").cast("array<double>"))).first()[0]
    changed = [x for x, y in zip(range(256), back) if x != y]
    assert len(changed) == 63
    assert set(range(1, 9)) <= set(changed)


def test_quantize_round_half_to_even(spark):
    out = one(spark, [-3.0, 0.5, 1.5, 2.5, 300.0]).select(fi.quantize_round_values("v")).first()[0]
    assert out == [0, 0, 2, 2, 255]


def test_quantize_truncate(spark):
    assert one(spark, [1.5, 254.9]).select(fi.quantize_truncate_values("v")).first()[0] == [1, 254]


def test_gray_to_rgb(spark):
    assert one(spark, [5, 9], "array<int>").select(fi.gray_to_rgb_values("v")).first()[0] == \
        [5, 5, 5, 9, 9, 9]


def test_bilinear_examples():
    img = np.arange(16, dtype=float).reshape(4, 4, 1)
    assert resize_array(img, 2, 2).ravel().tolist() == [2.5, 4.5, 10.5, 12.5]
    row = np.array([0.0, 100.0]).reshape(1, 2, 1)
    assert resize_array(row, 1, 4).ravel().tolist() == [0.0, 25.0, 75.0, 100.0]


def test_resize_column_matches_array(spark):
    rng = np.random.default_rng(3)
    pixels = rng.integers(0, 256, 12 * 20 * 3).tolist()
    df = spark.createDataFrame([(pixels,)], "p array<int>")
    got = df.select(resize_values(image_struct(12, 20, 3, F.col("p")), 7, 9)).first()[0]
    want = resize_array(np.array(pixels, float).reshape(12, 20, 3), 7, 9).astype(np.float32)
    assert np.allclose(got, want.ravel())


@pytest.mark.parametrize("h,w,t,want", [(48, 80, 32, (32, 53)), (41, 41, 32, (32, 32)),
                                        (80, 48, 32, (53, 32))])
def test_short_side_sizes(spark, h, w, t, want):
    df = spark.createDataFrame([(h, w)], "h int, w int")
    nh, nw = short_side_sizes(F.col("h"), F.col("w"), t)
    assert tuple(df.select(nh, nw).first()) == want


def _fp(spark, h, w, c, pixels):
    df = spark.createDataFrame([((h, w, c, pixels),)],
                               "image struct<height:int,width:int,channels:int,pixels:array<int>>")
    return df.select(fi.fingerprint("image")).first()[0]


def test_known_fingerprints(spark):
    flat = [7] * (32 * 32 * 3)
    assert _fp(spark, 32, 32, 3, flat) == "f09f35a5637839458e462e6350ecbce4"
    right = [200 if (i // 3) % 32 >= 16 else 10 for i in range(32 * 32 * 3)]
    assert _fp(spark, 32, 32, 3, right) == "aa8d55a971acf7e3614f49dcb1e85bfc"
    bottom = [200 if (i // 3) // 32 >= 16 else 10 for i in range(32 * 32 * 3)]
    assert _fp(spark, 32, 32, 3, bottom) == "15a28844e64cb2115b64c8f2bf2d3f09"
    first = [200 if i < 3 else 10 for i in range(32 * 32 * 3)]
    assert _fp(spark, 32, 32, 3, first) == "2f9580f22554e6bba4269b3496906279"
    last = [200 if i >= 24 else 10 for i in range(27)]
    assert _fp(spark, 3, 3, 3, last) == "f23206ac61558fc3b5a2122865ae0770"


def test_fingerprint_ignores_brightness_shift_and_64_subsamples(spark):
    rng = np.random.default_rng(5)
    img = rng.integers(0, 200, 64 * 64 * 3)
    assert _fp(spark, 64, 64, 3, img.tolist()) == _fp(spark, 64, 64, 3, (img + 40).tolist())
    even = img.reshape(64, 64, 3)[::2, ::2, :].ravel()
    assert _fp(spark, 64, 64, 3, img.tolist()) == _fp(spark, 32, 32, 3, even.tolist())


def test_image_reasons_in_order(spark):
    rows = [(None,), ((0, 0, 3, []),), ((2, 2, 2, [0] * 8),), ((2, 2, 3, [0] * 11),),
            ((1, 1, 3, [0, None, 0]),), ((1, 1, 3, [0, 256, 0]),), ((1, 1, 1, [255]),)]
    df = spark.createDataFrame(rows, "image struct<height:int,width:int,channels:int,pixels:array<int>>")
    got = [r[0] for r in df.select(fi.image_reason("image")).collect()]
    assert got == ["null_image", "bad_size", "bad_channels", "length_mismatch", "null_pixel",
                   "out_of_range", None]


def test_bce_values(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 2.0, -2.0, 1000.0, -1000.0]], "x double")
    got = [round(r[0], 6) for r in df.select(bce_from_logits(F.col("x"), F.lit(1.0))).collect()]
    assert got == [0.693147, 0.126928, 2.126928, 0.0, 1000.0]


def test_require_valid_fails_on_first_bad_image(spark):
    schema = "image_id long, image struct<height:int,width:int,channels:int,pixels:array<int>>"
    good = spark.createDataFrame([(1, (1, 1, 3, [1, 2, 3]))], schema)
    assert require_valid(good).count() == 1
    bad = spark.createDataFrame([(1, (1, 1, 3, [1, 2, 3])), (2, (1, 1, 3, [1, 2, 300]))], schema)
    with pytest.raises(PySparkException, match="invalid image 2: out_of_range"):
        require_valid(bad).collect()
