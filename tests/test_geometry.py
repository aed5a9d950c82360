"""The resize against a per-pixel implementation written straight from its definition."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import brute_resize
from pixelmill.functions.geometry import resize_array, resize_crop_array
from pixelmill.plans import scenes


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.integers(1, 12), st.integers(1, 12),
       st.integers(0, 2 ** 31))
def test_resize_matches_definition(h, w, oh, ow, seed):
    img = np.random.default_rng(seed).integers(0, 256, (h, w, 3)).astype(float)
    assert np.allclose(resize_array(img, oh, ow), brute_resize(img, oh, ow))


def test_resize_crop_sizes():
    img = np.zeros((48, 80, 3))
    assert resize_crop_array(img, 32).shape == (32, 32, 3)
    assert resize_crop_array(np.zeros((41, 41, 3)), 32).shape == (32, 32, 3)


def test_resize_short_side_job(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.image_id: (r.new_h, r.new_w, r.pixels)
           for r in scenes.resize_short_side(spark, root).collect()}
    sources = {r.image_id: r.image for r in scenes.scenes(spark, root)
               .where("image.channels = 3").collect() if r.image_id in got}
    assert got and set(sources) == set(got)
    for image_id in sorted(got)[:25]:
        img = sources[image_id]
        h, w = img.height, img.width
        nh, nw = h * 32 // min(h, w), w * 32 // min(h, w)
        want = brute_resize(np.array(img.pixels, float).reshape(h, w, 3), nh, nw)
        assert got[image_id][:2] == (nh, nw)
        assert np.allclose(np.array(got[image_id][2]), want.astype(np.float32).ravel(), atol=1e-3)
