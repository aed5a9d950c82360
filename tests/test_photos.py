"""Folders of JPEG photos: decoding in the JVM, damaged files, and training batches."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pixelmill.plans import prepare


@pytest.fixture()
def photo_folder(spark, scratch):
    """Ten flat photos, one name with a blank and a plus sign, and files that are no whole
    photo. All are made up for the test."""
    jvm = spark._jvm
    for i in range(10):
        image = jvm.java.awt.image.BufferedImage(40 + i, 24, 1)
        canvas = image.createGraphics()
        canvas.setColor(jvm.java.awt.Color(200, 10 * i, 30))
        canvas.fillRect(0, 0, 40 + i, 24)
        name = "9 a+b.jpg" if i == 9 else f"{i}.jpg"
        assert jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(f"{scratch}/{name}"))
    with open(f"{scratch}/0.jpg", "rb") as file:
        whole = file.read()
    for name, content in {"head.jpg": whole[:100], "half.jpg": whole[:-20], "text.jpg": b"no photo",
                          "empty.jpg": b"", "notes.txt": b"no image name"}.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
    with open(f"{scratch}/padded.jpg", "wb") as file:
        file.write(whole + b"\0" * 50)
    return scratch


def test_photos_and_rejects(spark, photo_folder):
    found = {r.name: r for r in prepare.jpeg_photos(spark, photo_folder, size=8).collect()}
    rejects = {r.name: r.reason for r in prepare.jpeg_photo_rejects(spark, photo_folder).collect()}
    assert rejects == {"head.jpg": "undecodable", "half.jpg": "truncated",
                       "text.jpg": "undecodable"}
    assert set(found) == {f"{i}.jpg" for i in range(9)} | {"9 a+b.jpg", "padded.jpg"}
    for i in range(9):
        row = found[f"{i}.jpg"]
        assert (row.height, row.width) == (24, 40 + i)
        pixels = np.array(row.pixels).reshape(8, 8, 3)
        assert np.abs(pixels - (np.array([200, 10 * i, 30]) / 127.5 - 1)).max() < 0.04


def test_photo_batches(spark, photo_folder):
    rows = prepare.jpeg_batches(spark, photo_folder, b=4, size=8).collect()
    assert sorted((r.batch_id, r.slot) for r in rows) == [(b, s) for b in (0, 1) for s in range(4)]
    assert len({r.name for r in rows}) == 8 and all(len(r.pixels) == 192 for r in rows)
    assert os.path.exists(f"{photo_folder}/notes.txt")
