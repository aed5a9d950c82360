"""Folder selection rules on a file listing made up for the test, and reading a real folder."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pixelmill.sources import files as sf

# made-up listing: names chosen to exercise each selection rule
LISTING = ["/in/a.png", "/in/b.PNG", "/in/c.Png", "/in/d.jpg", "/in/e.JPEG", "/in/f.bmp",
           "/in/_u.png", "/in/.hidden.png", "/in/notes.txt", "/in/sub/g.png", "/in2/h.png",
           "/input/i.png"]


def test_common_folder_holds_every_image(spark):
    listing = spark.createDataFrame([(p,) for p in (
        "/drops/may/a.png", "/drops/may/b.png", "/drops/march/x/c.png", "/a/notes.txt")], "path string")
    assert sf.common_folder(listing) == "/drops"
