"""Helpers shared by the tests: small image tables and DuckDB comparisons."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np

IMAGE_SCHEMA = ("image_id long, category string, split string, "
                "image struct<height:int,width:int,channels:int,pixels:array<int>>")


def scene_rows(images):
    """Rows for IMAGE_SCHEMA from (id, category, split, (h, w, c, pixels) or None)."""
    out = []
    for image_id, category, split, img in images:
        out.append((image_id, category, split,
                    None if img is None else {"height": img[0], "width": img[1],
                                              "channels": img[2],
                                              "pixels": [int(v) for v in img[3]]}))
    return out


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def brute_resize(img, out_h, out_w):
    """Bilinear resize written per output value, straight from the definition."""
    h, w, c = img.shape
    out = np.zeros((out_h, out_w, c))
    for oy in range(out_h):
        sy = (oy + 0.5) * h / out_h - 0.5
        y0, y1, fy = max(math.floor(sy), 0), min(math.ceil(sy), h - 1), sy - math.floor(sy)
        for ox in range(out_w):
            sx = (ox + 0.5) * w / out_w - 0.5
            x0, x1, fx = max(math.floor(sx), 0), min(math.ceil(sx), w - 1), sx - math.floor(sx)
            for ch in range(c):
                top = img[y0, x0, ch] * (1 - fx) + img[y0, x1, ch] * fx
                bottom = img[y1, x0, ch] * (1 - fx) + img[y1, x1, ch] * fx
                out[oy, ox, ch] = top * (1 - fy) + bottom * fy
    return out


