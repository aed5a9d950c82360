"""Bilinear resizing of images, run as an Arrow-batched function over whole batches of rows.

Resizing reads four neighbours for every output value; written as Spark array lambdas that is
tens of interpreted expressions per value, so it is done with NumPy on Arrow batches instead.
The sampling rule uses half-pixel centres and no antialiasing: per axis
``src = (dst + 0.5) * in / out - 0.5``, lower tap ``max(floor(src), 0)``, upper tap
``min(ceil(src), in - 1)``, upper weight ``src - floor(src)``; rows and columns combine as a
product, per channel. Output values are float32 and neither rounded nor clipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import build_list
from .pixels import invalid_rows, null_where


def bilinear_taps(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower tap, upper tap and upper weight of each output position along one axis."""
    src = (np.arange(n_out, dtype=np.float64) + 0.5) * (n_in / n_out) - 0.5
    low = np.floor(src)
    lo = np.maximum(low, 0).astype(np.int64)
    hi = np.minimum(np.ceil(src), n_in - 1).astype(np.int64)
    return lo, hi, src - low


def resize_array(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize an (h, w, c) array to (out_h, out_w, c) by the bilinear rule above.

    The two axes are separable: rows are blended first (out_h x w), then columns, which
    touches half as many values as blending the four corner taps of every output value.
    """
    h, w, _ = img.shape
    y0, y1, wy = bilinear_taps(h, out_h)
    x0, x1, wx = bilinear_taps(w, out_w)
    img = img.astype(np.float64, copy=False)
    rows = img[y0] * (1 - wy)[:, None, None] + img[y1] * wy[:, None, None]
    return rows[:, x0] * (1 - wx)[None, :, None] + rows[:, x1] * wx[None, :, None]


def short_side_sizes(h: Column, w: Column, target: int) -> tuple[Column, Column]:
    """Exact integer sizes that bring the shorter side to ``target``, keeping aspect ratio;
    null when a side is missing or below 1."""
    short = F.least(h, w).cast("long")
    ok = short >= 1
    new_h = F.when(ok, F.floor(h.cast("long") * target / short).cast("int"))
    new_w = F.when(ok, F.floor(w.cast("long") * target / short).cast("int"))
    return new_h, new_w


def _rows(images):
    """(height, width, channels, values) per row of an Arrow image struct array."""
    flat = images.flatten()
    names = [images.type.field(i).name for i in range(images.type.num_fields)]
    cols = dict(zip(names, flat))
    hs = cols["height"].to_pylist()
    ws = cols["width"].to_pylist()
    cs = cols["channels"].to_pylist()
    pix = cols["pixels"]
    offsets = pix.offsets.to_numpy()
    values = pix.values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64)
    valid = images.is_valid().to_numpy(zero_copy_only=False) & pix.is_valid().to_numpy(
        zero_copy_only=False)
    for i in range(len(images)):
        if not valid[i] or hs[i] is None or ws[i] is None or cs[i] is None:
            yield None
            continue
        yield hs[i], ws[i], cs[i], values[offsets[i]:offsets[i + 1]]


def _resize_batch(images: pa.Array, out_h: pa.Array, out_w: pa.Array) -> pa.Array:
    ohs, ows = out_h.to_pylist(), out_w.to_pylist()
    out = []
    for row, oh, ow in zip(_rows(images), ohs, ows):
        if row is None or oh is None or ow is None:
            out.append(None)
            continue
        h, w, c, vals = row
        if h < 1 or w < 1 or c < 1 or vals.size != h * w * c or oh < 1 or ow < 1:
            out.append(None)
            continue
        out.append(resize_array(vals.reshape(h, w, c), oh, ow).ravel())
    return build_list(out, pa.float32())


resize_values_udf = F.arrow_udf(_resize_batch, T.ArrayType(T.FloatType()))


def _checked_resize_fn(channels: tuple):
    def checked_resize(images: pa.Array, out_h: pa.Array, out_w: pa.Array) -> pa.Array:
        if isinstance(images, pa.ChunkedArray):
            images = images.combine_chunks()
        return null_where(_resize_batch(images, out_h, out_w), invalid_rows(images, channels))
    return checked_resize


def valid_resized(image, out_h, out_w, channels=(3,)) -> Column:
    """Bilinearly resized values of each image that passes every check (with ``channels``),
    null otherwise: the check and the resize share one pass through Python."""
    img = F.col(image) if isinstance(image, str) else image
    oh = out_h if isinstance(out_h, Column) else F.lit(int(out_h))
    ow = out_w if isinstance(out_w, Column) else F.lit(int(out_w))
    fn = F.arrow_udf(_checked_resize_fn(tuple(channels)), T.ArrayType(T.FloatType()))
    return fn.asNondeterministic()(img, oh.cast("int"), ow.cast("int"))


def resize_values(image, out_h, out_w) -> Column:
    """Bilinearly resized values (float32, row-major, channel-last) of an image struct.

    ``out_h`` and ``out_w`` are ints or Columns, so each row may have its own target size.
    """
    img = F.col(image) if isinstance(image, str) else image
    oh = out_h if isinstance(out_h, Column) else F.lit(int(out_h))
    ow = out_w if isinstance(out_w, Column) else F.lit(int(out_w))
    return resize_values_udf(img, oh.cast("int"), ow.cast("int"))


def image_struct(height, width, channels, pixels) -> Column:
    """Build an image struct from its four parts."""
    return F.struct(F.lit(height).cast("int").alias("height") if not isinstance(height, Column)
                    else height.cast("int").alias("height"),
                    F.lit(width).cast("int").alias("width") if not isinstance(width, Column)
                    else width.cast("int").alias("width"),
                    F.lit(channels).cast("int").alias("channels")
                    if not isinstance(channels, Column) else channels.cast("int").alias("channels"),
                    pixels.alias("pixels"))


def _rgb_of(h: int, w: int, c: int, vals: np.ndarray) -> np.ndarray | None:
    """(h, w, 3) float array of a 1, 3 or 4 channel image: gray repeated, alpha dropped."""
    img = vals.reshape(h, w, c)
    if c == 1:
        return np.repeat(img, 3, axis=2)
    if c in (3, 4):
        return img[:, :, :3]
    return None


def _rgb_resize_batch(images: pa.Array, out_h: pa.Array, out_w: pa.Array) -> pa.Array:
    out = []
    for row, oh, ow in zip(_rows(images), out_h.to_pylist(), out_w.to_pylist()):
        if row is None or oh is None or ow is None:
            out.append(None)
            continue
        h, w, c, vals = row
        if h < 1 or w < 1 or c not in (1, 3, 4) or vals.size != h * w * c or oh < 1 or ow < 1:
            out.append(None)
            continue
        out.append(resize_array(_rgb_of(h, w, c, vals), oh, ow).ravel())
    return build_list(out, pa.float32())


def crop_array(img: np.ndarray, side: int) -> np.ndarray | None:
    """The centred side x side block at ((h - side) div 2, (w - side) div 2), or None."""
    h, w, _ = img.shape
    if h < side or w < side:
        return None
    top, left = (h - side) // 2, (w - side) // 2
    return img[top:top + side, left:left + side, :]


def resize_crop_array(img: np.ndarray, target: int, pre_h: int | None = None,
                      pre_w: int | None = None) -> np.ndarray | None:
    """Optional resize to pre_h x pre_w, short side to ``target`` (exact integer sizes), then
    the centred target x target square. Values stay float32 and are never rounded."""
    if pre_h and pre_w:
        img = resize_array(img, pre_h, pre_w).astype(np.float32)
    h, w, _ = img.shape
    short = min(h, w)
    new_h, new_w = h * target // short, w * target // short
    img = resize_array(img.astype(np.float64), new_h, new_w).astype(np.float32)
    return crop_array(img, target)


def _crop_batch_fn(target: int, pre_h: int | None, pre_w: int | None):
    def crop_batch(height: pa.Array, width: pa.Array, pixels: pa.Array) -> pa.Array:
        out = []
        offsets = pixels.offsets.to_numpy()
        values = pixels.values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64)
        valid = pixels.is_valid().to_numpy(zero_copy_only=False)
        for i, (h, w) in enumerate(zip(height.to_pylist(), width.to_pylist())):
            vals = values[offsets[i]:offsets[i + 1]]
            if not valid[i] or h is None or w is None or vals.size != h * w * 3:
                out.append(None)
                continue
            img = resize_crop_array(vals.reshape(h, w, 3), target, pre_h, pre_w)
            out.append(None if img is None else img.ravel())
        return build_list(out, pa.float32())
    return crop_batch


rgb_resize_udf = F.arrow_udf(_rgb_resize_batch, T.ArrayType(T.FloatType()))


def rgb_resized(image, out_h: int, out_w: int) -> Column:
    """A 1, 3 or 4 channel image made RGB (gray repeated, alpha dropped) and bilinearly resized
    to out_h x out_w; float32 values, row-major, channel-last."""
    img = F.col(image) if isinstance(image, str) else image
    return rgb_resize_udf(img, F.lit(int(out_h)), F.lit(int(out_w)))


def resized_center_crop(height, width, pixels, target: int = 32,
                        pre_resize: tuple[int, int] | None = (64, 64)) -> Column:
    """RGB pixels resized (optionally to ``pre_resize`` first, then short side to ``target``)
    and centre-cropped to target x target, as unrounded float32 values."""
    pre_h, pre_w = pre_resize if pre_resize else (None, None)
    fn = F.arrow_udf(_crop_batch_fn(int(target), pre_h, pre_w), T.ArrayType(T.FloatType()))

    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return fn(c(height), c(width), c(pixels))
