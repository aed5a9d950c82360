"""Pixel checks and pixel arithmetic, as Arrow-batched NumPy functions usable as Columns.

Functions whose result is usually filtered on (checks, fingerprints) are declared
non-deterministic. They are deterministic, but the declaration stops the optimizer from copying
a filter on their result below the projection, which would run the Python function twice.

Spark's array lambdas are interpreted once per element; these functions receive a whole Arrow
batch of images, work on its flat value buffer at NumPy speed, and return a Column. Element-wise
maps touch the flat buffer once for the whole batch; per-image work (fingerprints, sampling,
crops) loops over the images of the batch.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import build_list, image_parts, list_parts, rebuild_list

# Reasons an image is set aside, in the order they are checked.
IMAGE_REASONS = ("null_image", "bad_size", "bad_channels", "length_mismatch", "null_pixel",
                 "out_of_range")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reasons(images, channels, height, width) -> pa.Array:
    h, w, c, row_valid, offsets, values, value_null = image_parts(images)
    n = len(h)
    lengths = np.diff(offsets)
    seg = np.repeat(np.arange(n), lengths)
    nulls = np.bincount(seg, weights=value_null, minlength=n)
    outside = np.bincount(seg, weights=(~value_null) & ((values < 0) | (values > 255)),
                          minlength=n)
    bad_size = (h < 1) | (w < 1)
    if height is not None:
        bad_size |= h != height
    if width is not None:
        bad_size |= w != width
    pixels_valid = images.field("pixels").is_valid().to_numpy(zero_copy_only=False)
    checks = [
        ~images.is_valid().to_numpy(zero_copy_only=False),
        bad_size,
        ~np.isin(c, list(channels)),
        ~pixels_valid | (lengths != h * w * c),
        nulls > 0,
        outside > 0,
    ]
    reason = np.full(n, None, dtype=object)
    decided = np.zeros(n, dtype=bool)
    for name, failed in zip(IMAGE_REASONS, checks):
        hit = failed & ~decided
        reason[hit] = name
        decided |= hit
    return pa.array(reason, type=pa.string())


@lru_cache(maxsize=None)
def _reason_udf(channels: tuple, height, width):
    def reasons(images: pa.Array) -> pa.Array:
        return _reasons(images, channels, height, width)
    return F.arrow_udf(reasons, T.StringType()).asNondeterministic()


def image_reason(image="image", channels=(1, 3, 4), height: int | None = None,
                 width: int | None = None) -> Column:
    """First check the image fails, or null when valid.

    Checks in order: null_image; bad_size (height or width null or below 1, or not the
    required size); bad_channels (null or not an accepted count); length_mismatch (pixels null
    or not height x width x channels long); null_pixel; out_of_range (below 0 or above 255).
    """
    return _reason_udf(tuple(channels), height, width)(_col(image))


def is_valid_image(image="image", channels=(1, 3, 4), height: int | None = None,
                   width: int | None = None) -> Column:
    return image_reason(image, channels, height, width).isNull()


# ---- element-wise maps over a list column -------------------------------------------------

def _normalize(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    out = (np.float32(v / 127.5) - np.float32(1.0)).astype(np.float32)
    return rebuild_list(offsets, out, row_valid, pa.float32(), vnull)


def _denormalize(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    bad = vnull | np.isnan(v)
    with np.errstate(invalid="ignore"):
        out = np.floor(np.clip((v + 1.0) * 127.5, 0.0, 255.0))
    out[bad] = 0
    return rebuild_list(offsets, out.astype(np.int32), row_valid, pa.int32(), bad)


def _generated(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    bad = vnull | ~np.isfinite(v)
    with np.errstate(invalid="ignore"):
        out = np.floor((v + 1.0) * 127.5)
    out[bad] = 0
    return rebuild_list(offsets, out.astype(np.int64).astype(np.int32), row_valid,
                        pa.int32(), bad)


def _round_clip(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    out = np.rint(np.clip(v, 0.0, 255.0))
    return rebuild_list(offsets, out.astype(np.int32), row_valid, pa.int32(), vnull)


def _truncate(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    out = np.floor(v)
    return rebuild_list(offsets, out.astype(np.int32), row_valid, pa.int32(), vnull)


def _gray_to_rgb(values: pa.Array) -> pa.Array:
    row_valid, offsets, v, vnull = list_parts(values)
    return rebuild_list(offsets * 3, np.repeat(v, 3).astype(np.int32), row_valid, pa.int32(),
                        np.repeat(vnull, 3))


_normalize_udf = F.arrow_udf(_normalize, T.ArrayType(T.FloatType()))
_denormalize_udf = F.arrow_udf(_denormalize, T.ArrayType(T.IntegerType()))
_generated_udf = F.arrow_udf(_generated, T.ArrayType(T.IntegerType()))
_gray_to_rgb_udf = F.arrow_udf(_gray_to_rgb, T.ArrayType(T.IntegerType()))
_round_clip_udf = F.arrow_udf(_round_clip, T.ArrayType(T.IntegerType()))
_truncate_udf = F.arrow_udf(_truncate, T.ArrayType(T.IntegerType()))


def normalize_values(values) -> Column:
    """8-bit values to float32 in [-1, 1]: float32(float32(x / 127.5) - 1), no clipping."""
    return _normalize_udf(_col(values))


def denormalize_values(values) -> Column:
    """Tanh-range floats to 8-bit: floor(clip((v + 1) * 127.5, 0, 255)); NaN gives null."""
    return _denormalize_udf(_col(values))


def generated_to_values(values) -> Column:
    """Generator output to 8-bit without clipping: floor((v + 1) * 127.5); NaN gives null."""
    return _generated_udf(_col(values))


def quantize_round_values(values) -> Column:
    """Floats clipped to [0, 255] and rounded half to even: -3, 0.5, 1.5, 2.5, 300 give
    0, 0, 2, 2, 255."""
    return _round_clip_udf(_col(values))


def quantize_truncate_values(values) -> Column:
    """Floats with the fraction dropped (floor), no clipping: 1.5 gives 1, 254.9 gives 254."""
    return _truncate_udf(_col(values))


def gray_to_rgb_values(values) -> Column:
    """Each gray value repeated three times in place: 5, 9 gives 5, 5, 5, 9, 9, 9."""
    return _gray_to_rgb_udf(_col(values))


# ---- per-image functions ---------------------------------------------------------------

def _each_image(images):
    """(h, w, c, values array or None) per row; None for rows that cannot be shaped."""
    h, w, c, row_valid, offsets, values, _ = image_parts(images)
    for i in range(len(h)):
        size = offsets[i + 1] - offsets[i]
        if not row_valid[i] or h[i] < 1 or w[i] < 1 or c[i] < 1 or size != h[i] * w[i] * c[i]:
            yield None
        else:
            yield int(h[i]), int(w[i]), int(c[i]), values[offsets[i]:offsets[i + 1]].reshape(
                h[i], w[i], c[i])


def brightness(img: np.ndarray) -> np.ndarray:
    """Per-position brightness: channel sums of a 3-channel image, else every stored value."""
    if img.shape[2] == 3:
        return img.sum(axis=2).astype(np.int64).ravel()
    return img.astype(np.int64).ravel()


def mean_bits(s: np.ndarray) -> np.ndarray:
    """1 where a value times the count exceeds the total (strictly above the mean), else 0."""
    return (s * s.size > s.sum()).astype(np.int8)


def hash_bits(img: np.ndarray) -> np.ndarray:
    """The look-alike bits of one (h, w, c) image."""
    if img.shape[0] == 64 and img.shape[1] == 64:
        img = img[::2, ::2, :]
    return mean_bits(brightness(img))


def average_hash_of(img: np.ndarray) -> str:
    """Fingerprint of one (h, w, c) image: the MD5 of its look-alike bits."""
    return hashlib.md5(np.packbits(hash_bits(img)).tobytes()).hexdigest()


def _fingerprint(images: pa.Array) -> pa.Array:
    return pa.array([None if r is None else average_hash_of(r[3]) for r in _each_image(images)],
                    type=pa.string())


def _threshold(images: pa.Array) -> pa.Array:
    return build_list([None if r is None else mean_bits(brightness(r[3])).astype(np.int32)
                       for r in _each_image(images)], pa.int32())


def _subsample(images: pa.Array) -> pa.Array:
    out = []
    for r in _each_image(images):
        if r is None:
            out.append(None)
        else:
            img = r[3][::2, ::2, :] if r[0] == 64 and r[1] == 64 else r[3]
            out.append(img.astype(np.int32).ravel())
    return build_list(out, pa.int32())


def _channel_mean(images: pa.Array) -> pa.Array:
    out = []
    for r in _each_image(images):
        if r is None or r[2] not in (1, 3):
            out.append(None)
        else:
            out.append((r[3].sum(axis=2) / 3.0).ravel() if r[2] == 3 else r[3].ravel())
    return build_list(out, pa.float64())


def _to_rgb(images: pa.Array) -> pa.Array:
    out = []
    for r in _each_image(images):
        if r is None or r[2] not in (1, 3, 4):
            out.append(None)
        elif r[2] == 1:
            out.append(np.repeat(r[3], 3, axis=2).astype(np.int32).ravel())
        else:
            out.append(r[3][:, :, :3].astype(np.int32).ravel())
    return build_list(out, pa.int32())


def _crop(images: pa.Array, side: pa.Array) -> pa.Array:
    out = []
    for r, s in zip(_each_image(images), side.to_pylist()):
        if r is None or s is None or r[0] < s or r[1] < s:
            out.append(None)
        else:
            top, left = (r[0] - s) // 2, (r[1] - s) // 2
            out.append(r[3][top:top + s, left:left + s, :].ravel())
    return build_list(out, pa.float64())


_fingerprint_udf = F.arrow_udf(_fingerprint, T.StringType()).asNondeterministic()
_threshold_udf = F.arrow_udf(_threshold, T.ArrayType(T.IntegerType()))
_subsample_udf = F.arrow_udf(_subsample, T.ArrayType(T.IntegerType()))
_channel_mean_udf = F.arrow_udf(_channel_mean, T.ArrayType(T.DoubleType()))
_to_rgb_udf = F.arrow_udf(_to_rgb, T.ArrayType(T.IntegerType()))
_crop_udf = F.arrow_udf(_crop, T.ArrayType(T.DoubleType()))


def fingerprint(image="image") -> Column:
    """Look-alike fingerprint (lower-case hex MD5) of each valid image; null otherwise."""
    return _fingerprint_udf(_col(image))


def threshold_bits(image="image") -> Column:
    """0/1 per brightness value: 1 where strictly brighter than the image's mean."""
    return _threshold_udf(_col(image))


def subsample_even(image="image") -> Column:
    """Values of a 64x64 image at even rows and columns; other sizes unchanged."""
    return _subsample_udf(_col(image))


def channel_mean_values(image="image") -> Column:
    """Per-pixel unweighted mean of three channels as doubles; one channel passes through."""
    return _channel_mean_udf(_col(image))


def to_rgb_values(image="image") -> Column:
    """Three-channel values of a 1, 3 or 4 channel image: gray repeated, alpha dropped."""
    return _to_rgb_udf(_col(image))


def center_crop_values(image, side) -> Column:
    """The centred side x side block, all channels, of an image at least that large."""
    s = side if isinstance(side, Column) else F.lit(int(side))
    return _crop_udf(_col(image), s.cast("int"))


def _fingerprint_rgb_fn(height: int, width: int):
    def fingerprint_rgb(pixels: pa.Array) -> pa.Array:
        row_valid, offsets, values, _ = list_parts(pixels)
        out = []
        for i in range(len(row_valid)):
            vals = values[offsets[i]:offsets[i + 1]]
            if not row_valid[i] or vals.size != height * width * 3:
                out.append(None)
            else:
                out.append(average_hash_of(vals.reshape(height, width, 3)))
        return pa.array(out, type=pa.string())
    return fingerprint_rgb


def fingerprint_of_rgb(pixels, height: int, width: int) -> Column:
    """Look-alike fingerprint of RGB pixel arrays that all have the given size."""
    fn = F.arrow_udf(_fingerprint_rgb_fn(int(height), int(width)), T.StringType())
    return fn(_col(pixels))


@lru_cache(maxsize=None)
def _valid_fingerprint_udf(channels: tuple):
    def valid_fingerprint(images: pa.Array) -> pa.Array:
        reasons = _reasons(images, channels, None, None).to_pylist()
        out = []
        for reason, r in zip(reasons, _each_image(images)):
            out.append(average_hash_of(r[3]) if reason is None and r is not None else None)
        return pa.array(out, type=pa.string())
    return F.arrow_udf(valid_fingerprint, T.StringType()).asNondeterministic()


def valid_fingerprint(image="image", channels=(1, 3, 4)) -> Column:
    """Fingerprint of each image that passes every check, null otherwise: the validity check
    and the hash share one pass of the pixels through Python."""
    return _valid_fingerprint_udf(tuple(channels))(_col(image))


def _hash_words(images: pa.Array) -> pa.Array:
    out = []
    for reason, r in zip(_reasons(images, (1, 3, 4), None, None).to_pylist(), _each_image(images)):
        if reason is not None or r is None:
            out.append(None)
            continue
        bits = hash_bits(r[3])
        packed = np.packbits(np.pad(bits, (0, -len(bits) % 16))).view(">u2")
        out.append(np.concatenate([[len(bits)], packed]).astype(np.int32))
    return build_list(out, pa.int32())


_hash_words_udf = F.arrow_udf(_hash_words, T.ArrayType(T.IntegerType())).asNondeterministic()


def valid_hash_words(image="image") -> Column:
    """The bits behind the fingerprint of each valid image: their number, then the bits in words of
    16, zero-padded. Null for other images."""
    return _hash_words_udf(_col(image))


# ---- checks fused with a per-image map ---------------------------------------------------

def null_where(arr: pa.Array, invalid: np.ndarray) -> pa.Array:
    """``arr`` with the rows flagged in ``invalid`` replaced by null."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if not invalid.any():
        return arr
    return pc.if_else(pa.array(invalid), pa.scalar(None, type=arr.type), arr)


def invalid_rows(images: pa.Array, channels: tuple, height=None, width=None) -> np.ndarray:
    """True for each image of the batch that fails a check."""
    return _reasons(images, channels, height, width).is_valid().to_numpy(zero_copy_only=False)


# Per-image maps that can be fused with the image check: name -> (function, result type).
CHECKED_MAPS = {
    "normalize": (lambda images: _normalize(images.field("pixels")), T.ArrayType(T.FloatType())),
    "gray_to_rgb": (lambda images: _gray_to_rgb(images.field("pixels")),
                    T.ArrayType(T.IntegerType())),
    "channel_mean": (_channel_mean, T.ArrayType(T.DoubleType())),
    "threshold": (_threshold, T.ArrayType(T.IntegerType())),
    "subsample": (_subsample, T.ArrayType(T.IntegerType())),
}


@lru_cache(maxsize=None)
def _checked_udf(kind: str, channels: tuple, height, width):
    compute, out_type = CHECKED_MAPS[kind]

    def checked(images: pa.Array) -> pa.Array:
        if isinstance(images, pa.ChunkedArray):
            images = images.combine_chunks()
        return null_where(compute(images), invalid_rows(images, channels, height, width))
    return F.arrow_udf(checked, out_type).asNondeterministic()


def checked_map(kind: str, image="image", channels=(1, 3, 4), height: int | None = None,
                width: int | None = None) -> Column:
    """The per-image map ``kind`` (see ``CHECKED_MAPS``) of each image that passes every check,
    null for the others. The check and the map share one pass of the pixels through Python,
    so a job filtering on validity does not send each image across twice."""
    return _checked_udf(kind, tuple(channels), height, width)(_col(image))


@lru_cache(maxsize=None)
def _checked_crop_udf(side: int, channels: tuple):
    def checked_crop(images: pa.Array) -> pa.Array:
        if isinstance(images, pa.ChunkedArray):
            images = images.combine_chunks()
        sides = pa.array(np.full(len(images), side, dtype=np.int32))
        return null_where(_crop(images, sides), invalid_rows(images, channels))
    return F.arrow_udf(checked_crop, T.ArrayType(T.DoubleType())).asNondeterministic()


def checked_center_crop(image="image", side: int = 32, channels=(1, 3, 4)) -> Column:
    """The centred side x side block of each valid image at least that large, else null."""
    return _checked_crop_udf(int(side), tuple(channels))(_col(image))
