"""Arrow helpers shared by the pixel functions: list arrays to flat NumPy buffers and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_parts(arr: pa.Array):
    """(row_valid, offsets, values, value_null) of a list array, values as float64."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    row_valid = arr.is_valid().to_numpy(zero_copy_only=False)
    offsets = arr.offsets.to_numpy().astype(np.int64)
    base = int(offsets[0])
    values = arr.values.slice(base, int(offsets[-1]) - base)
    value_null = values.is_null().to_numpy(zero_copy_only=False)
    flat = values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64)
    return row_valid, offsets - base, flat, value_null


def int_field(struct: pa.StructArray, name: str) -> np.ndarray:
    """An int field of a struct array as int64, nulls (or null structs) as -1."""
    f = struct.field(name)
    valid = f.is_valid().to_numpy(zero_copy_only=False) & struct.is_valid().to_numpy(
        zero_copy_only=False)
    out = f.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    out[~valid] = -1
    return out


def image_parts(images: pa.Array):
    """(h, w, c, row_valid, offsets, values, value_null) of an image struct array."""
    if isinstance(images, pa.ChunkedArray):
        images = images.combine_chunks()
    h, w, c = (int_field(images, k) for k in ("height", "width", "channels"))
    row_valid, offsets, values, value_null = list_parts(images.field("pixels"))
    row_valid = row_valid & images.is_valid().to_numpy(zero_copy_only=False)
    return h, w, c, row_valid, offsets, values, value_null


def build_list(rows: list, value_type: pa.DataType) -> pa.Array:
    """A list array from per-row NumPy arrays, None for null rows, built from one flat buffer
    and an offsets array rather than row by row."""
    dtype = np.dtype(value_type.to_pandas_dtype())
    present = [r for r in rows if r is not None]
    lengths = np.fromiter((0 if r is None else len(r) for r in rows), dtype=np.int64,
                          count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = (np.concatenate([np.asarray(r).ravel() for r in present]).astype(dtype, copy=False)
            if present else np.zeros(0, dtype=dtype))
    missing = np.fromiter((r is None for r in rows), dtype=bool, count=len(rows))
    mask = pa.array(missing) if missing.any() else None
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=value_type),
                                    mask=mask)


def rebuild_list(offsets: np.ndarray, values: np.ndarray, row_valid: np.ndarray,
                 value_type: pa.DataType, value_null: np.ndarray | None = None) -> pa.Array:
    """A list array with the given offsets over a new flat buffer of values."""
    vals = pa.array(values, type=value_type,
                    mask=value_null if value_null is not None and value_null.any() else None)
    mask = pa.array(~row_valid) if not row_valid.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), vals, mask=mask)
