"""Forward passes of the image generator and discriminator over Arrow batches of rows.

Weights come from a table of (name, shape, values) with names ``network/layer/parameter``;
layer widths are read from the shapes, so the same code serves narrow test networks and
full-size ones. All convolutions are 5x5 with stride 2 and 'same' padding (1 before and 2 after
on even inputs). Kernels are (kh, kw, in, out), or (kh, kw, out, in) when transposed. Batch norm
runs in inference mode: (x - mean) / sqrt(var + 0.001) * gamma + beta.

Generator: dense (no bias) -> batch norm on the flat vector -> ReLU -> reshape to 4x4xC ->
[transposed conv -> batch norm -> ReLU] ... -> transposed conv -> tanh.
Discriminator: conv (+ bias) -> LeakyReLU 0.2 -> [conv -> batch norm -> LeakyReLU] ... ->
flatten -> dense (+ bias) -> one logit, no sigmoid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layer constants of the networks: batch-norm epsilon, LeakyReLU slope, kernel side, stride.
BN_EPSILON = 0.001
LEAKY_SLOPE = 0.2
KERNEL = 5
STRIDE = 2

# Largest model (number of weight values) sent to every executor; weights do not grow with
# the data, but a table of the wrong size must not be broadcast blindly.
MAX_MODEL_VALUES = 50_000_000


def load_weights(weights: DataFrame, network: str) -> dict[str, np.ndarray]:
    """The tensors of one network as {'layer/parameter': array}, after a size check."""
    rows = weights.where(F.col("name").startswith(network + "/"))
    total = rows.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"network {network!r} has {total} weights, above {MAX_MODEL_VALUES}")
    out = {}
    for r in rows.select("name", "shape", "values").collect():
        out[r["name"][len(network) + 1:]] = np.asarray(r["values"], dtype=np.float32).reshape(
            r["shape"])
    if not out:
        raise ValueError(f"no weights for network {network!r}")
    return out


def _same_pad(size: int) -> tuple[int, int]:
    out = -(-size // STRIDE)
    total = max((out - 1) * STRIDE + KERNEL - size, 0)
    return total // 2, total - total // 2


def conv2d(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Stride-2 'same' convolution of (n, h, w, cin) by (5, 5, cin, cout)."""
    n, h, w, _ = x.shape
    (t, b), (lft, r) = _same_pad(h), _same_pad(w)
    xp = np.pad(x, ((0, 0), (t, b), (lft, r), (0, 0)))
    ho, wo = -(-h // STRIDE), -(-w // STRIDE)
    out = np.zeros((n, ho, wo, kernel.shape[3]), dtype=np.result_type(x, kernel))
    for kh in range(KERNEL):
        for kw in range(KERNEL):
            patch = xp[:, kh:kh + STRIDE * ho:STRIDE, kw:kw + STRIDE * wo:STRIDE, :]
            out += patch @ kernel[kh, kw]
    return out


def conv2d_transpose(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Stride-2 'same' transposed convolution of (n, h, w, cin) by (5, 5, cout, cin) to
    (n, 2h, 2w, cout): the input gradient of the matching forward convolution."""
    n, h, w, _ = x.shape
    ho, wo = h * STRIDE, w * STRIDE
    (t, _), (lft, _) = _same_pad(ho), _same_pad(wo)
    buf = np.zeros((n, ho + KERNEL, wo + KERNEL, kernel.shape[2]), dtype=np.result_type(x, kernel))
    for kh in range(KERNEL):
        for kw in range(KERNEL):
            buf[:, kh:kh + STRIDE * h:STRIDE, kw:kw + STRIDE * w:STRIDE, :] += x @ kernel[kh, kw].T
    return buf[:, t:t + ho, lft:lft + wo, :]


def batch_norm(x: np.ndarray, w: dict, layer: str, batch_stats: bool = False) -> np.ndarray:
    """Inference mode uses the stored mean and variance; with ``batch_stats`` the mean and
    (biased) variance of the current batch over all but the channel axis, as in training."""
    if batch_stats:
        axes = tuple(range(x.ndim - 1))
        mean, var = x.mean(axis=axes), x.var(axis=axes)
    else:
        mean, var = w[f"{layer}/mean"], w[f"{layer}/var"]
    return (x - mean) / np.sqrt(var + BN_EPSILON) * w[f"{layer}/gamma"] + w[f"{layer}/beta"]


def _leaky(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x, LEAKY_SLOPE * x)


def generator_forward(z: np.ndarray, w: dict, batch_stats: bool = False) -> np.ndarray:
    """(n, 100) latents to (n, s, s, 3) images in [-1, 1]; s doubles per transposed
    convolution from the 4x4 start (32 with three, 64 with four)."""
    x = z @ w["dense/kernel"]
    x = np.maximum(batch_norm(x, w, "bn0", batch_stats), 0)
    first = w["deconv1/kernel"]
    channels = first.shape[3]
    side = int(round((x.shape[1] / channels) ** 0.5))
    x = x.reshape(-1, side, side, channels)
    i = 1
    while f"deconv{i + 1}/kernel" in w:
        x = np.maximum(batch_norm(conv2d_transpose(x, w[f"deconv{i}/kernel"]), w, f"bn{i}",
                                  batch_stats), 0)
        i += 1
    return np.tanh(conv2d_transpose(x, w[f"deconv{i}/kernel"]))


def discriminator_features(images: np.ndarray, w: dict, batch_stats: bool = False) -> np.ndarray:
    """(n, s, s, 3) images in [-1, 1] to the flattened output of the last convolution; the
    first convolution's bias is optional (the 64x64 network has none)."""
    x = conv2d(images, w["conv1/kernel"])
    if "conv1/bias" in w:
        x = x + w["conv1/bias"]
    x = _leaky(x)
    i = 2
    while f"conv{i}/kernel" in w:
        x = _leaky(batch_norm(conv2d(x, w[f"conv{i}/kernel"]), w, f"bn{i}", batch_stats))
        i += 1
    return x.reshape(x.shape[0], -1)


def discriminator_forward(images: np.ndarray, w: dict, batch_stats: bool = False) -> np.ndarray:
    """(n, s, s, 3) images in [-1, 1] to (n,) logits."""
    feats = discriminator_features(images, w, batch_stats)
    return (feats @ w["dense/kernel"] + w["dense/bias"])[:, 0]


def _matrix(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list array with exactly ``width`` non-null, non-NaN values as an (m, width)
    float32 matrix, and the mask of those rows (other rows are zeros)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    offsets = arr.offsets.to_numpy().astype(np.int64)
    vals = arr.values.cast(pa.float32()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    ok = arr.is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) == width)
    mat = np.zeros((n, width), dtype=np.float32)
    if ok.any():
        idx = offsets[:-1][ok, None] + np.arange(width)
        mat[ok] = vals[idx]
        bad = np.isnan(mat).any(axis=1)
        mat[bad] = 0
        ok &= ~bad
    return mat, ok


def _list_out(mat: np.ndarray, ok: np.ndarray, value_type) -> pa.Array:
    """A list array with row i = mat[i] where ok[i], else null, built from one flat buffer."""
    width = mat.shape[1] if ok.any() else 0
    dtype = np.float32 if value_type == pa.float32() else np.float64
    flat = mat[ok].astype(dtype).ravel()
    counts = np.where(ok, width, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    mask = pa.array(~ok) if not ok.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=value_type), mask=mask)


class Model:
    """A network's weights broadcast once to the executors, with Column functions over it."""

    def __init__(self, spark: SparkSession, weights: DataFrame, network: str):
        self.network = network
        self.tensors = load_weights(weights, network)
        self.handle = spark.sparkContext.broadcast(self.tensors)

    def generate(self, z, z_dim: int = 100) -> Column:
        """Generated image (side x side x 3 float32 values in [-1, 1], the side set by the
        network's layers) of each usable latent."""
        handle = self.handle

        def run(zs: pa.Array) -> pa.Array:
            mat, ok = _matrix(zs, z_dim)
            out = np.zeros((len(ok), 1))
            if ok.any():
                images = generator_forward(mat[ok], handle.value).reshape(int(ok.sum()), -1)
                out = np.zeros((len(ok), images.shape[1]))
                out[ok] = images
            return _list_out(out, ok, pa.float32())
        return F.arrow_udf(run, T.ArrayType(T.FloatType()))(_c(z))

    def features(self, pixels, size: int = 32) -> Column:
        """Flattened last-convolution features of normalized size x size x 3 images."""
        handle = self.handle

        def run(px: pa.Array) -> pa.Array:
            mat, ok = _matrix(px, size * size * 3)
            width = None
            rows = np.zeros((len(ok), 1))
            if ok.any():
                f = discriminator_features(mat[ok].reshape(-1, size, size, 3), handle.value)
                width = f.shape[1]
                rows = np.zeros((len(ok), width))
                rows[ok] = f
            return _list_out(rows, ok, pa.float64())
        return F.arrow_udf(run, T.ArrayType(T.DoubleType()))(_c(pixels))

    def score(self, pixels, size: int = 32) -> Column:
        """Real-or-generated logit of each normalized size x size x 3 image."""
        handle = self.handle

        def run(px: pa.Array) -> pa.Array:
            mat, ok = _matrix(px, size * size * 3)
            out = np.full(len(ok), np.nan)
            if ok.any():
                out[ok] = discriminator_forward(mat[ok].reshape(-1, size, size, 3), handle.value)
            return pa.array([float(v) if k else None for v, k in zip(out, ok)], type=pa.float64())
        return F.arrow_udf(run, T.DoubleType())(_c(pixels))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def uniform_vector(seed: int, purpose: str, key, dim: int = 100) -> Column:
    """A reproducible vector uniform in [-1, 1): element i is the first 8 hex digits of
    md5('purpose:seed:key:i') over 2^32, scaled. It depends only on its inputs, never on
    partitioning."""
    k = _c(key).cast("string")

    def element(i):
        h = F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), k, i.cast("string")))
        u = F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
        return (u * 2.0 - 1.0).cast("float")
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), element)
