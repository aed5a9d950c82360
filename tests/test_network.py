"""The forward passes against naive loops over small random weights."""

from __future__ import annotations

import numpy as np

from pixelmill.functions import network as nw


def _naive_conv(x, k):
    n, h, w, _ = x.shape
    t, _ = nw._same_pad(h)
    lft, _ = nw._same_pad(w)
    ho, wo = (h + 1) // 2, (w + 1) // 2
    out = np.zeros((n, ho, wo, k.shape[3]))
    for i in range(ho):
        for j in range(wo):
            for a in range(5):
                for b in range(5):
                    y, xx = i * 2 + a - t, j * 2 + b - lft
                    if 0 <= y < h and 0 <= xx < w:
                        out[:, i, j, :] += x[:, y, xx, :] @ k[a, b]
    return out


def _naive_deconv(x, k):
    n, h, w, _ = x.shape
    t, _ = nw._same_pad(2 * h)
    lft, _ = nw._same_pad(2 * w)
    out = np.zeros((n, 2 * h, 2 * w, k.shape[2]))
    for i in range(h):
        for j in range(w):
            for a in range(5):
                for b in range(5):
                    y, xx = i * 2 + a - t, j * 2 + b - lft
                    if 0 <= y < 2 * h and 0 <= xx < 2 * w:
                        out[:, y, xx, :] += x[:, i, j, :] @ k[a, b].T
    return out


def test_conv_matches_naive():
    rng = np.random.default_rng(0)
    x, k = rng.normal(size=(2, 8, 8, 3)), rng.normal(size=(5, 5, 3, 4))
    assert np.allclose(nw.conv2d(x, k), _naive_conv(x, k))


def test_transposed_conv_matches_naive():
    rng = np.random.default_rng(1)
    x, k = rng.normal(size=(2, 4, 4, 6)), rng.normal(size=(5, 5, 3, 6))
    assert np.allclose(nw.conv2d_transpose(x, k), _naive_deconv(x, k))


def test_transposed_conv_is_adjoint_of_conv():
    rng = np.random.default_rng(2)
    x, y, k = rng.normal(size=(1, 8, 8, 3)), rng.normal(size=(1, 4, 4, 5)), \
        rng.normal(size=(5, 5, 3, 5))
    lhs = (nw.conv2d(x, k) * y).sum()
    rhs = (x * nw.conv2d_transpose(y, k)).sum()
    assert np.isclose(lhs, rhs)


def _weights(rng):
    w = {"dense/kernel": rng.normal(size=(100, 4 * 4 * 8)) * 0.1}
    for name, width in (("bn0", 128), ("bn1", 4), ("bn2", 2)):
        w.update({f"{name}/gamma": np.ones(width), f"{name}/beta": np.zeros(width),
                  f"{name}/mean": np.zeros(width), f"{name}/var": np.ones(width)})
    w["deconv1/kernel"] = rng.normal(size=(5, 5, 4, 8))
    w["deconv2/kernel"] = rng.normal(size=(5, 5, 2, 4))
    w["deconv3/kernel"] = rng.normal(size=(5, 5, 3, 2))
    return w


def test_generator_shape_and_range():
    rng = np.random.default_rng(3)
    out = nw.generator_forward(rng.uniform(-1, 1, (3, 100)), _weights(rng))
    assert out.shape == (3, 32, 32, 3) and np.abs(out).max() <= 1.0


def test_discriminator_shape():
    rng = np.random.default_rng(4)
    w = {"conv1/kernel": rng.normal(size=(5, 5, 3, 4)), "conv1/bias": np.zeros(4),
         "conv2/kernel": rng.normal(size=(5, 5, 4, 8)),
         "dense/kernel": rng.normal(size=(8 * 8 * 8, 1)), "dense/bias": np.zeros(1)}
    w.update({"bn2/gamma": np.ones(8), "bn2/beta": np.zeros(8), "bn2/mean": np.zeros(8),
              "bn2/var": np.ones(8)})
    assert nw.discriminator_forward(rng.uniform(-1, 1, (2, 32, 32, 3)), w).shape == (2,)


def _bn(w, name, width):
    w.update({f"{name}/gamma": np.ones(width), f"{name}/beta": np.zeros(width),
              f"{name}/mean": np.zeros(width), f"{name}/var": np.ones(width)})


def test_full_size_networks():
    rng = np.random.default_rng(6)
    g = {"dense/kernel": rng.normal(size=(100, 4 * 4 * 16)) * 0.1}
    _bn(g, "bn0", 256)
    widths = [16, 8, 4, 2, 3]
    for i in range(1, 5):
        g[f"deconv{i}/kernel"] = rng.normal(size=(5, 5, widths[i], widths[i - 1]))
        if i < 4:
            _bn(g, f"bn{i}", widths[i])
    images = nw.generator_forward(rng.uniform(-1, 1, (2, 100)), g)
    assert images.shape == (2, 64, 64, 3)
    d = {"conv1/kernel": rng.normal(size=(5, 5, 3, 2))}
    chans = [2, 4, 8, 16]
    for i in range(2, 5):
        d[f"conv{i}/kernel"] = rng.normal(size=(5, 5, chans[i - 2], chans[i - 1]))
        _bn(d, f"bn{i}", chans[i - 1])
    d["dense/kernel"] = rng.normal(size=(4 * 4 * 16, 1))
    d["dense/bias"] = np.zeros(1)
    assert nw.discriminator_forward(images, d).shape == (2,)
