"""Means and covariances of wide feature tables, and the distance between two of them.

Every task adds up its own rows and sends one number per entry of the matrix, so what reaches the
driver has the size of the features squared, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_one(batch: pa.RecordBatch) -> np.ndarray:
    """The rows of a batch with a leading 1, so that one product holds counts, sums and squares."""
    values = batch["features"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(batch.num_rows, -1)
    return np.hstack([np.ones((len(rows), 1)), rows])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            rows = _with_one(batch)
            total = rows.T @ rows if total is None else total + rows.T @ rows
    if total is not None:
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})


def moments(rows: DataFrame, features: str = "features") -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance of feature arrays of one length. Null arrays are left out. The
    covariance of fewer than two rows is zero."""
    found = rows.select(F.col(features).alias("features")).where("features IS NOT NULL").mapInArrow(
        _products, "place long, total double").groupBy("place").agg(
        F.sum("total").alias("total")).toPandas().sort_values("place")
    if not len(found):
        return 0, np.zeros(0), np.zeros((0, 0))
    width = round(len(found) ** 0.5)
    total = found["total"].to_numpy().reshape(width, width)
    n, mean = total[0, 0], total[0, 1:] / total[0, 0]
    return int(n), mean, (total[1:, 1:] - n * np.outer(mean, mean)) / max(n - 1, 1)


def _root(matrix: np.ndarray) -> np.ndarray:
    """The square root of a symmetric matrix without negative eigenvalues, up to rounding."""
    values, vectors = np.linalg.eigh(matrix)
    return (vectors * np.sqrt(np.maximum(values, 0))) @ vectors.T


def frechet(mean_a: np.ndarray, cov_a: np.ndarray, mean_b: np.ndarray, cov_b: np.ndarray) -> float:
    """Frechet distance of two normal distributions: how far their means and their spreads lie
    apart. 0 for equal ones."""
    half = _root(cov_a)
    shared = np.sqrt(np.maximum(np.linalg.eigvalsh(half @ cov_b @ half), 0)).sum()
    apart = ((mean_a - mean_b) ** 2).sum() + np.trace(cov_a) + np.trace(cov_b) - 2 * shared
    return float(max(apart, 0.0))
