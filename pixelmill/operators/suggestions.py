"""The vectors most like each of a set of concepts, out of a table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from . import vectors as ov
from .positions import with_positions

# Concepts compared with the table in one pass; their centroids are sent to every task.
CONCEPTS_A_PASS = 1024


def with_direction(vectors: DataFrame, dim: int = 100) -> DataFrame:
    """The rows whose ``z`` has ``dim`` finite values, not all of them 0."""
    return vectors.where(F.coalesce(
        ov.usable("z", dim) & F.exists("z", lambda x: x != 0)
        & F.forall("z", lambda x: F.abs(x) < float("inf")), F.lit(False)))


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of ``a`` and ``b``, added up in the order of the positions, so that equal
    vectors get equal results wherever they lie."""
    total = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        total += a[:, j, None] * b[None, :, j]
    return total


def _best_of_tasks(latents: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """(number, vec_id, similarity): for each centroid, the ``k`` best rows of every task.

    ``listed`` holds the numbers of the centroids that a row is no candidate for.
    """
    norms = np.sqrt((centroids ** 2).sum(axis=1))
    ones = np.ones((1, centroids.shape[1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in centroids]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["vec_id"].to_numpy()
            z = batch["z"].flatten().to_numpy().astype(float).reshape(len(ids), -1)
            scores = _dots(z, centroids) / (np.sqrt(_dots(z ** 2, ones)) * norms)
            for row, numbers in enumerate(batch["listed"].to_pylist()):
                scores[row, numbers or []] = -np.inf
            for number, (held, held_ids) in enumerate(best):
                column = scores[:, number]
                enough = column > -np.inf if len(held) < k else column >= held[-1]
                if enough.any():
                    held = np.concatenate([held, column[enough]])
                    held_ids = np.concatenate([held_ids, ids[enough]])
                    order = np.lexsort((held_ids, -held))[:k]
                    best[number] = held[order], held_ids[order]
        for number, (held, held_ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), number)), pa.array(held_ids), pa.array(held)],
                names=["number", "vec_id", "similarity"])

    return latents.select("vec_id", "z", "listed").mapInArrow(
        search, "number long, vec_id long, similarity double")


def suggest_exemplars(members: DataFrame, latents: DataFrame, k: int = 10,
                      dim: int = 100) -> DataFrame:
    """(concept, rank, vec_id, similarity): the ``k`` vectors with the highest cosine similarity to
    the mean of a concept's members, without the vectors that the concept lists already.

    Vectors without a direction take no part. Ties go to the lower ``vec_id``. Concepts without a
    usable member, or whose mean is 0, give no rows. Every task hands on ``k`` rows a concept, so
    what is shuffled does not grow with the vectors.
    """
    ship_package(latents.sparkSession)
    usable = with_direction(latents, dim)
    means = ov.centroids(ov.gather(members, usable, dim)).where(
        F.exists("centroid", lambda x: x != 0))
    numbered = with_positions(means.select("concept", "centroid"), ["concept"]).withColumn(
        "turn", F.floor(F.col("pos") / CONCEPTS_A_PASS)).checkpoint()
    turns = numbered.agg(F.max("turn")).first()[0]
    found = None
    for turn in range(1 if turns is None else turns + 1):
        concepts = numbered.where(F.col("turn") == turn).select(
            "concept", (F.col("pos") % CONCEPTS_A_PASS).alias("number"), "centroid")
        rows = concepts.select("number", "centroid").orderBy("number").collect()
        listed = members.join(concepts, "concept").groupBy("vec_id").agg(
            F.collect_set("number").alias("listed"))
        best = _best_of_tasks(usable.join(listed, "vec_id", "left"),
                              np.array([r.centroid for r in rows]).reshape(len(rows), dim), k)
        best = best.join(concepts.drop("centroid"), "number").drop("number")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("concept").orderBy(F.desc("similarity"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "concept", "rank", "vec_id", "similarity")
