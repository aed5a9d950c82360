"""Reproducible shuffles, full training batches and multi-epoch schedules.

A shuffle is a sort by ``md5('seed:epoch:id')``: the order depends only on the seed, the epoch
and the ids, never on partitioning, and the whole permutation replaces a bounded buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import with_batches, with_positions


def shuffle_key(seed: int, epoch: Column | int, id_col: str = "image_id") -> Column:
    """Sort key of a reproducible permutation; ties (none in practice) fall back to the id."""
    ep = epoch if isinstance(epoch, Column) else F.lit(int(epoch))
    return F.md5(F.concat_ws(":", F.lit(str(seed)), ep.cast("string"),
                             F.col(id_col).cast("string")))


def shuffle_positions(ids: DataFrame, seed: int, epoch: int = 0,
                      id_col: str = "image_id") -> DataFrame:
    """(id, pos): each id's place, 0 to n - 1, in the permutation for this seed and epoch."""
    keyed = ids.select(id_col).distinct().withColumn("__key", shuffle_key(seed, epoch, id_col))
    return with_positions(keyed, ["__key", id_col]).select(id_col, "pos")


def assign_batches(ids: DataFrame, batch_size: int = 128, id_col: str = "image_id",
                   shuffle: bool = False, seed: int = 0, epoch: int = 0) -> DataFrame:
    """(id, batch_id, slot) of full batches in id order, or in shuffled order when asked."""
    narrow = ids.select(id_col).distinct()
    order = [id_col]
    if shuffle:
        narrow = narrow.withColumn("__key", shuffle_key(seed, epoch, id_col))
        order = ["__key", id_col]
    return with_batches(narrow, order, batch_size).select(id_col, "batch_id", "slot")


def epoch_schedule(ids: DataFrame, epochs: int = 10, batch_size: int = 128, seed: int = 0,
                   id_col: str = "image_id") -> DataFrame:
    """(epoch, batch_id, slot, id) for epochs 1 to E, each a fresh permutation in full batches."""
    if epochs < 1:
        raise ValueError(f"epochs must be at least 1, got {epochs}")
    narrow = (ids.select(id_col).distinct()
              .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
              .withColumn("__key", shuffle_key(seed, F.col("epoch"), id_col)))
    batched = with_batches(narrow, ["__key", id_col], batch_size, ["epoch"])
    return batched.select(F.col("epoch").cast("int"), "batch_id", "slot", id_col)


def unbatch(batches: DataFrame, keys: tuple[str, ...], values: str, pos_col: str = "slot",
            value_col: str | None = None) -> DataFrame:
    """One row per element of an array column, its position as ``pos_col``; nulls kept."""
    out = value_col or values
    return batches.select(*keys, F.posexplode_outer(values).alias(pos_col, out)).where(
        F.col(pos_col).isNotNull())
