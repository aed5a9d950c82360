"""Global row positions without a one-partition window.

A global ``row_number()`` over a whole table sends every row to one task. Instead the rows are
range-partitioned and sorted by the order key (Spark samples the key, so a crowded key range is
split across partitions), each row is tagged with its partition and its place in it, and that
narrow tagged table is checkpointed so both uses below see the same partitioning even if an
executor is lost. A tiny table of per-partition counts then gives each partition its offset by
a running sum, and a broadcast join adds the offset to the local place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                   pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Add ``pos``, the 0-based place of each row in ``order_cols`` order within its group.

    ``order_cols`` must make rows unique within a group, so the positions are deterministic.
    Keep ``df`` narrow (ids and keys); join wide columns back afterwards. ``total_col``, when
    given, receives the row count of the group. Rows whose group is null form a group of their own.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    tagged = (df.repartitionByRange(*[F.col(c) for c in group_cols + order_cols])
                .sortWithinPartitions(*(group_cols + order_cols))
                .withColumn("__part", F.spark_partition_id())
                .withColumn("__row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy(*group_cols, "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    running = Window.partitionBy(*group_cols).orderBy("__part") if group_cols \
        else Window.orderBy("__part")
    offsets = counts.withColumn("__offset", F.sum("__n").over(running) - F.col("__n"))
    if total_col:
        whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
        offsets = offsets.withColumn(total_col, F.sum("__n").over(whole))
    offsets = offsets.drop("__n")
    if not group_cols:
        # One row per partition.
        offsets = F.broadcast(offsets)
    keys = [*group_cols, "__part"]
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in keys]
    out = tagged.join(offsets.withColumnsRenamed({c: f"__of_{c}" for c in keys}), same).drop(
        *[f"__of_{c}" for c in keys])
    return (out.withColumn(pos_col, F.col("__offset") + F.col("__row") - F.col("__first"))
               .drop("__part", "__row", "__first", "__offset"))


def with_batches(df: DataFrame, order_cols: Sequence[str], batch_size: int = 128,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Cut rows, in ``order_cols`` order, into full batches; drop the short remainder.

    With 0-based ``pos`` among ``n`` rows: ``batch_id = pos div b``, ``slot = pos mod b``, and
    only ``pos < n - n mod b`` is kept, so fewer than ``b`` rows give no batch.
    """
    if batch_size < 1:
        raise ValueError(f"batch size must be at least 1, got {batch_size}")
    b = F.lit(batch_size).cast("long")
    pos = with_positions(df, order_cols, group_cols, "__pos", "__total")
    return (pos.where(F.col("__pos") < F.col("__total") - F.col("__total") % b)
               .withColumn("batch_id", F.floor(F.col("__pos") / b).cast("long"))
               .withColumn("slot", (F.col("__pos") % b).cast("int"))
               .drop("__pos", "__total"))


def running_totals(df: DataFrame, value: str, order_cols: Sequence[str],
                   group_cols: Sequence[str], total_col: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the rows that come before each row in its group.

    A window over a whole group would bring all its rows to one task. Here each range partition adds
    up its own rows, and what its group holds in earlier partitions is added from a table with one
    row per group and partition. ``order_cols`` must make rows unique within a group.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    parts = (df.repartitionByRange(*[F.col(c) for c in group_cols + order_cols])
               .withColumn("__part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy(*group_cols, "__part").orderBy(*order_cols)
    earlier = Window.partitionBy(*group_cols).orderBy("__part")
    offsets = parts.groupBy(*group_cols, "__part").agg(F.sum(value).alias("__sum")).withColumn(
        "__offset", F.sum("__sum").over(earlier) - F.col("__sum")).drop("__sum")
    return (parts.withColumn(total_col, F.sum(value).over(inside) - F.col(value))
                 .join(offsets, [*group_cols, "__part"])
                 .withColumn(total_col, F.col(total_col) + F.col("__offset"))
                 .drop("__part", "__offset"))
