"""Deals rows to shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring. A row belongs to the next shard clockwise from the
hash of its key, so few rows move when a shard is added. No shard takes more than its bound: rows
that find their shard full go on clockwise to the next one with room. Rows are handled by DataFrame
functions alone; only the number of rows in each arc of the ring, whose arcs are as many as the
shards' places, reaches the driver.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_positions
from ..session import checkpoint_root
from ..sources.tables import table_path

SHARDS = 8

# Places of each shard on the ring. More places make the arcs of all shards more alike, so that fewer
# rows have to leave their shard.
SHARD_PLACES = 128

# Places of the whole ring for each place that a shard takes.
PLACES_PER_STOP = 16


def ring_places(shards: int, shard_places: int) -> list[tuple[int, int]]:
    """Place and shard of every stop on the ring, clockwise. A shard's places depend on its number
    alone, except that the ring grows with the number of shards rounded up to a power of two."""
    size = ring_size(shards, shard_places)
    taken: dict[int, int] = {}
    for shard in range(shards):
        for i in range(shard_places):
            digest = hashlib.sha256(f"{shard}:{i}".encode()).digest()
            # The top bits, so that a place keeps its part of the ring when the ring grows.
            taken.setdefault(int.from_bytes(digest[:8], "big") * size >> 64, shard)
    return sorted(taken.items())


def ring_size(shards: int, shard_places: int) -> int:
    return PLACES_PER_STOP * 2 ** math.ceil(math.log2(max(shards * shard_places, 1)))


def deal_arcs(owners: list[int], counts: list[int], room: list[int]
              ) -> list[tuple[int, int, int, int]]:
    """Which rows of each arc go to which shard: (arc, first row, end row, shard).

    ``owners`` names the shard at the end of each arc, clockwise; ``counts`` the rows of the arcs.
    Arcs first fill the shard at their end. What finds it full goes on clockwise to the next shard
    with room. The shards' ``room`` must hold all rows together.
    """
    room, pieces, left = list(room), [], []
    for arc, (owner, count) in enumerate(zip(owners, counts, strict=True)):
        fits = min(count, room[owner])
        if fits:
            room[owner] -= fits
            pieces.append((arc, 0, fits, owner))
        if fits < count:
            left.append((arc, fits, count))
    following = [(arc + 1) % len(owners) for arc in range(len(owners))]
    for arc, start, end in left:
        at = arc
        while start < end:
            passed = []
            while not room[owners[at]]:
                passed.append(at)
                at = following[at]
            for full in passed:  # shards never empty again, so later walks may skip these
                following[full] = at
            fits = min(end - start, room[owners[at]])
            room[owners[at]] -= fits
            pieces.append((arc, start, start + fits, owners[at]))
            start += fits
    return pieces


def _small_table(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """Whole numbers as a table, for broadcasting."""
    text = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    schema = f"array<struct<{', '.join(f'{c}: bigint' for c in columns)}>>"
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(text), schema))))


def assign_shards(rows: DataFrame, key: Column, id_column: str, shards: int = SHARDS,
                  slack: float = 0.0, shard_places: int = SHARD_PLACES) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    No shard gets more than its equal share of the rows times 1 + ``slack``, rounded up. Without
    slack the shards' row counts differ by one at most; with some, fewer rows move when a shard is
    added. Rows with equal keys, null being a key too, stay together as long as their shard has
    room. An empty table gives no rows. Keep ``rows`` narrow: they are written once to the
    checkpoint folder and sorted.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    stops = ring_places(shards, shard_places)
    size = ring_size(shards, shard_places)
    arc_of, arc = [], 0
    for place in range(size):
        arc_of.append((place, arc % len(stops)))
        arc += arc < len(stops) and stops[arc][0] == place
    point = F.xxhash64(key)
    # The point's top bits, from 0 up.
    place = F.shiftright(point, 64 - size.bit_length() + 1) + size // 2
    mine = [*rows.columns]
    placed = rows.withColumns({"__point": point, "__place": place}).join(
        _small_table(spark, arc_of, ["__place", "__arc"]), "__place").drop("__place").checkpoint()
    counts = [0] * len(stops)
    for row in placed.groupBy("__arc").count().collect():
        counts[row["__arc"]] = row["count"]
    share, over = divmod(sum(counts), shards)
    room = [math.ceil((share + (shard < over)) * (1 + slack)) for shard in range(shards)]
    starts, slots, pieces = [0], [0] * shards, []
    for count in counts:
        starts.append(starts[-1] + count)
    for arc, first, end, shard in deal_arcs([shard for _, shard in stops], counts, room):
        pieces.append((arc, starts[arc] + first, starts[arc] + end, shard, slots[shard]))
        slots[shard] += end - first
    plan = _small_table(spark, pieces, ["__arc", "__first", "__end", "shard", "__slot"])
    # Arcs come first in the order, so each holds one run of positions.
    ordered = with_positions(placed, ["__arc", "__point", id_column], pos_col="__pos")
    return ordered.join(plan, "__arc").filter(
        (F.col("__pos") >= F.col("__first")) & (F.col("__pos") < F.col("__end"))).select(
        *mine, F.col("shard").cast("int").alias("shard"),
        (F.col("__slot") + F.col("__pos") - F.col("__first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with the size of its text in bytes plus one, and the
    text's checksum. Documents with equal texts stay together where the shard has room; a null
    text counts as an empty one. Texts themselves are not moved."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return assign_shards(narrow, F.col("text_hash"), "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Deal the whole ``documents`` table to eight shards of equal row counts."""
    return shard_documents(spark.read.parquet(table_path(root, "documents")))
