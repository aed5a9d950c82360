"""Dealing rows to shards: balance, gapless slots, equal keys, and how few rows move."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from pixelmill.llm import sharding

DOCUMENT = "doc_id long, text string, shard string, slot string"


def test_arcs_are_dealt_like_single_rows():
    rng = random.Random(1)
    for _ in range(200):
        shards = rng.randint(1, 5)
        owners = [rng.randrange(shards) for _ in range(rng.randint(1, 9))]
        shards = len(set(owners))
        owners = [sorted(set(owners)).index(o) for o in owners]
        counts = [rng.choice([0, 1, 2, 9]) for _ in owners]
        room = [sum(counts) // shards + 1] * shards
        # One row after another: first those that fit where they belong, then the others.
        free, expected, late = list(room), Counter(), []
        for arc, count in enumerate(counts):
            for _ in range(count):
                if free[owners[arc]]:
                    free[owners[arc]] -= 1
                    expected[arc, owners[arc]] += 1
                else:
                    late.append(arc)
        for arc in late:
            at = arc
            while not free[owners[at]]:
                at = (at + 1) % len(owners)
            free[owners[at]] -= 1
            expected[arc, owners[at]] += 1
        found, ends = Counter(), [0] * len(owners)
        for arc, first, end, shard in sharding.deal_arcs(owners, counts, room):
            assert first == ends[arc] < end
            ends[arc] = end
            found[arc, shard] += end - first
        assert found == expected and ends == counts


def test_every_document_gets_one_slot(spark):
    rng = random.Random(2)
    texts = ["hot"] * 400 + [f"text {rng.randrange(300)}" for _ in range(600)]
    texts += [None, "", "", "naïve \U0001f600", "x" * 100_000]
    rows = [(i, t, "own", None) for i, t in enumerate(texts)] + [(None, None, None, None)] * 2
    found = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    slots = {}
    for row in found:
        text = (dict(enumerate(texts)).get(row.doc_id) or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # A text is in several shards only where one was full, which happens once or twice a shard.
    shards_of = {}
    for row in found:
        shards_of.setdefault(row.text_crc32, set()).add(row.shard)
    assert sum(len(s) - 1 for s in shards_of.values()) <= 3 * 8


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(20_000)
    before, after = (sharding.assign_shards(rows, F.col("id"), "id", n, slack=0.25).select(
        "id", F.col("shard").alias(f"of_{n}")) for n in (8, 9))
    moved = before.join(after, "id").filter("of_8 != of_9").agg(
        F.count("*"), F.count_if(F.col("of_9") != 8)).first()
    # A ninth of the rows have to move; dealing by remainder would move eight ninths.
    assert moved[0] < 0.2 * 20_000 and moved[1] < 0.05 * 20_000


def test_empty_table_and_few_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert sharding.shard_documents(empty).collect() == []
    few = sharding.shard_documents(spark.createDataFrame([(1, "a", "", ""), (2, "b", "", "")], DOCUMENT))
    assert sorted((r.shard, r.slot) for r in few.collect()) == [(0, 0), (1, 0)]
