"""The tree of common openings compared with dictionaries of all beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from teranga.llm import prefix_tree

TURNS = "conv_id long, turns array<struct<id: long, size: int>>"


def by_hand(rows: list[tuple]) -> list[tuple]:
    members, sizes = {}, {}
    for conv_id, turns in rows:
        ids = tuple(t[0] for t in turns or [])
        for d in range(len(ids) + 1):
            members.setdefault(ids[:d], []).append((conv_id, len(ids)))
            sizes[ids[:d]] = turns[d - 1][1] if d else 0
    out = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(all(other[: len(leaf)] != leaf or other == leaf for other in below) for leaf in below)
        saved = sum((len(members[other]) - 1) * sizes[other] for other in below)
        ends = ",".join(str(c) for c in sorted(c for c, n in own if n == len(node)))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(c for c, _ in own), len(node), parent, len(own), len(children), leaves, saved, digest))
    return sorted(out, key=str)


def report(frame) -> list[tuple]:
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return sorted((tuple(r) for r in prefix_tree.tree_report(frame).select(columns).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [10, 10_000_000])
def test_same_as_listing_all_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    sizes = {k: draw.randrange(9) for k in range(-3, 4)}
    turns = lambda n: [(k, sizes[k]) for k in (draw.choice([-3, -3, 0, 2, 3]) for _ in range(n))]
    rows = [(conv_id, turns(draw.randrange(6))) for conv_id in draw.sample(range(-5, 900), 90)]
    rows += [(1000 + k, turns(0) + [(2, sizes[2])] * 40) for k in range(3)] + [(2000 + k, [(0, sizes[0]), (1, sizes[1])]) for k in range(60)]
    rows += [(3000, None), (3001, []), (3002, [(2, sizes[2])] * 39 + [(3, sizes[3])])]
    frame = spark.createDataFrame(rows, TURNS).withColumn("shard", F.lit("clash"))
    assert report(frame) == by_hand(rows)


def test_tables_without_turns(spark):
    assert report(spark.createDataFrame([], TURNS)) == []
    rows = [(5, []), (3, None), (4, [])]
    assert report(spark.createDataFrame([*rows, (None, [(1, 1)])], TURNS)) == by_hand(rows)


def test_sequences_follow_the_turn_numbers(spark):
    # Chat turns made up for the test.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", "béé"), (1, 1, "user", "béé"), (2, 5, "", None), (None, 1, "user", "x"), (3, 1, "ab", ""), (4, 1, "a", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit(0))
    got = {r["conv_id"]: [(t["id"], t["size"]) for t in r["turns"]] for r in prefix_tree.as_sequences(frame).collect()}
    assert {c: [size for _, size in turns] for c, turns in got.items()} == {1: [1, 3, 3, 1], 2: [0], 3: [0], 4: [1]}
    assert got[1][1] == got[1][2] and len({t[0] for turns in got.values() for t in turns}) == 6


def test_long_rows_are_sorted_by_their_stretches():
    draw = random.Random(1)
    rows = [[draw.randrange(2) for _ in range(draw.choice([0, 3, 16, 17, 300]))] for _ in range(200)]
    rows += [[1] * n for n in (15, 16, 17, 32, 33, 400)] * 2
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    ties = np.array([draw.randrange(1000) for _ in rows])
    order = prefix_tree.sorted_order(np.array(sum(rows, []), np.int64), offsets, ties)
    assert [(rows[k], ties[k]) for k in order] == sorted((r, t) for r, t in zip(rows, ties))
