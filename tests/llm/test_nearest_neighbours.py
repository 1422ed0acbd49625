"""Neighbours found through the tree compared with all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from teranga.llm import nearest_neighbours as search, queries

VECTORS = "vec_id long, embedding array<double>"


def by_hand(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple]]:
    vectors = {i: np.array(v) for i, v in rows}
    cosine = lambda a, b: float((a * b).sum() / math.sqrt((a * a).sum()) / math.sqrt((b * b).sum()))
    return {
        q: sorted((-round(cosine(vectors[q], v), 12), i) for i, v in vectors.items() if i != q)[:k] for q in vectors if q % every == 0
    }


def found(frame, every: int = 5, **how) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    rows = search.nearest(frame, F.col("vec_id") % every == 0, **how).collect()
    for row in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(row["query_id"], []).append((-round(row["score"], 12), row["vec_id"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


@pytest.fixture()
def small_cells(monkeypatch):
    monkeypatch.setattr(search, "LEAF_ROWS", 20)
    monkeypatch.setattr(search, "LEAF_SAMPLE", 4)
    monkeypatch.setattr(search, "CELL_ROWS", 30)
    monkeypatch.setattr(search, "CELL_QUERIES", 7)


def test_all_leaves_give_all_neighbours(spark, small_cells):
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=6).tolist()) for k in range(200)]
    # A crowd of copies, some of them longer, and vectors close to them.
    rows += [(200 + k, [1.0 + k % 2, 0.0, 0.0, 0.0, 0.0, 1.0 + k % 2]) for k in range(90)]
    rows += [(300 + k, [1.0, 0.0, 0.0, 0.0, 0.001 * k, 1.0]) for k in range(80)]
    frame = spark.createDataFrame(rows, VECTORS).withColumns({"score": F.lit("clash"), "kind": F.lit(1)}).repartition(6)
    assert found(frame, recall=1.0, every=1) == by_hand(rows, 1, 5)


def test_calibrated_visits_find_most_neighbours(spark, small_cells):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(40, 16))
    rows = [(k, (middles[k % 40] + 0.4 * draw.normal(size=16)).tolist()) for k in range(2000)]
    got, want = found(spark.createDataFrame(rows, VECTORS)), by_hand(rows, 5, 5)
    assert got.keys() == want.keys() and all(len(own) == 5 for own in got.values())
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_vectors_without_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    bad = [(0, None), (5, []), (10, [0.0, 0.0]), (15, [1.0, None]), (20, [nan, 1.0]), (25, [inf, 1.0]), (None, [1.0, 1.0]), (30, [1.0, 2.0, 3.0])]
    good = [(35, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (40, [-1.0, 0.0])]
    assert found(spark.createDataFrame(bad + good, VECTORS)) == by_hand(good, 5, 5)
    assert found(spark.createDataFrame([], VECTORS)) == {}
    assert found(spark.createDataFrame(bad[:6], VECTORS)) == {}
    assert found(spark.createDataFrame([(5, [1.0])], VECTORS)) == {}


def test_query_over_embeddings(spark, odd_dir):
    rows = [(i, v) for i, v, *_ in spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(search.usable(F.col("embedding"))).collect()]
    want = by_hand(rows, 50, 5)
    got = queries.vector_neighbours(spark, odd_dir).collect()
    assert len(got) == sum(map(len, want.values()))
    hits = sum(any(i == r["vec_id"] and abs(far + r["score"]) < 1e-9 for far, i in want[r["query_id"]]) for r in got)
    assert hits >= 0.9 * len(got)
