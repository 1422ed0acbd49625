"""Scores of unusual payments: history by brute force, no influence of later payments, and planted large amounts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from teranga import schemas
from teranga.operators import habits
from teranga.sources.tables import read_table

UNTIL = "2024-03-01 00:00:00"


def test_sums_over_earlier_rows_equal_trying_all(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", "b"]), draw.randrange(40), draw.randrange(-9, 9)) for _ in range(150)]
    table = spark.createDataFrame(rows, "k string, at long, v long")
    for stretch in (1, 7, 100):
        got = habits.earlier_sums(table, ["k"], {"n": F.lit(1).cast("long"), "total": F.col("v")}, "at", stretch).collect()
        want = [(k, at, v, *map(sum, ([1 for r in rows if r[0] == k and r[1] < at], [r[2] for r in rows if r[0] == k and r[1] < at]))) for k, at, v in rows]
        assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("tables", ["odd_dir", "tables_dir"])
def test_a_hundredfold_amount_is_more_unusual(spark, request, tables):
    payments = read_table(spark, request.getfixturevalue(tables), "paiements")
    scores = habits.unusual_payments(payments, UNTIL)
    later = payments.where(F.col("client_id").isNotNull() & (F.col("timestamp_transaction") >= F.lit(UNTIL).cast("timestamp_ntz")))
    assert scores.count() == later.count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    # One payment of each client is copied, so that no copy lies in another one's history.
    judged = scores.where("n_earlier >= 20").groupBy("client_id").agg(F.max_by(F.struct("transaction_id", "score", "timestamp_transaction"), F.xxhash64("transaction_id")).alias("own"))
    earlier = payments.select("client_id", F.col("timestamp_transaction").alias("before"), F.col("montant").alias("paid"))
    most = judged.join(earlier, "client_id").where("before < own.timestamp_transaction").groupBy("client_id", "own").agg(F.max("paid").alias("most"))
    copied = most.select(F.col("own.transaction_id").alias("transaction_id"), "most").join(payments.dropDuplicates(["transaction_id"]), "transaction_id")
    copies = copied.withColumns({"transaction_id": F.concat(F.lit("copy-"), "transaction_id"), "montant": (F.col("most") * 100).cast("decimal(15,2)")})
    again = habits.unusual_payments(payments.unionByName(copies.select(payments.columns)), UNTIL)
    found = {row.transaction_id: row.score for row in again.collect()}
    own = {row.own.transaction_id: row.own.score for row in judged.collect()}
    assert own
    higher = sum(found[f"copy-{t}"] > score for t, score in own.items())
    assert higher >= 0.95 * len(own), f"{higher} of {len(own)}"
    # The copies have the time of their originals, whose scores they don't change.
    assert all(found[t] == score for t, score in own.items())


def test_odd_payments_have_scores(spark):
    day = dt.datetime(2024, 3, 5)
    rows = [("x", "C1", day), ("x", "C1", day), ("y", "C1", day + dt.timedelta(microseconds=1)), ("z", None, day), ("w", "C2", dt.datetime(2024, 2, 1))]
    payments = spark.createDataFrame(
        [tuple({"transaction_id": t, "client_id": c, "timestamp_transaction": at}.get(f) for f in schemas.PAYMENTS.names) for t, c, at in rows], schemas.PAYMENTS
    )
    got = sorted((r.transaction_id, r.n_earlier) for r in habits.unusual_payments(payments, UNTIL).collect())
    assert got == [("x", 0), ("x", 0), ("y", 2)]
    alone = habits.unusual_payments(payments.where("client_id = 'C1'"), UNTIL).collect()
    assert all(0 <= r.score <= 1 for r in alone) and len(alone) == 3
    assert habits.unusual_payments(payments.limit(0), UNTIL).count() == 0
