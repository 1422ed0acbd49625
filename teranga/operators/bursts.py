"""Bursts of payments: runs of one client's payments that follow each other closely.

Bursts are built in two steps, so that a client with a large share of all
payments is never handled whole in one task. First the payments of each client
and hour are joined into pieces. Of these, only the first and the last of an hour
can continue in another hour; the second step joins just those per client, at
most two for each hour.

Pieces of different micro-batches are joined in the same way. A late payment thus
extends a burst, or links two, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import hour_number
from teranga.operators.messages import FIRST_VALID_ARRIVALS_SQL, JUDGED_PAYMENT_MESSAGES_SQL

# Longest pause within a burst, and the fewest payments that make one.
GAP_MINUTES = 10
MIN_PAYMENTS = 3


def _join_close(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join pieces with equal ``keys`` that overlap or lie at most the gap apart; ``place`` numbers the results from 1."""
    in_order = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.col("burst_start") <= reached + F.make_dt_interval(mins=F.lit(gap_minutes))
    marked = pieces.withColumn("_new", F.when(follows, 0).otherwise(1))
    return (
        marked.withColumn("place", F.sum("_new").over(in_order))
        .groupBy(*keys, "place")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_payments").alias("n_payments"),
            F.sum("montant_total").cast(schemas.MONEY_TOTAL).alias("montant_total"),
        )
    )


def hourly_pieces(payments: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Pieces of bursts per client and hour; payments without a client are left out."""
    time = F.col("timestamp_transaction")
    single = payments.where("client_id is not null").select(
        "client_id",
        hour_number(time).alias("hour"),
        time.alias("burst_start"),
        time.alias("burst_end"),
        F.lit(1).cast("bigint").alias("n_payments"),
        F.col("montant").cast(schemas.MONEY_TOTAL).alias("montant_total"),
    )
    return _join_close(single, ["client_id", "hour"], gap_minutes).drop("place")


def corrected_pieces(pieces: DataFrame, current: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The pieces of all batches, after payments were withdrawn.

    Rows with ``sign`` -1 come from withdrawn payments. The hours of the clients they name are put together again
    from the payments that are stored now; all other pieces stay.
    """
    key = ["client_id", "hour"]
    touched = pieces.where("sign = -1").select(*key).distinct()
    again = current.withColumn("hour", hour_number(F.col("timestamp_transaction"))).join(touched, key, "left_semi").drop("hour")
    kept = pieces.where("sign = 1").join(touched, key, "left_anti").drop("sign", "batch_id")
    return kept.unionByName(hourly_pieces(again, gap_minutes))


def join_pieces(pieces: DataFrame, gap_minutes: int = GAP_MINUTES, min_payments: int = MIN_PAYMENTS) -> DataFrame:
    """Whole bursts of at least ``min_payments`` payments from the pieces of any number of batches."""
    hourly = _join_close(pieces, ["client_id", "hour"], gap_minutes)
    last = F.max("place").over(Window.partitionBy("client_id", "hour"))
    at_edge = (F.col("place") == 1) | (F.col("place") == last)
    # Inner pieces stay with their hour, where they are apart already.
    scoped = hourly.withColumn("inner_hour", F.when(~at_edge, F.col("hour")))
    whole = _join_close(scoped, ["client_id", "inner_hour"], gap_minutes)
    return whole.where(F.col("n_payments") >= min_payments).select(
        "client_id", "burst_start", "burst_end", "n_payments", "montant_total"
    )


# DuckDB SQL stating the bursts among the payments that a full pass of the payment stream adds to the store.
CLIENT_PAYMENT_BURSTS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + FIRST_VALID_ARRIVALS_SQL + """
, steps AS (
  SELECT client_id, timestamp_transaction AS t, montant,
         CASE WHEN timestamp_transaction - lag(timestamp_transaction) OVER (PARTITION BY client_id ORDER BY timestamp_transaction)
                   <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new
  FROM new_payments WHERE client_id IS NOT NULL),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY client_id ORDER BY t) AS burst FROM steps)
SELECT client_id, MIN(t) AS burst_start, MAX(t) AS burst_end, COUNT(*) AS n_payments, CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total
FROM numbered GROUP BY client_id, burst HAVING COUNT(*) >= 3
"""
