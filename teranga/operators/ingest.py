"""Keyed ingestion steps shared by the stream jobs and the bulk load.

Of the valid messages of a ``transaction_id``, the first in arrival order
(``kafka_ts``, then partition, then offset) is stored.  A message that comes
later changes nothing.  One that arrived earlier but is read in a later batch
replaces what the stream stored; payments stored before the stream never
change.  Rates are appended as they come.

Checks against a large stored table first reduce that table to the keys of
the incoming batch with a semi-join, so what follows works on the batch's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teranga.operators.messages import (
    FIRST_VALID_ARRIVALS_SQL,
    JUDGED_PAYMENT_MESSAGES_SQL,
    JUDGED_RATE_MESSAGES_SQL,
    judge_payment_messages,
    stored_payment_columns,
)

ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")

# Keys up to which a batch's keys are sent to the tasks that scan a store.
BROADCAST_KEYS = 1_000_000


def restrict_to_keys(stored: DataFrame, keys: DataFrame, columns: list[str], n_keys: int | None = None) -> DataFrame:
    """Rows of ``stored`` whose ``columns`` occur in ``keys``.

    With at most ``BROADCAST_KEYS`` keys by a count of ``n_keys``, ``stored`` is scanned in place, without a
    shuffle. Otherwise adaptive execution decides.
    """
    own = keys.select(*columns)
    return stored.join(F.broadcast(own) if n_keys is not None and n_keys <= BROADCAST_KEYS else own, columns, "left_semi")


def first_valid_arrivals(judged: DataFrame, with_order: bool = False) -> DataFrame:
    """One stored-payment row per transaction id: the first valid message in arrival order.

    ``with_order`` adds that message's place in it, ``arrival``.

    A grouped ``min_by`` with partial aggregation (by sorting, as whole rows are
    kept), so an id delivered many times is reduced before the shuffle.
    """
    valid = judged.where("is_valid")
    staged = valid.select(
        "transaction_id",
        F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("_order"),
        F.struct(*stored_payment_columns()).alias("_row"),
    )
    winners = staged.groupBy("transaction_id").agg(F.min_by("_row", "_order").alias("_row"), F.min("_order").alias("arrival"))
    return winners.select("_row.*", *["arrival"] * with_order)


def new_payments(arrivals: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Arrivals whose transaction id is not already stored (insert-if-absent)."""
    already = restrict_to_keys(stored_keys.select("transaction_id"), arrivals, ["transaction_id"])
    return arrivals.join(already, "transaction_id", "left_anti")


def ingest_payments(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The payments a full pass of the payment stream adds to the store, computed in batch."""
    arrivals = first_valid_arrivals(judge_payment_messages(landed))
    return new_payments(arrivals, stored.select("transaction_id"))


def load_blockers(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Transaction ids that block a bulk load.

    An id blocks when it occurs in two or more candidate messages or is
    already stored.  ``n_messages`` counts its candidate messages and
    ``already_stored`` tells whether the store holds it.
    """
    counts = candidates.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n_messages"))
    stored_ids = stored.select("transaction_id", F.lit(True).alias("already_stored"))
    flagged = counts.join(stored_ids, "transaction_id", "left").select(
        "transaction_id", "n_messages", F.coalesce(F.col("already_stored"), F.lit(False)).alias("already_stored")
    )
    return flagged.where((F.col("n_messages") >= 2) | F.col("already_stored"))


# DuckDB SQL stating the payments a full pass of the payment stream adds to the store.
INGEST_PAYMENTS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + FIRST_VALID_ARRIVALS_SQL + "SELECT * FROM new_payments"

# DuckDB SQL stating the first valid arrival of every transaction id.
FIRST_ARRIVALS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + FIRST_VALID_ARRIVALS_SQL + "SELECT transaction_id, kafka_partition, kafka_offset, kafka_ts FROM arrivals"

# DuckDB SQL stating the transaction ids that block a bulk load of the landed payment messages.
LOAD_BLOCKERS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + """
SELECT v.transaction_id, COUNT(*) AS n_messages,
       bool_or(EXISTS (SELECT 1 FROM paiements p WHERE p.transaction_id = v.transaction_id)) AS already_stored
FROM valid v GROUP BY 1
HAVING COUNT(*) >= 2 OR bool_or(EXISTS (SELECT 1 FROM paiements p WHERE p.transaction_id = v.transaction_id))
"""


# DuckDB SQL stating the valid rates a full pass of the rate stream appends.
INGEST_RATES_SQL = JUDGED_RATE_MESSAGES_SQL + """
SELECT devise_source, devise_cible, taux_stored AS taux, timestamp_collecte, source FROM valid_rates
"""
