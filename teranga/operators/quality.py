"""Data-quality checks across the stored tables and the landed payment stream.

They find what the ingestion path leaves behind: rule hits never stored,
anomalies of payments that were never stored, hits stored twice, redelivered
payments whose content changed, and payments stored after their event day.
All are grouped aggregations or anti-joins on keys; none gathers a group
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teranga.operators.messages import JUDGED_PAYMENT_MESSAGES_SQL, PAYMENT_KEYS, judge_payment_messages
from teranga.operators.rules import rule_hits


def missing_anomalies(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Rule hits on stored payments that have no stored anomaly with the same id and type.

    Typical causes are bulk-loaded history that never went through the rules
    and hits lost at ingestion.
    """
    hits = payments.select(
        "transaction_id",
        "montant",
        "timestamp_transaction",
        F.inline(rule_hits(F.col("montant"), F.col("pays"), F.col("statut"))),
    )
    stored = anomalies.select("transaction_id", "type_anomalie")
    return hits.join(stored, ["transaction_id", "type_anomalie"], "left_anti").select(
        "transaction_id", "type_anomalie", "severite", "montant", "timestamp_transaction"
    )


MISSING_ANOMALIES_SQL = """
WITH hits AS (
  SELECT transaction_id, 'MONTANT_SUSPECT' AS type_anomalie,
         CASE WHEN montant > 1000000 THEN 'HIGH' ELSE 'MEDIUM' END AS severite, montant, timestamp_transaction
  FROM paiements WHERE montant > 500000
  UNION ALL
  SELECT transaction_id, 'PAYS_BLOQUE', 'CRITICAL', montant, timestamp_transaction
  FROM paiements WHERE pays IS NULL OR pays NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
  UNION ALL
  SELECT transaction_id, 'ECHEC_MONTANT_ELEVE', 'MEDIUM', montant, timestamp_transaction
  FROM paiements WHERE statut = 'FAILED' AND montant > 100000)
SELECT h.* FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM anomalies a WHERE a.transaction_id = h.transaction_id AND a.type_anomalie = h.type_anomalie)
"""


def orphan_anomalies(anomalies: DataFrame, payments: DataFrame) -> DataFrame:
    """Anomalies whose payment was never stored, one row per transaction id.

    The anti-join runs before grouping, and both shuffle on
    ``transaction_id``, so the aggregation reuses the join's partitioning.
    """
    orphans = anomalies.join(payments.select("transaction_id"), "transaction_id", "left_anti")
    return orphans.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_anomalies"),
        F.sort_array(F.collect_set("type_anomalie")).alias("types"),
        F.min("timestamp_detection").alias("first_detection"),
        F.max("timestamp_detection").alias("last_detection"),
    )


ORPHAN_ANOMALIES_SQL = """
SELECT transaction_id, COUNT(*) AS n_anomalies, list_sort(list_distinct(list(type_anomalie))) AS types,
       MIN(timestamp_detection) AS first_detection, MAX(timestamp_detection) AS last_detection
FROM anomalies a WHERE NOT EXISTS (SELECT 1 FROM paiements p WHERE p.transaction_id = a.transaction_id)
GROUP BY 1
"""


def duplicate_anomalies(anomalies: DataFrame) -> DataFrame:
    """(transaction id, type) pairs stored two or more times, as redelivered messages cause."""
    grouped = anomalies.groupBy("transaction_id", "type_anomalie").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp_detection").alias("first_detection"),
        F.max("timestamp_detection").alias("last_detection"),
        F.count_if(F.col("resolu") == F.lit(True)).alias("n_resolved"),
    )
    return grouped.where(F.col("n_rows") >= 2)


DUPLICATE_ANOMALIES_SQL = """
SELECT transaction_id, type_anomalie, COUNT(*) AS n_rows, MIN(timestamp_detection) AS first_detection,
       MAX(timestamp_detection) AS last_detection, CAST(COUNT(*) FILTER (WHERE resolu) AS BIGINT) AS n_resolved
FROM anomalies GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def conflicting_redeliveries(landed: DataFrame) -> DataFrame:
    """Transaction ids delivered in two or more valid messages whose payment fields differ.

    First-arrival-wins storage silently drops such a change.  Fields compare
    exactly, the amount by value, NULL equal to NULL and an absent key equal
    to NULL.  Distinct field combinations are removed per id first, so the
    final count only sees one row per version.
    """
    valid = judge_payment_messages(landed).where("is_valid")
    per_version = valid.groupBy("transaction_id", *[k for k in PAYMENT_KEYS if k != "transaction_id"]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("kafka_ts").alias("_first"), F.max("kafka_ts").alias("_last")
    )
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("_n").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return per_id.where((F.col("n_messages") >= 2) & (F.col("n_versions") >= 2))


def late_payment_arrivals(payments: DataFrame) -> DataFrame:
    """Per event date: payments, payments stored on a later date, and the largest store delay in seconds.

    A NULL store time is not late; the delay is truncated toward zero and is
    negative when a payment was stored before its event time.
    """
    event_day = F.to_date("timestamp_transaction")
    delay = F.timestamp_diff("SECOND", F.col("timestamp_transaction"), F.col("created_at"))
    grouped = payments.groupBy(event_day.alias("date")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.to_date("created_at") > F.to_date("timestamp_transaction")).alias("n_late"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )
    return grouped.orderBy("date")


LATE_PAYMENT_ARRIVALS_SQL = """
SELECT CAST(timestamp_transaction AS DATE) AS date, COUNT(*) AS n_payments,
       CAST(COUNT(*) FILTER (WHERE CAST(created_at AS DATE) > CAST(timestamp_transaction AS DATE)) AS BIGINT) AS n_late,
       MAX(CAST(trunc((epoch_us(created_at) - epoch_us(timestamp_transaction)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM paiements GROUP BY 1 ORDER BY 1
"""


# DuckDB SQL stating the transaction ids whose valid messages carry differing payment fields.
CONFLICTING_REDELIVERIES_SQL = JUDGED_PAYMENT_MESSAGES_SQL + """
, versions AS (
  SELECT transaction_id, montant, devise, methode_paiement, numero_telephone, pays, timestamp_transaction, statut,
         client_id, produit_id, COUNT(*) AS n, MIN(kafka_ts) AS f, MAX(kafka_ts) AS l
  FROM valid GROUP BY ALL)
SELECT transaction_id, CAST(SUM(n) AS BIGINT) AS n_messages, COUNT(*) AS n_versions, MIN(f) AS first_arrival,
       MAX(l) AS last_arrival
FROM versions GROUP BY 1 HAVING SUM(n) >= 2 AND COUNT(*) >= 2
"""


def rejection_summary(payment_messages: DataFrame, rate_messages: DataFrame) -> DataFrame:
    """Rejected messages per stream, arrival day and reason code, to watch ingestion quality.

    A message with several failed checks counts once under each reason.
    Only the reason lists leave the decoding, so the final grouping sees
    small rows.
    """
    from teranga.operators.messages import judge_rate_messages

    def rejected(judged: DataFrame, stream: str) -> DataFrame:
        return judged.where(~F.col("is_valid")).select(
            F.lit(stream).alias("stream"), F.to_date("kafka_ts").alias("date"), F.explode("reasons").alias("reason")
        )

    both = rejected(judge_payment_messages(payment_messages), "paiements").unionByName(
        rejected(judge_rate_messages(rate_messages), "taux_change")
    )
    return both.groupBy("stream", "date", "reason").agg(F.count(F.lit(1)).alias("n_messages")).orderBy("stream", "date", "reason")


def _rejection_summary_sql():
    from teranga.operators.messages import JUDGED_RATE_MESSAGES_SQL

    rates = JUDGED_RATE_MESSAGES_SQL.replace("WITH rm AS", ", rm AS", 1)
    return JUDGED_PAYMENT_MESSAGES_SQL + rates + """
, rejected AS (
  SELECT 'paiements' AS stream, CAST(kafka_ts AS DATE) AS date, unnest(reasons) AS reason FROM judged WHERE len(reasons) > 0
  UNION ALL
  SELECT 'taux_change', CAST(kafka_ts AS DATE), unnest(reasons) FROM rates_judged WHERE len(reasons) > 0)
SELECT stream, date, reason, COUNT(*) AS n_messages FROM rejected GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


# DuckDB SQL stating the rejected messages per stream, arrival day and reason.
REJECTION_SUMMARY_SQL = _rejection_summary_sql()
