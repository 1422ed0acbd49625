"""Stateful monitors over the payment and rate streams.

Each monitor is a streaming aggregation whose state lives in the state store
under its checkpoint, so a restart resumes the running values instead of
recounting.  Results leave in ``update`` mode through ``foreachBatch``: the
rows updated by batch ``N`` are written to ``updates/batch_id=N`` (a retried
batch overwrites its own folder), and the current value of each key is its
row from the latest batch.

None of the monitors has a watermark: the payment history accepts a payment
however late it arrives, so no state can be dropped for lateness.  The state
per monitor is one row per key (day, window and method, type and severity),
except for deduplication by message or transaction id, whose state grows
with the number of distinct keys, as unlimited deduplication requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from teranga import schemas
from teranga.functions.expressions import conditional_count
from teranga.operators.messages import (
    FIRST_VALID_ARRIVALS_SQL,
    JUDGED_PAYMENT_MESSAGES_SQL,
    MESSAGE_HITS_SQL,
    decode_payment_fields,
    judge_payments,
)
from teranga.operators.reports import ORANGE_MONEY, WAVE
from teranga.operators.rules import detect_message_anomalies, message_hits
from teranga.session import ROCKSDB_STATE

MESSAGE_KEYS = ["kafka_partition", "kafka_offset"]

# Sliding windows of the payment volume monitor: length, slide, alignment.
WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

# An alert is raised for a window in which more than this share of the payments raise anomalies.
ALERT_WINDOW = "1 hour"
ALERT_PERCENT = 10


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


class UpdatesSink:
    """foreachBatch sink of an update-mode aggregation, keyed by ``keys``."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = _with_batch_id(schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("*", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest value of every key over all committed batches."""
        updates = spark.read.schema(self.schema).parquet(self.path)
        values = [c for c in updates.columns if c not in self.keys and c != "batch_id"]
        latest = updates.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_update_query(aggregated: DataFrame, path: str, keys: list[str], checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> tuple[StreamingQuery, UpdatesSink]:
    """Start ``aggregated`` in update mode into an :class:`UpdatesSink`; waits when draining.

    The state goes to RocksDB, whatever the session is set to, since its size
    grows with the number of keys.
    """
    aggregated.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    sink = UpdatesSink(path, keys, aggregated.schema)
    aggregated.sparkSession.createDataFrame([], sink.schema).write.mode("ignore").parquet(path)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query, sink


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Running first valid arrival of every transaction id, with no time limit.

    The state keeps, per id, the least ``(kafka_ts, kafka_partition,
    kafka_offset)`` of its valid messages.  A landing copy changes nothing, a
    late message is never dropped, and the result equals the batch result
    even when a later batch holds an earlier arrival.
    """
    valid = judge_payments(stream).where("is_valid")
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    return valid.groupBy("transaction_id").agg(F.min(order).alias("first"))


def first_arrivals_result(current: DataFrame) -> DataFrame:
    return current.select(
        "transaction_id",
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        F.col("first.kafka_ts").alias("kafka_ts"),
    )


def distinct_stream_messages(stream: DataFrame) -> DataFrame:
    """Each message of a stream once, by ``(kafka_partition, kafka_offset)``.

    Every key seen stays in state, which is exact whenever a landing copy arrives.
    """
    return stream.dropDuplicates(MESSAGE_KEYS)


def anomaly_counts(stream: DataFrame) -> DataFrame:
    """Running anomaly counts by type and severity over the stream's rule hits.

    Landing copies are removed by message key first, so every distinct
    message counts once; redelivered payments (new messages) all count.
    """
    distinct = distinct_stream_messages(stream)
    hits = detect_message_anomalies(decode_payment_fields(distinct))
    return hits.groupBy("type_anomalie", "severite").agg(F.count(F.lit(1)).alias("nb"))


def payment_counters(stream: DataFrame) -> DataFrame:
    """Running count of distinct payment messages read and of the anomaly rows they raise."""
    distinct = distinct_stream_messages(stream)
    decoded = decode_payment_fields(distinct)
    return decoded.groupBy(F.lit(1).alias("_k")).agg(
        F.count(F.lit(1)).alias("payments_read"), F.sum(F.size(message_hits())).cast("bigint").alias("anomalies_raised")
    )


def hourly_anomaly_rates(stream: DataFrame, length: str = ALERT_WINDOW) -> DataFrame:
    """Running counts per hour of arrival: payments that the rules can judge, and those that raise an anomaly.

    Redelivered and rejected payments count at each delivery, landing copies don't; several hits count once.
    """
    decoded = decode_payment_fields(distinct_stream_messages(stream))
    judged = F.col("montant").isNotNull() & F.col("transaction_id").isNotNull()
    counted = decoded.groupBy(F.window("kafka_ts", length).alias("w")).agg(
        F.count_if(judged).alias("n_payments"), F.count_if(F.size(message_hits()) > 0).alias("n_anomalous")
    )
    return counted.select(F.col("w.start").alias("hour_start"), "n_payments", "n_anomalous")


def anomaly_rate_alerts(rates: DataFrame, percent: int = ALERT_PERCENT) -> DataFrame:
    """The hours in which more than ``percent`` of the payments raise anomalies."""
    high = rates.where(100 * F.col("n_anomalous") > percent * F.col("n_payments"))
    return high.withColumn("anomaly_rate", F.col("n_anomalous") / F.col("n_payments"))


def rate_counters(stream: DataFrame) -> DataFrame:
    """Running count of distinct rate messages read."""
    distinct = distinct_stream_messages(stream)
    return distinct.groupBy(F.lit(1).alias("_k")).agg(F.count(F.lit(1)).alias("rates_read"))


def _volume(amount: Column) -> Column:
    return F.sum(amount).cast(schemas.MONEY_TOTAL)


def daily_totals(payments: DataFrame) -> DataFrame:
    """Per event date of newly stored payments: count, total and exact-text WAVE / ORANGE_MONEY counts."""
    return payments.groupBy(F.to_date("timestamp_transaction").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _volume(F.col("montant")).alias("montant_total_xof"),
        conditional_count(F.col("methode_paiement") == WAVE).alias("nb_paiements_wave"),
        conditional_count(F.col("methode_paiement") == ORANGE_MONEY).alias("nb_paiements_orange"),
    )


def windowed_volume(payments: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Payment count and total per method in sliding event-time windows aligned to the slide.

    A payment at time t counts in every window ``[s, s + length)`` with ``s``
    a multiple of ``slide`` and ``s <= t``.
    """
    grouped = payments.groupBy(F.window("timestamp_transaction", length, slide).alias("w"), "methode_paiement").agg(
        F.count(F.lit(1)).alias("n_payments"), _volume(F.col("montant")).alias("montant_total")
    )
    return grouped.select(F.col("w.start").alias("window_start"), "methode_paiement", "n_payments", "montant_total")


def sum_of_batches(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Totals over all batches from the per-batch rows that :func:`daily_totals` or :func:`windowed_volume` gave.

    Rows with ``sign`` -1 hold the share of payments withdrawn since; a key of which nothing is left is dropped.
    """
    names = [f for f in partial.schema if f.name not in [*keys, "sign", "batch_id"]]
    sums = [F.sum(F.col(f.name) * F.col("sign")).cast(f.dataType).alias(f.name) for f in names]
    return partial.groupBy(*keys).agg(*sums).where(F.col(names[0].name) > 0)


# DuckDB SQL stating the final values of the monitors after a whole stream.
STREAM_ANOMALY_COUNTS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + MESSAGE_HITS_SQL + """
SELECT type_anomalie, severite, COUNT(*) AS nb FROM hits GROUP BY 1, 2
"""

STREAM_COUNTERS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + MESSAGE_HITS_SQL + """
SELECT (SELECT COUNT(*) FROM decoded) AS payments_read, (SELECT COUNT(*) FROM hits) AS anomalies_raised,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM taux_messages)) AS rates_read
"""

ANOMALY_RATE_ALERTS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + MESSAGE_HITS_SQL + """
, rates AS (
  SELECT date_trunc('hour', kafka_ts) AS hour_start, COUNT(*) AS n_payments,
         COUNT(*) FILTER ((kafka_partition, kafka_offset) IN (SELECT (kafka_partition, kafka_offset) FROM hits)) AS n_anomalous
  FROM checked WHERE montant IS NOT NULL AND transaction_id IS NOT NULL GROUP BY 1)
SELECT CAST(hour_start AS TIMESTAMP) AS hour_start, n_payments, n_anomalous, n_anomalous / n_payments::DOUBLE AS anomaly_rate
FROM rates WHERE 10 * n_anomalous > n_payments
"""

LIVE_DAILY_TOTALS_SQL = JUDGED_PAYMENT_MESSAGES_SQL + FIRST_VALID_ARRIVALS_SQL + """
SELECT CAST(timestamp_transaction AS DATE) AS date, COUNT(*) AS total_transactions,
       CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total_xof,
       CAST(SUM(CASE WHEN methode_paiement = 'WAVE' THEN 1 ELSE 0 END) AS BIGINT) AS nb_paiements_wave,
       CAST(SUM(CASE WHEN methode_paiement = 'ORANGE_MONEY' THEN 1 ELSE 0 END) AS BIGINT) AS nb_paiements_orange
FROM new_payments GROUP BY 1
"""

SLIDING_WINDOW_PAYMENT_VOLUME_SQL = JUDGED_PAYMENT_MESSAGES_SQL + FIRST_VALID_ARRIVALS_SQL + """
, starts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timestamp_transaction) - k * INTERVAL 15 MINUTE AS window_start,
         methode_paiement, montant
  FROM new_payments, unnest([0, 1, 2, 3]) AS s(k))
SELECT window_start, methode_paiement, COUNT(*) AS n_payments, CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total
FROM starts GROUP BY 1, 2
"""
