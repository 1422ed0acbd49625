"""Named stream queries: each drains a landed message table as a stream and returns its result.

The landed tables are read with the file stream source and an
``availableNow`` trigger, so every message present is processed in
micro-batches and the query stops.  Checkpoints and outputs go to a fresh
folder under the session's checkpoint folder (``spark.checkpoint.dir``); the
returned DataFrame reads the committed outputs back.  Against a live broker
the same handlers run with :func:`teranga.sources.streams.read_payment_stream`
and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teranga.operators import bursts
from teranga.session import new_scratch_dir
from teranga.sinks.writers import encode_messages, publish_messages
from teranga.sources.streams import read_landed_stream
from teranga.sources.tables import table_path
from teranga.streaming import monitors
from teranga.streaming.ingest import PaymentIngest, run_payment_ingest, run_rate_ingest


def _landed(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed_stream(spark, table_path(tables_dir, name), max_files_per_trigger)


def _drop_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def payment_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Payments newly added to the store by consuming the whole payment stream."""
    work = work_dir or new_scratch_dir(spark, "payment-stream")
    handler = run_payment_ingest(
        _landed(spark, tables_dir, "paiement_messages"),
        f"{work}/out",
        f"{work}/checkpoint",
        stored_payments_path=table_path(tables_dir, "paiements"),
    )
    return handler.current_payments(spark)


def rate_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rates appended to the rate history by consuming the whole rate stream."""
    work = work_dir or new_scratch_dir(spark, "rate-stream")
    handler = run_rate_ingest(_landed(spark, tables_dir, "taux_messages"), f"{work}/out", f"{work}/checkpoint")
    return _drop_batch(handler.rates.read(spark))


def payment_stream_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """First valid arrival of every transaction id over the whole payment stream, without a stored table."""
    work = work_dir or new_scratch_dir(spark, "payment-dedup")
    aggregated = monitors.first_arrivals(_landed(spark, tables_dir, "paiement_messages"))
    _, sink = monitors.run_update_query(aggregated, f"{work}/updates", ["transaction_id"], f"{work}/checkpoint")
    return monitors.first_arrivals_result(sink.current(spark))


def stream_anomaly_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running anomaly counts by type and severity over the payment stream."""
    work = work_dir or new_scratch_dir(spark, "anomaly-counts")
    aggregated = monitors.anomaly_counts(_landed(spark, tables_dir, "paiement_messages"))
    _, sink = monitors.run_update_query(aggregated, f"{work}/updates", ["type_anomalie", "severite"], f"{work}/checkpoint")
    return sink.current(spark)


def anomaly_rate_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, sink: dict | None = None) -> DataFrame:
    """Hours in which more than a tenth of the payments raised anomalies, also published as keyed messages."""
    work = work_dir or new_scratch_dir(spark, "anomaly-rates")
    rates = monitors.hourly_anomaly_rates(_landed(spark, tables_dir, "paiement_messages"))
    _, updates = monitors.run_update_query(rates, f"{work}/updates", ["hour_start"], f"{work}/checkpoint")
    alerts = monitors.anomaly_rate_alerts(updates.current(spark))
    publish_messages(encode_messages(alerts, "hour_start", alerts.columns), sink or {"path": f"{work}/alerts"}, part="latest")
    return alerts


def stream_counters(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running totals of payment messages read, anomalies raised and rate messages read."""
    work = work_dir or new_scratch_dir(spark, "stream-counters")
    _, pay = monitors.run_update_query(
        monitors.payment_counters(_landed(spark, tables_dir, "paiement_messages")),
        f"{work}/payments",
        ["_k"],
        f"{work}/checkpoint-payments",
    )
    _, rate = monitors.run_update_query(
        monitors.rate_counters(_landed(spark, tables_dir, "taux_messages")), f"{work}/rates", ["_k"], f"{work}/checkpoint-rates"
    )
    both = pay.current(spark).select("payments_read", "anomalies_raised", F.lit(None).cast("bigint").alias("rates_read"))
    both = both.unionByName(
        rate.current(spark).select(
            F.lit(None).cast("bigint").alias("payments_read"), F.lit(None).cast("bigint").alias("anomalies_raised"), "rates_read"
        )
    )
    return both.agg(
        F.coalesce(F.sum("payments_read"), F.lit(0)).cast("bigint").alias("payments_read"),
        F.coalesce(F.sum("anomalies_raised"), F.lit(0)).cast("bigint").alias("anomalies_raised"),
        F.coalesce(F.sum("rates_read"), F.lit(0)).cast("bigint").alias("rates_read"),
    )


def _ingest_with_summary(spark: SparkSession, tables_dir: str, work: str, summarise) -> PaymentIngest:
    """The payment consumer after the whole stream, with what ``summarise`` gives for each micro-batch as its ``summary``."""
    return run_payment_ingest(
        _landed(spark, tables_dir, "paiement_messages"),
        f"{work}/ingest",
        f"{work}/checkpoint-ingest",
        stored_payments_path=table_path(tables_dir, "paiements"),
        summaries={"summary": summarise},
    )


def live_daily_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-event-day totals of the payments the payment stream stores, kept current as they are stored."""
    work = work_dir or new_scratch_dir(spark, "live-totals")
    handler = _ingest_with_summary(spark, tables_dir, work, monitors.daily_totals)
    return monitors.sum_of_batches(handler.summary_outputs["summary"].read(spark), ["date"])


def sliding_window_payment_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Payment count and total per method in sliding one-hour windows over the stored payment stream."""
    work = work_dir or new_scratch_dir(spark, "window-volume")
    handler = _ingest_with_summary(spark, tables_dir, work, monitors.windowed_volume)
    return monitors.sum_of_batches(handler.summary_outputs["summary"].read(spark), ["window_start", "methode_paiement"])


def client_payment_bursts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bursts of payments by one client among the payments that the payment stream stores."""
    work = work_dir or new_scratch_dir(spark, "payment-bursts")
    handler = _ingest_with_summary(spark, tables_dir, work, bursts.hourly_pieces)
    pieces = bursts.corrected_pieces(handler.summary_outputs["summary"].read(spark), handler.current_payments(spark))
    return bursts.join_pieces(pieces)
