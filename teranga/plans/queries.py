"""Named queries: each reads the stored tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``paiements.parquet``, ``anomalies.parquet``, ...),
and runs over the whole tables.  Parameters default to the values the
reports are usually run with; pass others as keyword arguments.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teranga.operators import baskets, catalog, fraud_cases, habits, messages, pseudonyms, publish, quality, reports, rules, sales, stats
from teranga.session import new_scratch_dir
from teranga.sources.tables import read_table

# Usual parameters of the reports.
REPORT_DAY = "2024-03-15"
CATALOG_NIGHT = "2024-03-17"
DETECTION_TIME = "2024-04-01 02:00:00"
STATS_MERGE_TIME = "2024-04-01 02:00:00"
STATS_FIRST_DAY = "2024-01-01"
STATS_LAST_DAY = "2024-03-31"
TRAIN_UNTIL = "2024-03-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Stored-payment reports


def successful_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.successful_payments(_t(spark, tables_dir, "paiements"))


def daily_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_by_method(_t(spark, tables_dir, "paiements"))


def day_kpis(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.day_kpis(_t(spark, tables_dir, "paiements"), day)


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.global_stats(_t(spark, tables_dir, "paiements"))


def method_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.method_breakdown(_t(spark, tables_dir, "paiements"))


def method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.method_share(_t(spark, tables_dir, "paiements"))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trend(_t(spark, tables_dir, "paiements"))


def recent_payments(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.recent_payments(_t(spark, tables_dir, "paiements"), n)


def last_ingested_payments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.last_ingested_payments(_t(spark, tables_dir, "paiements"), n)


def payment_snapshot(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.payment_snapshot(_t(spark, tables_dir, "paiements"), day)


def late_payment_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_payment_arrivals(_t(spark, tables_dir, "paiements"))


# Anomaly reports


def day_anomaly_count(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.day_anomaly_count(_t(spark, tables_dir, "anomalies"), day)


def anomalies_by_type_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomalies_by_type_severity(_t(spark, tables_dir, "anomalies"))


def anomaly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomaly_pivot(_t(spark, tables_dir, "anomalies"))


def anomaly_details(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.anomaly_details(_t(spark, tables_dir, "anomalies"), day)


def anomaly_report(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.anomaly_report(_t(spark, tables_dir, "anomalies"), day)


def active_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_anomalies(_t(spark, tables_dir, "anomalies"), _t(spark, tables_dir, "paiements"))


def recent_active_anomalies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.recent_active_anomalies(_t(spark, tables_dir, "anomalies"), _t(spark, tables_dir, "paiements"), n)


def recent_anomalies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.recent_anomalies(_t(spark, tables_dir, "anomalies"), n)


def missing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_anomalies(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "anomalies"))


def orphan_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_anomalies(_t(spark, tables_dir, "anomalies"), _t(spark, tables_dir, "paiements"))


def duplicate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_anomalies(_t(spark, tables_dir, "anomalies"))


# Rules over stored payments


def rule_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_high_amount(_t(spark, tables_dir, "paiements"))


def rule_blocked_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_blocked_country(_t(spark, tables_dir, "paiements"))


def rule_failed_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_failed_high_amount(_t(spark, tables_dir, "paiements"))


def detect_anomalies(spark: SparkSession, tables_dir: str, detected_at: str = DETECTION_TIME) -> DataFrame:
    return rules.detect_anomalies(_t(spark, tables_dir, "paiements"), detected_at)


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.clean_payments(_t(spark, tables_dir, "paiements"))


# Rates


def daily_mean_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_mean_rate(_t(spark, tables_dir, "taux_change"))


def last_daily_rates(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.last_daily_rates(_t(spark, tables_dir, "taux_change"), n)


def recent_rates(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.recent_rates(_t(spark, tables_dir, "taux_change"), n)


def latest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.latest_rate(_t(spark, tables_dir, "taux_change"))


# Catalogue


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.catalog_listing(_t(spark, tables_dir, "produits"))


def catalog_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.catalog_preview(_t(spark, tables_dir, "produits"), n)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_summary(_t(spark, tables_dir, "produits"))


def catalog_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.validate_catalog_lines(_t(spark, tables_dir, "catalogue_lignes"))


def enrich_catalog(spark: SparkSession, tables_dir: str, day: str = CATALOG_NIGHT) -> DataFrame:
    lines = _t(spark, tables_dir, "catalogue_lignes").where(F.col("jour_fichier") == F.lit(day).cast("date"))
    rate = catalog.latest_rate(_t(spark, tables_dir, "taux_change"))
    return catalog.enrich_catalog(catalog.valid_catalog_lines(lines), rate)


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def upsert_products(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The merged products table, written to a new location and read from there."""
    merged = catalog.upsert_products(
        _t(spark, tables_dir, "produits"), _t(spark, tables_dir, "catalogue_lignes"), _t(spark, tables_dir, "taux_change")
    )
    return _written(merged, work_dir or new_scratch_dir(spark, "produits"))


# Daily statistics


def stats_for_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.stats_for_day(_t(spark, tables_dir, "stats_quotidiennes"), day)


def stats_history(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    return reports.stats_history(_t(spark, tables_dir, "stats_quotidiennes"), n)


def daily_stats(spark: SparkSession, tables_dir: str, start: str = STATS_FIRST_DAY, end: str = STATS_LAST_DAY) -> DataFrame:
    return stats.daily_stats(
        _t(spark, tables_dir, "paiements"),
        _t(spark, tables_dir, "anomalies"),
        _t(spark, tables_dir, "taux_change"),
        stats.day_range(spark, start, end),
        start,
        end,
    ).orderBy("date_stats")


def upsert_daily_stats(
    spark: SparkSession,
    tables_dir: str,
    now: str = STATS_MERGE_TIME,
    start: str = STATS_FIRST_DAY,
    end: str = STATS_LAST_DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """The merged statistics table, written to a new location and read from there."""
    incoming = daily_stats(spark, tables_dir, start, end)
    merged = stats.upsert_daily_stats(_t(spark, tables_dir, "stats_quotidiennes"), incoming, now)
    return _written(merged, work_dir or new_scratch_dir(spark, "stats-quotidiennes"))


def stats_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_drift(
        _t(spark, tables_dir, "stats_quotidiennes"),
        _t(spark, tables_dir, "paiements"),
        _t(spark, tables_dir, "anomalies"),
        _t(spark, tables_dir, "taux_change"),
    )


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("paiements", "anomalies", "produits", "taux_change", "stats_quotidiennes")
    return reports.table_counts({name: _t(spark, tables_dir, name) for name in names})


# Landed messages


def decode_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_payment_messages(_t(spark, tables_dir, "paiement_messages"))


def payment_message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.payment_message_validation(_t(spark, tables_dir, "paiement_messages"))


def decode_rate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_rate_messages(_t(spark, tables_dir, "taux_messages"))


def rate_message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.rate_message_validation(_t(spark, tables_dir, "taux_messages"))


def detect_message_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _t(spark, tables_dir, "paiement_messages")
    return rules.detect_message_anomalies(messages.decode_payment_fields(messages.distinct_messages(landed)))


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_redeliveries(_t(spark, tables_dir, "paiement_messages"))


def publish_anomaly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _t(spark, tables_dir, "paiement_messages")
    decoded = messages.decode_payment_fields(messages.distinct_messages(landed))
    return publish.anomaly_messages(rules.detect_message_anomalies(decoded, keep_amount_value=True))


def publish_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.payment_messages(_t(spark, tables_dir, "paiements"))


def publish_rate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.rate_messages(_t(spark, tables_dir, "taux_change"))


# Ingestion quality and client follow-up


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejection_summary(_t(spark, tables_dir, "paiement_messages"), _t(spark, tables_dir, "taux_messages"))


def client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_activity(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "anomalies"))


def payments_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.payments_in_usd(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "taux_change"))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_sales(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "produits"))


def pseudonymised_payments(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Pass the same ``secret`` to get the same pseudonyms again; without one, each call draws its own."""
    return pseudonyms.pseudonymised_payments(_t(spark, tables_dir, "paiements"), secret or token_hex(32))


# Fraud cases and baskets


def learned_anomaly_scoring(spark: SparkSession, tables_dir: str, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """A fraud score for each payment from ``train_until`` on, learned from what was known by then."""
    tables = (_t(spark, tables_dir, name) for name in ("paiements", "anomalies", "verdicts_fraude"))
    return fraud_cases.score_payments(*tables, train_until)


def unusual_client_behaviour(spark: SparkSession, tables_dir: str, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """How far each payment from ``train_until`` on departs from its client's earlier ones."""
    return habits.unusual_payments(_t(spark, tables_dir, "paiements"), train_until)


def rule_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_cases.rule_effectiveness(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "verdicts_fraude"))


def fraud_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_cases.fraud_case_files(_t(spark, tables_dir, "paiements"), _t(spark, tables_dir, "verdicts_fraude"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, tables_dir, "paiements"))
