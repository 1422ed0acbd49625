"""Queries with an exact answer against DuckDB SQL stating the same result."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, rows_of
from teranga.operators import bursts, catalog, ingest, messages, quality, reports, rules, sales, stats
from teranga.plans import job_queries, jobs, queries as q, stream_queries
from teranga.streaming import monitors

def fill(sql: str, **values) -> str:
    """Put parameter values into the ``{name}`` slots of a SQL template."""
    for name, value in values.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql


DAY = q.REPORT_DAY

# (query, SQL, whether the row order is part of the answer)
CASES = {
    "successful_payments": (q.successful_payments, reports.SUCCESSFUL_PAYMENTS_SQL, False),
    "daily_by_method": (q.daily_by_method, reports.DAILY_BY_METHOD_SQL, True),
    "day_kpis": (q.day_kpis, fill(reports.DAY_KPIS_SQL, day=DAY), True),
    "day_anomaly_count": (q.day_anomaly_count, fill(reports.DAY_ANOMALY_COUNT_SQL, day=DAY), True),
    "global_stats": (q.global_stats, reports.GLOBAL_STATS_SQL, True),
    "method_breakdown": (q.method_breakdown, reports.METHOD_BREAKDOWN_SQL, True),
    "method_share": (q.method_share, reports.METHOD_SHARE_SQL, True),
    "anomalies_by_type_severity": (q.anomalies_by_type_severity, reports.ANOMALIES_BY_TYPE_SEVERITY_SQL, True),
    "anomaly_pivot": (q.anomaly_pivot, reports.ANOMALY_PIVOT_SQL, True),
    "daily_trend": (q.daily_trend, reports.DAILY_TREND_SQL, True),
    "daily_mean_rate": (q.daily_mean_rate, reports.DAILY_MEAN_RATE_SQL, True),
    "last_daily_rates": (q.last_daily_rates, fill(reports.LAST_DAILY_RATES_SQL, n=5), True),
    "table_counts": (q.table_counts, reports.TABLE_COUNTS_SQL, False),
    "active_anomalies": (q.active_anomalies, reports.ACTIVE_ANOMALIES_SQL, False),
    "recent_anomalies": (q.recent_anomalies, fill(reports.RECENT_ANOMALIES_SQL, n=20), True),
    "recent_rates": (q.recent_rates, fill(reports.RECENT_RATES_SQL, n=10), True),
    "recent_payments": (q.recent_payments, fill(reports.RECENT_PAYMENTS_SQL, n=20), True),
    "last_ingested_payments": (q.last_ingested_payments, fill(reports.LAST_INGESTED_PAYMENTS_SQL, n=5), True),
    "payment_snapshot": (q.payment_snapshot, fill(reports.PAYMENT_SNAPSHOT_SQL, day=DAY), True),
    "anomaly_details": (q.anomaly_details, fill(reports.ANOMALY_DETAILS_SQL, day=DAY), False),
    "catalog_listing": (q.catalog_listing, reports.CATALOG_LISTING_SQL, True),
    "catalog_preview": (q.catalog_preview, fill(reports.CATALOG_PREVIEW_SQL, n=5), True),
    "category_summary": (q.category_summary, reports.CATEGORY_SUMMARY_SQL, True),
    "stats_for_day": (q.stats_for_day, fill(reports.STATS_FOR_DAY_SQL, day=DAY), True),
    "stats_history": (q.stats_history, fill(reports.STATS_HISTORY_SQL, n=30), True),
    "latest_rate": (q.latest_rate, catalog.LATEST_RATE_SQL, True),
    "daily_stats": (q.daily_stats, fill(stats.DAILY_STATS_SQL, start=q.STATS_FIRST_DAY, end=q.STATS_LAST_DAY), True),
    "missing_anomalies": (q.missing_anomalies, quality.MISSING_ANOMALIES_SQL, False),
    "orphan_anomalies": (q.orphan_anomalies, quality.ORPHAN_ANOMALIES_SQL, False),
    "duplicate_anomalies": (q.duplicate_anomalies, quality.DUPLICATE_ANOMALIES_SQL, False),
    "late_payment_arrivals": (q.late_payment_arrivals, quality.LATE_PAYMENT_ARRIVALS_SQL, True),
    "conflicting_redeliveries": (q.conflicting_redeliveries, quality.CONFLICTING_REDELIVERIES_SQL, False),
    "decode_payment_messages": (q.decode_payment_messages, messages.DECODE_PAYMENT_MESSAGES_SQL, False),
    "payment_message_validation": (q.payment_message_validation, messages.PAYMENT_MESSAGE_VALIDATION_SQL, False),
    "decode_rate_messages": (q.decode_rate_messages, messages.DECODE_RATE_MESSAGES_SQL, False),
    "rate_message_validation": (q.rate_message_validation, messages.RATE_MESSAGE_VALIDATION_SQL, False),
    "detect_message_anomalies": (q.detect_message_anomalies, rules.DETECT_MESSAGE_ANOMALIES_SQL, False),
    "history_bulk_load": (job_queries.history_bulk_load, ingest.LOAD_BLOCKERS_SQL, False),
    "rule_high_amount": (q.rule_high_amount, rules.RULE_HIGH_AMOUNT_SQL, False),
    "rule_blocked_country": (q.rule_blocked_country, rules.RULE_BLOCKED_COUNTRY_SQL, False),
    "rule_failed_high_amount": (q.rule_failed_high_amount, rules.RULE_FAILED_HIGH_AMOUNT_SQL, False),
    "detect_anomalies": (q.detect_anomalies, fill(rules.DETECT_ANOMALIES_SQL, detected_at=q.DETECTION_TIME), False),
    "clean_payments": (q.clean_payments, rules.CLEAN_PAYMENTS_SQL, False),
    "recent_active_anomalies": (q.recent_active_anomalies, fill(reports.RECENT_ACTIVE_ANOMALIES_SQL, n=20), True),
    "anomaly_report": (q.anomaly_report, fill(reports.ANOMALY_REPORT_SQL, day=DAY), True),
    "upsert_daily_stats": (
        q.upsert_daily_stats,
        fill(stats.UPSERT_DAILY_STATS_SQL, start=q.STATS_FIRST_DAY, end=q.STATS_LAST_DAY, now=q.STATS_MERGE_TIME),
        False,
    ),
    "stats_drift": (q.stats_drift, stats.STATS_DRIFT_SQL, True),
    "catalog_row_validation": (q.catalog_row_validation, catalog.CATALOG_ROW_VALIDATION_SQL, False),
    "enrich_catalog": (q.enrich_catalog, fill(catalog.ENRICH_CATALOG_SQL, day=q.CATALOG_NIGHT), False),
    "upsert_products": (q.upsert_products, catalog.UPSERT_PRODUCTS_SQL, False),
    "nightly_catalog_batch": (
        job_queries.nightly_catalog_batch,
        fill(catalog.NIGHTLY_PRODUCTS_SQL, day=q.CATALOG_NIGHT, now=q.CATALOG_NIGHT + " 02:00:00"),
        False,
    ),
    "dated_export_backfill": (job_queries.dated_export_backfill, jobs.DATED_EXPORT_BACKFILL_SQL, True),
    "daily_lake_export": (job_queries.daily_lake_export, fill(reports.PAYMENT_SNAPSHOT_SQL, day=DAY), True),
    "rejection_summary": (q.rejection_summary, quality.REJECTION_SUMMARY_SQL, True),
    "client_activity": (q.client_activity, reports.CLIENT_ACTIVITY_SQL, True),
    "payments_in_usd": (q.payments_in_usd, sales.PAYMENTS_IN_USD_SQL, False),
    "product_sales": (q.product_sales, sales.PRODUCT_SALES_SQL, False),
}

# Stream queries drain the landed tables through checkpointed streams; their
# final results are stated by the same SQL as the batch computation.
STREAM_CASES = {
    "payment_stream_ingest": (stream_queries.payment_stream_ingest, ingest.INGEST_PAYMENTS_SQL),
    "payment_stream_dedup": (stream_queries.payment_stream_dedup, ingest.FIRST_ARRIVALS_SQL),
    "rate_stream_ingest": (stream_queries.rate_stream_ingest, ingest.INGEST_RATES_SQL),
    "stream_anomaly_counts": (stream_queries.stream_anomaly_counts, monitors.STREAM_ANOMALY_COUNTS_SQL),
    "stream_counters": (stream_queries.stream_counters, monitors.STREAM_COUNTERS_SQL),
    "live_daily_totals": (stream_queries.live_daily_totals, monitors.LIVE_DAILY_TOTALS_SQL),
    "client_payment_bursts": (stream_queries.client_payment_bursts, bursts.CLIENT_PAYMENT_BURSTS_SQL),
    "sliding_window_payment_volume": (stream_queries.sliding_window_payment_volume, monitors.SLIDING_WINDOW_PAYMENT_VOLUME_SQL),
}


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    query, sql, ordered = CASES[name]
    assert_same_rows(rows_of(query(spark, tables)), duckdb_rows(sql, tables), ordered)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_query_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    query, sql = STREAM_CASES[name]
    assert_same_rows(rows_of(query(spark, tables)), duckdb_rows(sql, tables), ordered=False)
