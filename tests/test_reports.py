"""Reports on small hand-made tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from teranga import schemas
from teranga.operators import quality, reports

FEBRUARY_1, FEBRUARY_2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def table(spark, schema, *rows: dict):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def payment(key, amount, status, method, time) -> dict:
    return {
        "transaction_id": key, "montant": Decimal(amount), "statut": status, "methode_paiement": method,
        "timestamp_transaction": dt.datetime.fromisoformat(time),
    }


@pytest.fixture(scope="module")
def payments(spark):
    return table(
        spark,
        schemas.PAYMENTS,
        payment("a", "100.25", "SUCCESS", "WAVE", "2024-02-01T00:00:00"),
        payment("b", "100.25", "SUCCESS", "WAVE", "2024-02-01T23:59:59.999999"),
        payment("c", "50.00", "FAILED", "WAVE", "2024-02-01T12:00:00"),
        payment("d", "10.00", "SUCCESS", "wave", "2024-02-02T00:00:00"),
        payment("e", "10.00", None, "WAVE", "2024-02-02T00:00:00"),
    )


@pytest.fixture(scope="module")
def anomalies(spark):
    hit = lambda key, kind, severity: {
        "transaction_id": key, "type_anomalie": kind, "severite": severity, "timestamp_detection": dt.datetime(2024, 2, 1, 9)
    }
    return table(
        spark,
        schemas.ANOMALIES,
        hit("a", "MONTANT_SUSPECT", "HIGH"),
        hit("a", "MONTANT_SUSPECT", "HIGH"),
        hit("x", "PAYS_BLOQUE", "CRITICAL"),
        hit("x", "MONTANT_SUSPECT", None),
    )


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_day_figures_cover_the_whole_day_and_all_statuses(payments):
    assert rows(reports.day_kpis(payments, "2024-02-01")) == [(3, Decimal("250.50"), 83.5, 2, 1)]


def test_a_day_without_payments_still_has_a_row(payments):
    assert rows(reports.day_kpis(payments, "2024-03-01"))[0][:3] == (0, Decimal("0.00"), 0.0)


def test_methods_are_told_apart_by_exact_text(payments):
    assert rows(reports.daily_by_method(payments)) == [
        (FEBRUARY_2, "wave", 1, Decimal("10.00"), 10.0),
        (FEBRUARY_1, "WAVE", 2, Decimal("200.50"), 100.25),
    ]
    assert rows(reports.method_breakdown(payments)) == [("WAVE", 2, Decimal("200.50")), ("wave", 1, Decimal("10.00"))]
    assert rows(reports.method_share(payments)) == [("WAVE", 66.7), ("wave", 33.3)]


def test_trend_rounds_half_francs_up(payments):
    assert rows(reports.daily_trend(payments)) == [(FEBRUARY_1, 2, Decimal(201)), (FEBRUARY_2, 1, Decimal(10))]


def test_anomalies_without_severity_are_counted_but_not_pivoted(anomalies):
    assert rows(reports.anomalies_by_type_severity(anomalies))[0] == ("MONTANT_SUSPECT", "HIGH", 2)
    assert set(rows(reports.anomalies_by_type_severity(anomalies))[1:]) == {("MONTANT_SUSPECT", None, 1), ("PAYS_BLOQUE", "CRITICAL", 1)}
    assert rows(reports.anomaly_pivot(anomalies)) == [("MONTANT_SUSPECT", 0, 2, 0), ("PAYS_BLOQUE", 1, 0, 0)]


def test_anomaly_count_of_a_day(anomalies):
    assert rows(reports.day_anomaly_count(anomalies, "2024-02-01")) == [(4,)]
    assert rows(reports.day_anomaly_count(anomalies, "2024-02-02")) == [(0,)]


def test_anomalies_of_unstored_payments_are_orphans(anomalies, payments):
    assert {row["transaction_id"] for row in quality.orphan_anomalies(anomalies, payments).collect()} == {"x"}


def test_mean_rate_counts_repeated_rows_and_all_pairs(spark):
    rate = lambda taux, day: {"taux": Decimal(taux), "timestamp_collecte": dt.datetime(2024, 2, day)}
    rates = table(spark, schemas.RATES, rate("1", 1), rate("1", 1), rate("4", 1), rate("3", 2))
    assert rows(reports.daily_mean_rate(rates)) == [(FEBRUARY_1, 2.0), (FEBRUARY_2, 3.0)]
    assert rows(reports.last_daily_rates(rates, 1)) == [(FEBRUARY_2, 3.0)]
