"""Daily statistics: empty days, exact rounding, merges and drift."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from teranga import schemas
from teranga.operators import stats

T0 = dt.datetime(2024, 1, 15, 9, 0)


def payments(spark, amounts, method="WAVE"):
    """Made-up payments of the given amounts, all on one day."""
    rows = [(f"T{i}", Decimal(a), "XOF", method, None, "SN", T0, "SUCCESS", None, None, T0) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_empty_day_and_exact_mean(spark):
    pay = payments(spark, ["0.01"] * 5000 + ["0.00"] * 5001)
    days = stats.day_range(spark, "2024-01-15", "2024-01-16")
    got = {r.date_stats: r for r in stats.daily_stats(pay, empty(spark, schemas.ANOMALIES), empty(spark, schemas.RATES), days).collect()}
    busy, idle = got[dt.date(2024, 1, 15)], got[dt.date(2024, 1, 16)]
    assert (busy.total_transactions, busy.montant_total_xof, busy.montant_moyen_xof) == (10001, Decimal("50.00"), Decimal("0.00"))
    assert (busy.nb_paiements_wave, busy.nb_paiements_orange) == (10001, 0)
    assert tuple(idle)[1:] == (0, Decimal("0.00"), Decimal("0.00"), None, None, 0, None)


def test_upsert_replaces_measures_and_keeps_creation_time(spark):
    created = dt.datetime(2024, 1, 15, 2, 0, 5)
    stored = spark.createDataFrame(
        [
            (dt.date(2024, 1, 15), 1, Decimal("10"), Decimal("10"), 1, 0, 0, None, created),
            (dt.date(2024, 1, 14), 2, Decimal("20"), Decimal("10"), 1, 1, 0, None, created),
        ],
        schemas.DAILY_STATS,
    )
    pay = payments(spark, ["100.00", "50.00"])
    incoming = stats.daily_stats(
        pay, empty(spark, schemas.ANOMALIES), empty(spark, schemas.RATES), stats.day_range(spark, "2024-01-15", "2024-01-16")
    )
    merged = stats.upsert_daily_stats(stored, incoming, "2024-01-17 02:00:00")
    got = {r.date_stats: r for r in merged.collect()}
    assert got[dt.date(2024, 1, 15)].total_transactions == 2 and got[dt.date(2024, 1, 15)].created_at == created
    assert got[dt.date(2024, 1, 16)].created_at == dt.datetime(2024, 1, 17, 2) and got[dt.date(2024, 1, 16)].nb_paiements_wave is None
    assert got[dt.date(2024, 1, 14)].total_transactions == 2
    again = stats.upsert_daily_stats(merged, incoming, "2024-01-18 02:00:00")
    assert sorted(again.collect()) == sorted(merged.collect())


def test_drift_lists_differing_measures(spark):
    stored = spark.createDataFrame(
        [
            (dt.date(2024, 1, 15), 2, Decimal("150.00"), Decimal("75.00"), 2, 0, 0, None, T0),
            (dt.date(2024, 1, 16), 0, Decimal("0"), Decimal("0"), 0, 0, 0, None, T0),
        ],
        schemas.DAILY_STATS,
    )
    pay = payments(spark, ["100.00", "50.00"])
    drift = stats.stats_drift(stored, pay, empty(spark, schemas.ANOMALIES), empty(spark, schemas.RATES)).collect()
    assert [(r.date_stats, r.differing) for r in drift] == [
        (dt.date(2024, 1, 16), ["nb_paiements_orange", "nb_paiements_wave"])
    ]
