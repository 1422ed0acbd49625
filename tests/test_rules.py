"""The three anomaly rules on hand-made payments, including the threshold edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from teranga import schemas
from teranga.operators import messages, rules

TS = dt.datetime(2024, 1, 15, 10, 0, 0)


def payment(tid, amount, country, status, method="WAVE"):
    return (tid, Decimal(amount), "XOF", method, "+221770000000", country, TS, status, "CLI-1", "PRD-1", TS)


# (amount, country, status) -> expected (type, severity) hits in rule order
EDGES = [
    ("500000.00", "SN", "SUCCESS", []),
    ("500002.50", "SN", "SUCCESS", [("MONTANT_SUSPECT", "MEDIUM")]),
    ("1000000.00", "ML", "PENDING", [("MONTANT_SUSPECT", "MEDIUM")]),
    ("1000000.01", "CI", "SUCCESS", [("MONTANT_SUSPECT", "HIGH")]),
    ("100000.00", "BF", "FAILED", []),
    ("100000.01", "GN", "FAILED", [("ECHEC_MONTANT_ELEVE", "MEDIUM")]),
    ("200000.00", "SN", None, []),
    ("-5.00", "SN", "SUCCESS", []),
    ("1000.00", "sn", "SUCCESS", [("PAYS_BLOQUE", "CRITICAL")]),
    ("1000.00", None, "SUCCESS", [("PAYS_BLOQUE", "CRITICAL")]),
    ("1000.00", "SN ", "SUCCESS", [("PAYS_BLOQUE", "CRITICAL")]),
    ("150000.00", "SN", "failed", []),
    (
        "1250000.00",
        "FR",
        "FAILED",
        [("MONTANT_SUSPECT", "HIGH"), ("PAYS_BLOQUE", "CRITICAL"), ("ECHEC_MONTANT_ELEVE", "MEDIUM")],
    ),
]


@pytest.fixture(scope="module")
def edge_payments(spark):
    rows = [payment(f"T{i:02d}", amount, country, status) for i, (amount, country, status, _) in enumerate(EDGES)]
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def test_detect_anomalies_edges(edge_payments):
    got = edge_payments.transform(lambda df: rules.detect_anomalies(df, "2024-04-01 02:00:00")).collect()
    by_id = {}
    for row in got:
        by_id.setdefault(row.transaction_id, []).append((row.type_anomalie, row.severite))
        assert row.resolu is False
        assert row.timestamp_detection == dt.datetime(2024, 4, 1, 2, 0)
    for i, (_, _, _, expected) in enumerate(EDGES):
        assert sorted(by_id.get(f"T{i:02d}", [])) == sorted(expected), EDGES[i]


def test_descriptions_of_the_triple_hit(edge_payments):
    last = f"T{len(EDGES) - 1:02d}"
    got = {
        r.type_anomalie: r.description
        for r in rules.detect_anomalies(edge_payments, "2024-04-01 02:00:00").where(f"transaction_id = '{last}'").collect()
    }
    assert got == {
        "MONTANT_SUSPECT": "Montant 1,250,000 XOF dépasse le seuil de 500,000 XOF",
        "PAYS_BLOQUE": "Transaction depuis pays non autorisé : FR",
        "ECHEC_MONTANT_ELEVE": "Échec d'une transaction de 1,250,000 XOF",
    }


def test_amount_printed_half_to_even_and_null_country_as_none(edge_payments):
    high = {r.transaction_id: r.description for r in rules.rule_high_amount(edge_payments).collect()}
    assert high["T01"] == "Montant 500,002 XOF dépasse le seuil de 500,000 XOF"
    blocked = {r.transaction_id: r.description for r in rules.rule_blocked_country(edge_payments).collect()}
    assert blocked["T09"] == "Transaction depuis pays non autorisé : None"
    assert blocked["T08"] == "Transaction depuis pays non autorisé : sn"


def test_clean_payments_are_exactly_those_without_hits(edge_payments):
    clean = {r.transaction_id for r in rules.clean_payments(edge_payments).collect()}
    hit = {r.transaction_id for r in rules.detect_anomalies(edge_payments, "2024-04-01 02:00:00").collect()}
    assert clean.isdisjoint(hit)
    assert clean | hit == {f"T{i:02d}" for i in range(len(EDGES))}


def _landed(spark, values):
    rows = [(0, i, TS, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LANDED_MESSAGES)


def test_message_rules_see_the_raw_number(spark):
    # Made-up payment messages for the test.
    values = [
        '{"transaction_id": "A", "montant": 500000.004, "pays": "SN", "statut": "SUCCESS", "methode_paiement": "WAVE"}',
        '{"transaction_id": "B", "montant": "900000", "pays": "SN", "statut": "SUCCESS"}',
        '{"transaction_id": "C", "montant": 1250000, "pays": "FRAN", "statut": "FAILED"}',
        '{"montant": 900000, "pays": "SN"}',
        "not json",
    ]
    decoded = messages.decode_payment_fields(messages.distinct_messages(_landed(spark, values)))
    hits = rules.detect_message_anomalies(decoded).collect()
    assert [(h.transaction_id, h.type_anomalie, h.severite, h.montant) for h in hits] == [
        ("A", "MONTANT_SUSPECT", "MEDIUM", Decimal("500000.00"))
    ]
    assert hits[0].timestamp_detection == TS
