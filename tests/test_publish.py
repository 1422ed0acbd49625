"""Published messages decode back to the values they were made from."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from teranga import schemas
from teranga.operators import messages
from teranga.plans import queries as q
from teranga.sources.tables import read_table

TABLES = os.path.join(data_dir(), "sf0.01")


def parse_ts(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")


def test_payment_messages_round_trip(spark):
    published = q.publish_payment_messages(spark, TABLES)
    stored = {r.transaction_id: r for r in read_table(spark, TABLES, "paiements").collect()}
    rows = published.collect()
    assert len(rows) == len(stored)
    for row in rows:
        value = json.loads(row.value, parse_float=Decimal)
        assert set(value) == set(messages.PAYMENT_KEYS)
        original = stored[value["transaction_id"]]
        assert row.key == original.client_id
        assert Decimal(value["montant"]) == original.montant
        assert parse_ts(value["timestamp_transaction"]) == original.timestamp_transaction
        for key in ("devise", "methode_paiement", "numero_telephone", "pays", "statut", "client_id", "produit_id"):
            assert value[key] == original[key]
    # Decoding the published messages as landed messages gives the stored values back.
    landed = published.select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit("2024-04-01 00:00:00").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
    judged = messages.judge_payment_messages(landed)
    back = messages.to_stored_payments(judged.where("is_valid")).drop("created_at")
    assert judged.where("not is_valid").count() == 0
    assert sorted(back.collect()) == sorted(read_table(spark, TABLES, "paiements").drop("created_at").collect())


def test_rate_messages_keys_and_inverse(spark):
    rows = q.publish_rate_messages(spark, TABLES).collect()
    stored = read_table(spark, TABLES, "taux_change").collect()
    assert len(rows) == len(stored)
    for row in rows:
        value = json.loads(row.value, parse_float=Decimal)
        assert set(value) == {"devise_source", "devise_cible", "taux", "taux_inverse", "timestamp", "source"}
        assert row.key == "-".join(p for p in (value["devise_source"], value["devise_cible"]) if p is not None)
        taux = Decimal(value["taux"])
        if taux == 0:
            assert value["taux_inverse"] is None
        else:
            assert Decimal(value["taux_inverse"]) == Decimal(str(round(1 / float(taux), 2)))


def test_anomaly_messages_match_hits(spark):
    rows = q.publish_anomaly_messages(spark, TABLES).collect()
    hits = q.detect_message_anomalies(spark, TABLES).collect()
    assert len(rows) == len(hits)
    by_key = {}
    for h in hits:
        by_key.setdefault((h.transaction_id, h.type_anomalie, h.timestamp_detection), []).append(h)
    for row in rows:
        value = json.loads(row.value)
        assert set(value) == {"type", "description", "severite", "transaction_id", "montant", "methode_paiement", "pays", "timestamp_detection"}
        assert row.key == value["transaction_id"]
        matches = by_key[(value["transaction_id"], value["type"], parse_ts(value["timestamp_detection"]))]
        assert any(m.description == value["description"] and m.severite == value["severite"] for m in matches)
        assert isinstance(value["montant"], float)


def test_null_fields_are_written(spark):
    df = spark.createDataFrame([(None, None, Decimal("0.001670"), None, None)], schemas.RATES)
    from teranga.operators.publish import rate_messages

    row = rate_messages(df).first()
    assert row.key == ""
    assert json.loads(row.value) == {
        "devise_source": None,
        "devise_cible": None,
        "taux": 0.00167,
        "taux_inverse": 598.8,
        "timestamp": None,
        "source": None,
    }
