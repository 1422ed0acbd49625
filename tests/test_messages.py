"""Decoding and validation of landed messages, on hand-made messages.

Every message below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from teranga import schemas
from teranga.operators import messages

TS = dt.datetime(2024, 2, 1, 12, 0, 0)

FULL = (
    '{"transaction_id": "T1", "montant": 1500.5, "devise": "XOF", "methode_paiement": "WAVE", '
    '"numero_telephone": "+221770000000", "pays": "SN", "timestamp_transaction": "2024-02-01T11:59:58.123456", '
    '"statut": "SUCCESS", "client_id": "C1", "produit_id": "P1"}'
)


def landed(spark, values, partition=0):
    return spark.createDataFrame([(partition, i, TS, "k", v) for i, v in enumerate(values)], schemas.LANDED_MESSAGES)


def by_offset(df):
    return {r.kafka_offset: r for r in df.collect()}


def test_absent_null_and_quoted_values(spark):
    values = [
        FULL,
        '{"transaction_id": "T2", "montant": "4698", "devise": null, "pays": 12}',
        "[1, 2]",
        "null",
        "",
        '{"transaction_id": "T3", "montant": 12',
        None,
        FULL + "}",
        FULL + "]",
        FULL + ", 5",
        FULL + "  ",
    ]
    got = by_offset(messages.decode_payment_messages(landed(spark, values)))
    assert got[0].parsed and got[0].montant == 1500.5 and got[0].present_keys == sorted(messages.PAYMENT_KEYS)
    assert got[0].timestamp_transaction == "2024-02-01T11:59:58.123456"
    two = got[1]
    assert two.parsed and two.montant is None and two.devise is None and two.pays is None
    assert two.present_keys == ["devise", "montant", "pays", "transaction_id"]
    for offset in (2, 3, 4, 5, 6, 7, 8, 9):
        assert got[offset].parsed is False and got[offset].present_keys == [] and got[offset].transaction_id is None
    assert got[10].parsed is True


def test_landing_copies_count_once(spark):
    df = landed(spark, [FULL, FULL]).union(landed(spark, [FULL]))
    assert messages.decode_payment_messages(df).count() == 2


def test_validation_reasons(spark):
    values = [
        FULL,
        FULL.replace('"montant": 1500.5', '"montant": "1500.5"'),
        FULL.replace('"devise": "XOF", ', ""),
        FULL.replace('"devise": "XOF"', '"devise": null'),
        FULL.replace("2024-02-01T11:59:58.123456", "01/02/2024 11:59:58"),
        FULL.replace("2024-02-01T11:59:58.123456", "2024-02-30 11:59:58"),
        FULL.replace("2024-02-01T11:59:58.123456", "2024-02-01 11:59:58+02:00"),
        FULL.replace('"pays": "SN"', '"pays": "SEN"'),
        FULL.replace('"pays": "SN"', '"pays": "SENE"'),
        FULL.replace('"montant": 1500.5', '"montant": 12345678901234.5'),
        FULL.replace('"montant": 1500.5', '"montant": 1234567890123.994'),
        FULL.replace('"statut": "SUCCESS", ', ""),
        FULL.replace('"pays": "SN", ', ""),
        "heartbeat",
    ]
    got = by_offset(messages.payment_message_validation(landed(spark, values)))
    valid = {o for o, r in got.items() if r.is_valid}
    assert valid == {0, 3, 6, 7, 10, 12}
    for offset, row in got.items():
        assert row.is_valid == (len(row.reasons) == 0)
    assert got[13].reasons == ["not_json_object"]


def test_stored_payment_rounds_the_json_number(spark):
    values = [FULL.replace('"montant": 1500.5', '"montant": 500000.005'), FULL.replace("11:59:58.123456", "11:59:58Z")]
    judged = messages.judge_payment_messages(landed(spark, values))
    stored = messages.to_stored_payments(judged.where("is_valid")).collect()
    amounts = sorted(r.montant for r in stored)
    assert amounts == [Decimal("1500.50"), Decimal("500000.01")]
    assert {r.timestamp_transaction for r in stored} == {dt.datetime(2024, 2, 1, 11, 59, 58, 123456), dt.datetime(2024, 2, 1, 11, 59, 58)}


def test_rate_defaults_and_validation(spark):
    values = [
        '{"taux": 0.001698}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": 0.001678, "timestamp": null}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": "0.001641", "timestamp": "2024-01-01T05:27:37.292696"}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": 16650.0, "timestamp": "2024-01-03T16:27:24"}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": -0.001677, "timestamp": "2024-01-02T01:09:05"}',
        '{"devise_source": "XOF", "devise_cible": "USD", "timestamp": "2024-01-08T23:02:37"}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": 0.00168, "timestamp": "2024-01-05T18:30:28.934643+00:00", "source": "api"}',
        '{"devise_source": null, "taux": "abc", "timestamp": "2024-01-05"}',
        '{"devise_source": "XOF", "devise_cible": "USD", "taux": 0.001688, "taux_inverse"',
    ]
    df = landed(spark, values)
    decoded = by_offset(messages.decode_rate_messages(df))
    assert (decoded[0].devise_source, decoded[0].devise_cible, decoded[0].source, decoded[0].timestamp_collecte) == (
        "XOF",
        "USD",
        "Kafka",
        TS,
    )
    assert decoded[1].timestamp_collecte is None
    assert decoded[2].taux == 0.001641
    assert decoded[6].timestamp_collecte == dt.datetime(2024, 1, 5, 18, 30, 28, 934643)
    assert decoded[7].devise_source is None and decoded[7].taux is None and decoded[7].timestamp_collecte is None
    assert decoded[8].parsed is False and decoded[8].devise_source is None
    judged = by_offset(messages.rate_message_validation(df))
    assert {o for o, r in judged.items() if r.is_valid} == {0, 2, 4, 6}
    stored = messages.to_stored_rates(messages.judge_rate_messages(df).where("is_valid")).collect()
    assert sorted(r.taux for r in stored) == [Decimal("-0.001677"), Decimal("0.001641"), Decimal("0.001680"), Decimal("0.001698")]


def test_text_after_the_object_and_repeated_keys(spark):
    values = [FULL + ",0] junk", FULL[:-1] + ', "x": 1, "x": 2}', '{"pays": "ML", ' + FULL[1:]]
    got = by_offset(messages.payment_message_validation(landed(spark, values)))
    assert not got[0].is_valid and got[1].is_valid and got[2].is_valid
    assert by_offset(messages.decode_payment_messages(landed(spark, values)))[2].pays == "SN", "the last value counts"


def test_values_that_end_in_a_line_break_are_not_accepted(spark):
    late = FULL.replace("11:59:58.123456", "11:59:58\\n")
    assert not by_offset(messages.payment_message_validation(landed(spark, [late])))[0].is_valid
    rates = ['{"taux": "0.00167\\n"}', '{"taux": "0.00167"}']
    got = by_offset(messages.rate_message_validation(landed(spark, rates)))
    assert not got[0].is_valid and got[1].is_valid


def test_each_message_is_tested_once_for_being_an_object(spark):
    landed = spark.createDataFrame([], schemas.LANDED_MESSAGES)
    plan = messages.judge_payments(landed)._jdf.queryExecution().analyzed().toString()
    assert len(re.findall("json_array_length|lengthOfJsonArray", plan)) == 2


def test_plain_messages_are_not_parsed_for_each_key(spark):
    columns = messages._parse_object(landed(spark, [FULL, FULL.replace('"SN"', "null")]), messages.PAYMENT_KEYS, "montant")
    whole = {row.kafka_offset: row.whole for row in columns.selectExpr("kafka_offset", "_v is not null as whole").collect()}
    assert whole == {0: False, 1: True}


def test_types_that_text_does_not_tell(spark):
    # Made-up values that look the same as text: only those in quotes are text.
    values = ['"5"', "5", '"true"', "true", '"[1]"', "[1]", '"{}"', "{}", '""', "null", '"Infinity"', "1e400"]
    decoded = by_offset(messages.decode_payment_messages(landed(spark, [FULL.replace('"SN"', v) for v in values])))
    assert [decoded[i].pays for i in range(len(values))] == ["5", None, "true", None, "[1]", None, "{}", None, "", None, "Infinity", None]
    assert all("pays" in decoded[i].present_keys for i in range(len(values)))
