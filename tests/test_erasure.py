"""Erasing a person: hand-made rows in every store, and the same counts as SQL over the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import assert_same_rows, duckdb_rows, rows_of
from teranga import schemas
from teranga.operators import erasure, reports
from teranga.plans import jobs
from teranga.sinks.writers import CSV_OPTIONS, dated_path, write_dated
from teranga.sources.tables import read_table

NAMES = ("paiements", "anomalies", "verdicts_fraude", "paiement_messages")


def rows(spark, name, *values):
    """Rows of a stored table from dictionaries; fields not named are NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(v.get(f) for f in schema.names) for v in values], schema)


@pytest.mark.parametrize("tables", ["odd_dir", "tables_dir"])
def test_counts_equal_sql_and_a_second_run_erases_nothing(spark, request, work_dir, tables):
    folder = request.getfixturevalue(tables)
    person = erasure.Person("CLI-00000001")
    got = jobs.erase_person(*(read_table(spark, folder, name) for name in NAMES), person, f"{work_dir}/a")
    assert_same_rows(rows_of(got), duckdb_rows(erasure.ERASED_ROWS_SQL.replace("{client_id}", "CLI-00000001"), folder), ordered=False)
    assert sum(row.n_erased for row in got.collect()) > 0
    again = jobs.erase_person(*(read_table(spark, f"{work_dir}/a", name) for name in NAMES), person, f"{work_dir}/b")
    assert {(row.n_erased, row.dataset) for row in again.collect()} == {(0, name) for name in NAMES}


def test_every_store_is_cleaned(spark, work_dir):
    # Clients, numbers and messages are made up for the test.
    day, other_day = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2, 12)
    payments = rows(
        spark, "paiements",
        {"transaction_id": "a", "client_id": "C1", "timestamp_transaction": day},
        {"transaction_id": "b", "client_id": "C2", "numero_telephone": "+221 77 000", "timestamp_transaction": other_day},
        {"transaction_id": "c", "client_id": "c1", "timestamp_transaction": day},
        {"transaction_id": "e", "timestamp_transaction": day},
    )
    anomalies = rows(spark, "anomalies", *({"transaction_id": t, "timestamp_detection": day} for t in ("a", "c", "d", None)))
    cases = rows(spark, "verdicts_fraude", {"dossier_id": 1, "transaction_id": "b"}, {"dossier_id": 2, "transaction_id": "c"})
    texts = [
        ("C1", json.dumps({"transaction_id": "d"})),
        ("C9", json.dumps({"transaction_id": "a", "client_id": "C9"})),
        ("C9", '{"client_id": "C1", "mont'),
        ("C9", "call +2217 7000"),
        ("C9", json.dumps({"transaction_id": "f", "pays": "C1"})),
        (None, None),
    ]
    landed = rows(spark, "paiement_messages", *({"kafka_partition": 0, "kafka_offset": n, "msg_key": k, "msg_value": v} for n, (k, v) in enumerate(texts)))
    rejects = landed.drop("msg_key")
    lake = f"{work_dir}/lake"
    jobs.dated_export_backfill(spark, payments, lake)
    write_dated(reports.anomaly_details(anomalies, "2024-03-01"), lake, "anomalies/details", "2024-03-01", "json")
    person = erasure.Person("C1", "+22177000 ")
    got = jobs.erase_person(payments, anomalies, cases, landed, person, f"{work_dir}/out", rejects, lake)
    assert {tuple(row) for row in got.collect()} == {
        ("paiements", 2, 2), ("anomalies", 2, 2), ("verdicts_fraude", 1, 1), ("paiement_messages", 4, 2),
    }
    kept = spark.read.parquet(f"{work_dir}/out/paiement_messages.parquet")
    assert {row.kafka_offset for row in kept.collect()} == {4, 5} and kept.columns == landed.columns
    marked = spark.read.parquet(f"{work_dir}/out/work/messages")
    assert marked.count() == 6 and marked.where("own").count() == 3, "messages are decoded once and their marks kept"
    assert {row.kafka_offset for row in spark.read.parquet(f"{work_dir}/out/rejects.parquet").collect()} == {4, 5}
    left = spark.read.options(**CSV_OPTIONS).csv(dated_path(lake, "paiements", "2024-03-01")).collect()
    assert {row.transaction_id for row in left} == {"c", "e"}
    assert spark.read.schema("transaction_id string").options(**CSV_OPTIONS).csv(dated_path(lake, "paiements", "2024-03-02")).count() == 0
    details = spark.read.json(dated_path(lake, "anomalies/details", "2024-03-01")).collect()
    assert {row.transaction_id for row in details} == {"c", None}


def test_nobody_is_named(spark):
    for client_id, phone in (("", None), (None, " ")):
        with pytest.raises(ValueError):
            erasure.Person(client_id, phone)
    payments = rows(spark, "paiements", {"transaction_id": "a", "client_id": "C1"}, {"transaction_id": "b"})
    assert erasure.mark_payments(payments, erasure.Person()).where("own").count() == 0
