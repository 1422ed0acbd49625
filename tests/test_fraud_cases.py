"""Fraud cases, baskets and price history: hand-made rows, and the same results as SQL over the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duckdb_rows, rows_of
from teranga import schemas
from teranga.operators import baskets, fraud_cases
from teranga.plans import jobs, queries as q
from teranga.sources.tables import read_table


@pytest.mark.parametrize(
    "query, sql",
    [
        (q.rule_effectiveness, fraud_cases.RULE_EFFECTIVENESS_SQL),
        (q.fraud_case_files, fraud_cases.FRAUD_CASE_FILES_SQL),
        (q.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["odd_dir", "tables_dir"])
def test_same_as_sql(spark, request, query, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(rows_of(query(spark, folder)), duckdb_rows(sql, folder), ordered=False)


def payments(spark, *rows):
    """Payments from ``(transaction_id, montant, client_id, numero_telephone, pays, produit_id)``."""
    columns = ["transaction_id", "montant", "client_id", "numero_telephone", "pays", "produit_id"]
    made = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    fixed = {"methode_paiement": "WAVE", "devise": "XOF", "statut": "SUCCESS", "timestamp_transaction": "2024-01-05 10:00:00", "created_at": None}
    return made.withColumns({c: F.lit(v) for c, v in fixed.items()}).select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENTS.fields])


def test_open_cases_get_their_record(spark):
    rows = payments(
        spark,
        ("a", "600000", "c1", "77 1", "FR", "p"), ("b", "10", "c1", "771", "SN", "p"), ("c", "20", "c1", None, "SN", "p"), ("d", "5", None, "7 71", None, "p"),
    )
    day = lambda n: dt.datetime(2024, 2, n)
    cases = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", "FRAUDE", day(1)), (3, "b", "LEGITIME", day(1)), (4, "b", "FRAUDE", day(1)), (5, "c", "LEGITIME", day(2)),
         (6, "c", None, None), (7, "d", None, None), (8, "gone", None, None), (9, "a", "LEGITIME", day(3))],
        schemas.FRAUD_CASES,
    )
    got = {r.dossier_id: tuple(r)[5:] for r in fraud_cases.fraud_case_files(rows, cases).collect()}
    assert got == {
        1: (["MONTANT_SUSPECT", "PAYS_BLOQUE"], "LEGITIME", 2, 30, 1, 1),
        6: ([], "LEGITIME", 2, 600010, 1, None),
        7: (["PAYS_BLOQUE"], None, None, None, None, 1),
        8: ([], None, None, None, None, None),
    }
    assert dict(map(tuple, fraud_cases.outcomes(cases, before="2024-02-02").collect())) == {"b": "FRAUDE"}


def test_a_client_that_bought_everything_counts(spark):
    rows = [(f"{c}{p}", "1", c, None, "SN", p) for c in ("all1", "all2", "all3") for p in "pqrst"] + [(f"{c}{p}2", "1", c, None, "SN", p) for c in "xyz" for p in "pq"]
    got = baskets.products_bought_together(payments(spark, *rows, *rows[:3]), min_clients=5).collect()
    assert [tuple(r) for r in got] == [("p", "q", 6, 6, 6, 1.0)]
    assert baskets.products_bought_together(payments(spark, *rows), min_clients=3).count() == 10
    assert baskets.products_bought_together(payments(spark, *rows), min_clients=1).count() == 10


def test_learned_scores_beat_the_rules(spark):
    """Of payments decided after training, the best-scored hold more fraud than as many that trip a rule."""
    folder = os.path.join(data_dir(), "sf0.1")
    tables = [read_table(spark, folder, name) for name in ("paiements", "anomalies", "verdicts_fraude")]
    scored = fraud_cases.score_payments(*tables, "2024-02-15 00:00:00")
    assert scored.agg(F.min("timestamp_transaction")).first()[0] >= dt.datetime(2024, 2, 15)
    decided = scored.join(fraud_cases.outcomes(tables[2]), "transaction_id").select("n_rules", "score", (F.col("outcome") == "FRAUDE").alias("fraud")).collect()
    tripped = [r.fraud for r in decided if r.n_rules]
    best = [r.fraud for r in sorted(decided, key=lambda r: -r.score)[: len(tripped)]]
    assert sum(best) > 1.4 * sum(tripped) > 0


def test_later_decisions_teach_nothing(spark, odd_dir):
    paid, hits, cases = [read_table(spark, odd_dir, name) for name in ("paiements", "anomalies", "verdicts_fraude")]
    until = "2024-03-01 00:00:00"
    known = cases.where(F.col("date_verdict") < F.lit(until).cast("timestamp_ntz"))
    scores = [dict(map(tuple, fraud_cases.score_payments(paid, hits, c, until).select("transaction_id", F.round("score", 9)).collect())) for c in (cases, known)]
    assert scores[0] == scores[1] and len(scores[0]) > 0
    assert fraud_cases.score_payments(paid, hits, cases.limit(0), until).where("score is not null").count() == 0


def test_training_reads_only_decided_payments(spark, odd_dir, monkeypatch):
    paid, hits, cases = [read_table(spark, odd_dir, name) for name in ("paiements", "anomalies", "verdicts_fraude")]
    until, train, given = "2024-03-01 00:00:00", fraud_cases.train_fraud_model, []
    monkeypatch.setattr(fraud_cases, "train_fraud_model", lambda rows, known: given.append(rows.count()) or train(rows, known))
    fraud_cases.score_payments(paid, hits, cases, until)
    past = paid.where(F.col("timestamp_transaction") < F.lit(until).cast("timestamp_ntz"))
    assert given == [past.join(fraud_cases.outcomes(cases, before=until), "transaction_id").count()]


def catalog_file(root, day, *lines):
    folder = f"{root}/year=2024/month=01/day={day}"
    os.makedirs(folder)
    with open(f"{folder}/catalogue.csv", "w", encoding="utf-8", newline="") as file:
        file.write("produit_id,nom,categorie,prix_xof,stock,fournisseur,date_ajout\n" + "".join(line + "\n" for line in lines))


def test_price_history_from_files(spark, tmp_path):
    root = f"{tmp_path}/files"
    catalog_file(root, "07", "P1,Thé,,100,1,,", 'P2," a ""b"",\nc ",,5,,,', "P2,x,,6,,,")
    catalog_file(root, "14", "P2,x,,sur devis,,,", "P3,short")
    catalog_file(root, "21", "P1,Thé,,999,,,", "P1,Thé,,100.00,,,")
    catalog_file(root, "28", "P1,Thé,,120,,,")
    catalog_file(root, "29", "P1,Thé,,100,,,", "P1,Thé,,-,,,")
    got = jobs.catalog_price_history(spark, root, f"{tmp_path}/quarantine").orderBy("produit_id", "valid_from").collect()
    day = lambda n: dt.date(2024, 1, n)
    assert [tuple(r) for r in got] == [
        ("P1", 100, day(7), day(28), 2), ("P1", 120, day(28), day(29), 1), ("P1", 100, day(29), None, 1), ("P2", 6, day(7), None, 1),
    ]
    bad = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("jour_fichier", "ligne").collect()
    assert [(r.jour_fichier, r.reasons) for r in bad] == [(day(14), ["bad_prix_xof"]), (day(14), ["wrong_cells"]), (day(29), ["bad_prix_xof"])]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.catalog_price_history(spark, root, f"{tmp_path}/q", days=["2024-01-07", "2024-01-08"])
    os.makedirs(f"{tmp_path}/none")
    with pytest.raises(FileNotFoundError):
        jobs.catalog_price_history(spark, f"{tmp_path}/none", f"{tmp_path}/q")
