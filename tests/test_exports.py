"""Dated exports read back equal to their reports, and reruns touch only their own days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from teranga import schemas
from teranga.operators import reports
from teranga.plans import jobs
from teranga.sinks.writers import CSV_OPTIONS, dated_path, write_dated
from teranga.sources.tables import read_table

TABLES = os.path.join(data_dir(), "sf0.01")


def read_csv(spark, path):
    schema = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAYMENTS.fields if f.name not in ("numero_telephone", "created_at"))
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def test_backfill_reads_back_per_day_and_spares_other_days(spark, work_dir):
    payments = read_table(spark, TABLES, "paiements")
    root = os.path.join(work_dir, "lake")
    keep = write_dated(spark.createDataFrame([("untouched",)], "x string"), root, "paiements", "2023-12-31", "csv")
    counts = {r.date: r.n_rows for r in jobs.dated_export_backfill(spark, payments, root).collect()}
    assert sum(counts.values()) == payments.count()
    for day in ("2024-01-01", "2024-02-29", "2024-03-15"):
        got = read_csv(spark, dated_path(root, "paiements", day))
        assert got.count() == counts[dt.date.fromisoformat(day)]
        assert_same_rows(rows_of(got), rows_of(reports.payment_snapshot(payments, day)), ordered=False)
        # Each part file is in time order, and part numbers follow the time ranges.
        folder = dated_path(root, "paiements", day)
        times = []
        for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
            part = [r.timestamp_transaction for r in read_csv(spark, os.path.join(folder, name)).collect()]
            assert part == sorted(part)
            times.extend(part)
        assert times == sorted(times)
    assert spark.read.option("header", "true").csv(keep).first().x == "untouched"
    again = jobs.dated_export_backfill(spark, payments.where(F.to_date("timestamp_transaction") == "2024-01-01"), root)
    assert again.count() == 1
    assert read_csv(spark, dated_path(root, "paiements", "2024-03-15")).count() == counts[dt.date(2024, 3, 15)]


def test_daily_lake_export_layout_and_rerun(spark, work_dir):
    payments = read_table(spark, TABLES, "paiements")
    anomalies = read_table(spark, TABLES, "anomalies")
    stats = read_table(spark, TABLES, "stats_quotidiennes")
    root = os.path.join(work_dir, "lake")
    day, empty_day = "2024-03-15", "2024-06-01"
    snapshot = jobs.daily_lake_export(spark, payments, anomalies, stats, day, root)
    assert_same_rows(rows_of(read_csv(spark, dated_path(root, "paiements", day))), rows_of(snapshot), ordered=True)
    summary = spark.read.json(dated_path(root, "anomalies/summary", day)).first()
    assert summary.total_anomalies == reports.day_anomaly_count(anomalies, day).first().nb_anomalies
    details = spark.read.json(dated_path(root, "anomalies/details", day))
    assert details.count() == summary.total_anomalies
    stats_row = spark.read.json(dated_path(root, "stats", day))
    assert stats_row.count() == reports.stats_for_day(stats, day).count()
    jobs.daily_lake_export(spark, payments, anomalies, stats, empty_day, root)
    empty = spark.read.json(dated_path(root, "anomalies/summary", empty_day)).first()
    assert empty.total_anomalies == 0 and "anomalies" not in empty
    assert not os.path.exists(dated_path(root, "stats", empty_day))
    jobs.daily_lake_export(spark, payments, anomalies, stats, day, root)
    assert read_csv(spark, dated_path(root, "paiements", day)).count() == snapshot.count()


def test_nightly_batch_outputs(spark, work_dir):
    from teranga.plans import job_queries

    products = job_queries.nightly_catalog_batch(spark, TABLES, work_dir=work_dir)
    stored = read_table(spark, TABLES, "produits")
    assert products.count() >= stored.count()
    assert products.select("produit_id").distinct().count() == products.count()
    lake = os.path.join(work_dir, "lake")
    exported = spark.read.option("header", "true").csv(dated_path(lake, "batch/catalogue", "2024-03-17"))
    lines = read_table(spark, TABLES, "catalogue_lignes").where("jour_fichier = DATE'2024-03-17'")
    quarantine = spark.read.parquet(os.path.join(work_dir, "quarantine"))
    assert exported.count() + quarantine.count() == lines.count()
    stats = spark.read.parquet(os.path.join(work_dir, "stats_quotidiennes"))
    assert stats.where("date_stats = DATE'2024-03-17'").count() == 1
    before = sorted(products.collect())
    other_day = dated_path(lake, "batch/catalogue", "2024-03-10")
    os.makedirs(other_day)
    again = job_queries.nightly_catalog_batch(spark, TABLES, work_dir=work_dir)
    assert sorted(again.collect()) == before
    assert os.path.exists(other_day)


def test_bulk_load_writes_only_without_blockers(spark, work_dir):
    from teranga.operators import ingest, messages
    from teranga.plans import jobs

    landed = read_table(spark, TABLES, "paiement_messages")
    rates = read_table(spark, TABLES, "taux_messages")
    stored = read_table(spark, TABLES, "paiements")
    blocked = jobs.history_bulk_load(spark, landed, rates, stored, f"{work_dir}/p1", f"{work_dir}/r1", f"{work_dir}/w1")
    assert blocked.count() > 0
    assert not os.path.exists(f"{work_dir}/p1") and not os.path.exists(f"{work_dir}/r1")
    # Only the first valid message of each id, and none already stored: nothing blocks.
    arrivals = ingest.first_valid_arrivals(messages.judge_payment_messages(landed))
    fresh = arrivals.join(stored.select("transaction_id"), "transaction_id", "left_anti").select("transaction_id")
    judged = messages.judge_payment_messages(landed).join(fresh, "transaction_id", "left_semi")
    first = judged.join(arrivals.select("transaction_id", F.col("created_at").alias("kafka_ts")), ["transaction_id", "kafka_ts"], "left_semi")
    clean = first.select("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value").dropDuplicates(["kafka_partition", "kafka_offset"])
    # As after a load that failed between its two writes: the payments are there and the rates are not.
    for _ in range(2):
        none = jobs.history_bulk_load(spark, clean, rates, stored, f"{work_dir}/p2", f"{work_dir}/r2", f"{work_dir}/w2")
        assert none.count() == 0
        stored = stored.unionByName(spark.read.parquet(f"{work_dir}/p2"), allowMissingColumns=True)
    loaded = spark.read.parquet(f"{work_dir}/p2")
    assert loaded.count() == clean.count()
    assert spark.read.parquet(f"{work_dir}/r2").count() == messages.judge_rate_messages(rates).where("is_valid").count()
