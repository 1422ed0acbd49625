"""Stream jobs: several micro-batches, a restart and landing copies give the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from teranga import schemas
from teranga.operators import bursts, ingest, messages, reports, rules
from teranga.sources.streams import read_landed_stream
from teranga.sources.tables import read_table
from teranga.streaming import ingest as stream_ingest, monitors
from teranga.streaming.ingest import SEEN, STORED_PAYMENTS, Output, PaymentIngest, _unseen, run_payment_ingest, run_rate_ingest

TABLES = os.path.join(data_dir(), "sf0.01")


def split_landed(spark, name, folder, parts=4):
    """Write a landed table as files in arrival order (by kafka_ts range), then a file of landing copies."""
    landed = read_table(spark, TABLES, name)
    seconds = F.unix_micros(F.col("kafka_ts").cast("timestamp"))
    low, high = landed.agg(F.min(seconds), F.max(seconds)).first()
    step = (high - low) // parts + 1
    for i in range(parts):
        chunk = landed.where((seconds >= low + i * step) & (seconds < low + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    # Copies of already-landed rows arriving in a later file.
    landed.where(F.col("kafka_offset") % 7 == 0).coalesce(1).write.parquet(os.path.join(folder, f"part{parts}"))
    return landed


def stream_of(spark, folder):
    return read_landed_stream(spark, os.path.join(folder, "part*"), max_files_per_trigger=1, single_dataset=False)


@pytest.fixture(scope="module")
def payment_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("payments-landed"))
    split_landed(spark, "paiement_messages", folder)
    return folder


def test_payment_ingest_equals_batch_and_survives_restart(spark, payment_folder, tmp_path):
    stored_path = os.path.join(TABLES, "paiements.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    handler = run_payment_ingest(stream_of(spark, payment_folder), out, ckpt, stored_payments_path=stored_path)
    first = rows_of(handler.payments.read(spark).drop("batch_id"))
    landed = read_table(spark, TABLES, "paiement_messages")
    want = rows_of(ingest.ingest_payments(landed, read_table(spark, TABLES, "paiements")))
    assert_same_rows(first, want, ordered=False)
    # Four files of new messages make four batches; the fifth holds only landing copies and adds nothing.
    assert handler.payments.read(spark).select("batch_id").distinct().count() == 4

    judged = messages.judge_payment_messages(landed)
    assert_same_rows(
        rows_of(handler.anomalies.read(spark).drop("batch_id", "resolu")),
        rows_of(rules.detect_message_anomalies(judged).drop("kafka_partition", "kafka_offset").select(
            "transaction_id", "type_anomalie", "description", "montant", "methode_paiement", "pays", "timestamp_detection", "severite"
        )),
        ordered=False,
    )
    assert handler.rejects.read(spark).count() == judged.where("not is_valid").count()
    assert handler.last_batch_metrics["batch_id"] == 4 and handler.last_batch_metrics["messages"] == 0
    assert handler.messages.read(spark).count() == handler.anomalies.read(spark).count()

    again = run_payment_ingest(stream_of(spark, payment_folder), out, ckpt, stored_payments_path=stored_path)
    assert_same_rows(rows_of(again.payments.read(spark).drop("batch_id")), first, ordered=False)


def test_files_in_reverse_arrival_order_give_the_batch_result(spark, tmp_path):
    odd, folder = os.path.join(data_dir(), "odd"), str(tmp_path / "landed")
    landed = read_table(spark, odd, "paiement_messages")
    rank = F.percent_rank().over(Window.orderBy("kafka_ts"))
    parts = landed.withColumn("part", F.floor(rank * 2.999)).persist()
    for k in (2, 1, 0):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part{2 - k}"))
        time.sleep(0.01)
    summaries = {"totals": monitors.daily_totals, "windows": monitors.windowed_volume, "pieces": bursts.hourly_pieces}
    stored = os.path.join(odd, "paiements.parquet")
    handler = run_payment_ingest(stream_of(spark, folder), str(tmp_path / "out"), str(tmp_path / "ckpt"), stored, summaries=summaries)
    assert handler.withdrawn.read(spark).count() > 0
    want = ingest.ingest_payments(landed, read_table(spark, odd, "paiements")).persist()
    now = {name: output.read(spark) for name, output in handler.summary_outputs.items()}
    for got, expected in (
        (handler.current_payments(spark), want),
        (monitors.sum_of_batches(now["totals"], ["date"]), monitors.daily_totals(want)),
        (monitors.sum_of_batches(now["windows"], ["window_start", "methode_paiement"]), monitors.windowed_volume(want)),
        (bursts.join_pieces(bursts.corrected_pieces(now["pieces"], handler.current_payments(spark))), bursts.join_pieces(bursts.hourly_pieces(want))),
    ):
        assert_same_rows(rows_of(got), rows_of(expected), ordered=False)


def test_alerts_count_each_message_once(spark, tmp_path):
    # Payments made up for the test: nine ordinary ones and one or two above the threshold an hour.
    def message(offset, hour, amount):
        value = f'{{"transaction_id": "t{offset}", "montant": {amount}, "pays": "SN", "statut": "SUCCESS"}}'
        return 0, offset, dt.datetime(2024, 1, 1, hour, 59, 59), None, value

    rows = [message(k, 1, 600000 if k == 0 else 5) for k in range(10)] + [message(20 + k, 2, 600000 if k < 2 else 5) for k in range(11)]
    rows += [(0, 50, dt.datetime(2024, 1, 1, 2), None, "no payment"), (0, 51, dt.datetime(2024, 1, 1, 2), None, '{"montant": 1}')]
    landed = spark.createDataFrame(rows, schemas.LANDED_MESSAGES)
    for k, part in enumerate((landed.where("kafka_offset % 2 = 0"), landed, landed.where("kafka_offset < 5"))):
        part.coalesce(1).write.parquet(str(tmp_path / "landed" / f"part{k}"))
    rates = _current(spark, monitors.hourly_anomaly_rates(stream_of(spark, str(tmp_path / "landed"))), tmp_path, ["hour_start"])
    assert sorted(tuple(r) for r in rates.collect()) == [(dt.datetime(2024, 1, 1, 1), 10, 1), (dt.datetime(2024, 1, 1, 2), 11, 2)]
    assert [tuple(r) for r in monitors.anomaly_rate_alerts(rates).collect()] == [(dt.datetime(2024, 1, 1, 2), 11, 2, 2 / 11)]


def test_stored_keys_are_not_shuffled_for_a_batch(spark):
    stored, keys = read_table(spark, TABLES, "paiements"), spark.createDataFrame([("a",)], "transaction_id string")
    plan = ingest.restrict_to_keys(stored, keys, ["transaction_id"], keys.count())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rate_ingest_equals_batch(spark, tmp_path):
    folder = str(tmp_path / "landed")
    landed = split_landed(spark, "taux_messages", folder, parts=3)
    handler = run_rate_ingest(stream_of(spark, folder), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    want = messages.to_stored_rates(messages.judge_rate_messages(landed).where("is_valid"))
    assert_same_rows(rows_of(handler.rates.read(spark).drop("batch_id")), rows_of(want), ordered=False)


def _current(spark, aggregated, tmp_path, keys):
    _, sink = monitors.run_update_query(aggregated, str(tmp_path / "updates"), keys, str(tmp_path / "ckpt"))
    return sink.current(spark)


def test_first_arrival_dedup_equals_batch(spark, payment_folder, tmp_path):
    got = monitors.first_arrivals_result(_current(spark, monitors.first_arrivals(stream_of(spark, payment_folder)), tmp_path, ["transaction_id"]))
    landed = read_table(spark, TABLES, "paiement_messages")
    valid = messages.judge_payment_messages(landed).where("is_valid")
    first = valid.groupBy("transaction_id").agg(F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("f"))
    want = first.select("transaction_id", "f.kafka_partition", "f.kafka_offset", "f.kafka_ts")
    assert_same_rows(rows_of(got), rows_of(want), ordered=False)


def test_anomaly_counts_and_counters_equal_batch(spark, payment_folder, tmp_path):
    counts = _current(spark, monitors.anomaly_counts(stream_of(spark, payment_folder)), tmp_path / "a", ["type_anomalie", "severite"])
    landed = read_table(spark, TABLES, "paiement_messages")
    hits = rules.detect_message_anomalies(messages.decode_payment_fields(messages.distinct_messages(landed)))
    assert_same_rows(rows_of(counts), rows_of(reports.anomalies_by_type_severity(hits)), ordered=False)
    counters = _current(spark, monitors.payment_counters(stream_of(spark, payment_folder)), tmp_path / "c", ["_k"]).first()
    assert counters.payments_read == messages.distinct_messages(landed).count()
    assert counters.anomalies_raised == hits.count()


def test_live_totals_and_windows_equal_batch(spark, tmp_path):
    new = ingest.ingest_payments(read_table(spark, TABLES, "paiement_messages"), read_table(spark, TABLES, "paiements"))
    folder = str(tmp_path / "stored")
    new.withColumn("batch_id", F.lit(0).cast("bigint")).coalesce(2).write.parquet(folder)
    stream = spark.readStream.schema(STORED_PAYMENTS).option("maxFilesPerTrigger", 1).parquet(folder)
    totals = _current(spark, monitors.daily_totals(stream), tmp_path / "t", ["date"])
    assert_same_rows(rows_of(totals), rows_of(monitors.daily_totals(new)), ordered=False)
    windows = _current(spark, monitors.windowed_volume(stream), tmp_path / "w", ["window_start", "methode_paiement"])
    # Brute force: each payment at t belongs to the four quarter-hour-aligned windows starting in (t - 1h, t].
    starts = F.sequence(
        F.date_trunc("hour", F.col("timestamp_transaction") - F.expr("INTERVAL 45 MINUTES")),
        F.col("timestamp_transaction"),
        F.expr("INTERVAL 15 MINUTES"),
    )
    exploded = new.select("*", F.explode(starts).alias("s")).where(
        (F.col("s") <= F.col("timestamp_transaction"))
        & (F.col("s") > F.col("timestamp_transaction") - F.expr("INTERVAL 1 HOUR"))
        & (F.minute("s") % 15 == 0)
    )
    want = exploded.groupBy(F.col("s").cast("timestamp_ntz").alias("window_start"), "methode_paiement").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("montant").cast("decimal(25,2)").alias("montant_total")
    )
    assert_same_rows(rows_of(windows), rows_of(want), ordered=False)



def test_restored_files_with_old_times_are_read(spark, tmp_path):
    folder, out = str(tmp_path / "landed"), (str(tmp_path / "out"), str(tmp_path / "ckpt"))
    landed = read_table(spark, TABLES, "taux_messages")
    landed.where("kafka_offset % 2 = 0").coalesce(1).write.parquet(os.path.join(folder, "part0"))
    run_rate_ingest(stream_of(spark, folder), *out)
    landed.where("kafka_offset % 2 = 1").coalesce(1).write.parquet(os.path.join(folder, "part1"))
    ten_days_ago = time.time() - 10 * 86400
    for name in os.listdir(os.path.join(folder, "part1")):
        os.utime(os.path.join(folder, "part1", name), (ten_days_ago, ten_days_ago))
    handler = run_rate_ingest(stream_of(spark, folder), *out)
    assert handler.rates.read(spark).count() == messages.judge_rate_messages(landed).where("is_valid").count()


def test_replayed_batch_leaves_totals_alone(spark, tmp_path):
    landed = read_table(spark, TABLES, "paiement_messages")
    handler = PaymentIngest(str(tmp_path / "out"), summaries={"totals": monitors.daily_totals})
    handler.prepare(spark)
    seen = []
    for _ in range(2):
        handler(landed, 0)
        seen.append(rows_of(monitors.sum_of_batches(handler.summary_outputs["totals"].read(spark), ["date"])))
    assert_same_rows(*seen, ordered=False)
    assert_same_rows(seen[0], rows_of(monitors.daily_totals(handler.payments.read(spark))), ordered=False)


def test_state_goes_to_rocksdb_in_any_session(spark, tmp_path):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.streaming.stateStore.providerClass")
    stream = read_landed_stream(plain, os.path.join(TABLES, "taux_messages.parquet"))
    query, _ = monitors.run_update_query(monitors.rate_counters(stream), str(tmp_path / "u"), ["_k"], str(tmp_path / "c"))
    assert any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])


def test_messages_are_cached_only_for_comparison_with_earlier_batches(spark, work_dir):
    # The messages are made up for the test.
    seen = Output(f"{work_dir}/seen", SEEN)
    seen.create(spark)
    batch = spark.createDataFrame([(0, n, dt.datetime(2024, 3, 1), "k", "v") for n in (1, 1, 2)], schemas.LANDED_MESSAGES)
    first, unseen = _unseen(batch, seen, 0)
    assert not first.is_cached and unseen.count() == 2
    seen.write(unseen.where("kafka_offset = 1").select("kafka_partition", "kafka_offset"), 0)
    later, unseen = _unseen(batch, seen, 1)
    assert later.is_cached and [row.kafka_offset for row in unseen.collect()] == [2]
    later.unpersist()


def test_many_first_payments_meet_the_store_in_one_join(spark, work_dir, monkeypatch):
    """A first batch with many keys has no earlier arrivals to search and scans the stored payments once."""
    searched = []
    search = stream_ingest.restrict_to_keys
    monkeypatch.setattr(stream_ingest, "restrict_to_keys", lambda *given: searched.append(given) or search(*given))
    monkeypatch.setattr(stream_ingest, "BROADCAST_KEYS", 2, raising=False)

    # Messages made up for this test: T1 comes twice, T2 is stored already and one value isn't JSON.
    def message(offset, transaction, amount):
        value = {"transaction_id": transaction, "montant": amount, "devise": "XOF", "methode_paiement": "WAVE", "timestamp_transaction": "2024-05-01T10:00:00", "statut": "SUCCESS"}
        return (0, offset, dt.datetime(2024, 5, 1, 10, offset), transaction, json.dumps(value))

    rows = [message(1, "T1", 10.0), message(2, "T1", 20.0), message(3, "T2", 30.0), message(4, "T3", 40.0), (0, 5, dt.datetime(2024, 5, 1, 11), "T4", "{")]
    stored = spark.createDataFrame([("T2",)], "transaction_id string")
    stored = stored.select("transaction_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PAYMENTS if f.name != "transaction_id"])
    stored.write.parquet(f"{work_dir}/stored")
    handler = PaymentIngest(f"{work_dir}/out", f"{work_dir}/stored")
    handler.prepare(spark)
    handler(spark.createDataFrame(rows, schemas.LANDED_MESSAGES), 0)
    assert not searched
    # A later batch brings an earlier arrival of T3, which takes the stored one's place.
    handler(spark.createDataFrame([(1, 1, dt.datetime(2024, 5, 1, 9), "T3", message(0, "T3", 50.0)[-1])], schemas.LANDED_MESSAGES), 1)
    assert searched
    current = handler.current_payments(spark).select("transaction_id", F.col("montant").cast("int")).collect()
    assert sorted(map(tuple, current)) == [("T1", 10), ("T3", 50)]
