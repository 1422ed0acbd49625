"""Physical plans: no Python UDFs, pushed day filters, pruned scans, no shuffle in rule detection."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from teranga.operators import catalog
from teranga.plans import queries as q
from teranga.plans.registry import named_queries
from teranga.sources.tables import read_table

TABLES = os.path.join(data_dir(), "sf0.001")
BATCH_QUERIES = [n for n, fn in named_queries().items() if fn.__module__ == q.__name__]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udf(spark, name):
    text = plan(named_queries()[name](spark, TABLES))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_day_filter_reaches_the_scan(spark):
    text = plan(q.payment_snapshot(spark, TABLES))
    assert "PushedFilters: [IsNotNull(timestamp_transaction), GreaterThanOrEqual(timestamp_transaction" in text


def test_scan_reads_only_used_columns(spark):
    text = plan(q.daily_trend(spark, TABLES))
    assert "ReadSchema: struct<montant:decimal(15,2),timestamp_transaction:timestamp_ntz,statut:string>" in text


def test_rule_detection_does_not_shuffle(spark):
    text = plan(q.detect_anomalies(spark, TABLES))
    assert "Exchange" not in text


def test_top_k_does_not_sort_everything(spark):
    text = plan(q.recent_payments(spark, TABLES))
    assert "TakeOrderedAndProject" in text


def test_night_rates_are_broadcast(spark):
    products, lines, rates = (read_table(spark, TABLES, name) for name in ("produits", "catalogue_lignes", "taux_change"))
    text = plan(catalog.upsert_products(products, lines, rates))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_recent_active_anomalies_are_limited_before_the_join(spark):
    text = plan(q.recent_active_anomalies(spark, TABLES))
    assert "TakeOrderedAndProject" in text.split("Join", 1)[1]


def test_seen_log_read_is_limited_to_batch_offsets(spark, work_dir):
    from teranga.streaming.ingest import SEEN, Output, _offset_ranges

    seen = Output(os.path.join(work_dir, "seen"), SEEN)
    seen.write(spark.createDataFrame([(0, i, 0) for i in range(100)], "kafka_partition int, kafka_offset bigint, batch_id bigint").drop("batch_id"), 0)
    batch = spark.createDataFrame([(0, 150), (0, 160), (1, 7)], "kafka_partition int, kafka_offset bigint")
    in_ranges = _offset_ranges(batch)
    text = plan(seen.before(spark, 1).where(in_ranges))
    assert "PushedFilters" in text and "kafka_offset" in text.split("PushedFilters", 1)[1].split("]", 1)[0]


def test_stream_monitors_run_no_python(spark):
    from teranga.sources.streams import read_landed_stream
    from teranga.sources.tables import table_path
    from teranga.streaming import monitors

    stream = read_landed_stream(spark, table_path(TABLES, "paiement_messages"))
    for aggregated in (
        monitors.first_arrivals(stream),
        monitors.anomaly_counts(stream),
        monitors.payment_counters(stream),
    ):
        text = aggregated._jdf.queryExecution().analyzed().toString()
        assert "PythonUDF" not in text and "pythonUDF" not in text
