"""Batch jobs with side outputs: the nightly catalogue batch, dated lake exports and the bulk load.

Each job writes to folders it is given, returns the DataFrame its callers
check, and never writes over a table it reads: merged tables go to new
locations.  Dated exports replace only the days they write (see
:mod:`teranga.sinks.writers`).
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teranga.operators import catalog, erasure, reports, stats
from teranga.operators.ingest import load_blockers
from teranga.operators.messages import judge_payment_messages, judge_rate_messages, to_stored_payments, to_stored_rates
from teranga.operators.price_history import price_history
from teranga.sinks.writers import erase_from_dated, write_dated, write_dated_partitions, write_table
from teranga.sources.tables import read_dated_catalogs


@dataclass
class NightlyOutputs:
    products: str
    stats: str
    quarantine: str
    export_root: str


def _write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what an earlier run left there, but never a table that ``df`` reads."""
    folder = path.rstrip("/") + "/"
    if any(urlparse(file).path.startswith(urlparse(folder).path) for file in df.inputFiles()):
        raise ValueError(f"{path} is read by this job; name another output folder")
    write_table(df, path, mode="overwrite")


def nightly_catalog_batch(
    spark: SparkSession,
    lines: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    payments: DataFrame,
    anomalies: DataFrame,
    stored_stats: DataFrame,
    day: str,
    now: str,
    outputs: NightlyOutputs,
) -> DataFrame:
    """One night: validate and price the night's catalogue file, merge products and the day's statistics, export both.

    Bad lines go to ``outputs.quarantine`` with their reasons.  The merged
    products and statistics are written to new locations, and read back from
    there, which also cuts the plan's lineage; a rerun replaces them.  Exports go to
    ``batch/catalogue/`` (CSV with header) and ``batch/stats/`` (JSON lines,
    no line when the day has no statistics row) under the day's dated folder.
    Returns the merged products table.
    """
    merged, priced, rejected = catalog.merge_night(products, lines, rates, day, now)
    write_table(rejected, outputs.quarantine, mode="overwrite")
    _write_new(merged, outputs.products)
    day_rows = stats.daily_stats(payments, anomalies, rates, stats.day_range(spark, day, day), day, day)
    merged_stats = stats.upsert_daily_stats(stored_stats, day_rows, now)
    _write_new(merged_stats, outputs.stats)
    written_stats = spark.read.parquet(outputs.stats)
    write_dated(priced.orderBy("ligne"), outputs.export_root, "batch/catalogue", day, "csv")
    write_dated(reports.stats_for_day(written_stats, day), outputs.export_root, "batch/stats", day, "json")
    return spark.read.parquet(outputs.products)


def daily_lake_export(spark: SparkSession, payments: DataFrame, anomalies: DataFrame, stored_stats: DataFrame, day: str, root: str) -> DataFrame:
    """Export one day to the lake: payment snapshot, anomaly report and statistics row.

    ``paiements/`` gets the snapshot as CSV (oldest first), ``anomalies/``
    the report summary (``summary/``) and its detail rows (``details/``, as
    part files rather than one array), also for a day without anomalies, and
    ``stats/`` the statistics row as JSON with NULL fields kept, skipped when
    the day has none.  Each goes to its own dated folder, so a rerun replaces
    that day only.  Returns the payment snapshot.
    """
    snapshot = reports.payment_snapshot(payments, day)
    write_dated(snapshot, root, "paiements", day, "csv")
    write_dated(reports.anomaly_report(anomalies, day, details=False).drop("anomalies"), root, "anomalies/summary", day, "json")
    write_dated(reports.anomaly_details(anomalies, day), root, "anomalies/details", day, "json")
    day_stats = reports.stats_for_day(stored_stats, day)
    if not day_stats.isEmpty():
        write_dated(day_stats, root, "stats", day, "json")
    return snapshot


def dated_export_backfill(spark: SparkSession, payments: DataFrame, root: str) -> DataFrame:
    """Write the payment snapshot of every event date into its dated folder in one job.

    Returns one row per date written with its number of rows.  Dates without
    payments get no folder, and folders of dates not written are left alone.
    """
    snapshot = reports.snapshot_columns(payments).withColumn("_date", F.to_date("timestamp_transaction"))
    write_dated_partitions(snapshot, "_date", root, "paiements", "csv", order=["timestamp_transaction", "transaction_id"])
    return snapshot.groupBy(F.col("_date").alias("date")).agg(F.count(F.lit(1)).alias("n_rows")).orderBy("date")


def history_bulk_load(spark: SparkSession, payment_messages: DataFrame, rate_messages: DataFrame, stored_payments: DataFrame, payment_store: str, rate_store: str, work_dir: str, load_id: str = "history") -> DataFrame:
    """Bulk-load past payments and rates from landed messages, without running any anomaly rule.

    The candidates are the valid distinct payment messages.  Keys are checked
    before anything is written: any transaction id found in two candidates, or
    already stored, blocks the whole load, and the blockers are returned.
    With no blocker, all candidate payments are added to ``payment_store``
    (as the payment stream stores them) and the valid rates to
    ``rate_store``, and the result is empty.  Both go to the folder of this
    ``load_id``, so a load that failed half-way can be run again; its own
    payments don't block it.
    """
    if "load_id" in stored_payments.columns:
        stored_payments = stored_payments.where(~F.col("load_id").eqNullSafe(load_id))
    candidates = judge_payment_messages(payment_messages).where("is_valid")
    blockers_path = f"{work_dir.rstrip('/')}/blockers"
    write_table(load_blockers(candidates, stored_payments), blockers_path, mode="overwrite")
    blockers = spark.read.parquet(blockers_path)
    if blockers.isEmpty():
        to_stored_payments(candidates).write.mode("overwrite").parquet(f"{payment_store}/load_id={load_id}")
        to_stored_rates(judge_rate_messages(rate_messages).where("is_valid")).write.mode("overwrite").parquet(f"{rate_store}/load_id={load_id}")
    return blockers


def catalog_price_history(spark: SparkSession, files: str, quarantine: str, days: list[str] | None = None) -> DataFrame:
    """Price history of all products from the catalogue files in dated folders under ``files``.

    Lines that can't be stored go to ``quarantine`` with their reasons, those with too many or too few cells as
    ``wrong_cells``. Missing files are an error (see ``read_dated_catalogs``).
    """
    lines = read_dated_catalogs(spark, files, days)
    judged = catalog.validate_catalog_lines(lines.where("not wrong_cells"))
    broken = lines.where("wrong_cells").select("ligne", "jour_fichier", "produit_id", F.lit(False).alias("is_valid"), F.array(F.lit("wrong_cells")).alias("reasons"))
    write_table(judged.where("not is_valid").unionByName(broken, allowMissingColumns=True), quarantine, mode="overwrite")
    return price_history(judged.where("is_valid"))


def erase_person(
    payments: DataFrame,
    anomalies: DataFrame,
    cases: DataFrame,
    landed: DataFrame,
    person: erasure.Person,
    out: str,
    rejects: DataFrame | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Erase one person's data from payments, anomalies, fraud cases and landed messages, rejected ones and exports.

    The four cleaned tables are written under ``out`` as ``paiements.parquet`` and so on, and cleaned ``rejects`` as
    ``rejects.parquet``; a rerun replaces them. The dated exports ``paiements`` and ``anomalies/details`` under
    ``exports`` are changed in place, on the days that hold the person's transactions. The old tables, and
    ``out/work`` with what the job noted in between, are the caller's to delete.

    Returns for each table the rows erased and kept.
    """
    spark = payments.sparkSession
    paid = erasure.mark_payments(payments, person)
    # Kept as files, since several steps below need the marks and decoding is the costliest part.
    _write_new(erasure.mark_messages(landed, person), f"{out}/work/messages")
    messages = spark.read.parquet(f"{out}/work/messages")
    _write_new(erasure.transactions_of(paid, messages), f"{out}/work/transactions")
    transactions = spark.read.parquet(f"{out}/work/transactions")
    counts = []
    for name, rows in {"paiements": paid, "anomalies": anomalies, "verdicts_fraude": cases, "paiement_messages": messages}.items():
        kept = erasure.without_person(rows, transactions)
        path = f"{out}/{name}.parquet"
        _write_new(kept.drop("transaction_id") if name == "paiement_messages" else kept, path)
        n_kept = spark.read.parquet(path).count()
        before = landed if name == "paiement_messages" else rows
        counts.append((name, before.count() - n_kept, n_kept))
    if rejects is not None:
        # Rejected messages are stored without their key, so they are found by their place in the topic as well.
        place = ["kafka_partition", "kafka_offset"]
        gone = landed.select(place).join(spark.read.parquet(f"{out}/paiement_messages.parquet"), place, "left_anti").distinct()
        marked = erasure.mark_messages(rejects.withColumn("msg_key", F.lit(None).cast("string")), person)
        own = marked.where(F.col("own")).select(place).unionByName(marked.join(transactions, "transaction_id", "left_semi").select(place))
        _write_new(rejects.join(gone.unionByName(own).distinct(), place, "left_anti").select(rejects.columns), f"{out}/rejects.parquet")
    if exports is not None:
        snapshot, details = reports.snapshot_columns(payments).schema, reports.detail_columns(anomalies).schema
        erase_from_dated(transactions, snapshot, exports, "paiements", "csv", ["timestamp_transaction", "transaction_id"], f"{out}/work/paiements")
        newest = [F.desc_nulls_first("timestamp_detection"), "transaction_id", "type_anomalie"]
        erase_from_dated(transactions, details, exports, "anomalies/details", "json", newest, f"{out}/work/details")
    return spark.createDataFrame(counts, "dataset string, n_erased bigint, n_kept bigint")


# DuckDB SQL stating the rows written per event date by the backfill.
DATED_EXPORT_BACKFILL_SQL = """
SELECT CAST(timestamp_transaction AS DATE) AS date, COUNT(*) AS n_rows FROM paiements GROUP BY 1 ORDER BY 1
"""
