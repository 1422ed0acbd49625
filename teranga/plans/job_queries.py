"""Named job runs: each runs a batch job over the tables in a folder and returns its result.

Outputs go to a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``) unless ``work_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teranga.plans import jobs
from teranga.plans.queries import CATALOG_NIGHT, REPORT_DAY
from teranga.session import new_scratch_dir
from teranga.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def nightly_catalog_batch(spark: SparkSession, tables_dir: str, day: str = CATALOG_NIGHT, now: str | None = None, work_dir: str | None = None) -> DataFrame:
    """The products table after the night's catalogue batch (and its side outputs under ``work_dir``)."""
    work = work_dir or new_scratch_dir(spark, "nightly-batch")
    outputs = jobs.NightlyOutputs(
        products=f"{work}/produits", stats=f"{work}/stats_quotidiennes", quarantine=f"{work}/quarantine", export_root=f"{work}/lake"
    )
    return jobs.nightly_catalog_batch(
        spark,
        _t(spark, tables_dir, "catalogue_lignes"),
        _t(spark, tables_dir, "produits"),
        _t(spark, tables_dir, "taux_change"),
        _t(spark, tables_dir, "paiements"),
        _t(spark, tables_dir, "anomalies"),
        _t(spark, tables_dir, "stats_quotidiennes"),
        day,
        now or f"{day} 02:00:00",
        outputs,
    )


def daily_lake_export(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY, work_dir: str | None = None) -> DataFrame:
    """The day's payment snapshot, after exporting snapshot, anomaly report and stats under ``work_dir``."""
    work = work_dir or new_scratch_dir(spark, "lake-export")
    return jobs.daily_lake_export(
        spark,
        _t(spark, tables_dir, "paiements"),
        _t(spark, tables_dir, "anomalies"),
        _t(spark, tables_dir, "stats_quotidiennes"),
        day,
        f"{work}/lake",
    )


def dated_export_backfill(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows written per event date when backfilling every day's payment snapshot."""
    work = work_dir or new_scratch_dir(spark, "backfill")
    return jobs.dated_export_backfill(spark, _t(spark, tables_dir, "paiements"), f"{work}/lake")


def history_bulk_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Transaction ids that block a bulk load of the landed messages.

    The stored payments are read in place for the key check; when nothing
    blocks, the loaded rows are appended to new folders under ``work_dir``
    (``paiements_loaded``, ``taux_change_loaded``) rather than to the input
    tables, so no table is copied.
    """
    work = work_dir or new_scratch_dir(spark, "bulk-load")
    return jobs.history_bulk_load(
        spark,
        _t(spark, tables_dir, "paiement_messages"),
        _t(spark, tables_dir, "taux_messages"),
        _t(spark, tables_dir, "paiements"),
        f"{work}/paiements_loaded",
        f"{work}/taux_change_loaded",
        work,
    )
