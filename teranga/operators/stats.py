"""Daily statistics: computation, merge into the stored table, and drift checks.

Each source table is aggregated by calendar date on its own (partial and
final hash aggregates, so a busy day is combined map-side) before the
per-day results are joined to the requested days.  The joins therefore only
see one row per day and side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import conditional_count, exact_mean
from teranga.operators.reports import ORANGE_MONEY, WAVE

# The seven measures of a statistics row, as named in the stored table.
MEASURES = (
    "total_transactions",
    "montant_total_xof",
    "montant_moyen_xof",
    "nb_paiements_wave",
    "nb_paiements_orange",
    "nb_anomalies",
    "taux_change_moyen",
)


def day_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, column ``date_stats``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_stats")
    )


def _in_range(ts: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    return cond


def daily_stats(
    payments: DataFrame,
    anomalies: DataFrame,
    rates: DataFrame,
    days: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """One statistics row per date in ``days`` (column ``date_stats``), empty days included.

    Over the payments of the date, all statuses: count, total and mean
    rounded half away from zero to 2 places (all 0 for an empty day), and the
    exact-text WAVE and ORANGE_MONEY counts (NULL for an empty day).  Then the
    day's anomaly rows (0 if none) and its mean rate over every pair, rounded
    half away from zero to 6 places (NULL if none).  ``start``/``end`` bound
    the scans when the days are known to lie in that range.
    """
    ts_p, ts_a, ts_r = F.col("timestamp_transaction"), F.col("timestamp_detection"), F.col("timestamp_collecte")
    pay = (
        payments.where(_in_range(ts_p, start, end))
        .groupBy(F.to_date(ts_p).alias("date_stats"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("montant").alias("_total"),
            conditional_count(F.col("methode_paiement") == WAVE).alias("nb_paiements_wave"),
            conditional_count(F.col("methode_paiement") == ORANGE_MONEY).alias("nb_paiements_orange"),
        )
    )
    hits = (
        anomalies.where(_in_range(ts_a, start, end))
        .groupBy(F.to_date(ts_a).alias("date_stats"))
        .agg(F.count(F.lit(1)).alias("_hits"))
    )
    rate = (
        rates.where(_in_range(ts_r, start, end))
        .groupBy(F.to_date(ts_r).alias("date_stats"))
        .agg(F.sum("taux").alias("_rate_total"), F.count(F.lit(1)).alias("_rate_n"))
    )
    joined = days.select("date_stats").distinct().join(pay, "date_stats", "left").join(hits, "date_stats", "left").join(rate, "date_stats", "left")
    return joined.select(
        "date_stats",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(schemas.MONEY_TOTAL).alias("montant_total_xof"),
        F.coalesce(F.round(exact_mean(F.col("_total"), F.col("_n")), 2), F.lit(0)).cast(schemas.MONEY).alias("montant_moyen_xof"),
        "nb_paiements_wave",
        "nb_paiements_orange",
        F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint").alias("nb_anomalies"),
        F.round(exact_mean(F.col("_rate_total"), F.col("_rate_n")), 6).cast(schemas.RATE).alias("taux_change_moyen"),
    )


# The statistics of the dates listed by the subquery {days} (one column, date_stats).
DAILY_STATS_OF_DAYS_SQL = """
WITH days AS (SELECT DISTINCT date_stats FROM ({days})),
p AS (SELECT CAST(timestamp_transaction AS DATE) AS date_stats, COUNT(*) AS n, SUM(montant) AS s,
             CAST(SUM(montant) * 100 AS HUGEINT) AS c,
             SUM(CASE WHEN methode_paiement = 'WAVE' THEN 1 ELSE 0 END) AS w,
             SUM(CASE WHEN methode_paiement = 'ORANGE_MONEY' THEN 1 ELSE 0 END) AS o
      FROM paiements GROUP BY 1),
a AS (SELECT CAST(timestamp_detection AS DATE) AS date_stats, COUNT(*) AS h FROM anomalies GROUP BY 1),
r AS (SELECT CAST(timestamp_collecte AS DATE) AS date_stats, CAST(SUM(taux) * 1000000 AS HUGEINT) AS rs, COUNT(*) AS rn
      FROM taux_change GROUP BY 1)
SELECT d.date_stats,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS total_transactions,
       CAST(COALESCE(p.s, 0) AS DECIMAL(25,2)) AS montant_total_xof,
       CAST(COALESCE(CAST(sign(p.c) * ((2 * abs(p.c) + p.n) // (2 * p.n)) AS DECIMAL(18,0)) * 0.01, 0) AS DECIMAL(15,2))
         AS montant_moyen_xof,
       CAST(p.w AS BIGINT) AS nb_paiements_wave, CAST(p.o AS BIGINT) AS nb_paiements_orange,
       CAST(COALESCE(a.h, 0) AS BIGINT) AS nb_anomalies,
       CAST(CAST(sign(r.rs) * ((2 * abs(r.rs) + r.rn) // (2 * r.rn)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(10,6))
         AS taux_change_moyen
FROM days d LEFT JOIN p USING (date_stats) LEFT JOIN a USING (date_stats) LEFT JOIN r USING (date_stats)
"""

DATE_RANGE_SQL = "SELECT CAST(d AS DATE) AS date_stats FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"

DAILY_STATS_SQL = DAILY_STATS_OF_DAYS_SQL.replace("{days}", DATE_RANGE_SQL)


def upsert_daily_stats(stored: DataFrame, incoming: DataFrame, now: str) -> DataFrame:
    """Merge computed statistics into the stored table on ``date_stats``.

    An incoming date takes the incoming measures, NULLs included, and keeps
    the stored ``created_at`` when the date was stored, else ``now``.  Stored
    dates not incoming stay as stored.  Merging the same rows twice gives the
    same table.
    """
    s, n = stored.alias("s"), incoming.alias("n")
    merged = s.join(n, F.col("s.date_stats") == F.col("n.date_stats"), "full_outer")
    is_incoming = F.col("n.date_stats").isNotNull()
    target = {f.name: f.dataType for f in schemas.COMPUTED_DAILY_STATS.fields}
    return merged.select(
        F.coalesce(F.col("n.date_stats"), F.col("s.date_stats")).alias("date_stats"),
        *[
            F.when(is_incoming, F.col(f"n.{m}")).otherwise(F.col(f"s.{m}")).cast(target[m]).alias(m)
            for m in MEASURES
        ],
        F.when(F.col("s.date_stats").isNotNull(), F.col("s.created_at"))
        .otherwise(F.lit(now).cast("timestamp_ntz"))
        .alias("created_at"),
    )


def stats_drift(stored: DataFrame, payments: DataFrame, anomalies: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored statistics rows that no longer match a recomputation of their date.

    ``differing`` lists (sorted) the measures that differ; two NULLs are
    equal, a NULL and a value differ, and numbers compare by value.
    """
    days = stored.select("date_stats")
    # One row of bounds lets the three scans skip data outside the stored dates.
    first, last = stored.agg(F.min("date_stats"), F.max("date_stats")).first()
    span = (first.isoformat(), last.isoformat()) if first is not None else (None, None)
    computed = daily_stats(payments, anomalies, rates, days, *span)
    s, c = stored.alias("s"), computed.alias("c")
    joined = s.join(c, "date_stats", "inner")
    differs = [F.when(~F.col(f"s.{m}").eqNullSafe(F.col(f"c.{m}")), F.lit(m)) for m in sorted(MEASURES)]
    drift = joined.select(
        "date_stats",
        F.array_compact(F.array(*differs)).alias("differing"),
        F.col("s.total_transactions").cast("bigint").alias("stored_total_transactions"),
        F.col("c.total_transactions").cast("bigint").alias("computed_total_transactions"),
        F.col("s.montant_total_xof").cast(schemas.MONEY_TOTAL).alias("stored_montant_total_xof"),
        F.col("c.montant_total_xof").cast(schemas.MONEY_TOTAL).alias("computed_montant_total_xof"),
    )
    return drift.where(F.size("differing") > 0).orderBy("date_stats")


UPSERT_DAILY_STATS_SQL = "WITH incoming AS (" + DAILY_STATS_SQL + """)
SELECT coalesce(n.date_stats, s.date_stats) AS date_stats,
       CASE WHEN n.date_stats IS NOT NULL THEN n.total_transactions ELSE CAST(s.total_transactions AS BIGINT) END AS total_transactions,
       CASE WHEN n.date_stats IS NOT NULL THEN n.montant_total_xof ELSE CAST(s.montant_total_xof AS DECIMAL(25,2)) END AS montant_total_xof,
       CASE WHEN n.date_stats IS NOT NULL THEN n.montant_moyen_xof ELSE s.montant_moyen_xof END AS montant_moyen_xof,
       CASE WHEN n.date_stats IS NOT NULL THEN n.nb_paiements_wave ELSE CAST(s.nb_paiements_wave AS BIGINT) END AS nb_paiements_wave,
       CASE WHEN n.date_stats IS NOT NULL THEN n.nb_paiements_orange ELSE CAST(s.nb_paiements_orange AS BIGINT) END AS nb_paiements_orange,
       CASE WHEN n.date_stats IS NOT NULL THEN n.nb_anomalies ELSE CAST(s.nb_anomalies AS BIGINT) END AS nb_anomalies,
       CASE WHEN n.date_stats IS NOT NULL THEN n.taux_change_moyen ELSE s.taux_change_moyen END AS taux_change_moyen,
       CASE WHEN s.date_stats IS NOT NULL THEN s.created_at ELSE TIMESTAMP '{now}' END AS created_at
FROM stats_quotidiennes s FULL OUTER JOIN incoming n ON s.date_stats = n.date_stats
"""

STATS_DRIFT_SQL = "WITH c AS (" + DAILY_STATS_OF_DAYS_SQL.replace("{days}", "SELECT date_stats FROM stats_quotidiennes") + """),
j AS (SELECT s.date_stats,
        list_filter([
          CASE WHEN s.montant_moyen_xof IS DISTINCT FROM c.montant_moyen_xof THEN 'montant_moyen_xof' END,
          CASE WHEN s.montant_total_xof IS DISTINCT FROM c.montant_total_xof THEN 'montant_total_xof' END,
          CASE WHEN s.nb_anomalies IS DISTINCT FROM c.nb_anomalies THEN 'nb_anomalies' END,
          CASE WHEN s.nb_paiements_orange IS DISTINCT FROM c.nb_paiements_orange THEN 'nb_paiements_orange' END,
          CASE WHEN s.nb_paiements_wave IS DISTINCT FROM c.nb_paiements_wave THEN 'nb_paiements_wave' END,
          CASE WHEN s.taux_change_moyen IS DISTINCT FROM c.taux_change_moyen THEN 'taux_change_moyen' END,
          CASE WHEN s.total_transactions IS DISTINCT FROM c.total_transactions THEN 'total_transactions' END],
          lambda x: x IS NOT NULL) AS differing,
        CAST(s.total_transactions AS BIGINT) AS stored_total_transactions, c.total_transactions AS computed_total_transactions,
        CAST(s.montant_total_xof AS DECIMAL(25,2)) AS stored_montant_total_xof, c.montant_total_xof AS computed_montant_total_xof
      FROM stats_quotidiennes s JOIN c ON s.date_stats = c.date_stats)
SELECT * FROM j WHERE len(differing) > 0 ORDER BY date_stats
"""
