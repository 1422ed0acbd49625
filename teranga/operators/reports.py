"""Reporting queries over the stored tables.

Each function maps stored tables to one report.  Aggregations run as partial
(map-side) plus final hash aggregates; top-k reports plan as
``TakeOrderedAndProject`` with no full sort; day filters are written as
timestamp ranges so they reach the Parquet scan.

Status and method filters compare exact text: 'success', ' ORANGE_MONEY' or
'Wave' are values of their own.  Descending time orders put NULLs first.

Next to each report sits DuckDB SQL stating the same result over tables
registered as views under their stored names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import conditional_count, counts_to_map, double_mean, exact_mean, on_day

SUCCESS = "SUCCESS"
FAILED = "FAILED"
WAVE = "WAVE"
ORANGE_MONEY = "ORANGE_MONEY"

# Severities of the anomaly type-by-severity matrix, in column order.
PIVOT_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")


def successful_payments(payments: DataFrame) -> DataFrame:
    """Stored payments whose status is exactly SUCCESS."""
    return payments.where(F.col("statut") == SUCCESS)


SUCCESSFUL_PAYMENTS_SQL = "SELECT * FROM paiements WHERE statut = 'SUCCESS'"


def daily_by_method(payments: DataFrame) -> DataFrame:
    """Successful payments per event date and exact method: count, total and unrounded mean."""
    grouped = (
        successful_payments(payments)
        .groupBy(F.to_date("timestamp_transaction").alias("date"), "methode_paiement")
        .agg(F.count(F.lit(1)).alias("nb_transactions"), F.sum("montant").alias("montant_total"))
    )
    return grouped.select(
        "date",
        "methode_paiement",
        "nb_transactions",
        F.col("montant_total").cast(schemas.MONEY_TOTAL).alias("montant_total"),
        double_mean(F.col("montant_total"), F.col("nb_transactions")).alias("montant_moyen"),
    ).orderBy(F.desc("date"), "methode_paiement")


DAILY_BY_METHOD_SQL = """
SELECT CAST(timestamp_transaction AS DATE) AS date, methode_paiement,
       COUNT(*) AS nb_transactions,
       CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total,
       CAST(SUM(montant) AS DOUBLE) / COUNT(*) AS montant_moyen
FROM paiements WHERE statut = 'SUCCESS'
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


def day_kpis(payments: DataFrame, day: str) -> DataFrame:
    """One row of headline figures for ``day``, all statuses.

    Count, total and unrounded mean are 0 for an empty day; the success and
    failure counts are NULL then, as a ``SUM(CASE ...)`` gives.
    """
    agg = payments.where(on_day(F.col("timestamp_transaction"), day)).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("montant").alias("_total"),
        conditional_count(F.col("statut") == SUCCESS).alias("nb_success"),
        conditional_count(F.col("statut") == FAILED).alias("nb_echecs"),
    )
    return agg.select(
        "total_transactions",
        F.coalesce(F.col("_total"), F.lit(0)).cast(schemas.MONEY_TOTAL).alias("montant_total_xof"),
        F.coalesce(double_mean(F.col("_total"), F.col("total_transactions")), F.lit(0.0)).alias("montant_moyen_xof"),
        "nb_success",
        "nb_echecs",
    )


DAY_KPIS_SQL = """
SELECT COUNT(*) AS total_transactions,
       CAST(COALESCE(SUM(montant), 0) AS DECIMAL(25,2)) AS montant_total_xof,
       COALESCE(CAST(SUM(montant) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS montant_moyen_xof,
       CAST(SUM(CASE WHEN statut = 'SUCCESS' THEN 1 ELSE 0 END) AS BIGINT) AS nb_success,
       CAST(SUM(CASE WHEN statut = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS nb_echecs
FROM paiements WHERE CAST(timestamp_transaction AS DATE) = DATE '{day}'
"""


def day_anomaly_count(anomalies: DataFrame, day: str) -> DataFrame:
    """Number of anomaly rows detected on ``day`` (hits, not distinct payments)."""
    return anomalies.where(on_day(F.col("timestamp_detection"), day)).agg(F.count(F.lit(1)).alias("nb_anomalies"))


DAY_ANOMALY_COUNT_SQL = """
SELECT COUNT(*) AS nb_anomalies FROM anomalies WHERE CAST(timestamp_detection AS DATE) = DATE '{day}'
"""


def global_stats(payments: DataFrame) -> DataFrame:
    """All-time totals over every stored payment: count, sum, mean (2 places) and four exact-text counts."""
    agg = payments.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("montant").alias("_total"),
        conditional_count(F.col("statut") == SUCCESS).alias("nb_success"),
        conditional_count(F.col("statut") == FAILED).alias("nb_echecs"),
        conditional_count(F.col("methode_paiement") == WAVE).alias("nb_wave"),
        conditional_count(F.col("methode_paiement") == ORANGE_MONEY).alias("nb_orange"),
    )
    return agg.select(
        "total_transactions",
        F.col("_total").cast(schemas.MONEY_TOTAL).alias("montant_total_xof"),
        F.round(exact_mean(F.col("_total"), F.col("total_transactions")), 2)
        .cast(schemas.MONEY)
        .alias("montant_moyen_xof"),
        "nb_success",
        "nb_echecs",
        "nb_wave",
        "nb_orange",
    )


# Means rounded half away from zero are computed on integer cents so that
# the SQL states an exact result.
GLOBAL_STATS_SQL = """
WITH t AS (
  SELECT COUNT(*) AS n, SUM(montant) AS s, CAST(SUM(montant) * 100 AS HUGEINT) AS c,
         SUM(CASE WHEN statut = 'SUCCESS' THEN 1 ELSE 0 END) AS nb_success,
         SUM(CASE WHEN statut = 'FAILED' THEN 1 ELSE 0 END) AS nb_echecs,
         SUM(CASE WHEN methode_paiement = 'WAVE' THEN 1 ELSE 0 END) AS nb_wave,
         SUM(CASE WHEN methode_paiement = 'ORANGE_MONEY' THEN 1 ELSE 0 END) AS nb_orange
  FROM paiements)
SELECT n AS total_transactions, CAST(s AS DECIMAL(25,2)) AS montant_total_xof,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
       END AS montant_moyen_xof,
       CAST(nb_success AS BIGINT) AS nb_success, CAST(nb_echecs AS BIGINT) AS nb_echecs,
       CAST(nb_wave AS BIGINT) AS nb_wave, CAST(nb_orange AS BIGINT) AS nb_orange
FROM t
"""


def method_breakdown(payments: DataFrame) -> DataFrame:
    """Successful payments per exact method: count and total, largest count first."""
    grouped = (
        successful_payments(payments)
        .groupBy("methode_paiement")
        .agg(F.count(F.lit(1)).alias("nb_transactions"), F.sum("montant").cast(schemas.MONEY_TOTAL).alias("montant_total"))
    )
    return grouped.orderBy(F.desc("nb_transactions"), "methode_paiement")


METHOD_BREAKDOWN_SQL = """
SELECT methode_paiement, COUNT(*) AS nb_transactions, CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total
FROM paiements WHERE statut = 'SUCCESS' GROUP BY 1 ORDER BY 2 DESC, 1
"""


def method_share(payments: DataFrame) -> DataFrame:
    """Each method's percentage of successful transactions, rounded half to even to 1 place.

    The total comes from a window over the grouped rows, one per method, so
    no raw payment leaves its partition for it.
    """
    counts = successful_payments(payments).groupBy("methode_paiement").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    share = F.rint(F.lit(100.0) * F.col("n") / total * F.lit(10.0)) / F.lit(10.0)
    return counts.select("methode_paiement", share.alias("share_pct")).orderBy(F.desc("share_pct"), "methode_paiement")


METHOD_SHARE_SQL = """
WITH c AS (SELECT methode_paiement, COUNT(*) AS n FROM paiements WHERE statut = 'SUCCESS' GROUP BY 1)
SELECT methode_paiement, round_even(100.0 * n / SUM(n) OVER (), 1) AS share_pct FROM c ORDER BY 2 DESC, 1
"""


def anomalies_by_type_severity(anomalies: DataFrame) -> DataFrame:
    """Stored anomaly rows counted by exact (type, severity); a NULL severity is its own group."""
    return (
        anomalies.groupBy("type_anomalie", "severite")
        .agg(F.count(F.lit(1)).alias("nb"))
        .orderBy(F.desc("nb"), "type_anomalie", "severite")
    )


ANOMALIES_BY_TYPE_SEVERITY_SQL = """
SELECT type_anomalie, severite, COUNT(*) AS nb FROM anomalies GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""


def anomaly_pivot(anomalies: DataFrame, severities=PIVOT_SEVERITIES) -> DataFrame:
    """Type-by-severity matrix of anomaly counts, 0 for a missing pair.

    Only rows whose severity is one of ``severities`` count; types without
    such rows are absent.  Naming the pivot values avoids a job to find them.
    """
    severities = list(severities)
    pivoted = (
        anomalies.where(F.col("severite").isin(*severities))
        .groupBy("type_anomalie")
        .pivot("severite", severities)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "type_anomalie", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in severities]
    ).orderBy("type_anomalie")


ANOMALY_PIVOT_SQL = """
SELECT type_anomalie,
       CAST(COUNT(*) FILTER (WHERE severite = 'CRITICAL') AS BIGINT) AS "CRITICAL",
       CAST(COUNT(*) FILTER (WHERE severite = 'HIGH') AS BIGINT) AS "HIGH",
       CAST(COUNT(*) FILTER (WHERE severite = 'MEDIUM') AS BIGINT) AS "MEDIUM"
FROM anomalies WHERE severite IN ('CRITICAL', 'HIGH', 'MEDIUM') GROUP BY 1 ORDER BY 1
"""


def daily_trend(payments: DataFrame) -> DataFrame:
    """Successful payments per event date: count and total rounded half away from zero to units."""
    grouped = (
        successful_payments(payments)
        .groupBy(F.to_date("timestamp_transaction").alias("date"))
        .agg(F.count(F.lit(1)).alias("nb_transactions"), F.sum("montant").alias("_total"))
    )
    return grouped.select(
        "date", "nb_transactions", F.round("_total", 0).cast("decimal(25,0)").alias("montant_total")
    ).orderBy("date")


DAILY_TREND_SQL = """
SELECT CAST(timestamp_transaction AS DATE) AS date, COUNT(*) AS nb_transactions,
       CAST(round(SUM(montant), 0) AS DECIMAL(25,0)) AS montant_total
FROM paiements WHERE statut = 'SUCCESS' GROUP BY 1 ORDER BY 1
"""


def daily_mean_rate(rates: DataFrame) -> DataFrame:
    """Unrounded mean rate per collection date, every currency pair and repeated row included."""
    grouped = rates.groupBy(F.to_date("timestamp_collecte").alias("date")).agg(
        F.sum("taux").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select("date", double_mean(F.col("_total"), F.col("_n")).alias("taux_moyen")).orderBy(
        "date"
    )


DAILY_MEAN_RATE_SQL = """
SELECT CAST(timestamp_collecte AS DATE) AS date, CAST(SUM(taux) AS DOUBLE) / COUNT(*) AS taux_moyen
FROM taux_change GROUP BY 1 ORDER BY 1
"""


def last_daily_rates(rates: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest dates of :func:`daily_mean_rate`, oldest of them first."""
    return daily_mean_rate(rates).orderBy(F.desc("date")).limit(n).orderBy("date")


LAST_DAILY_RATES_SQL = """
SELECT * FROM (
  SELECT CAST(timestamp_collecte AS DATE) AS date, CAST(SUM(taux) AS DOUBLE) / COUNT(*) AS taux_moyen
  FROM taux_change GROUP BY 1 ORDER BY 1 DESC LIMIT {n}) ORDER BY date
"""

_DETAIL_COLUMNS = (
    "transaction_id",
    "type_anomalie",
    "description",
    "montant",
    "methode_paiement",
    "pays",
    "severite",
    "timestamp_detection",
)


def detail_columns(anomalies: DataFrame) -> DataFrame:
    """Anomalies without the resolved flag, as exported."""
    return anomalies.select(*_DETAIL_COLUMNS)


def anomaly_details(anomalies: DataFrame, day: str) -> DataFrame:
    """The anomalies detected on ``day``, resolved or not, newest first, without the resolved flag."""
    return detail_columns(anomalies.where(on_day(F.col("timestamp_detection"), day))).orderBy(
        F.desc_nulls_first("timestamp_detection"), "transaction_id", "type_anomalie"
    )


ANOMALY_DETAILS_SQL = """
SELECT transaction_id, type_anomalie, description, montant, methode_paiement, pays, severite, timestamp_detection
FROM anomalies WHERE CAST(timestamp_detection AS DATE) = DATE '{day}'
ORDER BY timestamp_detection DESC NULLS FIRST, transaction_id, type_anomalie
"""


def anomaly_report(anomalies: DataFrame, day: str, details: bool = True) -> DataFrame:
    """One row summarising the anomalies detected on ``day``, also for a day without any.

    ``total_anomalies`` counts the rows; ``par_type`` and ``par_severite`` map
    each non-NULL type and severity to its count; ``anomalies`` holds the
    day's rows as in :func:`anomaly_details`, newest first.

    Per-type and per-severity counts are grouped first, so the final
    single-row aggregation only sees a handful of rows, plus the day's detail
    rows when ``details`` is true.  The lake export writes the details as
    separate part files instead (see ``plans.jobs.daily_lake_export``).
    """
    on_the_day = anomalies.where(on_day(F.col("timestamp_detection"), day))
    detail_type = F.struct(*[F.col(c) for c in _DETAIL_COLUMNS])
    detail_fields = {f.name: f.dataType.simpleString() for f in schemas.ANOMALIES.fields}
    empty_detail = F.lit(None).cast("struct<" + ",".join(f"{c}:{detail_fields[c]}" for c in _DETAIL_COLUMNS) + ">")
    parts = [
        on_the_day.groupBy(F.col("type_anomalie").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("type").alias("kind"), "key", "n", F.lit(None).cast("bigint").alias("sort_ts"), empty_detail.alias("detail")),
        on_the_day.groupBy(F.col("severite").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("severity").alias("kind"), "key", "n", F.lit(None).cast("bigint").alias("sort_ts"), empty_detail.alias("detail")),
    ]
    if details:
        # Microseconds since 1970 without any time zone, negated for newest first.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        sort_ts = -F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp_detection"))
        parts.append(
            on_the_day.select(
                F.lit("detail").alias("kind"),
                F.lit(None).cast("string").alias("key"),
                F.lit(None).cast("bigint").alias("n"),
                sort_ts.alias("sort_ts"),
                detail_type.alias("detail"),
            )
        )
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True)
    for extra in parts[2:]:
        rows = rows.unionByName(extra, allowMissingColumns=True)
    kind = F.col("kind")
    ordered = F.sort_array(
        F.collect_list(
            F.when(
                kind == "detail",
                F.struct(
                    F.col("sort_ts").isNotNull().alias("has_ts"),
                    F.col("sort_ts"),
                    F.col("detail.transaction_id").alias("tid"),
                    F.col("detail.type_anomalie").alias("typ"),
                    F.col("detail").alias("detail"),
                ),
            )
        )
    )
    summary = rows.agg(
        F.sum(F.when(kind == "type", F.col("n"))).alias("_total"),
        counts_to_map(F.when(kind == "type", F.col("key")), F.col("n")).alias("par_type"),
        counts_to_map(F.when(kind == "severity", F.col("key")), F.col("n")).alias("par_severite"),
        ordered.alias("_ordered"),
    )
    return summary.select(
        F.lit(day).cast("date").alias("date"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_anomalies"),
        "par_type",
        "par_severite",
        F.transform("_ordered", lambda x: x["detail"]).alias("anomalies"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table, as an ingestion check."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


TABLE_COUNTS_SQL = """
SELECT 'paiements' AS table_name, COUNT(*) AS row_count FROM paiements
UNION ALL SELECT 'anomalies', COUNT(*) FROM anomalies
UNION ALL SELECT 'produits', COUNT(*) FROM produits
UNION ALL SELECT 'taux_change', COUNT(*) FROM taux_change
UNION ALL SELECT 'stats_quotidiennes', COUNT(*) FROM stats_quotidiennes
"""


def active_anomalies(anomalies: DataFrame, payments: DataFrame) -> DataFrame:
    """Unresolved anomalies (``resolu`` false; true and NULL excluded) with the payer's phone number.

    A left join keeps anomalies whose payment was never stored; payment ids
    are unique, so no anomaly row is repeated.  Only the key and phone columns
    of the payments are read.
    """
    phones = payments.select("transaction_id", "numero_telephone")
    unresolved = anomalies.where(F.col("resolu") == F.lit(False))
    return unresolved.join(phones, "transaction_id", "left").select(
        *[f.name for f in schemas.ANOMALIES.fields], "numero_telephone"
    ).orderBy(F.desc_nulls_first("timestamp_detection"), "transaction_id", "type_anomalie")


ACTIVE_ANOMALIES_SQL = """
SELECT a.*, p.numero_telephone FROM anomalies a LEFT JOIN paiements p ON a.transaction_id = p.transaction_id
WHERE a.resolu = false ORDER BY a.timestamp_detection DESC NULLS FIRST, a.transaction_id, a.type_anomalie
"""


def recent_active_anomalies(anomalies: DataFrame, payments: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`active_anomalies`; only these are joined to the payments."""
    unresolved = anomalies.where(F.col("resolu") == F.lit(False))
    first = unresolved.orderBy(F.desc_nulls_first("timestamp_detection"), "transaction_id", "type_anomalie").limit(n)
    return active_anomalies(first, payments)


RECENT_ACTIVE_ANOMALIES_SQL = ACTIVE_ANOMALIES_SQL + " LIMIT {n}"


def recent_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently detected anomalies, resolved or not."""
    return (
        anomalies.orderBy(F.desc_nulls_first("timestamp_detection"), "transaction_id", "type_anomalie", "severite")
        .limit(n)
        .select("transaction_id", "type_anomalie", "severite", "montant", "pays", "timestamp_detection")
    )


RECENT_ANOMALIES_SQL = """
SELECT transaction_id, type_anomalie, severite, montant, pays, timestamp_detection FROM anomalies
ORDER BY timestamp_detection DESC NULLS FIRST, transaction_id, type_anomalie, severite LIMIT {n}
"""


def recent_rates(rates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently collected rates, any currency pair."""
    return (
        rates.orderBy(F.desc_nulls_first("timestamp_collecte"), F.desc("taux"), F.asc_nulls_last("source"))
        .limit(n)
        .select("timestamp_collecte", "taux", "source")
    )


RECENT_RATES_SQL = """
SELECT timestamp_collecte, taux, source FROM taux_change
ORDER BY timestamp_collecte DESC NULLS FIRST, taux DESC, source ASC NULLS LAST LIMIT {n}
"""


def recent_payments(payments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stored payments with the newest event time, all columns."""
    return payments.orderBy(F.desc_nulls_first("timestamp_transaction"), "transaction_id").limit(n)


RECENT_PAYMENTS_SQL = """
SELECT * FROM paiements ORDER BY timestamp_transaction DESC NULLS FIRST, transaction_id LIMIT {n}
"""


def last_ingested_payments(payments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` payments most recently stored, by store time."""
    return (
        payments.orderBy(F.desc_nulls_last("created_at"), "transaction_id")
        .limit(n)
        .select("transaction_id", "montant", "methode_paiement", "statut", "pays")
    )


LAST_INGESTED_PAYMENTS_SQL = """
SELECT transaction_id, montant, methode_paiement, statut, pays FROM paiements
ORDER BY created_at DESC NULLS LAST, transaction_id LIMIT {n}
"""

_SNAPSHOT_COLUMNS = (
    "transaction_id",
    "montant",
    "devise",
    "methode_paiement",
    "pays",
    "timestamp_transaction",
    "statut",
    "client_id",
    "produit_id",
)


def snapshot_columns(payments: DataFrame) -> DataFrame:
    """Payments without the phone number and store time, as exported."""
    return payments.select(*_SNAPSHOT_COLUMNS)


def payment_snapshot(payments: DataFrame, day: str) -> DataFrame:
    """The payments of event date ``day``, all statuses, oldest first, without phone or store time."""
    return snapshot_columns(payments.where(on_day(F.col("timestamp_transaction"), day))).orderBy(
        "timestamp_transaction", "transaction_id"
    )


PAYMENT_SNAPSHOT_SQL = """
SELECT transaction_id, montant, devise, methode_paiement, pays, timestamp_transaction, statut, client_id, produit_id
FROM paiements WHERE CAST(timestamp_transaction AS DATE) = DATE '{day}' ORDER BY timestamp_transaction, transaction_id
"""


def catalog_listing(products: DataFrame) -> DataFrame:
    """The whole catalogue by category (NULL last), most expensive first within a category."""
    return products.select(
        "produit_id", "nom", "categorie", "prix_xof", "prix_usd", "stock", "fournisseur"
    ).orderBy(F.asc_nulls_last("categorie"), F.desc("prix_xof"), "produit_id")


CATALOG_LISTING_SQL = """
SELECT produit_id, nom, categorie, prix_xof, prix_usd, stock, fournisseur FROM produits
ORDER BY categorie ASC NULLS LAST, prix_xof DESC, produit_id
"""


def catalog_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """A repeatable preview: the ``n`` products with the smallest ids, with both prices."""
    return products.orderBy("produit_id").limit(n).select("produit_id", "nom", "prix_xof", "prix_usd")


CATALOG_PREVIEW_SQL = """
SELECT produit_id, nom, prix_xof, prix_usd FROM produits ORDER BY produit_id LIMIT {n}
"""


def category_summary(products: DataFrame) -> DataFrame:
    """Per exact category text: product count, mean price rounded half to even to units, total stock.

    NULL categories are left out; a category whose stocks are all NULL has a
    total of 0.
    """
    grouped = (
        products.where(F.col("categorie").isNotNull())
        .groupBy("categorie")
        .agg(F.count(F.lit(1)).alias("nb_produits"), F.sum("prix_xof").alias("_total"), F.sum("stock").alias("_stock"))
    )
    return grouped.select(
        "categorie",
        "nb_produits",
        F.bround(exact_mean(F.col("_total"), F.col("nb_produits")), 0).cast("decimal(15,0)").alias("prix_moyen_xof"),
        F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint").alias("stock_total"),
    ).orderBy(F.desc("prix_moyen_xof"), "categorie")


CATEGORY_SUMMARY_SQL = """
WITH g AS (
  SELECT categorie, COUNT(*) AS n, CAST(SUM(prix_xof) * 100 AS HUGEINT) AS c, SUM(stock) AS st
  FROM produits WHERE categorie IS NOT NULL GROUP BY 1),
q AS (SELECT *, abs(c) // (100 * n) AS q0, abs(c) % (100 * n) AS r FROM g)
SELECT categorie, n AS nb_produits,
       CAST(sign(c) * (q0 + CASE WHEN 2 * r > 100 * n OR (2 * r = 100 * n AND q0 % 2 = 1) THEN 1 ELSE 0 END)
            AS DECIMAL(15,0)) AS prix_moyen_xof,
       CAST(COALESCE(st, 0) AS BIGINT) AS stock_total
FROM q ORDER BY prix_moyen_xof DESC, categorie
"""


def stats_for_day(stats: DataFrame, day: str) -> DataFrame:
    """The stored statistics row of ``day``, if any."""
    return stats.where(F.col("date_stats") == F.lit(day).cast("date"))


STATS_FOR_DAY_SQL = "SELECT * FROM stats_quotidiennes WHERE date_stats = DATE '{day}'"


def stats_history(stats: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` stored statistics rows with the latest dates (rows, not calendar days), newest first."""
    return (
        stats.orderBy(F.desc("date_stats"))
        .limit(n)
        .select("date_stats", "total_transactions", "montant_total_xof", "nb_paiements_wave", "nb_paiements_orange", "nb_anomalies")
    )


STATS_HISTORY_SQL = """
SELECT date_stats, total_transactions, montant_total_xof, nb_paiements_wave, nb_paiements_orange, nb_anomalies
FROM stats_quotidiennes ORDER BY date_stats DESC LIMIT {n}
"""


ANOMALY_REPORT_SQL = """
WITH d AS (SELECT * FROM anomalies WHERE CAST(timestamp_detection AS DATE) = DATE '{day}'),
bt AS (SELECT type_anomalie AS k, COUNT(*) AS n FROM d WHERE type_anomalie IS NOT NULL GROUP BY 1),
bs AS (SELECT severite AS k, COUNT(*) AS n FROM d WHERE severite IS NOT NULL GROUP BY 1)
SELECT DATE '{day}' AS date,
       (SELECT COUNT(*) FROM d) AS total_anomalies,
       coalesce((SELECT map_from_entries(list(struct_pack(k := k, v := n))) FROM bt), MAP {}) AS par_type,
       coalesce((SELECT map_from_entries(list(struct_pack(k := k, v := n))) FROM bs), MAP {}) AS par_severite,
       coalesce((SELECT list(struct_pack(transaction_id := transaction_id, type_anomalie := type_anomalie,
                                         description := description, montant := montant,
                                         methode_paiement := methode_paiement, pays := pays, severite := severite,
                                         timestamp_detection := timestamp_detection)
                             ORDER BY timestamp_detection DESC NULLS FIRST, transaction_id, type_anomalie, severite,
                                      description, montant, methode_paiement, pays)
                 FROM d), []) AS anomalies
"""


def client_activity(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per client id: stored payments, their total, first and last event time, and the anomaly rows they raised.

    Payments without a client id form one group of their own.  Both sides are
    reduced to one row per client with partial aggregation before they meet,
    so an aggregator client carrying a large share of the traffic is combined
    map-side instead of landing whole in one task.  Anomalies reach their
    client through the payment they belong to; anomalies of payments never
    stored have no client and are left out.
    """
    per_client = payments.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("montant").cast(schemas.MONEY_TOTAL).alias("montant_total_xof"),
        F.min("timestamp_transaction").alias("first_payment"),
        F.max("timestamp_transaction").alias("last_payment"),
    )
    hits_per_payment = anomalies.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_hits"))
    hits = (
        payments.select("transaction_id", "client_id")
        .join(hits_per_payment, "transaction_id")
        .groupBy("client_id")
        .agg(F.sum("_hits").alias("n_anomalies"))
    )
    c, h = per_client.alias("c"), hits.alias("h")
    joined = c.join(h, F.col("c.client_id").eqNullSafe(F.col("h.client_id")), "left")
    return joined.select(
        F.col("c.client_id").alias("client_id"),
        "c.n_payments",
        "c.montant_total_xof",
        F.coalesce(F.col("h.n_anomalies"), F.lit(0)).cast("bigint").alias("n_anomalies"),
        "c.first_payment",
        "c.last_payment",
    ).orderBy(F.desc("n_payments"), F.asc_nulls_last("client_id"))


CLIENT_ACTIVITY_SQL = """
WITH h AS (SELECT p.client_id, COUNT(*) AS n FROM anomalies a JOIN paiements p USING (transaction_id) GROUP BY 1)
SELECT p.client_id, COUNT(*) AS n_payments, CAST(SUM(montant) AS DECIMAL(25,2)) AS montant_total_xof,
       CAST(COALESCE(MAX(h.n), 0) AS BIGINT) AS n_anomalies,
       MIN(timestamp_transaction) AS first_payment, MAX(timestamp_transaction) AS last_payment
FROM paiements p LEFT JOIN h ON p.client_id IS NOT DISTINCT FROM h.client_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""
