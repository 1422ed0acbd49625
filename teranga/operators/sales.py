"""Payments joined with what they are worth in USD and with the products they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import hour_number, round_half_even_double
from teranga.operators.catalog import DEFAULT_RATE, SOURCE_CURRENCY, TARGET_CURRENCY


def payments_in_usd(payments: DataFrame, rates: DataFrame, default: float = DEFAULT_RATE) -> DataFrame:
    """Every payment valued at the newest XOF to USD rate collected at or before its event time.

    Rates collected at the same time count by the larger one. A payment older
    than every rate takes ``default`` and a NULL ``rate_time``.

    Payments and rates are put in order of time within each hour only. The rate
    in force at the start of an hour is carried into it, so no task sees more
    than one hour, and the carrying itself runs over one row per hour.
    """
    pair = rates.where((F.col("devise_source") == SOURCE_CURRENCY) & (F.col("devise_cible") == TARGET_CURRENCY)).select(
        hour_number(F.col("timestamp_collecte")).alias("hour"),
        F.struct(F.col("timestamp_collecte").alias("at"), "taux").alias("rate"),
    )
    paid = payments.select(
        hour_number(F.col("timestamp_transaction")).alias("hour"), "transaction_id", "timestamp_transaction", "montant"
    )
    hours = pair.groupBy("hour").agg(F.max("rate").alias("rate")).unionByName(paid.select("hour").distinct(), allowMissingColumns=True)
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.groupBy("hour").agg(F.max("rate").alias("rate")).withColumn("rate", F.max("rate").over(earlier))

    known = pair.unionByName(carried.where("rate is not null")).withColumn("is_payment", F.lit(False))
    timeline = paid.withColumn("is_payment", F.lit(True)).unionByName(known, allowMissingColumns=True)
    time = F.coalesce("timestamp_transaction", "rate.at")
    so_far = Window.partitionBy("hour").orderBy(time, "is_payment", "rate").rowsBetween(Window.unboundedPreceding, 0)
    valued = timeline.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).where("is_payment")
    rate = F.coalesce("rate.taux", F.lit(default).cast(schemas.RATE))
    return valued.select(
        "transaction_id",
        "timestamp_transaction",
        "montant",
        rate.alias("taux"),
        F.col("rate.at").alias("rate_time"),
        _usd(F.col("montant"), rate).alias("montant_usd"),
    )


def _usd(amount: Column, rate: Column) -> Column:
    return round_half_even_double(amount.cast("double") * rate.cast("double"), 2).cast(schemas.MONEY_TOTAL)


# DuckDB SQL stating every payment's value in USD.
PAYMENTS_IN_USD_SQL = """
WITH r AS (SELECT timestamp_collecte AS rate_time, MAX(taux) AS taux FROM taux_change
           WHERE devise_source = 'XOF' AND devise_cible = 'USD' GROUP BY 1),
v AS (SELECT transaction_id, timestamp_transaction, montant, CAST(COALESCE(taux, 0.00167) AS DECIMAL(10,6)) AS taux, rate_time
      FROM paiements ASOF LEFT JOIN r ON timestamp_transaction >= rate_time)
SELECT *, CAST(round_even(CAST(montant AS DOUBLE) * CAST(taux AS DOUBLE) * 100, 0) / 100 AS DECIMAL(25,2)) AS montant_usd FROM v
"""


def product_sales(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Successful payments per product, with products never sold and products that the catalogue lacks.

    Payments are summed before the join, so a best-seller is one row there.
    Sales without a product id form one row of their own.
    """
    sales = (
        payments.where(F.col("statut") == "SUCCESS")
        .groupBy("produit_id")
        .agg(
            F.count(F.lit(1)).alias("nb_transactions"),
            F.sum("montant").cast(schemas.MONEY_TOTAL).alias("montant_total"),
            F.max("timestamp_transaction").alias("derniere_vente"),
        )
    )
    p, s = products.alias("p"), sales.alias("s")
    return p.join(s, F.col("p.produit_id") == F.col("s.produit_id"), "full_outer").select(
        F.coalesce("p.produit_id", "s.produit_id").alias("produit_id"),
        F.col("p.produit_id").isNotNull().alias("au_catalogue"),
        "p.nom",
        "p.categorie",
        "p.stock",
        F.coalesce("s.nb_transactions", F.lit(0)).cast("bigint").alias("nb_transactions"),
        F.coalesce("s.montant_total", F.lit(0)).cast(schemas.MONEY_TOTAL).alias("montant_total"),
        "s.derniere_vente",
    )


# DuckDB SQL stating the sales per product.
PRODUCT_SALES_SQL = """
WITH s AS (SELECT produit_id, COUNT(*) AS n, SUM(montant) AS total, MAX(timestamp_transaction) AS last_sale
           FROM paiements WHERE statut = 'SUCCESS' GROUP BY 1)
SELECT COALESCE(p.produit_id, s.produit_id) AS produit_id, p.produit_id IS NOT NULL AS au_catalogue, p.nom, p.categorie, p.stock,
       CAST(COALESCE(n, 0) AS BIGINT) AS nb_transactions, CAST(COALESCE(total, 0) AS DECIMAL(25,2)) AS montant_total,
       last_sale AS derniere_vente
FROM produits p FULL OUTER JOIN s ON p.produit_id = s.produit_id
"""
