"""Products that the same clients buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teranga.operators.reports import successful_payments

MIN_CLIENTS = 5


def products_bought_together(payments: DataFrame, min_clients: int = MIN_CLIENTS) -> DataFrame:
    """Pairs of products that at least ``min_clients`` clients have both bought, with their lift.

    Only successful payments with a client and a product count, and each client counts once for a product.

    A client that has bought nearly everything would give a pair for every two products. But a pair with enough
    clients has one that isn't among the ``min_clients - 1`` clients with the most products. So pairs are made
    from all other clients, and those few are added to each pair by marks on its two products.
    """
    bought = successful_payments(payments).where("client_id is not null and produit_id is not null").select("client_id", "produit_id").distinct()
    most = bought.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "client_id").limit(min_clients - 1)
    busiest = [row["client_id"] for row in most.collect()]
    marks = [F.max((F.col("client_id") == client).cast("int")) for client in busiest]
    products = bought.groupBy("produit_id").agg(F.count(F.lit(1)).alias("n_clients"), F.array(*marks).alias("marks"))
    products = products.where(F.col("n_clients") >= min_clients)

    others = bought.where(~F.col("client_id").isin(busiest)) if busiest else bought
    others = others.join(products.select("produit_id"), "produit_id")
    second = others.select("client_id", F.col("produit_id").alias("produit_b"))
    pairs = others.withColumnRenamed("produit_id", "produit_a").join(second, "client_id").where("produit_a < produit_b")
    pairs = pairs.groupBy("produit_a", "produit_b").agg(F.count(F.lit(1)).alias("n_others"))

    side = lambda name: products.select(*[F.col(c).alias(f"{c}_{name}") for c in ("produit_id", "n_clients", "marks")]).withColumnRenamed(f"produit_id_{name}", f"produit_{name}")
    both = F.size(F.filter(F.zip_with("marks_a", "marks_b", lambda a, b: a + b), lambda n: n == 2))
    counted = pairs.join(side("a"), "produit_a").join(side("b"), "produit_b").withColumn("n_clients", F.col("n_others") + both)
    n_all = bought.agg(F.count_distinct("client_id").cast("double").alias("n")).scalar()
    lift = F.col("n_clients") * n_all / (F.col("n_clients_a") * F.col("n_clients_b"))
    return counted.where(F.col("n_clients") >= min_clients).select("produit_a", "produit_b", "n_clients", "n_clients_a", "n_clients_b", lift.alias("lift"))


# DuckDB SQL stating the pairs of products with at least five common clients.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT client_id, produit_id FROM paiements WHERE statut = 'SUCCESS' AND client_id IS NOT NULL AND produit_id IS NOT NULL),
n AS (SELECT produit_id, COUNT(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.produit_id AS produit_a, y.produit_id AS produit_b, COUNT(*) AS n_clients
  FROM b x JOIN b y ON x.client_id = y.client_id AND x.produit_id < y.produit_id GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT produit_a, produit_b, n_clients, a.n AS n_clients_a, b.n AS n_clients_b,
       n_clients * (SELECT COUNT(DISTINCT client_id) FROM b)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.produit_id = produit_a JOIN n b ON b.produit_id = produit_b
"""
