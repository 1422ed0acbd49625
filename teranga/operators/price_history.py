"""Price history of products from the nightly catalogue files.

The nightly merge keeps only the last price of a product. Here all files are read
again, and each product's prices become runs of equal values over its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teranga.operators.catalog import VALIDATE_CATALOG_LINES_SQL


def price_history(valid_lines: DataFrame) -> DataFrame:
    """One row for each run of a product's files with equal ``prix_xof``.

    ``valid_lines`` has ``produit_id``, ``prix_xof``, ``jour_fichier`` and ``ligne``. A product's last line in a file
    counts. ``valid_from`` is the date of the run's first file, ``valid_to`` that of the product's next run (NULL for
    its last one), and ``n_files`` the number of files in the run that list the product. Files without the product
    neither end nor split a run.

    Lines are reduced to one for each file before they are ordered, so the window over a product is as long as the
    number of nights.
    """
    nightly = valid_lines.groupBy("produit_id", "jour_fichier").agg(F.max_by("prix_xof", "ligne").alias("prix_xof"))
    in_order = Window.partitionBy("produit_id").orderBy("jour_fichier")
    changed = (F.col("prix_xof") != F.lag("prix_xof").over(in_order)).cast("int")
    numbered = nightly.withColumn("changed", changed).withColumn("run", F.sum(F.coalesce("changed", F.lit(0))).over(in_order))
    runs = numbered.groupBy("produit_id", "run").agg(
        F.first("prix_xof").alias("prix_xof"), F.min("jour_fichier").alias("valid_from"), F.count(F.lit(1)).alias("n_files")
    )
    following = F.lead("valid_from").over(Window.partitionBy("produit_id").orderBy("run"))
    return runs.select("produit_id", "prix_xof", "valid_from", following.alias("valid_to"), "n_files")


# DuckDB SQL stating the price history of the lines in catalogue_lignes.
CATALOG_PRICE_HISTORY_SQL = VALIDATE_CATALOG_LINES_SQL + """
, nightly AS (
  SELECT produit_id, jour_fichier, arg_max(prix_xof, ligne) AS prix FROM judged WHERE len(reasons) = 0 GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN prix = lag(prix) OVER (PARTITION BY produit_id ORDER BY jour_fichier) THEN 0 ELSE 1 END AS new FROM nightly),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY produit_id ORDER BY jour_fichier) AS run FROM marked),
runs AS (SELECT produit_id, run, MIN(prix) AS prix_xof, MIN(jour_fichier) AS valid_from, COUNT(*) AS n_files FROM numbered GROUP BY 1, 2)
SELECT produit_id, prix_xof, valid_from, lead(valid_from) OVER (PARTITION BY produit_id ORDER BY run) AS valid_to, n_files FROM runs
"""
