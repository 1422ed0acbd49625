"""Catalogue validation, USD pricing and product merges.

Catalogue lines arrive as text cells.  :func:`validate_catalog_lines` types
and checks them against the product table's limits.  Pricing takes one rate:
the newest XOF to USD rate overall (:func:`latest_rate`) for a single night,
or the rate in force at 02:00 of each night (:func:`rates_at_nights`) when all
nights are replayed.  The merge keeps the first ``date_ajout`` of a product
and never deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import round_half_even_double, text_fits

# Rate used when no XOF to USD rate has ever been collected.
DEFAULT_RATE = 0.00167
SOURCE_CURRENCY, TARGET_CURRENCY = "XOF", "USD"

# Time of day the nightly batch runs; the rate in force then prices the night.
NIGHTLY_RUN_TIME = "02:00:00"

# Cell formats: a price with optional spaces around an optional minus sign and
# up to 2 decimals; an integer stock with an optional '.0'; an ISO date.
PRICE_PATTERN = r"^ *-? *\d+(\.\d{1,2})? *\z"
STOCK_PATTERN = r"^ *-?\d+(\.0)? *\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

PRODUCT_VALUE_COLUMNS = ("nom", "categorie", "prix_xof", "stock", "fournisseur")
TYPED_LINE_COLUMNS = ("produit_id", "nom", "categorie", "prix_xof", "stock", "fournisseur", "date_ajout")


def _cell(name: str) -> Column:
    """A text cell with empty text read as NULL."""
    return F.when(F.col(name) != "", F.col(name))


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Type and check catalogue lines under the product table's constraints.

    Text cells are kept exactly (spaces and case included); malformed typed
    cells become NULL.  ``reasons`` holds one code per failed check and is
    empty exactly when ``is_valid``.  Negative prices and stocks are valid.
    """
    texts = {c: _cell(c) for c in ("produit_id", "nom", "categorie", "fournisseur", "prix_xof", "stock", "date_ajout")}
    price_ok = F.coalesce(texts["prix_xof"].rlike(PRICE_PATTERN), F.lit(False))
    price = F.when(price_ok, F.regexp_replace(texts["prix_xof"], " ", "").try_cast(schemas.MONEY))
    stock_ok = F.coalesce(texts["stock"].rlike(STOCK_PATTERN), F.lit(False))
    stock = F.when(stock_ok, F.regexp_replace(F.trim(texts["stock"]), r"\.0$", "").try_cast("int"))
    date_ok = F.coalesce(texts["date_ajout"].rlike(DATE_PATTERN), F.lit(False))
    added = F.when(date_ok, texts["date_ajout"].try_cast("date"))
    typed = lines.select(
        "ligne",
        "jour_fichier",
        texts["produit_id"].alias("produit_id"),
        texts["nom"].alias("nom"),
        texts["categorie"].alias("categorie"),
        price.alias("prix_xof"),
        stock.alias("stock"),
        texts["fournisseur"].alias("fournisseur"),
        added.alias("date_ajout"),
        texts["prix_xof"].isNotNull().alias("_has_price"),
        texts["stock"].isNotNull().alias("_has_stock"),
        texts["date_ajout"].isNotNull().alias("_has_date"),
    )
    limits = schemas.PRODUCT_TEXT_LIMITS
    checks = [
        (F.col("produit_id").isNull(), "missing_produit_id"),
        (~text_fits(F.col("produit_id"), limits["produit_id"]), "produit_id_too_long"),
        (F.col("nom").isNull(), "missing_nom"),
        (~text_fits(F.col("nom"), limits["nom"]), "nom_too_long"),
        (~text_fits(F.col("categorie"), limits["categorie"]), "categorie_too_long"),
        (~text_fits(F.col("fournisseur"), limits["fournisseur"]), "fournisseur_too_long"),
        (~F.col("_has_price"), "missing_prix_xof"),
        (F.col("_has_price") & F.col("prix_xof").isNull(), "bad_prix_xof"),
        (F.col("_has_stock") & F.col("stock").isNull(), "bad_stock"),
        (F.col("_has_date") & F.col("date_ajout").isNull(), "bad_date_ajout"),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))
    return typed.select(
        "ligne", "jour_fichier", *TYPED_LINE_COLUMNS, (F.size(reasons) == 0).alias("is_valid"), reasons.alias("reasons")
    )


def valid_catalog_lines(lines: DataFrame) -> DataFrame:
    """The typed lines that can be stored."""
    return validate_catalog_lines(lines).where("is_valid").drop("is_valid", "reasons")


def _pair(rates: DataFrame, source: str, target: str) -> DataFrame:
    return rates.where((F.col("devise_source") == source) & (F.col("devise_cible") == target))


def latest_rate(rates: DataFrame, source: str = SOURCE_CURRENCY, target: str = TARGET_CURRENCY, default: float = DEFAULT_RATE) -> DataFrame:
    """Exactly one row: the newest rate of the pair however old, else ``default``.

    Currency codes match exactly ('usd' is not 'USD').  Ties on the collection
    time go to the larger rate.  A single global aggregate with partial
    aggregation per partition; nothing is sorted.
    """
    best = _pair(rates, source, target).agg(
        F.max_by(F.struct("taux", "timestamp_collecte"), F.struct("timestamp_collecte", "taux")).alias("best")
    )
    return best.select(
        F.coalesce(F.col("best.taux"), F.lit(default).cast(schemas.RATE)).cast(schemas.RATE).alias("taux"),
        F.col("best.timestamp_collecte").alias("timestamp_collecte"),
        F.col("best").isNull().alias("is_default"),
    )


LATEST_RATE_SQL = """
WITH c AS (SELECT taux, timestamp_collecte FROM taux_change WHERE devise_source = 'XOF' AND devise_cible = 'USD'
           ORDER BY timestamp_collecte DESC, taux DESC LIMIT 1)
SELECT CAST(COALESCE((SELECT taux FROM c), 0.00167) AS DECIMAL(10,6)) AS taux,
       (SELECT timestamp_collecte FROM c) AS timestamp_collecte,
       (SELECT COUNT(*) FROM c) = 0 AS is_default
"""


def price_in_usd(prices: Column, rate: Column) -> Column:
    """``prix_xof × rate`` in binary floating point, rounded half to even to 2 places."""
    return round_half_even_double(prices.cast("double") * rate.cast("double"), 2).cast(schemas.MONEY)


def rates_at_nights(nights: DataFrame, rates: DataFrame, source: str = SOURCE_CURRENCY, target: str = TARGET_CURRENCY, default: float = DEFAULT_RATE) -> DataFrame:
    """The rate in force at 02:00 of each night: ``(jour_fichier, taux)``.

    That is the newest rate of the pair collected at or before the night's
    run time (ties to the larger rate), else ``default``.  Rates are first
    reduced to the last one of each run-to-run interval, one row per calendar
    day, so the as-of step below only orders days and nights.
    """
    run_offset = F.expr(f"INTERVAL '{NIGHTLY_RUN_TIME}' HOUR TO SECOND")
    ts = F.col("timestamp_collecte")
    # A rate collected at or before D 02:00 (and after D-1 02:00) first prices night D.
    first_night = F.date_add(F.to_date(ts - run_offset - F.expr("INTERVAL '0.000001' SECOND")), 1)
    per_day = (
        _pair(rates, source, target)
        .groupBy(first_night.alias("day"))
        .agg(F.max_by(F.col("taux"), F.struct(ts, F.col("taux"))).alias("taux"))
    )
    timeline = per_day.select("day", F.lit(0).alias("is_night"), "taux").unionByName(
        nights.select(F.col("jour_fichier").alias("day"), F.lit(1).alias("is_night"), F.lit(None).cast(schemas.RATE).alias("taux"))
    )
    # Both sides have at most one row per calendar day, so this ordering
    # window stays small however many rates or lines there are.
    running = Window.orderBy("day", "is_night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = timeline.select("day", "is_night", F.last("taux", ignorenulls=True).over(running).alias("taux"))
    return in_force.where("is_night = 1").select(
        F.col("day").alias("jour_fichier"),
        F.coalesce(F.col("taux"), F.lit(default).cast(schemas.RATE)).alias("taux"),
    ).dropDuplicates(["jour_fichier"])


def enrich_catalog(valid_lines: DataFrame, rate: DataFrame) -> DataFrame:
    """Priced catalogue lines: the typed line plus ``prix_usd`` at the one-row ``rate``.

    The rate is attached as a scalar subquery, evaluated once.
    """
    r = rate.select("taux").scalar()
    return valid_lines.select(
        "ligne", *TYPED_LINE_COLUMNS, price_in_usd(F.col("prix_xof"), r).alias("prix_usd")
    )


def merge_products(stored: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Apply priced catalogue lines to the stored products.

    ``priced_lines`` holds typed lines with ``prix_usd``, ``date_maj`` and an
    order (``jour_fichier``, ``ligne``).  For each product id in the lines the
    last line's name, category, prices, stock, supplier and ``date_maj``
    overwrite, NULLs included; ``date_ajout`` keeps the stored value (even
    NULL) or, for a new id, takes its first line's.  Stored products absent
    from the lines are unchanged and nothing is deleted.

    Lines are reduced to one row per id with partial aggregation, so a product
    listed many times never concentrates its lines in one task.
    """
    order = F.struct("jour_fichier", "ligne")
    latest = priced_lines.groupBy("produit_id").agg(
        F.max_by(F.struct(*PRODUCT_VALUE_COLUMNS, "prix_usd", "date_maj"), order).alias("last"),
        F.min_by(F.struct("date_ajout"), order).alias("first"),
    )
    s, n = stored.alias("s"), latest.alias("n")
    merged = s.join(n, F.col("s.produit_id") == F.col("n.produit_id"), "full_outer")
    in_lines = F.col("n.produit_id").isNotNull()
    was_stored = F.col("s.produit_id").isNotNull()

    def pick(name: str) -> Column:
        return F.when(in_lines, F.col(f"n.last.{name}")).otherwise(F.col(f"s.{name}"))

    return merged.select(
        F.coalesce(F.col("s.produit_id"), F.col("n.produit_id")).alias("produit_id"),
        pick("nom").alias("nom"),
        pick("categorie").alias("categorie"),
        pick("prix_xof").cast(schemas.MONEY).alias("prix_xof"),
        pick("prix_usd").cast(schemas.MONEY).alias("prix_usd"),
        pick("stock").cast("int").alias("stock"),
        pick("fournisseur").alias("fournisseur"),
        F.when(was_stored, F.col("s.date_ajout")).otherwise(F.col("n.first.date_ajout")).alias("date_ajout"),
        pick("date_maj").cast("timestamp_ntz").alias("date_maj"),
    )


def night_run_time(day: Column) -> Column:
    """``day`` at the nightly run time, as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" " + NIGHTLY_RUN_TIME)))


def upsert_products(stored: DataFrame, lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Replay every catalogue night, in order, onto the stored products.

    Each valid line is priced at the rate in force at its night's run time and
    stamped with that time; :func:`merge_products` then applies all nights at
    once, which gives the same table as applying them one after another.
    """
    valid = valid_catalog_lines(lines)
    nights = valid.select("jour_fichier").distinct()
    night_rates = rates_at_nights(nights, rates)
    # One row per night: bounded by the calendar, not by the data volume.
    priced = valid.join(F.broadcast(night_rates), "jour_fichier").select(
        "jour_fichier",
        "ligne",
        *TYPED_LINE_COLUMNS,
        price_in_usd(F.col("prix_xof"), F.col("taux")).alias("prix_usd"),
        night_run_time(F.col("jour_fichier")).alias("date_maj"),
    )
    return merge_products(stored, priced)


def merge_night(stored: DataFrame, lines: DataFrame, rates: DataFrame, day: str, now: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One night of the catalogue batch.

    Returns ``(merged_products, priced_lines, rejected_lines)``: the products
    after applying the night's valid lines priced at :func:`latest_rate`, the
    priced lines as exported, and the lines quarantined with their reasons.
    """
    judged = validate_catalog_lines(lines.where(F.col("jour_fichier") == F.lit(day).cast("date")))
    valid = judged.where("is_valid").drop("is_valid", "reasons")
    rejected = judged.where(~F.col("is_valid"))
    priced = enrich_catalog(valid, latest_rate(rates))
    stamped = priced.select(
        F.lit(day).cast("date").alias("jour_fichier"), "*", F.lit(now).cast("timestamp_ntz").alias("date_maj")
    )
    return merge_products(stored, stamped), priced, rejected


# DuckDB SQL stating the typed and judged catalogue lines.
VALIDATE_CATALOG_LINES_SQL = r"""
WITH c AS (
  SELECT ligne, jour_fichier, NULLIF(produit_id, '') AS produit_id, NULLIF(nom, '') AS nom,
         NULLIF(categorie, '') AS categorie, NULLIF(fournisseur, '') AS fournisseur, NULLIF(prix_xof, '') AS prix_t,
         NULLIF(stock, '') AS stock_t, NULLIF(date_ajout, '') AS date_t
  FROM catalogue_lignes),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(prix_t, ' *-? *\d+(\.\d{1,2})? *') THEN TRY_CAST(replace(prix_t, ' ', '') AS DECIMAL(15,2)) END AS prix_xof,
    CASE WHEN regexp_full_match(stock_t, ' *-?\d+(\.0)? *') THEN TRY_CAST(regexp_replace(trim(stock_t), '\.0$', '') AS INTEGER) END AS stock,
    CASE WHEN regexp_full_match(date_t, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date_t AS DATE) END AS date_ajout
  FROM c),
judged AS (
  SELECT ligne, jour_fichier, produit_id, nom, categorie, prix_xof, stock, fournisseur, date_ajout,
    list_filter([
      CASE WHEN produit_id IS NULL THEN 'missing_produit_id' END,
      CASE WHEN length(produit_id) > 100 THEN 'produit_id_too_long' END,
      CASE WHEN nom IS NULL THEN 'missing_nom' END,
      CASE WHEN length(nom) > 255 THEN 'nom_too_long' END,
      CASE WHEN length(categorie) > 100 THEN 'categorie_too_long' END,
      CASE WHEN length(fournisseur) > 255 THEN 'fournisseur_too_long' END,
      CASE WHEN prix_t IS NULL THEN 'missing_prix_xof' END,
      CASE WHEN prix_t IS NOT NULL AND prix_xof IS NULL THEN 'bad_prix_xof' END,
      CASE WHEN stock_t IS NOT NULL AND stock IS NULL THEN 'bad_stock' END,
      CASE WHEN date_t IS NOT NULL AND date_ajout IS NULL THEN 'bad_date_ajout' END], lambda x: x IS NOT NULL) AS reasons
  FROM v),
valid_lines AS (SELECT * FROM judged WHERE len(reasons) = 0),
latest AS (
  SELECT coalesce((SELECT taux FROM taux_change WHERE devise_source = 'XOF' AND devise_cible = 'USD'
                   ORDER BY timestamp_collecte DESC, taux DESC LIMIT 1), 0.00167) AS r)
"""

CATALOG_ROW_VALIDATION_SQL = VALIDATE_CATALOG_LINES_SQL + """
SELECT ligne, jour_fichier, produit_id, nom, categorie, prix_xof, stock, fournisseur, date_ajout,
       len(reasons) = 0 AS is_valid, reasons
FROM judged
"""

ENRICH_CATALOG_SQL = VALIDATE_CATALOG_LINES_SQL + """
SELECT ligne, produit_id, nom, categorie, prix_xof, stock, fournisseur, date_ajout,
       CAST(round_even(CAST(prix_xof AS DOUBLE) * CAST(r AS DOUBLE) * 100, 0) / 100 AS DECIMAL(15,2)) AS prix_usd
FROM valid_lines, latest WHERE jour_fichier = DATE '{day}'
"""

# Stored products after applying priced lines ``priced`` (with night, ligne,
# prix_usd and date_maj): last line wins, first date_ajout for new ids.
_MERGE_PRODUCTS_SQL = """
, last_line AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY jour_fichier DESC, ligne DESC) AS rn
                 FROM priced) WHERE rn = 1),
first_line AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY jour_fichier, ligne) AS rn
                 FROM priced) WHERE rn = 1)
SELECT coalesce(s.produit_id, l.produit_id) AS produit_id,
       CASE WHEN l.produit_id IS NOT NULL THEN l.nom ELSE s.nom END AS nom,
       CASE WHEN l.produit_id IS NOT NULL THEN l.categorie ELSE s.categorie END AS categorie,
       CASE WHEN l.produit_id IS NOT NULL THEN l.prix_xof ELSE s.prix_xof END AS prix_xof,
       CASE WHEN l.produit_id IS NOT NULL THEN l.prix_usd ELSE s.prix_usd END AS prix_usd,
       CASE WHEN l.produit_id IS NOT NULL THEN l.stock ELSE s.stock END AS stock,
       CASE WHEN l.produit_id IS NOT NULL THEN l.fournisseur ELSE s.fournisseur END AS fournisseur,
       CASE WHEN s.produit_id IS NOT NULL THEN s.date_ajout ELSE f.date_ajout END AS date_ajout,
       CASE WHEN l.produit_id IS NOT NULL THEN l.date_maj ELSE s.date_maj END AS date_maj
FROM produits s FULL OUTER JOIN last_line l ON s.produit_id = l.produit_id
LEFT JOIN first_line f ON f.produit_id = coalesce(s.produit_id, l.produit_id)
"""

NIGHTLY_PRODUCTS_SQL = VALIDATE_CATALOG_LINES_SQL + """
, priced AS (
  SELECT v.*, CAST(round_even(CAST(prix_xof AS DOUBLE) * CAST(r AS DOUBLE) * 100, 0) / 100 AS DECIMAL(15,2)) AS prix_usd,
         TIMESTAMP '{now}' AS date_maj
  FROM valid_lines v, latest WHERE jour_fichier = DATE '{day}')
""" + _MERGE_PRODUCTS_SQL

UPSERT_PRODUCTS_SQL = VALIDATE_CATALOG_LINES_SQL + """
, nights AS (
  SELECT n.jour_fichier,
         coalesce((SELECT taux FROM taux_change t WHERE devise_source = 'XOF' AND devise_cible = 'USD'
                     AND t.timestamp_collecte <= CAST(n.jour_fichier AS TIMESTAMP) + INTERVAL 2 HOUR
                   ORDER BY timestamp_collecte DESC, taux DESC LIMIT 1), 0.00167) AS r
  FROM (SELECT DISTINCT jour_fichier FROM valid_lines) n),
priced AS (
  SELECT v.*, CAST(round_even(CAST(prix_xof AS DOUBLE) * CAST(r AS DOUBLE) * 100, 0) / 100 AS DECIMAL(15,2)) AS prix_usd,
         CAST(v.jour_fichier AS TIMESTAMP) + INTERVAL 2 HOUR AS date_maj
  FROM valid_lines v JOIN nights USING (jour_fichier))
""" + _MERGE_PRODUCTS_SQL
