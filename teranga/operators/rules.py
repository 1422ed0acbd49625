"""The three fixed anomaly rules and the detection built on them.

A payment can trip any of the rules independently, giving 0 to 3 anomaly rows
in rule order: suspicious amount, blocked country, failed high amount.  Every
rule is a Column expression; detection flat-maps a payment into its hits with
``inline`` in the same scan, with no shuffle, and the same code serves batch
and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teranga import schemas
from teranga.functions.expressions import fits_decimal, format_amount
from teranga.operators.messages import JUDGED_PAYMENT_MESSAGES_SQL, MESSAGE_HITS_SQL

# Thresholds in XOF; every comparison is strict.
SUSPECT_AMOUNT = 500_000
HIGH_AMOUNT = 1_000_000
FAILED_AMOUNT_FLOOR = 100_000

# Payer countries that are allowed; any other code, or none, is blocked.
ALLOWED_COUNTRIES = ("SN", "ML", "CI", "BF", "GN")

# Anomaly type codes, severities and the stored status of a failed payment.
HIGH_AMOUNT_TYPE = "MONTANT_SUSPECT"
BLOCKED_COUNTRY_TYPE = "PAYS_BLOQUE"
FAILED_HIGH_AMOUNT_TYPE = "ECHEC_MONTANT_ELEVE"
SEVERITY_MEDIUM, SEVERITY_HIGH, SEVERITY_CRITICAL = "MEDIUM", "HIGH", "CRITICAL"
FAILED_STATUS = "FAILED"

# Description templates, in the stored language; {amount} is printed with
# comma thousands and no decimals, {country} is the code or None.
HIGH_AMOUNT_TEXT = "Montant {amount} XOF dépasse le seuil de {threshold} XOF"
BLOCKED_COUNTRY_TEXT = "Transaction depuis pays non autorisé : {country}"
FAILED_HIGH_AMOUNT_TEXT = "Échec d'une transaction de {amount} XOF"

HIT_FIELDS = ("type_anomalie", "severite", "description")


def _template(text: str, **parts: Column) -> Column:
    """Fill ``{name}`` slots of a template with Column values."""
    pieces: list[Column] = []
    rest = text
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            pieces.append(F.lit(head))
        pieces.append(parts[name])
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def _hit(type_code: str, severity: Column, description: Column) -> Column:
    return F.struct(F.lit(type_code).alias("type_anomalie"), severity.alias("severite"), description.alias("description"))


def high_amount_condition(amount: Column, medium: float = SUSPECT_AMOUNT) -> Column:
    return F.coalesce(amount > F.lit(medium), F.lit(False))


def blocked_country_condition(country: Column, allowed=ALLOWED_COUNTRIES) -> Column:
    """Blocked when the country is NULL or not exactly an allowed code (case and spaces count)."""
    return ~F.coalesce(country.isin(*allowed), F.lit(False))


def failed_high_amount_condition(amount: Column, status: Column, floor: float = FAILED_AMOUNT_FLOOR) -> Column:
    return F.coalesce((status == F.lit(FAILED_STATUS)) & (amount > F.lit(floor)), F.lit(False))


def high_amount_hit(amount: Column, medium: float = SUSPECT_AMOUNT, high: float = HIGH_AMOUNT) -> Column:
    severity = F.when(amount > F.lit(high), F.lit(SEVERITY_HIGH)).otherwise(F.lit(SEVERITY_MEDIUM))
    text = _template(HIGH_AMOUNT_TEXT, amount=format_amount(amount), threshold=format_amount(F.lit(medium)))
    return F.when(high_amount_condition(amount, medium), _hit(HIGH_AMOUNT_TYPE, severity, text))


def blocked_country_hit(country: Column, allowed=ALLOWED_COUNTRIES) -> Column:
    text = _template(BLOCKED_COUNTRY_TEXT, country=F.coalesce(country, F.lit("None")))
    return F.when(blocked_country_condition(country, allowed), _hit(BLOCKED_COUNTRY_TYPE, F.lit(SEVERITY_CRITICAL), text))


def failed_high_amount_hit(amount: Column, status: Column, floor: float = FAILED_AMOUNT_FLOOR) -> Column:
    text = _template(FAILED_HIGH_AMOUNT_TEXT, amount=format_amount(amount))
    return F.when(
        failed_high_amount_condition(amount, status, floor), _hit(FAILED_HIGH_AMOUNT_TYPE, F.lit(SEVERITY_MEDIUM), text)
    )


def rule_hits(
    amount: Column,
    country: Column,
    status: Column,
    medium: float = SUSPECT_AMOUNT,
    high: float = HIGH_AMOUNT,
    floor: float = FAILED_AMOUNT_FLOOR,
    allowed=ALLOWED_COUNTRIES,
) -> Column:
    """Array of ``(type_anomalie, severite, description)`` hits, in rule order."""
    hits = F.array(
        high_amount_hit(amount, medium, high),
        blocked_country_hit(country, allowed),
        failed_high_amount_hit(amount, status, floor),
    )
    return F.filter(hits, lambda h: h.isNotNull())


def _one_rule(payments: DataFrame, hit: Column) -> DataFrame:
    flagged = payments.withColumn("_hit", hit).where(F.col("_hit").isNotNull())
    return flagged.select("*", *[F.col(f"_hit.{name}").alias(name) for name in HIT_FIELDS]).drop("_hit")


def rule_high_amount(payments: DataFrame, medium: float = SUSPECT_AMOUNT, high: float = HIGH_AMOUNT) -> DataFrame:
    """Stored payments above ``medium``; severity HIGH above ``high``, else MEDIUM."""
    flagged = _one_rule(payments, high_amount_hit(F.col("montant"), medium, high))
    return flagged.select("transaction_id", "montant", "type_anomalie", "severite", "description")


def rule_blocked_country(payments: DataFrame, allowed=ALLOWED_COUNTRIES) -> DataFrame:
    """Stored payments whose country is missing or not exactly an allowed code."""
    flagged = _one_rule(payments, blocked_country_hit(F.col("pays"), allowed))
    return flagged.select("transaction_id", "pays", "type_anomalie", "severite", "description")


def rule_failed_high_amount(payments: DataFrame, floor: float = FAILED_AMOUNT_FLOOR) -> DataFrame:
    """Stored payments with status exactly FAILED and an amount above ``floor``."""
    flagged = _one_rule(payments, failed_high_amount_hit(F.col("montant"), F.col("statut"), floor))
    return flagged.select("transaction_id", "montant", "type_anomalie", "severite", "description")


def detect_anomalies(payments: DataFrame, detected_at: str, **params) -> DataFrame:
    """Anomaly-table rows for every rule hit of stored payments.

    Copies the payment's id, amount, method and country; the rule gives type,
    severity and description; ``timestamp_detection`` is ``detected_at`` and
    ``resolu`` is false.
    """
    hits = payments.select(
        "transaction_id",
        "montant",
        "methode_paiement",
        "pays",
        F.inline(rule_hits(F.col("montant"), F.col("pays"), F.col("statut"), **params)),
    )
    return hits.select(
        "transaction_id",
        "type_anomalie",
        "description",
        "montant",
        "methode_paiement",
        "pays",
        F.lit(detected_at).cast("timestamp_ntz").alias("timestamp_detection"),
        "severite",
        F.lit(False).alias("resolu"),
    )


def clean_payments(
    payments: DataFrame,
    medium: float = SUSPECT_AMOUNT,
    floor: float = FAILED_AMOUNT_FLOOR,
    allowed=ALLOWED_COUNTRIES,
) -> DataFrame:
    """Stored payments that trip none of the three rules."""
    amount, country, status = F.col("montant"), F.col("pays"), F.col("statut")
    tripped = (
        high_amount_condition(amount, medium)
        | blocked_country_condition(country, allowed)
        | failed_high_amount_condition(amount, status, floor)
    )
    return payments.where(~tripped)


def detect_message_anomalies(decoded: DataFrame, keep_amount_value: bool = False, **params) -> DataFrame:
    """Anomaly rows raised by decoded payment messages, as the payment stream stores them.

    Every message with a numeric amount and a transaction id is checked,
    whether or not it is valid or repeated.  The rules see the double amount;
    the stored ``montant`` is the JSON number rounded half away from zero to 2
    places, and ``timestamp_detection`` is the message's arrival time.  Hits
    whose row would break the anomaly table's limits are dropped.  With
    ``keep_amount_value`` the double amount is kept as ``montant_value``, for
    publishing.
    """
    hits = decoded.select(
        "kafka_partition",
        "kafka_offset",
        "transaction_id",
        F.round("_montant_exact", 2).alias("_stored_amount"),
        F.col("montant").alias("montant_value"),
        "methode_paiement",
        "pays",
        F.col("kafka_ts").alias("timestamp_detection"),
        F.inline(message_hits(**params)),
    )
    return hits.select(
        "kafka_partition",
        "kafka_offset",
        "transaction_id",
        "type_anomalie",
        "description",
        F.col("_stored_amount").cast(schemas.MONEY).alias("montant"),
        "methode_paiement",
        "pays",
        "timestamp_detection",
        "severite",
        *(["montant_value"] if keep_amount_value else []),
    )


def message_hits(**params) -> Column:
    """The rule hits of a decoded payment message that the anomaly table can store.

    Only messages with a numeric amount and a transaction id are checked, and
    hits whose row would break the table's limits are left out.  The checks
    sit inside the array rather than in a filter, so the optimizer cannot
    push them below the decoding and decode twice.
    """
    stored_amount = F.round("_montant_exact", 2)
    checked = (
        F.col("montant").isNotNull()
        & F.col("transaction_id").isNotNull()
        & fits_decimal(stored_amount, 15, 2)
        & (F.length("transaction_id") <= schemas.ANOMALY_TEXT_LIMITS["transaction_id"])
        & F.coalesce(F.length("pays") <= schemas.ANOMALY_TEXT_LIMITS["pays"], F.lit(True))
        & F.coalesce(F.length("methode_paiement") <= schemas.ANOMALY_TEXT_LIMITS["methode_paiement"], F.lit(True))
    )
    no_hits = F.array().cast("array<struct<type_anomalie:string,severite:string,description:string>>")
    hits = rule_hits(F.col("montant"), F.col("pays"), F.col("statut"), **params)
    return F.when(F.coalesce(checked, F.lit(False)), hits).otherwise(no_hits)


# DuckDB SQL stating the rule hits of the landed payment messages.
DETECT_MESSAGE_ANOMALIES_SQL = JUDGED_PAYMENT_MESSAGES_SQL + MESSAGE_HITS_SQL + """
SELECT kafka_partition, kafka_offset, transaction_id, type_anomalie, description, montant, methode_paiement, pays,
       timestamp_detection, severite
FROM hits
"""

# DuckDB SQL stating each rule's hits over the stored payments.
RULE_HIGH_AMOUNT_SQL = """
SELECT transaction_id, montant, 'MONTANT_SUSPECT' AS type_anomalie,
       CASE WHEN montant > 1000000 THEN 'HIGH' ELSE 'MEDIUM' END AS severite,
       'Montant ' || format('{:,.0f}', CAST(montant AS DOUBLE)) || ' XOF dépasse le seuil de 500,000 XOF' AS description
FROM paiements WHERE montant > 500000
"""

RULE_BLOCKED_COUNTRY_SQL = """
SELECT transaction_id, pays, 'PAYS_BLOQUE' AS type_anomalie, 'CRITICAL' AS severite,
       'Transaction depuis pays non autorisé : ' || coalesce(pays, 'None') AS description
FROM paiements WHERE pays IS NULL OR pays NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
"""

RULE_FAILED_HIGH_AMOUNT_SQL = """
SELECT transaction_id, montant, 'ECHEC_MONTANT_ELEVE' AS type_anomalie, 'MEDIUM' AS severite,
       'Échec d''une transaction de ' || format('{:,.0f}', CAST(montant AS DOUBLE)) || ' XOF' AS description
FROM paiements WHERE statut = 'FAILED' AND montant > 100000
"""

DETECT_ANOMALIES_SQL = """
SELECT transaction_id, type_anomalie, description, montant, methode_paiement, pays,
       TIMESTAMP '{detected_at}' AS timestamp_detection, severite, false AS resolu
FROM (
  SELECT p.*, r.type_anomalie, r.severite, r.description FROM paiements p JOIN (""" + RULE_HIGH_AMOUNT_SQL + """) r USING (transaction_id)
  UNION ALL
  SELECT p.*, r.type_anomalie, r.severite, r.description FROM paiements p JOIN (""" + RULE_BLOCKED_COUNTRY_SQL + """) r USING (transaction_id)
  UNION ALL
  SELECT p.*, r.type_anomalie, r.severite, r.description FROM paiements p JOIN (""" + RULE_FAILED_HIGH_AMOUNT_SQL + """) r USING (transaction_id))
"""

CLEAN_PAYMENTS_SQL = """
SELECT * FROM paiements
WHERE montant <= 500000 AND pays IN ('SN', 'ML', 'CI', 'BF', 'GN') AND NOT coalesce(statut = 'FAILED' AND montant > 100000, false)
"""
