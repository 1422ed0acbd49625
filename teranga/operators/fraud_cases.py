"""Fraud cases: outcomes of payments, case files, how well the fixed rules do, and a learned score.

A payment can have several cases, as cases are reopened. The latest decision counts; open cases decide nothing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teranga import schemas
from teranga.operators.rules import (
    BLOCKED_COUNTRY_TYPE,
    DETECT_ANOMALIES_SQL,
    FAILED_HIGH_AMOUNT_TYPE,
    HIGH_AMOUNT_TYPE,
    rule_hits,
)

FRAUD = "FRAUDE"
# Name of the row for payments that trip no rule.
NO_RULE = "AUCUNE"

# Features of a payment that are classes, and those that are numbers.
CLASSES = ["hour", "methode_paiement", "pays", "statut", "phone_form"]
NUMBERS = ["amount_log", "to_client_mean", "n_rules"]


def outcomes(cases: DataFrame, before: str | None = None) -> DataFrame:
    """``transaction_id, outcome``: each payment's latest decision, of those made before a time if one is given.

    Of decisions at the same time, that of the greater ``dossier_id`` counts.
    """
    decided = cases.where("verdict is not null and date_verdict is not null")
    if before is not None:
        decided = decided.where(F.col("date_verdict") < F.lit(before).cast("timestamp_ntz"))
    return decided.groupBy("transaction_id").agg(F.max_by("verdict", F.struct("date_verdict", "dossier_id")).alias("outcome"))


def tripped_rules() -> Column:
    """Names of the rules that a stored payment trips, sorted."""
    hits = rule_hits(F.col("montant"), F.col("pays"), F.col("statut"))
    return F.array_sort(F.transform(hits, lambda hit: hit.type_anomalie))


def rule_effectiveness(payments: DataFrame, cases: DataFrame) -> DataFrame:
    """For each rule, and for payments that trip none: decided payments, confirmed frauds, and their shares.

    A payment that trips several rules counts in each of their rows. Always four rows; a share of nothing is NULL.
    """
    decided = payments.select("transaction_id", tripped_rules().alias("rules")).join(outcomes(cases), "transaction_id")
    fraud = F.count_if(F.col("outcome") == FRAUD)
    total = decided.agg(fraud.alias("total"))
    named = F.when(F.size("rules") == 0, F.array(F.lit(NO_RULE))).otherwise(F.col("rules"))
    counted = decided.select("outcome", F.explode(named).alias("type_anomalie")).groupBy("type_anomalie")
    counted = counted.agg(F.count(F.lit(1)).alias("n_decided"), fraud.alias("n_fraud"))
    names = [(name,) for name in (HIGH_AMOUNT_TYPE, BLOCKED_COUNTRY_TYPE, FAILED_HIGH_AMOUNT_TYPE, NO_RULE)]
    rows = payments.sparkSession.createDataFrame(names, "type_anomalie string").join(counted, "type_anomalie", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    share = lambda name, of: F.when(of != 0, F.col(name) / of)
    return rows.select("type_anomalie", count("n_decided"), count("n_fraud")).select(
        "*",
        share("n_fraud", F.col("n_decided")).alias("fraud_share"),
        share("n_fraud", total.scalar()).alias("share_of_all_fraud"),
    )


def fraud_case_files(payments: DataFrame, cases: DataFrame) -> DataFrame:
    """One row for each open case: its payment, the rules it trips, earlier decisions, and the record of client and phone.

    ``client_payments``, ``client_total`` and ``client_frauds`` describe the client's other payments, and
    ``phone_clients`` counts the clients that used the payment's phone number, spaces aside. They are NULL without
    client or number. A case on a payment that isn't stored has no rules and no record.
    """
    known = outcomes(cases)
    paid = payments.withColumns({"phone": F.replace("numero_telephone", F.lit(" "), F.lit("")), "stored": F.lit(True)})
    judged = paid.join(known, "transaction_id", "left")
    own = cases.where("verdict is null").select("dossier_id", "transaction_id")
    files = own.join(paid, "transaction_id", "left").join(known, "transaction_id", "left")
    fraud = (F.col("outcome") == FRAUD).cast("bigint")
    clients = judged.where("client_id is not null").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("montant").alias("total"), F.coalesce(F.sum(fraud), F.lit(0)).alias("frauds")
    )
    phones = paid.where("phone is not null and client_id is not null").select("phone", "client_id").distinct()
    phones = phones.groupBy("phone").agg(F.count(F.lit(1)).alias("phone_clients"))
    joined = files.join(clients, "client_id", "left").join(phones, "phone", "left")
    return joined.select(
        "dossier_id",
        "transaction_id",
        "montant",
        "timestamp_transaction",
        "client_id",
        F.when(F.col("stored"), tripped_rules()).otherwise(F.array().cast("array<string>")).alias("rules"),
        F.col("outcome").alias("previous_verdict"),
        (F.col("n") - 1).alias("client_payments"),
        (F.col("total") - F.col("montant")).cast(schemas.MONEY_TOTAL).alias("client_total"),
        (F.col("frauds") - F.coalesce(fraud, F.lit(0))).alias("client_frauds"),
        F.when(F.col("phone").isNotNull(), F.coalesce("phone_clients", F.lit(0))).alias("phone_clients"),
    )


def payment_features(payments: DataFrame, anomalies: DataFrame, before: str, history: DataFrame | None = None) -> DataFrame:
    """The payments with the columns in ``CLASSES`` and ``NUMBERS``.

    ``to_client_mean`` compares the amount with the client's mean over payments before the given time, so nothing
    that happens later bears on it. The mean is taken over ``history``, where the payments are only a part of all. ``n_rules`` counts the rules that a payment trips now or has stored anomalies of.
    """
    plain = lambda name: F.coalesce(F.upper(F.trim(name)), F.lit("-"))
    amount = F.log10(F.greatest(F.col("montant").cast("double"), F.lit(0.0)) + 1)
    earlier = (payments if history is None else history).where(F.col("timestamp_transaction") < F.lit(before).cast("timestamp_ntz")).where("client_id is not null")
    usual = earlier.groupBy("client_id").agg(F.avg(amount).alias("usual"))
    stored = anomalies.groupBy("transaction_id").agg(F.collect_set("type_anomalie").alias("stored_types"))
    joined = payments.join(usual, "client_id", "left").join(stored, "transaction_id", "left")
    return joined.select(
        *[payments[c] for c in payments.columns if c not in ("methode_paiement", "pays", "statut")],
        F.hour("timestamp_transaction").cast("string").alias("hour"),
        *[plain(payments[name]).alias(name) for name in ("methode_paiement", "pays", "statut")],
        F.coalesce(F.length("numero_telephone").cast("string"), F.lit("-")).alias("phone_form"),
        amount.alias("amount_log"),
        F.coalesce(amount - F.col("usual"), F.lit(0.0)).alias("to_client_mean"),
        F.size(F.array_union(tripped_rules(), F.coalesce("stored_types", F.array().cast("array<string>")))).cast("double").alias("n_rules"),
    )


def train_fraud_model(features: DataFrame, known: DataFrame) -> PipelineModel:
    """A logistic regression over the payments with a known outcome."""
    rows = features.join(known.select("transaction_id", (F.col("outcome") == FRAUD).cast("double").alias("label")), "transaction_id")
    numbered, marked = [f"{c}_number" for c in CLASSES], [f"{c}_marks" for c in CLASSES]
    steps = [
        StringIndexer(inputCols=CLASSES, outputCols=numbered, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbered, outputCols=marked, handleInvalid="keep"),
        VectorAssembler(inputCols=[*marked, *NUMBERS], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(rows)


def score_payments(payments: DataFrame, anomalies: DataFrame, cases: DataFrame, train_until: str) -> DataFrame:
    """``transaction_id, client_id, timestamp_transaction, montant, n_rules, score`` for payments from ``train_until`` on.

    ``score`` is the probability of fraud under a model of the payments before that time, with outcomes as they
    were known then: later decisions, reopened cases decided later, and open cases teach nothing. Where either
    outcome is still missing there is nothing to learn, and scores are NULL.
    """
    start = F.lit(train_until).cast("timestamp_ntz")
    known = outcomes(cases, before=train_until)
    later = payment_features(payments.where(F.col("timestamp_transaction") >= start), anomalies, train_until, payments)
    kept = ["transaction_id", "client_id", "timestamp_transaction", "montant", F.col("n_rules").cast("int").alias("n_rules")]
    # Training passes over its rows several times, so only payments with an outcome get features, and these are kept.
    decided = payments.where(F.col("timestamp_transaction") < start).join(known, "transaction_id", "left_semi")
    past = payment_features(decided, anomalies, train_until, payments).persist()
    try:
        labels = known.join(past.select("transaction_id"), "transaction_id").select(F.col("outcome") == FRAUD).distinct()
        if labels.count() < 2:
            return later.select(*kept, F.lit(None).cast("double").alias("score"))
        scored = train_fraud_model(past, known).transform(later)
    finally:
        past.unpersist()
    return scored.select(*kept, vector_to_array("probability")[1].alias("score"))


_OUTCOMES_SQL = """
WITH outcomes AS (
  SELECT transaction_id, arg_max(verdict, (date_verdict, dossier_id)) AS outcome
  FROM verdicts_fraude WHERE verdict IS NOT NULL AND date_verdict IS NOT NULL GROUP BY 1),
hits AS (SELECT transaction_id, type_anomalie FROM (""" + DETECT_ANOMALIES_SQL.replace("{detected_at}", "2024-04-01") + """))
"""

# DuckDB SQL stating how the fixed rules do on decided payments.
RULE_EFFECTIVENESS_SQL = _OUTCOMES_SQL + """
, decided AS (SELECT transaction_id, outcome = 'FRAUDE' AS fraud FROM paiements JOIN outcomes USING (transaction_id)),
named AS (
  SELECT fraud, coalesce(type_anomalie, 'AUCUNE') AS type_anomalie FROM decided LEFT JOIN hits USING (transaction_id)),
kinds AS (SELECT unnest(['MONTANT_SUSPECT', 'PAYS_BLOQUE', 'ECHEC_MONTANT_ELEVE', 'AUCUNE']) AS type_anomalie),
counts AS (
  SELECT k.type_anomalie, COUNT(n.fraud) AS n_decided, COUNT(*) FILTER (n.fraud) AS n_fraud
  FROM kinds k LEFT JOIN named n USING (type_anomalie) GROUP BY 1)
SELECT type_anomalie, n_decided, n_fraud, n_fraud / nullif(n_decided, 0)::DOUBLE AS fraud_share,
       n_fraud / nullif((SELECT COUNT(*) FROM decided WHERE fraud), 0)::DOUBLE AS share_of_all_fraud
FROM counts
"""

# DuckDB SQL stating the files of open cases.
FRAUD_CASE_FILES_SQL = _OUTCOMES_SQL + """
, p AS (SELECT *, replace(numero_telephone, ' ', '') AS phone FROM paiements)
SELECT v.dossier_id, v.transaction_id, p.montant, p.timestamp_transaction, p.client_id,
       coalesce((SELECT list_sort(list(type_anomalie)) FROM hits h WHERE h.transaction_id = v.transaction_id), []) AS rules,
       (SELECT outcome FROM outcomes o WHERE o.transaction_id = v.transaction_id) AS previous_verdict,
       CASE WHEN p.client_id IS NOT NULL THEN
         (SELECT COUNT(*) FROM p q WHERE q.client_id = p.client_id AND q.transaction_id <> p.transaction_id) END AS client_payments,
       CASE WHEN p.client_id IS NOT NULL THEN
         (SELECT coalesce(SUM(q.montant), 0) FROM p q WHERE q.client_id = p.client_id AND q.transaction_id <> p.transaction_id) END AS client_total,
       CASE WHEN p.client_id IS NOT NULL THEN
         (SELECT COUNT(*) FROM p q JOIN outcomes o USING (transaction_id)
          WHERE q.client_id = p.client_id AND q.transaction_id <> p.transaction_id AND o.outcome = 'FRAUDE') END AS client_frauds,
       CASE WHEN p.phone IS NOT NULL THEN (SELECT COUNT(DISTINCT q.client_id) FROM p q WHERE q.phone = p.phone) END AS phone_clients
FROM verdicts_fraude v LEFT JOIN p USING (transaction_id) WHERE v.verdict IS NULL
"""
