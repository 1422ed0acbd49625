"""Schemas of the stored tables and of landed stream messages.

Column names and enum values are the system's data contract and stay in the
stored language (French): montant amount, devise currency, pays country,
statut status, taux rate, produit product, ligne line.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 6)
MONEY_TOTAL = T.DecimalType(25, 2)

# Stored payments, one row per accepted transaction; transaction_id is unique.
PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("montant", MONEY),
        T.StructField("devise", T.StringType()),
        T.StructField("methode_paiement", T.StringType()),
        T.StructField("numero_telephone", T.StringType()),
        T.StructField("pays", T.StringType()),
        T.StructField("timestamp_transaction", T.TimestampNTZType()),
        T.StructField("statut", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("produit_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Stored rule hits; append-only, no key.
ANOMALIES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("type_anomalie", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("montant", MONEY),
        T.StructField("methode_paiement", T.StringType()),
        T.StructField("pays", T.StringType()),
        T.StructField("timestamp_detection", T.TimestampNTZType()),
        T.StructField("severite", T.StringType()),
        T.StructField("resolu", T.BooleanType()),
    ]
)

# Outcomes of fraud cases; dossier_id is unique, and reopened cases repeat a transaction_id.
FRAUD_CASES = T.StructType(
    [
        T.StructField("dossier_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("date_verdict", T.TimestampNTZType()),
    ]
)

# Stored product catalogue; produit_id is unique.
PRODUCTS = T.StructType(
    [
        T.StructField("produit_id", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("categorie", T.StringType()),
        T.StructField("prix_xof", MONEY),
        T.StructField("prix_usd", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("fournisseur", T.StringType()),
        T.StructField("date_ajout", T.DateType()),
        T.StructField("date_maj", T.TimestampNTZType()),
    ]
)

# Stored exchange-rate history; append-only.
RATES = T.StructType(
    [
        T.StructField("devise_source", T.StringType()),
        T.StructField("devise_cible", T.StringType()),
        T.StructField("taux", RATE),
        T.StructField("timestamp_collecte", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

# Stored daily statistics as the table holds them; date_stats is unique.
DAILY_STATS = T.StructType(
    [
        T.StructField("date_stats", T.DateType()),
        T.StructField("total_transactions", T.IntegerType()),
        T.StructField("montant_total_xof", MONEY),
        T.StructField("montant_moyen_xof", MONEY),
        T.StructField("nb_paiements_wave", T.IntegerType()),
        T.StructField("nb_paiements_orange", T.IntegerType()),
        T.StructField("nb_anomalies", T.IntegerType()),
        T.StructField("taux_change_moyen", RATE),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Daily statistics as computed here: wide totals and 64-bit counts.
COMPUTED_DAILY_STATS = T.StructType(
    [
        T.StructField("date_stats", T.DateType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("montant_total_xof", MONEY_TOTAL),
        T.StructField("montant_moyen_xof", MONEY),
        T.StructField("nb_paiements_wave", T.LongType()),
        T.StructField("nb_paiements_orange", T.LongType()),
        T.StructField("nb_anomalies", T.LongType()),
        T.StructField("taux_change_moyen", RATE),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# A message as landed from the broker: one row per delivery.  A
# (kafka_partition, kafka_offset) pair always names the same message.
LANDED_MESSAGES = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

# Nightly catalogue files, cells kept as the CSV text.
CATALOGUE_LINES = T.StructType(
    [
        T.StructField("ligne", T.LongType()),
        T.StructField("jour_fichier", T.DateType()),
        T.StructField("produit_id", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("categorie", T.StringType()),
        T.StructField("prix_xof", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("fournisseur", T.StringType()),
        T.StructField("date_ajout", T.StringType()),
    ]
)

# The catalogue CSV as delivered: seven text columns with a header.
CATALOGUE_CSV = T.StructType([f for f in CATALOGUE_LINES.fields if f.name not in ("ligne", "jour_fichier")])

TABLES = {
    "paiements": PAYMENTS,
    "anomalies": ANOMALIES,
    "verdicts_fraude": FRAUD_CASES,
    "produits": PRODUCTS,
    "taux_change": RATES,
    "stats_quotidiennes": DAILY_STATS,
    "paiement_messages": LANDED_MESSAGES,
    "taux_messages": LANDED_MESSAGES,
    "catalogue_lignes": CATALOGUE_LINES,
}

# Character limits of the stored text columns.
PAYMENT_TEXT_LIMITS = {
    "transaction_id": 100,
    "devise": 3,
    "methode_paiement": 50,
    "numero_telephone": 20,
    "pays": 3,
    "statut": 20,
    "client_id": 100,
    "produit_id": 100,
}
ANOMALY_TEXT_LIMITS = {"transaction_id": 100, "type_anomalie": 100, "methode_paiement": 50, "pays": 3, "severite": 20}
RATE_TEXT_LIMITS = {"devise_source": 3, "devise_cible": 3, "source": 50}
PRODUCT_TEXT_LIMITS = {"produit_id": 100, "nom": 255, "categorie": 100, "fournisseur": 255}
