"""Encoding of stored rows and rule hits as keyed JSON messages.

Messages keep every field, NULLs written as JSON ``null``, and timestamps as
``YYYY-MM-DDTHH:MM:SS.ffffff``, so decoding them gives back the stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teranga.functions.expressions import inverse_rate
from teranga.operators.messages import PAYMENT_KEYS
from teranga.sinks.writers import encode_messages


def payment_messages(payments: DataFrame) -> DataFrame:
    """Stored payments as payment-stream messages keyed by client id."""
    return encode_messages(payments, "client_id", [F.col(k) for k in PAYMENT_KEYS])


def rate_messages(rates: DataFrame) -> DataFrame:
    """Stored rates as rate-stream messages keyed by ``SOURCE-TARGET``, with the inverse rate.

    A NULL currency is left out of the key together with its dash.
    """
    keyed = rates.withColumn("_key", F.concat_ws("-", "devise_source", "devise_cible"))
    return encode_messages(
        keyed,
        "_key",
        [
            F.col("devise_source"),
            F.col("devise_cible"),
            F.col("taux"),
            inverse_rate(F.col("taux")).alias("taux_inverse"),
            F.col("timestamp_collecte").alias("timestamp"),
            F.col("source"),
        ],
    )


def anomaly_messages(hits: DataFrame) -> DataFrame:
    """Rule hits as anomaly-topic messages keyed by transaction id.

    ``hits`` carries the hit's columns plus ``montant_value``, the amount as
    the rules saw it; the type is named ``type`` on the wire.
    """
    return encode_messages(
        hits,
        "transaction_id",
        [
            F.col("type_anomalie").alias("type"),
            F.col("description"),
            F.col("severite"),
            F.col("transaction_id"),
            F.col("montant_value").alias("montant"),
            F.col("methode_paiement"),
            F.col("pays"),
            F.col("timestamp_detection"),
        ],
    )
