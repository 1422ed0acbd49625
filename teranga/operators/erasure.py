"""Erasing one person's data on request.

A person is named by a client id, a phone number or both. Payments and messages that carry either are theirs, and
so is everything kept under the transaction ids of these: anomalies, fraud cases and copies sent for other clients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teranga.operators.messages import DECODE_PAYMENT_MESSAGES_SQL, decode_text_keys


def _without_spaces(text: Column) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))


@dataclass(frozen=True)
class Person:
    """Client ids match as exact text, phone numbers whatever their spaces. None matches nothing."""

    client_id: str | None = None
    phone: str | None = None

    def __post_init__(self) -> None:
        if self.client_id == "" or self.phone is not None and not self.phone.replace(" ", ""):
            raise ValueError("an empty client id or phone number names nobody")

    @property
    def _digits(self) -> Column:
        return F.lit(None if self.phone is None else self.phone.replace(" ", "")).cast("string")

    def owns(self, client_id: Column, phone: Column) -> Column:
        """True for the person's client id or phone number, else false."""
        client = client_id == F.lit(self.client_id).cast("string")
        return F.coalesce(client, F.lit(False)) | F.coalesce(_without_spaces(phone) == self._digits, F.lit(False))

    def named_in(self, text: Column) -> Column:
        """True where a text holds the client id or phone number anywhere, else false."""
        client = F.contains(text, F.lit(self.client_id).cast("string"))
        return F.coalesce(client, F.lit(False)) | F.coalesce(F.contains(_without_spaces(text), self._digits), F.lit(False))


def mark_payments(payments: DataFrame, person: Person) -> DataFrame:
    """The payments with ``own``: whether they carry the person's client id or phone number."""
    return payments.withColumn("own", person.owns(F.col("client_id"), F.col("numero_telephone")))


def mark_messages(landed: DataFrame, person: Person) -> DataFrame:
    """Landed payment messages with their ``transaction_id`` and ``own``: whether they carry or name the person.

    Text that is no JSON object, such as a truncated message, is searched as a whole.
    """
    decoded = decode_text_keys(landed, ("transaction_id", "client_id", "numero_telephone"))
    key = person.owns(F.col("msg_key"), F.lit(None).cast("string"))
    own = key | person.owns(F.col("client_id"), F.col("numero_telephone")) | (~F.col("parsed") & person.named_in(F.col("msg_value")))
    return decoded.select(*landed.columns, "transaction_id", own.alias("own"))


def transactions_of(*marked: DataFrame) -> DataFrame:
    """Distinct transaction ids of the rows marked as the person's own."""
    ids = [rows.where("own and transaction_id is not null").select("transaction_id") for rows in marked]
    out = ids[0]
    for more in ids[1:]:
        out = out.unionByName(more)
    return out.distinct()


def without_person(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows that are neither marked ``own`` nor kept under one of the transactions. Rows without an id stay, unless marked."""
    others = rows.where(~F.col("own")) if "own" in rows.columns else rows
    return others.join(transactions, "transaction_id", "left_anti").select(rows.columns).drop("own")


# DuckDB SQL stating how many rows of each table go and stay for one client id, over landed rows, repeats included.
ERASED_ROWS_SQL = f"""
WITH decoded AS ({DECODE_PAYMENT_MESSAGES_SQL}),
landed AS (
    SELECT d.transaction_id,
        coalesce(m.msg_key = '{{client_id}}', false) OR coalesce(d.client_id = '{{client_id}}', false)
            OR (NOT d.parsed AND coalesce(contains(m.msg_value, '{{client_id}}'), false)) AS own
    FROM paiement_messages m JOIN decoded d USING (kafka_partition, kafka_offset)
),
paid AS (SELECT transaction_id, coalesce(client_id = '{{client_id}}', false) AS own FROM paiements),
ids AS (SELECT transaction_id FROM landed WHERE own UNION SELECT transaction_id FROM paid WHERE own),
every AS (
    SELECT 'paiements' AS dataset, transaction_id, own FROM paid
    UNION ALL SELECT 'anomalies', transaction_id, false FROM anomalies
    UNION ALL SELECT 'verdicts_fraude', transaction_id, false FROM verdicts_fraude
    UNION ALL SELECT 'paiement_messages', transaction_id, own FROM landed
),
judged AS (
    SELECT dataset, own OR coalesce(transaction_id IN (SELECT transaction_id FROM ids WHERE transaction_id IS NOT NULL), false) AS gone
    FROM every
)
SELECT dataset, count(*) FILTER (gone) AS n_erased, count(*) FILTER (NOT gone) AS n_kept FROM judged GROUP BY dataset
"""
