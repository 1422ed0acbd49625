"""Stable pseudonyms for phone numbers and client ids.

A pseudonym is the HMAC-SHA-256 of the value under a key derived from the caller's
secret, so trying all phone numbers leads nowhere without the secret. The keys
reach the tasks as the row of a small table. Plans, and with them the logs,
show the name of its columns but not their values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def _keys(spark: SparkSession, secret: str, purpose: str) -> tuple[Column, Column]:
    """The inner and the outer key of an HMAC for one purpose."""
    key = hashlib.sha256(f"{purpose}\0{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    padded = tuple(bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C))
    row = spark.createDataFrame([padded], "inner_key binary, outer_key binary")
    return row.select("inner_key").scalar(), row.select("outer_key").scalar()


def pseudonym(value: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text in lowercase hexadecimal; NULL for NULL."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymised_payments(payments: DataFrame, secret: str) -> DataFrame:
    """All payments with pseudonyms in place of phone number and client id.

    Phone numbers that differ only in spaces share a pseudonym. The same secret
    always gives the same pseudonyms.
    """
    spark = payments.sparkSession
    replaced = {
        "numero_telephone": pseudonym(
            F.translate("numero_telephone", " ", ""), *_keys(spark, secret, "telephone")
        ).alias("telephone_pseudo"),
        "client_id": pseudonym(F.col("client_id"), *_keys(spark, secret, "client")).alias("client_pseudo"),
    }
    return payments.select(*[replaced.get(name, F.col(name)) for name in payments.columns])
