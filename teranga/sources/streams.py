"""Streaming sources of payment and rate messages, in the landed-message shape.

Both a broker topic and a folder of landed Parquet files give rows of
``(kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value)``, so the
jobs downstream do not care where messages come from.  The payment consumer
starts from the latest offset and the rate consumer from the earliest, as
the services they replace did; afterwards the checkpoint decides.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teranga import schemas

PAYMENT_TOPIC = "paiements-senegal"
ANOMALY_TOPIC = "anomalies-paiements"
RATE_TOPIC = "taux-change"

# Age up to which the file source takes new files; its own default skips older ones silently.
ANY_AGE = "36500d"
# Compressed size of the files in one micro-batch.
BATCH_BYTES = 64 * 1024**3


def _single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source lists a folder or a glob; a character class on the
    last character turns a single dataset path into a glob of itself.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, tail[:-1] + "[" + tail[-1] + "]")


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, single_dataset: bool = True) -> DataFrame:
    """Landed messages as a file stream.

    ``path`` is a Parquet dataset; files added later are picked up by later
    micro-batches, however old their modification time is (restored files keep
    old times).  A batch takes ``max_files_per_trigger`` files, or by default
    files of about :data:`BATCH_BYTES`.
    """
    reader = spark.readStream.schema(schemas.LANDED_MESSAGES).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(_single_file_glob(path) if single_dataset else path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A broker topic as landed messages; timestamps are read in the session time zone.

    ``min_partitions`` splits each micro-batch's offset ranges into at least
    that many tasks, so decoding is not limited to the topic's partition
    count (the payment topic has only a few partitions).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_payment_stream(spark: SparkSession, bootstrap_servers: str, topic: str = PAYMENT_TOPIC, **kwargs) -> DataFrame:
    """Payment topic; a new consumer starts at the latest offset."""
    return read_kafka_stream(spark, bootstrap_servers, topic, "latest", **kwargs)


def read_rate_stream(spark: SparkSession, bootstrap_servers: str, topic: str = RATE_TOPIC, **kwargs) -> DataFrame:
    """Rate topic; a new consumer starts at the earliest offset."""
    return read_kafka_stream(spark, bootstrap_servers, topic, "earliest", **kwargs)
