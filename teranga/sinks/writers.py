"""Writers for stored tables, dated exports and keyed messages.

Dated exports live under ``root/prefix/year=YYYY/month=MM/day=DD``.  A single
day is written with ``overwrite`` straight to its own folder, so a rerun
replaces that day only (an empty result still replaces it).  Many days at once
use ``partitionBy`` with dynamic partition overwrite, which replaces exactly
the days present in the data and leaves every other day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teranga.functions.expressions import JSON_OPTIONS, date_parts, encode_json


def dated_path(root: str, prefix: str, day: str) -> str:
    """``root/prefix/year=YYYY/month=MM/day=DD`` for ISO date ``day``."""
    year, month, dd = day.split("-")
    return f"{root.rstrip('/')}/{prefix}/year={year}/month={month}/day={dd}"


# Text exports keep values as stored: timestamps to the microsecond and text
# with its leading and trailing spaces (the CSV writer trims them by default).
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        return writer.options(**CSV_OPTIONS).format("csv")
    if fmt == "json":
        return writer.options(**JSON_OPTIONS).format("json")
    return writer.format(fmt)


def write_dated(df: DataFrame, root: str, prefix: str, day: str, fmt: str = "csv") -> str:
    """Write one day's rows to its dated folder, replacing only that folder."""
    path = dated_path(root, prefix, day)
    _writer(df, fmt).save(path)
    return path


def write_dated_partitions(df: DataFrame, date_col: str, root: str, prefix: str, fmt: str = "csv", order: list | None = None) -> str:
    """Write rows of many days into their dated folders in one job.

    Rows are range-partitioned on ``order`` (defaulting to the date), so a
    busy day is spread over several tasks and part numbers follow time.
    Within a task rows are sorted by the dated-folder columns and then by
    ``order``: the writer needs the folder columns first and, finding them
    already there, keeps the order within each day.  Only the days present
    in ``df`` are replaced.
    """
    year, month, day = date_parts(F.col(date_col))
    keys = order or [date_col]
    staged = (
        df.withColumn("year", year)
        .withColumn("month", month)
        .withColumn("day", day)
        .repartitionByRange(*keys)
        .sortWithinPartitions("year", "month", "day", *keys)
    )
    path = f"{root.rstrip('/')}/{prefix}"
    (
        _writer(staged.drop(date_col), fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day")
        .save(path)
    )
    return path


def erase_from_dated(transactions: DataFrame, schema: T.StructType, root: str, prefix: str, fmt: str, order: list, staging: str) -> None:
    """Take the rows of some transactions out of a dated export, rewriting only the days that hold any.

    ``schema`` is that of the exported rows and ``order`` their order in a day. What stays of these days is first
    written to ``staging``, so a run that fails half-way can be repeated. A day that loses all its rows stays as an
    empty folder.
    """
    spark = transactions.sparkSession
    options = {**CSV_OPTIONS, "multiLine": "true"} if fmt == "csv" else JSON_OPTIONS
    exported = spark.read.schema(schema).options(**options).format(fmt).load(f"{root.rstrip('/')}/{prefix}")
    dated = exported.withColumn("_date", F.make_date("year", "month", "day")).drop("year", "month", "day")
    days = [row[0] for row in dated.join(transactions, "transaction_id", "left_semi").select("_date").distinct().collect()]
    if not days:
        return
    kept = dated.where(F.col("_date").isin(days)).join(transactions, "transaction_id", "left_anti")
    kept.select(*schema.names, "_date").write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    left = {row[0] for row in staged.select("_date").distinct().collect()}
    write_dated_partitions(staged, "_date", root, prefix, fmt, order)
    for day in days:
        if day not in left:
            write_dated(spark.createDataFrame([], schema), root, prefix, day.isoformat(), fmt)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a whole table as Parquet to a new location (never over the one being read)."""
    df.write.mode(mode).parquet(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing a failed attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def encode_messages(df: DataFrame, key: str, value_columns: list) -> DataFrame:
    """``(key, value)`` messages: the key column as text and the columns as one JSON object."""
    return df.select(F.col(key).cast("string").alias("key"), encode_json(*value_columns).alias("value"))


def publish_messages(messages: DataFrame, sink: dict, part: str | None = None) -> None:
    """Send ``(key, value)`` messages to a broker topic or to JSON files.

    ``sink`` is either ``{"kafka.bootstrap.servers": ..., "topic": ...}`` (with
    ``acks=all``; delivery is at least once) or ``{"path": ...}``.  Files of a
    named ``part`` replace those that an earlier attempt left there.
    """
    if "path" in sink and part:
        messages.write.mode("overwrite").json(f"{sink['path'].rstrip('/')}/part={part}")
        return
    if "path" in sink:
        messages.write.mode("append").json(sink["path"])
        return
    writer = messages.write.format("kafka").option("kafka.acks", "all")
    for k, v in sink.items():
        writer = writer.option(k, v)
    writer.save()
