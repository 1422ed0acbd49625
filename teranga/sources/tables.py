"""Batch readers for stored tables, landed message tables and the catalogue CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teranga import schemas


# Catalogue files have a header; quotes within cells are doubled, and spaces belong to the cell.
CSV_CELLS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` in folder ``location`` (one Parquet dataset per table)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan stored table ``name`` from ``location`` with its declared schema.

    Declaring the schema skips inference and keeps every later projection and
    filter pushed into the Parquet scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(location, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a stored table over JDBC, split into parallel range reads when a numeric column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_dated_catalogs(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Catalogue lines of the CSV files in dated folders (``root/year=YYYY/month=MM/day=DD``).

    Cells stay text, exactly as in the files, line breaks included; so each file is read by one task. ``ligne``
    rises with the place in the file, and ``jour_fichier`` is the folder's date. ``wrong_cells`` marks lines with
    too many or too few cells. Of ``days``, or of all folders if none are named, a missing one is an error, and so
    is a folder without any file.
    """
    root = root.rstrip("/")
    paths = [f"{root}/year={day[:4]}/month={day[5:7]}/day={day[8:]}" for day in days] if days else [root]
    schema = T.StructType([*schemas.CATALOGUE_CSV.fields, T.StructField("wrong_cells", T.StringType())])
    options = {**CSV_CELLS, "basePath": root, "multiLine": "true", "columnNameOfCorruptRecord": "wrong_cells", "columnPruning": "false"}
    raw = spark.read.schema(schema).options(**options).csv(paths)
    if not raw.inputFiles():
        raise FileNotFoundError(f"no catalogue files under {root}")
    return raw.select(
        F.monotonically_increasing_id().alias("ligne"),
        F.make_date("year", "month", "day").alias("jour_fichier"),
        *[f.name for f in schemas.CATALOGUE_CSV.fields],
        F.col("wrong_cells").isNotNull().alias("wrong_cells"),
    )


def read_catalog(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read a catalogue CSV file (header, seven text columns) as catalogue lines.

    Cells stay text, exactly as in the file, so that validation can report
    malformed values instead of losing them to type inference.  ``ligne`` is
    the position of the line in the file and ``jour_fichier`` the night the
    file belongs to.  ``path`` is one night's file: line numbers follow the
    order within a file (split parts of a large file keep their order), while
    several files would be read in no fixed order.  A missing file is an error.
    """
    raw = (
        spark.read.schema(schemas.CATALOGUE_CSV).options(**CSV_CELLS).csv(path)
    )
    numbered = raw.withColumn("ligne", F.monotonically_increasing_id())
    return numbered.select(
        "ligne",
        F.lit(day).cast("date").alias("jour_fichier"),
        *[f.name for f in schemas.CATALOGUE_CSV.fields],
    )
