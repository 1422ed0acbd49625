"""Cutting lineage through the shared checkpoint folder of a session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, or one under the warehouse where that is unset."""
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the session's checkpoint folder and read from there.

    The folder is the one in ``spark.checkpoint.dir``, which all executors see,
    so the rows survive a lost executor. Only a session without that setting
    gets a folder of its own, under its warehouse.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()
