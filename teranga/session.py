"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or keep stream state write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent does
:func:`scratch_root` fall back to a folder under the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: UTC session time (timestamps carry no zone),
# adaptive execution for runtime coalescing, broadcast choice and skew splits,
# and the RocksDB state store for unbounded stream state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "teranga", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Reads the session's checkpoint folder (``spark.checkpoint.dir``).  When it
    is unset, a folder under the session's warehouse, which executors share
    as well, becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under :func:`scratch_root` for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
