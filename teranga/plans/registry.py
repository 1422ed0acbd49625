"""Every named query, by name: the functions of ``(spark, tables_dir)`` in the plans modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from teranga.plans import job_queries, queries, stream_queries


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in (queries, stream_queries, job_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return dict(sorted(found.items()))
