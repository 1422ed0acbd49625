"""Small helpers for column expressions over words and lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: White space that separates words, as a pattern class: space, tab, line breaks, vertical tab, form feed.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where ``use`` loops over an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), lambda word: word != "")


def sampled(frame: DataFrame, rows: int, key: Column, total: int | None = None) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key``: the same ones in each run, and without a shuffle.

    ``total`` is the number of rows of the frame, where it is known. Rows with equal keys are chosen together.
    """
    total = frame.count() if total is None else total
    return frame.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < min(1.0, rows / max(total, 1)) * (1 << 30))
