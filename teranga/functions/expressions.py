"""Column expressions shared by the operators.

Everything here builds JVM-side ``Column`` expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted on the wire: date, 'T' or one space, time,
# optional 1-6 digit fraction and an optional zone offset (Z or +/-HH:MM).
ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"

# Text written for timestamps in JSON messages: microseconds, no zone.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIMESTAMP_FORMAT}


def format_amount(col: Column) -> Column:
    """Amount as text with comma thousands and no decimals, rounded half to even."""
    return F.format_number(col, 0)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to ``timestamp_ntz``; any zone offset is ignored.

    Text that does not have the accepted form, or names no real instant
    (31 February, hour 24), gives NULL.
    """
    return F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def round_half_even_double(col: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does."""
    scale = 10.0**places
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def conditional_count(cond: Column) -> Column:
    """``SUM(CASE WHEN cond THEN 1 ELSE 0 END)``: NULL over no rows, unlike ``count_if``."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def zero_if_null(col: Column) -> Column:
    """``COALESCE(col, 0)``."""
    return F.coalesce(col, F.lit(0))


def exact_mean(total: Column, count: Column) -> Column:
    """Exact decimal mean ``total / count``; NULL when ``count`` is 0."""
    return F.try_divide(total, count.cast("decimal(20,0)"))


def double_mean(total: Column, count: Column) -> Column:
    """Unrounded mean as a double: the total converted to double, divided by the count; NULL for no rows."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def inverse_rate(rate: Column) -> Column:
    """``1 / rate`` rounded half to even to 2 places; NULL for a zero rate."""
    return F.bround(F.try_divide(F.lit(1.0), rate.cast("double")), 2)


def encode_json(*cols: Column | str) -> Column:
    """One row as JSON text, NULL fields written as ``null`` and timestamps in microseconds."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def date_parts(day: Column) -> tuple[Column, Column, Column]:
    """Zero-padded ``(year, month, day)`` text of a date, for dated folder names."""
    return F.date_format(day, "yyyy"), F.date_format(day, "MM"), F.date_format(day, "dd")


def counts_to_map(key: Column, count: Column) -> Column:
    """Aggregate ``(key, count)`` rows into one key-sorted map; NULL keys are dropped."""
    entries = F.sort_array(F.collect_list(F.when(key.isNotNull(), F.struct(key.alias("k"), count.alias("v")))))
    return F.map_from_entries(entries)


def on_day(ts: Column, day: str) -> Column:
    """Rows whose timestamp falls on calendar ``day`` (``YYYY-MM-DD``).

    Written as a half-open timestamp range so that it reaches the Parquet
    reader as a pushed filter.
    """
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def hour_number(ts: Column) -> Column:
    """Hours from 1970 to the hour that a ``timestamp_ntz`` lies in."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def text_fits(col: Column, limit: int) -> Column:
    """True when text is NULL or at most ``limit`` characters long."""
    return col.isNull() | (F.length(col) <= F.lit(limit))


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL decimal value fits ``decimal(precision, scale)``."""
    return value.try_cast(f"decimal({precision},{scale})").isNotNull()
