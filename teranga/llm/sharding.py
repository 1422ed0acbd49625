"""Dividing rows into shards of nearly equal size without splitting groups.

Groups are put in the order of a hash and their sizes added up in a fixed number
of buckets by its leading bits. Over these ordered, indivisible sizes the smallest
capacity with which all shards suffice is found by binary search: a capacity is
feasible if filling shards greedily, bucket after bucket, uses no more shards than
there are. The shards are then cut as that filling cuts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from .expressions import bind
from .storage import stored

#: Leading bits of the group hash that tell buckets apart.
BUCKET_BITS = 16
#: Parts that the rows of a shard are numbered in.
CELLS = 4096


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Smallest capacity at which the ordered ``sizes`` fill at most ``shards`` contiguous shards."""
    return bind(sizes, lambda own: _search_capacity(own, shards))


def _search_capacity(sizes: Column, shards: int) -> Column:
    def shards_needed(capacity: Column) -> Column:
        return F.aggregate(
            sizes,
            F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load")),
            lambda done, size: F.when(
                done.load + size > capacity, F.struct((done.shards + 1).alias("shards"), size.alias("load"))
            ).otherwise(F.struct(done.shards.alias("shards"), (done.load + size).alias("load"))),
            lambda done: done.shards,
        )

    def narrow(bounds: Column, _: Column) -> Column:
        def halve(middle: Column) -> Column:
            return F.when(shards_needed(middle) <= shards, F.struct(bounds.low.alias("low"), middle.alias("high"))).otherwise(
                F.struct((middle + 1).alias("low"), bounds.high.alias("high"))
            )

        middle = F.floor((bounds.low + bounds.high) / 2).cast("long")
        return F.when(bounds.low >= bounds.high, bounds).otherwise(bind(middle, halve))

    largest = F.array_max(sizes)
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda done, size: done + size)
    low = F.greatest(largest, F.ceil(total / shards).cast("long"))
    # A shard that can take an even share and one more size never leaves a rest.
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), bounds, narrow, lambda bounds: bounds.high)


def shard_starts(buckets: DataFrame, shards: int) -> list[int]:
    """First bucket of each shard; ``buckets`` has ``bucket`` and ``size``, one row for each bucket."""
    ordered = buckets.agg(F.sort_array(F.collect_list(F.struct("bucket", "size"))).alias("b")).where("size(b) > 0")
    ordered = stored(ordered)
    row = ordered.select(smallest_capacity(F.col("b.size"), shards)).first()
    if row is None:
        return [0]
    filled = F.aggregate(
        "b",
        F.struct(F.lit(0).cast("long").alias("load"), F.array(F.lit(0)).alias("starts")),
        lambda done, b: F.when(
            done.load + b["size"] > row[0],
            F.struct(b["size"].alias("load"), F.concat(done.starts, F.array(b.bucket)).alias("starts")),
        ).otherwise(F.struct((done.load + b["size"]).alias("load"), done.starts.alias("starts"))),
        lambda done: done.starts,
    )
    return ordered.select(filled).first()[0]


def assign_shards(rows: DataFrame, group: Column, size: Column, order: list[str], shards: int = 16) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Rows with equal ``group`` stay together, so one very large group can make its
    shard larger than the others; NULL is a group too. ``size`` is a whole number
    of 0 or more. Within a shard the slots follow a hash of the columns in
    ``order``, then these columns; rows equal in all of them take neighbouring
    slots in any order. Existing columns ``shard`` and ``slot`` are replaced. The
    rows are stored once, so leave out long columns that are not needed.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(group), 64 - BUCKET_BITS).cast("int")
    cell = F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int")
    marked = stored(rows.withColumns({"_bucket": bucket, "_size": size.cast("long"), "_cell": cell}))
    starts = shard_starts(marked.groupBy(F.col("_bucket").alias("bucket")).agg(F.sum("_size").alias("size")), shards)
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("_bucket"))) - 1
    marked = marked.withColumn("shard", shard)
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each cell of each shard, however many rows there are.
    before = marked.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = before.select("shard", "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_cell").orderBy(*order)
    numbered = marked.withColumn("_place", F.row_number().over(within)).join(before, ["shard", "_cell"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_place") - 1).drop(
        "_bucket", "_size", "_cell", "_before", "_place"
    )
