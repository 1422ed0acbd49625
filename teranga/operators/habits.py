"""How far a payment departs from its client's habits.

A payment is judged by the client's earlier payments: how unusual its amount is among them, and how rarely the
client paid by this method and from this country. Clients with few earlier payments are judged mostly by what is
usual among all clients, learned from the payments before a given time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teranga.session import scratch_root

# Earlier payments that weigh as much as what is usual among all clients.
PRIOR_PAYMENTS = 5
# Microseconds of one stretch of time; a client's payments of a stretch are ordered in one task.
STRETCH = 3_600_000_000
# Amounts are compared by their logarithm in thousandths: sums of whole numbers don't depend on the order of rows.
UNITS = 1000


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's time zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")


def earlier_sums(rows: DataFrame, keys: list[str], sums: dict[str, Column], time: str, stretch: int = STRETCH) -> DataFrame:
    """The rows with sums over all rows of equal ``keys`` and an earlier ``time``, a whole number; 0 where there are none.

    Sums of whole stretches of time are carried over from one to the next, so that only the rows of one stretch
    meet in a task, however many share a key.
    """
    marked = rows.withColumns({"_stretch": F.floor(F.col(time) / stretch), **{f"_{name}": value for name, value in sums.items()}})
    place = [*keys, "_stretch"]
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = marked.groupBy(*place).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    carried = stretches.select(*place, *[F.sum(f"_{name}").over(before).alias(f"_carried_{name}") for name in sums])
    within = Window.partitionBy(*place).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(f"_carried_{name}", F.lit(0)) + F.coalesce(F.sum(f"_{name}").over(within), F.lit(0))
    return marked.join(carried, place).select(*rows.columns, *[total(name).alias(name) for name in sums])


def _usual_value(name: str) -> Column:
    """A text field without differences in case and outer spaces."""
    return F.upper(F.trim(F.coalesce(name, F.lit(""))))


def with_history(payments: DataFrame) -> DataFrame:
    """Payments that name a client, with ``n_earlier`` and sums over the client's earlier payments."""
    amount = F.greatest(F.col("montant").cast("double"), F.lit(0.0))
    known = payments.where("client_id is not null").select(
        "transaction_id",
        "client_id",
        "timestamp_transaction",
        _micros(F.col("timestamp_transaction")).alias("at"),
        F.round(F.log1p(F.coalesce(amount, F.lit(0.0))) * UNITS).cast("bigint").alias("size"),
        _usual_value("methode_paiement").alias("method"),
        _usual_value("pays").alias("country"),
    )
    one, size = F.lit(1).cast("bigint"), F.col("size")
    out = earlier_sums(known, ["client_id"], {"n_earlier": one, "size_sum": size, "size_squares": size * size}, "at")
    out = earlier_sums(out, ["client_id", "method"], {"n_method": one}, "at")
    return earlier_sums(out, ["client_id", "country"], {"n_country": one}, "at")


def unusual_payments(payments: DataFrame, train_until: str) -> DataFrame:
    """A score from 0 (usual) to 1 for each payment from ``train_until`` on that names a client.

    Half is as surprising as the average payment before that time. Only earlier payments of the same client, and all
    payments before ``train_until``, bear on a score. ``n_earlier`` counts the client's earlier payments.
    """
    scratch_root(payments.sparkSession)
    history = with_history(payments).checkpoint()
    start = F.lit(train_until).cast("timestamp_ntz")
    past = history.where(F.col("timestamp_transaction") < start)
    usual = past.agg(
        F.coalesce(F.avg("size"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(F.col("size").cast("double")), F.lit(0.0)).alias("variance"),
        (F.count_distinct("method") + 1).alias("methods"),
        (F.count_distinct("country") + 1).alias("countries"),
    ).first()
    n, weight = F.col("n_earlier"), F.col("n_earlier") + PRIOR_PAYMENTS
    mean = (F.col("size_sum") + PRIOR_PAYMENTS * usual.mean) / weight
    # Squares around the shrunken mean; the added unit keeps equal amounts from dividing by nothing.
    spread = F.col("size_squares") - 2 * mean * F.col("size_sum") + n * mean * mean
    variance = (F.greatest(spread, F.lit(0.0)) + PRIOR_PAYMENTS * (usual.variance + (mean - usual.mean) ** 2)) / weight + UNITS
    rarity = lambda count, values: F.log((n + values) / (F.col(count) + 1))
    surprise = (F.col("size") - mean) ** 2 / (2 * variance) + rarity("n_method", usual.methods) + rarity("n_country", usual.countries)
    # Whole thousandths again, so that the average is the same in every run.
    average = past.agg(F.sum(F.round(surprise * 1000).cast("bigint")) / F.count(F.lit(1)) / 1000).first()[0] or 1.0
    later = history.where(F.col("timestamp_transaction") >= start)
    return later.select("transaction_id", "client_id", "timestamp_transaction", "n_earlier", (surprise / (surprise + average)).alias("score"))
