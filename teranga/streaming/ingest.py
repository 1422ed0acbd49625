"""The payment and rate consumers as checkpointed Structured Streaming queries.

Each micro-batch goes through ``foreachBatch``.  All of a batch's outputs are
written under ``batch_id=N`` with ``overwrite``, and every read of earlier
output leaves batches ``>= N`` out, so a retried batch replaces what a failed
attempt left and adds nothing twice.  Restarting from the checkpoint resumes
after the last committed batch.

Layout under the job's output folder:

- ``seen/``: ``(kafka_partition, kafka_offset)`` of every message processed,
  sorted, so a landing copy in a later batch counts once; a batch reads only
  the offset ranges it covers;
- ``rejects/``: invalid messages with their reason codes;
- ``payments/`` or ``rates/``: the rows appended to the store;
- ``arrivals/``: transaction id and arrival order of every stored payment;
- ``withdrawn/``: stored payments that a message read later, but arrived
  earlier, took the place of (both payment stream only);
- ``anomalies/``: one anomaly row per rule hit (payment stream only);
- ``anomaly_messages/``: the hits as keyed JSON, unless a broker sink is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from teranga import schemas
from teranga.operators.ingest import BROADCAST_KEYS, first_valid_arrivals, restrict_to_keys
from teranga.operators.messages import PAYMENT_KEYS, distinct_messages, judge_payments, judge_rates, to_stored_rates
from teranga.operators.publish import anomaly_messages
from teranga.operators.rules import detect_message_anomalies
from teranga.sinks.writers import publish_messages, write_batch

MESSAGE_KEYS = ["kafka_partition", "kafka_offset"]
# What a batch keeps of each judged payment message; the message itself is kept if it is rejected.
JUDGED = [*MESSAGE_KEYS, "kafka_ts", *PAYMENT_KEYS, "_montant_exact", "reasons", "is_valid"]
BATCH_ID = T.StructField("batch_id", T.LongType())

SEEN = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()), BATCH_ID])
REJECTS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        BATCH_ID,
    ]
)
STORED_PAYMENTS = T.StructType([*schemas.PAYMENTS.fields, BATCH_ID])
WITHDRAWN = T.StructType([*schemas.PAYMENTS.fields, T.StructField("stored_in", T.LongType()), BATCH_ID])
ARRIVALS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField(
            "arrival",
            T.StructType(
                [
                    T.StructField("kafka_ts", T.TimestampNTZType()),
                    T.StructField("kafka_partition", T.IntegerType()),
                    T.StructField("kafka_offset", T.LongType()),
                ]
            ),
        ),
        BATCH_ID,
    ]
)
STORED_RATES = T.StructType([*schemas.RATES.fields, BATCH_ID])
STORED_ANOMALIES = T.StructType([*schemas.ANOMALIES.fields, BATCH_ID])
MESSAGES_OUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), BATCH_ID])


@dataclass(frozen=True)
class Output:
    """One ``batch_id``-partitioned output folder of a stream job."""

    path: str
    schema: T.StructType

    def create(self, spark: SparkSession) -> None:
        """Make the folder exist (empty, unless it already holds batches) so that the first batch can read it."""
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("batch_id").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of committed earlier batches only."""
        return self.read(spark).where(F.col("batch_id") < batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)


def _offset_ranges(msgs: DataFrame):
    """A filter on the offset range that ``msgs`` covers in each topic partition.

    One row per topic partition comes back to the driver, a number fixed by
    the topic, not by the data.  The filter reaches the Parquet reader, whose
    row-group statistics skip files of batches whose offsets lie elsewhere.
    """
    bounds = (
        msgs.groupBy("kafka_partition")
        .agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
        .collect()
    )
    cond = F.lit(False)
    for b in bounds:
        cond = cond | ((F.col("kafka_partition") == b.kafka_partition) & F.col("kafka_offset").between(b.lo, b.hi))
    return cond


def _unseen(batch: DataFrame, seen: Output, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's messages, once each, leaving out those processed by earlier batches.

    Returns the batch's distinct messages (cached if compared with earlier
    ones; the caller unpersists them) and those not seen before.  Only the part
    of the seen-key log within the batch's offset ranges is read: a landing copy
    has the offsets of its original.
    """
    msgs = distinct_messages(batch)
    if seen.before(batch.sparkSession, batch_id).isEmpty():
        return msgs, msgs
    msgs = msgs.persist()
    in_ranges = _offset_ranges(msgs)
    earlier_keys = seen.before(batch.sparkSession, batch_id).where(in_ranges).select(*MESSAGE_KEYS)
    earlier = restrict_to_keys(earlier_keys, msgs, MESSAGE_KEYS)
    return msgs, msgs.join(earlier, MESSAGE_KEYS, "left_anti")


class PaymentIngest:
    """foreachBatch handler of the payment stream.

    Decodes and judges each new message, quarantines invalid ones, appends the
    first valid arrival of every transaction id not yet stored, and stores and
    publishes one anomaly row per rule hit of every message (repeats and
    rejected payments included, as the anomaly history requires).

    Batches can come in any order.  A message that arrived before the one stored
    in an earlier batch takes its place: the old row is listed as withdrawn, and
    ``current_payments`` leaves it out.

    ``summaries`` names functions of the newly stored payments, such as daily
    totals.  Their rows are written per batch like all other output, so a
    retried batch replaces its share, and are added up on reading.  The same
    function of the withdrawn payments follows with ``sign`` -1.
    """

    def __init__(self, out: str, stored_payments_path: str | None = None, anomaly_sink: dict | None = None, summaries: dict | None = None):
        self.out = out.rstrip("/")
        self.stored_payments_path = stored_payments_path
        self.anomaly_sink = anomaly_sink
        self.seen = Output(f"{self.out}/seen", SEEN)
        self.rejects = Output(f"{self.out}/rejects", REJECTS)
        self.payments = Output(f"{self.out}/payments", STORED_PAYMENTS)
        self.arrivals = Output(f"{self.out}/arrivals", ARRIVALS)
        self.withdrawn = Output(f"{self.out}/withdrawn", WITHDRAWN)
        self.anomalies = Output(f"{self.out}/anomalies", STORED_ANOMALIES)
        self.messages = Output(f"{self.out}/anomaly_messages", MESSAGES_OUT)
        self.summaries = summaries or {}
        self.summary_outputs: dict[str, Output] = {}
        # Metrics of the last batch, for monitoring; restart-safe running totals
        # come from the stateful counters in ``teranga.streaming.monitors``.
        self.last_batch_metrics: dict = {}

    def prepare(self, spark: SparkSession) -> None:
        for name, summarise in self.summaries.items():
            fields = summarise(spark.createDataFrame([], schemas.PAYMENTS)).schema.fields
            self.summary_outputs[name] = Output(f"{self.out}/{name}", T.StructType([*fields, T.StructField("sign", T.IntegerType()), BATCH_ID]))
        outputs = (self.seen, self.rejects, self.payments, self.arrivals, self.withdrawn, self.anomalies, self.messages)
        for output in (*outputs, *self.summary_outputs.values()):
            output.create(spark)

    def current_payments(self, spark: SparkSession) -> DataFrame:
        """The payments that the stream has stored, without those withdrawn since."""
        gone = self.withdrawn.read(spark).select("transaction_id", F.col("stored_in").alias("batch_id"))
        return self.payments.read(spark).join(gone, ["transaction_id", "batch_id"], "left_anti").drop("batch_id")

    def _store(self, judged: DataFrame, n: int, batch_id: int, tag: Column) -> tuple[DataFrame, DataFrame]:
        """Write the first arrivals among ``n`` valid messages and what they replace; returns the rows stored and those withdrawn."""
        spark = judged.sparkSession
        arrivals = first_valid_arrivals(judged, with_order=True)
        nothing_before = self.arrivals.before(spark, batch_id).isEmpty()
        # Many keys meet the stored payments in one join. Fewer, or those that earlier batches are searched for, are used several times.
        one_join = nothing_before and n > BROADCAST_KEYS
        if not one_join:
            arrivals = arrivals.persist()
        try:
            added = arrivals
            if self.stored_payments_path:
                base = spark.read.schema(schemas.PAYMENTS).parquet(self.stored_payments_path).select("transaction_id")
                base = base if one_join else restrict_to_keys(base, arrivals, ["transaction_id"], n)
                added = added.join(base, "transaction_id", "left_anti")
            if nothing_before:
                added = added.withColumn("stored_in", F.lit(None).cast("bigint")).persist()
            else:
                # Each batch stores at most one row for an id, and the earliest arrival of all is the current one.
                earlier = restrict_to_keys(self.arrivals.before(spark, batch_id), arrivals, ["transaction_id"], n)
                first = F.min(F.struct("arrival", "batch_id")).alias("first")
                earlier = earlier.groupBy("transaction_id").agg(first).select("transaction_id", F.col("first.arrival").alias("before"), F.col("first.batch_id").alias("stored_in"))
                added = added.join(earlier, "transaction_id", "left").where("before is null or arrival < before").persist()
            try:
                names = [f.name for f in schemas.PAYMENTS.fields]
                self.payments.write(added.select(*names, tag), batch_id)
                self.arrivals.write(added.select("transaction_id", "arrival", tag), batch_id)
                replaced = added.where("stored_in is not null").select("transaction_id", "stored_in")
                old = self.payments.before(spark, batch_id).withColumnRenamed("batch_id", "stored_in")
                if nothing_before or replaced.isEmpty():
                    old = spark.createDataFrame([], old.schema)
                else:
                    old = restrict_to_keys(old, replaced, ["transaction_id", "stored_in"], n)
                self.withdrawn.write(old.select(*names, "stored_in", tag), batch_id)
            finally:
                added.unpersist()
        finally:
            arrivals.unpersist()
        return tuple(o.read(spark).where(F.col("batch_id") == batch_id).select(*names) for o in (self.payments, self.withdrawn))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cached, unseen = _unseen(batch, self.seen, batch_id)
        metrics = Observation(f"payment_batch_{batch_id}")
        judged = (
            judge_payments(unseen)
            .select(*JUDGED, F.when(~F.col("is_valid"), F.col("msg_value")).alias("msg_value"))
            .observe(metrics, F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("is_valid")).alias("rejected"))
            .persist()
        )
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            self.rejects.write(
                judged.where(~F.col("is_valid")).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value", "reasons", tag),
                batch_id,
            )
            stored, withdrawn = self._store(judged, judged.where("is_valid").count(), batch_id, tag)
            for name, output in self.summary_outputs.items():
                given, taken = (self.summaries[name](rows).withColumn("sign", F.lit(sign)) for rows, sign in ((stored, 1), (withdrawn, -1)))
                output.write(given.unionByName(taken).select("*", tag), batch_id)
            hits = detect_message_anomalies(judged, keep_amount_value=True).persist()
            try:
                stored_hits = hits.select(
                    *[F.col(f.name) for f in schemas.ANOMALIES.fields if f.name != "resolu"], F.lit(False).alias("resolu")
                ).select(*[f.name for f in schemas.ANOMALIES.fields], tag)
                self.anomalies.write(stored_hits, batch_id)
                encoded = anomaly_messages(hits)
                if self.anomaly_sink:
                    publish_messages(encoded, self.anomaly_sink, part=str(batch_id))
                else:
                    self.messages.write(encoded.select("*", tag), batch_id)
            finally:
                hits.unpersist()
            self.seen.write(judged.select(*MESSAGE_KEYS, tag).sortWithinPartitions(*MESSAGE_KEYS), batch_id)
            self.last_batch_metrics = {"batch_id": batch_id, **metrics.get}
        finally:
            judged.unpersist()
            cached.unpersist()


class RateIngest:
    """foreachBatch handler of the rate stream: decode, default, judge and append valid rates."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.seen = Output(f"{self.out}/seen", SEEN)
        self.rejects = Output(f"{self.out}/rejects", REJECTS)
        self.rates = Output(f"{self.out}/rates", STORED_RATES)

    def prepare(self, spark: SparkSession) -> None:
        for output in (self.seen, self.rejects, self.rates):
            output.create(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cached, unseen = _unseen(batch, self.seen, batch_id)
        judged = judge_rates(unseen).persist()
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            self.rejects.write(
                judged.where(~F.col("is_valid")).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value", "reasons", tag),
                batch_id,
            )
            self.rates.write(to_stored_rates(judged.where("is_valid")).select("*", tag), batch_id)
            self.seen.write(judged.select(*MESSAGE_KEYS, tag).sortWithinPartitions(*MESSAGE_KEYS), batch_id)
        finally:
            judged.unpersist()
            cached.unpersist()


def start_foreach_batch(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` through ``handler`` with a checkpoint; ``available_now`` drains what exists and stops."""
    handler.prepare(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_payment_ingest(stream: DataFrame, out: str, checkpoint: str, stored_payments_path: str | None = None, anomaly_sink: dict | None = None, summaries: dict | None = None, **trigger) -> PaymentIngest:
    """Run the payment consumer over ``stream``; waits when the trigger drains and stops."""
    handler = PaymentIngest(out, stored_payments_path, anomaly_sink, summaries)
    query = start_foreach_batch(stream, handler, checkpoint, **trigger)
    if trigger.get("available_now", True):
        query.awaitTermination()
    return handler


def run_rate_ingest(stream: DataFrame, out: str, checkpoint: str, **trigger) -> RateIngest:
    """Run the rate consumer over ``stream``; waits when the trigger drains and stops."""
    handler = RateIngest(out)
    query = start_foreach_batch(stream, handler, checkpoint, **trigger)
    if trigger.get("available_now", True):
        query.awaitTermination()
    return handler
