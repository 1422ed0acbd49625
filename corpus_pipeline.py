"""Cleaning documents for training a language model, stage by stage.

``run`` applies the stages to the ``documents`` table. Each stage's result is
written as Parquet to the session's shared folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from teranga.llm import decontamination, language_id, near_duplicates, piece_sampling, secrets
from teranga.llm.storage import new_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains better than all others together.

    Where no document names its language, there is nothing to learn, and all with letters stay.
    """
    models = language_id.learn(docs, order_by=F.col("doc_id"))
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.identify(F.col("text"), models))
    known = (F.col("_found.lang") != language_id.UNDETERMINED) & (F.col("_found.score") >= 0.5)
    return found.where(known).drop("_found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Rows with equal ids but different texts are documents of their own; of equal rows one stays.
    """
    # The id, followed by some bits of the text's hash; ids beyond 2 ** 43 lose their order by that.
    text = F.xxhash64("text")
    key = F.shiftleft(F.coalesce(F.col("doc_id").cast("long"), text), 20) + F.pmod(text, F.lit(1 << 20))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_key")
    left = keyed.join(groups.where("not kept").select("_key").distinct(), "_key", "left_anti")
    repeated = groups.where("kept").groupBy("_key").count().where("count > 1").select("_key")
    once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(repeated, "_key", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), into="_matches")
    hit = decontamination.covered_words(F.col("_matches"))
    return found.where((hit == 0) | (20 * hit < decontamination.word_count(F.col("text")))).drop("_matches")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret in a text."""
    found = secrets.find_secrets(docs, secrets.learn_ratios(secrets.labelled_samples(docs)), into="_secrets")
    hidden = found.withColumn("text", secrets.redact(F.col("text"), F.col("_secrets"))).drop("_secrets")
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def cut_into_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add a sampled segmentation into the ids of a public SentencePiece model, in place of the text."""
    pieces = piece_sampling.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.withColumn("pieces", piece_sampling.encode_sampled(F.col("text"), F.col("doc_id"), pieces)).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
