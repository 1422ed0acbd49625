"""Named queries over the text tables: functions of the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import collocations, decontamination, id_files, language_id, language_model, near_duplicates, nearest_neighbours, piece_sampling, quality_rules, secrets, sharding
from .storage import new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """True for the documents that nothing is learned from: one in ``folds``, by a checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out(3))
    models = language_id.learn(documents.where("not held_out"), order_by=F.col("doc_id"))
    found = documents.select("doc_id", "held_out", language_id.identify(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles, one kept in each."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), width=3, percent=85)


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and the neural model learned from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    scores = language_model.score_texts(documents, documents.where(~_held_out(5)))
    return scores.withColumn("held_out", _held_out(5))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text; contaminated from a twentieth of its words on."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.items"))
    return found.select(
        "doc_id",
        decontamination.word_count(F.col("text")).alias("n_words"),
        decontamination.covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes; documents with equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_key"),
    )
    placed = sharding.assign_shards(rows, group=F.col("text_key"), size=F.col("size"), order=["doc_id", "text_key"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the compressed files written for them."""
    path = new_folder(spark, "token-ids")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        id_files.write_id_files(_table(spark, tables_dir, "documents"), path, file.read(), end=1)
    return id_files.read_id_checksums(spark, path)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials, keys and random strings in every document, with their places."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secrets.learn_ratios(secrets.labelled_samples(documents))
    found = secrets.find_secrets(documents, ratios)
    fixed = F.filter("secrets", lambda s: s.kind < secrets.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.spelled_out(fixed), 256).alias("base_sha256"),
        secrets.spelled_out(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    documents = quality_rules.measures(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rules = quality_rules.prose_rules()
    order = quality_rules.order_rules(documents, rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return documents.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(quality_rules.passes(rules, order)).alias("kept"),
    )


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document: its pieces, their number and checksum, and whether they decode to the text."""
    pieces = piece_sampling.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = documents.select("doc_id", piece_sampling.encode_checked(F.col("text"), F.col("doc_id"), pieces).alias("cut"))
    return cut.select(
        "doc_id",
        F.size("cut.ids").cast("long").alias("n_pieces"),
        F.hash("cut.ids").alias("pieces_hash"),
        "cut.lossless",
        F.col("cut.ids").alias("pieces"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
