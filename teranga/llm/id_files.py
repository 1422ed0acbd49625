"""Token ids of documents in compressed files.

A file table has one row for each run of documents: their ids and token counts,
and the tokens of all of them coded as one run of independent blocks (see
``id_coder``). Runs follow each other in ascending ``doc_id`` order.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.taskcontext import TaskContext

from . import id_coder
from .words import SPACES, cut_long_texts, hash_spans, slices, text_bytes, word_spans

#: Tokens from which a run is closed; one longer document still makes one run.
RUN_TOKENS = 1_000_000
#: Bytes of text encoded at once.
SLICE = 500_000
#: Words whose tokens a task remembers.
KNOWN_WORDS = 400_000
#: Punctuation that is split from the end of a word, as the tokenizer does.
_ENDINGS = np.zeros(256, bool)
_ENDINGS[list(b".,;:!?)]}")] = True

FILE_SCHEMA = "part int, run int, n_ids long, doc_ids array<long>, n_tokens array<long>, ids binary"


def _tokenizer(tokenizer_json: str):
    """The tokenizer of this process: a worker runs many tasks, and memory for a new one in each would add up."""
    from tokenizers import Tokenizer

    # Tasks bring along their own copy of this module, so the registry of modules holds what outlives them.
    held = sys.modules.setdefault("_teranga_tokenizers", ModuleType("_teranga_tokenizers")).__dict__
    if held.get("source") != tokenizer_json:
        held.update(source=tokenizer_json, tokenizer=Tokenizer.from_str(tokenizer_json))
    return held["tokenizer"]


class WordEncoder:
    """Encodes texts word by word and remembers the tokens of each word.

    It fits tokenizers whose tokens never span ASCII white space and drop it. Closing
    punctuation after a letter or digit is a word of its own to them as well.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = _tokenizer(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def encode_long(self, text: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode`` for a single text, which is cut at white space so that work arrays stay small."""
        parts = cut_long_texts(pa.RecordBatch.from_arrays([text], names=["text"]), SPACES, size=SLICE).column(0)
        ids = np.concatenate([*(self.encode(parts.slice(k, 1), end)[0][:-1] for k in range(len(parts))), [np.int32(end)]])
        return ids, np.array([len(ids)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and how many each has."""
        data, offsets = text_bytes(texts)
        starts, ends, _ = word_spans(data, offsets, SPACES)
        starts, ends = _split_endings(data, starts, ends)
        rows = np.searchsorted(starts, offsets)
        hashes = hash_spans(data, starts, ends, lower=False)
        kinds, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, kinds, starts[first], ends[first])
        at = np.searchsorted(self.hashes, kinds)
        place, size = self.starts[at][which], self.sizes[at][which]
        # An end token follows the last word of each text.
        place, size = np.insert(place, rows[1:], -1), np.insert(size, rows[1:], 1)
        firsts = np.cumsum(size) - size
        ids = np.append(self.tokens, np.int32(end))[np.repeat(place - firsts, size) + np.arange(size.sum())] if len(size) else self.tokens[:0]
        ids[firsts[place < 0]] = end
        return ids, np.add.reduceat(size, rows[:-1] + np.arange(len(rows) - 1)) if len(texts) else size

    def _learn(self, data: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(kinds, self.hashes, assume_unique=True))
        found, sizes = [self.tokens], []
        # In small lots: the tokenizer needs far more memory for a word than its ids do.
        for lot in np.array_split(new, len(new) // 1000 + 1):
            words = [data[starts[k] : ends[k]].tobytes().decode() for k in lot.tolist()]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), np.int32))
        sizes = np.array(sizes, np.int64)
        hashes = np.concatenate([self.hashes, kinds[new]])
        order = np.argsort(hashes)
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.hashes = hashes[order]
        self.tokens = np.concatenate(found)


def _split_endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part one closing mark from words that have a letter or digit just before it."""
    long = ends - starts > 1
    before = data[np.maximum(ends - 2, 0)] if len(ends) else data[:0]
    plain = ((before | 32) >= 97) & ((before | 32) <= 122) | (before >= 48) & (before <= 57)
    cut = ends[long & plain & _ENDINGS[data[ends - 1]]] - 1 if len(ends) else ends
    return np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))


def write_id_files(documents: DataFrame, path: str, tokenizer_json: str, end: int) -> None:
    """Encode every text and write a file table to ``path``, which must not exist yet.

    ``documents`` has ``doc_id`` (whole numbers; NULL comes first) and ``text``;
    other columns are ignored. A NULL or empty text is only its ``end``. Rows that
    repeat a ``doc_id`` follow each other by their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, run = WordEncoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            every = np.concatenate(ids)
            columns = [[part], [run], [len(every)], [pa.concat_arrays(doc_ids).to_pylist()], [np.concatenate(sizes)], [id_coder.encode(every)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "run", "n_ids", "doc_ids", "n_tokens", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for piece in slices(batch, size=SLICE):
                encode_ = encoder.encode_long if piece.num_rows == 1 else encoder.encode
                new, counts = encode_(piece.column(1), end)
                doc_ids.append(piece.column(0))
                sizes.append(counts)
                ids.append(new)
                held += len(new)
                if held >= RUN_TOKENS:
                    yield row()
                    doc_ids, sizes, ids, held, run = [], [], [], 0, run + 1
        if doc_ids:
            yield row()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for every document of a file table; ``start`` counts the ids before it."""
    return _read(spark, path, "ids array<int>")


def read_id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_id_files``, with the CRC-32 of each document's ids (as little-endian 32-bit numbers) in their place."""
    return _read(spark, path, "ids_crc32 long")


def _read(spark: SparkSession, path: str, column: str) -> DataFrame:
    table = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each run: a few hundred for each terabyte of text.
    earlier = Window.orderBy("part", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.select("part", "run", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first"))
    whole = column.startswith("ids ")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, sizes, first, run = (batch.column(c)[k] for c in range(4))
                ids = id_coder.decode(run.as_py())
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                if whole:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                else:
                    plain = ids.astype("<u4")
                    last = pa.array([zlib.crc32(plain[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first.as_py() + ends - sizes), pa.array(sizes), last],
                    names=["doc_id", "start", "n_tokens", column.split()[0]],
                )

    runs = table.select("part", "run", "doc_ids", "n_tokens", "ids").join(starts, ["part", "run"])
    runs = runs.select("doc_ids", "n_tokens", "first", "ids")
    return runs.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")
