"""Language identification by prediction by partial matching.

Each language has a byte model of variable order, learned from labelled texts:
a tree of contexts, each with the bytes seen after it. A byte is predicted from
the longest known context; a context that has not seen it pays an escape and
passes on to the next shorter one (method C: a context with ``n`` bytes, ``d`` of
them different, escapes with probability ``d / (n + d)``). The counts are frozen
after training, so the exact code length of a text is a sum over its positions,
and the language with the shortest code wins.

The trees of all languages are laid over each other. A node has one code length
for each language, and a text's positions are looked up with numpy for all
languages at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .words import text_bytes

#: The prediction for a text without letters.
UNDETERMINED = "und"
#: Longest context, in bytes.
ORDER = 3
#: Bytes of labelled text that each language is learned from.
TRAINING_BYTES = 500_000
#: Texts of a language that are drawn before the bytes are counted.
TRAINING_TEXTS = 2_000
#: Bytes of text looked up at once.
_SLICE = 2_000_000


@dataclass
class ByteModels:
    """Byte models of several languages over one tree.

    ``symbols`` maps a byte to its number (0: never seen). ``children[m]`` maps a
    run of ``m + 1`` symbols and one more symbol to the longer run (0: never seen).
    ``cost[m]`` is the code length in nats of the last byte of a run after a
    context of full order, ``skip[m]`` what a context of ``m`` bytes adds when it
    doesn't know the next byte.
    """

    languages: list[str]
    symbols: np.ndarray
    children: list[np.ndarray]
    cost: list[np.ndarray]
    skip: list[np.ndarray]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Nats that each text (row) takes under each language (column)."""
        n, width, order = len(data), int(self.symbols.max()) + 1, len(self.cost) - 1
        symbol = self.symbols[data]
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
        # runs[m][i]: the known run of m + 1 bytes that starts at i
        runs = [symbol]
        for m in range(order):
            longer = np.zeros(n, np.int32)
            if n > m + 1:
                longer[: n - m - 1] = self.children[m][runs[m][: n - m - 1] * width + symbol[m + 1 :]]
                longer[left <= m + 1] = 0
            runs.append(longer)
        total = self.cost[0][symbol]
        for m in range(1, order + 1):
            # A position whose run of m + 1 bytes is unknown pays for the context of m bytes, if that is known.
            ends = runs[m][: n - m] if n > m else runs[m][:0]
            known = np.flatnonzero(ends)
            unknown = np.flatnonzero((ends == 0) & (runs[m - 1][: len(ends)] > 0) & (left[: len(ends)] > m))
            total[known + m] = self.cost[m][ends[known]]
            total[unknown + m] += self.skip[m][runs[m - 1][unknown]]
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            sums[some] = np.add.reduceat(total, offsets[some], axis=0, dtype=np.float64)
        return sums

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """The best language of each text, and its probability if all languages are equally likely before."""
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        data, offsets = text_bytes(texts)
        cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // _SLICE)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            part = offsets[start : end + 1]
            lengths = self.code_lengths(data[part[0] : part[-1]], part - part[0])
            best.append(lengths.argmin(axis=1))
            score.append(1 / np.exp(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -700)).sum(axis=1))
        names = np.array(self.languages, dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], names=["lang", "score"]
        )


def train(texts: dict[str, list[bytes]], order: int = ORDER) -> ByteModels:
    """Count the contexts of every language's texts and work out all code lengths."""
    languages = sorted(texts)
    seen = np.unique(np.concatenate([np.frombuffer(b"".join(texts[name]), np.uint8) for name in languages]))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    grams, counts = [], []
    for m in range(order + 1):
        own = []
        for name in languages:
            codes = [np.zeros(0, np.int64)]
            for text in texts[name]:
                symbol = symbols[np.frombuffer(text, np.uint8)].astype(np.int64)
                code = np.zeros(max(0, len(symbol) - m), np.int64)
                for k in range(m + 1):
                    code = code * width + symbol[k : len(symbol) - m + k]
                codes.append(code)
            own.append(np.unique(np.concatenate(codes), return_counts=True))
        # Number 0 of each length stands for every unknown run.
        every = np.concatenate([[-1], np.unique(np.concatenate([codes for codes, _ in own]))])
        table = np.zeros((len(every), len(languages)))
        for k, (codes, n) in enumerate(own):
            table[np.searchsorted(every, codes), k] = n
        grams.append(every)
        counts.append(table)

    children, cost, skip = [], [], [np.zeros((1, len(languages)), np.float32)]
    total, kinds = counts[0].sum(axis=0), (counts[0] > 0).sum(axis=0)
    unseen = np.log((total + kinds) / kinds) + np.log(256)
    cost.append(np.where(counts[0] > 0, np.log((total + kinds) / np.maximum(counts[0], 1)), unseen))
    for m in range(1, order + 1):
        every = grams[m][1:]
        context = np.searchsorted(grams[m - 1], every // width)
        shorter = np.searchsorted(grams[m - 1], every % width**m)
        after = np.zeros((len(grams[m - 1]), len(languages)))
        kinds = np.zeros_like(after)
        np.add.at(after, context, counts[m][1:])
        np.add.at(kinds, context, counts[m][1:] > 0)
        escape = np.log(np.where(kinds > 0, after + kinds, 1) / np.maximum(kinds, 1))
        seen_here = np.log(np.maximum((after + kinds)[context], 1) / np.maximum(counts[m][1:], 1))
        passed_on = escape[context] + cost[m - 1][shorter]
        cost.append(np.vstack([np.zeros((1, len(languages))), np.where(counts[m][1:] > 0, seen_here, passed_on)]))
        skip.append(escape.astype(np.float32))
        child = np.zeros(len(grams[m - 1]) * width, np.int32)
        child[context * width + every % width] = np.arange(1, len(every) + 1)
        children.append(child)
    return ByteModels(languages, symbols, children, [c.astype(np.float32) for c in cost], skip)


def labelled_texts(
    documents: DataFrame, order_by: Column, texts: int = TRAINING_TEXTS, size: int = TRAINING_BYTES
) -> dict[str, list[bytes]]:
    """Some whole texts of each language in ``lang``, in the pseudo-random order of a hash of ``order_by``.

    At most ``texts`` texts are drawn for a language, and of these as many as it
    takes to reach ``size`` bytes. Rows without text or language are passed over.
    """
    labelled = documents.where("text is not null and lang is not null")
    share = {r["lang"]: min(1.0, texts / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return {}
    place = F.pmod(F.xxhash64(order_by, F.lit("order")), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))
    drawn = labelled.where(place < wanted).select("lang", F.col("text").cast("binary").alias("text"), place.alias("place"))
    before = Window.partitionBy("lang").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("before", F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0)))
    out: dict[str, list[bytes]] = {}
    for row in drawn.where(F.col("before") < size).select("lang", "text").toLocalIterator():
        out.setdefault(row["lang"], []).append(bytes(row["text"]))
    return {name: some for name, some in out.items() if any(some)}


def identify(text: Column, models: ByteModels | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``lang`` is ``und`` and the score 0 for a text that is NULL or has no letter,
    and for every text if there was nothing to learn from. Equal code lengths go
    to the language that is first by name.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if models is None:
        return undetermined

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return models.predict(texts)

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(undetermined)


def learn(documents: DataFrame, order_by: Column, order: int = ORDER) -> ByteModels | None:
    """Models from a bounded sample of labelled documents; None if there are none."""
    texts = labelled_texts(documents, order_by)
    return train(texts, order) if texts else None
