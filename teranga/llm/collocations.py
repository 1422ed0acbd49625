"""Collocations: phrases whose words stand together far more often than apart.

Every word occurrence opens a window of the words that follow it in its piece of
text, padded with NULL up to the length of the longest phrase. Only these longest
windows are counted over the documents. A phrase opens as many windows as it
occurs, so ROLLUP over the window's columns sums them into the counts of all
shorter phrases, down to the number of all words.

Most windows are too rare to matter. Two passes therefore count phrases in hash
buckets first, which needs bounded memory at any input size: words and pairs, then
longer phrases made of pairs that may be frequent. A window ends where the phrase
from its start gets into a bucket that stays below the least count. No phrase that
reaches that count loses an occurrence by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import stored
from .words import cut_long_texts, hash_spans, lowered, mix, slices, spans_as_strings, text_bytes, word_spans

#: Characters that end a piece of text; no phrase reaches across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Characters that separate the words of a piece.
BLANKS = b" \t"
#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Hash buckets are 2 to this power. A task counts in as many bytes.
SIEVE_BITS = 26
#: Languages up to which their word counts are sent to every task.
BROADCAST_LANGUAGES = 100_000
#: Windows that a task holds before it adds up equal ones.
HELD_WINDOWS = 500_000
_SEGMENT = 1 << 16
_FULL = 255


class PieceWords:
    """The words of some texts: where they are, their hashes, and which have a next word in their piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, offsets = text_bytes(texts)
        self.data = data
        self.starts, self.ends, rows = word_spans(data, offsets, PIECE_ENDS + BLANKS)
        self.row = np.repeat(np.arange(len(texts)), np.diff(rows))
        self.words = hash_spans(data, self.starts, self.ends)
        ending = np.zeros(256, bool)
        ending[list(PIECE_ENDS)] = True
        piece = np.append(0, np.cumsum(ending[data], dtype=np.int32))[self.starts]
        self.joined = np.zeros(len(self.words), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        names, bounds = text_bytes(langs)
        self.lang = mix(hash_spans(names, bounds[:-1], bounds[1:], lower=False))

    def phrases(self, longest: int, sieve: np.ndarray | None = None, known: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, where phrases of so many words begin, and their buckets.

        Up to ``known`` words, only phrases whose buckets are in the sieve are given and go on.
        """
        at = np.arange(len(self.words))
        state = mix(self.words ^ self.lang[self.row])
        joined = self.joined
        for k in range(longest):
            if k:
                on = joined[at + k - 1]
                at, state = at[on], state[on]
                state = mix(state + self.words[at + k])
            buckets = (state >> np.uint64(64 - SIEVE_BITS)).astype(np.uint32)
            if k < known:
                on = (sieve[buckets >> 3] >> (7 - (buckets & 7)).astype(np.uint8) & 1).astype(bool)
                at, state, buckets = at[on], state[on], buckets[on]
                if k == 1:
                    # All pairs within a frequent phrase are frequent.
                    joined = np.zeros(len(joined), bool)
                    joined[at] = True
            yield at, buckets


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, PieceWords]]:
    for batch in batches:
        for part in slices(cut_long_texts(batch, PIECE_ENDS)):
            yield part, PieceWords(part.column(0), part.column(1))


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for each hash bucket: whether its phrases together occur ``least`` times or more."""
    pairs = _frequent_buckets(documents, 0, min(longest, 2), least, None)
    return pairs | _frequent_buckets(documents, 2, longest, least, pairs) if longest > 2 else pairs


def _frequent_buckets(documents: DataFrame, known: int, longest: int, least: int, sieve: np.ndarray | None) -> np.ndarray:
    """The same for phrases of more than ``known`` words, given the sieve for shorter ones."""
    enough = min(least, _FULL)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SIEVE_BITS, np.uint8)
        for _, own in _pieces(batches):
            found = np.sort(np.concatenate([buckets for _, buckets in own.phrases(longest, sieve, known)][known:]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
            kinds, more = found[first], np.diff(np.append(first, len(found)))
            # A sum that is cut off at 255 still tells whether it reached the least count.
            counts[kinds] = np.minimum(counts[kinds] + more, _FULL)
        used = np.flatnonzero(counts)
        for bounds in np.split(used, np.flatnonzero(np.diff(used // _SEGMENT)) + 1):
            if len(bounds):
                columns = [[bounds[0] // _SEGMENT], [(bounds % _SEGMENT).astype("<u2").tobytes()], [counts[bounds].tobytes()]]
                kinds = [pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["segment", "places", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, places, counts in zip(*(batch.column(k) for k in range(3))):
                own = sums.setdefault(segment.as_py(), np.zeros(_SEGMENT, np.uint16))
                at = np.frombuffer(places.as_py(), "<u2")
                own[at] = np.minimum(own[at] + np.frombuffer(counts.as_py(), np.uint8), _FULL)
        for segment, own in sums.items():
            bits = np.packbits(own >= enough).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits], pa.binary())], names=["segment", "bits"])

    counted = documents.mapInArrow(count, "segment int, places binary, counts binary")
    frequent = np.zeros((1 << SIEVE_BITS) // 8, np.uint8)
    # At most a bit for each bucket comes back.
    for row in counted.repartition("segment").mapInArrow(add_up, "segment int, bits binary").toLocalIterator():
        at = row["segment"] * _SEGMENT // 8
        frequent[at : at + _SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return frequent


def count_windows(documents: DataFrame, sieve: np.ndarray, longest: int) -> DataFrame:
    """``lang``, the words ``w1`` to ``w<longest>`` of each window, padded with NULL, and its count ``n``."""
    names = ["lang", *[f"w{k + 1}" for k in range(longest)], "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table in _windows(batches):
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows >= HELD_WINDOWS:
                held = held.group_by(names[:-1], use_threads=False).aggregate([("n", "sum")]).rename_columns(names)
                if held.num_rows >= HELD_WINDOWS // 2:
                    yield from held.to_batches(max_chunksize=50_000)
                    held = None
        if held is not None:
            yield from held.to_batches(max_chunksize=50_000)

    def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for part, own in _pieces(batches):
            if not len(own.words):
                continue
            length = np.zeros(len(own.words), np.int64)
            for k, (at, _) in enumerate(own.phrases(longest, sieve, longest)):
                length[at] = k + 1
            _, first, code = np.unique(own.words, return_index=True, return_inverse=True)
            langs = part.column(1).dictionary_encode()
            lang = langs.indices.to_numpy()[own.row]
            columns, which = [], lang.astype(np.int64)
            for k in range(longest):
                # The k-th column looks k words ahead.
                ahead = np.append(code[k:], np.full(min(k, len(code)), -1))
                columns.append(np.where(length > k, ahead, -1))
                which = np.unique(which * (len(first) + 1) + columns[-1] + 1, return_inverse=True)[1]
            _, row, n = np.unique(which, return_index=True, return_counts=True)
            strings = spans_as_strings(lowered(own.data), own.starts[first], own.ends[first])
            words = [strings.take(pa.array(c[row], mask=c[row] < 0)) for c in columns]
            yield pa.table([langs.dictionary.take(pa.array(lang[row])), *words, pa.array(n)], names=names)

    fields = [f"{name} string" for name in names[:-1]]
    return documents.mapInArrow(count, ", ".join([*fields, "n long"]))


def phrase_counts(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases that occur ``least`` times or more; size 0 counts all words."""
    columns = [f"w{k + 1}" for k in range(longest)]
    whole = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    prefixes = whole.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    # A prefix that ends in padding repeats a shorter one.
    kept = prefixes.withColumn("size", size).where((F.col("size") == longest - F.bit_count("left_out")) & ((F.col("n") >= least) | (F.col("size") == 0)))
    return kept.select("lang", F.concat_ws(" ", *columns).alias("phrase"), "size", "n")


def cut_score() -> Column:
    """``floor(1000 * a * n / (l * r))``, exact beyond 64 bits."""
    exact = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    above, below = F.lit(1000) * exact("a", 17) * exact("n", 17), exact("l", 19) * exact("r", 19)
    return F.call_function("div", above, below)


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, first: int = 2000) -> DataFrame:
    """The best ``first`` phrases of 2 to ``longest`` words for each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``text`` and ``lang``; other columns are ignored. A NULL or
    empty text has no words, and a NULL ``lang`` counts as ``und``. ASCII capitals
    are lowered. ``a`` is how often the phrase occurs, ``n`` the number of all
    words, and ``l`` and ``r`` how often the two parts occur into which the phrase
    falls most easily: the cut with the smallest ``score = floor(1000 * a * n / (l * r))``,
    and of equal ones the earliest. Phrases that occur only within a longer one are
    left out. Ties in rank go to the more frequent phrase, then to the smaller one
    in byte order. Repeated rows count each. An empty table gives an empty result.
    """
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    windows = count_windows(texts, frequent_phrases(texts, longest, least), longest)
    counts = stored(phrase_counts(windows, longest, least))
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    part = lambda name, column: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(column))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    totals = counts.where("size = 0").select("lang", "n")
    # One row for each language.
    cuts = cuts.join(F.broadcast(totals) if totals.count() <= BROADCAST_LANGUAGES else totals, "lang")
    cuts = cuts.withColumn("score", cut_score())
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase lies within a longer one as often as within one that is a single word longer.
    shorter = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    within = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    listed = own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return listed.where(F.col("rank") <= first).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
