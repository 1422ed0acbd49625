"""Benchmark passages in training documents, found with suffix arrays.

The documents of a task are shards of training text. Each shard gets an array of
its word suffixes in sorted order; suffixes that don't start with any benchmark
words are left out of it, which changes no search result. The suffixes of the
benchmark, equal windows once, are then binary-searched in every shard's array.
Neighbouring hits join to the longest verbatim matches, with their places in
document and item. Work and memory grow with the hit words, not with all pairs
of equal places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .storage import new_folder
from .words import NOT_ALPHANUMERIC, hashed_words, mix, slices

#: Words that must agree for a passage to count.
WINDOW = 13
#: Words of a suffix that must occur at the start of a benchmark suffix for it to enter the array.
SEED = 4
#: Words of benchmark text searched in one pass over the documents.
BLOCK_WORDS = 2_000_000
#: Suffixes sorted at once.
SHARD_SUFFIXES = 50_000

PASSAGES = "array<struct<item_id:string,start:int,item_start:int,length:int>>"
MATCHES = f"struct<passages:{PASSAGES},items:array<string>>"


@dataclass
class BenchmarkBlock:
    """The words of some benchmark items and their distinct windows, which are numbered from 0."""

    items: np.ndarray
    #: Word hashes of all items, and for each word its place in its item, its item, and the window it starts (-1: none).
    words: np.ndarray
    place: np.ndarray
    owner: np.ndarray
    number: np.ndarray
    #: For each window one word place where it occurs, its words, and the bounds in ``members`` of the items that hold it.
    #: Windows of the same items have the same bounds.
    first: np.ndarray
    length: np.ndarray
    member_start: np.ndarray
    member_end: np.ndarray
    members: np.ndarray
    #: For each length the sorted hashes of how the windows begin, and the windows in that order.
    beginnings: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[str], texts: pa.Array, window: int) -> BenchmarkBlock:
        """Windows are all runs of ``window`` words, and shorter items as a whole."""
        words, rows = hashed_words(texts, NOT_ALPHANUMERIC)
        counts = np.diff(rows)
        owner = np.repeat(np.arange(len(items)), counts)
        place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
        need = np.minimum(counts, window)
        starts = np.flatnonzero(place + need[owner] <= counts[owner])
        own_length = need[owner[starts]]
        lengths = np.unique(own_length).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        for length in lengths:
            of_length = own_length == length
            hashes[of_length] = mix(_seeds(words, starts[of_length], length) + np.uint64(length))
        _, index, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        number = np.full(len(words), -1)
        number[starts] = numbers
        pairs = np.unique(numbers * len(items) + owner[starts])
        members = pairs % max(len(items), 1)
        bounds = np.searchsorted(pairs // max(len(items), 1), np.arange(len(index) + 1))
        same_items = np.add.reduceat(mix(members.astype(np.uint64) + np.uint64(1)), bounds[:-1]) if len(index) else hashes
        _, one, shared = np.unique(same_items, return_index=True, return_inverse=True)
        block = cls(
            np.array(items, dtype=object), words, place, owner, number,
            starts[index], own_length[index], bounds[:-1][one][shared], bounds[1:][one][shared], members,
        )
        for length in lengths:
            windows = np.flatnonzero(block.length == length)
            begin = _seeds(words, block.first[windows], min(SEED, length))
            order = np.argsort(begin)
            block.beginnings[length] = begin[order], windows[order]
        return block


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``starts`` to before ``ends``, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _sort_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words of each suffix as a byte string that sorts like them."""
    columns = words[starts[:, None] + np.arange(length)[None, :]].astype(">u8")
    return np.ascontiguousarray(columns).view(f"S{8 * length}").reshape(-1)


def _search(words: np.ndarray, rows: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """All word places of a training shard where a benchmark window occurs, and the window's number."""
    found = [(np.zeros(0, np.int64),) * 2]
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(words))
    for length, (begins, windows) in block.beginnings.items():
        whole = np.flatnonzero(left >= length)
        own = _seeds(words, whole, min(SEED, length))
        among = _among(own, begins)
        starts, own = whole[among], np.unique(own[among])
        wanted = windows[_spread(np.searchsorted(begins, own, "left"), np.searchsorted(begins, own, "right"))]
        targets = _sort_keys(block.words, block.first[wanted], length)
        for at in range(0, len(starts), SHARD_SUFFIXES):
            shard = starts[at : at + SHARD_SUFFIXES]
            keys = _sort_keys(words, shard, length)
            order = np.argsort(keys, kind="stable")
            first = np.searchsorted(keys, targets, "left", sorter=order)
            end = np.searchsorted(keys, targets, "right", sorter=order)
            found.append((shard[order[_spread(first, end)]], np.repeat(wanted, end - first)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _seeds(words: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    h = np.zeros(len(starts), np.uint64)
    for k in range(seed):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
    return h


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array; a small table of their low bits rules most out first."""
    mask = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, bool)
    table[ordered & mask] = True
    maybe = np.flatnonzero(table[values & mask])
    out = np.zeros(len(values), bool)
    if len(ordered):
        at = np.minimum(np.searchsorted(ordered, values[maybe]), len(ordered) - 1)
        out[maybe] = ordered[at] == values[maybe]
    return out


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    size = min(len(a), len(b))
    at, step = 0, 64
    while at < size:
        end = min(at + step, size)
        differ = np.flatnonzero(a[at:end] != b[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, 2 * step
    return size


def _longest(places: np.ndarray, numbers: np.ndarray, block: BenchmarkBlock) -> np.ndarray:
    """Rows of first place, benchmark place and number of windows: verbatim matches that hold all windows found.

    ``places`` ascend. No match can be made longer at either end.
    """
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    matches: list[tuple[int, int, int]] = []
    for begin, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(places)]):
        at = begin
        while at < end:
            target = int(block.first[numbers[at]])
            after = _agreeing(numbers[at:end], block.number[target:])
            before = _agreeing(numbers[begin:at][::-1], block.number[:target][::-1])
            while matches and matches[-1][0] >= max(at - before, begin):
                matches.pop()
            matches.append((at - before, target - before, before + after))
            at += after
    out = np.array(matches, np.int64).reshape(-1, 3)
    out[:, 0] = places[out[:, 0]]
    return out


def _matches(texts: pa.Array, block: BenchmarkBlock, window: int) -> pa.Array:
    """Longest verbatim matches of each text with the block's items, and all items that share a window with it."""
    words, rows = hashed_words(texts, NOT_ALPHANUMERIC)
    places, numbers = _search(words, rows, block)
    order = np.argsort(places, kind="stable")
    places, numbers = places[order], numbers[order]
    full = block.length[numbers] == window
    long = _longest(places[full], numbers[full], block)
    short = np.column_stack([places[~full], block.first[numbers[~full]], block.length[numbers[~full]]])
    long[:, 2] += window - 1
    start, target, length = np.concatenate([long, short]).T
    order = np.argsort(start, kind="stable")
    start, target, length = start[order], target[order], length[order]
    document = np.searchsorted(rows, start, "right") - 1
    passages = pa.StructArray.from_arrays(
        [
            pa.array(block.items[block.owner[target]], pa.string()),
            pa.array((start - rows[document]).astype(np.int32)),
            pa.array(block.place[target].astype(np.int32)),
            pa.array(length.astype(np.int32)),
        ],
        names=["item_id", "start", "item_start", "length"],
    )
    # Windows of the same items count once for a text.
    lists = np.unique(np.column_stack([np.searchsorted(rows, places, "right") - 1, block.member_start[numbers], block.member_end[numbers]]), axis=0)
    holders = np.repeat(lists[:, 0], lists[:, 2] - lists[:, 1]) * len(block.items) + block.members[_spread(lists[:, 1], lists[:, 2])]
    holders = np.unique(holders)
    names = pa.array(block.items[holders % len(block.items)], pa.string())
    return pa.StructArray.from_arrays(
        [_lists(document, passages, len(texts)), _lists(holders // len(block.items), names, len(texts))], names=["passages", "items"]
    )


def _lists(row: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """Values as one list for each row; ``row`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), values)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[BenchmarkBlock]:
    items, texts, words = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        words += len(row[1]) // 2 + 1
        if words >= BLOCK_WORDS:
            yield BenchmarkBlock.of(items, pa.array(texts, pa.string()), window)
            items, texts, words = [], [], 0
    if items:
        yield BenchmarkBlock.of(items, pa.array(texts, pa.string()), window)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, into: str = "matches"
) -> DataFrame:
    """The documents with a column ``into``: what each text shares with benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared by their words
    (letters, digits and everything outside ASCII, ASCII capitals lowered). A
    match has ``window`` words or more, or all words of a shorter item.
    ``passages`` are verbatim matches that can't be made longer and together hold
    every matching word; ``start`` and ``item_start`` count words from 0. Where
    several items hold a passage, it names one of them; ``items`` lists all.
    Items without words, and texts that are NULL or empty, match nothing. An
    existing column ``into`` is replaced.

    The benchmark is read in blocks of bounded size, and each block is sent to
    the tasks for one pass over the documents. One block needs no shuffle. Of more,
    one at a time is searched, and its matches are written to the shared folder
    and joined to the documents by a digest of the text.
    """
    blocks = _blocks(benchmark, window)
    some = [block for block in (next(blocks, None), next(blocks, None)) if block]
    if not some:
        return documents.withColumn(into, _nothing())
    if len(some) == 1:
        return documents.withColumn(into, _matcher(some[0], window)(F.col(text)))
    path = new_folder(documents.sparkSession, "passages")
    texts = documents.select(F.sha2(F.col(text), 256).alias("digest"), F.col(text).alias("text"))
    for block in chain(some, blocks):
        # Not deterministic, so that the filter doesn't run the search a second time.
        found = texts.select("digest", _matcher(block, window).asNondeterministic()("text").alias("found"))
        found.where(F.size("found.items") > 0).groupBy("digest").agg(F.first("found").alias("found")).write.mode("append").parquet(path)
    digest = f"_{into}_digest"
    merged = documents.sparkSession.read.parquet(path).groupBy(F.col("digest").alias(digest)).agg(
        F.struct(
            F.array_sort(F.flatten(F.collect_list("found.passages")), lambda a, b: a.start - b.start).alias("passages"),
            F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items"),
        ).cast(MATCHES).alias(into)
    )
    joined = documents.drop(into).withColumn(digest, F.sha2(F.col(text), 256)).join(merged, digest, "left").drop(digest)
    return joined.withColumn(into, F.coalesce(into, _nothing()))


def _nothing() -> Column:
    return F.struct(F.array().cast(PASSAGES).alias("passages"), F.array().cast("array<string>").alias("items"))


def _matcher(block: BenchmarkBlock, window: int):
    @F.arrow_udf(MATCHES)
    def matcher(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([_matches(texts.slice(0, 0), block, window), *[_matches(part.column(0), block, window) for part in slices(batch)]])

    return matcher


def word_count(text: Column) -> Column:
    """Number of words of a text by the rule of ``find_passages``; 0 for NULL."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        counts = [np.diff(hashed_words(part.column(0), NOT_ALPHANUMERIC)[1]) for part in slices(batch)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(text)


def covered_words(matches: Column) -> Column:
    """Number of a document's words that lie in any of its matches."""
    ordered = F.array_sort(F.transform(matches.passages, lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("end"))))
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        ordered,
        state,
        lambda done, m: F.struct(
            (done.n + F.greatest(F.lit(0), m.end - F.greatest(m.start, done.end))).cast("long").alias("n"),
            F.greatest(done.end, m.end).alias("end"),
        ),
        lambda done: done.n,
    )
