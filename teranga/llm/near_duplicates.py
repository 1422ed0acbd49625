"""Near-duplicate documents by min-hash bands, bottom-k sketches and exact Jaccard similarity.

Every text becomes the set of its distinct word shingles. Texts with equal sets
form a class and go on as one row. Of each set, ``BANDS`` keys are kept, each made
of the smallest values under ``ROWS`` hash functions. Two sets of similarity s share
one key with probability s ** ROWS, so similar classes meet under some key, and
those that only share common phrases hardly ever do.

Classes that meet are filtered by their sketches, the ``k`` smallest shingle hashes,
and are linked only after their full sets are compared. Two texts of similarity 0.85
share half of 32 sketch values but for about one pair in a million. They miss each
other under all keys once in 50 million pairs, and once in 300,000 at 0.8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import connected_components
from .storage import stored
from .words import hashed_words, mix, shingles, slices

#: Values kept of a text's shingle hashes.
SKETCH_SIZE = 32
#: Keys of a set, and hash functions behind each key.
BANDS, ROWS = 24, 4
#: Shingles that one task compares with each other at a time.
CELL_SHINGLES = 400_000
#: Sets that one task compares with each other at a time.
CELL_SETS = 1000

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty for a text without words."""
    hashes, rows = hashed_words(column)
    runs, firsts = shingles(hashes, rows, width)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        yield np.unique(runs[start:end])


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys of each set, one row for each; zeros for an empty set."""
    keys = np.zeros((len(sets), BANDS), np.uint64)
    full = np.array([len(s) > 0 for s in sets], bool)
    if full.any():
        sizes = np.array([len(s) for s in sets])[full]
        values, firsts = np.concatenate(sets), np.cumsum(sizes) - sizes
        for k, factor in enumerate(_FACTORS):
            band = k // ROWS
            keys[full, band] = mix(keys[full, band] ^ np.minimum.reduceat(values * factor, firsts)) + np.uint64(band)
    return keys


def sketches(documents: DataFrame, width: int, k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, set size, two checks that identify the set, its ``k`` smallest hashes, and its keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, first, second, kept = [], [], [], []
                sets = list(shingle_sets(part.column(1), width))
                keys = band_keys(sets).view(np.int64).ravel()
                for values in sets:
                    sizes.append(len(values))
                    first.append(values.sum(dtype=np.uint64))
                    second.append(mix(values).sum(dtype=np.uint64))
                    kept.append(values[:k].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(first, np.uint64).view(np.int64)),
                        pa.array(np.array(second, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.cumsum([0, *map(len, kept)]), pa.int32()),
                            pa.array(np.concatenate([*kept, np.zeros(0, np.int64)])),
                        ),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(keys)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def meetings(classes: DataFrame, percent: int) -> DataFrame:
    """``(group, node)``: the classes that share a key, once for all keys that the same classes share.

    A set so small that one shingle more makes it too different has no partner.
    """
    keyed = classes.where(100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1)).select(
        F.col("rep").alias("node"), F.explode("bands").alias("group")
    )
    shared = (
        keyed.groupBy("group")
        .agg(F.count("*").alias("n"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .where("n > 1")
        .groupBy("n", "least", "who")
        .agg(F.min("group").alias("group"))
    )
    return keyed.join(shared.select("group"), "group")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of all pairs of sorted sets."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    firsts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    sizes = np.diff(np.append(firsts, len(values)))
    firsts, sizes = firsts[sizes > 1], sizes[sizes > 1]
    out = np.zeros((n, n), np.float32)
    if not len(firsts):
        return out
    # Values held by exactly the same sets count together, as one weighted column.
    marks = mix(np.arange(1, n + 1, dtype=np.uint64))
    within = np.repeat(firsts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    held = np.add.reduceat(marks[owner[within]], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    _, columns, weights = np.unique(held, return_index=True, return_counts=True)
    for at in range(0, len(columns), 4096):
        part = columns[at : at + 4096]
        held_by = np.zeros((n, len(part)), np.float32)
        lengths = sizes[part]
        rows = np.repeat(firsts[part] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        held_by[owner[rows], np.repeat(np.arange(len(part)), lengths)] = 1
        out += (held_by * weights[at : at + 4096].astype(np.float32)) @ held_by.T
    return out


def near_pairs(sketched: list[np.ndarray], sizes: np.ndarray, percent: int, k: int = SKETCH_SIZE) -> np.ndarray:
    """Boolean matrix: which pairs of sets can be similar, by their sizes and their ``k`` smallest values.

    The number of values that two sketches share bounds the estimate from the
    sketch of their union; pairs under half of it are left out. Sketches that hold
    the whole sets are compared exactly.
    """
    shared = overlaps(sketched)
    least, most = np.minimum(sizes[:, None], sizes[None, :]), np.maximum(sizes[:, None], sizes[None, :])
    near = np.where(most <= k, 100 * shared >= percent * (least + most - shared), shared >= np.minimum(least, k) // 2)
    near &= 100 * least >= percent * most
    np.fill_diagonal(near, False)
    return near


def linked_pairs(sets: list[np.ndarray], percent: int, k: int = SKETCH_SIZE) -> np.ndarray:
    """Boolean matrix: which pairs of sets have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    linked = np.zeros((len(sets), len(sets)), bool)
    near = near_pairs([s[:k] for s in sets], sizes, percent, k)
    some = np.flatnonzero(near.any(axis=1))
    if len(some) == 0:
        return linked
    shared = overlaps([sets[i] for i in some]).astype(np.int64)
    union = sizes[some][:, None] + sizes[some][None, :] - shared
    linked[np.ix_(some, some)] = near[np.ix_(some, some)] & (100 * shared >= percent * union)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = np.zeros(len(linked), bool)
            frontier = np.array([i])
            while len(frontier):
                reached[frontier] = True
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~reached)
            root[reached] = i
    return root


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, k: int = SKETCH_SIZE, cell_shingles: int = CELL_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``documents`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Two documents are linked if their sets of ``width``-word shingles
    have a Jaccard similarity of at least ``percent`` in a hundred.
    ``component_id`` is the smallest ``doc_id`` reachable over links. Fewer words
    than ``width`` form one shingle. A text that is NULL or has no words has an
    empty set and is linked with nothing. Rows that repeat a ``doc_id`` stay, and
    count as one document for the component; a row without ``doc_id`` is its own
    group, without an id, and is kept.

    Classes that share a key are first compared by their sketches; what may be
    similar gathers in clusters, whose full sets are compared. Both comparisons run
    in cells of bounded size: small groups share a cell, a large one is dealt over a
    grid of cells in which every two members meet. A cell returns a spanning forest
    of its links, not the pairs.
    """
    signatures = stored(sketches(documents, width, k))
    keys = ["set_a", "set_b", "n_shingles"]
    classes = (
        signatures.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*keys)
        .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    )
    own = classes.select(F.col("rep").alias("node"), "n_shingles", "sketch")
    met = _dealt(stored(meetings(classes, percent)).withColumn("weight", F.lit(1)), CELL_SETS)
    clusters = connected_components(_links_by_sketches(met.join(own, "node"), percent, k))
    sizes = own.groupBy("node").agg(F.greatest(F.max("n_shingles"), F.lit(cell_shingles // CELL_SETS)).alias("weight"))
    members = stored(clusters.withColumnRenamed("component", "group").join(sizes, "node"))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(_dealt(members, cell_shingles), "node")
    links = connected_components(_links_by_texts(texts, width, percent, k))
    of_class = classes.select(*keys, "rep").join(links.withColumnRenamed("node", "rep"), "rep", "left")
    group = F.coalesce("component", "rep", "doc_id")
    return signatures.join(of_class, keys, "left").select(
        "doc_id",
        "n_shingles",
        group.alias("component_id"),
        F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"),
    )


def _dealt(members: DataFrame, capacity: int) -> DataFrame:
    """``(node, group, cell)``: every two members of a group meet in some cell of at most about twice the capacity."""
    weights = members.groupBy("group").agg(F.sum("weight").alias("total"))
    bins = (weights.agg(F.sum("total")).first()[0] or 0) // capacity + 1
    parts = F.ceil(F.col("total") / capacity).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = members.join(weights, "group").withColumn("parts", parts).withColumn("own", own)
    grid = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.col("group").alias("bin"), F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
    )
    # A cell of one part with itself adds nothing: its members meet in every other cell of that part.
    grid = F.filter(grid, lambda cell: cell.i != cell.j)
    shared_bin = F.array(F.struct(F.pmod(F.xxhash64("group"), F.lit(bins)).alias("bin"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    return cells.select("node", "group", F.explode(F.when(F.col("parts") > 1, grid).otherwise(shared_bin)).alias("cell"))


def _forest(table: pa.Table, linked: Callable[[int, int], np.ndarray]) -> pa.Table:
    """A spanning forest of the links within each group of a cell; ``linked`` gives them for a run of rows."""
    nodes, group = table.column("node").to_numpy(), table.column("group").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(nodes)]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            root = _roots(linked(start, end))
            joined = np.flatnonzero(root != np.arange(end - start))
            a.append(nodes[start:end][joined])
            b.append(nodes[start:end][root[joined]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _links_by_sketches(members: DataFrame, percent: int, k: int) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        sizes = table.column("n_shingles").to_numpy()
        values = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64)
        sketched = np.split(values, np.cumsum(np.minimum(sizes, k))[:-1])
        return _forest(table, lambda start, end: near_pairs(sketched[start:end], sizes[start:end], percent, k))

    return members.groupBy("cell").applyInArrow(compare, "a long, b long")


def _links_by_texts(members: DataFrame, width: int, percent: int, k: int) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, width)]
        return _forest(table, lambda start, end: linked_pairs(sets[start:end], percent, k))

    return members.groupBy("cell").applyInArrow(compare, "a long, b long")
