"""Approximate nearest neighbours by cosine, from a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample; then every vector goes to
a leaf. A query visits leaves best first: a priority queue holds the branches not
yet taken, by the similarity of their centres. How many leaves a query visits is
calibrated: some queries are compared with all vectors, and visits widen until
the leaves visited hold the wanted share of their true neighbours.

Vectors and queries meet in cells. Neighbouring leaves form a region; a cell holds
some vectors of a region and some of the queries that visit leaves in it. Cells have
a bounded size, so a crowded leaf is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .expressions import sampled
from .storage import stored

#: Numbers in the sample that the tree is fitted on; it holds as many vectors as fit into that.
SAMPLE_VALUES = 4_000_000
#: Vectors of a leaf, about, as long as the sample allows for so many leaves.
LEAF_ROWS = 250
#: Vectors of the sample in a leaf at least.
LEAF_SAMPLE = 16
BRANCHES = 8
#: Queries that are compared with all vectors to calibrate the visits.
CALIBRATION_QUERIES = 300
#: Most vectors and queries of one cell.
CELL_ROWS = 20_000
CELL_QUERIES = 2_000
#: Similarities that may differ by rounding alone.
_CLOSE = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two tables, each summed in the same way."""
    return np.clip((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1)), -1, 1)


@dataclass
class Tree:
    """Cluster centres; ``children[k]`` are the places of those below centre ``k``, and none for a leaf."""

    centres: np.ndarray
    children: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_rows: int) -> Tree:
        """Split unit vectors by k-means until a cluster has at most ``leaf_rows`` of them or only equal ones."""
        draw = np.random.default_rng(7)
        tree, waiting = cls(vectors.mean(axis=0, keepdims=True), [np.zeros(0, int)]), [(0, vectors)]
        while waiting:
            node, own = waiting.pop()
            if len(own) <= leaf_rows:
                continue
            centres, label = _k_means(own, BRANCHES, draw)
            if len(centres) < 2:
                continue
            tree.children[node] = np.arange(len(tree.children), len(tree.children) + len(centres))
            tree.centres = np.concatenate([tree.centres, centres])
            for k, place in enumerate(tree.children[node].tolist()):
                tree.children.append(np.zeros(0, int))
                waiting.append((place, own[label == k]))
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, always going on to the most similar centre."""
        place = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if len(below) and len(rows):
                best = np.argmax(vectors[rows] @ self.centres[below].T, axis=1)
                waiting += [(child, rows[best == k]) for k, child in enumerate(below.tolist())]
            else:
                place[rows] = node
        return place

    def regions(self, counts: dict[int, int], most: int) -> dict[int, int]:
        """For each leaf the highest branch above it that holds at most ``most`` vectors, or the leaf itself."""
        held = [0] * len(self.children)
        for node in reversed(range(len(held))):
            # Branches come after the one that they grow from.
            held[node] = counts.get(node, 0) + sum(held[child] for child in self.children[node].tolist())
        found, waiting = {}, [(0, None)]
        while waiting:
            node, region = waiting.pop()
            if region is None and (held[node] <= most or not len(self.children[node])):
                region = node
            waiting += [(child, region) for child in self.children[node].tolist()]
            if not len(self.children[node]):
                found[node] = region
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best first: always the branch whose centre is the most similar of all that were passed."""
        near = -(self.centres @ query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not len(below):
                yield node
            for child in below.tolist():
                heapq.heappush(queue, (near[child], child))


def _k_means(vectors: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """At most ``k`` centres of unit length, and the nearest one's place for each vector."""
    centres = np.unique(vectors[draw.choice(len(vectors), min(k, len(vectors)), replace=False)], axis=0)
    for _ in range(rounds):
        label = np.argmax(vectors @ centres.T, axis=1)
        used, label = np.unique(label, return_inverse=True)
        sums = np.stack([vectors[label == j].sum(axis=0) for j in range(len(used))])
        norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres[used])
    label = np.argmax(vectors @ centres.T, axis=1)
    used, label = np.unique(label, return_inverse=True)
    return centres[used], label


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not NULL, and its numbers are finite and not all 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and cosine of the ``k`` nearest vectors of each query; ties go to the smaller id."""
    near = unit(queries) @ unit(vectors).T
    if near.shape[1] > k:
        least = np.partition(near, -k, axis=1)[:, -k]
        query, row = np.nonzero(near >= least[:, None] - _CLOSE)
    else:
        query, row = np.divmod(np.arange(near.size), near.shape[1])
    score = np.empty(len(query))
    for at in range(0, len(query), 100_000):
        part = slice(at, at + 100_000)
        score[part] = cosine(queries[query[part]], vectors[row[part]])
    order = np.lexsort([ids[row], -score, query])
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[kept], score[kept]


def _leading(frame: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key, with their ``place``."""
    return frame.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    ``vectors`` has ``vec_id`` (whole numbers, each in one row) and ``embedding`` (lists of numbers); other columns
    are ignored. ``is_query`` marks the queries. ``score`` is the cosine; ties go to the smaller ``vec_id``. A
    query is no neighbour of its own. Vectors without a direction (see ``usable``), rows without ``vec_id``, and
    vectors of another length than most take no part. ``recall`` is the share of true neighbours that visits are
    widened to reach, measured on ``CALIBRATION_QUERIES`` queries; a query visits more leaves while they hold too
    few vectors. With no usable vectors the result is empty.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among a query's nearest, and all queries with
    equal vectors share one search. So large groups of copies are reduced first.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size("embedding").alias("width")
    )
    widths = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = widths["width"]
    kind = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    rows = rows.where(F.col("width") == width).withColumn("kind", kind).drop("width")
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "kind")
    kept = stored(_leading(rows, ["kind"], ["vec_id"], k + 1))
    asked = _leading(rows.where("is_query"), ["kind"], ["vec_id"], 1).select("kind", "embedding")

    total = kept.count()
    tree = _fit(kept, total, width)
    placed = stored(_place(kept, tree))
    counts = dict(placed.groupBy("leaf").count().collect())
    n_visits = _calibrate(placed, asked, tree, k, recall)
    regions = tree.regions(counts, CELL_ROWS)
    wanted = stored(_visit(asked, tree, counts, regions, n_visits, k + 1))

    # One row for each leaf: its region, and into how many parts the region's vectors and queries are cut.
    asks, held = dict(wanted.groupBy("region").count().collect()), Counter()
    for leaf, n in counts.items():
        held[regions[leaf]] += n
    cuts = [(leaf, region, -(-held[region] // CELL_ROWS), -(-asks.get(region, 0) // CELL_QUERIES)) for leaf, region in regions.items()]
    cuts = F.broadcast(spark.createDataFrame(cuts, "leaf long, region long, row_parts int, query_parts int"))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    one = lambda parts, key: F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    candidates = placed.join(cuts, "leaf").where("query_parts > 0").withColumn("row_part", one("row_parts", "vec_id"))
    candidates = candidates.select("region", "row_part", every("query_parts").alias("query_part"), "leaf", "vec_id", "embedding")
    asking = wanted.join(cuts.drop("leaf").distinct(), "region").withColumn("query_part", one("query_parts", "kind"))
    asking = asking.select("region", every("row_parts").alias("row_part"), "query_part", "leaves", "kind", "embedding")

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        names, kinds = ["kind", "vec_id", "score"], asked.column("kind")
        found = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]
        if own.num_rows and asked.num_rows:
            ids, leaf, vectors = own.column("vec_id").to_numpy(), own.column("leaf").to_numpy(), _matrix(own.column("embedding"))
            queries, leaves = _matrix(asked.column("embedding")), asked.column("leaves").combine_chunks()
            visitor = np.repeat(np.arange(len(queries)), leaves.value_lengths().to_numpy())
            leaves = leaves.flatten().to_numpy()
            for at in np.unique(leaf).tolist():
                rows, visitors = np.flatnonzero(leaf == at), visitor[leaves == at]
                if len(visitors):
                    query, row, score = _best(ids[rows], vectors[rows], queries[visitors], k + 1)
                    found.append((visitors[query], ids[rows[row]], score))
        query, ids, score = map(np.concatenate, zip(*found))
        order = np.lexsort([ids, -score, query])
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) <= k]
        return pa.table([kinds.take(pa.array(query[order])), pa.array(ids[order]), pa.array(score[order])], names=names)

    cell = ["region", "row_part", "query_part"]
    schema = f"kind {kept.schema['kind'].dataType.simpleString()}, vec_id long, score double"
    found = candidates.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(search, schema)
    nearest_ = _leading(found, ["kind"], [F.desc("score"), "vec_id"], k + 1)
    listed = nearest_.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f.vec_id != F.col("query_id")), 1, k)
    ranked = queries.join(listed, "kind").select("query_id", F.posexplode(others).alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def _fit(kept: DataFrame, total: int, width: int) -> Tree:
    rows = max(SAMPLE_VALUES // width, 100)
    sample = _matrix(sampled(kept, rows, F.col("vec_id"), total).select("embedding").toArrow().column(0))
    return Tree.fit(unit(sample), max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // total))


def _place(kept: DataFrame, tree: Tree) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(unit(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "leaf"])

    kind = kept.schema["embedding"].dataType.simpleString()
    return kept.select("vec_id", "embedding").mapInArrow(place, f"vec_id long, embedding {kind}, leaf long")


def _calibrate(placed: DataFrame, asked: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the wanted share of true neighbours lies in them."""
    some = sampled(asked, CALIBRATION_QUERIES, F.col("kind")).select("embedding").toArrow()
    if not some.num_rows:
        return 1
    queries = _matrix(some.column(0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, row, score = _best(batch.column(0).to_numpy(), _matrix(batch.column(1)), queries, k + 1)
                columns = [pa.array(query), *(batch.column(c).take(pa.array(row)) for c in (0, 2)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "vec_id", "leaf", "score"])

    found = placed.mapInArrow(compare, "query long, vec_id long, leaf long, score double")
    # The nearest of all is the query itself.
    true = _leading(found, ["query"], [F.desc("score"), "vec_id"], k + 1).where("place > 1").select("query", "leaf").toArrow()
    if not true.num_rows:
        return 1
    visited = [{leaf: n for n, leaf in enumerate(tree.visits(q), 1)} for q in unit(queries)]
    needed = np.sort([visited[q][leaf] for q, leaf in zip(*(c.to_pylist() for c in true.columns))])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def _visit(asked: DataFrame, tree: Tree, counts: dict[int, int], regions: dict[int, int], n_visits: int, least: int) -> DataFrame:
    """A row for each query and region, with the leaves that it visits there."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places, leaves = [], [], []
            for k, query in enumerate(unit(_matrix(batch.column(1))) if batch.num_rows else []):
                held, visited = 0, {}
                for n, leaf in enumerate(tree.visits(query)):
                    if n >= n_visits and held >= least:
                        break
                    if leaf in counts:
                        held += counts[leaf]
                        visited.setdefault(regions[leaf], []).append(leaf)
                row += [k] * len(visited)
                places += visited.keys()
                leaves += visited.values()
            own = [column.take(pa.array(row, pa.int64())) for column in batch.columns[:2]]
            lists = [pa.array(places, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*own, *lists], names=["kind", "embedding", "region", "leaves"])

    kinds = [f"{name} {asked.schema[name].dataType.simpleString()}" for name in ("kind", "embedding")]
    return asked.select("kind", "embedding").mapInArrow(visit, ", ".join([*kinds, "region long, leaves array<long>"]))
