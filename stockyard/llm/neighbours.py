"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector is then filed under its leaf of each
tree. A query walks all trees through one priority queue, nearest boundary first, until the
leaves it has reached hold enough candidates, which are ranked by their exact distance.

Vectors stay where they are read. Queries are few, so they go to every task, in blocks of
bounded size; a task compares all vectors of a leaf with all queries that visit it by one
matrix product and passes on only the nearest of each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import cut_lineage

#: Sampled vectors at which a branch ends.
LEAF = 64
#: Queries that are sent to the executors at a time.
QUERY_BLOCK = 20_000
#: Bytes of vectors that a task files and searches at a time.
CHUNK_BYTES = 25 << 20
#: Distances that a task holds at a time.
DISTANCES = 1 << 20


class Forest(NamedTuple):
    """Nodes of all trees. A leaf has no children; its ``share`` is its part of the sample."""

    normals: np.ndarray
    borders: np.ndarray
    children: np.ndarray
    share: np.ndarray
    roots: list[int]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int32)
        for tree, root in enumerate(self.roots):
            nodes = np.full(len(vectors), root)
            while len(inner := np.flatnonzero(self.children[nodes, 0] >= 0)):
                at = nodes[inner]
                side = np.einsum("ij,ij->i", self.normals[at], vectors[inner]) > self.borders[at]
                nodes[inner] = self.children[at, side.astype(int)]
            found[:, tree] = nodes
        return found

    def search(self, vector: np.ndarray, wanted: float) -> list[int]:
        """Leaves nearest to the vector over all trees until their shares add up to ``wanted``."""
        queue, found, held = [(-np.inf, r) for r in self.roots], [], 0.0
        while queue and held < wanted:
            crossed, node = heapq.heappop(queue)
            if self.children[node, 0] < 0:
                found.append(node)
                held += self.share[node]
                continue
            margin = float(self.normals[node] @ vector - self.borders[node])
            near, far = self.children[node, [int(margin > 0), int(margin <= 0)]]
            heapq.heappush(queue, (crossed, int(near)))
            heapq.heappush(queue, (max(crossed, abs(margin)), int(far)))
        return found


def _two_centres(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Two vectors drawn at random, moved to the middle of those nearest to them."""
    a, b = vectors[random.choice(len(vectors), 2, replace=False)]
    for _ in range(5):
        near = ((vectors - a) ** 2).sum(1) < ((vectors - b) ** 2).sum(1)
        if near.all() or not near.any():
            break
        a, b = vectors[near].mean(0), vectors[~near].mean(0)
    return a, b


def grow_forest(sample: np.ndarray, trees: int) -> Forest:
    """Splits the sample again and again across the line between two centres, down to LEAF vectors."""
    random = np.random.default_rng(7)
    normals, borders, children, share, roots = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        node = len(share)
        share.append(len(rows) / max(1, len(sample)))
        children.append([-1, -1])
        normal, border = np.zeros(sample.shape[1]), 0.0
        normals.append(normal)
        borders.append(border)
        if len(rows) > LEAF:
            a, b = _two_centres(sample[random.choice(rows, min(len(rows), 256), replace=False)], random)
            normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
            reach = sample[rows] @ normal
            border = float(np.median(reach))
            above = reach > border
            if above.any() and not above.all():
                normals[node], borders[node] = normal, border
                children[node] = [grow(rows[~above]), grow(rows[above])]
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(np.array(normals), np.array(borders), np.array(children), np.array(share), roots)


class Nearest:
    """The ``k`` nearest rows found so far of every target, ties to the smaller id."""

    def __init__(self, targets: np.ndarray, k: int):
        self.targets, self.k = targets, k
        self.squares = (targets**2).sum(1)
        #: No row farther away can be among a target's nearest.
        self.reach = np.full(len(targets), np.inf)
        self.found, self.waiting = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)], []

    def compare(self, which: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares some targets with some vectors; ``rows`` tells the vectors apart if they come again."""
        squares, step = (vectors**2).sum(1), max(1, DISTANCES // len(vectors))
        for start in range(0, len(which), step):
            asked = which[start : start + step]
            distances = self.squares[asked, None] + squares - 2 * (self.targets[asked] @ vectors.T)
            # More than the product's rounding error, so that the exact distance decides.
            slack = 1e-11 * (self.squares[asked] + squares.max())
            limit = self.reach[asked] ** 2 + slack
            if len(vectors) > self.k and len(new := np.flatnonzero(np.isinf(limit))):
                limit[new] = np.partition(distances[new], self.k - 1, axis=1)[:, self.k - 1] + 2 * slack[new]
                self.reach[asked[new]] = np.sqrt(limit[new] + slack[new])
            target, vector = np.nonzero(~(distances > limit[:, None]))
            for part in range(0, len(target), DISTANCES // 16):
                t, v = asked[target[part : part + DISTANCES // 16]], vector[part : part + DISTANCES // 16]
                # Added up one by one, as a plain loop does, so that equal vectors get equal scores.
                scores = np.sqrt(np.add.accumulate((self.targets[t] - vectors[v]) ** 2, axis=1)[:, -1])
                self.waiting.append([t, scores, ids[v], rows[v]])
        if sum(len(w[0]) for w in self.waiting) > DISTANCES:
            self.best()

    def best(self) -> list[np.ndarray]:
        """Target, score, id and row of the nearest found."""
        found = [np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True)]
        order = np.lexsort((found[3], found[2], found[1], found[0]))
        found = [x[order] for x in found]
        again = (found[0][1:] == found[0][:-1]) & (found[3][1:] == found[3][:-1])
        found = [x[np.concatenate([[True], ~again])[: len(x)]] for x in found]
        place = np.arange(len(found[0])) - np.searchsorted(found[0], found[0])
        last = place == self.k - 1
        self.reach[found[0][last]] = np.minimum(self.reach[found[0][last]], found[1][last])
        self.found, self.waiting = [x[place < self.k] for x in found], []
        return self.found


def _few_of_each(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that have ``k`` equal vectors of smaller id, since no query needs them."""
    _, kind = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, kind))
    return np.sort(order[np.arange(len(order)) - np.searchsorted(kind[order], kind[order]) < k])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 10, trees: int = 16, candidates: int = 24_000, share: float = 0.47, sample_rows: int = 20_000
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go to the
    smaller id. Each query visits leaves that hold about ``candidates`` vectors, counted
    once per tree, or ``share`` times the number of different vectors if that is more, so
    that a larger table loses no neighbours. The trees are fitted on at most
    ``sample_rows`` different vectors, those whose hash is smallest; all rows are filed and
    searched.

    Vectors that are null, all zero, or hold a null or non-finite number take no part, nor
    do those of another length than most. Of equal vectors only those with the ``k + 1``
    smallest ids are compared, since no other can be among a query's nearest; so a vector
    that fills much of the table costs no more than any other.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length.n if length else 1
    rows = rows.filter(F.size("vector") == length)
    asked = cut_lineage(rows.filter(queries).select(F.col("vec_id").alias("query_id"), "vector"))
    points = asked.groupBy("vector").agg(F.min("query_id").alias("query"))
    asked = cut_lineage(asked.join(points, "vector").select("query_id", "query"))

    # Different vectors are told apart by their hashes, so that only these are shuffled.
    kinds = rows.groupBy(F.xxhash64("vector").alias("hash")).agg(F.min("vec_id").alias("vec_id"))
    total, chosen = kinds.count(), cut_lineage(kinds.orderBy("hash").limit(sample_rows))
    sample = rows.withColumn("hash", F.xxhash64("vector")).join(F.broadcast(chosen), ["hash", "vec_id"]).dropDuplicates(["hash"]).orderBy("hash").select("vector").toArrow()
    grown = grow_forest(_vectors(sample["vector"].combine_chunks()) if sample.num_rows else np.empty((0, length)), trees)
    forest = vectors.sparkSession.sparkContext.broadcast(grown)
    wanted = max(share, candidates / max(1, total))

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [forest.value.search(v, wanted) for v in _vectors(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["query", "vector", "leaves"])

    routed = points.select("query", "vector").mapInArrow(sought, "query long, vector array<double>, leaves array<int>")
    blocks = points.count() // QUERY_BLOCK + 1
    routed = cut_lineage(routed.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks))))
    near = [rows.mapInArrow(_searched(forest, routed.filter(F.col("block") == block), k + 1), "query long, vec_id long, score double") for block in range(blocks)]

    def first(df: DataFrame, group: str, n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(group).orderBy("score", "vec_id"))
        return df.withColumn("rank", place).filter(F.col("rank") <= n)

    answers = asked.join(first(reduce(DataFrame.unionAll, near), "query", k + 1).drop("rank"), "query").filter("vec_id <> query_id")
    return first(answers, "query_id", k).select("query_id", "rank", "vec_id", "score")


def _searched(forest: Broadcast, block: DataFrame, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the ``k`` nearest of a task's rows for every query of the block."""
    found = block.select("query", "vector", "leaves").toArrow().combine_chunks()
    if not found.num_rows:
        return lambda batches: iter(())
    leaves = found["leaves"].combine_chunks()
    visitors, visited = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy()), leaves.flatten().to_numpy()
    order = np.argsort(visited, kind="stable")
    starts = np.searchsorted(visited[order], np.arange(len(forest.value.share) + 1))
    sent = block.sparkSession.sparkContext.broadcast((found["query"].to_numpy(), _vectors(found["vector"].combine_chunks()), visitors[order], starts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, targets, visitors, starts = sent.value
        nearest, done = Nearest(targets, k), 0
        for ids, vectors in _chunks(batches, CHUNK_BYTES // (8 * targets.shape[1]) + 1):
            kept = _few_of_each(ids, vectors, k)
            ids, vectors = ids[kept], vectors[kept]
            for filed in forest.value.leaves(vectors).T:
                order = np.argsort(filed, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(filed[order])) + 1):
                    leaf = filed[rows[0]]
                    which = visitors[starts[leaf] : starts[leaf + 1]]
                    if len(which):
                        nearest.compare(which, rows + done, ids[rows], vectors[rows])
            done += len(ids)
        target, scores, ids, _ = nearest.best()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries[target], ids, scores)], ["query", "vec_id", "score"])

    return search


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the batches, about ``size`` rows at a time."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch.column("vec_id").to_numpy(), _vectors(batch.column("vector"))))
            n += batch.num_rows
        if n >= size:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))
