"""Ranks documents for many word queries at once, by early-ending reads of impact-sorted lists.

Corpus statistics come from all documents. After that every task searches its own
documents: for each word of the queries it sorts the documents that hold it by the word's
contribution to their score. A query reads its words' lists from the top, step by step. A
document's score is at least the sum of what was read for it and at most that plus the
next contribution of each list in which it was not met yet. Reading ends when no other
document can enter the best ones and their scores are exact. Tasks return only their best
documents, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.query_blocks import query_blocks
from stockyard.llm.text_arrays import PUNCTUATION, text_bytes, text_slices, word_hashes, words
from stockyard.session import cut_lineage

#: Entries of the inverted lists that a task searches at a time.
SEARCHED = 4_000_000
#: Entries of a list that a query reads first; every further step reads as many as all before.
FIRST_READ = 64
NO_ID = -(1 << 63)


def hashed_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    data, offsets = text_bytes(batch.column("text"))
    starts, _, rows = words(data, offsets, PUNCTUATION)
    return word_hashes(data, starts, PUNCTUATION, fold_case=True), rows


class Lists:
    """Inverted lists of some documents: per term the documents that hold it, highest impact first."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.ends = np.searchsorted(terms[order], np.arange(n_terms), "right")
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.least, self.open = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of all that reach both ``floor`` and the k-th best score.

        ``least`` holds the lower ends of the scores' intervals. ``open`` holds how much of
        the unread impacts a document has behind it, since its own entry was already read.
        """
        starts, ends = self.starts[terms], self.ends[terms]
        terms, weights, starts, ends = (x[ends > starts] for x in (terms, weights, starts, ends))
        read, depth, met = starts.copy(), FIRST_READ, np.empty(0, np.int64)
        while True:
            upto = np.minimum(ends, starts + depth)
            places, owner = _ranges(read, upto)
            np.add.at(self.least, self.docs[places], weights[owner] * self.impacts[places])
            read, depth = upto, depth * 2
            unread = np.where(read < ends, weights * self.impacts[np.minimum(read, ends - 1)], 0)
            places, owner = _ranges(starts, read)
            met = np.unique(self.docs[places])
            np.add.at(self.open, self.docs[places], unread[owner])
            least, most = self.least[met], self.least[met] + unread.sum() - self.open[met]
            self.open[met] = 0
            bar = max(floor, int(np.partition(least, -k)[-k])) if len(met) >= k else floor
            near = most >= bar
            if not unread.any() or (unread.sum() < bar and (least[near] == most[near]).all()):
                self.least[met] = 0
                kept = least >= bar
                return met[kept], least[kept]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, and which range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for every row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. The
    score grows with a word's rarity and its share of the document, like BM25, but in
    integers, so that it is the same on every machine. Words that a query repeats count
    as often. Documents that share no telling word with a query are not returned.

    Equal scores rank by ``doc_id``, a null id first. Rows that repeat an id count as
    documents of their own, and so do rows of ``queries``. Null and empty texts have no
    words. Queries are read in blocks of bounded size, each compared with all documents.
    """
    found = None
    for rows in query_blocks(queries.select(F.col("item_id").cast("long"), "text")):
        best = _search(docs, rows, k)
        found = best if found is None else found.union(best)
    return found


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    hashes, owner = hashed_terms(pa.RecordBatch.from_arrays([pa.array([r.text for r in rows], pa.string())], ["text"]))
    known, terms = np.unique(hashes, return_inverse=True)
    vocabulary = context.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in text_slices(batches):
            hashes, owner = hashed_terms(batch)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            pairs, times = np.unique(owner[hit] * max(1, len(known)) + place[hit], return_counts=True)
            row, term = np.divmod(pairs, max(1, len(known)))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for x in (term.astype(np.int32), times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *packed], ["doc_id", "size", "terms", "times"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            n += np.bincount(_unpacked(batch.column(0)), minlength=len(n))
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["term", "n"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = cut_lineage(texts.mapInArrow(count, "doc_id long, size long, terms binary, times binary"))
    filled, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequent = counted.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(len(known), np.int64)
    rarity[frequent["term"].to_numpy()] = [math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in frequent["n"].to_pylist()]
    cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
    items = []
    for r, a, b in zip(rows, cuts, cuts[1:], strict=False):
        own, times = np.unique(terms[a:b], return_counts=True)
        items.append((r.item_id, own, times * rarity[own]))
    queries = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.value)
        for batch in _gathered(batches):
            ids, sizes = batch["doc_id"].to_numpy(), batch["size"].to_numpy()
            terms, times = (_unpacked(batch[name]) for name in ("terms", "times"))
            docs = np.repeat(np.arange(len(ids)), pc.binary_length(batch["terms"]).to_numpy() // 4)
            length = 25 + 75 * sizes * filled // total
            times = times.astype(np.int64)
            lists = Lists(terms, docs, 1_000_000_000 * times // (1000 * times + 8 * length[docs]), len(vocabulary.value), len(ids))
            for i, (_, own, weights) in enumerate(queries.value):
                so_far, scores = best[i]
                hits, new = lists.best(own, weights, k, max(1, int(scores[-1])) if len(scores) == k else 1)
                so_far, scores = np.concatenate([so_far, ids[hits]]), np.concatenate([scores, new])
                order = np.lexsort((so_far, -scores))[:k]
                best[i] = so_far[order], scores[order]
        sizes = [len(scores) for _, scores in best]
        ids = [item for (item, _, _), n in zip(queries.value, sizes, strict=True) for _ in range(n)]
        found = [np.concatenate([b[j] for b in best] or [np.empty(0, np.int64)]) for j in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, pa.int64()), *map(pa.array, found)], ["item", "item_id", "doc_id", "score"])

    best = counted.filter("length(terms) > 0").mapInArrow(search, "item long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), np.int32)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until their lists have SEARCHED entries."""
    gathered, size = [], 0
    for batch in batches:
        gathered.append(batch)
        size += batch.column("terms").nbytes // 4
        if size >= SEARCHED:
            yield pa.Table.from_batches(gathered)
            gathered, size = [], 0
    if gathered:
        yield pa.Table.from_batches(gathered)
