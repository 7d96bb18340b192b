"""Groups texts that share most of their word shingles, by a blocked sparse matrix product.

The corpus is a sparse matrix: a row per text, a column per shingle. Its product with its
own transpose counts the shingles that two texts share. Sizes bound what is worth
multiplying. Two texts of which one has n shingles are alike only if they share at least
``similarity`` times n, so they meet in the columns that are left when each text skips
that many less one of its most frequent columns. Columns that a single text uses are
dropped. Texts that meet, directly or over others, form small clusters; each is multiplied
in blocks, and a block returns its groups instead of all pairs.

Most texts are unlike all others and never get so far. By the same bound, a text that has
one alike shares a known number of any sample of its shingles, so one shuffle of the
shingles with the least hashes sets apart those that are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.text_arrays import WHITE_SPACE, mix, text_bytes, text_slices, window_hashes, word_hashes, words
from stockyard.session import cut_lineage

#: Texts and shingles that a block may have, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
#: Columns that are multiplied at a time.
COLUMNS = 4096
#: Stands for a null id, so that such rows join like others.
NO_ID = -(1 << 63)


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's different shingles of ``size`` words, sorted, and the row of each.

    A row with fewer words has one shingle, all of its words. A-Z count as lower case.
    """
    data, offsets = text_bytes(batch.column("text"))
    starts, _, owner = words(data, offsets, WHITE_SPACE)
    hashes = word_hashes(data, starts, WHITE_SPACE, fold_case=True)
    windows = window_hashes(hashes, size)
    whole = owner[: len(windows)] == owner[size - 1 :] if len(windows) else np.empty(0, bool)
    found, rows = [windows[whole]], [owner[: len(windows)][whole]]
    counts = np.bincount(owner, minlength=batch.num_rows)
    for short in range(1, size):
        row = np.flatnonzero(counts == short)
        found.append(window_hashes(hashes, short)[np.searchsorted(owner, row)])
        rows.append(row)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], rows[new]


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked if the shingles they share are at least ``percent`` of those that
    either has. ``component_id`` is the smallest ``doc_id`` reachable by links, the row's
    own included. ``docs`` has ``doc_id`` and ``text``; other columns are ignored.

    Equal sets of shingles are compared once, however many rows have them. A row without
    words is linked with nothing. A null id keeps its row and names a component only if all
    ids in it are null. Repeated rows are returned as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("twin", F.xxhash64("text"))
    found = cut_lineage(texts.mapInArrow(_described(size, percent), "id long, twin long, n long, set long, known long"))
    # The least id that is not missing names the set; (id, twin) names one row that has it.
    sets = found.filter("n > 0").groupBy("set").agg(
        F.min(F.nullif("id", F.lit(NO_ID))).alias("first"), F.min(F.struct("id", "twin")).alias("row"), F.first("n").alias("n"), F.sum("known").alias("known")
    )
    tokens = texts.mapInArrow(_sampled(size, percent), "shingle long, set long")
    same = Window.partitionBy("shingle")
    seen = tokens.withColumn("least", F.min("set").over(same)).withColumn("most", F.max("set").over(same))
    met = seen.filter("least < most").groupBy("set").agg(F.count("*").alias("met"))
    enough = F.col("known") + F.coalesce("met", F.lit(0)) >= F.expr(_sample_size("n", percent)) - F.col("n") + F.expr(_least_shared("n", percent))
    rows = sets.join(met, "set", "left").filter(enough).select("set", "n", "row.*")
    compared = texts.join(rows, ["id", "twin"]).select("set", "n", "text").mapInArrow(_packed(size), "set long, n long, shingles binary")
    compared = cut_lineage(compared.dropDuplicates(["set"]))

    links = connected_components(_products(compared, _clusters(compared, percent), percent))
    named = sets.select("set", "first").join(links, F.col("set") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set"))
    named = cut_lineage(named.select("set", "first", "component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("set", "component_id")
    own = F.nullif("id", F.lit(NO_ID))
    filled = found.filter("n > 0").join(classes, "set").select(own.alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")
    return filled.union(found.filter("n = 0").select(own, "n", own))


def _least_shared(n: str, percent: int) -> str:
    """SQL for the fewest shingles that a text of ``n`` shares with any text alike."""
    return f"(({n} * {percent} + 99) div 100)"


def _sample_size(n: str, percent: int) -> str:
    """SQL for the number of shingles by which texts are first compared: half more than one of which texts alike must share."""
    return f"least({n}, (({n} - {_least_shared(n, percent)} + 1) * 3 + 1) div 2)"


def _samples(batch: pa.RecordBatch, size: int, percent: int) -> tuple[np.ndarray, ...]:
    """Sizes and names of the rows' sets, the shingles of least hash of each set, and the row of each.

    Of the s sampled shingles of a set with n, any text alike has s - n + (the fewest shared) at least.
    """
    found, owner = shingle_sets(batch, size)
    n = np.bincount(owner, minlength=batch.num_rows)
    names = np.zeros(batch.num_rows, np.uint64)
    np.add.at(names, owner, mix(found))
    least = (n * percent + 99) // 100
    sampled = np.minimum(n, ((n - least + 1) * 3 + 1) // 2)
    place = np.arange(len(found)) - (np.cumsum(n) - n)[owner]
    kept = place < sampled[owner]
    return n, mix(names + n.astype(np.uint64)).view(np.int64), found[kept].view(np.int64), owner[kept]


def _described(size: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n, names, shingles, owner = _samples(batch, size, percent)
            # Shingles that different sets of this slice share are known to be repeated.
            order = np.lexsort((names[owner], shingles))
            _, group = np.unique(shingles[order], return_inverse=True)
            sets = names[owner][order]
            ends = np.searchsorted(group, np.arange(int(group[-1]) + 1 if len(group) else 0), "right") - 1
            shared = sets[ends][group] != sets[np.concatenate([[0], ends[:-1] + 1])[: len(ends)]][group]
            known = np.bincount(owner[order][shared], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["twin"], pa.array(n), pa.array(names), pa.array(known)], ["id", "twin", "n", "set", "known"])

    return describe


def _sampled(size: int, percent: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, names, shingles, owner = _samples(batch, size, percent)
            # One row a slice is enough: the others of the slice are counted where rows are described.
            shingles, first = np.unique(shingles, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(names[owner[first]])], ["shingle", "set"])

    return sample


def _packed(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, owner = shingle_sets(batch, size)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            packed = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch["set"], batch["n"], pa.array(packed, pa.binary())], ["set", "n", "shingles"])

    return pack


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that may be linked to another one."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(np.concatenate(found))], ["set", "n", "shingle"])

    entries = sets.select("set", "n", "shingles").mapInArrow(unpack, "set long, n long, shingle long")
    shared = entries.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    # The most frequent columns come first; those after the fewest that must be shared are kept.
    columns = entries.join(shared, "shingle").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle")), False).alias("columns"))
    skipped = F.expr(f"int({_least_shared('n', percent)} - 1)")
    kept = columns.filter(F.size("columns") > skipped).select("set", "n", F.explode(F.slice("columns", skipped + 1, F.size("columns"))).alias("column"))
    # Sizes of texts alike lie in one class or in neighbouring ones, so they meet in one of two.
    size_class = F.floor(F.log(F.col("n").cast("double")) / (math.log(100 / percent) + 1e-6)).cast("int")
    met = cut_lineage(kept.select("set", F.col("column.shingle").alias("shingle"), F.explode(F.array(size_class, size_class + 1)).alias("sizes")))
    hubs = met.groupBy("shingle", "sizes").agg(F.min("set").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return connected_components(met.join(hubs, ["shingle", "sizes"]).select(F.col("set").alias("a"), "b").distinct())


def _products(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all sets alike, within each cluster."""
    members = cut_lineage(sets.select("set", "n", "shingles").join(clusters, F.col("set") == F.col("node")).drop("node"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("component").agg(blocks.alias("blocks"))
    # Every two blocks of a cluster are multiplied in a task of their own.
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, greatest(blocks - 1, 1)), other -> other <> own)")
    dealt = members.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(others))
    pairs = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "n", "shingles")

    def multiply(table: pa.Table) -> pa.Table:
        names, n = table["set"].to_numpy(), table["n"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        groups = linked_groups(np.concatenate(found), np.repeat(np.arange(len(n)), n), n, percent)
        return pa.table({"a": names, "b": names[groups]})

    return pairs.groupBy("component", "i", "j").applyInArrow(multiply, "a long, b long").filter("a <> b")


def linked_groups(shingles: np.ndarray, rows: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """For each of the sets, the first one that links lead to."""
    _, column, uses = np.unique(shingles, return_inverse=True, return_counts=True)
    column, rows = column[uses[column] > 1], rows[uses[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    shared = np.zeros((len(n), len(n)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(n), COLUMNS), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        shared += (block @ block.T).astype(np.int64)
    linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    np.fill_diagonal(linked, True)
    first = np.arange(len(n))
    while True:
        lower = np.where(linked, first[None, :], len(n)).min(1)
        if (lower == first).all():
            return first
        first = lower
