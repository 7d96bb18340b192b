"""Removes byte strings that repeat an earlier document, with a growing family of suffix arrays.

Every window of ``size`` bytes belongs to its anchor, the smallest hash of a short string
inside it, so equal windows have equal anchors. Windows next to each other that share an
anchor travel together as one piece of text. Pieces whose anchor and its surroundings may
occur elsewhere are dealt out by anchor and sorted by document; each partition then feeds them batch by batch
to its own index: a batch gets a suffix array, is merge-scanned against the arrays of
earlier batches for matches of ``size`` bytes, and joins them, arrays of similar length
being merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.repeat_sketch import sketch_repeats
from stockyard.llm.row_keys import with_row_keys
from stockyard.llm.text_arrays import BYTE_CODES, binary_array, joined, text_bytes, text_slices, window_hashes

#: Bytes of the strings whose smallest hash anchors a window.
ANCHOR = 16
#: Bytes of corpus text per partition of the index.
PART_BYTES = 8 << 20
#: Pieces that an index takes in at a time.
BATCH_PIECES = 50_000
NO_ID = -(1 << 63)


class SuffixIndex:
    """Sorted suffixes, cut to ``size`` bytes, of all texts added so far, and the texts' digests."""

    def __init__(self, size: int):
        self.size, self.levels, self.digests = size, [], set()

    def add(self, docs: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Adds texts of at least ``size`` bytes, sorted by document, and finds their repeats.

        Returns row, first and end byte of every run covered by strings of ``size`` bytes
        that also start in an earlier document, of this batch or of the index.
        """
        coded = texts.dictionary_encode()
        which = coded.indices.to_numpy()
        whole = docs > docs[np.unique(which, return_index=True)[1]][which]
        # A text that an earlier batch held needs no search; all of it repeats.
        digests = [xxhash.xxh3_128_digest(text) for text in coded.dictionary.to_pylist()]
        new = np.fromiter((d not in self.digests for d in digests), bool, len(digests))
        self.digests.update(digests)
        whole |= ~new[which]
        copies, rows = np.flatnonzero(whole), np.flatnonzero(~whole)
        sizes = np.diff(text_bytes(texts)[1])
        if not len(rows):
            return copies, np.zeros(len(copies), np.int64), sizes
        text_in = (np.cumsum(new) - 1)[which[rows]]
        data, offsets = text_bytes(coded.dictionary.filter(pa.array(new)))
        lengths = np.diff(offsets)
        owner = docs[rows[np.unique(text_in, return_index=True)[1]]]

        count = lengths - self.size + 1
        text_of = np.repeat(np.arange(len(count)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        view = np.lib.stride_tricks.sliding_window_view(data, self.size)
        suffixes = np.ascontiguousarray(view[offsets[text_of] + place]).view(f"S{self.size}").ravel()
        array = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[array]
        head = np.concatenate([[True], suffixes[1:] != suffixes[:-1]])
        run = np.cumsum(head) - 1
        suffixes, doc_of = suffixes[head], owner[text_of[array]]
        known = self._holds(suffixes)
        repeats = np.empty(len(array), bool)
        repeats[array] = known[run] | (doc_of > doc_of[head][run])
        self._insert(suffixes[~known])

        # Runs of repeated windows in each different text, then in each row that has it.
        edge = np.concatenate([[True], text_of[1:] != text_of[:-1]])
        begins = np.flatnonzero(repeats & (edge | ~np.concatenate([[False], repeats[:-1]])))
        stops = np.flatnonzero(repeats & (np.append(edge[1:], True) | ~np.append(repeats[1:], False)))
        first_run = np.searchsorted(text_of[begins], np.arange(len(count) + 1))
        n = np.diff(first_run)[text_in]
        pick = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first_run[text_in], n)
        return (
            np.concatenate([copies, np.repeat(rows, n)]),
            np.concatenate([np.zeros(len(copies), np.int64), place[begins[pick]]]),
            np.concatenate([sizes[copies], place[stops[pick]] + self.size]),
        )

    def _holds(self, suffixes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(suffixes), bool)
        for level in self.levels:
            near = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            found |= level[near] == suffixes
        return found

    def _insert(self, suffixes: np.ndarray) -> None:
        if len(suffixes):
            self.levels.append(suffixes)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")


class Pieces(NamedTuple):
    """Runs of windows with one anchor: anchor's hash, row, first byte and length of each.

    ``around`` has hashes of the 2 * ANCHOR bytes that end and that begin with the anchor,
    and ``places`` their first bytes, -1 where they leave the row. Any window shows at least
    one of the two, because what it holds beside the anchor is more than twice ANCHOR long.
    """

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    around: np.ndarray
    places: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> Pieces:
    if len(data) < size:
        none = np.empty(0, np.int64)
        return Pieces(none.view(np.uint64), none, none, none, np.empty((2, 0), np.uint64), np.empty((2, 0), np.int64))
    hashes, width = window_hashes(BYTE_CODES[0][data], ANCHOR), size - ANCHOR + 1
    # Upper half of the hash, then the place: the least value tells where the first smallest hash is.
    least, reach = (hashes >> np.uint64(32) << np.uint64(32)) + np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    windows = np.flatnonzero(offsets[1:][rows] - np.arange(len(at)) >= size)
    at, rows = at[windows], rows[windows]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    lengths, at, rows = np.diff(new, append=len(windows)) + size - 1, at[new], rows[new]
    places = np.stack([at - ANCHOR, at])
    places = np.where((places >= offsets[rows]) & (places + 2 * ANCHOR <= offsets[rows + 1]), places, -1)
    around = joined(hashes[np.maximum(places, 0)], hashes[np.maximum(places, 0) + ANCHOR])
    return Pieces(hashes[at], rows, windows[new], lengths, around, places)


def remove_repeated_bytes(docs: DataFrame, size: int = 50, log2_cells: int = 29) -> DataFrame:
    """Every document without the bytes that repeat a document of smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the other bytes. Texts are compared as UTF-8, so a cut may fall inside a
    character. A byte goes if any ``size`` bytes over it also start in a document with a
    smaller id; strings are those of the input. ``log2_cells`` sets the size of the table
    of bits that spares text found only once; it never changes the result.

    ``size`` is at least 48. A null text is empty. A null id counts as smaller than all
    others. Rows that repeat an id are never earlier than one another.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    docs, keys, total = with_row_keys(docs)
    key_types = ", ".join(f"{k} long" for k in keys)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_slices(batches):
            found = _pieces(*text_bytes(batch.column("text")), size)
            _, first = np.unique(found.places, return_index=True)  # neighbours may share a place
            yield found.around.ravel()[first[found.places.ravel()[first] >= 0]]

    sketch = sketch_repeats(docs.select("text"), surroundings, log2_cells)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = _pieces(data, offsets, size)
            repeated = sketch.maybe_repeated(found.around.ravel()).reshape(found.around.shape) & (found.places >= 0)
            kept = np.flatnonzero(repeated.any(0))
            rows, starts = found.rows[kept], found.starts[kept]
            buckets = (found.anchors[kept] >> np.uint64(48)).astype(np.int32)
            columns = [buckets, *(batch.column(k).to_numpy()[rows] for k in keys), (starts - offsets[rows]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), binary_array(data, starts, found.lengths[kept])], ["bucket", *keys, "start", "piece"])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held = SuffixIndex(size), []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_PIECES:
                table = pa.Table.from_batches(held)
                ids = table["id"].to_numpy()
                whole = int(np.searchsorted(ids, ids[-1]))  # the last document may go on in the next batch
                if whole:
                    yield _spans(index, table.slice(0, whole), keys)
                    held = table.slice(whole).to_batches()
        if held:
            yield _spans(index, pa.Table.from_batches(held), keys)

    parts = total // PART_BYTES + 1
    found = docs.mapInArrow(candidates, f"bucket int, {key_types}, start int, piece binary")
    dealt = found.repartition(parts, "bucket").select(*keys, "start", "piece").sortWithinPartitions("id")
    spans = dealt.mapInArrow(matches, f"{key_types}, first int, end int").groupBy(*keys).agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))
    kept = docs.join(spans, keys, "left").mapInArrow(_without, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", "doc_id")


def _spans(index: SuffixIndex, table: pa.Table, keys: list[str]) -> pa.RecordBatch:
    """Row keys, first and end byte of every repeated span."""
    table = table.combine_chunks()
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    rows, first, end = index.add(ids, table["piece"].combine_chunks())
    columns = [*(table[k].to_numpy()[rows] for k in keys), (starts[rows] + first).astype(np.int32), (starts[rows] + end).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*keys, "first", "end"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        out = []
        for i, (firsts, ends) in enumerate(zip(batch.column("firsts"), batch.column("ends"), strict=True)):
            text = data[offsets[i] : offsets[i + 1]]
            if not firsts.is_valid:
                out.append((len(text), 0, 0, text.tobytes()))
                continue
            edges = [np.bincount(np.minimum(x.values.to_numpy(), len(text)), minlength=len(text) + 1) for x in (firsts, ends)]
            change = edges[0] - edges[1]
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])
