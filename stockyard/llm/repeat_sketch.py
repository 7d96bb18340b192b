"""A count-min sketch that tells which hashes may occur more than once in a corpus.

The sketch has one row of so many cells that few hashes share one, even in a corpus of
many gigabytes. Nearly all cells are empty, so partitions pass on only the cells they
filled, as sorted lists. Counts stop at two. The cells that reach two are then marked in
a table of bits, two for each, which is broadcast. Text found once leaves no mark, so the
table fills with what repeats and not with the size of the corpus.

Counts are never underestimated: a hash that occurs twice is always reported. Others are
reported by chance when their marks are shared, which costs the caller work but never
changes its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Leading bits of a hash that name its cell, and leading bits of a cell that name its section.
CELL_BITS, SECTION_BITS = 36, 9
#: Hashes that a task gathers before it passes on a partial sketch.
FLUSH = 2_000_000


class RepeatSketch:
    """Answers ``maybe_repeated`` inside tasks; unpacked once in each."""

    def __init__(self, sections: Broadcast, log2_cells: int):
        self.sections, self.log2_cells, self.bits = sections, log2_cells, None

    def __getstate__(self):
        return {"sections": self.sections, "log2_cells": self.log2_cells, "bits": None}

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            size = 1 << self.log2_cells - SECTION_BITS - 3
            self.bits = np.zeros(size << SECTION_BITS, np.uint8)
            for section, packed in self.sections.value.items():
                self.bits[section * size : (section + 1) * size] = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
        found = np.ones(len(hashes), bool)
        for marks in _marks(_cells(hashes), self.log2_cells):
            found &= (self.bits[marks >> 3] >> (marks & 7).astype(np.uint8) & 1).astype(bool)
        return found


def sketch_repeats(
    df: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], log2_cells: int
) -> RepeatSketch:
    """Sketches the arrays of 64-bit hashes that ``hashes`` draws from the rows of ``df``.

    The broadcast table has 2 to the power of ``log2_cells`` bits.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for found in hashes(batches):
            gathered.append(_cells(found))
            n += len(found)
            if n >= FLUSH:
                yield _counted(np.concatenate(gathered))
                gathered, n = [], 0
        if n:
            yield _counted(np.concatenate(gathered))

    def merged(section: pa.Table) -> pa.Table:
        number = section["section"][0].as_py()
        once, again = (np.concatenate([_unpack(x) for x in section[name].to_pylist()]) for name in ("once", "again"))
        once.sort()
        repeated = np.concatenate([once[1:][once[1:] == once[:-1]], again]) + (number << CELL_BITS - SECTION_BITS)
        flags = np.zeros(1 << log2_cells - SECTION_BITS, bool)
        for marks in _marks(repeated, log2_cells):
            flags[marks % len(flags)] = True
        packed = zstandard.ZstdCompressor(level=1).compress(np.packbits(flags, bitorder="little").tobytes())
        return pa.table({"section": pa.array([number], pa.int32()), "bits": pa.array([packed], pa.binary())})

    parts = df.mapInArrow(partial, "section int, once binary, again binary")
    sections = parts.groupBy("section").applyInArrow(merged, "section int, bits binary").collect()
    return RepeatSketch(df.sparkSession.sparkContext.broadcast({r.section: bytes(r.bits) for r in sections}), log2_cells)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _marks(cells: np.ndarray, log2_cells: int) -> Iterator[np.ndarray]:
    """The two bits that stand for each cell; both lie in the part of the table that belongs to its section."""
    width = log2_cells - SECTION_BITS
    sections = cells >> CELL_BITS - SECTION_BITS << width
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        yield sections + (cells.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - width)).astype(np.int64)


def _counted(cells: np.ndarray) -> pa.RecordBatch:
    """For each section the cells found, and those found more than once."""
    cells.sort()
    same = cells[1:] == cells[:-1]
    once, again = cells[np.concatenate([[True], ~same])], np.unique(cells[1:][same])
    width = CELL_BITS - SECTION_BITS
    numbers = np.unique(once >> width)
    packed = []
    for found in (once, again):
        begins, ends = np.searchsorted(found, numbers << width), np.searchsorted(found, numbers + 1 << width)
        packed.append(pa.array([_pack(found[a:b] - (n << width)) for n, a, b in zip(numbers, begins, ends, strict=True)], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *packed], ["section", "once", "again"])


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as gaps, all lowest bytes first, then the next ones, so that the zeros lie together."""
    gaps = np.diff(cells, prepend=0).astype("<u4")
    return zstandard.ZstdCompressor(level=1).compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes()) if len(gaps) else b""


def _unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.empty(0, np.int64)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)
