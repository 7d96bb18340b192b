"""Numpy views of text columns in Arrow batches: bytes, words and window hashes.

All functions work on a whole slice of rows at once, so the cost per byte is a few array
operations. Memory is a small multiple of the slice: a couple of megabytes, or one text
if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
#: One random odd number per byte value and hash family.
BYTE_CODES = _random.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Separators of plain words: every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that a slice's text has at most SLICE_BYTES, or is a single row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and the offsets of its rows (one more than rows)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def binary_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow binary column of the given, possibly overlapping, spans of ``data``."""
    ends = np.cumsum(lengths)
    places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; a word never runs from one row into the next."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins, stops = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray, fold_case: bool = False, family: int = 0) -> np.ndarray:
    """A 64-bit hash of each word that ``words`` found with the same separators."""
    if not len(starts):
        return np.empty(0, np.uint64)
    codes = BYTE_CODES[family].copy()
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[separators] = 0
    data, starts = data[starts[0] :], starts - starts[0]
    spans = np.diff(starts, append=len(data))
    powers = np.full(int(spans.max()), BYTE_CODES[family, 0], np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(data)) - np.repeat(starts, spans)
    return mix(np.add.reduceat(codes[data] * powers[place], starts))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive items, built from windows of half the size."""
    whole, taken, power, width = None, 0, items, 1
    while True:
        if size & width:
            part = power[taken:]
            whole = part if whole is None else joined(whole[: len(part)], part)
            taken += width
        if taken == size:
            return whole[: max(0, len(items) - size + 1)]
        power = joined(power[:-width], power[width:])
        width *= 2


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring runs of items made into the hash of both together."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)
