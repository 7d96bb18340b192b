"""Near copies by SimHash, found through Golay-coded segments of the fingerprints.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one
of 4096 codewords. A fingerprint is cut into three segments, each padded to 23 bits. If
two fingerprints differ in at most four bits, some two of the segments differ in at most
two bits together. One side is stored under the nearest codewords of each two segments;
the other looks under all codewords that this many differences can lead to. Matches are
verified on the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.text_arrays import text_slices
from stockyard.session import cut_lineage

MOST_BITS = 4
#: First bit and width of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's shingles of ``shingle`` words; letters A-Z count as lower case.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(found))
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), ">u8", len(found) - size + 1)
    counts = sum(np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row; a null text is empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(of, "doc_id long, fingerprint long")


class GolayCode:
    """Codewords near 23-bit words, each named by its 12 information bits."""

    def __init__(self):
        self.bit_syndromes = np.array([self._remainder(1 << i) for i in range(23)])
        by_syndrome: dict[int, list[tuple[int, int]]] = {s: [] for s in range(1 << 11)}
        for weight in range(6):
            for bits in combinations(range(23), weight):
                error = sum(1 << b for b in bits)
                syndrome = int(np.bitwise_xor.reduce(self.bit_syndromes[list(bits)])) if bits else 0
                by_syndrome[syndrome].append((error, max(0, weight - 3)))
        #: Per syndrome, the errors of up to five bits that lead to a codeword, and how many bits beyond three.
        self.sizes = np.array([len(x) for x in by_syndrome.values()])
        width = self.sizes.max()
        self.errors = np.array([[e for e, _ in x] + [0] * (width - len(x)) for x in by_syndrome.values()])
        self.excess = np.array([[d for _, d in x] + [99] * (width - len(x)) for x in by_syndrome.values()])

    @staticmethod
    def _remainder(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= GENERATOR << (i - 11)
        return word

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        found = np.zeros(len(words), np.int64)
        for i, syndrome in enumerate(self.bit_syndromes):
            found ^= (words >> i & 1) * syndrome
        return found

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """The codeword within three bits; its error is the first of its syndrome."""
        return (words ^ self.errors[self.syndromes(words), 0]) >> 11

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All codewords within five bits, a row per word, with the bits beyond three (99: none)."""
        syndromes = self.syndromes(words)
        return (words[:, None] ^ self.errors[syndromes]) >> 11, self.excess[syndromes]


def _segments(found: np.ndarray) -> list[np.ndarray]:
    bits = found.view(np.uint64)
    return [(bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]


def _stored_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    for batch in batches:
        found = batch.column(0).to_numpy()
        near = [code.nearest(s) for s in _segments(found)]
        keys = np.concatenate([(pair << 24) + (near[a] << 12) + near[b] for pair, (a, b) in enumerate(combinations(range(3), 2))])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.tile(found, 3))], ["key", "stored"])


def _sought_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    allowed = MOST_BITS * 2 // 3
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            found = batch.column(0)[start : start + 2000].to_numpy()
            near = [code.nearby(s) for s in _segments(found)]
            for pair, (a, b) in enumerate(combinations(range(3), 2)):
                (words_a, more_a), (words_b, more_b) = near[a], near[b]
                row, i, j = np.nonzero(more_a[:, :, None] + more_b[:, None, :] <= allowed)
                keys = (pair << 24) + (words_a[row, i] << 12) + words_b[row, j]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[row])], ["key", "sought"])


def fingerprint_links(found: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of the different values of ``fingerprint`` that differ in at most MOST_BITS bits."""
    distinct = found.select("fingerprint").distinct()
    stored = distinct.mapInArrow(_stored_keys, "key long, stored long")
    sought = distinct.mapInArrow(_sought_keys, "key long, sought long")
    close = (F.col("sought") < F.col("stored")) & (F.bit_count(F.col("sought").bitwiseXOR(F.col("stored"))) <= MOST_BITS)
    matched = sought.join(stored.hint("shuffle_hash"), (sought.key == stored.key) & close)
    return matched.select(F.col("sought").alias("a"), F.col("stored").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most four bits; a component is
    everything reachable by links and is named by its smallest ``doc_id``. Equal
    fingerprints are compared once, however many documents share them. Documents without
    words share fingerprint 0. A null ``doc_id`` keeps its row and never names a component
    unless all ids in it are null; repeated rows are returned as often as they occur.
    """
    found = cut_lineage(fingerprints(docs, shingle))
    named = connected_components(fingerprint_links(found)).withColumnRenamed("node", "fingerprint")
    firsts = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = firsts.join(named, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = cut_lineage(groups)
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = groups.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
