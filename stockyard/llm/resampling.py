"""Draws documents that resemble a target corpus, by importance weights of hashed n-grams.

Both corpora are described by how often n-grams fall into each hash bucket. A document's
weight is the log ratio of the two shares, summed over its n-grams. Gumbel noise is added,
so that taking the highest scores draws documents without replacement, in proportion to
the exponential of their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.text_arrays import PUNCTUATION, text_slices
from stockyard.operators.windows import positions
from stockyard.session import cut_lineage

#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
PLAIN = bytes(0x20 if PUNCTUATION[b] else b for b in range(256)).lower()
#: Rows that one task puts in order.
RANKED_ROWS = 1_000_000


@cache
def _runs(words: int) -> regex.Pattern:
    return regex.compile(rb" ([^ ]+(?: [^ ]+){%d})(?= )" % (words - 1))


def ngrams(text: str, longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space; single words come first."""
    spaced = b" %b " % b" ".join(text.encode().translate(PLAIN).split())
    for words in range(1, longest + 1):
        for found in _runs(words).finditer(spaced, overlapped=True):
            yield found[1]


def hashed_ngrams(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id`` and the bucket of every n-gram, packed into ``hashed``; a null text has none."""
    kind = np.min_scalar_type(buckets - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashed = [(np.fromiter(map(crc32, ngrams(text, longest)), np.uint32) % buckets).astype(kind).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashed, pa.binary())], ["doc_id", "hashed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, "doc_id long, hashed binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """N-grams per bucket over all rows; every task sends one row per bucket at most."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                seen += np.bincount(np.frombuffer(row.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("hashed").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed shares, per bucket, rounded down."""
    wanted, held = int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted))) for t, s in zip(target.tolist(), source.tolist(), strict=True)])


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, preferring those like ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; n-grams have up to ``longest`` of them. Returns every row's ``doc_id``,
    ``n_features`` (its n-grams), ``weight``, ``score`` and ``rank``, which numbers the
    drawn rows from 1 and is null for the others. Equal scores rank by ``doc_id``.

    The noise depends on ``seed`` and ``doc_id`` alone, so a draw can be repeated; a null id
    counts as an empty one and ranks first among equals. Rows that repeat an id are drawn
    each for itself. Null and empty texts have weight 0. The buckets of all n-grams are
    stored once, at one or two bytes each, so texts are read a single time.
    """
    hashed = cut_lineage(hashed_ngrams(docs, longest, buckets))
    wanted = bucket_counts(hashed_ngrams(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(log_ratios(wanted, bucket_counts(hashed, buckets)))
    kind = np.min_scalar_type(buckets - 1)
    # A text of w words has runs of n words from n = 1 up to the lesser of w and longest.
    enough = sum(max(0, least_words - n) for n in range(longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), kind) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array([int(gains.value[f].sum()) for f in found], pa.int64())],
                ["doc_id", "n_features", "weight"],
            )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = hashed.mapInArrow(weigh, "doc_id long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = scored.withColumn("_enough", F.col("n_features") >= enough).withColumn("_falling", -F.col("score")).withColumn("_row", F.monotonically_increasing_id())
    rows, eligible = hashed.agg(F.count("*"), F.count_if(F.length("hashed") >= enough * kind.itemsize)).first()
    placed = positions(scored, "_enough", ["_falling", "doc_id", "_row"], rows // RANKED_ROWS + 1)
    drawn = F.col("_enough") & (F.col("_pos") < percent * eligible // 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("_pos") + 1).alias("rank"))
