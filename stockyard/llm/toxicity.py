"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model has one weight per hashed word and an ascending threshold per
grade: P(grade > k) = sigmoid(w.x - t_k). The weights are shared by all thresholds, so
every grade adds evidence to the same words. A word counts by the log ratio of its share of
harmful and of harmless texts, which lets a few labelled texts reveal a telling word. A
document's score is its expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.text_arrays import PUNCTUATION, text_bytes, text_slices, word_hashes, words

LOG2_BUCKETS = 20


class GradeModel(NamedTuple):
    """``weights`` per word bucket and ascending ``thresholds``, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected_grade(self, sums: np.ndarray) -> np.ndarray:
        return _sigmoid(sums[:, None] - self.thresholds).sum(1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every different word in the batch's ``text``, letter case ignored."""
    data, offsets = text_bytes(batch.column("text"))
    starts, _, rows = words(data, offsets, PUNCTUATION)
    buckets = (word_hashes(data, starts, PUNCTUATION, fold_case=True) >> np.uint64(64 - LOG2_BUCKETS)).astype(np.int64)
    pairs = np.unique((rows << LOG2_BUCKETS) + buckets)
    return pairs >> LOG2_BUCKETS, pairs & ((1 << LOG2_BUCKETS) - 1)


def sample_labels(labels: DataFrame, key: str, most_rows: int = 20_000) -> DataFrame:
    """At most ``most_rows`` labelled rows, those whose ``key`` hashes lowest, however the table is stored."""
    return labels.orderBy(F.xxhash64(key), key).limit(most_rows)


def fit_grades(labelled: DataFrame, least_share: float = 0.01, steps: int = 200, penalty: float = 1e-3) -> GradeModel:
    """Fits the model to ``text`` and integer ``grade`` (0 is harmless).

    The hashed words of all given rows go to the driver, so choose a bounded number with
    ``sample_labels``; copies count once. A word in less than ``least_share`` of the texts
    counts only if it is more one-sided than chance would make any of the words, so that
    rare harm is found but mislabelled texts are not learnt by heart. Rows with a null text or grade are ignored. With fewer than two
    grades the model gives every text grade 0.
    """
    sample = labelled.filter("text is not null and grade is not null").select("text", F.col("grade").cast("int").alias("grade"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, buckets = word_buckets(batch)
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(packed, pa.binary())], ["grade", "buckets"])

    found = sample.mapInArrow(features, "grade int, buckets binary").collect()
    found = sorted({(bytes(r.buckets), r.grade) for r in found})
    grades = np.array([grade for _, grade in found], int)
    n_thresholds = int(grades.max()) if len(grades) else 0
    if n_thresholds < 1:
        return GradeModel(np.zeros(1 << LOG2_BUCKETS), np.array([30.0]))
    columns = np.frombuffer(b"".join(packed for packed, _ in found), np.int32)
    rows = np.repeat(np.arange(len(found)), [len(packed) // 4 for packed, _ in found])

    harmful = grades > 0
    texts = [np.bincount(columns[group[rows]], minlength=1 << LOG2_BUCKETS) for group in (harmful, ~harmful)]
    shares = [(n + 1) / (group.sum() + 2) for n, group in zip(texts, (harmful, ~harmful), strict=True)]
    known = (sum(texts) >= max(2, least_share * len(grades))) | _one_sided(*texts, harmful.mean())
    evidence = np.where(known, np.log(shares[0] / shares[1]), 0.0)
    used = evidence[columns] != 0
    return _fit(rows[used], columns[used], evidence, grades, n_thresholds, steps, penalty)


def _one_sided(harmful: np.ndarray, harmless: np.ndarray, share: float) -> np.ndarray:
    """Words whose part of harmful texts is too far from ``share`` to be chance, by Chernoff's bound over all words."""
    total = harmful + harmless
    surprise = sum(n * np.log(np.maximum(n, 1) / np.maximum(total * part, 1e-300)) for n, part in ((harmful, share), (harmless, 1 - share)))
    return surprise > np.log(max(2, np.count_nonzero(total)))


def _fit(rows, columns, evidence, grades, n_thresholds: int, steps: int, penalty: float) -> GradeModel:
    """Adam on the mean log likelihood; thresholds ascend because their gaps are exponentials."""
    used, places = np.unique(columns, return_inverse=True)
    evidence = evidence[used]
    above = grades[:, None] > np.arange(n_thresholds)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    first = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(first), 0.05))
    state = np.concatenate([np.zeros(len(used)), first[:1], gaps])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    n = len(grades)
    for step in range(1, steps + 1):
        weights, start, gaps = state[: len(used)], state[len(used)], state[len(used) + 1 :]
        thresholds = start + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        sums = np.bincount(rows, (weights * evidence)[places], minlength=n)
        reach = _sigmoid(sums[:, None] - thresholds)
        # P(grade = k) = reach[k-1] - reach[k]; the slope of its logarithm in both borders.
        borders = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], 1)
        own = np.maximum(borders[np.arange(n), grades] - borders[np.arange(n), grades + 1], 1e-12)
        bend = borders * (1 - borders)
        lower, upper = bend[np.arange(n), grades] / own, bend[np.arange(n), grades + 1] / own
        by_sum = (lower - upper) / n
        by_threshold = np.zeros((n, n_thresholds + 2))
        by_threshold[np.arange(n), grades] -= lower / n
        by_threshold[np.arange(n), grades + 1] += upper / n
        by_threshold = by_threshold[:, 1:-1].sum(0)
        slope = np.concatenate([
            evidence * np.bincount(places, by_sum[rows], minlength=len(used)) - penalty * weights,
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps),
        ])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << LOG2_BUCKETS)
    weights[used] = state[: len(used)] * evidence
    return GradeModel(weights, state[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(state[len(used) + 1 :]))]))


def expected_grade(text: Column, model: GradeModel) -> Column:
    """The expected grade of each whole text; null and empty texts are graded on the thresholds alone."""

    @F.arrow_udf("double")
    def grade(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in texts:
            parts = []
            for batch in text_slices([pa.RecordBatch.from_arrays([whole], ["text"])]):
                rows, buckets = word_buckets(batch)
                parts.append(model.expected_grade(np.bincount(rows, model.weights[buckets], minlength=batch.num_rows)))
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return grade(F.coalesce(text, F.lit("")))
