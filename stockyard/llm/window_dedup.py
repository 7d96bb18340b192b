"""Removes passages whose words repeat an earlier document, after a count-min prefilter.

A window is a fixed number of consecutive words. The first pass over the texts sketches how
often each window occurs; the second passes on only windows that may occur again, so the
exact grouping moves a fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.repeat_sketch import sketch_repeats
from stockyard.llm.row_keys import with_row_keys
from stockyard.llm.text_arrays import WHITE_SPACE, text_bytes, text_slices, window_hashes, word_hashes, words

#: Stands for a null id, so that such rows sort first and join like others.
NO_ID = -(1 << 63)


def _windows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, second hash, row and place among the row's words of every window in the batch."""
    data, offsets = text_bytes(batch.column("text"))
    starts, _, rows = words(data, offsets, WHITE_SPACE)
    items = word_hashes(data, starts, WHITE_SPACE)
    hashes, others = window_hashes(items, size), window_hashes(~items, size)
    whole = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :]) if len(hashes) else np.empty(0, np.int64)
    first_word = np.searchsorted(rows, np.arange(batch.num_rows))
    return hashes[whole], others[whole], rows[whole], whole - first_word[rows[whole]]


def remove_repeated_passages(docs: DataFrame, window: int = 13, log2_cells: int = 29) -> DataFrame:
    """Every document without the words that repeat a document of smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by
    single spaces. A word goes if any window over it also starts in a document with a
    smaller id; windows are those of the input. Words are separated by ASCII white space
    and compared unchanged. ``log2_cells`` sets the sketch's size; too small a sketch costs
    time and never changes the result.

    A null or empty text has no words. A null id counts as smaller than all others. Rows
    that repeat an id are never earlier than one another.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    docs, keys, _ = with_row_keys(docs)
    key_types = ", ".join(f"{k} long" for k in keys)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_slices(batches):
            yield _windows(batch, window)[0]

    sketch = sketch_repeats(docs.select("text"), hashes, log2_cells)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            first, second, rows, places = _windows(batch, window)
            kept = np.flatnonzero(sketch.maybe_repeated(first))
            columns = [first[kept].view(np.int64), (second[kept] >> np.uint64(33)).astype(np.int32), *(batch.column(k).to_numpy()[rows[kept]] for k in keys), places[kept].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "check", *keys, "place"])

    found = docs.mapInArrow(candidates, f"hash long, check int, {key_types}, place int")
    earliest = F.min("id").over(Window.partitionBy("hash", "check"))
    repeated = found.withColumn("earliest", earliest).filter("id > earliest").groupBy(*keys).agg(F.collect_list("place").alias("places"))
    kept = docs.join(repeated, keys, "left").mapInArrow(_without(window), "id long, n_words long, n_removed long, kept string")
    return kept.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept")


def _without(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                found = text.as_py().encode().split()
                gone = 0
                if places.is_valid:
                    starts = places.values.to_numpy()
                    change = np.bincount(starts, minlength=len(found) + 1) - np.bincount(np.minimum(starts + window, len(found)), minlength=len(found) + 1)
                    stays = np.cumsum(change[: len(found)]) == 0
                    gone = len(found) - int(stays.sum())
                    counts.append(len(found))
                    found = [found[i] for i in np.flatnonzero(stays)]
                else:
                    counts.append(len(found))
                removed.append(gone)
                kept.append(b" ".join(found).decode())
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return remove
