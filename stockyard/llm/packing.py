"""Packs tokenized documents into fixed windows with little padding.

Documents are cut into whole windows and one rest. The number of rests of each length is
a small histogram; shallow combinations of lengths that fill a window are enumerated, a
non-negative least squares fit finds how often to use each, and what rounding leaves over
is packed greedily. Only the histogram and the plan reach the driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.text_arrays import text_slices
from stockyard.session import cut_lineage

#: How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text that holds this string has one token for it, the first after the ranked ones.
END_OF_TEXT = "<|endoftext|>"
#: Lengths are planned in steps of this many tokens, which bounds the number of combinations.
STEP = 8
MOST_PARTS = 3
#: Pieces of one length are ranked in so many groups, so that a frequent length is no single task.
RANK_GROUPS = 64


def byte_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary ``byte_bpe_50k`` of a tokenizer folder, with its one special string."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def text_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the vocabulary ``byte_bpe_50k`` of a tokenizer folder.

    The fast encoder gives up on about a million blanks in a row; such texts go to the
    slower one, which gives the same ids.
    """
    fast, slow = byte_tokenizer(folder), None

    def encode(text: str) -> list[int]:
        nonlocal slow
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            slow = slow or Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            return slow.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, tokenizer_folder: str, window: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and a closing ``end_id``, cut into whole windows and one rest; ``keep_ids`` adds the column ``ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_folder)
        for batch in text_slices(batches):
            pieces, kept = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text), end_id], "<u4")
                for i in range(0, len(ids), window):
                    piece = ids[i : i + window]
                    pieces.append((doc, i, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    kept += [piece.astype(np.int32)] if keep_ids else []
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, ", ".join([f"{n} long" for n in names] + ["ids array<int>"] * keep_ids))


def plan_windows(counts: dict[int, int], units: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use which combination of lengths so that exactly ``counts`` pieces are placed.

    Lengths and the window's ``units`` are in steps. Combinations of at most MOST_PARTS
    lengths that fill a window are fitted to the counts; the rest is packed longest first,
    each time with the longest piece that still fits.
    """
    combos = [c for n in range(1, MOST_PARTS + 1) for c in combinations_with_replacement(range(1, units + 1), n) if sum(c) == units and all(counts.get(x) for x in c)]
    left, plan = Counter({k: v for k, v in counts.items() if v > 0}), []
    if combos:
        uses = np.zeros((units, len(combos)))
        for j, combo in enumerate(combos):
            for x in combo:
                uses[x - 1, j] += 1
        target = np.array([counts.get(x, 0) for x in range(1, units + 1)], float)
        for j in np.argsort(-(fit := nonnegative_least_squares(uses, target))):
            times = min(int(fit[j] + 0.5), *(left[x] // n for x, n in Counter(combos[j]).items()))
            if times > 0:
                plan.append((combos[j], times))
                left.subtract({x: n * times for x, n in Counter(combos[j]).items()})
    while left := Counter({k: v for k, v in left.items() if v > 0}):
        combo, room = [], units
        spare = left.copy()
        while fitting := [x for x, n in spare.items() if n and x <= room]:
            combo.append(max(fitting))
            spare[combo[-1]] -= 1
            room -= combo[-1]
        parts = Counter(combo)
        times = min(left[x] // n for x, n in parts.items())
        plan.append((tuple(combo), times))
        left.subtract({x: n * times for x, n in parts.items()})
    return plan


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max()) * a.shape[0]
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (trial <= 0)
            if not negative.any():
                x = trial
                break
            x += (x[negative] / np.maximum(x[negative] - trial[negative], 1e-300)).min() * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def pack_documents(docs: DataFrame, tokenizer_folder: str, window: int = 1024, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and ``offset`` there.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``window`` is a
    multiple of 8. A null or empty text is its closing token alone. Rows that repeat an id
    are packed as documents of their own. An empty table gives an empty result.
    ``keep_ids`` adds each piece's token ids as ``ids``.
    """
    pieces = token_pieces(docs, tokenizer_folder, window, keep_ids=keep_ids)
    pieces = pieces.withColumn("_units", F.ceil(F.col("length") / STEP).cast("int"))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)).cast("int"))
    if keep_ids:
        stored = cut_lineage(pieces.withColumn("_piece", F.monotonically_increasing_id()))
        pieces = stored.drop("ids")
    else:
        pieces = cut_lineage(pieces)
    sizes = pieces.groupBy("_units", "_group").count().orderBy("_units", "_group").collect()

    counts, firsts = Counter(), []
    for units, group, n in sizes:
        firsts.append((units, group, counts[units]))
        counts[units] += n
    slots, used, sequence = [], Counter(), 0
    for combo, times in plan_windows(counts, window // STEP):
        for part, units in enumerate(combo):
            slots.append((units, used[units], sequence, part))
            used[units] += times
        sequence += times
    # Both tables are bounded by the lengths in a window, not by the corpus.
    spark = docs.sparkSession
    firsts = spark.createDataFrame(firsts, "_units int, _group int, _first long")
    slots = spark.createDataFrame(slots, "_units int, _from long, _sequence long, _part int").groupBy("_units").agg(
        F.array_sort(F.collect_list(F.struct("_from", "_sequence", "_part"))).alias("_slots")
    )
    ranked = (
        pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_units", "_group").orderBy("doc_id", "start", "ids_crc32")) - 1)
        .join(F.broadcast(firsts), ["_units", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
        .join(F.broadcast(slots), "_units")
        .withColumn("_slot", F.expr("element_at(filter(_slots, s -> s._from <= _rank), -1)"))
        .withColumn("sequence_id", F.col("_slot._sequence") + F.col("_rank") - F.col("_slot._from"))
    )
    before = Window.partitionBy("sequence_id").orderBy("_slot._part").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    placed = ranked.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    if not keep_ids:
        return placed.select(*columns)
    # Ids are moved once, when every piece has its place.
    return placed.join(stored.select("_piece", "ids"), "_piece").select(*columns, "ids")


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each window, from packed pieces that kept their ids; padding is left to the reader."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids"))
