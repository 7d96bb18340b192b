"""Finds benchmark items inside documents, reordered passages included, by greedy string tiling.

A document and an item are compared only if they share a run of ``seed_words`` words.
Tiling then marks the longest common run of words not yet marked, again and again, until
no run of the seed length is left. The marked share of the item is its coverage, whatever
the order of the runs in the document.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.text_arrays import PUNCTUATION, text_bytes, text_slices, window_hashes, word_hashes, words
from stockyard.session import cut_lineage

#: Bytes of benchmark text that are broadcast at a time; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


#: Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Separators beyond ASCII, such as curly quotes and long dashes.
WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word and the row it is in; case and forms of the same character make no difference."""
    if text_bytes(texts)[0].max(initial=0) > 127:
        texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
        texts = pc.replace_substring_regex(texts, WIDE_PUNCTUATION, " ")
    data, offsets = text_bytes(texts)
    starts, _, rows = words(data, offsets, PUNCTUATION)
    return word_hashes(data, starts, PUNCTUATION, fold_case=True), rows


def _open_run(free: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many free words follow each other from each word on, itself included."""
    stops = np.flatnonzero(np.append(~free[1:] | (np.diff(places) != 1), True))
    here = np.arange(len(free))
    return (stops[np.searchsorted(stops, here)] + 1 - here) * free


def tile(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in text, place in item, length) of at least ``shortest`` equal words, longest first.

    Candidates come from Karp-Rabin: hashes of all free windows of one length are compared.
    If a length has a common window, so has each smaller one, so bisection finds the longest.
    All its windows that do not overlap are marked before the next smaller length is sought.
    Long texts of few different words therefore cost no more than others.
    """
    if min(len(text), len(item)) < shortest:
        return []
    shared = np.flatnonzero(np.isin(window_hashes(text, shortest), window_hashes(item, shortest)))
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, shared, 1)
    np.add.at(edges, shared + shortest, -1)
    # Only words in a shared window can be marked; the rest of a long text is left out.
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    text = text[places]
    tiles, free_text, free_item = [], np.ones(len(text), bool), np.ones(len(item), bool)
    most = min(len(text), len(item))
    while most >= shortest:
        text_runs, item_runs = _open_run(free_text, places), _open_run(free_item, np.arange(len(item)))

        def common(length, text_runs=text_runs, item_runs=item_runs):
            ours, theirs = window_hashes(text, length), window_hashes(item, length)
            open_item = np.flatnonzero(item_runs[: len(theirs)] >= length)
            hits = np.flatnonzero((text_runs[: len(ours)] >= length) & np.isin(ours, theirs[open_item]))
            return hits, ours[hits], open_item, theirs[open_item]

        low, high = shortest - 1, most
        while low < high:
            length = (low + high + 1) // 2
            low, high = (length, high) if len(common(length)[0]) else (low, length - 1)
        if low < shortest:
            break
        hits, hashes, open_item, item_hashes = common(low)
        waiting = defaultdict(deque)
        for j, h in zip(open_item.tolist(), item_hashes.tolist(), strict=True):
            waiting[h].append(j)
        for i, h in zip(hits.tolist(), hashes.tolist(), strict=True):
            # Tiles of this step are as long as the window, so one that overlaps it covers one of its ends.
            if free_text[i] and free_text[i + low - 1]:
                spots = waiting[h]
                while spots and not (free_item[spots[0]] and free_item[spots[0] + low - 1]):
                    spots.popleft()
                if spots:
                    j = spots.popleft()
                    tiles.append((int(places[i]), j, low))
                    free_text[i : i + low] = free_item[j : j + low] = False
        most = low - 1
    return tiles


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` whose coverage reaches ``threshold``.

    Also returns ``item_words``, ``covered_words``, ``coverage`` and ``tiles`` (first word
    in the document, first word in the item, words). Words are runs of letters and digits of
    any script, in any case; in scripts without spaces each character is a word. An item with fewer words than ``seed_words`` is compared as a whole. Null
    and empty texts match nothing. The benchmark is read in blocks of bounded size, each
    compared with all documents.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    items = cut_lineage(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))) if blocks > 1 else items.withColumn("block", F.lit(0))
    found = None
    for block in range(blocks):
        rows = items.filter(F.col("block") == block).select("item_id", "text").collect()
        table = spark.sparkContext.broadcast(_seeds(rows, seed_words))
        leaks = texts.mapInArrow(_tiler(table, seed_words, threshold), _LEAKS)
        found = leaks if found is None else found.union(leaks)
    return found


_LEAKS = "doc_id long, item_id long, item_words int, covered_words int, coverage double, tiles array<struct<text_word:int,item_word:int,words:int>>"


def _seeds(rows: list, seed_words: int):
    """Sorted seed hashes by seed length, the item of each, and the items' words."""
    hashes, owner = _hashed_words(pa.array([r.text for r in rows], pa.string()))
    cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
    items = [(r.item_id, hashes[a:b]) for r, a, b in zip(rows, cuts, cuts[1:], strict=False) if b > a]
    seeds = defaultdict(list)
    for k, (_, item) in enumerate(items):
        size = min(seed_words, len(item))
        seeds[size] += [(h, k) for h in np.unique(window_hashes(item, size))]
    tables = {size: (np.array([h for h, _ in sorted(x)], np.uint64), np.array([k for _, k in sorted(x)])) for size, x in seeds.items()}
    return tables, items


def _tiler(table, seed_words: int, threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, items = table.value
        for batch in text_slices(batches):
            hashes, owner = _hashed_words(batch.column("text"))
            pairs = set()
            for size, (known, item_of) in seeds.items():
                windows = window_hashes(hashes, size)
                whole = owner[: len(windows)] == owner[size - 1 :] if len(windows) else np.empty(0, bool)
                first = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                hits = np.flatnonzero(whole & (known[first] == windows))
                for row, seed in np.unique(np.stack([owner[hits], first[hits]], 1), axis=0).tolist():
                    last = np.searchsorted(known, known[seed], "right")
                    pairs.update((row, k) for k in item_of[seed:last].tolist())
            out = []
            for row, k in sorted(pairs):
                item_id, item = items[k]
                start, end = np.searchsorted(owner, [row, row + 1])
                tiles = tile(hashes[start:end], item, min(seed_words, len(item)))
                covered = sum(n for _, _, n in tiles)
                if covered >= threshold * len(item):
                    spans = [{"text_word": i, "item_word": j, "words": n} for i, j, n in sorted(tiles)]
                    out.append((batch.column(0)[row].as_py(), item_id, len(item), covered, covered / len(item), spans))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            spans = pa.list_(pa.struct([(n, pa.int32()) for n in ("text_word", "item_word", "words")]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [*kinds, spans], strict=True)],
                ["doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"],
            )

    return compare
