"""Byte, word and line removal against plain definitions of the same rules."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stockyard.llm.line_dedup import remove_repeated_lines, repeated_prefixes
from stockyard.llm.repeat_sketch import sketch_repeats
from stockyard.llm.suffix_index import SuffixIndex, remove_repeated_bytes
from stockyard.llm.window_dedup import remove_repeated_passages

EMPTY = "doc_id long, text string"


def without_earlier(corpus, split, size):
    """Marks each item covered by ``size`` items that also start in an earlier document."""
    seen, out = {}, {}
    items = {i: split(text or "") for i, text in sorted(corpus)}
    for i, found in items.items():
        for p in range(len(found) - size + 1):
            seen.setdefault(tuple(found[p : p + size]), i)
    for i, found in items.items():
        gone = np.zeros(len(found), bool)
        for p in range(len(found) - size + 1):
            if seen[tuple(found[p : p + size])] < i:
                gone[p : p + size] = True
        out[i] = (found, gone)
    return out


def test_repeated_bytes_are_cut(docs, corpus):
    wanted = without_earlier(corpus, lambda t: list(t.encode()), 50)
    rows = remove_repeated_bytes(docs, 50, log2_cells=20).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        text, gone = wanted[r.doc_id]
        spans = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]])))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), spans), r.doc_id
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_result_does_not_depend_on_the_sketch(docs):
    small, large = (remove_repeated_bytes(docs, 50, log2_cells=n) for n in (17, 22))
    assert sorted(small.collect()) == sorted(large.collect())


def test_hashes_found_once_do_not_fill_the_sketch(spark):
    """Far more different hashes than the sketch has bits; only those that occur twice are passed on."""
    def drawn(number, n):
        return np.random.default_rng(number).integers(0, 1 << 64, n, dtype=np.uint64)

    def hashes(batches):
        for batch in batches:
            for number in batch.column("id").to_pylist():
                yield np.concatenate([drawn(number, 100_000), drawn(99, 500)])

    sketch = sketch_repeats(spark.range(10, numPartitions=3), hashes, 17)
    assert sketch.maybe_repeated(drawn(99, 500)).all()
    assert sketch.maybe_repeated(np.concatenate([drawn(n, 100_000) for n in range(10)])).mean() < 0.01


def test_suffix_index_finds_repeats_over_many_batches():
    draw = np.random.default_rng(3)
    texts = [bytes(draw.integers(97, 99, 40, dtype=np.uint8)) for _ in range(120)]
    index, seen = SuffixIndex(8), set()
    for start in range(0, 120, 5):
        batch = texts[start : start + 5]
        covered = np.zeros((5, 40), bool)
        for row, first, end in zip(*index.add(np.arange(start, start + 5), pa.array(batch, pa.binary())), strict=True):
            covered[row, first:end] = True
        for row, text in enumerate(batch):
            windows = [text[i : i + 8] for i in range(33)]
            wanted = np.zeros(40, bool)
            for i, w in enumerate(windows):
                wanted[i : i + 8] |= w in seen
            assert (covered[row] == wanted).all()
            seen.update(windows)
    sizes = [len(level) for level in index.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:], strict=False))


def test_repeated_passages_are_cut(docs, corpus):
    wanted = without_earlier(corpus, lambda t: re.findall("[^\x20\x09-\x0d]+", t), 13)
    rows = remove_repeated_passages(docs, 13, log2_cells=20).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        found, gone = wanted[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(found), gone.sum()), r.doc_id
        assert r.kept == " ".join(w for w, g in zip(found, gone, strict=True) if not g)


def test_repeated_lines_are_cut(spark, docs, corpus):
    for size in (1, 2, 3, 5):
        seen, wanted = set(), {}
        for i, text in sorted(corpus):
            lines = (text or "").split("\n")
            filled = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
            gone = set()
            for p in range(len(filled) - size + 1):
                run = tuple(lines[n] for n in filled[p : p + size])
                if run in seen:
                    gone.update(range(filled[p], filled[p + size - 1] + 1))
                seen.add(run)
            wanted[i] = None if text is None else "\n".join(line for n, line in enumerate(lines) if n not in gone)
        kept = remove_repeated_lines(docs, size)
        assert kept.columns == docs.columns
        assert {r.doc_id: r.text for r in kept.collect()} == wanted, size


def test_long_lines_are_cut_without_repeated_neighbours(spark):
    # Made-up texts: one passage on a single line, in two scripts, and a short common line.
    passage, signs, short = " ".join(f"word{i}" for i in range(50)), "".join(chr(0x4E00 + i) for i in range(60)), " ".join(["common"] * 49)
    texts = [f"{passage}\n{short}\nx\n{signs}", passage, f"a\n{passage}\nb", f"c\n{short}\nd", f"e\n\n{signs}", f"f\n{passage}\n{short}\ng"]
    kept = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), EMPTY)).collect()
    assert [r.text for r in sorted(kept)] == [texts[0], "", "a\nb", texts[3], "e\n", "f\ng"]


def test_odd_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}\nmore" for i in range(30))
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None)], EMPTY)
    cut = {(r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(rows, log2_cells=20).collect()}
    assert cut == {(None, 60, 0), (4, 60, 60), (None, 0, 0)}
    assert sorted(r.n_removed for r in remove_repeated_bytes(rows, log2_cells=20).collect()) == [0, 0, len(text), len(text)]
    assert sorted(str(r.text) for r in remove_repeated_lines(rows).collect()) == ["", "", "None", text]
    none = spark.createDataFrame([], EMPTY)
    for remove in (remove_repeated_bytes, remove_repeated_passages, remove_repeated_lines):
        assert remove(none).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    # Made-up texts: ids 4 and null each have a long text with a repeated end and a short one without repeats.
    early, passage, own = (" ".join(f"{name}{i}" for i in range(30)) for name in ("early", "passage", "own"))
    rows = spark.createDataFrame([(None, early), (None, passage), (4, f"{own} {passage}"), (4, "a short text " * 5), (4, early)], EMPTY)
    wanted = sorted([(30, 0), (30, 0), (60, 30), (15, 0), (30, 30)])
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(rows, log2_cells=20).collect()) == wanted
    cut = {(r.n_bytes, r.n_removed) for r in remove_repeated_bytes(rows, log2_cells=20).collect()}
    assert cut == {(len(early), 0), (len(passage), 0), (len(own) + 1 + len(passage), len(passage)), (65, 0), (len(early), len(early))}


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_suffix_intervals_match_sorted_suffixes(spark, min_lines):
    """Made-up line names, with whole copies and runs of one line."""
    draw = random.Random(min_lines)
    lines = {i: [draw.randint(0, 3) for _ in range(draw.randint(1, 12))] for i in range(8)} | {8: [2] * 9, 9: [1, 2, 3, 1, 2], 10: [1, 2, 3, 1, 2]}
    rows = [(i, 0, place, 2 * place, name) for i, names in lines.items() for place, name in enumerate(names)]
    suffixes = sorted((names[place:], i, place) for i, names in lines.items() for place in range(len(names)))
    length = min_lines
    for found in repeated_prefixes(spark.createDataFrame(rows, "id long, twin long, place int, line int, name long"), min_lines):
        wanted = set()
        for names, i, place in suffixes:
            same = [(j, 0, p) for other, j, p in suffixes if other[:length] == names[:length]]
            if len(names) >= length and len(same) > 1:
                before = sum(other[:length] < names[:length] for other, _, _ in suffixes)
                wanted.add((i, 0, place, 2 * place, 2 * (place + length - 1), before, len(same), min(same)))
        assert {(*r[:7], tuple(r.origin)) for r in found.collect()} == wanted
        length *= 2
    assert length > 8
