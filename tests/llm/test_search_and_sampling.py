"""Word search, resampling and the shingle join against plain computations over all rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from stockyard.llm.jaccard_join import similar_groups
from stockyard.llm.lexical_search import best_documents
from stockyard.llm.resampling import draw_like, ngrams

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def items(spark, corpus):
    """Made-up queries: parts of documents, repeated words, and rows without words."""
    texts = [corpus[3][1][40:200], corpus[9][1][:30] * 3, "ka" * 700, None, " .,", "kan", "nowhere", corpus[45][1]]
    return [(i, text) for i, text in enumerate(texts)]


def plain_ranking(corpus, items, k):
    docs = [(i, Counter(TERM.findall(lower(text)))) for i, text in corpus]
    filled, total = sum(bool(d) for _, d in docs), sum(sum(d.values()) for _, d in docs)
    held = Counter(t for _, d in docs for t in d)
    rarity = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for t, n in held.items()}
    for item, text in items:
        scores = []
        for i, d in docs:
            m = 25 + 75 * sum(d.values()) * filled // total
            score = sum(rarity[t] * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m)) for t in TERM.findall(lower(text)) if t in d)
            if score:
                scores.append((-score, i))
        yield from ((item, r + 1, i, -score) for r, (score, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("first_read", [1, 64])
def test_best_documents_are_those_of_a_full_ranking(spark, docs, corpus, items, monkeypatch, first_read):
    monkeypatch.setattr("stockyard.llm.lexical_search.FIRST_READ", first_read)
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = [tuple(r) for r in best_documents(docs, queries, 7).select("item_id", "rank", "doc_id", "score").collect()]
    assert sorted(found) == sorted(plain_ranking(corpus, items, 7))


def test_search_of_nothing_and_in_blocks(spark, docs, corpus, items, monkeypatch):
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert best_documents(docs, queries.limit(0)).count() == 0
    assert best_documents(docs.limit(0), queries).count() == 0
    monkeypatch.setattr("stockyard.llm.query_blocks.BLOCK_BYTES", 500)
    assert sorted(tuple(r) for r in best_documents(docs, queries, 3).collect()) == sorted(plain_ranking(corpus, items, 3))


def test_searched_rows_may_repeat_or_lack_ids(spark):
    rows = [(None, "kan mi"), (4, "kan mi"), (4, "kan mi"), (4, "kan lo"), (9, "su")]
    found = best_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(None, "mi"), (None, "mi lo")], "item_id long, text string"))
    assert sorted((r["rank"], r.doc_id or 0) for r in found.collect()) == [(1, 0), (1, 4), (2, 0), (2, 4), (3, 4), (3, 4), (4, 4)]


def test_ngrams_skip_separators():
    assert list(ngrams("--Ab,\n c1  É_d", 2)) == [b"ab", b"c1", "É".encode(), b"d", b"ab c1", "c1 É".encode(), "É d".encode()]
    assert list(ngrams(" .\n", 3)) == []


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_follows_its_definition(spark, docs, corpus, longest):
    target = [corpus[1][1], corpus[2][1], None]

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return [crc32(" ".join(found[i : i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    seen, wanted = Counter(b for _, t in corpus for b in features(t)), Counter(b for t in target for b in features(t))
    held, sought = sum(seen.values()) + 100, sum(wanted.values()) + 100
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * held / ((seen[b] + 1) * sought))) for b in range(100)}
    rows = []
    for i, text in corpus:
        found = features(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    least = 20 * longest - longest * (longest - 1) // 2
    order = sorted((-score, i) for i, n, _, score in rows if n >= least)
    ranks = {i: r + 1 for r, (_, i) in enumerate(order[: 30 * len(order) // 100])}
    texts = spark.createDataFrame([(t, 0) for t in target], "text string, doc_id int")
    found = draw_like(docs, texts, percent=30, longest=longest, buckets=100, seed=7).collect()
    assert sorted(map(tuple, found)) == sorted((*r, ranks.get(r[0])) for r in rows)


def test_draw_from_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a " * 30), (None, None), (3, "a " * 30), (3, "a " * 30)], "doc_id long, text string")
    found = draw_like(rows, rows.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert draw_like(rows.limit(0), rows).count() == 0


def shingles(text, size):
    found = lower(text).encode().split()
    return {b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def plain_groups(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    name = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b) and name[j] < name[i]:
                    name[i] = name[j]
    return sorted((i, len(s), min(rows[k][0] for k in range(len(rows)) if name[k] == name[n])) for n, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60), (2, 100)])
def test_groups_hold_every_link(spark, corpus, size, percent, monkeypatch):
    """Changed copies at all distances, in blocks so small that clusters have several."""
    monkeypatch.setattr("stockyard.llm.jaccard_join.BLOCK_TEXTS", 4)
    monkeypatch.setattr("stockyard.llm.jaccard_join.COLUMNS", 16)
    rows = list(corpus)
    for n in range(30):
        words = (corpus[11][1] + corpus[12][1]).split()
        for k in range(n // 3):
            words[(7 * n + 31 * k) % len(words)] = f"made{n % 4}up{k}"
        rows.append((1000 - n, " ".join(words)))
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, n int, set string").repartition(3)
    found = similar_groups(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows, size, percent)


def test_odd_rows_are_grouped(spark):
    rows = [(None, "a b"), (3, "A  b"), (3, "a b"), (5, None), (None, ""), (7, "c"), (2, None)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 1, 3), (3, 1, 3), (3, 1, 3), (5, 0, 5), (None, 0, None), (7, 1, 7), (2, 0, 2)], key=str)
    assert similar_groups(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
