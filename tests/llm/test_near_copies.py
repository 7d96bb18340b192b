"""SimHash groups and vector search against comparisons of all pairs."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.neighbours import Nearest, nearest_vectors
from stockyard.llm.simhash import GolayCode, fingerprint, fingerprint_links, near_copies


def plain_fingerprint(text, shingle):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """The smallest index reachable from each value."""
    name = list(range(len(values)))
    for _ in values:
        name = [min(name[j] for j in range(len(values)) if linked(values[i], values[j])) for i in range(len(values))]
    return name


def test_fingerprints_follow_their_definition(corpus):
    for _, text in corpus:
        assert fingerprint(text or "", 4) % (1 << 64) == plain_fingerprint(text or "", 4)


def test_every_word_is_near_one_codeword():
    code, words = GolayCode(), np.random.default_rng(1).integers(0, 1 << 23, 2000)
    near, excess = code.nearby(words)
    assert (code.sizes > 0).all()
    assert ((excess == 0).sum(1) == 1).all()
    assert (near[:, 0] == code.nearest(words)).all()


def test_all_links_are_found(spark):
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 63, 60)
    found = [int(b) for b in base]
    for b in base:
        for bits in range(1, 7):
            found.append(int(b) ^ sum(1 << int(i) for i in draw.choice(63, bits, replace=False)))
    links = fingerprint_links(spark.createDataFrame([(f,) for f in found], "fingerprint long"))
    wanted = {(a, b) for a in found for b in found if a < b and (a ^ b).bit_count() <= 4}
    assert {tuple(r) for r in links.collect()} == wanted


def test_groups_match_all_pairs(docs, corpus):
    marks = [plain_fingerprint(text or "", 4) for _, text in corpus]
    names = groups(marks, lambda a, b: (a ^ b).bit_count() <= 4)
    wanted = {i: corpus[n][0] for (i, _), n in zip(corpus, names, strict=True)}
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == wanted


def test_odd_rows_keep_their_place(spark):
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (5, None), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in near_copies(rows).collect()), key=str)
    assert found == [(3, 3), (3, 3), (5, 5), (None, 3), (None, 5)]
    assert near_copies(rows.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (130, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 131), 100)}


def exact(rows, queries, k):
    for q in queries:
        near = sorted((float(np.sqrt(((np.array(v) - np.array(rows[q])) ** 2).sum())), i) for i, v in rows.items() if i != q)
        yield q, near[:k]


def test_few_vectors_are_compared_exactly(spark):
    draw = np.random.default_rng(4)
    rows = {i: [float(x) for x in draw.normal(size=6).astype(np.float32)] for i in range(25)}
    rows |= {i: rows[0] for i in range(25, 60)}
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5), (905, [1.0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    wanted = [(q, r + 1, i) for q, near in exact(rows, range(0, 60, 5), 10) for r, (_, i) in enumerate(near)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == wanted
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_nearest_of_many_batches_are_those_of_all_vectors():
    draw = np.random.default_rng(6)
    vectors, targets = draw.normal(size=(3000, 8)).round(1), draw.normal(size=(40, 8)).round(1)
    nearest = Nearest(targets, 5)
    for rows in [*np.array_split(draw.permutation(3000), 60), np.arange(100)]:
        nearest.compare(np.arange(40), rows, 7 * rows, vectors[rows])
    target, scores, ids, _ = nearest.best()
    for t in range(40):
        wanted = sorted((float(np.sqrt(sum((a - b) ** 2 for a, b in zip(targets[t], v, strict=True)))), 7 * i) for i, v in enumerate(vectors))[:5]
        assert list(zip(scores[target == t], ids[target == t], strict=True)) == wanted


def test_recall_on_many_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(10, 32))
    points = (centres[draw.integers(0, 10, 4000)] + 0.7 * draw.normal(size=(4000, 32))).astype(np.float32)
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(points)], "vec_id long, embedding array<float>")
    wanted = [(q, {i for _, i in near}) for q, near in exact(dict(enumerate(points)), range(0, 4000, 100), 10)]
    # With few candidates the table is as large beside them as one of a million rows beside the default.
    for options in ({}, {"candidates": 100}):
        found = {}
        for r in nearest_vectors(table, F.col("vec_id") % 100 == 0, **options).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        assert sum(len(found[q] & near) for q, near in wanted) >= 0.9 * 400, options
