"""Toxicity, benchmark leaks, URL rules, shards and packing."""

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.decontamination import benchmark_leaks, tile
from stockyard.llm.jobs import TOXIC_GRADE, URL_RULES
from stockyard.llm.packing import nonnegative_least_squares, pack_documents, plan_windows, text_encoder
from stockyard.llm.sharding import contiguous_shards
from stockyard.llm.toxicity import expected_grade, fit_grades
from stockyard.llm.url_filter import LABELLED_URLS, filter_urls, train_url_classifier
from tests.llm.conftest import WORDS


def test_grades_rise_with_the_words_that_mark_them(spark):
    # Made-up labelled texts: "grubby" marks grades 1 and 2, "vile" grade 2.
    draw = random.Random(1)

    def text(grade):
        marks = [["grubby"], ["grubby", "vile"]][grade - 1] if grade else []
        found = [draw.choice(WORDS) for _ in range(60)] + marks * 2
        draw.shuffle(found)
        return " ".join(found)

    rows = [(text(g), g) for g in [0, 0, 0, 1, 2] * 120]
    model = fit_grades(spark.createDataFrame(rows[:400] + [(None, 1), ("x", None)], "text string, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    held_out = spark.createDataFrame(rows[400:], "text string, grade int").withColumn("found", expected_grade(F.col("text"), model))
    means = {r.grade: r.found for r in held_out.groupBy("grade").agg(F.avg("found").alias("found")).collect()}
    assert means[0] < 0.3 < means[1] < means[2]
    right = held_out.filter((F.col("found") >= 0.5) == (F.col("grade") > 0)).count()
    assert right >= 0.97 * 200
    odd = spark.createDataFrame([(None,), ("",), ("VILE, grubby!",)], "text string").withColumn("found", expected_grade(F.col("text"), model)).collect()
    assert odd[0].found == odd[1].found < odd[2].found


def test_rare_harm_is_found(spark):
    # Made-up labelled texts: 1.5 % are toxic, each with three of ten insults; a few harmless ones are mislabelled.
    draw = random.Random(3)

    def text(grade):
        return " ".join([draw.choice(WORDS) + str(draw.randint(0, 20)) for _ in range(60)] + [f"insult{i}" for i in draw.sample(range(10), 3 * grade)])

    rows = [(text(0), int(i < 10)) for i in range(3940)] + [(text(1), 1) for _ in range(60)]
    model = fit_grades(spark.createDataFrame(rows, "text string, grade int"))
    held_out = spark.createDataFrame([(text(g), g) for g in [0] * 500 + [1] * 100], "text string, grade int")
    flagged = held_out.filter(expected_grade(F.col("text"), model) >= TOXIC_GRADE).groupBy("grade").count().collect()
    flagged = {r.grade: r["count"] for r in flagged}
    assert flagged.get(1, 0) >= 90
    assert flagged.get(0, 0) <= 5


def test_without_grades_all_is_harmless(spark):
    model = fit_grades(spark.createDataFrame([], "text string, grade int"))
    assert spark.createDataFrame([("a b",)], "text string").select(expected_grade(F.col("text"), model)).first()[0] < 1e-6


def test_tiles_are_longest_first_and_do_not_overlap():
    text, item = np.array([9, 1, 2, 3, 4, 5, 9, 7, 8, 1, 2], np.uint64), np.array([7, 8, 1, 2, 3, 4, 5], np.uint64)
    assert sorted(tile(text, item, 2)) == [(1, 2, 5), (7, 0, 2)]
    assert tile(text, item, 6) == []


def longest_common_run(text, item, free_text, free_item):
    best = 0
    for i in range(len(text)):
        for j in range(len(item)):
            n = 0
            while i + n < len(text) and j + n < len(item) and free_text[i + n] and free_item[j + n] and text[i + n] == item[j + n]:
                n += 1
            best = max(best, n)
    return best


@pytest.mark.parametrize("seed", range(60))
def test_each_tile_is_the_longest_common_run_left(seed):
    draw = random.Random(seed)
    text, item = (np.array([draw.randrange(1, 2 + seed % 5) for _ in range(draw.randrange(most))], np.uint64) for most in (50, 25))
    shortest = draw.choice([1, 2, 3])
    free_text, free_item = [True] * len(text), [True] * len(item)
    for i, j, n in tile(text, item, shortest):
        assert n == longest_common_run(text, item, free_text, free_item)
        assert all(free_text[i : i + n]) and all(free_item[j : j + n]) and list(text[i : i + n]) == list(item[j : j + n])
        free_text[i : i + n] = free_item[j : j + n] = [False] * n
    assert longest_common_run(text, item, free_text, free_item) < shortest


def test_texts_of_one_repeated_word_are_tiled_fast():
    start = time.monotonic()
    assert tile(np.ones(1_000_000, np.uint64), np.ones(5_000, np.uint64), 5) == [(0, 0, 5_000)]
    pattern = np.arange(1_000_000, dtype=np.uint64) % 3
    assert sum(n for _, _, n in tile(pattern, np.arange(5_000, dtype=np.uint64) % 4, 3)) == 3 * 1_250
    assert time.monotonic() - start < 60


def test_items_in_any_script_are_caught(spark):
    docs = {
        1: "前言：今天的天气非常好我们去公园散步吧。",
        2: "He said “quick brown foxes jump over dogs”—twice.",
        3: "Le CAFÉ\u0301 DE LA GARE EST FERMÉ".replace("É\u0301", "E\u0301"),
        4: "今天的新闻",
    }
    items = {10: "今天的天气非常好我们去公园", 11: "Quick brown foxes jump over dogs", 12: "café de la gare est fermé"}
    found = benchmark_leaks(spark.createDataFrame([*docs.items()], "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(1, 10, 1.0), (2, 11, 1.0), (3, 12, 1.0)]


def test_reordered_items_are_caught(spark):
    item = [f"w{i}" for i in range(40)]
    docs = {
        1: "start " + " ".join(item).upper() + " end",
        2: " ".join(item[20:]) + ". Between, " + " ".join(item[:20]),
        3: " ".join(item[:20]) + " nothing else",
        4: " ".join(reversed(item)),
        5: None,
        6: "",
        7: "short item here",
    }
    table = spark.createDataFrame([*docs.items(), (1, docs[1])], "doc_id long, text string").withColumn("item_id", F.lit("own"))
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, "Short item")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.covered_words) for r in benchmark_leaks(table, items).collect())
    assert found == [(1, 10, 40), (1, 10, 40), (2, 10, 40), (7, 13, 2)]
    assert benchmark_leaks(table, items.limit(0)).count() == benchmark_leaks(table.limit(0), items).count() == 0


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("https://a.COM/x", "a.com", "/x", "com/"),
        ("http://m.example.com/en/1?q=/", "m.example.com", "/en/1", "example.com/en/"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
        ("http://b.net/es/a#top", "b.net", "/es/a", "net/es/"),
        ("http://notexample.com", "notexample.com", "", None),
        ("x?a=b://c.net/fr/://d", "c.net", "/fr/:", "net/fr/"),
        ("c.net/fr/", "", "", None),
        (None, "", "", None),
    ],
)
def test_rules_fit_hosts_and_paths(spark, url, host, path, rule):
    row = filter_urls(spark.createDataFrame([(url,)], "url string"), "url", URL_RULES, np.zeros((1 << 16) + 1)).first()
    assert (row.host, row.path, row.rule) == (host, path.replace(":", "://d") if path.endswith(":") else path, rule)


def test_classifier_separates_addresses(spark):
    weights = train_url_classifier(spark.createDataFrame(LABELLED_URLS, "url string, label int"))
    urls = ["https://cheap-pills.shop/en/7", "https://www.casino-bonus.org/x", "https://blog.riverwalk.org/en/853/", "http://m.oldlibrary.net/de/12"]
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", (), weights)
    assert [r.verdict for r in found.collect()] == ["block", "block", "allow", "allow"]


def test_shards_are_contiguous_and_balanced(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(1, 50)) for i in range(1000)] + [(None, 3), (7, 5), (7, 5)]
    table = spark.createDataFrame(rows, "doc_id long, n int").repartition(7)
    found = contiguous_shards(table, "doc_id", F.col("n"), 8).collect()
    assert sorted((r.doc_id or -1, r.n) for r in found) == sorted((i or -1, n) for i, n in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    totals = [sum(r.size for r in shards[s]) for s in range(8)]
    assert max(totals) - min(totals) <= 100
    ends = [(min(r.doc_id or 0 for r in shards[s]), max(r.doc_id or 0 for r in shards[s])) for s in range(8)]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:], strict=False))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert contiguous_shards(table.limit(0), "doc_id", F.col("n"), 8).count() == 0


def test_shards_of_odd_tables(spark):
    named = spark.createDataFrame([(1, 7, 9, 9), (2, 7, 9, 9)], "doc_id long, size long, shard int, slot int")
    found = contiguous_shards(named, "doc_id", F.lit(1), 2)
    assert found.columns == ["doc_id", "size", "shard", "slot"]
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 0), (2, 1, 1, 0)]
    assert sorted((r.shard, r.slot) for r in contiguous_shards(named, "doc_id", F.lit(0), 2).collect()) == [(0, 0), (0, 1)]


def test_least_squares_matches_an_exact_solution():
    a = np.array([[2.0, 1, 0, 1], [0, 1, 3, 0], [1, 0, 0, 2]])
    x = np.array([1.0, 0, 2, 3])
    assert np.allclose(a @ nonnegative_least_squares(a, a @ x), a @ x)
    assert (nonnegative_least_squares(a, np.array([-1.0, 2, -1])) >= 0).all()


def test_plans_place_every_piece():
    draw = np.random.default_rng(1)
    counts = {k: int(draw.integers(0, 40_000) / (k + 20)) for k in range(1, 129)}
    plan, placed = plan_windows(counts, 128), defaultdict(int)
    for combo, times in plan:
        assert sum(combo) <= 128
        for x in combo:
            placed[x] += times
    assert dict(placed) == {k: v for k, v in counts.items() if v}
    assert sum(k * v for k, v in counts.items()) >= 0.99 * 128 * sum(t for _, t in plan)


def test_packed_pieces_give_back_the_documents(docs, corpus):
    folder = os.environ["TOKENIZER_DIR"]
    special = (1000, "a <|endoftext|> b<|endoftext|>")
    corpus, docs = [*corpus, special], docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([special], "doc_id long, text string"))
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    wanted = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for i, text in corpus}
    rows = pack_documents(docs, folder).collect()
    places, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = wanted[r.doc_id][r.start : r.start + r.length]
        assert r.start == places[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert r.doc_tokens == len(wanted[r.doc_id])
        places[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert places == {i: len(ids) for i, ids in wanted.items()}
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_long_runs_of_blanks_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    encode, plain = text_encoder(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "end", "a" + "\n" * 1_200_000, "a b"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids
