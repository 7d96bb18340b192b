"""The whole pipeline on a small corpus, and its choice of rows where ids are null or repeated."""

import os
import random

from corpus_pipeline import drop_benchmark_leaks, keep_harmless, keep_one_near_copy, run
from stockyard.llm.packing import byte_tokenizer, training_sequences

COLUMNS = "doc_id long, text string, source string"


def made_up(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = map(made_up, "abcde")
    rows = [(None, a, "x"), (None, b, "x"), (3, c, "x"), (3, c, "x"), (3, d, "x"), (5, d, "x"), (None, d, "x"), (7, e, "x"), (7, e, "y")]
    found = [(r.doc_id, r.text) for r in keep_one_near_copy(spark, spark.createDataFrame(rows, COLUMNS), "").collect()]
    assert sorted(found, key=str) == sorted([(None, a), (None, b), (3, c), (3, d), (7, e)], key=str)


def test_grading_leaves_other_columns_alone(spark, scratch_dir):
    rows = [(1, "calm words", 0.9, None), (None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected_grade double, row string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = keep_harmless(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


def test_only_leaked_rows_go(spark, scratch_dir):
    a, b = map(made_up, "ab")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(3, a, "x"), (3, b, "x"), (None, a, "x"), (None, b, "x")]
    found = drop_benchmark_leaks(spark, spark.createDataFrame(rows, COLUMNS), scratch_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[1], rows[3]], key=str)


def test_every_stage_takes_effect(spark, scratch_dir):
    """Made-up texts: harmful ones, copies, a repeated passage, a leaked benchmark item, and clean ones."""
    draw = random.Random(3)

    def prose(n):
        return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.randint(0, 40)}" for _ in range(n))

    passage, item = prose(60), prose(40)
    clean = {i: prose(80) for i in range(40)}
    texts = clean | {100 + i: prose(30) + " vileword " + prose(10) for i in range(20)} | {200: clean[3], 201: clean[4].upper()}
    texts |= {300: f"{passage}\n{prose(50)}", 301: f"{passage}\n{prose(50)}", 400: f"{prose(30)} {item} {prose(30)}"}
    for name, columns, rows in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long", [(i, t, "en", "web", len(t)) for i, t in texts.items()]),
        ("labels", "doc_id long, quality int, toxic int", [(i, 1, int(100 <= i < 120)) for i in texts if i < 120]),
        ("benchmark", "item_id long, text string", [(1, item)]),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    pieces = run(spark, scratch_dir)
    decode = byte_tokenizer(os.environ["TOKENIZER_DIR"]).decode
    kept = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        kept.setdefault(r.doc_id, []).extend(r.ids)
    kept = {i: decode(ids[:-1]) for i, ids in kept.items()}
    # A whole copy loses its only line; one empty document stays.
    assert kept == clean | {200: "", 300: texts[300], 301: texts[301].split("\n")[1]}
    sequences = training_sequences(pieces).collect()
    assert all(len(r.ids) <= 1024 for r in sequences) and sum(len(r.ids) for r in sequences) == pieces.groupBy().sum("length").first()[0]
