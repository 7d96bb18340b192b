"""Prepares a text corpus for training: from landed documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``folder``
holds the landed tables, and returns the documents it keeps with their columns; the last
returns packed pieces instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.decontamination import benchmark_leaks
from stockyard.llm.jobs import TOXIC_GRADE, table, with_toxicity
from stockyard.llm.line_dedup import remove_repeated_lines
from stockyard.llm.packing import pack_documents
from stockyard.llm.simhash import near_copies
from stockyard.session import fresh_run_root


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which only rows equal in id and text share; ids may be null or repeated."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose expected toxicity grade is too high."""
    # Whole rows travel in one column, so that a document column may have any name.
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    graded = with_toxicity(rows, table(spark, folder, "documents"), table(spark, folder, "labels"))
    return graded.filter(F.col("expected_grade") < TOXIC_GRADE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts later copies of repeated line runs from the texts."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id, a null id being the last choice."""
    keyed = with_row_key(docs)
    groups = near_copies(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    copy = F.row_number().over(Window.partitionBy("_row").orderBy(F.xxhash64(*docs.columns)))
    return keyed.join(kept, "_row").withColumn("_copy", copy).filter("_copy = 1").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    keyed = with_row_key(docs)
    leaks = benchmark_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences; each piece comes with its ids."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("toxicity", keep_harmless),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the landed documents; each result is stored before the next stage reads it."""
    out = f"{fresh_run_root(spark)}/corpus"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
