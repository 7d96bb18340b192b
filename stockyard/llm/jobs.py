"""Entry points: each applies one text operator to the landed tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.decontamination import benchmark_leaks
from stockyard.llm.jaccard_join import similar_groups
from stockyard.llm.lexical_search import best_documents
from stockyard.llm.line_dedup import remove_repeated_lines
from stockyard.llm.neighbours import nearest_vectors
from stockyard.llm.packing import pack_documents
from stockyard.llm.resampling import draw_like
from stockyard.llm.sharding import contiguous_shards
from stockyard.llm.simhash import near_copies
from stockyard.llm.suffix_index import remove_repeated_bytes
from stockyard.llm.toxicity import expected_grade, fit_grades, sample_labels
from stockyard.llm.url_filter import LABELLED_URLS, Rule, filter_urls, train_url_classifier
from stockyard.llm.window_dedup import remove_repeated_passages

#: Expected grade from which a document counts as toxic.
TOXIC_GRADE = 0.4

#: Addresses whose verdict is fixed.
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``expected_grade``, from 0 (harmless) to 2.

    ``labels`` marks some of the ``labelled`` documents: toxic text in an otherwise sound
    document is grade 1, in one of poor quality grade 2.
    """
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    # The sample's size is bounded by its default, so it is broadcast and no text is shuffled.
    sample = sample_labels(labels.select("doc_id", grade.alias("grade")).filter("grade is not null"), "doc_id")
    graded = labelled.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return docs.withColumn("expected_grade", expected_grade(F.col("text"), fit_grades(graded)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it is high enough to leave the document out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    graded = with_toxicity(docs, docs, table(spark, folder, "labels"))
    return graded.select("doc_id", "expected_grade", (F.col("expected_grade") >= TOXIC_GRADE).alias("toxic"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or in another order."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_folder or os.environ["TOKENIZER_DIR"])


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after strings of 50 bytes from earlier ones are cut."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its address."""
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, "url", URL_RULES, train_url_classifier(labelled)).select("page_id", "host", "path", "rule", "verdict", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes; a row counts its text and one separator."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", F.octet_length(text).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32"))
    shards = contiguous_shards(docs, "doc_id", F.col("bytes") + 1, 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near copies it belongs to."""
    groups = near_copies(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after passages of 13 words from earlier ones are cut."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn with preference for those whose words are like the benchmark's."""
    return draw_like(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, longest=1)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return similar_groups(table(spark, folder, "documents"), size=4, percent=85)
