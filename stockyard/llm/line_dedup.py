"""Deletes later copies of line runs that repeat anywhere in a corpus.

The corpus is one long sequence of lines, and the suffix that starts at each line is put in
order by prefix doubling. Suffixes are ranked by their first line, then by twice as many
lines with every step: the rank of a suffix and that of the one as many lines further on
order it among those that were equal so far. Suffixes that share a rank are an interval of
the suffix array with a common prefix. Its first place is the copy that stays, the same
lines at its other places are later copies. Steps go on until no interval is left. A line
of many words is a passage by itself, so it counts as a run whatever stands next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.windows import positions
from stockyard.session import cut_lineage

NO_ID = -(1 << 63)
#: Columns that name a line and put the corpus in order.
PLACE = ["id", "twin", "place"]
#: Stands for the rank beyond a document's last line; below all ranks.
ENDED = -1
#: Rows that one task puts in order.
SORTED_ROWS = 1_000_000
#: A word with the space after it; in scripts that are written without spaces (Thai to Khmer, Chinese, Japanese) each character counts.
WORD = r"(?>(?:[^\s\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff]++|\S)\s*+)"


def _filled_lines(text: Column) -> Column:
    """Number, hash and trimmed text of every line that is not blank."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), F.xxhash64(line).alias("name"), F.btrim(line, F.lit(" \t\r")).alias("seen")))
    return F.filter(lines, lambda x: x.seen != "")


def _shared(rows: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose values of ``by`` occur more than once, with the first place of these as ``origin``."""
    groups = rows.groupBy(*by).agg(F.min(F.struct(*PLACE)).alias("origin"), F.count("*").alias("copies")).filter("copies > 1")
    return rows.join(groups.drop("copies"), by)


def repeated_prefixes(lines: DataFrame, min_lines: int) -> Iterator[DataFrame]:
    """Intervals of the suffix array of ``lines`` with common prefixes of ``min_lines`` lines, then of twice as many and so on.

    ``lines`` has the columns PLACE, ``line`` and ``name``; lines of one name are equal.
    Each table has a row per suffix of an interval: PLACE, ``line``, ``last`` (the line where
    the prefix ends), ``rank`` (suffixes before the interval), ``size`` and ``origin`` (its
    first place). Suffixes are ordered by name, and a suffix that ends comes before those
    that go on. A suffix is dropped from the sorting once its rank is final.
    """
    in_doc = Window.partitionBy("id", "twin").orderBy("place")
    whole_doc = Window.partitionBy("id", "twin")
    # All lines are equal at first, and the name takes the place of a follower.
    rows = lines.withColumn("rank", F.lit(0).cast("long")).withColumn("open", F.lit(True))
    length, step, left = 0, 0, lines.count()
    while left:
        ahead = F.max("name" if length == 0 else "rank").over(in_doc.rangeBetween(step, step))
        last = F.max("line").over(in_doc.rangeBetween(max(1, length + step) - 1, max(1, length + step) - 1))
        seen = rows.withColumn("follower", ahead if length == 0 else F.coalesce(ahead, F.lit(ENDED))).withColumn("last", last)
        seen = seen.withColumn("used", F.max("open").over(whole_doc)).filter("used").drop("used")
        placed = positions(seen.filter("open"), "rank", ["follower", *PLACE], left // SORTED_ROWS + 1)
        classes = placed.groupBy("rank", "follower").agg(F.min("_pos").alias("before"), F.count("*").alias("size"), F.min(F.struct(*PLACE)).alias("origin"))
        ranked = cut_lineage(placed.join(classes, ["rank", "follower"]).withColumn("rank", F.col("rank") + F.col("before")))
        length = max(1, length + step)
        # A suffix without a last line ended before; equal ones stay equal.
        shared = (F.col("size") > 1) & F.col("last").isNotNull()
        if length >= min_lines:
            yield ranked.filter(shared).select(*PLACE, "line", "last", "rank", "size", "origin")
        step = length if length >= min_lines else min(length, min_lines - length)
        ranked = ranked.withColumn("open", shared)
        left = ranked.filter("open").count()
        columns = [*PLACE, "line", "name", "rank", "open"]
        rows = cut_lineage(ranked.select(*columns).union(seen.filter("not open").select(*columns))) if left else rows


def repeated_line_runs(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """Maximal runs of lines that also start earlier in the corpus.

    A run has at least ``min_lines`` lines, or is a line of at least ``min_words`` words.
    Earlier means a smaller ``doc_id`` or, within a document, a smaller line. Blank lines
    are skipped. Returns ``id`` and ``twin`` (hash of the text), which name the document,
    and ``first`` and ``last``, the run's line numbers from 0.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("twin"), _filled_lines(F.col("text")).alias("lines"))
    # A line has no more words than characters, so most lines need no count.
    long = lambda x: (F.length(x.seen) >= min_words) & x.seen.rlike(f"^{WORD}{{{min_words}}}")
    short = F.transform("lines", lambda x: F.struct(x.line.alias("line"), x["name"].alias("name"), long(x).alias("long")))
    names = cut_lineage(keyed.select("id", "twin", F.posexplode(short).alias("place", "item")).select(*PLACE, "item.*"))
    found = _shared(names.filter("long"), ["name"]).select(*PLACE, "line", F.col("line").alias("last"), "origin")
    for interval in repeated_prefixes(names.drop("long"), min_lines):
        found = found.union(interval.select(*PLACE, "line", "last", "origin"))
    later = found.filter(F.struct(*PLACE) > F.col("origin")).groupBy(*PLACE, "line").agg(F.max("last").alias("last"))
    in_doc = Window.partitionBy("id", "twin").orderBy("place")
    apart = F.coalesce(F.col("line") > F.max("last").over(in_doc.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    runs = later.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_doc))
    return runs.groupBy("id", "twin", "run").agg(F.min("line").alias("first"), F.max("last").alias("last")).drop("run")


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``; all columns stay.

    Runs of ``min_lines`` lines and single lines of ``min_words`` words count, so short
    common lines stay where they stand alone.
    ``docs`` has ``doc_id`` and ``text``. Null and empty texts are unchanged, and so is a
    text without repeats. A document that is a copy as a whole keeps its row with an empty
    text. A null id counts as smaller than all others. Rows that repeat both id and text
    are one document: each is cut alike, and none is a later copy of the other.
    """
    runs = repeated_line_runs(docs, min_lines, min_words).groupBy("id", "twin").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    whole = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("twin"))
    found = whole.join(runs, ["id", "twin"], "left").withColumn("lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n")))

    def between(_: Column, i: Column) -> Column:
        """The lines after run i - 1 and before run i."""
        start = F.when(i > 0, F.get("runs", i - 1)["last"] + 1).otherwise(0)
        end = F.coalesce(F.get("runs", i)["first"], F.size("lines"))
        return F.slice("lines", start + 1, F.greatest(end - start, F.lit(0)))

    gaps = F.concat("runs", F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("last"))))
    kept = F.array_join(F.flatten(F.transform(gaps, between)), "\n")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(kept)
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
