"""Contiguous shards of nearly equal bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import cut_lineage


def contiguous_shards(rows: DataFrame, order: str, size: Column, shards: int) -> DataFrame:
    """Adds ``size``, ``shard`` and ``slot`` to ``rows``; every shard is one range of ``order``.

    Rows are sorted into ranges once. Each range's total gives the bytes before it, so a
    row's place in the whole corpus is that sum plus a running sum inside its range. A row
    goes to the shard that holds its middle byte: shards differ from equal sizes by less
    than one row at each end. ``slot`` numbers a shard's rows from 0 without gaps.

    Rows with a null in ``order`` come first; equal values may fall in either order but
    each row gets its own slot. An empty table gives an empty result; rows that all have size
    0 go to shard 0. ``rows`` should hold only the columns that the caller needs, since all
    are sorted; its own columns of the three new names are replaced, and no column name may
    begin with an underscore.
    """
    ranges = rows.withColumn("size", size.cast("long")).repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    # Stored once, so that totals and rows come from the same ranges even after a lost executor.
    ranges = cut_lineage(ranges)
    inside = Window.partitionBy("_range").orderBy(order, "_place").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    # One row per range, so this window stays small.
    starts = totals.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    placed = (
        ranges.withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_bytes_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .withColumn("_rows_inside", F.coalesce(F.count("*").over(inside), F.lit(0)))
        .join(starts, "_range")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_bytes_inside") + F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("_middle") * shards / F.greatest("_total", F.lit(1))), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.col("_rows_inside"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    kept = [c for c in ranges.columns if c not in ("_range", "shard", "slot")]
    return placed.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
