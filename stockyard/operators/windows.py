"""Trailing-row means that stay exact and skew-safe.

A window partitioned by symbol alone puts every row of a symbol in one task, and one
symbol, one stock-day or one group of replayed copies may hold a large share of all
rows. Instead rows are range-partitioned on their full order (sampled bounds split any
hot group), each range partition counts its rows per symbol, and a row's position is
the count of its symbol's rows in earlier partitions plus its rank in its own. The
trailing frames are then evaluated in blocks of positions, each block carrying copies
of the rows just before it. No window ever holds more than one range partition or one
block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import rounded_quotient

BLOCK_ROWS = 8192


def positions(df: DataFrame, part: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within ``part`` ordered by ``order``.

    ``order`` must end in a column unique per row. The range-partitioned rows are
    checkpointed once so that the counts and the ranks see the same partitions.
    """
    from stockyard.session import cut_lineage

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, part, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid", part).agg(F.count(F.lit(1)).alias("_c"))
    # A symbol has at most one counts row per range partition, so this window is small.
    before = Window.partitionBy(part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", part, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"))
    local = Window.partitionBy("_pid", part).orderBy(*order)
    return (
        ranged.join(offsets, ["_pid", part])
        .withColumn("_pos", F.col("_start") + F.row_number().over(local) - 1)
        .drop("_pid", "_start")
    )


def trailing_means(
    df: DataFrame, part: str, order: list[str], value: str, widths: dict[str, int], places: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mean of ``value`` over each row and up to width-1 rows before it, per output column.

    Rows are ordered by ``order`` within ``part``; its last column must be unique per
    row. Means are exact decimal sums over counts, rounded half away from zero.
    """
    longest = max(widths.values())
    block_rows = max(block_rows, longest)
    pos = positions(df, part, order).withColumn("_block", F.floor(F.col("_pos") / block_rows).cast("long"))
    # Rows near a block's end are copied into the next block as its leading context.
    halo = pos.filter(F.col("_pos") % block_rows >= block_rows - (longest - 1)).withColumn(
        "_block", F.col("_block") + 1
    ).withColumn("_home", F.lit(False))
    rows = pos.withColumn("_home", F.lit(True)).unionByName(halo)
    out = rows
    for name, width in widths.items():
        w = Window.partitionBy(part, "_block").orderBy("_pos").rowsBetween(-(width - 1), 0)
        out = out.withColumn(f"_{name}_s", F.sum(F.col(value).cast("decimal(38,4)")).over(w)).withColumn(
            f"_{name}_n", F.count(value).over(w)
        )
    out = out.filter("_home")
    return out.select(
        *df.columns,
        *[rounded_quotient(f"_{name}_s", f"_{name}_n", 4, places).alias(name) for name in widths],
    )
