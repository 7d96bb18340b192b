"""Reads a set of text queries in blocks that are small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockyard.session import cut_lineage

#: Bytes of text that are sent to the executors at a time, on average.
BLOCK_BYTES = 4 << 20


def query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``queries`` whose ``text`` is not null, in blocks of about BLOCK_BYTES; at least one block, even if empty."""
    filled = queries.filter("text is not null")
    total = filled.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    # Equal rows go to different blocks too, so that no block outgrows the others.
    dealt = cut_lineage(filled.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))) if blocks > 1 else filled
    for block in range(blocks):
        yield (dealt.filter(F.col("_block") == block).drop("_block") if blocks > 1 else dealt).collect()
