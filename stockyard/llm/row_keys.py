"""What names the rows of a corpus when findings are grouped and joined back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, list[str], int]:
    """``docs`` (``id``, ``text``), the columns that name a row, and the bytes of all texts.

    The id alone is less to move. Where some id has different texts, a column ``twin``, the
    text's hash, is added and names rows together with the id. Rows equal in both are alike.
    """
    twin = F.xxhash64("text")
    by_id = docs.groupBy("id").agg(F.sum(F.octet_length("text")).alias("bytes"), (F.min(twin) != F.max(twin)).alias("differ"))
    size, differ = by_id.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.bool_or("differ"), F.lit(False))).first()
    return (docs.withColumn("twin", twin), ["id", "twin"], size) if differ else (docs, ["id"], size)
