"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable from it.

    ``links`` has long columns ``a`` and ``b``. Every round points each node's neighbours
    at the smallest one, first those above the node, then those below, and ends when the
    links no longer change. The number of links never grows, nodes with many links are
    pre-aggregated, and every round is stored in the checkpoint folder. Only nodes that
    have a link to another node are returned.
    """
    stars = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("b", "a"))
        stars = _pointed(both, both.filter("b > a")).distinct()
        below = _pointed(stars, stars)
        roots = stars.groupBy("a").agg(F.min("b").alias("b"))
        stars = cut_lineage(below.union(roots).filter("a <> b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _pointed(links: DataFrame, moved: DataFrame) -> DataFrame:
    """Links each ``b`` in ``moved`` to the smallest node among its ``a`` and that node's neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a"), F.least("a", "low").alias("low"))
    return moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
