"""Measure specifications shared by reports, summaries and dashboard datasets.

Each measure has partial aggregate expressions (exact sums, counts, deviations) and a
final expression that rounds them. Grouped once, every measure is computed in a single
aggregation with map-side partial aggregation, so hot keys are combined before the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import (
    exact_sd_final,
    exact_sd_parts,
    exact_sum,
    round_to_double,
    rounded_quotient,
    rounded_ratio_pct,
    scaled_round,
)

# Fraction digits of the stored measures.
SCALE = {"open": 4, "high": 4, "low": 4, "close": 4, "adj_close": 4, "daily_return_pct": 4, "high_low_spread": 4,
         "price_change": 4, "volume": 0}


@dataclass
class Measure:
    name: str
    partials: list[Column]
    final: Column


def rows(name: str) -> Measure:
    return Measure(name, [F.count(F.lit(1)).alias(name)], F.col(name))


def distinct(name: str, col: str) -> Measure:
    return Measure(name, [F.count_distinct(col).alias(name)], F.col(name))


def mean(name: str, col: str | Column, places: int, divisor: int = 1, scale: int | None = None) -> Measure:
    """Mean of a decimal or long column, skipping NULLs, rounded half away from zero."""
    sc = SCALE[col] if scale is None else scale
    c = F.col(col) if isinstance(col, str) else col
    s, n = f"_{name}_s", f"_{name}_n"
    return Measure(name, [exact_sum(c, sc).alias(s), F.count(c).alias(n)], rounded_quotient(s, n, sc, places, divisor).alias(name))


def sd(name: str, col: str, places: int) -> Measure:
    """Sample standard deviation, exactly rounded; NULL for fewer than two values."""
    p = f"_{name}"
    return Measure(name, exact_sd_parts(col, SCALE[col], p), exact_sd_final(p, SCALE[col], places).alias(name))


def maximum(name: str, col: str, places: int) -> Measure:
    p = f"_{name}_max"
    return Measure(name, [F.max(col).alias(p)], round_to_double(p, places).alias(name))


def minimum(name: str, col: str, places: int) -> Measure:
    p = f"_{name}_min"
    return Measure(name, [F.min(col).alias(p)], round_to_double(p, places).alias(name))


def total(name: str, col: str, divisor: int, places: int) -> Measure:
    """Exact sum divided by a power of ten, rounded."""
    p = f"_{name}_sum"
    return Measure(name, [exact_sum(col, SCALE[col]).alias(p)], scaled_round(p, SCALE[col], divisor, places).alias(name))


def count_if(name: str, cond: Column) -> Measure:
    return Measure(name, [F.count_if(cond).alias(name)], F.col(name))


def share_pct(name: str, part: str, whole: str, places: int) -> Measure:
    """part / whole * 100 over measures already in the result."""
    return Measure(name, [], rounded_ratio_pct(part, whole, places).alias(name))


def sharpe(name: str, col: str, places: int) -> Measure:
    """Unrounded mean over unrounded sample deviation; NULL when the deviation is NULL or 0."""
    s, n, d = f"_{name}_s", f"_{name}_n", f"_{name}_sd"
    ratio = (F.col(s).cast("double") / F.col(n)) / F.when(F.col(d) != 0, F.col(d))
    return Measure(
        name,
        [exact_sum(col, SCALE[col]).alias(s), F.count(col).alias(n), F.stddev_samp(F.col(col).cast("double")).alias(d)],
        F.when(F.col(n) > 0, round_to_double(ratio, places)).alias(name),
    )


def aggregate(df: DataFrame, keys: list[str | Column], measures: list[Measure], grouped=None, extra=()) -> DataFrame:
    """Group by keys (or a prepared rollup/cube) and compute every measure in one pass.

    ``extra`` adds aggregate expressions kept as they are (such as grouping levels).
    """
    partials = [p for m in measures for p in m.partials]
    g = grouped if grouped is not None else df.groupBy(*keys)
    out = g.agg(*partials, *extra)
    names = {m.name for m in measures}
    passthrough = [c for c in out.columns if not c.startswith("_") and c not in names]
    return out.select(*passthrough, *[m.final for m in measures])
