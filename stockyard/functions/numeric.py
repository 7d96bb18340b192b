"""Numeric coercion and exact rounding.

Measures stay decimal so that sums are exact. Means and ratios are rounded
half away from zero from exact integer arithmetic: with ``s`` a sum in units of
the last digit kept and ``n`` the count, the rounded quotient is
``sign(s) * ((2*|s| + n) div (2*n))``. Rounding a decimal average that Spark has
already cut to a fixed scale would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

PRICE = DecimalType(12, 4)
RETURN_PCT = DecimalType(8, 4)
# Wide enough for any sum of volumes over a very large table.
WIDE_INT = DecimalType(38, 0)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (NULL stays NULL)."""
    col = col_of(c)
    return F.when(~F.isnan(col), col)


def to_price(c: Column | str) -> Column:
    """Double to decimal(12,4), rounded half away from zero; NaN or out of range gives NULL.

    The cast rounds the double's shortest decimal form half up, which is half away from zero.
    """
    return nan_to_null(c).try_cast(PRICE)


def truncate_to_long(c: Column | str) -> Column:
    """Double truncated toward zero to a long; NaN or out of range gives NULL."""
    return nan_to_null(c).try_cast(LongType())


def nonzero_long(c: Column | str) -> Column:
    """Truncated long; NaN, junk and a zero result become NULL, negatives stay."""
    v = truncate_to_long(c)
    return F.when(v != 0, v)


def exact_sum(c: Column | str, scale: int) -> Column:
    """Exact decimal sum of a decimal column of the given scale (or of a long when scale is 0)."""
    target = WIDE_INT if scale == 0 else DecimalType(38, scale)
    return F.sum(col_of(c).cast(target))


def _half_away_div(num: str, den: str) -> str:
    """SQL text: num / den rounded half away from zero, for integral num and positive integral den."""
    return (
        f"(CASE WHEN ({num}) < 0 THEN -((2 * abs({num}) + ({den})) div (2 * ({den})))"
        f" ELSE (2 * ({num}) + ({den})) div (2 * ({den})) END)"
    )


def rounded_quotient(sum_col: str, count_col: str, sum_scale: int, places: int, divisor: int = 1) -> Column:
    """sum / (count * divisor) rounded half away from zero to ``places`` digits, as double.

    ``sum_col`` is an exact decimal sum with ``sum_scale`` fraction digits, ``count_col`` a
    count. NULL when the count is 0 or the sum is NULL.
    """
    num = f"CAST(`{sum_col}` * {10 ** (places + sum_scale)} AS DECIMAL(38,0))"
    den = f"(CAST(`{count_col}` AS DECIMAL(38,0)) * {divisor * 10 ** sum_scale})"
    q = _half_away_div(num, den)
    return F.expr(
        f"CASE WHEN `{count_col}` = 0 OR `{sum_col}` IS NULL THEN NULL"
        f" ELSE CAST({q} AS DOUBLE) / {10 ** places} END"
    )


def rounded_ratio_pct(part_col: str, total_col: str, places: int) -> Column:
    """part / total * 100 rounded half away from zero, for integral counts."""
    num = f"(CAST(`{part_col}` AS DECIMAL(38,0)) * {100 * 10 ** places})"
    den = f"CAST(`{total_col}` AS DECIMAL(38,0))"
    q = _half_away_div(num, den)
    return F.expr(
        f"CASE WHEN `{total_col}` = 0 OR `{total_col}` IS NULL OR `{part_col}` IS NULL THEN NULL"
        f" ELSE CAST({q} AS DOUBLE) / {10 ** places} END"
    )


def round_to_double(c: Column | str, places: int) -> Column:
    """Round half away from zero and return a double.

    Decimals round exactly; doubles (standard deviations, ratios of doubles) round their
    shortest decimal form.
    """
    return F.round(col_of(c), places).cast("double")


def scaled_round(sum_col: str, sum_scale: int, divisor: int, places: int) -> Column:
    """An exact sum with ``sum_scale`` fraction digits over ``divisor``, rounded once, half away from zero."""
    num = f"CAST(`{sum_col}` * {10 ** (places + sum_scale)} AS DECIMAL(38,0))"
    den = f"CAST({divisor * 10 ** sum_scale} AS DECIMAL(38,0))"
    return F.expr(f"CAST({_half_away_div(num, den)} AS DOUBLE) / {10 ** places}")


def exact_sd_parts(c: Column | str, scale: int, prefix: str) -> list[Column]:
    """Partial aggregates for an exactly rounded sample deviation: count, sum and sum of squares.

    Values are taken as integers in units of their last digit, so the sums are exact. They
    hold ten trillion values of twelve digits.
    """
    units = (col_of(c) * F.lit(10 ** scale)).cast(WIDE_INT)
    return [
        F.count(col_of(c)).alias(f"{prefix}_n"),
        F.sum(units).alias(f"{prefix}_s"),
        F.sum((units * units).cast(WIDE_INT)).alias(f"{prefix}_q"),
    ]


def exact_sd_final(prefix: str, scale: int, places: int) -> Column:
    """Sample deviation rounded half away from zero, decided with integers.

    With n values, sum S and sum of squares Q (in units), the rounded deviation r satisfies
    (2r-1)^2 (n-1) <= 4 (Q - S^2/n) < (2r+1)^2 (n-1), which corrects the floating-point
    estimate where it lands on the wrong side of a tie. S^2/n is taken apart by the whole
    mean m and the rest S - nm, so that no step needs more digits than Q has; rounding it
    up to a whole quarter leaves both comparisons as they are.
    """
    n, s, q = (f"CAST(`{prefix}_{x}` AS DECIMAL(38,0))" for x in ("n", "s", "q"))
    mean = f"CAST({s} div {n} AS DECIMAL(38,0))"
    rest = f"({s} - {n} * {mean})"
    spread = f"(4 * ({q} - {n} * {mean} * {mean} - 2 * {mean} * {rest}) - (4 * {rest} * {rest} + {n} - 1) div {n})"
    unit = f"(({n} - 1) * {10 ** (2 * (scale - places))})"
    guess = f"CAST(round(sqrt(CAST({spread} AS DOUBLE) / 4 / CAST({unit} AS DOUBLE))) AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN `{prefix}_n` >= 2 THEN CAST({guess}"
        f" - CASE WHEN {guess} > 0 AND {spread} < (2 * {guess} - 1) * (2 * {guess} - 1) * {unit} THEN 1 ELSE 0 END"
        f" + CASE WHEN {spread} >= (2 * {guess} + 1) * (2 * {guess} + 1) * {unit} THEN 1 ELSE 0 END"
        f" AS DOUBLE) / {10 ** places} END"
    )
