"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text; Spark's one-argument trim() removes spaces only.
_EDGE_CHARS = " \t"
# Text of nothing but these is blank.
_WHITE_SPACE = " \t\n\r\f\v"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs, keeping inner text and case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(_EDGE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when the value is NULL, empty or only white space."""
    t = trim_ws(c)
    return F.when(F.btrim(t, F.lit(_WHITE_SPACE)) != F.lit(""), t)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or holds only white space."""
    return blank_to_null(c).isNull()
