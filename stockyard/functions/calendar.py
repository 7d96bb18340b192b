"""Calendar expressions in English, unpadded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.numeric import col_of


def month_name(d: Column | str) -> Column:
    return F.date_format(col_of(d), "MMMM")


def day_name(d: Column | str) -> Column:
    return F.date_format(col_of(d), "EEEE")


def fiscal_quarter(d: Column | str) -> Column:
    """'Q' plus the calendar quarter."""
    return F.concat(F.lit("Q"), F.quarter(col_of(d)).cast("string"))


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (Spark's dayofweek is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(col_of(d)).between(2, 6)


def date_key(d: Column | str) -> Column:
    """yyyymmdd as an integer."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")
