"""Declared schemas of the landed inputs. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


PRICE_FEED = _schema(
    ("record_id", LongType()),
    ("symbol", StringType()),
    ("bar_ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
    ("received_at", TimestampNTZType()),
)

COMPANY_PROFILES = _schema(
    ("profile_id", LongType()),
    ("feed_date", DateType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("country", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("market_cap", DoubleType()),
    ("ipo_date", StringType()),
    ("website", StringType()),
    ("employees", DoubleType()),
    ("description", StringType()),
)

VENDOR_PROFILES = _schema(
    ("fetch_id", LongType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("payload", StringType()),
)

PROFILE_AMENDMENTS = _schema(
    ("amendment_id", LongType()),
    ("symbol", StringType()),
    ("effective_date", DateType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("market_cap", DoubleType()),
)

LOAD_RUNS = _schema(
    ("id", LongType()),
    ("run_at", TimestampNTZType()),
    ("rows_inserted", LongType()),
    ("cleanup_ran", BooleanType()),
)

TABLE_SIZES = _schema(
    ("size_id", LongType()),
    ("run_id", LongType()),
    ("table_name", StringType()),
    ("measured_at", TimestampNTZType()),
    ("row_count", LongType()),
    ("total_bytes", LongType()),
)

# The vendor's wide download: a date column, then six value columns per ticker.
QUOTE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

# Lower-case tickers of the vendor's fixed watch list, in column order.
WATCHLIST_TICKERS = ["zxqt", "qwv", "kbrz", "ylm", "vxj", "fqnp", "jzd", "wqkx", "xvb", "zplm", "qjt", "kvzw"]


def quote_grid_schema(tickers: list[str] = WATCHLIST_TICKERS) -> StructType:
    fields = [("date", DateType())]
    fields += [(f"{t}_{f}", DoubleType()) for t in tickers for f in QUOTE_FIELDS]
    return _schema(*fields)


# Staged long price file (the CSV written from the vendor download).
STAGED_PRICE_CSV = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
    ("price_change", DoubleType()),
    ("daily_return_pct", DoubleType()),
    ("high_low_spread", DoubleType()),
)
