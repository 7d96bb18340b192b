"""Preparation: coercing landed prices and profiles, reshaping vendor downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from stockyard import schemas
from stockyard.functions.classify import cap_tier, country_code
from stockyard.functions.numeric import (
    PRICE,
    RETURN_PCT,
    nan_to_null,
    nonzero_long,
    to_price,
    truncate_to_long,
)
from stockyard.functions.text import blank_to_null, trim_ws

STAGED_PRICE_COLUMNS = [
    "record_id", "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
    "price_change", "daily_return_pct", "high_low_spread", "received_at",
]

def daily_return_pct(close: str = "close", open_: str = "open") -> Column:
    """(close - open) / open * 100 to 4 places; NULL for a NULL or zero open or an overflow.

    Prices are decimal(12,4), so in units of 0.0001 they fit a long, and the return in
    units of 0.0001 is (C - O) * 10^6 / O, rounded half away from zero with long
    arithmetic (|C - O| * 4 * 10^6 stays below 2^63). Names the two price columns.
    """
    c, o = f"CAST(`{close}` * 10000 AS BIGINT)", f"CAST(`{open_}` * 10000 AS BIGINT)"
    n = f"(({c} - {o}) * 1000000)"
    q = f"((2 * abs({n}) + abs({o})) div (2 * abs({o})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({o} < 0) THEN -{q} ELSE {q} END)"
    return F.expr(
        f"CASE WHEN `{open_}` IS NULL OR `{close}` IS NULL OR `{open_}` = 0 THEN NULL"
        f" WHEN abs({signed}) > 99999999 THEN NULL"
        f" ELSE CAST(CAST({signed} AS DECIMAL(10,0)) / 10000 AS DECIMAL(8,4)) END"
    )


def stage_prices(feed: DataFrame) -> DataFrame:
    """Coerce landed price bars into staged rows and derive the daily measures.

    Rows without a finite close are dropped; replays and corrections are kept. A
    ``landing_key`` column, when present, is carried through.
    """
    close_ok = F.col("close").isNotNull() & ~F.isnan("close") & (F.abs("close") < float("inf"))
    extra = ["landing_key"] if "landing_key" in feed.columns else []
    prices = feed.filter(close_ok).select(
        *extra,
        "record_id",
        trim_ws("symbol").alias("symbol"),
        F.col("bar_ts").cast("date").alias("trade_date"),
        *[to_price(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        truncate_to_long("volume").alias("volume"),
        "received_at",
    )
    return prices.select(
        *extra,
        *STAGED_PRICE_COLUMNS[:9],
        (F.col("close") - F.col("open")).try_cast(PRICE).alias("price_change"),
        daily_return_pct("close", "open").alias("daily_return_pct"),
        (F.col("high") - F.col("low")).try_cast(PRICE).alias("high_low_spread"),
        "received_at",
    )


def price_feed_profile(staged: DataFrame, target_rows: int = 100_000) -> DataFrame:
    """One row: staged rows, distinct symbols, first and last day, and whether the target is met."""
    return staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ).withColumn("target_met", F.col("total_rows") >= F.lit(target_rows))


CLEAN_PROFILE_COLUMNS = [
    "profile_id", "feed_date", "symbol", "company_name", "exchange", "currency", "country",
    "country_code", "sector", "industry", "market_cap", "market_cap_tier", "employees", "website",
    "description",
]


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Trim profile text, apply defaults, coerce numbers, classify the tier and code the country.

    Rows with a blank symbol are dropped.
    """
    symbol = blank_to_null("symbol")
    cleaned = profiles.filter(symbol.isNotNull()).select(
        "profile_id",
        "feed_date",
        symbol.alias("symbol"),
        F.coalesce(blank_to_null("company_name"), symbol).alias("company_name"),
        blank_to_null("exchange").alias("exchange"),
        F.coalesce(blank_to_null("currency"), F.lit("USD")).alias("currency"),
        F.coalesce(blank_to_null("country"), F.lit("USA")).alias("country"),
        blank_to_null("sector").alias("sector"),
        blank_to_null("industry").alias("industry"),
        nonzero_long("market_cap").alias("market_cap"),
        nonzero_long("employees").alias("employees"),
        blank_to_null("website").alias("website"),
        blank_to_null("description").alias("description"),
    )
    return cleaned.select(
        *CLEAN_PROFILE_COLUMNS[:7],
        country_code(F.col("country")).alias("country_code"),
        "sector",
        "industry",
        "market_cap",
        cap_tier("market_cap").alias("market_cap_tier"),
        "employees",
        "website",
        "description",
    )


def sector_company_counts(profiles: DataFrame) -> DataFrame:
    """Companies per raw sector value in the newest feed, most frequent first."""
    newest = profiles.agg(F.max("feed_date").alias("_newest"))
    latest = profiles.join(newest, profiles["feed_date"] == newest["_newest"], "inner")
    return (
        latest.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("companies"))
        .orderBy(F.desc("companies"), F.asc("sector"))
    )


def unpivot_quote_grid(grid: DataFrame, tickers: list[str]) -> DataFrame:
    """Wide (ticker, field) columns to one row per symbol and day that has a close."""
    fields = schemas.QUOTE_FIELDS
    entries = [
        F.struct(
            F.lit(t.upper()).alias("symbol"),
            *[F.col(f"`{t}_{f}`").alias(f) for f in fields],
        )
        for t in tickers
    ]
    long = grid.select("date", F.inline(F.array(*entries)))
    long = long.select("symbol", "date", *[nan_to_null(f).alias(f) for f in fields])
    return long.filter(F.col("close").isNotNull()).orderBy("symbol", "date")


def derive_staged_measures(prices: DataFrame) -> DataFrame:
    """Add price_change, daily_return_pct and high_low_spread to unpivoted double prices.

    Derived from 4-place decimal arithmetic and returned as doubles.
    """
    def dec(c: str) -> Column:
        return F.col(c).try_cast(DecimalType(20, 6))

    change = F.round(dec("close") - dec("open"), 4)
    ret = F.round((dec("close") - dec("open")) * 100 / F.when(dec("open") != 0, dec("open")), 4)
    spread = F.round(dec("high") - dec("low"), 4)
    return prices.select(
        "*",
        change.cast(DoubleType()).alias("price_change"),
        ret.cast(DoubleType()).alias("daily_return_pct"),
        spread.cast(DoubleType()).alias("high_low_spread"),
    )


# Vendor payload fields read from the JSON object.
VENDOR_PAYLOAD_SCHEMA = StructType(
    [
        StructField("longName", StringType()),
        StructField("exchange", StringType()),
        StructField("currency", StringType()),
        StructField("country", StringType()),
        StructField("sector", StringType()),
        StructField("industry", StringType()),
        StructField("marketCap", DoubleType()),
        StructField("ipoExpectedDate", StringType()),
        StructField("website", StringType()),
        StructField("fullTimeEmployees", DoubleType()),
        StructField("longBusinessSummary", StringType()),
    ]
)

DESCRIPTION_LENGTH = 300


def _parsed_payloads(vendor: DataFrame) -> DataFrame:
    # A payload counts as an object when it parses as a JSON map; truncated text and
    # other JSON values give NULL.
    as_map = F.from_json(F.col("payload"), "map<string,string>", {"mode": "PERMISSIVE"})
    parsed = F.from_json(F.col("payload"), VENDOR_PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    return vendor.select("*", as_map.alias("_map"), parsed.alias("_p"))


def project_vendor_profiles(vendor: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Vendor JSON payloads to staged profile rows, with the columns ``keep``; unparseable payloads are skipped."""
    p = _parsed_payloads(vendor).filter(F.col("_map").isNotNull())

    def text(field: str) -> Column:
        return F.coalesce(F.col(f"_p.{field}"), F.lit(""))

    return p.select(
        "fetch_id",
        "symbol",
        text("longName").alias("company_name"),
        text("exchange").alias("exchange"),
        F.coalesce(F.col("_p.currency"), F.lit("USD")).alias("currency"),
        text("country").alias("country"),
        text("sector").alias("sector"),
        text("industry").alias("industry"),
        F.col("_p.marketCap").alias("market_cap"),
        text("ipoExpectedDate").alias("ipo_date"),
        text("website").alias("website"),
        F.col("_p.fullTimeEmployees").alias("employees"),
        F.substring(text("longBusinessSummary"), 1, DESCRIPTION_LENGTH).alias("description"),
        *(keep or []),
    )


def vendor_feeds(vendor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vendor fetches as dated profile feeds, one per day, and the fetches that failed.

    A payload that is no JSON object, or an empty one, is a failed fetch. Of a symbol's
    other fetches on one day the last one counts; fetched at the same time, the one with
    the highest ``fetch_id``. It becomes the row's ``profile_id``.
    """
    fields = F.from_json("payload", "map<string,string>")
    failed = fields.isNull() | (F.size(fields) == 0)
    day = F.col("fetched_at").cast("date").alias("feed_date")
    rows = project_vendor_profiles(vendor.filter(~failed), keep=["fetched_at"])
    symbol = blank_to_null("symbol").alias("symbol")
    values = [c for c in rows.columns if c != "symbol"]
    last = rows.groupBy(symbol, day).agg(F.max_by(F.struct(*values), F.struct("fetched_at", "fetch_id")).alias("_row"))
    profiles = last.select("symbol", "feed_date", F.col("_row.fetch_id").alias("profile_id"), "_row.*")
    return profiles.filter("feed_date is not null"), vendor.filter(failed).select("fetch_id", "symbol", "fetched_at")


def vendor_payload_skips(vendor: DataFrame) -> DataFrame:
    """One row: payloads read and payloads skipped as unparseable."""
    p = _parsed_payloads(vendor)
    return p.agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("_map").isNull()).alias("skipped"),
    )


def delivery_lateness(feed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """How late landed bars arrive, per calendar month of the bar.

    A delivery's delay is the number of days from the bar's day to the day it landed; a
    delivery is late when that exceeds ``late_after_days``. Counts and the mean delay are
    exact (the mean is rounded half away from zero from integer sums).
    """
    from stockyard.functions.numeric import rounded_quotient, rounded_ratio_pct

    delay = F.datediff(F.col("received_at").cast("date"), F.col("bar_ts").cast("date"))
    d = feed.select(
        F.year("bar_ts").alias("year"), F.month("bar_ts").alias("month"), delay.alias("_delay")
    )
    agg = d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_deliveries"),
        F.max("_delay").alias("max_delay_days"),
        F.sum(F.col("_delay").cast("decimal(38,0)")).alias("_delay_sum"),
    )
    return agg.select(
        "year",
        "month",
        "deliveries",
        "late_deliveries",
        rounded_ratio_pct("late_deliveries", "deliveries", 1).alias("late_pct"),
        "max_delay_days",
        rounded_quotient("_delay_sum", "deliveries", 0, 2).alias("avg_delay_days"),
    ).orderBy("year", "month")
