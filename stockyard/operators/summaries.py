"""Stored summaries: daily sector, monthly stock and quarterly tier aggregates, weekdays only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.calendar import date_key, day_name, fiscal_quarter, is_weekday, month_name
from stockyard.functions.numeric import exact_sum
from stockyard.operators import measures as M
from stockyard.operators.reports import delivery_order


def _weekdays(facts: DataFrame) -> DataFrame:
    return facts.filter(is_weekday("trade_date"))


def sector_performance_daily(facts: DataFrame) -> DataFrame:
    """One row per (trade_date, sector) with the day's calendar labels."""
    f = _weekdays(facts).filter(F.col("sector").isNotNull())
    out = M.aggregate(
        f,
        ["trade_date", "sector"],
        [
            M.distinct("num_stocks", "symbol"),
            M.mean("avg_open", "open", 2),
            M.mean("avg_close", "close", 2),
            M.mean("avg_high", "high", 2),
            M.mean("avg_low", "low", 2),
            M.total("total_volume_millions", "volume", 10**6, 2),
            M.mean("avg_daily_return_pct", "daily_return_pct", 4),
            M.sd("return_volatility", "daily_return_pct", 4),
            M.mean("avg_spread", "high_low_spread", 2),
            M.count_if("positive_stocks", F.col("daily_return_pct") > 0),
            M.count_if("negative_stocks", F.col("daily_return_pct") < 0),
            M.maximum("best_return_pct", "daily_return_pct", 2),
            M.minimum("worst_return_pct", "daily_return_pct", 2),
        ],
    )
    d = F.col("trade_date")
    return out.select(
        "trade_date",
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        day_name(d).alias("day_name"),
        fiscal_quarter(d).alias("fiscal_quarter"),
        "sector",
        *[c for c in out.columns if c not in ("trade_date", "sector")],
    )


def stock_monthly_summary(facts: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (year, month, symbol) with the month's open, close, range and return statistics."""
    f = _weekdays(facts).filter(F.col("sector").isNotNull()).withColumns({
        "month": F.month("trade_date"), "month_name": month_name("trade_date"), "fiscal_quarter": fiscal_quarter("trade_date"),
    })
    order = delivery_order()
    # Constant per stock and month; as part of the grouping they need no sort.
    labels = ["sector", "market_cap_tier", "country_code", "exchange_code", "month_name", "fiscal_quarter"]
    out = M.aggregate(
        f,
        ["year", "month", "symbol", *labels],
        [
            M.rows("trading_days"),
            M.Measure("month_open", [F.min_by("open", order).alias("_mo")], F.round("_mo", 2).cast("double").alias("month_open")),
            M.maximum("month_high", "high", 2),
            M.minimum("month_low", "low", 2),
            M.Measure("month_close", [F.max_by("close", order).alias("_mc")], F.round("_mc", 2).cast("double").alias("month_close")),
            M.total("total_volume_millions", "volume", 10**6, 2),
            M.mean("avg_daily_volume_millions", "volume", 2, divisor=10**6),
            M.mean("avg_daily_return_pct", "daily_return_pct", 4),
            M.Measure(
                "total_monthly_return_pct",
                [exact_sum("daily_return_pct", 4).alias("_tr")],
                F.round("_tr", 4).cast("double").alias("total_monthly_return_pct"),
            ),
            M.sd("monthly_volatility", "daily_return_pct", 4),
            M.mean("avg_daily_spread", "high_low_spread", 2),
            M.count_if("positive_days", F.col("daily_return_pct") > 0),
            M.count_if("negative_days", F.col("daily_return_pct") < 0),
        ],
    )
    names = history.filter("is_current").select("symbol", "company_name")
    return out.join(names, "symbol", "left").select(
        "year", "month", "symbol", "month_name", "fiscal_quarter", "company_name", "sector", "market_cap_tier",
        "country_code", "exchange_code", "trading_days", "month_open", "month_high", "month_low", "month_close",
        "total_volume_millions", "avg_daily_volume_millions", "avg_daily_return_pct", "total_monthly_return_pct",
        "monthly_volatility", "avg_daily_spread", "positive_days", "negative_days",
    )


def market_cap_tier_quarterly(facts: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per (year, quarter, tier), Unknown left out, with the tier's bounds."""
    f = _weekdays(facts).filter(F.col("market_cap_tier") != "Unknown").withColumn("quarter", F.quarter("trade_date"))
    out = M.aggregate(
        f,
        ["year", "quarter", "market_cap_tier"],
        [
            M.distinct("num_stocks", "symbol"),
            M.rows("total_records"),
            M.mean("avg_daily_return_pct", "daily_return_pct", 4),
            M.Measure(
                "cumulative_return_pct",
                [exact_sum("daily_return_pct", 4).alias("_cr")],
                F.round("_cr", 2).cast("double").alias("cumulative_return_pct"),
            ),
            M.sd("return_volatility", "daily_return_pct", 4),
            M.sharpe("sharpe_ratio_proxy", "daily_return_pct", 4),
            M.mean("avg_daily_vol_millions", "volume", 2, divisor=10**6),
            M.total("total_vol_billions", "volume", 10**9, 2),
            M.mean("avg_close_price", "close", 2),
            M.mean("avg_daily_spread", "high_low_spread", 2),
            M.count_if("winning_days", F.col("daily_return_pct") > 0),
            M.count_if("losing_days", F.col("daily_return_pct") < 0),
            M.share_pct("win_rate_pct", "winning_days", "total_records", 1),
        ],
    )
    bounds = tiers.select(F.col("tier_name").alias("market_cap_tier"), "min_market_cap", "max_market_cap")
    return out.join(bounds, "market_cap_tier", "left").select(
        "year",
        "quarter",
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("fiscal_quarter"),
        "market_cap_tier",
        "min_market_cap",
        "max_market_cap",
        "num_stocks", "total_records", "avg_daily_return_pct", "cumulative_return_pct", "return_volatility",
        "sharpe_ratio_proxy", "avg_daily_vol_millions", "total_vol_billions", "avg_close_price", "avg_daily_spread",
        "winning_days", "losing_days", "win_rate_pct",
    )


SUMMARIES = ["mv_sector_performance_daily", "mv_stock_monthly_summary", "mv_market_cap_tier_quarterly"]

