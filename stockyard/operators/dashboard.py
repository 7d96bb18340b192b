"""Datasets behind the dashboard's charts and panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators import measures as M
from stockyard.operators.reports import first_last_close, in_years, total_return_pct


def _years_back(as_of: dt.date, years: int) -> dt.date:
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:  # 29 February
        return as_of.replace(year=as_of.year - years, day=28)


def top_stocks(facts: DataFrame, top: int = 10) -> DataFrame:
    """Symbols with the highest first-to-last total return."""
    per = first_last_close(facts).select(
        "symbol", total_return_pct(F.col("start_close"), F.col("end_close")).alias("total_return")
    )
    return per.orderBy(F.desc_nulls_last("total_return"), "symbol").limit(top)


def kpis(facts: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of headline figures, present even on empty facts.

    The fact measures, the company count and the best stock come from three small
    results that are stacked and folded into one row by a global aggregate.
    """
    ret = M.mean("avg_daily_return", "daily_return_pct", 4)
    close = M.mean("avg_close_price", "close", 2)
    totals = facts.agg(
        F.count(F.lit(1)).alias("total_rows"), F.min("trade_date").alias("_first_day"), *ret.partials, *close.partials
    ).select("total_rows", F.year("_first_day").alias("date_start_year"), ret.final, close.final)
    symbols = history.agg(F.count_if("is_current").alias("total_symbols"))
    best = top_stocks(facts, 1).select(F.col("symbol").alias("_best_symbol"), F.col("total_return").alias("_best_return"),
                                       F.lit(1).alias("_has_best"))
    stacked = totals.unionByName(symbols, allowMissingColumns=True).unionByName(best, allowMissingColumns=True)
    row = stacked.agg(
        F.max("total_rows").alias("total_rows"),
        F.max("total_symbols").alias("total_symbols"),
        F.max("date_start_year").alias("date_start_year"),
        F.max("avg_daily_return").alias("avg_daily_return"),
        F.max("avg_close_price").alias("avg_close_price"),
        F.max("_best_symbol").alias("_best_symbol"),
        F.max("_best_return").alias("_best_return"),
        F.max("_has_best").alias("_has_best"),
    )
    end_year = F.lit(as_of.year)
    return row.select(
        "total_rows",
        "total_symbols",
        "date_start_year",
        end_year.alias("date_end_year"),
        (end_year - F.col("date_start_year")).alias("year_span"),
        "avg_daily_return",
        "avg_close_price",
        F.when(F.col("_has_best").isNotNull(), F.col("_best_symbol")).otherwise(F.lit("N/A")).alias("best_symbol"),
        F.when(F.col("_has_best").isNotNull(), F.col("_best_return")).otherwise(F.lit(0.0)).alias("best_return"),
    )


def _monthly_close(facts: DataFrame) -> DataFrame:
    month = F.date_format("trade_date", "yyyy-MM")
    return M.aggregate(facts.withColumn("month", month), ["month"], [M.mean("avg_close", "close", 2)]).orderBy("month")


def price_trend(facts: DataFrame, as_of: dt.date, years: int = 3) -> DataFrame:
    """Average close per month for days strictly after as_of minus the years."""
    return _monthly_close(facts.filter(F.col("trade_date") > F.lit(_years_back(as_of, years))))


def _parse_year(text: str | None) -> int | None:
    """An integer year from text such as '2021', or None when it is not a plain integer."""
    import re

    if text is None:
        return None
    value = str(text).strip()
    return int(value) if re.fullmatch(r"[+-]?[0-9]+", value) else None


def price_trend_filtered(
    facts: DataFrame, start_year: str | None = "2021", end_year: str | None = "2026", sector: str | None = None
) -> DataFrame:
    """Average close per month for an inclusive year range and an optional sector."""
    start, end = _parse_year(start_year), _parse_year(end_year)
    if start is None or end is None:
        start, end = 2021, 2026
    f = facts.filter(in_years(start, end))
    if sector is not None:
        f = f.filter(F.col("sector") == F.lit(sector))
    return _monthly_close(f)


def sector_risk_return(facts: DataFrame) -> DataFrame:
    """Return mean and volatility per sector; one aggregate serves three charts."""
    out = M.aggregate(
        facts.filter(F.col("sector").isNotNull()),
        ["sector"],
        [M.mean("avg_return", "daily_return_pct", 4), M.sd("volatility", "daily_return_pct", 4)],
    )
    return out.orderBy(F.desc_nulls_last("volatility"), "sector")


def top_volume_stocks(facts: DataFrame, top: int = 10) -> DataFrame:
    out = M.aggregate(facts, ["symbol"], [M.total("total_vol_billions", "volume", 10**9, 2)])
    return out.orderBy(F.desc_nulls_last("total_vol_billions"), "symbol").limit(top)


def _breakdown_measures() -> list[M.Measure]:
    return [
        M.rows("total_rows"),
        M.distinct("stock_count", "symbol"),
        M.mean("avg_return", "daily_return_pct", 4),
        M.sd("volatility", "daily_return_pct", 4),
        M.total("total_vol_b", "volume", 10**9, 2),
    ]


def exchange_breakdown(facts: DataFrame, exchanges: DataFrame) -> DataFrame:
    out = M.aggregate(facts, ["exchange_code"], _breakdown_measures())
    names = exchanges.select("exchange_code", "exchange_name", "country")
    return (
        out.join(names, "exchange_code", "left")
        .select("exchange_code", "exchange_name", "country", "total_rows", "stock_count", "avg_return", "volatility",
                "total_vol_b")
        .orderBy(F.desc_nulls_last("avg_return"), "exchange_code")
    )


def cap_tier_breakdown(facts: DataFrame) -> DataFrame:
    out = M.aggregate(facts, ["market_cap_tier"], _breakdown_measures())
    return out.orderBy(F.desc_nulls_last("avg_return"), "market_cap_tier")


def sector_list(sectors: DataFrame) -> DataFrame:
    return sectors.select("sector_name").orderBy("sector_name")


def quality_summary(facts: DataFrame) -> DataFrame:
    """Counts of suspicious fact rows; the four counts are NULL on an empty table."""
    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return facts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        flag((F.col("open") <= 0) | (F.col("close") <= 0)).alias("bad_prices"),
        flag(F.col("high") < F.col("low")).alias("bad_hl"),
        flag(F.col("open").isNull() | F.col("close").isNull()).alias("nulls"),
        flag(F.col("daily_return_pct").isNull()).alias("null_returns"),
    )


def run_log_summary(runs: DataFrame) -> DataFrame:
    """Runs, cleanup runs, the last run and runs left until the next cleanup."""
    agg = runs.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.coalesce(F.col("cleanup_ran"), F.lit(False))).alias("cleanup_runs"),
        F.max("run_at").alias("_last"),
    )
    return agg.select(
        "total_runs",
        "cleanup_runs",
        F.coalesce(F.date_format("_last", "yyyy-MM-dd HH:mm:ss"), F.lit("Never")).alias("last_run"),
        F.pmod(F.lit(4) - F.pmod(F.col("total_runs"), F.lit(4)), F.lit(4)).cast("int").alias("runs_until_cleanup"),
    )


def _insight_filter(
    facts: DataFrame, start_year: int | None, end_year: int | None, sector: str | None, use_years: bool = True
) -> DataFrame:
    f = facts.filter(F.col("sector").isNotNull())
    if use_years and start_year is not None and end_year is not None:
        f = f.filter(in_years(int(start_year), int(end_year)))
    if sector is not None:
        f = f.filter(F.col("sector") == F.lit(sector))
    return f


def insight_top_stocks(
    facts: DataFrame, history: DataFrame, start_year=None, end_year=None, sector: str | None = None, top: int = 3
) -> DataFrame:
    """Best total returns with company and sector; the years are accepted and not applied."""
    f = _insight_filter(facts, start_year, end_year, sector, use_years=False)
    per = first_last_close(f, "sector").select(
        "symbol", "sector", total_return_pct(F.col("start_close"), F.col("end_close")).alias("total_return")
    )
    best = per.orderBy(F.desc_nulls_last("total_return"), "symbol").limit(top)
    names = history.filter("is_current").select("symbol", "company_name")
    return (
        best.join(names, "symbol", "left")
        .select("symbol", "company_name", "sector", "total_return")
        .orderBy(F.desc_nulls_last("total_return"), "symbol")
    )


def insight_sector_ranking(facts: DataFrame, start_year=None, end_year=None, sector: str | None = None) -> DataFrame:
    f = _insight_filter(facts, start_year, end_year, sector)
    out = M.aggregate(f, ["sector"], [M.mean("avg_return", "daily_return_pct", 4)])
    return out.orderBy(F.desc_nulls_last("avg_return"), "sector")


def insight_tier_sharpe(
    facts: DataFrame, start_year=None, end_year=None, sector: str | None = None, top: int = 3
) -> DataFrame:
    f = _insight_filter(facts, start_year, end_year, sector)
    out = M.aggregate(f, ["market_cap_tier"], [M.sharpe("sharpe_proxy", "daily_return_pct", 4)])
    return out.orderBy(F.desc_nulls_last("sharpe_proxy"), "market_cap_tier").limit(top)


def insight_year_trend(facts: DataFrame, start_year=None, end_year=None, sector: str | None = None) -> DataFrame:
    f = _insight_filter(facts, start_year, end_year, sector)
    out = M.aggregate(f, ["year", "sector"], [M.mean("avg_return", "daily_return_pct", 4)])
    return out.orderBy("year", "sector")


def chart_series(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Each chart as ordered label and value arrays, built on executors.

    Every chart's rows are numbered in chart order, then collected per chart as
    (position, label, value) structs and sorted by position.
    """
    from pyspark.sql import Window

    risk = sector_risk_return(facts)

    def numbered(df: DataFrame, chart: str, label: str, value: str, order: list[Column]) -> DataFrame:
        # A chart holds a few dozen aggregated rows (months, sectors or a top ten).
        w = Window.partitionBy("chart").orderBy(*order)
        return df.withColumn("chart", F.lit(chart)).select(
            "chart",
            F.row_number().over(w).alias("pos"),
            F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        numbered(price_trend(facts, as_of), "price_trend", "month", "avg_close", [F.col("month")]),
        numbered(top_stocks(facts), "top_stocks", "symbol", "total_return",
                 [F.desc_nulls_last("total_return"), F.col("symbol")]),
        numbered(risk, "sector_return", "sector", "avg_return", [F.desc_nulls_last("avg_return"), F.col("sector")]),
        numbered(risk, "sector_volatility", "sector", "volatility",
                 [F.desc_nulls_last("volatility"), F.col("sector")]),
        numbered(top_volume_stocks(facts), "volume", "symbol", "total_vol_billions",
                 [F.desc_nulls_last("total_vol_billions"), F.col("symbol")]),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    series = rows.groupBy("chart").agg(F.array_sort(F.collect_list(F.struct("pos", "label", "value"))).alias("_s"))
    return series.select(
        "chart",
        F.transform("_s", lambda x: x["label"]).alias("labels"),
        F.transform("_s", lambda x: x["value"]).alias("data"),
    )
