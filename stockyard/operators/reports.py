"""Analytical reports over the fact table.

Every report reads the facts, whose rows already carry the open company version's
sector, tier, country and exchange, so a report joins at most a small dimension after
aggregating. Literal years, symbols and limits are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.calendar import day_name, fiscal_quarter, is_weekday, month_name
from stockyard.operators import measures as M
from stockyard.operators.windows import trailing_means

ALL_SECTORS = "★ ALL SECTORS"
ALL_YEARS = "★ ALL YEARS"
ALL_REGIONS = "★ ALL REGIONS"


def in_years(first: int | None = None, last: int | None = None) -> Column:
    """Facts whose year lies in [first, last], stated twice on purpose.

    On the partition column it prunes year partitions of the stored fact table; on
    trade_date it becomes a range on the bar time of a landed scan, which the Parquet
    reader uses to skip row groups.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("year") >= first) & (F.col("trade_date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))
    if last is not None:
        cond = cond & (F.col("year") <= last) & (F.col("trade_date") <= F.make_date(F.lit(last), F.lit(12), F.lit(31)))
    return cond


def with_sector(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("sector").isNotNull())


def company_names(history: DataFrame) -> DataFrame:
    """Open versions' names, one row per company."""
    return history.filter("is_current").select("symbol", "company_name")


def delivery_order() -> Column:
    """Trade date, then record_id, as one number: a hash aggregate can keep it, unlike a struct."""
    return F.unix_date("trade_date").cast("decimal(10,0)") * F.lit(str(10**19)).cast("decimal(20,0)") + F.col("record_id").cast("decimal(19,0)")


def first_last_close(facts: DataFrame, *carry: str) -> DataFrame:
    """Per symbol: the close of its first and last fact by (trade_date, record_id).

    One aggregate with min_by / max_by, combined map-side, so no window sorts a symbol.
    ``carry`` names columns that are constant per symbol and are kept; they join the
    grouping, because an aggregate over text would have to sort the facts.
    """
    order = delivery_order()
    return facts.groupBy("symbol", *carry).agg(
        F.min_by("close", order).alias("start_close"),
        F.max_by("close", order).alias("end_close"),
    )


def total_return_pct(start: Column, end: Column, places: int = 2) -> Column:
    """(end - start) / start * 100 from unrounded closes; NULL when start is 0."""
    return F.round((end - start) * 100 / F.when(start != 0, start), places).cast("double")


def total_return_leaders(facts: DataFrame, history: DataFrame, top: int = 10) -> DataFrame:
    """Companies with the highest first-to-last total return, with sector and tier."""
    f = with_sector(facts)
    per = first_last_close(f, "sector", "market_cap_tier").select(
        "symbol",
        "sector",
        "market_cap_tier",
        F.round("start_close", 2).cast("double").alias("start_price"),
        F.round("end_close", 2).cast("double").alias("end_price"),
        total_return_pct(F.col("start_close"), F.col("end_close")).alias("total_return_pct"),
    )
    best = per.orderBy(F.desc_nulls_last("total_return_pct"), F.asc("symbol")).limit(top)
    out = best.join(company_names(history), "symbol", "left")
    return out.select(
        "symbol", "company_name", "sector", "market_cap_tier", "start_price", "end_price", "total_return_pct"
    ).orderBy(F.desc_nulls_last("total_return_pct"), F.asc("symbol"))


def sector_performance(facts: DataFrame) -> DataFrame:
    """Per sector: stocks, rows, return mean and volatility, spread, extremes and volume."""
    out = M.aggregate(
        with_sector(facts),
        ["sector"],
        [
            M.distinct("num_stocks", "symbol"),
            M.rows("total_trading_days"),
            M.mean("avg_daily_return_pct", "daily_return_pct", 4),
            M.sd("volatility_stddev", "daily_return_pct", 4),
            M.mean("avg_daily_spread", "high_low_spread", 2),
            M.maximum("best_single_day_pct", "daily_return_pct", 2),
            M.minimum("worst_single_day_pct", "daily_return_pct", 2),
            M.mean("avg_daily_volume", "volume", 0),
        ],
    )
    return out.orderBy(F.desc_nulls_last("avg_daily_return_pct"), F.asc("sector"))


def monthly_sector_volume(facts: DataFrame, from_year: int = 2023) -> DataFrame:
    """Weekday volume per (year, month, sector) from a start year."""
    f = with_sector(facts).filter(in_years(from_year) & is_weekday("trade_date"))
    f = f.withColumn("month", F.month("trade_date")).withColumn("month_name", month_name("trade_date"))
    out = M.aggregate(
        f,
        ["year", "month", "month_name", "sector"],
        [
            M.total("total_volume_millions", "volume", 10**6, 2),
            M.mean("avg_daily_volume", "volume", 0),
            M.distinct("active_stocks", "symbol"),
        ],
    )
    return out.orderBy("year", "month", F.desc("total_volume_millions"), "sector")


def most_volatile_stocks(facts: DataFrame, history: DataFrame, top: int = 15) -> DataFrame:
    """Stocks with the widest average daily range relative to price."""
    f = with_sector(facts)
    spread_pct = (F.col("high_low_spread") * 100 / F.when(F.col("close") != 0, F.col("close"))).cast("decimal(38,15)")
    out = M.aggregate(
        f,
        ["symbol", "sector", "market_cap_tier"],
        [
            M.mean("avg_daily_spread", "high_low_spread", 2),
            M.mean("avg_spread_pct_of_price", spread_pct, 2, scale=15),
            M.sd("return_volatility", "daily_return_pct", 4),
            M.maximum("all_time_high", "high", 2),
            M.minimum("all_time_low", "low", 2),
        ],
    )
    best = out.orderBy(F.desc_nulls_last("avg_spread_pct_of_price"), F.asc("symbol")).limit(top)
    return (
        best.join(company_names(history), "symbol", "left")
        .select(
            "symbol", "company_name", "sector", "market_cap_tier", "avg_daily_spread", "avg_spread_pct_of_price",
            "return_volatility", "all_time_high", "all_time_low",
        )
        .orderBy(F.desc_nulls_last("avg_spread_pct_of_price"), F.asc("symbol"))
    )


def sector_yoy(facts: DataFrame, first_year: int = 2022, last_year: int = 2026) -> DataFrame:
    """Yearly sector averages with the change of the rounded average price from the year before."""
    f = with_sector(facts).filter(in_years(first_year, last_year))
    yearly = M.aggregate(
        f,
        ["sector", "year"],
        [
            M.mean("avg_price", "close", 2),
            M.mean("avg_return_pct", "daily_return_pct", 4),
            M.total("total_vol_millions", "volume", 10**6, 0),
        ],
    )
    # The yearly table has one row per (sector, year): a tiny window.
    w = Window.partitionBy("sector").orderBy("year")
    prev_price = F.lag("avg_price").over(w)
    prev_year = F.lag("year").over(w)
    cur = F.col("avg_price").cast("decimal(20,2)")
    prev = prev_price.cast("decimal(20,2)")
    yoy = F.when(
        (prev_year == F.col("year") - 1) & (prev != 0),
        F.round((cur - prev) * 100 / prev, 2).cast("double"),
    )
    return yearly.select(
        "sector", "year", "avg_price", "avg_return_pct", "total_vol_millions", yoy.alias("yoy_price_change_pct")
    ).orderBy("sector", "year")


def top_volume_days(facts: DataFrame, history: DataFrame, top: int = 10) -> DataFrame:
    """The stock-days with the largest volume (each partition keeps its own top rows first)."""
    order = [F.desc("volume"), F.asc("symbol"), F.asc("trade_date"), F.asc("record_id")]
    best = with_sector(facts).orderBy(*order).limit(top)
    out = best.join(company_names(history), "symbol", "left")
    return out.select(
        "trade_date",
        day_name("trade_date").alias("day_name"),
        fiscal_quarter("trade_date").alias("fiscal_quarter"),
        "symbol",
        "company_name",
        "sector",
        "volume",
        F.round("close", 2).cast("double").alias("close_price"),
        F.round("daily_return_pct", 2).cast("double").alias("daily_return_pct"),
        F.round("high_low_spread", 2).cast("double").alias("price_swing"),
        "record_id",
    ).orderBy(*order)


def tier_risk_return(facts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return, risk and a Sharpe-like ratio per market-cap tier, Unknown left out."""
    f = facts.filter(F.col("market_cap_tier") != "Unknown")
    out = M.aggregate(
        f,
        ["market_cap_tier"],
        [
            M.distinct("num_stocks", "symbol"),
            M.rows("trading_day_records"),
            M.mean("avg_daily_return_pct", "daily_return_pct", 4),
            M.sd("risk_stddev", "daily_return_pct", 4),
            M.sharpe("sharpe_ratio_proxy", "daily_return_pct", 4),
            M.mean("avg_volume_millions", "volume", 2, divisor=10**6),
            M.mean("avg_price_spread", "high_low_spread", 2),
        ],
    )
    bounds = tiers.select(
        F.col("tier_name").alias("market_cap_tier"), (F.col("min_market_cap") / F.lit(1e9)).alias("min_cap_billion")
    )
    return (
        out.join(bounds, "market_cap_tier", "left")
        .select(
            "market_cap_tier", "min_cap_billion", "num_stocks", "trading_day_records", "avg_daily_return_pct",
            "risk_stddev", "sharpe_ratio_proxy", "avg_volume_millions", "avg_price_spread",
        )
        .orderBy(F.desc_nulls_first("min_cap_billion"), "market_cap_tier")
    )


def quarterly_summary(facts: DataFrame, from_year: int = 2024) -> DataFrame:
    """Market activity per (year, fiscal quarter), weekends included."""
    f = facts.filter(in_years(from_year)).withColumn("fiscal_quarter", fiscal_quarter("trade_date"))
    out = M.aggregate(
        f,
        ["year", "fiscal_quarter"],
        [
            M.distinct("active_stocks", "symbol"),
            M.rows("trading_records"),
            M.mean("avg_close_price", "close", 2),
            M.mean("avg_daily_return", "daily_return_pct", 4),
            M.total("total_vol_billions", "volume", 10**9, 2),
            M.mean("avg_daily_spread", "high_low_spread", 2),
            M.count_if("positive_days", F.col("daily_return_pct") > 0),
            M.count_if("negative_days", F.col("daily_return_pct") < 0),
            M.share_pct("pct_positive_days", "positive_days", "trading_records", 1),
        ],
    )
    return out.orderBy("year", "fiscal_quarter")


def moving_averages(
    facts: DataFrame, sector: str = "Technology", symbols: list[str] | None = None, from_year: int = 2024
) -> DataFrame:
    """30- and 90-row trailing means of the close per symbol, after filtering."""
    f = facts.filter((F.col("sector") == sector) & in_years(from_year))
    if symbols is not None:
        f = f.filter(F.col("symbol").isin(list(symbols)))
    f = f.select("symbol", "trade_date", "record_id", "price_key", "close", "volume")
    # Replayed copies share a record_id; the unique price_key orders them among themselves.
    means = trailing_means(f, "symbol", ["trade_date", "record_id", "price_key"], "close",
                           {"ma_30_day": 30, "ma_90_day": 90}, 2)
    return means.select(
        "trade_date",
        "symbol",
        "record_id",
        F.round("close", 2).cast("double").alias("daily_close"),
        "ma_30_day",
        "ma_90_day",
        F.round(F.col("volume").cast("decimal(38,0)") / F.lit(10**6).cast("decimal(19,0)"), 2).cast("double").alias(
            "volume_millions"
        ),
    )


def country_exchange_mix(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Stocks, price, return, volume and volatility per country and exchange."""
    out = M.aggregate(
        facts,
        ["country_code", "exchange_code"],
        [
            M.distinct("num_stocks", "symbol"),
            M.mean("avg_close_price", "close", 2),
            M.mean("avg_daily_return", "daily_return_pct", 4),
            M.mean("avg_volume_millions", "volume", 2, divisor=10**6),
            M.sd("return_volatility", "daily_return_pct", 4),
            M.rows("total_records"),
        ],
    )
    geo = countries.select("country_code", "region", "market_type")
    return (
        out.join(geo, "country_code", "left")
        .select(
            "country_code", "region", "market_type", "exchange_code", "num_stocks", "avg_close_price",
            "avg_daily_return", "avg_volume_millions", "return_volatility", "total_records",
        )
        .orderBy(
            F.desc("num_stocks"), F.desc_nulls_last("avg_daily_return"), "country_code", "region", "market_type",
            "exchange_code",
        )
    )


def _label(col: str, level: str, total_label: str, as_text: bool = False) -> Column:
    value = F.col(col).cast("string") if as_text else F.col(col)
    return F.when(F.col(level) == 1, F.lit(total_label)).otherwise(value)


def _with_sentinel(f: DataFrame, cols: list[str]) -> DataFrame:
    """Facts (marked real) plus one all-NULL row, so every grouping level has a row.

    Spark's rollup and cube return no grand total on empty input; the sentinel row makes
    the all-levels group exist while every measure skips its NULLs, and rows are counted
    through the marker, so the totals are unchanged. One scan of the facts suffices.
    """
    real = f.select(*cols).withColumn("_real", F.lit(1))
    sentinel = f.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in real.dtypes])
    return real.unionByName(sentinel)


def _real_rows(name: str) -> M.Measure:
    return M.Measure(name, [F.count("_real").alias(name)], F.col(name))


def sector_year_rollup(facts: DataFrame, first_year: int = 2022, last_year: int = 2026) -> DataFrame:
    """Rollup by sector and year with per-sector subtotals and a grand total that always exists."""
    f = with_sector(facts).filter(in_years(first_year, last_year))
    base = _with_sentinel(f, ["sector", "year", "close", "daily_return_pct", "volume"])
    ms = [
        _real_rows("trading_records"),
        M.mean("avg_close_price", "close", 2),
        M.mean("avg_daily_return_pct", "daily_return_pct", 4),
        M.total("total_vol_billions", "volume", 10**9, 2),
        M.sd("return_volatility", "daily_return_pct", 4),
    ]
    levels = [F.grouping("sector").alias("g_sector"), F.grouping("year").alias("g_year"),
              F.max("_real").alias("_has_real")]
    grouped = M.aggregate(base, [], ms, grouped=base.rollup("sector", "year"), extra=levels)
    kept = grouped.filter(F.col("_has_real").isNotNull() | (F.col("g_sector") == 1))
    out = kept.select(
        _label("sector", "g_sector", ALL_SECTORS).alias("sector"),
        _label("year", "g_year", ALL_YEARS, as_text=True).alias("year"),
        *[m.name for m in ms],
        "g_sector",
        "g_year",
        F.col("year").alias("_year_num"),
        F.col("sector").alias("_sector_name"),
    )
    return out.orderBy("g_sector", "_sector_name", "g_year", "_year_num").drop(
        "g_sector", "g_year", "_year_num", "_sector_name"
    )


def sector_year_region_cube(
    facts: DataFrame, countries: DataFrame, first_year: int = 2023, last_year: int = 2026
) -> DataFrame:
    """Cube over sector, year and region; the all-levels row always exists."""
    f = with_sector(facts).filter(in_years(first_year, last_year))
    # Region comes from the small country dimension; broadcast when under the threshold.
    f = f.join(countries.select("country_code", "region"), "country_code", "left")
    base = _with_sentinel(f, ["sector", "year", "region", "symbol", "daily_return_pct", "volume"])
    ms = [
        _real_rows("records"),
        M.distinct("num_stocks", "symbol"),
        M.mean("avg_daily_return_pct", "daily_return_pct", 4),
        M.sd("volatility", "daily_return_pct", 4),
        M.total("total_vol_billions", "volume", 10**9, 2),
    ]
    levels = [F.grouping("sector").alias("g_s"), F.grouping("year").alias("g_y"), F.grouping("region").alias("g_r"),
              F.max("_real").alias("_has_real")]
    grouped = M.aggregate(base, [], ms, grouped=base.cube("sector", "year", "region"), extra=levels)
    everything = (F.col("g_s") == 1) & (F.col("g_y") == 1) & (F.col("g_r") == 1)
    kept = grouped.filter(F.col("_has_real").isNotNull() | everything)
    return kept.select(
        _label("sector", "g_s", ALL_SECTORS).alias("sector"),
        _label("year", "g_y", ALL_YEARS, as_text=True).alias("year"),
        _label("region", "g_r", ALL_REGIONS).alias("region"),
        *[m.name for m in ms],
    )


def drawdown_recovery(daily: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall below an earlier high and the days until a new high.

    ``daily`` holds one fact per stock-day, so a symbol's window is bounded by the calendar.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    close, high = F.col("close").cast("double"), F.max("close").over(before)
    days = (
        daily.filter("close > 0")
        .withColumn("high_date", F.when(F.coalesce(F.col("close") > high, F.lit(True)), F.col("trade_date")))
        .withColumn("peak", F.max("close").over(order).cast("double"))
        .withColumn("peak_date", F.last("high_date", ignorenulls=True).over(order))
        .withColumn("recovery_date", F.min("high_date").over(after))
        .withColumn("drawdown", (close - F.col("peak")) / F.col("peak") * 100)
    )
    columns = F.struct("drawdown", "peak_date", "trade_date", "recovery_date")
    lowest = days.groupBy("symbol").agg(F.min_by(columns, F.struct("drawdown", "trade_date")).alias("low"))
    fell = F.col("low.drawdown") < 0
    return lowest.select(
        "symbol",
        F.col("low.drawdown").alias("max_drawdown_pct"),
        F.when(fell, F.col("low.peak_date")).alias("peak_date"),
        F.when(fell, F.col("low.trade_date")).alias("trough_date"),
        F.when(fell, F.col("low.recovery_date")).alias("recovery_date"),
        F.when(fell, F.date_diff("low.recovery_date", "low.trade_date")).alias("recovery_days"),
    )


VERSION_FIELDS = ["version", "company_name", "sector", "industry", "market_cap_tier"]


def point_in_time_facts(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact with the company attributes that were valid on its trade date.

    A company's few versions are gathered into one row, so each fact meets one row and
    none is repeated; a fact older than its company's first version has no attributes.
    """
    version = F.struct("version", "effective_from", "effective_to", *VERSION_FIELDS[1:])
    versions = history.groupBy("symbol").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    day = F.col("trade_date")
    valid = F.filter("versions", lambda v: (v.effective_from <= day) & (v.effective_to >= day))
    dated = facts.join(versions, "symbol", "left").withColumn("valid", F.try_element_at(valid, F.lit(-1)))
    return dated.select(
        "record_id", "symbol", "trade_date", "close", "volume", "daily_return_pct", *[F.col(f"valid.{c}").alias(c) for c in VERSION_FIELDS]
    )
