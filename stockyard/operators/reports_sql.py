"""DuckDB SQL stating what each analytical report returns, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import (
    WAREHOUSE_CTE,
    WAREHOUSE_DIMS_CTE,
    dec_r,
    hdiv,
    mean_r,
    pct_r,
    sd_r,
    sharpe_r,
    total_r,
    units,
)

_FIRST_LAST = """
fl AS (
  SELECT symbol, arg_min_null(close, (trade_date, record_id)) AS start_close,
         arg_max_null(close, (trade_date, record_id)) AS end_close,
         any_value(sector) AS sector, any_value(market_cap_tier) AS market_cap_tier
  FROM {src} GROUP BY symbol
)"""

_TOTAL_RETURN = (
    "CASE WHEN start_close = 0 THEN NULL ELSE CAST("
    + hdiv(f"({units('end_close')} - {units('start_close')}) * 10000", units("start_close"))
    + " AS DOUBLE) / 100 END"
)

TOTAL_RETURN_LEADERS_SQL = WAREHOUSE_CTE + "," + _FIRST_LAST.format(src="(SELECT * FROM facts WHERE sector IS NOT NULL)") + f"""
SELECT fl.symbol, h.company_name, fl.sector, fl.market_cap_tier,
       {dec_r('start_close', 2)} AS start_price, {dec_r('end_close', 2)} AS end_price,
       {_TOTAL_RETURN} AS total_return_pct
FROM fl LEFT JOIN (SELECT * FROM history WHERE is_current) h ON fl.symbol = h.symbol
ORDER BY total_return_pct DESC NULLS LAST, fl.symbol LIMIT 10"""

SECTOR_PERFORMANCE_SQL = WAREHOUSE_CTE + f"""
SELECT sector, count(DISTINCT symbol) AS num_stocks, count(*) AS total_trading_days,
       {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct,
       {sd_r('daily_return_pct', 4)} AS volatility_stddev,
       {mean_r('high_low_spread', 2)} AS avg_daily_spread,
       {dec_r('max(daily_return_pct)', 2)} AS best_single_day_pct,
       {dec_r('min(daily_return_pct)', 2)} AS worst_single_day_pct,
       {mean_r('volume', 0, scale=0)} AS avg_daily_volume
FROM facts WHERE sector IS NOT NULL GROUP BY sector"""

MONTHLY_SECTOR_VOLUME_SQL = WAREHOUSE_CTE + f"""
SELECT year, CAST(month(trade_date) AS INTEGER) AS month, strftime(min(trade_date), '%B') AS month_name, sector,
       {total_r('volume', 10**6, 2)} AS total_volume_millions,
       {mean_r('volume', 0, scale=0)} AS avg_daily_volume,
       count(DISTINCT symbol) AS active_stocks
FROM facts WHERE sector IS NOT NULL AND year >= 2023 AND isodow(trade_date) <= 5
GROUP BY year, month(trade_date), sector"""

MOST_VOLATILE_STOCKS_SQL = WAREHOUSE_CTE + f"""
, per AS (
  SELECT symbol, any_value(sector) AS sector, any_value(market_cap_tier) AS market_cap_tier,
         {mean_r('high_low_spread', 2)} AS avg_daily_spread,
         round(avg(CAST(high_low_spread AS DOUBLE) * 100 / CAST(close AS DOUBLE)) FILTER (WHERE close <> 0), 2)
           AS avg_spread_pct_of_price,
         {sd_r('daily_return_pct', 4)} AS return_volatility,
         {dec_r('max(high)', 2)} AS all_time_high, {dec_r('min(low)', 2)} AS all_time_low
  FROM facts WHERE sector IS NOT NULL GROUP BY symbol
)
SELECT per.symbol, h.company_name, per.sector, per.market_cap_tier, avg_daily_spread, avg_spread_pct_of_price,
       return_volatility, all_time_high, all_time_low
FROM per LEFT JOIN (SELECT * FROM history WHERE is_current) h ON per.symbol = h.symbol
ORDER BY avg_spread_pct_of_price DESC NULLS LAST, per.symbol LIMIT 15"""

SECTOR_YOY_SQL = WAREHOUSE_CTE + f"""
, yearly AS (
  SELECT sector, year, {mean_r('close', 2)} AS avg_price, {mean_r('daily_return_pct', 4)} AS avg_return_pct,
         {total_r('volume', 10**6, 0)} AS total_vol_millions
  FROM facts WHERE sector IS NOT NULL AND year BETWEEN 2022 AND 2026 GROUP BY sector, year
)
SELECT y.sector, y.year, y.avg_price, y.avg_return_pct, y.total_vol_millions,
       CASE WHEN p.avg_price IS NULL OR p.avg_price = 0 THEN NULL ELSE CAST({hdiv(
           '(round(y.avg_price * 100) - round(p.avg_price * 100)) * 10000', 'round(p.avg_price * 100)')} AS DOUBLE) / 100
       END AS yoy_price_change_pct
FROM yearly y LEFT JOIN yearly p ON p.sector = y.sector AND p.year = y.year - 1"""

TOP_VOLUME_DAYS_SQL = WAREHOUSE_CTE + f"""
SELECT f.trade_date, strftime(f.trade_date, '%A') AS day_name, 'Q' || quarter(f.trade_date) AS fiscal_quarter,
       f.symbol, h.company_name, f.sector, f.volume, {dec_r('f.close', 2)} AS close_price,
       {dec_r('f.daily_return_pct', 2)} AS daily_return_pct, {dec_r('f.high_low_spread', 2)} AS price_swing,
       f.record_id
FROM facts f LEFT JOIN (SELECT * FROM history WHERE is_current) h ON f.symbol = h.symbol
WHERE f.sector IS NOT NULL
ORDER BY f.volume DESC, f.symbol, f.trade_date, f.record_id LIMIT 10"""

_TIER_BOUNDS = """
bounds(market_cap_tier, min_cap) AS (VALUES ('Mega-cap', 200000000000), ('Large-cap', 10000000000),
  ('Mid-cap', 2000000000), ('Small-cap', 300000000), ('Micro-cap', 0), ('Unknown', NULL))"""




TIER_RISK_RETURN_SQL = WAREHOUSE_CTE + "," + _TIER_BOUNDS + f"""
SELECT f.market_cap_tier, CAST(any_value(b.min_cap) AS DOUBLE) / 1e9 AS min_cap_billion,
       count(DISTINCT symbol) AS num_stocks, count(*) AS trading_day_records,
       {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct, {sd_r('daily_return_pct', 4)} AS risk_stddev,
       {sharpe_r('daily_return_pct', 4)} AS sharpe_ratio_proxy,
       {mean_r('volume', 2, scale=0, divisor=10**6)} AS avg_volume_millions,
       {mean_r('high_low_spread', 2)} AS avg_price_spread
FROM facts f LEFT JOIN bounds b ON f.market_cap_tier = b.market_cap_tier
WHERE f.market_cap_tier <> 'Unknown' GROUP BY f.market_cap_tier"""

QUARTERLY_SUMMARY_SQL = WAREHOUSE_CTE + f"""
SELECT year, 'Q' || quarter(trade_date) AS fiscal_quarter, count(DISTINCT symbol) AS active_stocks,
       count(*) AS trading_records, {mean_r('close', 2)} AS avg_close_price,
       {mean_r('daily_return_pct', 4)} AS avg_daily_return, {total_r('volume', 10**9, 2)} AS total_vol_billions,
       {mean_r('high_low_spread', 2)} AS avg_daily_spread,
       count(*) FILTER (WHERE daily_return_pct > 0) AS positive_days,
       count(*) FILTER (WHERE daily_return_pct < 0) AS negative_days,
       {pct_r('count(*) FILTER (WHERE daily_return_pct > 0)', 'count(*)', 1)} AS pct_positive_days
FROM facts WHERE year >= 2024 GROUP BY year, quarter(trade_date)"""


def _frame_mean(width: int) -> str:
    s = f"sum({units('close')}) OVER (PARTITION BY symbol ORDER BY trade_date, record_id ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW)"
    n = f"count(close) OVER (PARTITION BY symbol ORDER BY trade_date, record_id ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW)"
    return f"CAST({hdiv(f'{s} * 100', f'{n} * 10000')} AS DOUBLE) / 100"


MOVING_AVERAGES_SQL = WAREHOUSE_CTE + f"""
SELECT trade_date, symbol, record_id, {dec_r('close', 2)} AS daily_close,
       {_frame_mean(30)} AS ma_30_day, {_frame_mean(90)} AS ma_90_day,
       CAST({hdiv('volume * 100', '1000000')} AS DOUBLE) / 100 AS volume_millions
FROM facts WHERE sector = 'Technology' AND year >= 2024"""



COUNTRY_EXCHANGE_MIX_SQL = WAREHOUSE_DIMS_CTE + f"""
SELECT f.country_code, c.region, c.market_type, f.exchange_code, count(DISTINCT symbol) AS num_stocks,
       {mean_r('close', 2)} AS avg_close_price, {mean_r('daily_return_pct', 4)} AS avg_daily_return,
       {mean_r('volume', 2, scale=0, divisor=10**6)} AS avg_volume_millions,
       {sd_r('daily_return_pct', 4)} AS return_volatility, count(*) AS total_records
FROM facts f LEFT JOIN country_dim c ON f.country_code = c.country_code
GROUP BY f.country_code, c.region, c.market_type, f.exchange_code"""

SECTOR_YEAR_ROLLUP_SQL = WAREHOUSE_CTE + f"""
, base AS (SELECT * FROM facts WHERE sector IS NOT NULL AND year BETWEEN 2022 AND 2026),
g AS (
  SELECT CASE WHEN grouping(sector) = 1 THEN '★ ALL SECTORS' ELSE sector END AS sector,
         CASE WHEN grouping(year) = 1 THEN '★ ALL YEARS' ELSE CAST(year AS VARCHAR) END AS year,
         count(*) AS trading_records, {mean_r('close', 2)} AS avg_close_price,
         {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct, {total_r('volume', 10**9, 2)} AS total_vol_billions,
         {sd_r('daily_return_pct', 4)} AS return_volatility, grouping(sector) AS gs
  FROM base GROUP BY ROLLUP (sector, year)
)
SELECT sector, year, trading_records, avg_close_price, avg_daily_return_pct, total_vol_billions, return_volatility
FROM g WHERE gs = 0
UNION ALL
SELECT '★ ALL SECTORS', '★ ALL YEARS', count(*), {mean_r('close', 2)}, {mean_r('daily_return_pct', 4)},
       {total_r('volume', 10**9, 2)}, {sd_r('daily_return_pct', 4)}
FROM base"""

SECTOR_YEAR_REGION_CUBE_SQL = WAREHOUSE_DIMS_CTE + f"""
, base AS (
  SELECT f.*, c.region FROM facts f LEFT JOIN country_dim c ON f.country_code = c.country_code
  WHERE f.sector IS NOT NULL AND f.year BETWEEN 2023 AND 2026
),
g AS (
  SELECT CASE WHEN grouping(sector) = 1 THEN '★ ALL SECTORS' ELSE sector END AS sector,
         CASE WHEN grouping(year) = 1 THEN '★ ALL YEARS' ELSE CAST(year AS VARCHAR) END AS year,
         CASE WHEN grouping(region) = 1 THEN '★ ALL REGIONS' ELSE region END AS region,
         count(*) AS records, count(DISTINCT symbol) AS num_stocks,
         {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct, {sd_r('daily_return_pct', 4)} AS volatility,
         {total_r('volume', 10**9, 2)} AS total_vol_billions,
         grouping(sector) + grouping(year) + grouping(region) AS levels
  FROM base GROUP BY CUBE (sector, year, region)
)
SELECT sector, year, region, records, num_stocks, avg_daily_return_pct, volatility, total_vol_billions
FROM g WHERE levels < 3
UNION ALL
SELECT '★ ALL SECTORS', '★ ALL YEARS', '★ ALL REGIONS', count(*), count(DISTINCT symbol),
       {mean_r('daily_return_pct', 4)}, {sd_r('daily_return_pct', 4)}, {total_r('volume', 10**9, 2)}
FROM base"""

POINT_IN_TIME_FACTS_SQL = WAREHOUSE_CTE + """
SELECT f.record_id, f.symbol, f.trade_date, f.close, f.volume, f.daily_return_pct,
       h.version, h.company_name, h.sector, h.industry, h.market_cap_tier
FROM facts f LEFT JOIN history h
  ON h.symbol = f.symbol AND f.trade_date BETWEEN h.effective_from AND h.effective_to"""
