"""DuckDB SQL stating what the stored summaries hold, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import WAREHOUSE_CTE, dec_r, mean_r, pct_r, sd_r, sharpe_r, total_r

_WEEKDAY = "isodow(trade_date) <= 5"

MV_SECTOR_PERFORMANCE_DAILY_SQL = WAREHOUSE_CTE + f"""
SELECT trade_date, CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(quarter(trade_date) AS INTEGER) AS quarter, CAST(month(trade_date) AS INTEGER) AS month,
       strftime(trade_date, '%B') AS month_name, strftime(trade_date, '%A') AS day_name,
       'Q' || quarter(trade_date) AS fiscal_quarter, sector,
       count(DISTINCT symbol) AS num_stocks, {mean_r('open', 2)} AS avg_open, {mean_r('close', 2)} AS avg_close,
       {mean_r('high', 2)} AS avg_high, {mean_r('low', 2)} AS avg_low,
       {total_r('volume', 10**6, 2)} AS total_volume_millions,
       {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct, {sd_r('daily_return_pct', 4)} AS return_volatility,
       {mean_r('high_low_spread', 2)} AS avg_spread,
       count(*) FILTER (WHERE daily_return_pct > 0) AS positive_stocks,
       count(*) FILTER (WHERE daily_return_pct < 0) AS negative_stocks,
       {dec_r('max(daily_return_pct)', 2)} AS best_return_pct, {dec_r('min(daily_return_pct)', 2)} AS worst_return_pct
FROM facts WHERE sector IS NOT NULL AND {_WEEKDAY} GROUP BY trade_date, sector"""

MV_STOCK_MONTHLY_SUMMARY_SQL = WAREHOUSE_CTE + f"""
, m AS (
  SELECT year, CAST(month(trade_date) AS INTEGER) AS month, symbol,
         strftime(min(trade_date), '%B') AS month_name, 'Q' || quarter(min(trade_date)) AS fiscal_quarter,
         any_value(sector) AS sector, any_value(market_cap_tier) AS market_cap_tier,
         any_value(country_code) AS country_code, any_value(exchange_code) AS exchange_code,
         count(*) AS trading_days,
         {dec_r('arg_min_null(open, (trade_date, record_id))', 2)} AS month_open,
         {dec_r('max(high)', 2)} AS month_high, {dec_r('min(low)', 2)} AS month_low,
         {dec_r('arg_max_null(close, (trade_date, record_id))', 2)} AS month_close,
         {total_r('volume', 10**6, 2)} AS total_volume_millions,
         {mean_r('volume', 2, scale=0, divisor=10**6)} AS avg_daily_volume_millions,
         {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct,
         CAST(sum(daily_return_pct) AS DOUBLE) AS total_monthly_return_pct,
         {sd_r('daily_return_pct', 4)} AS monthly_volatility,
         {mean_r('high_low_spread', 2)} AS avg_daily_spread,
         count(*) FILTER (WHERE daily_return_pct > 0) AS positive_days,
         count(*) FILTER (WHERE daily_return_pct < 0) AS negative_days
  FROM facts WHERE sector IS NOT NULL AND {_WEEKDAY} GROUP BY year, month(trade_date), symbol
)
SELECT m.year, m.month, m.symbol, m.month_name, m.fiscal_quarter, h.company_name, m.sector, m.market_cap_tier,
       m.country_code, m.exchange_code, trading_days, month_open, month_high, month_low, month_close,
       total_volume_millions, avg_daily_volume_millions, avg_daily_return_pct, total_monthly_return_pct,
       monthly_volatility, avg_daily_spread, positive_days, negative_days
FROM m LEFT JOIN (SELECT * FROM history WHERE is_current) h ON m.symbol = h.symbol"""

_TIERS = """
tiers(market_cap_tier, min_market_cap, max_market_cap) AS (VALUES
  ('Mega-cap', 200000000000, NULL), ('Large-cap', 10000000000, 200000000000),
  ('Mid-cap', 2000000000, 10000000000), ('Small-cap', 300000000, 2000000000),
  ('Micro-cap', 0, 300000000), ('Unknown', NULL, NULL))"""




MV_MARKET_CAP_TIER_QUARTERLY_SQL = WAREHOUSE_CTE + "," + _TIERS + f"""
, q AS (
  SELECT year, CAST(quarter(trade_date) AS INTEGER) AS quarter, market_cap_tier,
         count(DISTINCT symbol) AS num_stocks, count(*) AS total_records,
         {mean_r('daily_return_pct', 4)} AS avg_daily_return_pct,
         {dec_r('sum(daily_return_pct)', 2)} AS cumulative_return_pct,
         {sd_r('daily_return_pct', 4)} AS return_volatility, {sharpe_r('daily_return_pct', 4)} AS sharpe_ratio_proxy,
         {mean_r('volume', 2, scale=0, divisor=10**6)} AS avg_daily_vol_millions,
         {total_r('volume', 10**9, 2)} AS total_vol_billions, {mean_r('close', 2)} AS avg_close_price,
         {mean_r('high_low_spread', 2)} AS avg_daily_spread,
         count(*) FILTER (WHERE daily_return_pct > 0) AS winning_days,
         count(*) FILTER (WHERE daily_return_pct < 0) AS losing_days,
         {pct_r('count(*) FILTER (WHERE daily_return_pct > 0)', 'count(*)', 1)} AS win_rate_pct
  FROM facts WHERE {_WEEKDAY} AND market_cap_tier <> 'Unknown' GROUP BY year, quarter(trade_date), market_cap_tier
)
SELECT q.year, q.quarter, 'Q' || q.quarter AS fiscal_quarter, q.market_cap_tier, t.min_market_cap, t.max_market_cap,
       num_stocks, total_records, avg_daily_return_pct, cumulative_return_pct, return_volatility, sharpe_ratio_proxy,
       avg_daily_vol_millions, total_vol_billions, avg_close_price, avg_daily_spread, winning_days, losing_days,
       win_rate_pct
FROM q LEFT JOIN tiers t ON q.market_cap_tier = t.market_cap_tier"""
