"""DuckDB SQL stating what each dashboard dataset returns, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import WAREHOUSE_CTE, WAREHOUSE_DIMS_CTE, hdiv, mean_r, sd_r, sharpe_r, total_r, units

_TOTAL_RETURN = (
    "CASE WHEN start_close = 0 THEN NULL ELSE CAST("
    + hdiv(f"({units('end_close')} - {units('start_close')}) * 10000", units("start_close"))
    + " AS DOUBLE) / 100 END"
)


def _first_last(where: str = "TRUE") -> str:
    return f"""
fl AS (
  SELECT symbol, any_value(sector) AS sector, arg_min_null(close, (trade_date, record_id)) AS start_close,
         arg_max_null(close, (trade_date, record_id)) AS end_close
  FROM facts WHERE {where} GROUP BY symbol
),
tr AS (SELECT symbol, sector, {_TOTAL_RETURN} AS total_return FROM fl)"""


DASHBOARD_TOP_STOCKS_SQL = WAREHOUSE_CTE + "," + _first_last() + """
SELECT symbol, total_return FROM tr ORDER BY total_return DESC NULLS LAST, symbol LIMIT 10"""

DASHBOARD_KPIS_SQL = WAREHOUSE_CTE + "," + _first_last() + f"""
, best AS (SELECT symbol, total_return FROM tr ORDER BY total_return DESC NULLS LAST, symbol LIMIT 1),
agg AS (
  SELECT count(*) AS total_rows, CAST(year(min(trade_date)) AS INTEGER) AS date_start_year,
         {mean_r('daily_return_pct', 4)} AS avg_daily_return, {mean_r('close', 2)} AS avg_close_price
  FROM facts
)
SELECT total_rows, (SELECT count(*) FROM history WHERE is_current) AS total_symbols, date_start_year,
       2026 AS date_end_year, 2026 - date_start_year AS year_span, avg_daily_return, avg_close_price,
       coalesce((SELECT symbol FROM best), 'N/A') AS best_symbol,
       CASE WHEN (SELECT count(*) FROM best) = 0 THEN 0.0 ELSE (SELECT total_return FROM best) END AS best_return
FROM agg"""

DASHBOARD_PRICE_TREND_SQL = WAREHOUSE_CTE + f"""
SELECT strftime(trade_date, '%Y-%m') AS month, {mean_r('close', 2)} AS avg_close
FROM facts WHERE trade_date > DATE '2023-05-05' GROUP BY 1"""

DASHBOARD_SECTOR_RISK_RETURN_SQL = WAREHOUSE_CTE + f"""
SELECT sector, {mean_r('daily_return_pct', 4)} AS avg_return, {sd_r('daily_return_pct', 4)} AS volatility
FROM facts WHERE sector IS NOT NULL GROUP BY sector"""

DASHBOARD_TOP_VOLUME_STOCKS_SQL = WAREHOUSE_CTE + f"""
SELECT symbol, {total_r('volume', 10**9, 2)} AS total_vol_billions FROM facts GROUP BY symbol
ORDER BY total_vol_billions DESC NULLS LAST, symbol LIMIT 10"""

DASHBOARD_PRICE_TREND_FILTERED_SQL = WAREHOUSE_CTE + f"""
SELECT strftime(trade_date, '%Y-%m') AS month, {mean_r('close', 2)} AS avg_close
FROM facts WHERE year BETWEEN 2021 AND 2026 GROUP BY 1"""

_BREAKDOWN = f"""count(*) AS total_rows, count(DISTINCT symbol) AS stock_count,
       {mean_r('daily_return_pct', 4)} AS avg_return, {sd_r('daily_return_pct', 4)} AS volatility,
       {total_r('volume', 10**9, 2)} AS total_vol_b"""

DASHBOARD_EXCHANGE_BREAKDOWN_SQL = WAREHOUSE_DIMS_CTE + f"""
SELECT f.exchange_code, any_value(e.exchange_name) AS exchange_name, any_value(e.country) AS country, {_BREAKDOWN}
FROM facts f LEFT JOIN exchange_dim e ON f.exchange_code = e.exchange_code GROUP BY f.exchange_code"""

DASHBOARD_CAP_TIER_BREAKDOWN_SQL = WAREHOUSE_CTE + f"""
SELECT market_cap_tier, {_BREAKDOWN} FROM facts GROUP BY market_cap_tier"""

DASHBOARD_SECTOR_LIST_SQL = WAREHOUSE_DIMS_CTE + "\nSELECT sector_name FROM sector_dim"

DASHBOARD_QUALITY_SUMMARY_SQL = WAREHOUSE_CTE + """
SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN open <= 0 OR close <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_prices,
       CAST(sum(CASE WHEN high < low THEN 1 ELSE 0 END) AS BIGINT) AS bad_hl,
       CAST(sum(CASE WHEN open IS NULL OR close IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls,
       CAST(sum(CASE WHEN daily_return_pct IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_returns
FROM facts"""

RUN_LOG_SUMMARY_SQL = """
SELECT count(*) AS total_runs, count(*) FILTER (WHERE cleanup_ran) AS cleanup_runs,
       coalesce(strftime(max(run_at), '%Y-%m-%d %H:%M:%S'), 'Never') AS last_run,
       CAST((4 - count(*) % 4) % 4 AS INTEGER) AS runs_until_cleanup
FROM load_runs"""

INSIGHT_TOP_STOCKS_SQL = WAREHOUSE_CTE + "," + _first_last("sector IS NOT NULL") + """
SELECT tr.symbol, h.company_name, tr.sector, tr.total_return
FROM tr LEFT JOIN (SELECT * FROM history WHERE is_current) h ON tr.symbol = h.symbol
ORDER BY total_return DESC NULLS LAST, tr.symbol LIMIT 3"""

INSIGHT_SECTOR_RANKING_SQL = WAREHOUSE_CTE + f"""
SELECT sector, {mean_r('daily_return_pct', 4)} AS avg_return FROM facts WHERE sector IS NOT NULL GROUP BY sector"""

INSIGHT_TIER_SHARPE_SQL = WAREHOUSE_CTE + f"""
SELECT market_cap_tier, {sharpe_r('daily_return_pct', 4)} AS sharpe_proxy
FROM facts WHERE sector IS NOT NULL GROUP BY market_cap_tier
ORDER BY sharpe_proxy DESC NULLS LAST, market_cap_tier LIMIT 3"""

INSIGHT_YEAR_TREND_SQL = WAREHOUSE_CTE + f"""
SELECT year, sector, {mean_r('daily_return_pct', 4)} AS avg_return FROM facts WHERE sector IS NOT NULL
GROUP BY year, sector"""
