"""DuckDB SQL stating what the feed-monitoring jobs return, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import hdiv, pct_r

_DELAY = "datediff('day', CAST(bar_ts AS DATE), CAST(received_at AS DATE))"

LATE_DELIVERY_PROFILE_SQL = f"""
SELECT CAST(year(bar_ts) AS INTEGER) AS year, CAST(month(bar_ts) AS INTEGER) AS month, count(*) AS deliveries,
       count(*) FILTER (WHERE {_DELAY} > 1) AS late_deliveries,
       {pct_r(f'count(*) FILTER (WHERE {_DELAY} > 1)', 'count(*)', 1)} AS late_pct,
       CAST(max({_DELAY}) AS INTEGER) AS max_delay_days,
       CAST({hdiv(f'sum({_DELAY}) * 100', 'count(*)')} AS DOUBLE) / 100 AS avg_delay_days
FROM price_feed GROUP BY year(bar_ts), month(bar_ts)"""
