"""DuckDB SQL stating what the maintenance reports return, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import WAREHOUSE_CTE

FIND_DUPLICATE_FACTS_SQL = WAREHOUSE_CTE + """
SELECT symbol, trade_date, count(*) AS copies FROM facts GROUP BY symbol, trade_date HAVING count(*) > 1"""

RETENTION_PREVIEW_SQL = WAREHOUSE_CTE + """
SELECT DATE '2021-05-05' AS cutoff_date, count(*) FILTER (WHERE trade_date <= DATE '2021-05-05') AS rows_to_delete
FROM facts"""

FACT_RANGE_SQL = WAREHOUSE_CTE + """
SELECT count(*) AS total_rows, min(trade_date) AS oldest_date, max(trade_date) AS newest_date FROM facts"""

LOAD_LOG_AND_CLEANUP_SQL = WAREHOUSE_CTE + """
SELECT id, run_at, rows_inserted, cleanup_ran FROM load_runs
UNION ALL
SELECT coalesce((SELECT max(id) FROM load_runs), 0) + 1, TIMESTAMP '2026-05-05 00:00:00',
       (SELECT count(*) FROM facts), ((SELECT count(*) FROM load_runs) + 1) % 4 = 0"""

SECTOR_COMPANY_COUNTS_SQL = """
SELECT sector, count(*) AS companies FROM company_profiles
WHERE feed_date = (SELECT max(feed_date) FROM company_profiles) AND sector IS NOT NULL GROUP BY sector"""

STORAGE_GROWTH_SQL = """
WITH latest AS (
  SELECT run_id, run_at, table_name, row_count, total_bytes FROM table_sizes JOIN load_runs ON run_id = id
  WHERE total_bytes IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, table_name ORDER BY size_id DESC) = 1)
SELECT *, total_bytes - lag(total_bytes) OVER series AS growth_bytes,
       total_bytes - first_value(total_bytes) OVER series AS growth_since_first_bytes
FROM latest WINDOW series AS (PARTITION BY table_name ORDER BY run_at, run_id)"""
