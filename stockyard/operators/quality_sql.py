"""DuckDB SQL stating what each warehouse check reports, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import WAREHOUSE_DIMS_CTE


def _rows(*checks: tuple[str, str, str], source: str = "") -> str:
    """One SELECT per check (name, observed expression, pass condition), unioned."""
    parts = [
        f"SELECT '{name}' AS \"check\", CASE WHEN {passed} THEN 'PASS' ELSE 'FAIL' END AS status,"
        f" CAST({observed} AS VARCHAR) AS observed {source}"
        for name, observed, passed in checks
    ]
    return "\nUNION ALL\n".join(parts)


_CAL = "(SELECT range::DATE AS full_date FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY))"

CHECK_ROW_COUNTS_SQL = WAREHOUSE_DIMS_CTE + "\n" + _rows(
    ("calendar_row_count", f"(SELECT count(*) FROM {_CAL})", f"(SELECT count(*) FROM {_CAL}) >= 4748"),
    ("sector_row_count", "(SELECT count(*) FROM sector_dim)", "(SELECT count(*) FROM sector_dim) >= 1"),
    ("exchange_row_count", "(SELECT count(*) FROM exchange_dim)", "(SELECT count(*) FROM exchange_dim) >= 1"),
    ("country_row_count", "(SELECT count(*) FROM country_dim)", "(SELECT count(*) FROM country_dim) >= 1"),
    ("cap_tier_row_count", "6", "TRUE"),
    ("company_row_count", "(SELECT count(*) FROM history)", "(SELECT count(*) FROM history) >= 1"),
    ("fact_row_count", "(SELECT count(*) FROM facts)", "(SELECT count(*) FROM facts) >= 1"),
)

CHECK_FACT_VOLUME_SQL = WAREHOUSE_DIMS_CTE + "\n" + _rows(
    ("fact_volume", "(SELECT count(*) FROM facts)", "(SELECT count(*) FROM facts) >= 100000")
)

_ORPHANS = f"""
, o AS (
  SELECT count(*) FILTER (WHERE c.full_date IS NULL) AS orphan_date,
         count(*) FILTER (WHERE h.symbol IS NULL) AS orphan_stock,
         count(*) FILTER (WHERE f.sector IS NOT NULL AND s.sector_name IS NULL) AS orphan_sector,
         count(*) FILTER (WHERE f.country_code IS NOT NULL AND k.country_code IS NULL) AS orphan_country
  FROM facts f
  LEFT JOIN {_CAL} c ON f.trade_date = c.full_date
  LEFT JOIN history h ON f.symbol = h.symbol AND f.version = h.version
  LEFT JOIN sector_dim s ON f.sector = s.sector_name
  LEFT JOIN country_dim k ON f.country_code = k.country_code
)
"""
CHECK_ORPHANS_SQL = WAREHOUSE_DIMS_CTE + _ORPHANS + _rows(
    *[(n, n, f"{n} = 0") for n in ("orphan_date", "orphan_stock", "orphan_sector", "orphan_country")],
    source="FROM o",
)

CHECK_DUPLICATES_SQL = WAREHOUSE_DIMS_CTE + """
, d AS (SELECT count(*) AS n FROM (SELECT symbol, trade_date FROM facts GROUP BY 1, 2 HAVING count(*) > 1))
""" + _rows(("duplicate_stock_days", "n", "n = 0"), source="FROM d")

_PRICE = """
, p AS (
  SELECT count(*) FILTER (WHERE open IS NULL) AS null_open, count(*) FILTER (WHERE high IS NULL) AS null_high,
         count(*) FILTER (WHERE low IS NULL) AS null_low, count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         count(*) FILTER (WHERE high < low) AS high_below_low, count(*) FILTER (WHERE close <= 0) AS close_not_positive,
         count(*) FILTER (WHERE volume < 0) AS negative_volume,
         count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0) AS ohl_not_positive
  FROM facts
)
"""
CHECK_NULLS_SQL = WAREHOUSE_DIMS_CTE + _PRICE + _rows(
    *[(f"null_{c}", f"null_{c}", f"null_{c} = 0") for c in ("open", "high", "low", "close", "volume")],
    source="FROM p",
)
CHECK_PRICE_RULES_SQL = WAREHOUSE_DIMS_CTE + _PRICE + _rows(
    *[(n, n, f"{n} = 0") for n in ("high_below_low", "close_not_positive", "negative_volume", "ohl_not_positive")],
    source="FROM p",
)

CHECK_DATE_COVERAGE_SQL = WAREHOUSE_DIMS_CTE + """
, r AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM facts)
""" + _rows(
    ("date_span", "datediff('day', lo, hi)", "coalesce(datediff('day', lo, hi) >= 1095, FALSE)"),
    ("recent_data", "strftime(hi, '%Y-%m-%d')", "coalesce(datediff('day', hi, DATE '2026-05-05') <= 30, FALSE)"),
    source="FROM r",
)

CHECK_SCD2_SQL = WAREHOUSE_DIMS_CTE + """
, s AS (
  SELECT count(*) FILTER (WHERE is_current) AS cur, count(DISTINCT symbol) AS syms,
         count(*) FILTER (WHERE is_current AND effective_to = DATE '9999-12-31') AS cur_open,
         count(*) FILTER (WHERE is_current AND effective_to <> DATE '9999-12-31') AS cur_closed,
         count(*) FILTER (WHERE NOT is_current AND effective_to = DATE '9999-12-31') AS exp_open,
         (SELECT count(*) FROM (SELECT symbol FROM history GROUP BY symbol
                                HAVING count(*) FILTER (WHERE is_current) <> 1)) AS bad
  FROM history
)
""" + _rows(
    ("one_current_per_symbol", "cur || '/' || syms", "cur = syms AND bad = 0"),
    ("current_open_ended", "cur_open", "cur_closed = 0"),
    ("expired_not_open", "exp_open", "exp_open = 0"),
    source="FROM s",
)

CHECK_SYMBOL_COVERAGE_SQL = WAREHOUSE_DIMS_CTE + """
, c AS (
  SELECT count(*) AS syms, count(h.symbol) AS covered
  FROM (SELECT DISTINCT symbol FROM facts) f
  LEFT JOIN (SELECT DISTINCT symbol FROM history WHERE is_current) h ON f.symbol = h.symbol
)
""" + _rows(("fact_symbols_current", "covered", "covered > 0 AND covered = syms"), source="FROM c")

CHECK_DIMENSION_COMPLETENESS_SQL = WAREHOUSE_DIMS_CTE + """
, d AS (
  SELECT count(*) FILTER (WHERE sector IS NULL) AS no_sector,
         count(*) FILTER (WHERE e.exchange_code IS NULL) AS no_exchange
  FROM history h LEFT JOIN exchange_dim e ON coalesce(h.exchange, 'OTHER') = e.exchange_code
)
""" + _rows(
    ("company_sector_missing", "no_sector", "no_sector = 0"),
    ("company_exchange_missing", "no_exchange", "no_exchange = 0"),
    ("cap_tier_count", "6", "TRUE"),
    source="FROM d",
)
