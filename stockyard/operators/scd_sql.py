"""DuckDB SQL stating what the company-history jobs return, over the landed tables."""

from __future__ import annotations

from stockyard.operators.facts_sql import PROFILES_CTE, TIER_CASE, history_cte

_TRACKED = ["company_name", "sector", "industry", "market_cap_tier"]

_DIFF_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN n.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in _TRACKED
) + "], lambda x: x IS NOT NULL)"

COMPANY_CHANGE_DIFF_SQL = "WITH " + PROFILES_CTE + """,
earlier AS (SELECT * FROM clean WHERE feed_date < (SELECT max(feed_date) FROM clean)),""" + history_cte(
    "earlier", "prior"
) + f""",
newest AS (
  SELECT * FROM clean WHERE feed_date = (SELECT max(feed_date) FROM clean)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY profile_id DESC) = 1
)
SELECT n.symbol,
       CASE WHEN h.symbol IS NULL THEN 'new' WHEN len({_DIFF_LIST}) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN h.symbol IS NULL THEN CAST([] AS VARCHAR[]) ELSE {_DIFF_LIST} END AS changed_columns
FROM newest n LEFT JOIN (SELECT * FROM prior WHERE is_current) h ON n.symbol = h.symbol"""

CURRENT_COMPANIES_SQL = "WITH " + PROFILES_CTE + "," + history_cte() + """
SELECT symbol, version, company_name, sector, industry, market_cap_tier, effective_from, effective_to, is_current
FROM history WHERE is_current"""

_TRIM = "regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')"

APPLY_PROFILE_AMENDMENTS_SQL = "WITH " + PROFILES_CTE + "," + history_cte() + f""",
amend AS (
  SELECT amendment_id, symbol, effective_date,
         {_TRIM.format(c='company_name')} AS a_company_name, {_TRIM.format(c='sector')} AS a_sector,
         {_TRIM.format(c='industry')} AS a_industry,
         CASE WHEN NOT isnan(market_cap) THEN TRY_CAST(trunc(market_cap) AS BIGINT) END AS a_market_cap
  FROM profile_amendments
),
cur AS (SELECT * FROM history WHERE is_current),
applied AS (
  SELECT a.*, c.version AS cur_version FROM amend a JOIN cur c ON a.symbol = c.symbol
  WHERE a.effective_date >= c.effective_from
),
steps AS (
  SELECT symbol, effective_date,
         CAST(cur_version + row_number() OVER w AS SMALLINT) AS version,
         lead(effective_date) OVER w AS next_date,
         last_value(a_company_name IGNORE NULLS) OVER r AS v_company_name,
         last_value(a_sector IGNORE NULLS) OVER r AS v_sector,
         last_value(a_industry IGNORE NULLS) OVER r AS v_industry,
         last_value(a_market_cap IGNORE NULLS) OVER r AS v_market_cap
  FROM applied
  WINDOW w AS (PARTITION BY symbol ORDER BY effective_date, amendment_id),
         r AS (PARTITION BY symbol ORDER BY effective_date, amendment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
first_step AS (SELECT symbol, min(effective_date) AS first_date FROM applied GROUP BY symbol),
opened AS (
  SELECT s.symbol, s.version, s.effective_date AS effective_from,
         coalesce(CAST(s.next_date - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_to,
         s.next_date IS NULL AS is_current,
         coalesce(s.v_company_name, c.company_name) AS company_name, coalesce(s.v_sector, c.sector) AS sector,
         coalesce(s.v_industry, c.industry) AS industry, coalesce(s.v_market_cap, c.market_cap) AS market_cap
  FROM steps s JOIN cur c ON s.symbol = c.symbol
)
SELECT h.symbol, h.version, h.effective_from,
       CASE WHEN h.is_current AND f.symbol IS NOT NULL THEN CAST(f.first_date - INTERVAL 1 DAY AS DATE)
            ELSE h.effective_to END AS effective_to,
       h.is_current AND f.symbol IS NULL AS is_current,
       h.company_name, h.sector, h.industry, h.market_cap, h.market_cap_tier
FROM history h LEFT JOIN first_step f ON h.symbol = f.symbol
UNION ALL
SELECT symbol, version, effective_from, effective_to, is_current, company_name, sector, industry, market_cap,
       {TIER_CASE} AS market_cap_tier
FROM opened"""

# Lower-case tickers of the vendor's fixed watch list.
_TICKERS = ["zxqt", "qwv", "kbrz", "ylm", "vxj", "fqnp", "jzd", "wqkx", "xvb", "zplm", "qjt", "kvzw"]


def _is_nan(c: str) -> str:
    # Some NaN payloads escape isnan(); their text form still reads "nan".
    return f"(isnan({c}) OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _nan(c: str) -> str:
    return f"CASE WHEN NOT {_is_nan(c)} THEN {c} END"


UNPIVOT_QUOTE_GRID_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.upper()}' AS symbol, date, {_nan(t + '_open')} AS open, {_nan(t + '_high')} AS high, "
    f"{_nan(t + '_low')} AS low, {_nan(t + '_close')} AS close, {_nan(t + '_adj_close')} AS adj_close, "
    f"{_nan(t + '_volume')} AS volume FROM quote_grid WHERE {t}_close IS NOT NULL AND NOT {_is_nan(t + '_close')}"
    for t in _TICKERS
)
