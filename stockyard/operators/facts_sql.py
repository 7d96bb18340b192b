"""DuckDB SQL stating what staging, company history and the fact load return.

The statements read the landed tables as views named after them and rebuild the
warehouse with plain SQL, as an independent statement of the same rules. Means and
ratios are rounded half away from zero from integer sums, so no step rounds twice.
"""

from __future__ import annotations


def hdiv(num: str, den: str) -> str:
    """SQL: integral num / den rounded half away from zero."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"


def units(col: str, scale: int = 4) -> str:
    """SQL: a decimal value as an integer count of its last digit."""
    return f"CAST(({col}) * {10 ** scale} AS HUGEINT)"


def mean_r(col: str, places: int, scale: int = 4, divisor: int = 1) -> str:
    """SQL aggregate: mean of a decimal (or integer, scale 0) column over non-null values, rounded."""
    s = f"sum({units(col, scale)})"
    n = f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST({hdiv(f'{s} * {10 ** places}', f'{n} * {divisor * 10 ** scale}')}"
        f" AS DOUBLE) / {10 ** places} END)"
    )


def total_r(col: str, divisor: int, places: int, scale: int = 0) -> str:
    """SQL aggregate: exact sum divided by a power of ten, rounded."""
    s = f"sum({units(col, scale)})"
    return (
        f"(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST({hdiv(f'{s} * {10 ** places}', f'{divisor * 10 ** scale}')}"
        f" AS DOUBLE) / {10 ** places} END)"
    )


def pct_r(part: str, whole: str, places: int) -> str:
    return f"(CASE WHEN ({whole}) = 0 THEN NULL ELSE CAST({hdiv(f'({part}) * {100 * 10 ** places}', whole)} AS DOUBLE) / {10 ** places} END)"


def dbl_r(expr: str, places: int) -> str:
    """SQL: a double rounded half away from zero on its shortest decimal form."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,17)), {places}) AS DOUBLE)"


def sd_r(col: str, places: int, scale: int = 4) -> str:
    """SQL aggregate: sample deviation rounded half away from zero, decided with integers."""
    u = units(col, scale)
    n = f"CAST(count({col}) AS HUGEINT)"
    a = f"({n} * sum({u} * {u}) - sum({u}) * sum({u}))"
    b = f"({n} * ({n} - 1) * {10 ** (2 * (scale - places))})"
    r0 = f"CAST(round(sqrt(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE))) AS HUGEINT)"
    r = (
        f"CASE WHEN {r0} > 0 AND 4 * {a} < (2 * {r0} - 1) * (2 * {r0} - 1) * {b} THEN {r0} - 1"
        f" WHEN 4 * {a} >= (2 * {r0} + 1) * (2 * {r0} + 1) * {b} THEN {r0} + 1 ELSE {r0} END"
    )
    return f"(CASE WHEN count({col}) < 2 THEN NULL ELSE CAST({r} AS DOUBLE) / {10 ** places} END)"


def sharpe_r(col: str, places: int) -> str:
    """SQL aggregate: unrounded mean over sample deviation, NULL when the deviation is NULL or 0."""
    sd = f"stddev_samp(CAST({col} AS DOUBLE))"
    ratio = f"(CAST(sum({units(col)}) AS DOUBLE) / 10000 / count({col})) / {sd}"
    return f"CASE WHEN {sd} IS NULL OR {sd} = 0 THEN NULL ELSE {dbl_r(ratio, places)} END"


def dec_r(col: str, places: int) -> str:
    """SQL: a decimal rounded half away from zero, as double."""
    return f"CAST(round({col}, {places}) AS DOUBLE)"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def _blank(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^ \\t\\n\\r\\f\\v]') THEN {_trim(col)} END"


def _price(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN TRY_CAST({col} AS DECIMAL(12,4)) END"


def _long(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN TRY_CAST(trunc({col}) AS BIGINT) END"


_RETURN = hdiv("(" + units("close") + " - " + units("open") + ") * 1000000", units("open"))

STAGED_CTE = f"""
staged_raw AS (
  SELECT record_id, {_trim('symbol')} AS symbol, CAST(bar_ts AS DATE) AS trade_date,
         {_price('open')} AS open, {_price('high')} AS high, {_price('low')} AS low,
         {_price('close')} AS close, {_price('adj_close')} AS adj_close, {_long('volume')} AS volume, received_at
  FROM price_feed WHERE close IS NOT NULL AND NOT isnan(close) AND NOT isinf(close)
),
staged AS (
  SELECT record_id, symbol, trade_date, open, high, low, close, adj_close, volume,
         CAST(close - open AS DECIMAL(12,4)) AS price_change,
         CASE WHEN open IS NOT NULL AND open <> 0 AND abs({_RETURN}) <= 99999999
              THEN CAST(CAST({_RETURN} AS DECIMAL(38,0)) / 10000 AS DECIMAL(8,4)) END AS daily_return_pct,
         CAST(high - low AS DECIMAL(12,4)) AS high_low_spread, received_at
  FROM staged_raw
)"""

_COUNTRY_CASE = """CASE country WHEN 'United States' THEN 'USA' WHEN 'US' THEN 'USA' WHEN 'USA' THEN 'USA'
      WHEN 'United Kingdom' THEN 'GBR' WHEN 'UK' THEN 'GBR' WHEN 'China' THEN 'CHN' WHEN 'Japan' THEN 'JPN'
      WHEN 'Germany' THEN 'DEU' WHEN 'France' THEN 'FRA' WHEN 'Canada' THEN 'CAN' WHEN 'Australia' THEN 'AUS'
      WHEN 'India' THEN 'IND' ELSE substr(country, 1, 10) END"""

TIER_CASE = """CASE WHEN market_cap IS NULL THEN 'Unknown' WHEN market_cap >= 200000000000 THEN 'Mega-cap'
      WHEN market_cap >= 10000000000 THEN 'Large-cap' WHEN market_cap >= 2000000000 THEN 'Mid-cap'
      WHEN market_cap >= 300000000 THEN 'Small-cap' ELSE 'Micro-cap' END"""

PROFILES_CTE = f"""
clean0 AS (
  SELECT profile_id, feed_date, {_blank('symbol')} AS symbol,
         coalesce({_blank('company_name')}, {_blank('symbol')}) AS company_name,
         {_blank('exchange')} AS exchange, coalesce({_blank('currency')}, 'USD') AS currency,
         coalesce({_blank('country')}, 'USA') AS country, {_blank('sector')} AS sector,
         {_blank('industry')} AS industry, NULLIF({_long('market_cap')}, 0) AS market_cap,
         NULLIF({_long('employees')}, 0) AS employees, {_blank('website')} AS website,
         {_blank('description')} AS description
  FROM company_profiles
),
clean AS (
  SELECT profile_id, feed_date, symbol, company_name, exchange, currency, country,
         {_COUNTRY_CASE} AS country_code,
         sector, industry, market_cap, {TIER_CASE} AS market_cap_tier, employees, website, description
  FROM clean0 WHERE symbol IS NOT NULL
)"""


def history_cte(source: str = "clean", name: str = "history") -> str:
    """SQL CTEs building type-2 versions from a cleaned profile relation."""
    return f"""
{name}_feed AS (
  SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY feed_date, symbol ORDER BY profile_id DESC) = 1
),
{name}_marked AS (
  SELECT *, lag(feed_date) OVER w IS NULL
            OR company_name IS DISTINCT FROM lag(company_name) OVER w
            OR sector IS DISTINCT FROM lag(sector) OVER w
            OR industry IS DISTINCT FROM lag(industry) OVER w
            OR market_cap_tier IS DISTINCT FROM lag(market_cap_tier) OVER w AS opens
  FROM {name}_feed WINDOW w AS (PARTITION BY symbol ORDER BY feed_date)
),
{name}_open AS (
  SELECT *, CAST(row_number() OVER v AS SMALLINT) AS version, lead(feed_date) OVER v AS next_from
  FROM {name}_marked WHERE opens WINDOW v AS (PARTITION BY symbol ORDER BY feed_date)
),
{name} AS (
  SELECT symbol, version,
         CASE WHEN version = 1 THEN DATE '2021-05-06' ELSE feed_date END AS effective_from,
         coalesce(CAST(next_from - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_to,
         next_from IS NULL AS is_current,
         company_name, sector, industry, market_cap_tier, exchange, country, country_code, currency,
         market_cap, employees, website, description
  FROM {name}_open
)"""


CLASSIFIED_CTE = """
classified AS (
  SELECT s.*, h.symbol AS h_symbol, h.version, h.sector, h.industry, h.market_cap_tier, h.country_code,
         coalesce(h.exchange, 'OTHER') AS exchange_code,
         CASE WHEN s.trade_date NOT BETWEEN DATE '2018-01-01' AND DATE '2030-12-31' THEN 'unknown_date'
              WHEN h.symbol IS NULL THEN 'unknown_symbol'
              WHEN s.open IS NULL OR s.high IS NULL OR s.low IS NULL OR s.close IS NULL OR s.volume IS NULL
                   THEN 'missing_value' END AS reason
  FROM staged s LEFT JOIN (SELECT * FROM history WHERE is_current) h ON s.symbol = h.symbol
),
facts AS (
  SELECT record_id, symbol, trade_date, CAST(year(trade_date) AS INTEGER) AS year, open, high, low, close,
         adj_close, volume, price_change, daily_return_pct, high_low_spread, version, sector, industry,
         market_cap_tier, country_code, exchange_code
  FROM classified WHERE reason IS NULL
)"""

# Everything a report needs: staging, cleaned profiles, history and facts.
WAREHOUSE_CTE = "WITH " + ",".join([STAGED_CTE, PROFILES_CTE, history_cte(), CLASSIFIED_CTE])

STAGE_PRICE_FEED_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"

STAGE_COMPANY_PROFILES_SQL = "WITH " + PROFILES_CTE + "\nSELECT * FROM clean"

COMPANY_HISTORY_SQL = "WITH " + PROFILES_CTE + "," + history_cte() + "\nSELECT * FROM history"

REJECTED_PRICES_SQL = WAREHOUSE_CTE + "\nSELECT record_id, symbol, trade_date, reason FROM classified WHERE reason IS NOT NULL"

FACT_LOAD_REPORT_SQL = WAREHOUSE_CTE + """
SELECT (SELECT count(*) FROM facts) AS inserted,
       count(*) AS skipped,
       count(*) FILTER (WHERE reason = 'unknown_date') AS unknown_date,
       count(*) FILTER (WHERE reason = 'unknown_symbol') AS unknown_symbol,
       count(*) FILTER (WHERE reason = 'missing_value') AS missing_value,
       coalesce(list_sort(list_distinct(list(symbol) FILTER (WHERE reason = 'unknown_symbol'))), []) AS unknown_symbols
FROM classified WHERE reason IS NOT NULL"""

PRICE_FEED_PROFILE_SQL = "WITH " + STAGED_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS symbols, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*) >= 100000 AS target_met
FROM staged"""

COUNTRY_DIM_CTE = """
country_seed(country_code, country_name, region, sub_region, currency, market_type) AS (VALUES
  ('USA', 'United States', 'North America', 'Northern America', 'USD', 'Developed'),
  ('GBR', 'United Kingdom', 'Europe', 'Northern Europe', 'GBP', 'Developed'),
  ('CHN', 'China', 'Asia', 'Eastern Asia', 'CNY', 'Emerging'),
  ('JPN', 'Japan', 'Asia', 'Eastern Asia', 'JPY', 'Developed'),
  ('DEU', 'Germany', 'Europe', 'Western Europe', 'EUR', 'Developed'),
  ('FRA', 'France', 'Europe', 'Western Europe', 'EUR', 'Developed'),
  ('CAN', 'Canada', 'North America', 'Northern America', 'CAD', 'Developed'),
  ('AUS', 'Australia', 'Oceania', 'Australia and New Zealand', 'AUD', 'Developed'),
  ('IND', 'India', 'Asia', 'Southern Asia', 'INR', 'Emerging'),
  ('OTHER', 'Other', 'Unknown', 'Unknown', 'USD', 'Unknown')),
country_dim AS (
  SELECT * FROM country_seed
  UNION ALL
  SELECT country_code, arg_min(country, profile_id), 'Unknown', 'Unknown', 'USD', 'Unknown'
  FROM clean WHERE country IS NOT NULL AND country_code NOT IN (SELECT country_code FROM country_seed)
  GROUP BY country_code
)"""

EXCHANGE_DIM_CTE = """
exchange_seed(exchange_code, exchange_name, country, timezone, currency) AS (VALUES
  ('NASDAQ', 'NASDAQ Stock Market', 'USA', 'America/New_York', 'USD'),
  ('NYSE', 'New York Stock Exchange', 'USA', 'America/New_York', 'USD'),
  ('NYQ', 'New York Stock Exchange (NYQ)', 'USA', 'America/New_York', 'USD'),
  ('NMS', 'NASDAQ Global Select Market', 'USA', 'America/New_York', 'USD'),
  ('NGM', 'NASDAQ Global Market', 'USA', 'America/New_York', 'USD'),
  ('LSE', 'London Stock Exchange', 'GBR', 'Europe/London', 'GBP'),
  ('OTHER', 'Other Exchange', 'USA', 'America/New_York', 'USD')),
exchange_dim AS (
  SELECT * FROM exchange_seed
  UNION ALL
  SELECT DISTINCT exchange, exchange || ' Exchange', 'USA', 'America/New_York', 'USD'
  FROM clean WHERE exchange IS NOT NULL AND exchange NOT IN (SELECT exchange_code FROM exchange_seed)
)"""

SECTOR_DIM_CTE = """
sector_dim AS (
  SELECT sector AS sector_name, arg_min_null(industry, profile_id) AS industry_group
  FROM clean WHERE sector IS NOT NULL GROUP BY sector
)"""

# The warehouse plus its country, exchange and sector dimensions.
WAREHOUSE_DIMS_CTE = WAREHOUSE_CTE + "," + ",".join([COUNTRY_DIM_CTE, EXCHANGE_DIM_CTE, SECTOR_DIM_CTE])

SECTOR_DIMENSION_SQL = "WITH " + PROFILES_CTE + "," + SECTOR_DIM_CTE + "\nSELECT * FROM sector_dim"
EXCHANGE_DIMENSION_SQL = "WITH " + PROFILES_CTE + "," + EXCHANGE_DIM_CTE + "\nSELECT * FROM exchange_dim"
COUNTRY_DIMENSION_SQL = "WITH " + PROFILES_CTE + "," + COUNTRY_DIM_CTE + "\nSELECT * FROM country_dim"
