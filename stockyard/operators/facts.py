"""Fact loading: resolving staged prices to company versions and calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.dimensions import CALENDAR_END, CALENDAR_START

FACT_COLUMNS = [
    "price_key", "record_id", "symbol", "trade_date", "year", "open", "high", "low", "close", "adj_close",
    "volume", "price_change", "daily_return_pct", "high_low_spread", "version", "sector", "industry",
    "market_cap_tier", "country_code", "exchange_code",
]

FACT_SCHEMA = (
    "price_key long, record_id long, symbol string, trade_date date, year int, open decimal(12,4), "
    "high decimal(12,4), low decimal(12,4), close decimal(12,4), adj_close decimal(12,4), volume long, "
    "price_change decimal(12,4), daily_return_pct decimal(8,4), high_low_spread decimal(12,4), version short, "
    "sector string, industry string, market_cap_tier string, country_code string, exchange_code string"
)

REQUIRED_VALUES = ["open", "high", "low", "close", "volume"]


def company_lookup(history: DataFrame) -> DataFrame:
    """Open versions with the attributes a fact copies."""
    return history.filter("is_current").select(
        F.col("symbol").alias("_c_symbol"),
        "version",
        "sector",
        "industry",
        "market_cap_tier",
        "country_code",
        F.coalesce(F.col("exchange"), F.lit("OTHER")).alias("exchange_code"),
    )


def _in_calendar(start: dt.date, end: dt.date) -> Column:
    return F.col("trade_date").between(F.lit(start), F.lit(end))


def _all_present(cols: list[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def classify_staged(
    staged: DataFrame, history: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged rows with the open version's attributes and a skip reason (NULL when loaded).

    The company lookup holds one row per company, so the planner broadcasts it when its
    estimated size is under the broadcast threshold and falls back to a shuffle join
    beyond it; adaptive execution re-plans from the real size at run time.
    """
    joined = staged.join(company_lookup(history), staged["symbol"] == F.col("_c_symbol"), "left")
    reason = (
        F.when(~_in_calendar(start, end) | F.col("trade_date").isNull(), F.lit("unknown_date"))
        .when(F.col("_c_symbol").isNull(), F.lit("unknown_symbol"))
        .when(~_all_present(REQUIRED_VALUES), F.lit("missing_value"))
    )
    return joined.withColumn("reason", reason).drop("_c_symbol")


def facts_from_classified(classified: DataFrame) -> DataFrame:
    """Loaded rows of a classified staging frame, in the fact layout; keyed if the staged rows are."""
    return classified.filter(F.col("reason").isNull()).select(
        *[F.col(c).alias("price_key") for c in classified.columns if c == "landing_key"],
        "record_id",
        "symbol",
        "trade_date",
        F.year("trade_date").alias("year"),
        *FACT_COLUMNS[5:14],
        *FACT_COLUMNS[14:],
    )


def rejected_from_classified(classified: DataFrame) -> DataFrame:
    """Skipped rows of a classified staging frame with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


#: Columns of the rejected rows as stored.
REJECTED_COLUMNS = ["record_id", "symbol", "trade_date", "reason"]


def routed_rows(classified: DataFrame) -> DataFrame:
    """Loaded and skipped rows of a classified, keyed staging frame, each with the table it belongs to.

    Skipped rows have no year, since their dates may be anything.
    """
    loaded = F.col("reason").isNull()
    return classified.select(
        F.when(loaded, "fact").otherwise("rejected_prices").alias("table_name"),
        F.col("landing_key").alias("price_key"),
        "record_id",
        "symbol",
        "trade_date",
        F.when(loaded, F.year("trade_date")).alias("year"),
        *FACT_COLUMNS[5:],
        "reason",
    )


def load_report(facts: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: inserted rows, skipped rows per reason and the distinct unknown symbols.

    Loaded and skipped rows are stacked and counted in one aggregate.
    """
    rows = facts.select(F.lit(None).cast("string").alias("reason"), "symbol").unionByName(
        rejected.select("reason", "symbol")
    )
    out = rows.agg(
        F.count_if(F.col("reason").isNull()).alias("inserted"),
        F.count_if(F.col("reason") == "unknown_date").alias("unknown_date"),
        F.count_if(F.col("reason") == "unknown_symbol").alias("unknown_symbol"),
        F.count_if(F.col("reason") == "missing_value").alias("missing_value"),
        F.array_sort(F.collect_set(F.when(F.col("reason") == "unknown_symbol", F.col("symbol")))).alias(
            "unknown_symbols"
        ),
    )
    return out.select(
        "inserted",
        (F.col("unknown_date") + F.col("unknown_symbol") + F.col("missing_value")).alias("skipped"),
        "unknown_date",
        "unknown_symbol",
        "missing_value",
        "unknown_symbols",
    )


# Declared limits of the warehouse tables.
COMPANY_NOT_NULL = ["symbol", "company_name", "effective_from", "effective_to", "is_current", "version"]
FACT_NOT_NULL = ["price_key", "trade_date", "symbol", "open", "high", "low", "close", "volume"]
MAX_LENGTHS = {"symbol": 10, "company_name": 200, "industry": 150, "country": 50, "currency": 10, "website": 255}


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Count each (rule, column) condition in one scan and unpivot to rows."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ]
    return agg.select(F.inline(F.array(*entries))).select(F.lit(table).alias("table_name"), "*")


def _duplicates_beyond_first(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name"),
        "violations",
    )


def constraint_violations(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows breaking the declared constraints; any row means the load must not publish.

    Values and references of the facts are checked in one scan, repeated keys in another.
    """
    company_checks = [("not_null", c, F.col(c).isNull()) for c in COMPANY_NOT_NULL]
    company_checks += [
        ("max_length", c, F.char_length(c) > F.lit(n)) for c, n in MAX_LENGTHS.items() if c in history.columns
    ]
    fact_checks = [("not_null", c, F.col(c).isNull()) for c in FACT_NOT_NULL]
    fact_checks += [("max_length", "symbol", F.char_length("symbol") > F.lit(MAX_LENGTHS["symbol"]))]
    fact_checks += [("reference", "symbol,version", F.col("_known").isNull())]
    known = history.select("symbol", "version").distinct().withColumn("_known", F.lit(True))
    referenced = facts.join(known, ["symbol", "version"], "left")
    parts = [
        _violations(history, "company", company_checks),
        _duplicates_beyond_first(history, "company", ["symbol", "version"]),
        _violations(referenced, "fact", fact_checks),
        _duplicates_beyond_first(facts, "fact", ["price_key"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)
