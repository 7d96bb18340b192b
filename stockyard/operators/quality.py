"""Warehouse checks: each returns rows of (check, status, observed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.scd import OPEN_END

PASS, FAIL = "PASS", "FAIL"


def _rows(df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Turn one aggregated row into one row per (name, observed text, passed) check."""
    entries = [
        F.struct(
            F.lit(name).alias("check"),
            F.when(passed, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
            observed.cast("string").alias("observed"),
        )
        for name, observed, passed in checks
    ]
    return df.select(F.inline(F.array(*entries)))


def check_row_counts(tables: dict[str, DataFrame], calendar_min_rows: int = 4748) -> DataFrame:
    """Each table has at least one row; the calendar its full default length."""
    out = None
    for name, table in tables.items():
        least = calendar_min_rows if name == "calendar" else 1
        one = _rows(table.agg(F.count(F.lit(1)).alias("n")), [(f"{name}_row_count", F.col("n"), F.col("n") >= least)])
        out = one if out is None else out.unionByName(one)
    return out


def fact_profile(facts: DataFrame, calendar: DataFrame, history: DataFrame, sectors: DataFrame,
                 countries: DataFrame) -> DataFrame:
    """One row of every count the fact checks need, from a single scan of the facts.

    The four lookups are dimensions (bounded by days and companies), joined left, so
    the planner broadcasts them; all counts are conditional aggregates of that scan.
    """
    f = (
        facts.select("trade_date", "symbol", "version", "sector", "country_code", *NULL_CHECKS)
        .join(calendar.select(F.col("full_date").alias("trade_date"), F.lit(1).alias("_d")), "trade_date", "left")
        .join(history.select("symbol", "version", F.lit(1).alias("_s")), ["symbol", "version"], "left")
        .join(sectors.select(F.col("sector_name").alias("sector"), F.lit(1).alias("_sec")), "sector", "left")
        .join(countries.select("country_code", F.lit(1).alias("_c")), "country_code", "left")
    )
    return f.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("trade_date").alias("_lo"),
        F.max("trade_date").alias("_hi"),
        F.count_if(F.col("_d").isNull()).alias("orphan_date"),
        F.count_if(F.col("_s").isNull()).alias("orphan_stock"),
        F.count_if(F.col("sector").isNotNull() & F.col("_sec").isNull()).alias("orphan_sector"),
        F.count_if(F.col("country_code").isNotNull() & F.col("_c").isNull()).alias("orphan_country"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_CHECKS],
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
        F.count_if(F.col("close") <= 0).alias("close_not_positive"),
        F.count_if(F.col("volume") < 0).alias("negative_volume"),
        F.count_if((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0)).alias("ohl_not_positive"),
    )


def fact_volume_rows(profile: DataFrame, min_rows: int = 100_000) -> DataFrame:
    return _rows(profile, [("fact_volume", F.col("fact_rows"), F.col("fact_rows") >= min_rows)])


ORPHAN_CHECKS = ["orphan_date", "orphan_stock", "orphan_sector", "orphan_country"]
PRICE_CHECKS = ["high_below_low", "close_not_positive", "negative_volume", "ohl_not_positive"]


def orphan_rows(profile: DataFrame) -> DataFrame:
    return _rows(profile, [(n, F.col(n), F.col(n) == 0) for n in ORPHAN_CHECKS])


def null_rows(profile: DataFrame) -> DataFrame:
    names = [f"null_{c}" for c in NULL_CHECKS]
    return _rows(profile, [(n, F.col(n), F.col(n) == 0) for n in names])


def price_rule_rows(profile: DataFrame) -> DataFrame:
    return _rows(profile, [(n, F.col(n), F.col(n) == 0) for n in PRICE_CHECKS])


def date_coverage_rows(profile: DataFrame, as_of: dt.date, min_span_days: int = 1095,
                       max_age_days: int = 30) -> DataFrame:
    span = F.datediff("_hi", "_lo")
    age = F.datediff(F.lit(as_of), F.col("_hi"))
    return _rows(
        profile,
        [
            ("date_span", span, F.coalesce(span >= min_span_days, F.lit(False))),
            ("recent_data", F.date_format("_hi", "yyyy-MM-dd"), F.coalesce(age <= max_age_days, F.lit(False))),
        ],
    )


def check_fact_volume(facts: DataFrame, min_rows: int = 100_000) -> DataFrame:
    n = facts.agg(F.count(F.lit(1)).alias("n"))
    return _rows(n, [("fact_volume", F.col("n"), F.col("n") >= min_rows)])


def check_orphans(facts: DataFrame, calendar: DataFrame, history: DataFrame, sectors: DataFrame,
                  countries: DataFrame) -> DataFrame:
    """Facts referencing missing days, versions, sectors or countries, in one scan.

    The four lookups are dimensions (bounded by days and companies), joined left.
    """
    f = (
        facts.select("trade_date", "symbol", "version", "sector", "country_code")
        .join(calendar.select(F.col("full_date").alias("trade_date"), F.lit(1).alias("_d")), "trade_date", "left")
        .join(history.select("symbol", "version", F.lit(1).alias("_s")), ["symbol", "version"], "left")
        .join(sectors.select(F.col("sector_name").alias("sector"), F.lit(1).alias("_sec")), "sector", "left")
        .join(countries.select("country_code", F.lit(1).alias("_c")), "country_code", "left")
    )
    agg = f.agg(
        F.count_if(F.col("_d").isNull()).alias("orphan_date"),
        F.count_if(F.col("_s").isNull()).alias("orphan_stock"),
        F.count_if(F.col("sector").isNotNull() & F.col("_sec").isNull()).alias("orphan_sector"),
        F.count_if(F.col("country_code").isNotNull() & F.col("_c").isNull()).alias("orphan_country"),
    )
    names = ["orphan_date", "orphan_stock", "orphan_sector", "orphan_country"]
    return _rows(agg, [(n, F.col(n), F.col(n) == 0) for n in names])


def duplicate_groups(facts: DataFrame) -> DataFrame:
    """(symbol, trade_date) groups holding more than one fact, with their sizes."""
    return (
        facts.groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def check_duplicates(facts: DataFrame) -> DataFrame:
    n = duplicate_groups(facts).agg(F.count(F.lit(1)).alias("n"))
    return _rows(n, [("duplicate_stock_days", F.col("n"), F.col("n") == 0)])


NULL_CHECKS = ["open", "high", "low", "close", "volume"]


def _price_counts(facts: DataFrame) -> DataFrame:
    """One scan for the null and price-rule counts."""
    return facts.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_CHECKS],
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
        F.count_if(F.col("close") <= 0).alias("close_not_positive"),
        F.count_if(F.col("volume") < 0).alias("negative_volume"),
        F.count_if((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0)).alias("ohl_not_positive"),
    )


def check_nulls(facts: DataFrame) -> DataFrame:
    names = [f"null_{c}" for c in NULL_CHECKS]
    return _rows(_price_counts(facts), [(n, F.col(n), F.col(n) == 0) for n in names])


def check_price_rules(facts: DataFrame) -> DataFrame:
    names = ["high_below_low", "close_not_positive", "negative_volume", "ohl_not_positive"]
    return _rows(_price_counts(facts), [(n, F.col(n), F.col(n) == 0) for n in names])


def check_date_coverage(facts: DataFrame, as_of: dt.date, min_span_days: int = 1095, max_age_days: int = 30) -> DataFrame:
    agg = facts.agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
    span = F.datediff("_hi", "_lo")
    age = F.datediff(F.lit(as_of), F.col("_hi"))
    return _rows(
        agg,
        [
            ("date_span", span, F.coalesce(span >= min_span_days, F.lit(False))),
            ("recent_data", F.date_format("_hi", "yyyy-MM-dd"), F.coalesce(age <= max_age_days, F.lit(False))),
        ],
    )


def check_scd2(history: DataFrame) -> DataFrame:
    open_end = F.col("effective_to") == F.lit(OPEN_END)
    per_symbol = history.groupBy("symbol").agg(
        F.count_if("is_current").alias("_cur"),
        F.count_if(F.col("is_current") & open_end).alias("_cur_open"),
        F.count_if(F.col("is_current") & ~open_end).alias("_cur_closed"),
        F.count_if(~F.col("is_current") & open_end).alias("_exp_open"),
    )
    agg = per_symbol.agg(
        F.coalesce(F.sum("_cur"), F.lit(0)).alias("current_rows"),
        F.count(F.lit(1)).alias("symbols"),
        F.coalesce(F.sum("_cur_open"), F.lit(0)).alias("current_open"),
        F.coalesce(F.sum("_cur_closed"), F.lit(0)).alias("current_closed"),
        F.coalesce(F.sum("_exp_open"), F.lit(0)).alias("expired_open"),
        F.count_if(F.col("_cur") != 1).alias("bad_symbols"),
    )
    return _rows(
        agg,
        [
            (
                "one_current_per_symbol",
                F.concat_ws("/", F.col("current_rows").cast("string"), F.col("symbols").cast("string")),
                (F.col("current_rows") == F.col("symbols")) & (F.col("bad_symbols") == 0),
            ),
            ("current_open_ended", F.col("current_open"), F.col("current_closed") == 0),
            ("expired_not_open", F.col("expired_open"), F.col("expired_open") == 0),
        ],
    )


def check_symbol_coverage(facts: DataFrame, history: DataFrame) -> DataFrame:
    symbols = facts.select("symbol").distinct()
    current = history.filter("is_current").select("symbol", F.lit(1).alias("_cur")).distinct()
    agg = symbols.join(current, "symbol", "left").agg(
        F.count(F.lit(1)).alias("fact_symbols"), F.count("_cur").alias("covered")
    )
    return _rows(
        agg,
        [("fact_symbols_current", F.col("covered"),
          (F.col("covered") > 0) & (F.col("covered") == F.col("fact_symbols")))],
    )


def check_dimension_completeness(history: DataFrame, exchanges: DataFrame, tiers: DataFrame,
                                 min_tiers: int = 6) -> DataFrame:
    known = exchanges.select(F.col("exchange_code").alias("_ex"), F.lit(1).alias("_known"))
    h = history.join(known, F.coalesce(F.col("exchange"), F.lit("OTHER")) == F.col("_ex"), "left")
    agg = h.agg(
        F.count_if(F.col("sector").isNull()).alias("company_sector_missing"),
        F.count_if(F.col("_known").isNull()).alias("company_exchange_missing"),
    )
    tier_count = tiers.agg(F.count(F.lit(1)).alias("cap_tier_count"))
    return _rows(
        agg,
        [
            ("company_sector_missing", F.col("company_sector_missing"), F.col("company_sector_missing") == 0),
            ("company_exchange_missing", F.col("company_exchange_missing"), F.col("company_exchange_missing") == 0),
        ],
    ).unionByName(_rows(tier_count, [("cap_tier_count", F.col("cap_tier_count"),
                                      F.col("cap_tier_count") >= min_tiers)]))


def all_checks(tables: dict[str, DataFrame], facts: DataFrame, calendar: DataFrame, history: DataFrame,
               sectors: DataFrame, countries: DataFrame, exchanges: DataFrame, tiers: DataFrame,
               as_of: dt.date) -> list[DataFrame]:
    """The 31 checks, with the fact checks sharing one scan of the facts."""
    profile = fact_profile(facts, calendar, history, sectors, countries)
    return [
        check_row_counts({**{k: v for k, v in tables.items() if k != "fact"}}, calendar_min_rows=4748)
        .unionByName(_rows(profile, [("fact_row_count", F.col("fact_rows"), F.col("fact_rows") >= 1)])),
        fact_volume_rows(profile),
        orphan_rows(profile),
        check_duplicates(facts),
        null_rows(profile),
        price_rule_rows(profile),
        date_coverage_rows(profile, as_of),
        check_scd2(history),
        check_symbol_coverage(facts, history),
        check_dimension_completeness(history, exchanges, tiers),
    ]


def verify_warehouse(results: list[DataFrame]) -> DataFrame:
    """All check rows with the pass and fail totals and the list of failed checks."""
    from pyspark.sql import Window

    allrows = results[0]
    for r in results[1:]:
        allrows = allrows.unionByName(r)
    # The suite is a few dozen check rows, so one window over all of them is small.
    suite = Window.partitionBy("_suite")
    tagged = allrows.withColumn("_suite", F.lit("warehouse"))
    return tagged.select(
        "check",
        "status",
        "observed",
        F.count_if(F.col("status") == PASS).over(suite).alias("passed"),
        F.count_if(F.col("status") == FAIL).over(suite).alias("failed"),
        F.count(F.lit(1)).over(suite).alias("total"),
        F.array_sort(F.collect_list(F.when(F.col("status") == FAIL, F.col("check"))).over(suite)).alias(
            "failed_checks"
        ),
    )
