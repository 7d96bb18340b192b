"""Each warehouse check fails on a table built to break it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.operators import dimensions as Dm
from stockyard.operators import quality as Q
from stockyard.plans.warehouse import Warehouse
from tests.conftest import data


@pytest.fixture(scope="module")
def wh(spark):
    w = Warehouse(spark, data("sf0.01"))
    facts = w.facts.cache()
    return w, facts


def _status(df):
    return {r["check"]: r["status"] for r in df.collect()}


def test_clean_load_passes_the_fact_checks(wh):
    w, facts = wh
    clean = facts.dropDuplicates(["symbol", "trade_date"]).filter(
        (F.col("high") >= F.col("low")) & (F.col("volume") >= 0) & (F.col("open") > 0) & (F.col("low") > 0))
    for df in (Q.check_orphans(clean, w.calendar, w.history, w.sectors, w.countries), Q.check_duplicates(clean),
               Q.check_nulls(clean), Q.check_price_rules(clean), Q.check_symbol_coverage(clean, w.history)):
        assert set(_status(df).values()) == {"PASS"}


def test_row_counts_fail_on_empty_tables(spark, wh):
    w, facts = wh
    tables = {"calendar": w.calendar.limit(10), "sector": w.sectors.limit(0), "exchange": w.exchanges.limit(0),
              "country": w.countries.limit(0), "cap_tier": w.cap_tiers.limit(0), "company": w.history.limit(0),
              "fact": facts.limit(0)}
    assert set(_status(Q.check_row_counts(tables)).values()) == {"FAIL"}


def test_fact_volume_fails_below_target(wh):
    _, facts = wh
    assert _status(Q.check_fact_volume(facts, min_rows=10**9)) == {"fact_volume": "FAIL"}


def test_orphans_fail_on_unknown_keys(wh):
    w, facts = wh
    broken = facts.limit(5).select(
        *[c for c in facts.columns if c not in ("trade_date", "version", "sector", "country_code")],
        F.lit(dt.date(2040, 1, 1)).alias("trade_date"), F.lit(99).cast("short").alias("version"),
        F.lit("No Such Sector").alias("sector"), F.lit("XXX").alias("country_code"),
    )
    assert set(_status(Q.check_orphans(broken, w.calendar, w.history, w.sectors, w.countries)).values()) == {"FAIL"}


def test_duplicates_fail_on_a_repeated_stock_day(wh):
    _, facts = wh
    one = facts.limit(1)
    assert _status(Q.check_duplicates(one.unionByName(one))) == {"duplicate_stock_days": "FAIL"}


def test_nulls_and_price_rules_fail(wh):
    _, facts = wh
    one = facts.limit(1)
    nulled = one.select(*[F.lit(None).cast(t).alias(c) if c in Q.NULL_CHECKS else F.col(c)
                          for c, t in one.dtypes])
    assert set(_status(Q.check_nulls(nulled)).values()) == {"FAIL"}
    bad = one.withColumn("high", F.lit(-2).cast("decimal(12,4)")).withColumn(
        "low", F.lit(-1).cast("decimal(12,4)")).withColumn("close", F.lit(0).cast("decimal(12,4)")).withColumn(
        "volume", F.lit(-5).cast("long"))
    assert set(_status(Q.check_price_rules(bad)).values()) == {"FAIL"}


def test_date_coverage_fails_on_short_or_stale_facts(wh):
    _, facts = wh
    old = facts.filter(F.col("trade_date") < F.lit(dt.date(2020, 1, 1)))
    assert set(_status(Q.check_date_coverage(old, dt.date(2026, 5, 5))).values()) == {"FAIL"}


def test_scd2_fails_on_open_expired_and_closed_current_rows(spark):
    hist = spark.createDataFrame(
        [("A", 1, dt.date(2022, 1, 1), True), ("B", 1, dt.date(9999, 12, 31), False),
         ("B", 2, dt.date(9999, 12, 31), True)],
        "symbol string, version short, effective_to date, is_current boolean",
    )
    status = _status(Q.check_scd2(hist))
    assert status["current_open_ended"] == "FAIL" and status["expired_not_open"] == "FAIL"


def test_symbol_coverage_fails_when_a_fact_symbol_has_no_company(wh):
    w, facts = wh
    stray = facts.limit(1).withColumn("symbol", F.lit("NOPE"))
    assert _status(Q.check_symbol_coverage(facts.unionByName(stray), w.history)) == {"fact_symbols_current": "FAIL"}


def test_dimension_completeness_fails(spark, wh):
    w, _ = wh
    hist = w.history.limit(1).withColumn("sector", F.lit(None).cast("string")).withColumn("exchange", F.lit("ZZZ"))
    status = _status(Q.check_dimension_completeness(hist, w.exchanges, Dm.cap_tier_dimension(spark).limit(3)))
    assert set(status.values()) == {"FAIL"}


def test_verify_reports_31_checks_and_their_totals(spark):
    from stockyard import jobs

    rows = jobs.verify_warehouse(spark, data("sf0.01")).collect()
    assert len(rows) == 31 and len({r["check"] for r in rows}) == 31
    assert rows[0]["passed"] + rows[0]["failed"] == 31
    assert sorted(rows[0]["failed_checks"]) == sorted(r["check"] for r in rows if r["status"] == "FAIL")
