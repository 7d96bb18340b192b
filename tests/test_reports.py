"""Reports, summaries, dashboard datasets and maintenance on hand-computed cases."""

import datetime as dt

from stockyard.operators import dashboard as B
from stockyard.operators import dimensions as Dm
from stockyard.operators import quality as Q
from stockyard.operators import reports as R
from stockyard.operators import summaries as S
from tests.helpers import fact, facts


def test_yoy_uses_rounded_prices_and_needs_the_year_before(spark):
    rows = [
        fact(1, "A", dt.date(2022, 3, 1), 100, ret=0),
        fact(2, "A", dt.date(2023, 3, 1), 110, ret=0),
        fact(3, "A", dt.date(2025, 3, 1), 121, ret=0),
    ]
    out = {r["year"]: r["yoy_price_change_pct"] for r in R.sector_yoy(facts(spark, rows)).collect()}
    assert out == {2022: None, 2023: 10.0, 2025: None}


def test_sharpe_is_null_for_one_row_or_flat_returns(spark):
    rows = [
        fact(1, "A", dt.date(2024, 1, 2), 10, ret=1.5, tier="Mega-cap"),
        fact(2, "B", dt.date(2024, 1, 2), 10, ret=0.5, tier="Mid-cap"),
        fact(3, "B", dt.date(2024, 1, 3), 10, ret=0.5, tier="Mid-cap"),
    ]
    tiers = Dm.cap_tier_dimension(spark)
    out = {r["market_cap_tier"]: r for r in R.tier_risk_return(facts(spark, rows), tiers).collect()}
    assert out["Mega-cap"]["sharpe_ratio_proxy"] is None and out["Mega-cap"]["risk_stddev"] is None
    assert out["Mid-cap"]["sharpe_ratio_proxy"] is None and out["Mid-cap"]["risk_stddev"] == 0.0
    assert [r["market_cap_tier"] for r in R.tier_risk_return(facts(spark, rows), tiers).collect()] == [
        "Mega-cap", "Mid-cap"]


def test_share_of_positive_days_counts_flat_and_null(spark):
    rows = [fact(i, "A", dt.date(2024, 1, 2 + i), 10, ret=r) for i, r in enumerate([1, -1, 0, None])]
    out = R.quarterly_summary(facts(spark, rows)).collect()[0]
    assert (out["positive_days"], out["negative_days"], out["pct_positive_days"]) == (1, 1, 25.0)


def test_moving_averages_on_partial_frames(spark):
    day0 = dt.date(2024, 1, 1)
    rows = [fact(i, "A", day0 + dt.timedelta(days=i), i + 1, ret=0) for i in range(31)]
    out = sorted(R.moving_averages(facts(spark, rows)).collect(), key=lambda r: r["trade_date"])
    assert out[0]["ma_30_day"] == 1.0 and out[29]["ma_30_day"] == 15.5 and out[30]["ma_30_day"] == 16.5
    assert out[30]["ma_90_day"] == 16.0


def test_moving_averages_across_blocks_match_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from stockyard.operators.windows import trailing_means

    day0 = dt.date(2024, 1, 1)
    # Several rows per day, so positions inside a day follow record_id.
    rows = [fact(i, "A", day0 + dt.timedelta(days=i // 7), (i * 37) % 101 + 1, ret=0) for i in range(700)]
    df = facts(spark, rows).select("symbol", "trade_date", "record_id", "close")
    got = trailing_means(df, "symbol", ["trade_date", "record_id"], "close", {"m": 30}, 2, block_rows=64)
    w = Window.partitionBy("symbol").orderBy("trade_date", "record_id").rowsBetween(-29, 0)
    want = df.withColumn("m", F.round(F.avg("close").over(w), 2).cast("double"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_split_a_hot_group_of_copies(spark):
    from stockyard.operators.windows import positions

    day0 = dt.date(2024, 1, 1)
    # One record delivered 300 times on one day, plus a few ordinary rows.
    rows = [fact(i, "A", day0, 10, record_id=7) for i in range(300)]
    rows += [fact(1000 + i, "A", day0 + dt.timedelta(days=1 + i), 10, record_id=100 + i) for i in range(5)]
    df = facts(spark, rows).select("symbol", "trade_date", "record_id", "price_key")
    pos = positions(df, "symbol", ["trade_date", "record_id", "price_key"], partitions=6).collect()
    assert sorted(r["_pos"] for r in pos) == list(range(305))
    late = sorted((r["_pos"], r["record_id"]) for r in pos if r["record_id"] >= 100)
    assert late == [(300 + i, 100 + i) for i in range(5)]


def test_month_open_and_close_and_summed_return(spark):
    rows = [
        fact(1, "A", dt.date(2024, 1, 2), 11, open_=10, ret=10),
        fact(2, "A", dt.date(2024, 1, 3), 9, open_=12, ret=-25),
    ]
    history = spark.createDataFrame([("A", "Alpha", True)], "symbol string, company_name string, is_current boolean")
    out = S.stock_monthly_summary(facts(spark, rows), history).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["month_open"], r["month_close"], r["trading_days"], r["total_monthly_return_pct"]) == (
        10.0, 9.0, 2, -15.0)


def test_rollup_has_a_grand_total_on_empty_input(spark):
    out = R.sector_year_rollup(facts(spark, [])).collect()
    assert len(out) == 1 and out[0]["sector"] == R.ALL_SECTORS and out[0]["trading_records"] == 0


def test_rollup_total_equals_plain_aggregate_and_sorts_last(spark):
    rows = [fact(i, "A" if i % 2 else "B", dt.date(2022 + i % 3, 1, 3), 10 + i, ret=i,
                 sector="Tech" if i % 2 else "Energy") for i in range(12)]
    out = R.sector_year_rollup(facts(spark, rows)).collect()
    assert out[-1]["sector"] == R.ALL_SECTORS and out[-1]["trading_records"] == 12
    subtotal = [r for r in out if r["year"] == R.ALL_YEARS and r["sector"] != R.ALL_SECTORS]
    assert sum(r["trading_records"] for r in subtotal) == 12


def test_cube_has_eight_levels(spark):
    rows = [fact(1, "A", dt.date(2024, 1, 3), 10, ret=1)]
    countries = Dm.country_seeds(spark)
    out = R.sector_year_region_cube(facts(spark, rows), countries).collect()
    assert len(out) == 8
    assert sum(1 for r in out if r["sector"] == R.ALL_SECTORS and r["year"] == R.ALL_YEARS
               and r["region"] == R.ALL_REGIONS) == 1


def test_runs_until_cleanup(spark):
    for runs, left in [(0, 0), (1, 3), (3, 1), (4, 0)]:
        log = spark.createDataFrame(
            [(i + 1, dt.datetime(2024, 1, 1, 10, 0, 30), 5, False) for i in range(runs)],
            "id long, run_at timestamp_ntz, rows_inserted long, cleanup_ran boolean",
        )
        out = B.run_log_summary(log).collect()[0]
        assert out["runs_until_cleanup"] == left
        assert out["last_run"] == ("Never" if runs == 0 else "2024-01-01 10:00:30")


def test_scd_check_fails_when_errors_cancel(spark):
    hist = spark.createDataFrame(
        [("A", 1, dt.date(9999, 12, 31), True), ("A", 2, dt.date(9999, 12, 31), True),
         ("B", 1, dt.date(2022, 1, 1), False)],
        "symbol string, version short, effective_to date, is_current boolean",
    )
    out = {r["check"]: r for r in Q.check_scd2(hist).collect()}
    assert out["one_current_per_symbol"]["observed"] == "2/2"
    assert out["one_current_per_symbol"]["status"] == "FAIL"


def test_quality_summary_on_empty_facts(spark):
    out = B.quality_summary(facts(spark, [])).collect()[0]
    assert out["total_rows"] == 0 and out["bad_prices"] is None and out["null_returns"] is None


def test_kpis_on_empty_facts(spark):
    history = spark.createDataFrame([], "symbol string, company_name string, is_current boolean")
    out = B.kpis(facts(spark, []), history, dt.date(2026, 5, 5)).collect()
    assert len(out) == 1
    assert (out[0]["total_rows"], out[0]["best_symbol"], out[0]["best_return"]) == (0, "N/A", 0.0)


def test_calendar(spark):
    cal = Dm.build_calendar(spark)
    assert cal.count() == 4748
    r = cal.filter("full_date = DATE'2021-01-03'").collect()[0]
    assert (r["date_key"], r["day_of_week"], r["is_weekend"], r["week_of_year"], r["fiscal_quarter"]) == (
        20210103, 0, True, 53, "Q1")
    assert r["day_name"] == "Sunday" and r["month_name"] == "January"


def test_surrogate_keys_are_unique_and_above_start(spark):
    df = spark.range(500).selectExpr("CAST(id AS STRING) AS name")
    keyed = Dm.assign_surrogate_keys(df, ["name"], "k", start_after=1000, buckets=7)
    keys = [r["k"] for r in keyed.collect()]
    assert len(set(keys)) == 500 and min(keys) == 1001 and max(keys) == 1500
    again = {r["name"]: r["k"] for r in Dm.assign_surrogate_keys(df, ["name"], "k", 1000, 7).collect()}
    assert again == {r["name"]: r["k"] for r in keyed.collect()}


def test_company_keys_fall_back_to_other_and_unknown(spark):
    sectors = spark.createDataFrame([("Tech", 1)], "sector_name string, sector_key long")
    exchanges = Dm.assign_surrogate_keys(Dm.exchange_seeds(spark), ["exchange_code"], "exchange_key")
    countries = Dm.assign_surrogate_keys(Dm.country_seeds(spark), ["country_code"], "country_key")
    tiers = Dm.cap_tier_dimension(spark)
    companies = spark.createDataFrame(
        [("A", "Tech", "NMS", "USA", "Mega-cap"), ("B", "Nope", "ZZZ", "Switzerlan", None), ("C", None, None, "USA",
                                                                                               "Unknown")],
        "symbol string, sector string, exchange string, country_code string, market_cap_tier string",
    )
    out = {r["symbol"]: r for r in Dm.resolve_company_keys(companies, sectors, exchanges, countries, tiers).collect()}
    other_ex = [r["exchange_key"] for r in exchanges.collect() if r["exchange_code"] == "OTHER"][0]
    other_c = [r["country_key"] for r in countries.collect() if r["country_code"] == "OTHER"][0]
    assert out["A"]["sector_key"] == 1 and out["A"]["cap_tier_key"] == 1
    assert out["B"]["sector_key"] is None and out["B"]["exchange_key"] == other_ex
    assert out["B"]["country_key"] == other_c and out["B"]["cap_tier_key"] == 6
    assert out["C"]["exchange_key"] == other_ex and out["C"]["cap_tier_key"] == 6


def test_drawdowns_run_from_the_high_to_the_next_high(spark):
    def day(n):
        return dt.date(2024, 1, n)

    closes = {"FALL": [10, 12, 12, 6, 9, 6, 12, 13, 3.25], "RISE": [1, 2, 2, 3], "DROP": [4, 0, 1]}
    rows = [fact(n, s, day(n + 1), c) for s, values in closes.items() for n, c in enumerate(values)]
    found = {r.symbol: tuple(r)[1:] for r in R.drawdown_recovery(facts(spark, rows)).collect()}
    assert found["FALL"] == (-75.0, day(8), day(9), None, None)
    assert found["RISE"] == (0.0, None, None, None, None)
    assert found["DROP"] == (-75.0, day(1), day(3), None, None)
    shorter = {r.symbol: tuple(r)[1:] for r in R.drawdown_recovery(facts(spark, rows[:8])).collect()}
    assert shorter["FALL"] == (-50.0, day(2), day(4), day(8), 4)
