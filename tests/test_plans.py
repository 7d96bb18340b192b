"""Whole runs over a stored warehouse, and the plans they get."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard import jobs
from stockyard.operators import reports as R
from stockyard.plans import load as L
from stockyard.plans.warehouse import PublishedWarehouse, Warehouse
from stockyard.sources.tables import TableStore
from tests.conftest import data


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    wh = str(tmp_path_factory.mktemp("warehouse"))
    steps = {(r["step"], r["table_name"]): r["rows"]
             for r in jobs.warehouse_daily_load(spark, data("sf0.01"), warehouse_dir=wh).collect()}
    return wh, steps


def test_daily_load_accounts_for_every_staged_row(loaded):
    _, steps = loaded
    assert steps[("load_facts", "fact")] + steps[("load_facts", "rejected_prices")] == steps[
        ("stage_prices", "staged_prices")]
    assert steps[("verify", "checks_passed")] + steps[("verify", "checks_failed")] == 31


def test_reports_on_published_tables_equal_reports_on_landed_inputs(spark, loaded):
    wh, _ = loaded
    published = PublishedWarehouse(spark, wh)
    landed = Warehouse(spark, data("sf0.01"))
    for report in (R.sector_performance, R.quarterly_summary, R.monthly_sector_volume):
        assert report(published.facts).collect() == report(landed.facts).collect()
    assert sorted(R.total_return_leaders(published.facts, published.history).collect()) == sorted(
        R.total_return_leaders(landed.facts, landed.history).collect())


def test_year_predicates_prune_fact_partitions(spark, loaded):
    wh, _ = loaded
    facts = PublishedWarehouse(spark, wh).facts
    plan = R.quarterly_summary(facts, 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_no_python_functions_in_report_plans(spark, loaded):
    wh, _ = loaded
    w = PublishedWarehouse(spark, wh)
    for df in (R.sector_performance(w.facts), R.moving_averages(w.facts), R.sector_year_region_cube(w.facts,
                                                                                                     w.countries)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_moving_average_window_is_partitioned(spark, loaded):
    wh, _ = loaded
    plan = R.moving_averages(PublishedWarehouse(spark, wh).facts)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_reloading_the_same_feed_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    w = Warehouse(spark, data("sf0.01"))
    first, _ = L.load_facts(store, w)
    second, _ = L.load_facts(store, w)
    assert sorted(first.collect()) == sorted(second.collect())


def test_failed_validation_keeps_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    good = spark.range(3).withColumn("year", F.lit(2024))
    store.publish("t", good)

    def reject(_df):
        raise L.LoadRejected("bad")

    with pytest.raises(L.LoadRejected):
        store.publish("t", spark.range(10).withColumn("year", F.lit(2024)), validate=reject)
    assert store.read("t").count() == 3


def test_init_warehouse_seeds_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert set(L.init_warehouse(store, spark)) == {"calendar", "cap_tier", "exchange", "country"}
    assert L.init_warehouse(store, spark) == []
    assert store.read("exchange").count() == 7 and store.read("country").count() == 10


def test_constraint_violations_are_found(spark):
    from stockyard.operators import facts as FX

    w = Warehouse(spark, data("sf0.001"), with_keys=True)
    broken = w.facts.withColumn("price_key", F.lit(1)).withColumn(
        "version", F.when(F.col("record_id") % 2 == 0, F.lit(99)).otherwise(F.col("version")).cast("short"))
    rules = {(r["table_name"], r["rule"], r["column_name"]) for r in FX.constraint_violations(w.history, broken).collect()}
    assert ("fact", "unique", "price_key") in rules and ("fact", "reference", "symbol,version") in rules


def test_csv_round_trip_of_profiles_is_exact(spark):
    got = jobs.staged_profile_round_trip(spark, data("odd"))
    want = spark.read.parquet(data("odd") + "/company_profiles.parquet")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watchlist_file_reads_back_sorted(spark):
    rows = jobs.stage_watchlist_download(spark, data("sf0.001")).collect()
    keys = [(r["symbol"], r["date"]) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_chart_export_arrays_line_up(spark):
    charts = {r["chart"]: r for r in jobs.export_dashboard_charts(spark, data("sf0.01")).collect()}
    assert set(charts) == {"price_trend", "top_stocks", "sector_return", "sector_volatility", "volume"}
    top = jobs.dashboard_top_stocks(spark, data("sf0.01")).collect()
    assert charts["top_stocks"]["labels"] == [r["symbol"] for r in top]
    assert charts["top_stocks"]["data"] == [r["total_return"] for r in top]
    for r in charts.values():
        assert len(r["labels"]) == len(r["data"])


def test_long_feeds_are_sorted_in_as_many_parts_as_other_shuffles(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) as symbol", "current_date() as trade_date", "id as record_id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert L.sorted_by_symbol_and_day(rows).rdd.getNumPartitions() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_staged_table_files_are_in_symbol_and_day_order(spark, tmp_path):
    import glob

    store = TableStore(spark, str(tmp_path))
    w = Warehouse(spark, data("sf0.01"))
    store.publish("staged_prices", L.sorted_by_symbol_and_day(w.staged))
    files = sorted(glob.glob(store.locations("staged_prices")[0].replace("file:", "") + "/part-*.parquet"))
    assert len(files) > 1
    keys = []
    for f in files:
        keys += [(r["symbol"], r["trade_date"], r["record_id"])
                 for r in spark.read.parquet(f).select("symbol", "trade_date", "record_id").collect()]
    assert keys == sorted(keys) and len(keys) == w.staged.count()


def test_loaded_and_rejected_rows_partition_the_staged_rows(spark):
    from stockyard.operators import facts as FX

    w = Warehouse(spark, data("odd"), with_keys=True)
    classified = FX.classify_staged(w.staged, w.history)
    loaded = classified.filter(F.col("reason").isNull()).select("landing_key")
    rejected = classified.filter(F.col("reason").isNotNull()).select("landing_key")
    staged = w.staged.select("landing_key")
    assert loaded.join(rejected, "landing_key", "inner").count() == 0
    assert loaded.count() + rejected.count() == staged.count()
    assert w.facts.count() == loaded.count() and w.rejected.count() == rejected.count()
    assert staged.distinct().count() == staged.count()


@pytest.mark.parametrize("job", [jobs.total_return_leaders, jobs.dashboard_top_stocks, jobs.most_volatile_stocks])
def test_first_and_last_closes_need_no_sort_of_the_facts(spark, job):
    plan = job(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
