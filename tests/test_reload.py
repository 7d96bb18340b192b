"""Loading again into the same warehouse, and values at the edge of what a feed may hold."""

import datetime as dt

from pyspark.sql import functions as F

from stockyard import jobs, schemas
from stockyard.functions.numeric import scaled_round
from stockyard.functions.text import blank_to_null
from stockyard.operators import dashboard as B
from stockyard.operators import prepare as P
from stockyard.plans import load as L
from stockyard.plans.warehouse import Warehouse
from stockyard.sources.tables import TableStore
from tests.conftest import data

KEYS = {"sector": ("sector_name", "sector_key"), "exchange": ("exchange_code", "exchange_key"), "country": ("country_code", "country_key")}


def test_a_second_load_keeps_every_key(spark, tmp_path):
    profiles = spark.read.parquet(f"{data('sf0.01')}/company_profiles.parquet")
    last = profiles.agg(F.max("feed_date")).first()[0]
    profiles.filter(F.col("feed_date") < F.lit(last)).write.parquet(str(tmp_path / "early" / "company_profiles.parquet"))
    store = TableStore(spark, str(tmp_path / "warehouse"))

    def keys():
        found = {(r.symbol, r.version): r.stock_key for r in store.read("company").collect()}
        for table, (name, key) in KEYS.items():
            found |= {(table, r[name]): r[key] for r in store.read(table).collect()}
        return found

    L.load_dimensions(store, Warehouse(spark, str(tmp_path / "early")))
    before = keys()
    L.load_dimensions(store, Warehouse(spark, data("sf0.01")))
    after = keys()
    assert len(after) > len(before)
    assert {k: after[k] for k in before} == before
    stock = [r.stock_key for r in store.read("company").collect()]
    assert len(set(stock)) == len(stock)


def test_the_run_log_grows_and_cleans_up_on_every_fourth_run(spark, tmp_path):
    store, w = TableStore(spark, str(tmp_path / "warehouse")), Warehouse(spark, data("sf0.001"))
    landed = w.landed.load_runs().count()
    for n in range(1, 6):
        log = L.record_run(store, L.run_log(store, w), n, dt.datetime(2026, 5, 5))
        newest = log.orderBy(F.desc("id")).first()
        assert log.count() == landed + n
        assert (newest.rows_inserted, newest.cleanup_ran) == (n, (landed + n) % 4 == 0)


def test_billions_are_rounded_once(spark):
    rows = spark.createDataFrame([(1_234_999_600,), (1_235_000_000,), (-1_235_000_000,), (None,)], "v long")
    total = rows.select(F.col("v").cast("decimal(38,0)").alias("v")).select(scaled_round("v", 0, 10**9, 2))
    assert [r[0] for r in total.collect()] == [1.23, 1.24, -1.24, None]


def test_infinite_closes_are_not_staged(spark):
    bar = dict.fromkeys((f.name for f in schemas.PRICE_FEED.fields))
    bars = [tuple({**bar, "record_id": i, "symbol": "A", "close": c}.values()) for i, c in enumerate([1.0, float("inf"), float("-inf"), float("nan"), None])]
    assert [r.record_id for r in P.stage_prices(spark.createDataFrame(bars, schemas.PRICE_FEED)).collect()] == [0]


def test_text_of_only_line_breaks_is_blank(spark):
    rows = spark.createDataFrame([("\n",), (" \r\n\t",), (" a\n",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(blank_to_null("t")).collect()] == [None, None, "a\n", None, None]


def test_years_before_the_calendar_filter_nothing(spark):
    facts = Warehouse(spark, data("sf0.001")).facts
    assert B.price_trend_filtered(facts, 0, 99999).collect() == B.price_trend_filtered(facts, 1, 9999).collect()


def test_a_dedup_run_reports_what_it_removed(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = jobs.remove_duplicate_facts_report(spark, data("sf0.001"), dry_run=False, warehouse_dir=warehouse).first()
    assert first.removed_rows == first.input_rows - first.kept_rows > 0
    again = jobs.remove_duplicate_facts_report(spark, data("sf0.001"), warehouse_dir=warehouse).first()
    assert tuple(again) == (first.kept_rows, first.kept_rows, 0)
