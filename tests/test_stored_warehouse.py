"""Jobs over a stored warehouse: reports, checks, rebuilds, load series and reclaimed storage."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stockyard import jobs, schemas
from stockyard.operators import prepare as P
from stockyard.plans import load as L
from stockyard.plans import maintenance as M
from stockyard.plans.warehouse import Warehouse
from stockyard.sources.tables import TableStore, data_files
from tests.conftest import data


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Folder of a warehouse rebuilt over an older one, and the rebuild's report."""
    folder = str(tmp_path_factory.mktemp("stored"))
    TableStore(spark, folder).publish("leftover", spark.range(3))
    return folder, {r.table_name: r[1:] for r in jobs.rebuild_warehouse(spark, data("sf0.001"), folder).collect()}


def test_a_rebuild_drops_what_was_there(spark, warehouse):
    folder, rows = warehouse
    assert {t: created for t, (created, _) in rows.items()} == {
        "calendar": 4748, "exchange": 7, "country": 10, "cap_tier": 6, "sector": 0, "company": 0, "fact": 0}
    w = Warehouse(spark, data("sf0.001"))
    assert (rows["company"][1], rows["fact"][1]) == (w.history.count(), w.facts.count())
    assert "leftover" not in TableStore(spark, folder).tables()


def test_stored_reports_equal_those_over_landed_inputs(spark, warehouse):
    root, store = data("sf0.001"), TableStore(spark, warehouse[0])
    counts = {r.report: r.row_count for r in jobs.stored_warehouse_reports(spark, root, store.root).collect()}
    assert list(counts) == [report.__name__ for report in jobs.ANALYTICAL_REPORTS]
    for report in (jobs.total_return_leaders, jobs.quarterly_summary):
        want = report(spark, root).collect()
        assert sorted(map(str, store.read(report.__name__).collect())) == sorted(map(str, want))
        assert counts[report.__name__] == len(want)


def test_checks_see_damage_to_a_stored_table(spark, warehouse):
    store = TableStore(spark, warehouse[0])
    facts = store.read("fact")

    def found():
        return sorted(map(str, jobs.check_price_rules(spark, "/nowhere", warehouse_dir=store.root).collect()))

    sound = found()
    store.publish("fact", facts.withColumn("high", F.lit(0).cast("decimal(12,4)")), partition_by=["year"])
    assert found() != sound
    store.publish("fact", facts, partition_by=["year"])
    assert found() == sound


def test_only_replaced_versions_of_the_same_run_are_removed(spark, tmp_path):
    earlier = TableStore(spark, str(tmp_path))
    earlier.publish("t", spark.range(9))
    old = earlier.locations("t")[0]
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(5))
    assert store.remove_superseded() == {"t": (0, 0)} and data_files(spark, old).count() > 0
    store.publish("t", spark.range(2))
    assert store.remove_superseded()["t"][0] > 0 and store.read("t").count() == 2
    assert store.remove_superseded() == {"t": (0, 0)}


def test_storage_report_counts_tables_without_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("fact", spark.createDataFrame([], "a long, year int"), partition_by=["year"])
    store.publish("company", spark.range(3))
    rows = {r.table_name: r for r in M.storage_report(store).collect()}
    assert (rows["fact"].row_count, rows["fact"].total_bytes) == (0, 0)
    assert (rows["company"].row_count, rows["TOTAL"].row_count, rows["TOTAL"].status) == (3, 3, "ok")


def test_each_load_of_a_series_follows_its_feed(spark, tmp_path):
    root = str(tmp_path / "landed")
    for table in ("price_feed", "load_runs", "company_profiles"):
        rows = spark.read.parquet(f"{data('sf0.001')}/{table}.parquet")
        if table == "company_profiles":  # the first and the last feed are enough
            ends = rows.agg(F.min("feed_date"), F.max("feed_date")).first()
            rows = rows.filter(F.col("feed_date").isin(*ends))
        rows.write.parquet(f"{root}/{table}.parquet")
    loads = jobs.warehouse_load_series(spark, root, str(tmp_path / "warehouse")).collect()
    landed = Warehouse(spark, root).landed
    runs, feeds = landed.load_runs().count(), landed.company_profiles().select("feed_date").distinct().count()
    assert len(loads) == feeds and [r.feed_date for r in loads] == sorted(r.feed_date for r in loads)
    assert [r.cleanup_ran for r in loads] == [(runs + n) % 4 == 0 for n in range(1, feeds + 1)]
    assert sum(r.versions_added for r in loads) == Warehouse(spark, root).history.count()
    day = loads[-1].feed_date
    arrived = Warehouse(spark, root, until=day).facts
    assert loads[-1].rows_inserted == arrived.count() and loads[-1].fact_rows == loads[-1].rows_inserted - loads[-1].rows_deleted


def test_vendor_fetches_build_a_history(spark):
    # Made-up payloads for this test.
    def fetch(number, hour, payload, day=1):
        return number, "AA", dt.datetime(2024, 1, day, hour), payload if isinstance(payload, str) else json.dumps(payload)

    fetches = [fetch(1, 9, {"longName": "Old"}), fetch(2, 8, {"longName": "Earlier"}), fetch(3, 10, "{}"), fetch(4, 11, '{"longNa'),
               fetch(5, 9, {"longName": "Néw"}, 2), fetch(6, 9, '{"longName": "Néw"}', 3)]
    vendor = spark.createDataFrame([*fetches, (7, "AA", dt.datetime(2024, 1, 4), None)], schemas.VENDOR_PROFILES)
    profiles, failed = P.vendor_feeds(vendor)
    assert sorted(r.fetch_id for r in failed.collect()) == [3, 4, 7]
    assert sorted((r.profile_id, r.company_name) for r in profiles.collect()) == [(1, "Old"), (5, "Néw"), (6, "Néw")]
    history = jobs.scd.build_history(P.clean_profiles(profiles), keep=["profile_id"]).orderBy("version").collect()
    assert [(r.version, r.company_name, r.profile_id) for r in history] == [(1, "Old", 1), (2, "Néw", 5)]


def test_tables_written_together_are_separate_and_may_be_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    columns = {"fact": ["id", "year"], "rejected": ["id", "reason"], "unused": ["id"]}
    rows = spark.createDataFrame(
        [("fact", 1, 2023, None), ("fact", 2, 2024, None), ("rejected", 3, None, "late")], "table_name string, id long, year int, reason string")
    store.commit(store.write_together(rows, columns, ["year"]))
    again = TableStore(spark, str(tmp_path))
    assert sorted(map(tuple, again.read("fact").collect())) == [(1, 2023), (2, 2024)]
    assert [tuple(r) for r in again.read("rejected").collect()] == [(3, "late")]
    assert again.read("unused").columns == ["id"] and again.read("unused").count() == 0
    # Replacing one table leaves the others that were written with it.
    store.publish("fact", store.read("fact").filter("year = 2024"), ["year"])
    store.remove_superseded()
    assert store.read("fact").count() == 1 and store.read("rejected").count() == 1


def stored_files(spark, store, name="fact"):
    return {r.path for r in data_files(spark, *store.locations(name)).collect()}


def test_replaced_partitions_leave_the_files_of_others(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(1, 2022), (2, 2023), (3, 2024), (4, None)]
    store.publish("t", spark.createDataFrame(rows, "id long, year int"), ["year"])
    store.commit({"t": store.append_version("t", spark.createDataFrame([(5, 2023), (6, 2024)], "id long, year int"), ["year"])})
    before = stored_files(spark, store, "t")
    new = spark.createDataFrame([(7, 2023)], "id long, year int")
    assert sorted(r.id for r in store.replace_partitions("t", new, "year", [2023, None]).collect()) == [1, 3, 6, 7]
    assert {f for f in before if "year=2022" in f or "year=2024" in f} < stored_files(spark, store, "t")
    # Another run reads the same rows, and may replace and append again.
    again = TableStore(spark, str(tmp_path))
    assert sorted(map(tuple, again.read("t").collect())) == [(1, 2022), (3, 2024), (6, 2024), (7, 2023)]
    again.replace_partitions("t", new.limit(0), "year", [2022, 2023])
    again.commit({"t": again.append_version("t", new, ["year"])})
    assert sorted(map(tuple, again.read("t").collect())) == [(3, 2024), (6, 2024), (7, 2023)]
    # The first run removes only files that it wrote and that no table needs.
    store.tables()
    assert store.remove_superseded()["t"][0] == 5
    assert sorted(r.id for r in TableStore(spark, str(tmp_path)).read("t").collect()) == [3, 6, 7]


def test_retention_and_dedup_rewrite_only_years_that_lose_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    days = [dt.date(year, month, 1) for year in range(2018, 2024) for month in (1, 6, 12)]
    rows = [(i, "AA", day, day.year) for i, day in enumerate(days)] + [(99, "AA", dt.date(2022, 6, 1), 2022)]
    facts = store.publish("fact", spark.createDataFrame(rows, "record_id long, symbol string, trade_date date, year int"), ["year"])
    whole = stored_files(spark, store)
    facts, deleted = L.apply_retention(store, facts, dt.date(2025, 6, 1))
    assert deleted == 8 and facts.agg(F.min("trade_date")).first()[0] == dt.date(2020, 12, 1)
    assert {f for f in whole if int(f.split("year=")[1][:4]) > 2020} == whole & stored_files(spark, store)
    kept = stored_files(spark, store)
    facts, removed = L.remove_duplicates(store, facts)
    assert removed == 1 and sorted(r.record_id for r in facts.collect()) == list(range(8, 18))
    assert {f for f in kept if "year=2022" not in f} == kept & stored_files(spark, store)
    assert L.remove_duplicates(store, facts)[1] == 0 and L.apply_retention(store, facts, dt.date(2025, 6, 1))[1] == 0


def test_planner_knows_the_rows_of_analyzed_tables(spark, tmp_path, capsys):
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("it's one", "two")]
    for n, store in enumerate(stores):
        rows = spark.range(10 + n).selectExpr("id", "cast(id / 10 as decimal(12,4)) close", "cast(2020 + id % 3 as int) year")
        store.publish("fact", rows, ["year"])
        store.analyze("fact", ["year"])
    spark.conf.set("spark.sql.cbo.planStats.enabled", True)
    try:
        for n, store in enumerate(stores):
            facts = TableStore(spark, store.root).read("fact")
            facts.explain("cost")
            assert f"rowCount={10 + n}" in capsys.readouterr().out
            assert facts.columns == ["id", "close", "year"] and sorted(r.id for r in facts.collect()) == list(range(10 + n))
            assert facts.filter("year = 2021").count() == len(range(1, 10 + n, 3))
    finally:
        spark.conf.unset("spark.sql.cbo.planStats.enabled")
    # A later version, whole or in part, is read as it is.
    store = stores[0]
    assert store.replace_partitions("fact", store.read("fact").limit(0), "year", [2020]).count() == 6
    store.publish("fact", store.read("fact").limit(2), ["year"])
    assert store.remove_superseded()["fact"][0] > 0 and store.read("fact").count() == 2
