"""What jobs leave in the warehouse beside the rows that they return."""

from pyspark.sql import functions as F

from stockyard import jobs
from stockyard.sources.tables import TableStore, data_files
from tests.conftest import data

SMALL = "sf0.001"


def test_counts_of_skipped_rows_are_stored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    kept = jobs.project_vendor_profiles(spark, data(SMALL), str(tmp_path)).count()
    report = store.read("vendor_payload_report").first()
    assert report.payloads - report.skipped == kept > 0
    jobs.apply_profile_amendments(spark, data(SMALL), str(tmp_path))
    known = {r.symbol for r in store.read("amended_company").collect()}
    skipped = store.read("skipped_amendments").collect()
    assert skipped and all((r.symbol in known) == (r.reason != "unknown_symbol") for r in skipped)


def test_a_dry_run_stores_its_count_and_leaves_the_facts(spark, tmp_path):
    warehouse = str(tmp_path)
    facts = jobs.load_price_facts(spark, data(SMALL), warehouse).count()
    before = TableStore(spark, warehouse).locations("fact")
    kept = jobs.remove_duplicate_facts(spark, data(SMALL), True, warehouse).count()
    store = TableStore(spark, warehouse)
    assert store.read("dedup_report").first()[0] == facts - kept > 0
    assert store.locations("fact") == before


def test_reclaiming_twice_writes_nothing(spark, tmp_path):
    def size():
        return data_files(spark, f"{tmp_path}/fact").agg(F.sum("length")).first()[0]

    jobs.reclaim_storage(spark, data(SMALL), warehouse_dir=str(tmp_path))
    after = size()
    assert all(r.files_removed == 0 for r in jobs.reclaim_storage(spark, data(SMALL), warehouse_dir=str(tmp_path)).collect())
    assert size() == after


def test_reports_count_streamed_facts_once(spark, tmp_path):
    """Prices arrive in two files with a restart between them; another start finds nothing new."""
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    jobs.load_dimensions(spark, data(SMALL), warehouse)
    feed = spark.read.parquet(f"{data(SMALL)}/price_feed.parquet")
    for half in (0, 1, None):
        if half is not None:
            feed.filter(F.col("record_id") % 2 == half).coalesce(1).write.mode("append").parquet(landing)
        jobs.price_feed_stream_ingest(spark, data(SMALL), landing, warehouse)
    stored = jobs.sector_performance(spark, data(SMALL), warehouse_dir=warehouse).collect()
    assert stored == jobs.sector_performance(spark, data(SMALL)).collect()
    facts = TableStore(spark, warehouse).read("fact")
    assert facts.select("price_key").distinct().count() == facts.count()
    compact = jobs.optimize_fact_table(spark, data(SMALL), warehouse)
    assert compact.count() == facts.count() and len(TableStore(spark, warehouse).locations("fact")) == 1


def test_summaries_fill_a_new_warehouse(spark, tmp_path):
    found = jobs.mv_market_cap_tier_quarterly(spark, data(SMALL), str(tmp_path)).count()
    assert found == TableStore(spark, str(tmp_path)).read("mv_market_cap_tier_quarterly").count() > 0


def test_backlog_of_many_files_is_drained_in_few_batches(spark, tmp_path):
    landing, feed = str(tmp_path / "landing"), spark.read.parquet(f"{data(SMALL)}/price_feed.parquet")
    feed.repartition(20).write.parquet(landing)
    report = jobs.price_feed_stream_ingest_report(spark, data(SMALL), landing, str(tmp_path / "warehouse")).collect()
    assert 1 < len(report) <= 8
    assert sum(r.input_rows for r in report) == feed.count()
    assert sum(r.replayed_rows for r in report) == feed.count() - feed.select("record_id").distinct().count()


def test_micro_batches_write_facts_and_rejects_in_one_pass(spark, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    spark.read.parquet(f"{data(SMALL)}/price_feed.parquet").repartition(3).write.parquet(landing)
    facts = jobs.price_feed_stream_ingest(spark, data(SMALL), landing, warehouse)
    store = TableStore(spark, warehouse)
    writes = [{path.rsplit("/", 1)[0] for path in store.locations(name)} for name in ("fact", "rejected_prices")]
    assert writes[0] == writes[1] and len(writes[0]) == 3
    assert facts.count() == jobs.load_price_facts(spark, data(SMALL)).count()
    rejected = jobs.rejected_prices(spark, data(SMALL))
    streamed = store.read("rejected_prices").select(rejected.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, rejected.collect()))
