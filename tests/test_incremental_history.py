"""Profile feeds merged one by one, in parts, late and repeated, against the history built at once."""

import pytest
from pyspark.sql import functions as F

from stockyard import jobs
from stockyard.operators import scd
from stockyard.sources.tables import TableStore
from stockyard.streaming.history import arrival_report, late_rows
from tests.conftest import data


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.read.parquet(f"{data('sf0.01')}/company_profiles.parquet").cache()


@pytest.fixture(scope="module")
def built(spark):
    return sorted(jobs.company_history(spark, data("sf0.01")).collect())


def feeds_of(profiles):
    return [r[0] for r in profiles.select("feed_date").distinct().orderBy("feed_date").collect()]


@pytest.mark.parametrize("late", [False, True])
def test_feeds_landed_in_separate_folders_build_one_history(spark, profiles, built, tmp_path, late):
    """Each folder holds one feed only; with ``late`` the oldest but one comes last."""
    feeds, warehouse, keys = feeds_of(profiles), str(tmp_path / "warehouse"), {}
    if late:
        feeds.append(feeds.pop(1))
    for n, feed in enumerate(feeds):
        profiles.filter(F.col("feed_date") == F.lit(feed)).write.parquet(str(tmp_path / str(n) / "company_profiles.parquet"))
        jobs.load_dimensions(spark, str(tmp_path / str(n)), warehouse)
        stored = {(r.symbol, r.version): r.stock_key for r in TableStore(spark, warehouse).read("company").collect()}
        assert keys.items() <= stored.items() and len(set(stored.values())) == len(stored)
        keys = stored
    company = TableStore(spark, warehouse).read("company")
    assert sorted(company.select(*scd.HISTORY_COLUMNS).collect()) == built
    assert sorted(jobs.company_history(spark, str(tmp_path / "0"), warehouse).collect()) == built
    assert {(r.symbol, r.version): r.stock_key for r in TableStore(spark, warehouse).read("company").collect()} == keys


def test_incremental_load_accounts_for_every_row(spark, profiles, built, tmp_path):
    report = jobs.incremental_dimension_load(spark, data("sf0.01"), str(tmp_path)).collect()
    assert [(r.feed_date, r.table_name) for r in report] == [(f, t) for f in feeds_of(profiles) for t in ("sector", "exchange", "country", "company")]
    companies = [r for r in report if r.table_name == "company"]
    assert sum(r.rows_added for r in companies) == companies[-1].row_count == len(built)
    assert sum(r.rows_closed for r in companies) == sum(not r.is_current for r in built)
    store = TableStore(spark, str(tmp_path))
    for name, job in (("sector", jobs.sector_dimension), ("exchange", jobs.exchange_dimension), ("country", jobs.country_dimension)):
        column = {"sector": "sector_name"}.get(name, f"{name}_code")
        assert {r[0] for r in store.read(name).select(column).collect()} == {r[column] for r in job(spark, data("sf0.01")).collect()}


def test_new_sectors_get_keys_above_the_stored_ones(spark, profiles, tmp_path):
    some = profiles.filter("profile_id % 40 = 1")
    some.write.parquet(str(tmp_path / "few" / "company_profiles.parquet"))
    warehouse = str(tmp_path / "warehouse")
    jobs.sector_dimension(spark, str(tmp_path / "few"), warehouse)
    before = {r.sector_name: r.sector_key for r in TableStore(spark, warehouse).read("sector").collect()}
    jobs.sector_dimension(spark, data("sf0.01"), warehouse)
    after = {r.sector_name: r.sector_key for r in TableStore(spark, warehouse).read("sector").collect()}
    assert before.items() <= after.items() and len(after) > len(before)
    assert min(k for s, k in after.items() if s not in before) > max(before.values())


def test_stream_of_shuffled_rows_builds_the_same_history(spark, profiles, built, tmp_path):
    """Rows of all feeds mixed over files, some delivered twice, with a restart in between."""
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    part = F.pmod(F.xxhash64("profile_id"), F.lit(4))
    for n in range(4):
        profiles.filter((part == n) | ((part == n - 1) & (F.col("profile_id") % 5 == 0))).coalesce(1).write.mode("append").parquet(landing)
        if n in (1, 3):
            found = jobs.company_history_stream(spark, data("sf0.01"), landing, warehouse)
    assert sorted(found.collect()) == sorted(r[:9] for r in built)
    report = arrival_report(spark, f"{warehouse}/history_stream").groupBy().sum().first()
    again = profiles.filter((part < 3) & (F.col("profile_id") % 5 == 0) & (F.trim("symbol") != "")).count()
    assert report["sum(repeated_rows)"] == again
    late = late_rows(spark, f"{warehouse}/history_stream")
    first = profiles.filter((part == 0) & (F.trim("symbol") != "")).count()
    assert late.count() == report["sum(late_rows)"] == report["sum(new_rows)"] - first
