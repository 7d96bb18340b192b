"""Type-2 company history: one-pass build, incremental merge, amendments and diffs."""

import datetime as dt

from pyspark.sql import functions as F

from stockyard.operators import prepare as P
from stockyard.operators import scd
from stockyard.session import cut_lineage
from tests.conftest import data
from tests.helpers import profile, profiles
from stockyard.plans.warehouse import Warehouse

F1, F2 = dt.date(2021, 5, 6), dt.date(2026, 5, 5)


def _history(spark, rows):
    return scd.build_history(P.clean_profiles(profiles(spark, rows)))


def test_industry_change_opens_version_two(spark):
    h = _history(spark, [profile(1, "AAA"), profile(2, "AAA", feed=F2, industry="Hardware")])
    rows = {r["version"]: r for r in h.collect()}
    assert rows[1]["effective_to"] == dt.date(2026, 5, 4) and not rows[1]["is_current"]
    assert rows[2]["effective_from"] == F2 and rows[2]["is_current"]
    assert rows[2]["effective_to"] == dt.date(9999, 12, 31) and rows[2]["industry"] == "Hardware"


def test_untracked_change_and_null_equal_null_keep_one_version(spark):
    h = _history(spark, [
        profile(1, "AAA", industry=None),
        profile(2, "AAA", feed=F2, industry=None, website="https://new.example", exchange="NYQ"),
    ])
    rows = h.collect()
    assert len(rows) == 1
    assert rows[0]["website"] == "https://co.example" and rows[0]["exchange"] == "NMS"


def test_symbol_first_seen_later_starts_on_the_first_day(spark):
    h = _history(spark, [profile(1, "AAA"), profile(2, "BBB", feed=F2)])
    b = [r for r in h.collect() if r["symbol"] == "BBB"][0]
    assert b["effective_from"] == F1 and b["version"] == 1


def test_repeated_symbol_in_one_feed_keeps_highest_profile_id(spark):
    h = _history(spark, [profile(1, "AAA", company_name="Old"), profile(2, "AAA", company_name="New")])
    assert [r["company_name"] for r in h.collect()] == ["New"]


def test_incremental_merges_equal_the_one_pass_build(spark):
    clean = Warehouse(spark, data("sf0.01")).clean_profiles.cache()
    feeds = sorted(r["feed_date"] for r in clean.select("feed_date").distinct().collect())
    latest = scd.latest_rows_per_feed(clean)
    history = scd.empty_history(spark)
    for feed in feeds:
        history = cut_lineage(scd.scd2_merge(history, latest.filter(F.col("feed_date") == F.lit(feed)), feed))
    bulk = scd.build_history(clean)
    assert sorted(history.collect()) == sorted(bulk.collect())
    # Applying the last feed again changes nothing.
    again = scd.scd2_merge(history, latest.filter(F.col("feed_date") == F.lit(feeds[-1])), feeds[-1])
    assert sorted(again.collect()) == sorted(history.collect())


def test_versions_never_overlap(spark):
    h = Warehouse(spark, data("sf0.01")).history
    rows = sorted(h.collect(), key=lambda r: (r["symbol"], r["version"]))
    for a, b in zip(rows, rows[1:]):
        if a["symbol"] == b["symbol"]:
            assert a["effective_to"] < b["effective_from"]
            assert b["version"] == a["version"] + 1


def test_amendments_chain_and_skip(spark):
    h = _history(spark, [profile(1, "AAA")])
    amend = spark.createDataFrame(
        [
            (1, "AAA", dt.date(2022, 1, 10), " Renamed ", None, None, None),
            (2, "AAA", dt.date(2022, 3, 1), None, "Energy", None, 250e9),
            (3, "ZZZ", dt.date(2022, 3, 1), "Nobody", None, None, None),
            (4, "AAA", dt.date(2020, 1, 1), "Too early", None, None, None),
        ],
        "amendment_id long, symbol string, effective_date date, company_name string, sector string, "
        "industry string, market_cap double",
    )
    out, skipped = scd.apply_amendments(h, amend)
    rows = {r["version"]: r for r in out.collect()}
    assert rows[1]["effective_to"] == dt.date(2022, 1, 9) and not rows[1]["is_current"]
    assert rows[2]["company_name"] == "Renamed" and rows[2]["effective_to"] == dt.date(2022, 2, 28)
    assert rows[3]["company_name"] == "Renamed" and rows[3]["sector"] == "Energy"
    assert rows[3]["market_cap_tier"] == "Mega-cap" and rows[3]["is_current"]
    assert {r["amendment_id"] for r in skipped.collect()} == {3, 4}


def test_change_diff_lists_changed_columns_in_order(spark):
    clean = P.clean_profiles(profiles(spark, [profile(1, "AAA"), profile(2, "BBB")]))
    h = scd.build_history(clean)
    feed = scd.latest_rows_per_feed(P.clean_profiles(profiles(spark, [
        profile(3, "AAA", feed=F2, sector="Energy", company_name="X"),
        profile(4, "BBB", feed=F2),
        profile(5, "CCC", feed=F2),
    ])))
    out = {r["symbol"]: (r["status"], r["changed_columns"]) for r in scd.scd2_classify(h, feed).collect()}
    assert out == {"AAA": ("changed", ["company_name", "sector"]), "BBB": ("unchanged", []), "CCC": ("new", [])}
