"""Staging and profile cleaning on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import prepare as P
from stockyard.plans.warehouse import Warehouse
from stockyard.sources.raw import quote_grid_tickers
from stockyard.sources.tables import TableStore
from tests.conftest import data

NAN = float("nan")


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_FEED)


def _bar(rid, sym, o, h, lo, c, v, day=dt.datetime(2024, 1, 2), adj=None):
    return (rid, sym, day, o, h, lo, c, adj if adj is not None else c, v, day)


def test_daily_measures_are_intraday(spark):
    out = P.stage_prices(_feed(spark, [_bar(1, "AAA", 100.0, 112.0, 99.0, 110.0, 5.0)])).collect()[0]
    assert out["price_change"] == Decimal("10.0000")
    assert out["daily_return_pct"] == Decimal("10.0000")
    assert out["high_low_spread"] == Decimal("13.0000")


def test_zero_open_gives_null_return_and_nan_is_null(spark):
    rows = [
        _bar(1, "AAA", 0.0, 1.0, 0.5, 1.0, 5.0),
        _bar(2, "AAA", NAN, 1.0, 0.5, 1.0, NAN),
    ]
    out = {r["record_id"]: r for r in P.stage_prices(_feed(spark, rows)).collect()}
    assert out[1]["daily_return_pct"] is None
    assert out[2]["open"] is None and out[2]["volume"] is None and out[2]["price_change"] is None


def test_missing_close_drops_row_and_symbol_is_trimmed_not_folded(spark):
    rows = [
        _bar(1, " \tabc\t ", 1.0, 1.0, 1.0, 1.0, 1.0),
        _bar(2, "AAA", 1.0, 1.0, 1.0, None, 1.0),
        _bar(3, "AAA", 1.0, 1.0, 1.0, NAN, 1.0),
    ]
    out = P.stage_prices(_feed(spark, rows)).collect()
    assert [r["symbol"] for r in out] == ["abc"]


def test_volume_truncates_toward_zero_and_negatives_stay(spark):
    rows = [_bar(1, "A", 1.0, 1.0, 1.0, 1.0, 12.9), _bar(2, "A", 1.0, 1.0, 1.0, 1.0, -3.7)]
    out = {r["record_id"]: r["volume"] for r in P.stage_prices(_feed(spark, rows)).collect()}
    assert out == {1: 12, 2: -3}


def test_bar_time_of_day_is_dropped(spark):
    rows = [_bar(1, "A", 1.0, 1.0, 1.0, 1.0, 1.0, day=dt.datetime(2024, 3, 8, 5, 0))]
    assert P.stage_prices(_feed(spark, rows)).collect()[0]["trade_date"] == dt.date(2024, 3, 8)


def test_huge_return_is_null(spark):
    rows = [_bar(1, "A", 0.0001, 5.0, 0.0001, 5.0, 1.0)]
    assert P.stage_prices(_feed(spark, rows)).collect()[0]["daily_return_pct"] is None


def _profile(pid, sym, **kw):
    base = dict(
        profile_id=pid, feed_date=dt.date(2021, 5, 6), symbol=sym, company_name="Co", exchange="NMS",
        currency="USD", country="United States", sector="Technology", industry="Software", market_cap=5e9,
        ipo_date=None, website="https://co.example", employees=10.0, description="d",
    )
    base.update(kw)
    return tuple(base[f.name] for f in schemas.COMPANY_PROFILES.fields)


def test_profile_defaults_and_numbers(spark):
    rows = [_profile(1, "ABC", company_name="  ", country="\t", market_cap=0.0, employees=12.9, currency=None,
                     website=" ", industry=None)]
    out = P.clean_profiles(spark.createDataFrame(rows, schemas.COMPANY_PROFILES)).collect()[0]
    assert out["company_name"] == "ABC"
    assert out["country"] == "USA" and out["country_code"] == "USA"
    assert out["currency"] == "USD"
    assert out["market_cap"] is None and out["market_cap_tier"] == "Unknown"
    assert out["employees"] == 12
    assert out["website"] is None and out["industry"] is None


def test_blank_symbol_rows_are_dropped(spark):
    rows = [_profile(1, " \t "), _profile(2, None), _profile(3, " X ")]
    out = P.clean_profiles(spark.createDataFrame(rows, schemas.COMPANY_PROFILES)).collect()
    assert [r["symbol"] for r in out] == ["X"]


def test_cap_tiers_at_their_bounds(spark):
    caps = {1: 200e9, 2: 200e9 - 1, 3: 300e6, 4: 300e6 - 1, 5: -1.0, 6: None, 7: NAN}
    rows = [_profile(i, f"S{i}", market_cap=c) for i, c in caps.items()]
    out = {r["profile_id"]: r["market_cap_tier"]
           for r in P.clean_profiles(spark.createDataFrame(rows, schemas.COMPANY_PROFILES)).collect()}
    assert out == {1: "Mega-cap", 2: "Large-cap", 3: "Small-cap", 4: "Micro-cap", 5: "Micro-cap",
                   6: "Unknown", 7: "Unknown"}


def test_country_codes(spark):
    names = {1: "US", 2: "UK", 3: "Switzerland", 4: " Japan ", 5: "united states"}
    rows = [_profile(i, f"S{i}", country=c) for i, c in names.items()]
    out = {r["profile_id"]: r["country_code"]
           for r in P.clean_profiles(spark.createDataFrame(rows, schemas.COMPANY_PROFILES)).collect()}
    assert out == {1: "USA", 2: "GBR", 3: "Switzerlan", 4: "JPN", 5: "united sta"}


def test_vendor_payloads(spark):
    # Made-up vendor payloads for the test, including a truncated one.
    rows = [
        (1, "AAA", dt.datetime(2024, 1, 1), '{"longName": "Alpha", "marketCap": 12.5, "longBusinessSummary": "'
         + "x" * 400 + '"}'),
        (2, "BBB", dt.datetime(2024, 1, 1), "{}"),
        (3, "CCC", dt.datetime(2024, 1, 1), '{"longName": "Tru'),
        (4, "DDD", dt.datetime(2024, 1, 1), '{"currency": null, "country": "Caf\\u00e9"}'),
    ]
    vendor = spark.createDataFrame(rows, schemas.VENDOR_PROFILES)
    out = {r["fetch_id"]: r for r in P.project_vendor_profiles(vendor).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1]["company_name"] == "Alpha" and out[1]["market_cap"] == 12.5
    assert len(out[1]["description"]) == 300
    assert out[2]["currency"] == "USD" and out[2]["company_name"] == "" and out[2]["market_cap"] is None
    assert out[4]["country"] == "Café" and out[4]["currency"] == "USD"
    assert P.vendor_payload_skips(vendor).collect()[0]["skipped"] == 1


def test_quote_grid_tickers_ignore_incomplete_groups():
    cols = ["date", "ab_open", "ab_high", "ab_low", "ab_close", "ab_adj_close", "ab_volume", "cd_open"]
    assert quote_grid_tickers(cols) == ["ab"]


def test_unpivot_drops_missing_closes(spark):
    grid = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, NAN, NAN, NAN, NAN, NAN, NAN)],
        schemas.quote_grid_schema(["ab", "cd"]),
    )
    out = P.unpivot_quote_grid(grid, ["ab", "cd"]).collect()
    assert [(r["symbol"], r["close"]) for r in out] == [("AB", 1.5)]


def test_landed_rows_stay_where_they_are_on_their_way_into_the_facts(spark, tmp_path):
    """Neither the landing key nor the write moves the feed, whatever the planner thinks of its size."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Warehouse(spark, data("sf0.001"), with_keys=True).staged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    rows = spark.range(0, 1000, numPartitions=4).selectExpr("id % 2 as year", "'t' as table_name", "spark_partition_id() as part")
    store = TableStore(spark, str(tmp_path))
    written = store.read_version(store.write_together(rows, {"t": ["year", "part"]}, ["year"])["t"])
    assert written.groupBy(F.input_file_name()).agg(F.count_distinct("part").alias("n")).filter("n > 1").count() == 0


def test_landing_keys_are_unique_and_stable_over_many_files(spark, tmp_path):
    from stockyard.sources.raw import with_landing_key

    feed = spark.read.parquet(f"{__import__('tests.conftest', fromlist=['data']).data('odd')}/price_feed.parquet")
    landed = str(tmp_path / "price_feed.parquet")
    feed.repartition(3).write.parquet(landed)
    first = with_landing_key(spark.read.schema(schemas.PRICE_FEED).parquet(landed))
    second = with_landing_key(spark.read.schema(schemas.PRICE_FEED).parquet(landed))
    keys = first.select("landing_key", "record_id", "received_at")
    assert keys.select("landing_key").distinct().count() == feed.count()
    assert sorted(keys.collect()) == sorted(second.select("landing_key", "record_id", "received_at").collect())
    assert sorted(r[0] for r in keys.select("landing_key").collect()) == list(range(feed.count()))


def test_landing_keys_with_awkward_file_names(spark, tmp_path):
    from stockyard.sources.raw import with_landing_key

    rows = [_bar(i, "A", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(4)]
    base = tmp_path / "landed feed #1"
    spark.createDataFrame(rows[:2], schemas.PRICE_FEED).coalesce(1).write.parquet(str(base / "a b"))
    spark.createDataFrame(rows[2:], schemas.PRICE_FEED).coalesce(1).write.parquet(str(base / "c%d+e"))
    scan = spark.read.schema(schemas.PRICE_FEED).option("recursiveFileLookup", "true").parquet(str(base))
    keys = [r["landing_key"] for r in with_landing_key(scan).collect()]
    assert None not in keys and len(set(keys)) == 4


def test_vendor_projection_matches_a_plain_json_parse(spark):
    import json

    from stockyard import jobs
    from tests.conftest import data

    for scale in ("sf0.01", "odd"):
        root = data(scale)
        got = {r["fetch_id"]: r.asDict() for r in jobs.project_vendor_profiles(spark, root).collect()}
        want = {}
        for r in spark.read.parquet(root + "/vendor_profiles.parquet").collect():
            try:
                obj = json.loads(r["payload"])
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue

            def text(k):
                v = obj.get(k)
                return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

            def num(k):
                v = obj.get(k)
                return None if v is None else float(v)

            want[r["fetch_id"]] = dict(
                fetch_id=r["fetch_id"], symbol=r["symbol"], company_name=text("longName"), exchange=text("exchange"),
                currency=obj.get("currency") if obj.get("currency") is not None else "USD", country=text("country"),
                sector=text("sector"), industry=text("industry"), market_cap=num("marketCap"),
                ipo_date=text("ipoExpectedDate"), website=text("website"), employees=num("fullTimeEmployees"),
                description=text("longBusinessSummary")[:300],
            )
        assert got == want


def test_unparseable_years_fall_back_to_defaults():
    from stockyard.operators.dashboard import _parse_year

    assert _parse_year(" 2021 ") == 2021 and _parse_year("2_021") is None and _parse_year("x") is None


def test_delivery_lateness(spark):
    rows = [
        _bar(1, "A", 1.0, 1.0, 1.0, 1.0, 1.0, day=dt.datetime(2024, 3, 4)),
        (2, "A", dt.datetime(2024, 3, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 3, 5, 22, 0)),
        (3, "A", dt.datetime(2024, 3, 6), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 3, 20, 9, 0)),
    ]
    out = P.delivery_lateness(_feed(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["deliveries"], r["late_deliveries"], r["max_delay_days"]) == (3, 1, 14)
    assert r["late_pct"] == 33.3 and r["avg_delay_days"] == 4.67
