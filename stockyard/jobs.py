"""Jobs: each takes a session and the folder of landed inputs and returns a DataFrame.

These are what a scheduler or notebook calls. A job builds the warehouse's plans over
the landed tables (price_feed, company_profiles, vendor_profiles, profile_amendments,
load_runs, quote_grid); jobs that store tables write them to a new warehouse folder
under the session's warehouse directory unless ``warehouse_dir`` is given. Reports,
dashboard datasets and checks read the tables stored in ``warehouse_dir`` if it is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import dashboard as B
from stockyard.operators import dimensions as D
from stockyard.operators import facts as FX
from stockyard.operators import maintenance as MT
from stockyard.operators import prepare as P
from stockyard.operators import quality as Q
from stockyard.operators import reports as R
from stockyard.operators import scd
from stockyard.operators import summaries as S
from stockyard.plans import load as L
from stockyard.plans import maintenance as M
from stockyard.plans.warehouse import AS_OF, PublishedWarehouse, Warehouse
from stockyard.session import fresh_run_root
from stockyard.sources.staging_files import read_csv, write_csv, write_json_records
from stockyard.sources.tables import TableStore
from stockyard.streaming.history import current_history, start_history_stream
from stockyard.streaming.prices import ingest_report, start_price_ingest


def _opened(spark: SparkSession, root: str, warehouse_dir: str | None) -> Warehouse:
    """The warehouse stored in ``warehouse_dir``, or, if none is named, one derived from the landed inputs."""
    return PublishedWarehouse(spark, warehouse_dir) if warehouse_dir else Warehouse(spark, root)


def _loaded(spark: SparkSession, root: str, warehouse_dir: str | None) -> TableStore:
    """The store of ``warehouse_dir`` or of a new warehouse, loaded from the landed inputs if it has no facts."""
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    if not store.exists("fact"):
        w = Warehouse(spark, root)
        L.load_dimensions(store, w)
        L.load_facts(store, w)
    if not store.exists("load_runs"):
        store.publish("load_runs", Warehouse(spark, root).landed.load_runs())
    return store


# ---------------------------------------------------------------- staging


def stage_price_feed(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Coerce the landed feed, derive daily measures and store the staged table sorted by symbol and day."""
    w = Warehouse(spark, root)
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    staged = store.publish("staged_prices", L.sorted_by_symbol_and_day(w.staged))
    return staged.select(*P.STAGED_PRICE_COLUMNS)


def stage_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned profile rows: trimmed text, defaults, numbers, tier and country code."""
    return Warehouse(spark, root).clean_profiles


def price_feed_profile(spark: SparkSession, root: str, target_rows: int = 100_000) -> DataFrame:
    return P.price_feed_profile(Warehouse(spark, root).staged, target_rows)


def late_delivery_profile(spark: SparkSession, root: str, late_after_days: int = 1) -> DataFrame:
    """Per bar month: deliveries, late deliveries and their share, and the delay in days."""
    return P.delivery_lateness(Warehouse(spark, root).landed.price_feed(), late_after_days)


def sector_company_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.sector_company_counts(Warehouse(spark, root).landed.company_profiles())


def unpivot_quote_grid(spark: SparkSession, root: str) -> DataFrame:
    from stockyard.sources.raw import quote_grid_tickers

    grid = Warehouse(spark, root).landed.quote_grid()
    return P.unpivot_quote_grid(grid, quote_grid_tickers(grid.columns))


def stage_watchlist_download(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Unpivot the vendor download, derive measures, write one headered CSV and read it back."""
    long = unpivot_quote_grid(spark, root)
    staged = P.derive_staged_measures(long)
    path = fresh_run_root(spark, warehouse_dir) + "/staged_prices_csv"
    write_csv(staged, path, sort_by=["symbol", "date"])
    return read_csv(spark, path, schemas.STAGED_PRICE_CSV)


def project_vendor_profiles(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Staged profile rows from vendor payloads; how many could not be parsed is stored as ``vendor_payload_report``."""
    vendor = Warehouse(spark, root).landed.vendor_profiles()
    TableStore(spark, fresh_run_root(spark, warehouse_dir)).publish("vendor_payload_report", P.vendor_payload_skips(vendor))
    return P.project_vendor_profiles(vendor)


def vendor_profile_history(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Company history from the vendor's raw payloads, each day's fetches being one feed.

    Failed fetches are stored as ``failed_fetches`` and change nothing.
    """
    profiles, failed = P.vendor_feeds(Warehouse(spark, root).landed.vendor_profiles())
    TableStore(spark, fresh_run_root(spark, warehouse_dir)).publish("failed_fetches", failed)
    history = scd.build_history(P.clean_profiles(profiles), keep=["profile_id"])
    return history.select(
        "symbol", "version", "effective_from", "effective_to", "is_current", *scd.TRACKED, F.col("profile_id").alias("fetch_id"))


def staged_profile_round_trip(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the profiles as one headered CSV in profile_id order and read them back."""
    profiles = Warehouse(spark, root).landed.company_profiles()
    path = fresh_run_root(spark, warehouse_dir) + "/staged_profiles_csv"
    write_csv(profiles, path, sort_by=["profile_id"])
    return read_csv(spark, path, schemas.COMPANY_PROFILES)


# ---------------------------------------------------------------- dimensions and history


def sector_dimension(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """All sectors; new ones are stored with keys above those of the sectors already there."""
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    before = store.read("sector") if store.exists("sector") else None
    sectors = D.sector_dimension(Warehouse(spark, root).clean_profiles, before.drop("sector_key") if before else None)
    stored = store.publish("sector", D.extend_surrogate_keys(sectors, before, ["sector_name"], "sector_key"))
    return stored.select("sector_name", "industry_group")


def exchange_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).exchanges.select("exchange_code", "exchange_name", "country", "timezone", "currency")


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).countries


def company_history(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """All company versions, after the landed feeds are merged into those of ``warehouse_dir``.

    Stored versions keep their keys. The history is published only once the whole merge is done.
    """
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    L.merge_profiles(store, Warehouse(spark, root).clean_profiles)
    return store.read("company").select(*scd.HISTORY_COLUMNS)


def load_dimensions(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the landed profile feeds into the stored dimensions as one unit and report row counts."""
    w = Warehouse(spark, root)
    return L.load_dimensions(TableStore(spark, fresh_run_root(spark, warehouse_dir)), w)


def incremental_dimension_load(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the dimensions from seeds, one profile feed at a time; what each load added and closed per table."""
    return L.load_feeds_one_by_one(TableStore(spark, fresh_run_root(spark, warehouse_dir)), Warehouse(spark, root))


def company_change_diff(spark: SparkSession, root: str) -> DataFrame:
    """Newest feed against the history of the earlier feeds: new, changed or unchanged."""
    w = Warehouse(spark, root)
    clean = w.clean_profiles
    # One value reaches the driver: the newest feed date.
    newest = clean.agg(F.max("feed_date")).collect()[0][0]
    earlier = clean.filter(F.col("feed_date") < F.lit(newest))
    latest = scd.latest_rows_per_feed(clean.filter(F.col("feed_date") == F.lit(newest)))
    history = scd.build_history(earlier)
    return scd.scd2_classify(history, latest).select("symbol", "status", "changed_columns")


def apply_profile_amendments(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """The history after all amendments, stored as ``amended_company`` beside the ``skipped_amendments`` and their reasons."""
    w, store = Warehouse(spark, root), TableStore(spark, fresh_run_root(spark, warehouse_dir))
    history, skipped = scd.apply_amendments(w.history, w.landed.profile_amendments())
    store.publish_all({"amended_company": history, "skipped_amendments": skipped})
    return store.read("amended_company").select(
        "symbol", "version", "effective_from", "effective_to", "is_current", "company_name", "sector", "industry",
        "market_cap", "market_cap_tier",
    )


def current_companies(
    spark: SparkSession, root: str, symbols: list[str] | None = None, current_only: bool = True
) -> DataFrame:
    w = Warehouse(spark, root)
    return scd.current_versions(w.history, symbols, current_only).select(
        "symbol", "version", "company_name", "sector", "industry", "market_cap_tier", "effective_from",
        "effective_to", "is_current",
    )


# ---------------------------------------------------------------- facts


def load_price_facts(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Resolve, validate and publish the fact table by year; returns the published facts."""
    w = Warehouse(spark, root)
    facts, _rejected = L.load_facts(TableStore(spark, fresh_run_root(spark, warehouse_dir)), w)
    return facts.select(*FX.FACT_COLUMNS)


def rejected_prices(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).rejected


def fact_load_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return FX.load_report(w.facts, w.rejected)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return FX.constraint_violations(w.history, w.keyed().facts)


# ---------------------------------------------------------------- reports


def total_return_leaders(spark: SparkSession, root: str, top: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.total_return_leaders(w.facts, w.history, top)


def sector_performance(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return R.sector_performance(_opened(spark, root, warehouse_dir).facts)


def monthly_sector_volume(
    spark: SparkSession, root: str, from_year: int = 2023, warehouse_dir: str | None = None
) -> DataFrame:
    return R.monthly_sector_volume(_opened(spark, root, warehouse_dir).facts, from_year)


def most_volatile_stocks(spark: SparkSession, root: str, top: int = 15, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.most_volatile_stocks(w.facts, w.history, top)


def sector_yoy(
    spark: SparkSession, root: str, first_year: int = 2022, last_year: int = 2026, warehouse_dir: str | None = None
) -> DataFrame:
    return R.sector_yoy(_opened(spark, root, warehouse_dir).facts, first_year, last_year)


def top_volume_days(spark: SparkSession, root: str, top: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.top_volume_days(w.facts, w.history, top)


def tier_risk_return(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.tier_risk_return(w.facts, w.cap_tiers)


def quarterly_summary(
    spark: SparkSession, root: str, from_year: int = 2024, warehouse_dir: str | None = None
) -> DataFrame:
    return R.quarterly_summary(_opened(spark, root, warehouse_dir).facts, from_year)


def moving_averages(
    spark: SparkSession, root: str, sector: str = "Technology", symbols: list[str] | None = None, from_year: int = 2024,
    warehouse_dir: str | None = None,
) -> DataFrame:
    return R.moving_averages(_opened(spark, root, warehouse_dir).keyed().facts, sector, symbols, from_year)


def country_exchange_mix(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.country_exchange_mix(w.facts, w.countries)


def sector_year_rollup(
    spark: SparkSession, root: str, first_year: int = 2022, last_year: int = 2026, warehouse_dir: str | None = None
) -> DataFrame:
    return R.sector_year_rollup(_opened(spark, root, warehouse_dir).facts, first_year, last_year)


def sector_year_region_cube(
    spark: SparkSession, root: str, first_year: int = 2023, last_year: int = 2026, warehouse_dir: str | None = None
) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.sector_year_region_cube(w.facts, w.countries, first_year, last_year)


def business_insights_report(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five findings: return leaders, sector performance, monthly volume, tier risk and YoY.

    One row per finding row: the question, its position in that finding's order, and the
    row as JSON.
    """
    w = _opened(spark, root, warehouse_dir)
    parts = {
        "total_return_leaders": (R.total_return_leaders(w.facts, w.history),
                                 [F.desc_nulls_last("total_return_pct"), F.col("symbol")]),
        "sector_performance": (R.sector_performance(w.facts),
                               [F.desc_nulls_last("avg_daily_return_pct"), F.col("sector")]),
        "monthly_sector_volume": (R.monthly_sector_volume(w.facts),
                                  [F.col("year"), F.col("month"), F.desc("total_volume_millions"), F.col("sector")]),
        "tier_risk_return": (R.tier_risk_return(w.facts, w.cap_tiers),
                             [F.desc_nulls_first("min_cap_billion"), F.col("market_cap_tier")]),
        "sector_yoy": (R.sector_yoy(w.facts), [F.col("sector"), F.col("year")]),
    }
    return _numbered_json(parts, "question")


def _numbered_json(parts: dict, label: str) -> DataFrame:
    from pyspark.sql import Window

    out = None
    for name, (df, order) in parts.items():
        w = Window.partitionBy(label).orderBy(*order)
        rows = df.withColumn(label, F.lit(name)).select(
            label, F.row_number().over(w).alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


#: The reports that ``stored_warehouse_reports`` runs.
ANALYTICAL_REPORTS = [
    total_return_leaders, sector_performance, monthly_sector_volume, most_volatile_stocks, sector_yoy, top_volume_days,
    tier_risk_return, quarterly_summary, moving_averages, country_exchange_mix, sector_year_rollup, sector_year_region_cube,
]


def stored_warehouse_reports(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run every analytical report over the stored warehouse and store each result as a table of its name."""
    store = _loaded(spark, root, warehouse_dir)
    results = {report.__name__: report(spark, root, warehouse_dir=store.root) for report in ANALYTICAL_REPORTS}
    store.publish_all(results)
    return spark.createDataFrame(list(store.row_counts(list(results)).items()), "report string, row_count long")


# ---------------------------------------------------------------- stored summaries


def _filled(spark: SparkSession, root: str, warehouse_dir: str | None) -> Warehouse:
    """As ``_opened``, but a stored warehouse without facts is loaded first."""
    if warehouse_dir:
        _loaded(spark, root, warehouse_dir)
    return _opened(spark, root, warehouse_dir)


def _stored(spark, name: str, df: DataFrame, parts, warehouse_dir) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    return store.publish(name, df, partition_by=parts).select(*df.columns)


def mv_sector_performance_daily(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _filled(spark, root, warehouse_dir)
    return _stored(spark, "mv_sector_performance_daily", S.sector_performance_daily(w.facts), ["year"], warehouse_dir)


def mv_stock_monthly_summary(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _filled(spark, root, warehouse_dir)
    return _stored(spark, "mv_stock_monthly_summary", S.stock_monthly_summary(w.facts, w.history), ["year"],
                   warehouse_dir)


def mv_market_cap_tier_quarterly(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _filled(spark, root, warehouse_dir)
    return _stored(spark, "mv_market_cap_tier_quarterly", S.market_cap_tier_quarterly(w.facts, w.cap_tiers), None,
                   warehouse_dir)


def refresh_summaries(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    return L.refresh_summaries(store, w.facts, w.history, w.cap_tiers)


# ---------------------------------------------------------------- dashboard


def dashboard_kpis(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return B.kpis(w.facts, w.history, as_of)


def dashboard_price_trend(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    return B.price_trend(_opened(spark, root, warehouse_dir).facts, as_of)


def dashboard_top_stocks(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.top_stocks(_opened(spark, root, warehouse_dir).facts)


def dashboard_sector_risk_return(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.sector_risk_return(_opened(spark, root, warehouse_dir).facts)


def dashboard_top_volume_stocks(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.top_volume_stocks(_opened(spark, root, warehouse_dir).facts)


def dashboard_price_trend_filtered(
    spark: SparkSession, root: str, start_year: str | None = "2021", end_year: str | None = "2026",
    sector: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    return B.price_trend_filtered(_opened(spark, root, warehouse_dir).facts, start_year, end_year, sector)


def dashboard_exchange_breakdown(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return B.exchange_breakdown(w.facts, w.exchanges)


def dashboard_cap_tier_breakdown(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.cap_tier_breakdown(_opened(spark, root, warehouse_dir).facts)


def dashboard_sector_list(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.sector_list(_opened(spark, root, warehouse_dir).sectors)


def dashboard_quality_summary(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.quality_summary(_opened(spark, root, warehouse_dir).facts)


def run_log_summary(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return B.run_log_summary(_opened(spark, root, warehouse_dir).runs)


def insight_top_stocks(
    spark: SparkSession, root: str, start_year=None, end_year=None, sector=None, warehouse_dir: str | None = None
) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return B.insight_top_stocks(w.facts, w.history, start_year, end_year, sector)


def insight_sector_ranking(
    spark: SparkSession, root: str, start_year=None, end_year=None, sector=None, warehouse_dir: str | None = None
) -> DataFrame:
    return B.insight_sector_ranking(_opened(spark, root, warehouse_dir).facts, start_year, end_year, sector)


def insight_tier_sharpe(
    spark: SparkSession, root: str, start_year=None, end_year=None, sector=None, warehouse_dir: str | None = None
) -> DataFrame:
    return B.insight_tier_sharpe(_opened(spark, root, warehouse_dir).facts, start_year, end_year, sector)


def insight_year_trend(
    spark: SparkSession, root: str, start_year=None, end_year=None, sector=None, warehouse_dir: str | None = None
) -> DataFrame:
    return B.insight_year_trend(_opened(spark, root, warehouse_dir).facts, start_year, end_year, sector)


def dashboard_insights_request(
    spark: SparkSession, root: str, start_year=None, end_year=None, sector=None, warehouse_dir: str | None = None
) -> DataFrame:
    """One insights request: the four panels under the same filters, one row per panel row."""
    w = _opened(spark, root, warehouse_dir)
    f = w.facts
    parts = {
        "top_stocks": (B.insight_top_stocks(f, w.history, start_year, end_year, sector),
                       [F.desc_nulls_last("total_return"), F.col("symbol")]),
        "sector_ranking": (B.insight_sector_ranking(f, start_year, end_year, sector),
                           [F.desc_nulls_last("avg_return"), F.col("sector")]),
        "tier_sharpe": (B.insight_tier_sharpe(f, start_year, end_year, sector),
                        [F.desc_nulls_last("sharpe_proxy"), F.col("market_cap_tier")]),
        "year_trend": (B.insight_year_trend(f, start_year, end_year, sector), [F.col("year"), F.col("sector")]),
    }
    return _numbered_json(parts, "panel")


def export_dashboard_charts(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Chart series as label and value arrays, written as JSON objects."""
    series = B.chart_series(_filled(spark, root, warehouse_dir).facts, as_of)
    path = fresh_run_root(spark, warehouse_dir) + "/dashboard_charts"
    write_json_records(series, path)
    return spark.read.schema("chart string, labels array<string>, data array<double>").json(path)


def dashboard_refresh(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute every dashboard dataset and publish them together as JSON; one row per dataset.

    The facts and dimensions are loaded once into the warehouse folder, and every
    dataset is computed from the published tables rather than from the landed inputs.
    """
    from stockyard.plans.publish import publish_dashboard

    store = _loaded(spark, root, warehouse_dir)
    return publish_dashboard(
        PublishedWarehouse(spark, store.root, as_of), store.read("load_runs"), f"{store.root}/dashboard")


# ---------------------------------------------------------------- checks


def _warehouse_and_facts(spark, root, warehouse_dir):
    w = _opened(spark, root, warehouse_dir)
    return w, w.facts


def check_row_counts(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w, f = _warehouse_and_facts(spark, root, warehouse_dir)
    return Q.check_row_counts({
        "calendar": w.calendar, "sector": w.sectors, "exchange": w.exchanges, "country": w.countries,
        "cap_tier": w.cap_tiers, "company": w.history, "fact": f,
    })


def check_fact_volume(
    spark: SparkSession, root: str, min_rows: int = 100_000, warehouse_dir: str | None = None
) -> DataFrame:
    return Q.check_fact_volume(_warehouse_and_facts(spark, root, warehouse_dir)[1], min_rows)


def check_orphans(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w, f = _warehouse_and_facts(spark, root, warehouse_dir)
    return Q.check_orphans(f, w.calendar, w.history, w.sectors, w.countries)


def check_duplicates(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return Q.check_duplicates(_warehouse_and_facts(spark, root, warehouse_dir)[1])


def check_nulls(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return Q.check_nulls(_warehouse_and_facts(spark, root, warehouse_dir)[1])


def check_price_rules(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return Q.check_price_rules(_warehouse_and_facts(spark, root, warehouse_dir)[1])


def check_date_coverage(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    return Q.check_date_coverage(_warehouse_and_facts(spark, root, warehouse_dir)[1], as_of)


def check_scd2(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return Q.check_scd2(_opened(spark, root, warehouse_dir).history)


def check_symbol_coverage(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w, f = _warehouse_and_facts(spark, root, warehouse_dir)
    return Q.check_symbol_coverage(f, w.history)


def check_dimension_completeness(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return Q.check_dimension_completeness(w.history, w.exchanges, w.cap_tiers)


def verify_warehouse(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return L.run_checks(w, w.facts, as_of)


# ---------------------------------------------------------------- maintenance


def find_duplicate_facts(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return MT.find_duplicates(_opened(spark, root, warehouse_dir).facts)


DEDUP_COLUMNS = ["price_key", "record_id", "symbol", "trade_date", "open", "high", "low", "close", "volume",
                 "daily_return_pct"]


def _stored_facts(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """The stored facts, loaded from the landed inputs first if there are none."""
    return store.read("fact") if store.exists("fact") else L.load_facts(store, Warehouse(spark, root))[0]


def remove_duplicate_facts(
    spark: SparkSession, root: str, dry_run: bool = True, warehouse_dir: str | None = None
) -> DataFrame:
    """Facts left after keeping the earliest delivered row per stock-day; rewrites only when not a dry run.

    The number of other rows is stored as ``dedup_report`` either way.
    """
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    if dry_run and not store.exists("fact"):
        facts = Warehouse(spark, root).keyed().facts
    else:
        facts = _stored_facts(spark, root, store)
    return L.remove_duplicates(store, facts, dry_run)[0].select(*DEDUP_COLUMNS)


def remove_duplicate_facts_report(
    spark: SparkSession, root: str, dry_run: bool = True, warehouse_dir: str | None = None
) -> DataFrame:
    """Facts that a dedup run read, kept and removed; the kept rows are stored as ``fact_deduplicated``.

    A warehouse that already holds facts is deduplicated as it is. Its fact table is
    rewritten only when this is not a dry run.
    """
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    facts = store.read("fact") if store.exists("fact") else Warehouse(spark, root).keyed().facts
    kept = store.publish("fact_deduplicated", MT.keep_earliest(facts), partition_by=["year"])
    read, left = facts.count(), kept.count()
    if not dry_run:
        store.publish("fact", kept, partition_by=["year"])
    return spark.createDataFrame([(read, left, read - left)], "input_rows long, kept_rows long, removed_rows long")


def storage_growth(spark: SparkSession, root: str) -> DataFrame:
    landed = Warehouse(spark, root).landed
    return MT.storage_growth(landed.table_sizes(), landed.load_runs())


def drawdown_recovery(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return R.drawdown_recovery(MT.keep_earliest(_opened(spark, root, warehouse_dir).facts))


def point_in_time_facts(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    w = _opened(spark, root, warehouse_dir)
    return R.point_in_time_facts(w.facts, w.history)


def retention_preview(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, retain_years: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    return MT.retention_preview(_opened(spark, root, warehouse_dir).facts, as_of, retain_years)


def apply_retention(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, retain_years: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored facts without expired rows; returns the kept facts."""
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    kept, _deleted = L.apply_retention(store, _stored_facts(spark, root, store), as_of, retain_years)
    return kept.select("price_key", "symbol", "trade_date", "close", "volume")


def fact_range(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    return MT.fact_range(_opened(spark, root, warehouse_dir).facts)


def optimize_fact_table(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rewrite the stored facts clustered and compacted, and refresh their statistics."""
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    _stored_facts(spark, root, store)
    out = M.optimize_facts(store)
    return out.select("price_key", "symbol", "trade_date", "close", "volume")


def storage_report(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows, files and bytes of each stored table, its summaries included."""
    store = _loaded(spark, root, warehouse_dir)
    if not store.exists("mv_stock_monthly_summary"):
        L.refresh_summaries(store, store.read("fact"), store.read("company"), store.read("cap_tier"))
    return M.storage_report(store)


def reclaim_storage(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, retain_years: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply retention and dedup to the stored facts, then delete the table versions this replaced."""
    store = _loaded(spark, root, warehouse_dir)
    facts, _deleted = L.apply_retention(store, store.read("fact"), as_of, retain_years)
    L.remove_duplicates(store, facts)
    return M.reclaim_storage(store)


def run_maintenance(
    spark: SparkSession, root: str, clean: bool = False, retain_years: int = 5, as_of: dt.date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    store = _loaded(spark, root, warehouse_dir)
    return M.run_maintenance(store, clean=clean, retain_years=retain_years, as_of=as_of)


# ---------------------------------------------------------------- whole runs


def warehouse_daily_load(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                         warehouse_dir: str | None = None) -> DataFrame:
    return L.daily_load(spark, root, fresh_run_root(spark, warehouse_dir), as_of)


def rebuild_warehouse(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the warehouse anew and load everything; rows per table after creation and after loading."""
    return L.rebuild_warehouse(TableStore(spark, fresh_run_root(spark, warehouse_dir)), Warehouse(spark, root))


def warehouse_load_series(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse once per profile feed, as if each had been loaded on its own day."""
    return L.load_series(TableStore(spark, fresh_run_root(spark, warehouse_dir)), spark, root)


def load_log_and_cleanup(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 5, 5),
                         retain_years: int = 5, warehouse_dir: str | None = None) -> DataFrame:
    """Load facts, log the run and, on every fourth run, apply retention and compact."""
    w = Warehouse(spark, root)
    store = TableStore(spark, fresh_run_root(spark, warehouse_dir))
    return M.load_and_log(store, w, as_of, retain_years)


# ---------------------------------------------------------------- streams


def _drain_prices(spark: SparkSession, root: str, landing_dir, warehouse_dir, max_files_per_trigger: int | None = None) -> str:
    """Runs the ingest stream until all landed files are in; returns the warehouse's folder."""
    w = Warehouse(spark, root)
    out = fresh_run_root(spark, warehouse_dir)
    landing = landing_dir or w.landed.arrivals("price_feed")
    start_price_ingest(spark, landing, w.history, out, f"{out}/_checkpoints/price_stream", max_files_per_trigger).awaitTermination()
    return out


def price_feed_stream_ingest(
    spark: SparkSession, root: str, landing_dir: str | None = None, warehouse_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landed price deliveries into the stored fact table; returns its facts.

    Calling it again with the same ``warehouse_dir`` resumes from the stream's checkpoint.
    """
    out = _drain_prices(spark, root, landing_dir, warehouse_dir, max_files_per_trigger)
    return TableStore(spark, out).read("fact").select(*FX.FACT_COLUMNS)


def price_feed_stream_ingest_report(
    spark: SparkSession, root: str, landing_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Drain the landed price deliveries and report what each micro-batch loaded, rejected and saw again."""
    return ingest_report(spark, _drain_prices(spark, root, landing_dir, warehouse_dir))


def company_history_stream(
    spark: SparkSession, root: str, landing_dir: str | None = None, warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply the landed profile files, in any order, through the history stream; returns the history.

    Rows that came after their feed or a later one was applied are listed by ``streaming.history.late_rows``.
    """
    w = Warehouse(spark, root)
    out = fresh_run_root(spark, warehouse_dir)
    landing = landing_dir or w.landed.arrivals("company_profiles")
    query = start_history_stream(spark, landing, f"{out}/history_stream", f"{out}/_checkpoints/history_stream")
    query.awaitTermination()
    return current_history(spark, f"{out}/history_stream").select(
        "symbol", "version", "effective_from", "effective_to", "is_current", "company_name", "sector", "industry",
        "market_cap_tier",
    )
