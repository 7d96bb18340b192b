"""Loading the warehouse: dimensions, company history, facts, run log and summaries."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import dimensions as D
from stockyard.operators import facts as FX
from stockyard.operators import maintenance as MT
from stockyard.operators import quality as Q
from stockyard.operators import summaries as S
from stockyard.operators.scd import HISTORY_COLUMNS, HISTORY_SCHEMA, build_history, merge_profile_rows
from stockyard.sources.tables import TableStore, data_files, run_concurrently
from stockyard.plans.warehouse import PublishedWarehouse, Warehouse


class LoadRejected(RuntimeError):
    """Raised when a table breaks its declared constraints; nothing was published."""


def sorted_by_symbol_and_day(staged: DataFrame) -> DataFrame:
    """Staged rows range-partitioned and sorted by (symbol, trade_date), so files follow each other in order.

    Range bounds come from a sample, so a symbol with many rows is split over several
    files instead of landing in one task. There are as many partitions as in other shuffles,
    so that a long feed is sorted in memory.
    """
    keys, spark = ["symbol", "trade_date", "record_id"], staged.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return staged.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def dimension_tables(store: TableStore, profiles: DataFrame) -> dict[str, DataFrame]:
    """Every dimension after cleaned ``profiles`` are merged into what ``store`` holds.

    Stored rows and their keys stay; new ones are numbered above them. Profile rows that
    were merged before change nothing. All others are kept as ``company_profile``, so that
    a feed that arrives late or in parts still finds its place in the company history.
    """
    spark = profiles.sparkSession

    def stored(name: str) -> DataFrame | None:
        return store.read(name) if store.exists(name) else None

    def keyed(name: str, build, natural_key: str, key: str) -> DataFrame:
        before = stored(name)
        rows = build(profiles, before.drop(key) if before else None)
        return D.extend_surrogate_keys(rows, before, [natural_key], key)

    sectors = keyed("sector", D.sector_dimension, "sector_name", "sector_key")
    exchanges = keyed("exchange", D.exchange_dimension, "exchange_code", "exchange_key")
    countries = keyed("country", D.country_dimension, "country_code", "country_key")
    tiers, companies, rows = D.cap_tier_dimension(spark), stored("company"), stored("company_profile")
    if rows is None:
        rows, history = profiles, build_history(profiles)
    else:
        new = profiles.join(rows.select("profile_id"), "profile_id", "left_anti").select(*profiles.columns)
        rows, history = rows.unionByName(new), merge_profile_rows(companies, rows, new)
    versions = D.extend_surrogate_keys(history, companies, ["symbol", "version"], "stock_key").select("stock_key", *HISTORY_COLUMNS)
    return {
        "calendar": D.build_calendar(spark),
        "cap_tier": tiers,
        "sector": sectors,
        "exchange": exchanges,
        "country": countries,
        "company": D.resolve_company_keys(versions, sectors, exchanges, countries, tiers),
        "company_profile": rows,
    }


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The tables that hold rows before any load."""
    return {
        "calendar": D.build_calendar(spark),
        "cap_tier": D.cap_tier_dimension(spark),
        "exchange": D.assign_surrogate_keys(D.exchange_seeds(spark), ["exchange_code"], "exchange_key"),
        "country": D.assign_surrogate_keys(D.country_seeds(spark), ["country_code"], "country_key"),
    }


def init_warehouse(store: TableStore, spark: SparkSession) -> list[str]:
    """Create the calendar, the tier table and the seeded exchanges and countries.

    Existing tables keep their rows: the seeds are added only where absent.
    """
    seeds = seed_tables(spark)
    created = [name for name in seeds if not store.exists(name)]
    store.publish_all({name: seeds[name] for name in created})
    return created


#: Tables that start without rows.
UNSEEDED = {
    "sector": "sector_key long, sector_name string, industry_group string",
    "company": f"stock_key long, {HISTORY_SCHEMA}",
    "fact": FX.FACT_SCHEMA,
}


def create_tables(store: TableStore, spark: SparkSession) -> list[str]:
    """Drop every table and create the warehouse anew, with its seeds only; returns the tables' names."""
    tables = seed_tables(spark) | {name: spark.createDataFrame([], schema) for name, schema in UNSEEDED.items()}
    store.publish_all(tables, {"fact": ["year"]}, dropped=[t for t in store.tables() if t not in tables])
    return list(tables)


def rebuild_warehouse(store: TableStore, w: Warehouse) -> DataFrame:
    """Drop every table, create the warehouse anew with its seeds and load all landed inputs.

    Returns the rows of each table after creation and after the load. Files of tables that
    an earlier run wrote are no longer part of the warehouse, but stay on disk.
    """
    tables = create_tables(store, w.spark)
    created = store.row_counts(tables)
    load_dimensions(store, w)
    load_facts(store, w)
    loaded = store.row_counts(tables)
    store.remove_superseded()
    return w.spark.createDataFrame([(t, created[t], loaded[t]) for t in tables], "table_name string, rows_created long, rows_loaded long")


def merge_profiles(store: TableStore, profiles: DataFrame) -> dict[str, int]:
    """Merge cleaned profiles into the stored dimensions and publish all of them together; rows per dimension."""
    tables = dimension_tables(store, profiles)
    store.publish_all(tables)
    return store.row_counts([name for name in tables if name != "company_profile"])


def load_dimensions(store: TableStore, w: Warehouse) -> DataFrame:
    """Merge the landed profile feeds into the stored dimensions; returns the rows of each table."""
    return w.spark.createDataFrame(list(merge_profiles(store, w.clean_profiles).items()), "table_name string, row_count long")


def load_feeds_one_by_one(store: TableStore, w: Warehouse) -> DataFrame:
    """Start a warehouse with seeds only, then merge each profile feed by itself, oldest first.

    Returns what every load added and closed per table, and the table's rows after it.
    """
    create_tables(store, w.spark)
    names = ["sector", "exchange", "country", "company"]
    before, closed_before, loads = store.row_counts(names), 0, []
    for (day,) in w.clean_profiles.select("feed_date").distinct().filter("feed_date is not null").orderBy("feed_date").collect():
        after = merge_profiles(store, w.clean_profiles.filter(F.col("feed_date") == F.lit(day)))
        closed = store.read("company").filter("not is_current").count()
        loads += [(day, name, after[name] - before[name], closed - closed_before if name == "company" else 0, after[name]) for name in names]
        before, closed_before = after, closed
    return w.spark.createDataFrame(loads, "feed_date date, table_name string, rows_added long, rows_closed long, row_count long")


def _reject_violations(history: DataFrame, facts: DataFrame) -> None:
    bad = FX.constraint_violations(history, facts).collect()
    if bad:
        raise LoadRejected("fact load breaks constraints: " + "; ".join(
            f"{r['table_name']}.{r['column_name']} {r['rule']} x{r['violations']}" for r in bad))


def load_facts(store: TableStore, w: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write facts by year and their rejects in one pass over the feed; publish the facts only when they pass every constraint.

    Prices are resolved against the stored companies, or, if there are none yet, against the landed profiles.
    The counts of loaded and skipped rows are stored as ``fact_load_report``. Returns the published facts and the rejected rows, both read back from storage.
    """
    w = w.keyed()
    if store.exists("company"):
        w.history = store.read("company").select(*HISTORY_COLUMNS)
    columns = {"fact": FX.FACT_COLUMNS, "rejected_prices": FX.REJECTED_COLUMNS}
    versions = store.write_together(FX.routed_rows(w.classified), columns, ["year"])
    _reject_violations(w.history, store.read_version(versions["fact"]))
    store.commit(versions)
    facts, rejected = store.read("fact"), store.read("rejected_prices")
    store.publish("fact_load_report", FX.load_report(facts, rejected))
    return facts, rejected


def run_log(store: TableStore, w: Warehouse) -> DataFrame:
    """The stored run log, or the landed one before the first load into this warehouse."""
    return store.read("load_runs") if store.exists("load_runs") else w.landed.load_runs()


def record_run(store: TableStore, runs: DataFrame, rows_inserted: int, as_of: dt.datetime, every: int = 4) -> DataFrame:
    """The run log with one more row; cleanup_ran marks every ``every``-th run."""
    stats = runs.agg(F.max("id").alias("_max"), F.count(F.lit(1)).alias("_n"))
    new = stats.select(
        (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("long").alias("id"),
        F.lit(as_of).cast("timestamp_ntz").alias("run_at"),
        F.lit(rows_inserted).cast("long").alias("rows_inserted"),
        (F.pmod(F.col("_n") + 1, F.lit(every)) == 0).alias("cleanup_ran"),
    )
    return store.publish("load_runs", runs.unionByName(new))


def compact_facts(store: TableStore, facts: DataFrame) -> DataFrame:
    """Rewrite the facts clustered by (year, symbol, trade_date) into files of about the target size."""
    size = data_files(store.spark, *store.locations("fact")).agg(F.sum("length")).first()[0] or 0
    files = max(1, -(-size // MT.TARGET_FILE_BYTES))
    return store.publish("fact", MT.clustered(facts, files), partition_by=["year"])


def _replace_years(store: TableStore, years: list[int | None], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the stored facts of some years; files of the other years are neither read nor written."""
    chosen = F.col("year").isin([y for y in years if y is not None])
    if None in years:
        chosen = F.coalesce(chosen, F.lit(True))
    return store.replace_partitions("fact", change(store.read("fact").filter(chosen)), "year", years)


def apply_retention(store: TableStore, facts: DataFrame, as_of: dt.date, retain_years: int = 5) -> tuple[DataFrame, int]:
    """Drop expired rows from the stored facts; returns (kept facts, deleted count).

    The count is also stored, as ``retention_report``. Years that expire whole leave the table
    without being read, and only the year of the cutoff is rewritten. Without expired rows nothing is.
    """
    preview = MT.retention_preview(facts, as_of, retain_years)
    report = store.publish("retention_report", preview.withColumnRenamed("rows_to_delete", "deleted_rows"))
    cutoff, deleted = report.select("cutoff_date", "deleted_rows").first()
    if deleted:
        years = [r.year for r in facts.filter(F.col("year") <= cutoff.year).select("year").distinct().collect()]
        facts = _replace_years(store, years, lambda rows: MT.retained(rows, as_of, retain_years))
    return facts, deleted


def remove_duplicates(store: TableStore, facts: DataFrame, dry_run: bool = False) -> tuple[DataFrame, int]:
    """Facts with one row per stock-day, and how many others there are; that count is also stored.

    Only years that hold such rows are rewritten, and none in a dry run.
    """
    copies = facts.groupBy("year", "symbol", "trade_date").count().filter("count > 1")
    surplus = {r.year: r.surplus for r in copies.groupBy("year").agg(F.sum(F.col("count") - 1).alias("surplus")).collect()}
    removed = sum(surplus.values())
    store.publish("dedup_report", store.spark.createDataFrame([(removed,)], "removed_rows long"))
    if removed and not dry_run:
        return _replace_years(store, list(surplus), MT.keep_earliest), removed
    return (MT.keep_earliest(facts) if removed else facts), removed


class LoadRun(NamedTuple):
    """What one logged load did."""

    run_id: int
    rows_inserted: int
    cleanup_ran: bool
    rows_deleted: int
    fact_rows: int


def logged_load(store: TableStore, w: Warehouse, as_of: dt.datetime, retain_years: int = 5) -> LoadRun:
    """Load facts and log the run; every fourth logged run also drops expired facts and compacts the table."""
    facts, _ = load_facts(store, w)
    inserted, deleted = facts.count(), 0
    run = record_run(store, run_log(store, w), inserted, as_of).orderBy(F.desc("id")).first()
    if run["cleanup_ran"]:
        facts, deleted = apply_retention(store, facts, as_of.date(), retain_years)
        compact_facts(store, facts)
    return LoadRun(run["id"], inserted, run["cleanup_ran"], deleted, inserted - deleted)


def load_series(store: TableStore, spark: SparkSession, landed_root: str) -> DataFrame:
    """One load per profile feed, oldest first, each with what had arrived by the end of its day."""
    feeds = Warehouse(spark, landed_root).landed.company_profiles().select("feed_date").distinct()
    versions, loads = 0, []
    for (day,) in feeds.filter("feed_date is not null").orderBy("feed_date").collect():
        w = Warehouse(spark, landed_root, day, with_keys=True, until=day)
        before, versions = versions, merge_profiles(store, w.clean_profiles)["company"]
        run = logged_load(store, w, dt.datetime.combine(day, dt.time()))
        loads.append((day, run.run_id, versions - before, *run[1:]))
    return spark.createDataFrame(
        loads, "feed_date date, run_id long, versions_added long, rows_inserted long, cleanup_ran boolean, "
        "rows_deleted long, fact_rows long")


def refresh_summaries(store: TableStore, facts: DataFrame, history: DataFrame, tiers: DataFrame) -> DataFrame:
    """Recompute each stored summary in full; one failing leaves the others and its old version."""
    builders = {
        "mv_sector_performance_daily": (lambda: S.sector_performance_daily(facts), ["year"]),
        "mv_stock_monthly_summary": (lambda: S.stock_monthly_summary(facts, history), ["year"]),
        "mv_market_cap_tier_quarterly": (lambda: S.market_cap_tier_quarterly(facts, tiers), None),
    }

    def refresh(name, build, parts):
        try:
            n = store.publish(name, build(), partition_by=parts).count()
            return (name, "ok", n, n > 0)
        except Exception:
            logging.getLogger(__name__).exception("summary %s was not refreshed", name)
            return (name, "failed", None, False)

    results = run_concurrently({name: (lambda n=name, b=b, p=p: refresh(n, b, p)) for name, (b, p) in builders.items()})
    status = [results[name] for name in builders]
    return facts.sparkSession.createDataFrame(
        status, "summary string, status string, row_count long, populated boolean"
    )


def run_checks(w: Warehouse, facts: DataFrame, as_of: dt.date) -> DataFrame:
    """The 31 warehouse checks over one load, with their totals."""
    tables = {
        "calendar": w.calendar, "sector": w.sectors, "exchange": w.exchanges, "country": w.countries,
        "cap_tier": w.cap_tiers, "company": w.history, "fact": facts,
    }
    return Q.verify_warehouse(Q.all_checks(
        tables, facts, w.calendar, w.history, w.sectors, w.countries, w.exchanges, w.cap_tiers, as_of
    ))


def daily_load(spark: SparkSession, landed_root: str, warehouse_dir: str, as_of: dt.date) -> DataFrame:
    """Stage, load dimensions and facts, log the run, refresh summaries and verify.

    Returns one row per step with the rows it produced.
    """
    store = TableStore(spark, warehouse_dir)
    w = Warehouse(spark, landed_root, as_of, with_keys=True)
    steps = []
    staged = store.publish("staged_prices", sorted_by_symbol_and_day(w.staged))
    steps.append(("stage_prices", "staged_prices", staged.count()))
    profiles = store.publish("staged_profiles", w.clean_profiles)
    steps.append(("stage_profiles", "staged_profiles", profiles.count()))
    for row in load_dimensions(store, w).collect():
        steps.append(("load_dimensions", row["table_name"], row["row_count"]))
    # Facts load from the staged table as stored, so the load can be rerun from it.
    w_staged = Warehouse(spark, landed_root, as_of, with_keys=True)
    w_staged.__dict__["staged"] = staged
    run = logged_load(store, w_staged, dt.datetime.combine(as_of, dt.time()))
    steps.append(("load_facts", "fact", run.rows_inserted))
    steps.append(("load_facts", "rejected_prices", store.read("rejected_prices").count()))
    steps.append(("record_run", "load_runs", store.read("load_runs").count()))
    if run.cleanup_ran:
        steps.append(("retention", "fact", run.rows_deleted))
        steps.append(("compact", "fact", run.fact_rows))
    published = PublishedWarehouse(spark, warehouse_dir, as_of)
    facts = published.facts
    for row in refresh_summaries(store, facts, published.history, published.cap_tiers).collect():
        steps.append(("refresh_summaries", row["summary"], row["row_count"]))
    checks = run_checks(published, facts, as_of)
    totals = checks.select("passed", "failed").limit(1).collect()[0]
    steps.append(("verify", "checks_passed", totals["passed"]))
    steps.append(("verify", "checks_failed", totals["failed"]))
    return spark.createDataFrame(steps, "step string, table_name string, rows long")
