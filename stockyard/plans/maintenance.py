"""Maintenance runs over a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators import dashboard as B
from stockyard.operators import maintenance as MT
from stockyard.plans import load as L
from stockyard.plans.warehouse import Warehouse
from stockyard.sources.tables import TableStore, data_files

CORE_TABLES = ["calendar", "sector", "exchange", "country", "cap_tier", "company", "fact"]
# Tables a storage report covers.
STORED_TABLES = [
    *CORE_TABLES,
    "mv_sector_performance_daily", "mv_stock_monthly_summary", "mv_market_cap_tier_quarterly", "load_runs",
]


def optimize_facts(store: TableStore) -> DataFrame:
    """Compact and cluster the fact table, then gather its statistics for Spark's planner; rows are unchanged."""
    L.compact_facts(store, store.read("fact"))
    return store.analyze("fact", ["year"])


def storage_report(store: TableStore, tables: list[str] = STORED_TABLES) -> DataFrame:
    """Rows, files and stored bytes per table, largest first, with a size status on the total."""
    found = store.row_counts([name for name in tables if store.exists(name)])
    stored = []
    for name, rows in found.items():
        files = data_files(store.spark, *store.locations(name))
        stored.append((name, rows, *files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()))
    per_table = store.spark.createDataFrame(stored, "table_name string, row_count long, file_count long, total_bytes long")
    total = per_table.agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.sum("file_count").cast("long").alias("file_count"),
        F.sum("total_bytes").cast("long").alias("total_bytes"),
    ).select(F.lit("TOTAL").alias("table_name"), "*")
    rows = per_table.withColumn("status", F.lit(None).cast("string")).withColumn("_total", F.lit(1))
    total = total.withColumn("status", MT.storage_status(F.col("total_bytes"))).withColumn("_total", F.lit(2))
    return rows.unionByName(total).orderBy("_total", F.desc("total_bytes"), "table_name").drop("_total")


def run_maintenance(
    store: TableStore, clean: bool = False, retain_years: int = 5, as_of: dt.date = dt.date(2026, 5, 5),
) -> DataFrame:
    """Storage report, date range, duplicates, retention, dedup, compaction and summary refresh.

    Nothing is deleted unless ``clean``; compaction and the refresh run either way.
    """
    spark = store.spark
    steps: list[tuple[str, str, int | None]] = []
    report = storage_report(store).filter(F.col("table_name") == "TOTAL").collect()[0]
    steps.append(("storage_report", f"total_bytes={report['total_bytes']} status={report['status']}", report["row_count"]))
    facts = store.read("fact")
    rng = MT.fact_range(facts).collect()[0]
    steps.append(("fact_range", f"{rng['oldest_date']}..{rng['newest_date']}", rng["total_rows"]))
    dup = MT.find_duplicates(facts).agg(F.count(F.lit(1)).alias("groups"), F.sum("copies").alias("rows")).collect()[0]
    steps.append(("find_duplicates", f"rows_in_groups={dup['rows']}", dup["groups"]))
    if clean:
        facts, deleted = L.apply_retention(store, facts, as_of, retain_years)
        steps.append(("apply_retention", f"cutoff={MT.retention_cutoff(as_of, retain_years)}", deleted))
        facts, removed = L.remove_duplicates(store, facts)
        steps.append(("remove_duplicates", "rewritten", removed))
    else:
        preview = MT.retention_preview(facts, as_of, retain_years).collect()[0]
        steps.append(("retention_preview", f"cutoff={preview['cutoff_date']}", preview["rows_to_delete"]))
        steps.append(("remove_duplicates", "dry_run", L.remove_duplicates(store, facts, dry_run=True)[1]))
    facts = optimize_facts(store)
    steps.append(("optimize", "clustered by (year, symbol, trade_date)", facts.count()))
    for row in L.refresh_summaries(store, facts, store.read("company"), store.read("cap_tier")).collect():
        steps.append(("refresh_summaries", f"{row['summary']} {row['status']}", row["row_count"]))
    return spark.createDataFrame(steps, "step string, detail string, rows long")


def load_and_log(store: TableStore, w: Warehouse, as_of: dt.datetime, retain_years: int = 5) -> DataFrame:
    """Load facts, append the run to the log, and on cleanup runs apply retention and compact."""
    L.logged_load(store, w, as_of, retain_years)
    log = store.read("load_runs")
    left = B.run_log_summary(log).collect()[0]["runs_until_cleanup"]
    store.publish("load_log_status", store.spark.createDataFrame([(left,)], "runs_until_cleanup int"))
    return log.select("id", "run_at", "rows_inserted", "cleanup_ran")


def reclaim_storage(store: TableStore) -> DataFrame:
    """Delete table versions that this run wrote and has since replaced; reports what each table freed.

    Versions of earlier runs are left alone, because other readers may still use them.
    """
    rows, freed = store.row_counts(CORE_TABLES), store.remove_superseded()
    report = [(name, rows[name], *freed.get(name, (0, 0))) for name in CORE_TABLES]
    return store.spark.createDataFrame(report, "table_name string, row_count long, files_removed long, bytes_freed long")
