"""Publishing the dashboard's datasets as one JSON version."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators import dashboard as B
from stockyard.plans.warehouse import Warehouse
from stockyard.sources.staging_files import write_json_records


def dashboard_datasets(w: Warehouse, runs: DataFrame) -> dict[str, DataFrame]:
    """Every dataset the dashboard page reads, over one warehouse."""
    f = w.facts
    return {
        "kpis": B.kpis(f, w.history, w.as_of),
        "price_trend": B.price_trend(f, w.as_of),
        "top_stocks": B.top_stocks(f),
        "sector_risk_return": B.sector_risk_return(f),
        "top_volume_stocks": B.top_volume_stocks(f),
        "price_trend_filtered": B.price_trend_filtered(f),
        "exchange_breakdown": B.exchange_breakdown(f, w.exchanges),
        "cap_tier_breakdown": B.cap_tier_breakdown(f),
        "sector_list": B.sector_list(w.sectors),
        "quality_summary": B.quality_summary(f),
        "run_log_summary": B.run_log_summary(runs),
        "insight_top_stocks": B.insight_top_stocks(f, w.history),
        "insight_sector_ranking": B.insight_sector_ranking(f),
        "insight_tier_sharpe": B.insight_tier_sharpe(f),
        "insight_year_trend": B.insight_year_trend(f),
        "charts": B.chart_series(f, w.as_of),
    }


def publish_dashboard(w: Warehouse, runs: DataFrame, base: str) -> DataFrame:
    """Write every dataset into a new version folder, then point the page at it.

    Each dataset is a small aggregate, so it is written as one JSON file; the version
    becomes visible only after all of them are written. Returns rows per dataset.
    """
    from stockyard.sources.tables import run_concurrently

    spark = w.spark
    # Names ascend with publishing time, so the newest is the greatest.
    version = f"{base}/v{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"
    datasets = dashboard_datasets(w, runs)
    run_concurrently({name: (lambda n=name, d=df: write_json_records(d.coalesce(1), f"{version}/{n}"))
                      for name, df in datasets.items()})
    written = None
    for name, df in datasets.items():
        rows = spark.read.schema(df.schema).json(f"{version}/{name}").select(F.lit(name).alias("dataset"))
        written = rows if written is None else written.unionByName(rows)
    counts = {r["dataset"]: r["n"] for r in written.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    spark.createDataFrame([(version,)], "current string").coalesce(1).write.mode("append").json(f"{base}/_current")
    return spark.createDataFrame([(n, counts.get(n, 0)) for n in datasets], "dataset string, row_count long")


def current_dashboard(spark, base: str) -> str:
    """Folder of the dashboard version the page should read."""
    log = spark.read.schema("current string").json(f"{base}/_current")
    return log.agg(F.max("current")).collect()[0][0]
