"""Landed input tables, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard import schemas


@dataclass
class LandedTables:
    """The landed inputs under one folder, each a Parquet table named after it."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def arrivals(self, name: str) -> str:
        """Path of a landed table for a stream, which takes a single file only by a pattern."""
        return f"{self.root.rstrip('/')}/{name}.parque[t]"

    def price_feed(self) -> DataFrame:
        return self._read("price_feed", schemas.PRICE_FEED)

    def price_feed_keyed(self) -> DataFrame:
        """The price feed with ``landing_key``, a unique long naming each landed row by position."""
        return with_landing_key(self.price_feed())

    def company_profiles(self) -> DataFrame:
        return self._read("company_profiles", schemas.COMPANY_PROFILES)

    def vendor_profiles(self) -> DataFrame:
        return self._read("vendor_profiles", schemas.VENDOR_PROFILES)

    def profile_amendments(self) -> DataFrame:
        return self._read("profile_amendments", schemas.PROFILE_AMENDMENTS)

    def load_runs(self) -> DataFrame:
        return self._read("load_runs", schemas.LOAD_RUNS)

    def table_sizes(self) -> DataFrame:
        return self._read("table_sizes", schemas.TABLE_SIZES)

    def quote_grid(self) -> DataFrame:
        # The grid's tickers are whatever the file holds; read its own schema, then
        # check every column against the declared layout of date + six fields per ticker.
        df = self.spark.read.parquet(self.path("quote_grid"))
        tickers = quote_grid_tickers(df.columns)
        return self.spark.read.schema(schemas.quote_grid_schema(tickers)).parquet(self.path("quote_grid"))


def quote_grid_tickers(columns: list[str]) -> list[str]:
    """Tickers of a wide download, in column order: prefixes of complete six-column groups."""
    seen: list[str] = []
    # Longest first, so that "_adj_close" is not read as "_close".
    suffixes = sorted(("_" + f for f in schemas.QUOTE_FIELDS), key=len, reverse=True)
    for c in columns:
        for suf in suffixes:
            if c.endswith(suf):
                t = c[: -len(suf)]
                if t not in seen:
                    seen.append(t)
                break
    cols = set(columns)
    return [t for t in seen if all(f"{t}_{f}" in cols for f in schemas.QUOTE_FIELDS)]


def with_landing_key(scan: DataFrame) -> DataFrame:
    """Add ``landing_key`` = rows in earlier files + row index in its own file.

    Files are taken in the order of their paths, so the key is unique per landed row
    (replayed copies included) and the same each time the same files are read. It costs
    one count per file, which reads no columns, and a join with those counts. They go to
    every task, since the planner overrates their size and would rather move the feed.
    """
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = scan.groupBy(path.alias("_file")).agg((F.max(row) + 1).alias("_rows"))
    # One row per file, so this window stays small.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    keyed = scan.withColumn("_file", path).withColumn("_row", row).join(F.broadcast(starts), "_file")
    return keyed.withColumn("landing_key", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
