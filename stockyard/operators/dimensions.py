"""Plain dimensions: calendar, seeded reference tables, and dimensions derived from profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockyard.functions.calendar import date_key, day_name, fiscal_quarter, month_name
from stockyard.functions.classify import CAP_TIERS

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Known exchanges: code, name, country, time zone, currency, trading hours.
EXCHANGE_SEEDS = [
    ("NASDAQ", "NASDAQ Stock Market", "USA", "America/New_York", "USD", "09:30-16:00"),
    ("NYSE", "New York Stock Exchange", "USA", "America/New_York", "USD", "09:30-16:00"),
    ("NYQ", "New York Stock Exchange (NYQ)", "USA", "America/New_York", "USD", "09:30-16:00"),
    ("NMS", "NASDAQ Global Select Market", "USA", "America/New_York", "USD", "09:30-16:00"),
    ("NGM", "NASDAQ Global Market", "USA", "America/New_York", "USD", "09:30-16:00"),
    ("LSE", "London Stock Exchange", "GBR", "Europe/London", "GBP", "08:00-16:30"),
    ("OTHER", "Other Exchange", "USA", "America/New_York", "USD", None),
]

# Known countries: code, name, region, sub-region, currency, market type.
COUNTRY_SEEDS = [
    ("USA", "United States", "North America", "Northern America", "USD", "Developed"),
    ("GBR", "United Kingdom", "Europe", "Northern Europe", "GBP", "Developed"),
    ("CHN", "China", "Asia", "Eastern Asia", "CNY", "Emerging"),
    ("JPN", "Japan", "Asia", "Eastern Asia", "JPY", "Developed"),
    ("DEU", "Germany", "Europe", "Western Europe", "EUR", "Developed"),
    ("FRA", "France", "Europe", "Western Europe", "EUR", "Developed"),
    ("CAN", "Canada", "North America", "Northern America", "CAD", "Developed"),
    ("AUS", "Australia", "Oceania", "Australia and New Zealand", "AUD", "Developed"),
    ("IND", "India", "Asia", "Southern Asia", "INR", "Emerging"),
    ("OTHER", "Other", "Unknown", "Unknown", "USD", "Unknown"),
]

EXCHANGE_COLUMNS = "exchange_code string, exchange_name string, country string, timezone string, currency string, trading_hours string"
COUNTRY_COLUMNS = "country_code string, country_name string, region string, sub_region string, currency string, market_type string"


def literal_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small fixed table as literals in the plan, so the optimizer knows its size.

    A frame made from a local Python list is an RDD of unknown size to the planner, which
    then avoids broadcasting it and shuffles the other side of a join instead.
    """
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, row)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = (F.dayofweek("full_date") - 1).cast("short")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").cast("short").alias("day"),
        F.month("full_date").cast("short").alias("month"),
        month_name("full_date").alias("month_name"),
        F.quarter("full_date").cast("short").alias("quarter"),
        F.year("full_date").cast("short").alias("year"),
        dow.alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_trading_day"),
        F.lit(False).alias("is_holiday"),
        fiscal_quarter("full_date").alias("fiscal_quarter"),
        F.weekofyear("full_date").cast("short").alias("week_of_year"),
    )


def cap_tier_dimension(spark: SparkSession) -> DataFrame:
    """The six market-cap tiers with half-open [min, max) bounds in USD."""
    rows = [(i + 1, name, low, high) for i, (name, low, high) in enumerate(CAP_TIERS)]
    return literal_rows(spark, rows, "cap_tier_key int, tier_name string, min_market_cap long, max_market_cap long")


def add_missing(existing: DataFrame, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Insert-if-absent: existing rows win, candidates add only unseen keys."""
    fresh = candidates.join(existing.select(*key), key, "left_anti")
    return existing.unionByName(fresh, allowMissingColumns=True)


def assign_surrogate_keys(
    new_rows: DataFrame, natural_key: list[str], key_col: str, start_after: int | Column = 0, buckets: int = 64
) -> DataFrame:
    """Give every new row a unique long key above ``start_after``.

    Rows are hashed into buckets by natural key and numbered by natural key within their
    bucket (a window partitioned by bucket, so no task sees all rows); each bucket is
    offset by the sizes of the buckets before it, from a table of at most ``buckets``
    rows. The keys depend only on the data, so recomputing the frame gives the same keys.
    """
    from pyspark.sql import Window

    tagged = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(*natural_key), F.lit(buckets)).cast("int"))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket: a window over it is bounded by the bucket count.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*natural_key)
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    keyed = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        key_col, (base.cast(LongType()) + F.col("_offset") + F.row_number().over(w)).cast(LongType())
    )
    return keyed.drop("_bucket", "_offset").select(key_col, *new_rows.columns)


def extend_surrogate_keys(rows: DataFrame, stored: DataFrame | None, natural_key: list[str], key_col: str) -> DataFrame:
    """``rows`` with the keys they have in ``stored``, and keys above all of those for the others."""
    if stored is None:
        return assign_surrogate_keys(rows, natural_key, key_col)
    known = stored.select(key_col, *natural_key)
    top = known.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]
    new = assign_surrogate_keys(rows.join(known, natural_key, "left_anti"), natural_key, key_col, start_after=top)
    return rows.join(known, natural_key).select(key_col, *rows.columns).unionByName(new)


def sector_dimension(clean_profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct sectors with the industry of the lowest-profile_id company in each; existing ones stay."""
    sectors = (
        clean_profiles.filter(F.col("sector").isNotNull())
        .groupBy(F.col("sector").alias("sector_name"))
        .agg(F.min_by("industry", "profile_id").alias("industry_group"))
    )
    return sectors if existing is None else add_missing(existing, sectors, ["sector_name"])


def exchange_seeds(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, EXCHANGE_SEEDS, EXCHANGE_COLUMNS)


def exchange_dimension(clean_profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Known exchanges plus every unseen code of the profiles, named '<code> Exchange'."""
    spark = clean_profiles.sparkSession
    current = existing if existing is not None else exchange_seeds(spark)
    unseen = (
        clean_profiles.filter(F.col("exchange").isNotNull())
        .select(F.col("exchange").alias("exchange_code"))
        .distinct()
        .select(
            "exchange_code",
            F.concat("exchange_code", F.lit(" Exchange")).alias("exchange_name"),
            F.lit("USA").alias("country"),
            F.lit("America/New_York").alias("timezone"),
            F.lit("USD").alias("currency"),
            F.lit(None).cast("string").alias("trading_hours"),
        )
    )
    return add_missing(current, unseen, ["exchange_code"])


def country_seeds(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, COUNTRY_SEEDS, COUNTRY_COLUMNS)


def country_dimension(clean_profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Known countries plus every unmapped name under its code; the first name per code wins."""
    spark = clean_profiles.sparkSession
    current = existing if existing is not None else country_seeds(spark)
    unmapped = (
        clean_profiles.filter(F.col("country").isNotNull())
        .groupBy("country_code")
        .agg(F.min_by("country", "profile_id").alias("country_name"))
        .select(
            "country_code",
            "country_name",
            F.lit("Unknown").alias("region"),
            F.lit("Unknown").alias("sub_region"),
            F.lit("USD").alias("currency"),
            F.lit("Unknown").alias("market_type"),
        )
    )
    return add_missing(current, unmapped, ["country_code"])


def resolve_company_keys(
    companies: DataFrame, sectors: DataFrame, exchanges: DataFrame, countries: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Add sector, exchange, country and tier keys to company rows.

    An unknown sector gets no key; an unknown or missing exchange or country gets the
    OTHER row's key; an unknown tier gets the Unknown tier's key. Each lookup is a left
    equi-join with a dimension: first on the row's own code, then, where that found
    nothing, on the fallback code.
    """
    def lookup(df: DataFrame, dim: DataFrame, code: str, dim_code: str, key: str, fallback: str | None) -> DataFrame:
        found = df.join(dim.select(F.col(dim_code).alias(code), key), code, "left")
        if fallback is None:
            return found
        alt = dim.select(F.col(dim_code).alias(f"_alt_{key}"), F.col(key).alias(f"_fb_{key}"))
        resolved = found.withColumn(f"_alt_{key}", F.when(F.col(key).isNull(), F.lit(fallback))).join(
            alt, f"_alt_{key}", "left"
        )
        return resolved.withColumn(key, F.coalesce(key, f"_fb_{key}")).drop(f"_alt_{key}", f"_fb_{key}")

    out = lookup(companies, sectors, "sector", "sector_name", "sector_key", None)
    out = lookup(out, exchanges, "exchange", "exchange_code", "exchange_key", "OTHER")
    out = lookup(out, countries, "country_code", "country_code", "country_key", "OTHER")
    out = lookup(out, tiers, "market_cap_tier", "tier_name", "cap_tier_key", "Unknown")
    return out.select(*companies.columns, "sector_key", "exchange_key", "country_key", "cap_tier_key")
