"""Type-2 company history: versions with validity dates, built and merged set-wise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.classify import cap_tier
from stockyard.functions.numeric import truncate_to_long
from stockyard.functions.text import trim_ws

# Attributes whose change opens a new version. Others keep the opening row's values.
TRACKED = ["company_name", "sector", "industry", "market_cap_tier"]
UNTRACKED = ["exchange", "country", "country_code", "currency", "market_cap", "employees", "website", "description"]

# A company first seen in any feed is valid from this day.
FIRST_EFFECTIVE_FROM = dt.date(2021, 5, 6)
OPEN_END = dt.date(9999, 12, 31)

HISTORY_COLUMNS = ["symbol", "version", "effective_from", "effective_to", "is_current", *TRACKED, *UNTRACKED]

HISTORY_SCHEMA = (
    "symbol string, version short, effective_from date, effective_to date, is_current boolean, "
    "company_name string, sector string, industry string, market_cap_tier string, exchange string, "
    "country string, country_code string, currency string, market_cap long, employees long, website string, "
    "description string"
)


def empty_history(spark) -> DataFrame:
    """A history with no companies yet."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


def latest_rows_per_feed(clean_profiles: DataFrame) -> DataFrame:
    """One row per (feed_date, symbol): the one with the highest profile_id."""
    cols = [c for c in clean_profiles.columns if c not in ("feed_date", "symbol")]
    picked = clean_profiles.groupBy("feed_date", "symbol").agg(
        F.max_by(F.struct(*cols), "profile_id").alias("_row")
    )
    return picked.select("feed_date", "symbol", "_row.*")


def _differs(left: str, right: str, cols: list[str]) -> Column:
    """True when any column differs, NULL equal to NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def build_history(
    clean_profiles: DataFrame, first_effective_from: dt.date = FIRST_EFFECTIVE_FROM, keep: list[str] | None = None
) -> DataFrame:
    """Apply every feed in feed_date order as a type-2 change set, in one pass.

    A feed row opens a version when it is the symbol's first row or a tracked attribute
    differs from the symbol's previous feed row (an unchanged row carries the open
    version's values, so comparing neighbours is the same as comparing with the open
    version). All three windows are partitioned by symbol alone, so the profiles are
    shuffled once; each symbol holds a handful of rows per feed. ``keep`` names more
    columns of the row that opened a version to return with it.
    """
    by_symbol = Window.partitionBy("symbol")
    w_rows = by_symbol.orderBy("feed_date", "profile_id")
    # The last row of each (symbol, feed) is the one with the highest profile_id.
    last_in_feed = F.coalesce(F.lead("feed_date").over(w_rows) != F.col("feed_date"), F.lit(True))
    rows = clean_profiles.withColumn("_last", last_in_feed).filter("_last").drop("_last")
    w = by_symbol.orderBy("feed_date")
    prev = rows.select(
        "*",
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
    )
    opens = prev.filter(F.col("_first") | _differs("", "_prev_", TRACKED))
    versions = opens.select(
        "*",
        F.row_number().over(w).cast("short").alias("version"),
        F.lead("feed_date").over(w).alias("_next_from"),
    )
    return versions.select(
        "symbol",
        "version",
        F.when(F.col("version") == 1, F.lit(first_effective_from)).otherwise(F.col("feed_date")).alias("effective_from"),
        F.coalesce(F.date_sub("_next_from", 1), F.lit(OPEN_END)).alias("effective_to"),
        F.col("_next_from").isNull().alias("is_current"),
        *TRACKED,
        *UNTRACKED,
        *(keep or []),
    )


def scd2_classify(history: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Each feed symbol against the current versions: status and the differing tracked columns."""
    current = history.filter("is_current").select("symbol", *[F.col(c).alias(f"_cur_{c}") for c in TRACKED])
    joined = feed_rows.join(current, "symbol", "left")
    # company_name is never NULL in a version, so its presence tells whether one exists.
    has_current = F.col("_cur_company_name").isNotNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in TRACKED]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "*",
        F.when(~has_current, F.lit("new"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
        .alias("status"),
        F.when(has_current, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).drop(*[f"_cur_{c}" for c in TRACKED])


def scd2_merge(
    history: DataFrame, feed_rows: DataFrame, as_of: dt.date, first_effective_from: dt.date = FIRST_EFFECTIVE_FROM
) -> DataFrame:
    """Merge one feed (one row per symbol) into the history as of a day.

    New symbols open version 1, changed ones close their open version the day before and
    open the next, unchanged and absent symbols keep their rows. The open versions and
    the feed meet in one outer join on symbol; closed versions pass through untouched.
    """
    cur = history.filter("is_current")
    closed = history.filter(~F.col("is_current"))
    feed = feed_rows.select("symbol", *[F.col(c).alias(f"_f_{c}") for c in TRACKED + UNTRACKED])
    j = cur.join(feed, "symbol", "full")
    has_cur = F.col("version").isNotNull()
    has_feed = F.col("_f_company_name").isNotNull()
    changed = has_cur & has_feed & _differs("", "_f_", TRACKED)
    j = j.withColumn("_changed", changed).withColumn("_new", ~has_cur & has_feed)
    kept_current = j.filter(has_cur).select(
        "symbol",
        "version",
        "effective_from",
        F.when(F.col("_changed"), F.lit(as_of - dt.timedelta(days=1))).otherwise(F.col("effective_to")).alias(
            "effective_to"
        ),
        F.when(F.col("_changed"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        *TRACKED,
        *UNTRACKED,
    )
    opened = j.filter(F.col("_changed") | F.col("_new")).select(
        "symbol",
        (F.coalesce(F.col("version"), F.lit(0)) + 1).cast("short").alias("version"),
        F.when(F.col("_new"), F.lit(first_effective_from)).otherwise(F.lit(as_of)).alias("effective_from"),
        F.lit(OPEN_END).alias("effective_to"),
        F.lit(True).alias("is_current"),
        *[F.col(f"_f_{c}").alias(c) for c in TRACKED + UNTRACKED],
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_current).unionByName(opened)


def merge_profile_rows(history: DataFrame, rows: DataFrame, new: DataFrame) -> DataFrame:
    """The history after cleaned profile rows ``new`` arrived, ``rows`` being those it was built from.

    Rows may arrive in any order and a feed in any number of parts: the companies that
    ``new`` names are built again from all their rows, the others keep their versions.
    """
    named = new.select("symbol").distinct()
    built = build_history(rows.unionByName(new).join(named, "symbol", "left_semi"))
    return history.select(*HISTORY_COLUMNS).join(named, "symbol", "left_anti").unionByName(built)


def current_versions(history: DataFrame, symbols: list[str] | None = None, current_only: bool = True) -> DataFrame:
    """A company's open version, or all versions, ordered by symbol then version."""
    out = history
    if current_only:
        out = out.filter("is_current")
    if symbols is not None:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    return out.orderBy("symbol", "version")


AMENDABLE_TEXT = ["company_name", "sector", "industry"]


def apply_amendments(history: DataFrame, amendments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply dated partial changes; returns (history after all of them, skipped amendments).

    Amendments of one symbol apply in (effective_date, amendment_id) order, each copying
    the open version with its non-null values replaced. Since they are applied in date
    order, only those dated before the open version's start, or naming no company, are
    skipped; the values of the k-th applied one are the last non-null value of each
    attribute among the first k, over the open version's values.
    """
    current = history.filter("is_current")
    amend = amendments.select(
        "amendment_id",
        "symbol",
        "effective_date",
        *[trim_ws(c).alias(f"_a_{c}") for c in AMENDABLE_TEXT],
        truncate_to_long("market_cap").alias("_a_market_cap"),
    )
    joined = amend.join(
        current.select("symbol", F.col("effective_from").alias("_cur_from"), F.col("version").alias("_cur_version")),
        "symbol",
        "left",
    )
    applicable = F.col("_cur_from").isNotNull() & (F.col("effective_date") >= F.col("_cur_from"))
    skipped = joined.filter(~applicable).select(
        "amendment_id",
        "symbol",
        "effective_date",
        F.when(F.col("_cur_from").isNull(), F.lit("unknown_symbol")).otherwise(F.lit("before_current_version")).alias(
            "reason"
        ),
    )
    applied = joined.filter(applicable)
    w_order = Window.partitionBy("symbol").orderBy("effective_date", "amendment_id")
    w_run = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = AMENDABLE_TEXT + ["market_cap"]
    steps = applied.select(
        "symbol",
        "effective_date",
        (F.col("_cur_version") + F.row_number().over(w_order)).cast("short").alias("version"),
        F.lead("effective_date").over(w_order).alias("_next_date"),
        *[F.last(f"_a_{c}", ignorenulls=True).over(w_run).alias(f"_v_{c}") for c in cols],
    )
    base = current.drop("version", "effective_from", "effective_to", "is_current")
    opened = steps.join(base, "symbol", "inner")
    new_versions = opened.select(
        "symbol",
        "version",
        F.col("effective_date").alias("effective_from"),
        F.coalesce(F.date_sub("_next_date", 1), F.lit(OPEN_END)).alias("effective_to"),
        F.col("_next_date").isNull().alias("is_current"),
        *[F.coalesce(F.col(f"_v_{c}"), F.col(c)).alias(c) for c in AMENDABLE_TEXT],
        F.coalesce(F.col("_v_market_cap"), F.col("market_cap")).alias("market_cap"),
        *[c for c in UNTRACKED if c != "market_cap"],
    ).withColumn("market_cap_tier", cap_tier("market_cap"))
    first_step = applied.groupBy("symbol").agg(F.min("effective_date").alias("_first_amend"))
    flagged = history.join(first_step, "symbol", "left")
    closing = F.col("is_current") & F.col("_first_amend").isNotNull()
    kept = flagged.select(
        "symbol",
        "version",
        "effective_from",
        F.when(closing, F.date_sub("_first_amend", 1)).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        *TRACKED,
        *UNTRACKED,
    )
    return kept.unionByName(new_versions.select(*kept.columns)), skipped
