"""The warehouse's tables as lazily built DataFrames over the landed inputs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import dimensions as D
from stockyard.operators import facts as FX
from stockyard.operators import prepare as P
from stockyard.operators import scd
from stockyard.sources.raw import LandedTables
from stockyard.sources.tables import TableStore

AS_OF = dt.date(2026, 5, 5)


class Warehouse:
    """Dimensions, company history and facts derived from one folder of landed inputs.

    Each attribute is a lazy plan; nothing runs until a result is needed. The fact plan
    is staging -> company lookup join -> filter, all narrow except the join, whose small
    side is the open company versions.
    """

    def __init__(
        self, spark: SparkSession, landed_root: str, as_of: dt.date = AS_OF, with_keys: bool = False,
        until: dt.date | None = None,
    ):
        """``until`` leaves out profile feeds and price rows that arrived after that day."""
        self.spark = spark
        self.until = until
        self.with_keys = with_keys
        self.landed = LandedTables(spark, landed_root)
        self.as_of = as_of

    def keyed(self) -> Warehouse:
        """The same warehouse with a key on every price, which loads need and reports do not."""
        return self if self.with_keys else Warehouse(self.spark, self.landed.root, self.as_of, True, self.until)

    @cached_property
    def clean_profiles(self) -> DataFrame:
        profiles = self.landed.company_profiles()
        return P.clean_profiles(profiles.filter(F.col("feed_date") <= self.until) if self.until else profiles)

    @cached_property
    def history(self) -> DataFrame:
        return scd.build_history(self.clean_profiles)

    @cached_property
    def calendar(self) -> DataFrame:
        return D.build_calendar(self.spark)

    @cached_property
    def cap_tiers(self) -> DataFrame:
        return D.cap_tier_dimension(self.spark)

    @cached_property
    def sectors(self) -> DataFrame:
        return D.sector_dimension(self.clean_profiles)

    @cached_property
    def exchanges(self) -> DataFrame:
        return D.exchange_dimension(self.clean_profiles)

    @cached_property
    def countries(self) -> DataFrame:
        return D.country_dimension(self.clean_profiles)

    @cached_property
    def runs(self) -> DataFrame:
        """The log of earlier loads."""
        return self.landed.load_runs()

    @cached_property
    def staged(self) -> DataFrame:
        """Staged prices, with their landing key if this warehouse has keys."""
        feed = self.landed.price_feed_keyed() if self.with_keys else self.landed.price_feed()
        if self.until:
            feed = feed.filter(F.col("received_at") < F.lit(self.until + dt.timedelta(days=1)))
        return P.stage_prices(feed)

    @cached_property
    def classified(self) -> DataFrame:
        return FX.classify_staged(self.staged, self.history)

    @cached_property
    def facts(self) -> DataFrame:
        return FX.facts_from_classified(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return FX.rejected_from_classified(self.classified)


class PublishedWarehouse(Warehouse):
    """The same tables read from a stored warehouse instead of rebuilt from landed inputs.

    Reports run against this read the published fact table, partitioned by year, so a
    year predicate prunes whole partitions at the scan.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, as_of: dt.date = AS_OF):
        self.spark = spark
        self.with_keys = True
        self.store = TableStore(spark, warehouse_dir)
        self.as_of = as_of

    @cached_property
    def history(self) -> DataFrame:
        return self.store.read("company").drop("stock_key", "sector_key", "exchange_key", "country_key", "cap_tier_key")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.store.read("calendar")

    @cached_property
    def cap_tiers(self) -> DataFrame:
        return self.store.read("cap_tier")

    @cached_property
    def sectors(self) -> DataFrame:
        return self.store.read("sector").drop("sector_key")

    @cached_property
    def exchanges(self) -> DataFrame:
        return self.store.read("exchange").drop("exchange_key")

    @cached_property
    def countries(self) -> DataFrame:
        return self.store.read("country").drop("country_key")

    @cached_property
    def facts(self) -> DataFrame:
        return self.store.read("fact")

    @cached_property
    def rejected(self) -> DataFrame:
        return self.store.read("rejected_prices")

    @cached_property
    def runs(self) -> DataFrame:
        return self.store.read("load_runs")
