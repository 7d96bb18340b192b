"""Classification expressions: market-cap tier and country code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.numeric import col_of

# Market-cap tiers as (name, lower bound inclusive, upper bound exclusive) in USD.
# Micro-cap also takes negative caps; Unknown is a missing cap.
CAP_TIERS = [
    ("Mega-cap", 200_000_000_000, None),
    ("Large-cap", 10_000_000_000, 200_000_000_000),
    ("Mid-cap", 2_000_000_000, 10_000_000_000),
    ("Small-cap", 300_000_000, 2_000_000_000),
    ("Micro-cap", 0, 300_000_000),
    ("Unknown", None, None),
]

# Country names (as sent, after trimming, case-sensitive) and their codes.
COUNTRY_CODES = {
    "United States": "USA",
    "US": "USA",
    "USA": "USA",
    "United Kingdom": "GBR",
    "UK": "GBR",
    "China": "CHN",
    "Japan": "JPN",
    "Germany": "DEU",
    "France": "FRA",
    "Canada": "CAN",
    "Australia": "AUS",
    "India": "IND",
}

# An unmapped country name is coded by its first characters.
COUNTRY_CODE_LENGTH = 10


def cap_tier(market_cap: Column | str) -> Column:
    """Tier name of a market cap in USD; NULL or NaN gives Unknown."""
    cap = col_of(market_cap)
    expr = F.when(cap.isNull() | F.isnan(cap.cast("double")), F.lit("Unknown"))
    for name, low, _ in CAP_TIERS:
        if name in ("Micro-cap", "Unknown"):
            continue
        expr = expr.when(cap >= F.lit(low), F.lit(name))
    return expr.otherwise(F.lit("Micro-cap"))


def country_code(country: Column | str) -> Column:
    """Code of a trimmed country name: mapped names by the table, others by their prefix."""
    name = col_of(country)
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, name), F.substring(name, 1, COUNTRY_CODE_LENGTH))
