"""Builders of small hand-made warehouse frames."""

import datetime as dt
from decimal import Decimal

from stockyard import schemas

FACT_SCHEMA = (
    "price_key long, record_id long, symbol string, trade_date date, year int, open decimal(12,4), "
    "high decimal(12,4), low decimal(12,4), close decimal(12,4), adj_close decimal(12,4), volume long, "
    "price_change decimal(12,4), daily_return_pct decimal(8,4), high_low_spread decimal(12,4), version short, "
    "sector string, industry string, market_cap_tier string, country_code string, exchange_code string"
)


def D(x):
    return None if x is None else Decimal(str(x))


def fact(key, symbol, day, close, open_=None, ret=None, volume=100, sector="Technology", tier="Large-cap",
         high=None, low=None, record_id=None):
    o = close if open_ is None else open_
    h = max(o, close) if high is None else high
    lo = min(o, close) if low is None else low
    return (
        key, key if record_id is None else record_id, symbol, day, day.year, D(o), D(h), D(lo), D(close), D(close),
        volume, D(close - o), D(ret), D(h - lo), 1, sector, "Software", tier, "USA", "NMS",
    )


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def profile(pid, sym, feed=dt.date(2021, 5, 6), **kw):
    base = dict(
        profile_id=pid, feed_date=feed, symbol=sym, company_name="Co " + sym, exchange="NMS", currency="USD",
        country="United States", sector="Technology", industry="Software", market_cap=5e9, ipo_date=None,
        website="https://co.example", employees=10.0, description="d",
    )
    base.update(kw)
    return tuple(base[f.name] for f in schemas.COMPANY_PROFILES.fields)


def profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPANY_PROFILES)
