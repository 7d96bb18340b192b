"""Row order of ordered results, which a set comparison does not see."""

import pytest

from stockyard import jobs
from tests.conftest import data

ORDERED = {
    "total_return_leaders": lambda r: (-(r["total_return_pct"] if r["total_return_pct"] is not None else -1e18),
                                       r["symbol"]),
    "sector_performance": lambda r: (-(r["avg_daily_return_pct"] or -1e18), r["sector"]),
    "monthly_sector_volume": lambda r: (r["year"], r["month"], -r["total_volume_millions"], r["sector"]),
    "sector_yoy": lambda r: (r["sector"], r["year"]),
    "quarterly_summary": lambda r: (r["year"], r["fiscal_quarter"]),
    "dashboard_top_stocks": lambda r: (-(r["total_return"] if r["total_return"] is not None else -1e18), r["symbol"]),
    "dashboard_price_trend": lambda r: r["month"],
    "dashboard_sector_list": lambda r: r["sector_name"],
    "find_duplicate_facts": lambda r: (-r["copies"], r["symbol"], r["trade_date"]),
    "top_volume_days": lambda r: (-r["volume"], r["symbol"], r["trade_date"], r["record_id"]),
    "insight_year_trend": lambda r: (r["year"], r["sector"]),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_order(spark, name):
    rows = getattr(jobs, name)(spark, data("sf0.01")).collect()
    assert rows == sorted(rows, key=ORDERED[name])


def test_rollup_orders_totals_last(spark):
    rows = jobs.sector_year_rollup(spark, data("sf0.01")).collect()
    assert rows[-1]["sector"] == "★ ALL SECTORS"
    sectors = [r["sector"] for r in rows[:-1]]
    assert sectors == sorted(sectors)
    for s in set(sectors):
        years = [r["year"] for r in rows if r["sector"] == s]
        assert years[-1] == "★ ALL YEARS" and years[:-1] == sorted(years[:-1])
