"""Each job against the DuckDB SQL that states its result, on the sf0.01 and odd data."""

import math

import duckdb
import pytest

from stockyard import jobs
from stockyard.operators import (
    dashboard_sql,
    facts_sql,
    maintenance_sql,
    prepare_sql,
    quality_sql,
    reports_sql,
    scd_sql,
    summaries_sql,
)
from tests.conftest import data

CASES = {
    "stage_price_feed": (jobs.stage_price_feed, facts_sql.STAGE_PRICE_FEED_SQL),
    "stage_company_profiles": (jobs.stage_company_profiles, facts_sql.STAGE_COMPANY_PROFILES_SQL),
    "company_history": (jobs.company_history, facts_sql.COMPANY_HISTORY_SQL),
    "rejected_prices": (jobs.rejected_prices, facts_sql.REJECTED_PRICES_SQL),
    "fact_load_report": (jobs.fact_load_report, facts_sql.FACT_LOAD_REPORT_SQL),
    "price_feed_profile": (jobs.price_feed_profile, facts_sql.PRICE_FEED_PROFILE_SQL),
    "sector_dimension": (jobs.sector_dimension, facts_sql.SECTOR_DIMENSION_SQL),
    "exchange_dimension": (jobs.exchange_dimension, facts_sql.EXCHANGE_DIMENSION_SQL),
    "country_dimension": (jobs.country_dimension, facts_sql.COUNTRY_DIMENSION_SQL),
    "total_return_leaders": (jobs.total_return_leaders, reports_sql.TOTAL_RETURN_LEADERS_SQL),
    "sector_performance": (jobs.sector_performance, reports_sql.SECTOR_PERFORMANCE_SQL),
    "monthly_sector_volume": (jobs.monthly_sector_volume, reports_sql.MONTHLY_SECTOR_VOLUME_SQL),
    "most_volatile_stocks": (jobs.most_volatile_stocks, reports_sql.MOST_VOLATILE_STOCKS_SQL),
    "sector_yoy": (jobs.sector_yoy, reports_sql.SECTOR_YOY_SQL),
    "top_volume_days": (jobs.top_volume_days, reports_sql.TOP_VOLUME_DAYS_SQL),
    "tier_risk_return": (jobs.tier_risk_return, reports_sql.TIER_RISK_RETURN_SQL),
    "quarterly_summary": (jobs.quarterly_summary, reports_sql.QUARTERLY_SUMMARY_SQL),
    "moving_averages": (jobs.moving_averages, reports_sql.MOVING_AVERAGES_SQL),
    "country_exchange_mix": (jobs.country_exchange_mix, reports_sql.COUNTRY_EXCHANGE_MIX_SQL),
    "sector_year_rollup": (jobs.sector_year_rollup, reports_sql.SECTOR_YEAR_ROLLUP_SQL),
    "sector_year_region_cube": (jobs.sector_year_region_cube, reports_sql.SECTOR_YEAR_REGION_CUBE_SQL),
    "mv_sector_performance_daily": (jobs.mv_sector_performance_daily, summaries_sql.MV_SECTOR_PERFORMANCE_DAILY_SQL),
    "mv_stock_monthly_summary": (jobs.mv_stock_monthly_summary, summaries_sql.MV_STOCK_MONTHLY_SUMMARY_SQL),
    "mv_market_cap_tier_quarterly": (jobs.mv_market_cap_tier_quarterly,
                                     summaries_sql.MV_MARKET_CAP_TIER_QUARTERLY_SQL),
    "dashboard_kpis": (jobs.dashboard_kpis, dashboard_sql.DASHBOARD_KPIS_SQL),
    "dashboard_price_trend": (jobs.dashboard_price_trend, dashboard_sql.DASHBOARD_PRICE_TREND_SQL),
    "dashboard_top_stocks": (jobs.dashboard_top_stocks, dashboard_sql.DASHBOARD_TOP_STOCKS_SQL),
    "dashboard_sector_risk_return": (jobs.dashboard_sector_risk_return, dashboard_sql.DASHBOARD_SECTOR_RISK_RETURN_SQL),
    "dashboard_top_volume_stocks": (jobs.dashboard_top_volume_stocks, dashboard_sql.DASHBOARD_TOP_VOLUME_STOCKS_SQL),
    "dashboard_price_trend_filtered": (jobs.dashboard_price_trend_filtered,
                                       dashboard_sql.DASHBOARD_PRICE_TREND_FILTERED_SQL),
    "dashboard_exchange_breakdown": (jobs.dashboard_exchange_breakdown, dashboard_sql.DASHBOARD_EXCHANGE_BREAKDOWN_SQL),
    "dashboard_cap_tier_breakdown": (jobs.dashboard_cap_tier_breakdown, dashboard_sql.DASHBOARD_CAP_TIER_BREAKDOWN_SQL),
    "dashboard_sector_list": (jobs.dashboard_sector_list, dashboard_sql.DASHBOARD_SECTOR_LIST_SQL),
    "dashboard_quality_summary": (jobs.dashboard_quality_summary, dashboard_sql.DASHBOARD_QUALITY_SUMMARY_SQL),
    "run_log_summary": (jobs.run_log_summary, dashboard_sql.RUN_LOG_SUMMARY_SQL),
    "insight_top_stocks": (jobs.insight_top_stocks, dashboard_sql.INSIGHT_TOP_STOCKS_SQL),
    "insight_sector_ranking": (jobs.insight_sector_ranking, dashboard_sql.INSIGHT_SECTOR_RANKING_SQL),
    "insight_tier_sharpe": (jobs.insight_tier_sharpe, dashboard_sql.INSIGHT_TIER_SHARPE_SQL),
    "insight_year_trend": (jobs.insight_year_trend, dashboard_sql.INSIGHT_YEAR_TREND_SQL),
    "check_row_counts": (jobs.check_row_counts, quality_sql.CHECK_ROW_COUNTS_SQL),
    "check_fact_volume": (jobs.check_fact_volume, quality_sql.CHECK_FACT_VOLUME_SQL),
    "check_orphans": (jobs.check_orphans, quality_sql.CHECK_ORPHANS_SQL),
    "check_duplicates": (jobs.check_duplicates, quality_sql.CHECK_DUPLICATES_SQL),
    "check_nulls": (jobs.check_nulls, quality_sql.CHECK_NULLS_SQL),
    "check_price_rules": (jobs.check_price_rules, quality_sql.CHECK_PRICE_RULES_SQL),
    "check_date_coverage": (jobs.check_date_coverage, quality_sql.CHECK_DATE_COVERAGE_SQL),
    "check_scd2": (jobs.check_scd2, quality_sql.CHECK_SCD2_SQL),
    "check_symbol_coverage": (jobs.check_symbol_coverage, quality_sql.CHECK_SYMBOL_COVERAGE_SQL),
    "check_dimension_completeness": (jobs.check_dimension_completeness, quality_sql.CHECK_DIMENSION_COMPLETENESS_SQL),
    "find_duplicate_facts": (jobs.find_duplicate_facts, maintenance_sql.FIND_DUPLICATE_FACTS_SQL),
    "storage_growth": (jobs.storage_growth, maintenance_sql.STORAGE_GROWTH_SQL),
    "point_in_time_facts": (jobs.point_in_time_facts, reports_sql.POINT_IN_TIME_FACTS_SQL),
    "retention_preview": (jobs.retention_preview, maintenance_sql.RETENTION_PREVIEW_SQL),
    "fact_range": (jobs.fact_range, maintenance_sql.FACT_RANGE_SQL),
    "load_log_and_cleanup": (jobs.load_log_and_cleanup, maintenance_sql.LOAD_LOG_AND_CLEANUP_SQL),
    "sector_company_counts": (jobs.sector_company_counts, maintenance_sql.SECTOR_COMPANY_COUNTS_SQL),
    "company_change_diff": (jobs.company_change_diff, scd_sql.COMPANY_CHANGE_DIFF_SQL),
    "current_companies": (jobs.current_companies, scd_sql.CURRENT_COMPANIES_SQL),
    "apply_profile_amendments": (jobs.apply_profile_amendments, scd_sql.APPLY_PROFILE_AMENDMENTS_SQL),
    "unpivot_quote_grid": (jobs.unpivot_quote_grid, scd_sql.UNPIVOT_QUOTE_GRID_SQL),
    "late_delivery_profile": (jobs.late_delivery_profile, prepare_sql.LATE_DELIVERY_PROFILE_SQL),
}

TABLES = ["price_feed", "company_profiles", "vendor_profiles", "profile_amendments", "load_runs", "table_sizes", "quote_grid"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


_CONNECTIONS = {}


def _duck(scale):
    if scale not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data(scale)}/{t}.parquet')")
        _CONNECTIONS[scale] = con
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    got = job(spark, data(scale))
    rel = _duck(scale).sql(sql)
    assert list(got.columns) == list(rel.columns)
    assert _rows(got.collect()) == _rows(rel.fetchall())
