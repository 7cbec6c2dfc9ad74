"""Each query equals its reference SQL, run by DuckDB over the same tables.

The dirty tables (nulls, repeated rows and keys) are used for every query;
the smallest scale factor checks a core subset.
"""

from __future__ import annotations

import pytest

from factorlake import entrypoints as ep
from factorlake.operators import (cross_section_sql, factor_panel_sql, fundamentals_sql, quality_sql, reports_sql,
                                  returns_sql, technical_sql, valuation_sql, value_sql)
from factorlake.plans import backtest_sql, factor_run_sql, integrity_sql, publish_sql, report_job_sql
from factorlake.sources import companies_sql, factor_loads_sql, filings_sql, prices_sql
from tests.compare import differences, duckdb_over

CASES = {
    "active_universe": (ep.active_universe, companies_sql.ACTIVE_UNIVERSE_SQL),
    "universe_as_of": (ep.universe_as_of, companies_sql.UNIVERSE_AS_OF_SQL),
    "company_counts": (ep.company_counts, companies_sql.COMPANY_COUNTS_SQL),
    "load_daily_prices": (ep.load_daily_prices, prices_sql.CLEAN_PRICES_SQL),
    "star_join_prices": (ep.star_join_prices, prices_sql.STAR_JOIN_PRICES_SQL),
    "price_history": (ep.price_history, prices_sql.PRICE_HISTORY_SQL),
    "daily_price_changes": (ep.daily_price_changes, prices_sql.DAILY_PRICE_CHANGES_SQL),
    "forward_filled_prices": (ep.forward_filled_prices, prices_sql.FORWARD_FILLED_PRICES_SQL),
    "latest_n_per_symbol": (ep.latest_n_per_symbol, prices_sql.LATEST_N_PER_SYMBOL_SQL),
    "price_coverage": (ep.price_coverage, prices_sql.PRICE_COVERAGE_SQL),
    "history_sufficiency": (ep.history_sufficiency, prices_sql.HISTORY_SUFFICIENCY_SQL),
    "price_quality_audit": (ep.price_quality_audit, prices_sql.PRICE_QUALITY_AUDIT_SQL),
    "price_summary": (ep.price_summary, prices_sql.PRICE_SUMMARY_SQL),
    "audited_price_load": (ep.audited_price_load, prices_sql.AUDITED_PRICE_LOAD_SQL),
    "load_filings": (ep.load_filings, filings_sql.CLEAN_FILINGS_SQL),
    "quarterly_filings": (ep.quarterly_filings, filings_sql.QUARTERLY_FILINGS_SQL),
    "fundamental_coverage": (ep.fundamental_coverage, filings_sql.FUNDAMENTAL_COVERAGE_SQL),
    "ttm_financials": (ep.ttm_financials, fundamentals_sql.TTM_FINANCIALS_SQL),
    "ttm_coverage": (ep.ttm_coverage, fundamentals_sql.TTM_COVERAGE_SQL),
    "financial_ratios": (ep.financial_ratios, fundamentals_sql.FINANCIAL_RATIOS_SQL),
    "fundamentals_as_of": (ep.fundamentals_as_of, fundamentals_sql.FUNDAMENTALS_AS_OF_SQL),
    "latest_quarter": (ep.latest_quarter, fundamentals_sql.LATEST_QUARTER_SQL),
    "asof_quarterly": (ep.asof_quarterly, valuation_sql.ASOF_QUARTERLY_SQL),
    "asof_ttm": (ep.asof_ttm, valuation_sql.ASOF_TTM_SQL),
    "market_metrics_load": (ep.market_metrics_load, valuation_sql.MARKET_METRICS_SQL),
    "append_new_market_metrics": (ep.append_new_market_metrics, valuation_sql.MARKET_METRICS_SQL),
    "market_metrics_on_date": (ep.market_metrics_on_date, valuation_sql.MARKET_METRICS_ON_DATE_SQL),
    "market_cap_category": (ep.market_cap_category, valuation_sql.MARKET_CAP_CATEGORY_SQL),
    "recent_market_metrics": (ep.recent_market_metrics, valuation_sql.RECENT_MARKET_METRICS_SQL),
    "pb_coverage": (ep.pb_coverage, valuation_sql.PB_COVERAGE_SQL),
    "book_to_market_range": (ep.book_to_market_range, valuation_sql.BOOK_TO_MARKET_RANGE_SQL),
    "monthly_pe": (ep.monthly_pe, valuation_sql.MONTHLY_PE_SQL),
    "latest_pb": (ep.latest_pb, valuation_sql.LATEST_PB_SQL),
    "momentum_12_1": (ep.momentum_12_1, technical_sql.MOMENTUM_12_1_SQL),
    "rsi_14": (ep.rsi_14, technical_sql.RSI_14_SQL),
    "rsi_14_simple": (ep.rsi_14_simple, technical_sql.RSI_14_SIMPLE_SQL),
    "rsi_14_sma": (ep.rsi_14_sma, technical_sql.RSI_14_SMA_SQL),
    "book_to_market": (ep.book_to_market, value_sql.BOOK_TO_MARKET_SQL),
    "book_to_market_fundamental": (ep.book_to_market_fundamental, value_sql.BOOK_TO_MARKET_FUNDAMENTAL_SQL),
    "gross_profitability": (ep.gross_profitability, value_sql.GROSS_PROFITABILITY_SQL),
    "last_value_factor": (ep.last_value_factor, value_sql.LAST_VALUE_FACTOR_SQL),
    "upsert_factor_values": (ep.upsert_factor_values, factor_loads_sql.UPSERT_FACTOR_VALUES_SQL),
    "stream_factor_loads": (ep.stream_factor_loads, factor_loads_sql.UPSERT_FACTOR_VALUES_SQL),
    "stream_price_ingest": (ep.stream_price_ingest, prices_sql.CLEAN_PRICES_SQL),
    "finite_factor_values": (ep.finite_factor_values, factor_loads_sql.FINITE_FACTOR_VALUES_SQL),
    "factor_history": (ep.factor_history, factor_loads_sql.FACTOR_HISTORY_SQL),
    "standardize_factors": (ep.standardize_factors, cross_section_sql.STANDARDIZE_FACTORS_SQL),
    "sector_neutralize": (ep.sector_neutralize, cross_section_sql.SECTOR_NEUTRALIZE_SQL),
    "monthly_factor_rollup": (ep.monthly_factor_rollup, cross_section_sql.MONTHLY_FACTOR_ROLLUP_SQL),
    "factor_diagnostics": (ep.factor_diagnostics, quality_sql.FACTOR_DIAGNOSTICS_SQL),
    "validation_issues": (ep.validation_issues, quality_sql.VALIDATION_ISSUES_SQL),
    "quality_issue_rows": (ep.quality_issue_rows, quality_sql.QUALITY_ISSUE_ROWS_SQL),
    "validation_summary": (ep.validation_summary, quality_sql.VALIDATION_SUMMARY_SQL),
    "factor_distribution": (ep.factor_distribution, quality_sql.FACTOR_DISTRIBUTION_SQL),
    "factor_drift": (ep.factor_drift, quality_sql.FACTOR_DRIFT_SQL),
    "rsi_market_breadth": (ep.rsi_market_breadth, quality_sql.RSI_MARKET_BREADTH_SQL),
    "run_status": (ep.run_status, quality_sql.RUN_STATUS_SQL),
    "staging_summary": (ep.staging_summary, quality_sql.STAGING_SUMMARY_SQL),
    "factor_coverage": (ep.factor_coverage, quality_sql.FACTOR_COVERAGE_SQL),
    "factor_matrix": (ep.factor_matrix, reports_sql.FACTOR_MATRIX_SQL),
    "stack_factors": (ep.stack_factors, reports_sql.STACK_FACTORS_SQL),
    "factors_due": (ep.factors_due, reports_sql.FACTORS_DUE_SQL),
    "factor_catalog": (ep.factor_catalog, reports_sql.FACTOR_CATALOG_SQL),
    "seed_factor_catalog": (ep.seed_factor_catalog, reports_sql.SEED_FACTOR_CATALOG_SQL),
    "compute_factors": (ep.compute_factors, factor_run_sql.COMPUTE_FACTORS_SQL),
    "daily_factor_run": (ep.daily_factor_run, factor_run_sql.DAILY_FACTOR_RUN_SQL),
    "log_factor_run": (ep.log_factor_run, factor_run_sql.LOG_FACTOR_RUN_SQL),
    "backfill_factors": (ep.backfill_factors, factor_run_sql.BACKFILL_FACTORS_SQL),
    "factor_history_panel": (ep.factor_history_panel, factor_run_sql.FACTOR_HISTORY_PANEL_SQL),
    "recent_prices": (ep.recent_prices, prices_sql.RECENT_PRICES_SQL),
    "factor_report": (ep.factor_report, report_job_sql.FACTOR_REPORT_SQL),
    "export_factor_csv": (ep.export_factor_csv, report_job_sql.EXPORT_FACTOR_CSV_SQL),
    "cross_factor_screen": (ep.cross_factor_screen, report_job_sql.CROSS_FACTOR_SCREEN_SQL),
    "factor_quality_report": (ep.factor_quality_report, report_job_sql.FACTOR_QUALITY_REPORT_SQL),
    "factor_sanity_checks": (ep.factor_sanity_checks, report_job_sql.FACTOR_SANITY_CHECKS_SQL),
    "factor_correlation": (ep.factor_correlation, report_job_sql.FACTOR_CORRELATION_SQL),
    "rsi_signal": (ep.rsi_signal, report_job_sql.RSI_SIGNAL_SQL),
    "value_style": (ep.value_style, report_job_sql.VALUE_STYLE_SQL),
    "earnings_yield": (ep.earnings_yield, value_sql.EARNINGS_YIELD_SQL),
    "volatility_60": (ep.volatility_60, returns_sql.VOLATILITY_60_SQL),
    "residual_momentum": (ep.residual_momentum, returns_sql.RESIDUAL_MOMENTUM_SQL),
    "time_series_momentum": (ep.time_series_momentum, returns_sql.TIME_SERIES_MOMENTUM_SQL),
    "peg_ratio": (ep.peg_ratio, valuation_sql.PEG_RATIO_SQL),
    "factor_stability": (ep.factor_stability, factor_panel_sql.FACTOR_STABILITY_SQL),
    "factor_backtest": (ep.factor_backtest, backtest_sql.FACTOR_BACKTEST_SQL),
    "integrity_audit": (ep.integrity_audit, integrity_sql.INTEGRITY_AUDIT_SQL),
    "publish_daily_factors": (ep.publish_daily_factors, publish_sql.PUBLISH_DAILY_FACTORS_SQL),
}

CORE = ["load_daily_prices", "load_filings", "ttm_financials", "market_metrics_load", "momentum_12_1",
        "rsi_14", "residual_momentum", "factor_backtest", "peg_ratio", "upsert_factor_values", "standardize_factors", "daily_factor_run", "factor_report"]


def _check(spark, folder, name):
    query, sql = CASES[name]
    got = query(spark, folder).toPandas()
    want = duckdb_over(folder).execute(sql).df()
    assert not differences(got, want), differences(got, want)
    return got


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", CORE)
def test_core_query_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ["load_daily_prices", "market_metrics_load", "momentum_12_1", "rsi_14",
                                  "ttm_financials", "standardize_factors", "factor_report"])
def test_results_are_not_trivially_null(spark, odd_dir, name):
    got = CASES[name][0](spark, odd_dir).toPandas()
    assert len(got) > 0
    numeric = got.select_dtypes("number")
    assert numeric.notna().any().any()
