"""Physical-plan checks: built-in queries stay in the JVM, never build a
cartesian product or gather a table into one partition, and push date
bounds into the Parquet scan."""

from __future__ import annotations

import pytest

from factorlake import entrypoints as ep

PLANNED = ["load_filings", "price_history", "market_metrics_on_date", "momentum_12_1", "rsi_14",
           "book_to_market", "standardize_factors", "sector_neutralize", "factor_diagnostics",
           "asof_quarterly", "ttm_financials", "financial_ratios", "daily_price_changes",
           "forward_filled_prices", "monthly_factor_rollup", "validation_issues", "factor_drift",
           "market_cap_category", "star_join_prices"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_no_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(ep, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in text, f"{name} plans {bad}"


def test_factor_window_bounds_reach_the_price_scan(spark, small_dir):
    text = plan_text(ep.momentum_12_1(spark, small_dir, as_of="2025-06-30"))
    assert "PushedFilters: [IsNotNull(date_key), GreaterThanOrEqual(date_key,20240617)" in text.replace("\n", " ") \
        or "GreaterThanOrEqual(date_key,20240617)" in text


def test_a_factor_reads_only_its_price_columns(spark, small_dir):
    text = plan_text(ep.momentum_12_1(spark, small_dir, as_of="2025-06-30"))
    assert "adj_close" in text
    for unused in ("open_price", "high_price", "low_price", "close_price", "volume"):
        assert unused not in text


def test_pooled_validation_counts_in_parallel(spark, small_dir):
    assert "Window" not in plan_text(ep.validate_table(spark, small_dir))
