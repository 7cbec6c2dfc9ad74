"""Query parameters: symbol lists ignore case and white space, date bounds
are inclusive, and bounded results equal filters of the unbounded ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from factorlake import entrypoints as ep
from factorlake.session import fresh_dir


def rows(df):
    return sorted(df.collect())


def test_price_history_bounds_and_symbols(spark, odd_dir):
    full = ep.price_history(spark, odd_dir)
    some = [r.symbol for r in full.select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    asked = [f"  {s.lower()} " for s in some]
    start, end = dt.date(2024, 3, 1), dt.date(2024, 6, 28)
    got = ep.price_history(spark, odd_dir, symbols=asked, start=start, end=end)
    want = full.where(F.col("symbol").isin(some) & F.col("date").between(start, end))
    assert rows(got) == rows(want) and len(rows(got)) > 0


def test_factor_history_range_and_name_normalization(spark, odd_dir):
    full = ep.factor_history(spark, odd_dir, factor_name="rsi_14")
    got = ep.factor_history(spark, odd_dir, factor_name=" RSI_14 ", start="2025-01-01", end="2025-12-31")
    want = full.where(F.col("date").between(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
    assert rows(got) == rows(want)


def test_market_metrics_on_a_date_without_trading_is_empty_with_columns(spark, small_dir):
    got = ep.market_metrics_on_date(spark, small_dir, as_of="2025-12-25")
    assert got.count() == 0 and "pe_ratio_ttm" in got.columns


def test_incremental_metrics_equal_the_full_load_in_range(spark, small_dir):
    full = ep.market_metrics_load(spark, small_dir)
    part = ep.append_new_market_metrics(spark, small_dir, start="2025-01-01", end="2025-03-31")
    want = full.where(F.col("date").between(dt.date(2025, 1, 1), dt.date(2025, 3, 31)))
    assert rows(part) == rows(want.select(*part.columns))
    folder = fresh_dir(spark, "incremental-metrics")
    first = ep.append_new_market_metrics(spark, small_dir, start="2025-01-01", end="2025-02-14", warehouse=folder).count()
    rest = ep.append_new_market_metrics(spark, small_dir, start="2025-01-01", end="2025-03-31", warehouse=folder)
    assert rest.count() == part.count() - first
    again = ep.append_new_market_metrics(spark, small_dir, start="2025-01-01", end="2025-03-31", warehouse=folder)
    assert again.count() == 0
    assert spark.read.parquet(f"{folder}/fact_market_metrics").count() == part.count()
