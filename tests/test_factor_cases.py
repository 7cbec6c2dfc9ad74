"""Hand-computed cases for the factors, on small panels built here.

All prices, filings and loads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from factorlake.operators import technical, value
from factorlake.operators.cross_section import standardize_factors
from factorlake.operators.quality import factor_diagnostics, factor_distribution, validation_issues, validation_summary

D0 = dt.date(2025, 1, 1)


def panel(spark, closes, symbol="AAA", start=D0):
    rows = [(symbol, start + dt.timedelta(days=i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, adj_close double")


def factor_at_end(spark, closes, name):
    df = panel(spark, closes)
    end = D0 + dt.timedelta(days=len(closes) - 1)
    rows = technical.price_factor(df, name, end, lookback_days=10_000).collect()
    return rows[0]["value"]


def steps(start, changes):
    out = [start]
    for c in changes:
        out.append(out[-1] + c)
    return out


def test_wilder_rsi_fixture(spark):
    closes = steps(100.0, [1.0] * 10 + [-2.0] * 4)
    assert factor_at_end(spark, closes, "rsi_14") == pytest.approx(55.555556, abs=1e-6)


def test_simple_rsi_averages_over_up_and_down_days_only(spark):
    closes = steps(100.0, [1.0] * 10 + [-2.0] * 4)
    assert factor_at_end(spark, closes, "rsi_14_simple") == pytest.approx(33.333333, abs=1e-6)


def test_sma_rsi_fixture_and_next_change(spark):
    closes = steps(100.0, [1.0] * 10 + [-2.0] * 4)
    assert factor_at_end(spark, closes, "rsi_14_sma") == pytest.approx(55.555556, abs=1e-6)
    assert factor_at_end(spark, steps(100.0, [1.0] * 10 + [-2.0] * 4 + [3.0]), "rsi_14_sma") == pytest.approx(60.0)


def test_rsi_needs_fifteen_rows_and_flat_series_is_100(spark):
    assert factor_at_end(spark, [100.0] * 14, "rsi_14") is None
    assert factor_at_end(spark, [100.0] * 15, "rsi_14") == 100.0
    # A null price counts as a row with zero change.
    assert factor_at_end(spark, [100.0] * 7 + [None] + [100.0] * 7, "rsi_14") == 100.0


def test_wilder_rsi_matches_a_plain_python_recurrence(spark):
    closes = [100 + 10 * math.sin(i / 3.0) + i * 0.1 for i in range(60)]
    x = [b - a for a, b in zip(closes, closes[1:])]
    g = sum(max(v, 0) for v in x[:14]) / 14
    lo = sum(max(-v, 0) for v in x[:14]) / 14
    for v in x[14:]:
        g, lo = (g * 13 + max(v, 0)) / 14, (lo * 13 + max(-v, 0)) / 14
    expected = 100 - 100 / (1 + g / lo)
    got = factor_at_end(spark, closes, "rsi_14")
    assert got == pytest.approx(expected, rel=1e-12)
    assert 0 <= got <= 100


def test_momentum_fixture_and_guards(spark):
    assert factor_at_end(spark, list(range(1, 254)), "momentum_12_1") == pytest.approx(231.0)
    assert factor_at_end(spark, list(range(1, 253)), "momentum_12_1") is None
    base_null = [None] + list(range(2, 254))
    assert factor_at_end(spark, base_null, "momentum_12_1") is None
    base_zero = [0.0] + list(range(2, 254))
    assert factor_at_end(spark, base_zero, "momentum_12_1") is None


def metrics(spark, pbs):
    rows = [("AAA", D0 + dt.timedelta(days=i), pb, 10.0) for i, pb in enumerate(pbs)]
    return spark.createDataFrame(rows, "symbol string, date date, pb_ratio double, close_price double")


def test_book_to_market_uses_latest_non_null_pb_without_fallback(spark):
    end = D0 + dt.timedelta(days=10)
    assert value.book_to_market(metrics(spark, [2.0, 4.0, None]), end).first()["value"] == pytest.approx(0.25)
    assert value.book_to_market(metrics(spark, [2.0, -1.0]), end).first()["value"] is None


def test_book_to_market_fundamental_fixture(spark):
    prices = spark.createDataFrame([("AAA", D0, 195.0)], "symbol string, date date, close_price double")
    filings = spark.createDataFrame(
        [("AAA", 1, dt.date(2024, 9, 30), dt.datetime(2024, 10, 30, 16, 5), "Q3", 50e9, 15_500_000_000)],
        "symbol string, financial_key bigint, fiscal_date date, accepted_date timestamp_ntz, "
        "period_type string, total_equity double, shares_outstanding bigint")
    got = value.book_to_market_fundamental(prices, filings, D0).first()["value"]
    assert got == pytest.approx(0.016543, abs=1e-6)


def test_filing_accepted_after_midnight_is_seen_the_next_day(spark):
    prices = spark.createDataFrame([("AAA", D0, 195.0)], "symbol string, date date, close_price double")
    filings = spark.createDataFrame(
        [("AAA", 1, dt.date(2024, 9, 30), dt.datetime(2025, 1, 1, 16, 5), "Q3", 50e9, 15_500_000_000)],
        "symbol string, financial_key bigint, fiscal_date date, accepted_date timestamp_ntz, "
        "period_type string, total_equity double, shares_outstanding bigint")
    assert value.book_to_market_fundamental(prices, filings, D0).first()["value"] is None
    nxt = prices.withColumn("date", F.lit(D0 + dt.timedelta(days=1)))
    assert value.book_to_market_fundamental(nxt, filings, D0 + dt.timedelta(days=1)).first()["value"] is not None


def test_last_value_factor_skips_trailing_nulls(spark):
    rows = [("AAA", D0 + dt.timedelta(days=i), c) for i, c in enumerate([150.0, 151.0, 152.0, None])]
    prices = spark.createDataFrame(rows, "symbol string, date date, close_price double")
    assert value.last_value_factor(prices, D0 + dt.timedelta(days=5)).first()["value"] == 152.0


def staging(spark, values, factor="f", date=D0):
    rows = [(f"S{i:03d}", date, factor, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, factor_name string, factor_value double")


def test_factor_diagnostics_fixture(spark):
    r = factor_diagnostics(staging(spark, [152, 302, float("nan"), 0])).first()
    assert (r.total, r.null_count, r.inf_count, r.zero_count, r.distinct_count) == (4, 1, 0, 1, 3)
    assert r["mean"] == pytest.approx(151.333333, abs=1e-6)
    assert r["std"] == pytest.approx(151.001104, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == (pytest.approx(76), pytest.approx(152), pytest.approx(227))


def test_distribution_skew_is_bias_corrected(spark):
    r = factor_distribution(staging(spark, [1, 2, 4, 10, None, float("inf")])).first()
    assert r["skew"] == pytest.approx(1.469, abs=1e-3)
    assert r["missing_share"] == pytest.approx(1 / 6)
    assert r["inf_count"] == 1
    assert factor_distribution(staging(spark, [3, 3, 3])).first()["skew"] is None


def test_outlier_needs_more_than_five_sample_deviations(spark):
    issues = validation_issues(staging(spark, [0] * 26 + [1])).collect()
    assert [i.issue for i in issues] == ["outlier"]
    assert issues[0].identifier == "S026_2025-01-01"
    assert validation_issues(staging(spark, [0] * 25 + [1])).count() == 0


def test_batch_issue_thresholds(spark):
    five = validation_summary(staging(spark, [1.0] * 95 + [None] * 5)).first()
    six = validation_summary(staging(spark, [1.0] * 94 + [None] * 6)).first()
    assert (five.nan_issue, six.nan_issue) == (False, True)
    assert five.valid == 95 and five.invalid == 5


def test_standardize_sign_law_ties_and_single_rows(spark):
    vals = [3.0, 1.0, 1.0, 7.0, -2.0]
    pos = {r.symbol: r for r in standardize_factors(staging(spark, vals)).collect()}
    neg = {r.symbol: r for r in standardize_factors(staging(spark, [-v for v in vals])).collect()}
    for s in pos:
        assert pos[s].z_score == pytest.approx(-neg[s].z_score)
    assert pos["S001"].percentile_rank == pos["S002"].percentile_rank == pytest.approx(0.25)
    one = standardize_factors(staging(spark, [5.0])).first()
    assert (one.z_score, one.percentile_rank) == (0.0, 0.0)
    flat = standardize_factors(staging(spark, [2.0, 2.0])).collect()
    assert all(r.z_score == 0.0 for r in flat)
