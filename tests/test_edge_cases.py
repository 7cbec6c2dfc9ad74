"""Hand-computed edge cases for valuation, point-in-time lookups, TTM,
correlations and factor checks.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.operators.asof import AsOfSide, asof_attach
from factorlake.operators.custom import CustomFactor, MissingColumnsError
from factorlake.operators.fundamentals import ttm_financials
from factorlake.operators.reports import factor_correlation
from factorlake.operators.valuation import valuation_metrics
from factorlake.sources.filings import AMOUNT_COLUMNS, CLEAN_FILING_COLUMNS
from tests.test_factor_cases import factor_at_end, steps

Q_TYPE = ("struct<financial_key:bigint, period_type:string, fiscal_date:date, accepted_date:timestamp_ntz, "
          "eps_diluted:double, shares_outstanding:bigint, total_debt:double, cash_and_equivalents:double, "
          "book_value_per_share:double, revenue_per_share:double>")
T_TYPE = ("struct<calculation_date:date, accepted_date:timestamp_ntz, ttm_revenue:double, ttm_net_income:double, "
          "ttm_operating_income:double, ttm_eps_diluted:double, ttm_dividends_paid:double, "
          "latest_shares_outstanding:bigint, latest_total_debt:double, latest_cash_and_equivalents:double>")


def attached(spark, close):
    q = (7, "Q3", dt.date(2024, 9, 30), dt.datetime(2024, 10, 30), 1.0, 90, 300.0, 50.0, 20.0, 10.0)
    t = (dt.date(2024, 9, 30), dt.datetime(2024, 10, 30), 4000.0, 500.0, 650.0, 5.0, -100.0, 100, 0.0, 100.0)
    return spark.createDataFrame([("AAA", dt.date(2024, 11, 1), 1, close, q, t)],
                                 f"symbol string, date date, company_key bigint, close_price double, q {Q_TYPE}, t {T_TYPE}")


def test_valuation_fixture(spark):
    r = valuation_metrics(attached(spark, 50.0)).first()
    assert (r.market_cap, r.enterprise_value) == (5000.0, 5200.0)
    assert (r.pe_ratio, r.pe_ratio_ttm, r.pb_ratio, r.ps_ratio, r.ps_ratio_ttm) == (50.0, 10.0, 2.5, 5.0, 1.25)
    assert (r.ev_to_revenue, r.ev_to_revenue_ttm, r.ev_to_ebitda, r.ev_to_ebit) == (5.2, 1.3, 8.0, 8.0)
    assert (r.dividend_yield, r.payout_ratio, r.peg_ratio) == (2.0, 20.0, None)
    assert r.fiscal_period == "Q3" and r.financial_key == 7


def test_valuation_with_missing_close_counts_it_as_zero(spark):
    r = valuation_metrics(attached(spark, None)).first()
    assert r.market_cap is None and r.enterprise_value is None
    assert r.ev_to_revenue is None and r.ev_to_ebit is None and r.dividend_yield is None
    assert (r.pe_ratio, r.pb_ratio, r.ps_ratio, r.payout_ratio) == (0.0, 0.0, 0.0, 20.0)
    assert r.close_price is None


def test_rsi_on_falling_prices_and_after_a_rebound(spark):
    assert factor_at_end(spark, [100.0 - i for i in range(15)], "rsi_14") == 0.0
    assert factor_at_end(spark, [100.0 - i for i in range(15)], "rsi_14_simple") == 0.0
    closes = steps(100.0, [1.0] * 10 + [-2.0] * 4 + [3.0])
    assert factor_at_end(spark, closes, "rsi_14") == pytest.approx(62.318841, abs=1e-6)
    assert factor_at_end(spark, closes, "rsi_14_simple") == pytest.approx(37.5)


def test_newer_filing_with_missing_eps_does_not_inherit_the_older_value(spark):
    prices = spark.createDataFrame([("AAA", dt.date(2023, 10, 30)), ("AAA", dt.date(2023, 10, 31)),
                                    ("AAA", dt.date(2023, 11, 20)), ("BBB", dt.date(2023, 10, 30))],
                                   "symbol string, date date")
    filings = spark.createDataFrame([
        ("AAA", 1, dt.datetime(2023, 8, 1, 16, 5), 2.0),
        ("AAA", 2, dt.datetime(2023, 10, 30, 16, 5), None),
        ("BBB", 3, dt.datetime(2023, 10, 30, 0, 0), 4.0),
    ], "symbol string, financial_key bigint, accepted_date timestamp_ntz, eps_diluted double")
    side = AsOfSide(filings, "accepted_date", ["financial_key", "eps_diluted"], "q", ["financial_key"])
    out = {(r.symbol, r.date): r.q for r in asof_attach(prices, ["symbol"], F.col("date"), [side]).collect()}
    assert out[("AAA", dt.date(2023, 10, 30))].financial_key == 1
    assert out[("AAA", dt.date(2023, 10, 31))].financial_key == 2
    assert out[("AAA", dt.date(2023, 11, 20))].eps_diluted is None
    assert out[("BBB", dt.date(2023, 10, 30))].financial_key == 3


def filing_rows(spark, quarters):
    rows = []
    for i, (period, fiscal) in enumerate(quarters):
        amounts = {c: 1.0 for c in AMOUNT_COLUMNS}
        amounts["shares_outstanding"] = 10
        rows.append({"financial_key": i + 1, "company_key": 1, "symbol": "AAA", "fiscal_date": fiscal,
                     "accepted_date": dt.datetime.combine(fiscal + dt.timedelta(days=30), dt.time(16, 5)),
                     "period_type": period, **amounts})
    schema = ("financial_key bigint, company_key bigint, symbol string, fiscal_date date, accepted_date timestamp_ntz, "
              "period_type string, " + ", ".join(
                  f"{c} {'bigint' if c == 'shares_outstanding' else 'double'}" for c in AMOUNT_COLUMNS))
    return spark.createDataFrame([tuple(r[c] for c in CLEAN_FILING_COLUMNS) for r in rows], schema)


def test_ttm_needs_four_consecutive_quarters(spark):
    gap = [("Q1", dt.date(2023, 3, 31)), ("Q2", dt.date(2023, 6, 30)), ("Q4", dt.date(2023, 12, 31)),
           ("Q1", dt.date(2024, 3, 31))]
    assert ttm_financials(filing_rows(spark, gap)).count() == 0
    run = [("Q1", dt.date(2023, 3, 31)), ("Q2", dt.date(2023, 6, 30)), ("Q3", dt.date(2023, 9, 30)),
           ("Q4", dt.date(2023, 12, 31)), ("FY", dt.date(2023, 12, 31))]
    out = ttm_financials(filing_rows(spark, run)).collect()
    assert len(out) == 1 and out[0].ttm_revenue == 4.0 and out[0].quarters_included == 4
    assert out[0].accepted_date == dt.datetime(2024, 1, 30, 16, 5)


def test_correlation_with_a_constant_factor_is_null(spark):
    matrix = spark.createDataFrame([("A", 0.1, 50.0, 0.3), ("B", 0.2, 50.0, 0.1), ("C", 0.4, 50.0, 0.2)],
                                   "symbol string, momentum_12_1 double, rsi_14 double, book_to_market double")
    out = {(r.factor_a, r.factor_b): r.corr for r in factor_correlation(matrix).collect()}
    assert out[("rsi_14", "momentum_12_1")] is None and out[("momentum_12_1", "rsi_14")] is None
    assert out[("momentum_12_1", "momentum_12_1")] == 1.0
    assert out[("momentum_12_1", "book_to_market")] == out[("book_to_market", "momentum_12_1")]


def test_missing_required_column_is_named(spark):
    panel = spark.createDataFrame([("AAA", 1.0)], "symbol string, price double")
    factor = CustomFactor("last_close", "example", ["close"], lambda pdf: None)
    with pytest.raises(MissingColumnsError, match="close"):
        factor.apply(panel)
