"""Daily valuation multiples from prices and point-in-time fundamentals.

Each clean price row is matched, as of that day's midnight, to the symbol's
latest public quarterly filing (with its ratio row) and latest public TTM
record.  Both matches are made in one as-of pass (one shuffle by symbol).

The arithmetic follows the metrics table's rules: missing inputs count as 0,
a failed guard gives NULL, values are rounded half-even to two places, and the
EV multiples divide the rounded enterprise value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import midnight
from factorlake.functions.numeric import guarded_div, nan_to_null, positive, round_half_even
from factorlake.operators.asof import AsOfSide, asof_attach
from factorlake.sources.filings import quarterly_filings

METRIC_COLUMNS = [
    "symbol", "date", "company_key", "financial_key", "close_price", "fiscal_period",
    "market_cap", "enterprise_value", "pe_ratio", "pe_ratio_ttm", "pb_ratio", "ps_ratio",
    "ps_ratio_ttm", "ev_to_revenue", "ev_to_revenue_ttm", "ev_to_ebitda", "ev_to_ebit",
    "dividend_yield", "payout_ratio", "peg_ratio",
]

_Q_PAYLOAD = ["financial_key", "period_type", "fiscal_date", "accepted_date", "eps_diluted",
              "shares_outstanding", "total_debt", "cash_and_equivalents",
              "book_value_per_share", "revenue_per_share"]
_T_PAYLOAD = ["calculation_date", "accepted_date", "ttm_revenue", "ttm_net_income",
              "ttm_operating_income", "ttm_eps_diluted", "ttm_dividends_paid",
              "latest_shares_outstanding", "latest_total_debt", "latest_cash_and_equivalents"]


def quarterly_side(clean_filings: DataFrame) -> AsOfSide:
    shares = F.col("shares_outstanding").cast("double")
    q = quarterly_filings(clean_filings).withColumns({
        "book_value_per_share": guarded_div(F.col("total_equity"), shares),
        "revenue_per_share": guarded_div(F.col("revenue"), shares)})
    return AsOfSide(q, "accepted_date", _Q_PAYLOAD, "q", tie_break=["fiscal_date", "financial_key"])


def ttm_side(ttm: DataFrame) -> AsOfSide:
    return AsOfSide(ttm, "accepted_date", _T_PAYLOAD, "t", tie_break=["calculation_date"])


def attach_fundamentals(prices: DataFrame, sides: list[AsOfSide]) -> DataFrame:
    """Prices with struct columns of the latest public filing/TTM record."""
    return asof_attach(prices, ["symbol"], midnight(F.col("date")), sides)


def _zero(c: Column) -> Column:
    """Missing counts as 0 (the metrics' fallback rule)."""
    return F.coalesce(nan_to_null(c).cast("double"), F.lit(0.0))


def _nonzero_or(first: Column, second: Column) -> Column:
    """The first value unless missing or 0, else the second, else 0."""
    a = nan_to_null(first).cast("double")
    return F.coalesce(F.when(a != 0, a), nan_to_null(second).cast("double"), F.lit(0.0))


def pb_ratio_expr(close: Column, book_value_per_share: Column) -> Column:
    """close / book value per share, rounded half-even to 2 places, when the
    book value is positive; a missing close counts as 0."""
    bvps = _zero(book_value_per_share)
    return F.when(positive(bvps), round_half_even(_zero(close) / bvps))


def price_to_book(prices: DataFrame, clean_filings: DataFrame) -> DataFrame:
    """(symbol, date, close_price, pb_ratio) for every price row with a public
    quarterly filing: the rows and P/B values of the metrics table.  A TTM
    record is public only once its four quarters are, so every metrics row
    has a quarterly match, and P/B needs nothing else: only the quarterly
    side goes through the as-of join."""
    attached = attach_fundamentals(prices.select("symbol", "date", "close_price"),
                                   [quarterly_side(clean_filings)])
    return attached.where(F.col("q").isNotNull()).select(
        "symbol", "date", "close_price",
        pb_ratio_expr(F.col("close_price"), F.col("q.book_value_per_share")).alias("pb_ratio"))


def valuation_metrics(attached: DataFrame) -> DataFrame:
    """Compute the metrics from prices carrying ``q`` and ``t`` structs."""
    close = _zero(F.col("close_price"))
    shares = _nonzero_or(F.col("t.latest_shares_outstanding"), F.col("q.shares_outstanding"))
    debt = _nonzero_or(F.col("t.latest_total_debt"), F.col("q.total_debt"))
    cash = _nonzero_or(F.col("t.latest_cash_and_equivalents"), F.col("q.cash_and_equivalents"))
    q_eps, t_eps = _zero(F.col("q.eps_diluted")), _zero(F.col("t.ttm_eps_diluted"))
    bvps, rps = _zero(F.col("q.book_value_per_share")), _zero(F.col("q.revenue_per_share"))
    ttm_rev, ttm_oi = _zero(F.col("t.ttm_revenue")), _zero(F.col("t.ttm_operating_income"))
    ttm_ni, ttm_div = _zero(F.col("t.ttm_net_income")), _zero(F.col("t.ttm_dividends_paid"))

    base = attached.where(F.col("q").isNotNull() | F.col("t").isNotNull()).select(
        "symbol", "date", "company_key", F.col("q.financial_key").alias("financial_key"),
        "close_price", F.coalesce(F.upper(F.when(F.col("q.period_type") != "", F.col("q.period_type"))),
                                  F.lit("TTM")).alias("fiscal_period"),
        close.alias("_close"), shares.alias("_shares"), debt.alias("_debt"), cash.alias("_cash"),
        q_eps.alias("_q_eps"), t_eps.alias("_t_eps"), bvps.alias("_bvps"), rps.alias("_rps"),
        ttm_rev.alias("_ttm_rev"), ttm_oi.alias("_ttm_oi"), ttm_ni.alias("_ttm_ni"),
        ttm_div.alias("_ttm_div"))

    c, s = F.col("_close"), F.col("_shares")
    sized = positive(c) & positive(s)
    cap = c * s
    ev = F.when(sized, round_half_even(cap + F.col("_debt") - F.col("_cash")))
    with_ev = base.withColumn("market_cap", F.when(sized, round_half_even(cap))).withColumn("enterprise_value", ev)
    e = F.col("enterprise_value")
    ev_ok = positive(e)
    r2 = round_half_even
    return with_ev.select(
        "symbol", "date", "company_key", "financial_key", "close_price", "fiscal_period",
        "market_cap", "enterprise_value",
        F.when(positive(F.col("_q_eps")), r2(c / F.col("_q_eps"))).alias("pe_ratio"),
        F.when(positive(F.col("_t_eps")), r2(c / F.col("_t_eps"))).alias("pe_ratio_ttm"),
        pb_ratio_expr(F.col("close_price"), F.col("_bvps")).alias("pb_ratio"),
        F.when(positive(F.col("_rps")), r2(c / F.col("_rps"))).alias("ps_ratio"),
        F.when(positive(F.col("_ttm_rev")) & positive(s), r2(c / (F.col("_ttm_rev") / s))).alias("ps_ratio_ttm"),
        F.when(ev_ok & positive(F.col("_rps")) & positive(s), r2(e / (F.col("_rps") * s))).alias("ev_to_revenue"),
        F.when(ev_ok & positive(F.col("_ttm_rev")), r2(e / F.col("_ttm_rev"))).alias("ev_to_revenue_ttm"),
        F.when(ev_ok & positive(F.col("_ttm_oi")), r2(e / F.col("_ttm_oi"))).alias("ev_to_ebitda"),
        F.when(ev_ok & positive(F.col("_ttm_oi")), r2(e / F.col("_ttm_oi"))).alias("ev_to_ebit"),
        F.when(positive(c) & (F.col("_ttm_div") < 0) & positive(s),
               r2(F.abs(F.col("_ttm_div")) / s / c * 100)).alias("dividend_yield"),
        F.when(positive(F.col("_ttm_ni")) & (F.col("_ttm_div") < 0),
               r2(F.abs(F.col("_ttm_div")) / F.col("_ttm_ni") * 100)).alias("payout_ratio"),
        F.lit(None).cast("double").alias("peg_ratio"),
    )


def market_metrics(prices: DataFrame, clean_filings: DataFrame,
                   ttm: DataFrame) -> DataFrame:
    """Valuation metrics for every price row that has a public quarterly
    filing or TTM record."""
    attached = attach_fundamentals(prices, [quarterly_side(clean_filings), ttm_side(ttm)])
    return valuation_metrics(attached)


EARNINGS_ZERO = 1e-6  # sums and growth rates this close to 0 are rounding
LEAST_GROWTH = 0.01


def peg_ratio(prices: DataFrame, clean_filings: DataFrame, ttm: DataFrame) -> DataFrame:
    """(symbol, date, eps_growth, peg_ratio) for every metrics row: the trailing
    P/E over the percent growth of trailing earnings since a year before.

    The record of a year before is joined to each trailing record first; whether
    it was public yet is decided on the price's day."""
    before = ttm.select("symbol", F.last_day(F.add_months("calculation_date", 12)).alias("calculation_date"),
                        F.col("accepted_date").alias("_accepted"), F.col("ttm_eps_diluted").alias("_eps"))
    records = ttm.select("symbol", "calculation_date", "accepted_date", "ttm_eps_diluted").join(before, ["symbol", "calculation_date"], "left")
    filed = AsOfSide(quarterly_filings(clean_filings), "accepted_date", ["financial_key"], "q", tie_break=["fiscal_date", "financial_key"])
    latest = AsOfSide(records, "accepted_date", ["calculation_date", "ttm_eps_diluted", "_accepted", "_eps"], "t", tie_break=["calculation_date"])
    attached = attach_fundamentals(prices.select("symbol", "date", "close_price"), [filed, latest]).where(F.col("q").isNotNull() | F.col("t").isNotNull())

    def settled(c: Column) -> Column:
        return F.when(F.abs(c) <= EARNINGS_ZERO, F.lit(0.0)).otherwise(c)

    now = settled(F.col("t.ttm_eps_diluted"))
    then = settled(F.when(F.col("t._accepted") <= midnight(F.col("date")), F.col("t._eps")))
    rows = attached.select("symbol", "date", "close_price", now.alias("_now"), settled(F.when(then > 0, 100 * (now / then - 1))).alias("eps_growth"))
    close, growth = F.col("close_price"), F.col("eps_growth")
    return rows.select("symbol", "date", "eps_growth", F.when(positive(close) & positive(F.col("_now")) & (growth >= LEAST_GROWTH),
                                                              close / F.col("_now") / growth).alias("peg_ratio"))
