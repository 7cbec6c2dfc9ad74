"""Value, quality and example point-in-time factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit, midnight
from factorlake.functions.numeric import finite_or_null, guarded_div, positive
from factorlake.operators.fundamentals import latest_filing_per_symbol
from factorlake.sources.filings import quarterly_filings


def book_to_market(metrics: DataFrame, as_of) -> DataFrame:
    """1 / P/B of each symbol's latest row with a non-null P/B dated <= as_of.

    NULL when the symbol has no such row or that P/B is not positive; an older
    positive P/B is never used as a fallback."""
    d = date_lit(as_of)
    latest = (metrics.where(F.col("date") <= d).groupBy("symbol")
              .agg(F.max_by("pb_ratio", F.when(F.col("pb_ratio").isNotNull(), F.col("date"))).alias("pb")))
    return latest.select("symbol", d.alias("date"),
                         finite_or_null(F.when(positive(F.col("pb")), 1.0 / F.col("pb"))).alias("value"))


def book_to_market_on_date(metrics: DataFrame, as_of) -> DataFrame:
    """1 / P/B from the metrics row dated exactly ``as_of`` (the daily run's
    definition); NULL when P/B is missing or not positive."""
    d = date_lit(as_of)
    return (metrics.where(F.col("date") == d)
            .select("symbol", d.alias("date"),
                    finite_or_null(F.when(positive(F.col("pb_ratio")), 1.0 / F.col("pb_ratio"))).alias("value")))


def latest_pb(metrics: DataFrame, as_of) -> DataFrame:
    """Per symbol the latest metrics row dated <= as_of with a non-null P/B."""
    d = date_lit(as_of)
    rows = metrics.where((F.col("date") <= d) & F.col("pb_ratio").isNotNull())
    best = rows.groupBy("symbol").agg(F.max_by(F.struct("date", "pb_ratio", "close_price"), F.col("date")).alias("r"))
    return best.select("symbol", "r.date", "r.pb_ratio", "r.close_price")


def last_value_factor(prices: DataFrame, as_of) -> DataFrame:
    """Example user factor: the last non-null close dated <= as_of."""
    d = date_lit(as_of)
    return (prices.where(F.col("date") <= d).groupBy("symbol")
            .agg(F.max_by("close_price", F.when(F.col("close_price").isNotNull(), F.col("date"))).alias("value"))
            .select("symbol", d.alias("date"), "value"))


def book_to_market_fundamental(prices: DataFrame, clean_filings: DataFrame, as_of) -> DataFrame:
    """total_equity / shares_outstanding / close from the latest quarterly
    filing public at ``as_of`` and the close on ``as_of``."""
    d = date_lit(as_of)
    today = prices.where(F.col("date") == d).select("symbol", "close_price")
    q = latest_filing_per_symbol(quarterly_filings(clean_filings), as_of).select(
        "symbol", "total_equity", "shares_outstanding")
    j = today.join(q, "symbol", "left")
    shares = F.col("shares_outstanding").cast("double")
    value = F.when(F.col("total_equity").isNotNull() & positive(shares) & positive(F.col("close_price")),
                   F.col("total_equity") / shares / F.col("close_price"))
    return j.select("symbol", d.alias("date"), value.alias("value"))


def earnings_yield(prices: DataFrame, ttm: DataFrame, as_of) -> DataFrame:
    """Trailing diluted earnings per share over the close on ``as_of``, from the
    latest trailing-twelve-month record public by then; losses are negative."""
    d = date_lit(as_of)
    public = ttm.where(F.col("accepted_date") <= midnight(d)).groupBy("symbol").agg(
        F.max_by("ttm_eps_diluted", F.struct("accepted_date", "calculation_date")).alias("_earnings"))
    today = prices.where(F.col("date") == d).select("symbol", "close_price").join(public, "symbol", "left")
    return today.select("symbol", d.alias("date"), guarded_div(F.col("_earnings"), F.col("close_price")).alias("value"))


def gross_profitability(clean_filings: DataFrame, as_of) -> DataFrame:
    """(revenue - cost_of_revenue) / total_assets of the latest filing of
    any period type public at ``as_of``."""
    d = date_lit(as_of)
    f = latest_filing_per_symbol(clean_filings, as_of)
    value = F.when(F.col("revenue").isNotNull() & F.col("cost_of_revenue").isNotNull()
                   & positive(F.col("total_assets")),
                   (F.col("revenue") - F.col("cost_of_revenue")) / F.col("total_assets"))
    return f.select("symbol", d.alias("date"), value.alias("value"))
