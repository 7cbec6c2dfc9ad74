"""Point-in-time fundamentals: trailing twelve months, ratios and
latest-filing lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit, midnight
from factorlake.functions.numeric import guarded_div
from factorlake.sources.filings import quarterly_filings

# Flow lines summed over four quarters, and balance lines taken from the
# latest quarter, with their TTM output names.
TTM_FLOWS = ["revenue", "net_income", "operating_income", "eps_diluted", "operating_cash_flow",
             "free_cash_flow", "capital_expenditures", "dividends_paid"]
TTM_BALANCES = ["shares_outstanding", "total_assets", "total_equity", "total_debt",
                "cash_and_equivalents", "net_debt"]

TTM_COLUMNS = (["symbol", "calculation_date", "accepted_date", "quarters_included"]
               + [f"ttm_{c}" for c in TTM_FLOWS] + [f"latest_{c}" for c in TTM_BALANCES])

RATIO_COLUMNS = [
    "financial_key", "symbol", "gross_margin", "operating_margin", "net_margin", "roe", "roa",
    "roic", "asset_turnover", "inventory_turnover", "receivables_turnover", "debt_to_equity",
    "debt_to_assets", "interest_coverage", "current_ratio", "quick_ratio", "cash_ratio",
    "book_value_per_share", "revenue_per_share", "cash_per_share", "fcf_per_share",
]


def ttm_financials(clean: DataFrame) -> DataFrame:
    """Trailing-twelve-month rows from four consecutive fiscal quarters.

    Per (symbol, fiscal_date) only the first-accepted quarterly filing counts
    (ties to the smaller key), so an amendment cannot make a quarter count
    twice.  A row is emitted for a quarter whose three predecessors end
    exactly 3, 6 and 9 calendar months earlier (month ends); it becomes
    public when the last of the four was accepted.
    """
    q = quarterly_filings(clean).where(F.col("fiscal_date") == F.last_day("fiscal_date"))
    first = Window.partitionBy("symbol", "fiscal_date").orderBy("accepted_date", "financial_key")
    kept = q.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    # Quarters of one cycle only: a filing off the cycle stands in no one's way.
    w = Window.partitionBy("symbol", F.month("fiscal_date") % 3).orderBy("fiscal_date")
    lags = {k: {c: F.lag(c, k).over(w) for c in TTM_FLOWS + ["fiscal_date", "accepted_date"]}
            for k in (1, 2, 3)}
    with_lags = kept.select(
        "symbol", "fiscal_date", "accepted_date", *TTM_FLOWS, *TTM_BALANCES,
        *[lags[k][c].alias(f"_l{k}_{c}") for k in (1, 2, 3) for c in TTM_FLOWS + ["fiscal_date", "accepted_date"]])
    consecutive = F.lit(True)
    for k in (1, 2, 3):
        consecutive = consecutive & (F.col(f"_l{k}_fiscal_date") ==
                                     F.last_day(F.add_months(F.col("fiscal_date"), -3 * k)))
    sums = [(F.col(f"_l3_{c}") + F.col(f"_l2_{c}") + F.col(f"_l1_{c}") + F.col(c)).alias(f"ttm_{c}")
            for c in TTM_FLOWS]
    return (with_lags.where(F.coalesce(consecutive, F.lit(False)))
            .select("symbol", F.col("fiscal_date").alias("calculation_date"),
                    F.greatest("accepted_date", "_l1_accepted_date", "_l2_accepted_date",
                               "_l3_accepted_date").alias("accepted_date"),
                    F.lit(4).alias("quarters_included"), *sums,
                    *[F.col(c).alias(f"latest_{c}") for c in TTM_BALANCES]))


def _pct(numerator: str, denominator) -> "F.Column":
    return guarded_div(F.col(numerator), denominator) * 100


def with_opening_balances(filings: DataFrame, balances: list[str]) -> DataFrame:
    """Adds ``_avg_<balance>``: the mean of the opening and closing balance.

    The opening balance is from the symbol's filing of the same kind
    (quarterly or annual) with the latest earlier fiscal date among those
    accepted no later than this one; without one, the closing balance counts
    alone.  A symbol's filings are few, so they are held as one array."""
    past = Window.partitionBy("symbol", F.col("period_type") == "FY").orderBy("accepted_date")
    known = F.collect_list(F.struct("fiscal_date", "accepted_date", "financial_key", *balances)).over(past)
    opened = filings.withColumn("_known", known).withColumn(
        "_opening", F.array_max(F.filter("_known", lambda x: x["fiscal_date"] < F.col("fiscal_date"))))
    return opened.withColumns({
        f"_avg_{c}": F.when(F.col("_opening").isNull(), F.col(c)).otherwise((F.col(f"_opening.{c}") + F.col(c)) / 2)
        for c in balances}).drop("_known", "_opening")


def financial_ratios(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Per-filing ratios from the filings and their further lines
    (``details``; copies count once).  A ratio is NULL when its denominator
    is missing or not positive, or its numerator is missing."""
    lines = details.dropDuplicates(["financial_key"])
    base = with_opening_balances(clean.join(lines, "financial_key", "left"),
                                 ["total_equity", "total_assets", "inventory", "accounts_receivable"])
    shares = F.col("shares_outstanding").cast("double")
    after_tax = F.col("operating_income") - F.col("income_tax_expense")
    quick = F.col("current_assets") - F.col("inventory")
    return base.select(
        "financial_key", "symbol",
        _pct("gross_profit", F.col("revenue")).alias("gross_margin"),
        _pct("operating_income", F.col("revenue")).alias("operating_margin"),
        _pct("net_income", F.col("revenue")).alias("net_margin"),
        _pct("net_income", F.col("_avg_total_equity")).alias("roe"),
        _pct("net_income", F.col("_avg_total_assets")).alias("roa"),
        (guarded_div(after_tax, F.col("invested_capital")) * 100).alias("roic"),
        guarded_div(F.col("revenue"), F.col("_avg_total_assets")).alias("asset_turnover"),
        guarded_div(F.col("cost_of_revenue"), F.col("_avg_inventory")).alias("inventory_turnover"),
        guarded_div(F.col("revenue"), F.col("_avg_accounts_receivable")).alias("receivables_turnover"),
        guarded_div(F.col("total_debt"), F.col("total_equity")).alias("debt_to_equity"),
        guarded_div(F.col("total_debt"), F.col("total_assets")).alias("debt_to_assets"),
        guarded_div(F.col("operating_income"), F.col("interest_expense")).alias("interest_coverage"),
        guarded_div(F.col("current_assets"), F.col("current_liabilities")).alias("current_ratio"),
        guarded_div(quick, F.col("current_liabilities")).alias("quick_ratio"),
        guarded_div(F.col("cash_and_equivalents"), F.col("current_liabilities")).alias("cash_ratio"),
        guarded_div(F.col("total_equity"), shares).alias("book_value_per_share"),
        guarded_div(F.col("revenue"), shares).alias("revenue_per_share"),
        guarded_div(F.col("cash_and_equivalents"), shares).alias("cash_per_share"),
        guarded_div(F.col("free_cash_flow"), shares).alias("fcf_per_share"),
    )


def public_by(clean: DataFrame, as_of) -> DataFrame:
    """Filings already public at ``as_of`` 00:00."""
    return clean.where(F.col("accepted_date") <= midnight(date_lit(as_of)))


def fundamentals_as_of(clean: DataFrame, as_of) -> DataFrame:
    """Per company version, the latest filing of any period type accepted by
    ``as_of`` (ties: later fiscal_date, then larger key)."""
    w = Window.partitionBy("company_key").orderBy(F.col("accepted_date").desc(),
                                                  F.col("fiscal_date").desc(),
                                                  F.col("financial_key").desc())
    return (public_by(clean, as_of).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("company_key", "symbol", "financial_key", "fiscal_date", "period_type", "accepted_date"))


def latest_filing_per_symbol(filings: DataFrame, as_of) -> DataFrame:
    """Per symbol, the latest filing accepted by ``as_of`` 00:00 (ties: later
    fiscal_date, then larger key); all columns kept."""
    w = Window.partitionBy("symbol").orderBy(F.col("accepted_date").desc(),
                                             F.col("fiscal_date").desc(),
                                             F.col("financial_key").desc())
    return public_by(filings, as_of).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_quarter(clean: DataFrame, as_of=None) -> DataFrame:
    """Per symbol the latest quarterly filing by fiscal date (ties: later
    acceptance, then larger key), optionally limited to what was public at
    ``as_of``.  An amendment of the latest period wins over the original."""
    q = quarterly_filings(clean)
    if as_of is not None:
        q = public_by(q, as_of)
    w = Window.partitionBy("symbol").orderBy(F.col("fiscal_date").desc(), F.col("accepted_date").desc(),
                                             F.col("financial_key").desc())
    return (q.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("symbol", "financial_key", "fiscal_date", "period_type", "accepted_date",
                    "revenue", "net_income", "eps_diluted"))
