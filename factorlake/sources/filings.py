"""Clean company filings.

Filings arrive with repeated copies, amendments (a later filing of the same
period with a new key), missing quarters and untidy period types.  The clean
table has one row per financial_key, a normalized period type and the company
symbol; rows that cannot be attributed are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import date_from_key
from factorlake.sources.companies import company_symbols

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
PERIOD_TYPES = QUARTERS + ["FY"]

# Statement lines carried by every filing, in table order.
AMOUNT_COLUMNS = [
    "revenue", "cost_of_revenue", "gross_profit", "operating_expenses", "operating_income",
    "net_income", "eps", "eps_diluted", "shares_outstanding", "total_assets", "current_assets",
    "total_liabilities", "current_liabilities", "total_equity", "cash_and_equivalents",
    "total_debt", "net_debt", "operating_cash_flow", "investing_cash_flow",
    "financing_cash_flow", "free_cash_flow", "capital_expenditures", "dividends_paid",
]

CLEAN_FILING_COLUMNS = ["financial_key", "company_key", "symbol", "fiscal_date", "accepted_date",
                        "period_type"] + AMOUNT_COLUMNS


def _classified(filings: DataFrame, companies: DataFrame) -> DataFrame:
    distinct = filings.dropDuplicates(["financial_key"])  # equal keys are copies
    return (distinct.join(company_symbols(companies), "company_key", "left")
            .withColumn("period_type", F.upper(F.trim(F.col("period_type"))))
            .withColumn("fiscal_date", date_from_key(F.col("fiscal_date_key")))
            .withColumn("reject_reason",
                        F.when(~F.coalesce(F.col("period_type").isin(PERIOD_TYPES), F.lit(False)),
                               F.lit("unknown period type"))
                        .when(F.col("symbol").isNull(), F.lit("unknown company"))))


def clean_filings(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per distinct financial_key with a valid period type and a
    known company; amendments stay as their own rows."""
    return (_classified(filings, companies).where(F.col("reject_reason").isNull())
            .select(*CLEAN_FILING_COLUMNS))


def rejected_filings(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Filings kept aside, with the reason."""
    return (_classified(filings, companies).where(F.col("reject_reason").isNotNull())
            .select("financial_key", "company_key", "fiscal_date_key", "accepted_date",
                    "period_type", "reject_reason"))


def quarterly_filings(clean: DataFrame) -> DataFrame:
    """Q1-Q4 only; annual (FY) rows dropped."""
    return clean.where(F.col("period_type").isin(QUARTERS))
