"""Reference SQL for the clean filings and their coverage."""

from factorlake.functions.sqltext import with_views

AMOUNTS = """revenue, cost_of_revenue, gross_profit, operating_expenses, operating_income,
       net_income, eps, eps_diluted, shares_outstanding, total_assets, current_assets,
       total_liabilities, current_liabilities, total_equity, cash_and_equivalents, total_debt,
       net_debt, operating_cash_flow, investing_cash_flow, financing_cash_flow, free_cash_flow,
       capital_expenditures, dividends_paid"""

# One row per financial key with a known company and a valid period type.
CLEAN_FILINGS_SQL = f"""
SELECT DISTINCT f.financial_key, f.company_key, upper(trim(c.symbol)) AS symbol,
       CAST(strptime(CAST(f.fiscal_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS fiscal_date,
       f.accepted_date, upper(trim(f.period_type)) AS period_type,
       {AMOUNTS}
FROM filings f JOIN company_versions c ON f.company_key = c.company_key
WHERE upper(trim(f.period_type)) IN ('Q1', 'Q2', 'Q3', 'Q4', 'FY')
"""


def over_clean_filings(body: str, **more: str) -> str:
    return with_views(body, clean_filings=CLEAN_FILINGS_SQL, **more)


QUARTERLY_FILINGS_SQL = over_clean_filings("""
SELECT financial_key, symbol, fiscal_date, period_type, accepted_date
FROM clean_filings WHERE period_type IN ('Q1', 'Q2', 'Q3', 'Q4')
""")

FUNDAMENTAL_COVERAGE_SQL = over_clean_filings("""
SELECT symbol, count(*) AS filings, min(fiscal_date) AS first_fiscal_date,
       max(fiscal_date) AS last_fiscal_date, count(DISTINCT period_type) AS period_types
FROM clean_filings GROUP BY symbol
""")
