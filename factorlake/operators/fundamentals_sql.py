"""Reference SQL for TTM fundamentals, filing ratios and latest-filing lookups."""

from factorlake.functions.sqltext import with_views
from factorlake.sources.filings_sql import CLEAN_FILINGS_SQL

_FLOWS = ["revenue", "net_income", "operating_income", "eps_diluted", "operating_cash_flow",
          "free_cash_flow", "capital_expenditures", "dividends_paid"]
_BALANCES = ["shares_outstanding", "total_assets", "total_equity", "total_debt",
             "cash_and_equivalents", "net_debt"]

# Four consecutive quarter ends found by self-joins at 3, 6 and 9 months back;
# sums add the quarters oldest first.
TTM_BODY = f"""
SELECT q0.symbol, q0.fiscal_date AS calculation_date,
       greatest(q0.accepted_date, q1.accepted_date, q2.accepted_date, q3.accepted_date) AS accepted_date,
       CAST(4 AS INTEGER) AS quarters_included,
       {", ".join(f"q3.{c} + q2.{c} + q1.{c} + q0.{c} AS ttm_{c}" for c in _FLOWS)},
       {", ".join(f"q0.{c} AS latest_{c}" for c in _BALANCES)}
FROM first_quarters q0
JOIN first_quarters q1 ON q1.symbol = q0.symbol
 AND q1.fiscal_date = last_day(CAST(q0.fiscal_date - INTERVAL 3 MONTH AS DATE))
JOIN first_quarters q2 ON q2.symbol = q0.symbol
 AND q2.fiscal_date = last_day(CAST(q0.fiscal_date - INTERVAL 6 MONTH AS DATE))
JOIN first_quarters q3 ON q3.symbol = q0.symbol
 AND q3.fiscal_date = last_day(CAST(q0.fiscal_date - INTERVAL 9 MONTH AS DATE))
WHERE q0.fiscal_date = last_day(q0.fiscal_date)
"""

FIRST_QUARTERS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, fiscal_date
                               ORDER BY accepted_date, financial_key) AS rn
  FROM clean_filings WHERE period_type IN ('Q1', 'Q2', 'Q3', 'Q4')
) WHERE rn = 1
"""

TTM_VIEWS = {"clean_filings": CLEAN_FILINGS_SQL, "first_quarters": FIRST_QUARTERS_SQL,
             "ttm": TTM_BODY}

TTM_FINANCIALS_SQL = with_views(TTM_BODY, clean_filings=CLEAN_FILINGS_SQL,
                                first_quarters=FIRST_QUARTERS_SQL)

TTM_COVERAGE_SQL = with_views("""
SELECT symbol, count(*) AS ttm_rows, max(calculation_date) AS latest_calculation_date
FROM ttm GROUP BY symbol
""", **TTM_VIEWS)

# Filings with their further lines, copies of which count once.
FILING_LINES_SQL = """
SELECT * FROM clean_filings
LEFT JOIN (SELECT DISTINCT ON (financial_key) * FROM filing_details) USING (financial_key)
"""

# Opening balances: the latest earlier fiscal date of the same kind that was
# accepted no later.
RATIOS_BODY = """
SELECT financial_key, symbol,
  CASE WHEN revenue > 0 AND gross_profit IS NOT NULL THEN gross_profit / revenue * 100 END AS gross_margin,
  CASE WHEN revenue > 0 AND operating_income IS NOT NULL THEN operating_income / revenue * 100 END AS operating_margin,
  CASE WHEN revenue > 0 AND net_income IS NOT NULL THEN net_income / revenue * 100 END AS net_margin,
  CASE WHEN avg_equity > 0 AND net_income IS NOT NULL THEN net_income / avg_equity * 100 END AS roe,
  CASE WHEN avg_assets > 0 AND net_income IS NOT NULL THEN net_income / avg_assets * 100 END AS roa,
  CASE WHEN invested_capital > 0 AND operating_income IS NOT NULL AND income_tax_expense IS NOT NULL
       THEN (operating_income - income_tax_expense) / invested_capital * 100 END AS roic,
  CASE WHEN avg_assets > 0 AND revenue IS NOT NULL THEN revenue / avg_assets END AS asset_turnover,
  CASE WHEN avg_inventory > 0 AND cost_of_revenue IS NOT NULL
       THEN cost_of_revenue / avg_inventory END AS inventory_turnover,
  CASE WHEN avg_receivable > 0 AND revenue IS NOT NULL THEN revenue / avg_receivable END AS receivables_turnover,
  CASE WHEN total_equity > 0 AND total_debt IS NOT NULL THEN total_debt / total_equity END AS debt_to_equity,
  CASE WHEN total_assets > 0 AND total_debt IS NOT NULL THEN total_debt / total_assets END AS debt_to_assets,
  CASE WHEN interest_expense > 0 AND operating_income IS NOT NULL
       THEN operating_income / interest_expense END AS interest_coverage,
  CASE WHEN current_liabilities > 0 AND current_assets IS NOT NULL
       THEN current_assets / current_liabilities END AS current_ratio,
  CASE WHEN current_liabilities > 0 AND current_assets IS NOT NULL AND inventory IS NOT NULL
       THEN (current_assets - inventory) / current_liabilities END AS quick_ratio,
  CASE WHEN current_liabilities > 0 AND cash_and_equivalents IS NOT NULL
       THEN cash_and_equivalents / current_liabilities END AS cash_ratio,
  CASE WHEN shares_outstanding > 0 AND total_equity IS NOT NULL
       THEN total_equity / shares_outstanding END AS book_value_per_share,
  CASE WHEN shares_outstanding > 0 AND revenue IS NOT NULL THEN revenue / shares_outstanding END AS revenue_per_share,
  CASE WHEN shares_outstanding > 0 AND cash_and_equivalents IS NOT NULL
       THEN cash_and_equivalents / shares_outstanding END AS cash_per_share,
  CASE WHEN shares_outstanding > 0 AND free_cash_flow IS NOT NULL
       THEN free_cash_flow / shares_outstanding END AS fcf_per_share
FROM (
  SELECT f.*,
    CASE WHEN o.of_key IS NULL THEN f.total_equity ELSE (o.total_equity + f.total_equity) / 2 END AS avg_equity,
    CASE WHEN o.of_key IS NULL THEN f.total_assets ELSE (o.total_assets + f.total_assets) / 2 END AS avg_assets,
    CASE WHEN o.of_key IS NULL THEN f.inventory ELSE (o.inventory + f.inventory) / 2 END AS avg_inventory,
    CASE WHEN o.of_key IS NULL THEN f.accounts_receivable
         ELSE (o.accounts_receivable + f.accounts_receivable) / 2 END AS avg_receivable
  FROM lines f LEFT JOIN (
    SELECT a.financial_key AS of_key, b.*,
      row_number() OVER (PARTITION BY a.financial_key
                         ORDER BY b.fiscal_date DESC, b.accepted_date DESC, b.financial_key DESC) AS place
    FROM lines a JOIN lines b ON a.symbol = b.symbol AND (a.period_type = 'FY') = (b.period_type = 'FY')
      AND b.fiscal_date < a.fiscal_date AND b.accepted_date <= a.accepted_date
  ) o ON o.of_key = f.financial_key AND o.place = 1
)
"""

FINANCIAL_RATIOS_SQL = with_views(RATIOS_BODY, clean_filings=CLEAN_FILINGS_SQL, lines=FILING_LINES_SQL)

# Latest filing accepted by 2025-12-31 00:00, per company version.
FUNDAMENTALS_AS_OF_SQL = with_views("""
SELECT company_key, symbol, financial_key, fiscal_date, period_type, accepted_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY company_key
              ORDER BY accepted_date DESC, fiscal_date DESC, financial_key DESC) AS rn
  FROM clean_filings WHERE accepted_date <= TIMESTAMP '2025-12-31 00:00:00'
) WHERE rn = 1
""", clean_filings=CLEAN_FILINGS_SQL)

LATEST_QUARTER_SQL = with_views("""
SELECT symbol, financial_key, fiscal_date, period_type, accepted_date, revenue, net_income, eps_diluted
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY fiscal_date DESC, accepted_date DESC, financial_key DESC) AS rn
  FROM clean_filings WHERE period_type IN ('Q1', 'Q2', 'Q3', 'Q4')
) WHERE rn = 1
""", clean_filings=CLEAN_FILINGS_SQL)
