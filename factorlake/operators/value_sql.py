"""Reference SQL for the value, quality and example factors at one date."""

from factorlake.functions.sqltext import with_views
from factorlake.operators.valuation_sql import METRICS_VIEWS
from factorlake.sources.filings_sql import CLEAN_FILINGS_SQL
from factorlake.sources.prices_sql import CLEAN_PRICES_SQL

AS_OF = "2025-12-31"


def book_to_market_body(as_of: str = AS_OF) -> str:
    """1 / P/B of the latest non-null P/B dated <= as_of."""
    return f"""
SELECT symbol, DATE '{as_of}' AS date, CASE WHEN pb > 0 THEN 1 / pb END AS value
FROM (SELECT symbol, arg_max(pb_ratio, date) FILTER (WHERE pb_ratio IS NOT NULL) AS pb
      FROM metrics WHERE date <= DATE '{as_of}' GROUP BY symbol)
"""


BOOK_TO_MARKET_SQL = with_views(book_to_market_body(), **METRICS_VIEWS)

BOOK_TO_MARKET_FUNDAMENTAL_SQL = with_views(f"""
SELECT p.symbol, DATE '{AS_OF}' AS date,
       CASE WHEN q.total_equity IS NOT NULL AND q.shares_outstanding > 0 AND p.close_price > 0
            THEN q.total_equity / q.shares_outstanding / p.close_price END AS value
FROM clean_prices p
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
                ORDER BY accepted_date DESC, fiscal_date DESC, financial_key DESC) AS rn
    FROM clean_filings
    WHERE period_type IN ('Q1', 'Q2', 'Q3', 'Q4') AND accepted_date <= TIMESTAMP '{AS_OF} 00:00:00'
  ) WHERE rn = 1
) q ON q.symbol = p.symbol
WHERE p.date = DATE '{AS_OF}'
""", clean_prices=CLEAN_PRICES_SQL, clean_filings=CLEAN_FILINGS_SQL)

GROSS_PROFITABILITY_SQL = with_views(f"""
SELECT symbol, DATE '{AS_OF}' AS date,
       CASE WHEN revenue IS NOT NULL AND cost_of_revenue IS NOT NULL AND total_assets > 0
            THEN (revenue - cost_of_revenue) / total_assets END AS value
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY accepted_date DESC, fiscal_date DESC, financial_key DESC) AS rn
  FROM clean_filings WHERE accepted_date <= TIMESTAMP '{AS_OF} 00:00:00'
) WHERE rn = 1
""", clean_filings=CLEAN_FILINGS_SQL)

LAST_VALUE_FACTOR_SQL = with_views(f"""
SELECT symbol, DATE '{AS_OF}' AS date,
       arg_max(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS value
FROM clean_prices WHERE date <= DATE '{AS_OF}' GROUP BY symbol
""", clean_prices=CLEAN_PRICES_SQL)

EARNINGS_YIELD_SQL = with_views(f"""
SELECT p.symbol, DATE '{AS_OF}' AS date, CASE WHEN p.close_price > 0 THEN t.eps / p.close_price END AS value
FROM clean_prices p
LEFT JOIN (SELECT symbol, ttm_eps_diluted AS eps FROM ttm WHERE accepted_date <= TIMESTAMP '{AS_OF} 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY accepted_date DESC, calculation_date DESC) = 1) t USING (symbol)
WHERE p.date = DATE '{AS_OF}'
""", **METRICS_VIEWS)
