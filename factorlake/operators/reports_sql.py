"""Reference SQL for staged factor matrices and the catalog queries."""

from factorlake.sources.companies_sql import ACTIVE_UNIVERSE_SQL
from factorlake.sources.factor_loads_sql import over_staging

MATRIX_SQL = """
SELECT u.symbol,
  max(CASE WHEN s.factor_name = 'momentum_12_1' AND isfinite(s.factor_value) THEN s.factor_value END) AS momentum_12_1,
  max(CASE WHEN s.factor_name = 'rsi_14' AND isfinite(s.factor_value) THEN s.factor_value END) AS rsi_14,
  max(CASE WHEN s.factor_name = 'book_to_market' AND isfinite(s.factor_value) THEN s.factor_value END) AS book_to_market
FROM universe u
LEFT JOIN staging s ON s.symbol = u.symbol AND s.date = (SELECT max(date) FROM staging)
GROUP BY u.symbol
"""

FACTOR_MATRIX_SQL = over_staging(MATRIX_SQL, universe=ACTIVE_UNIVERSE_SQL)

STACK_FACTORS_SQL = over_staging("""
SELECT symbol, (SELECT max(date) FROM staging) AS date, factor_name, factor_value
FROM matrix UNPIVOT INCLUDE NULLS (factor_value FOR factor_name IN (momentum_12_1, rsi_14, book_to_market))
""", universe=ACTIVE_UNIVERSE_SQL, matrix=MATRIX_SQL)

FACTORS_DUE_SQL = """
SELECT factor_key, factor_name, calculation_frequency
FROM factor_definitions
WHERE is_active AND (coalesce(lower(trim(calculation_frequency)), 'daily') = 'daily'
   OR (coalesce(lower(trim(calculation_frequency)), 'daily') = 'monthly'
       AND DATE '2025-12-31' = last_day(DATE '2025-12-31')))
"""

FACTOR_CATALOG_SQL = """
SELECT factor_name, factor_category, is_active FROM factor_definitions ORDER BY factor_name
"""

# The three standard definitions, added unless the exact name exists.
SEED_FACTOR_CATALOG_SQL = """
WITH standard(ord, factor_name, factor_category, lookback_days) AS (
  VALUES (1, 'momentum_12_1', 'momentum', 252), (2, 'book_to_market', 'value', 0),
         (3, 'rsi_14', 'technical', 14)
)
SELECT factor_key, factor_name, factor_category, calculation_frequency, lookback_days, is_active
FROM factor_definitions
UNION ALL
SELECT (SELECT coalesce(max(factor_key), 0) FROM factor_definitions)
         + row_number() OVER (ORDER BY ord) AS factor_key,
       factor_name, factor_category, 'daily', CAST(lookback_days AS INTEGER), true
FROM standard WHERE factor_name NOT IN (SELECT factor_name FROM factor_definitions)
"""
