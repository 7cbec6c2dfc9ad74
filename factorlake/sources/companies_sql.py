"""Reference SQL for the company dimension queries."""

ACTIVE_UNIVERSE_SQL = """
SELECT DISTINCT upper(trim(symbol)) AS symbol
FROM company_versions
WHERE is_current
"""

# Versions valid on 2025-12-31, one per symbol.
UNIVERSE_AS_OF_SQL = """
SELECT symbol, company_key, company_name, sector, industry
FROM (
  SELECT upper(trim(symbol)) AS symbol, company_key, company_name, sector, industry,
         row_number() OVER (PARTITION BY upper(trim(symbol))
                            ORDER BY valid_from DESC, company_key DESC) AS rn
  FROM company_versions
  WHERE valid_from <= TIMESTAMP '2025-12-31 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00' < valid_to
) WHERE rn = 1
"""

COMPANY_COUNTS_SQL = """
SELECT count(DISTINCT company_key) AS total_companies,
       count(DISTINCT company_key) FILTER (WHERE is_current) AS current_companies,
       count(DISTINCT upper(trim(symbol))) FILTER (WHERE is_current) AS current_symbols
FROM company_versions
"""
