"""Reference SQL for the checks of keys, references and validity periods."""

INTEGRITY_AUDIT_SQL = """
WITH feed AS (SELECT DISTINCT * FROM price_feed), f AS (SELECT DISTINCT * FROM filings), d AS (SELECT DISTINCT * FROM filing_details),
     l AS (SELECT DISTINCT * FROM factor_loads), v AS (SELECT *, upper(trim(symbol)) AS s FROM (SELECT DISTINCT * FROM company_versions)),
     n AS (SELECT *, lower(trim(factor_name)) AS name FROM (SELECT DISTINCT * FROM factor_definitions)),
     dated AS (SELECT feed.*, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM feed)
SELECT 'price_company' AS check_name, count(*) AS rows_checked, count(*) FILTER (WHERE company_key NOT IN (SELECT company_key FROM v)) AS violations FROM feed
UNION ALL SELECT 'price_validity', (SELECT count(*) FROM feed), count(*) FROM dated JOIN v USING (company_key)
          WHERE day IS NULL OR NOT (valid_from <= day AND day < valid_to)
UNION ALL SELECT 'filing_company', count(*), count(*) FILTER (WHERE company_key NOT IN (SELECT company_key FROM v)) FROM f
UNION ALL SELECT 'detail_filing', count(*), count(*) FILTER (WHERE financial_key NOT IN (SELECT financial_key FROM f)) FROM d
UNION ALL SELECT 'load_symbol', count(*), count(*) FILTER (WHERE upper(trim(symbol)) NOT IN (SELECT s FROM v WHERE s IS NOT NULL)) FROM l
UNION ALL SELECT 'load_factor', count(*), count(*) FILTER (WHERE lower(trim(factor_name)) NOT IN (SELECT name FROM n)) FROM l
UNION ALL SELECT 'version_overlap', count(*), count(*) FILTER (WHERE EXISTS (SELECT 1 FROM v o WHERE o.s = v.s AND o.company_key <> v.company_key
          AND o.valid_from < v.valid_to AND v.valid_from < o.valid_to AND o.valid_from < o.valid_to AND v.valid_from < v.valid_to)) FROM v
UNION ALL SELECT 'version_current', count(*), count(*) FILTER (WHERE is_current <> (valid_to >= TIMESTAMP '9999-12-31')) FROM v
UNION ALL SELECT 'factor_unique', count(*), count(*) FILTER (WHERE name IN (SELECT name FROM n GROUP BY name HAVING count(*) > 1)) FROM n
"""
