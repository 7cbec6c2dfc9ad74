"""Reference SQL for the factor staging table built from delivered loads."""

from factorlake.functions.sqltext import with_views

NORMALIZED_LOADS_SQL = """
SELECT DISTINCT load_id, upper(trim(symbol)) AS symbol, trade_date AS date,
       lower(trim(factor_name)) AS factor_name, factor_value, calculated_at
FROM factor_loads
"""

# Loads with two different rows for one key are rejected whole; of the rest
# the last applied row per key (calculated_at, then load_id) wins.
STAGING_BODY = """
SELECT symbol, date, factor_name, factor_value, calculated_at, load_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date, factor_name
                               ORDER BY calculated_at DESC, load_id DESC) AS rn
  FROM normalized_loads
  WHERE load_id NOT IN (SELECT load_id FROM normalized_loads
                        GROUP BY load_id, symbol, date, factor_name HAVING count(*) > 1)
) WHERE rn = 1
"""

STAGING_VIEWS = {"normalized_loads": NORMALIZED_LOADS_SQL, "staging": STAGING_BODY}


def over_staging(body: str, **more: str) -> str:
    return with_views(body, **STAGING_VIEWS, **more)


UPSERT_FACTOR_VALUES_SQL = with_views(STAGING_BODY, normalized_loads=NORMALIZED_LOADS_SQL)

FINITE_FACTOR_VALUES_SQL = with_views("""
SELECT load_id, symbol, date, factor_name, factor_value
FROM normalized_loads WHERE factor_value IS NOT NULL AND isfinite(factor_value)
""", normalized_loads=NORMALIZED_LOADS_SQL)

FACTOR_HISTORY_SQL = over_staging("""
SELECT symbol, date, factor_value FROM staging WHERE factor_name = 'momentum_12_1'
""")
