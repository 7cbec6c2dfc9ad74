"""Reference SQL for the factors of daily returns.

Volatility ranks each symbol's returns from the newest; the price trend uses
DuckDB's regression aggregate on every window instead of running sums.
"""

from factorlake.functions.sqltext import with_views
from factorlake.operators.technical_sql import AS_OF, LOOKBACK_DAYS
from factorlake.sources.prices_sql import CLEAN_PRICES_SQL

DAILY_RETURNS_SQL = f"""
SELECT symbol, date, company_key, n, pos,
       price / last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS r
FROM (SELECT symbol, date, company_key, CASE WHEN adj_close > 0 THEN adj_close END AS price,
             count(*) OVER (PARTITION BY symbol) AS n, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos
      FROM clean_prices WHERE date BETWEEN DATE '{AS_OF}' - {LOOKBACK_DAYS} AND DATE '{AS_OF}')
"""

VOLATILITY_60_SQL = with_views(f"""
SELECT symbol, DATE '{AS_OF}' AS date,
       CASE WHEN count(r) FILTER (WHERE k <= 60) = 60 THEN stddev_samp(r) FILTER (WHERE k <= 60) END AS value
FROM (SELECT *, CASE WHEN r IS NOT NULL THEN row_number() OVER (PARTITION BY symbol, r IS NULL ORDER BY date DESC) END AS k FROM daily_returns)
GROUP BY symbol
""", clean_prices=CLEAN_PRICES_SQL, daily_returns=DAILY_RETURNS_SQL)

RESIDUAL_MOMENTUM_SQL = with_views(f"""
SELECT symbol, DATE '{AS_OF}' AS date,
       CASE WHEN max(n) >= 253 THEN coalesce(product(1 + residual) FILTER (WHERE pos BETWEEN n - 251 AND n - 21), 1) - 1 END AS value
FROM (SELECT d.*, r - avg(r) OVER (PARTITION BY d.date, v.sector) AS residual
      FROM daily_returns d LEFT JOIN company_versions v USING (company_key))
GROUP BY symbol
""", clean_prices=CLEAN_PRICES_SQL, daily_returns=DAILY_RETURNS_SQL)

TIME_SERIES_MOMENTUM_SQL = with_views("""
SELECT symbol, date, count(y) OVER w AS points, CASE WHEN count(y) OVER w >= 126 THEN regr_slope(y, x) OVER w END AS value
FROM (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS x, CASE WHEN adj_close > 0 THEN ln(adj_close) END AS y FROM clean_prices)
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
""", clean_prices=CLEAN_PRICES_SQL)
