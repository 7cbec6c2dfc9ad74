"""Reference SQL for the monthly factor portfolios.

Each formation date's factor windows are found by a range join, so every date
is evaluated like a single-date query.
"""

from factorlake.functions.sqltext import with_views
from factorlake.operators.technical_sql import LOOKBACK_DAYS
from factorlake.operators.valuation_sql import METRICS_VIEWS

FORMATION_SQL = """
SELECT t, lead(t) OVER (ORDER BY t) AS t2 FROM (SELECT max(date) AS t FROM clean_prices GROUP BY date_trunc('month', date))
"""

LATER_RETURNS_SQL = """
SELECT a.symbol, f.t, f.t2, arg_max(b.adj_close, b.date) / any_value(a.adj_close) - 1 AS later_return
FROM formation f JOIN clean_prices a ON a.date = f.t AND a.adj_close > 0
JOIN clean_prices b ON b.symbol = a.symbol AND b.date > f.t AND b.date <= f.t2 AND b.adj_close > 0
GROUP BY ALL
"""

FORMATION_WINDOWS_SQL = f"""
SELECT r.symbol, r.t, p.adj_close, row_number() OVER k AS pos, count(*) OVER (PARTITION BY r.symbol, r.t) AS n,
       coalesce(p.adj_close - lag(p.adj_close) OVER k, 0) AS x
FROM later_returns r JOIN clean_prices p ON p.symbol = r.symbol AND p.date BETWEEN r.t - {LOOKBACK_DAYS} AND r.t
WINDOW k AS (PARTITION BY r.symbol, r.t ORDER BY p.date)
"""

FORMATION_VALUES_SQL = """
SELECT symbol, t, 'momentum_12_1' AS factor_name,
       CASE WHEN max(n) >= 253 AND max(adj_close) FILTER (WHERE pos = n - 252) > 0
            THEN max(adj_close) FILTER (WHERE pos = n - 21) / max(adj_close) FILTER (WHERE pos = n - 252) - 1 END AS v
FROM win GROUP BY symbol, t
UNION ALL
SELECT symbol, t, 'rsi_14', CASE WHEN n < 15 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END
FROM (SELECT symbol, t, max(n) AS n,
        avg(greatest(x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
          + coalesce(sum(greatest(x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS g,
        avg(greatest(-x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
          + coalesce(sum(greatest(-x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS l
      FROM win GROUP BY symbol, t)
UNION ALL
SELECT r.symbol, r.t, 'book_to_market', 1 / nullif(greatest(arg_max(m.pb_ratio, m.date), 0), 0)
FROM later_returns r JOIN metrics m ON m.symbol = r.symbol AND m.date <= r.t AND m.pb_ratio IS NOT NULL GROUP BY r.symbol, r.t
"""

FACTOR_BACKTEST_SQL = with_views("""
SELECT factor_name, t AS formation_date, t2 AS next_date, count(*) AS symbols,
       avg(later_return) FILTER (WHERE q = 1) AS q1_return, avg(later_return) FILTER (WHERE q = 2) AS q2_return,
       avg(later_return) FILTER (WHERE q = 3) AS q3_return, avg(later_return) FILTER (WHERE q = 4) AS q4_return,
       avg(later_return) FILTER (WHERE q = 5) AS q5_return,
       avg(later_return) FILTER (WHERE q = 5) - avg(later_return) FILTER (WHERE q = 1) AS long_short
FROM (SELECT *, 1 + floor(5 * (rank() OVER (PARTITION BY factor_name, t ORDER BY v) - 1) / count(*) OVER (PARTITION BY factor_name, t)) AS q
      FROM fvalues JOIN later_returns USING (symbol, t) WHERE isfinite(v))
GROUP BY ALL
""", **METRICS_VIEWS, formation=FORMATION_SQL, later_returns=LATER_RETURNS_SQL, win=FORMATION_WINDOWS_SQL, fvalues=FORMATION_VALUES_SQL)
