"""Reference SQL for the churn of staged factors."""

from factorlake.sources.factor_loads_sql import over_staging

_QUINTILES = """
SELECT symbol, date, factor_name, factor_value AS v,
       1 + floor(5 * (rank() OVER (PARTITION BY factor_name, date ORDER BY factor_value) - 1) / count(*) OVER (PARTITION BY factor_name, date)) AS q,
       dense_rank() OVER (PARTITION BY factor_name ORDER BY date) AS n
FROM staging WHERE isfinite(factor_value)
"""

_PAIRS = """
SELECT a.factor_name, a.date, lag, a.q AS q, b.q AS old_q,
       rank() OVER (PARTITION BY a.factor_name, a.date, lag ORDER BY a.v) + (count(*) OVER (PARTITION BY a.factor_name, a.date, lag, a.v) - 1) / 2.0 AS r,
       rank() OVER (PARTITION BY a.factor_name, a.date, lag ORDER BY b.v) + (count(*) OVER (PARTITION BY a.factor_name, a.date, lag, b.v) - 1) / 2.0 AS s
FROM quintiles a CROSS JOIN (VALUES (1), (5), (20)) l(lag) JOIN quintiles b ON b.symbol = a.symbol AND b.factor_name = a.factor_name AND b.n = a.n - lag
"""

_CORRELATIONS = """
SELECT factor_name, date, lag, CASE WHEN count(*) > 1 AND min(r) < max(r) AND min(s) < max(s) THEN corr(r, s) END AS c,
       100.0 * count(*) FILTER (WHERE q <> old_q) / count(*) AS moved
FROM pairs GROUP BY ALL
"""

FACTOR_STABILITY_SQL = over_staging("""
SELECT d.date, d.factor_name, max(c) FILTER (WHERE lag = 1) AS correlation_1d, max(c) FILTER (WHERE lag = 5) AS correlation_5d,
       max(c) FILTER (WHERE lag = 20) AS correlation_20d, max(moved) FILTER (WHERE lag = 1) AS turnover_rate
FROM (SELECT DISTINCT date, factor_name FROM quintiles) d LEFT JOIN correlations USING (factor_name, date)
GROUP BY ALL
""", quintiles=_QUINTILES, pairs=_PAIRS, correlations=_CORRELATIONS)
