"""Reference SQL for diagnostics and validation of staged factor values."""

from factorlake.sources.factor_loads_sql import over_staging
from factorlake.sources.companies_sql import ACTIVE_UNIVERSE_SQL

FACTOR_DIAGNOSTICS_SQL = over_staging("""
SELECT date, factor_name, count(*) AS total,
       count(*) FILTER (WHERE factor_value IS NULL OR isnan(factor_value)) AS null_count,
       count(*) FILTER (WHERE isinf(factor_value)) AS inf_count,
       count(*) FILTER (WHERE factor_value = 0) AS zero_count,
       count(DISTINCT factor_value) FILTER (WHERE NOT isnan(factor_value)) AS distinct_count,
       avg(factor_value) FILTER (WHERE isfinite(factor_value)) AS mean,
       stddev_samp(factor_value) FILTER (WHERE isfinite(factor_value)) AS std,
       min(factor_value) FILTER (WHERE isfinite(factor_value)) AS min,
       max(factor_value) FILTER (WHERE isfinite(factor_value)) AS max,
       quantile_cont(factor_value, 0.25) FILTER (WHERE isfinite(factor_value)) AS q25,
       quantile_cont(factor_value, 0.5) FILTER (WHERE isfinite(factor_value)) AS q50,
       quantile_cont(factor_value, 0.75) FILTER (WHERE isfinite(factor_value)) AS q75
FROM staging GROUP BY date, factor_name
""")

# At most one issue per row: missing, else infinite, else |z| > 5.
ISSUES_SQL = """
SELECT *,
  CASE WHEN factor_value IS NULL OR isnan(factor_value) THEN 'missing'
       WHEN isinf(factor_value) THEN 'infinite'
       WHEN s > 0 AND abs(factor_value - m) / s > 5 THEN 'outlier' END AS issue
FROM (
  SELECT *, avg(factor_value) FILTER (WHERE isfinite(factor_value)) OVER g AS m,
            stddev_samp(factor_value) FILTER (WHERE isfinite(factor_value)) OVER g AS s
  FROM staging WINDOW g AS (PARTITION BY date, factor_name)
)
"""

VALIDATION_ISSUES_SQL = over_staging("""
SELECT symbol, date, factor_name, issue, symbol || '_' || strftime(date, '%Y-%m-%d') AS identifier
FROM issues WHERE issue IS NOT NULL
""", issues=ISSUES_SQL)

QUALITY_ISSUE_ROWS_SQL = over_staging("""
SELECT symbol || '_' || strftime(date, '%Y-%m-%d') AS identifier, factor_name,
       'VALIDATION_ERROR' AS error_type,
       upper(issue[1]) || issue[2:] || ' value for factor ' || factor_name AS description,
       'WARNING' AS severity
FROM issues WHERE issue IS NOT NULL
""", issues=ISSUES_SQL)

VALIDATION_SUMMARY_SQL = over_staging("""
SELECT date, factor_name, total, total - invalid AS valid, invalid, nan_count, inf_count,
       outlier_count, mean, std, min, max,
       nan_count / total > 0.05 AS nan_issue, inf_count / total > 0.01 AS inf_issue
FROM (
  SELECT date, factor_name, count(*) AS total,
         count(*) FILTER (WHERE issue = 'missing') AS nan_count,
         count(*) FILTER (WHERE issue = 'infinite') AS inf_count,
         count(*) FILTER (WHERE issue = 'outlier') AS outlier_count,
         count(*) FILTER (WHERE issue IS NOT NULL) AS invalid,
         avg(factor_value) FILTER (WHERE isfinite(factor_value)) AS mean,
         stddev_samp(factor_value) FILTER (WHERE isfinite(factor_value)) AS std,
         min(factor_value) FILTER (WHERE isfinite(factor_value)) AS min,
         max(factor_value) FILTER (WHERE isfinite(factor_value)) AS max
  FROM issues GROUP BY date, factor_name
)
""", issues=ISSUES_SQL)

DISTRIBUTION_SQL = """
SELECT date, factor_name,
       avg(factor_value) FILTER (WHERE isfinite(factor_value)) AS mean,
       stddev_samp(factor_value) FILTER (WHERE isfinite(factor_value)) AS std,
       CASE WHEN count(*) FILTER (WHERE isfinite(factor_value)) >= 3
             AND stddev_pop(factor_value) FILTER (WHERE isfinite(factor_value)) > 0
            THEN skewness(factor_value) FILTER (WHERE isfinite(factor_value)) END AS skew,
       count(*) FILTER (WHERE factor_value IS NULL OR isnan(factor_value)) / count(*) AS missing_share,
       count(*) FILTER (WHERE isinf(factor_value)) AS inf_count
FROM staging GROUP BY date, factor_name
"""

FACTOR_DISTRIBUTION_SQL = over_staging(DISTRIBUTION_SQL)

FACTOR_DRIFT_SQL = over_staging("""
SELECT date, factor_name, mean - lag(mean) OVER w AS mean_change,
       CASE WHEN lag(std) OVER w <> 0 THEN std / lag(std) OVER w END AS std_ratio
FROM distribution WINDOW w AS (PARTITION BY factor_name ORDER BY date)
""", distribution=DISTRIBUTION_SQL)

RSI_MARKET_BREADTH_SQL = over_staging("""
SELECT date, count(*) FILTER (WHERE factor_value > 70) AS overbought,
       count(*) FILTER (WHERE factor_value < 30) AS oversold,
       count(*) FILTER (WHERE factor_value BETWEEN 40 AND 60) AS neutral,
       avg(factor_value) AS mean_rsi
FROM staging WHERE factor_name = 'rsi_14' AND isfinite(factor_value)
GROUP BY date
""")

RUN_STATUS_SQL = """
SELECT calculation_date, count(DISTINCT factor_name) AS factors,
       count(*) FILTER (WHERE status = 'ERROR') AS error_rows, count(*) AS runs
FROM calculation_log GROUP BY calculation_date
"""

# The latest staged date stands for "today" when no date is given.
STAGING_SUMMARY_SQL = over_staging("""
SELECT factor_name, count(*) AS n, avg(factor_value) AS mean, min(factor_value) AS min,
       max(factor_value) AS max
FROM staging
WHERE date = (SELECT max(date) FROM staging) AND isfinite(factor_value)
GROUP BY factor_name
""")

FACTOR_COVERAGE_SQL = over_staging("""
SELECT f.factor_name, coalesce(c.covered, 0) AS covered, u.n AS universe,
       coalesce(c.covered, 0) / u.n AS coverage, coalesce(c.covered, 0) / u.n > 0.95 AS passed
FROM (SELECT DISTINCT factor_name FROM staging WHERE date = (SELECT max(date) FROM staging)) f
CROSS JOIN (SELECT count(*) AS n FROM universe) u
LEFT JOIN (
  SELECT factor_name, count(DISTINCT symbol) AS covered FROM staging
  WHERE date = (SELECT max(date) FROM staging) AND isfinite(factor_value)
    AND symbol IN (SELECT symbol FROM universe)
  GROUP BY factor_name
) c USING (factor_name)
""", universe=ACTIVE_UNIVERSE_SQL)
