"""Reference SQL for cross-sectional standardization."""

from factorlake.sources.factor_loads_sql import over_staging

# Versions valid on the row's date, matched by symbol; larger key wins.
SECTOR_OF_ROW_SQL = """
SELECT s.symbol, s.date, s.factor_name, s.raw_value,
       coalesce(arg_max(c.sector, c.company_key), 'Unknown') AS sector
FROM finite s
LEFT JOIN company_versions c
  ON upper(trim(c.symbol)) = s.symbol
 AND c.valid_from <= CAST(s.date AS TIMESTAMP) AND CAST(s.date AS TIMESTAMP) < c.valid_to
GROUP BY s.symbol, s.date, s.factor_name, s.raw_value
"""

FINITE_STAGING_SQL = """
SELECT symbol, date, factor_name, factor_value AS raw_value FROM staging
WHERE factor_value IS NOT NULL AND isfinite(factor_value)
"""

STANDARDIZED_SQL = """
SELECT symbol, date, factor_name, raw_value,
       CASE WHEN count(*) OVER g > 1 AND stddev_samp(raw_value) OVER g > 0
            THEN (raw_value - avg(raw_value) OVER g) / stddev_samp(raw_value) OVER g ELSE 0.0 END AS z_score,
       CASE WHEN count(*) OVER g > 1
            THEN (rank() OVER (g ORDER BY raw_value) - 1) / (count(*) OVER g - 1) ELSE 0.0 END
         AS percentile_rank
FROM finite
WINDOW g AS (PARTITION BY date, factor_name)
"""

STANDARDIZE_FACTORS_SQL = over_staging(STANDARDIZED_SQL, finite=FINITE_STAGING_SQL)

SECTOR_SCORES_SQL = """
SELECT symbol, date, factor_name, sector,
       CASE WHEN count(*) OVER g > 1 AND stddev_samp(raw_value) OVER g > 0
            THEN (raw_value - avg(raw_value) OVER g) / stddev_samp(raw_value) OVER g ELSE 0.0 END
         AS sector_z_score,
       CASE WHEN count(*) OVER g > 1
            THEN (rank() OVER (g ORDER BY raw_value) - 1) / (count(*) OVER g - 1) ELSE 0.0 END
         AS sector_percentile_rank
FROM sectored
WINDOW g AS (PARTITION BY date, factor_name, sector)
"""

SECTOR_NEUTRALIZE_SQL = over_staging(SECTOR_SCORES_SQL, finite=FINITE_STAGING_SQL, sectored=SECTOR_OF_ROW_SQL)

MONTHLY_FACTOR_ROLLUP_SQL = over_staging("""
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, factor_name, count(*) AS days,
       avg(raw_value) AS mean_value, stddev_samp(raw_value) AS std_value, avg(z_score) AS mean_z
FROM standardized GROUP BY symbol, date_trunc('month', date), factor_name
""", finite=FINITE_STAGING_SQL, standardized=STANDARDIZED_SQL)
