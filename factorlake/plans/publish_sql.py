"""Reference SQL for publishing the latest staged date to the daily factor
fact table."""

from factorlake.operators.cross_section_sql import FINITE_STAGING_SQL, SECTOR_OF_ROW_SQL, STANDARDIZED_SQL
from factorlake.sources.factor_loads_sql import over_staging

PUBLISH_DAILY_FACTORS_SQL = over_staging("""
SELECT v.company_key, CAST(strftime(z.date, '%Y%m%d') AS INTEGER) AS date_key, f.factor_key,
       z.raw_value, z.z_score, z.percentile_rank, s.sector_z_score, s.sector_percentile_rank
FROM standardized z
JOIN sector_scores s USING (symbol, date, factor_name)
JOIN factor_definitions f ON f.factor_name = z.factor_name AND f.is_active
JOIN (SELECT upper(trim(symbol)) AS symbol, max(company_key) AS company_key FROM company_versions
      WHERE valid_from <= CAST(day AS TIMESTAMP) AND CAST(day AS TIMESTAMP) < valid_to
      GROUP BY upper(trim(symbol))) v ON v.symbol = z.symbol
""", day_row="SELECT max(date) AS day FROM staging",
    finite="SELECT f.* FROM (" + FINITE_STAGING_SQL + ") f WHERE f.date = (SELECT day FROM day_row)",
    standardized=STANDARDIZED_SQL, sectored=SECTOR_OF_ROW_SQL,
    sector_scores="""
SELECT symbol, date, factor_name,
       CASE WHEN count(*) OVER g > 1 AND stddev_samp(raw_value) OVER g > 0
            THEN (raw_value - avg(raw_value) OVER g) / stddev_samp(raw_value) OVER g ELSE 0.0 END
         AS sector_z_score,
       CASE WHEN count(*) OVER g > 1
            THEN (rank() OVER (g ORDER BY raw_value) - 1) / (count(*) OVER g - 1) ELSE 0.0 END
         AS sector_percentile_rank
FROM sectored WINDOW g AS (PARTITION BY date, factor_name, sector)
""").replace("CAST(day AS TIMESTAMP)", "CAST((SELECT day FROM day_row) AS TIMESTAMP)")
