"""Reference SQL for the daily factor run at 2025-12-31."""

from factorlake.functions.sqltext import with_views
from factorlake.operators.cross_section_sql import SECTOR_OF_ROW_SQL, SECTOR_SCORES_SQL, STANDARDIZED_SQL
from factorlake.operators.technical_sql import AS_OF, LOOKBACK_DAYS, momentum_body, rsi_body, window_sql
from factorlake.operators.valuation_sql import METRICS_VIEWS
from factorlake.operators.value_sql import book_to_market_body
from factorlake.sources.companies_sql import ACTIVE_UNIVERSE_SQL

_VIEWS = {**METRICS_VIEWS, "win": window_sql(AS_OF), "mom": momentum_body(AS_OF), "rsi": rsi_body(AS_OF),
          "universe": ACTIVE_UNIVERSE_SQL}

# Registered factors: price factors over the window, latest P/B up to the date.
COMPUTE_FACTORS_SQL = with_views(f"""
SELECT u.symbol, DATE '{AS_OF}' AS date, f.factor_name, v.value AS factor_value
FROM universe u
CROSS JOIN (VALUES ('momentum_12_1'), ('rsi_14'), ('book_to_market')) f(factor_name)
LEFT JOIN (SELECT symbol, 'momentum_12_1' AS factor_name, value FROM mom
           UNION ALL SELECT symbol, 'rsi_14', value FROM rsi
           UNION ALL SELECT symbol, 'book_to_market', value FROM bm) v
  ON v.symbol = u.symbol AND v.factor_name = f.factor_name
""", **_VIEWS, bm=book_to_market_body(AS_OF))

# The daily run reads P/B on exactly the run date.
DAILY_VALUES_SQL = f"""
SELECT symbol, 'momentum_12_1' AS factor_name, value FROM mom WHERE symbol IN (SELECT symbol FROM universe)
UNION ALL
SELECT symbol, 'rsi_14', value FROM rsi WHERE symbol IN (SELECT symbol FROM universe)
UNION ALL
SELECT symbol, 'book_to_market', CASE WHEN pb_ratio > 0 THEN 1 / pb_ratio END FROM metrics
WHERE date = DATE '{AS_OF}' AND symbol IN (SELECT symbol FROM universe)
"""

DAILY_FACTOR_RUN_SQL = with_views(f"""
SELECT symbol, DATE '{AS_OF}' AS date, factor_name, value AS factor_value
FROM daily WHERE value IS NOT NULL AND isfinite(value)
""", **_VIEWS, daily=DAILY_VALUES_SQL)

LOG_FACTOR_RUN_SQL = with_views(f"""
SELECT DATE '{AS_OF}' AS calculation_date, factor_name,
       (SELECT count(*) FROM universe) AS symbols_processed, count(*) AS records_calculated,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_count,
       count(*) FILTER (WHERE isinf(value)) AS inf_count, 'SUCCESS' AS status
FROM daily GROUP BY factor_name
""", **_VIEWS, daily=DAILY_VALUES_SQL)


# Every trading date d (a date with any clean price) paired with each
# universe symbol that has a row in [d - 378, d]; the window's rows are found
# by a range join, so each (symbol, d) is evaluated like a single-date run.
BACKFILL_WINDOWS_SQL = f"""
SELECT w.symbol, w.d, p.date, p.adj_close,
       row_number() OVER k AS pos, count(*) OVER (PARTITION BY w.symbol, w.d) AS n,
       coalesce(p.adj_close - lag(p.adj_close) OVER k, 0) AS x
FROM (SELECT DISTINCT p.symbol, t.date AS d
      FROM (SELECT DISTINCT date FROM clean_prices) t
      JOIN clean_prices p ON p.date BETWEEN t.date - {LOOKBACK_DAYS} AND t.date
      WHERE p.symbol IN (SELECT symbol FROM universe)) w
JOIN clean_prices p ON p.symbol = w.symbol AND p.date BETWEEN w.d - {LOOKBACK_DAYS} AND w.d
WINDOW k AS (PARTITION BY w.symbol, w.d ORDER BY p.date)
"""

BACKFILL_VALUES_SQL = """
SELECT symbol, d AS date, 'momentum_12_1' AS factor_name,
       CASE WHEN max(n) >= 253 AND max(adj_close) FILTER (WHERE pos = n - 252) > 0
                 AND max(adj_close) FILTER (WHERE pos = n - 21) IS NOT NULL
            THEN max(adj_close) FILTER (WHERE pos = n - 21)
                 / max(adj_close) FILTER (WHERE pos = n - 252) - 1 END AS value
FROM bwin GROUP BY symbol, d
UNION ALL
SELECT symbol, d, 'rsi_14',
       CASE WHEN n < 15 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END
FROM (
  SELECT symbol, d, max(n) AS n,
    avg(greatest(x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
      + coalesce(sum(greatest(x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS g,
    avg(greatest(-x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
      + coalesce(sum(greatest(-x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS l
  FROM bwin GROUP BY symbol, d
)
UNION ALL
SELECT symbol, date, 'book_to_market', CASE WHEN pb_ratio > 0 THEN 1 / pb_ratio END
FROM metrics WHERE symbol IN (SELECT symbol FROM universe)
"""

_BACKFILL_VIEWS = {**METRICS_VIEWS, "universe": ACTIVE_UNIVERSE_SQL, "bwin": BACKFILL_WINDOWS_SQL,
                   "bvalues": BACKFILL_VALUES_SQL}

# The whole price history, as the query runs without a range.
BACKFILL_FACTORS_SQL = with_views("""
SELECT symbol, date, factor_name, value AS factor_value
FROM bvalues WHERE value IS NOT NULL AND isfinite(value)
""", **_BACKFILL_VIEWS)

FACTOR_HISTORY_PANEL_SQL = with_views("""
SELECT z.symbol, z.date, z.factor_name, z.raw_value, z.z_score, z.percentile_rank,
       s.sector_z_score, s.sector_percentile_rank
FROM standardized z JOIN sector_scores s USING (symbol, date, factor_name)
""", **_BACKFILL_VIEWS,
    finite="""SELECT symbol, date, factor_name, value AS raw_value FROM bvalues
              WHERE value IS NOT NULL AND isfinite(value)""",
    standardized=STANDARDIZED_SQL, sectored=SECTOR_OF_ROW_SQL, sector_scores=SECTOR_SCORES_SQL)
