"""Reference SQL for the clean price table and the price reports."""

from factorlake.functions.sqltext import with_views

# Latest delivery per (symbol, trading day): loaded_at, then price_key.
CLEAN_PRICES_SQL = """
SELECT symbol, date, company_key, price_key, open_price, high_price, low_price, close_price,
       adj_close, volume, loaded_at
FROM (
  SELECT upper(trim(c.symbol)) AS symbol,
         CAST(strptime(CAST(p.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         p.company_key, p.price_key, p.open_price, p.high_price, p.low_price, p.close_price,
         p.adj_close, p.volume, p.loaded_at,
         row_number() OVER (PARTITION BY upper(trim(c.symbol)), p.date_key
                            ORDER BY p.loaded_at DESC, p.price_key DESC) AS rn
  FROM price_feed p JOIN company_versions c ON p.company_key = c.company_key
) WHERE rn = 1
"""


def over_clean_prices(body: str, **more: str) -> str:
    return with_views(body, clean_prices=CLEAN_PRICES_SQL, **more)


DAILY_PRICE_CHANGES_BODY = """
SELECT symbol, date,
       close_price - lag(close_price) OVER w AS change_amount,
       CASE WHEN lag(close_price) OVER w <> 0
            THEN (close_price - lag(close_price) OVER w) / lag(close_price) OVER w * 100 END
         AS change_percent
FROM clean_prices
WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""
DAILY_PRICE_CHANGES_SQL = over_clean_prices(DAILY_PRICE_CHANGES_BODY)

PRICE_HISTORY_SQL = over_clean_prices("""
SELECT p.symbol, p.date, p.adj_close, p.close_price, p.volume, c.change_percent
FROM clean_prices p JOIN changes c USING (symbol, date)
""", changes=DAILY_PRICE_CHANGES_BODY)

FORWARD_FILLED_PRICES_SQL = over_clean_prices("""
SELECT symbol, date, adj_close,
       last_value(adj_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close_filled
FROM clean_prices
""")

LATEST_N_PER_SYMBOL_SQL = over_clean_prices("""
SELECT symbol, date, CAST(rank AS INTEGER) AS rank, adj_close, close_price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rank FROM clean_prices)
WHERE rank <= 5
""")

STAR_JOIN_PRICES_SQL = over_clean_prices("""
SELECT p.symbol, p.date, c.company_name, c.sector, CAST(year(p.date) AS INTEGER) AS year,
       CAST(quarter(p.date) AS INTEGER) AS quarter, CAST(isodow(p.date) AS INTEGER) AS day_of_week,
       p.close_price
FROM clean_prices p JOIN company_versions c ON p.company_key = c.company_key
""")

PRICE_COVERAGE_SQL = over_clean_prices("""
SELECT symbol, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       count(DISTINCT date) AS distinct_days,
       round_even(count(DISTINCT date) * 100.0 / (max(date) - min(date) + 1), 2)::DOUBLE AS coverage_pct
FROM clean_prices GROUP BY symbol
""")

HISTORY_SUFFICIENCY_SQL = over_clean_prices("""
SELECT min(first_date) AS first_date, max(last_date) AS last_date, min(n) AS shortest,
       min(n) >= 253 AS sufficient, count(*) FILTER (WHERE n < 253) AS short_symbols
FROM (SELECT symbol, count(*) AS n, min(date) AS first_date, max(date) AS last_date
      FROM clean_prices GROUP BY symbol)
""")

PRICE_QUALITY_AUDIT_SQL = over_clean_prices("""
SELECT symbol, count(*) FILTER (WHERE adj_close IS NULL) AS null_adj_close,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE volume = 0) AS zero_volume
FROM clean_prices GROUP BY symbol
HAVING count(*) FILTER (WHERE adj_close IS NULL OR volume IS NULL OR volume = 0) > 0
""")

PRICE_SUMMARY_SQL = over_clean_prices("""
SELECT symbol, count(*) AS dates, min(date) AS first_date, max(date) AS last_date,
       min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
       avg(adj_close) AS mean_adj_close
FROM clean_prices GROUP BY symbol
""")

# Audit row of a load of the whole feed.
AUDITED_PRICE_LOAD_SQL = over_clean_prices("""
SELECT (SELECT count(*) FROM price_feed) AS rows_read,
       count(*) AS rows_loaded,
       count(*) FILTER (WHERE close_price IS NULL OR adj_close IS NULL OR adj_close <= 0
                         OR volume IS NULL OR high_price < low_price) AS rows_invalid,
       'SUCCESS' AS status
FROM clean_prices
""")

# The newest five rows of the first symbol of the current universe.
RECENT_PRICES_SQL = over_clean_prices("""
SELECT date, open_price, high_price, low_price, close_price, adj_close, volume
FROM clean_prices
WHERE symbol = (SELECT min(upper(trim(symbol))) FROM company_versions WHERE is_current)
ORDER BY date DESC LIMIT 5
""")
