"""Reference SQL for the price factors at one date.

Positions count rows in the lookback window (null prices included).  Wilder's
smoothing is written in closed form, with a = 13/14:
avg_m = seed * a^(m-14) + sum over j = 15..m of g_j / 14 * a^(m-j),
instead of the fold the Spark plan uses.
"""

from factorlake.functions.sqltext import with_views
from factorlake.sources.prices_sql import CLEAN_PRICES_SQL

AS_OF = "2025-12-31"
LOOKBACK_DAYS = 378


def window_sql(as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> str:
    """Rows in the window with position, count and change from the previous row."""
    return f"""
SELECT symbol, date, adj_close,
       row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos,
       count(*) OVER (PARTITION BY symbol) AS n,
       coalesce(adj_close - lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) AS x
FROM clean_prices
WHERE date BETWEEN DATE '{as_of}' - {lookback_days} AND DATE '{as_of}'
"""


def momentum_body(as_of: str = AS_OF) -> str:
    return f"""
SELECT symbol, DATE '{as_of}' AS date,
       CASE WHEN max(n) >= 253 AND max(adj_close) FILTER (WHERE pos = n - 252) > 0
                 AND max(adj_close) FILTER (WHERE pos = n - 21) IS NOT NULL
            THEN max(adj_close) FILTER (WHERE pos = n - 21)
                 / max(adj_close) FILTER (WHERE pos = n - 252) - 1 END AS value
FROM win GROUP BY symbol
"""


def rsi_body(as_of: str = AS_OF) -> str:
    return f"""
SELECT symbol, DATE '{as_of}' AS date,
       CASE WHEN n < 15 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS value
FROM (
  SELECT symbol, max(n) AS n,
    avg(greatest(x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
      + coalesce(sum(greatest(x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS g,
    avg(greatest(-x, 0)) FILTER (WHERE pos BETWEEN 2 AND 15) * pow(13.0 / 14.0, max(n) - 15)
      + coalesce(sum(greatest(-x, 0) / 14.0 * pow(13.0 / 14.0, n - pos)) FILTER (WHERE pos > 15), 0) AS l
  FROM win GROUP BY symbol
)
"""


def rsi_simple_body(as_of: str = AS_OF) -> str:
    return f"""
SELECT symbol, DATE '{as_of}' AS date,
       CASE WHEN n < 15 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS value
FROM (
  SELECT symbol, max(n) AS n,
         coalesce(avg(x) FILTER (WHERE pos > n - 14 AND pos > 1 AND x > 0), 0) AS g,
         coalesce(avg(-x) FILTER (WHERE pos > n - 14 AND pos > 1 AND x < 0), 0) AS l
  FROM win GROUP BY symbol
)
"""


def rsi_sma_body(as_of: str = AS_OF) -> str:
    return f"""
SELECT symbol, DATE '{as_of}' AS date,
       CASE WHEN n < 15 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS value
FROM (
  SELECT symbol, max(n) AS n,
         avg(greatest(x, 0)) FILTER (WHERE pos > n - 14 AND pos > 1) AS g,
         avg(greatest(-x, 0)) FILTER (WHERE pos > n - 14 AND pos > 1) AS l
  FROM win GROUP BY symbol
)
"""


def over_window(body: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> str:
    return with_views(body, clean_prices=CLEAN_PRICES_SQL, win=window_sql(as_of, lookback_days))


MOMENTUM_12_1_SQL = over_window(momentum_body())
RSI_14_SQL = over_window(rsi_body())
RSI_14_SIMPLE_SQL = over_window(rsi_simple_body())
RSI_14_SMA_SQL = over_window(rsi_sma_body())
