"""Factors of daily returns: volatility, residual momentum and price trend.

A row's return is its adjusted close over that of the symbol's latest earlier
row with a positive one.  Rows without a positive adjusted close, or without
such an earlier row, have no return but keep their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit
from factorlake.functions.numeric import positive
from factorlake.operators.technical import LOOKBACK_DAYS, MOMENTUM_LOOKBACK, MOMENTUM_SKIP

VOLATILITY_RETURNS = 60
TREND_ROWS = 252
TREND_POINTS = 126


def _by_date():
    return Window.partitionBy("symbol").orderBy("date")


def daily_returns(prices: DataFrame) -> DataFrame:
    """``prices`` with ``daily_return``, missing where there is none."""
    price = F.when(positive(F.col("adj_close")), F.col("adj_close"))
    before = F.last(price, ignorenulls=True).over(_by_date().rowsBetween(Window.unboundedPreceding, -1))
    return prices.withColumn("daily_return", price / before - 1)


def _window(prices: DataFrame, as_of, lookback_days: int) -> DataFrame:
    d = date_lit(as_of)
    return prices.where((F.col("date") >= F.date_sub(d, lookback_days)) & (F.col("date") <= d))


def volatility(prices: DataFrame, as_of, returns: int = VOLATILITY_RETURNS, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(symbol, date, value): sample standard deviation of each symbol's latest
    ``returns`` daily returns, NULL with fewer."""
    r = F.col("daily_return")
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    numbered = daily_returns(_window(prices, as_of, lookback_days).select("symbol", "date", "adj_close")).withColumn(
        "_place", F.count(r).over(newest_first))
    latest = F.when(F.col("_place") <= returns, r)
    return numbered.groupBy("symbol").agg(
        F.when(F.count(latest) == returns, F.stddev_samp(latest)).alias("value")).select("symbol", date_lit(as_of).alias("date"), "value")


def residual_momentum(prices: DataFrame, companies: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS,
                      lookback: int = MOMENTUM_LOOKBACK, skip: int = MOMENTUM_SKIP) -> DataFrame:
    """(symbol, date, value): returns compounded over the momentum rows after
    each day's mean return of the sector is taken off; NULL with too few rows.
    The sector is that of the row's company version; a missing one is a sector too."""
    rows = daily_returns(_window(prices, as_of, lookback_days).select("symbol", "date", "company_key", "adj_close"))
    placed = rows.withColumns({"_place": F.row_number().over(_by_date()), "_rows": F.count("*").over(Window.partitionBy("symbol"))})
    sectored = placed.join(companies.select("company_key", "sector"), "company_key", "left")
    r = F.col("daily_return")
    residual = r - F.avg(r).over(Window.partitionBy("date", "sector"))
    held = F.col("_place").between(F.col("_rows") - lookback + 1, F.col("_rows") - skip)
    return (sectored.withColumn("_residual", F.when(held, residual)).groupBy("symbol")
            .agg(F.when(F.max("_rows") > lookback, F.coalesce(F.product(1 + F.col("_residual")), F.lit(1.0)) - 1).alias("value"))
            .select("symbol", date_lit(as_of).alias("date"), "value"))


def time_series_momentum(prices: DataFrame, rows: int = TREND_ROWS, least_points: int = TREND_POINTS) -> DataFrame:
    """(symbol, date, points, value): on every row the slope of a least-squares
    line through the logarithms of the last ``rows`` adjusted closes.

    The sums of a window are differences of running sums, so a row costs the
    same whatever the window's length.  Row numbers and their squares are added
    up as integers, and logarithms are taken relative to the symbol's first, so
    little is lost in the differences."""
    number = F.row_number().over(_by_date()).cast("long")
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = F.when(positive(F.col("adj_close")), F.log("adj_close"))
    points = (prices.select("symbol", "date", number.alias("_n"), log.alias("_log"))
              .withColumn("_y", F.col("_log") - F.first("_log", ignorenulls=True).over(so_far))
              .withColumn("_x", F.when(F.col("_y").isNotNull(), F.col("_n"))))
    x, y = F.col("_x"), F.col("_y")
    terms = {"k": F.when(x.isNotNull(), F.lit(1).cast("long")), "x": x, "xx": x * x, "y": y, "xy": x * y}
    running = points.select("symbol", "date", "_n", *[F.coalesce(F.sum(t).over(so_far), F.lit(0)).alias(name) for name, t in terms.items()])
    sums = running.select("symbol", "date", "_n", *[(F.col(c) - F.coalesce(F.lag(c, rows).over(_by_date()), F.lit(0))).alias(c) for c in terms])
    # Row numbers count from the current row, which keeps the products small.
    k, n, sx = F.col("k"), F.col("_n"), F.col("x")
    near_x = sx - n * k
    near_xx = F.col("xx") - 2 * n * sx + n * n * k
    near_xy = F.col("xy") - n * F.col("y")
    slope = (k * near_xy - near_x * F.col("y")) / (k * near_xx - near_x * near_x)
    return sums.select("symbol", "date", k.alias("points"), F.when(k >= least_points, slope).alias("value"))
