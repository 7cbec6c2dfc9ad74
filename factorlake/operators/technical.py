"""Price-based factors evaluated on a per-symbol lookback window.

A factor value at date ``d`` depends on the symbol's clean prices dated from
``d - lookback_days`` to ``d``, by position: rows with NULL prices still count.
For a single date the window is gathered into one date-sorted array per
symbol and the factors are Column expressions over that array, bounded by
the lookback (about 270 rows for 378 days), never by the length of a
symbol's history.  A backfill over many dates uses the grouped pass in
:mod:`factorlake.operators.rolling`, which repeats this arithmetic in the
same order.

Wilder's RSI is a recurrence, which no window aggregate computes; it is a fold
(``aggregate``) over the array of price changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit
from factorlake.functions.numeric import nan_to_null

LOOKBACK_DAYS = 378  # int(252 trading days x 1.5) calendar days of prices per run
MOMENTUM_LOOKBACK = 252
MOMENTUM_SKIP = 21
RSI_PERIOD = 14


def _price_struct() -> Column:
    return F.struct(F.col("date"), nan_to_null(F.col("adj_close")).alias("p"))


def price_window_arrays(prices: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(symbol, date = as_of, window): the date-sorted prices of each symbol
    dated in [as_of - lookback_days, as_of]; symbols without rows are absent."""
    d = date_lit(as_of)
    bounded = prices.where((F.col("date") >= F.date_sub(d, lookback_days)) & (F.col("date") <= d))
    return (bounded.groupBy("symbol")
            .agg(F.array_sort(F.collect_list(_price_struct())).alias("window"))
            .select("symbol", d.alias("date"), "window"))


def _price_at(window: Column, pos: Column) -> Column:
    return F.element_at(window, pos).getField("p")


def momentum_expr(window: Column, lookback: int = MOMENTUM_LOOKBACK, skip: int = MOMENTUM_SKIP) -> Column:
    """p[n-skip] / p[n-lookback] - 1 by position in the window; NULL with
    fewer than lookback + 1 rows, a missing price, or a base price <= 0."""
    n = F.size(window)
    recent = _price_at(window, n - skip)
    base = _price_at(window, n - lookback)
    return F.when((n >= lookback + 1) & recent.isNotNull() & (base > 0), recent / base - 1)


def price_changes(window: Column) -> Column:
    """Array of consecutive price changes; a change involving a NULL price
    is 0."""
    n = F.size(window)
    return F.transform(F.slice(window, 2, F.greatest(n - 1, F.lit(0))),
                       lambda v, i: F.coalesce(v.getField("p") - F.element_at(window, i + 1).getField("p"),
                                               F.lit(0.0)))


def _rsi_from(gain: Column, loss: Column) -> Column:
    return F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / F.size(arr)


def rsi_wilder_expr(window: Column, period: int = RSI_PERIOD) -> Column:
    """Wilder RSI in one pass over the window.  The state carries the count
    of rows seen, the previous price and the gain and loss averages: the
    first ``period`` changes are summed from 0.0 and divided by ``period``
    (the seeds), then each later change updates avg = (avg * (period - 1) + x)
    / period.  A change involving a missing price is 0."""
    init = F.struct(F.lit(0).alias("k"), F.lit(None).cast("double").alias("prev"),
                    F.lit(0.0).alias("g"), F.lit(0.0).alias("l"))

    def step(acc: Column, row: Column) -> Column:
        k, price = acc.getField("k"), row.getField("p")
        x = F.coalesce(price - acc.getField("prev"), F.lit(0.0))

        def update(avg: Column, v: Column) -> Column:
            return (F.when(k == 0, F.lit(0.0))
                    .when(k < period, avg + v)
                    .when(k == period, (avg + v) / period)
                    .otherwise((avg * (period - 1) + v) / period))

        return F.struct((k + 1).alias("k"), price.alias("prev"),
                        update(acc.getField("g"), F.greatest(x, F.lit(0.0))).alias("g"),
                        update(acc.getField("l"), F.greatest(-x, F.lit(0.0))).alias("l"))

    state = F.aggregate(window, init, step)
    return F.when(F.size(window) >= period + 1, _rsi_from(state.getField("g"), state.getField("l")))


def rsi_simple_expr(window: Column, period: int = RSI_PERIOD) -> Column:
    """RSI over the last ``period`` changes, averaging gains over up days
    only and losses over down days only (0 when there are none)."""
    x = price_changes(window)
    last = F.slice(x, F.greatest(F.size(x) - period + 1, F.lit(1)), period)
    ups = F.filter(last, lambda v: v > 0)
    downs = F.transform(F.filter(last, lambda v: v < 0), lambda v: -v)
    g = F.when(F.size(ups) > 0, _mean(ups)).otherwise(F.lit(0.0))
    loss = F.when(F.size(downs) > 0, _mean(downs)).otherwise(F.lit(0.0))
    return F.when(F.size(window) >= period + 1, _rsi_from(g, loss))


def rsi_sma_expr(window: Column, period: int = RSI_PERIOD) -> Column:
    """RSI from plain means of gains and losses over the last ``period``
    changes, zero changes included."""
    x = price_changes(window)
    last = F.slice(x, F.greatest(F.size(x) - period + 1, F.lit(1)), period)
    g = _mean(F.transform(last, lambda v: F.greatest(v, F.lit(0.0))))
    loss = _mean(F.transform(last, lambda v: F.greatest(-v, F.lit(0.0))))
    return F.when(F.size(window) >= period + 1, _rsi_from(g, loss))


# Price factors by name, as expressions over a window array.
PRICE_FACTORS = {
    "momentum_12_1": momentum_expr,
    "rsi_14": rsi_wilder_expr,
    "rsi_14_simple": rsi_simple_expr,
    "rsi_14_sma": rsi_sma_expr,
}


def price_factor(prices: DataFrame, name: str, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(symbol, date, value) of one price factor at ``as_of``."""
    arrays = price_window_arrays(prices, as_of, lookback_days)
    return arrays.select("symbol", "date", PRICE_FACTORS[name](F.col("window")).alias("value"))
