"""Clean daily prices from the raw price feed.

The feed delivers rows in arrival order: corrections arrive days later with a
new ``price_key``, late rows arrive up to a month later, and one large company
may re-send its whole adjusted history many times.  The clean table keeps, per
symbol and trading day, the delivery with the latest ``loaded_at`` (ties to
the larger ``price_key``).

Choosing the latest delivery per (company_key, day) and then per (symbol,
day) is the same as taking the maximum of (loaded_at, price_key) over all
deliveries of the (symbol, day), because a symbol is a function of the
company key.  That makes the clean table a single ``max`` aggregation, which
Spark partially aggregates before the shuffle: re-sent histories collapse on
the map side, so a company that dominates the raw feed does not dominate any
reducer.  After the merge each symbol holds at most one row per trading day,
so per-symbol windows downstream are bounded by the calendar, not by the
volume of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_from_key, date_lit, normalize_symbols
from factorlake.sources.companies import company_symbols

# Columns of the clean daily price table, in order.
CLEAN_PRICE_COLUMNS = [
    "symbol", "date", "company_key", "price_key", "open_price", "high_price",
    "low_price", "close_price", "adj_close", "volume", "loaded_at",
]

_PAYLOAD = ["company_key", "date_key", "open_price", "high_price", "low_price",
            "close_price", "adj_close", "volume"]


def clean_prices(price_feed: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per (symbol, date): the latest delivery, nulls kept as they are.

    Deliveries whose company_key has no company version are dropped (see
    :func:`unknown_company_deliveries`).  The result does not depend on the
    order or repetition of deliveries.
    """
    keyed = price_feed.join(company_symbols(companies), "company_key", "inner")
    # One aggregate for each column, so that unused columns are never read.
    order = F.struct("loaded_at", "price_key")
    latest = keyed.groupBy("symbol", "date_key").agg(*[F.max_by(c, order).alias(c) for c in CLEAN_PRICE_COLUMNS[2:]])
    return latest.select("symbol", date_from_key(F.col("date_key")).alias("date"), *CLEAN_PRICE_COLUMNS[2:])


def keyed_feed(price_feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Feed rows with the symbol of their company version; NULL symbol when
    the company_key has no version (those rows are dropped by the merge)."""
    return price_feed.join(company_symbols(companies), "company_key", "left")


def latest_deliveries(keyed: DataFrame) -> DataFrame:
    """The merge step of :func:`clean_prices` over feed rows carrying a symbol,
    with all columns in one aggregate: for writing the whole table."""
    latest = (keyed.groupBy("symbol", "date_key")
              .agg(F.max(F.struct("loaded_at", "price_key", *[c for c in _PAYLOAD if c != "date_key"]))
                   .alias("w")))
    return latest.select(
        "symbol",
        date_from_key(F.col("date_key")).alias("date"),
        "w.company_key", "w.price_key", "w.open_price", "w.high_price", "w.low_price",
        "w.close_price", "w.adj_close", "w.volume", "w.loaded_at",
    )


def unknown_company_deliveries(price_feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Feed rows whose company_key has no company version."""
    return price_feed.join(companies.select("company_key"), "company_key", "left_anti")


def filter_symbols_dates(df: DataFrame, symbols=None, start=None, end=None,
                         date_col: str = "date") -> DataFrame:
    """Inclusive date bounds and an optional symbol list (case-insensitive)."""
    syms = normalize_symbols(symbols)
    if syms is not None:
        df = df.where(F.col("symbol").isin(syms))
    if start is not None:
        df = df.where(F.col(date_col) >= date_lit(start))
    if end is not None:
        df = df.where(F.col(date_col) <= date_lit(end))
    return df


def daily_price_changes(prices: DataFrame) -> DataFrame:
    """Change and percent change of close against the symbol's previous
    trading row (not calendar day)."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close_price").over(w)
    change = F.col("close_price") - F.col("_prev")
    return (prices.select("symbol", "date", "close_price", prev.alias("_prev"), *[
        c for c in prices.columns if c not in ("symbol", "date", "close_price")])
            .withColumn("change_amount", change)
            .withColumn("change_percent",
                        F.when(F.col("_prev") != 0, F.col("change_amount") / F.col("_prev") * 100))
            .drop("_prev"))


def price_history(prices: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Clean prices of some symbols over an inclusive range, with the change
    percent against the previous trading row (which may precede ``start``)."""
    bounded = filter_symbols_dates(prices, symbols, None, end)
    changes = daily_price_changes(bounded)
    return (filter_symbols_dates(changes, None, start, None)
            .select("symbol", "date", "adj_close", "close_price", "volume", "change_percent"))


def forward_filled_prices(prices: DataFrame) -> DataFrame:
    """adj_close filled from the latest earlier non-null value of the symbol."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return prices.select("symbol", "date", "adj_close",
                         F.last("adj_close", ignorenulls=True).over(w).alias("adj_close_filled"))


def latest_n_per_symbol(prices: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's n latest rows, rank 1 the latest (a per-group top-k)."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (prices.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("symbol", "date", "rank", "adj_close", "close_price"))


def recent_prices(prices: DataFrame, symbol: str, n: int = 5) -> DataFrame:
    """The n newest rows of one symbol, newest first."""
    sym = normalize_symbols([symbol])[0]
    return (prices.where(F.col("symbol") == sym).orderBy(F.col("date").desc()).limit(n)
            .select("date", "open_price", "high_price", "low_price", "close_price", "adj_close", "volume"))
