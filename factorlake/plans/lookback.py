"""Latest values up to a date, without reading the whole price history.

Almost every symbol has its latest price or price-to-book ratio within the last
weeks.  A search therefore reads a recent window first, and older ones only for
the symbols that are still without a value.  The last window has no beginning,
so a company that stopped trading decades ago is found like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import as_date, date_lit, days_before, midnight
from factorlake.functions.numeric import guarded_div, positive
from factorlake.operators.valuation import price_to_book
from factorlake.plans.inputs import ResearchInputs
from factorlake.session import shared_dir
from factorlake.sources.companies import company_symbols
from factorlake.sources.filings import quarterly_filings

# Days before the date that each window reaches back to; None is the beginning.
SPANS = (31, 366, 1830, None)


def latest_rows(search: Callable[[DataFrame, object, object], DataFrame], symbols: DataFrame, as_of,
                settled: Column, spans=SPANS) -> DataFrame:
    """Rows of ``search(symbols, start, end)`` over ever older windows up to
    ``as_of``.  A search gives at most one row for a symbol; one with a
    ``settled`` row is not searched again.  A symbol can have an unsettled row
    in several windows."""
    shared_dir(symbols.sparkSession)  # checkpoints go to the shared folder
    found, left, end = None, symbols, as_date(as_of)
    for days in spans:
        start = None if days is None else days_before(as_of, days)
        rows = search(left, start, end).checkpoint(eager=True)
        found = rows if found is None else found.unionByName(rows)
        if start is None:
            break
        left = left.join(rows.where(settled).select("symbol"), "symbol", "left_anti").checkpoint(eager=True)
        if left.isEmpty():
            break
        end = days_before(start, 1)
    return found


def _latest(rows: DataFrame, value: str, others: list[str]) -> DataFrame:
    """One row per symbol: the latest with a value, or the latest date without one."""
    best = rows.groupBy("symbol").agg(
        F.max_by(F.struct("date", value, *others), F.when(F.col(value).isNotNull(), F.col("date"))).alias("_best"), F.max("date").alias("_last"))
    return best.select("symbol", F.coalesce("_best.date", "_last").alias("date"), *[f"_best.{c}" for c in [value, *others]])


def latest_pb_rows(inp: ResearchInputs, as_of, symbols: DataFrame | None = None) -> DataFrame:
    """(symbol, date, pb_ratio, close_price): the latest price-to-book ratio of
    each symbol (or of ``symbols``) up to ``as_of``.  Symbols that have metrics but never
    a ratio have a row without one.

    Only symbols with a quarterly filing public by then have metrics, and only
    those with a positive book value in one can have a ratio."""
    public = quarterly_filings(inp.filings).where(F.col("accepted_date") <= midnight(date_lit(as_of)))
    book = guarded_div(F.col("total_equity"), F.col("shares_outstanding").cast("double"))
    reported = public.groupBy("symbol").agg(F.max(positive(book)).alias("_valued"))
    if symbols is not None:
        reported = reported.join(symbols, "symbol", "left_semi")

    def search(left: DataFrame, start, end) -> DataFrame:
        pb = price_to_book(inp.prices_between(start, end, left.select("symbol")), inp.filings)
        return _latest(pb, "pb_ratio", ["close_price"]).join(left, "symbol")

    rows = latest_rows(search, reported, as_of, F.col("pb_ratio").isNotNull() | ~F.col("_valued"))
    return rows.select("symbol", "date", "pb_ratio", "close_price")


def latest_close_rows(inp: ResearchInputs, as_of) -> DataFrame:
    """(symbol, date, close_price): each symbol's latest close up to ``as_of``;
    without a close if it has prices but never one."""

    def search(left: DataFrame, start, end) -> DataFrame:
        return _latest(inp.prices_between(start, end, left).select("symbol", "date", "close_price"), "close_price", [])

    symbols = company_symbols(inp.companies).select("symbol").distinct()
    return latest_rows(search, symbols, as_of, F.col("close_price").isNotNull())


def newest_prices(inp: ResearchInputs, symbol: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest clean prices of the one symbol in ``symbol``: the
    windows reach back from the last day of the feed until they hold enough rows."""
    last = inp.price_feed.agg(F.max("date_key")).first()[0]
    if last is None:
        return inp.prices
    day = as_date(f"{last // 10000:04}-{last // 100 % 100:02}-{last % 100:02}")
    for days in SPANS:
        rows = inp.prices_between(None if days is None else days_before(day, max(days, 2 * n)), day, symbol)
        if days is None or rows.count() >= n:
            return rows
    return rows


def prices_with_previous(inp: ResearchInputs, start, end, symbols: DataFrame | None = None) -> DataFrame:
    """Clean prices from ``start`` to ``end`` and, for each symbol, the last one before."""
    asked = inp.prices_between(start, end, symbols)
    traded = asked.select("symbol").distinct()

    def search(left: DataFrame, low, high) -> DataFrame:
        before = inp.prices_between(low, high, left)
        row = F.struct(*before.columns)
        return before.groupBy("symbol").agg(F.max_by(row, "date").alias("_row")).select("_row.*")

    return asked.unionByName(latest_rows(search, traded, days_before(start, 1), F.lit(True)))
