"""Lazily derived tables of one research data folder.

``ResearchInputs`` reads the raw tables once per session and derives the
clean tables (prices, filings), fundamentals (TTM, ratios), valuation metrics
and the factor staging table as lazy DataFrames.  Nothing is computed until an
action runs; Catalyst prunes each plan to the columns and rows it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.dates import date_key_of

from factorlake.operators.fundamentals import financial_ratios, ttm_financials
from factorlake.operators.valuation import market_metrics, price_to_book
from factorlake.sources.companies import active_universe, company_symbols
from factorlake.sources.factor_loads import staged_factor_values
from factorlake.sources.filings import clean_filings
from factorlake.sources.prices import clean_prices
from factorlake.sources.tables import read_table


class ResearchInputs:
    """Raw and derived tables of the folder ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, loaded_by=None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_by = loaded_by

    def known_at(self, loaded_by) -> ResearchInputs:
        """The same tables with only the price deliveries that had arrived by then."""
        return ResearchInputs(self.spark, self.data_dir, loaded_by)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def companies(self) -> DataFrame:
        return self.raw("company_versions")

    @cached_property
    def price_feed(self) -> DataFrame:
        feed = self.raw("price_feed")
        return feed if self.loaded_by is None else feed.where(F.col("loaded_at") <= F.lit(self.loaded_by).cast("timestamp_ntz"))

    @cached_property
    def prices(self) -> DataFrame:
        """Clean daily prices: one row per symbol and trading day."""
        return clean_prices(self.price_feed, self.companies)

    def prices_between(self, start=None, end=None, symbols: DataFrame | None = None) -> DataFrame:
        """Clean prices dated in [start, end] (either bound optional), of all
        symbols or of those in ``symbols``.

        The bounds are applied to the feed's ``date_key`` before the merge,
        so they reach the Parquet scan as pushed filters and skip row groups
        outside the window."""
        feed = self.price_feed
        if start is not None:
            feed = feed.where(F.col("date_key") >= date_key_of(start))
        if end is not None:
            feed = feed.where(F.col("date_key") <= date_key_of(end))
        if symbols is not None:
            keys = company_symbols(self.companies).join(symbols, "symbol", "left_semi")
            feed = feed.join(keys, "company_key", "left_semi")
        return clean_prices(feed, self.companies)

    @cached_property
    def filings(self) -> DataFrame:
        """Clean filings: one row per filing with a valid period type."""
        return clean_filings(self.raw("filings"), self.companies)

    @cached_property
    def ttm(self) -> DataFrame:
        return ttm_financials(self.filings)

    @cached_property
    def ratios(self) -> DataFrame:
        return financial_ratios(self.filings, self.raw("filing_details"))

    @cached_property
    def metrics(self) -> DataFrame:
        """Daily valuation metrics of every clean price row."""
        return market_metrics(self.prices, self.filings, self.ttm)

    def metrics_between(self, start=None, end=None) -> DataFrame:
        """Valuation metrics of the clean price rows dated in [start, end].

        Only the price side is bounded; filings and TTM records keep their
        whole history, since the latest public one may be old."""
        return market_metrics(self.prices_between(start, end), self.filings, self.ttm)

    def pb_between(self, start=None, end=None) -> DataFrame:
        """(symbol, date, close_price, pb_ratio) of the metrics rows dated in
        [start, end], without the metrics that P/B does not need."""
        return price_to_book(self.prices_between(start, end), self.filings)

    @cached_property
    def universe(self) -> DataFrame:
        return active_universe(self.companies)

    @cached_property
    def factor_loads(self) -> DataFrame:
        return self.raw("factor_loads")

    @cached_property
    def staging(self) -> DataFrame:
        """Staged factor values after applying every delivered load."""
        return staged_factor_values(self.factor_loads)

    @cached_property
    def factor_definitions(self) -> DataFrame:
        return self.raw("factor_definitions")

    @cached_property
    def calculation_log(self) -> DataFrame:
        return self.raw("calculation_log")
