"""Loading the daily valuation metrics table.

Existing (symbol, date) rows are never recomputed: new rows are found with an
anti join against the table *before* the as-of work, which shrinks the price
side of the plan to what is missing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.functions.dates import date_lit
from factorlake.operators.valuation import METRIC_COLUMNS, market_metrics
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.sinks import append_rows, observed, stored_rows, table_exists
from factorlake.sources.prices import filter_symbols_dates

_OTHER_TYPES = {"symbol": T.StringType(), "date": T.DateType(), "company_key": T.LongType(), "financial_key": T.LongType(),
                "fiscal_period": T.StringType(), "created_timestamp": T.TimestampNTZType()}
METRICS_SCHEMA = T.StructType([T.StructField(c, _OTHER_TYPES.get(c, T.DoubleType())) for c in [*METRIC_COLUMNS, "created_timestamp"]])


def new_market_metrics(inp: ResearchInputs, existing: DataFrame | None, start=None, end=None) -> DataFrame:
    """Metrics rows for clean prices in [start, end] whose (symbol, date) is
    not in ``existing``; filings are never bounded below (no age limit)."""
    prices = inp.prices_between(start, end)
    if start is not None:
        prices = prices.where(F.col("date") >= date_lit(start))
    if end is not None:
        prices = prices.where(F.col("date") <= date_lit(end))
    if existing is not None:
        # Bounded like the prices, so a date-partitioned table is pruned.
        done = filter_symbols_dates(existing.select("symbol", "date"), None, start, end)
        prices = prices.join(done, ["symbol", "date"], "left_anti")
    return market_metrics(prices, inp.filings, inp.ttm).select(*METRIC_COLUMNS)


def load_market_metrics(inp: ResearchInputs, table_path: str, start=None, end=None) -> DataFrame:
    """Append the missing metrics rows to the table at ``table_path``
    (partitioned by date) and return the rows appended, read back from their
    own dates by the time that this run stamps on them."""
    spark = inp.spark
    started = F.lit(_dt.datetime.now()).cast("timestamp_ntz")
    existing = stored_rows(spark, table_path, METRICS_SCHEMA) if table_exists(spark, table_path) else None
    span = Observation()
    new = new_market_metrics(inp, existing, start, end).observe(span, F.min("date").alias("first"), F.max("date").alias("last"))
    if not append_rows(new.withColumn("created_timestamp", started), table_path, ["date"], METRICS_SCHEMA):
        return spark.createDataFrame([], METRICS_SCHEMA).select(*METRIC_COLUMNS)
    days = observed(span)
    own = F.col("date").between(F.lit(days["first"]), F.lit(days["last"])) & (F.col("created_timestamp") == started)
    return stored_rows(spark, table_path, METRICS_SCHEMA).where(own).select(*METRIC_COLUMNS)
