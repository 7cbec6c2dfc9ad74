"""The daily run that the factor catalog drives.

Rows of the catalog say which factors are due on a date.  Each factor that the
library knows, or that the user registers, declares how it is computed from the
run's inputs; the others are logged as errors.  The values are staged,
standardized over the market and within sectors, and published as the date's
part of the daily factor table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import date_key_of, date_lit
from factorlake.operators.custom import CustomFactor
from factorlake.operators.returns import residual_momentum, volatility
from factorlake.operators.value import book_to_market, book_to_market_fundamental, earnings_yield, gross_profitability
from factorlake.plans.factor_run import DateInputs, append_log, finite_rows, log_rows, materialize_isolated, stack
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.lookback import latest_pb_rows
from factorlake.plans.publish import DAILY_FACTOR_SCHEMA, STAGING_SCHEMA, daily_factor_rows, publish_daily_factors
from factorlake.plans.sinks import stored_rows, upsert_rows
from factorlake.sources.factor_loads import STAGING_KEY

# How each factor of the catalog is computed from the inputs of a date, by its
# name: a (symbol, date, value) frame.
CATALOG_FACTORS: dict[str, Callable[[DateInputs], DataFrame]] = {
    "momentum_12_1": lambda day: day.price_factor("momentum_12_1"),
    "rsi_14": lambda day: day.price_factor("rsi_14"),
    "rsi_14_sma": lambda day: day.price_factor("rsi_14_sma"),
    "book_to_market": lambda day: book_to_market(latest_pb_rows(day.inp, day.as_of, day.inp.universe), day.as_of),
    "book_to_market_fundamental": lambda day: book_to_market_fundamental(day.prices, day.inp.filings, day.as_of),
    "gross_profitability": lambda day: gross_profitability(day.inp.filings, day.as_of),
    "earnings_yield": lambda day: earnings_yield(day.prices, day.inp.ttm, day.as_of),
    "residual_momentum": lambda day: residual_momentum(day.prices, day.inp.companies, day.as_of),
    "volatility_60": lambda day: volatility(day.prices, day.as_of),
}


def factors_due(definitions: DataFrame, as_of) -> DataFrame:
    """Active factors to compute on ``as_of``: daily ones (also those without a
    frequency), plus monthly ones at month end."""
    d = date_lit(as_of)
    frequency = F.coalesce(F.lower(F.trim(F.col("calculation_frequency"))), F.lit("daily"))
    due = (frequency == "daily") | ((frequency == "monthly") & (d == F.last_day(d)))
    return definitions.where(F.col("is_active") & due)


def _unknown(name: str) -> Callable[[], DataFrame]:
    def fail() -> DataFrame:
        raise ValueError(f"no factor is registered under the name {name!r}")

    return fail


def catalog_factor_run(inp: ResearchInputs, as_of, warehouse: str, extra: Sequence[CustomFactor] = ()) -> DataFrame:
    """Compute, stage and publish every factor due on ``as_of``; one log row
    for each.  Returns the date's published rows with their factor names."""
    spark, day = inp.spark, DateInputs(inp, as_of)
    due = factors_due(inp.factor_definitions, as_of)
    known = {**{name: (lambda plan=plan: plan(day)) for name, plan in CATALOG_FACTORS.items()},
             **{factor.name: (lambda factor=factor: day.user_factor(factor)) for factor in extra}}

    def for_universe(name: str) -> Callable[[], DataFrame]:
        return lambda: known[name]().join(inp.universe, "symbol", "left_semi")

    names = [row.factor_name for row in due.select("factor_name").distinct().orderBy("factor_name").collect()]  # the catalog is a handful of rows
    outcomes = materialize_isolated({name: for_universe(name) if name in known else _unknown(name) for name in names})
    rows = finite_rows(stack(outcomes, spark))
    upsert_rows(rows.withColumn("calculated_at", F.localtimestamp()), f"{warehouse}/stg_factor_values", STAGING_KEY, ["date"], table=STAGING_SCHEMA)
    path = f"{warehouse}/fact_daily_factors"
    publish_daily_factors(daily_factor_rows(rows, inp.companies, due, as_of), path, as_of)
    if outcomes:
        append_log(log_rows(inp, as_of, outcomes), f"{warehouse}/factor_calculation_log")
    published = stored_rows(spark, path, DAILY_FACTOR_SCHEMA).where(F.col("date_key") == date_key_of(as_of))
    return published.join(F.broadcast(due.select("factor_key", "factor_name")), "factor_key").select(
        "company_key", "date_key", "factor_key", "factor_name", "raw_value", "z_score", "percentile_rank",
        "sector_z_score", "sector_percentile_rank")
