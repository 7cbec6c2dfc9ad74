"""The daily factor run, its backfill and the standardized history panel.

A run for date ``d`` computes, for the current universe:

* ``momentum_12_1`` and ``rsi_14`` over each symbol's clean prices dated in
  [d - 378 days, d], and
* ``book_to_market`` as 1 / P/B of the symbol's metrics row on exactly ``d``,

keeps the non-null finite values stamped with ``d``, upserts them into the
staging table on (symbol, date, factor_name) and appends one log row per
factor.  A factor that fails is logged as ERROR and the others continue.  User
factors can join a run; they see the same lookback window of prices.

The backfill evaluates the same expressions for every trading date of a range
in one pass (no loop over dates): each (symbol, d) gets the same lookback array
a single-date run would build.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_key_of, date_lit, days_before
from factorlake.functions.numeric import is_finite, is_infinite, is_missing
from factorlake.operators.cross_section import standardize, with_sector
from factorlake.operators.custom import CustomFactor
from factorlake.operators.rolling import rolling_price_factors
from factorlake.operators.technical import LOOKBACK_DAYS, PRICE_FACTORS, price_window_arrays
from factorlake.operators.valuation import price_to_book
from factorlake.operators.value import book_to_market, book_to_market_on_date
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.lookback import latest_pb_rows
from factorlake.plans.publish import LOG_SCHEMA, STAGING_SCHEMA
from factorlake.plans.sinks import append_rows, upsert_rows
from factorlake.session import shared_dir
from factorlake.sources.factor_loads import STAGING_KEY

LOGGER = logging.getLogger(__name__)

DAILY_FACTORS = ["momentum_12_1", "rsi_14", "book_to_market"]
LONG_COLUMNS = ["symbol", "date", "factor_name", "factor_value"]
LOG_COLUMNS = ["calculation_date", "factor_name", "symbols_processed", "records_calculated",
               "null_count", "inf_count", "status"]


def _long(df: DataFrame, name: str) -> DataFrame:
    return df.select("symbol", "date", F.lit(name).alias("factor_name"), F.col("value").alias("factor_value"))


class DateInputs:
    """What the factors of one date share.  Each part is computed once, when a
    factor first asks for it; if that fails, it fails for that factor, and the
    next one tries again."""

    def __init__(self, inp: ResearchInputs, as_of, lookback_days: int = LOOKBACK_DAYS):
        self.inp, self.as_of, self.lookback_days = inp, as_of, lookback_days

    @cached_property
    def prices(self) -> DataFrame:
        """Clean prices of the lookback window, of all symbols."""
        shared_dir(self.inp.spark)
        window = self.inp.prices_between(days_before(self.as_of, self.lookback_days), self.as_of)
        return window.select("symbol", "date", "company_key", "adj_close", "close_price").checkpoint(eager=True)

    @cached_property
    def arrays(self) -> DataFrame:
        """(symbol, date, window): the date-sorted prices of universe symbols."""
        held = self.prices.join(self.inp.universe, "symbol", "left_semi")
        return price_window_arrays(held, self.as_of, self.lookback_days).checkpoint(eager=True)

    def price_factor(self, name: str) -> DataFrame:
        """(symbol, date, value) for universe symbols with rows in the window."""
        return self.arrays.select("symbol", "date", PRICE_FACTORS[name](F.col("window")).alias("value"))

    def book_to_market_today(self) -> DataFrame:
        """1 / P/B of the metrics rows on exactly the date."""
        today = self.prices.where(F.col("date") == date_lit(self.as_of)).join(self.inp.universe, "symbol", "left_semi")
        return book_to_market_on_date(price_to_book(today, self.inp.filings), self.as_of)

    def user_factor(self, factor: CustomFactor) -> DataFrame:
        """A user's factor over the window; it may ask for any price column."""
        window = self.inp.prices_between(days_before(self.as_of, self.lookback_days), self.as_of)
        return factor.apply(window, self.as_of).join(self.inp.universe, "symbol", "left_semi")


def daily_factor_frames(inp: ResearchInputs, as_of,
                        extra: Sequence[CustomFactor] = ()) -> dict[str, Callable[[], DataFrame]]:
    """For each daily factor and each user factor in ``extra``, a function that
    plans its (symbol, date, value) rows, values possibly NULL.  What one
    factor's plan raises stays its own."""
    names = [*DAILY_FACTORS, *[f.name for f in extra]]
    if len(set(names)) < len(names):
        raise ValueError(f"factor names must differ: {names}")
    day = DateInputs(inp, as_of)
    return {"momentum_12_1": lambda: day.price_factor("momentum_12_1"), "rsi_14": lambda: day.price_factor("rsi_14"),
            "book_to_market": day.book_to_market_today, **{f.name: (lambda f=f: day.user_factor(f)) for f in extra}}


def compute_factor_frames(inp: ResearchInputs, as_of, extra: Sequence[CustomFactor] = ()) -> dict[str, Callable[[], DataFrame]]:
    """Registered factors with their declared inputs: price factors over the
    lookback window, book-to-market from the latest P/B up to ``as_of``.
    Every universe symbol gets a row per factor, NULL when it has no input."""
    plans = {**daily_factor_frames(inp, as_of, extra),
             "book_to_market": lambda: book_to_market(latest_pb_rows(inp, as_of, inp.universe), as_of)}
    d = date_lit(as_of)

    def for_universe(plan: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: (inp.universe.join(plan().select("symbol", "value"), "symbol", "left")
                        .select("symbol", d.alias("date"), "value"))

    return {name: for_universe(plan) for name, plan in plans.items()}


@dataclass
class FactorOutcome:
    name: str
    status: str
    error: str | None = None
    frame: DataFrame | None = None
    seconds: float = 0.0


def materialize_isolated(frames: dict[str, DataFrame | Callable[[], DataFrame]]) -> list[FactorOutcome]:
    """Plan and evaluate each factor separately so one failure cannot stop
    the rest.

    Lazy plans only fail at an action, so each factor's rows are computed and
    frozen with a reliable checkpoint before the results are combined."""
    outcomes = []
    for name, df in frames.items():
        start = time.time()
        try:
            frozen = _long(df() if callable(df) else df, name).checkpoint(eager=True)
            outcomes.append(FactorOutcome(name, "SUCCESS", frame=frozen, seconds=time.time() - start))
        except Exception as exc:  # a failing factor is reported, not raised
            outcomes.append(FactorOutcome(name, "ERROR", error=str(exc),
                                          seconds=time.time() - start))
    return outcomes


def stack(outcomes: list[FactorOutcome], spark) -> DataFrame:
    frames = [o.frame for o in outcomes if o.frame is not None]
    if not frames:
        return spark.createDataFrame([], "symbol string, date date, factor_name string, factor_value double")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compute_factors(inp: ResearchInputs, as_of, extra: Sequence[CustomFactor] = ()) -> tuple[DataFrame, list[FactorOutcome]]:
    """Every registered factor for ``as_of`` in long form, failures isolated."""
    outcomes = materialize_isolated(compute_factor_frames(inp, as_of, extra))
    return stack(outcomes, inp.spark), outcomes


def log_rows(inp: ResearchInputs, as_of, outcomes: list[FactorOutcome]) -> DataFrame:
    """One calculation-log row per factor of a run."""
    d = date_lit(as_of)
    size = inp.universe.agg(F.count("*")).scalar()
    parts = []
    for o in outcomes:
        if o.frame is not None:
            v = F.col("factor_value")
            parts.append(o.frame.agg(
                F.count("*").alias("records_calculated"), F.count_if(is_missing(v)).alias("null_count"),
                F.count_if(is_infinite(v)).alias("inf_count"))
                .select(F.lit(o.name).alias("factor_name"), "records_calculated", "null_count", "inf_count",
                        F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message"),
                        F.lit(o.seconds).alias("calculation_time_seconds")))
        else:
            parts.append(inp.spark.range(1).select(
                F.lit(o.name).alias("factor_name"), *[F.lit(0).cast("bigint").alias(c) for c in
                                                      ("records_calculated", "null_count", "inf_count")],
                F.lit("ERROR").alias("status"), F.lit(o.error).alias("error_message"),
                F.lit(o.seconds).alias("calculation_time_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(d.alias("calculation_date"), "factor_name", size.alias("symbols_processed"),
                      "records_calculated", "null_count", "inf_count", "status", "error_message",
                      "calculation_time_seconds")


def finite_rows(long: DataFrame) -> DataFrame:
    return long.where(is_finite(F.col("factor_value")))


def append_log(logs: DataFrame, path: str) -> bool:
    """Append rows to the calculation log.  A log that cannot be written is
    reported and does not fail the run."""
    try:
        append_rows(logs.withColumn("created_timestamp", F.localtimestamp()), path, table=LOG_SCHEMA)
    except Exception:
        LOGGER.exception("the calculation log %s could not be written", path)
        return False
    return True


@dataclass
class RunResult:
    status: str
    calculation_date: _dt.date
    rows_written: int = 0
    factors: dict = field(default_factory=dict)


def run_status_of(outcomes: list[FactorOutcome]) -> str:
    ok = sum(o.status == "SUCCESS" for o in outcomes)
    return "SUCCESS" if ok == len(outcomes) else ("FAILED" if ok == 0 else "PARTIAL")


def daily_factor_run(inp: ResearchInputs, as_of, staging_path: str | None = None,
                     log_path: str | None = None,
                     extra: Sequence[CustomFactor] = ()) -> tuple[DataFrame, DataFrame, RunResult]:
    """Run the daily factors and those in ``extra`` for ``as_of``.  Returns the staged rows, the
    log rows and the run result; writes when paths are given.  A failed log
    write does not fail the run."""
    outcomes = materialize_isolated(daily_factor_frames(inp, as_of, extra))
    rows = finite_rows(stack(outcomes, inp.spark))
    logs = log_rows(inp, as_of, outcomes)
    result = RunResult(run_status_of(outcomes), _dt.date.fromisoformat(str(as_of)),
                       factors={o.name: o.status for o in outcomes})
    if staging_path:
        result.rows_written = upsert_rows(rows.withColumn("calculated_at", F.localtimestamp()), staging_path,
                                          STAGING_KEY, ["date"], table=STAGING_SCHEMA)
    if log_path and not append_log(logs, log_path):
        result.factors["log_write"] = "ERROR"
    return rows, logs, result


# ------------------------------------------------------------------ backfill

def evaluation_points(prices: DataFrame, universe: DataFrame, start, end,
                      lookback_days: int = LOOKBACK_DAYS, trading: DataFrame | None = None) -> DataFrame:
    """(symbol, date) pairs a backfill evaluates: every trading date d in
    [start, end] (a date with any clean price) on which a universe symbol has
    a row in [d - lookback_days, d].

    Each price row covers the calendar days from its date up to the day
    before the symbol's next row, at most ``lookback_days`` later; exploding
    those short spans and semi-joining the trading calendar gives the points
    without a range join.  ``trading`` gives the trading dates where ``prices``
    does not hold all symbols."""
    lo, hi = date_lit(start), date_lit(end)
    if trading is None:
        trading = prices.where(F.col("date").between(lo, hi)).select("date").distinct()
    rows = prices.where(F.col("date") <= hi).join(universe, "symbol", "left_semi").select("symbol", "date")
    nxt = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    spans = rows.select("symbol", "date", nxt.alias("_next"))
    last_day = F.least(F.coalesce(F.date_sub("_next", 1), F.date_add("date", lookback_days)),
                       F.date_add("date", lookback_days), hi)
    first_day = F.greatest(F.col("date"), lo)
    days = (spans.where(last_day >= first_day)
            .select("symbol", F.explode(F.sequence(first_day, last_day)).alias("date")))
    return days.join(trading, "date", "left_semi")


def backfill_prices(inp: ResearchInputs, start, end) -> DataFrame:
    """The clean prices that a backfill needs, merged from the feed once."""
    shared_dir(inp.spark)
    prices = inp.prices_between(days_before(start, LOOKBACK_DAYS), end)
    return prices.select("symbol", "date", "adj_close", "close_price").checkpoint(eager=True)


def backfill_book_to_market(inp: ResearchInputs, prices: DataFrame, start, end) -> DataFrame:
    """1 / P/B of each universe symbol's metrics row on every date in range
    (metrics rows exist only on clean price dates, so on trading dates)."""
    held = prices.where(F.col("date").between(date_lit(start), date_lit(end))).join(inp.universe, "symbol", "left_semi")
    return price_to_book(held, inp.filings).select("symbol", "date", F.when(F.col("pb_ratio") > 0, 1.0 / F.col("pb_ratio")).alias("value"))


def backfill_factors(inp: ResearchInputs, start=None, end=None) -> DataFrame:
    """Daily-run rows for every trading date in [start, end] (the whole price
    history when omitted): the finite ones of :func:`backfill_values`."""
    start, end = range_or_history(inp, start, end)
    if start is None:
        return stack([], inp.spark)
    return finite_rows(backfill_values(inp, backfill_prices(inp, start, end), start, end))


def backfill_values(inp: ResearchInputs, prices: DataFrame, start, end) -> DataFrame:
    """Every factor value of the range, missing ones included, in one pass:
    the price factors of all dates come from one grouped pass per symbol,
    stacked with ``unpivot``."""
    points = evaluation_points(prices, inp.universe, start, end)
    rolled = rolling_price_factors(prices.join(inp.universe, "symbol", "left_semi"), points).unpivot(
        ["symbol", "date"], ["momentum_12_1", "rsi_14"], "factor_name", "factor_value")
    return rolled.unionByName(_long(backfill_book_to_market(inp, prices, start, end), "book_to_market"))


def range_or_history(inp: ResearchInputs, start, end):
    """The given bounds, or the feed's first and last trading day.  Only the
    feed's ``date_key`` column is read; dates without a clean price are never
    evaluated, so a wider raw range changes nothing."""
    if start is not None and end is not None:
        return start, end
    keys = inp.price_feed.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
    lo, hi = (None if k is None else _dt.datetime.strptime(str(k), "%Y%m%d").date() for k in keys)
    return (start if start is not None else lo), (end if end is not None else hi)


def most_values(inp: ResearchInputs, start, end) -> int:
    """No backfill of the range stores many more values than this: one for each
    daily factor and delivered price."""
    feed = inp.price_feed
    if start is not None:
        feed = feed.where(F.col("date_key").between(date_key_of(start), date_key_of(end)))
    return len(DAILY_FACTORS) * feed.count()


def run_backfill(inp: ResearchInputs, start, end, staging_path: str | None = None,
                 log_path: str | None = None, dry_run: bool = False) -> DataFrame:
    """Backfill a range; unless ``dry_run``, upsert into staging and log one
    row per date and factor."""
    if dry_run or start is None:
        return backfill_factors(inp, start, end)
    begun = time.time()
    prices = backfill_prices(inp, start, end)
    values = backfill_values(inp, prices, start, end).checkpoint(eager=True)
    seconds, rows = time.time() - begun, finite_rows(values)
    if staging_path:
        upsert_rows(rows.withColumn("calculated_at", F.localtimestamp()), staging_path, STAGING_KEY, ["date"], table=STAGING_SCHEMA)
    if log_path:
        days = prices.where(F.col("date").between(date_lit(start), date_lit(end))).select("date").distinct()
        append_log(backfill_log_rows(inp, values, days, seconds), log_path)
    return rows


def backfill_log_rows(inp: ResearchInputs, values: DataFrame, days: DataFrame, seconds: float) -> DataFrame:
    """One calculation-log row per trading date and factor, also for dates on
    which a factor has no value; missing and infinite values are counted.  All
    dates are computed together: each row has its share of the time."""
    v = F.col("factor_value")
    found = values.groupBy("date", "factor_name").agg(
        F.count("*").alias("records_calculated"), F.count_if(is_missing(v)).alias("null_count"),
        F.count_if(is_infinite(v)).alias("inf_count"))
    names = F.array(*[F.lit(name) for name in DAILY_FACTORS])
    pairs = days.select("date", F.explode(names).alias("factor_name"))
    return pairs.join(found, ["date", "factor_name"], "left").select(
        F.col("date").alias("calculation_date"), "factor_name",
        inp.universe.agg(F.count("*")).scalar().alias("symbols_processed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records_calculated", "null_count", "inf_count")],
        F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message"),
        (F.lit(seconds) / F.greatest(pairs.agg(F.count("*")).scalar(), F.lit(1))).alias("calculation_time_seconds"))


def factor_history_panel(inp: ResearchInputs, start=None, end=None) -> DataFrame:
    """Backfilled factors standardized market-wide per (date, factor) and
    within sectors per (date, factor, sector)."""
    rows = backfill_factors(inp, start, end).select(
        "symbol", "date", "factor_name", F.col("factor_value").alias("raw_value"))
    market = standardize(rows, ["date", "factor_name"], "raw_value")
    sectored = with_sector(market, inp.companies, ["symbol", "date", "factor_name"])
    out = standardize(sectored, ["date", "factor_name", "sector"], "raw_value",
                      "sector_z_score", "sector_percentile_rank")
    return out.select("symbol", "date", "factor_name", "raw_value", "z_score", "percentile_rank",
                      "sector_z_score", "sector_percentile_rank")
