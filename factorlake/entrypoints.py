"""Ready-to-run queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` plus optional parameters with
defaults, reads the raw tables from ``data_dir`` and returns a DataFrame.
Jobs that write tables (loads, runs, publishing, exports, streams) write
into a new folder under the cluster's shared checkpoint directory unless a
``warehouse`` folder is given, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.dates import as_date, date_lit, days_before, normalize_symbols
from factorlake.functions.labels import market_cap_label, rsi_label, value_label
from factorlake.operators import cross_section, factor_panel, quality, reports, returns, technical, valuation, value
from factorlake.operators.custom import LAST_CLOSE_FACTOR
from factorlake.operators.fundamentals import fundamentals_as_of as _fundamentals_as_of
from factorlake.operators.fundamentals import latest_quarter as _latest_quarter
from factorlake.operators.valuation import attach_fundamentals, quarterly_side, ttm_side
from factorlake.plans import audited_load, backtest, catalog_run, factor_run, integrity, lookback, metrics_job, publish, report_job, restate
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.sinks import append_rows, replace_date_range, stored_rows, table_exists, upsert_rows
from factorlake.session import fresh_dir, shared_dir, sized_shuffles
from factorlake.sources import calendar, companies, filings, prices, sql
from factorlake.sources.factor_loads import STAGING_COLUMNS, STAGING_KEY, conflicting_loads, normalized_loads
from factorlake.sources.factor_loads import finite_factor_values as _finite
from factorlake.sources.inventory import table_inventory as _inventory
from factorlake.sources.tables import table_path
from factorlake.streaming.factor_loads import start_factor_load_stream
from factorlake.streaming.price_ingest import start_price_ingest

DEFAULT_AS_OF = "2025-12-31"
DEFAULT_SINCE = "2025-07-01 00:00"


def _inputs(spark: SparkSession, data_dir: str) -> ResearchInputs:
    return ResearchInputs(spark, data_dir)


def _window_prices(inp: ResearchInputs, as_of, lookback_days: int = technical.LOOKBACK_DAYS):
    """Clean prices of the factor lookback window ending at ``as_of``."""
    return inp.prices_between(days_before(as_of, lookback_days), as_of)


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse or fresh_dir(spark, label)


def latest_staged_date(inp: ResearchInputs):
    """The most recent date in the factor staging table."""
    return inp.staging.agg(F.max("date")).first()[0]


def _staged_day(inp: ResearchInputs, as_of):
    return as_of if as_of is not None else latest_staged_date(inp)


# ------------------------------------------------------------- companies

def active_universe(spark, data_dir):
    """Symbols with a current company version, whatever the date."""
    return companies.active_universe(_inputs(spark, data_dir).companies)


def universe_as_of(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The company version valid on ``as_of`` for each symbol."""
    return companies.universe_as_of(_inputs(spark, data_dir).companies, as_of)


def company_counts(spark, data_dir):
    """Distinct company keys overall and current, and distinct current symbols."""
    return companies.company_counts(_inputs(spark, data_dir).companies)


# ------------------------------------------------------------- prices

def load_daily_prices(spark, data_dir, warehouse=None):
    """Write the clean daily price table (latest delivery per symbol and day) and return it."""
    inp = _inputs(spark, data_dir)
    base = _warehouse(spark, warehouse, "clean_prices")
    df, dropped = audited_load.load_daily_prices(inp, f"{base}/daily_prices")
    append_rows(spark.range(1).select(F.lit(dropped).cast("bigint").alias("unknown_company_deliveries"),
                                      F.localtimestamp().alias("run_timestamp")), f"{base}/price_load_log")
    return df


def star_join_prices(spark, data_dir):
    """Clean prices with company name, sector and calendar attributes."""
    inp = _inputs(spark, data_dir)
    d = F.col("date")
    return (inp.prices.select("symbol", "date", "company_key", "close_price")
            .join(inp.companies.select("company_key", "company_name", "sector"), "company_key")
            .select("symbol", "date", "company_name", "sector", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                    (F.weekday(d) + 1).alias("day_of_week"), "close_price"))


def date_dimension(spark, data_dir):
    """Calendar rows covering the span of the clean prices."""
    return calendar.date_dimension_covering(_inputs(spark, data_dir).prices)


def price_history(spark, data_dir, symbols=None, start=None, end=None):
    """Clean prices of some symbols over an inclusive range, with the daily change percent."""
    inp, listed = _inputs(spark, data_dir), normalize_symbols(symbols)
    wanted = None if listed is None else spark.createDataFrame([(s,) for s in listed], "symbol string")
    held = inp.prices_between(None, end, wanted) if start is None else lookback.prices_with_previous(inp, start, end, wanted)
    return prices.price_history(held, symbols, start, end)


def daily_price_changes(spark, data_dir):
    """Change and percent change against each symbol's previous trading row."""
    return prices.daily_price_changes(_inputs(spark, data_dir).prices).select(
        "symbol", "date", "change_amount", "change_percent")


def forward_filled_prices(spark, data_dir):
    """Adjusted closes with gaps filled from the symbol's last known value."""
    return prices.forward_filled_prices(_inputs(spark, data_dir).prices)


def latest_n_per_symbol(spark, data_dir, n=5):
    """Each symbol's ``n`` most recent price rows, ranked newest first."""
    return prices.latest_n_per_symbol(_inputs(spark, data_dir).prices, n)


def recent_prices(spark, data_dir, symbol=None, n=5):
    """The newest ``n`` prices of one symbol (the first universe symbol by default)."""
    inp = _inputs(spark, data_dir)
    if symbol is None:
        symbol = inp.universe.agg(F.min("symbol")).first()[0] or ""
    wanted = spark.createDataFrame([(normalize_symbols([symbol])[0],)], "symbol string")
    return prices.recent_prices(lookback.newest_prices(inp, wanted, n), symbol, n)


def price_coverage(spark, data_dir):
    """Per symbol: rows, first and last date, span and coverage percent."""
    return quality.price_coverage(_inputs(spark, data_dir).prices)


def history_sufficiency(spark, data_dir, min_rows=253):
    """Overall date range and whether every symbol has enough rows for momentum."""
    return quality.history_sufficiency(_inputs(spark, data_dir).prices, min_rows)


def price_quality_audit(spark, data_dir):
    """Symbols with missing adjusted closes, missing volumes or zero volumes."""
    return quality.price_quality_audit(_inputs(spark, data_dir).prices)


def price_summary(spark, data_dir):
    """Per symbol: date count, date range and adjusted-close range and mean."""
    return quality.price_summary(_inputs(spark, data_dir).prices)


def audited_price_load(spark, data_dir, warehouse=None):
    """Load the clean price table with stage counts, issue rows and an audit row."""
    inp = _inputs(spark, data_dir)
    base = _warehouse(spark, warehouse, "audited_load")
    return audited_load.audited_price_load(inp, f"{base}/clean_prices", f"{base}/price_issues",
                                           f"{base}/load_audit")


# ------------------------------------------------------------- filings

def load_filings(spark, data_dir, warehouse=None):
    """Write the clean filings table (rejected filings kept aside) and return it."""
    inp = _inputs(spark, data_dir)
    base = _warehouse(spark, warehouse, "clean_filings")
    raw = inp.raw("filings")
    filings.rejected_filings(raw, inp.companies).write.mode("overwrite").parquet(f"{base}/rejected_filings")
    inp.filings.write.mode("overwrite").parquet(f"{base}/clean_filings")
    return spark.read.parquet(f"{base}/clean_filings")


def quarterly_filings(spark, data_dir):
    """Clean quarterly filings (Q1-Q4); annual ones dropped."""
    return filings.quarterly_filings(_inputs(spark, data_dir).filings).select(
        "financial_key", "symbol", "fiscal_date", "period_type", "accepted_date")


def fundamental_coverage(spark, data_dir):
    """Per symbol: filings, fiscal date range and distinct period types."""
    return quality.fundamental_coverage(_inputs(spark, data_dir).filings)


def ttm_financials(spark, data_dir, warehouse=None):
    """Write the trailing-twelve-month table from four consecutive quarters and return it."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'ttm')}/fact_financials_ttm"
    inp.ttm.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def financial_ratios(spark, data_dir, warehouse=None):
    """Write the per-filing ratio table and return it."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'ratios')}/fact_financial_ratios"
    inp.ratios.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ttm_coverage(spark, data_dir):
    """Per symbol: TTM rows and the latest calculation date."""
    return quality.ttm_coverage(_inputs(spark, data_dir).ttm)


def fundamentals_as_of(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per company version, the latest filing accepted by ``as_of``."""
    return _fundamentals_as_of(_inputs(spark, data_dir).filings, as_of)


def latest_quarter(spark, data_dir, as_of=None):
    """Per symbol, the latest quarterly filing, optionally as public at ``as_of``."""
    return _latest_quarter(_inputs(spark, data_dir).filings, as_of)


def asof_quarterly(spark, data_dir):
    """For each clean price, the latest quarterly filing public that day."""
    inp = _inputs(spark, data_dir)
    side = quarterly_side(inp.filings)
    out = attach_fundamentals(inp.prices.select("symbol", "date"), [side])
    return out.select("symbol", "date", F.col("q.financial_key").alias("financial_key"),
                      F.col("q.accepted_date").alias("accepted_date"))


def asof_ttm(spark, data_dir):
    """For each clean price, the latest TTM record public that day."""
    inp = _inputs(spark, data_dir)
    out = attach_fundamentals(inp.prices.select("symbol", "date"), [ttm_side(inp.ttm)])
    return out.select("symbol", "date", F.col("t.calculation_date").alias("calculation_date"),
                      F.col("t.accepted_date").alias("accepted_date"))


# ------------------------------------------------------------- valuation

def market_metrics_load(spark, data_dir, warehouse=None):
    """Append valuation metrics for prices not yet in the metrics table; return the new rows."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'metrics')}/fact_market_metrics"
    return metrics_job.load_market_metrics(inp, path)


def append_new_market_metrics(spark, data_dir, start=None, end=None, warehouse=None):
    """Append metrics for prices in a date range that the metrics table lacks; return the new rows."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'metrics')}/fact_market_metrics"
    return metrics_job.load_market_metrics(inp, path, start, end)


def market_metrics_on_date(spark, data_dir, as_of=DEFAULT_AS_OF, symbols=None):
    """Valuation snapshot of some symbols on one exact date."""
    inp = _inputs(spark, data_dir)
    m = inp.metrics_between(as_of, as_of).where(F.col("date") == date_lit(as_of))
    syms = normalize_symbols(symbols)
    if syms is not None:
        m = m.where(F.col("symbol").isin(syms))
    return m.select("symbol", "date", "close_price", "market_cap", "enterprise_value", "pb_ratio",
                    "dividend_yield", "pe_ratio", "pe_ratio_ttm", "ps_ratio", "ps_ratio_ttm",
                    "ev_to_revenue", "ev_to_revenue_ttm")


def market_cap_category(spark, data_dir):
    """Size label (Mega to Micro) of every metrics row."""
    m = _inputs(spark, data_dir).metrics
    return m.select("symbol", "date", "market_cap", market_cap_label(F.col("market_cap")).alias("category"))


def recent_market_metrics(spark, data_dir, as_of=DEFAULT_AS_OF, symbols=None, n=15):
    """The first ``n`` metric rows of the 30 days before ``as_of`` by symbol, newest first."""
    inp = _inputs(spark, data_dir)
    d = date_lit(as_of)
    m = (inp.metrics_between(days_before(as_of, 30), as_of)
         .where((F.col("date") >= F.date_sub(d, 30)) & (F.col("date") <= d)))
    syms = normalize_symbols(symbols)
    if syms is not None:
        m = m.where(F.col("symbol").isin(syms))
    return (m.orderBy(F.col("symbol").asc(), F.col("date").desc()).limit(n)
            .select("symbol", "date", "close_price", "market_cap", "pe_ratio_ttm", "pb_ratio"))


def pb_coverage(spark, data_dir):
    """Per symbol: metric rows, date range and P/B statistics."""
    return quality.pb_coverage(_inputs(spark, data_dir).metrics)


def book_to_market_range(spark, data_dir):
    """Book-to-market range implied by each symbol's P/B range."""
    return quality.book_to_market_range(quality.pb_coverage(_inputs(spark, data_dir).metrics))


def monthly_pe(spark, data_dir):
    """Per symbol and month: mean, minimum and maximum trailing P/E."""
    m = _inputs(spark, data_dir).metrics.where(F.col("pe_ratio_ttm").isNotNull())
    pe = F.col("pe_ratio_ttm")
    return m.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg(pe).alias("avg_pe"), F.min(pe).alias("min_pe"), F.max(pe).alias("max_pe"),
        F.count("*").alias("days"))


def peg_ratio(spark, data_dir):
    """Trailing P/E over the yearly growth of trailing earnings, for every metrics row."""
    inp = _inputs(spark, data_dir)
    return valuation.peg_ratio(inp.prices, inp.filings, inp.ttm)


def latest_pb(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Each symbol's latest metrics row with a P/B, up to ``as_of``."""
    return value.latest_pb(lookback.latest_pb_rows(_inputs(spark, data_dir), as_of), as_of)


# ------------------------------------------------------------- factors

def momentum_12_1(spark, data_dir, as_of=DEFAULT_AS_OF):
    """12-1 momentum per symbol at ``as_of`` over its 378-day price window."""
    return technical.price_factor(_window_prices(_inputs(spark, data_dir), as_of), "momentum_12_1", as_of)


def rsi_14(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Wilder 14-period RSI per symbol at ``as_of``."""
    return technical.price_factor(_window_prices(_inputs(spark, data_dir), as_of), "rsi_14", as_of)


def rsi_14_simple(spark, data_dir, as_of=DEFAULT_AS_OF):
    """RSI averaging gains over up days and losses over down days of the last 14 changes."""
    return technical.price_factor(_window_prices(_inputs(spark, data_dir), as_of), "rsi_14_simple", as_of)


def rsi_14_sma(spark, data_dir, as_of=DEFAULT_AS_OF):
    """RSI from plain 14-change means of gains and losses."""
    return technical.price_factor(_window_prices(_inputs(spark, data_dir), as_of), "rsi_14_sma", as_of)


def book_to_market(spark, data_dir, as_of=DEFAULT_AS_OF):
    """1 / P/B of each symbol's latest non-null P/B up to ``as_of``."""
    return value.book_to_market(lookback.latest_pb_rows(_inputs(spark, data_dir), as_of), as_of)


def book_to_market_fundamental(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Book equity per share over the close, from the latest public quarter."""
    inp = _inputs(spark, data_dir)
    return value.book_to_market_fundamental(inp.prices_between(as_of, as_of), inp.filings, as_of)


def earnings_yield(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Trailing diluted earnings per share over the close on ``as_of``."""
    inp = _inputs(spark, data_dir)
    return value.earnings_yield(inp.prices_between(as_of, as_of), inp.ttm, as_of)


def volatility_60(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Standard deviation of each symbol's last 60 daily returns at ``as_of``."""
    return returns.volatility(_window_prices(_inputs(spark, data_dir), as_of), as_of)


def residual_momentum(spark, data_dir, as_of=DEFAULT_AS_OF):
    """12-1 momentum of returns less each day's mean return of the sector."""
    inp = _inputs(spark, data_dir)
    return returns.residual_momentum(_window_prices(inp, as_of), inp.companies, as_of)


def time_series_momentum(spark, data_dir):
    """Slope of each symbol's log price over its last 252 rows, on every trading day."""
    return returns.time_series_momentum(_inputs(spark, data_dir).prices)


def gross_profitability(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Gross profit over total assets from each symbol's latest public filing."""
    return value.gross_profitability(_inputs(spark, data_dir).filings, as_of)


def last_value_factor(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The example user factor: each symbol's last non-null close up to ``as_of``."""
    return value.last_value_factor(lookback.latest_close_rows(_inputs(spark, data_dir), as_of), as_of)


def custom_factor(spark, data_dir, factor=LAST_CLOSE_FACTOR, as_of=DEFAULT_AS_OF):
    """Apply a user factor (column checks first) to the price panel up to ``as_of``."""
    inp = _inputs(spark, data_dir)
    start = None if factor.lookback_days is None else days_before(as_of, factor.lookback_days)
    panel = inp.prices_between(start, as_of).where(F.col("date") <= date_lit(as_of))
    return factor.apply(panel, as_date(as_of))


def compute_factors(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None, extra=()):
    """Every standard factor, and the user factors in ``extra``, for ``as_of`` in long form, failures isolated;
    each factor's success or error is appended to the calculation log."""
    inp = _inputs(spark, data_dir)
    rows, outcomes = factor_run.compute_factors(inp, as_of, extra)
    factor_run.append_log(factor_run.log_rows(inp, as_of, outcomes),
                          f"{_warehouse(spark, warehouse, 'compute_factors')}/factor_calculation_log")
    return rows


def daily_factor_run(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None, extra=()):
    """Run the daily factors, and the user factors in ``extra``, for ``as_of``, upsert them into staging, log each factor.
    Returns the values of this run, read back from staging."""
    inp = _inputs(spark, data_dir)
    base = _warehouse(spark, warehouse, "daily_run")
    rows, _, _ = factor_run.daily_factor_run(inp, as_of, f"{base}/stg_factor_values", f"{base}/factor_calculation_log", extra)
    staged = stored_rows(spark, f"{base}/stg_factor_values", publish.STAGING_SCHEMA).where(F.col("date") == date_lit(as_of))
    return staged.join(rows.select(*STAGING_KEY), STAGING_KEY, "left_semi").select(*factor_run.LONG_COLUMNS)


def catalog_factor_run(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None, extra=()):
    """Compute every factor that the catalog has due on ``as_of``, user factors in ``extra`` included, stage the
    values and publish them standardized."""
    return catalog_run.catalog_factor_run(_inputs(spark, data_dir), as_of, _warehouse(spark, warehouse, "catalog_run"), extra)


def restate_market_metrics(spark, data_dir, since=DEFAULT_SINCE, warehouse=None):
    """Bring the metrics table up to date with the prices delivered after ``since`` and report each changed row.
    Without a table yet, it is first loaded as of then."""
    inp, moment = _inputs(spark, data_dir), _dt.datetime.fromisoformat(str(since))
    base = _warehouse(spark, warehouse, "restated_metrics")
    path = f"{base}/fact_market_metrics"
    if not table_exists(spark, path):
        metrics_job.load_market_metrics(inp.known_at(moment), path)
    return restate.restate_market_metrics(inp, path, moment, f"{base}/metrics_restatement_log")


def restate_factor_values(spark, data_dir, since=DEFAULT_SINCE, warehouse=None):
    """Bring the staged factor values up to date with the prices delivered after ``since`` and report each changed
    value.  Without a staging table yet, the history is first backfilled as of then."""
    inp, moment = _inputs(spark, data_dir), _dt.datetime.fromisoformat(str(since))
    base = _warehouse(spark, warehouse, "restated_factors")
    path = f"{base}/stg_factor_values"
    with sized_shuffles(spark, factor_run.most_values(inp, None, None)):
        if not table_exists(spark, path):
            known = inp.known_at(moment)
            factor_run.run_backfill(known, *factor_run.range_or_history(known, None, None), path, f"{base}/factor_calculation_log")
        return restate.restate_factor_values(inp, path, moment, f"{base}/factor_restatement_log")


def log_factor_run(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None):
    """Append the log rows of a daily run for ``as_of`` to the calculation log and return them."""
    log_path = f"{_warehouse(spark, warehouse, 'daily_run')}/factor_calculation_log"
    _rows, logs, _result = factor_run.daily_factor_run(_inputs(spark, data_dir), as_of, log_path=log_path)
    return logs.select(*factor_run.LOG_COLUMNS)


def backfill_factors(spark, data_dir, start=None, end=None, dry_run=True, warehouse=None):
    """Daily-run factor values for every trading date of a range, in one pass.
    Unless ``dry_run``, they are upserted into staging with log rows."""
    inp = _inputs(spark, data_dir)
    if dry_run:
        return factor_run.backfill_factors(inp, start, end)
    base = _warehouse(spark, warehouse, "backfill")
    start, end = factor_run.range_or_history(inp, start, end)
    return factor_run.run_backfill(inp, start, end, f"{base}/stg_factor_values",
                                   f"{base}/factor_calculation_log")


def factor_history_panel(spark, data_dir, start=None, end=None, warehouse=None):
    """Backfilled factors standardized market-wide and within sectors.  Written by date: a rerun
    replaces all dates of its range and leaves the others."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'history_panel')}/factor_history_panel"
    start, end = factor_run.range_or_history(inp, start, end)
    with sized_shuffles(spark, factor_run.most_values(inp, start, end)):
        panel = factor_run.factor_history_panel(inp, start, end)
        if start is not None:
            replace_date_range(panel, path, as_date(start), as_date(end))
    written = stored_rows(spark, path, panel.schema)
    if start is not None:
        written = written.where(F.col("date").between(date_lit(start), date_lit(end)))
    return written.select("symbol", "date", "factor_name", "raw_value", "z_score", "percentile_rank",
                        "sector_z_score", "sector_percentile_rank")


def rsi_signal(spark, data_dir, as_of=DEFAULT_AS_OF):
    """RSI label (overbought to oversold) per universe symbol."""
    inp = _inputs(spark, data_dir)
    rsi = (technical.price_factor(_window_prices(inp, as_of), "rsi_14", as_of)
           .select("symbol", F.col("value").alias("rsi")))
    out = inp.universe.join(rsi, "symbol", "left")
    return out.select("symbol", "rsi", rsi_label(F.col("rsi")).alias("label"))


def value_style(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Book-to-market style label (deep value to growth) per universe symbol."""
    inp = _inputs(spark, data_dir)
    bm = (value.book_to_market(lookback.latest_pb_rows(inp, as_of, inp.universe), as_of)
          .select("symbol", F.col("value").alias("book_to_market")))
    out = inp.universe.join(bm, "symbol", "left")
    return out.select("symbol", "book_to_market", value_label(F.col("book_to_market")).alias("label"))


# ------------------------------------------------------------- report

def factor_report(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None):
    """Wide factor matrix with labels and tags; writes its quality report, correlations and CSV."""
    inp = _inputs(spark, data_dir)
    folder = _warehouse(spark, warehouse, "factor_report")
    rep = report_job.factor_report(inp, as_of, folder)
    rep.quality.write.mode("overwrite").parquet(f"{folder}/factor_quality_report")
    rep.correlation.write.mode("overwrite").parquet(f"{folder}/factor_correlation")
    return rep.matrix


def cross_factor_screen(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Symbols tagged by agreeing momentum and RSI or an extreme book-to-market."""
    return reports.cross_factor_screen(report_job.report_matrix(_inputs(spark, data_dir), as_of))


def factor_quality_report(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per factor of the report matrix: coverage, range, spread and implausible values."""
    return reports.factor_quality_report(report_job.report_matrix(_inputs(spark, data_dir), as_of))


def factor_sanity_checks(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Range checks of the report matrix's factor values."""
    return reports.factor_sanity_checks(report_job.report_matrix(_inputs(spark, data_dir), as_of))


def factor_correlation(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Pairwise Pearson correlations of the report matrix's factors."""
    return reports.factor_correlation(report_job.report_matrix(_inputs(spark, data_dir), as_of))


def export_factor_csv(spark, data_dir, as_of=DEFAULT_AS_OF, warehouse=None):
    """Write the report matrix to a dated CSV and read it back."""
    inp = _inputs(spark, data_dir)
    folder = _warehouse(spark, warehouse, "csv_export")
    path = report_job.export_factor_csv(report_job.report_matrix(inp, as_of), folder, as_of)
    return report_job.read_factor_csv(spark, path)


# ------------------------------------------------------------- staging

def upsert_factor_values(spark, data_dir, warehouse=None):
    """Merge every delivered factor load into a keyed staging table and return it;
    the ids of loads with conflicting rows, which are rejected, are written beside it."""
    inp = _inputs(spark, data_dir)
    path = f"{_warehouse(spark, warehouse, 'staging')}/stg_factor_values"
    upsert_rows(inp.staging.select(*STAGING_COLUMNS), path, STAGING_KEY, ["date"],
                order_by=["calculated_at", "load_id"], table=publish.STAGING_SCHEMA)
    rejected = conflicting_loads(normalized_loads(inp.factor_loads))
    rejected.write.mode("overwrite").parquet(f"{path}_rejected_loads")
    return spark.read.parquet(path).select(*STAGING_COLUMNS)


def finite_factor_values(spark, data_dir):
    """Delivered factor values that are finite, with normalized keys."""
    return _finite(_inputs(spark, data_dir).factor_loads)


def standardize_factors(spark, data_dir):
    """Z-score and percent rank of staged values per date and factor."""
    return cross_section.standardize_factors(_inputs(spark, data_dir).staging)


def sector_neutralize(spark, data_dir):
    """Z-score and percent rank of staged values within sector, date and factor."""
    inp = _inputs(spark, data_dir)
    return cross_section.sector_neutralize(inp.staging, inp.companies)


def publish_daily_factors(spark, data_dir, as_of=None, warehouse=None):
    """Replace one date of the daily factor fact table with standardized values."""
    inp = _inputs(spark, data_dir)
    d = _staged_day(inp, as_of)
    path = f"{_warehouse(spark, warehouse, 'publish')}/fact_daily_factors"
    rows = publish.daily_factor_rows(inp.staging, inp.companies, inp.factor_definitions, d)
    publish.publish_daily_factors(rows, path, d)
    key = int(as_date(d).strftime("%Y%m%d"))
    return spark.read.parquet(path).where(F.col("date_key") == key).select(
        "company_key", "date_key", "factor_key", "raw_value", "z_score", "percentile_rank",
        "sector_z_score", "sector_percentile_rank")


def seed_factor_catalog(spark, data_dir, warehouse=None):
    """Create the output tables if absent and add the standard factor definitions."""
    inp = _inputs(spark, data_dir)
    return publish.seed_factor_catalog(spark, inp.factor_definitions, _warehouse(spark, warehouse, "catalog"))


def monthly_factor_rollup(spark, data_dir):
    """Per symbol, month and factor: mean, spread and mean z-score."""
    return cross_section.monthly_factor_rollup(cross_section.standardize_factors(_inputs(spark, data_dir).staging))


def composite_factor_score(spark, data_dir, weights=None):
    """Weighted mean of factor z-scores per symbol and date."""
    std = cross_section.standardize_factors(_inputs(spark, data_dir).staging)
    return cross_section.composite_factor_score(std, weights)


def factor_information_coefficient(spark, data_dir, horizon=21):
    """Rank correlation of each factor with forward returns, and quintile turnover."""
    inp = _inputs(spark, data_dir)
    return cross_section.factor_information_coefficient(inp.staging, inp.prices, horizon)


def factor_stability(spark, data_dir):
    """Rank correlation of each factor with its values 1, 5 and 20 dates earlier, and its quintile turnover."""
    return factor_panel.factor_stability(_inputs(spark, data_dir).staging)


def factor_multicollinearity(spark, data_dir):
    """Variance inflation factor of each stored factor among the others of its date."""
    return factor_panel.factor_multicollinearity(_inputs(spark, data_dir).staging)


def factor_backtest(spark, data_dir, warehouse=None):
    """Monthly quintile portfolios of each factor and their next-month returns; the summary per factor is
    written beside them."""
    base = _warehouse(spark, warehouse, "backtest")
    months = backtest.factor_backtest(backtest.FormationPanel(_inputs(spark, data_dir))).checkpoint(eager=True)
    backtest.backtest_summary(months).write.mode("overwrite").parquet(f"{base}/backtest_summary")
    return months.select("factor_name", "formation_date", "next_date", "symbols", *[f"q{k}_return" for k in range(1, 6)], "long_short")


def factor_premia(spark, data_dir, warehouse=None):
    """Monthly return premium of each factor with the others held equal; the means with their errors are written
    beside them."""
    base = _warehouse(spark, warehouse, "premia")
    months = backtest.factor_premia(backtest.FormationPanel(_inputs(spark, data_dir))).checkpoint(eager=True)
    backtest.premia_summary(months).write.mode("overwrite").parquet(f"{base}/premia_summary")
    return months


def factor_matrix(spark, data_dir, as_of=None, symbols=None):
    """Staged factor values of a date as one column per factor, on a symbol list."""
    inp = _inputs(spark, data_dir)
    d = _staged_day(inp, as_of)
    syms = normalize_symbols(symbols)
    listed = inp.universe if syms is None else spark.createDataFrame([(s,) for s in syms], "symbol string")
    return reports.factor_matrix(inp.staging, listed, d)


def stack_factors(spark, data_dir, as_of=None):
    """The factor matrix stacked back into long form."""
    inp = _inputs(spark, data_dir)
    d = _staged_day(inp, as_of)
    return reports.stack_factors(reports.factor_matrix(inp.staging, inp.universe, d), d)


def staging_summary(spark, data_dir, as_of=None, symbols=None):
    """Per factor: count, mean and range of staged finite values on a date."""
    inp = _inputs(spark, data_dir)
    return quality.staging_summary(inp.staging, _staged_day(inp, as_of), normalize_symbols(symbols))


def factor_history(spark, data_dir, factor_name="momentum_12_1", start=None, end=None, symbols=None):
    """Stored values of one factor over a date range for some symbols."""
    inp = _inputs(spark, data_dir)
    rows = inp.staging.where(F.col("factor_name") == factor_name.strip().lower())
    rows = prices.filter_symbols_dates(rows, symbols, start, end)
    return rows.select("symbol", "date", "factor_value")


def factor_diagnostics(spark, data_dir):
    """Per date and factor: null, inf, zero and distinct counts and finite statistics."""
    return quality.factor_diagnostics(_inputs(spark, data_dir).staging)


def validation_summary(spark, data_dir):
    """Per date and factor: valid, missing, infinite and outlier counts and batch issues."""
    return quality.validation_summary(_inputs(spark, data_dir).staging)


def validation_issues(spark, data_dir):
    """One row per missing, infinite or outlying staged value."""
    return quality.validation_issues(_inputs(spark, data_dir).staging)


def quality_issue_rows(spark, data_dir, warehouse=None):
    """Append the validation issues to the quality log and return them."""
    issues = quality.quality_issue_rows(quality.validation_issues(_inputs(spark, data_dir).staging))
    append_rows(issues.withColumn("created_timestamp", F.localtimestamp()),
                f"{_warehouse(spark, warehouse, 'quality_log')}/data_quality_log")
    return issues


def validate_table(spark, data_dir):
    """Validate the staging table and the price feed by their schemas."""
    inp = _inputs(spark, data_dir)
    staged = quality.validate_table(inp.staging).withColumn("table_name", F.lit("factor_staging"))
    feed = quality.validate_table(inp.price_feed).withColumn("table_name", F.lit("price_feed"))
    return staged.unionByName(feed).select("table_name", "validation_type", "total", "valid", "invalid",
                                           "nan_count", "inf_count", "outlier_count")


def factor_distribution(spark, data_dir):
    """Per date and factor: mean, spread, skewness, missing share and inf count."""
    return quality.factor_distribution(_inputs(spark, data_dir).staging)


def factor_drift(spark, data_dir):
    """Day-over-day change of each factor's mean and ratio of its spread."""
    return quality.factor_drift(quality.factor_distribution(_inputs(spark, data_dir).staging))


def approx_factor_quantiles(spark, data_dir):
    """Approximate deciles of each factor per date."""
    return quality.approx_factor_quantiles(_inputs(spark, data_dir).staging)


def factor_coverage(spark, data_dir, as_of=None):
    """Share of the universe with a finite staged value per factor on a date."""
    inp = _inputs(spark, data_dir)
    return quality.factor_coverage(inp.staging, inp.universe, _staged_day(inp, as_of))


def rsi_market_breadth(spark, data_dir):
    """Per date: overbought, oversold and neutral RSI counts and mean RSI."""
    return quality.rsi_market_breadth(_inputs(spark, data_dir).staging)


def run_status(spark, data_dir):
    """Per calculation date: factors logged, error rows and runs."""
    return quality.run_status(_inputs(spark, data_dir).calculation_log)


# ------------------------------------------------------------- catalog

def factors_due(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Active factors to compute on ``as_of``: daily ones, plus monthly ones at month end."""
    due = catalog_run.factors_due(_inputs(spark, data_dir).factor_definitions, as_of)
    return due.select("factor_key", "factor_name", "calculation_frequency")


def factor_catalog(spark, data_dir, category=None):
    """Factor names, sorted, optionally of one category."""
    defs = _inputs(spark, data_dir).factor_definitions
    if category is not None:
        defs = defs.where(F.col("factor_category") == category)
    return defs.select("factor_name", "factor_category", "is_active").orderBy("factor_name")


def factor_categories(spark, data_dir):
    """The distinct factor categories of the catalog."""
    defs = _inputs(spark, data_dir).factor_definitions
    return defs.select("factor_category").distinct().orderBy("factor_category")


# ------------------------------------------------------------- access

def table_inventory(spark, data_dir):
    """Row counts and column types of the input tables."""
    return _inventory(spark, data_dir)


def integrity_audit(spark, data_dir, warehouse=None):
    """Check the keys, references and validity periods across all tables; violating rows are written to an issue table."""
    checks = integrity.integrity_issues(_inputs(spark, data_dir))
    path = f"{_warehouse(spark, warehouse, 'integrity')}/integrity_issues"
    integrity.integrity_rows(checks).write.mode("overwrite").parquet(path)
    return integrity.integrity_summary(checks, spark.read.parquet(path))


def sql_query(spark, data_dir, statement=sql.PRICE_ROWS_PER_SYMBOL_SQL, params=None):
    """Run a parameterized SQL statement over the registered tables."""
    sql.register_tables(spark, data_dir)
    params = params or {"start_date": as_date("1900-01-01"), "end_date": as_date("2999-12-31")}
    return sql.query(spark, statement, params)


# ------------------------------------------------------------- streams

def stream_price_ingest(spark, data_dir, source=None, warehouse=None):
    """Stream the price feed's files into the clean price table and return it."""
    inp = _inputs(spark, data_dir)
    base = _warehouse(spark, warehouse, "price_stream")
    q = start_price_ingest(spark, source or table_path(data_dir, "price_feed"), inp.companies,
                           f"{base}/clean_prices", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/clean_prices").select(*prices.CLEAN_PRICE_COLUMNS)


def stream_factor_loads(spark, data_dir, source=None, warehouse=None):
    """Stream factor loads into the staging table and return it."""
    base = _warehouse(spark, warehouse, "load_stream")
    shared_dir(spark)
    q = start_factor_load_stream(spark, source or table_path(data_dir, "factor_loads"), f"{base}/received",
                                 f"{base}/stg_factor_values", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/stg_factor_values").select(*STAGING_COLUMNS)

