"""Profiling and validation of inputs and factor values.

Every report is one grouped aggregation (partial aggregation before the
shuffle), except where a per-row decision needs its group's statistics; those
use an unordered window over the (date, factor) cross-section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit
from factorlake.functions.numeric import (adjusted_skewness, finite_or_null, is_finite, is_infinite,
                                          is_missing, round_half_even)

OUTLIER_Z = 5.0
MAX_NAN_SHARE = 0.05
MAX_INF_SHARE = 0.01


# ---------------------------------------------------------------- factor values

def factor_diagnostics(staging: DataFrame) -> DataFrame:
    """Per (date, factor_name): counts of rows, missing, infinite, zero and
    distinct values (infinities included), and statistics of finite values
    with linearly interpolated quartiles."""
    v = F.col("factor_value")
    fv = finite_or_null(v)
    q = F.percentile(fv, [0.25, 0.5, 0.75])
    agg = staging.groupBy("date", "factor_name").agg(
        F.count("*").alias("total"),
        F.count_if(is_missing(v)).alias("null_count"),
        F.count_if(is_infinite(v)).alias("inf_count"),
        F.count_if(v == 0).alias("zero_count"),
        F.count_distinct(F.when(~is_missing(v), v)).alias("distinct_count"),
        F.avg(fv).alias("mean"), F.stddev_samp(fv).alias("std"),
        F.min(fv).alias("min"), F.max(fv).alias("max"), q.alias("_q"))
    return agg.select("date", "factor_name", "total", "null_count", "inf_count", "zero_count",
                      "distinct_count", "mean", "std", "min", "max",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def _issue_rows(staging: DataFrame, group: list[str], threshold: float) -> DataFrame:
    g = Window.partitionBy(*group)
    v = F.col("factor_value")
    fv = finite_or_null(v)
    mean = F.avg(fv).over(g)
    std = F.stddev_samp(fv).over(g)
    issue = (F.when(is_missing(v), F.lit("missing"))
             .when(is_infinite(v), F.lit("infinite"))
             .when((F.col("_std") > 0) & (F.abs(v - F.col("_mean")) / F.col("_std") > threshold), F.lit("outlier")))
    return (staging.withColumn("_mean", mean).withColumn("_std", std)
            .withColumn("issue", issue).drop("_mean", "_std"))


def validation_issues(staging: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """One row per bad value: missing, else infinite, else an outlier beyond
    ``threshold`` sample standard deviations within its (date, factor)."""
    rows = _issue_rows(staging, ["date", "factor_name"], threshold).where(F.col("issue").isNotNull())
    ident = F.concat_ws("_", F.coalesce(F.col("symbol"), F.lit("UNKNOWN")),
                        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("UNKNOWN")))
    return rows.select("symbol", "date", "factor_name", "issue", ident.alias("identifier"))


def validation_summary(staging: DataFrame, threshold: float = OUTLIER_Z,
                       group: list[str] | None = None) -> DataFrame:
    """Per (date, factor_name) - or the given grouping - counts of valid,
    missing, infinite and outlier values, finite statistics, and batch issues
    when the missing share exceeds 5% or the infinite share 1%."""
    group = group if group is not None else ["date", "factor_name"]
    rows = _issue_rows(staging, group, threshold) if group else _issue_rows(
        staging.withColumn("_all", F.lit(1)), ["_all"], threshold)
    fv = finite_or_null(F.col("factor_value"))
    i = F.col("issue")
    agg = rows.groupBy(*group).agg(
        F.count("*").alias("total"),
        F.count_if(i == "missing").alias("nan_count"),
        F.count_if(i == "infinite").alias("inf_count"),
        F.count_if(i == "outlier").alias("outlier_count"),
        F.avg(fv).alias("mean"), F.stddev_samp(fv).alias("std"), F.min(fv).alias("min"), F.max(fv).alias("max"))
    invalid = F.col("nan_count") + F.col("inf_count") + F.col("outlier_count")
    return agg.select(
        *group, "total", (F.col("total") - invalid).alias("valid"), invalid.alias("invalid"),
        "nan_count", "inf_count", "outlier_count", "mean", "std", "min", "max",
        (F.col("nan_count") / F.col("total") > MAX_NAN_SHARE).alias("nan_issue"),
        (F.col("inf_count") / F.col("total") > MAX_INF_SHARE).alias("inf_issue"))


def quality_issue_rows(issues: DataFrame) -> DataFrame:
    """Issue records for the quality log; the values themselves stay staged."""
    return issues.select(
        "identifier", "factor_name", F.lit("VALIDATION_ERROR").alias("error_type"),
        F.concat(F.initcap("issue"), F.lit(" value for factor "), F.col("factor_name")).alias("description"),
        F.lit("WARNING").alias("severity"))


def pooled_summary(df: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """The factor rules over all rows together, in two aggregations: the
    statistics first, then the issues counted against them."""
    v, fv = F.col("factor_value"), finite_or_null(F.col("factor_value"))
    stats = df.agg(F.avg(fv).alias("_mean"), F.stddev_samp(fv).alias("_std"))  # one row
    rows = df.select("factor_value").join(F.broadcast(stats))
    outlier = is_finite(v) & (F.col("_std") > 0) & (F.abs(v - F.col("_mean")) / F.col("_std") > threshold)
    found = rows.agg(F.count("*").alias("total"), F.count_if(is_missing(v)).alias("nan_count"),
                     F.count_if(is_infinite(v) & ~is_missing(v)).alias("inf_count"), F.count_if(outlier).alias("outlier_count"))
    invalid = F.col("nan_count") + F.col("inf_count") + F.col("outlier_count")
    return found.select(F.lit("factor").alias("validation_type"), "total", (F.col("total") - invalid).alias("valid"),
                        invalid.alias("invalid"), "nan_count", "inf_count", "outlier_count")


def validate_table(df: DataFrame, validation_type: str | None = None) -> DataFrame:
    """Validate any table by its schema: factor-shaped tables (factor_name and
    factor_value, or when asked for) get the factor rules pooled over the
    batch; other tables count every row valid.  One summary row."""
    cols = set(df.columns)
    factor_mode = validation_type == "factor" or (validation_type is None and
                                                  {"factor_name", "factor_value"} <= cols)
    if factor_mode and "factor_value" in cols:
        return pooled_summary(df)
    total = df.agg(F.count("*").alias("total"))
    if factor_mode:
        return total.select(F.lit("factor").alias("validation_type"), "total", F.lit(0).cast("bigint").alias("valid"),
                            F.col("total").alias("invalid"), *[F.lit(0).cast("bigint").alias(c) for c in
                                                             ("nan_count", "inf_count", "outlier_count")])
    return total.select(F.lit("generic").alias("validation_type"), "total", F.col("total").alias("valid"),
                        F.lit(0).cast("bigint").alias("invalid"),
                        *[F.lit(0).cast("bigint").alias(c) for c in ("nan_count", "inf_count", "outlier_count")])


def factor_distribution(staging: DataFrame) -> DataFrame:
    """Per (date, factor_name): finite mean, sample std, adjusted skewness,
    missing share and infinite count."""
    v = F.col("factor_value")
    fv = finite_or_null(v)
    return staging.groupBy("date", "factor_name").agg(
        F.avg(fv).alias("mean"), F.stddev_samp(fv).alias("std"), adjusted_skewness(fv).alias("skew"),
        (F.count_if(is_missing(v)) / F.count("*")).alias("missing_share"),
        F.count_if(is_infinite(v)).alias("inf_count"))


def factor_drift(distribution: DataFrame) -> DataFrame:
    """Day-over-day change of each factor's mean and the ratio of its std."""
    w = Window.partitionBy("factor_name").orderBy("date")
    prev_std = F.lag("std").over(w)
    return distribution.select(
        "date", "factor_name", (F.col("mean") - F.lag("mean").over(w)).alias("mean_change"),
        F.when(prev_std != 0, F.col("std") / prev_std).alias("std_ratio"))


def approx_factor_quantiles(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of finite values per (date, factor_name) from a
    mergeable quantile sketch (rank error about 1/accuracy of the group)."""
    levels = [round(0.1 * k, 1) for k in range(1, 10)]
    q = F.percentile_approx(finite_or_null(F.col("factor_value")), levels, accuracy)
    agg = staging.groupBy("date", "factor_name").agg(q.alias("_q"))
    return agg.select("date", "factor_name", *[F.col("_q")[i].alias(f"q{10 * (i + 1)}") for i in range(9)])


def factor_coverage(staging: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Share of the universe with a finite staged value, per factor staged on
    ``as_of``; passes above 95%."""
    d = date_lit(as_of)
    on_day = staging.where(F.col("date") == d)
    factors = on_day.select("factor_name").distinct()
    size = universe.agg(F.count("*")).scalar()  # one number, as a scalar subquery
    covered = (on_day.where(is_finite(F.col("factor_value"))).join(universe, "symbol", "left_semi")
               .groupBy("factor_name").agg(F.count_distinct("symbol").alias("covered")))
    out = factors.join(covered, "factor_name", "left").withColumn("universe", size)
    cov = F.coalesce(F.col("covered"), F.lit(0)).cast("bigint")
    share = F.try_divide(cov, F.col("universe"))
    return out.select("factor_name", cov.alias("covered"), "universe", share.alias("coverage"),
                      F.coalesce(share > 0.95, F.lit(False)).alias("passed"))


def staging_summary(staging: DataFrame, as_of, symbols: list[str] | None = None) -> DataFrame:
    """Per factor: count, mean, min and max of finite values staged on a day."""
    d = date_lit(as_of)
    rows = staging.where((F.col("date") == d) & is_finite(F.col("factor_value")))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(symbols))
    v = F.col("factor_value")
    return rows.groupBy("factor_name").agg(F.count("*").alias("n"), F.avg(v).alias("mean"),
                                           F.min(v).alias("min"), F.max(v).alias("max"))


def rsi_market_breadth(staging: DataFrame, factor: str = "rsi_14") -> DataFrame:
    """Per date over finite RSI values: overbought (> 70), oversold (< 30),
    neutral (40-60 inclusive) counts and the mean; values between the bands
    count in none."""
    v = F.col("factor_value")
    rows = staging.where((F.col("factor_name") == factor) & is_finite(v))
    return rows.groupBy("date").agg(
        F.count_if(v > 70).alias("overbought"), F.count_if(v < 30).alias("oversold"),
        F.count_if((v >= 40) & (v <= 60)).alias("neutral"), F.avg(v).alias("mean_rsi"))


def run_status(log: DataFrame) -> DataFrame:
    """Per calculation date: distinct factors logged, error rows, all rows."""
    return log.groupBy("calculation_date").agg(
        F.count_distinct("factor_name").alias("factors"),
        F.count_if(F.col("status") == "ERROR").alias("error_rows"),
        F.count("*").alias("runs"))


# ---------------------------------------------------------------- input profiles

def price_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: rows, first/last date, calendar span, distinct days and
    coverage percent (2 places, half-even)."""
    agg = prices.groupBy("symbol").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("distinct_days"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return agg.select("symbol", "rows", "first_date", "last_date", span.alias("span_days"), "distinct_days",
                      round_half_even(F.col("distinct_days") / span * 100, 2).alias("coverage_pct"))


def history_sufficiency(prices: DataFrame, min_rows: int = 253) -> DataFrame:
    """Overall date range and whether the shortest history has ``min_rows``."""
    per = prices.groupBy("symbol").agg(F.count("*").alias("n"), F.min("date").alias("lo"),
                                       F.max("date").alias("hi"))
    return per.agg(F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
                   F.min("n").alias("shortest"),
                   F.coalesce(F.min("n") >= min_rows, F.lit(False)).alias("sufficient"),
                   F.count_if(F.col("n") < min_rows).alias("short_symbols"))


def fundamental_coverage(clean_filings: DataFrame) -> DataFrame:
    return clean_filings.groupBy("symbol").agg(
        F.count("*").alias("filings"), F.min("fiscal_date").alias("first_fiscal_date"),
        F.max("fiscal_date").alias("last_fiscal_date"), F.count_distinct("period_type").alias("period_types"))


def price_quality_audit(prices: DataFrame) -> DataFrame:
    agg = prices.groupBy("symbol").agg(
        F.count_if(F.col("adj_close").isNull()).alias("null_adj_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"))
    return agg.where((F.col("null_adj_close") > 0) | (F.col("null_volume") > 0) | (F.col("zero_volume") > 0))


def ttm_coverage(ttm: DataFrame) -> DataFrame:
    return ttm.groupBy("symbol").agg(F.count("*").alias("ttm_rows"),
                                     F.max("calculation_date").alias("latest_calculation_date"))


def pb_coverage(metrics: DataFrame) -> DataFrame:
    pb = F.col("pb_ratio")
    return metrics.groupBy("symbol").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(pb.isNull()).alias("null_pb"), F.avg(pb).alias("avg_pb"), F.min(pb).alias("min_pb"),
        F.max(pb).alias("max_pb"))


def book_to_market_range(pb_cov: DataFrame) -> DataFrame:
    """Inverts a P/B range: min = 1/max, max = 1/min, and 1/mean (the
    reciprocal of the mean, not the mean of reciprocals)."""
    def inv(c):
        return F.when(F.col(c) > 0, 1.0 / F.col(c))
    return pb_cov.select("symbol", inv("max_pb").alias("bm_min"), inv("min_pb").alias("bm_max"),
                         inv("avg_pb").alias("bm_of_avg"))


def price_summary(prices: DataFrame) -> DataFrame:
    return prices.groupBy("symbol").agg(
        F.count("*").alias("dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("adj_close").alias("min_adj_close"), F.max("adj_close").alias("max_adj_close"),
        F.avg("adj_close").alias("mean_adj_close"))
