"""Wide factor matrices and the reports built on them.

The matrix is small (one row per symbol of a universe on one date); the
reports over it are single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit
from factorlake.functions.labels import rsi_label, screen_tags, value_label
from factorlake.functions.numeric import finite_or_null, is_finite, round_half_even, safe_corr

MATRIX_FACTORS = ["momentum_12_1", "rsi_14", "book_to_market"]


def factor_matrix(staging: DataFrame, symbols: DataFrame, as_of, factors=None) -> DataFrame:
    """One row per listed symbol; one column per factor holding its finite
    staged value on ``as_of`` (NULL if absent or not finite)."""
    factors = factors or MATRIX_FACTORS
    d = date_lit(as_of)
    day = staging.where((F.col("date") == d) & F.col("factor_name").isin(factors))
    wide = day.groupBy("symbol").agg(*[
        F.max(F.when(F.col("factor_name") == f, finite_or_null(F.col("factor_value")))).alias(f)
        for f in factors])
    return symbols.select("symbol").distinct().join(wide, "symbol", "left").select("symbol", *factors)


def stack_factors(matrix: DataFrame, as_of, factors=None) -> DataFrame:
    """Long form of a wide matrix: one row per symbol and factor column,
    NULL cells kept; pivoting back gives the matrix."""
    factors = factors or [c for c in matrix.columns if c != "symbol"]
    long = matrix.unpivot(["symbol"], factors, "factor_name", "factor_value")
    return long.select("symbol", date_lit(as_of).alias("date"), "factor_name",
                       F.col("factor_value").cast("double"))


def labelled_matrix(matrix: DataFrame) -> DataFrame:
    """Adds RSI and value labels and the screen tags."""
    return matrix.select(
        "symbol", *MATRIX_FACTORS,
        rsi_label(F.col("rsi_14")).alias("rsi_label"),
        value_label(F.col("book_to_market")).alias("value_label"),
        screen_tags(F.col("momentum_12_1"), F.col("rsi_14"), F.col("book_to_market")).alias("tags"))


def cross_factor_screen(labelled: DataFrame) -> DataFrame:
    """Symbols with at least one tag."""
    return labelled.where(F.col("tags").isNotNull()).select("symbol", "tags")


# Plausible bounds used by the quality report: (lower, upper), inclusive.
PLAUSIBLE_BOUNDS = {"momentum_12_1": (-2.0, 2.0), "rsi_14": (0.0, 100.0), "book_to_market": (0.0, None)}


def factor_quality_report(matrix: DataFrame, factors=None) -> DataFrame:
    """Per factor column: finite count and share, range, mean, sample std,
    all-null flag and values outside plausible bounds."""
    factors = factors or MATRIX_FACTORS
    long = matrix.unpivot(["symbol"], factors, "factor_name", "v")
    v = finite_or_null(F.col("v"))
    out_of_range = F.lit(False)
    for name, (lo, hi) in PLAUSIBLE_BOUNDS.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (v < lo)
        if hi is not None:
            cond = cond | (v > hi)
        out_of_range = F.when(F.col("factor_name") == name, cond).otherwise(out_of_range)
    agg = long.groupBy("factor_name").agg(
        F.count(v).alias("non_null"), F.count("*").alias("_rows"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.count_if(out_of_range).alias("out_of_range"))
    return agg.select("factor_name", "non_null", (F.col("non_null") / F.col("_rows") * 100).alias("non_null_pct"),
                      "min", "max", "mean", "std", (F.col("non_null") == 0).alias("all_null"), "out_of_range")


def factor_sanity_checks(matrix: DataFrame) -> DataFrame:
    """Range checks over finite values; 'all' over no values is true and
    'any' is false."""
    m, r, b = (finite_or_null(F.col(c)) for c in MATRIX_FACTORS)

    def all_(cond, col):
        return F.coalesce(F.bool_and(F.when(col.isNotNull(), cond)), F.lit(True))

    def any_(cond, col):
        return F.coalesce(F.bool_or(F.when(col.isNotNull(), cond)), F.lit(False))

    return matrix.agg(
        all_((m >= -1) & (m <= 5), m).alias("mom_in_range"),
        any_(m > 3, m).alias("mom_any_above_3"),
        any_(m < -0.5, m).alias("mom_any_below_neg_half"),
        all_((r >= 0) & (r <= 100), r).alias("rsi_in_range"),
        any_(r > 90, r).alias("rsi_any_above_90"),
        any_(r < 10, r).alias("rsi_any_below_10"),
        all_(b > 0, b).alias("bm_all_positive"),
        all_(b < 1, b).alias("bm_all_below_1"),
        any_(b > 0.5, b).alias("bm_any_above_half"),
        F.count_if(b < 0.1).alias("bm_count_below_tenth"))


def factor_correlation(matrix: DataFrame, factors=None, min_complete: int = 3) -> DataFrame:
    """Pearson correlation of every ordered factor pair (self-pairs included)
    over rows where both are finite, rounded half-even to 3 places; NULL for
    a constant factor or under 2 rows.  No rows unless at least
    ``min_complete`` rows have every factor finite."""
    factors = factors or MATRIX_FACTORS
    cols = {f: finite_or_null(F.col(f)) for f in factors}
    complete = F.lit(True)
    for f in factors:
        complete = complete & is_finite(F.col(f))
    pairs = [(a, b) for a in factors for b in factors]
    agg = matrix.agg(F.count_if(complete).alias("_complete"),
                     *[safe_corr(cols[a], cols[b]).alias(f"{a}__{b}") for a, b in pairs])
    entries = F.array(*[F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                                 F.col(f"{a}__{b}").alias("corr")) for a, b in pairs])
    return (agg.where(F.col("_complete") >= min_complete).select(F.explode(entries).alias("e"))
            .select("e.factor_a", "e.factor_b", round_half_even(F.col("e.corr"), 3).alias("corr")))
