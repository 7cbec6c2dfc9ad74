"""Column expressions for guarded arithmetic and statistics.

Spark runs with ANSI semantics, where division by zero raises, ``NaN > 0`` is
true and ``corr`` of a constant column fails.  These helpers state the
missing-value rules once so that every operator applies them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; everything else passes through."""
    return F.when(~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    """True for non-null, non-NaN values strictly between -inf and +inf."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def is_missing(c: Column) -> Column:
    """NULL or NaN: the values pandas would call missing."""
    return c.isNull() | F.isnan(c)


def is_infinite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) == F.lit(INF))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def positive(c: Column) -> Column:
    """Strictly positive and not NaN (NULL counts as not positive)."""
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double half-to-even on its binary value: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def guarded_div(num: Column, den: Column) -> Column:
    """num / den when den > 0 and num is present, else NULL."""
    return F.when(positive(den) & num.isNotNull(), num / den)


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL when either
    side has no spread or fewer than two pairs (``corr`` would raise)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def adjusted_skewness(c: Column) -> Column:
    """Bias-corrected sample skewness (adjusted Fisher-Pearson), the form
    pandas and DuckDB report; NULL with fewer than 3 values or no spread."""
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return F.when((n >= 3) & (F.stddev_pop(c) > 0),
                  g1 * F.sqrt(n * (n - 1)) / (n - 2))
