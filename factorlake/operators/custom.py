"""User-defined per-symbol factors.

A custom factor declares the columns it needs and computes one value per
symbol, either as an aggregate Column (preferred: stays in the JVM and combines
before the shuffle) or as a pandas function applied per symbol with
``applyInPandas`` (Arrow batches; the group is one symbol's panel, which is
bounded by the calendar).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when the panel lacks a column the factor requires."""


@dataclass
class CustomFactor:
    """A named factor over a (symbol, date, ...) panel.

    ``aggregate`` returns an aggregate expression over one symbol's rows.
    ``per_symbol`` receives those rows as a pandas DataFrame sorted by date and
    returns the factor value (a float or None).  Exactly one of them is given.
    ``lookback_days`` bounds the prices that the factor needs; without it, it
    sees the whole history."""

    name: str
    category: str
    required_columns: list[str]
    per_symbol: Callable[[pd.DataFrame], float | None] | None = None
    aggregate: Callable[[], Column] | None = None
    lookback_days: int | None = None

    def __post_init__(self) -> None:
        if (self.per_symbol is None) == (self.aggregate is None):
            raise ValueError(f"{self.name}: give either per_symbol or aggregate")

    def validate(self, panel: DataFrame) -> None:
        missing = [c for c in ["symbol", *self.required_columns] if c not in panel.columns]
        if missing:
            raise MissingColumnsError(f"{self.name}: missing required columns {missing}")

    def apply(self, panel: DataFrame, as_of=None) -> DataFrame:
        """(symbol, date, value) per symbol; date is ``as_of`` when given,
        else the symbol's last date."""
        self.validate(panel)
        cols = list(dict.fromkeys(["symbol", "date", *self.required_columns]))
        groups = panel.select(*cols).groupBy("symbol")
        if self.aggregate is not None:
            out = groups.agg(F.max("date").alias("date"), self.aggregate().cast("double").alias("value"))
        else:
            out = groups.applyInPandas(self._pandas_run(), "symbol string, date date, value double")
        if as_of is not None:
            out = out.withColumn("date", F.lit(as_of).cast("date"))
        return out

    def _pandas_run(self) -> Callable[[pd.DataFrame], pd.DataFrame]:
        fn = self.per_symbol

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("date", kind="mergesort")
            value = fn(pdf)
            return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "date": [pdf["date"].iloc[-1]],
                                 "value": [None if value is None else float(value)]})

        return run


def _last_close() -> Column:
    close = F.col("close_price").cast("double")
    return F.max_by(close, F.when(close.isNotNull() & ~F.isnan(close), F.col("date")))


# Ship the module's functions by value so executors do not need the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The example user factor: each symbol's last non-null close.
LAST_CLOSE_FACTOR = CustomFactor("last_close", "example", ["date", "close_price"], aggregate=_last_close)
