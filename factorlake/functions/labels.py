"""Label expressions for signals, styles and size buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.functions.numeric import is_missing

NO_DATA = "No data"


def rsi_label(rsi: Column) -> Column:
    """First match of > 70 Overbought, < 30 Oversold, > 60 Strong, < 40 Weak,
    else Neutral; a missing RSI is 'No data'."""
    return (F.when(is_missing(rsi), F.lit(NO_DATA))
            .when(rsi > 70, "Overbought")
            .when(rsi < 30, "Oversold")
            .when(rsi > 60, "Strong")
            .when(rsi < 40, "Weak")
            .otherwise("Neutral"))


def value_label(bm: Column) -> Column:
    """First match of > 1 Deep Value, > 0.5 Value, > 0.2 Neutral, else Growth;
    a missing value is 'No data'."""
    return (F.when(is_missing(bm), F.lit(NO_DATA))
            .when(bm > 1, "Deep Value")
            .when(bm > 0.5, "Value")
            .when(bm > 0.2, "Neutral")
            .otherwise("Growth"))


def market_cap_label(cap: Column) -> Column:
    """Mega >= 200e9, Large >= 10e9, Mid >= 2e9, Small >= 300e6, else Micro;
    lower bounds inclusive; NULL cap gives NULL."""
    return (F.when(cap.isNull(), F.lit(None).cast("string"))
            .when(cap >= 200e9, "Mega")
            .when(cap >= 10e9, "Large")
            .when(cap >= 2e9, "Mid")
            .when(cap >= 300e6, "Small")
            .otherwise("Micro"))


def screen_tags(momentum: Column, rsi: Column, bm: Column) -> Column:
    """Up to two tags joined by ', ': momentum/RSI agreement, then a
    book-to-market extreme.  NULL when neither applies."""
    first = (F.when((momentum > 0.2) & (rsi > 70), F.lit("Strong momentum + Overbought"))
             .when((momentum < -0.1) & (rsi < 30), F.lit("Weak momentum + Oversold")))
    second = (F.when(bm < 0.05, F.lit("Growth"))
              .when(bm > 0.5, F.lit("Value")))
    joined = F.concat_ws(", ", first, second)
    return F.when(joined != "", joined)
