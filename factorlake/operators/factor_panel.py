"""How stored factors behave over time and together.

A factor's values on one date are a cross-section, bounded by the number of
symbols; neither operator gathers more than that.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.numeric import is_finite, safe_corr
from factorlake.operators.cross_section import average_rank

LAGS = (1, 5, 20)

# The function of a date's values travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def quintile(group: list[str], value: str):
    """1 to 5 by ascending rank; equal values share the lowest rank."""
    rank = F.rank().over(Window.partitionBy(*group).orderBy(value))
    return (F.floor(5 * (rank - 1) / F.count("*").over(Window.partitionBy(*group))) + 1).cast("int")


def factor_stability(staging: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """(date, factor_name, correlation_<lag>d..., turnover_rate): rank
    correlation of each factor's values with those some of its dates earlier,
    over symbols that have both, and the percent of symbols whose quintile
    differs from the date before."""
    day = ["factor_name", "date"]
    values = staging.where(is_finite(F.col("factor_value"))).select("symbol", *day, "factor_value")
    numbered = values.select(*day).distinct().withColumn("_n", F.row_number().over(Window.partitionBy("factor_name").orderBy("date")))
    placed = values.withColumn("_q", quintile(day, "factor_value")).join(numbered, day)
    later = placed.select("symbol", "factor_name", F.explode(F.array(*[F.lit(k) for k in lags])).alias("_lag"), "_n",
                          F.col("factor_value").alias("_old"), F.col("_q").alias("_old_q")).withColumn("_n", F.col("_n") + F.col("_lag"))
    pairs = placed.join(later, ["symbol", "factor_name", "_n"])
    group = [*day, "_lag"]
    ranked = pairs.withColumns({"_r": average_rank("factor_value", group), "_s": average_rank("_old", group)})
    found = ranked.groupBy(*group).agg(
        safe_corr(F.col("_r"), F.col("_s")).alias("_corr"),
        (100 * F.count_if(F.col("_q") != F.col("_old_q")) / F.count("*")).alias("_moved"))
    wide = found.groupBy(*day).agg(*[F.max(F.when(F.col("_lag") == k, F.col("_corr"))).alias(f"correlation_{k}d") for k in lags],
                                   F.max(F.when(F.col("_lag") == 1, F.col("_moved"))).alias("turnover_rate"))
    return numbered.select(*day).join(wide, day, "left").select("date", "factor_name", *[f"correlation_{k}d" for k in lags], "turnover_rate")


def inflation_factors(values: np.ndarray) -> np.ndarray:
    """1 / (1 - R2) of each column on the others, with an intercept.  NaN for a
    constant column, for one that the others explain wholly, and for all
    columns if there are no more rows than columns."""
    out = np.full(values.shape[1], np.nan)
    if len(values) <= values.shape[1]:
        return out
    varied = np.flatnonzero(values.min(axis=0) < values.max(axis=0))
    centred = values[:, varied] / np.abs(values[:, varied]).max(axis=0)
    centred = centred - centred.mean(axis=0)
    centred /= np.linalg.norm(centred, axis=0)
    for place, column in enumerate(varied):
        others, own = np.delete(centred, place, axis=1), centred[:, place]
        weights = np.linalg.lstsq(others, own, rcond=1e-10)[0] if others.shape[1] else np.zeros(0)
        left = float(((own - others @ weights) ** 2).sum())
        if left >= 1e-9:
            out[column] = max(1.0, 1.0 / left)
    return out


def _inflation_of_date(rows: pd.DataFrame) -> pd.DataFrame:
    wide = rows.pivot(index="symbol", columns="factor_name", values="factor_value")
    whole = wide.dropna()
    return pd.DataFrame({"date": rows["date"].iloc[0], "factor_name": wide.columns, "symbols": len(whole),
                         "vif": inflation_factors(whole.to_numpy(dtype="float64"))})


def factor_multicollinearity(staging: DataFrame) -> DataFrame:
    """(date, factor_name, symbols, vif): the variance inflation factor of each
    factor of a date, over the symbols that have all factors of that date."""
    values = staging.where(is_finite(F.col("factor_value"))).select("symbol", "date", "factor_name", "factor_value")
    found = values.groupBy("date").applyInPandas(_inflation_of_date, "date date, factor_name string, symbols bigint, vif double")
    return found.withColumn("vif", F.when(~F.isnan("vif"), F.col("vif")))
