"""Cross-sectional standardization and related panel operators.

Groups are (date, factor) cross-sections - bounded by the number of symbols
on one day - so the unordered window for mean/std and the ordered window for
the percent rank never concentrate a table's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.numeric import is_finite
from factorlake.sources.companies import version_on_date

UNKNOWN_SECTOR = "Unknown"


def standardize(values: DataFrame, group_cols: list[str], value_col: str = "factor_value",
                z_name: str = "z_score", rank_name: str = "percentile_rank") -> DataFrame:
    """Add a z-score (sample std; 0 for one row or zero spread) and the
    ascending percent rank (rank - 1) / (n - 1), ties at the lowest rank and
    0 for a one-row group.  Rows must carry finite values."""
    g = Window.partitionBy(*group_cols)
    ordered = g.orderBy(value_col)
    v = F.col(value_col)
    mean = F.avg(v).over(g)
    std = F.stddev_samp(v).over(g)
    z = F.when(F.count(v).over(g) > 1, F.when(std > 0, (v - mean) / std).otherwise(F.lit(0.0))).otherwise(F.lit(0.0))
    return values.withColumn(z_name, z).withColumn(rank_name, F.percent_rank().over(ordered))


def standardize_factors(staging: DataFrame) -> DataFrame:
    """Market-wide z-score and percent rank per (date, factor_name) over the
    finite staged values."""
    finite = staging.where(is_finite(F.col("factor_value"))).select(
        "symbol", "date", "factor_name", F.col("factor_value").alias("raw_value"))
    return standardize(finite, ["date", "factor_name"], "raw_value")


def with_sector(rows: DataFrame, companies: DataFrame, key_cols: list[str]) -> DataFrame:
    """Attach the sector of the company version valid on the row's date;
    missing sectors form the group 'Unknown'."""
    out = version_on_date(rows, companies, ["sector"], key_cols)
    return (out.withColumn("sector", F.coalesce(F.col("sector"), F.lit(UNKNOWN_SECTOR)))
            .drop("version_company_key"))


def sector_neutralize(staging: DataFrame, companies: DataFrame) -> DataFrame:
    """Z-score and percent rank within (date, factor_name, sector)."""
    finite = staging.where(is_finite(F.col("factor_value"))).select(
        "symbol", "date", "factor_name", F.col("factor_value").alias("raw_value"))
    sectored = with_sector(finite, companies, ["symbol", "date", "factor_name"])
    out = standardize(sectored, ["date", "factor_name", "sector"], "raw_value",
                      "sector_z_score", "sector_percentile_rank")
    return out.select("symbol", "date", "factor_name", "sector", "sector_z_score", "sector_percentile_rank")


def monthly_factor_rollup(standardized: DataFrame) -> DataFrame:
    """Per (symbol, month, factor_name): days, mean, sample std and mean z."""
    return (standardized.groupBy("symbol", F.trunc("date", "month").alias("month"), "factor_name")
            .agg(F.count("*").alias("days"), F.avg("raw_value").alias("mean_value"),
                 F.stddev_samp("raw_value").alias("std_value"), F.avg("z_score").alias("mean_z")))


# Default weights of the composite score: value and momentum tilt, with
# overbought RSI counted against a name.
DEFAULT_COMPOSITE_WEIGHTS = {"momentum_12_1": 1.0, "book_to_market": 1.0, "rsi_14": -0.5}


def composite_factor_score(standardized: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of z-scores per (symbol, date) over the factors present:
    sum(w * z) / sum(|w|).  The weight table is a handful of rows."""
    weights = weights or DEFAULT_COMPOSITE_WEIGHTS
    spark = standardized.sparkSession
    wdf = spark.createDataFrame([(k.strip().lower(), float(v)) for k, v in weights.items()],
                                "factor_name string, weight double")
    j = standardized.join(F.broadcast(wdf), "factor_name")
    return (j.groupBy("symbol", "date")
            .agg(F.sum(F.col("weight") * F.col("z_score")).alias("_num"),
                 F.sum(F.abs("weight")).alias("_den"), F.count("*").alias("factors_used"))
            .select("symbol", "date", (F.col("_num") / F.col("_den")).alias("composite_score"),
                    "factors_used"))


def average_rank(value_col: str, group: list[str]) -> "F.Column":
    """Rank with ties sharing their average position (1-based)."""
    w = Window.partitionBy(*group).orderBy(value_col)
    ties = Window.partitionBy(*group, value_col)
    return F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0


def factor_information_coefficient(staging: DataFrame, prices: DataFrame, horizon: int = 21) -> DataFrame:
    """Spearman rank correlation between each factor and the forward return
    over ``horizon`` trading rows, per (date, factor_name), with the share of
    symbols whose factor quintile changed since the factor's previous date."""
    sym = Window.partitionBy("symbol").orderBy("date")
    fwd = prices.select("symbol", "date",
                        (F.try_divide(F.lead("adj_close", horizon).over(sym), F.col("adj_close")) - 1).alias("fwd_return"))
    fwd = fwd.where(is_finite(F.col("fwd_return")))
    vals = staging.where(is_finite(F.col("factor_value"))).select("symbol", "date", "factor_name", "factor_value")
    j = vals.join(fwd, ["symbol", "date"])
    grp = ["date", "factor_name"]
    ranked = (j.withColumn("_rv", average_rank("factor_value", grp))
              .withColumn("_rr", average_rank("fwd_return", grp)))
    ic = ranked.groupBy(*grp).agg(
        F.try_divide(F.regr_sxy("_rr", "_rv"), F.sqrt(F.regr_sxx("_rr", "_rv") * F.regr_syy("_rr", "_rv"))).alias("ic"),
        F.count("*").alias("n"))
    q = vals.withColumn("_q", F.ntile(5).over(Window.partitionBy(*grp).orderBy("factor_value", "symbol")))
    dates = vals.select("factor_name", "date").distinct().withColumn(
        "_prev_date", F.lag("date").over(Window.partitionBy("factor_name").orderBy("date")))
    prev = q.select("symbol", "factor_name", F.col("date").alias("_prev_date"), F.col("_q").alias("_prev_q"))
    moved = (q.join(dates, ["factor_name", "date"]).join(prev, ["symbol", "factor_name", "_prev_date"])
             .groupBy(*grp).agg(F.try_divide(F.count_if(F.col("_q") != F.col("_prev_q")), F.count("*")).alias("quintile_turnover")))
    return ic.join(moved, grp, "left").select("date", "factor_name", "ic", "n", "quintile_turnover")
