"""Delivered factor values and the keyed staging table they build.

Loads are applied in order of (calculated_at, load_id); each row sets its
key's value (a NULL or NaN overwrites), nothing is deleted.  Because the last
applied row per key wins, the staging table is a ``max`` of
(calculated_at, load_id) per key over all accepted rows - an order- and
batch-independent aggregate that Spark combines map-side.  A load that carries
two different rows for one key is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.numeric import is_finite
from factorlake.sources.companies import normalize_symbol

STAGING_KEY = ["symbol", "date", "factor_name"]
STAGING_COLUMNS = ["symbol", "date", "factor_name", "factor_value", "calculated_at", "load_id"]


def normalized_loads(loads: DataFrame) -> DataFrame:
    """Keys normalized (symbol trimmed upper-case, factor trimmed lower-case),
    exact repeated rows counted once."""
    return loads.select(
        "load_id", normalize_symbol(F.col("symbol")).alias("symbol"),
        F.col("trade_date").alias("date"), F.lower(F.trim(F.col("factor_name"))).alias("factor_name"),
        "factor_value", "calculated_at").distinct()


def conflicting_loads(normalized: DataFrame) -> DataFrame:
    """load_id of loads holding two different rows for one key."""
    return (normalized.groupBy("load_id", *STAGING_KEY).count().where(F.col("count") > 1)
            .select("load_id").distinct())


def accepted_rows(normalized: DataFrame) -> DataFrame:
    return normalized.join(conflicting_loads(normalized), "load_id", "left_anti")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The last applied row per key: max of (calculated_at, load_id)."""
    return (rows.groupBy(*STAGING_KEY)
            .agg(F.max(F.struct("calculated_at", "load_id", "factor_value")).alias("w"))
            .select(*STAGING_KEY, "w.factor_value", "w.calculated_at", "w.load_id"))


def staged_factor_values(loads: DataFrame) -> DataFrame:
    """The staging table after applying every accepted load."""
    return latest_per_key(accepted_rows(normalized_loads(loads)))


def finite_factor_values(loads: DataFrame) -> DataFrame:
    """Load rows with finite values only (nulls, NaN and infinities dropped)."""
    return (normalized_loads(loads).where(is_finite(F.col("factor_value")))
            .select("load_id", "symbol", "date", "factor_name", "factor_value"))


def finite_staging(staging: DataFrame) -> DataFrame:
    return staging.where(is_finite(F.col("factor_value")))
