"""The type-2 company dimension: symbols, universes and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit, midnight


def normalize_symbol(c: Column) -> Column:
    """Symbols compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def company_symbols(companies: DataFrame) -> DataFrame:
    """company_key -> normalized symbol (company_key is unique per version)."""
    return companies.select("company_key", normalize_symbol(F.col("symbol")).alias("symbol"))


def active_universe(companies: DataFrame) -> DataFrame:
    """Distinct symbols that have a current version, whatever the date.

    The universe deliberately ignores history: delisted companies are absent
    and today's companies appear for past dates."""
    return (companies.where(F.col("is_current"))
            .select(normalize_symbol(F.col("symbol")).alias("symbol"))
            .distinct())


def universe_as_of(companies: DataFrame, as_of) -> DataFrame:
    """Company versions valid on ``as_of`` (valid_from <= d 00:00 < valid_to),
    one per symbol: the latest valid_from, then the larger company_key."""
    t = midnight(date_lit(as_of))
    valid = (companies.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
             .withColumn("symbol", normalize_symbol(F.col("symbol"))))
    w = Window.partitionBy("symbol").orderBy(F.col("valid_from").desc(), F.col("company_key").desc())
    return (valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("symbol", "company_key", "company_name", "sector", "industry"))


def company_counts(companies: DataFrame) -> DataFrame:
    """Distinct company keys overall and among current versions, and distinct
    current symbols."""
    return companies.agg(
        F.count_distinct("company_key").alias("total_companies"),
        F.count_distinct(F.when(F.col("is_current"), F.col("company_key"))).alias("current_companies"),
        F.count_distinct(F.when(F.col("is_current"), normalize_symbol(F.col("symbol")))).alias("current_symbols"),
    )


def version_on_date(keyed: DataFrame, companies: DataFrame, columns: list[str],
                    key_cols: list[str], date_col: str = "date") -> DataFrame:
    """Attach attributes of the company version valid on each row's date.

    ``keyed`` has ``symbol`` and ``date_col`` and is unique on ``key_cols``.
    Equi-joins on symbol (a handful of versions per symbol), keeps versions
    with valid_from <= date 00:00 < valid_to, and of several the one with the
    larger company_key.  Rows without a valid version get NULL attributes.
    """
    versions = companies.select(
        normalize_symbol(F.col("symbol")).alias("_vsym"),
        F.col("valid_from").alias("_vfrom"), F.col("valid_to").alias("_vto"),
        F.col("company_key").alias("version_company_key"),
        *[F.col(c).alias(f"_v_{c}") for c in columns])
    t = midnight(F.col(date_col))
    cond = ((F.col("symbol") == F.col("_vsym")) & (F.col("_vfrom") <= t) & (t < F.col("_vto")))
    joined = keyed.join(versions, cond, "left")
    w = Window.partitionBy(*key_cols).orderBy(F.col("version_company_key").desc_nulls_last())
    return (joined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*keyed.columns, *[F.col(f"_v_{c}").alias(c) for c in columns],
                    "version_company_key"))
