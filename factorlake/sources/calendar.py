"""The date dimension (calendar days with YYYYMMDD keys and attributes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.dates import date_lit, key_from_date


def calendar_attributes(d: Column) -> list[Column]:
    """Attributes of a DATE column; weeks start Monday = 1."""
    return [
        key_from_date(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
    ]


def date_dimension(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day in [start, end]."""
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))


def date_dimension_covering(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar spanning the min..max of a date column, derived lazily.

    Its size is bounded by the number of calendar days in the data's span
    (366 per year), independent of the number of rows."""
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))
