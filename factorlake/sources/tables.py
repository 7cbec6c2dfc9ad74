"""Locating and reading the input tables.

Input tables live side by side in one folder as ``<name>.parquet`` (a file or
a folder of part files).  Readers return lazy DataFrames; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from factorlake.functions.columns import normalize_columns

# The raw inputs of the equity research job.
INPUT_TABLES = (
    "company_versions",
    "price_feed",
    "filings",
    "factor_definitions",
    "factor_loads",
    "calculation_log",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``data_dir``, with lower-case
    column names and decimals read as doubles."""
    return normalize_columns(spark.read.parquet(table_path(data_dir, name)))
