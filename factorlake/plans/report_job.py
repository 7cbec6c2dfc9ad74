"""The factor report: a wide matrix for the current universe at a date with
labels, screen tags, a quality summary, correlations and a dated CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import as_date
from factorlake.operators.reports import (MATRIX_FACTORS, factor_correlation, factor_quality_report,
                                          labelled_matrix)
from factorlake.operators.technical import PRICE_FACTORS
from factorlake.operators.value import latest_pb
from factorlake.plans.factor_run import DateInputs
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.lookback import latest_pb_rows
from factorlake.plans.sinks import write_one_file

REPORT_LOOKBACK_DAYS = 730


def report_matrix(inp: ResearchInputs, as_of) -> DataFrame:
    """One row per universe symbol: momentum and RSI over the last 730 days of
    prices, book-to-market from the latest non-null P/B up to ``as_of``."""
    arrays = DateInputs(inp, as_of, REPORT_LOOKBACK_DAYS).arrays
    prices = arrays.select("symbol", *[PRICE_FACTORS[name](F.col("window")).alias(name) for name in ("momentum_12_1", "rsi_14")])
    pb = latest_pb(latest_pb_rows(inp, as_of, inp.universe), as_of).select(
        "symbol", F.when(F.col("pb_ratio") > 0, 1.0 / F.col("pb_ratio")).alias("book_to_market"))
    out = inp.universe.join(prices, "symbol", "left").join(pb, "symbol", "left")
    return labelled_matrix(out.select("symbol", *MATRIX_FACTORS))


def csv_name(as_of) -> str:
    return f"factor_values_{as_date(as_of).strftime('%Y%m%d')}.csv"


def export_factor_csv(matrix: DataFrame, folder: str, as_of) -> str:
    """Write the matrix (symbol and factor columns) as one headed CSV file named
    for the date; NULLs are empty fields.  Returns the path written.  The matrix
    has a row for each symbol of the universe."""
    path = f"{folder}/{csv_name(as_of)}"
    write_one_file(matrix.select("symbol", *MATRIX_FACTORS), path, "csv", header=True, nullValue="")
    return path


def read_factor_csv(spark, path: str) -> DataFrame:
    schema = "symbol string, " + ", ".join(f"{c} double" for c in MATRIX_FACTORS)
    return spark.read.option("header", True).schema(schema).csv(path)


@dataclass
class FactorReport:
    matrix: DataFrame
    quality: DataFrame
    correlation: DataFrame
    csv_path: str | None


def factor_report(inp: ResearchInputs, as_of, csv_folder: str | None = None) -> FactorReport:
    """Build the matrix once (checkpointed), then its reports and the CSV."""
    matrix = report_matrix(inp, as_of).checkpoint(eager=True)
    path = export_factor_csv(matrix, csv_folder, as_of) if csv_folder else None
    return FactorReport(matrix, factor_quality_report(matrix), factor_correlation(matrix), path)
