"""Parameterized SQL over the input tables.

Tables are registered as temporary views (raw inputs under their own names,
plus the derived clean tables), and statements run through ``spark.sql`` with
named parameters, which Spark binds as literals (no string interpolation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from factorlake.plans.inputs import ResearchInputs
from factorlake.sources.tables import INPUT_TABLES


def register_tables(spark: SparkSession, data_dir: str, derived: bool = True) -> list[str]:
    """Register the input tables (and clean_prices, clean_filings,
    market_metrics) as temporary views; returns the view names."""
    inp = ResearchInputs(spark, data_dir)
    names = []
    for name in INPUT_TABLES:
        inp.raw(name).createOrReplaceTempView(name)
        names.append(name)
    if derived:
        for name, df in (("clean_prices", inp.prices), ("clean_filings", inp.filings),
                         ("market_metrics", inp.metrics)):
            df.createOrReplaceTempView(name)
            names.append(name)
    return names


def query(spark: SparkSession, statement: str, params: dict | None = None) -> DataFrame:
    """Run a statement with named (``:name``) parameters; returns rows."""
    return spark.sql(statement, args=params or None)


def fetch_one(spark: SparkSession, statement: str, params: dict | None = None) -> Row | None:
    """The first row, or None."""
    rows = query(spark, statement, params).limit(1).collect()
    return rows[0] if rows else None


def execute(spark: SparkSession, statement: str, params: dict | None = None) -> None:
    """Run a statement for its effect (DDL, INSERT); returns nothing."""
    query(spark, statement, params).collect()


def affected_rows(spark: SparkSession, statement: str, params: dict | None = None) -> int:
    """Run a statement that writes rows and return their number, by Spark's own
    count of what the command wrote; 0 for statements that write none."""
    ran = query(spark, statement, params)
    if ran.columns[:1] == ["num_affected_rows"]:
        return ran.first()[0]
    command = ran._jdf.queryExecution().commandExecuted()
    if command.nodeName() != "CommandResult":
        return 0
    plan = command.commandPhysicalPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    written = plan.metrics().get("numOutputRows")
    return int(written.get().value()) if written.isDefined() else 0


def count_rows(spark: SparkSession, statement: str, params: dict | None = None) -> int:
    """The number of rows a query returns."""
    return query(spark, statement, params).count()


# Default report of the SQL entry point: clean price rows and average close
# per symbol within a date range.
PRICE_ROWS_PER_SYMBOL_SQL = """
SELECT p.symbol, COUNT(*) AS price_rows, MIN(p.date) AS first_date, MAX(p.date) AS last_date,
       AVG(p.close_price) AS avg_close
FROM clean_prices p
WHERE p.date BETWEEN :start_date AND :end_date
GROUP BY p.symbol
"""
