"""Keys, references and validity periods of the star schema.

Plain files enforce none of them.  Each check gives the rows that break a rule;
exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import midnight
from factorlake.plans.inputs import ResearchInputs
from factorlake.sources.companies import normalize_symbol

OPEN_END = "9999-12-31 00:00:00"


def _trading_day(key):
    """The calendar day of a YYYYMMDD number, NULL if there is none."""
    return F.try_to_timestamp(F.lpad(key.cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date")


def _violating_prices(inp: ResearchInputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distinct deliveries, those of unknown companies, and those outside
    their company version's validity."""
    feed = inp.price_feed.distinct()
    versions = inp.companies.select("company_key", "valid_from", "valid_to").withColumn("_known", F.lit(True))
    joined = feed.select("price_key", "company_key", "date_key").join(versions, "company_key", "left")
    t = midnight(_trading_day(F.col("date_key")))
    valid = F.coalesce((F.col("valid_from") <= t) & (t < F.col("valid_to")), F.lit(False))
    return feed, joined.where("_known is null"), joined.where(F.col("_known") & ~valid)


def overlapping_versions(companies: DataFrame) -> DataFrame:
    """Versions whose validity meets that of another version of the symbol.
    Sorted by start, a version overlaps an earlier one if any of those ends
    after its start, and a later one if the next starts before its end."""
    rows = companies.withColumn("_symbol", normalize_symbol(F.col("symbol"))).where("valid_from < valid_to")
    w = Window.partitionBy("_symbol").orderBy("valid_from", "valid_to", "company_key")
    ends = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumns({"_ends": ends, "_next": F.lead("valid_from").over(w)})
    return marked.where((F.col("_ends") > F.col("valid_from")) | (F.col("_next") < F.col("valid_to")))


def integrity_issues(inp: ResearchInputs) -> dict[str, tuple[str, DataFrame, DataFrame]]:
    """Per check: the table, its distinct rows, and (row_key) of those that
    break the rule."""
    companies, definitions = inp.companies.distinct(), inp.factor_definitions.distinct()
    filings, details, loads = inp.raw("filings").distinct(), inp.raw("filing_details").distinct(), inp.factor_loads.distinct()
    feed, unknown, outside = _violating_prices(inp)
    symbols = companies.select(normalize_symbol(F.col("symbol")).alias("_symbol")).distinct()
    names = definitions.select(F.lower(F.trim("factor_name")).alias("_name"))
    by_name = Window.partitionBy("_name")
    named = definitions.withColumn("_name", F.lower(F.trim("factor_name"))).withColumn("_times", F.count("*").over(by_name))
    delivered = loads.withColumns({"_symbol": normalize_symbol(F.col("symbol")), "_name": F.lower(F.trim("factor_name"))})
    open_ended = F.col("valid_to") >= F.lit(OPEN_END).cast("timestamp_ntz")

    def keyed(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(F.concat_ws("/", *[F.col(c).cast("string") for c in columns]).alias("row_key"))

    load_key = ("load_id", "symbol", "trade_date", "factor_name")
    return {
        "price_company": ("price_feed", feed, keyed(unknown, "price_key")),
        "price_validity": ("price_feed", feed, keyed(outside, "price_key")),
        "filing_company": ("filings", filings, keyed(filings.join(companies, "company_key", "left_anti"), "financial_key")),
        "detail_filing": ("filing_details", details, keyed(details.join(filings, "financial_key", "left_anti"), "financial_key")),
        "load_symbol": ("factor_loads", loads, keyed(delivered.join(symbols, "_symbol", "left_anti"), *load_key)),
        "load_factor": ("factor_loads", loads, keyed(delivered.join(names, "_name", "left_anti"), *load_key)),
        "version_overlap": ("company_versions", companies, keyed(overlapping_versions(companies), "company_key")),
        "version_current": ("company_versions", companies, keyed(companies.where(F.col("is_current") != open_ended), "company_key")),
        "factor_unique": ("factor_definitions", definitions, keyed(named.where("_times > 1"), "factor_key")),
    }


def integrity_rows(checks: dict[str, tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """(check_name, table_name, row_key): one row for each violating row."""
    parts = [rows.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "row_key")
             for check, (table, _, rows) in checks.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def integrity_summary(checks: dict[str, tuple[str, DataFrame, DataFrame]], issues: DataFrame) -> DataFrame:
    """(check_name, rows_checked, violations) for every check; each table is counted once."""
    tables = {table: rows for table, rows, _ in checks.values()}
    counts = None
    for table, rows in tables.items():
        part = rows.agg(F.count("*").alias("rows_checked")).withColumn("table_name", F.lit(table))
        counts = part if counts is None else counts.unionByName(part)
    spark = issues.sparkSession
    names = spark.createDataFrame([(check, table) for check, (table, _, _) in checks.items()], "check_name string, table_name string")
    broken = issues.groupBy("check_name").agg(F.count("*").alias("violations"))
    return (names.join(counts, "table_name").join(broken, "check_name", "left")
            .select("check_name", "rows_checked", F.coalesce("violations", F.lit(0).cast("long")).alias("violations")))
