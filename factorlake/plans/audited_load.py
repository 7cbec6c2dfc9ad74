"""An audited load of the price feed into the clean daily price table.

Stage counts come from the same plan as the write (``observe``), the
validation rows are written beside the table, and one audit row describes
the run.  Invalid rows are reported, not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.sinks import append_rows, by_partition, stored_rows
from factorlake.sources.companies import company_symbols
from factorlake.sources.prices import CLEAN_PRICE_COLUMNS, keyed_feed, latest_deliveries

AUDIT_COLUMNS = ["rows_read", "rows_loaded", "rows_invalid", "status"]


def invalid_price_flag() -> F.Column:
    """A clean row is invalid with a missing close or adjusted close, a
    non-positive adjusted close, a missing volume or high below low."""
    return (F.col("close_price").isNull() | F.col("adj_close").isNull() | (F.col("adj_close") <= 0)
            | F.col("volume").isNull() | (F.col("high_price") < F.col("low_price")))


def price_issue_rows(prices: DataFrame) -> DataFrame:
    """One issue row per invalid clean price row."""
    return prices.where(F.coalesce(invalid_price_flag(), F.lit(False))).select(
        F.concat_ws("_", "symbol", F.date_format("date", "yyyy-MM-dd")).alias("identifier"),
        F.lit("VALIDATION_ERROR").alias("error_type"),
        F.lit("invalid price row").alias("description"), F.lit("WARNING").alias("severity"))


def write_clean_prices(prices: DataFrame, path: str) -> DataFrame:
    """Write the clean price table partitioned by date and return it read
    back.  The whole table is replaced, whatever the session's overwrite mode."""
    table = prices.select(*CLEAN_PRICE_COLUMNS)
    (by_partition(table, ["date"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(path))
    return stored_rows(prices.sparkSession, path, table.schema).select(*CLEAN_PRICE_COLUMNS)


def audited_price_load(inp: ResearchInputs, table_path: str, issues_path: str,
                       audit_path: str | None = None) -> DataFrame:
    """Load prices with stage counts; returns one audit row, also appended to
    ``audit_path`` with the run's metadata when given.  An empty feed
    succeeds with 0 loaded and writes no table."""
    if inp.price_feed.isEmpty():
        return _audited(inp, 0, 0, 0, table_path, audit_path)
    feed_obs = Observation("feed")
    feed = inp.price_feed.observe(feed_obs, F.count(F.lit(1)).alias("rows_read"))
    load_obs = Observation("load")
    clean = latest_deliveries(feed.join(company_symbols(inp.companies), "company_key")).observe(
        load_obs, F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.coalesce(invalid_price_flag(), F.lit(False))).alias("rows_invalid"))
    table = write_clean_prices(clean, table_path)
    read = feed_obs.get.get("rows_read", 0)
    loaded, invalid = load_obs.get.get("rows_loaded", 0), load_obs.get.get("rows_invalid", 0)
    price_issue_rows(table).write.mode("append").parquet(issues_path)
    return _audited(inp, read, loaded, invalid, table_path, audit_path)


def _audited(inp: ResearchInputs, read: int, loaded: int, invalid: int, table_path: str,
             audit_path: str | None) -> DataFrame:
    audit = inp.spark.createDataFrame([(int(read), int(loaded), int(invalid), "SUCCESS")],
                                      "rows_read bigint, rows_loaded bigint, rows_invalid bigint, status string")
    if audit_path:
        meta = F.create_map(F.lit("source"), F.lit(inp.data_dir), F.lit("table"), F.lit(table_path))
        append_rows(audit.select("*", meta.alias("metadata"), F.localtimestamp().alias("run_timestamp")),
                    audit_path)
    return audit


def load_daily_prices(inp: ResearchInputs, table_path: str) -> tuple[DataFrame, int]:
    """Write the clean daily price table (partitioned by date) and return it
    with the number of deliveries dropped for an unknown company.  The drops
    are counted in the same scan of the feed that builds the table.  The
    table depends only on the set of deliveries, so reruns and replays give
    the same table."""
    dropped = Observation("unknown_company")
    keyed = keyed_feed(inp.price_feed, inp.companies).observe(
        dropped, F.count_if(F.col("symbol").isNull()).alias("dropped"))
    clean = latest_deliveries(keyed.where(F.col("symbol").isNotNull()))
    table = write_clean_prices(clean, table_path)
    return table, int(dropped.get.get("dropped", 0))
