"""Continuous ingestion of price deliveries into the clean price table.

Files of the feed are read as a file stream.  Each micro-batch is reduced to
its latest delivery per (symbol, day) and merged into the table keeping the
later (loaded_at, price_key).  That merge is associative, commutative and
idempotent, so the final table equals a batch load of the whole feed however
the files were split, delayed or replayed after a restart (the checkpoint
records which files were processed; a re-run batch merges to the same rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorlake.streaming.files import read_parquet_stream
from factorlake.plans.sinks import upsert_rows
from factorlake.sources.prices import CLEAN_PRICE_COLUMNS, clean_prices


def merge_price_batch(batch: DataFrame, companies: DataFrame, table_path: str) -> None:
    """Merge one batch of raw deliveries into the clean table."""
    latest = clean_prices(batch, companies).select(*CLEAN_PRICE_COLUMNS)
    upsert_rows(latest, table_path, ["symbol", "date"], ["date"], order_by=["loaded_at", "price_key"])


def start_price_ingest(spark: SparkSession, source_path: str, companies: DataFrame, table_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source_path`` (a folder or glob of Parquet
    files with the feed's schema)."""
    stream = read_parquet_stream(spark, source_path, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _id: merge_price_batch(df, companies, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
