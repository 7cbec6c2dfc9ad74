"""Continuous merge of delivered factor loads into the staging table.

Received rows land in a table partitioned by date, and loads found holding
two different rows for one key are recorded in a rejected-loads table.  For
each micro-batch:

* a new conflict needs a key of this batch, so conflicts are searched only in
  the landing partitions of the batch's dates (partition-pruned);
* the keys to recompute are the batch's keys plus every key of a load
  rejected by this batch (found by load id; rare);
* those keys are recomputed from the landing rows of their dates without the
  rejected loads (latest ``(calculated_at, load_id)`` wins), and the staging
  partitions of those dates are rewritten.

The work per batch is bounded by the dates it touches, not by all loads
received, and the table equals a batch merge of all loads whatever the batch
split or arrival order; a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorlake.plans.sinks import append_rows, replace_partitions, table_exists
from factorlake.session import shared_dir
from factorlake.sources.factor_loads import (STAGING_COLUMNS, STAGING_KEY, conflicting_loads,
                                             latest_per_key, normalized_loads)
from factorlake.streaming.files import read_parquet_stream


def rejected_path_for(landing_path: str) -> str:
    return f"{landing_path.rstrip('/')}_rejected_loads"


def merge_load_batch(batch: DataFrame, landing_path: str, staging_path: str) -> None:
    spark = batch.sparkSession
    shared_dir(spark)
    rejected_path = rejected_path_for(landing_path)
    norm = normalized_loads(batch).checkpoint(eager=True)
    append_rows(norm, landing_path, partition_by=["date"])
    dates = norm.select("date").distinct()
    landing = spark.read.parquet(landing_path)
    on_dates = landing.join(dates, "date", "left_semi").distinct()

    known = spark.read.parquet(rejected_path) if table_exists(spark, rejected_path) else None
    found = conflicting_loads(on_dates)
    fresh = found if known is None else found.join(known, "load_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    if not fresh.isEmpty():
        append_rows(fresh, rejected_path)
    rejected = spark.read.parquet(rejected_path) if table_exists(spark, rejected_path) else fresh

    # Keys of this batch, and every key of a load rejected just now.
    fresh_keys = landing.join(fresh, "load_id", "left_semi").select(*STAGING_KEY)
    touched_keys = norm.select(*STAGING_KEY).unionByName(fresh_keys).distinct().checkpoint(eager=True)
    touched_dates = touched_keys.select("date").distinct()
    candidates = (landing.join(touched_dates, "date", "left_semi").distinct()
                  .join(touched_keys, STAGING_KEY, "left_semi")
                  .join(rejected, "load_id", "left_anti"))
    recomputed = latest_per_key(candidates)
    if table_exists(spark, staging_path):
        kept = (spark.read.parquet(staging_path).select(*STAGING_COLUMNS)
                .join(touched_dates, "date", "left_semi").join(touched_keys, STAGING_KEY, "left_anti"))
        new_partitions = kept.unionByName(recomputed.select(*STAGING_COLUMNS))
    else:
        new_partitions = recomputed.select(*STAGING_COLUMNS)
    frozen = new_partitions.checkpoint(eager=True)
    replace_partitions(frozen, staging_path, ["date"])
    # A date whose keys all came from a load rejected in this batch has no
    # rows left; dynamic overwrite skips it, so it is overwritten as empty.
    emptied = touched_dates.join(frozen.select("date").distinct(), "date", "left_anti").collect()
    empty = spark.createDataFrame([], frozen.drop("date").schema)
    for row in emptied:
        empty.write.mode("overwrite").parquet(f"{staging_path}/date={row.date.isoformat()}")


def rejected_loads(landing_path: str, spark: SparkSession) -> DataFrame:
    """Loads rejected so far for holding two different rows for one key."""
    return spark.read.parquet(rejected_path_for(landing_path))


def start_factor_load_stream(spark: SparkSession, source_path: str, landing_path: str, staging_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_parquet_stream(spark, source_path, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _id: merge_load_batch(df, landing_path, staging_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
