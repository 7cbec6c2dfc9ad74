"""Laws the jobs promise: order independence, idempotent merges, backfill
equal to single-date runs, streams equal to batch loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake import entrypoints as ep
from factorlake.plans.factor_run import backfill_factors, daily_factor_run
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.sinks import upsert_rows
from factorlake.session import fresh_dir
from factorlake.sources.factor_loads import staged_factor_values
from factorlake.sources.prices import clean_prices
from factorlake.sources.tables import read_table
from factorlake.streaming.factor_loads import start_factor_load_stream
from factorlake.streaming.price_ingest import start_price_ingest
from tests.compare import differences


def rows(df, cols=None):
    return sorted(df.select(*(cols or df.columns)).collect())


def test_clean_prices_ignore_order_and_repeats(spark, odd_dir):
    feed = read_table(spark, odd_dir, "price_feed")
    companies = read_table(spark, odd_dir, "company_versions")
    shuffled = feed.unionByName(feed.sample(0.3, seed=7)).orderBy(F.rand(3)).repartition(5)
    assert rows(clean_prices(feed, companies)) == rows(clean_prices(shuffled, companies))


def test_backfilled_dates_equal_single_date_runs(spark, odd_dir):
    inp = ResearchInputs(spark, odd_dir)
    days = ["2025-06-02", "2025-10-15", "2025-12-31"]
    filled = backfill_factors(inp, days[0], days[-1]).cache()
    for d in days:
        single, _logs, _result = daily_factor_run(inp, d)
        got = filled.where(F.col("date") == F.lit(dt.date.fromisoformat(d)))
        assert single.count() > 0
        assert not differences(got.toPandas(), single.toPandas(), rel=1e-12)


def test_staging_merge_rules(spark):
    # Made-up deliveries: load 2 corrects load 1 with NaN, load 3 holds two
    # different rows for one key and is rejected whole.
    loads = spark.createDataFrame([
        (1, "aaa ", dt.date(2025, 1, 2), "RSI_14", 40.0, dt.datetime(2025, 1, 2, 18)),
        (1, "AAA", dt.date(2025, 1, 2), "rsi_14", 40.0, dt.datetime(2025, 1, 2, 18)),
        (2, "AAA", dt.date(2025, 1, 2), "rsi_14", float("nan"), dt.datetime(2025, 1, 3, 18)),
        (3, "BBB", dt.date(2025, 1, 2), "rsi_14", 10.0, dt.datetime(2025, 1, 4, 18)),
        (3, "BBB", dt.date(2025, 1, 2), "rsi_14", 11.0, dt.datetime(2025, 1, 4, 18)),
        (3, "CCC", dt.date(2025, 1, 2), "rsi_14", 12.0, dt.datetime(2025, 1, 4, 18)),
    ], "load_id bigint, symbol string, trade_date date, factor_name string, factor_value double, "
       "calculated_at timestamp_ntz")
    out = {r.symbol: r for r in staged_factor_values(loads).collect()}
    assert set(out) == {"AAA"}
    assert out["AAA"].load_id == 2 and out["AAA"].factor_value != out["AAA"].factor_value


def test_upsert_is_idempotent_and_never_deletes(spark):
    path = fresh_dir(spark, "upsert-test")
    schema = "symbol string, date date, factor_name string, factor_value double"
    d1, d2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    first = spark.createDataFrame([("A", d1, "f", 1.0), ("B", d1, "f", 2.0)], schema)
    second = spark.createDataFrame([("A", d1, "f", None), ("C", d2, "f", 3.0)], schema)
    keys = ["symbol", "date", "factor_name"]
    assert upsert_rows(first, path, keys, ["date"]) == first.count()
    upsert_rows(second, path, keys, ["date"])
    once = rows(spark.read.parquet(path), ["symbol", "date", "factor_name", "factor_value"])
    upsert_rows(second, path, keys, ["date"])
    twice = rows(spark.read.parquet(path), ["symbol", "date", "factor_name", "factor_value"])
    assert once == twice
    assert [(r.symbol, r.factor_value) for r in once] == [("A", None), ("B", 2.0), ("C", 3.0)]
    with pytest.raises(ValueError):
        upsert_rows(first.unionByName(first), path, keys, ["date"])


def _split_into_files(df, folder, parts):
    """Write the rows as several files, as if delivered over time."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def test_price_stream_equals_batch_load(spark, odd_dir):
    inp = ResearchInputs(spark, odd_dir)
    base = fresh_dir(spark, "price-stream-test")
    src = _split_into_files(inp.price_feed.orderBy(F.rand(11)), f"{base}/feed", 4)
    q = start_price_ingest(spark, src, inp.companies, f"{base}/clean", f"{base}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    # A restart from the same checkpoint finds nothing new.
    start_price_ingest(spark, src, inp.companies, f"{base}/clean", f"{base}/ck").awaitTermination()
    streamed = spark.read.parquet(f"{base}/clean").select(*inp.prices.columns)
    assert rows(streamed) == rows(inp.prices)


def test_factor_load_stream_equals_batch_merge(spark, odd_dir):
    inp = ResearchInputs(spark, odd_dir)
    base = fresh_dir(spark, "load-stream-test")
    src = _split_into_files(inp.factor_loads.orderBy(F.rand(5)), f"{base}/loads", 3)
    q = start_factor_load_stream(spark, src, f"{base}/landing", f"{base}/staging", f"{base}/ck",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["symbol", "date", "factor_name", "factor_value", "calculated_at", "load_id"]
    streamed = spark.read.parquet(f"{base}/staging").select(*cols).toPandas()
    assert not differences(streamed, inp.staging.select(*cols).toPandas())


def test_second_incremental_metrics_run_adds_nothing(spark, small_dir):
    inp = ResearchInputs(spark, small_dir)
    path = f"{fresh_dir(spark, 'metrics-test')}/fact_market_metrics"
    from factorlake.plans.metrics_job import load_market_metrics
    first = load_market_metrics(inp, path, "2025-01-01", "2025-06-30").count()
    again = load_market_metrics(inp, path, "2025-01-01", "2025-06-30").count()
    wider = load_market_metrics(inp, path, "2025-01-01", "2025-07-31").count()
    assert first > 0 and again == 0 and wider > 0


def test_publish_replaces_only_its_date(spark, odd_dir):
    folder = fresh_dir(spark, "publish-test")
    dates = [r.date for r in ResearchInputs(spark, odd_dir).staging.select("date").distinct().collect()]
    for d in dates:
        ep.publish_daily_factors(spark, odd_dir, as_of=d, warehouse=folder)
    before = spark.read.parquet(f"{folder}/fact_daily_factors").count()
    ep.publish_daily_factors(spark, odd_dir, as_of=dates[0], warehouse=folder)
    assert spark.read.parquet(f"{folder}/fact_daily_factors").count() == before


def test_load_rejected_by_a_later_batch_is_removed_everywhere(spark):
    # Made-up deliveries in two files: load 1 first looks clean, then its
    # second file brings a different value for a key it already set.
    base = fresh_dir(spark, "late-conflict-test")
    schema = ("load_id bigint, symbol string, trade_date date, factor_name string, factor_value double, "
              "calculated_at timestamp_ntz")
    at = dt.datetime(2025, 1, 5, 18)
    d1, d2, d3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 4)
    spark.createDataFrame([(1, "AAA", d1, "rsi_14", 1.0, at), (1, "BBB", d2, "rsi_14", 2.0, at)],
                          schema).coalesce(1).write.parquet(f"{base}/loads/part=1")
    import time
    time.sleep(1.1)
    spark.createDataFrame([(1, "AAA", d1, "rsi_14", 5.0, at), (2, "CCC", d3, "rsi_14", 3.0, at)],
                          schema).coalesce(1).write.parquet(f"{base}/loads/part=2")
    src = f"{base}/loads"
    q = start_factor_load_stream(spark, src, f"{base}/landing", f"{base}/staging", f"{base}/ck",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    got = rows(spark.read.parquet(f"{base}/staging"), ["symbol", "date", "factor_value", "load_id"])
    assert [(r.symbol, r.factor_value, r.load_id) for r in got] == [("CCC", 3.0, 2)]
    batch = staged_factor_values(spark.read.parquet(src).drop("part"))
    assert rows(batch, ["symbol", "factor_value"]) == [("CCC", 3.0)]
