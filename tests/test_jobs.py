"""Job behaviour: failure isolation, empty inputs, the standardized panel."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake import entrypoints as ep
from factorlake.operators.custom import CustomFactor
from factorlake.plans.audited_load import audited_price_load
from factorlake.plans.factor_run import backfill_factors, log_rows, materialize_isolated, run_status_of
from factorlake.plans.inputs import ResearchInputs
from factorlake.plans.sinks import table_exists
from factorlake.session import fresh_dir


def test_a_failing_factor_is_logged_and_the_others_continue(spark, small_dir):
    inp = ResearchInputs(spark, small_dir)
    good = inp.universe.select("symbol", F.lit(dt.date(2025, 1, 2)).alias("date"), F.lit(1.0).alias("value"))
    # Integer division by zero raises at run time under ANSI rules.
    bad = inp.universe.select("symbol", F.lit(dt.date(2025, 1, 2)).alias("date"),
                              (F.lit(1) / F.lit(0)).cast("double").alias("value"))
    outcomes = materialize_isolated({"good": good, "bad": bad})
    assert [o.status for o in outcomes] == ["SUCCESS", "ERROR"]
    assert run_status_of(outcomes) == "PARTIAL"
    logs = {r.factor_name: r for r in log_rows(inp, "2025-01-02", outcomes).collect()}
    assert logs["bad"].status == "ERROR" and logs["bad"].records_calculated == 0
    assert logs["bad"].error_message
    assert logs["good"].records_calculated == logs["good"].symbols_processed


def test_empty_feed_loads_nothing_and_succeeds(spark, small_dir):
    folder = fresh_dir(spark, "empty-feed")
    inp = ResearchInputs(spark, small_dir)
    inp.price_feed.limit(0).write.parquet(f"{folder}/price_feed.parquet")
    inp.companies.write.parquet(f"{folder}/company_versions.parquet")
    out = audited_price_load(ResearchInputs(spark, folder), f"{folder}/clean", f"{folder}/issues").first()
    assert (out.rows_read, out.rows_loaded, out.rows_invalid, out.status) == (0, 0, 0, "SUCCESS")
    assert not table_exists(spark, f"{folder}/clean")


def test_history_panel_standardizes_the_backfill(spark, odd_dir):
    start, end = "2025-11-03", "2025-12-31"
    panel = ep.factor_history_panel(spark, odd_dir, start=start, end=end).toPandas()
    raw = backfill_factors(ResearchInputs(spark, odd_dir), start, end).toPandas()
    assert len(panel) == len(raw) > 0
    g = raw.groupby(["date", "factor_name"])["factor_value"]
    mean, std, n = g.transform("mean"), g.transform("std"), g.transform("count")
    raw["z"] = np.where((n > 1) & (std > 0), (raw["factor_value"] - mean) / std, 0.0)
    raw["r"] = np.where(n > 1, (g.rank(method="min") - 1) / (n - 1).clip(lower=1), 0.0)
    m = panel.merge(raw, on=["symbol", "date", "factor_name"])
    assert len(m) == len(panel)
    assert np.allclose(m["raw_value"], m["factor_value"])
    assert np.allclose(m["z_score"], m["z"], atol=1e-9)
    assert np.allclose(m["percentile_rank"], m["r"], atol=1e-12)
    assert panel["sector_z_score"].notna().all()


def test_deliveries_of_unknown_companies_are_counted_and_dropped(spark, small_dir):
    from factorlake.plans.audited_load import load_daily_prices
    folder = fresh_dir(spark, "unknown-company")
    inp = ResearchInputs(spark, small_dir)
    # Made-up deliveries for a company key with no version.
    stray = inp.price_feed.limit(3).withColumn("company_key", F.lit(-1).cast("bigint"))
    inp.price_feed.unionByName(stray).write.parquet(f"{folder}/price_feed.parquet")
    inp.companies.write.parquet(f"{folder}/company_versions.parquet")
    table, dropped = load_daily_prices(ResearchInputs(spark, folder), f"{folder}/clean")
    assert dropped == 3
    assert sorted(table.collect()) == sorted(inp.prices.collect())


def test_audited_load_appends_one_audit_row_per_run(spark, small_dir):
    import json
    folder = fresh_dir(spark, "audit")
    inp = ResearchInputs(spark, small_dir)
    for _ in range(2):
        audited_price_load(inp, f"{folder}/clean", f"{folder}/issues", f"{folder}/audit")
    audit = spark.read.parquet(f"{folder}/audit").collect()
    assert len(audit) == 2
    assert json.loads(audit[0].metadata)["source"] == small_dir
    issues = spark.read.parquet(f"{folder}/issues").count()
    assert issues == 2 * audit[0].rows_invalid


def test_backfill_writes_staging_and_one_log_row_per_date_and_factor(spark, odd_dir):
    folder = fresh_dir(spark, "backfill-run")
    rows = ep.backfill_factors(spark, odd_dir, start="2025-12-01", end="2025-12-31", dry_run=False,
                               warehouse=folder)
    staged = spark.read.parquet(f"{folder}/stg_factor_values")
    cols = ["symbol", "date", "factor_name", "factor_value"]
    assert sorted(staged.select(*cols).collect()) == sorted(rows.select(*cols).collect())
    log = spark.read.parquet(f"{folder}/factor_calculation_log")
    pairs = 3 * ResearchInputs(spark, odd_dir).prices_between("2025-12-01", "2025-12-31").select("date").distinct().count()
    assert log.count() == pairs
    assert log.select("calculation_date", "factor_name").distinct().count() == pairs
    assert log.agg(F.sum(F.col("records_calculated") - F.col("null_count") - F.col("inf_count"))).first()[0] == rows.count()


def test_a_run_keeps_what_a_load_staged(spark, small_dir):
    folder = fresh_dir(spark, "load-then-run")
    loaded = ep.upsert_factor_values(spark, small_dir, warehouse=folder)
    day = loaded.agg(F.max("date")).first()[0]
    keys = {(r.symbol, r.factor_name): r.load_id for r in loaded.where(F.col("date") == day).collect()}
    ep.daily_factor_run(spark, small_dir, as_of=str(day), warehouse=folder)
    after = spark.read.parquet(f"{folder}/stg_factor_values").where(F.col("date") == day).collect()
    found = {(r.symbol, r.factor_name): r.load_id for r in after}
    assert keys and all(found[k] == v for k, v in keys.items())
    assert all(r.calculated_at is not None for r in after)


def test_empty_tables_can_be_read_and_filled(spark, small_dir):
    folder = fresh_dir(spark, "empty-tables")
    ep.seed_factor_catalog(spark, small_dir, warehouse=folder)
    assert ep.daily_factor_run(spark, small_dir, as_of="1990-01-02", warehouse=folder).count() == 0
    assert ep.daily_factor_run(spark, small_dir, as_of="2025-12-31", warehouse=folder).count() > 0
    none = ep.append_new_market_metrics(spark, small_dir, start="1990-01-01", end="1990-01-31", warehouse=folder)
    assert none.count() == 0
    some = ep.append_new_market_metrics(spark, small_dir, start="2025-12-01", end="2025-12-31", warehouse=folder)
    assert some.count() > 0


def test_seeding_keeps_every_column_of_the_catalog(spark, small_dir):
    folder = fresh_dir(spark, "catalog-columns")
    definitions = ResearchInputs(spark, small_dir).factor_definitions
    for _ in range(2):
        ep.seed_factor_catalog(spark, small_dir, warehouse=folder)
    stored = spark.read.parquet(f"{folder}/dim_factor")
    assert stored.columns == definitions.columns
    assert stored.select("factor_name").distinct().count() == stored.count()
    kept = stored.join(definitions.select("factor_key"), "factor_key", "left_semi").select(*definitions.columns)
    assert sorted(kept.collect(), key=str) == sorted(definitions.collect(), key=str)


def test_a_reload_replaces_the_whole_price_table(spark, small_dir):
    from factorlake.plans.audited_load import load_daily_prices
    folder = fresh_dir(spark, "smaller-feed")
    inp = ResearchInputs(spark, small_dir)
    load_daily_prices(inp, f"{folder}/clean")
    inp.price_feed.where("date_key >= 20250701").write.parquet(f"{folder}/price_feed.parquet")
    inp.companies.write.parquet(f"{folder}/company_versions.parquet")
    smaller, _ = load_daily_prices(ResearchInputs(spark, folder), f"{folder}/clean")
    assert 0 < smaller.count() < inp.prices.count()
    assert spark.read.parquet(f"{folder}/clean").agg(F.min("date")).first()[0] >= dt.date(2025, 7, 1)


def test_missing_filings_stop_only_the_factor_that_needs_them(spark, small_dir):
    from factorlake.plans.factor_run import daily_factor_run
    folder = fresh_dir(spark, "no-filings")
    inp = ResearchInputs(spark, small_dir)
    for name in ("price_feed", "company_versions"):
        inp.raw(name).write.parquet(f"{folder}/{name}.parquet")
    rows, logs, result = daily_factor_run(ResearchInputs(spark, folder), "2025-12-31")
    assert result.status == "PARTIAL"
    assert {r.factor_name for r in rows.select("factor_name").distinct().collect()} == {"momentum_12_1", "rsi_14"}
    assert {r.factor_name: r.status for r in logs.collect()}["book_to_market"] == "ERROR"


def test_user_factors_join_a_run_and_fail_alone(spark, small_dir):
    folder = fresh_dir(spark, "user-factors")
    highest = CustomFactor("highest_close", "example", ["close_price"], aggregate=lambda: F.max("close_price"))
    broken = CustomFactor("broken", "example", ["no_such_column"], aggregate=lambda: F.max("no_such_column"))
    rows = ep.daily_factor_run(spark, small_dir, as_of="2025-12-31", warehouse=folder, extra=[highest, broken])
    got = {r.symbol: r.factor_value for r in rows.where("factor_name = 'highest_close'").collect()}
    inp = ResearchInputs(spark, small_dir)
    window = inp.prices_between("2024-12-18", "2025-12-31").join(inp.universe, "symbol", "left_semi")
    assert got == {r.symbol: r.top for r in window.groupBy("symbol").agg(F.max("close_price").cast("double").alias("top")).collect()}
    assert {r.factor_name for r in rows.select("factor_name").distinct().collect()} == {"momentum_12_1", "rsi_14", "book_to_market", "highest_close"}
    log = {r.factor_name: r.status for r in spark.read.parquet(f"{folder}/factor_calculation_log").collect()}
    assert log["broken"] == "ERROR" and log["highest_close"] == "SUCCESS"
    with pytest.raises(ValueError, match="differ"):
        ep.daily_factor_run(spark, small_dir, warehouse=folder, extra=[highest, highest])
