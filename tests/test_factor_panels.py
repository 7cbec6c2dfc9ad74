"""Catalog runs, restatements, premia and collinearity against plain formulas,
and jobs that share one warehouse."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlake import entrypoints as ep
from factorlake import session
from factorlake.operators.custom import CustomFactor
from factorlake.operators.factor_panel import factor_multicollinearity
from factorlake.operators.returns import time_series_momentum
from factorlake.operators.valuation import METRIC_COLUMNS
from factorlake.plans import factor_run, lookback
from factorlake.plans.inputs import ResearchInputs
from factorlake.session import fresh_dir
from tests.compare import differences

KEYS = ["symbol", "date", "factor_name"]
SINCE = dt.datetime(2025, 7, 1)


def copy_with(spark, source: str, **changed) -> str:
    """A new folder with the tables of ``source``, some of them changed."""
    folder = fresh_dir(spark, "changed-tables")
    for name in ("company_versions", "price_feed", "filings", "filing_details", "factor_definitions"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda x: x)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_catalog_run_publishes_what_the_factor_queries_give(spark, odd_dir):
    folder = fresh_dir(spark, "catalog-run")
    day = "2025-12-31"
    first = ep.catalog_factor_run(spark, odd_dir, day, folder).toPandas()
    again = ep.catalog_factor_run(spark, odd_dir, day, folder).toPandas()
    assert not differences(first, again) and not first.duplicated(["company_key", "date_key", "factor_key"]).any()
    inp = ResearchInputs(spark, odd_dir)
    universe = {r.symbol for r in inp.universe.collect()}
    symbol = {r.company_key: r.symbol.strip().upper() for r in inp.companies.collect()}
    due = {r.factor_name for r in ep.factors_due(spark, odd_dir, day).collect()}
    names = ["momentum_12_1", "rsi_14", "rsi_14_sma", "book_to_market", "book_to_market_fundamental", "gross_profitability",
             "earnings_yield", "residual_momentum", "volatility_60"]
    found = {(symbol[r.company_key], r.factor_name): r.raw_value for r in first.itertuples()}
    valid = {r.symbol for r in ep.universe_as_of(spark, odd_dir, day).collect()}
    for name in names:
        wanted = {r.symbol: r.value for r in getattr(ep, name)(spark, odd_dir).collect()} if name in due else {}
        kept = {s: v for s, v in wanted.items() if s in universe & valid and v is not None and math.isfinite(v)}
        mine = {s: v for (s, n), v in found.items() if n == name}
        assert mine.keys() == kept.keys() and np.allclose([mine[s] for s in kept], list(kept.values()))
        values = pd.Series(list(kept.values()), dtype=float)
        if len(values) > 1 and len(valid & universe) == len(universe):
            scores = first[first["factor_name"] == name].sort_values("raw_value")["z_score"]
            assert np.allclose(scores, ((values - values.mean()) / values.std()).sort_values())
    log = spark.read.parquet(f"{folder}/factor_calculation_log").collect()
    assert len(log) == 2 * len(due) and {r.factor_name for r in log if r.status == "ERROR"} == due - set(names)


def test_the_catalog_selects_user_factors(spark, small_dir):
    def listed(definitions):
        row = definitions.where("factor_name = 'rsi_14'").limit(1)
        mine = [row.withColumns({"factor_key": F.lit(k).cast("bigint"), "factor_name": F.lit(n), "is_active": F.lit(True)})
                for k, n in ((901, "highest"), (902, "broken"))]
        return definitions.where("factor_name = 'rsi_14'").unionByName(mine[0]).unionByName(mine[1])

    source, folder = copy_with(spark, small_dir, factor_definitions=listed), fresh_dir(spark, "user-catalog")
    extra = [CustomFactor("highest", "example", ["close_price"], aggregate=lambda: F.max("close_price")),
             CustomFactor("broken", "example", ["none"], aggregate=lambda: F.max("none")),
             CustomFactor("unlisted", "example", ["close_price"], aggregate=lambda: F.max("close_price"))]
    rows = ep.catalog_factor_run(spark, source, "2025-12-31", folder, extra).collect()
    assert {r.factor_name for r in rows} == {"rsi_14", "highest"}
    log = {r.factor_name: r.status for r in spark.read.parquet(f"{folder}/factor_calculation_log").collect()}
    assert log == {"rsi_14": "SUCCESS", "highest": "SUCCESS", "broken": "ERROR"}


def test_restated_metrics_equal_a_fresh_load(spark, odd_dir):
    folder = fresh_dir(spark, "restated")
    inp = ResearchInputs(spark, odd_dir)
    old = inp.known_at(SINCE).metrics.toPandas().set_index(["symbol", "date"])
    new = ep.market_metrics_load(spark, odd_dir).toPandas()
    report = ep.restate_market_metrics(spark, odd_dir, SINCE, folder).toPandas()
    table = spark.read.parquet(f"{folder}/fact_market_metrics").select(*METRIC_COLUMNS).toPandas()
    assert not differences(table, new)
    now = new.set_index(["symbol", "date"])
    added = now.index.difference(old.index)
    both = now.index.intersection(old.index)
    a, b = now.loc[both, ["close_price", "company_key"]], old.loc[both, ["close_price", "company_key"]]
    restated = both[((a != b) & ~(a.isna() & b.isna())).any(axis=1).to_numpy()]
    got = report.set_index(["symbol", "date"])["change"]
    assert set(got[got == "added"].index) == set(added) and set(got[got == "restated"].index) == set(restated)
    assert len(report) == len(added) + len(restated) > 0
    assert ep.restate_market_metrics(spark, odd_dir, SINCE, folder).count() == 0


def one_new_day(feed):
    """A made-up delivery on a Saturday, on which nobody else traded."""
    row = feed.where("date_key between 20250601 and 20250630 and loaded_at <= '2025-07-01'").limit(1)
    return feed.unionByName(row.withColumns({"date_key": F.lit(20250607), "price_key": F.lit(10**15).cast("bigint"),
                                             "loaded_at": F.lit(dt.datetime(2025, 8, 1)).cast("timestamp_ntz")}))


@pytest.mark.parametrize("new_day", [False, True])
def test_restated_factor_values_equal_a_full_backfill(spark, small_dir, new_day):
    source = copy_with(spark, small_dir, price_feed=one_new_day) if new_day else small_dir
    folder, inp = fresh_dir(spark, "restated-factors"), ResearchInputs(spark, source)
    old = factor_run.backfill_factors(inp.known_at(SINCE)).toPandas().set_index(KEYS)["factor_value"]
    new = factor_run.backfill_factors(inp).toPandas().set_index(KEYS)["factor_value"]
    report = ep.restate_factor_values(spark, source, SINCE, folder).toPandas().set_index(KEYS)
    both = pd.concat([old.rename("old"), new.rename("new")], axis=1)
    wanted = both[both["old"].isna() | both["new"].isna() | ((both["old"] - both["new"]).abs() > 1e-6)]
    assert set(report.index) == set(wanted.index) and len(report) > 0
    assert np.allclose(report["factor_value"].reindex(wanted.index).astype(float), wanted["new"], equal_nan=True)
    assert np.allclose(report["old_value"].reindex(wanted.index).astype(float), wanted["old"], equal_nan=True)
    staged = spark.read.parquet(f"{folder}/stg_factor_values").where("factor_value is not null").toPandas().set_index(KEYS)["factor_value"]
    assert set(staged.index) == set(new.index) and np.allclose(staged.reindex(new.index), new, atol=1e-6)
    assert ep.restate_factor_values(spark, source, SINCE, folder).count() == 0


def test_inflation_factors_equal_the_inverse_correlations(spark):
    start = np.random.default_rng(7)  # made-up values
    day, values = dt.date(2025, 1, 2), start.normal(size=(60, 4))
    values[:, 3] += 2 * values[:, 0]
    rows = [(f"S{i}", day, f"f{k}", float(values[i, k])) for i in range(60) for k in range(4) if (i, k) != (59, 0)]
    rows += [(f"S{i}", dt.date(2025, 1, 3), name, value) for i in range(9) for name, value in (("a", float(i)), ("b", float(i % 3)), ("copy", float(i % 3)), ("same", 1.0))]
    rows += [("S1", dt.date(2025, 1, 4), "a", 1.0), ("S2", dt.date(2025, 1, 4), "b", 2.0), ("S3", dt.date(2025, 1, 4), "b", float("nan"))]
    staging = spark.createDataFrame(rows, "symbol string, date date, factor_name string, factor_value double")
    found = {(r.date.day, r.factor_name): (r.symbols, r.vif) for r in factor_multicollinearity(staging).collect()}
    wanted = np.diag(np.linalg.inv(np.corrcoef(values[:59].T)))
    assert all(found[2, f"f{k}"] == (59, pytest.approx(wanted[k])) for k in range(4))
    r = np.corrcoef(np.arange(9), np.arange(9) % 3)[0, 1]
    assert found[3, "a"] == (9, pytest.approx(1 / (1 - r * r)))
    assert [found[3, name] for name in ("b", "copy", "same")] == [(9, None)] * 3
    assert found[4, "a"] == found[4, "b"] == (0, None)


def test_steady_growth_has_its_logarithm_as_trend(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), 5.0 * 1.01**i if i % 7 else None) for i in range(3000)]
    found = time_series_momentum(spark.createDataFrame(rows, "symbol string, date date, adj_close double")).orderBy("date").collect()
    assert all(r.value == pytest.approx(math.log(1.01), rel=1e-9) for r in found if r.points >= 126)
    assert found[-1].points == 216 and found[100].value is None


def test_old_values_are_found_without_reading_all_prices(spark, odd_dir, monkeypatch):
    inp = ResearchInputs(spark, odd_dir)
    starts, read = [], ResearchInputs.prices_between
    monkeypatch.setattr(ResearchInputs, "prices_between", lambda self, start=None, end=None, symbols=None: starts.append(start) or read(self, start, end, symbols))
    symbols = ep.latest_pb(spark, odd_dir).where("date >= '2025-12-29'").select("symbol").checkpoint(eager=True)
    starts.clear()
    assert lookback.latest_pb_rows(inp, "2025-12-31", symbols).count() == symbols.count() > 0
    assert starts == [dt.date(2025, 11, 30)]
    starts.clear()
    assert ep.price_history(spark, odd_dir, start="2025-12-01", end="2025-12-31").count() > 0
    assert starts[0] == "2025-12-01" and None not in starts[:2]


def test_price_history_knows_the_row_before_its_start(spark, odd_dir):
    whole = ep.price_history(spark, odd_dir).where("date between '2025-03-03' and '2025-04-30'").toPandas()
    assert not differences(ep.price_history(spark, odd_dir, start="2025-03-03", end="2025-04-30").toPandas(), whole)


def test_a_run_returns_its_own_rows_only(spark, small_dir):
    folder = fresh_dir(spark, "shared-warehouse")
    day = str(ep.upsert_factor_values(spark, small_dir, warehouse=folder).agg(F.max("date")).first()[0])
    alone = ep.daily_factor_run(spark, small_dir, as_of=day).toPandas()
    assert not differences(ep.daily_factor_run(spark, small_dir, as_of=day, warehouse=folder).toPandas(), alone)


def test_a_day_that_left_the_feed_leaves_the_panel(spark, small_dir):
    folder = fresh_dir(spark, "shared-panel")
    before = ep.factor_history_panel(spark, small_dir, "2025-12-22", "2025-12-31", folder)
    days = {r.date for r in before.select("date").distinct().collect()}
    source = copy_with(spark, small_dir, price_feed=lambda feed: feed.where("date_key <> 20251230"))
    after = ep.factor_history_panel(spark, source, "2025-12-22", "2025-12-31", folder)
    assert {r.date for r in after.select("date").distinct().collect()} == days - {dt.date(2025, 12, 30)}


def test_the_csv_is_one_file_and_is_replaced(spark, small_dir, tmp_path):
    for _ in range(2):
        rows = ep.export_factor_csv(spark, small_dir, warehouse=str(tmp_path))
        path = tmp_path / "factor_values_20251231.csv"
        assert path.is_file() and [name for name in os.listdir(tmp_path) if not name.startswith(".")] == [path.name]
        lines = path.read_text().splitlines()
        assert lines[0] == "symbol,momentum_12_1,rsi_14,book_to_market" and len(lines) == rows.count() + 1


def test_the_calendar(spark, odd_dir):
    from factorlake.sources.calendar import date_dimension
    rows = {r.date: r for r in date_dimension(spark, "2023-12-25", "2024-03-31").collect()}
    assert len(rows) == 98
    leap = rows[dt.date(2024, 2, 29)].asDict()
    assert leap["date_key"] == 20240229 and leap["day_of_week"] == 4 and not leap["is_weekend"] and leap["is_month_end"]
    assert rows[dt.date(2023, 12, 31)].day_of_week == 7 and rows[dt.date(2023, 12, 31)].is_weekend


def test_a_larger_panel_is_dealt_out_to_more_tasks(spark, small_dir, monkeypatch):
    name, used = "spark.sql.shuffle.partitions", []
    before, write = spark.conf.get(name), ep.replace_date_range

    def spied(panel, *others):
        used.append(int(spark.conf.get(name)))
        write(panel, *others)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(ep, "replace_date_range", spied)
    rows = ep.factor_history_panel(spark, small_dir, "2025-12-22", "2025-12-31").count()
    assert used[0] > int(before) and used[0] * 5 >= rows > 0 and spark.conf.get(name) == before
