"""Queries whose result SQL does not state, checked against brute force,
round trips or their own rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from factorlake import entrypoints as ep
from factorlake.operators.cross_section import DEFAULT_COMPOSITE_WEIGHTS
from factorlake.operators.custom import CustomFactor, MissingColumnsError
from factorlake.plans.inputs import ResearchInputs
from factorlake.sources import sql
from factorlake.sources.tables import INPUT_TABLES, table_path


def test_approximate_deciles_stay_within_one_percent_of_rank(spark):
    # Made-up cross-sections: a heavy-tailed one and one with many ties.
    rng = np.random.default_rng(3)
    groups = {"f": rng.standard_t(2, 3000), "g": np.round(rng.normal(size=2000), 1)}
    rows = [(f"S{i}", dt.date(2025, 1, 2), name, float(v)) for name, vals in groups.items()
            for i, v in enumerate(vals)]
    staging = spark.createDataFrame(rows, "symbol string, date date, factor_name string, factor_value double")
    from factorlake.operators.quality import approx_factor_quantiles
    out = {r.factor_name: r for r in approx_factor_quantiles(staging).collect()}
    for name, vals in groups.items():
        s = np.sort(vals)
        n = len(s)
        for k in range(1, 10):
            q = out[name][f"q{10 * k}"]
            lo = np.searchsorted(s, q, side="left")
            hi = np.searchsorted(s, q, side="right")
            target = k / 10 * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, k)


def test_composite_score_equals_brute_force(spark, odd_dir):
    got = ep.composite_factor_score(spark, odd_dir).toPandas()
    std = ep.standardize_factors(spark, odd_dir).toPandas()
    std["w"] = std["factor_name"].map(DEFAULT_COMPOSITE_WEIGHTS)
    std = std.dropna(subset=["w"])
    std["wz"] = std["w"] * std["z_score"]
    grp = std.groupby(["symbol", "date"])
    want = (grp["wz"].sum() / grp["w"].apply(lambda w: w.abs().sum())).rename("score")
    merged = got.merge(want.reset_index(), on=["symbol", "date"], how="outer")
    assert len(merged) == len(got) == len(want)
    assert np.allclose(merged["composite_score"], merged["score"], rtol=1e-12)
    assert (merged["factors_used"] == grp.size().reindex(pd.MultiIndex.from_frame(merged[["symbol", "date"]])).values).all()


def test_information_coefficient_equals_brute_force(spark, odd_dir):
    got = ep.factor_information_coefficient(spark, odd_dir, horizon=5).toPandas()
    inp = ResearchInputs(spark, odd_dir)
    prices = inp.prices.select("symbol", "date", "adj_close").toPandas().sort_values(["symbol", "date"])
    prices["fwd"] = prices.groupby("symbol")["adj_close"].shift(-5) / prices["adj_close"] - 1
    staged = inp.staging.toPandas()
    staged = staged[np.isfinite(staged["factor_value"].astype(float))]
    j = staged.merge(prices.dropna(subset=["fwd"]), on=["symbol", "date"])
    j = j[np.isfinite(j["fwd"])]
    for (d, f), g in j.groupby(["date", "factor_name"]):
        row = got[(got["date"] == d) & (got["factor_name"] == f)]
        assert len(row) == 1 and row["n"].iloc[0] == len(g)
        want = g["factor_value"].rank().corr(g["fwd"].rank()) if len(g) > 1 else np.nan
        have = row["ic"].iloc[0]
        if np.isnan(want) or want is None:
            assert have is None or np.isnan(have)
        else:
            assert have == pytest.approx(want, rel=1e-9)


def test_custom_factor_checks_required_columns(spark, small_dir):
    needs_volume = CustomFactor("needs_volume", "example", ["volume_weighted"], lambda pdf: 0.0)
    panel = ResearchInputs(spark, small_dir).prices
    with pytest.raises(MissingColumnsError):
        needs_volume.apply(panel)
    with pytest.raises(ValueError):
        needs_volume.apply(panel)


def _last_close(pdf):
    closes = pdf["close_price"].dropna()
    return None if closes.empty else float(closes.iloc[-1])


def test_custom_factor_as_a_column_or_a_pandas_function_per_symbol(spark, small_dir):
    by_pandas = CustomFactor("last_close", "example", ["close_price"], _last_close)
    want = ep.last_value_factor(spark, small_dir).toPandas().set_index("symbol")["value"]
    for got in (ep.custom_factor(spark, small_dir), ep.custom_factor(spark, small_dir, by_pandas)):
        assert got.toPandas().set_index("symbol")["value"].sort_index().equals(want.sort_index())


def test_custom_factor_needs_one_way_to_compute():
    with pytest.raises(ValueError, match="either"):
        CustomFactor("nothing", "example", [])


def test_validate_table_routes_by_schema(spark, odd_dir):
    out = {r.table_name: r for r in ep.validate_table(spark, odd_dir).collect()}
    feed_rows = pq.read_table(table_path(odd_dir, "price_feed")).num_rows
    assert out["price_feed"].validation_type == "generic"
    assert out["price_feed"].total == out["price_feed"].valid == feed_rows
    staged = out["factor_staging"]
    assert staged.validation_type == "factor"
    assert staged.valid + staged.invalid == staged.total
    assert staged.invalid == staged.nan_count + staged.inf_count + staged.outlier_count


def test_table_inventory_matches_the_files(spark, odd_dir):
    got = ep.table_inventory(spark, odd_dir).toPandas()
    for name in INPUT_TABLES:
        t = pq.read_table(table_path(odd_dir, name))
        mine = got[got["table_name"] == name]
        assert set(mine["column_name"]) == set(t.column_names)
        assert (mine["row_count"] == t.num_rows).all()


def test_sql_query_returns_rows_one_row_counts_and_nothing(spark, odd_dir):
    sql.register_tables(spark, odd_dir)
    params = {"start_date": dt.date(2025, 1, 1), "end_date": dt.date(2025, 12, 31)}
    rows = sql.query(spark, sql.PRICE_ROWS_PER_SYMBOL_SQL, params)
    assert rows.count() > 0
    assert sql.fetch_one(spark, "SELECT count(*) AS n FROM clean_prices WHERE symbol = :s", {"s": "NONE"}).n == 0
    assert sql.count_rows(spark, "SELECT * FROM clean_prices WHERE date >= :d", {"d": dt.date(2025, 12, 1)}) > 0
    assert sql.execute(spark, "CREATE OR REPLACE TEMPORARY VIEW v AS SELECT 1 AS x") is None


def test_written_rows_are_counted(spark, tmp_path):
    sql.execute(spark, f"CREATE TABLE counted_rows (id BIGINT) USING parquet LOCATION '{tmp_path}/rows'")
    assert sql.affected_rows(spark, "INSERT INTO counted_rows SELECT id FROM range(:n)", {"n": 7}) == 7
    assert sql.count_rows(spark, "SELECT * FROM counted_rows") == 7
    sql.execute(spark, "DROP TABLE counted_rows")
    assert sql.affected_rows(spark, "CREATE OR REPLACE TEMPORARY VIEW none AS SELECT 1 AS x") == 0
