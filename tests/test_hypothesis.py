"""Randomized laws of the price factors on small made-up series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorlake.operators import technical

D0 = dt.date(2024, 1, 1)
prices = st.lists(st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000.0)), min_size=1, max_size=300)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, closes):
    rows = [("AAA", D0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, adj_close double")


def values_at(spark, closes, day):
    df = frame(spark, closes)
    return {n: technical.price_factor(df, n, day).first()["value"] for n in technical.PRICE_FACTORS}


@SETTINGS
@given(closes=prices)
def test_rsi_variants_stay_between_0_and_100(spark, closes):
    day = D0 + dt.timedelta(days=len(closes) - 1)
    got = values_at(spark, closes, day)
    for name in ("rsi_14", "rsi_14_simple", "rsi_14_sma"):
        assert got[name] is None or 0.0 <= got[name] <= 100.0


@SETTINGS
@given(closes=prices, later=st.lists(st.floats(min_value=0.01, max_value=1000.0), min_size=1, max_size=20))
def test_later_rows_never_change_a_date_value(spark, closes, later):
    day = D0 + dt.timedelta(days=len(closes) - 1)
    assert values_at(spark, closes, day) == values_at(spark, closes + later, day)
