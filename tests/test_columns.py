"""Column normalization on read and JSON payloads on load."""

from __future__ import annotations

import decimal
import json

from factorlake.functions.columns import json_payload_columns, normalize_columns, upper_case_columns


def test_decimals_become_doubles_and_names_lower_case(spark):
    df = spark.createDataFrame([(decimal.Decimal("12.34"), "x")], "PRICE decimal(10,2), Symbol string")
    out = normalize_columns(df)
    assert out.columns == ["price", "symbol"]
    assert dict(out.dtypes)["price"] == "double"
    assert out.first().price == 12.34
    assert upper_case_columns(out).columns == ["PRICE", "SYMBOL"]


def test_payload_columns_are_serialized_as_json(spark):
    # Made-up run metadata and error details.
    df = spark.createDataFrame(
        [({"rows": 3}, 7, "already text", "x")],
        "metadata map<string,int>, error_details int, raw_data string, other string")
    row = json_payload_columns(df).first()
    assert json.loads(row.metadata) == {"rows": 3}
    assert json.loads(row.error_details) == 7
    assert row.raw_data == "already text" and row.other == "x"
