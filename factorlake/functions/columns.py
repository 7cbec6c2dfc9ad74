"""Schema-driven column normalization for reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that carry free-form payloads (run metadata, raw rows, error details).
PAYLOAD_COLUMNS = ("raw_data", "metadata", "error_details")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and read decimals as doubles, in one select."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(field.name.lower()))
    return df.select(*cols)


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Column names upper-cased, for targets that store them that way."""
    return df.select(*[F.col(f"`{c}`").alias(c.upper()) for c in df.columns])


def json_payload_columns(df: DataFrame, columns=PAYLOAD_COLUMNS) -> DataFrame:
    """Payload columns as JSON text: structs, maps and arrays go through
    ``to_json``, other non-string values are quoted as JSON scalars, and
    strings pass through unchanged."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name.lower() in columns and not isinstance(field.dataType, T.StringType):
            if isinstance(field.dataType, (T.StructType, T.MapType, T.ArrayType)):
                c = F.to_json(c)
            else:
                c = F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2)
        out.append(c.alias(field.name))
    return df.select(*out)
