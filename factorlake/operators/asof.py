"""Backward as-of join: attach to each left row the latest right row whose
time is at or before the left row's time, within the same key.

Spark has no as-of join in the DataFrame API, and a range join (every price
against every earlier filing, then a window) fans out quadratically.  Here
both sides are unioned into one stream per key, sorted by time with right
rows first at equal times, and the latest right payload is carried forward
with ``last(..., ignorenulls=True)``.  That is one shuffle by key and one sort,
linear in the input.  The payload is carried as one struct per right row, so
a newer right row with NULL fields never inherits values from an older one.

Several right sides can be attached in the same pass: each carries its own
payload column, so their relative order does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class AsOfSide:
    """One right side of an as-of join.

    ``time`` is the column (or expression) compared with the left time,
    ``tie_break`` orders rows with equal time (ascending; the last wins), and
    ``payload`` lists the columns carried to the left rows under ``name``.
    """

    df: DataFrame
    time: str | Column
    payload: list[str]
    name: str
    tie_break: list[str] = field(default_factory=list)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asof_attach(left: DataFrame, by: list[str], left_time: str | Column,
                sides: list[AsOfSide]) -> DataFrame:
    """Return ``left`` with one struct column per side (NULL when no right row
    precedes).  Right times equal to the left time match (inclusive)."""
    n_ties = max([len(s.tie_break) for s in sides] + [0])
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    payload_types = {}
    parts = []
    # Left rows: side 1, so right rows (side 0) with the same time come first.
    cols = [*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
            _col(left_time).cast("timestamp_ntz").alias("_t"), F.lit(1).alias("_side")]
    cols += [F.lit(None).alias(f"_o{i}") for i in range(n_ties)]
    for s in sides:
        payload_types[s.name] = s.df.select(F.struct(*s.payload)).schema[0].dataType
    parts_left = left.select(*cols, *[F.lit(None).cast(payload_types[s.name]).alias(f"_p_{s.name}")
                                      for s in sides], left_struct.alias("_left"))
    parts.append(parts_left)
    for s in sides:
        tie = [F.col(c) for c in s.tie_break] + [F.lit(None)] * (n_ties - len(s.tie_break))
        rcols = [*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
                 _col(s.time).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_side")]
        rcols += [t.alias(f"_o{i}") for i, t in enumerate(tie)]
        rcols += [(F.struct(*s.payload) if o.name == s.name else F.lit(None).cast(payload_types[o.name]))
                  .alias(f"_p_{o.name}") for o in sides]
        rcols.append(F.lit(None).cast(left_struct_type(left)).alias("_left"))
        parts.append(s.df.select(*rcols))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p, allowMissingColumns=False)
    w = (Window.partitionBy(*[f"_by{i}" for i in range(len(by))])
         .orderBy("_t", "_side", *[F.col(f"_o{i}").asc_nulls_first() for i in range(n_ties)])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stream.select(
        "_side", "_left",
        *[F.last(f"_p_{s.name}", ignorenulls=True).over(w).alias(s.name) for s in sides])
    return carried.where(F.col("_side") == 1).select("_left.*", *[s.name for s in sides])


def left_struct_type(df: DataFrame):
    return df.select(F.struct(*df.columns)).schema[0].dataType
