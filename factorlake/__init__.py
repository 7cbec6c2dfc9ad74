"""factorlake: point-in-time equity factor research on Apache Spark.

The package turns raw market inputs (a daily price feed, company filings and a
type-2 company dimension) into clean price and filing tables, trailing-twelve-
month fundamentals, daily valuation multiples, and cross-sectional factor
values (12-1 momentum, Wilder RSI, book-to-market and friends).  It
standardizes factors across the market and within sectors, profiles and
validates inputs and outputs, and loads results idempotently into Parquet
tables.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark
SQL built-ins, so Catalyst prunes columns, pushes filters into the Parquet
scan and chooses join strategies at runtime (AQE).

Sub-packages:

* ``sources``    - reading and cleaning the input tables, SQL access.
* ``functions``  - reusable Column expressions (guarded math, labels, dates).
* ``operators``  - factors, as-of joins, valuation, cross-sectional and
                   quality operators.
* ``plans``      - end-to-end jobs that write tables (daily run, backfill,
                   metrics load, publishing, reports).
* ``streaming``  - Structured Streaming ingestion of prices and factor loads.
"""

__version__ = "0.1.0"
