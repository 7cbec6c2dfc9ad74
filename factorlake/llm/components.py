"""Connected components of a graph held as a table of links.

Links are rewired until every component is a star around its smallest node.
Each round has two steps: every node passes its smallest neighbour on to its
larger neighbours, then to its smaller ones. The number of rounds grows with
the logarithm of the longest chain. Smallest neighbours are found by partial
aggregation and joined back, so a node with very many links is split over tasks
like any other skewed join key; no group of neighbours is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """For each `a`, the smaller of itself and its smallest `b`."""
    return links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))


def _round(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    up = (both.join(_smallest(both), F.col("a") == F.col("node")).where("b > a")
          .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
    roots = _smallest(up)
    down = up.join(roots, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return down.unionByName(roots.toDF("a", "b")).where("a > b").distinct()


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): for every node with a link to another one, the
    smallest node that can be reached from it, itself included.

    Links have no direction; links to oneself, repeated links and links with a
    null end say nothing. Without links the result is empty.
    """
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), (F.col(left) != F.col(right)).alias("two"))
    links = stored(links.where("two").select("a", "b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        links, state = stored(_round(links), "links"), found
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
