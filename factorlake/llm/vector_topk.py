"""Exact nearest vectors by inner product, from sorted lists alone.

A block of candidates keeps one list for each component, sorted by value. For a
query the lists are read from the end that adds most to the score, all equally
deep. What is read of a candidate so far, and what its other components can add
at least and at most, bound its score from below and above. A candidate whose
upper bound is below the k-th best lower bound is out; when none can qualify
any more, reading stops, and otherwise the last step reads what is left and so
resolves the final scores. No candidate is looked up before that.

Queries that meet a block are read for together: a step down the lists adds the
same entries of the block for all of them, so it is one matrix product, and the
bounds of all pairs follow from it. Each query carries its k-th best score so
far into the blocks that follow, where outsiders then go after the first steps.

Every query meets every block, as blocks of rows in an equal join: queries are
copied to the candidate blocks, not the other way round. Each task keeps the
best k of a query among its blocks, and a window keeps the best of these.

Vectors that are null or hold a null, NaN or infinite component take no part;
missing components of a shorter vector count as 0. Equal scores are ordered by
the smaller id. A row is never a candidate for a query of the same id. Query
rows that share an id ask once, with the smallest of their vectors; repeated
candidates count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import stored

CANDIDATES = 8192
QUERIES = 256

#: How deep the lists are read before outsiders are looked for.
DEPTHS = (0.125, 0.5)


def _blocks(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Rows of (id, vector) packed by `size`, with as many components as the longest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def packed() -> pa.RecordBatch:
            width = max(len(x) for x in vectors)
            values = np.zeros((len(vectors), width))
            for row, vector in zip(values, vectors, strict=True):
                row[:len(vector)] = vector
            out = pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()], "values": [values.astype(np.int64).tobytes()]})
            ids.clear()
            vectors.clear()
            return out

        for batch in batches:
            for number, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(number)
                vectors.append(vector.values.to_numpy())
                if len(ids) == size:
                    yield packed()
        if ids:
            yield packed()

    return stored(rows.mapInArrow(pack, "ids binary, values binary"), label)


class Lists:
    """What a block's sorted lists tell of its values at each depth, read from
    their tops for positive components of a query and from their bottoms for
    negative ones: a row for each candidate, first the tops, then the bottoms.
    Entries that are not read yet stand at their bound."""

    def __init__(self, values: np.ndarray):
        count, every = len(values), np.arange(values.shape[1])
        order = np.argsort(values, axis=0, kind="stable")
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(count)[:, None], axis=0)
        least, most = values[order[0], every], values[order[-1], every]
        self.values, self.steps = values, []
        for depth in (max(1, int(count * share)) for share in DEPTHS):
            top, bottom = place >= count - depth, place < depth
            self.steps.append((np.hstack((np.where(top, values, least), np.where(bottom, values, most))),
                               np.hstack((np.where(top, values, values[order[count - depth], every]), np.where(bottom, values, values[order[depth - 1], every])))))


def best_of_block(lists: Lists, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The candidates of a block that may be among the k best of each query:
    numbers of the queries, positions of the candidates and scores. Candidates
    of a score below the query's `floor` are left out."""

    def least(scores: np.ndarray) -> np.ndarray:
        """The lowest score that can still be among the k best."""
        best = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else -np.inf
        return np.maximum(floor[asking], best)[:, None]

    signs = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0)))
    asking, possible = np.arange(len(queries)), own[:, None] != ids
    for low, high in lists.steps:
        lower = np.where(possible, signs[asking] @ low.T, -np.inf)
        possible &= signs[asking] @ high.T >= least(lower)
        stays = possible.any(axis=1)
        asking, possible = asking[stays], possible[stays]
    scores = np.where(possible, queries[asking] @ lists.values.T, -np.inf)  # reads the rest of the lists
    row, position = np.nonzero((scores >= least(scores)) & possible)
    return asking[row], position, scores[row, position]


def _first(numbers: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are the k best of their query, in order."""
    order = np.lexsort((ids, -scores, numbers))
    sorted_numbers = numbers[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_numbers, sorted_numbers)
    return order[rank < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates of the highest inner
    product for each query. Components become floor(scale * component); scores
    beyond 2**53 are not exact."""

    def whole(rows: DataFrame) -> DataFrame:
        vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
        fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col(id_column).isNotNull() & fine).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))

    candidates = _blocks(whole(vectors), CANDIDATES, "candidate-blocks")
    asked = _blocks(whole(queries).groupBy("id").agg(F.min("vector")), QUERIES, "query-blocks")
    numbered = stored(candidates.withColumn("block", F.monotonically_increasing_id()), "numbered-blocks")
    places = numbered.select("block").agg(F.collect_list("block").alias("blocks"))  # one number for each block
    pairs = (asked.join(F.broadcast(places)).select(F.explode("blocks").alias("block"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
             .repartition("block").join(numbered, "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = lists = ids = None
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != last:
                    last, ids = row["block"], np.frombuffer(row["ids"], np.int64)
                    lists = Lists(np.frombuffer(row["values"], np.int64).reshape(len(ids), -1).astype(np.float64))
                numbers = np.frombuffer(row["query_ids"], np.int64)
                asked = np.frombuffer(row["query_values"], np.int64).reshape(len(numbers), -1).astype(np.float64)
                width = lists.values.shape[1]
                asked = np.pad(asked, ((0, 0), (0, max(0, width - asked.shape[1]))))[:, :width]
                floor = floors.setdefault(row["query_ids"][:8], np.full(len(numbers), -np.inf))
                which, found, scores = best_of_block(lists, ids, asked, numbers, floor, k)
                best = _first(which, ids[found], scores, k)
                which, found, scores = which[best], found[best], scores[best]
                full = np.flatnonzero(np.bincount(which, minlength=len(numbers)) == k)
                np.maximum.at(floor, full, scores[np.searchsorted(which, full, side="right") - 1])
                yield pa.RecordBatch.from_arrays([pa.array(numbers[which]), pa.array(ids[found]), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])

    found = pairs.select("block", "ids", "values", "query_ids", "query_values").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
