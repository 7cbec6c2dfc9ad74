"""Clusters around centroids, with heaps that say which vectors may have moved.

In each round every vector belongs to its nearest centroid, and every centroid
then becomes the mean of its vectors. When a vector is compared with all
centroids, its gap is noted: how much further the second nearest is than the
nearest. Centroids that drift can close the gap by the drift of its own and the
most that any other one drifts. Each cluster adds this up, so one number ages
all of its gaps, and keeps them in a heap. Only vectors whose gap is used up are
popped from the top and compared again; the others are not looked at.

Vectors are written once, in blocks. A block's heaps are written anew in each
round and go from task to task by path, so a lost executor costs one round of
its blocks. The driver sees one sum for each centroid's component.

Components become floor(scale * component), and all distances and means are
exact integers; components beyond 2**27 after scaling don't fit. Vectors take part if they have exactly `width`
components, none of them null, NaN or infinite. Equal distances go to the
centroid with the smaller number; a centroid without vectors stays. Repeated rows are vectors
of their own, but the first centroids are distinct rows only as far as the ids are.
With fewer vectors than clusters, each vector starts one; an empty table gives none.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.storage import create_file, open_file, stored
from factorlake.session import fresh_dir

BLOCK = 65_536

_STATE = "vectors string, state string, changes array<bigint>"

#: Covers what rounding can take from a gap, as a share of the distances.
_MARGIN = 1e-9


def _written(folder: str, *arrays: np.ndarray) -> str:
    stream, path = create_file(folder, ".npy")
    for values in arrays:
        np.save(stream, values)
    stream.close()
    return path


def _read(path: str, count: int) -> list[np.ndarray]:
    with open_file(path) as file:
        return [np.load(file) for _ in range(count)]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row for each vector."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for number, centroid in enumerate(centroids):
        away = vectors - centroid
        out[:, number] = np.einsum("ij,ij->i", away, away)
    return out


class Heaps:
    """The vectors of a block by cluster, the smallest gap of each on top."""

    def __init__(self, clusters: int, gaps: np.ndarray | None = None, members: np.ndarray | None = None, sizes: np.ndarray | None = None):
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        if gaps is not None:  # in the order of each heap
            held = list(zip(gaps.tolist(), members.tolist(), strict=True))
            ends = np.cumsum(sizes).tolist()
            self.heaps = [held[low:high] for low, high in zip([0, *ends], ends, strict=False)]

    def expired(self, aged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pops all vectors whose gap is used up: they and their clusters."""
        popped, of = [], []
        for cluster, (heap, limit) in enumerate(zip(self.heaps, aged.tolist(), strict=True)):
            while heap and heap[0][0] <= limit:
                popped.append(heapq.heappop(heap)[1])
                of.append(cluster)
        return np.array(popped, np.int64), np.array(of, np.int64)

    def add(self, clusters: np.ndarray, gaps: np.ndarray, members: np.ndarray) -> None:
        for cluster, entry in zip(clusters.tolist(), zip(gaps.tolist(), members.tolist(), strict=True), strict=True):
            heapq.heappush(self.heaps[cluster], entry)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = [entry for heap in self.heaps for entry in heap]
        return (np.array([gap for gap, _ in held], np.float64), np.array([member for _, member in held], np.int64),
                np.array([len(heap) for heap in self.heaps], np.int64))


def reassign(vectors: np.ndarray, heaps: Heaps, centroids: np.ndarray, aged: np.ndarray, new: bool) -> np.ndarray:
    """Moves vectors to their nearest centroids. Returns, for each cluster, by
    how much the sums of its vectors' components and their number change."""
    changes = np.zeros((len(centroids), vectors.shape[1] + 1), np.int64)
    members, before = (np.arange(len(vectors)), None) if new else heaps.expired(aged)
    for low in range(0, len(members), 4096):
        part = members[low:low + 4096]
        found = distances(vectors[part], centroids)
        nearest = found.argmin(axis=1)  # the first of equals
        least = np.sqrt(found[np.arange(len(part)), nearest])
        found[np.arange(len(part)), nearest] = np.iinfo(np.int64).max
        second = np.sqrt(found.min(axis=1))
        heaps.add(nearest, second - least - _MARGIN * (second + least) + aged[nearest], part)
        rows = np.column_stack((vectors[part], np.ones(len(part), np.int64)))
        for cluster in range(len(centroids)):
            changes[cluster] += rows[nearest == cluster].sum(axis=0)
            if before is not None:
                changes[cluster] -= rows[before[low:low + 4096] == cluster].sum(axis=0)
    return changes


def _blocks(vectors: DataFrame, width: int, folder: str) -> DataFrame:
    """Writes rows of (id, vector) as blocks; a row with the path of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                if held + part.num_rows > BLOCK:
                    yield _row(_written(folder, np.concatenate(ids), np.concatenate(rows)))
                    ids, rows, held = [], [], 0
                ids.append(part.column(0).to_numpy())
                rows.append(part.column(1).flatten().to_numpy().reshape(-1, width))
                held += part.num_rows
        if held:
            yield _row(_written(folder, np.concatenate(ids), np.concatenate(rows)))

    return stored(vectors.mapInArrow(write, _STATE), "vector-blocks")


def _row(vectors: str, state: str = "", changes: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([vectors]), pa.array([state]), pa.array([[] if changes is None else changes.ravel()], pa.list_(pa.int64()))],
                                      ["vectors", "state", "changes"])


def _round(blocks: DataFrame, centroids: np.ndarray, aged: np.ndarray, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Reassigns the vectors of all blocks; the summed changes by cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, state in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                vectors = _read(path, 2)[1]
                heaps = Heaps(len(centroids), *(_read(state, 3) if state else ()))
                changes = reassign(vectors, heaps, centroids, aged, not state)
                yield _row(path, _written(folder, *heaps.arrays()), changes)

    after = stored(blocks.mapInArrow(run, _STATE), "cluster-round")
    sums = after.select(F.posexplode("changes")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()  # one for each centroid's component
    total = np.zeros(len(centroids) * (centroids.shape[1] + 1), np.int64)
    for row in sums:
        total[row["pos"]] = row["sum"]
    return after, total.reshape(len(centroids), -1)


def drifts(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The most by which the gaps in each cluster can have closed."""
    moved = np.sqrt(((new - old).astype(np.float64) ** 2).sum(axis=1)) * (1 + _MARGIN)
    others = np.array([np.delete(moved, k).max(initial=0) for k in range(len(moved))])
    return moved + others


def clustered(vectors: DataFrame, clusters: int, rounds: int, width: int, seed: int = 0, scale: int = 1024,
              id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256).
    The first centroids are the vectors of the smallest SHA-256 of `seed:id`."""
    vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    fine = (F.size(vector_column) == width) & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & fine).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([row["vector"] for row in rows.orderBy(order, "vector").limit(clusters).collect()], np.int64).reshape(-1, width)

    folder = fresh_dir(vectors.sparkSession, "clusters")
    blocks = _blocks(rows, width, folder)
    aged, totals = np.zeros(len(centroids)), np.zeros((len(centroids), width + 1), np.int64)
    for turn in range(rounds + 1 if len(centroids) else 0):
        blocks, changes = _round(blocks, centroids, aged, folder)
        totals += changes
        if turn < rounds:
            held = totals[:, -1:] > 0
            moved = np.where(held, totals[:, :-1] // np.maximum(totals[:, -1:], 1), centroids)
            aged = aged + drifts(centroids, moved)
            centroids = moved

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, state in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, held = _read(path, 2)
                _, members, sizes = _read(state, 3)
                cluster = np.empty(len(ids), np.int32)
                cluster[members] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                away = held - centroids[cluster]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster), pa.array(np.einsum("ij,ij->i", away, away))], ["vec_id", "cluster", "distance"])

    found = stored(blocks.mapInArrow(finish, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {row["cluster"]: row["sum"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = [(k, inertia.get(k, 0), sum(inertia.values()), c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
             for k, c in enumerate(centroids)]
    each = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
