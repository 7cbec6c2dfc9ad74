"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of a text's word shingles have it
set in their XXH64 hash; texts that share most shingles differ in few bits.

Comparison is exact. Distinct fingerprints are laid out in tiles, and two tiles
are compared pair by pair with an exclusive-or and a bit count. Tile pairs that
cannot hold a link are skipped: those whose population counts differ by more
than the radius, since each differing bit changes the count by one, and those
that share no part. Of `radius` + 1 equal parts of two linked fingerprints one
at least is the same, so fingerprints are dealt out once by each part, and only
tiles of the same part value meet. Work thus stays far below all pairs, every
task holds a few tiles at a time, and no link is lost.

A null or empty text has fingerprint 0 and is linked like any other; copies
have the same fingerprint and are always linked. Repeated or null document ids
are kept, each row with the class of its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.components import components
from factorlake.llm.storage import stored
from factorlake.llm.text import lower_ascii, owners, padded, slices, words

TILE = 256

_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each span of bytes, all spans at once."""
    view, at, left = padded(data), starts.copy(), ends - starts
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        out = np.full(len(starts), seed + _P5)
        long = np.flatnonzero(left >= 32)
        if len(long):
            lanes = [np.full(len(long), x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            live = np.arange(len(long))
            while len(live):
                spans = long[live]
                for lane, values in enumerate(lanes):
                    values[live] = _turn(values[live] + view[at[spans] + 8 * lane] * _P2, 31) * _P1
                at[spans] += 32
                left[spans] -= 32
                live = live[left[spans] >= 32]
            mixed = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
            for values in lanes:
                mixed = (mixed ^ (_turn(values * _P2, 31) * _P1)) * _P1 + _P4
            out[long] = mixed
        out += (ends - starts).astype(np.uint64)
        for _ in range(3):
            some = np.flatnonzero(left >= 8)
            if len(some):
                out[some] = _turn(out[some] ^ (_turn(view[at[some]] * _P2, 31) * _P1), 27) * _P1 + _P4
                at[some] += 8
                left[some] -= 8
        some = np.flatnonzero(left >= 4)
        if len(some):
            out[some] = _turn(out[some] ^ ((view[at[some]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
            at[some] += 4
            left[some] -= 4
        for _ in range(3):
            some = np.flatnonzero(left > 0)
            if len(some):
                out[some] = _turn(out[some] ^ ((view[at[some]] & np.uint64(0xFF)) * _P5), 11) * _P1
                at[some] += 1
                left[some] -= 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words alone, each with one space behind it, and their new spans."""
    lengths = ends - starts
    kept = np.zeros(len(data) + 1, bool)
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + 1, -1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
    begins = np.cumsum(lengths + 1) - lengths - 1
    out = np.append(data, np.uint8(32))
    out[ends] = 32
    return out[kept], begins, begins + lengths


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """The fingerprint of each text, as an unsigned number."""
    out = np.zeros(len(texts), np.uint64)
    for low, high, data, offsets in slices(texts, 2 << 20):
        # A space behind each text keeps its last word apart from the next one.
        data = np.insert(lower_ascii(data), offsets[1:], np.uint8(32))
        offsets = offsets + np.arange(len(offsets))
        starts, ends, first = words(data, offsets)
        data, starts, ends = _spaced(data, starts, ends)
        count = np.diff(first)
        last = np.minimum(np.arange(len(starts)) + shingle, first[1:][owners(first)]) - 1
        whole = (np.arange(len(starts)) + shingle <= first[1:][owners(first)])
        whole[first[:-1][count > 0]] = True  # a text of fewer words is one shingle
        chosen = np.flatnonzero(whole)
        hashes = xxh64(data, starts[chosen], ends[last[chosen]])
        some = np.flatnonzero(count)
        if not len(some):
            continue
        begin = np.searchsorted(chosen, first[:-1][some])
        total = np.diff(np.append(begin, len(chosen))).astype(np.uint64)
        found = np.zeros(len(some), np.uint64)
        for bit in range(32):  # two counters of 32 bits in each sum
            both = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x100000001), begin)
            found |= ((both & np.uint64(0xFFFFFFFF)) * np.uint64(2) > total).astype(np.uint64) << np.uint64(bit)
            found |= ((both >> np.uint64(32)) * np.uint64(2) > total).astype(np.uint64) << np.uint64(bit + 32)
        out[low + some] = found
    return out


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint's 64 bits as a signed number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    return of(text)


def spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values, at most one for each value."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            break
        for side in (a, b):
            np.minimum.at(root, root[side], least)
            np.minimum.at(root, side, least)
        while (root != root[root]).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def tile_links(part: np.ndarray, bits: np.ndarray, values: np.ndarray, new: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the fingerprints from position `new` on with each other and
    with those before. All are sorted by part, then by population count."""
    left, right = [], []
    for low in range(new, len(values), TILE):
        high = min(low + TILE, len(values))
        other = high
        while other > 0:
            begin = max(0, other - TILE)
            if other <= low and (part[other - 1] != part[low] or bits[low] - bits[other - 1] > radius):
                break  # and so it is for all tiles before
            near = np.bitwise_count(values[low:high, None] ^ values[None, begin:other]) <= radius
            a, b = np.nonzero(near)
            apart = a + low > b + begin
            if apart.any():
                ends = spanning(values[low:high][a[apart]], values[begin:other][b[apart]])
                left.append(ends[0])
                right.append(ends[1])
            other = begin
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints within `radius` bits of each
    other, directly or through others. `prints` has one column of distinct ones."""
    width = -(-64 // (radius + 1))
    name = prints.columns[0]
    parts = F.array(*[F.struct(F.lit(k).alias("place"), F.shiftrightunsigned(name, k * width).bitwiseAND((1 << width) - 1).alias("part"))
                      for k in range(radius + 1)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = values = np.zeros(0, np.uint64)
        bits = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = len(values)
            part = np.concatenate((part, batch.column(0).to_numpy().view(np.uint64)))
            values = np.concatenate((values, batch.column(2).to_numpy().view(np.uint64)))
            bits = np.concatenate((bits, batch.column(1).to_numpy().astype(np.int64)))
            left, right = tile_links(part, bits, values, new, radius)
            yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], ["a", "b"])
            held = (part == part[-1]) & (bits >= bits[-1] - radius)  # what later rows can still be near to
            part, bits, values = part[held], bits[held], values[held]

    dealt = (prints.select(F.explode(parts).alias("at"), F.col(name).alias("value"))
             .select((F.col("at.part") * (radius + 1) + F.col("at.place")).alias("part"), F.bit_count("value").cast("long").alias("bits"), "value"))
    return (dealt.repartition("part").sortWithinPartitions("part", "bits", "value")
            .mapInArrow(compare, "a long, b long"))


def _classes(prints: DataFrame, radius: int, order: Column) -> DataFrame:
    """(value, first): for each fingerprint the least `order` among all rows
    of `prints` that links lead to."""
    copies = prints.groupBy("value").agg(F.min(order).alias("least"))
    groups = components(fingerprint_links(copies.select("value"), radius))
    classes = (copies.join(groups, F.col("value") == F.col("node"), "left")
               .select("value", "least", F.coalesce("component", "value").alias("component")))
    classes = stored(classes, "fingerprint-classes")
    least = classes.groupBy("component").agg(F.min("least").alias("first"))
    return classes.join(least, "component").select("value", "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document; the component is
    the smallest id among all documents that links lead to."""
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint_column(F.col(text_column), shingle).alias("value")), "fingerprints")
    named = _classes(prints, radius, F.col("doc_id"))
    return prints.join(named, "value").select("doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group the one with the
    smallest id stays, with all its columns. Of rows that share this id one
    stays; a row without an id stays only if its whole group has none."""
    # Ids may repeat or be null, so rows get numbers, which storing them fixes.
    rows = stored(docs.withColumns({"__row": F.monotonically_increasing_id(), "__print": fingerprint_column(F.col(text_column), shingle)}), "numbered-documents")
    prints = rows.select(F.col("__print").alias("value"), F.col(id_column).alias("id"), "__row")
    first = _classes(prints, radius, F.struct(F.col("id").isNull(), "id", "__row"))
    dropped = stored(prints.join(first, "value").where("__row != first.__row").select("__row"), "dropped")
    return rows.join(dropped, "__row", "left_anti").drop("__row", "__print")
