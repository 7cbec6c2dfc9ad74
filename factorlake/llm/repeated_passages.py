"""Removing passages that an earlier document holds already.

A window is a run of `width` words of one document. A word goes if it lies in a
window whose words also stand, in this order, in a document with a smaller id.
Windows are judged on the texts as given, not on what is left of them.

Most windows occur once, and a count-min sketch tells them apart cheaply. Each
task counts its windows in two rows of counters; the merged counters are never
below the true counts, so a window is unique if one of them is. Only "more than
one" matters, so a counter stops at two. The second pass groups the remaining
windows exactly, by 96 bits of hash, and finds the smallest id of each. It does
so within each slice of texts first: only the earliest document of a slice can
be the earliest of all, so a window that very many documents share is shuffled
once for each slice. The sketch grows with the texts up to `most_bits`; beyond
that it lets more unique windows through to the second pass, which changes no
result.

A null or empty text has no words. Rows with a null id lose nothing and take
nothing from others. Rows that share an id are not earlier than each other, and
each is cleaned by its own text. Columns of the given table stay as they are;
the result comes in one further column.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.llm.storage import create_file, open_file, stored
from factorlake.llm.text import free_memory, hash_spans, mix, owners, slices, sums, words
from factorlake.session import fresh_dir

WIDTH = 13

#: Counters in each row of the sketch, as a power of two, at most.
MOST_BITS = 30

#: Counters that one task merges at a time, as a power of two.
PART_BITS = 22

SLICE_BYTES = 16 << 20

#: How much of a slice is hashed at a time.
PIECE_BYTES = 4 << 20

_SALTS = (np.uint64(0), np.uint64(0xD6E8FEB86659FD93))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Sketch(NamedTuple):
    """Where each row of counters stands at two, as files of `PART_BITS` bits
    each; None for a part in which none does."""

    bits: int
    rows: tuple[tuple[str | None, ...], ...]


def _chained(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """One hash for the `width` words from each place on."""
    total = hashes[at]
    for place in range(1, width):
        total = total * _FACTOR + hashes[at + place]
    return mix(total)


def _windows(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The first words of all windows."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    owner = owners(first)
    return np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:])


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each window in a row of the sketch."""
    return (mix(windows + _SALTS[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def window_hashes(texts: pa.Array, width: int) -> np.ndarray:
    """The hashes of all windows of a slice of texts."""
    found = [np.zeros(0, np.uint64)]
    for _, _, data, offsets in slices(texts, PIECE_BYTES):
        starts, ends, first = words(data, offsets)
        hashes = hash_spans(data, starts, ends)
        found.append(_chained(hashes, _windows(hashes, first, width), width))
    return np.concatenate(found)


def _packed(cells: np.ndarray) -> bytes:
    """Ascending numbers as compressed steps."""
    return pa.compress(np.diff(cells, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(packed, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.int64)


def sketch_size(texts: DataFrame, most_bits: int = MOST_BITS) -> int:
    """Counters for a row, as a power of two: two or more for each word of
    average length, within `PART_BITS` and `most_bits`."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    return min(most_bits, max(PART_BITS, (size // 3).bit_length()))


def repeated_windows(texts: DataFrame, width: int = WIDTH, bits: int | None = None) -> Sketch:
    """The merged sketch of all windows of the first column."""
    bits = bits or sketch_size(texts)
    part_bits, folder = min(bits, PART_BITS), fresh_dir(texts.sparkSession, "window-counts")
    parts = 1 << (bits - part_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, _ in slices(batch.column(0), SLICE_BYTES):
                windows = window_hashes(batch.column(0).slice(low, high - low), width)
                for row in range(len(_SALTS)):
                    cells = np.sort(_cells(windows, row, bits))
                    cells = cells[np.concatenate((np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]))]  # twice is enough
                    edges = np.searchsorted(cells, np.arange(parts + 1, dtype=np.uint64) << np.uint64(part_bits))
                    filled = np.flatnonzero(np.diff(edges))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(filled), row)), pa.array(filled), pa.array(np.diff(edges)[filled]),
                        pa.array([_packed(cells[edges[k]:edges[k + 1]] - np.uint32(k << part_bits)) for k in filled], pa.binary())],
                        ["row", "part", "count", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, once, twice = None, np.zeros(1 << part_bits, bool), np.zeros(1 << part_bits, bool)

        def written() -> pa.RecordBatch:
            stream, path = create_file(folder, ".bits")
            stream.write(np.packbits(twice, bitorder="little").tobytes())
            stream.close()
            return pa.RecordBatch.from_pydict({"row": [key[0]], "part": [key[1]], "path": [path]})

        for batch in batches:
            for row, part, size, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (row, part) != key:
                    if key and twice.any():
                        yield written()
                    key = row, part
                    once[:] = twice[:] = False
                cells = _unpacked(packed, size)
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                twice[cells[once[cells]]] = True
                once[cells] = True
        if key and twice.any():
            yield written()

    counted = texts.mapInArrow(count, "row long, part long, count long, cells binary")
    merged = counted.repartition("row", "part").sortWithinPartitions("row", "part").mapInArrow(merge, "row long, part long, path string")
    paths = {(x["row"], x["part"]): x["path"] for x in stored(merged, "window-count-files").collect()}  # a row for each file
    return Sketch(bits, tuple(tuple(paths.get((row, part)) for part in range(parts)) for row in range(len(_SALTS))))


def _loaded(sketch: Sketch) -> list[np.ndarray]:
    """The bits of each row of the sketch."""
    size = 1 << (min(sketch.bits, PART_BITS) - 3)
    rows = []
    for files in sketch.rows:
        row = np.zeros(size * len(files), np.uint8)
        for part, path in enumerate(files):
            if path:
                with open_file(path) as file:
                    row[part * size:(part + 1) * size] = np.frombuffer(file.read(), np.uint8)
        rows.append(row)
    return rows


def joined_runs(owner: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins runs of words that touch or overlap: owners, first words and lengths."""
    order = np.lexsort((at, owner))
    owner, at, length = owner[order].astype(np.int64), at[order].astype(np.int64), length[order]
    ends = np.maximum.accumulate((owner << 40) + at + length) - (owner << 40)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (at[1:] > ends[:-1])
    return owner[new[:-1]], at[new[:-1]], ends[new[1:]] - at[new[:-1]]


def _second_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """32 bits for each window that don't depend on the first hash."""
    covered, hashes = np.zeros(len(starts), bool), np.zeros(len(starts), np.uint64)
    for place in range(width):
        covered[at + place] = True
    hashes[covered] = hash_spans(data ^ np.uint8(0x5A), starts[covered], ends[covered])
    return (_chained(hashes, at, width) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shared_windows(texts: pa.Array, width: int, rows: list[np.ndarray], bits: int) -> tuple[np.ndarray, ...]:
    """The windows of a slice of texts that the rows of a sketch cannot call
    unique: the number of the text, the first word's place in it, and both hashes."""
    none = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    found = [none]
    for low, _, data, offsets in slices(texts, PIECE_BYTES):
        starts, ends, first = words(data, offsets)
        hashes = hash_spans(data, starts, ends)
        at = _windows(hashes, first, width)
        one = _chained(hashes, at, width)
        for number, row in enumerate(rows):
            cells = _cells(one, number, bits)
            left = (row[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
            at, one = at[left], one[left]
        owner = owners(first)[at]
        found.append(((owner + low).astype(np.int32), (at - first[owner]).astype(np.int32), one, _second_hash(data, starts, ends, at, width)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


_FOUND = "id long, version int, run long, settled boolean, one long, two int"


def _candidates(docs: DataFrame, sketch: Sketch, width: int) -> DataFrame:
    """Runs of words of (id, version, text), as first word * 2**32 + length.
    Those that repeat an earlier document of their slice are settled; the others
    are single windows that the sketch cannot call unique, with their hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _loaded(sketch)
        for batch in batches:
            numbers, versions = (batch.column(k).to_numpy() for k in (0, 1))
            for low, high, _, _ in slices(batch.column(2), SLICE_BYTES):
                owner, at, one, two = shared_windows(batch.column(2).slice(low, high - low), width, rows, sketch.bits)
                number = numbers[low:high][owner]
                order = np.lexsort((number, two, one))
                at, one, two, owner, number = at[order].astype(np.int64), one[order], two[order], owner[order], number[order]
                new = np.flatnonzero(np.concatenate((np.ones(min(1, len(at)), bool), (one[1:] != one[:-1]) | (two[1:] != two[:-1]))))
                later = number > np.repeat(number[new], np.diff(np.append(new, len(at))))
                of, begin, length = joined_runs(owner[later], at[later], np.full(later.sum(), width))
                owner = np.concatenate((of, owner[~later]))
                run = np.concatenate((begin << 32 | length, at[~later] << 32 | width))
                settled = np.arange(len(run)) < len(of)
                key = np.concatenate((mix((begin + (of << 32)).astype(np.uint64)), one[~later])).view(np.int64)  # settled ones spread evenly
                found = numbers[low:high][owner], versions[low:high][owner], run, settled, key, np.concatenate((np.zeros(len(of), np.int32), two[~later]))
                for begin in range(0, len(run), 1 << 18):
                    yield pa.RecordBatch.from_arrays([pa.array(x[begin:begin + (1 << 18)]) for x in found], ["id", "version", "run", "settled", "one", "two"])
        free_memory()

    return docs.mapInArrow(find, _FOUND)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _joined(runs: pa.Array) -> pa.Array:
    """Each document's runs without overlap: first word, word after the last, and so on."""
    lengths = pc.list_value_length(runs).to_numpy().astype(np.int64)
    flat = runs.flatten().to_numpy()
    owner, at, length = joined_runs(np.repeat(np.arange(len(lengths)), lengths), flat >> 32, flat & 0xFFFFFFFF)
    ends = np.concatenate(([0], 2 * np.cumsum(np.bincount(owner, minlength=len(lengths)))))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.column_stack((at, at + length)).astype(np.int32).ravel()))


def without_runs(texts: pa.Array, runs: pa.Array) -> pa.StructArray:
    """Each text's number of words, number of words within its runs, and the
    other words, joined by single spaces."""
    lengths = pc.fill_null(pc.list_value_length(runs), 0).to_numpy().astype(np.int64)
    where, flat = np.concatenate(([0], np.cumsum(lengths))), runs.flatten().to_numpy()
    counts, removed, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [pa.array([], pa.string())]
    for low, high, data, offsets in slices(texts):
        starts, ends, first = words(data, offsets)
        edges = flat[where[low]:where[high]] + np.repeat(first[:-1], lengths[low:high])
        inside = np.cumsum(np.bincount(edges[::2], minlength=len(starts) + 1) - np.bincount(edges[1::2], minlength=len(starts) + 1))[:-1] > 0
        counts.append(np.diff(first))
        removed.append(sums(inside, first))
        begin, end, owner = starts[~inside], ends[~inside], owners(first)[~inside]
        spaced = np.append(owner[1:] == owner[:-1], False)[:len(owner)]  # a white-space byte follows such a word
        shown = np.bincount(begin, minlength=len(data) + 2) - np.bincount(end + spaced, minlength=len(data) + 2)
        shown = np.cumsum(shown[:len(data)]) > 0
        room = data.copy()
        room[end[spaced]] = 0x20
        ends = np.concatenate(([0], np.cumsum(shown)))[offsets].astype(np.int32)
        kept.append(pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(room[shown])))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed)), pa.concat_arrays(kept)],
                                      ["n_words", "n_removed", "kept"])


def repeated_runs(docs: DataFrame, width: int = WIDTH, bits: int | None = None) -> DataFrame:
    """(id, version, runs): the runs of words of each document that windows of
    earlier documents cover. `docs` has an id, a version and a text."""
    sketch = repeated_windows(docs.select(docs.columns[2]), width, bits)
    found = _candidates(docs.where(F.col(docs.columns[0]).isNotNull()), sketch, width)
    earliest = F.min(F.when(~F.col("settled"), F.col("id"))).over(Window.partitionBy("one", "two"))  # no more rows than slices, or one document's
    hits = found.select("id", "version", "run", (F.col("settled") | (F.col("id") > earliest)).alias("hit")).where("hit")
    return stored(hits.groupBy("id", "version").agg(F.collect_list("run").alias("runs")).select("id", "version", _joined("runs").alias("runs")), "repeated-runs")


def cleaned(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text", into: str = "cleaned",
            bits: int | None = None) -> DataFrame:
    """`docs` with a struct column: `n_words`, `n_removed` and `kept`, the
    words left, joined by single spaces."""
    version: Column = F.hash(text_column)
    given = docs.select(F.col(id_column).cast("long").alias("id"), version.alias("version"), F.col(text_column).alias("text"))
    runs = repeated_runs(given, width, bits).select(F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("runs").alias("__runs"))

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        return without_runs(texts, found)

    joined = docs.join(runs, (F.col(id_column) == F.col("__id")) & (version == F.col("__version")), "left")
    return joined.withColumn(into, clean(F.col(text_column), F.col("__runs"))).select(*[docs[c] for c in docs.columns], into)
