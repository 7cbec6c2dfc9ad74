"""Vectorised views of a batch of texts: bytes, words, lines and their hashes.

An Arrow string column is one run of UTF-8 bytes with offsets. The functions
here find words and lines in that run with whole-array numpy operations, so
Python never loops over words. A word is a run of bytes other than space and
\\t \\n \\v \\f \\r; those bytes never occur inside a multi-byte character.

A null text counts as an empty one. Batches are walked in slices of a few
megabytes (`slices`), which bounds memory whatever the batch holds; a single
text is never cut.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def free_memory() -> None:
    """Gives freed memory back to the system: a Python worker lives on after
    its task and would keep the most it ever used."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last + 1, bytes, offsets) of runs of texts of about `size` bytes."""
    data, offsets = utf8(texts)
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    free_memory()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte unchanged."""
    return _LOWER[data]


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut at the offsets too."""
    size = len(inside)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty(size, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after = np.empty(size, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word
    (one more than texts)."""
    starts, ends = _spans(~_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the non-empty lines, split at \\n alone, and the
    index of each text's first line."""
    starts, ends = _spans(data != 0x0A, offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[first[1:]] - total[first[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all 64 bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def padded(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one little-endian number."""
    room = np.zeros(len(data) + 8, np.uint8)
    room[:len(data)] = data
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=room.data, strides=(1,))


_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: eight bytes at a time, over the
    spans that still have bytes left."""
    view = padded(data)
    lengths = ends - starts
    out = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = mix(out ^ (view[starts] & _KEEP[np.minimum(lengths, 8)]))
    live = np.flatnonzero(lengths > 8)
    at = 8
    while len(live):
        left = lengths[live] - at
        out[live] = mix((out[live] + np.uint64(0x9E3779B97F4A7C15)) ^ (view[starts[live] + at] & _KEEP[np.minimum(left, 8)]))
        live = live[left > 8]
        at += 8
    return out
