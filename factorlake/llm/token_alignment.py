"""How the tokens of two tokenizers correspond, by sparse matrix products.

Both tokenizers encode a space and the text, one as byte-level BPE, the other
as sentencepiece BPE, which adds the space itself. A token stands for a run of
bytes, so each tokenizer has a matrix of tokens by bytes, A and B. A·Bᵀ holds a
number for each two tokens that overlap: the bytes that they share. The byte
offsets at which tokens of both end cut a text into groups, and the product of
the matrices of tokens by groups links all tokens that share one.

The matrices are kept by compressed rows, and products are formed row by row:
the rows of the second matrix that a row of the first one names are added up.

Texts are encoded once and their ids stored. A second pass counts in how many
documents each pair of ids is linked; the counts are written as sorted files,
which the last pass maps into memory. Their size is bounded by the vocabularies.

A null or empty text has no tokens, nor has one that a tokenizer doesn't give
back byte by byte (sentencepiece may normalise it). Rows are documents of their
own, whatever their id; columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.pieces import PieceEncoder
from factorlake.llm.storage import create_file, map_file, stored
from factorlake.llm.text import free_memory, owners, slices, sums, utf8
from factorlake.llm.token_files import piece_ids
from factorlake.session import fresh_dir

#: Bytes of stored ids, and products of two entries, that are worked on at a time.
ID_BYTES = 1 << 20
PRODUCTS = 1 << 22

#: Links that a task gathers before it adds them up and passes them on.
HELD = 1 << 22


class Rows(NamedTuple):
    """A sparse matrix by compressed rows."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(columns: np.ndarray, starts: np.ndarray, width: int) -> Rows:
    return Rows(starts, columns, np.ones(len(columns), np.int32), width)


def transposed(matrix: Rows) -> Rows:
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(matrix.columns, minlength=matrix.width))))
    return Rows(starts, owners(matrix.starts)[order], matrix.values[order], len(matrix.starts) - 1)


def product(left: Rows, right: Rows, most: int = PRODUCTS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of left times right, in order, for some rows of
    `left` at a time: those that need about `most` single products."""
    sizes = np.diff(right.starts)[left.columns]
    work = np.concatenate(([0], np.cumsum(sizes)))[left.starts]
    low, count = 0, len(left.starts) - 1
    while low < count:
        high = min(max(int(np.searchsorted(work, work[low] + most, side="right")) - 1, low + 1), count)
        begin, end = left.starts[low], left.starts[high]
        size, named = sizes[begin:end], left.columns[begin:end]
        at = np.arange(size.sum()) + np.repeat(right.starts[named] - (np.cumsum(size) - size), size)
        key = np.repeat(owners(left.starts[low:high + 1] - begin), size) * right.width + right.columns[at]
        values = np.repeat(left.values[begin:end], size) * right.values[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        if len(new):
            yield key[new] // right.width + low, key[new] % right.width, np.add.reduceat(values[order], new)
        low = high


class Entries:
    """A byte string for each id."""

    def __init__(self, entries: list[bytes]):
        self.widths = np.array([len(x) for x in entries], np.int64)
        self.starts, self.data = np.cumsum(self.widths) - self.widths, np.frombuffer(b"".join(entries), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        widths = self.widths[ids]
        return self.data[np.arange(widths.sum()) + np.repeat(self.starts[ids] - (np.cumsum(widths) - widths), widths)]

    def spell(self, ids: np.ndarray, first: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each text's ids give back its bytes."""
        same = sums(self.widths[ids], first) == np.diff(offsets)
        differ = self.joined(ids[np.repeat(same, np.diff(first))]) != data[np.repeat(same, np.diff(offsets))]
        same[same] = sums(differ, np.concatenate(([0], np.cumsum(np.diff(offsets)[same])))) == 0
        return same


def byte_level_entries(tokenizer_file: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary. It writes a byte as
    the character of that number where it is visible, and the others as the
    characters from 256 on, in order."""
    from tokenizers import Tokenizer

    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=False)
    entries = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        entries[number] = bytes(byte_of.get(c, 0x3F) for c in token)
    return entries


def sentencepiece_entries(pieces) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model."""
    return [bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
            for k in range(pieces.get_piece_size())]


def _load(piece_file: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=piece_file)


def _ids(values: np.ndarray, first: np.ndarray, kind: np.dtype) -> pa.Array:
    """Each text's ids as one binary value."""
    ends = (first * kind.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values.astype(kind))])


def _kept(ids: np.ndarray, first: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids without those of texts that are not `same`."""
    counts = np.diff(first)
    return ids[np.repeat(same, counts)], np.concatenate(([0], np.cumsum(counts * same)))


def encoded(docs: DataFrame, tokenizer_file: str, piece_file: str, kind: np.dtype) -> DataFrame:
    """(id, a, b): the ids of both tokenizers for rows of (id, text), stored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = PieceEncoder(piece_ids(tokenizer_file, plain=True)), _load(piece_file)
        bytes_a, bytes_b = Entries(byte_level_entries(tokenizer_file)), Entries(sentencepiece_entries(pieces))
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                filled = np.diff(offsets) > 0
                data, offsets = np.insert(data, offsets[:-1][filled], 0x20), offsets + np.concatenate(([0], np.cumsum(filled)))
                a, first_a = encoder(data, offsets)
                found = pieces.encode([x or "" for x in batch.column(1).slice(low, high - low).to_pylist()], num_threads=1)
                first_b = np.concatenate(([0], np.cumsum([len(x) for x in found])))
                b = np.fromiter((i for x in found for i in x), np.int64, first_b[-1])
                same = bytes_a.spell(a, first_a, data, offsets) & bytes_b.spell(b, first_b, data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *(_ids(*_kept(*x, same), kind) for x in ((a, first_a), (b, first_b)))],
                                                 ["id", "a", "b"])
        free_memory()

    return stored(docs.mapInArrow(encode, "id long, a binary, b binary"), "token-ids")


class Aligned:
    """The tokens of both tokenizers for a run of texts."""

    def __init__(self, a: pa.Array, b: pa.Array, widths: tuple[np.ndarray, np.ndarray], kind: np.dtype):
        self.ids, self.first, self.ends = [], [], []
        for column, width in zip((a, b), widths, strict=True):
            data, offsets = utf8(column)
            self.ids.append(np.frombuffer(data, kind).astype(np.int64))
            self.first.append(offsets // kind.itemsize)
            self.ends.append(np.cumsum(width[self.ids[-1]]))

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the tokens that overlap, in order."""
        size = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        a, b = (incidence(np.arange(size), np.concatenate(([0], ends)), size) for ends in self.ends)
        for left, right, _ in product(a, transposed(b)):
            yield left, right

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group of each token of both, and the first group of each text."""
        shared = np.intersect1d(*self.ends, assume_unique=True)
        of_a, of_b = (np.searchsorted(shared, ends) for ends in self.ends)
        return of_a, of_b, np.append(of_a, len(shared))[self.first[0]]

    def grouped(self, of_a: np.ndarray, of_b: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """For each two tokens that share a group, the number of the first one."""
        a, b = (incidence(of, np.arange(len(of) + 1), count) for of in (of_a, of_b))
        for left, _, _ in product(a, transposed(b)):
            yield left


def _runs(batches: Iterator[pa.RecordBatch], widths: tuple[np.ndarray, np.ndarray], kind: np.dtype) -> Iterator[tuple[pa.Array, Aligned]]:
    """Texts of (id, a, b) by about a megabyte of ids: their ids and tokens."""
    for batch in batches:
        for low, high, _, _ in slices(batch.column(1), ID_BYTES):
            numbers, a, b = (column.slice(low, high - low) for column in batch.columns)
            yield numbers, Aligned(a, b, widths, kind)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(which, np.concatenate(counts)).astype(np.int64))], ["pair", "documents"])


class PairFiles(NamedTuple):
    """Sorted files of id pairs, by their first pair."""

    firsts: np.ndarray
    paths: list[str]


def count_pairs(tokens: DataFrame, widths: tuple[np.ndarray, np.ndarray], kind: np.dtype) -> PairFiles:
    """In how many documents each two ids are linked, and whether that is the
    most for the first one."""
    folder, size = fresh_dir(tokens.sparkSession, "linked-ids"), len(widths[1])
    every = len(widths[0]) * size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, run in _runs(batches, widths, kind):
            text = owners(run.first[0])
            found = [text[left] * every + run.ids[0][left] * size + run.ids[1][right] for left, right in run.links()]
            if found:
                distinct, times = np.unique(np.unique(np.concatenate(found)) % every, return_counts=True)
                keys.append(distinct)
                counts.append(times)
            if sum(map(len, keys)) > HELD:
                yield _added(keys, counts)
                keys, counts = [], []
        if keys:
            yield _added(keys, counts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
        if found:
            pairs, marks = (np.concatenate(x) for x in zip(*found, strict=True))
            stream, path = create_file(folder, ".pairs")
            stream.write(pairs.tobytes())
            stream.write(marks.tobytes())
            stream.close()
            yield pa.RecordBatch.from_pydict({"first": [int(pairs[0])], "path": [path]})

    counted = tokens.mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / size)))  # no more rows than the other vocabulary has
    marked = counted.select("pair", (2 * F.col("documents") + (F.col("documents") == most).cast("long")).alias("mark"))
    files = marked.repartitionByRange("pair").sortWithinPartitions("pair").mapInArrow(write, "first long, path string")
    rows = stored(files, "linked-id-files").orderBy("first").collect()  # a row for each file
    return PairFiles(np.array([row["first"] for row in rows], np.int64), [row["path"] for row in rows])


class PairCounts:
    """Looks pairs up in the files."""

    def __init__(self, files: PairFiles):
        self.firsts, self.held = files.firsts, [map_file(path).view(np.int64) for path in files.paths]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold each pair, and whether these are the most."""
        distinct, which = np.unique(pairs, return_inverse=True)
        edges = np.append(np.searchsorted(distinct, self.firsts), len(distinct))
        marks = np.zeros(len(distinct), np.int64)
        for held, low, high in zip(self.held, edges[:-1], edges[1:], strict=True):
            if high > low:
                half = len(held) // 2
                marks[low:high] = held[half:][np.searchsorted(held[:half], distinct[low:high])]
        marks = marks[which]
        return marks >> 1, marks & 1


def _spelled(run: Aligned, of_a: np.ndarray, of_b: np.ndarray, decimals: Entries) -> pa.Array:
    """The groups of each text: ids of the first tokenizer, a bar, ids of the
    second; commas between ids and semicolons between groups."""
    side = np.repeat(np.array([0, 1]), [len(of_a), len(of_b)])
    text = np.concatenate([owners(first) for first in run.first])
    order = np.argsort(2 * np.concatenate((of_a, of_b)) + side, kind="stable")
    group, side, text = np.concatenate((of_a, of_b))[order], side[order], text[order]
    ids = np.concatenate(run.ids)[order]
    data, ends = decimals.joined(ids), np.cumsum(decimals.widths[ids])
    last = np.append(side[1:] != side[:-1], True)[:len(ids)] | np.append(group[1:] != group[:-1], True)[:len(ids)]
    data[ends - 1] = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
    final = np.append(text[1:] != text[:-1], True)[:len(ids)]
    shown = np.ones(len(data), bool)
    shown[ends[final] - 1] = False
    sizes = np.bincount(text, decimals.widths[ids] - final, minlength=len(run.first[0]) - 1)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.py_buffer(data[shown]))


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum")


def aligned(docs: DataFrame, tokenizer_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: its numbers of tokens by either tokenizer, of groups,
    of overlap links and of links within groups; of the links whose pair of ids
    is linked in the most documents for the first id; the sum of the links'
    documents; and its groups as text."""
    entries = byte_level_entries(tokenizer_file), sentencepiece_entries(_load(piece_file))
    widths = tuple(np.array([len(x) for x in side], np.int64) for side in entries)
    kind = np.dtype(np.uint16 if max(map(len, widths)) <= 1 << 16 else np.uint32)
    tokens = encoded(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), tokenizer_file, piece_file, kind)
    files, size = count_pairs(tokens, widths, kind), len(widths[1])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, decimals = PairCounts(files), Entries([b"%d," % k for k in range(max(map(len, widths)))])
        for numbers, run in _runs(batches, widths, kind):
            of_a, of_b, first_group = run.groups()
            count, text = len(numbers), owners(run.first[0])
            links, shared, best, total = (np.zeros(count, np.int64) for _ in range(4))
            for left, right in run.links():
                documents, top = pairs(run.ids[0][left] * size + run.ids[1][right])
                edges = np.searchsorted(text[left], np.arange(count + 1))
                links += np.diff(edges)
                best += sums(top, edges)
                total += sums(documents, edges)
            for left in run.grouped(of_a, of_b, int(first_group[-1])):
                shared += np.bincount(text[left], minlength=count)
            found = np.diff(run.first[0]), np.diff(run.first[1]), np.diff(first_group), links, shared, best, total
            yield pa.RecordBatch.from_arrays([numbers, *map(pa.array, found), _spelled(run, of_a, of_b, decimals)], ["doc_id", *_COUNTS, "groups"])

    return tokens.mapInArrow(describe, "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", groups string")
