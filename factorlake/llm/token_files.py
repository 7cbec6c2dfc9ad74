"""Token ids of a corpus as compact binary files.

`write_token_files` encodes every text with a byte-level tokenizer, appends an
end id to each document and writes the ids in ascending order of the document
id, one file for each task. A file holds its ids in Simple-8b blocks, then an
index: the document ids, the position of each document's first id and the
offset of each block's first word. `read_token_files` decodes them in parallel
and `read_document` a single document from its blocks alone.

Nulls and ties: a null text is an empty one, so its document has the end id
alone; documents with a null id come first; documents with equal ids stand in
the order of their texts. An empty table gives no files and no rows. Columns
other than the id and the text are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm import simple8b
from factorlake.llm.pieces import PieceEncoder, joinable
from factorlake.llm.storage import create_file, open_file, stored
from factorlake.llm.text import slices, utf8
from factorlake.session import fresh_dir

MAGIC = np.frombuffer(b"IDBLOCK1", np.uint64)

#: Stands for a null document id in a file.
NO_ID = -(2**63)

_ROW_IDS = 4 << 20
_JOINED = 64


def piece_ids(tokenizer_file: str, plain: bool = False):
    """A function from distinct pieces to their ids, by the tokenizers library.
    With `plain`, the strings of special tokens are ordinary text.

    A call costs as much as a few words, so pieces that allow it are encoded
    in rows of 64, and the ids are dealt back by the bytes that they stand for.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = plain
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        widths[number] = len(token)  # a character for each byte

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(pieces)
        together = joinable(data, offsets)
        alone = ids_of(pieces.filter(pa.array(~together)).to_pylist())
        counts = np.zeros(len(pieces), np.int64)
        counts[~together] = [len(x) for x in alone]
        data, offsets = utf8(pieces.filter(pa.array(together)))
        ends = np.append(offsets[:-1:_JOINED], offsets[-1]).astype(np.int32)
        rows = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        joined = np.array([i for row in ids_of(rows.to_pylist()) for i in row], np.int32)
        counts[together] = np.diff(np.searchsorted(np.cumsum(widths[joined]), offsets, side="right"))
        ids = np.zeros(counts.sum(), np.int32)
        first = np.repeat(together, counts)
        ids[first] = joined
        ids[~first] = [i for x in alone for i in x]
        return ids, counts

    return encode


class _Writer:
    """Writes full blocks as they come, the index at the end."""

    def __init__(self, folder: str):
        self.stream, self.path = create_file(folder, ".ids")
        self.stream.write(MAGIC.tobytes())
        self.rest = np.zeros(0, np.int32)
        self.words = self.ids = 0
        self.documents, self.first, self.offsets = [], [], []

    def add(self, documents: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        self.documents.append(documents)
        self.first.append(first[:-1] + self.ids)
        self.ids += len(ids)
        ids = np.concatenate((self.rest, ids))
        full = len(ids) // simple8b.BLOCK * simple8b.BLOCK
        self._blocks(ids[:full])
        self.rest = ids[full:]

    def _blocks(self, ids: np.ndarray) -> None:
        words, offsets = simple8b.encode(ids)
        self.stream.write(words.tobytes())
        self.offsets.append(offsets[:-1] + self.words)
        self.words += len(words)

    def close(self) -> tuple[str, int, int]:
        self._blocks(self.rest)
        documents, offsets = np.concatenate(self.documents), np.concatenate([*self.offsets, [self.words]])
        for part in (documents, np.concatenate([*self.first, [self.ids]]), offsets, [len(documents), len(offsets)]):
            self.stream.write(np.asarray(part, np.int64).tobytes())
        self.stream.close()
        return self.path, len(documents), self.ids


class TokenFile:
    """One file's index, and its ids on demand."""

    def __init__(self, path: str):
        self._file = open_file(path)
        size = self._file.size()
        documents, offsets = np.frombuffer(self._file.read_at(16, size - 16), np.int64)
        length = 8 * int(2 * documents + 1 + offsets)
        index = np.frombuffer(self._file.read_at(length, size - 16 - length), np.int64)
        self.documents, self.first, self.offsets = np.split(index, [documents, 2 * documents + 1])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from document number `first` to before `last`."""
        begin, end = int(self.first[first]), int(self.first[last])
        low, high = begin // simple8b.BLOCK, -(-end // simple8b.BLOCK)
        offsets = self.offsets[low:high + 1]
        if high <= low:
            return np.zeros(0, np.uint32)
        words = np.frombuffer(self._file.read_at(8 * int(offsets[-1] - offsets[0]), 8 + 8 * int(offsets[0])), np.uint64)
        ids = simple8b.decode(words, offsets - offsets[0], end - low * simple8b.BLOCK)
        return ids[begin - low * simple8b.BLOCK:].astype(np.uint32)


def read_document(path: str, document: int) -> np.ndarray:
    """The ids of one document of a file, read from its own blocks."""
    held = TokenFile(path)
    number = int(np.searchsorted(held.documents, document))
    if number == len(held.documents) or held.documents[number] != document:
        raise KeyError(document)
    return held.ids(number, number + 1)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the files; a row for each: its path, place in the order, number
    of documents and of ids, and `start`, the number of ids in files before it.

    Texts are dealt to the tasks by ranges of the id, once.
    """
    folder = folder or fresh_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = encoder = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                writer, encoder = _Writer(folder), PieceEncoder(piece_ids(tokenizer_file))
            documents = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in slices(batch.column(1), 8 << 20):
                ids, first = encoder(data, offsets)
                writer.add(documents[low:high], np.insert(ids, first[1:], end_id), first + np.arange(len(first)))
        if writer:
            path, count, ids = writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "place": [TaskContext.get().partitionId()],
                                              "documents": [count], "ids": [ids]})

    files = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write, "path string, place long, documents long, ids long"))
    # One row for each file, so this window is as small as the list of files.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-file-list").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """A row for each document: its id, `start` (the number of ids of all
    documents before it) and its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held, low = TokenFile(path), 0
                while low < len(held.documents):
                    high = int(np.searchsorted(held.first, held.first[low] + _ROW_IDS, side="right")) - 1
                    high = min(max(high, low + 1), len(held.documents))
                    first = held.first[low:high + 1]
                    ids = held.ids(low, high)
                    rows = pa.BinaryArray.from_buffers(pa.binary(), high - low, [
                        None, pa.py_buffer(((first - first[0]) * 4).astype(np.int32)), pa.py_buffer(ids)])
                    documents = held.documents[low:high]
                    yield pa.RecordBatch.from_arrays([pa.array(documents, mask=documents == NO_ID), pa.array(first[:-1] + start), rows],
                                                     ["doc_id", "start", "ids"])
                    low = high

    count = max(1, files.count())
    return (files.select("path", "start").repartitionByRange(count, "start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
