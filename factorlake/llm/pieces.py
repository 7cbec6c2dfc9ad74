"""Fast exact tokenization: each distinct piece of text is encoded once.

A byte-level BPE tokenizer first splits a text by a pattern and then encodes
each match alone. Some positions are certain to be such split points, whatever
surrounds them: before a single space between two visible characters, around a
single line feed between two, and between an ASCII letter and a punctuation
mark. Texts are cut at these positions only, so encoding the pieces one by one
gives the ids of the whole text; pieces repeat a lot, and a worker keeps those
it has met.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of the vocabulary, with the white space of Unicode.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
#: Not the apostrophe (contractions) nor the bar (it stands in special tokens).
_MARK = np.zeros(256, bool)
_MARK[list(b'!"#$%&()*+,-./:;<=>?@[]^_`{}~')] = True


def _visible(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a character that is surely not white space begins, and ends,
    at each byte. White space beyond ASCII begins with the bytes C2, E1-E3."""
    shown = data > 32
    two, three = data == 0xC2, (data >= 0xE1) & (data <= 0xE3)
    ends = shown.copy()
    ends[1:] &= ~two[:-1]
    ends[2:] &= ~three[:-2]
    return shown & ~two & ~three, ends


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which the texts may be cut, their own ends included."""
    size = len(data)
    cut = np.zeros(size + 1, bool)
    if size > 2:
        begins, ends = _visible(data)
        between = ends[:-2] & begins[2:]
        line = between & (data[1:-1] == 0x0A)
        cut[1:size - 1] = (between & (data[1:-1] == 0x20)) | line
        cut[2:size] |= line
        cut[1:size] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


def joinable(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pieces that keep their ids when such pieces are put in a row: a space,
    then a visible character first, a visible one last."""
    if not len(data):
        return np.zeros(len(offsets) - 1, bool)
    begins, ends = _visible(data)
    first, last = offsets[:-1], offsets[1:] - 1
    long = last > first
    second = np.minimum(first + 1, len(data) - 1)
    return long & (data[np.minimum(first, len(data) - 1)] == 0x20) & begins[second] & ends[np.maximum(last, 0)]


class PieceEncoder:
    """Encodes texts through a store of known pieces.

    `encode` takes distinct pieces and returns all their ids in a row and the
    number of ids of each. The store starts anew when it holds `limit` pieces,
    which bounds a worker's memory and changes no result.
    """

    def __init__(self, encode: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._codes = pa.array([], pa.binary())

    def _learn(self, pieces: pa.StringArray) -> None:
        learnt = [self._codes]
        for low in range(0, len(pieces), 1 << 15):  # tokenizers make many small objects
            part = pieces.slice(low, 1 << 15)
            ids, counts = self._encode(part)
            ends = np.concatenate(([0], np.cumsum(counts) * 4)).astype(np.int32)
            learnt.append(pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids, np.int32))]))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._codes = pa.concat_arrays(learnt)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        at = cuts(data, offsets)
        if len(at) < 2:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self._pieces)
        if known.null_count:
            if len(self._pieces) + known.null_count > self._limit:
                self._forget()
                self._learn(coded.dictionary)
            else:
                self._learn(coded.dictionary.filter(pc.is_null(known)))
            known = pc.index_in(coded.dictionary, value_set=self._pieces)
        codes = self._codes.take(known.take(coded.indices))
        ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1].astype(np.int64) // 4
        ids = np.frombuffer(codes.buffers()[2] or b"", np.int32)[ends[0]:ends[-1]]
        return ids, (ends - ends[0])[np.searchsorted(at, offsets)]
