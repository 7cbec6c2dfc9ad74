"""Byte-level BPE by a sentencepiece model made from the vocabulary alone.

A rank file lists each token's bytes and rank. `piece_model` writes them as a
sentencepiece BPE model: every byte becomes one printable character, a piece's
score is its negative rank, so the merge of the lowest rank comes first, and
normalisation changes nothing. Each match of the split pattern is encoded
alone; decoding maps ids back to the bytes of their pieces.

A null text is an empty one: no ids, and an empty text again. Columns other
than the text are kept as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from factorlake.llm.pieces import PATTERN, PieceEncoder
from factorlake.llm.text import slices

#: A printable character for each byte; no character is white space or a mark
#: that sentencepiece treats in a way of its own.
BYTE_CHARACTERS = [chr(0x4E00 + byte) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which must run
    from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def _as_text(token: bytes) -> str:
    return "".join([BYTE_CHARACTERS[byte] for byte in token])


def piece_model(tokens: list[bytes]) -> bytes:
    """The serialised model; ids are ranks, the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_text(token), score=-rank, type=messages.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=messages.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = messages.TrainerSpec.BPE
    trainer.vocab_size, trainer.unk_id = len(tokens) + 1, len(tokens)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


def piece_ids(model: bytes, tokens: list[bytes]):
    """A function from distinct pieces of text to their ids."""
    import regex
    from sentencepiece import SentencePieceProcessor

    processor, pattern = SentencePieceProcessor(model_proto=model), regex.compile(PATTERN)
    whole = {token: rank for rank, token in enumerate(tokens)}
    table = {byte: character for byte, character in enumerate(BYTE_CHARACTERS)}

    def encode(pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        matches = [pattern.findall(piece) for piece in pieces.to_pylist()]
        flat = [match.encode() for found in matches for match in found]
        known = [whole.get(match) for match in flat]  # a match that is itself a token is that token
        coded = iter(processor.encode([match.decode("latin-1").translate(table) for match, rank in zip(flat, known, strict=True) if rank is None], num_threads=1))
        ids = [next(coded) if rank is None else (rank,) for rank in known]
        counts = np.array([len(x) for x in ids], np.int64)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0] + [len(found) for found in matches])]
        return np.array([i for x in ids for i in x], np.int32), np.diff(ends)

    return encode


def decoded(ids: np.ndarray, first: np.ndarray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that the ids of each text stand for; `first` has the place of
    each text's first id. A character may be spread over several ids."""
    joined = tokens.take(pa.array(ids))
    ends = np.frombuffer(joined.buffers()[1], np.int32)[first] if len(ids) else np.zeros(len(first), np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(np.ascontiguousarray(ends)), joined.buffers()[2] or pa.py_buffer(b"")])


def encode_decode(docs: DataFrame, ranks_file: str, text_column: str = "text",
                  ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """`docs` with the ids of each text and the bytes that they decode to;
    columns of these names are replaced. Results leave a task a few megabytes
    at a time."""
    kept = docs.select(*[name for name in docs.columns if name not in (ids_column, decoded_column)])
    names = [*kept.columns, ids_column, decoded_column]
    schema = T.StructType([*kept.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType())), T.StructField(decoded_column, T.BinaryType())])
    place = kept.columns.index(text_column)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(ranks_file)
        encoder, table = PieceEncoder(piece_ids(piece_model(tokens), tokens)), pa.array(tokens, pa.binary())
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(place), 4 << 20):
                ids, first = encoder(data, offsets)
                coded = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, coded, decoded(ids, first, table)], names)

    return kept.mapInArrow(code, schema)
