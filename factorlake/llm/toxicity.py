"""Toxic documents by averaged subword embeddings.

Every run of four or five bytes within a word, its edges included, has an
embedding; a text is the average of all of them, and a linear softmax tells
toxic from clean. Embeddings and softmax are trained together in numpy. A
misspelt or inflected word shares most of its subwords with the known one, so
it scores alike although it never occurred in training.

Training uses at most `toxic_limit` and `clean_limit` labelled documents,
chosen by a hash of their ids, in one task that Spark restarts if it is lost;
the loss is weighted so that the classes count as in all labelled documents.
Labels of other documents say nothing and take no place in the sample. With two
classes only the difference of their outputs matters, so a trained model is one
number for each subword bucket and a bias.

A null or empty text has no subwords and gets the probability that the bias
alone gives. Letters A-Z count as a-z. Without documents of both classes, or
without subwords that enough of them share, nothing tells toxic from clean: the
model is untrained and finds no text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.storage import stored
from factorlake.llm.text import free_memory, lower_ascii, mix, owners, padded, slices, words

BITS = 18
LENGTHS = (4, 5)
TOXIC_LIMIT = 1500
CLEAN_LIMIT = 3000


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def untrained(bits: int = BITS) -> Model:
    """Gives every text a probability of practically 0."""
    return Model(np.zeros(1 << bits, np.float32), -np.inf)


def subwords(data: np.ndarray, offsets: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, and the texts that they are of."""
    room = np.insert(lower_ascii(data), offsets, np.uint8(32))  # a space around each text
    starts, ends, first = words(room, offsets + np.arange(len(offsets)) + 1)
    room[starts - 1] = room[ends] = 32
    lengths = ends - starts + 2
    begins = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - 1 - begins, lengths)
    left = np.repeat(ends + 1, lengths) - at
    owner, view = np.repeat(owners(first), lengths), padded(room)
    buckets, of = [], []
    for length in LENGTHS:
        whole = left >= length
        grams = (view[at[whole]] & np.uint64((1 << (8 * length)) - 1)) + np.uint64(length)
        buckets.append((mix(grams) >> np.uint64(64 - bits)).astype(np.int32))
        of.append(owner[whole])
    return np.concatenate(buckets), np.concatenate(of)


def _bags(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct buckets with their share of its subwords."""
    rows, columns, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for low, _, data, offsets in slices(texts, 1 << 20):
        buckets, owner = subwords(data, offsets, bits)
        keys, counts = np.unique(owner << bits | buckets, return_counts=True)
        row = keys >> bits
        rows.append((row + low).astype(np.int32))
        columns.append((keys & ((1 << bits) - 1)).astype(np.int32))
        shares.append((counts / np.bincount(row, counts)[row]).astype(np.float32))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(shares)


def train(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, bits: int = BITS, size: int = 2, epochs: int = 80,
          rate: float = 0.3, decay: float = 3e-6, least_texts: int = 5) -> Model:
    """Fits embeddings of `size` numbers and the softmax by Adam over all
    texts at once. Buckets in fewer than `least_texts` texts stay at zero."""
    toxic, weights = toxic.astype(np.int64), (weights / weights.sum()).astype(np.float32)
    rows, columns, shares = _bags(texts, bits)
    kept = np.bincount(columns, minlength=1 << bits)[columns] >= least_texts
    rows, columns, shares = rows[kept], columns[kept], shares[kept]
    if not len(rows) or toxic.min() == toxic.max():
        return untrained(bits)
    used, columns = np.unique(columns, return_inverse=True)
    columns = columns.astype(np.int32)
    by_row = np.flatnonzero(np.diff(rows, prepend=-1))
    filled = rows[by_row]
    order = np.argsort(columns, kind="stable").astype(np.int32)
    by_column = np.searchsorted(columns[order], np.arange(len(used)))
    order_rows, order_shares = rows[order], shares[order]
    del order, kept

    start = np.random.default_rng(0)
    embeddings = (start.normal(size=(size, len(used))) * 0.1).astype(np.float32)
    softmax, bias = start.normal(size=(size, 2)).astype(np.float32), np.zeros(2, np.float32)
    parameters = (embeddings, softmax, bias)
    means, squares = [np.zeros_like(x) for x in parameters], [np.zeros_like(x) for x in parameters]
    every = np.arange(len(toxic))
    for epoch in range(1, epochs + 1):
        bags = np.zeros((len(toxic), size), np.float32)
        for k in range(size):
            bags[filled, k] = np.add.reduceat(embeddings[k][columns] * shares, by_row)
        output = bags @ softmax + bias
        output = np.exp(output - output.max(axis=1, keepdims=True))
        output /= output.sum(axis=1, keepdims=True)
        output[every, toxic] -= 1
        output *= weights[:, None]
        back = output @ softmax.T
        slopes = (np.stack([np.add.reduceat(back[:, k][order_rows] * order_shares, by_column) for k in range(size)]) + decay * embeddings,
                  bags.T @ output, output.sum(axis=0))
        for value, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    out = np.zeros(1 << bits, np.float32)
    out[used] = (softmax[:, 1] - softmax[:, 0]) @ embeddings
    return Model(out, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, toxic_limit: int = TOXIC_LIMIT, clean_limit: int = CLEAN_LIMIT,
        id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Trains on documents whose id has a label. `labels` has the id and 0 or 1
    (toxic) as its columns; of several labels of an id the highest counts."""
    number, mark = labels.columns
    given = docs.select(F.col(id_column).alias("__key"), F.col(text_column).alias("__text"))
    known = (labels.select(F.col(number).alias("__id"), F.col(mark).cast("int").alias("__toxic")).where("__id is not null and __toxic in (0, 1)")
             .groupBy("__id").agg(F.max("__toxic").alias("__toxic")))
    known = stored(known.join(given, F.col("__key") == F.col("__id"), "left_semi"), "labelled-documents")
    counts = {row["__toxic"]: row["count"] for row in known.groupBy("__toxic").count().collect()}
    order = [F.xxhash64("__id"), F.col("__id")]
    chosen = (known.where("__toxic = 1").orderBy(*order).limit(toxic_limit)
              .unionByName(known.where("__toxic = 0").orderBy(*order).limit(clean_limit)))
    sample = given.join(F.broadcast(chosen), F.col("__key") == F.col("__id")).select("__id", "__text", "__toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SAMPLE).sort_by([("__id", "ascending"), ("__text", "ascending")])
        toxic = table["__toxic"].to_numpy()
        weights = np.ones(len(toxic))
        for mark in (0, 1):  # each class weighs as much as it has labels
            weights[toxic == mark] = counts.get(mark, 0) / max(1, (toxic == mark).sum())
        model = train(table["__text"].combine_chunks(), toxic, weights) if len(toxic) else untrained()
        free_memory()
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = sample.repartition(1).mapInArrow(learn, "weights binary, bias double").collect()
    return Model(np.frombuffer(row[0]["weights"], np.float32), row[0]["bias"]) if row else untrained()


_SAMPLE = pa.schema([("__id", pa.int64()), ("__text", pa.string()), ("__toxic", pa.int32())])


def toxicity_column(text: Column, model: Model) -> Column:
    """The probability that each text is toxic."""
    weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out, bits = [np.zeros(0)], len(weights).bit_length() - 1
        for _, _, data, offsets in slices(texts, 1 << 20):
            buckets, owner = subwords(data, offsets, bits)
            count = len(offsets) - 1
            total = np.bincount(owner, weights[buckets], minlength=count) / np.maximum(np.bincount(owner, minlength=count), 1)
            out.append(1 / (1 + np.exp(-np.clip(total + bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return score(text)
