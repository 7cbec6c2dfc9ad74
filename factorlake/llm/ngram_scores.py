"""Scoring texts with a smoothed n-gram model of the corpus.

A text's tokens are its words, A-Z as a-z, and one end. The model gives a token
w after b the probability

    p(w | b) = share(b, w) + rest(b) * (count(w) + 0.5) / (tokens + 0.5 * (words + 1))

where share is the discounted count of the pair over that of b, and rest is
what the discounts leave. With an order of 3, it is after a and b

    p(w | a, b) = share(a, b, w) + rest(a, b) * p(w | b)

A text begins after an end, and its first word has no longer context. The
probabilities of all words, with one for all unknown ones, sum to 1.

N-grams are counted in each task, dealt out by their first two words and written
as trie files (on the way there, frequent words travel as short numbers), the more the larger the texts are: a frequent word's successors
spread over all of them. What the files hold of single words is summed up in a
second step. Scoring tasks map the files and read what they look up; no count is
left out, and none passes the driver.

A null text is an empty one and has the end alone. Repeated rows count, and are
scored, one by one. With nothing to learn from, every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.ngram_trie import NOTHING, Trie, Words, amount, build, build_words, runs
from factorlake.llm.storage import create_file, map_file, stored
from factorlake.llm.text import free_memory, hash_spans, lower_ascii, mix, slices, sums, words
from factorlake.session import fresh_dir

#: The hash of the end of a text.
END = np.uint64(0x5851F42D4C957F2D)

SLICE_BYTES = 8 << 20

#: How many frequent words may have a short number; this one stands for all others.
NUMBERED = 1 << 18

SCORED_BYTES = 8 << 20

#: How much text the n-grams of one trie file come from, on average.
PART_BYTES = 16 << 20


class Model(NamedTuple):
    """Files of words and of pairs by part of their hash range, the numbers of
    tokens and of distinct tokens in training."""

    word_files: Sequence[str | None]
    pair_files: Sequence[str | None]
    tokens: int
    words: int


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the place of each text's first one."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    return np.insert(hash_spans(data, starts, ends), first[1:], END), first + np.arange(len(first))


def part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of the equal parts of the hash range each hash lies in. It uses
    the middle bits, as tries use the highest and the lowest."""
    return (((hashes >> np.uint64(16)) & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def pair_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which part each pair is in; it ascends with the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


_NGRAMS = ("first", "second", "sizes", "third", "counts")
_WORDS = ("words", "counts", "kept")


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Array]:
    """The first columns of the batches, joined up to `size` bytes: n-grams that
    a task counts together leave it once."""
    held, total = [], 0
    for batch in batches:
        column = batch.column(0)
        if held and total + column.nbytes > size:
            yield pa.concat_arrays(held)
            held, total = [], 0
        held.append(column)
        total += column.nbytes
    if held:
        yield pa.concat_arrays(held)


def _schema(columns: Iterable[str], *others: str) -> str:
    return ", ".join([*others, *(f"{name} binary" for name in columns)])


def _planes(values: np.ndarray) -> bytes:
    """All highest bytes together, and so on: they are alike and shuffle small."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _narrow(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs."""
    return _planes(values.astype(np.min_scalar_type(int(values.max()))))


def _wide(data: bytes, count: int) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(data, np.uint8).reshape(-1, count)
    return np.ascontiguousarray(planes.T).view(f"u{len(planes)}").ravel()


def _gaps(words: np.ndarray) -> bytes:
    """Ascending hashes as differences, whose highest bytes are nearly all 0."""
    return _planes(np.diff(words, prepend=np.uint64(0)))


def _from_gaps(data: bytes) -> np.ndarray:
    return np.cumsum(_wide(data, len(data) // 8), dtype=np.uint64)


def _pressed(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _released(data: bytes) -> bytes:
    return pa.decompress(data[4:], decompressed_size=int.from_bytes(data[:4], "little"), codec="zstd", asbytes=True)


class Numbers:
    """Short numbers of frequent words. Any others travel as whole hashes, so
    the choice of words matters for size alone."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self._order = np.argsort(frequent)
        self._sorted = frequent[self._order]

    def of(self, words: np.ndarray) -> np.ndarray:
        """The number of each word; `NUMBERED` for those without one."""
        at = np.minimum(np.searchsorted(self._sorted, words), len(self._sorted) - 1)
        return np.where(self._sorted[at] == words, self._order[at], NUMBERED).astype(np.uint32)

    def packed(self, numbers: np.ndarray, words: np.ndarray) -> bytes:
        """Words with their numbers: three bytes each, then the hashes of those without one."""
        return _pressed(_planes(numbers)[:3 * len(numbers)] + _planes(words[numbers == NUMBERED]))

    def packed_ascending(self, numbers: np.ndarray, words: np.ndarray) -> bytes:
        """The same for words in ascending order of number and hash, as differences."""
        return _pressed(_planes(np.diff(numbers, prepend=np.uint32(0)))[:3 * len(numbers)] + _gaps(words[numbers == NUMBERED]))

    def unpacked(self, data: bytes, count: int, ascending: bool = False) -> np.ndarray:
        data = _released(data)
        numbers, hashes = _wide(data[:3 * count] + bytes(count), count), data[3 * count:]
        if ascending:
            numbers = np.cumsum(numbers, dtype=np.uint32)
        words, rare = np.empty(count, np.uint64), numbers == NUMBERED
        words[rare] = _from_gaps(hashes) if ascending else _wide(hashes, len(hashes) // 8)
        words[~rare] = self.frequent[numbers[~rare]]
        return words


def slice_ngrams(hashes: np.ndarray, first: np.ndarray, order: int, parts: int, numbers: Numbers) -> Iterator[tuple]:
    """The counted n-grams of a slice of texts for each part that has any: the
    number of pairs and of n-grams, and the columns of `_NGRAMS`."""
    words, rank = np.unique(np.append(hashes, [END, NOTHING]), return_inverse=True)
    known = numbers.of(words)
    by_number, place = np.argsort(known, kind="stable"), np.empty(len(words), np.int64)
    place[by_number] = np.arange(len(words))
    words, known, rank = words[by_number], known[by_number], place[rank]
    end, nothing, second = rank[-2], rank[-1], rank[:-2]
    context = np.append(end, second[:-1])
    context[first[:-1]] = end
    third = np.append(second[1:], nothing)
    third[first[1:] - 1 if order == 3 else slice(None)] = nothing
    where = pair_part(pair_keys(words[context], hashes), parts)
    keys = (where * len(words) + context) * len(words) + second
    by_key = np.lexsort((third, keys))
    keys, third = keys[by_key], third[by_key]
    new = runs(keys, third)
    counts = np.diff(np.append(new, len(keys)))
    keys, third, by_key = keys[new], third[new], by_key[new]
    pairs = runs(keys)
    ends, chosen = np.append(pairs, len(keys)), by_key[pairs]
    edges = np.searchsorted(where[chosen], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edges)):
        of_pairs, of_ngrams = slice(edges[k], edges[k + 1]), slice(ends[edges[k]], ends[edges[k + 1]])
        one, two, three = context[chosen[of_pairs]], second[chosen[of_pairs]], third[of_ngrams]
        yield (k, len(one), len(three), numbers.packed_ascending(known[one], words[one]), numbers.packed(known[two], words[two]),
               _pressed(_narrow(np.diff(ends[edges[k]:edges[k + 1] + 1]))), numbers.packed(known[three], words[three]), _pressed(_narrow(counts[of_ngrams])))


def joined_ngrams(group: pa.Table, numbers: Numbers) -> list[np.ndarray]:
    """The n-grams of one part, of all slices: what `build` takes."""
    columns = [[] for _ in _NGRAMS]
    for row in zip(*(group[name].to_pylist() for name in ("pairs", "ngrams", *_NGRAMS)), strict=True):
        pairs, ngrams, first, second, sizes, third, counts = row
        for column, values in zip(columns, (numbers.unpacked(first, pairs, ascending=True), numbers.unpacked(second, pairs),
                                            _wide(_released(sizes), pairs).astype(np.uint32), numbers.unpacked(third, ngrams),
                                            _wide(_released(counts), ngrams).astype(np.uint32)), strict=True):
            column.append(values)
    return [np.concatenate(column) for column in columns]


def frequent_words(texts: DataFrame, most: int = NUMBERED, groups: int = 64) -> Numbers:
    """Numbers for the most frequent words of the first column, low ones for the
    most frequent of all. Words that no slice of the texts holds three times are
    left out; of each group of hashes, the same number of words is taken."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), SLICE_BYTES):
                found, counts = np.unique(tokens(data, offsets)[0], return_counts=True)
                often = counts > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["word", "count"])

    counted = texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy(F.pmod("word", F.lit(groups))).orderBy(F.desc("count"), "word"))
    top = counted.withColumn("place", place).where(F.col("place") <= most // groups - 1).select("word", "count").toArrow()  # 4 MB at most
    words, counts = (top[name].to_numpy() for name in ("word", "count"))
    return Numbers(np.append(NOTHING, words[np.lexsort((words, -counts))].view(np.uint64)))


def _write(folder: str, suffix: str, data: bytes) -> str:
    stream, path = create_file(folder, suffix)
    with stream:
        stream.write(data)
    return path


def learn(texts: DataFrame, order: int = 2, parts: int | None = None, folder: str | None = None) -> Model:
    """Counts the n-grams of the first column, of up to `order` (2 or 3) tokens,
    and writes the model."""
    if order not in (2, 3):
        raise ValueError(f"the order must be 2 or 3: {order}")
    spark = texts.sparkSession
    word_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if parts is None:
        size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
        parts = max(1, -(-size // PART_BYTES))
    folder = folder or fresh_dir(spark, "ngram-trie")
    numbers = frequent_words(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts_of_slice in gathered(batches, SLICE_BYTES):
            for _, _, data, offsets in slices(texts_of_slice, SLICE_BYTES):
                columns = list(zip(*slice_ngrams(*tokens(data, offsets), order, parts, numbers), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["trie", "pairs", "ngrams", *_NGRAMS])

    def write_pairs(key: tuple, group: pa.Table) -> pa.Table:
        data, words, counts, kept = build(*joined_ngrams(group, numbers))
        path = _write(folder, ".trie", data)
        free_memory()
        where = part(words, word_parts)
        by_part = np.argsort(where, kind="stable")
        edges = np.searchsorted(where[by_part], np.arange(word_parts + 1))
        filled = np.flatnonzero(np.diff(edges))
        chosen = [by_part[edges[k]:edges[k + 1]] for k in filled]
        return pa.table({"trie": [key[0].as_py()] * len(filled), "path": [path] * len(filled), "part": filled, "words": [_gaps(words[x]) for x in chosen],
                         "counts": [_narrow(counts[x]) for x in chosen], "kept": [kept[x].astype(np.float32).tobytes() for x in chosen]})

    def write_words(key: tuple, group: pa.Table) -> pa.Table:
        held = list(zip(*(group[name].to_pylist() for name in _WORDS), strict=True))
        data, totals = build_words(np.concatenate([_from_gaps(words) for words, _, _ in held]),
                                   np.concatenate([_wide(counts, len(words) // 8).astype(np.int64) for words, counts, _ in held]),
                                   np.concatenate([np.frombuffer(kept, np.float32).astype(np.float64) for _, _, kept in held]))
        return pa.table({"part": [key[0].as_py()], "path": [_write(folder, ".words", data)], "tokens": [totals["tokens"]], "words": [totals["words"]]})

    ngrams = texts.mapInArrow(count, _schema(_NGRAMS, "trie long", "pairs long", "ngrams long"))
    tries = stored(ngrams.groupBy("trie").applyInArrow(write_pairs, _schema(_WORDS, "trie long", "path string", "part long")), "trie-files")
    summed = stored(tries.drop("trie", "path").groupBy("part").applyInArrow(write_words, "part long, path string, tokens long, words long"), "word-files")
    pair_files = dict(tries.select("trie", "path").distinct().collect())  # a row for each file
    found = summed.collect()  # likewise
    word_files = {row["part"]: row["path"] for row in found}
    return Model([word_files.get(k) for k in range(word_parts)], [pair_files.get(k) for k in range(parts)],
                 sum(row["tokens"] for row in found), sum(row["words"] for row in found))


class Scorer:
    """Looks up many tokens at once, file by file."""

    def __init__(self, model: Model):
        self.model, self.files = model, {}

    def _by_file(self, kind: type, paths: Sequence[str | None], parts: np.ndarray) -> Iterator[tuple[Trie | Words, np.ndarray]]:
        """Each file that is needed, opened once, and the places it is needed for."""
        order = np.argsort(parts.astype(np.uint16) if len(paths) < 2**16 else parts, kind="stable")
        edges = np.searchsorted(parts[order], np.arange(len(paths) + 1))
        for number in np.flatnonzero(np.diff(edges)):
            if path := paths[number]:
                if path not in self.files:
                    self.files[path] = kind(map_file(path))
                yield self.files[path], order[edges[number]:edges[number + 1]]

    def __call__(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, its base probability and the model's."""
        words, pairs = self.model.word_files, self.model.pair_files
        distinct, which = np.unique(np.append(hashes, END), return_inverse=True)
        which, end = which[:-1], which[-1]
        counts, rest = np.zeros(len(distinct), np.int64), np.ones(len(distinct))
        for file, chosen in self._by_file(Words, words, part(distinct, len(words))):
            number = file.word(distinct[chosen])
            chosen, number = chosen[number >= 0], number[number >= 0]
            counts[chosen], rest[chosen] = file.counts[number], file.rest[number]
        base = ((counts + 0.5) / (self.model.tokens + 0.5 * (self.model.words + 1)))[which]

        context = np.append(end, which[:-1])
        context[first[:-1]] = end
        keys, place, pair = np.unique(pair_keys(distinct[context], hashes), return_index=True, return_inverse=True)
        parts = pair_part(keys, len(pairs))
        held, left = np.zeros(len(keys)), np.ones(len(keys))
        begin, stop = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for trie, chosen in self._by_file(Trie, pairs, parts):
            tokens = place[chosen]
            number = trie.pair(distinct[context[tokens]], hashes[tokens])
            chosen, number = chosen[number >= 0], number[number >= 0]
            held[chosen], left[chosen] = amount(trie.amounts[number]), trie.rest[number]
            begin[chosen], stop[chosen] = trie.range(number)
        found = held[pair] / np.maximum(counts[context], 1) + rest[context] * base

        longer = np.append(False, (stop > begin)[pair[:-1]])  # tokens after a pair that something followed
        longer[first[:-1]] = False
        longer = np.flatnonzero(longer)
        before_it = pair[longer - 1]
        share = np.zeros(len(longer))
        for trie, chosen in self._by_file(Trie, pairs, parts[before_it]):
            share[chosen] = trie.share(begin[before_it[chosen]], stop[before_it[chosen]], hashes[longer[chosen]])
        found[longer] = share + left[before_it] * found[longer]
        return counts[which], base, found


def score_column(text: Column, model: Model) -> Column:
    """A struct for each text: n_tokens, n_known, and the base-10 logarithms of
    its probability by single tokens (base_score) and by the model (score)."""
    state: dict = {}

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        scorer = state.setdefault("scorer", Scorer(model))
        parts = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
        for _, _, data, offsets in slices(texts, SCORED_BYTES):
            hashes, first = tokens(data, offsets)
            counts, base, full = scorer(hashes, first)
            for kept, values in zip(parts, (np.diff(first), sums(counts > 0, first), sums(np.log10(base), first), sums(np.log10(full), first)), strict=True):
                kept.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in parts], ["n_tokens", "n_known", "base_score", "score"])

    return score(text)
