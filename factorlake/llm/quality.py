"""Quality rules: counts of a text's form, and a likelihood ratio of its words.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials are estimated over them: one from documents that are trusted to be
good, one from the whole corpus. A document's score is the mean logarithm of
their ratio over its own words and pairs, so its length does not matter; text
unlike the trusted documents scores low. Every document is kept or rejected by
the same fixed threshold.

The trusted multinomial is learned from at most `trusted_limit` labelled
documents, chosen by a hash of their ids; the corpus counts cover every text.
Labels of documents that are not in the table take no place among them.

A null or empty text has no words: its counts are 0, its score is 0 and it is
rejected for its length. Repeated rows are counted and judged one by one. With
no trusted document the ratio says nothing and the form alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.text import hash_spans, lines, mix, owners, slices, sums, words

BITS = 15
TRUSTED_LIMIT = 20_000
LEAST_SCORE = -0.05

#: How many corpus-like counts each used bucket of the trusted multinomial starts with.
PRIOR = 10.0

FORM = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _grams(hashes: np.ndarray, owner: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the texts that they are of."""
    same = owner[:-1] == owner[1:]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    return (np.concatenate((hashes, pairs)) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate((owner, owner[:-1][same]))


def _inside(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often the mask holds within each span."""
    total = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
    return total[ends] - total[starts]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of these are not the first."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    later, found = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found, later


def form_counts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The counts named in `FORM` of each text of a slice."""
    owner = owners(first)
    of_word = _inside((data & 0xC0) != 0x80, starts, ends)
    begin, end, lead = lines(data, offsets)
    with_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    of_line = owners(lead)[with_word]
    _, again = _repeated(mix(hash_spans(data, begin[with_word], end[with_word]) + mix(of_line.astype(np.uint64))))
    repeats = np.zeros(len(hashes), np.int64)
    if len(hashes) > 2:
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        window = hashes[whole] * np.uint64(9) + hashes[whole + 1] * np.uint64(3) + hashes[whole + 2]
        found, _ = _repeated(mix(mix(window) + mix(owner[whole].astype(np.uint64))))
        for place in range(3):
            repeats[whole[found] + place] = 1
    count = len(offsets) - 1
    return (np.diff(first), sums(of_word, first), _inside(_SYMBOL[data], offsets[:-1], offsets[1:]),
            np.bincount(of_line[again], minlength=count), sums(repeats, first))


def log_ratios(docs: DataFrame, trusted: DataFrame, bits: int = BITS, trusted_limit: int = TRUSTED_LIMIT,
               id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """The logarithm of trusted over corpus probability for each bucket.
    `trusted` has the ids of trusted documents in its first column."""
    given = docs.select(F.col(id_column).alias("__key"), F.col(text_column).alias("__text"))
    known = trusted.select(F.col(trusted.columns[0]).alias("__id")).distinct().join(given, F.col("__key") == F.col("__id"), "left_semi")
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(trusted_limit)
    marked = given.join(F.broadcast(chosen), F.col("__key") == F.col("__id"), "left").select("__text", F.col("__id").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in slices(batch.column(0)):
                starts, ends, first = words(data, offsets)
                buckets, owner = _grams(hash_spans(data, starts, ends), owners(first), bits)
                total[0] += np.bincount(buckets, minlength=1 << bits)
                total[1] += np.bincount(buckets[marks[low:high][owner]], minlength=1 << bits)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "corpus", "trusted"])

    found = (marked.mapInArrow(count, "bucket long, corpus long, trusted long").groupBy("bucket")
             .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    corpus, good = np.zeros(1 << bits), np.zeros(1 << bits)
    corpus[found["bucket"]], good[found["bucket"]] = found["corpus"], found["trusted"]
    ratios = np.zeros(1 << bits, np.float32)
    if good.any():
        seen = corpus > 0
        share, prior = corpus / corpus.sum(), PRIOR * seen.sum()
        ratios[seen] = np.log((good + prior * share)[seen] / (good.sum() + prior) / share[seen])
    return ratios


def quality_column(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the counts in `FORM` and the score of each text."""
    bits = len(ratios).bit_length() - 1

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in FORM) + ", score: double>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [[] for _ in range(len(FORM) + 1)]
        for _, _, data, offsets in slices(texts):
            starts, ends, first = words(data, offsets)
            hashes = hash_spans(data, starts, ends)
            buckets, owner = _grams(hashes, owners(first), bits)
            count = len(offsets) - 1
            score = np.bincount(owner, ratios[buckets], minlength=count) / np.maximum(np.bincount(owner, minlength=count), 1)
            for part, values in zip(parts, (*form_counts(data, offsets, starts, ends, first, hashes), score), strict=True):
                part.append(values)
        arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64)) for part in parts[:-1]]
        return pa.StructArray.from_arrays([*arrays, pa.array(np.concatenate([np.zeros(0), *parts[-1]]))], [*FORM, "score"])

    return judge(text)


def judged(docs: DataFrame, ratios: np.ndarray, least_score: float = LEAST_SCORE, text_column: str = "text",
           into: str = "quality") -> DataFrame:
    """`docs` with a struct column: counts, score, `base_failed` (fewer than 50
    words, or over half of them in repeated three-word runs) and `kept`."""
    found = docs.withColumn(into, quality_column(F.col(text_column), ratios))
    failed = (F.col(f"{into}.n_words") < 50) | (100 * F.col(f"{into}.n_repeat_words") > 50 * F.col(f"{into}.n_words"))
    return found.withColumn(into, F.col(into).withField("base_failed", failed).withField("kept", ~failed & (F.col(f"{into}.score") >= least_score)))
