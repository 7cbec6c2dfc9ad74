"""Token alignment, centroid clusters and repeated passages against brute force.

All texts are made up for the tests: random letters and odd white space.
"""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlake.llm import centroid_clusters, queries, repeated_passages, token_alignment
from tests.llm.test_corpus import ODD_TEXTS, random_texts, vocabulary, words


def brute_clusters(rows, clusters, rounds, width, seed):
    """Plain rounds over all vectors: (cluster, distance) of each id, and the centroids."""
    fine = [(i, v) for i, v in rows if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    values = np.array([[math.floor(1024 * x) for x in v] for _, v in fine], np.int64)
    order = sorted(range(len(fine)), key=lambda k: hashlib.sha256(f"{seed}:{fine[k][0]}".encode()).hexdigest())
    centroids = values[order[:clusters]].copy()
    for turn in range(rounds + 1):
        away = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for k in range(len(centroids)):
            if turn < rounds and (nearest == k).any():
                centroids[k] = values[nearest == k].sum(axis=0) // (nearest == k).sum()
    return {fine[k][0]: (int(nearest[k]), int(away[k, nearest[k]])) for k in range(len(fine))}, centroids


@pytest.mark.parametrize("clusters, grid", [(8, 256), (5, 2), (3, 1)])  # coarse grids give ties
def test_clusters_equal_plain_rounds(spark, monkeypatch, clusters, grid):
    start = np.random.default_rng(clusters)
    rows = [(i, [float(x) for x in np.round(start.normal(i % 4, 1, 6) * grid) / grid]) for i in range(1500)]
    rows += [(2000, None), (2001, [1.0]), (2002, [None] * 6), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    wanted, centroids = brute_clusters(rows, clusters, 6, 6, 3)
    found = centroid_clusters.clustered(vectors, clusters, rounds=6, width=6, seed=3).collect()
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == wanted
    for row in found:
        assert row.centroid == centroids[row.cluster].tolist()
        assert row.cluster_inertia == sum(d for c, d in wanted.values() if c == row.cluster) and row.inertia == sum(d for _, d in wanted.values())


def test_few_vectors_start_a_cluster_each(spark):
    rows = [(i, [float(i), 0.0]) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {row.distance for row in centroid_clusters.clustered(vectors, 8, 10, 2).collect()} == {0}
    assert centroid_clusters.clustered(vectors.limit(0), 8, 10, 2).count() == 0


def test_only_vectors_with_used_up_gaps_are_looked_at():
    start = np.random.default_rng(1)
    vectors = start.integers(-50, 50, (4000, 4)) + 1000 * (np.arange(4000) % 2)[:, None]
    centroids, heaps = np.array([[0] * 4, [1000] * 4]), centroid_clusters.Heaps(2)
    centroid_clusters.reassign(vectors, heaps, centroids, np.zeros(2), True)
    popped, _ = heaps.expired(centroid_clusters.drifts(centroids, centroids + 3))
    assert len(popped) == 0 and sum(map(len, heaps.heaps)) == 4000


def left_over(texts: dict, width: int = 13) -> dict:
    """(words, words removed, words left) of each id, window by window."""
    first = {}
    found = {number: words(text) for number, text in texts.items()}
    for number in sorted(found):
        for i in range(len(found[number]) - width + 1):
            first.setdefault(tuple(found[number][i:i + width]), number)
    out = {}
    for number, held in found.items():
        gone = {i + k for i in range(len(held) - width + 1) if first[tuple(held[i:i + width])] < number for k in range(width)}
        out[number] = len(held), len(gone), " ".join(word for i, word in enumerate(held) if i not in gone)
    return out


@pytest.fixture(scope="module")
def passages(spark):
    """Texts that share passages at their beginnings, middles and ends."""
    start = np.random.default_rng(4)
    texts = ODD_TEXTS + random_texts(80, seed=9) + ODD_TEXTS
    common = " ".join(f"w{i}" for i in range(20))
    texts += [f"{a} {common}\n{b}" for a, b in zip(random_texts(30, seed=1), random_texts(30, seed=2), strict=True)]
    texts += [f"{common} \n{texts[int(k)]}  {texts[int(k) + 1]}" for k in start.integers(20, 90, 30)] + [" ".join(["same"] * 40)] * 3
    return dict(enumerate(texts))


@pytest.mark.parametrize("bits", [None, 8])  # 256 counters tell hardly any window apart
def test_repeated_passages_go(spark, passages, bits):
    docs = spark.createDataFrame([(number, text, "mine", 1) for number, text in passages.items()], "doc_id long, text string, kept string, id int")
    found = repeated_passages.cleaned(docs.repartition(5), bits=bits)
    assert found.columns == [*docs.columns, "cleaned"]
    rows = found.select("doc_id", "kept", F.col("cleaned").alias("c")).collect()
    assert {row.doc_id: tuple(row.c) for row in rows} == left_over(passages)
    assert len(rows) == len(passages) and {row.kept for row in rows} == {"mine"}


def test_repeated_and_missing_ids_lose_no_row(spark):
    one, two = (" ".join(f"{k}{i}" for i in range(30)) for k in "ab")
    rows = [(None, one), (1, one), (1, one), (1, two), (2, f"{two} end"), (None, two)]
    found = repeated_passages.cleaned(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text", "cleaned.n_removed").collect()
    assert Counter(map(tuple, found)) == Counter([(*row, 30 if row[0] == 2 else 0) for row in rows])
    assert repeated_passages.cleaned(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_of_a_slice_take_little_memory():
    start = np.random.default_rng(5)
    letters = start.integers(97, 123, 16 << 20, dtype=np.uint8)
    letters[start.random(len(letters)) < 0.17] = 0x20
    texts = pa.array([letters[k:k + 4096].tobytes().decode() for k in range(0, len(letters), 4096)])
    full = [np.full(1 << 19, 255, np.uint8)] * 2  # a sketch that calls no window unique
    tracemalloc.start()
    owner, _, one, _ = repeated_passages.shared_windows(texts, 13, full, 22)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(owner) == len(repeated_passages.window_hashes(texts, 13)) > 2_000_000 and (np.diff(owner) >= 0).all()
    assert len(np.unique(one)) == len(one) and peak < 10 * len(letters)


def test_products_equal_dense_ones():
    start = np.random.default_rng(2)
    left, right = (start.integers(0, 3, shape) * (start.random(shape) < 0.3) for shape in ((17, 23), (11, 23)))

    def sparse(dense):
        row, column = np.nonzero(dense)
        return token_alignment.Rows(np.concatenate(([0], np.cumsum(np.count_nonzero(dense, axis=1)))), column, dense[row, column], dense.shape[1])

    for most in (1, 50, 10_000):
        found = np.zeros((17, 11), int)
        for row, column, value in token_alignment.product(sparse(left), token_alignment.transposed(sparse(right)), most):
            found[row, column] += value
        assert (found == left @ right.T).all()


def test_tokens_are_aligned(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    texts = dict(enumerate(ODD_TEXTS + random_texts(40, seed=3) + ["plain <|endoftext|> text </s> <s>", "▁x y", "a\tb", "We're 1234567 here..."]))
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    one, two = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    entries = token_alignment.byte_level_entries(files[0]), token_alignment.sentencepiece_entries(two)

    def ends(ids, of):
        at, out = 0, []
        for number in ids:
            out.append((at, at + len(of[number]), number))
            at = out[-1][1]
        return out

    links, sides, counts = {}, {}, Counter()
    for number, text in texts.items():
        a, b = (one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if any(b"".join(of[i] for i in ids) != f" {text}".encode() for of, ids in zip(entries, (a, b), strict=True)):
            a = b = []
        sides[number] = ends(a, entries[0]), ends(b, entries[1])
        links[number] = [(x[2], y[2]) for x in sides[number][0] for y in sides[number][1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(set(links[number]))
    top = {}
    for (a, _), count in counts.items():
        top[a] = max(top.get(a, 0), count)

    docs = spark.createDataFrame([(number, text, "mine") for number, text in texts.items()], "doc_id long, text string, groups string")
    found = token_alignment.aligned(docs.repartition(3), *files).collect()
    assert len(found) == len(texts)
    for row in found:
        a, b = sides[row.doc_id]
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [[[str(x[2]) for x in side if low < x[1] <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(cuts), len(links[row.doc_id]))
        assert row.n_shared == sum(len(x) * len(y) for x, y in groups)
        assert row.groups == ";".join("|".join(",".join(side) for side in group) for group in groups)
        assert row.count_sum == sum(counts[pair] for pair in links[row.doc_id])
        assert row.n_best == sum(counts[pair] == top[pair[0]] for pair in links[row.doc_id])
    assert token_alignment.aligned(docs.limit(0), *files).count() == 0


def test_queries_return_a_row_for_each_row(spark, small_dir):
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    wanted = {number: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for number, (n, gone, kept) in left_over(docs).items()}
    assert {row.doc_id: tuple(row)[1:] for row in queries.documents_without_repeats(spark, small_dir).collect()} == wanted
    aligned = queries.token_correspondence(spark, small_dir).collect()
    assert {row.doc_id for row in aligned} == set(docs)
    assert all(re.fullmatch("[0-9a-f]{64}" if row.n_a else "", row.groups_sha256) for row in aligned)
    vectors = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    clusters, _ = brute_clusters(vectors, 8, 10, 64, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in queries.vector_clusters(spark, small_dir).collect()} == clusters
