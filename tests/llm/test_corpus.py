"""Corpus operators against brute force on small invented tables.

All texts are made up for the tests: random letters, odd white space, and a few
invented insults and damaged files that stand for real ones.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from factorlake.llm import (byte_pieces, components, mixing, ngram_scores, quality, simhash, simple8b, token_files,
                            toxicity, url_rules, vector_topk, warc)

ODD_TEXTS = [None, "", " ", "\n", "  lead", "trail  ", "a  b\n\nc \n d", "<|endoftext|> x<|endoftext|>y don't we'll 's",
             "é 　x  y\u0085 z\x1c\x1d a\x1fb", "日本語 テスト a,b.c;d'x \"q\" (z) 12a3 ½", "😀 😀a '' ' s", "a" * 5000,
             "word " * 3000, "one two three", "One  two\tthree"]


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_texts(count: int, seed: int = 0) -> list[str]:
    start = np.random.default_rng(seed)
    stock = ["".join(start.choice(list("abcdéÄ.,"), start.integers(1, 12))) for _ in range(300)]
    return [" ".join(start.choice(stock, start.integers(0, 120))) + "\n" for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, random ones, copies and near copies; a column with a name that operators use too."""
    texts = ODD_TEXTS + random_texts(60)
    texts += texts[20:30] + [text.replace("a", "b", 1) for text in texts[20:30]]
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 4}", "mine") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("ids", [np.arange(5000) * 7 % 50_257, np.zeros(3000, int), np.array([0]), np.array([], int),
                                 np.uint64(2) ** np.arange(64, dtype=np.uint64), np.full(1500, 2**64 - 1, np.uint64)])
def test_packed_ids_come_back(ids):
    packed, offsets = simple8b.encode(ids)
    assert simple8b.decode(packed, offsets, len(ids)).tolist() == ids.tolist()


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0
    files = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), end_id=2)
    found = {row.doc_id: row for row in token_files.read_token_files(files).collect()}
    assert len(found) == len(texts)
    for number in sorted(texts):
        wanted = [*tokenizer.encode(texts[number] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[number].ids, "<u4").tolist() == wanted
        assert found[number].start == start
        start += len(wanted)
    path = files.orderBy("place").first().path
    assert token_files.read_document(path, 3).tobytes() == bytes(found[3].ids)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), vocabulary("byte_bpe_50k.json"), 2)).count() == 0


def test_byte_pieces_equal_the_rank_tokenizer_and_decode(docs, texts):
    import tiktoken
    tokens = byte_pieces.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    exact = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for row in byte_pieces.encode_decode(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        assert row.ids == exact.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row.size == "mine"


def fingerprint(text: str | None) -> int:
    found = words(text, lower=True)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_classes_lose_no_link(docs, texts):
    prints = {number: fingerprint(text) for number, text in texts.items()}
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], np.uint64)
    near, label = np.bitwise_count(values[:, None] ^ values[None]) <= 3, ids
    while True:
        least = np.where(near, label[None], 1 << 60).min(axis=1)
        if (least == label).all():
            break
        label = least
    wanted = {(int(i), f"{int(v):016x}", int(c)) for i, v, c in zip(ids, values, label, strict=True)}
    assert {tuple(row) for row in simhash.near_duplicates(docs).collect()} == wanted
    kept = {row.doc_id for row in simhash.one_of_each(docs).select("doc_id").collect()}
    assert kept == set(label.tolist())


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = random_texts(4, seed=8)
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (5, four), (5, four)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (None, three), (5, four)])


def test_tiles_find_links_across_their_edges():
    start = np.random.default_rng(3)
    values = np.unique(np.concatenate([np.uint64(1) << start.integers(0, 16, 700).astype(np.uint64) | np.uint64(k) << np.uint64(20) for k in range(3)]))
    bits = np.bitwise_count(values).astype(int)
    order = np.lexsort((values, bits))
    values, bits = values[order], bits[order]
    left, right = simhash.tile_links(np.zeros(len(values), np.uint64), bits, values, 0, 3)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 3, 1))
    a, b = simhash.spanning(values[near[:, 0]], values[near[:, 1]])
    assert dict(zip(*simhash.spanning(left, right), strict=True)) == dict(zip(a, b, strict=True))


def test_components_of_chains_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, None), (300, 301), (301, 300)]
    found = {row.node: row.component for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mixed_documents_stand_in_the_order_of_their_slots(spark):
    """Whole documents follow the slots of their first words, through all parts of the output."""
    docs = spark.range(3000).selectExpr("if(id % 500 = 7, null, id) as doc_id", "repeat('word ', int(id % 90)) as text",
                                        "case when id % 3 > 0 then 'a' when id % 2 = 0 then 'b' end as source", "id as number")
    slots = {}
    for row in mixing.Mix(docs, block=64).pieces.where("first_word = 0").collect():
        key = (row.number, row.doc_id, row.round)
        slots[key] = min(slots.get(key, row.slot), row.slot)
    size = Counter((row.source, row.doc_id) for row in docs.collect())
    sources = ["a", "b", None]
    wanted = [slot for (number, doc, _), slot in slots.items() for _ in range(size[sources[number], doc])]
    found = mixing.mixed_documents(docs, block=64).collect()
    assert len(found) == len(wanted)
    places, seen = [], Counter()
    for row in found:
        of = sources.index(row.source)
        seen[row.number] += 1
        places.append(slots[of, row.doc_id, seen[row.number] - 1])
    assert places == sorted(wanted)


def test_mix_meets_the_targets(docs, texts):
    sources = {row.doc_id: row.source for row in docs.collect()}
    sizes = defaultdict(int)
    for number, text in texts.items():
        sizes[sources[number]] += len(words(text))
    mix = mixing.Mix(docs, block=64)
    taken, targets = defaultdict(int), {}
    found = mix.taken().collect()
    for row in found:
        assert row["size"] == len(words(texts[row.doc_id])) and 0 <= row.taken <= 3 * row["size"]
        taken[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    assert len(found) == len(texts)
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 3 * sizes[s] for s in sizes)
    assert abs(sum(taken.values()) - sum(sizes.values())) <= len(sizes)
    assert sorted(mixing.Mix(docs, block=64).taken().collect()) == sorted(found)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.Mix(docs.limit(0)).taken().count() == 0


def test_targets_stop_at_the_cap():
    assert mixing.target_sizes([100, 100, 1], [1, 1, 8]) == [99.0, 99.0, 3.0]
    assert mixing.target_sizes([0, 0], [1, 2]) == [0.0, 0.0]


def test_archives_reject_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n"  # a made-up record within a page
    pages = [(1, "http://a\r\nWARC/1.1\r\n", "x" * 30 + inner * 20), (2, None, None), (3, "http://b/ü", ""), (5, "u", "y" * 200), (4, "u", "y" * 200),
             (6, "v", "z" * 50), (7, "v", "z" * 50), (8, "w", "ü" * 70_000), (None, "n", "y" * 200)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    found = {row.page_id: row for row in warc.read_archives(archives, range_bytes=5000).collect()}
    assert len(found) == len(pages)
    for number, url, html in pages:
        payload, row = (html or "").encode(), found[number]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 4) if number == 5 else ("response", None))
        if number != 5:
            assert warc.read_payload(row.archive, row.payload_offset, row.payload_bytes) == payload


def test_versions_of_a_page_are_records_of_their_own(spark):
    pages = [(1, "x" * 200), (2, "y" * 200), (3, "x" * 200), (3, "new" * 99), (4, "x" * 200), (4, "y" * 200)]
    archives = warc.write_archives(spark.createDataFrame([(number, "u", html) for number, html in pages], "page_id long, url string, html string"))
    found = warc.read_archives(archives).select("page_id", "payload_digest", "refers_to").collect()
    wanted = zip(pages, (None, None, 1, None, 1, 2), strict=True)
    assert Counter(map(tuple, found)) == Counter((number, hashlib.sha256(html.encode()).hexdigest(), first) for (number, html), first in wanted)


def test_headers_of_any_length_are_read(spark):
    pages = [(1, "http://a/", "x" * 200), (2, "http://b/" + "ü" * 30_000, "y" * 200), (3, "http://c/WARC/1.1", "WARC/1.1\r\n" * 30_000), (4, "http://d/", "z")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    for size in (1000, 50_000, 1 << 25):
        found = warc.read_archives(archives, range_bytes=size).select("page_id", "url", "payload_bytes").collect()
        assert sorted(map(tuple, found)) == [(number, url, len(html)) for number, url, html in pages]


def test_a_broken_archive_is_an_error(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    for name, data in (("cut", record * 2 + record[:-6]), ("other", b"no archive"), ("gap", record + b"-" + record)):  # deliberately broken for the test
        (tmp_path / name).write_bytes(data)
        archives = spark.createDataFrame([(f"file://{tmp_path / name}", len(data))], "path string, bytes long")
        with pytest.raises(Exception, match="do not lead to its end"):
            warc.read_archives(archives)


def test_document_form(docs, texts):
    ratios = quality.log_ratios(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    for row in quality.judged(docs, ratios).select("doc_id", "quality.*").collect():
        text = texts[row.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert row.kept <= (not row.base_failed)


def test_unlike_text_is_rejected(spark):
    start = np.random.default_rng(5)
    good = [(i, " ".join(start.choice(["the", "sun", "is", "warm", "and", "rain", "falls", "on", "us"], 80))) for i in range(80)]
    junk = [(100 + i, " ".join(start.choice(["%%", "$x", "||", "buy", "#1", "now", "!!", "*o*", "&&"], 80))) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    ratios = quality.log_ratios(docs, docs.where("doc_id < 40").select("doc_id"))
    rows = quality.judged(docs, ratios).select("doc_id", "quality.*").collect()
    assert {row.doc_id for row in rows if row.score >= quality.LEAST_SCORE} == set(range(80))
    assert all(row.kept == (row.doc_id < 80 and not row.base_failed) for row in rows)


def test_trust_in_other_documents_takes_no_place(spark):
    docs = spark.createDataFrame([(i, "the sun is warm" if i % 2 else "buy now buy") for i in range(40)], "doc_id long, text string")
    trusted = docs.where("doc_id % 2 = 1").select("doc_id")
    others = spark.range(1000, 3000).select(F.col("id").alias("doc_id"))
    assert (quality.log_ratios(docs, trusted.unionByName(others), trusted_limit=20) == quality.log_ratios(docs, trusted)).all()


def test_toxic_words_are_found_in_new_spellings(spark):
    start = np.random.default_rng(6)
    plain = ["".join(start.choice(list("aeioulmnrst"), start.integers(3, 8))) for _ in range(400)]
    insults = ["grobnik", "grobnikov", "grobnikest", "zwackel", "zwackeln"]  # invented insults

    def text(toxic: bool, extra: list[str]) -> str:
        found = list(start.choice(plain, 60))
        return " ".join(found + list(start.choice(extra, 3)) * toxic)

    rows = [(i, text(i % 4 == 0, insults), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    new = [(i, text(i % 2 == 0, ["Grobniks", "grobnikx", "Zwackelt"])) for i in range(60)] + [(100, None), (101, "")]
    found = spark.createDataFrame(new, "id long, text string").select("id", toxicity.toxicity_column(F.col("text"), model).alias("score")).collect()
    hits = [(row.score >= 0.3) == (row.id % 2 == 0) for row in found if row.id < 100]
    assert np.mean(hits) > 0.9
    assert all(0 <= row.score <= 1 for row in found)


def test_labels_of_other_documents_take_no_place_in_the_sample(spark):
    rows = [(i, "the grobnik shouts" if i % 2 else "the sun shines", i % 2) for i in range(40)]  # an invented insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    others = spark.range(1000, 9000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").unionByName(others), toxic_limit=20, clean_limit=20)
    found = docs.select("toxic", toxicity.toxicity_column(F.col("text"), model).alias("score")).collect()
    assert all((row.score >= 0.3) == row.toxic for row in found)


@pytest.mark.parametrize("known", ["false", "toxic = 1", "doc_id < 2"])
def test_an_untrained_model_finds_nothing_toxic(spark, known):
    docs = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where(known).select("doc_id", "toxic"))
    found = docs.select(toxicity.toxicity_column(F.col("text"), model).alias("score")).collect()
    assert all(0 <= row.score < 0.01 for row in found)


def test_ngrams_take_no_more_room_in_many_parts():
    start = np.random.default_rng(7)  # made-up words, a few of them frequent
    hashes = ngram_scores.mix((start.zipf(1.3, 400_000) % 10**6).astype(np.uint64) + np.uint64(1))
    first = np.arange(0, len(hashes) + 1, 400)
    found, counts = np.unique(hashes, return_counts=True)
    numbers = ngram_scores.Numbers(np.append(ngram_scores.NOTHING, found[counts > 2]))
    sizes, ngrams = [], []
    for parts in (4, 250):
        rows = list(ngram_scores.slice_ngrams(hashes, first, 3, parts, numbers))
        sizes.append(sum(len(x) for row in rows for x in row[3:]))
        names = ["trie", "pairs", "ngrams", *ngram_scores._NGRAMS]
        one, two, follow, three, times = ngram_scores.joined_ngrams(pa.table(dict(zip(names, zip(*rows), strict=True))), numbers)
        every = np.stack([np.repeat(one, follow), np.repeat(two, follow), three, times.astype(np.uint64)])
        ngrams.append(every[:, np.lexsort(every)])
    assert (ngrams[0] == ngrams[1]).all() and ngrams[0][3].sum() == len(hashes)
    assert sizes[1] < 1.5 * sizes[0]


def test_language_model_is_exact_where_it_counts(spark, docs, texts):
    model = ngram_scores.learn(docs.where("doc_id % 3 != 0").select("text"), parts=5)
    counts = Counter()
    for number, text in texts.items():
        if number % 3:
            counts.update([*words(text, lower=True), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, distinct)
    for row in docs.select("doc_id", ngram_scores.score_column(F.col("text"), model).alias("found")).select("doc_id", "found.*").collect():
        tokens = [*words(texts[row.doc_id], lower=True), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0


def test_model_probabilities_sum_to_one(spark):
    model = ngram_scores.learn(spark.createDataFrame([("a b a c",), ("a b",), ("b b c a",), (None,)], "text string"), parts=2)
    known = ngram_scores.hash_spans(np.frombuffer(b"abc?", np.uint8), np.arange(4), np.arange(4) + 1)
    every = np.append(known, ngram_scores.END)
    for context in every:
        pairs = np.column_stack([np.full(5, context), every]).ravel()
        _, _, shares = ngram_scores.Scorer(model)(pairs, np.array([0, len(pairs)]))
        assert math.isclose(shares[1::2].sum(), 1, rel_tol=1e-6)


def discounted(counts: Counter) -> dict:
    """Counts less what their number of n-grams takes off, by plain arithmetic."""
    one, two, three, four = (max(1, sum(c == n for c in counts.values())) for n in (1, 2, 3, 4))
    share = one / (one + 2 * two)
    off = [min(max(x, 0.1), top) for x, top in zip((1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three), (0.95, 1.9, 2.9))]
    return {gram: c - off[min(c, 3) - 1] for gram, c in counts.items()}


def brute_force_scores(trained: list, asked: list) -> list[float]:
    """The order-3 model with dictionaries, and the precision that files keep."""
    single, double, triple = Counter(), Counter(), Counter()
    for text in trained:
        tokens = [*words(text, lower=True), None]
        single.update(tokens)
        double.update(zip([None, *tokens], tokens))
        triple.update(zip([None, *tokens], tokens, tokens[1:]))
    total = sum(single.values())
    held = {pair: 10 ** (math.floor(math.log10(c) * 20) / 20) for pair, c in discounted(double).items()}
    share = {gram: 10 ** (-math.ceil(-math.log10(c / double[gram[:2]]) * 25) / 25) for gram, c in discounted(triple).items()}
    used, used_after = Counter(), Counter()
    for (b, _), c in held.items():
        used[b] += c
    for (a, b, _), c in share.items():
        used_after[a, b] += c
    scores = []
    for text in asked:
        tokens, score = [*words(text, lower=True), None], 0.0
        for place, w in enumerate(tokens):
            b = tokens[place - 1] if place else None
            p = (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
            if single[b]:
                p = held.get((b, w), 0) / single[b] + (1 - used[b] / single[b]) * p
            if place:
                a = tokens[place - 2] if place > 1 else None
                p = share.get((a, b, w), 0) + (1 - used_after[a, b]) * p
            score += math.log10(p)
        scores.append(score)
    return scores


def test_three_word_model_equals_brute_force(spark, docs, texts):
    model = ngram_scores.learn(docs.where("doc_id % 3 != 0").select("text"), order=3, parts=1)
    asked = docs.select("doc_id", ngram_scores.score_column(F.col("text"), model)["score"].alias("score")).collect()
    wanted = brute_force_scores([text for number, text in texts.items() if number % 3], [texts[row.doc_id] for row in asked])
    assert np.allclose([row.score for row in asked], wanted, rtol=1e-5)


def test_probabilities_after_two_words_sum_to_one(spark):
    rows = spark.createDataFrame([("a b a c",), ("a b",), ("b b c a",), ("a b a b a a",), (None,)], "text string")
    model = ngram_scores.learn(rows, order=3, parts=3)
    known = ngram_scores.hash_spans(np.frombuffer(b"abc?", np.uint8), np.arange(4), np.arange(4) + 1)
    every = np.append(known, ngram_scores.END)
    for a in known:
        for b in known:
            runs = np.column_stack([np.full(5, a), np.full(5, b), every]).ravel()
            _, _, shares = ngram_scores.Scorer(model)(runs, np.arange(0, 16, 3))
            assert math.isclose(shares[2::3].sum(), 1, rel_tol=1e-6)


def test_model_of_nothing_knows_no_word(spark):
    model = ngram_scores.learn(spark.createDataFrame([], "text string"), order=3)
    row = spark.createDataFrame([("a b",)], "text string").select(ngram_scores.score_column(F.col("text"), model).alias("s")).first().s
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0) and math.isclose(row.score, row.base_score)


def test_nearest_vectors_are_exact(spark):
    start = np.random.default_rng(8)
    rows = [(i, [float(x) for x in start.integers(-8, 8, 6) / 16]) for i in range(900)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf"), 1.0]), (904, []), (905, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    fine = {i: np.array([math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, v in rows if i < 900 or i > 903}
    wanted = set()
    for query in (i for i in fine if i % 50 == 0 or i > 903):
        best = sorted((-int(fine[query] @ v), i) for i, v in fine.items() if i != query)[:5]
        wanted |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    asked = vectors.where("vec_id % 50 = 0 or vec_id > 903")
    found = vector_topk.top_k(vectors.repartition(7), asked.unionByName(asked), k=5).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted)


def test_aliases_take_decisions_and_allow_goes_first(spark):
    pages = spark.createDataFrame([
        (1, "http://X.bad.com/a?q"), (2, "https://one.org/"), (3, "https://two.org/#top"), (4, "http://good.bad.com/ok/1"), (5, "http://three.org/"),
        (6, "http://bad.com.org/"), (7, None), (8, "no address"), (9, "http://four.org/")], "page_id long, url string")
    links = spark.createDataFrame([("http://X.bad.com/a?q", "https://one.org/"), ("https://one.org/", "https://two.org/"),
                                   ("http://three.org/", "http://good.bad.com/ok/1"), ("http://three.org/", "http://bad.com/x"),
                                   ("http://four.org/", None)], "from_url string, to_url string")
    found = url_rules.judge_urls(pages, [("bad.com/", "block"), ("good.bad.com/ok/", "allow")], links)
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found.collect()} == {
        1: ("x.bad.com", "/a", "bad.com/", "block"), 2: ("one.org", "/", None, "block"), 3: ("two.org", "/", None, "block"),
        4: ("good.bad.com", "/ok/1", "good.bad.com/ok/", "allow"), 5: ("three.org", "/", None, "allow"),
        6: ("bad.com.org", "/", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("four.org", "/", None, "allow")}


def test_canonical_links_are_read_from_pages(spark):
    pages = spark.createDataFrame([
        ("http://a.org/x?s=1", '<link href="/x" rel="canonical">'), ("http://b.org/", "<meta http-equiv=refresh content='0; url=http://c.org/'>"),
        ("http://d.org/", "<p>nothing canonical</p>"), ("http://e.org/", None)], "url string, html string")
    assert {tuple(row) for row in url_rules.canonical_links(pages).collect()} == {("http://a.org/x?s=1", "http://a.org/x"), ("http://b.org/", "http://c.org/")}


def test_relative_links_start_from_the_page(spark):
    targets = ["//n.org/p", "page.html", "/x/./y", "../up", "../../../up?a=../b", "sub/..", ".", "?q=1", "https://n.org/a/../b", "a.b/c:d"]
    urls = ["http://a.org/d/e/f?s=/1#t", "https://a.org", "http://a.org/d/"]
    rows = [(url, to) for url in urls for to in targets]
    found = spark.createDataFrame(rows, "url string, target string").select("url", "target", url_rules.resolved(F.col("target"), F.col("url")))
    wanted = {(url, to): "https://n.org/b" if to.startswith("https") else urljoin(url, to) for url, to in rows}
    assert {(url, to): full for url, to, full in found.collect()} == wanted
    html = [("http://a.org/d/e", '<meta content="0; url=f" http-equiv="refresh">'), ("http://b.org/", '<link rel="canonical" href="//c.org/x">')]
    links = url_rules.canonical_links(spark.createDataFrame(html, "url string, html string")).collect()
    assert {tuple(row) for row in links} == {("http://a.org/d/e", "http://a.org/d/f"), ("http://b.org/", "http://c.org/x")}


def test_a_batch_of_empty_texts():
    empty = pa.array([None, "", None], pa.string())
    assert simhash.fingerprints(empty).tolist() == [0, 0, 0]
    assert simhash.fingerprints(pa.array([], pa.string())).tolist() == []
