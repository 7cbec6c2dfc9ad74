"""A trie of n-grams in Elias-Fano levels, read through memory maps.

The first level has words, the second the successors of each word, the third
what follows such a pair. A level's keys form one ascending sequence, because a
key is relative to its context: the context's successors take the places from
`begin` to before `end`, and a successor's hash says where in that range it is
expected. An Elias-Fano sequence keeps the places in unary and the rest of the
hash in 32 plain bits, so the search for a successor goes straight to its place
and compares the one or two keys there. The ranges are an ascending sequence of
pointers, kept the same way.

Pairs are dealt out to several tries, so that those of a frequent word are not
all in one. A trie knows a pair's discounted count, and of what follows a pair
the part of the smoothed probability that comes from its own count, both
quantised, with the weight of the shorter context. What all tries hold of a word
is summed up in a `Words` file. See `ngram_scores` for the formula.
"""

from __future__ import annotations

import json

import numpy as np

_ONE = np.uint64(1)

#: Steps of the base-10 logarithm in which probabilities and counts are kept.
STEPS = 25
COUNT_STEPS = 20

#: The code of a discounted count of 1. Lower codes are for counts down to 0.05.
CODE_OF_ONE = 27

#: Stands for the successor of a pair that nothing follows.
NOTHING = np.uint64(0)


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The position of the set bit number `ranks` (from 0) in each word."""
    at, ranks = np.zeros(len(words), np.uint64), ranks.astype(np.uint8)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((words >> at) & np.uint64((1 << width) - 1))
        beyond = ranks >= low
        ranks = ranks - low * beyond
        at += beyond.astype(np.uint64) * np.uint64(width)
    return at.astype(np.int64)


class EliasFano:
    """An ascending sequence: high parts in unary, `low` as plain numbers."""

    def __init__(self, bits: np.ndarray, ones: np.ndarray, low: np.ndarray):
        self.bits, self.ones, self.low = bits, ones, low
        self._zeros = None

    @staticmethod
    def parts(high: np.ndarray, low: np.ndarray, top: int) -> dict[str, np.ndarray]:
        """The arrays of a sequence whose high parts are all below `top`."""
        flags = np.zeros(-(-(len(high) + top + 1) // 64) * 64, np.uint8)
        flags[high + np.arange(len(high))] = 1
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        return {"bits": bits, "ones": np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.uint32)[:-1])).astype(np.uint32), "low": low}

    def high(self, numbers: np.ndarray) -> np.ndarray:
        """The high parts of the given members."""
        word = np.searchsorted(self.ones, numbers, side="right") - 1
        return word * 64 + _select(self.bits[word], numbers - self.ones[word]) - numbers

    def first(self, high: np.ndarray) -> np.ndarray:
        """The number of members whose high part is smaller."""
        if self._zeros is None:
            self._zeros = np.arange(len(self.ones), dtype=np.int64) * 64 - self.ones
        before = np.maximum(high - 1, 0)
        word = np.searchsorted(self._zeros, before, side="right") - 1
        position = word * 64 + _select(~self.bits[word], before - self._zeros[word])
        return np.where(high > 0, position + 1 - high, 0)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of the member with these parts, or -1."""
        at, found = self.first(high), np.full(len(high), -1)
        if not len(self.low):
            return found
        place, live = at + high, np.arange(len(high))  # `place` is the member's bit
        while len(live):
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            here = ((self.bits[word] >> bit) & _ONE).astype(bool)
            live, at, place = live[here], at[here], place[here]
            hit = self.low[at] == low[live]
            found[live[hit]] = at[hit]
            on = ~hit
            live, at, place = live[on], at[on] + 1, place[on] + 1
        return found


def expected(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of each successor within its context's range."""
    return begin + ((hashes >> np.uint64(32)) * (end - begin).astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 1, 2, and 3 or more, from how many n-grams
    have each of the counts 1 to 4."""
    one, two, three, four = (max(1, int((counts == n).sum())) for n in (1, 2, 3, 4))
    share = one / (one + 2 * two)
    return np.clip([1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three], [0.1, 0.1, 0.1], [0.95, 1.9, 2.9])


def discounted(counts: np.ndarray) -> np.ndarray:
    return counts - discounts(counts)[np.minimum(counts, 3) - 1]


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def probability(codes: np.ndarray) -> np.ndarray:
    return _SHARES[codes]


def amount(codes: np.ndarray) -> np.ndarray:
    return _AMOUNTS[codes]


_SHARES = np.append(10.0 ** (-np.arange(255) / STEPS), 0.0)
_AMOUNTS = 10.0 ** ((np.arange(256) - CODE_OF_ONE) / COUNT_STEPS)


def _keys(name: str, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """A level's keys, sorted by hash within the range of each one's context."""
    return {f"{name}.{key}": value for key, value in EliasFano.parts(expected(hashes, begin, end), low_bits(hashes), len(hashes)).items()}


def _root(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return _keys("words", hashes, np.zeros(len(hashes), np.int64), np.full(len(hashes), len(hashes)))


def _ranges(name: str, ends: np.ndarray) -> dict[str, np.ndarray]:
    return {f"{name}.{key}": value for key, value in EliasFano.parts(ends >> 8, (ends & 255).astype(np.uint8), (int(ends[-1]) >> 8) + 1).items()}


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    head, data, at = {}, [], 0
    for name, values in arrays.items():
        raw = np.ascontiguousarray(values).tobytes()
        head[name] = [values.dtype.str, at, len(values)]
        data.append(raw + bytes(-len(raw) % 8))
        at += len(data[-1])
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    return len(text).to_bytes(8, "little") + text + b"".join(data)


def build(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, third: np.ndarray,
          counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A trie file of pairs (first, second) of word hashes and the words that
    follow them: `sizes` says how many of `third` and `counts` are a pair's. Pairs
    may repeat, but all that follows a pair must be given. Also returns what it
    holds of each first word: the hash, the count and the discounted count."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = runs(first, second)
    number = np.empty(len(order), np.int64)
    number[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    first, second = first[new], second[new]

    owner = np.repeat(number, sizes)
    order = np.lexsort((third, owner))
    owner, third, counts = owner[order], third[order], counts[order].astype(np.int64)
    new = runs(owner, third)
    owner, third, counts = owner[new], third[new], np.add.reduceat(counts, new)
    pairs = np.add.reduceat(counts, runs(owner))
    follows = third != NOTHING
    owner, third, counts = owner[follows], third[follows], counts[follows]
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(pairs)))))
    codes = np.minimum(np.ceil(-np.log10(discounted(counts) / pairs[owner]) * STEPS), 255).astype(np.uint8)  # never more than the share
    rest = 1 - np.bincount(owner, probability(codes), minlength=len(pairs))
    arrays = _keys("thirds", third, ends[owner], ends[owner + 1]) | _ranges("ends", ends) | {"codes": codes, "rest": rest.astype(np.float32)}

    begin = runs(first)
    ends = np.append(begin, len(first))
    size = np.diff(ends)
    amounts = np.minimum(np.floor(np.log10(discounted(pairs)) * COUNT_STEPS) + CODE_OF_ONE, 255).astype(np.uint8)
    arrays |= (_root(first[begin]) | _ranges("pointers", ends) | {"amounts": amounts}
               | _keys("seconds", second, np.repeat(begin, size), np.repeat(begin + size, size)))
    return _packed(arrays), first[begin], np.add.reduceat(pairs, begin), np.add.reduceat(amount(amounts), begin)


def build_words(words: np.ndarray, counts: np.ndarray, kept: np.ndarray) -> tuple[bytes, dict[str, int]]:
    """A file of what all tries together hold of each word, and its totals."""
    order = np.argsort(words, kind="stable")
    words, new = words[order], runs(words[order])
    total = np.add.reduceat(counts[order], new)
    rest = 1 - np.add.reduceat(kept[order], new) / total
    return _packed(_root(words[new]) | {"counts": total, "rest": rest}), {"tokens": int(total.sum()), "words": len(new)}


class _File:
    """Arrays over mapped bytes; only what is looked up is read."""

    def __init__(self, data: np.ndarray):
        size = int(data[:8].view(np.uint64)[0])
        self.parts = {name: np.frombuffer(data, kind, count, 8 + size + at) for name, (kind, at, count) in json.loads(bytes(data[8:8 + size])).items()}
        self.words = self.sequence("words")

    def sequence(self, name: str) -> EliasFano:
        return EliasFano(*(self.parts[f"{name}.{key}"] for key in ("bits", "ones", "low")))

    def word(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        count = len(self.words.low)
        return self.words.find(expected(hashes, np.zeros(len(hashes), np.int64), np.full(len(hashes), count)), low_bits(hashes))


class Words(_File):
    """Each word's count and the weight of single words after it."""

    def __init__(self, data: np.ndarray):
        super().__init__(data)
        self.counts, self.rest = self.parts["counts"], self.parts["rest"]


def _range(pointers: EliasFano, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the successors of each context begin and end."""
    return tuple(pointers.high(n) << 8 | pointers.low[n] for n in (numbers, numbers + 1))


class Trie(_File):
    """The pairs of one trie file and what follows them."""

    def __init__(self, data: np.ndarray):
        super().__init__(data)
        self.codes, self.rest, self.amounts = (self.parts[name] for name in ("codes", "rest", "amounts"))
        self.pointers, self.seconds, self.ends, self.thirds = (self.sequence(name) for name in ("pointers", "seconds", "ends", "thirds"))

    def pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1."""
        number, found = self.word(first), np.full(len(first), -1)
        known = np.flatnonzero(number >= 0)
        found[known] = self.seconds.find(expected(second[known], *_range(self.pointers, number[known])), low_bits(second[known]))
        return found

    def range(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words after each pair begin and end."""
        return _range(self.ends, pairs)

    def share(self, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The part of each word's probability that its count in this range gives."""
        found = self.thirds.find(expected(hashes, begin, end), low_bits(hashes))
        return np.where(found < 0, 0.0, probability(self.codes[found])) if len(self.codes) else np.zeros(len(hashes))
