"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word, its selector, say how many ids it holds and how
wide they are; the other 60 bits hold the ids, the first one lowest. Ids of
more than 60 bits escape: a word of selector 0 holds the low 60 bits and the
next one, of selector 15, the rest. Ids are packed in blocks of a fixed number,
and the offset of each block's first word is kept, so blocks are encoded side
by side and any of them can be decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

#: Ids in a word by selector: one escaped id, then 1 to 60 ids, then the rest of an escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 4])

_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most ids from there on.
    `ids` has a row for each block, with 60 zeros behind its ids.

    Where a run of ids fits into a word, so do its shorter beginnings, which
    get more bits for each id; the selector is thus the number of runs that fit.
    """
    size = ids.shape[1] - 60
    best = np.zeros((len(ids), size), np.uint8)
    largest = {1: ids}
    for selector in range(1, 15):
        count = int(COUNTS[selector])
        if count > 1:  # the maximum of a run is that of two shorter runs that cover it
            half = max(n for n in largest if n < count <= 2 * n)
            whole = largest[half]
            largest[count] = np.maximum(whole[:, :whole.shape[1] - (count - half)], whole[:, count - half:])
        fits = largest[count][:, :size] < (1 << int(WIDTHS[selector]))
        if not fits.any():
            break
        best += fits
    return best


def _encode(ids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of some blocks, and how many words each block has."""
    blocks = -(-len(ids) // block)
    room = np.zeros((blocks, block + 60), np.uint32 if ids.max() < 2**32 else np.uint64)
    whole = len(ids) // block
    room[:whole, :block] = ids[:whole * block].reshape(whole, block)
    room[whole:, :len(ids) - whole * block] = ids[whole * block:]
    best = _selectors(room)

    ends = np.full(blocks, block)
    ends[-1] = len(ids) - (blocks - 1) * block
    starts = np.full((block, blocks), -1, np.int32)  # of each block's words
    at, live = np.zeros(blocks, np.int64), np.arange(blocks)
    best, below = best.ravel(), np.arange(blocks) * block
    for step in range(block):  # all blocks advance by one word
        starts[step, live] = at[live]
        at[live] += COUNTS[best[below[live] + at[live]]]
        if (at >= ends).any():
            live = np.flatnonzero(at < ends)
            if not len(live):
                break
    starts = starts[:step + 1].T
    used = starts >= 0
    owner = np.repeat(np.arange(blocks), used.sum(axis=1))
    start = starts[used].astype(np.int64)
    selector = best[below[owner] + start]

    room = room.ravel()
    start += owner * (block + 60)
    words = selector.astype(np.uint64) << np.uint64(60)
    for kind in np.unique(selector):
        chosen = np.flatnonzero(selector == kind)
        first, packed = start[chosen], np.zeros(len(chosen), np.uint64)
        for place in range(COUNTS[kind]):
            packed |= (room[first + place].astype(np.uint64) & _PAYLOAD) << np.uint64(place * WIDTHS[kind])
        words[chosen] |= packed
    escaped = np.flatnonzero(selector == 0)
    if len(escaped):
        rest = (room[start[escaped]].astype(np.uint64) >> np.uint64(60)) | (np.uint64(15) << np.uint64(60))
        words, owner = np.insert(words, escaped + 1, rest), np.insert(owner, escaped + 1, owner[escaped])
    return words, np.bincount(owner, minlength=blocks)


def encode(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The words of all ids, and the offset of each block's first word (one
    more than blocks)."""
    parts = [_encode(ids[low:low + 512 * block], block) for low in range(0, len(ids), 512 * block)]
    words = np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in parts)])
    return words, np.concatenate(([0], *(counts for _, counts in parts))).cumsum()


def decode(words: np.ndarray, offsets: np.ndarray, count: int, block: int = BLOCK) -> np.ndarray:
    """The first `count` ids of the blocks whose words begin at `offsets`."""
    blocks = len(offsets) - 1
    if not blocks:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(blocks), np.diff(offsets))
    start = before - before[offsets[:-1]][owner] + owner * (block + 60)
    out = np.zeros(blocks * (block + 60), np.uint64)
    for kind in np.unique(selector):
        chosen = np.flatnonzero(selector == kind)
        mask = np.uint64((1 << int(WIDTHS[kind])) - 1)
        for place in range(COUNTS[kind]):
            out[start[chosen] + place] = (words[chosen] >> np.uint64(place * WIDTHS[kind])) & mask
    escaped = np.flatnonzero(selector == 0)
    out[start[escaped]] |= (words[escaped + 1] & np.uint64(15)) << np.uint64(60)
    return out.reshape(blocks, block + 60)[:, :block].ravel()[:count]
