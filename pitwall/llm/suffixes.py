"""Find strings of a given length that occur more than once in a text, from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

# Bytes that UTF-8 never has: one between texts, and one at the very end.
BETWEEN, END = 0xFE, 0xFF
RANKS_OF_THREE = (1 << 21) - 2   # in texts up to this size, three ranks fit in one 64-bit key


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, sorted by their first ``depth`` bytes.

    The text must end with a byte it has nowhere else. Each round triples the
    length by which suffixes are sorted (doubles it in large texts) and only looks
    at those still tied.
    """
    size = len(text)
    small = size <= RANKS_OF_THREE
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    key = padded[:size].copy()
    for step in range(1, 8):
        key = (key << np.uint64(8)) | padded[step:step + size]
    order, slots = np.arange(size), np.arange(size)
    rank = np.zeros(size + depth + 1, np.int64)   # past the end: below all others
    known = 8
    while True:
        by_key = np.argsort(key)
        order[slots] = order[slots][by_key]
        key = key[by_key]
        opens = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(opens, slots, 0)) + 1
        slots = slots[~(opens & np.append(opens[1:], True))]
        if known >= depth or not len(slots):
            return order
        longer = min((3 if small else 2) * known, depth)
        last = longer - known
        at = order[slots]
        key = (rank[at] << 42) | (rank[at + min(known, last)] << 21) | rank[at + last] if small else (rank[at] << 31) | rank[at + last]
        known = longer


def prefix_bounds(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` differs from the one before it in its first ``length`` bytes.

    Intervals of suffixes that begin with the same string are extended by the byte
    before them, shortest strings first. An interval that ends where no other has
    ended yet gives the common prefix at its end, which is as long as the string it
    came from. Prefixes are thus found by increasing length, and those of
    ``length`` bytes or more are never looked at.
    """
    size = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    extended = np.empty(size, np.int32)   # the suffix one byte longer
    extended[by_byte] = np.arange(size, dtype=np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(size, size, np.int32), np.full(size, -1, np.int32)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]

    bounds = np.zeros(size + 1, bool)
    bounds[[0, size]] = True
    first, last = np.array([0], np.int32), np.array([size - 1], np.int32)
    for _ in range(length):
        sizes = last - first + 1
        slots = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(first - (np.cumsum(sizes, dtype=np.int32) - sizes), sizes)
        # Where each byte comes first and last before an interval's suffixes. Strings of one
        # length have intervals apart from each other, so that both sort alike.
        opening = np.sort(extended[slots[preceding[slots] < np.repeat(first, sizes)]])
        closing = np.sort(extended[slots[following[slots] > np.repeat(last, sizes)]])
        new = ~bounds[closing + 1]
        first, last = opening[new], closing[new]
        if not len(first):
            break
        bounds[last + 1] = True
    return bounds[:-1]


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere.

    Elsewhere may be in the same text, in another, or in another copy of the same;
    ``copies`` says how many there are of each.
    """
    joined = np.frombuffer(bytes([BETWEEN]).join(texts) + bytes([END]), np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes + 1) - sizes - 1
    starts = np.maximum(sizes - length + 1, 0)
    weight = np.zeros(len(joined), np.int64)
    weight[np.arange(starts.sum()) + np.repeat(offsets - (np.cumsum(starts) - starts), starts)] = np.repeat(copies, starts)

    order = suffix_order(joined, length)
    opens = np.flatnonzero(prefix_bounds(joined, order, length))
    often = np.add.reduceat(weight[order], opens) > 1
    repeated = np.zeros(len(joined), bool)
    repeated[order] = np.repeat(often, np.diff(np.append(opens, len(joined))))
    return [np.flatnonzero(repeated[offset:offset + count]) for offset, count in zip(offsets, starts, strict=True)]
