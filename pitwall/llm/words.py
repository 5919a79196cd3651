"""Word and shingle hashes of whole Arrow text batches, without a Python object per word.

A text column reaches a Python worker as one buffer of UTF-8 bytes. The
functions here find the words in that buffer and hash them with numpy, a few
hundred kilobytes at a time, so memory does not depend on the size of a batch. A
document is always handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def byte_values(delimiters: bytes = SPACES, lower: bool = True) -> np.ndarray:
    """The value of each byte in a word's hash: 0 for delimiters, A-Z as a-z if asked."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(delimiters)] = 0
    return values


class Words(NamedTuple):
    """The words of some consecutive documents."""

    first: int            # row of the first document in its batch
    offsets: np.ndarray   # documents + 1 offsets into ``hashes``
    hashes: np.ndarray    # one 64-bit hash a word

    def rows(self) -> np.ndarray:
        """The document (from 0 in this chunk) of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``limit`` bytes; a longer document is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def hash_words(texts: pa.Array, values: np.ndarray) -> Iterator[Words]:
    """Hash every word of every text, a chunk of documents at a time.

    A word's hash is the sum of its bytes' values times rising powers of a base.
    The powers rise over the whole chunk, so each sum is then divided by the
    power at the word's start (multiplied by its inverse modulo 2**64).
    """
    data, offsets = text_bytes(texts)
    powers = inverses = np.zeros(0, np.uint64)
    for first, last in chunks(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        if end - begin > len(powers):
            powers, inverses = _powers(_BASE, end - begin), _powers(_INVERSE, end - begin)
        code = values[data[begin:end]]
        inside = code != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[first:last + 1] - begin
        cuts = edges[:-1][edges[:-1] < len(code)]
        opens[cuts] = inside[cuts]
        starts = np.flatnonzero(opens)
        if len(starts):
            code *= powers[:len(code)]
            hashes = mix(np.add.reduceat(code, starts) * inverses[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, np.searchsorted(starts, edges), hashes)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside a document: (hashes, start word of each)."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:count].copy()
    for step, power in enumerate(_powers(_GRAM_BASE, size)[1:], 1):
        total += words.hashes[step:step + count] * power
    rows = words.rows()
    at = np.flatnonzero(rows[:count] == rows[size - 1:])
    return mix(total[at]), at
