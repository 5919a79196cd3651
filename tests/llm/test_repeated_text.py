"""Repeated passages against a search that counts every substring. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm.repeated_text import BLOCK, remove_repeated
from pitwall.llm.suffixes import repeated_starts

SCHEMA = "doc_id long, text string, n_spans string, kept int"


def counted(texts: list[bytes], length: int) -> Counter:
    return Counter(text[k:k + length] for text in texts for k in range(len(text) - length + 1))


def without_repeats(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    texts = [(text or "").encode() for text in texts]
    times, rows = counted(texts, length), []
    for text in texts:
        gone = np.zeros(len(text) + 2, int)
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k + 1:k + length + 1] = 1
        rows.append((bytes(byte for byte, out in zip(text, gone[1:-1], strict=True) if not out), int(gone.sum()), int((np.diff(gone) == 1).sum())))
    return rows


def test_repeated_starts():
    pick = random.Random(1)
    for trial in range(300):
        length = pick.choice([1, 2, 3, 9, 12, 30])
        texts = [bytes(pick.choices(b"ab\0", k=pick.randrange(60))) for _ in range(pick.randrange(1, 6))]
        if trial % 3 == 0:
            texts.append(texts[0][3:] + texts[0])
        times = counted(texts, length)
        expected = [[k for k in range(len(text) - length + 1) if times[text[k:k + length]] > 1] for text in texts]
        assert [x.tolist() for x in repeated_starts(texts, np.ones(len(texts), int), length)] == expected
    assert [x.tolist() for x in repeated_starts([b"abc", b"d"], np.array([2, 1]), 2)] == [[0, 1], []]


@pytest.mark.parametrize("bound", [1_000_000, 300])
def test_remove_repeated(spark, bound):
    pick = random.Random(3)
    words = lambda size: "".join(pick.choices("abcdeé \0", k=size))
    passage, twice = words(60), words(100)
    texts = [words(pick.randrange(80)) + (passage[pick.randrange(9):pick.randrange(30, 60)] if k % 2 else "") + words(pick.randrange(50)) for k in range(60)]
    texts += [None, "", "a" * 90, "b" * 40 + "xxx" + "b" * 30, passage, twice, twice, "ab" * 50]
    docs = spark.createDataFrame([(k, text, "other", 1) for k, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: (bytes(row.kept), row.n_removed, row.n_spans) for row in remove_repeated(docs, length=20, bound=bound).collect()}
    assert found == dict(enumerate(without_repeats(texts, 20)))


def test_long_texts_and_rows_without_id(spark):
    pick = random.Random(4)
    long = "".join(pick.choices("abcdefgh ", k=5 * BLOCK))
    copied = long[3 * BLOCK - 250:3 * BLOCK + 250]
    rows = remove_repeated(spark.createDataFrame([(None, long, "", 1), (None, "before " + copied, "", 1), (7, None, "", 1)], SCHEMA)).collect()
    assert {(row.doc_id, row.n_removed, row.n_spans, len(row.kept)) for row in rows} == {(None, 500, 1, 5 * BLOCK - 500), (None, 500, 1, 7), (7, 0, 0, 0)}
    assert remove_repeated(spark.createDataFrame([], SCHEMA)).count() == 0
