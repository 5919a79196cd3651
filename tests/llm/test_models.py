"""The arrays and automata behind the corpus operators, against plain versions of them."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from pitwall.llm import text_quality, words
from pitwall.llm.decontaminate import GAP, MATCH, MISMATCH, alignment_scores
from pitwall.llm.languages import Labeller, fit_field, marginals
from pitwall.llm.near_dedup import estimated_similarity, registers
from pitwall.llm.token_counts import PieceCounter


def test_word_hashes_do_not_depend_on_place_or_case():
    texts = ["one two", None, "", " \n ", "TWO  one\ttwo", "x" * 1000 + " two"]
    found = {}
    for chunk in words.hash_words(pa.array(texts), words.byte_values()):
        for row in range(len(chunk.offsets) - 1):
            found[chunk.first + row] = chunk.hashes[chunk.offsets[row]:chunk.offsets[row + 1]].tolist()
    one, two = found[0]
    assert [found[k] for k in (1, 2, 3)] == [[], [], []]
    assert found[4] == [two, one, two] and found[5][1] == two and len(set(found[5])) == 2


def test_piece_counts_equal_greedy_matching():
    random.seed(3)
    for _ in range(60):
        vocabulary = {bytes(random.choices(b"abc", k=random.randint(1, 5))) for _ in range(random.randint(1, 12))}
        counter = PieceCounter(vocabulary)
        for _ in range(60):
            word = rest = bytes(random.choices(b"abc", k=random.randint(1, 12)))
            count = 0
            while rest:
                size = next((k for k in range(len(rest), 0, -1) if rest[:k] in vocabulary), 0)
                if not size:
                    count = 0
                    break
                rest, count = rest[size:], count + 1
            assert counter[word] == count, (vocabulary, word)


def test_alignment_scores_equal_the_plain_recurrence():
    random.seed(5)
    items = [np.array(random.choices(range(6), k=random.randint(1, 9))) for _ in range(50)]
    passages = [np.array(random.choices(range(6), k=random.randint(1, 14))) for _ in range(50)]
    for item, passage, score in zip(items, passages, alignment_scores(items, passages), strict=True):
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, j in itertools.product(range(len(item)), range(len(passage))):
            table[i + 1, j + 1] = max(0, table[i, j] + (MATCH if item[i] == passage[j] else MISMATCH), table[i, j + 1] + GAP, table[i + 1, j] + GAP)
        assert abs(score - table.max() / len(item)) < 1e-9


def test_marginals_equal_the_sum_over_all_labellings():
    random_state = np.random.default_rng(1)
    scores, transitions = random_state.normal(size=(1, 4, 3)), random_state.normal(size=(3, 3))
    wanted = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, k, c] for k, c in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path)))
        wanted[range(4), path] += weight
    padded = np.concatenate([scores, np.ones((1, 2, 3))], axis=1)
    assert np.allclose(marginals(padded, np.array([4]), transitions)[0, :4], wanted / wanted.sum(axis=1, keepdims=True))


def test_languages_switch_within_a_text():
    english, german = "the house and the garden with water ", "der garten und das haus mit wasser "
    labeller = Labeller(fit_field([(english * 30, "en"), (german * 30, "de")] * 5))
    shares, changes, sure = labeller.label([english * 3, german * 3 + english * 3, None, "12 !"])
    assert shares[0, 1] > 0.95 and abs(shares[1, 0] - 0.5) < 0.1 and changes[1] == 1
    assert not shares[2:].any()
    assert not Labeller(fit_field([])).label(["word"])[0].size


def test_registers_estimate_similarity():
    random_state = np.random.default_rng(2)
    pool = random_state.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [pool[:2000], pool[500:2500]]
    found = registers(np.concatenate(sets), np.array([0, 2000]))
    n = np.array([2000])
    assert abs(estimated_similarity(found[:1], found[1:], n, n)[0] - 0.6) < 0.2


def test_trees_learn_a_rule_that_no_single_split_gives():
    random_state = np.random.default_rng(4)
    table = random_state.random((4000, 3))
    labels = ((table[:, 0] > 0.5) ^ (table[:, 1] > 0.5)).astype(float)
    forest = text_quality.fit_forest(table[:3000], labels[:3000])
    assert ((forest.scores(table[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95
    assert text_quality.fit_forest(table[:0], labels[:0]).scores(table[:2]).tolist() == [0.5, 0.5]


def test_text_statistics_of_odd_texts():
    found = text_quality.text_statistics(pa.array([None, "", "a a b 12", "   "]))
    column = text_quality.STATISTICS.index
    assert not found[:2].any()
    assert found[2, column("distinct_words")] == 0.75 and found[2, column("repeats_last")] == 0.25 and found[2, column("digits")] == 0.25
    assert found[3, column("spaces")] == 1 and found[3, column("words")] == 0
