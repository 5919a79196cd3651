"""Corpus operators over small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import language_model
from pitwall.llm.decontaminate import contaminated_documents
from pitwall.llm.exact_dedup import exact_duplicates
from pitwall.llm.languages import fit_field, label_languages
from pitwall.llm.licenses import scan_licenses
from pitwall.llm.near_dedup import near_duplicates
from pitwall.llm.pieces import Pieces, encode_texts, decode_texts
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.tool_calls import link_tool_calls

SCHEMA = "doc_id bigint, text string, score double, n bigint, component bigint"
BASE = [f"word{k}" for k in range(60)]


def table(spark, texts, first=1):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(first + k, text, 0.5, 7, None) for k, text in enumerate(texts)], SCHEMA)


def test_exact_duplicates(spark):
    docs = table(spark, ["a  b", None, "a\tb", "", "a c", "a b", "é" * 5000]).unionAll(table(spark, ["a c"], 5))
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert rows == {(1, 1, 3, True), (3, 1, 3, False), (6, 1, 3, False), (2, 2, 2, True), (4, 2, 2, False), (5, 5, 2, True), (7, 7, 1, True)}


def test_texts_that_share_a_digest_stay_apart(spark):
    weak = lambda text: F.substring(text, 1, 1)
    rows = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(table(spark, ["ab", "ac", "ab", "b"]), digest=weak).collect()}
    assert rows == {(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)}


def test_near_duplicates(spark):
    edited = [*BASE[:30], "changed", *BASE[31:]]
    far = [*BASE[:30], *(f"other{k}" for k in range(30))]
    texts = [" ".join(BASE), " ".join(edited).upper(), " ".join(far), None, "", "two words", "Two  words", " ".join(BASE)]
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    assert rows == {1: (56, 1, True), 2: (56, 1, False), 3: (56, 3, True), 4: (0, 4, True), 5: (0, 5, True), 6: (1, 6, True), 7: (1, 6, False), 8: (56, 1, False)}


def test_contaminated_documents(spark):
    item = BASE[:40]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a b"), (4, " ".join(f"x{k}" for k in range(20)))], "item_id bigint, text string")
    edited = [word if k % 9 else "edit" for k, word in enumerate(item)]
    texts = ["before it, " + " ".join(item).upper() + "!", " ".join(["far"] * 300 + edited), " ".join(item[:8]), None, "a b"]
    rows = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(table(spark, texts), items).collect()}
    assert rows.keys() == {(1, 1), (2, 1), (5, 3)} and rows[1, 1] == 1 and 0.7 < rows[2, 1] < 1


def test_licenses(spark):
    texts = ["Under the MIT License, and under the mit license.", "CC BY-NC", None, "under the mitt license",
             "permission is hereby granted, free of charge, to any human person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction"]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (9, 2, 0, 5, "mit")
    assert rows[2].base_labels == "cc-by-nc" and rows[2].score == 1
    assert (rows[3].n_words, rows[3].n_base, rows[3].first_word, rows[3].labels) == (0, 0, None, "")
    assert rows[4].n_base == 0 and (rows[5].base_labels, rows[5].labels) == ("", "mit")


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}'), (1, 3, "b", "add", '{"x": "$result:a", "z": 0}'), (1, 3, "b", "add", '{"x": "$result:a", "z": 0}'),
        (1, 5, "c", "add", '{"x": 1, "y": "$result:d"}'), (1, 5, "d", "add", '{"x": 1, "y": "$result:c"}'), (2, 1, "a", None, "not json"),
        (None, 1, "a", "add", None)], "conv_id bigint, turn bigint, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 4, "b", None), (1, 9, "lost", "?")], "conv_id bigint, turn bigint, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", True)], "tool string, parameter string, type string, required boolean")
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, parameters).collect()}
    assert len(rows) == 7
    assert rows[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"add"}'
    assert (rows[1, "a"].level, rows[1, "a"].problems, rows[1, "b"].level) == (0, [], 1)
    assert rows[1, "b"].problems == ["missing y", "unknown z", "wrong type of x"]
    assert rows[1, "c"].level is None and "circular or unlinked" in rows[1, "d"].problems
    assert rows[1, "lost"].problems == ["result without call"]
    assert "arguments are not a JSON object" in rows[2, "a"].problems


def test_language_model_probabilities_sum_to_one(spark, tmp_path):
    texts = ["a b a c", "b a", None, "A b d d d", "a b", "c a b e", ""]
    model = language_model.train(table(spark, texts), folder=str(tmp_path / "model"))
    vocabulary = ["a", "b", "c", "d", "e", "never"]
    assert (model.tokens, model.vocabulary) == (24, 6)
    # The probability of a word after "a", and of the end after it, from whole texts.
    scores = language_model.score_texts(table(spark, ["a", *(f"a {word}" for word in vocabulary), None]).select("doc_id", "text"), model)
    rows = [r for r in scores.orderBy("doc_id").collect()]
    assert [r.n_tokens for r in rows] == [2, *[3] * 6, 1] and rows[-2].n_known == 2
    words = next(language_model.token_runs(pa.array([" ".join(vocabulary)])))[2]
    total = 0.0
    scorer = language_model.Scorer(model)
    for word in words:
        total += scorer.probabilities(np.array([0, 2]), np.array([words[0], word]))[0][1]
    assert abs(total - 1) < 1e-9


def test_language_model_equals_plain_word_triples(spark, tmp_path):
    texts = ["x a b", "y a c", "x a b x a b", "y a c d", "a", "", "x a d"] + ["x a b"] * 300
    model = language_model.train(table(spark, texts), folder=str(tmp_path / "model"))
    triples, pairs, words = Counter(), Counter(), Counter()
    for text in texts:
        run = ["<", *text.split(), ">"]
        triples.update(zip(run, run[1:], run[2:]))
        pairs[tuple(run[:2])] += 1
    pairs.update((b, c) for _, b, c in triples)
    words.update(b for _, b in pairs)

    def smoothed(counts, context, word, discounts, shorter):
        after = [count for run, count in counts.items() if run[:-1] == context]
        count = counts[*context, word]
        left = sum(discounts[min(count, 3)] for count in after)
        return (count - discounts[min(count, 3)] + left * shorter) / sum(after) if after else shorter

    def chance(first, second, word):
        left = sum(model.word_discounts[min(count, 3)] for count in words.values())
        alone = (words[word] - model.word_discounts[min(words[word], 3)] + left / (len(words) + 1)) / len(pairs)
        pair = smoothed(pairs, (second,), word, model.pair_discounts, alone)
        return smoothed(triples, (first, second), word, model.triple_discounts, pair) if first else pair

    asked = ["x a b", "y a b", "x a c", "y a c d", "", "new a b", "b x new"]
    found = language_model.score_texts(table(spark, asked).select("doc_id", "text"), model).orderBy("doc_id").collect()
    for text, row in zip(asked, found, strict=True):
        run = [None, "<", *text.split(), ">"]
        assert row.score == pytest.approx(sum(math.log10(chance(*three)) for three in zip(run, run[1:], run[2:])))


def test_long_runs_without_spaces(spark, tmp_path):
    pieces = Pieces([0, 1, 2], ["▁", "ab", "a"], [1.0, 1.0, 1.5], list(range(100, 356)))
    row = encode_texts(table(spark, ["ab" * 50_000]), pieces, folder=str(tmp_path / "runs")).first()
    assert row.round_trip and 50_001 <= row.n_tokens <= 52_002


def test_pieces_are_the_cheapest_and_decode_to_the_text(spark, tmp_path):
    texts = ["▁a", "a", "b", "ab", "ba", "aba", "▁"]
    costs = [1.0, 2.0, 2.5, 3.0, 2.9, 4.1, 3.5]
    pieces = Pieces(list(range(len(texts))), texts, costs, list(range(100, 356)))
    rows = ["abab aba", "b", None, "", "aé\n b", "a" * 300, "a\0b"]
    encoded = encode_texts(table(spark, rows), pieces, folder=str(tmp_path / "pieces"))
    found = {r.doc_id: r for r in decode_texts(encoded, pieces).collect()}
    assert all(r.round_trip for r in found.values())
    assert [found[k + 1].decoded for k in range(len(rows))] == [text or "" for text in rows]

    def cheapest(word):
        cuts = (c for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n))
        price = dict(zip(texts, costs, strict=True))
        return min(sum(price.get(word[a:b], math.inf) for a, b in itertools.pairwise([0, *cut, len(word)])) for cut in cuts)

    assert sum(costs[k] for k in found[1].token_ids) == pytest.approx(cheapest("▁abab") + cheapest("▁aba"))


def test_empty_tables(spark, tmp_path):
    none = table(spark, ["x"]).where("doc_id < 0")
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == contaminated_documents(none, items).count() == 0
    assert scan_licenses(none).count() == count_tokens(none, [b"a"]).count() == label_languages(none, fit_field([])).count() == 0
    model = language_model.train(none, folder=str(tmp_path / "none"))
    assert language_model.score_texts(table(spark, [None]).select("doc_id", "text"), model).first().n_tokens == 1
