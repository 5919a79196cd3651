"""Stages of the corpus pipeline over odd rows. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm.pieces import Pieces, decode_texts


def test_stages_keep_one_row_of_each_document_and_those_without_id(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (None, "c d"), (None, "c d"), (3, "e f")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    wanted = [("None", "c d"), ("1", "a b"), ("3", "e f")]
    equal = corpus_pipeline.first_of_equal(spark, docs, "")
    assert sorted((str(r.doc_id), r.text) for r in equal.collect()) == sorted(wanted)
    similar = corpus_pipeline.first_of_similar(spark, equal, "")
    assert sorted((str(r.doc_id), r.text) for r in similar.collect()) == sorted(wanted)


def test_texts_in_several_languages_stay(spark):
    words = {"en": "the house and garden with water under a tree", "de": "der garten und das haus mit wasser unter dem baum",
             "fr": "la maison et le jardin avec de l'eau sous un arbre", "es": "la casa y el patio con agua bajo los pinos"}
    rows = [(k, f"{text} " * 40, lang) for k, (lang, text) in enumerate(list(words.items()) * 12)]
    mixed = " ".join(words[lang] for lang in ("en", "de", "fr"))
    rows += [(100, mixed, None), (101, None, "en"), (102, "12 ½ Ⅷ !", "en"), (103, "", None), (None, words["de"], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*range(48), 100, None}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    items = [(1, "which river runs past the old town hall of the city"), (2, "name three rivers"), (3, None), (4, "?!")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["so: Which river runs past the old town hall of the city?", "Name three rivers!", "three rivers name", "a clean text of some words", None]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id bigint, text string")
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {2, 3, 4, None}


def test_encoded_documents_decode_to_their_texts(spark, monkeypatch):
    pieces = Pieces([0, 1, 2], ["▁", "ab", "a"], [1.0, 1.0, 1.5], list(range(100, 356)))
    monkeypatch.setattr(corpus_pipeline, "default_pieces", lambda: pieces)
    docs = spark.createDataFrame([(1, "ab a"), (2, None), (3, ""), (None, "é b"), (1, "ab a")], "doc_id bigint, text string")
    found = decode_texts(corpus_pipeline.encoded(spark, docs, ""), pieces)
    assert sorted((str(r.doc_id), r.decoded) for r in found.collect()) == sorted(
        (str(r.doc_id), r.text or "") for r in docs.withColumn("text", F.coalesce("text", F.lit(""))).collect())


def test_encoding_tells_whether_each_text_comes_back(spark, monkeypatch):
    pieces = Pieces([0, 1, 2], ["▁", "ab", "a"], [1.0, 1.0, 1.5], list(range(100, 356)))
    monkeypatch.setattr(corpus_pipeline, "default_pieces", lambda: pieces)
    docs = spark.createDataFrame([(1, "ab a"), (2, None), (3, "a▁b")], "doc_id bigint, text string")
    assert {r.doc_id: r.round_trip for r in corpus_pipeline.encoded(spark, docs, "").collect()} == {1: True, 2: True, 3: False}
