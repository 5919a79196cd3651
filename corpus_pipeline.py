"""Clean a corpus of documents and encode it, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm.decontaminate import contaminated_documents
from pitwall.llm.exact_dedup import exact_duplicates, normalised, text_digest
from pitwall.llm.languages import UNKNOWN, held_out, label_languages, learn_languages
from pitwall.llm.near_dedup import near_duplicates
from pitwall.llm.pieces import default_pieces, encode_texts
from pitwall.llm.store import stored

# Below it, the likeliest language of a word is on average less likely than all others together.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose words fit no language.

    What counts is how surely each word belongs to some language, so documents
    that mix several stay.
    """
    field = learn_languages(docs.where(~held_out("doc_id")))
    labelled = label_languages(docs, field).where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    return labelled.select(docs.columns)


def first_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id.

    Rows that repeat both id and text stay once. Documents without an id stay,
    once for each text, if no document with an id has that text.
    """
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    marked = docs.withColumn("sha256", text_digest(normalised(F.col("text"))))
    same = (F.col("sha256") == F.col("text_sha256")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "sha256"]).select(docs.columns)


def first_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Documents without an id belong to no group and stay. Rows that repeat an id
    are one document and stay or go together; equal ones are dropped before.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionAll(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    found = contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left: the ids of its pieces take the place of the text.

    The ids are decoded again, and ``round_trip`` tells whether that gives the text.
    """
    return encode_texts(docs, default_pieces())


STAGES = [
    ("language", known_language),
    ("exact duplicates", first_of_equal),
    ("near duplicates", first_of_similar),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
