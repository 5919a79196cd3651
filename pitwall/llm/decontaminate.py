"""Find documents that hold benchmark items, word for word or edited."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import words
from pitwall.llm.store import stored
from pitwall.llm.wanted import has_bit, only_wanted, slot, wanted_bits, BITS

SEED_WORDS = 4
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5

_DELIMITERS = bytes(b for b in range(128) if not chr(b).isalnum())


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item against its passage, over the item's length.

    All pairs advance together, one item word a step. A gap in the item is
    a running maximum along the passage, since each further word costs the same.
    """
    wide = max(map(len, passages), default=0)
    text = np.zeros((len(items), wide), np.int64)
    real = np.zeros((len(items), wide), bool)
    for row, passage in enumerate(passages):
        text[row, :len(passage)], real[row, :len(passage)] = passage, True
    slope = -GAP * np.arange(wide + 1)
    line, best = np.zeros((len(items), wide + 1)), np.zeros(len(items))
    lengths = np.array([len(item) for item in items])
    for step in range(lengths.max(initial=0)):
        on = np.flatnonzero(lengths > step)
        word = np.array([items[row][step] for row in on])
        gain = np.where((text[on] == word[:, None]) & real[on], MATCH, MISMATCH)
        after = np.zeros((len(on), wide + 1))
        after[:, 1:] = np.maximum(line[on, :-1] + gain, line[on, 1:] + GAP)
        after = np.maximum(np.maximum.accumulate(np.maximum(after, 0) + slope, axis=1) - slope, 0)
        line[on] = after
        best[on] = np.maximum(best[on], after.max(axis=1))
    return best / np.maximum(lengths, 1)


def _word_lists(texts: DataFrame, wanted=None) -> DataFrame:
    """(id, words as hashes) of each text, or of those whose id is ``wanted``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = words.byte_values(_DELIMITERS)
        for batch in batches:
            batch = only_wanted(batch, wanted.value) if wanted else batch
            for chunk in words.hash_words(batch["text"], values):
                lists = pa.ListArray.from_arrays(pa.array(chunk.offsets.astype(np.int32)), pa.array(chunk.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(chunk.first, len(lists)), lists], names=["id", "words"])

    return texts.withColumn("slot", slot("id")).mapInArrow(split, "id long, words array<long>")


def _runs(texts: DataFrame, bits=None, short: Iterable[int] = range(1, SEED_WORDS)) -> DataFrame:
    """(gram, id, at) of each run of SEED_WORDS words, and of each text that is ``short``.

    With ``bits``, of all runs of either length, but only those in ``bits``.
    """
    sizes = [*short, SEED_WORDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = words.byte_values(_DELIMITERS)
        for batch in batches:
            for chunk, size in itertools.product(words.hash_words(batch["text"], values), sizes):
                grams, at = words.shingle_hashes(chunk, size)
                row = chunk.rows()[at]
                if bits:
                    found = has_bit(bits.value, (grams & np.uint64(BITS - 1)).view(np.int64))
                else:
                    found = (size == SEED_WORDS) | (np.diff(chunk.offsets)[row] == size)
                grams, at, row = grams[found], at[found], row[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), batch["id"].take(pa.array(row + chunk.first)), pa.array(at - chunk.offsets[row])],
                    names=["gram", "id", "at"])

    return texts.mapInArrow(run, "gram long, id long, at long")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find every document that holds a copy of a benchmark item, edited or not.

    Returns a row per document and item: the two id columns, ``score`` (1 for a
    copy word for word; edits and missing parts lower it; LEAST_SCORE at least)
    and ``first_word`` (about where the copy begins). Case and punctuation do
    not count.

    Runs of four words that few items share are the seeds. Each place where a
    document has a seed of an item is aligned with the item. An item with fewer
    than four words is a seed as a whole, so only exact copies of it are found.
    Items without words and null texts hold nothing, and rows without an id are
    ignored. Repeated rows are reported once.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).where("id is not null")

    runs = stored(_runs(items).select("gram", F.col("id").alias("item"), F.col("at").alias("item_at")), "item-runs")
    spread = runs.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    # Phrases that many items share are no seeds, but every item keeps half of its runs at least.
    usual = runs.join(spread, "gram").groupBy("item").agg(F.percentile("items", 0.5).alias("usual"))
    seeds = stored(runs.join(spread, "gram").join(usual, "item").where("items <= usual").select("gram", "item", "item_at"), "seeds")

    bits = wanted_bits(seeds.select(F.col("gram").bitwiseAND(F.lit(BITS - 1)).alias("slot")), "slot", hashed=True)
    lists = stored(_word_lists(items).dropDuplicates(["id"]).select(F.col("id").alias("item"), F.col("words").alias("item_words")), "items")
    begin = F.col("at") - F.col("item_at")
    length = F.size("item_words")
    # Texts are searched for short items only of lengths that occur, at most three.
    short = [row[0] for row in lists.where(length.between(1, SEED_WORDS - 1)).select(length).distinct().collect()]
    # Places of one copy begin within a few words of each other; one alignment covers them.
    places = stored(_runs(texts, bits, short).join(seeds, "gram").join(lists.select("item", length.alias("length")), "item")
                    .groupBy("id", "item", F.floor(begin / F.col("length")).alias("part")).agg(F.min(begin).alias("begin")), "places")
    found = _word_lists(texts, wanted_bits(places.select("id").distinct(), "id"))
    start = F.greatest(F.col("begin") - F.floor(length / 4), F.lit(0))
    end = F.col("begin") + 2 * length + F.floor(length / 2)
    pairs = (places.join(found, "id").join(lists, "item")
             .select("id", "item", "begin", "item_words", F.slice("words", (start + 1).cast("int"), (end - start).cast("int")).alias("passage")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                scores = alignment_scores(*([row.values.to_numpy() for row in part[name]] for name in ("item_words", "passage")))
                yield pa.RecordBatch.from_arrays([part["id"], part["item"], part["begin"], pa.array(scores)],
                                                 names=["id", "item", "begin", "score"])

    return (pairs.mapInArrow(align, "id long, item long, begin long, score double").where(F.col("score") >= LEAST_SCORE)
            .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
            .agg(F.max("score").alias("score"), F.greatest(F.max_by("begin", "score"), F.lit(0)).alias("first_word")))


def contaminated_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the tables in ``folder`` that hold items of ``benchmark``."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
