"""Score the quality of documents with gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import words
from pitwall.llm.languages import held_out
from pitwall.llm.store import stored

SAMPLE_DOCUMENTS = 20_000
TREES, DEPTH, RATE, BINS = 120, 4, 0.1, 64
LEAST_WEIGHT = 5.0      # of the second derivatives in a leaf

_BYTE_CLASSES = {
    "digits": b"0123456789", "upper": bytes(range(65, 91)), "lines": b"\n", "stops": b".!?", "commas": b",;:",
    "marks": b"#$%&*|@~^_=+<>/\\{}[]", "quotes": b"\"'()", "spaces": words.SPACES, "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = ["bytes", "words", "word_length", "distinct_words", "repeats_last", "distinct_pairs", *_BYTE_CLASSES]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; an empty or null text has zeros."""
    data, offsets = words.text_bytes(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    sizes = np.diff(offsets)
    classes = np.zeros((len(_BYTE_CLASSES), 256), np.int32)
    for row, members in enumerate(_BYTE_CLASSES.values()):
        classes[row, list(members)] = 1
    for chunk in words.hash_words(texts, words.byte_values()):
        count = len(chunk.offsets) - 1
        at = slice(chunk.first, chunk.first + count)
        n = np.diff(chunk.offsets)
        rows = chunk.rows()
        some = np.maximum(n, 1)
        out[at, 0], out[at, 1] = np.log1p(sizes[at]), np.log1p(n)
        out[at, 3] = _distinct(rows, chunk.hashes, count) / some
        same = (chunk.hashes[1:] == chunk.hashes[:-1]) & (rows[1:] == rows[:-1])
        out[at, 4] = np.bincount(rows[1:][same], minlength=count) / some
        pairs, start = words.shingle_hashes(chunk, 2)
        out[at, 5] = _distinct(rows[start], pairs, count) / some
        bounds = offsets[chunk.first:chunk.first + count + 1] - offsets[chunk.first]
        text = data[offsets[chunk.first]:offsets[chunk.first + count]]
        full = np.flatnonzero(sizes[at])
        for column, members in enumerate(classes, len(STATISTICS) - len(classes)):
            if len(full):
                out[chunk.first + full, column] = np.add.reduceat(members[text], bounds[full]) / sizes[at][full]
        out[at, 2] = (1 - out[at, STATISTICS.index("spaces")]) * sizes[at] / some
    return out


def _distinct(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(rows[new], minlength=count)


class Forest(NamedTuple):
    """Complete trees of one depth as arrays, a row for each tree.

    The children of node k are 2k + 1 and 2k + 2; a node without a useful split
    has an infinite limit, so everything goes to its first child.
    """

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, table: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows = np.full(len(table), self.start), np.arange(len(table))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(table), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (table[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(table: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss, with splits between histogram bins."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    features, limits, values = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    if len(labels) < 2:
        return Forest(start, features, limits, values)
    edges = np.quantile(table, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], table[:, f]) for f in range(table.shape[1])], axis=1)
    wide = table.shape[1] * BINS
    cell = binned + np.arange(table.shape[1]) * BINS
    total = np.full(len(labels), start)
    for tree in range(TREES):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = guess - labels, guess * (1 - guess)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * wide + cell).reshape(-1)
            sums = [np.bincount(place, np.repeat(x, table.shape[1]), count * wide).reshape(count, -1, BINS).cumsum(axis=2)
                    for x in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (x[:, :, -1:] for x in sums)
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(count), f, b] > 1e-6
            features[tree, first:first + count] = f
            limits[tree, first:first + count] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (table[np.arange(len(labels)), features[tree, node]] > limits[tree, node])
        leaf = node - inner
        values[tree] = -RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        total += values[tree, leaf]
    return Forest(start, features, limits, values)


def statistics_table(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, statistics) of every whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = text_statistics(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(table.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], names=["id", "statistics"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column)


def learn_quality(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                  sample: int = SAMPLE_DOCUMENTS) -> Forest:
    """Learn from about ``sample`` labelled documents, picked by a hash of their ids."""
    known = labels.select(id_column, F.col(label_column).alias("label")).where("label is not null")
    known = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / (1 << 30) < sample / max(known.count(), 1))
    rows = statistics.join(known, id_column).orderBy(id_column, "label").select("statistics", "label").toPandas()
    table = np.array(rows["statistics"].tolist()).reshape(len(rows), len(STATISTICS))
    return fit_forest(table, rows["label"].to_numpy(float))


def score_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of good quality."""
    names = [name for name in statistics.columns if name != "statistics"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(forest.scores(table))], names=[*names, "score"])

    schema = "".join(f"`{name}` {statistics.schema[name].dataType.simpleString()}, " for name in names)
    return statistics.mapInArrow(score, f"{schema}score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text of ``documents``, learned from two thirds of ``labels``."""
    statistics = stored(statistics_table(spark.read.parquet(f"{folder}/documents.parquet")), "statistics")
    forest = learn_quality(statistics, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id")))
    return (score_quality(statistics, forest).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                                     (F.col("score") >= 0.5).cast("int").alias("predicted")))
