"""Label the language of words, and so of documents, with a conditional random field."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

SAMPLE_DOCUMENTS = 500   # documents of each language that the model learns from, about
TABLE_BITS = 18
EPOCHS = 3
CACHED_WORDS = 300_000
UNKNOWN = "und"

_HEAD, _TAIL = 10, 4     # letters of a word's start and end that features look at
# Longer runs of letters, as in scripts without spaces, are several words, so that features see every letter.
_LETTERS = re.compile(rf"[^\W\d_]{{1,{_HEAD}}}")


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case; none if it has no letter but signs such as Ⅷ or ½."""
    return _LETTERS.findall(text.lower()) if text and any(map(str.isalpha, text)) else []


def word_features(found: list[str]) -> np.ndarray:
    """Slots in the weight table of each word's affixes, letter triples and the word itself."""
    head = np.array(found, f"U{_HEAD}").view(np.uint32).reshape(len(found), _HEAD).astype(np.uint64)
    tail = np.array([word[:-_TAIL - 1:-1] for word in found], f"U{_TAIL}").view(np.uint32).reshape(len(found), _TAIL).astype(np.uint64)
    base, columns = np.uint64(0x100000001B3), []
    for kind, letters in ((1, head), (2, tail)):
        value = np.full(len(found), kind, np.uint64)
        for k in range(_TAIL):
            value = value * base + letters[:, k]
            columns.append(value)
    for k in range(_HEAD - 2):
        triple = ((np.uint64(3) * base + head[:, k]) * base + head[:, k + 1]) * base + head[:, k + 2]
        columns.append(np.where(head[:, k + 2] > 0, triple, 0))
    columns.append(np.array([zlib.crc32(word.encode()) for word in found], np.uint64) * base + np.uint64(4))
    table = np.stack(columns, axis=1) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(np.stack(columns, axis=1) > 0, table >> np.uint64(64 - TABLE_BITS), 0).astype(np.int32)


class Field(NamedTuple):
    """A linear-chain field: a language's weight for each feature, and for following another."""

    languages: list[str]
    weights: np.ndarray       # features x languages; row 0 is no feature
    transitions: np.ndarray   # language before x language after


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability of each label of each word, given all words of its row.

    ``scores`` is rows x words x labels; words from a row's length on are ignored.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[np.arange(scores.shape[1])[None] >= lengths[:, None]] = 1
    follow = np.exp(transitions)
    before = local.copy()
    for k in range(scores.shape[1]):
        if k:
            before[:, k] *= before[:, k - 1] @ follow
        before[:, k] /= before[:, k].sum(axis=1, keepdims=True)
    after = np.ones_like(local[:, 0])
    for k in range(scores.shape[1] - 2, -1, -1):
        after = (after * local[:, k + 1]) @ follow.T
        after /= after.sum(axis=1, keepdims=True)
        after[lengths <= k + 1] = 1
        before[:, k] *= after
    return before / before.sum(axis=2, keepdims=True)


def fit_field(texts: list[tuple[str, str]], seed: int = 7) -> Field:
    """Learn from (text, language) pairs.

    Each text has one language, but the field is to follow text that switches.
    So it learns from rows of several pieces, each of 40 words of some text.
    """
    random, span, pieces = np.random.default_rng(seed), 40, 3
    languages = sorted({language for _, language in texts})
    index: dict[str, int] = {}
    runs, labels = [], []
    for text, language in texts:
        found = [index.setdefault(word, len(index)) for word in split_words(text)]
        for k in range(0, len(found) - span + 1 or len(found) > 0, span):
            run = found[k:k + span]
            runs.append(run + run[:1] * (span - len(run)))
            labels.append(languages.index(language))
    weights, transitions = np.zeros((1 << TABLE_BITS, len(languages))), np.zeros((len(languages),) * 2)
    if not runs:
        return Field(languages, weights, transitions)
    features = word_features(list(index))
    runs, labels = np.array(runs), np.array(labels)
    speed, speed_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(EPOCHS):
        order = random.permutation(len(runs))
        order = np.resize(order, -(-len(order) // pieces) * pieces).reshape(-1, pieces)
        for k in range(0, len(order), 64):
            rows = order[k:k + 64]
            used = features[runs[rows].reshape(len(rows), -1)]
            truth = np.eye(len(languages))[np.repeat(labels[rows], span, axis=1)]
            guess = marginals(weights[used].sum(axis=2), np.full(len(rows), span * pieces), transitions)
            error = guess - truth
            slots, place = np.unique(used, return_inverse=True)
            place = place.reshape(-1)
            change = np.stack([np.bincount(place, np.repeat(error[:, :, c].reshape(-1), used.shape[2]), len(slots))
                               for c in range(len(languages))], axis=1) / len(rows)
            change[slots == 0] = 0
            speed[slots] += change ** 2
            weights[slots] -= 0.2 * change / np.sqrt(speed[slots])
            step = np.einsum("nta,ntb->ab", guess[:, :-1], guess[:, 1:]) - np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
            speed_t += (step / len(rows)) ** 2
            transitions -= 0.1 * step / len(rows) / np.sqrt(speed_t)
    return Field(languages, weights, transitions)


class Labeller:
    """Labels texts, remembering the scores of words it has seen."""

    def __init__(self, field: Field) -> None:
        self.field, self.index, self.scores = field, {}, np.zeros((0, len(field.languages)), np.float32)

    def _words(self, texts: list[str | None]) -> list[list[int]]:
        split = [split_words(text) for text in texts]
        if len(self.index) > CACHED_WORDS:
            self.index, self.scores = {}, self.scores[:0]
        index = self.index
        new = [word for word in set().union(*split) if word not in index]
        if new:
            for word in new:
                index[word] = len(index)
            fresh = [self.field.weights[word_features(new[k:k + 20_000])].sum(axis=1, dtype=np.float32) for k in range(0, len(new), 20_000)]
            self.scores = np.concatenate([self.scores, *fresh])
        return [[index[word] for word in found] for found in split]

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The share of each language in each text, how often it changes, and how sure the labels of its words are."""
        found = self._words(texts)
        lengths = np.array([len(x) for x in found])
        shares, changes = np.zeros((len(texts), len(self.field.languages))), np.zeros(len(texts), np.int64)
        sure = np.zeros(len(texts))
        if not self.field.languages:
            return shares, changes, sure
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            # Texts of like length go together; the longest are few at a time.
            rows = order[-max(1, min(256, 200_000 // int(lengths[order[-1]]))):]
            order = order[:-len(rows)]
            n = lengths[rows]
            at = np.zeros((len(rows), n.max()), np.int64)
            for row, k in enumerate(rows):
                at[row, :n[row]] = found[k]
            real = np.arange(n.max())[None] < n[:, None]
            likely = marginals(self.scores[at], n, self.field.transitions) * real[:, :, None]
            best = likely.argmax(axis=2)
            shares[rows] = likely.sum(axis=1) / n[:, None]
            changes[rows] = ((best[:, 1:] != best[:, :-1]) & real[:, 1:]).sum(axis=1)
            sure[rows] = likely.max(axis=2).sum(axis=1) / n
        return shares, changes, sure


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                    sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Learn from about ``sample`` documents of each language, picked by a hash of their ids."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for language, count in counts.items():
        chosen = chosen | ((F.col("lang") == language) & (draw < sample / count))
    return fit_field(sorted((row["text"], row["lang"]) for row in rows.where(chosen).select("text", "lang").toLocalIterator()))


def label_languages(docs: DataFrame, field: Field, text_column: str = "text") -> DataFrame:
    """Add to every row ``lang_pred``, ``score``, ``switches`` and ``certainty``.

    ``lang_pred`` is the language with the largest share of the words, ``score``
    that share (0 to 1), ``switches`` how often neighbouring words change
    language, ``certainty`` the mean probability of each word's likeliest
    language, which is high in mixed texts too. A text that is null or has no letter is ``und`` with
    score and certainty 0.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "switches", "certainty")
    shared = docs.sparkSession.sparkContext.broadcast(field._replace(weights=field.weights.astype(np.float32)))
    names = docs.columns

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                shares, changes, sure = labeller.label(part[text_column].to_pylist())
                score = shares.max(axis=1, initial=0)
                best = np.where(score > 0, shares.argmax(axis=1) if shares.shape[1] else 0, len(languages) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages[best], pa.string()), pa.array(score.clip(0, 1)), pa.array(changes), pa.array(sure.clip(0, 1))],
                    names=[*names, "lang_pred", "score", "switches", "certainty"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(label, f"{schema}, lang_pred string, score double, switches long, certainty double")


def held_out(id_column: str, folds: int = 3):
    """Whether a document is kept from learning."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = learn_languages(docs.where(~held_out("doc_id")))
    labelled = label_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), field)
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "switches")
