"""Count greedy longest-match word pieces in linear time."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_WORDS = 500_000
CACHED_BYTES = 64  # longer words are rare and are counted anew each time


class PieceCounter(dict):
    """The number of pieces of a word, for any vocabulary of byte strings.

    Taking the longest piece again and again cuts a word into pieces. A trie of
    the vocabulary follows the word byte by byte. Where it has no way on, a
    failure link leads to the node that the rest of what was read would have
    reached, and the node knows how many pieces end before that. So each byte is
    read once and no piece is built.

    It is a mapping from words to counts that fills itself. A word that cannot
    be cut into pieces counts 0.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.step: dict[int, int] = {}   # node * 256 + byte: next node
        whole = set()
        size = 1
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if (after := self.step.get(node << 8 | byte)) is None:
                    after = self.step[node << 8 | byte] = size
                    size += 1
                node = after
            if node:
                whole.add(node)
        self.fail, self.popped = [-1] * size, [0] * size
        below: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for key, node in self.step.items():
            below[key >> 8].append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in below[parent]:
                queue.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and (at << 8 | byte) not in self.step:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.step[at << 8 | byte], count

    def __missing__(self, word: bytes) -> int:
        count = self.count(word)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        step, fail, popped = self.step, self.fail, self.popped
        node = count = 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 0
            node = after
        while node:
            count += popped[node]
            node = fail[node]
            if node < 0:
                return 0
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the words and pieces of every whole text.

    A word is a run of non-space characters, cut with one space before it, as
    byte vocabularies expect. Returns one row per row of ``docs``: the id column,
    ``n_words``, ``n_tokens`` and ``n_unknown`` (words that no pieces make up;
    each counts as one token). Null and empty texts count 0; other columns are
    ignored.
    """
    # A vocabulary has a fixed size, whatever the texts.
    counter = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(counter.value)
        for batch in batches:
            found = []
            for text in batch["text"].cast(pa.large_binary()):
                counts = [pieces[b" " + word] for word in (text.as_py() or b"").split()]
                unknown = counts.count(0)
                found.append((len(counts), sum(counts) + unknown, unknown))
            columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=["id", "n_words", "n_tokens", "n_unknown"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, n_words long, n_tokens long, n_unknown long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table in ``folder``.

    The vocabulary defaults to a file in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(path))
