"""Encode texts with a SentencePiece vocabulary, and decode them.

Every distinct word of the corpus is segmented once, as a lattice in tables: its
substrings are joined to the pieces, and a fold over the joined edges finds the
cheapest path. Documents then look their words up.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm.mapped import MappedArrays, new_array_folder, save_array
from pitwall.llm.store import bound_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
DOCUMENTS_AT_ONCE = 200
CACHED_WORDS = 150_000
TASKS_PER_PART = 8
UNKNOWN_COST = 20.0   # of each byte of a character without a piece

# Where words are cut, besides before each space: so that "word" and "word." share one.
_CUT_BEFORE = ".,;:!?。、，；：！？"
LONGEST_WORD = 100   # characters; longer runs without a space are cut, so that work grows with their length only
_MARK = "\0"


class Pieces(NamedTuple):
    """A vocabulary: id, text and cost of each piece, and the id of each byte."""

    ids: list[int]
    texts: list[str]
    costs: list[float]
    bytes: list[int]


def read_pieces(path: str) -> Pieces:
    """Read a model file.

    The scores of a unigram model are log probabilities. A model of merges only
    ranks its pieces; the logarithm of the rank stands for the cost then, as
    frequencies fall with the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
    scores = [model.get_score(k) for k in plain]
    ranked = all(score == int(score) for score in scores)
    costs = [math.log(2 - score) + 1 if ranked else -score for score in scores]
    return Pieces(plain, [model.id_to_piece(k) for k in plain], costs, [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])


def split_words(text: str) -> list[str]:
    """Words that make up the text, with one space before it, when joined."""
    if not text:
        return []
    if _MARK in text:
        return _bounded(re.findall(f" ?[^ \n{_CUT_BEFORE}]+|.", " " + text, re.DOTALL))
    text = (" " + text).replace(" ", _MARK + " ").replace("\n", _MARK + "\n" + _MARK)
    for sign in _CUT_BEFORE:
        text = text.replace(sign, _MARK + sign)
    return _bounded(text.split(_MARK))


def _bounded(words: list[str]) -> list[str]:
    if len(max(words, key=len)) <= LONGEST_WORD:
        return words
    return [word[k:k + LONGEST_WORD] for word in words for k in range(0, len(word) or 1, LONGEST_WORD)]


def cheapest_segments(words: DataFrame, pieces: Pieces, parts: int = 12) -> DataFrame:
    """(key, ids): the cheapest way to build each distinct word from pieces.

    ``words`` has a column ``word``; ``key`` is its hash. A character that is no
    piece stands as -1 less its code point. Of equally cheap ways, the smallest
    ids win.
    """
    spark = words.sparkSession
    longest = max(map(len, pieces.texts), default=1)
    table = spark.createDataFrame(pa.table({"piece": pieces.texts, "id": pa.array(pieces.ids, pa.int32()), "cost": pieces.costs}))
    words = (words.where("word <> ''").select(F.xxhash64("word").alias("key"), F.replace("word", F.lit(" "), F.lit(SPACE)).alias("word"))
             # A word has some twenty edges, so its task should get few words.
             .repartition(TASKS_PER_PART * parts, "key").dropDuplicates(["key", "word"]))
    size = F.length("word")
    edges = (words.select("key", "word", size.alias("size"), F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
             .select("key", "word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.col("size") - F.col("start")))).alias("length"))
             .select("key", "start", "length", F.substring("word", F.col("start") + 1, F.col("length")).alias("piece"))
             # A vocabulary has a fixed size, whatever the corpus.
             .join(F.broadcast(table), "piece", "left").where("id is not null or length = 1"))
    known = F.col("id").isNotNull()
    edges = edges.select("key", F.struct(
        (F.col("start") + F.col("length")).alias("end"), "start",
        F.when(known, F.col("cost")).otherwise(UNKNOWN_COST * F.octet_length("piece")).alias("cost"),
        F.when(known, F.col("id")).otherwise(-1 - F.ascii("piece")).alias("id")).alias("edge"))
    grouped = edges.groupBy("key").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    way = "struct<cost: double, ids: array<int>>"
    nothing = F.array(F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("ids")).cast(way))

    def reach(ways, edge):
        """Go along an edge. Edges come by their end, so it leads to the last position reached or to the next."""
        before = F.get(ways, edge["start"])
        found = F.struct((before["cost"] + edge["cost"]).alias("cost"), F.array_append(before["ids"], edge["id"]).alias("ids")).cast(way)
        return F.when(F.size(ways) == edge["end"], F.array_append(ways, found)).otherwise(
            F.array_append(F.slice(ways, 1, edge["end"]), F.least(F.element_at(ways, -1), found)))

    return grouped.select("key", F.element_at(F.aggregate("edges", nothing, reach), -1)["ids"].alias("ids"))


def _distinct_words(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sent = set(), set()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text.as_py() or ""))
                if len(found) > CACHED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found - sent, pa.string())], names=["word"])
                    found, sent = set(), found   # frequent words come again and are not sent again
        yield pa.RecordBatch.from_arrays([pa.array(found - sent, pa.string())], names=["word"])

    return docs.mapInArrow(collect, "word string")


class Codebook(MappedArrays):
    """The ids of every word, from files; those of recent words are remembered."""

    def __init__(self, folder: str, parts: int) -> None:
        super().__init__(folder, parts)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [split_words(text or "") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = [word for word in set().union(*split) if word not in self.known]
        keys = np.array([xxhash.xxh64_intdigest(word.encode(), 42) for word in new], np.uint64)
        for part, rows, place in self.find("keys", _part(keys, self.parts), keys):
            ids, ends = self.array(f"ids-{part}"), self.array(f"ends-{part}")
            for row, start, end in zip(rows.tolist(), ends[place].tolist(), ends[place + 1].tolist(), strict=True):
                self.known[new[row]] = ids[start:end].tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys % np.uint64(parts)).astype(np.int64)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, pieces: Pieces) -> None:
        size = max([*pieces.ids, *pieces.bytes]) + 1
        spelled = [b""] * size
        for number, byte in enumerate(pieces.bytes):
            spelled[byte] = bytes([number])
        for number, text in zip(pieces.ids, pieces.texts, strict=True):
            spelled[number] = text.replace(SPACE, " ").encode()
        self.spelled = spelled

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:]


def _spelled(ids: pa.ListArray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row and where each list ends, with unknown characters as their bytes."""
    values, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    unknown = np.flatnonzero(values < 0)
    if len(unknown):
        spelled = [np.array([pieces.bytes[byte] for byte in chr(-1 - values[k]).encode()], np.int32) for k in unknown]
        sizes = np.ones(len(values), np.int64)
        sizes[unknown] = [len(x) for x in spelled]
        starts = np.append(0, np.cumsum(sizes))
        longer = np.repeat(values, sizes)
        for k, run in zip(unknown, spelled, strict=True):
            longer[starts[k]:starts[k + 1]] = run
        values, ends = longer, starts[ends]
    return values, ends


def encode_texts(docs: DataFrame, pieces: Pieces, text_column: str = "text", folder: str | None = None, verify: bool = True) -> DataFrame:
    """Replace the text column by ``token_ids``, ``n_tokens`` and, with ``verify``, ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text again; it does
    unless the text itself has the mark of a space, which is read as a space.
    Null and empty texts have no ids. Other columns of ``docs`` with these names
    are replaced. The words' ids are kept in a new ``folder`` that all machines
    have mounted, by default in the session's shared folder. The session's Arrow
    batches are lowered to a thousand rows, if they are larger.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(*{"token_ids", "n_tokens", "round_trip"} - {text_column})
    texts = docs.select(F.col(text_column).alias("text"))
    folder, parts = new_array_folder(docs.sparkSession, "pieces", folder), max(12, texts.rdd.getNumPartitions())

    def save(key: tuple, table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        ids, ends = _spelled(table["ids"].combine_chunks().take(pa.array(order)), pieces)
        number = key[0].as_py()
        save_array(folder, f"keys-{number}", keys[order])
        save_array(folder, f"ends-{number}", ends)
        save_array(folder, f"ids-{number}", ids)
        return pa.table({"words": pa.array([len(keys)], pa.int64())})

    # The remainder of an unsigned hash, from Spark's signed one.
    part = F.pmod(F.pmod("key", F.lit(parts)) + F.when(F.col("key") < 0, (1 << 64) % parts).otherwise(0), F.lit(parts))
    cheapest_segments(_distinct_words(texts), pieces, parts).groupBy(part.alias("part")).applyInArrow(save, "words long").agg(F.sum("words")).collect()
    names = [name for name in docs.columns if name != text_column]
    checked = ["round_trip"] if verify else []

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, decoder = Codebook(folder, parts), Decoder(pieces)
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                rows = batch.slice(first, DOCUMENTS_AT_ONCE)
                found = [text or "" for text in rows[text_column].to_pylist()]
                ids = book.encode(found)
                same = [pa.array([decoder.decode(x) == text.encode() for x, text in zip(ids, found, strict=True)])] if verify else []
                counts = np.array([len(x) for x in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in names), lists, pa.array(counts), *same],
                                                 names=[*names, "token_ids", "n_tokens", *checked])

    schema = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)
    return docs.mapInArrow(look_up, schema + "token_ids array<int>, n_tokens long" + "".join(f", {name} boolean" for name in checked))


def decode_texts(encoded: DataFrame, pieces: Pieces, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; null ids give an empty text."""
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces)
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                rows = batch.slice(first, DOCUMENTS_AT_ONCE)
                texts = [decoder.decode(ids.values.to_numpy()).decode("utf-8", "replace") if ids.is_valid else "" for ids in rows[ids_column]]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(decode, schema + "decoded string")


def default_pieces() -> Pieces:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text of ``documents``, decode it and report whether it came back."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), default_pieces())
