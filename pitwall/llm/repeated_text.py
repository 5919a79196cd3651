"""Remove long passages that occur more than once in a corpus, byte for byte.

Two equal passages of ``length`` bytes have the same rarest run of a few bytes (the
run with the smallest hash, their anchor). Texts are therefore cut into pieces whose
passages share an anchor. Only pieces whose anchor occurs again are compared: those of
one anchor come together in a task, which finds their repeated passages in a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.llm.grouped import whole_groups
from pitwall.llm.store import bound_batches, stored
from pitwall.llm.suffixes import repeated_starts
from pitwall.llm.wanted import has_bit, slot, wanted_bits
from pitwall.llm.words import chunks, mix

LENGTH = 400
ANCHOR_SHARE = 10           # an anchor has a tenth of a passage's bytes
BLOCK = 1 << 14             # bytes of text that are hashed at once, so that their hashes stay in a fast cache
COMPARED_AT_ONCE = 300_000
LARGEST_GROUP = 4_000_000   # bytes of different pieces that one anchor may bring into a task
BYTES_PER_TASK = 4_000_000  # of pieces to compare; a task takes some seconds for them

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = pow(int(_BASE), -1, 1 << 64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_PLACES = "anchor long, piece long, start int, size int, places int"


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of some neighbouring texts: (text, start, size, hash of the anchor, hash of the piece, places).

    Every passage of ``length`` bytes of a text lies in exactly one piece, and all
    passages of a piece have the same anchor of ``anchor`` bytes. ``places`` tells
    where in the piece that anchor was met: above 1, it may repeat passages itself.
    """
    size = len(data)
    if size < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    inverses = _powers(_INVERSE, size.bit_length())
    total = np.append(np.uint64(0), np.cumsum(_VALUES[data] * _powers(int(_BASE), size.bit_length())[:size]))
    grams = mix((total[anchor:] - total[:-anchor]) * inverses[:size - anchor + 1])
    bits = np.uint64(size.bit_length())
    at = np.arange(len(grams), dtype=np.uint64)
    place = (_least((grams >> bits << bits) | at, length - anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    hashes = grams[place]

    steps = np.zeros(size + 1, np.int64)
    full = np.flatnonzero(np.diff(offsets) >= length)
    steps[offsets[full]] += 1
    steps[offsets[full + 1] - length + 1] -= 1
    inside = np.cumsum(steps)[:len(place)] > 0
    # Where an anchor is a whole passage, each passage is a piece of its own.
    joined = inside[1:] & inside[:-1] & (hashes[1:] == hashes[:-1]) & (anchor < length)
    first = np.flatnonzero(inside & np.append(True, ~joined))
    last = np.flatnonzero(inside & np.append(~joined, True))
    moves = np.append(0, np.cumsum(place[1:] != place[:-1]))
    end = last + length
    pieces = mix((total[end] - total[first]) * inverses[first] + (end - first).astype(np.uint64))
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first - offsets[text], end - first, hashes[first].view(np.int64), pieces.view(np.int64), moves[last] - moves[first] + 1


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def _blocks(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Parts of a buffer to look at: (first text, start in it, offsets). Those of a long text overlap."""
    for first, last in chunks(offsets, BLOCK):
        start, end = int(offsets[first]), int(offsets[last])
        if end - start <= 2 * BLOCK:
            yield first, 0, offsets[first:last + 1]
        else:
            for begin in range(start, max(end - length + 1, start + 1), BLOCK):
                yield first, begin - start, np.array([begin, min(begin + BLOCK + length - 1, end)])


def _pieces(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _buffer(batch["text"])
            for row, before, part in _blocks(offsets, length):
                text, start, size, anchors, pieces, places = cut_pieces(data[part[0]:part[-1]], part - part[0], length, anchor)
                taken = batch.select(["key", "copies"]).take(pa.array(text + row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(anchors), pa.array(pieces), pa.array((start + before).astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(places.astype(np.int32))],
                    names=["key", "copies", "anchor", "piece", "start", "size", "places"])

    return texts.mapInArrow(cut, "key binary, copies long, " + _PLACES)


def _wanted(texts: DataFrame, keys: DataFrame, wanted: bool = True) -> DataFrame:
    """Only texts that may be (or surely are not) among ``keys``, to spare the others a shuffle."""
    bits = wanted_bits(keys, "key")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_bit(bits.value, batch["slot"].to_numpy()) == wanted)).drop_columns("slot")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.withColumn("slot", slot("key")).mapInArrow(choose, schema)


def _with_texts(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """Each chosen piece with its bytes."""
    holders = chosen.groupBy("key").agg(F.collect_list(F.struct("anchor", "piece", "copies", "start", "size")).alias("pieces"))
    once = _wanted(texts.select("key", "text"), chosen).dropDuplicates(["key"])
    return (once.join(holders, "key").select("text", F.explode("pieces").alias("at"))
            .select("at.anchor", "at.piece", "at.copies", F.substring("text", F.col("at.start") + 1, F.col("at.size")).alias("text")))


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Where repeated passages start and end in pieces: (anchor, piece, spans).

    A task sorts the suffixes of some anchors at a time, whose pieces have a bounded size.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", COMPARED_AT_ONCE, lambda batch: np.diff(_buffer(batch["text"])[1]) + 1):
            starts = repeated_starts(table["text"].to_pylist(), table["copies"].to_numpy(), length)
            found = np.flatnonzero([len(x) for x in starts])
            spans = [np.stack(merged_spans(starts[k], starts[k] + length), 1).tolist() for k in found]
            named = table.select(["anchor", "piece"]).take(pa.array(found)).combine_chunks()
            for batch in named.to_batches():
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(pa.list_(pa.int32())))], names=["anchor", "piece", "spans"])

    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(pieces.sparkSession.sparkContext.defaultParallelism, size // BYTES_PER_TASK)
    return (pieces.repartition(tasks, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, piece long, spans array<array<int>>"))


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans, with those that overlap or touch as one."""
    reach = np.maximum.accumulate(ends)
    apart = starts[1:] > reach[:-1]
    return starts[np.append(True, apart)], reach[np.append(apart, True)]


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor: int | None = None, bound: int = LARGEST_GROUP) -> DataFrame:
    """The parts of each text that repeated passages of ``length`` bytes cover: (key, start, end).

    ``texts`` has (key binary, copies long, text binary). Equal texts have equal keys; a
    key that comes with several rows counts as many times. Parts may overlap.

    Equal pieces are counted, not compared. An anchor whose different pieces have more than
    ``bound`` bytes, such as a passage that a third of all texts contain, is not
    compared in one task: its pieces are cut again with longer anchors, which tell
    their surroundings apart. At the last step an anchor is a whole passage and has one piece.
    """
    anchor = anchor or max(1, length // ANCHOR_SHARE)
    places = stored(_pieces(texts, length, anchor), "pieces")
    often = places.groupBy("anchor").agg(F.sum(F.col("copies") * F.col("places")).alias("met")).where("met > 1").select("anchor")
    shared = stored(places.join(often, "anchor"), "shared")
    chosen = shared.groupBy("anchor", "piece").agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "size")).alias("at"))
    pieces = stored(_with_texts(stored(chosen.select("anchor", "piece", "copies", "at.*"), "chosen"), texts), "texts")

    large = stored(pieces.groupBy("anchor").agg(F.sum(F.octet_length("text") + 1).alias("bytes")).where(F.col("bytes") > bound), "large")
    at = F.struct("anchor", "piece")
    if anchor == length or large.isEmpty():
        found = _compared(pieces, length).select(at.alias("at"), F.explode("spans").alias("span")).select("at", F.col("span")[0].alias("from"), F.col("span")[1].alias("to"))
    else:
        few = pieces.join(large, "anchor", "left_anti")
        many = pieces.join(large, "anchor", "left_semi").select(_key(at).alias("key"), "copies", "text")
        longer = length if anchor >= length - 10 else length - (length - anchor) // 4
        again = repeated_spans(many, length, longer, bound)
        found = (_compared(few, length).select(_key(at).alias("at"), F.explode("spans").alias("span")).select("at", F.col("span")[0].alias("from"), F.col("span")[1].alias("to"))
                 .unionAll(again.select(F.col("key").alias("at"), F.col("start").alias("from"), F.col("end").alias("to"))))
        at = _key(at)
    return (shared.select("key", "start", at.alias("at")).distinct().join(stored(found, "found"), "at")
            .select("key", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")))


def _key(at: Column) -> Column:
    return F.to_binary(F.concat(F.lpad(F.hex(at["anchor"]), 16, "0"), F.lpad(F.hex(at["piece"]), 16, "0")), F.lit("hex"))


def remove_repeated(docs: DataFrame, text_column: str = "text", length: int = LENGTH, bound: int = LARGEST_GROUP) -> DataFrame:
    """Remove every byte that a passage of ``length`` bytes covers which also starts anywhere else.

    Adds ``kept`` (the bytes that stay, joined; a cut may fall inside a character),
    ``n_removed`` and ``n_spans`` (the removed runs) to the rows of ``docs``; columns
    with these names are replaced. All occurrences go, in copies of a text as well as within
    one text, and none reaches from one row into the next. A null text counts as an
    empty one, of which nothing is removed.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(*{"kept", "n_removed", "n_spans"} - {text_column})
    names = docs.columns
    whole = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.unhex(F.md5(whole)).alias("key"), F.lit(1).cast("long").alias("copies"), whole.alias("text"))
    spans = stored(repeated_spans(texts, length, None, bound).groupBy("key").agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")), "spans")

    rows = docs.select(F.unhex(F.md5(whole)).alias("key"), F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, found in zip(batch["row"].field(text_column), batch["spans"], strict=True):
                text, gone = (text.as_py() or "").encode(), 0
                starts, ends = [], []
                if found.is_valid:
                    starts, ends = (x.tolist() for x in merged_spans(*np.array(found.as_py()).T))
                    gone = sum(ends) - sum(starts)
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)))
                removed.append(gone)
                runs.append(len(starts))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                             names=["row", "kept", "n_removed", "n_spans"])

    row = rows.schema["row"].dataType.simpleString()
    cut = (_wanted(rows, spans).join(spans, "key", "left")
           .mapInArrow(remove, f"row {row}, kept binary, n_removed long, n_spans long"))
    none = F.lit(0).cast("long")
    whole_rows = _wanted(rows, spans, wanted=False).select("row", F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))
    return cut.unionAll(whole_rows).select("row.*", "kept", "n_removed", "n_spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text of ``documents`` without its repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
