"""Near-duplicate documents by compressed MinHash registers.

A document is the set of its distinct word shingles. Each of its buckets keeps
the least hash of the set in two bytes: the number of leading zeros and the
bits that follow. Documents that agree on a band of registers are compared,
first by their registers and then, if these leave it open, by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import words
from pitwall.llm.components import connected_components
from pitwall.llm.store import stored
from pitwall.llm.wanted import only_wanted, slot, wanted_bits

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
BAND_REGISTERS = 4
MANTISSA_BITS = 10
LARGE_BAND = 16
BLOCK = 512

_SALTS = words.mix(np.arange(1, 2 * BANDS * BAND_REGISTERS + 1, dtype=np.uint64)).reshape(2, -1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text: (first row, offsets, sorted hashes) a chunk.

    A text with fewer words than a shingle has one, its whole sequence.
    """
    for chunk in words.hash_words(texts, words.byte_values()):
        hashes, starts = words.shingle_hashes(chunk, size)
        rows = chunk.rows()[starts]
        counts = np.diff(chunk.offsets)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = [words.mix(np.bitwise_xor.reduce(words.mix(chunk.hashes[a:b] + np.arange(b - a, dtype=np.uint64)),
                                                     keepdims=True) + np.uint64(b - a))[0]
                     for a, b in zip(chunk.offsets[short], chunk.offsets[short + 1], strict=True)]
            hashes, rows = np.append(hashes, np.array(whole, np.uint64)), np.append(rows, short)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        yield chunk.first, np.searchsorted(rows, np.arange(len(counts) + 1)), hashes


def registers(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One row of registers for each run of hashes that begins at ``heads``."""
    out = np.empty((len(heads), _SALTS.shape[1]), np.uint16)
    for k, (salt, factor) in enumerate(_SALTS.T):
        least = np.minimum.reduceat((hashes ^ salt) * (factor | np.uint64(1)), heads)
        fraction, exponent = np.frexp(least.astype(np.float64))
        mantissa = np.minimum((fraction * 2 - 1).clip(0) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
        out[:, k] = ((64 - exponent.clip(1)) << MANTISSA_BITS) + mantissa.astype(np.int64)
    return out


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two tables of registers.

    Registers of unrelated sets agree by chance when both least hashes fall
    into one cell. A cell is on average 1 / (2 ln 2) of a hash wide, over 2 to
    the mantissa bits; that share of agreements is taken off.
    """
    share = n_left * n_right / (n_left + n_right).astype(float) ** 2
    chance = share / (2 * np.log(2)) / (1 << MANTISSA_BITS)
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _binary(table: np.ndarray) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * (table.shape[1] * table.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(offsets), pa.py_buffer(table.tobytes())])


def _table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, two hashes of the whole set, registers) of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first, second = (np.zeros(len(batch), np.int64) for _ in range(3))
            sketch = np.zeros((len(batch), _SALTS.shape[1]), np.uint16)
            for row, offsets, hashes in shingle_sets(batch["text"], SHINGLE_WORDS):
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                n[row:row + len(counts)] = counts
                if len(full):
                    heads = offsets[full]
                    first[row + full] = np.add.reduceat(words.mix(hashes), heads).view(np.int64)
                    second[row + full] = np.add.reduceat(words.mix(~hashes), heads).view(np.int64)
                    sketch[row + full] = registers(hashes, heads)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n), pa.array(first), pa.array(second), _binary(sketch)],
                                             names=["id", "n", "first", "second", "sketch"])

    return docs.mapInArrow(sign, "id long, n long, first long, second long, sketch binary")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents named in ``ids``: (id, shingles).

    The scan skips most other documents; the rest is dropped by the joins on ids
    that follow.
    """
    shared = wanted_bits(ids, "id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = only_wanted(batch, shared.value)
            for row, offsets, hashes in shingle_sets(batch["text"], SHINGLE_WORDS):
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, len(sets)), sets], names=["id", "shingles"])

    return (docs.where("id is not null").withColumn("slot", slot("id"))
            .mapInArrow(gather, "id long, shingles array<long>").dropDuplicates(["id"]))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose registers do not rule out a link, with their estimate."""
    spread = (PERCENT / 100 * (1 - PERCENT / 100) / _SALTS.shape[1]) ** 0.5
    least = PERCENT / 100 - 5 * spread

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = estimated_similarity(_table(batch["left"]), _table(batch["right"]),
                                             batch["n_left"].to_numpy(), batch["n_right"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found)],
                                                 names=["a", "b", "estimate"]).filter(pa.array(found >= least))

    left = sketches.select(F.col("id").alias("a"), F.col("n").alias("n_left"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("id").alias("b"), F.col("n").alias("n_right"), F.col("sketch").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long, estimate double")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sets = stored(sets, "sets")
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .where(100 * common >= PERCENT * (F.size("left") + F.size("right") - common))
            .select("a", "b"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _links_between_groups(found: pa.Table) -> pa.Table:
    """One link between any two components with similar sets, from the full sets."""
    shingles = found["shingles"].combine_chunks()
    counts = np.diff(shingles.offsets.to_numpy())
    owner = np.repeat(np.arange(len(counts)), counts)
    _, place, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], column[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(counts), len(counts)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        begin, end = np.searchsorted(place, [start, start + 4096])
        present = np.zeros((len(counts), 4096), np.float32)
        present[owner[begin:end], place[begin:end] - start] = 1
        common += present @ present.T
    component = found["component"].to_numpy()
    similar = (100 + PERCENT) * common.astype(np.int64) >= PERCENT * (counts[:, None] + counts[None])
    a, b = np.nonzero(similar & (component[:, None] < component[None]))
    _, once = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
    return pa.table({"a": found["id"].take(pa.array(a[once])), "b": found["id"].take(pa.array(b[once]))})


def _compared_in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between components inside large bands.

    A band's largest component needs no comparison with itself. The other
    members are compared with everyone, in pairs of blocks of bounded size that
    run as separate tasks.
    """
    sizes = members.groupBy("band", "component").count()
    largest = (sizes.groupBy("band")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                    F.max("count").alias("rest"), F.sum("count").alias("all"))
               .select("band", "largest", F.ceil(F.col("rest") / BLOCK).alias("rest"),
                       F.ceil((F.col("all") - F.col("rest")) / BLOCK).alias("open")))
    is_open = F.col("component") != F.col("largest")
    block = F.when(is_open, F.pmod(F.xxhash64("id"), "open")).otherwise(F.col("open") + F.pmod(F.xxhash64("id"), "rest"))
    against = F.explode(F.sequence(F.lit(0), F.when(is_open, F.col("open") + F.col("rest")).otherwise(F.col("open")) - 1))
    placed = (members.join(largest, "band").select("band", "id", "component", block.alias("block"), against.alias("other"))
              .select("band", "id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    sets = _sets_of(docs, members.select("id").distinct())
    return (placed.join(sets, "id").groupBy("band", "low", "high")
            .applyInArrow(_links_between_groups, "a long, b long"))


def _similar_size(n: str, other: str):
    """Whether two sets of these sizes can be similar enough at all."""
    return (100 * F.least(n, other) >= PERCENT * F.greatest(n, other))


def _one_text_an_id(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number in place of each id that several rows have, and what each number stands for.

    Returned are (id, text) and (id, real_id). Equal texts with one id share a
    number. Numbers are hashes above 2**62, where no ids are expected.
    """
    repeated = stored(docs.where("id is not null").groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("again")), "repeated")
    number = F.xxhash64("id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    marked = docs.join(repeated, "id", "left").select(F.when(F.col("again"), number).otherwise(F.col("id")).alias("id"), "text",
                                                      "again", F.col("id").alias("real_id"))
    return marked.select("id", "text"), stored(marked.where("again").select("id", "real_id").distinct(), "numbers")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by 75 percent of their union.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id that links lead to) and ``kept``
    (whether it is that document). Texts that are null or have no words link
    with nothing. Rows with the same id count as one document with links of
    all; a row without an id is kept and gets no component. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.

    Equal sets are folded into one representative. Each band's documents are
    compared with one of them, picked by hash, and linked to their most similar
    pick. Groups that still share a band are compared pair by pair where the band
    is small, and block by block where it is large. Documents at the threshold share a band with a probability above
    0.99999.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs, numbers = _one_text_an_id(docs)
    signed = stored(_signatures(docs), "signatures")
    by_set = ["n", "first", "second"]
    classes = stored(signed.where("n > 0 and id is not null").groupBy(*by_set)
                     .agg(F.min(F.struct("id", "sketch")).alias("one")).select("one.*", *by_set), "classes")

    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda k: F.xxhash64(k, F.substring("sketch", k * width + 1, F.lit(width))))
    placed = classes.select("id", "n", F.explode(bands).alias("band"))
    picks = (placed.groupBy("band")
             .agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("id", "band"), "id", "n")).alias("pick"))
             .where("members > 1").select("band", F.col("pick.id").alias("b"), F.col("pick.n").alias("n_b")))
    shared = stored(placed.join(picks, "band"), "bands")

    stars = (shared.where(F.col("id") != F.col("b")).where(_similar_size("n", "n_b"))
             .select(F.col("id").alias("a"), "b").distinct())
    nearest = stored(_likely(stars, classes).groupBy("a").agg(F.max_by("b", "estimate").alias("b")), "nearest")
    links = stored(_confirmed(nearest, _sets_of(docs, _ends(nearest))), "confirmed")
    grouped = connected_components(links)

    members = stored(shared.join(grouped, F.col("id") == F.col("node"), "left")
                     .select("band", "id", "n", F.coalesce("component", "id").alias("component")), "members")
    mixed = (members.groupBy("band").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "members"))
    mixed = stored(members.join(mixed, "band"), "mixed")
    few = mixed.where(F.col("members") <= LARGE_BAND)
    apart = (few.alias("x").join(few.alias("y"), "band")
             .where("x.component <> y.component and x.id < y.id").where(_similar_size("x.n", "y.n"))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    likely = stored(_likely(apart, classes).select("a", "b"), "likely")
    more = stored(_confirmed(likely, _sets_of(docs, _ends(likely)))
                  .unionAll(_compared_in_blocks(mixed.where(F.col("members") > LARGE_BAND), docs)), "more")
    # All texts of a repeated id are linked to that id.
    same = (signed.where("n > 0").join(numbers, "id").select(*by_set, F.col("real_id").alias("b")).distinct()
            .join(classes.select(*by_set, F.col("id").alias("a")), by_set).select("a", "b"))
    groups = stored(connected_components(links.unionAll(more).unionAll(same)), "groups")

    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        *by_set, F.coalesce("component", "id").alias("component"))
    real = numbers.join(groups, F.col("real_id") == F.col("node"), "left").select("id", "real_id", F.col("component").alias("shared"))
    own_id = F.coalesce("real_id", "id")
    component = F.when(own_id.isNotNull(), F.coalesce("shared", "component", own_id))
    return (signed.drop("sketch").join(named, by_set, "left").join(real, "id", "left")
            .select(own_id.alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(own_id == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
