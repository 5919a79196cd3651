"""Word-triple language model with interpolated modified Kneser-Ney smoothing.

Spark numbers the words, frequent ones first, so that runs of them take little room,
then counts the runs of three neighbouring words, and from these the pairs and words. The counts are written as sorted
arrays of hashes, in parts, to a folder that all machines have mounted; scoring
tasks map the files into memory and read only what they look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import words
from pitwall.llm.languages import held_out
from pitwall.llm.mapped import MappedArrays, new_array_folder, save_array

# Words are known by 48 bits of their hash. These two are not words.
_KEY_BITS = 48
_END, _BEGIN = np.uint64(1), np.uint64(2)
# Numbers of words start at 1. These stand for what is before the begin, and for words not in the training texts.
_NONE, _NEW = np.uint64(0), np.uint64((1 << _KEY_BITS) - 1)
_TOKENS_AT_ONCE = 1_000_000
_LARGE = 255    # rows with larger counts are stored apart
# What is summed for each word: its count, the number of different words before it,
# how often pairs begin with it (each as often as different words stand before the
# pair), and how many of these pairs count once, twice and more often.
_SUMS = ["count", "before", "total", "once", "twice", "more"]


class Model(NamedTuple):
    """Where a model's files are, and its totals."""

    folder: str
    parts: int
    documents: int
    tokens: int
    vocabulary: int
    pairs: int
    triple_discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    rest: float     # probability left over for words by their mere number


def token_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Tokens of many texts at once: (first row, offsets, tokens), each text with its end."""
    pending: list[words.Words] = []

    def joined() -> tuple[int, np.ndarray, np.ndarray]:
        counts = np.concatenate([np.diff(chunk.offsets) for chunk in pending])
        found = np.concatenate([chunk.hashes for chunk in pending]) >> np.uint64(64 - _KEY_BITS)
        offsets = np.concatenate([[0], np.cumsum(counts + 1)])
        tokens = np.full(offsets[-1], _END, np.uint64)
        tokens[np.arange(len(found)) + np.repeat(np.arange(len(counts)), counts)] = np.maximum(found, 3)
        return pending[0].first, offsets, tokens

    for chunk in words.hash_words(texts, words.byte_values()):
        pending.append(chunk)
        if sum(len(x.hashes) for x in pending) > _TOKENS_AT_ONCE:
            yield joined()
            pending = []
    if pending:
        yield joined()


def _before(offsets: np.ndarray, tokens: np.ndarray, begin: np.uint64) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1]] = begin
    return before


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) * np.uint64(parts) >> np.uint64(_KEY_BITS - 16)).astype(np.int64)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return words.mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """By the low 16 bits, which the stored keys leave out."""
    return ((hashes & np.uint64(0xFFFF)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of integers below 2**48 byte by byte, so that equal high bytes lie together, and compressed."""
    table = np.stack([column.astype(np.uint64) for column in columns]).view(np.uint8).reshape(len(columns), -1, 8)
    planes = table[:, :, :6].transpose(0, 2, 1).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(blobs: list[bytes], columns: int) -> list[np.ndarray]:
    out = []
    for blob in blobs:
        size = int.from_bytes(blob[:8], "little")
        table = np.zeros((columns, size // (6 * columns), 8), np.uint8)
        table[:, :, :6] = np.frombuffer(pa.decompress(memoryview(blob)[8:], size, "zstd", asbytes=True), np.uint8).reshape(columns, 6, -1).transpose(0, 2, 1)
        out.append(table.reshape(columns, -1).view(np.uint64))
    return list(np.concatenate(out, axis=1))


def _dealt(parts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row (part, blob) for each part that occurs."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    columns = [column[order] for column in columns]
    blobs = [_packed(*(column[a:b] for column in columns)) for a, b in zip(starts, [*starts[1:], len(order)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(blobs, pa.binary())], names=["part", "blob"])


def _summed(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct keys with the sums of their columns."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return [keys[starts], *(np.add.reduceat(column[order], starts) if len(keys) else column for column in columns)]


def _save_counts(folder: str, kind: str, number: int, hashes: np.ndarray, *columns: np.ndarray) -> None:
    """Write the counts of sorted hashes: 16 bits of a hash choose a run of keys, the next 32 are the key."""
    table = np.stack(columns, axis=1)
    large = np.flatnonzero((table >= _LARGE).any(axis=1))
    save_array(folder, f"{kind}-starts-{number}", np.searchsorted(hashes >> np.uint64(48), np.arange((1 << 16) + 1, dtype=np.uint64)).astype(np.uint32))
    save_array(folder, f"{kind}-{number}", (hashes >> np.uint64(16)).astype(np.uint32))
    save_array(folder, f"{kind}-counts-{number}", np.minimum(table, _LARGE).astype(np.uint8))
    save_array(folder, f"{kind}-large-{number}", large)
    save_array(folder, f"{kind}-large-counts-{number}", table[large])


def _frequent(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _summed_lists(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.array([row for row in column.to_pylist() if row is not None], np.int64).reshape(-1, size).sum(axis=0)


def _discounts(counts: np.ndarray) -> tuple[float, ...]:
    """What to take off counts of 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    if min(counts) <= 0:
        return 0.0, 0.5, 0.75, 0.9
    share = counts[0] / (counts[0] + 2 * counts[1])
    return 0.0, *(float(np.clip(k - (k + 1) * share * counts[k] / counts[k - 1], 0.05, k)) for k in (1, 2, 3))


class Vocabulary(MappedArrays):
    """Numbers of the words in a model's files."""

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        found = np.full(len(tokens), _NEW)
        for part, rows, place in self.find("words", _part(tokens, self.parts), tokens):
            found[rows] = self.array(f"word-ranks-{part}")[place].astype(np.uint64) * np.uint64(self.parts) + np.uint64(part + 1)
        return found


def train(docs: DataFrame, text_column: str = "text", folder: str | None = None) -> Model:
    """Count all whole texts of ``docs`` and write the model to a new ``folder``.

    The folder defaults to one in the session's shared folder. Words are runs of
    non-space characters with A-Z as a-z; each text ends with an end token. Null
    and empty texts are an end token alone. Every word counts: nothing is pruned.
    """
    folder = new_array_folder(docs.sparkSession, "language-model", folder)
    texts = docs.select(F.col(text_column).alias("text"))
    parts = max(24, 2 * texts.rdd.getNumPartitions())

    def vocabulary_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.array([_BEGIN]), np.ones(1, np.uint64)
        for batch in batches:
            for _, _, tokens in token_runs(batch["text"]):
                found, often = np.unique(tokens, return_counts=True)
                keys, counts = _summed(np.append(keys, found), np.append(counts, often.astype(np.uint64)))
        if len(keys) > 1:
            yield _dealt(_part(keys, parts), keys, counts)

    def number_words(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _summed(*_unpacked(table["blob"].to_pylist(), 2))
        ranks = np.empty(len(keys), np.uint32)
        ranks[np.argsort(-counts.astype(np.int64), kind="stable")] = np.arange(len(keys), dtype=np.uint32)
        save_array(folder, f"words-{key[0].as_py()}", keys)
        save_array(folder, f"word-ranks-{key[0].as_py()}", ranks)
        return pa.table({"words": pa.array([len(keys)], pa.int64())})

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        vocabulary = Vocabulary(folder, parts)
        for batch in batches:
            for _, offsets, tokens in token_runs(batch["text"]):
                distinct, place = np.unique(np.append(tokens, _BEGIN), return_inverse=True)
                numbers = vocabulary.numbers(distinct)[place]
                tokens, begin = numbers[:-1], numbers[-1]
                second = _before(offsets, tokens, begin)
                first = _before(offsets, second, begin)
                first[offsets[:-1]] = _NONE
                held.append(np.stack([first, second, tokens]))
                if sum(x.shape[1] for x in held) > 2 * _TOKENS_AT_ONCE:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(held, axis=1)
        # Nearly sorted by all words is enough: triples counted twice are added up later.
        found = found[:, np.argsort(found[0] << np.uint64(42) ^ found[1] << np.uint64(21) ^ found[2])]
        starts = np.flatnonzero(np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0)))
        count = np.diff(starts, append=found.shape[1]).astype(np.uint64)
        first, second, third = found[:, starts]
        # Begins of texts all have one context, but need not meet.
        context = np.where(first == _NONE, _pair_hash(second, third), _pair_hash(first, second))
        return _dealt(_hash_part(context, parts), first, second, third, count)

    def added(hashes: np.ndarray, names: list[np.ndarray], *counts: np.ndarray) -> list[np.ndarray]:
        """Sorted distinct hashes, the words that each stands for, and the sums of the counts."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        return [hashes[starts], *(name[order[starts]] for name in names), *(np.add.reduceat(count[order], starts) for count in counts)]

    def add_triples(key: tuple, table: pa.Table) -> pa.Table:
        first, second, third, count = _unpacked(table["blob"].to_pylist(), 4)
        hashes, first, second, third, count = added(_pair_hash(_pair_hash(first, second), third), [first, second, third], count)
        number, one, whole = key[0].as_py(), np.ones(len(count), np.uint64), first != _NONE
        _save_counts(folder, "triples", number, hashes[whole], count[whole])
        contexts = _summed(_pair_hash(first, second)[whole], *(x[whole] for x in (count, (count == 1) * one, (count == 2) * one, (count > 2) * one)))
        # A pair that was seen once has one word after it, once; most pairs are such.
        often = contexts[1] > 1
        _save_counts(folder, "contexts", number, *(x[often] for x in contexts))
        frequent = _frequent(count[whole])
        # A pair counts as often as different words stand before it; at the begin, where none can, as often as it occurs.
        hashes, second, third, before, count = added(_pair_hash(second, third), [second, third], np.where(whole, one, count), count)
        out = pa.Table.from_batches([_dealt(_hash_part(hashes, parts), second, third, before, count)])
        return out.append_column("frequent", pa.array([frequent] + [None] * (len(out) - 1), pa.list_(pa.int64())))

    def add_pairs(key: tuple, table: pa.Table) -> pa.Table:
        first, second, before, count = _unpacked(table["blob"].to_pylist(), 4)
        hashes, first, second, before, count = added(_pair_hash(first, second), [first, second], before, count)
        _save_counts(folder, "pairs", key[0].as_py(), hashes, before)
        none, one = np.zeros(len(count), np.uint64), np.ones(len(count), np.uint64)
        after = _summed(second, count, one)
        follow = _summed(first, before, (before == 1) * one, (before == 2) * one, (before > 2) * one)
        sums = _summed(np.append(after[0], follow[0]),
                       *(np.append(x, none[:len(follow[0])]) for x in after[1:]), *(np.append(none[:len(after[0])], x) for x in follow[1:]))
        out = pa.Table.from_batches([_dealt(((sums[0] - np.uint64(1)) % np.uint64(parts)).astype(np.int64), *sums)])
        frequent = [*_summed_lists(table["frequent"], 4).tolist(), *_frequent(before)]
        return out.append_column("frequent", pa.array([frequent] + [None] * (len(out) - 1), pa.list_(pa.int64())))

    def add_words(key: tuple, table: pa.Table) -> pa.Table:
        sums = _summed(*_unpacked(table["blob"].to_pylist(), 1 + len(_SUMS)))
        # Each word of the part is in a pair, so the sums lie in the order of the words' ranks.
        narrow = np.min_scalar_type(int(max(column.max() for column in sums[1:])))
        save_array(folder, f"word-sums-{key[0].as_py()}", np.stack(sums[1:], axis=1).astype(narrow))
        count, before = sums[1], sums[2]
        often = np.bincount(np.minimum(before, 5).astype(np.int64), minlength=6)
        totals = [*_summed_lists(table["frequent"], 8), *often[1:5], often[3:].sum(), count.sum(), (count > 0).sum(), before.sum(), sums[3][sums[0] == begin].sum()]
        return pa.table({"totals": pa.array([[int(x) for x in totals]], pa.list_(pa.int64()))})

    (texts.mapInArrow(vocabulary_of, "part long, blob binary")
     .groupBy("part").applyInArrow(number_words, "words long").collect())
    begin = Vocabulary(folder, parts).numbers(np.array([_BEGIN]))[0]
    rows = (texts.mapInArrow(triples, "part long, blob binary")
            .groupBy("part").applyInArrow(add_triples, "part long, blob binary, frequent array<long>")
            .groupBy("part").applyInArrow(add_pairs, "part long, blob binary, frequent array<long>")
            .groupBy("part").applyInArrow(add_words, "totals array<long>").collect())
    totals = np.array([row["totals"] for row in rows], np.int64).reshape(-1, 17).sum(axis=0)
    triple, pair, word = (_discounts(totals[k:k + 4]) for k in (0, 4, 8))
    tokens, vocabulary, different, documents = (int(x) for x in totals[13:])
    rest = word[1] * totals[8] + word[2] * totals[9] + word[3] * totals[12]
    return Model(folder, parts, documents, tokens, vocabulary, different, triple, pair, word, float(rest / different) if different else 1.0)


class Scorer(Vocabulary):
    """Looks tokens up in a model's files."""

    def __init__(self, model: Model) -> None:
        super().__init__(model.folder, model.parts)
        self.model = model

    def words(self, numbers: np.ndarray) -> np.ndarray:
        """The sums of each word; zeros if it is unknown."""
        found = np.zeros((len(numbers), len(_SUMS)))
        known = np.flatnonzero(numbers != _NEW)
        rank, part = np.divmod(numbers[known].astype(np.int64) - 1, self.parts)
        for k in np.unique(part):
            found[known[part == k]] = self.array(f"word-sums-{k}")[rank[part == k]]
        return found

    def counts(self, kind: str, parts: np.ndarray, hashes: np.ndarray, columns: int = 1) -> np.ndarray:
        """The stored counts of each hash; zeros if it is unknown."""
        found = np.zeros((len(hashes), columns))
        order = np.argsort(parts.astype(np.uint16) if self.parts < 1 << 16 else parts, kind="stable")
        bounds = np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            keys = self.array(f"{kind}-{part}")
            if keys is None or not len(keys):
                continue
            rows = order[bounds[part]:bounds[part + 1]]
            wanted, run = (hashes[rows] >> np.uint64(16)).astype(np.uint32), (hashes[rows] >> np.uint64(48)).astype(np.int64)
            starts = self.array(f"{kind}-starts-{part}").astype(np.int64)
            low, end = starts[run], starts[run + 1]
            high = end
            for _ in range(int(np.diff(starts).max()).bit_length()):
                middle = (low + high) >> 1
                less = (low < high) & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            hit = (low < end) & (keys[np.minimum(low, len(keys) - 1)] == wanted)
            rows, place = rows[hit], low[hit]
            count = self.array(f"{kind}-counts-{part}")[place].astype(float)
            large = np.flatnonzero((count == _LARGE).any(axis=1))
            if len(large):
                count[large] = self.array(f"{kind}-large-counts-{part}")[np.searchsorted(self.array(f"{kind}-large-{part}"), place[large])]
            found[rows] = count
        return found

    def probabilities(self, offsets: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the two before it, and its training count."""
        model = self.model
        distinct, place = np.unique(np.append(tokens, _BEGIN), return_inverse=True)
        numbers = self.numbers(distinct)
        known = self.words(numbers)
        different = max(model.pairs, 1)
        taken = np.array(model.word_discounts)[np.minimum(known[:, 1], 3).astype(np.int64)]
        alone = (known[:, 1] - taken) / different + model.rest / (model.vocabulary + 1)
        back = known[:, 3:] @ np.array(model.pair_discounts[1:])
        before = np.empty(len(tokens), np.int64)
        before[1:] = place[:len(tokens) - 1]
        before[offsets[:-1]] = place[-1]
        place = place[:-1]

        def smoothed(count: np.ndarray, discounts: tuple[float, ...], total: np.ndarray, left: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            count = count - np.array(discounts)[np.minimum(count, 3).astype(np.int64)]
            return np.where(total > 0, (count + left * shorter) / np.maximum(total, 1), shorter)

        tokens = numbers[place]
        pairs = _pair_hash(numbers[before], tokens)
        pair_counts = self.counts("pairs", _hash_part(pairs, model.parts), pairs)[:, 0]
        chance = smoothed(pair_counts, model.pair_discounts, known[before, 2], back[before], alone[place])

        # The context of a token is the pair that ends before it; the first token of a text has none.
        inner = np.ones(len(tokens), bool)
        inner[offsets[:-1]] = False
        inner = np.flatnonzero(inner)
        context = pairs[inner - 1]
        parts = _hash_part(context, model.parts)
        follow = self.counts("contexts", parts, context, 4)
        follow[(follow[:, 0] == 0) & (pair_counts[inner - 1] > 0)] = 1, 1, 0, 0
        count = self.counts("triples", parts, _pair_hash(context, tokens[inner]))[:, 0]
        chance[inner] = smoothed(count, model.triple_discounts, follow[:, 0], follow[:, 1:] @ np.array(model.triple_discounts[1:]), chance[inner])
        return chance, known[place, 0]


def score_texts(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Replace the text column by scores of each whole text.

    ``n_tokens`` (words and the end), ``n_known`` (those in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone,
    half a count added to each), ``score`` (log10 probability by the model) and
    ``perplexity``. A null or empty text is an end token alone.
    """
    names = [name for name in docs.columns if name != text_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for first, offsets, tokens in token_runs(batch[text_column]):
                chance, count = scorer.probabilities(offsets, tokens)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                known, base, total = (np.add.reduceat(x, offsets[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance)))
                n = np.diff(offsets)
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [*(part[name] for name in names), pa.array(n), pa.array(known), pa.array(np.full(len(n), model.tokens)),
                     pa.array(base), pa.array(total), pa.array(10 ** (-total / n))],
                    names=[*names, "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    schema = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)
    return docs.mapInArrow(score, schema + "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents`` with a model of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out("doc_id", 5)))
    return score_texts(docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), "text"), model)
