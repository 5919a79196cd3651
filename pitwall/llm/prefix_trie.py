"""The trie of conversation prefixes: what conversations share from their first turn on.

Each prefix has a digest, and each distinct digest is a node. Large subtrees are cut
off below the nodes that many conversations pass, so that a task always gets whole
subtrees of bounded size; what is left above them is small and comes last.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pitwall.llm.grouped import whole_groups
from pitwall.llm.slots import SlotTable
from pitwall.llm.store import stored

FEW_MEMBERS = 10_000     # a subtree with at most this many conversations stays whole
NODES_AT_ONCE = 200_000
SUMS = ["n_children", "n_leaves", "saved_tokens"]
_NODE = "conv_id long, depth long, low long, high long, parent_conv_id long, parent_low long, parent_high long, n_convs long"


def subtree_sums(table: pa.Table) -> list[np.ndarray]:
    """Children, leaves and savings below each node of some whole subtrees.

    The table's own values of these columns are what is known from subtrees cut off before.
    """
    column = {name: table[name].to_numpy() for name in ("low", "high", "parent_low", "parent_high", "depth", "saved", *SUMS)}
    slots = SlotTable(column["low"], column["high"])
    at = slots.find(column["low"], column["high"])
    parent, depth = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    parent[at], depth[at] = slots.find(column["parent_low"], column["parent_high"]), column["depth"]
    parent[depth == 0] = -1
    children, leaves, saved = (np.empty(len(at), np.int64) for _ in SUMS)
    children[at], leaves[at], saved[at] = column["n_children"], column["n_leaves"], column["saved_tokens"] + column["saved"]
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return [children[at], leaves[at], saved[at]]


def _summed(nodes: DataFrame, group: str, tasks: int) -> DataFrame:
    """The nodes with the sums below them; those with one ``group`` are handled together."""
    names = [name.split()[0] for name in _NODE.split(", ")]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group, NODES_AT_ONCE):
            sums = [pa.chunked_array([pa.array(x)]) for x in subtree_sums(table)]
            yield from pa.table([*(table[name] for name in names), *sums], names=[*names, *SUMS]).to_batches()

    return (nodes.repartition(tasks, group).sortWithinPartitions(group)
            .mapInArrow(accumulate, _NODE + "".join(f", {name} long" for name in SUMS)))


def prefix_trie(conversations: DataFrame, turns: DataFrame, few: int = FEW_MEMBERS) -> tuple[DataFrame, DataFrame]:
    """Every distinct prefix of the conversations, and where each conversation ends.

    ``conversations`` has a distinct conv_id (long) for each conversation, also for those without
    turns; ``turns`` has conv_id, turn, role and text. Turns are taken by number, null first, ties by a hash of role
    and text; a null role or text counts as empty. Other columns are ignored.

    The nodes have ``conv_id`` (the smallest conversation with this prefix), ``depth`` (0: the root), ``low`` and
    ``high`` (the prefix's digest), ``parent_conv_id``, ``n_convs`` (conversations with this prefix), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included) and ``saved_tokens``: the bytes of text that
    the subtree's shared turns would take if every conversation kept its own. The ends have conv_id, low and high.

    No text leaves the first stage. Subtrees of at most ``few`` conversations, or the square root of all turns
    if that is more, are summed whole; both they and the trie above them then stay small.
    """
    spark = turns.sparkSession
    empty = F.lit("")
    role, text = F.coalesce("role", empty), F.coalesce("text", empty)
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("low"), F.xxhash64(F.lit(1), role, text).alias("high"),
                          F.octet_length(text).cast("long").alias("bytes"))
    numbered = hashed.select("conv_id", "low", "high", "bytes", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "low", "high")).cast("long").alias("depth"))
    # A turn's hash depends on its place, so that the hashes of a prefix can be joined in any order.
    path = Window.partitionBy("conv_id").orderBy("depth")
    so_far = path.rowsBetween(Window.unboundedPreceding, 0)
    steps = stored(numbered.select("conv_id", "depth", "bytes", *(F.bit_xor(F.xxhash64("depth", name)).over(so_far).alias(name) for name in ("low", "high"))), "steps")
    none = F.lit(0).cast("long")
    steps = steps.unionByName(conversations.select("conv_id", *(none.alias(name) for name in ("depth", "bytes", "low", "high"))))

    counted = steps.groupBy("low", "high").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("least"))
    most = max(few, math.isqrt(steps.count()))
    whole = F.col("n_convs") <= most
    paths = stored(steps.join(stored(counted, "counted"), ["low", "high"]).select(
        "conv_id", "depth", "low", "high", "n_convs", "least", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        F.lag("least").over(path).alias("parent_conv_id"), F.lag("low", 1, 0).over(path).alias("parent_low"), F.lag("high", 1, 0).over(path).alias("parent_high"),
        F.first(F.when(whole, F.col("low")), ignorenulls=True).over(so_far).alias("subtree"),
        F.lead("depth").over(path).isNull().alias("ends")), "paths")

    nodes = paths.where("conv_id = least").select("*", *(none.alias(name) for name in SUMS))
    below = stored(_summed(nodes.where("subtree is not null"), "subtree", spark.sparkContext.defaultParallelism + paths.count() // (10 * NODES_AT_ONCE)), "below")
    # The roots of these subtrees pass their sums on to the nodes above.
    passed = (below.join(nodes.where("subtree is null").select(F.col("low").alias("parent_low"), F.col("high").alias("parent_high")), ["parent_low", "parent_high"], "left_semi")
              .where("depth > 0").groupBy(F.col("parent_low").alias("low"), F.col("parent_high").alias("high"))
              .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    above = nodes.where("subtree is null").drop(*SUMS).join(passed, ["low", "high"], "left").fillna(0, SUMS).withColumn("subtree", none)
    return _summed(above, "subtree", 1).unionByName(below), paths.where("ends").select("conv_id", "low", "high")


def ids_digests(ends: DataFrame) -> DataFrame:
    """(low, high, ends_sha256): SHA-256 of the ids of the conversations that end at each node.

    Ids are joined in rising order with commas. They are hashed as they come from
    Spark's sort, so that the number that end at one node does not matter.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            low, high, ids = (batch[name].to_numpy() for name in ("low", "high", "conv_id"))
            opens = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[:len(low)])
            done = []
            for first, last in zip(opens, [*opens[1:], len(low)]):
                text = ",".join(map(str, ids[first:last].tolist())).encode()
                if node == (low[first], high[first]):
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (low[first], high[first]), hashlib.sha256(text)
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    return ends.repartition("low", "high").sortWithinPartitions("low", "high", "conv_id").mapInArrow(digest, "low long, high long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    low, high, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(digests, pa.string())],
                                      names=["low", "high", "ends_sha256"])
