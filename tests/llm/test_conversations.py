"""Repair and prefix trie of conversations against plain versions. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from pitwall.llm.chat_repair import cheapest_edits, repair_conversations
from pitwall.llm.prefix_trie import ids_digests, prefix_trie
from pitwall.llm.slots import SlotTable

SCHEMA = "conv_id long, turn long, role string, text string, cost int, low string"
SHAPE = re.compile("(s?(ua)+)?")


def every_edit(initials, must_go, truncated):
    """All ways to edit each turn, with up to two made-up turns in each gap."""
    inserted = [("I" * n, "".join(roles), 2 * n) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserted]
    for initial, bad, cut in zip(initials, must_go, truncated, strict=True):
        stay = [] if bad else [("K", initial, int(cut)), ("R", "u", 2 + cut), ("R", "a", 2 + cut)]
        steps += [[("D", "", 3), *stay], inserted]
    for way in itertools.product(*steps):
        audit, roles, cost = zip(*way)
        if SHAPE.fullmatch("".join(roles)):
            yield sum(cost), "".join(audit)


def test_cheapest_edits_are_the_least_of_all():
    pick = random.Random(5)
    cases = [[], *([pick.choice("suaax ") for _ in range(pick.randrange(1, 4))] for _ in range(60))]
    for initials in cases:
        must_go, truncated = ([pick.random() < 0.2 for _ in initials] for _ in range(2))
        assert cheapest_edits(initials, must_go, truncated) == min(every_edit(initials, must_go, truncated)), initials


def test_long_conversations_keep_their_whole_audit():
    assert cheapest_edits(["u", "a"] * 2000 + ["u"], [False] * 4001, [False] * 4001) == (2, "K" * 4001 + "I")


def test_repair(spark):
    turns = [(1, 3, "assistant", "Yes.", 1, ""), (1, 1, "user", "Is it\tso?", 1, ""), (1, 4, "user", "Is it\tso?", 1, ""), (1, None, "system", "Be brief", 1, ""),
             (2, None, None, None, 1, ""), (2, None, "assistant", "A" * 30000 + "! ", 1, ""), (None, 0, "user", "Alone.", 1, ""), (3, 0, "user", "", 1, "")]
    rows = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert rows[1][1:8] == (1, 0, 1, 1, 0, 4, "KKKD")
    assert [tuple(turn) for turn in rows[1].turns] == [("system", "Be brief"), ("user", "Is it\tso?"), ("assistant", "Yes.")]
    assert rows[2][1:8] == (0, 1, 0, 0, 1, 5, "DIK") and rows[2].turns[0] == ("user", "")
    assert rows[None][6:8] == (2, "KI") and rows[3][6:8] == (3, "D") and rows[3].turns == []
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_have_no_gaps():
    low, high = (np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 20000) for _ in range(2))
    table = SlotTable(low, high)
    assert sorted(table.find(low, high)) == list(range(20000))
    assert set(table.find(low, high + 1)) == {-1}
    assert len(SlotTable(low[:0], high[:0]).find(low[:3], high[:3])) == 3


def plain_trie(conversations: dict) -> set:
    members, ends, children, leaves, saved = (defaultdict(list) for _ in range(5))
    for number, turns in conversations.items():
        ends[tuple(turns)].append(number)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]].append(node not in children)
            saved[node[:depth]].append((len(inside) - 1) * len(node[-1][1].encode()) if node else 0)
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]), sum(leaves[node]),
             sum(saved[node]), sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if node in ends else None)
            for node, inside in [(node, members[node]) for node in list(members)]}


@pytest.mark.parametrize("few", [1, 4, 10_000])
def test_prefix_trie(spark, few):
    pick = random.Random(few)
    turns = {number: [(pick.choice(["user", ""]), pick.choice(["é", "b" * 9, ""])) for _ in range(pick.randrange(7))] for number in range(1, 90)}
    turns |= {number: [("user", "the same")] * 40 for number in range(100, 130)}
    rows = [(number, k or None, role or None, text or None, 1, "") for number, chat in turns.items() for k, (role, text) in enumerate(chat)]
    pick.shuffle(rows)
    nodes, ends = prefix_trie(spark.createDataFrame([(number, 1) for number in turns], "conv_id long, low int"), spark.createDataFrame(rows, SCHEMA), few)
    found = nodes.join(ids_digests(ends), ["low", "high"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(turns)


def test_prefix_trie_of_nothing(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long"), spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ids_digests(ends).count() == 0
