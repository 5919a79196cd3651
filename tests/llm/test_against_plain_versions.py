"""Corpus operators against plain versions of them on random small texts, which are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pitwall.llm.exact_dedup import exact_duplicates
from pitwall.llm.licenses import PHRASES, scan_licenses
from pitwall.llm.near_dedup import near_duplicates
from pitwall.llm.tool_calls import call_levels


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_exact_duplicates_equal_grouping_by_text(spark):
    random.seed(1)
    rows = [(k, None if k % 19 == 0 else "".join(random.choices("ab \t\n", k=random.randint(0, 5)))) for k in range(300)]
    groups = defaultdict(list)
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for k, text in rows}
    for k, text in plain.items():
        groups[text].append(k)
    wanted = {(k, min(groups[text]), len(groups[text]), k == min(groups[text]), hashlib.sha256(text.encode()).hexdigest())
              for k, text in plain.items()}
    assert {tuple(r) for r in exact_duplicates(table(spark, rows)).collect()} == wanted


def near_groups(rows):
    """Set sizes by row and the smallest id that links lead to, from all pairs of rows."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    name = {k: k for k, _ in rows if k is not None}
    for _ in rows:
        for (a, _), left in zip(rows, sets, strict=True):
            for (b, _), right in zip(rows, sets, strict=True):
                if None not in (a, b) and left and 100 * len(left & right) >= 75 * len(left | right):
                    name[a] = name[b] = min(name[a], name[b])
        if all(name[name[k]] == name[k] for k in name):
            break
    return sorted((str(k), len(found), str(name.get(k)), k is None or name[k] == k) for (k, _), found in zip(rows, sets, strict=True))


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(2)
    rows = []
    for group in range(12):
        words = [f"w{group}x{k}" for k in range(60)]
        for _ in range(8):
            if random.random() < 0.7:
                words = words.copy()
                words[random.randrange(60)] = f"new{random.random()}"
            rows.append((len(rows), " ".join(words[random.randint(0, 3):])))
    random.shuffle(rows)
    rows += [(500, "one two"), (501, "ONE\ttwo"), (502, None), (503, "")]
    # Two texts with one id join the groups of both; rows without an id belong to none.
    rows += [(600, rows[0][1]), (600, rows[40][1]), (600, None), (None, rows[0][1]), (601, "lone text"), (601, "lone text")]
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in near_duplicates(table(spark, rows)).collect())
    assert found == near_groups(rows)


def test_license_phrases_equal_a_plain_search(spark):
    random.seed(3)
    parts = ["under the mit license", "Apache License, Version 2", "cc-by-nc", "cc", "by", "under the", "MIT", "license", "é", "2"]
    rows = [(k, " ".join(random.choices(parts, k=random.randint(0, 9)))) for k in range(200)]
    wanted = set()
    for k, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for label, phrase in PHRASES for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        wanted.add((k, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    found = scan_licenses(table(spark, rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {tuple(r) for r in found.collect()} == wanted


def plain_levels(needs):
    """Level of each call of {call: needed calls} by taking calls off one link at a time."""
    levels = {}
    while True:
        ready = [call for call, needed in needs.items() if call not in levels and all(other in levels for other in needed)]
        if not ready:
            return levels
        levels |= {call: max((levels[other] + 1 for other in needs[call]), default=0) for call in ready}


def test_call_levels_equal_taking_off_one_link_at_a_time(spark):
    # Calls and their needs are made up for the test.
    random.seed(4)
    chats = {0: {i: {i - 1} - {-1} for i in range(300)},                       # one long chain
             1: {i: {i - 1, i - 2} & set(range(40)) for i in range(40)},       # every call has two needs
             2: {0: {2}, 1: {0}, 2: {1}, 3: {2}, 4: set(), 5: {4, 3}, 6: {4}},  # a circle of three, and calls behind it
             3: {0: {0}, 1: set(), 2: {1}},                                    # a call that needs itself
             4: {0: {1, 2}, 1: {0, 2}, 2: {0, 1}, 3: set()}}                   # circles that share every call
    for chat in range(5, 45):
        size = random.randint(1, 12)
        chats[chat] = {i: set(random.sample(range(size if chat % 4 == 0 else max(i, 1)), random.randint(0, min(i, 3)))) for i in range(size)}
    calls = [(chat, str(call)) for chat, needs in chats.items() for call in needs]
    needs = [(chat, str(call), str(other)) for chat, needs in chats.items() for call, needed in needs.items() for other in needed]
    needs.append((1, "3", "a call that was never made"))
    found = call_levels(spark.createDataFrame(calls, "conv_id bigint, call_id string"),
                        spark.createDataFrame(needs, "conv_id bigint, call_id string, needed string"))
    rows = found.collect()
    assert len(rows) == len({row[:2] for row in rows})
    assert {(r.conv_id, int(r.call_id)): r.level for r in rows} == {
        (chat, call): level for chat, needs in chats.items() for call, level in plain_levels(needs).items()}
