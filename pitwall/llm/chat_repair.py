"""Find faults in conversations and repair their order of roles at the least cost.

A conversation should have an optional system turn and then user and assistant turns
in pairs, or nothing at all. A parser follows every way to edit it into that shape at
once. Its stacks share what they have in common: where two have the same top, only the
better one goes on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.grouped import whole_groups

USER, ASSISTANT, SYSTEM, NOTHING = "u", "a", "s", ""
FOLLOWING = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1   # of a cut-off turn that stays

ROWS_AT_ONCE = 20_000
_LAST_SIGN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

Tops = dict[str, tuple[int, str]]


def _push(tops: Tops, top: str, way: tuple[int, str]) -> bool:
    """Merge a stack into those with the same top: the cheaper stays, then the lesser audit."""
    if top in tops and tops[top] <= way:
        return False
    tops[top] = way
    return True


def _with_inserted(tops: Tops) -> Tops:
    """Also the stacks that further made-up turns lead to."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, audit = tops[top]
        for role in FOLLOWING[top]:
            if role in ROLES and _push(tops, role, (cost + COSTS[INSERT], audit + INSERT)):
                waiting.append(role)
    return tops


def cheapest_edits(initials: list[str], must_go: list[bool], truncated: list[bool]) -> tuple[int, str]:
    """The least cost of a repair, and its edits in order; of equally cheap ones the least text."""
    settled, tops = "", _with_inserted({NOTHING: (0, "")})
    for initial, bad, cut in zip(initials, must_go, truncated, strict=True):
        after: Tops = {}
        for top, (cost, audit) in tops.items():
            _push(after, top, (cost + COSTS[DELETE], audit + DELETE))
            if not bad:
                for role in FOLLOWING[top]:
                    edit = KEEP if role == initial else REROLE
                    if edit == KEEP or role in ROLES:
                        _push(after, role, (cost + COSTS[edit] + TRUNCATED_COST * cut, audit + edit))
        tops = _with_inserted(after)
        if len(tops[NOTHING][1] if NOTHING in tops else "") > 500:
            shared = commonprefix([audit for _, audit in tops.values()])
            settled += shared
            tops = {top: (cost, audit[len(shared):]) for top, (cost, audit) in tops.items()}
    cost, audit = min(tops[top] for top in COMPLETE if top in tops)
    return cost, settled + audit


def apply_edits(audit: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The repaired turns. A changed or made-up turn gets the role that has to come next."""
    turns, rows, last = [], zip(roles, texts, strict=True), NOTHING
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        last = role[:1] if edit == KEEP else FOLLOWING[last][-1]
        turns.append((role if edit == KEEP else ROLES[last], text))
    return turns


def _repaired(turns: list[int | None], roles: list[str], texts: list[str]) -> dict:
    seen, blank, duplicate, truncated = set(), [], [], []
    for row in zip(roles, texts, strict=True):
        end = _LAST_SIGN.search(row[1])
        blank.append(end is None)
        duplicate.append(end is not None and row in seen)
        truncated.append(end is not None and row not in seen and end[1] not in ".!?")
        seen.add(row)
    initials = [role[:1] for role in roles]
    cost, audit = cheapest_edits(initials, [a or b for a, b in zip(blank, duplicate, strict=True)], truncated)
    numbers = {turn for turn in turns if turn is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": sum(blank), "duplicate": sum(duplicate), "truncated": sum(truncated),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(audit, roles, texts)]}


_OUT = pa.schema([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                  ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and repaired turns of each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken
    by number, null first, then by role and text. A null role or text counts as one space,
    and a null conv_id as a conversation of its own. Returns, for each conv_id:

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate`` (role and text came before) and ``truncated`` turns (the text does
      not end in ``.``, ``!`` or ``?``); each turn counts for its first fault;
    * ``illegal``: neighbouring roles that may not follow each other;
    * ``cost`` and ``audit``: the cheapest repair, a letter for each turn kept (K), given another
      role (R), deleted (D; always if blank or duplicate) or inserted (I);
    * ``turns``: the repaired conversation.

    Python holds some thousand turns at a time, or one conversation if that is longer.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", ROWS_AT_ONCE):
            ids, numbers, roles, texts = (table[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))
            opens = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
            rows = [_repaired(numbers[a:b], roles[a:b], texts[a:b]) for a, b in zip(opens, opens[1:])]
            found = pa.RecordBatch.from_pylist(rows, _OUT)
            yield pa.RecordBatch.from_arrays([table["conv_id"].take(pa.array(opens[:-1])).combine_chunks(), *found.columns], names=["conv_id", *_OUT.names])

    blank = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"), F.xxhash64("conv_id").alias("group"))
    conversation = turns.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("group").sortWithinPartitions("group", "conv_id", "turn", "role", "text").mapInArrow(
        repair, f"conv_id {conversation}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "turns array<struct<role: string, text: string>>"))
