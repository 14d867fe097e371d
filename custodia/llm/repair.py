"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A sound conversation is empty, or holds an optional system turn and then pairs
of a user's and an assistant's turn. A generalised LR parser reads the damaged
turns and tries every edit at once: keep, delete or rename a turn's role, or
insert an empty turn. The tries share their stacks. Where two of them end in
the same parser state, all that may follow is the same for both, so only the
cheaper one goes on; of equally cheap ones, the one with the smaller audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

# The LR table of: chat = nothing | pairs | system pairs; pairs = pair | pairs pair; pair = user assistant.
# Roles are known by their first letter.
_SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 6}, 3: {"u": 2}, 5: {"u": 2}}
_REDUCE = {4: ("pairs", 1), 6: ("pair", 2), 7: ("pairs", 2)}
_GOTO = {(0, "pair"): 4, (0, "pairs"): 3, (1, "pair"): 4, (1, "pairs"): 5, (3, "pair"): 7, (5, "pair"): 7}
_ACCEPT = (0, 3, 5)

RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
_BLANKS = " \t\n\x0b\x0c\r"
_SETTLE = 256

Turn = tuple[str, str]


def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of that role, with all finished rules reduced; None where it may not stand."""
    state = _SHIFT[stack[0]].get(role)
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in _REDUCE:
        rule, size = _REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (_GOTO[stack[0], rule], stack)
    return stack


class _Tops:
    """The tops of the stacks that are still in the race: one per parser state."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, str, tuple]] = {}

    def add(self, cost: int, audit: str, stack: tuple | None) -> None:
        if stack is not None:
            known = self.best.get(stack[0])
            if known is None or (cost, audit) < known[:2]:
                self.best[stack[0]] = (cost, audit, stack)

    def insert(self) -> None:
        """Add what inserted turns lead to; more than two in a row only lead back."""
        for _ in range(2):
            for cost, audit, stack in list(self.best.values()):
                for role in "ua":
                    self.add(cost + INSERT, audit + "I", _shift(stack, role))


def cheapest_edits(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and the edits' initials, from each turn's role letter and fault ("" for none)."""
    tops, settled = _Tops(), []
    tops.add(0, "", (0, None))
    tops.insert()
    for number, (role, fault) in enumerate(turns, 1):
        after = _Tops()
        for cost, audit, stack in tops.best.values():
            after.add(cost + DELETE, audit + "D", stack)
            if fault in ("", "truncated"):
                more = cost + (CUT_SHORT if fault else 0)
                after.add(more, audit + "K", _shift(stack, role))
                for other in "ua":
                    after.add(more + RENAME, audit + "R", _shift(stack, other))
        after.insert()
        tops = after
        if number % _SETTLE == 0:  # what all audits begin with needs no more comparing
            same = commonprefix([audit for _, audit, _ in tops.best.values()])
            settled.append(same)
            tops.best = {state: (cost, audit[len(same):], stack) for state, (cost, audit, stack) in tops.best.items()}
    cost, audit = min(tops.best[state][:2] for state in _ACCEPT if state in tops.best)
    return cost, "".join(settled) + audit


def find_faults(turns: list[Turn]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate`` of an earlier turn, ``truncated``, or none."""
    seen: set[Turn] = set()
    out = []
    for turn in turns:
        text = turn[1].rstrip(_BLANKS)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def apply_edits(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns after the edits; a renamed or inserted turn takes the role whose turn it is."""
    rest, out = iter(turns), []
    for edit in audit:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((due, ""))
            continue
        role, text = next(rest)
        if edit != "D":
            out.append((role if edit == "K" else due, text))
    return out


def repair(numbers: list[int | None], turns: list[Turn]) -> dict[str, object]:
    """What is wrong with one conversation, and its repaired turns."""
    faults = find_faults(turns)
    roles = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_edits(zip(roles, faults))
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the edits and the repaired turns.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Rows are ordered by ``turn`` (nulls first), then role and text.
    A null role or text is empty. ``gaps`` counts the missing turn numbers,
    ``illegal`` the neighbouring turns whose roles may not follow each other;
    ``audit`` has the initial of each edit. A task holds one conversation at a time.
    """
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, "
              "cost long, audit string, turns array<struct<role: string, text: string>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[dict[str, object]] = []
        size, key = 0, None
        numbers: list[int | None] = []
        own: list[Turn] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(made, schema=output)

        output = pa.schema([("conv_id", key_type), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                            ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
        for conversation, number, role, text in rows():
            if own and conversation != key:
                made.append({"conv_id": key} | repair(numbers, own))
                numbers, own = [], []
                if size > 1 << 22:
                    yield batch()
                    made, size = [], 0
            key = conversation
            numbers.append(number)
            own.append((role or "", text or ""))
            size += len(text or "") + 100
        if own:
            made.append({"conv_id": key} | repair(numbers, own))
        if made:
            yield batch()

    key_type = pa.string() if turns.schema["conv_id"].dataType.simpleString() == "string" else pa.int64()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, schema)
