"""Conversation repair: the cheapest edits that make turns alternate again.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns may be
inserted. Blank turns and repeats of an earlier turn must go; a kept turn whose sentence
breaks off costs extra.

The edits come from a depth-first branch-and-bound search. A node is a position in the
conversation with the role said last. Its bound is the least that the turns after it can
still cost. The first dive follows the bounds and usually finds the optimum; everything
else is cut off by the incumbent (cost and edits), or because the same node was reached
with a better prefix. Among equally cheap repairs, the one whose edit letters sort first
wins, so results do not depend on the search order.

Defined cases: null texts are blank; a null or unknown role cannot be kept; turns without
a number come first, turns with the same number in order of role and text; rows without
a conversation id form one conversation; an empty table gives no rows. A conversation is
one value and must fit in a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What keeping a turn that breaks off costs, whatever its role becomes.
TRUNCATED_COST = 1

#: By the initial of the role said last: initials that may follow, and the one that an edit can supply.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SUPPLIED = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
#: Finished rows leave a task in batches of about this many characters.
BATCH_CHARS = 16 << 20

REPAIRED = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, messages array<struct<role: string, text: string>>"
)


@dataclass(frozen=True)
class Turn:
    """What the search needs to know of a turn."""

    initial: str
    must_go: bool = False
    truncated: bool = False

    def edits(self, last: str) -> Iterator[tuple[str, int, str]]:
        """The edits that use this turn up: letter, cost, and the role said last after it."""
        yield DELETE, COST[DELETE], last
        if not self.must_go:
            extra = TRUNCATED_COST * self.truncated
            if self.initial and self.initial in FOLLOWS[last]:
                yield KEEP, COST[KEEP] + extra, self.initial
            yield REROLE, COST[REROLE] + extra, SUPPLIED[last]


def suffix_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """For every position and role said last, the least cost of all that follows."""
    bounds: list[dict[str, int]] = []
    for k in range(len(turns), -1, -1):
        if k == len(turns):
            least = {last: 0 if last in ENDS else 1 << 60 for last in FOLLOWS}
        else:
            least = {last: min(c + bounds[-1][then] for _, c, then in turns[k].edits(last)) for last in FOLLOWS}
        for _ in range(2):  # more than two insertions in a row only repeat a pair
            least = {last: min(c, COST[INSERT] + least[SUPPLIED[last]]) for last, c in least.items()}
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its edit letters in order."""
    bounds = suffix_bounds(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, "")]
    while stack:
        k, last, cost, audit = stack.pop()
        if (k, last) in reached and reached[k, last] <= (cost, audit):
            continue
        if best and (cost + bounds[k][last], audit) > (best[0], best[1][: len(audit)]):
            continue
        reached[k, last] = cost, audit
        if k == len(turns) and last in ENDS:
            best = min(best or (cost, audit), (cost, audit))
        steps = [(INSERT, COST[INSERT], SUPPLIED[last], k)]
        if k < len(turns):
            steps += [(*edit, k + 1) for edit in turns[k].edits(last)]
        # The most promising step goes on top of the stack.
        steps.sort(key=lambda s: (s[1] + bounds[s[3]][s[2]], s[0]), reverse=True)
        stack += [(at, then, cost + c, audit + letter) for letter, c, then, at in steps]
    return best


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired ``(role, text)`` messages."""
    messages, last, left = [], "", iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter != DELETE:
            last = role[:1] if letter == KEEP else SUPPLIED[last]
            messages.append((role if letter == KEEP else ROLES[last], text))
    return messages


def repair(numbers: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """One conversation's faults, cost, edits and repaired messages."""
    turns, seen = [], set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        end = _LAST_VISIBLE.search(text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    cost, audit = cheapest_edits(turns)
    return gaps, *counts.values(), illegal, cost, audit, [{"role": r, "text": t} for r, t in apply_edits(rows, audit)]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired messages.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not fit, and
    ``audit`` has a letter per edit: K keep, R change role, D delete, I insert.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for b in batches:
                kinds[0] = b["conv_id"].type
                yield from zip(*(c.to_pylist() for c in b.columns))

        kinds, done, size = [None, *[pa.int64()] * 6, pa.string(), pa.list_(message)], [], 0
        for conv_id, group in groupby(rows(), key=lambda r: r[0]):
            numbers, said = [], []
            for _, number, role, text in group:
                numbers.append(number)
                said.append((role or "", text or ""))
                size += len(said[-1][1])
            done.append((conv_id, *repair(numbers, said)))
            if size > BATCH_CHARS or len(done) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)

    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]
    ordered = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, {REPAIRED}")


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """The repaired messages of each conversation as one checksum, beside its faults and edits."""
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("messages")
