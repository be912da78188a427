"""Conversation repair against trying every sequence of edits."""

import random
import re

import pytest

from farelens.llm.repair import Turn, cheapest_edits, repair_conversations, summarize_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def tried_out(turns):
    """The cheapest edits among all that cost no more than deleting everything."""
    found = [(3 * len(turns), "D" * len(turns))]

    def go(k, roles, cost, audit):
        if cost > min(found)[0]:
            return
        if k == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        for role in "ua":
            go(k, roles + role, cost + 2, audit + "I")
        if k < len(turns):
            turn = turns[k]
            go(k + 1, roles, cost + 3, audit + "D")
            if not turn.must_go:
                go(k + 1, roles + (turn.initial or "?"), cost + turn.truncated, audit + "K")
                for role in "ua":
                    go(k + 1, roles + role, cost + 2 + turn.truncated, audit + "R")

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("seed", range(150))
def test_search_finds_the_cheapest_edits(seed):
    draw = random.Random(seed)
    turns = [Turn(draw.choice(["s", "u", "a", "t", ""]), draw.random() < 0.2, draw.random() < 0.3) for _ in range(seed % 6)]
    assert cheapest_edits(turns) == tried_out(turns)


def test_long_conversations_take_few_steps():
    assert cheapest_edits([Turn("u")] * 3000)[0] == 3000


def test_odd_conversations(spark):
    """Made-up turns: repeats, blanks, broken sentences, null roles, texts, numbers and ids."""
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "assistant", "I was about to"),
        (3, None, "user", " \t"), (3, 4, None, "Who speaks?"),
        (None, 1, "user", None), (None, 2, "user", "Again."),
        (5, 7, "system", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    said = {k: [tuple(m) for m in r["messages"]] for k, r in found.items()}
    faults = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert faults[1] == (0, 0, 0, 0, 0, 0, "KKK") and said[1] == [r[2:] for r in rows[:3]]
    assert faults[2] == (3, 0, 1, 1, 1, 4, "KDK")
    assert faults[3] == (0, 1, 0, 0, 1, 6, "DD") and said[3] == []
    assert faults[None] == (0, 1, 0, 0, 1, 5, "DKI") and said[None] == [("user", "Again."), ("assistant", "")]
    assert faults[5] == (0, 0, 0, 0, 0, 3, "D")
    assert repair_conversations(turns.where("conv_id = 9")).count() == 0
    sums = {r["conv_id"]: r["repaired_sha256"] for r in summarize_repairs(repair_conversations(turns)).collect()}
    assert sums[3] == sums[5] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
