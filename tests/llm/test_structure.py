"""Conversation repair against a search of all edit sequences."""

from __future__ import annotations

import heapq
import itertools
import random
import re

import pytest

from paddock.llm import structure

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def plain_edits(codes):
    """Try edit sequences in the order of cost and letters until one gives a legal conversation."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, done, roles = heapq.heappop(queue)
        if done == len(codes) and LEGAL.match(roles):
            return cost, audit
        if not re.match(r"s?(ua)*u?\Z", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", done, roles + role))
        if done < len(codes):
            code = codes[done]
            heapq.heappush(queue, (cost + 2, audit + "D", done + 1, roles))
            if code != "x":
                extra = 5 * code.isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", done + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", done + 1, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    for n in range(4):
        for codes in itertools.product("suaoxSUA", repeat=n):
            assert structure.cheapest_edits("".join(codes)) == plain_edits("".join(codes))
    rng = random.Random(5)
    for _ in range(60):
        codes = "".join(rng.choices("suaoxUA", [1, 5, 5, 1, 1, 1, 1], k=rng.randrange(4, 8)))
        assert structure.cheapest_edits(codes) == plain_edits(codes)


def test_long_conversations_are_repaired():
    assert structure.cheapest_edits("s" + "ua" * 3000) == (0, "K" * 6001)
    assert structure.cheapest_edits("x" * 5000) == (10_000, "D" * 5000)


# Made-up turns: a null turn and role, an emptied text, a repeated row, a text that is cut off, a lost turn.
TURNS = [
    (1, None, "system", "Be kind."), (1, 0, "user", "Hello?"), (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes. \n"),
    (1, 4, "user", "  \t"), (2, 0, "user", "Hi"), (2, 1, None, "Hi."), (2, 2, "user", None), (3, None, "user", ""),
    (4, 7, "user", "One."), (4, 8, "user", "Two."), (4, 9, "user", "Three."),
]


@pytest.fixture(scope="module")
def examined(spark):
    rows = [(*turn, 5) for turn in TURNS]
    return structure.examined_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, position int"))


def test_faults_and_repaired_turns(spark, examined):
    edits = structure.find_edits(examined)
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])
             for r in edits.collect()}
    assert found == {1: (2, 1, 1, 0, 1, 4, "KKDKD"), 2: (0, 1, 0, 1, 2, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 0, 2, 3, "DKR")}
    turns = {}
    for r in structure.repaired_turns(examined, edits).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    assert turns == {1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Yes. \n")],
                     4: [(0, "user", "Two."), (1, "assistant", "Three.")]}


def test_an_empty_table_of_turns(spark, examined):
    nothing = structure.examined_turns(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    edits = structure.find_edits(nothing)
    assert edits.count() == 0 and structure.repaired_turns(nothing, edits).count() == 0
