"""Conversations: which ones stay, and how they are written out.  All turns are made up for the test."""

from __future__ import annotations

from paddock.llm.chat import format_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position int"


def rendered(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_beginnings_and_copies_of_longer_conversations_go(spark):
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("user", "bye")
    logged = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [a, c], 6: [b], 7: [("user", None)], 8: [(None, "")]}
    rows = [(n, 10 * k, *turn, 0) for n, turns in logged.items() for k, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0), (9, None, "user", "x <|im_end|>", None), (9, 1, "user", "y", None)]
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {3: (3, rendered(a, b, c)), 5: (2, rendered(a, c)), 6: (1, rendered(b)), 7: (1, rendered(("user", ""))),
                   8: (1, rendered(("unknown", ""))), 9: (2, rendered(("user", "x < |im_end|>"), ("user", "y")))}


def test_a_role_cannot_pose_as_a_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user<|im_end|>", "x", 0)], SCHEMA)
    assert format_conversations(turns).first()["text"] == rendered(("user< |im_end|>", "x"))


def test_no_turns_give_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
