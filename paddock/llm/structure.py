"""Repairing the structure of damaged conversations at the least cost.

A chat model trains on an optional system turn followed by user and assistant turns in alternation.
Logs break that order: turns get lost, emptied, cut off, repeated or given the wrong role.  The
cheapest edits that restore the order are found for every conversation, with an audit of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs; a turn that stays although its text is cut off costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_SPACE = " \t\n\x0b\f\r"

# Edits in the order of their letters, as octal digits; 0 ends an audit.
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_BITS = 3
# How far a conversation is: nothing yet, after the system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
# The only user or assistant turn that can follow, for turns inserted or given another role.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the audit: one letter per edit, in order.

    ``codes`` has one character per turn: ``x`` if it must be deleted, else the initial of its role, as a
    capital if its text is cut off.  Of equally cheap repairs, the one whose audit sorts first is taken.

    A repair's weight is one whole number: its cost, followed by a fixed number of octal digits that spell
    its audit from the left, with zeros after the end.  So the smaller number is the better repair, and a
    shortest path over turns and positions in the pattern, from the last turn to the first, finds it.
    """
    # Deleting every turn costs 2 each, so a best repair inserts at most 2 turns for every 5 and a few at the end.
    length = len(codes) + 2 * len(codes) // 5 + 4
    width = _BITS * length
    first, audit = width - _BITS, (1 << width) - 1
    never = 1 << (width + 64)

    def edit(letter: str, cost: int, rest: int) -> int:
        spelled = rest & audit
        return rest - spelled + (cost << width) + (_DIGITS[letter] << first) + (spelled >> _BITS)

    def with_inserts(best: list[int]) -> list[int]:
        best[_USER] = min(best[_USER], edit("I", INSERT, best[_ASSISTANT]))
        for at in (_START, _SYSTEM, _ASSISTANT):
            best[at] = min(best[at], edit("I", INSERT, best[_USER]))
        return best

    best = with_inserts([0, never, never, 0])
    for code in reversed(codes):
        now = [edit("D", DELETE, rest) for rest in best]
        if code != "x":
            extra = TRUNCATED if code.isupper() else 0
            for at in range(4):
                now[at] = min(now[at], edit("R", REROLE + extra, best[_NEXT[at]]))
                kept = _AFTER.get(code.lower(), {}).get(at)
                if kept is not None:
                    now[at] = min(now[at], edit("K", KEEP + extra, best[kept]))
        best = with_inserts(now)
    spelled = f"{best[_START] & audit:0{length}o}".rstrip("0")
    return best[_START] >> width, spelled.translate({ord(str(d)): letter for letter, d in _DIGITS.items()})


def resulting_turns(codes: str, audit: str) -> list[dict]:
    """The turns after the edits: the ``position`` of each turn kept, from 1, and its ``role`` if it is new."""
    turns, at, position = [], _START, 0
    for letter in audit:
        position += letter != "I"
        if letter == "D":
            continue
        after = _AFTER[codes[position - 1].lower()][at] if letter == "K" else _NEXT[at]
        role = None if letter == "K" else "user" if after == _USER else "assistant"
        turns.append({"position": None if letter == "I" else position, "role": role})
        at = after
    return turns


def examined_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``position`` in the conversation, from 1, and its ``fault``, if any.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered
    by ``turn``, nulls first, then role and text.  A null role or text reads as one space.  Of the faults
    ``blank`` (no text but white space), ``duplicate`` (role and text came earlier) and ``truncated`` (the text
    doesn't end with ``.``, ``!`` or ``?``), a turn has the first that applies; rows that repeat are duplicates.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("hash", F.sha2("text", 256)).withColumns({
        "position": F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)),
        "before": F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy(*order)),
        "copy": F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy(F.col("turn").asc_nulls_first()))})
    said = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).drop("hash", "copy")


def find_edits(examined: DataFrame) -> DataFrame:
    """Per conversation of :func:`examined_turns`: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault, ``illegal`` the neighbouring turns whose roles can't follow each other; ``cost`` and ``audit`` are
    those of :func:`cheapest_edits`, ``turns`` is the outcome (:func:`resulting_turns`).  A role counts by its
    first letter.  No text is gathered, only one letter per turn.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    follows = F.concat("before", initial).isin("su", "ua", "au")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))),
                                     lambda turn: turn["code"]), "")
    per = examined.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~follows).alias("illegal"), codes.alias("codes"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edits = [cheapest_edits(codes) for codes in batch["codes"]]
            batch["turns"] = [resulting_turns(codes, audit) for codes, (_, audit) in zip(batch["codes"], edits)]
            batch["cost"], batch["audit"] = [cost for cost, _ in edits], [audit for _, audit in edits]
            yield batch.drop(columns="codes")

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in per.drop("codes").schema)
    return per.mapInPandas(repaired, f"{kept}, turns array<struct<position:int,role:string>>, cost bigint, audit string")


def repaired_turns(examined: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text`` of every turn.

    Inserted turns have an empty text.  A conversation with nothing left has no rows.
    """
    outcome = edits.select("conv_id", F.posexplode("turns").alias("place", "new"))
    outcome = outcome.select("conv_id", "place", "new.position", F.col("new.role").alias("new_role"))
    return (outcome.join(examined.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
            .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
