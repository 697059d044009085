"""Rendering logged conversations for training, each in its longest version only.

A chat service logs a conversation again after every turn, so most logged conversations are the
beginning of a longer one.  Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that don't begin a longer one, with ``position`` and ``n_turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by ``turn``, nulls first, then role and text; exact repeats of a row count once.  Two
    conversations agree up to a turn if their roles and texts do; ``turn`` itself isn't compared.  Of
    equal conversations, the one with the least ``conv_id`` stays.  Rows without ``conv_id`` are left out.

    Each turn carries the hash of all turns up to it.  A conversation whose last hash is another's
    earlier one is that one's beginning, so an anti-join finds them without comparing pairs.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
            .withColumn("position", F.row_number().over(order)))
    # Nulls would not change a hash, so they are marked.
    said = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashes = {name: F.bit_xor(F.xxhash64(F.lit(name), *said)).over(so_far) for name in ("one", "two")}
    rows = rows.withColumns(hashes).withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id")))
    key = ["position", "one", "two"]
    ends = rows.where("position = n_turns").groupBy(key).agg(F.min("conv_id").alias("conv_id"))
    beginnings = rows.where("position < n_turns").select(key).distinct()
    return rows.join(ends.join(beginnings, key, "left_anti").select("conv_id"), "conv_id", "left_semi").drop("one", "two")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its marks.  Marks inside a role or text are broken up, so that neither can pose as a turn."""
    role, text = (F.replace(F.coalesce(said, F.lit(other)), F.lit("<|"), F.lit("< |")) for said, other in ((role, "unknown"), (text, "")))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per longest conversation: ``conv_id``, ``n_turns`` and its rendered ``text``.

    See :func:`longest_conversations` for what stays; null roles read ``unknown``, null texts are empty.
    """
    turn = F.struct("position", render_turn(F.col("role"), F.col("text")).alias("said"))
    return (longest_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "n_turns", F.concat_ws("", F.col("turns.said")).alias("text")))
