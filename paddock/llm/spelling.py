"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

A word of ``m`` letters, its end marked, has ``m + 1`` rotations.  Rotated so that an edited letter comes
last, two words that differ by that letter agree in all that stands before it; a word without the letter
has exactly that text as one of its rotations.  So in the sorted rotations, neighbours stand together.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import saved

_LETTERS = "[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Marks a word's end in its rotations; no word holds it.
_END = "$"


def _ascii_lower(word: Column) -> Column:
    """Only A to Z in lower case; accented capitals stay."""
    return F.when(~word.rlike("[À-Þ]"), F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def words_of(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` letters, A to Z in lower case.

    Letters are those of ASCII and Latin-1.  Null texts have no words; repeated rows count each.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{_LETTERS}{{{min_length},}}"), F.lit(0))
    found = docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))
    return found.select("doc_id", _ascii_lower(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """How often (``n``) each ``word`` of enough length and number occurs in the rows of ``words``."""
    return (words.select("word").where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def near_words(counted: DataFrame) -> DataFrame:
    """For each ``word`` with near words: how many (``n_near``), and the most frequent (``near``, ``near_n``).

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  ``counted``
    has one row per word, with its count ``n``; equal counts are ordered by the words' letters.

    Words with one rotation up to the edited letter in common differ in that letter alone, so at most one
    per letter of the alphabet stands together, and no pair of words is ever formed.
    """
    cuts = F.sequence(F.lit(0), F.char_length("word"))
    after, before = F.expr("substring(word, cut + 1)"), F.expr("substring(word, 1, cut)")
    rotations = counted.select("word", "n", F.explode(cuts).alias("cut")).select(
        "word", "n", F.concat(after, F.lit(_END), before).alias("rotation"))
    # Each rotation stands for its word as a whole, and without its last letter for the word with any letter there.
    rest = F.expr("left(rotation, char_length(rotation) - 1)")
    kinds = F.inline(F.array(
        F.struct(F.col("rotation").alias("start"), F.lit(None).cast("string").alias("letter")),
        F.struct(rest.alias("start"), F.right("rotation", F.lit(1)).alias("letter"))))
    rows = rotations.select("word", "n", kinds).where(F.col("letter").isNull() | (F.col("letter") != _END))
    # Of equal letters in a row, only the last one counts as the inserted one.
    rows = rows.withColumn("inserted", F.col("letter") != F.left("start", F.lit(1)))

    together = Window.partitionBy("start")
    ordered = together.orderBy(F.desc("n"), "word")
    whole = F.count_if(F.col("letter").isNull()).over(together)
    best = F.struct("n", "word")
    rows = rows.withColumns({
        "n_near": F.when(F.col("letter").isNull(), F.count_if("inserted").over(together))
                   .otherwise(F.count("letter").over(together) - 1 + F.when(F.col("inserted"), whole).otherwise(0)),
        "near": F.when(F.row_number().over(ordered) == 1, F.lead(best).over(ordered)).otherwise(F.first(best).over(ordered)),
    }).where(F.col("near").isNotNull())
    most = F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word")))
    return (rows.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
            .select("word", "n_near", F.col("most.word").alias("near"), (-F.col("most.n")).alias("near_n")))


def group_variants(counted: DataFrame, ratio: int = 10) -> DataFrame:
    """Each counted word with its established ``form`` and the ``root`` of its group.

    ``counted`` has one row per ``word`` with its count ``n`` (:func:`count_words`).  A word's form is its most
    frequent near word (:func:`near_words`), if that is at least ``ratio`` times as frequent, else null; the root
    is the last word that forms lead to.  Also returns ``n_near`` and ``form_n``.  No words give no rows.
    """
    counted = saved(counted.select("word", "n"), "word-counts")
    established = F.col("near_n") >= ratio * F.col("n")
    found = saved(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(established, F.col("near")).alias("form"), F.when(established, F.col("near_n")).alias("form_n")), "near-words")
    # Counts grow by the ratio with every step, which bounds the steps; each pass doubles the steps taken.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, ratio) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
