"""Bringing differently written names of one event together.

A name with a sponsor, a year or an ordinal still holds the plain name of the event, word for word.  Such
parts are found by equality joins, first on two words and then on the whole part, so no two names are
compared with each other.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.sources.tables import stored


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case and without accents, joined by single spaces.

    A word is an unbroken run of letters and decimal digits.
    """
    # A function made here travels to the executors whole, so that they need no copy of this package.
    def plain(names: pd.Series) -> pd.Series:
        def words(name: str) -> str:
            bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
            return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in bare.lower()).split())
        return names.map(words, na_action="ignore")

    return F.pandas_udf(plain, StringType())(text)


def event_name_variants(clean_races: DataFrame) -> DataFrame:
    """Each race name with its ``base_event``: the shortest other name, of two words or more, that it contains.

    Names are compared by :func:`plain_words`.  Of equally short parts the leftmost counts.  A name that contains
    no other is its own base; names without words have an empty one.  ``races`` counts the name's race ids.
    """
    events = (clean_races.select(F.trim("name").alias("event"), "raceId").where("event != ''")
              .groupBy("event").agg(F.count_distinct("raceId").alias("races")))
    events = stored(events.withColumn("words", plain_words(F.col("event"))), "event-names")
    words = F.split("words", " ")
    names = events.select("words").distinct().where(F.size(words) > 1)

    def pair(at: Column) -> Column:
        return F.array_join(F.slice(words, at + 1, 2), " ")

    # How long the names are that begin with two given words: only such parts are worth looking up.
    lengths = names.select(pair(F.lit(0)).alias("start"), F.size(words).alias("length")).distinct()
    starts = names.select("words", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(words) - 2), pair))
                          .alias("at", "start"))
    parts = (starts.join(lengths, "start").where(F.col("at") + F.col("length") <= F.size(words))
             .select("words", "length", "at", F.array_join(F.slice(words, F.col("at") + 1, F.col("length")), " ").alias("part")))
    shortest = (parts.join(names.select(F.col("words").alias("part")), "part", "left_semi")
                .groupBy("words").agg(F.min(F.struct("length", "at", "part")).alias("base")))
    return (events.join(shortest, "words", "left")
            .select("event", F.coalesce("base.part", "words").alias("base_event"), "races"))
