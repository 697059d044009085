"""Document fingerprints that keep a fixed share of all shingle hashes.

Whether a hash is kept depends on the hash alone.  So the fingerprints of several texts can be merged,
and the share of a short text found in a long one can be estimated, which sketches of a fixed size
can't do.  The one exception is a text's least hash, which is always kept: a union of fingerprints can
hold such hashes of its parts, and a text of few words may have no other, so that a long text that holds
it shows no likeness.  That is so for most texts of 5 words, and for one in a hundred of 20 words.
Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most ranges that the ids are cut into to find each document's successor.
_MOST_RANGES = 100_000


def sketch(text: Column, shingle: int = 5, one_in: int = 4) -> Column:
    """The kept shingle hashes of a text, as a sorted array of 8-digit hexadecimal strings.

    Words are lower-cased runs of letters and digits; a text of fewer than ``shingle`` words is one
    shingle.  A hash is kept if it is in the lowest of ``one_in`` equal parts of the hash range.
    The least hash is always kept, so only texts without words have an empty sketch.  Null is empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        count = F.greatest(F.size(h) - shingle + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(0), count - 1),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)]))

    limit = -(1 << 63) + (1 << 64) // one_in
    # A one-element array binds its value once, where a plain expression would be computed again.
    every = F.get(F.transform(F.array(hashes), shingles), 0)
    kept = F.get(F.transform(F.array(every), lambda h: F.array_union(
        F.filter(h, lambda x: x < limit), F.array(F.array_min(h)))), 0)
    texts = F.array_sort(F.transform(kept, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0"))))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[\p{L}\p{N}]"), texts).otherwise(F.array().cast("array<string>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, from two sketches.

    Two empty sketches are alike (1); an empty one and another are not (0).
    """
    least = F.least(F.size(a), F.size(b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(least == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / least))


def with_next(rows: DataFrame, id_col: str, columns: list[str], range_rows: int = 2000) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with the next higher id.

    After the last row comes the first.  Rows of equal id follow each other in no set order.  Rows
    without id only follow each other; the last of them gets nulls.

    The ids are cut into ranges of equal width, ordered side by side; the first row of each also
    goes to the range before.  So each row is shuffled once, and nothing is ordered as a whole.
    """
    low, high, count = rows.agg(F.min(id_col), F.max(id_col), F.count(id_col)).first()
    ranges = max(1, min(_MOST_RANGES, (count or 0) // range_rows))
    width = ((high or 0) - (low or 0)) // ranges + 1
    place = F.coalesce(F.floor((F.col(id_col) - F.lit(low or 0)) / width), F.lit(-1)).cast("int")
    named = rows.withColumns({"_range": place, "_guest": F.lit(False)})
    firsts = (rows.where(F.col(id_col).isNotNull()).groupBy(place.alias("_at")).agg(F.min(id_col).alias("_first")))
    order = Window.orderBy("_at")
    last = F.max("_at").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("_first", F.coalesce(F.lag("_at").over(order), last).alias("_before"))
    homes = F.when(F.col("_before").isNull(), F.array(F.struct("_range", "_guest"))).otherwise(
        F.array(F.struct("_range", "_guest"), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_guest"))))
    dealt = (named.join(F.broadcast(firsts), F.col(id_col) == F.col("_first"), "left")
             .withColumn("_homes", homes).drop("_range", "_guest", "_first", "_before")
             .select("*", F.inline("_homes")).drop("_homes"))
    following = Window.partitionBy("_range").orderBy("_guest", id_col)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
            .where(~F.col("_guest")).drop("_range", "_guest"))


def edited_by_next(text: Column, following: Column) -> Column:
    """``text`` with its last quarter replaced by as many of the first characters of ``following``."""
    text, following = F.coalesce(text, F.lit("")), F.coalesce(following, F.lit(""))
    quarter = F.floor(F.char_length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - quarter),
                    F.substring(following, F.lit(1), quarter))
