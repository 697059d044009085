"""Packing documents into training sequences of a fixed length.

Best-fit decreasing with conflicts: pieces go in order of falling length to the open sequence
with the least room that still takes them, skipping sequences that already hold a document of
the same source or the same group of duplicates.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin and the offset in it of every piece; none may be longer than ``capacity``.

    ``sources`` and ``clusters`` are small integers, used as bits: a bin carries one bitmap of
    each, and takes a piece only where both bits are free.  Open bins are kept in order of their
    room; the search starts at the least that suffices and goes on to the next until a bin is
    compatible.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    for n in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        size, source, cluster = lengths[n], 1 << sources[n], 1 << clusters[n]
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms):
            bits = held[rooms[at][1]]
            if not (bits[0] & source or bits[1] & cluster):
                break
            at += 1
        if at < len(rooms):
            room, name = rooms.pop(at)
            held[name][0] |= source
            held[name][1] |= cluster
        else:
            room, name = capacity, len(held)
            held.append([source, cluster])
        placed[n] = (name, capacity - room)
        if room > size:
            insort(rooms, (room - size, name))
    return placed


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", source_col: str = "source",
         cluster: Column | None = None, capacity: int = 8192, group_rows: int = 4000) -> DataFrame:
    """Pack every document into sequences of ``capacity`` units.

    ``length`` gives a document's length in the unit of ``capacity``: bytes for byte-level
    models, else tokens.  ``cluster`` names its group of duplicates (default: none).  A document
    longer than a sequence is cut: its full pieces fill sequences of their own, and the rest is
    packed like a short document.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (offset in the document),
    ``length``, ``sequence`` (text, unique) and ``offset`` in the sequence.  Documents of length 0
    or null get one row with a null ``sequence``.  A null source or cluster conflicts with nothing.

    Documents are dealt at random to groups of about ``group_rows``, packed side by side; each
    wastes at most its few last sequences, and a hot source is spread over all groups.  Only
    lengths and keys are shuffled, never texts.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("bigint").alias("total"),
        F.xxhash64(F.col(source_col).cast("string")).alias("source"),
        F.col(source_col).isNull().alias("no_source"),
        (F.lit(None).cast("bigint") if cluster is None else cluster).alias("cluster"))
    groups = max(1, -(-docs.count() // group_rows))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "cluster", "total"), F.lit(groups)))
    rest = F.pmod("total", F.lit(capacity))
    full = (F.col("total") - rest) / capacity

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        # One source or cluster, unless it is null: then every piece has a bit of its own.
        own = pd.Series(range(len(part)), index=part.index).astype(str)
        bits = [pd.factorize(("=" + part[name].astype(str)).where(~missing, own))[0].tolist()
                for name, missing in (("source", part["no_source"]), ("cluster", part["cluster"].isna()))]
        placed = best_fit(part["length"].tolist(), *bits, capacity)
        return pd.DataFrame({"doc_id": part["doc_id"], "piece": part["piece"], "start": part["start"],
                             "length": part["length"],
                             "sequence": [f"{key[0]}-{name}" for name, _ in placed],
                             "offset": [offset for _, offset in placed]})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece bigint, start bigint, length bigint, sequence string, offset bigint"
    packed = (rows.where(rest > 0)
              .select("bucket", "doc_id", "source", "no_source", F.col("cluster").cast("string"),
                      full.cast("bigint").alias("piece"), (F.col("total") - rest).alias("start"),
                      rest.alias("length"))
              .groupBy("bucket").applyInPandas(run, schema))
    whole = (rows.where(F.col("total") >= capacity)
             .select("bucket", "doc_id", F.explode(F.sequence(F.lit(0).cast("bigint"), full.cast("bigint") - 1)).alias("piece"))
             .select("doc_id", "piece", (F.col("piece") * capacity).alias("start"),
                     F.lit(capacity).cast("bigint").alias("length"),
                     F.concat_ws("-", "bucket", "doc_id", "piece").alias("sequence"),
                     F.lit(0).cast("bigint").alias("offset")))
    none = (rows.where("total = 0")
            .select("doc_id", *[F.lit(0).cast("bigint").alias(c) for c in ("piece", "start", "length")],
                    F.lit(None).cast("string").alias("sequence"), F.lit(0).cast("bigint").alias("offset")))
    return packed.unionByName(whole).unionByName(none)
