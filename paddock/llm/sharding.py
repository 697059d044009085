"""Dealing documents to shards of nearly equal bytes, with copies kept together.

Karmarkar-Karp differencing: every group starts as a partition of its own with one filled
shard.  The two partitions with the largest spread between their fullest and emptiest shard are
combined, the fullest of one with the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import saved

_SIZES = "key bigint, block bigint, part int, bytes bigint"


def difference(partitions: list[list[int]], shards: int) -> list[list[int]]:
    """Where each slot of each partition goes: a list of shard numbers for every partition.

    A partition is a list of at most ``shards`` sizes that must go to different shards.
    """
    # An entry: minus its spread, a number to break ties, and (size, slots) by falling size.
    heap = []
    for n, sizes in enumerate(partitions):
        slots = sorted(((size, [(n, k)]) for k, size in enumerate(sizes)), key=lambda x: -x[0])
        slots += [(0, []) for _ in range(shards - len(slots))]
        heap.append((slots[-1][0] - slots[0][0], n, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        both = []
        for (a, mine), (b, theirs) in zip(one, reversed(other)):
            few, many = sorted((mine, theirs), key=len)
            many.extend(few)
            both.append((a + b, many))
        both.sort(key=lambda x: -x[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], tie, both))
    found = [[0] * len(sizes) for sizes in partitions]
    for shard, (_, slots) in enumerate(heap[0][2] if heap else ()):
        for n, k in slots:
            found[n][k] = shard
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 16, text_col: str = "text", id_col: str = "doc_id",
                   block_groups: int = 50_000) -> DataFrame:
    """All columns of ``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one for its separator; null texts have none.  Shards get
    nearly equal total sizes, while rows of equal text always share a shard.  ``slot`` numbers the
    rows of a shard from 0 without gaps.  Columns of ``docs`` with these names are replaced.
    Repeated rows are placed each; no rows give no rows.

    Groups are first balanced in blocks of about ``block_groups``, side by side.  What is left of a
    block is one small partition of at most ``shards`` sizes.  Many blocks at a time go through the same
    differencing and leave one partition again, until a single block is left.
    """
    made = ("size", "shard", "slot")
    rows = docs.drop(*made).withColumns({
        "size": (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint"),
        "_key": F.xxhash64(text_col)})
    groups = rows.groupBy(F.col("_key").alias("key")).agg(F.sum("size").alias("bytes"))
    groups = saved(groups, "text-groups")
    blocks = max(1, -(-groups.count() // block_groups))

    def run(block: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "key"], ascending=False)
        found = difference([[size] for size in part["bytes"].tolist()], shards)
        return part.assign(part=[slots[0] for slots in found])[["key", "block", "part", "bytes"]]

    dealt = saved(groups.withColumn("block", F.pmod("key", F.lit(blocks)))
                  .groupBy("block").applyInPandas(run, _SIZES), "blocks")
    homes = dealt.select("key", "block", "part")

    def combine(block: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["block", "bytes", "part"], ascending=[True, False, True])
        found = difference([sizes.tolist() for _, sizes in part.groupby("block")["bytes"]], shards)
        return part.assign(shard=[shard for slots in found for shard in slots])[["block", "part", "into", "shard", "bytes"]]

    while blocks > 1:
        blocks = -(-blocks // max(2, block_groups // shards))
        sums = dealt.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
        level = saved(sums.withColumn("into", F.pmod("block", F.lit(blocks))).groupBy("into")
                      .applyInPandas(combine, "block bigint, part int, into bigint, shard int, bytes bigint"), "combined-blocks")
        homes = (homes.join(level.select("block", "part", "into", "shard"), ["block", "part"])
                 .select("key", F.col("into").alias("block"), F.col("shard").alias("part")))
        dealt = level.select(F.col("into").alias("block"), F.col("shard").alias("part"), "bytes")
    homes = homes.select(F.col("key").alias("_key"), F.col("part").alias("shard"))
    return _numbered(rows.join(homes, "_key").drop("_key"), id_col)


def _numbered(rows: DataFrame, id_col: str, buckets: int = 1024) -> DataFrame:
    """Add ``slot``, the row's number in its ``shard``: each bucket of rows counts on from the one before."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_bucket").count()
              .select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_bucket").orderBy(id_col, "size")
    return (rows.withColumn("slot", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("slot")).drop("_bucket", "_start"))
