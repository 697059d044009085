"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved


def _linked_to_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each neighbour ``v`` of a node ``u`` to the least node among ``u`` and its neighbours."""
    least = (neighbours.groupBy("u").agg(F.min("v").alias("m"))
             .select("u", F.least("u", "m").alias("m")))
    return links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node``, ``component``.

    ``links`` has two columns of one comparable type; direction, repeats, self links and
    links with a null end don't matter.  Nodes without a link to another node are absent.

    Alternating stars: in turn, the larger neighbours of every node and then the smaller ones
    move to the least node known there, until every component is a star around its least
    node.  That takes a number of passes logarithmic in the component sizes.  Each pass groups
    with partial aggregation and joins on the node, so a node with very many links is split,
    never gathered.
    """
    a, b = links.columns
    now = saved(links.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component"))
                                 .distinct()))
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both.where("v > u"), both).where("u != v").distinct()
        small = _linked_to_least(large, large)
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        now = saved(small.unionByName(least).where("u != v").distinct(), "links")
