"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

Two 64-bit fingerprints that differ in at most ``2s - 1`` bits, cut into ``s`` segments, agree
in at least one segment up to a single bit.  So every fingerprint is indexed under each segment
with each of its bits left out in turn; an equality join finds all candidate pairs, and the
true bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import saved

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Which bits are set in each byte value.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without any word.

    Words are runs of anything but ASCII white space, lower-cased for A to Z.  A shingle is
    hashed with XXH64, seed 42; a bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate(([0], ends + 1))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())],
                      dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and its SimHash ``fingerprint`` as a BIGINT."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {kind}, fingerprint bigint")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of different values of ``fingerprint`` within ``max_bits`` bits.

    Only distinct fingerprints are indexed, so copies cost nothing here.
    """
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    keys = []
    for s in range(segments):
        low, high = s * width, min(64, (s + 1) * width)
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            kept = mask & ~(1 << bit)
            kept -= (kept >> 63) << 64
            keys.append(F.struct(F.lit(bit).cast("byte").alias("wild"),
                                 F.col("fingerprint").bitwiseAND(F.lit(kept)).alias("rest")))
    index = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.inline(F.array(*keys))))
    # Spark's size estimate leaves out the growth by the array, so it would broadcast the index.
    other = index.select("wild", "rest", F.col("fingerprint").alias("b")).hint("merge")
    return (index.withColumnRenamed("fingerprint", "a").join(other, ["wild", "rest"])
            .where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the smallest id that the
    document reaches, itself included.  Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows stay; other columns are ignored; no rows give no rows.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(close_pairs(prints, max_bits))
    # Small as files, these tables have a row for each text or document: too many to pass through one process.
    leasts = (first.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = leasts.groupBy("component").agg(F.min("least").alias("component_id"))
    names = leasts.join(named.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(names.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
