"""Removing long passages that occur more than once anywhere in a corpus.

A suffix array would put equal passages next to each other, and prefix doubling would sort
(position, rank) pairs until every position is unique or past the threshold.  Here the same
ranks are taken for fewer and fewer positions over longer and longer prefixes:

* A round looks at segments: runs of start positions that share an anchor, the place with the
  least hash among the next ``window`` bytes.  Equal passages have equal anchors, wherever they
  stand, so one rank for each segment does for all its positions.
* The first rank compares the ``length - window + 1`` bytes from the anchor on; segments whose
  rank is unique are done, since no passage from them can occur elsewhere.
* The second rank adds every byte that passages from the segment can cover.  Where it repeats, the
  whole segment is a repeat.
* What is left holds an edge of a repeat, and goes on to the next round with a smaller window.  The
  last window is one byte: a segment is then one position, its rank the passage itself.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved, split_by_id

#: Rows that a task gathers before it passes them on.
_FRAME_ROWS = 20_000
#: Spreads the eight bytes at a position over a hash, to choose anchors by.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def segments(data: bytes, length: int, window: int, first: int = 0, last: int | None = None
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of the ``length``-byte passages of ``data`` that start in ``first`` to ``last``.

    Returns three arrays: each anchor, and the first and last start position it stands for.  The
    anchor of a start is the place of the least hash in the ``window`` bytes from there on, the
    leftmost if several tie; it depends on the passage alone.
    """
    last = len(data) - length if last is None else min(last, len(data) - length)
    n = last - first + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    if window == 1:
        return (np.arange(first, last + 1),) * 3
    grams = np.ndarray((n + window - 1,), "<u8", data, first, (1,))
    keys = np.full(-(-len(grams) // window) * window, np.uint64(2**64 - 1))
    keys[:len(grams)] = (grams * _MIX) & _HIGH | np.arange(len(grams), dtype=np.uint64)
    blocks = keys.reshape(-1, window)
    so_far = np.minimum.accumulate(blocks, 1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchors = (np.minimum(to_come[:n], so_far[window - 1:window - 1 + n]) & ~_HIGH).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors)) + 1
    starts, ends = np.concatenate(([0], new)), np.concatenate((new - 1, [n - 1]))
    return anchors[starts] + first, starts + first, ends + first


def _ranked(docs: DataFrame, length: int, window: int, areas: bool) -> DataFrame:
    """Segments with the hash of the bytes from the anchor on (``head``) and of all bytes (``whole``).

    With ``areas``, ``docs`` holds the start positions to look at as an array of ``first``, ``last``.
    """
    reach = length - window + 1
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for name, text, *asked in batch.itertuples(index=False, name=None):
                data = (text or "").encode("utf-8", "surrogatepass")
                for spot in ([(a["first"], a["last"]) for a in asked[0]] if areas else [(0, None)]):
                    anchors, firsts, lasts = segments(data, length, window, *spot)
                    heads = [digest(data[a:a + reach]) for a in anchors.tolist()]
                    wholes = [digest(data[a:b + length], 1) for a, b in zip(firsts.tolist(), lasts.tolist())]
                    held.append((itertools.repeat(name, len(heads)), firsts, lasts, heads, wholes))
                    size += len(heads)
                if size >= _FRAME_ROWS:
                    yield _frame(held)
                    held, size = [], 0
            if size:
                yield _frame(held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, first int, last int, head bigint, whole bigint")


def _frame(held: list[tuple]) -> pd.DataFrame:
    """One frame of the segments found in several places."""
    names, firsts, lasts, heads, wholes = zip(*held)
    joined = itertools.chain.from_iterable
    return pd.DataFrame({"doc_id": list(joined(names)), "first": np.concatenate(firsts), "last": np.concatenate(lasts),
                         "head": np.fromiter(joined(heads), np.uint64).view(np.int64),
                         "whole": np.fromiter(joined(wholes), np.uint64).view(np.int64)})


def _without(data: bytes, spans: list[tuple[int, int]], min_words: int = 0) -> tuple[bytes, list[dict]]:
    """``data`` without the bytes of ``spans``, and the spans, joined where they touch, that have enough words."""
    kept, joined, at = [], [], 0
    for first, end in sorted(spans):
        if joined and first <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"first": first, "end": end})
    if min_words:
        joined = [span for span in joined if len(data[span["first"]:span["end"]].split()) >= min_words]
    for span in joined:
        kept.append(data[at:span["first"]])
        at = span["end"]
    return b"".join([*kept, data[at:]]), joined


def repeated_segments(docs: DataFrame, length: int, keep_first: bool = False,
                      windows: tuple[int, ...] = (128, 12, 1)) -> DataFrame:
    """Runs ``first`` to ``last`` of start positions whose ``length``-byte passages occur elsewhere too.

    ``docs`` has ``doc_id`` and ``text``.  With ``keep_first``, only positions whose passage also occurs in
    a document with a smaller id, or earlier in the same one.  ``windows`` must end with 1; each is one round.
    """
    repeats, rows = [], docs
    for window in windows:
        ranked = saved(_ranked(rows, length, window, rows is not docs), "ranks")
        # Stored, so that the join below reads both sides from shuffles and Spark can split a hot rank.
        shared = saved(ranked.groupBy("head").count().where("count > 1").select("head"), "shared-ranks")
        left = saved(ranked.join(shared, "head", "left_semi"), "segments")
        wholes = saved(left.groupBy("head", "whole")
                       .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one")),
                       "passages")
        again = wholes.where("copies > 1").select("head", "whole", "one")
        copies = left.join(again, ["head", "whole"])
        if keep_first:
            copies = copies.where(F.struct("doc_id", "first", "last") != F.col("one"))
        repeats.append(copies.select("doc_id", "first", "last"))
        if window == 1:
            break
        # An edge can repeat inside a segment that is itself a repeat: one copy of that goes along.
        edges = wholes.where("copies = 1").select("head").distinct()
        areas = saved(wholes.join(edges, "head", "left_semi").select("one.*")
                      .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("areas")), "areas")
        some, _ = split_by_id(docs, areas, "doc_id")
        rows = some.join(areas, "doc_id").select("doc_id", "text", "areas")
    found = repeats[0]
    for more in repeats[1:]:
        found = found.unionByName(more)
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400, as_text: bool = False, keep_first: bool = False, min_words: int = 0) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; matches never cross documents, may overlap, may lie in one document, and
    are judged on the input.  Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed runs as an
    array of ``first``, ``end``) and ``kept`` (the remaining bytes, as BINARY, since a run may end
    inside a character).  With ``as_text``, ``kept`` is text without characters that lost some of their
    bytes.  Null and empty texts have no bytes.  Ids must be unique and not null, as they say which text a
    run belongs to; other columns are ignored; no rows give no rows.

    With ``keep_first``, the occurrence with the least id and place stays.  Runs of fewer than ``min_words``
    words stay too.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    runs = (repeated_segments(texts, length, keep_first).groupBy("doc_id")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    runs = saved(runs, "repeats")
    some, others = split_by_id(texts, runs, "doc_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["runs"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                runs = () if found is None else found
                rows.append((len(data), *_without(data, [(r["first"], r["last"] + length) for r in runs], min_words)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [r[0] for r in rows],
                                "spans": [r[2] for r in rows],
                                "kept": [r[1].decode("utf-8", "ignore") if as_text else r[1] for r in rows]})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, spans array<struct<first:bigint,end:bigint>>, kept {'string' if as_text else 'binary'}"
    none = F.array().cast("array<struct<first:bigint,end:bigint>>")
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    whole = others.select("doc_id", F.length(data).cast("bigint").alias("n_bytes"), none.alias("spans"),
                          (F.coalesce("text", F.lit("")) if as_text else data).alias("kept"))
    return some.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInPandas(cut, schema).unionByName(whole)
