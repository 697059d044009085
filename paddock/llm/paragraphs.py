"""Paragraphs that repeat, exactly or nearly, across a corpus.

Paragraphs of any length that have the same words are counted by a hash of them.  For near copies, MinHash signatures of each longer paragraph's word shingles are cut into bands; paragraphs that agree in a
band are candidates, their exact Jaccard similarity decides, and linked paragraphs form clusters.
Of each cluster, one occurrence stays.

Passages that repeat inside different paragraphs, or with their line breaks moved, are found apart from
lines: the words themselves decide where passages start, so equal text is cut in equal places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import saved, saved_meanwhile, split_by_id

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEED = 20
#: An odd number, whose powers tell the places of words in a run.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Paragraphs of a bucket that are compared at once, and shingles counted at once.
_BLOCK = 1000
_COLUMNS = 4096
#: Products of shingles and factors that are held at once.
_PRODUCTS = 1 << 16


def shingle_hashes(words: list[bytes], shingle: int) -> list[int]:
    """A 64-bit hash of every run of ``shingle`` words; of all words if there are fewer."""
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate(([0], ends + 1))[:len(last)]
    digest = xxhash.xxh3_64_intdigest
    return [digest(text[a:b]) for a, b in zip(first.tolist(), last.tolist())]


def split_paragraphs(text: str | None, min_words: int = 1) -> list[tuple[int, int, int, list[bytes]]]:
    """Number, first character, end and lower-cased words of the paragraphs of at least ``min_words``."""
    found, at = [], 0
    for n, part in enumerate((text or "").split("\n")):
        words = part.encode("utf-8", "surrogatepass").translate(_LOWER).split()
        if len(words) >= max(1, min_words):
            found.append((n, at, at + len(part), words))
        at += len(part) + 1
    return found


def whole_text(text: str | None, min_words: int = 1) -> list[tuple[int, int, int, list[bytes]]]:
    """The text as one paragraph, in the form of :func:`split_paragraphs`."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    return [(0, 0, len(text), words)] if len(words) >= max(1, min_words) else []


def _hash_runs(words: list[bytes]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from each start to each end; equal runs have equal hashes anywhere."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    powers, inverse = (np.cumprod(np.full(len(words) + 1, x, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(each * powers[:-1])))
    return lambda first, end: (sums[end] - sums[first]) * inverse[first]


def _anchors(run: Callable, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``length`` of ``count`` words, where its anchor starts and the anchor's hash.

    The anchor is the run's half with the least hash, so equal runs have equal anchors in equal places.
    """
    starts = np.arange(count - length // 2 + 1)
    keys = run(starts, starts + length // 2)
    least = np.lib.stride_tricks.sliding_window_view(keys, length - length // 2 + 1).argmin(1)
    at = least + np.arange(len(least))
    return at, keys[at]


def _located(text: str, data: bytes, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Line, first character and end of the runs from word ``first`` to before word ``end``."""
    units = np.frombuffer(data, np.uint8)
    filled = np.concatenate(([False], ~((units == 32) | ((units >= 9) & (units <= 13))), [False]))
    borders = np.flatnonzero(filled[1:] != filled[:-1])
    first, end = borders[::2][first], borders[1::2][end - 1]
    lines = np.searchsorted(np.flatnonzero(units == 10), first)
    if len(data) > len(text):
        characters = np.concatenate(([0], np.cumsum((units & 0xC0) != 0x80)))
        first, end = characters[first], characters[end]
    return lines, first, end


def anchored_passages(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """Line, first character, end and hash of what surrounds each anchor of a text, and the anchor's hash.

    What surrounds an anchor is every run of ``length`` words that holds it, as one passage.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.translate(_LOWER).split()
    if len(words) < length:
        return (np.empty(0, np.int64),) * 5
    run = _hash_runs(words)
    at = np.unique(_anchors(run, len(words), length)[0])
    first, end = np.maximum(at - (length - length // 2), 0), np.minimum(at + length, len(words))
    around = run(first, end)
    # Equal passages that overlap get different hashes, so that their runs are looked at one by one.
    order = np.argsort(around, kind="stable")
    again = (around[order[1:]] == around[order[:-1]]) & (first[order[1:]] < end[order[:-1]])
    around[order[1:][again]] += np.uint64(1)
    keys = run(at, at + length // 2)
    return *_located(text, data, first, end), around.view(np.int64), keys.view(np.int64)


def passages(text: str, length: int, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Line, first character, end and hash of every run of ``length`` words whose anchor is among ``anchors``.

    Of equal runs that overlap, only the first is taken.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.translate(_LOWER).split()
    if len(words) < length:
        return (np.empty(0, np.int64),) * 4
    run = _hash_runs(words)
    starts = np.flatnonzero(np.isin(_anchors(run, len(words), length)[1].view(np.int64), anchors))
    keys = run(starts, starts + length).view(np.int64)
    if len(np.unique(keys)) < len(keys):
        free, taken = {}, []
        for k, (start, key) in enumerate(zip(starts.tolist(), keys.tolist())):
            if start >= free.get(key, 0):
                free[key] = start + length
                taken.append(k)
        starts, keys = starts[taken], keys[taken]
    return *_located(text, data, starts, starts + length), keys


def band_hashes(shingles: list[list[int]], bands: int, rows: int) -> np.ndarray:
    """The MinHash bands of each list of shingle hashes: one row for each list."""
    factors = np.random.default_rng(_SEED).integers(0, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    every = np.concatenate([np.array(x, np.uint64) for x in shingles])
    least = np.empty((bands * rows, len(shingles)), np.uint64)
    # Several factors at once for short texts, whose time goes into the calls; few numbers at once for long ones.
    step = max(1, _PRODUCTS // len(every))
    for k in range(0, len(factors), step):
        # The high half of a product depends on all lower bits; two rounds mix all of them.
        mixed = every * factors[k:k + step]
        mixed ^= mixed >> np.uint64(32)
        mixed *= factors[k:k + step]
        least[k:k + step] = np.minimum.reduceat(mixed, starts, axis=1)
    # Each band is one number: its rows and its own place, mixed.
    joined = np.zeros((bands, len(shingles)), np.uint64)
    for row in range(rows):
        joined = (joined ^ least.reshape(bands, rows, -1)[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return (joined + np.arange(bands, dtype=np.uint64)[:, None] * np.uint64(0xC2B2AE3D27D4EB4F)).T


def linked_sets(sets: list[np.ndarray], least_similarity: float) -> np.ndarray:
    """For each set, the first one it can reach over steps of at least this Jaccard similarity."""
    sizes = np.array([len(x) for x in sets])
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, common = np.repeat(np.arange(len(sets)), sizes), uses[place] > 1
    rows, (names, columns) = rows[common], np.unique(place[common], return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(names), _COLUMNS):
        part = (columns >= start) & (columns < start + _COLUMNS)
        holds = np.zeros((len(sets), min(_COLUMNS, len(names) - start)), np.float32)
        holds[rows[part], columns[part] - start] = 1
        shared += holds @ holds.T
    near = shared >= least_similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(near, first, len(sets)).min(1)
        if (lower == first).all():
            return first
        first = lower


def similar_links(members: DataFrame, sets: DataFrame, least_similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the paragraphs of each ``bucket`` as their similarities do.

    ``members`` has the ``key`` of every paragraph of a bucket, ``sets`` its ``shingles``.  A bucket is
    compared in blocks of about ``_BLOCK`` members, each pair of blocks by itself, so that no task
    holds a large bucket.  Of buckets with the same members, as close copies have in most bands, one is
    compared.  Of the similar pairs only as many come out as connect them.
    """
    content = {"n": F.count("*"), "least": F.min("key"), "most": F.max("key"), "mix": F.bit_xor(F.xxhash64("key"))}
    blocks = (members.groupBy("bucket").agg(*[value.alias(name) for name, value in content.items()])
              .groupBy(*content).agg(F.min("bucket").alias("bucket"))
              .select("bucket", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = saved(members.select("bucket", "key").join(blocks, "bucket")
                  .withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("key", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part")),
                  "paragraph-blocks")
    tasks = max(1, dealt.count() // (4 * _BLOCK))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for rows in group.groupby("part").indices.values():
            keys = group["key"].to_numpy()[rows]
            first = linked_sets([np.asarray(x) for x in group["shingles"].to_numpy()[rows]], least_similarity)
            found.append((keys[first], keys))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})[a != b]

    return (dealt.join(sets, "key").withColumn("task", F.pmod("part", F.lit(tasks)))
            .groupBy("task").applyInPandas(run, "a bigint, b bigint"))


def _clustered(parts: DataFrame, names: DataFrame) -> DataFrame:
    """The parts whose ``key`` has a ``cluster`` in ``names``, all but each cluster's first to be removed."""
    # Both sides of each join are stored, so that Spark can split a very common key.
    again = saved(parts.join(names, "key").select("doc_id", "paragraph", "first", "end", "cluster"), "repeated-parts")
    place = F.struct("doc_id", "first")
    kept = saved(again.groupBy("cluster").agg(F.min(place).alias("kept")), "kept-parts")
    return (again.join(kept, "cluster")
            .select("doc_id", "paragraph", "first", "end", "cluster", (place != F.col("kept")).alias("removed")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Passages of at least ``length`` words that occur again, inside lines or across their ends.

    Case and white space don't matter.  Every run of ``length`` words that occurs again lies in one of the
    passages, which may overlap, and shares that passage's cluster with all its other occurrences.  Where a text
    repeats itself without a break, only the first of equal runs that overlap counts.

    Every run has an anchor, half as long, that its words decide.  Where all occurrences of an anchor have the
    same surroundings, these are one passage.  Only around the other repeated anchors is every run compared.

    Returns the columns of :func:`repeated_paragraphs`; ``paragraph`` is the line in which a passage starts.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    columns = ["paragraph", "first", "end", "key", "anchor"]

    def rows(batch: pd.DataFrame, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        names = batch["doc_id"].repeat([len(x[0]) for x in found]).reset_index(drop=True)
        return pd.DataFrame({"doc_id": names, **dict(zip(columns, map(np.concatenate, zip(*found))))})

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield rows(batch, [anchored_passages(text, length) for text in batch["text"]])

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield rows(batch, [passages(text, length, anchors) for text, anchors in zip(batch["text"], batch["anchors"])])

    schema = f"doc_id {kind}, paragraph int, first int, end int, key bigint"
    # Most anchors occur once, so the table of all is by far the largest.
    with saved_meanwhile(texts.mapInPandas(anchored, f"{schema}, anchor bigint"), "anchored-passages") as every:
        again = saved(every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most"))
                      .where("n > 1").select("anchor", F.expr("least = most").alias("alike")), "repeated-anchors")
        every = saved(every.join(again, "anchor"), "repeated-passages")
    mixed = saved(every.where("not alike").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
                  .withColumnRenamed("doc_id", "id"), "mixed-anchors")
    some, _ = split_by_id(texts.withColumnRenamed("doc_id", "id"), mixed, "id")
    runs = (some.withColumnRenamed("id", "doc_id").join(mixed, F.col("doc_id").eqNullSafe(F.col("id")))
            .where("text is not null").select("doc_id", "text", "anchors").mapInPandas(single, schema))
    # Only the runs are stored here: the passages are already.
    parts = every.where("alike").drop("anchor", "alike").unionByName(saved(runs, "passages"))
    names = saved(parts.groupBy("key").count().where("count > 1").select("key", F.col("key").alias("cluster")),
                  "repeated-keys")
    return _clustered(parts, names)


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20,
                        shingle: int = 5, least_similarity: float = 0.8, bands: int = 10, rows: int = 4,
                        split: Callable[..., list] = split_paragraphs) -> DataFrame:
    """One row for every paragraph that occurs again, word for word or nearly.

    Paragraphs are lines with any word; case and white space don't matter.  Two of at least
    ``min_words`` words are also near copies if their sets of word shingles have a Jaccard similarity of
    ``least_similarity``; shorter ones repeat only word for word.  With 10 bands of 4 rows, a pair at
    0.8 becomes a candidate with 99.5 % probability, closer ones more.  With ``split=whole_text``, whole
    texts are compared instead of lines.

    Returns ``doc_id``, ``paragraph`` (its line, from 0), ``first`` and ``end`` (characters), ``cluster``
    and ``removed``: false for the cluster's first occurrence by ``doc_id`` and line, true for the
    others.  Null and empty texts have no paragraphs; repeated rows repeat each other; other columns
    are ignored; no rows give no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, text in zip(batch["doc_id"], batch["text"]):
                parts = split(text)
                long = [shingle_hashes(p[3], shingle) for p in parts if len(p[3]) >= min_words]
                hashes = iter(band_hashes(long, bands, rows).view("i8") if long else ())
                found += [(name, *p[:3], xxhash.xxh3_64_intdigest(b" ".join(p[3])),
                           next(hashes) if len(p[3]) >= min_words else None) for p in parts]
            if found:
                table = pd.DataFrame(found, columns=["doc_id", "paragraph", "first", "end", "key", "bands"])
                table["key"] = table["key"].to_numpy("u8").view("i8")
                yield table

    paragraphs = saved(texts.mapInPandas(
        places, f"doc_id {kind}, paragraph int, first int, end int, key bigint, bands array<bigint>"), "paragraphs")
    banded = paragraphs.select("key", F.explode("bands").alias("bucket"))
    # Stored, so that the join below reads both sides from shuffles and Spark can split a hot band.
    shared = saved(banded.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                   .where("least < most").select("bucket"), "shared-bands")
    members = saved(banded.join(shared, "bucket").distinct(), "bands")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {}
            for text, keys in zip(batch["text"], batch["keys"]):
                wanted = set(keys)
                for *_, words in split(text, min_words):
                    key = xxhash.xxh3_64_intdigest(b" ".join(words))
                    key -= (key >> 63) << 64
                    if key in wanted and key not in found:
                        found[key] = np.unique(np.array(shingle_hashes(words, shingle), "u8").view("i8"))
            yield pd.DataFrame({"key": list(found), "shingles": list(found.values())})

    # One document for each candidate paragraph is read again for its shingles.
    counts = saved(paragraphs.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")),
                   "paragraph-counts")
    wanted = saved(counts.join(members.select("key").distinct(), "key", "left_semi")
                   .groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "candidates")
    some, _ = split_by_id(texts, wanted, "doc_id")
    sets = saved(some.join(wanted, "doc_id").select("text", "keys")
                 .mapInPandas(shingles, "key bigint, shingles array<bigint>").dropDuplicates(["key"]), "shingles")
    clusters = connected_components(similar_links(members, sets, least_similarity))

    names = saved(counts.join(clusters.withColumnRenamed("node", "key"), "key", "left")
                  .where("copies > 1 or component is not null")
                  .select("key", F.coalesce("component", "key").alias("cluster")), "repeated-keys")
    return _clustered(paragraphs, names)
