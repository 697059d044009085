"""Packing documents into training sequences together with the documents most like them.

Each window starts with one document and is filled with its nearest neighbours by BM25, so that a model sees
related texts in one context.  The inverted index is cut into shards that are searched on their own; a
lexical key brings similar documents into the same shard.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved

#: Tokens that an index shard holds at least before it is packed; one more document can follow.
SHARD_TOKENS = 1_000_000
K1, B = 1.2, 0.75


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its whole text's token ids and ``end_id``, 32-bit little-endian.

    ``tokenizer`` is the JSON text of a tokenizer.  Null texts count as empty and have ``end_id`` alone.  ``near``
    is a hash that two documents share the more often, the more different tokens they have in common.
    """
    from tokenizers import Tokenizer

    kind = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.iloc[first:first + 64]
                found = model.encode_batch_fast([text or "" for text in part["text"]], add_special_tokens=False)
                ids = [np.array([*one.ids, end_id], "<u4") for one in found]
                yield pd.DataFrame({"doc_id": part["doc_id"], "near": [_least_hash(one) for one in ids],
                                    "ids": [one.tobytes() for one in ids]})

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(encoded, f"doc_id {kind}, near bigint, ids binary"))


def _least_hash(ids: np.ndarray) -> int:
    # The end token stands in every document, so it tells nothing.
    return int((ids[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).min(initial=1 << 44))


class Index:
    """A BM25 index of a shard's documents, given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray], rarity: Callable[[np.ndarray], np.ndarray], mean_length: float):
        self.terms = [np.unique(ids, return_counts=True) for ids in docs]
        lengths = np.array([len(ids) for ids in docs], float)
        doc = np.repeat(np.arange(len(docs)), [len(terms) for terms, _ in self.terms])
        term = np.concatenate([terms for terms, _ in self.terms])
        times = np.concatenate([counts for _, counts in self.terms]).astype(float)
        weight = rarity(term) * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / mean_length))
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.vocabulary, self.first = np.unique(term[order], return_index=True)
        self.size = np.diff(np.append(self.first, len(term)))

    def scores(self, doc: int) -> np.ndarray:
        """How well each document of the shard answers the tokens of document ``doc``."""
        lists = np.searchsorted(self.vocabulary, self.terms[doc][0])
        sizes = self.size[lists]
        postings = np.repeat(self.first[lists] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        return np.bincount(self.doc[postings], self.weight[postings], minlength=len(self.terms))


def fill_windows(docs: list[np.ndarray], window: int, rarity: Callable, mean_length: float) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold every token of ``docs`` once.

    A document longer than ``window`` fills sequences of its own first.  Then each unused document in turn, the
    longest first, is followed by its unused neighbours, nearest first; the last of them is cut where the window
    ends, and its rest stays unused.  What can't fill a last window goes into sequences as long as powers of two.
    """
    sequences, start = [], np.zeros(len(docs), int)
    left = np.array([len(ids) for ids in docs])
    for doc in np.flatnonzero(left >= window):
        whole = left[doc] // window * window
        sequences += [[(int(doc), at, window)] for at in range(0, whole, window)]
        start[doc], left[doc] = whole, left[doc] - whole
    rest = [ids[at:] for ids, at in zip(docs, start)]
    index = Index(rest, rarity, mean_length)
    unused = int(left.sum())
    for seed in np.argsort(-left, kind="stable"):
        while left[seed] and unused >= window:
            room, pieces = window, []
            scores = index.scores(seed)
            scores[seed] = np.inf
            free = np.flatnonzero(left)
            for doc in free[np.argsort(-scores[free], kind="stable")]:
                length = int(min(left[doc], room))
                pieces.append((int(doc), int(start[doc]), length))
                start[doc], left[doc], room = start[doc] + length, left[doc] - length, room - length
                if not room:
                    break
            unused -= window
            sequences.append(pieces)
    room = 0
    for doc in np.flatnonzero(left):
        while left[doc]:
            if not room:
                room = 1 << (unused.bit_length() - 1)
                sequences.append([])
            length = int(min(left[doc], room))
            sequences[-1].append((int(doc), int(start[doc]), length))
            start[doc], left[doc], room, unused = start[doc] + length, left[doc] - length, room - length, unused - length
    return sequences


def pack_neighbours(tokens: DataFrame, window: int = 2048) -> DataFrame:
    """All documents of :func:`tokenize` in sequences of ``window`` tokens, each beside those most like it.

    Returns the pieces: ``doc_id``, ``start`` and ``length`` in its document, ``ids`` (the piece's tokens),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  ``window`` must be a power of two.  Every row is packed,
    repeated ones and those without ``doc_id`` too; no rows give no pieces.  How rare a token is counts over all
    documents.  Per shard, fewer than ``window`` tokens end up in shorter sequences, each as long as a power of two.
    """
    if window & (window - 1):
        raise ValueError(f"a window of {window} tokens is not a power of two")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    tokens = saved(tokens, "document-tokens")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(0, int)
        for batch in batches:
            for ids in batch["ids"]:
                terms = np.unique(np.frombuffer(ids, "<u4"))
                if len(terms) and terms[-1] >= len(found):
                    found = np.append(found, np.zeros(terms[-1] + 1 - len(found), int))
                found[terms] += 1
        used = np.flatnonzero(found)
        yield pd.DataFrame({"term": used, "docs": found[used]})

    # One number per token of the vocabulary, whatever the number of documents.
    counted = tokens.select("ids").mapInPandas(terms, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    counted = counted.toPandas()
    total, length = tokens.agg(F.count("*"), F.avg(F.octet_length("ids") / 4)).first()
    rarities = np.zeros(int(counted["term"].max() if len(counted) else 0) + 1)
    rarities[counted["term"]] = np.log1p((total - counted["docs"] + 0.5) / (counted["docs"] + 0.5))
    rarities = tokens.sparkSession.sparkContext.broadcast(rarities)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        for doc_ids, docs in _shards(batches):
            rows = []
            for pieces in fill_windows(docs, window, rarities.value.__getitem__, length):
                offset = 0
                for doc, start, size in pieces:
                    rows.append((doc_ids[doc], start, size, docs[doc][start:start + size].tobytes(), len(docs[doc]), sequence, offset))
                    offset += size
                sequence += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokens.repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id").select("doc_id", "ids")
            .mapInPandas(packed, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint"))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, docs, held = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].astype(object), batch["ids"]):
            doc_ids.append(None if pd.isna(doc_id) else doc_id)
            docs.append(np.frombuffer(ids, "<u4"))
            held += len(docs[-1])
            if held >= SHARD_TOKENS:
                yield doc_ids, docs
                doc_ids, docs, held = [], [], 0
    if docs:
        yield doc_ids, docs
