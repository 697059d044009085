"""Packing by retrieval: every token once, windows full, neighbours together."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import retrieval_packing as packing


def plain_scores(docs, query, rarity, mean):
    return [sum(rarity[t] * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * len(doc) / mean)) for t, c in Counter(doc).items() if t in query)
            for doc in docs]


def test_scores_are_those_of_bm25():
    rng = random.Random(4)
    docs = [[rng.randrange(30) for _ in range(rng.randrange(1, 40))] for _ in range(25)]
    rarity = np.log1p(np.arange(30))
    index = packing.Index([np.array(doc) for doc in docs], rarity.__getitem__, 20)
    for n, doc in enumerate(docs):
        assert np.allclose(index.scores(n), plain_scores(docs, set(doc), rarity, 20))


def test_a_window_holds_the_nearest_documents():
    topic = [np.full(30, n % 4) for n in range(8)]  # made-up documents on four topics, two of each
    sequences = packing.fill_windows(topic, 64, np.ones(4).__getitem__, 30)
    # The pair of the first topic comes first; what is left of the window goes to the next document.
    assert [doc for doc, _, _ in sequences[0]][:2] == [0, 4]
    assert all({0: 4, 1: 5, 2: 6, 3: 7, 4: 0, 5: 1, 6: 2, 7: 3}[pieces[0][0]] == pieces[1][0] for pieces in sequences[:3])


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_every_token_is_packed_once(spark, tokenizer, monkeypatch):
    rng = random.Random(9)
    words = "so we ran <|endoftext|> over Été hills \n 12".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 30, 90]))) for _ in range(80)]
    texts += [None, "", texts[3], texts[3], "run " * 3000]
    rows = [(n if n % 9 else None, text, 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    pieces = packing.pack_neighbours(packing.tokenize(docs, tokenizer), window=128).collect()
    model = Tokenizer.from_str(tokenizer)
    want = Counter((n, *model.encode(text or "", add_special_tokens=False).ids, 1) for n, text, _ in rows)
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = tuple(np.frombuffer(piece["ids"], "<u4").tolist())
        assert len(ids) == piece["length"]
        sequences[piece["sequence_id"]].append((piece["offset"], len(ids)))
        if piece["doc_id"] is not None:
            documents[piece["doc_id"]].append((piece["start"], ids, piece["doc_tokens"]))
    got = Counter()
    for n, parts in documents.items():
        ids = ()
        for start, part, total in sorted(parts):
            assert start == len(ids)
            ids += part
        assert len(ids) == total
        got[(n, *ids)] += 1
    assert got == Counter({key: times for key, times in want.items() if key[0] is not None})
    assert sum(piece["length"] for piece in pieces) == sum((len(key) - 1) * times for key, times in want.items())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128 and math.log2(at).is_integer()


def test_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_neighbours(packing.tokenize(docs, tokenizer)).count() == 0
