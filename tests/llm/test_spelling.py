"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from paddock.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio=10):
    forms, near_counts = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        near_counts[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near_counts[word], counts.get(forms[word])))
    return rows


def found(spark, counts):
    return {tuple(r) for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}


def test_variants_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    counts = {}
    for base in ("aabbaab", "aaaaaaa", "étéétéé", "ÀbÀbÀbÀ", "letters"):
        for _ in range(60):  # made-up words, up to three edits from a base
            word = base
            for _ in range(rng.randrange(4)):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", "a", "b", "é", word[i] * 2]) + word[i + rng.randrange(2):]
            if word:
                counts[word] = rng.choice([2, 3, 20, 30, 400, 400, 5000, 60_000])
    assert found(spark, counts) == plain_variants(counts)


def test_a_chain_of_forms_ends_at_its_root(spark):
    word, counts = "abcdefgh", {}
    for step in range(12):  # made-up words, each a letter longer and ten times as frequent
        counts[word + "xyzuvwrstqpo"[:step]] = 2 * 10 ** step
    rows = found(spark, counts)
    assert rows == plain_variants(counts) and {r[2] for r in rows} == {"abcdefghxyzuvwrstqp"}


def test_words_of_odd_texts(spark):
    texts = ["Letters LETTERS lettersÉtÉ x", None, "", "123 ×÷×÷×÷× ÜnbekanntĀletters", "letters " * 5000]
    docs = spark.createDataFrame([(n, text, "w", 4) for n, text in enumerate(texts)] * 2, "doc_id bigint, text string, word string, n int")
    want = Counter()
    for text in texts * 2:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        want.update(word for word in ("".join(c.lower() if c.isascii() else c for c in run) for run in runs) if len(word) >= 7)
    got = spelling.count_words(spelling.words_of(docs))
    assert {r["word"]: r["n"] for r in got.collect()} == {word: n for word, n in want.items() if n > 1}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
