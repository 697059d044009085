"""Start positions of repeated passages against a plain count of all passages."""

from __future__ import annotations

import random
from collections import Counter

from paddock.llm import substrings


def test_passages_are_found_with_any_first_window(spark):
    rng = random.Random(8)
    shared = "".join(rng.choices("abé ", k=90))
    texts = [None, "", "short", "a" * 130, shared, "x" + shared[:61] + "y", "zz" + shared[20:79], shared[5:] + shared[:66]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 60] for d in data for i in range(len(d) - 59))
    want = {(n, i) for n, d in enumerate(data) for i in range(len(d) - 59) if counts[d[i:i + 60]] > 1}
    for windows in ((17, 1), (1,)):
        rows = substrings.repeated_segments(docs, 60, windows=windows).collect()
        assert {(r["doc_id"], i) for r in rows for i in range(r["first"], r["last"] + 1)} == want
