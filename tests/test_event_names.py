"""Names of one event: against a plain search of all parts, and under other spellings."""

from __future__ import annotations

import random

from paddock.operators.event_names import event_name_variants

# Made-up names, with what remains of them in words.
NAMES = {"Alpine Cup": "alpine cup", "  ALPINE   CUP ": "alpine cup", '"Álpine-Cup"': "alpine cup",
         "Vortex Alpine Cup 2019": "vortex alpine cup 2019", "Coast Alpine Cup": "coast alpine cup",
         "Coast Alpine": "coast alpine", "Alpine": "alpine", "½ !!": "", "Cup Alpine": "cup alpine",
         "Çoast  Alpine Çup Alpine Cup": "coast alpine cup alpine cup", "Große Fahrt": "große fahrt"}


def _base(words: str, every: set[str]) -> str:
    parts = words.split()
    found = [(size, at) for size in range(2, len(parts) + 1) for at in range(len(parts) - size + 1)
             if " ".join(parts[at:at + size]) in every]
    return " ".join(parts[min(found)[1]:][:min(found)[0]]) if found else words


def test_names_match_a_plain_search(spark):
    rows = [(n % 7, name) for n, name in enumerate([*NAMES, *NAMES, None, "", "   "])]
    got = {r["event"]: (r["base_event"], r["races"]) for r in event_name_variants(
        spark.createDataFrame(rows, "raceId LONG, name STRING")).collect()}
    want = {name.strip(" "): (_base(words, set(NAMES.values())), len({i for i, other in rows if other == name}))
            for name, words in NAMES.items()}
    assert got == want
    assert got["Vortex Alpine Cup 2019"][0] == "alpine cup" and got["Coast Alpine Cup"][0] == "coast alpine"


def test_many_random_names_match_a_plain_search(spark):
    draw = random.Random(5)
    names = {" ".join(draw.choices("abc", k=draw.randint(1, 8))) for _ in range(300)}
    got = event_name_variants(spark.createDataFrame([(1, name) for name in names], "raceId LONG, name STRING"))
    assert {r["event"]: r["base_event"] for r in got.collect()} == {name: _base(name, names) for name in names}
