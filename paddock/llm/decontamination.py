"""Benchmark passages in training text, found with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  A document's words stream
through it once; after each word it knows the longest run of benchmark words that ends there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved

#: ASCII other than letters and digits separates words; everything beyond ASCII is part of one.
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(b"[^ ]+")
_NEVER = 1 << 60


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


class PassageFinder:
    """Suffix automaton over benchmark items that reports the windows in a word sequence.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = 13):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.full: dict[int, set] = {}
        whole: dict[int, dict[int, set]] = {}
        for item, words in texts:
            state, size = 0, min(window, len(words))
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= size:
                    at = self._shortened(state, size)
                    kind = self.full.setdefault(at, set()) if size == window else \
                        whole.setdefault(at, {}).setdefault(size, set())
                    kind.add(item)
        #: Shorter items that end where a state's runs end, and the least length of any window there.
        self.short: list[list[tuple[int, set]]] = [[] for _ in self.next]
        self.least = [_NEVER] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.short[state] = self.short[up] + sorted(whole[state].items()) if state in whole else self.short[up]
            self.least[state] = min([window if self.length[state] >= window else _NEVER,
                                     *(size for size, _ in self.short[state])])

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the runs that end with ``word`` after those of ``last``."""
        if word in self.next[last]:
            to = self.next[last][word]
            return to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            to = self.next[last][word]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        return new

    def _split(self, last: int, word: bytes, to: int) -> int:
        """Give the runs of ``to`` that are no longer than those of ``last`` and ``word`` a state of their own."""
        new = self._state(dict(self.next[to]), self.length[last] + 1, self.link[to])
        self.link[to] = new
        while last >= 0 and self.next[last].get(word) == to:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans ``[first, end)`` of the words inside windows, joined where they touch, and the items."""
        following, link, length, least = self.next, self.link, self.length, self.least
        state = run = 0
        spans: list[list[int]] = []
        items: set = set()
        for n, word in enumerate(words, 1):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state = to
            run += 1
            if run < least[state]:
                continue
            sizes = [size for size, found in self.short[state] if size <= run and not items.update(found)]
            if run >= self.window:
                items |= self.full.get(self._shortened(state, self.window), set())
                sizes.append(self.window)
            if not sizes:
                continue
            first = n - max(sizes)
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append([first, n])
        return spans, items


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  block_items: int = 20_000) -> DataFrame:
    """All columns of ``docs`` with the benchmark passages found in each text.

    Adds ``n_words``; ``passages``, the spans of words inside an occurring window as an array of
    ``first`` and ``end``, with the characters ``from`` and ``to``; and ``found_items``, the ids of the items with occurring windows as
    sorted text.  Columns of ``docs`` with these names are replaced.  Null and empty texts have
    no words and no passages; items without words or id are ignored; repeated items count once.

    The items are the query set: they go to the tasks in blocks of ``block_items``, so that
    one automaton at a time is in memory, and the documents are never shuffled.
    """
    made = ("n_words bigint, passages array<struct<first:bigint,end:bigint,from:bigint,to:bigint>>, "
            "found_items array<string>")
    names = ["n_words", "passages", "found_items"]
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"),
                              F.col(item_text_col).alias("text"))
             .where("item is not null and text is not null").distinct())
    blocks = max(1, -(-items.count() // block_items))
    found = docs.drop(*names)
    before = [F.lit(None).cast("array<struct<first:bigint,end:bigint>>"), F.lit(None).cast("array<string>")]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])

        # Only texts and earlier findings go to Python, and only findings come back.
        seen = _finder(sent, window, made)(text_col, *before)
        found = found.select(*[c for c in found.columns if c not in names], F.inline(F.array(seen)))
        before = ["passages", "found_items"]
        if block + 1 < blocks:
            found = saved(found, "passages")
    return found


def _finder(sent: Broadcast, window: int, made: str) -> Callable[..., Column]:
    """A function of a text and what earlier blocks of items gave, for one block of items."""

    @F.pandas_udf(made)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(sent.value, window)
        for batch in batches:
            rows = [_merged(finder, *row) for row in zip(*batch)]
            yield pd.DataFrame(rows, columns=["n_words", "passages", "found_items"])

    return search


def _merged(finder: PassageFinder, text: str | None, before, items_before) -> tuple[int, list[dict], list[str]]:
    """What ``finder`` sees in a text, joined with what earlier blocks of items gave."""
    words = words_of(text)
    spans, items = finder.find(words)
    if before is not None and len(before):
        every, spans = sorted([[s["first"], s["end"]] for s in before] + spans), []
        for first, end in every:
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(end, spans[-1][1])
            else:
                spans.append([first, end])
    items |= set(() if items_before is None else items_before)
    return len(words), characters(text, spans), sorted(items)


def characters(text: str | None, spans: list[list[int]]) -> list[dict]:
    """Spans of words with the characters ``[from, to)`` of the text that they take up."""
    if not spans:
        return []
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data.translate(_SPACED))]
    found, chars, at = [], 0, 0
    for first, end in spans:
        row = {"first": first, "end": end}
        for name, place in (("from", places[first][0]), ("to", places[end - 1][1])):
            chars, at = chars + len(data[at:place].decode("utf-8", "surrogatepass")), place
            row[name] = chars
        found.append(row)
    return found


def hit_words() -> F.Column:
    """Number of words inside the found ``passages``."""
    return F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def remove_passages(found: DataFrame, text_col: str = "text", max_share: float = 0.05,
                    max_words: int = 50) -> DataFrame:
    """Apply the limits to the result of :func:`find_passages`; its added columns go.

    A document with at least ``max_share`` of its words in benchmark passages is dropped.  From
    the others, passages of more than ``max_words`` words are cut out; shorter ones stay.
    """
    columns = [c for c in found.columns if c not in ("n_words", "passages", "found_items")]
    kept = found.where((F.size("passages") == 0) | (hit_words() < max_share * F.col("n_words")))
    long = F.filter("passages", lambda s: s["end"] - s["first"] > max_words)

    def without(text: Column, span: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), span["from"].cast("int")),
                        F.substring(text, (span["to"] + 1).cast("int"), F.char_length(text)))

    # From the last passage to the first, so that the places of those to come stay right.
    return kept.withColumn(text_col, F.aggregate(F.reverse(long), F.col(text_col), without)).select(columns)
