"""Language identification by compression.

A text compresses best next to text of its own language.  Each language gets a raw-content
zstandard dictionary of sample text; a document goes to the language whose dictionary makes it
smallest, and is rejected where the runner-up comes too close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
#: Texts are compressed in blocks, so that a long text can't learn its own language and so
#: level out what the dictionaries give.
BLOCK_BYTES = 1 << 14
#: Lazy matching from four bytes on finds the shared word parts; the tables are small, since
#: zstandard copies them for every block.
_SETTINGS = {"strategy": zstandard.STRATEGY_LAZY, "min_match": 4, "window_log": 17, "chain_log": 15,
             "hash_log": 15, "search_log": 3, "write_content_size": False, "write_dict_id": False}


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       rows_per_language: int = 150, excerpt_chars: int = 400,
                       seed: int = 7) -> dict[str, bytes]:
    """Sample text of every language in ``labelled``, for :func:`identify_language`.

    About ``rows_per_language`` random rows of each language give one excerpt of at most
    ``excerpt_chars`` characters each, taken at a random place; that bounds what reaches the
    driver.  Rows without text or language are ignored.  The languages with most rows come first.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text is not null and lang is not null"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, rows_per_language / n) for lang, n in counts.items()}
    if not shares:
        return {}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
    sample = (rows.sampleBy("lang", shares, seed)
              .select("lang", F.substring("text", (place + 1).cast("int"), F.lit(excerpt_chars))
                      .alias("excerpt")))
    found: dict[str, list[str]] = {lang: [] for lang in shares}
    for row in sample.collect():
        found[row["lang"]].append(row["excerpt"])
    common_first = sorted(found, key=lambda lang: (-counts[lang], lang))
    return {lang: plain_words("\n".join(sorted(found[lang]))) for lang in common_first if found[lang]}


def plain_words(text: str) -> bytes:
    """The different words of a text, lower-cased, in order of first use.

    Capitals, marks and repeated words say nothing about the language, but would take up
    most of the compressed size of a headline, a table or a repeated line.
    """
    return " ".join(dict.fromkeys(_WORD.findall(text.lower()))).encode("utf-8", "surrogatepass")


class LanguageModel:
    """One compressor for each language; made once in each Python worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self.compressors = []
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        for sample in dictionaries.values():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=content))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller, as a share, its dictionary makes the text than the next.

        A tie goes to the language that comes first in the dictionaries.
        """
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = plain_words(text)
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        rest = min((s for k, s in enumerate(sizes) if k != best), default=2 * sizes[best])
        return self.languages[best], (rest - sizes[best]) / rest


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                      min_margin: float = 0.01) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected``.

    ``score`` is the margin between the two best languages as a share of the second's size.
    ``lang_rejected`` is true where it is under ``min_margin``, and for texts that are null or
    hold no letter, which get the language ``und``.  Only the text decides.  Columns of
    ``docs`` with one of the three names are replaced.  No rows give no rows.
    """
    made = "lang_pred string, score double, lang_rejected boolean"

    @F.pandas_udf(made)
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(dictionaries)
        for texts in batches:
            found = [model.predict(t) for t in texts]
            yield pd.DataFrame({"lang_pred": [lang for lang, _ in found], "score": [score for _, score in found],
                                "lang_rejected": [lang == UNKNOWN or score < min_margin for lang, score in found]})

    # Only texts go to Python and only the three values come back.
    return docs.drop("lang_pred", "score", "lang_rejected").select("*", F.inline(F.array(languages(text_col))))
