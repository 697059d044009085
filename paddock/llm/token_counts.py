"""Token counts of whole texts without tokenising them one by one.

A SentencePiece vocabulary without pieces that run on past a space never merges across one.
So a text's count is the sum over its pre-tokens, a word with the spaces before it, and each
distinct pre-token of the corpus has to be cut into pieces only once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved

_SPACE = "▁"  # how SentencePiece writes a space
_PRE_TOKEN = re.compile(" *[^ ]+| +")
#: Different pre-tokens that a task holds before it passes them on.
_HELD = 400_000


def pre_tokens(text: str | None) -> list[str]:
    """The words of a text, each with the spaces before it, and any spaces at the end."""
    return _PRE_TOKEN.findall(" " + text.replace(_SPACE, " ")) if text else []


def load_model(path: str) -> bytes:
    """A model file that :func:`count_tokens` can use; ``ValueError`` if its pieces cross spaces."""
    with open(path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    inner = re.compile(f"[^{_SPACE}]{_SPACE}|\\n")
    if any(inner.search(piece) for piece in processor.id_to_piece(list(range(processor.get_piece_size())))):
        raise ValueError(f"{path} has pieces that run on past a space or a line end")
    return model


def piece_counts(words: list[str], processor: sentencepiece.SentencePieceProcessor) -> list[int]:
    """The number of pieces of each pre-token, as it stands inside a text."""
    # After a line end, which no piece holds, a pre-token keeps all its spaces.
    alone = len(processor.encode("\n"))
    return [len(ids) - alone for ids in processor.encode(["\n" + word for word in words], num_threads=1)]


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 common: int = 500_000) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    The counts are those of the SentencePiece ``model`` for the whole text, without begin or end
    tokens.  Null texts count as empty; empty texts have no tokens; repeated rows are counted
    each; other columns are ignored; no rows give no rows.

    The ``common`` most frequent pre-tokens, which make up most of any corpus, are looked up in
    a table of at most that many entries that every task gets.  Only the rest are joined to the
    documents' frequencies, so no join key is hot.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text"))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(pre_tokens(text))
                if len(held) >= _HELD:
                    yield pd.DataFrame({"word": list(held), "uses": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"word": list(held), "uses": list(held.values())})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            batch["pieces"] = piece_counts(batch["word"].tolist(), processor)
            yield batch

    counted = saved(texts.select("text").mapInPandas(words, "word string, uses bigint")
                    .groupBy("word").agg(F.sum("uses").alias("uses"))
                    .mapInPandas(pieces, "word string, uses bigint, pieces int"), "pieces")
    frequent = counted.where("uses > 1").orderBy(F.desc("uses"), "word").limit(common).select("word", "pieces")
    known = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*[column.to_pylist() for column in frequent.toArrow().columns])))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = known.value
        for batch in batches:
            sums, rare = [], []
            for text in batch["text"]:
                total, others = 0, []
                for word, times in Counter(pre_tokens(text)).items():
                    size = sizes.get(word)
                    if size is None:
                        others.append({"word": word, "times": times})
                    else:
                        total += size * times
                sums.append(total)
                rare.append(others)
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "known": sums, "rare": rare})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    found = saved(texts.select("row", "doc_id", size, "text").mapInPandas(
        frequencies, f"row bigint, doc_id {kind}, n_bytes bigint, known bigint, "
                     "rare array<struct<word:string,times:int>>"), "frequencies")
    rest = (found.select("row", F.inline("rare")).join(counted.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others")))
    return (found.select("row", "doc_id", "n_bytes", "known").join(rest, "row", "left")
            .select("doc_id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens")))
