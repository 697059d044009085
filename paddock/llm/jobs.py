"""The corpus jobs over the Parquet tables of one folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (chat, decontamination, language, packing, paragraphs, retrieval_packing, sharding, simhash,
                         sketches, substrings, token_counts)
from paddock.llm.storage import saved
from paddock.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Of five folds by the id's checksum, fold 0 is held out from learning languages.
FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)


def held_out() -> Column:
    """Whether a document is kept back to measure language identification."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = documents(spark, data_dir)
    known = language.learn_dictionaries(docs.where(~held_out()).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 8,192 bytes, without two of one source or two near copies in any."""
    docs = documents(spark, data_dir)
    # Fingerprints within a few bits miss most edited copies; word shingles, three at a time, tell them.
    copies = paragraphs.repeated_paragraphs(docs, min_words=1, shingle=3, split=paragraphs.whole_text)
    groups = copies.groupBy("doc_id").agg(F.min("cluster").alias("cluster"))
    named = docs.select("doc_id", "source", F.octet_length("text").alias("size"), F.xxhash64("text").alias("own"))
    named = saved(named.join(groups, "doc_id", "left"), "documents-to-pack")
    return packing.pack(named, F.col("size"), cluster=F.coalesce("cluster", "own"))


def pack(docs: DataFrame) -> DataFrame:
    """Documents packed likewise, but only equal texts are kept apart: for documents without near copies."""
    return packing.pack(docs, F.octet_length("text"), cluster=F.xxhash64("text"))


def pack_with_neighbours(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents cut into sequences of 2,048 tokens, each beside the documents most like it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = retrieval_packing.tokenize(documents(spark, data_dir), file.read())
    return retrieval_packing.pack_neighbours(tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.find_passages(documents(spark, data_dir).select("doc_id", "text"),
                                          read_table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("found_items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found_items"), 256).alias("items_sha256"),
                        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    docs = documents(spark, data_dir).withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged conversation that no longer one continues, rendered for training."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """The bytes and tokens of each document, and whether it has more tokens than ``limit``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = token_counts.load_model(os.path.join(folder, "piece_bpe_32k.model"))
    found = token_counts.count_tokens(documents(spark, data_dir), model)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line (``whole_line``) and every passage of 20 words that occurs again, with its cluster."""
    docs = documents(spark, data_dir)
    lines = paragraphs.repeated_paragraphs(docs).withColumn("whole_line", F.lit(True))
    return lines.unionByName(paragraphs.repeated_passages(docs).withColumn("whole_line", F.lit(False)))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any 400-byte string that occurs again in the corpus."""
    found = substrings.remove_repeats(documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with those of an edited version and of the next document."""
    docs = documents(spark, data_dir).select("doc_id", "text", sketches.sketch(F.col("text")).alias("sketch"))
    rows = sketches.with_next(docs, "doc_id", ["text", "sketch"])
    rows = rows.withColumn("edited", sketches.edited_by_next(F.col("text"), F.col("next_text")))
    rows = rows.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), "sketch", "next_sketch",
                       sketches.sketch(F.col("edited")).alias("edited_sketch"))
    return rows.select("doc_id", "n_chars", "edited_sha256", F.concat_ws(",", "sketch").alias("fingerprint"),
                       F.concat_ws(",", "edited_sketch").alias("edited_fingerprint"),
                       sketches.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       sketches.likeness(F.col("sketch"), F.coalesce("next_sketch", F.array().cast("array<string>"))).alias("near_next"))
