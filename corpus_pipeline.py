"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the documents that the one before it kept and returns those it keeps, so that
stages can be run, checked and repeated one at a time.

Ids should be unique: of rows that share one, near-duplicate removal keeps a single row.  Rows without an
id can't be compared with others; they stay until the last stage and are only judged by themselves.  No
stage fails on an empty table; it returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, jobs, language, simhash, substrings
from paddock.llm.storage import saved, split_by_id
from paddock.sources.tables import read_table


#: Repeated passages count from this many words on, and from the bytes that so many words take at least.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 200
#: Benchmark passages of more words are cut from documents that stay: all but short items that any text may hold.
SHORT_ITEM_WORDS = 12


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, with languages learned from the labels."""
    known = language.learn_dictionaries(docs)
    return language.identify_language(docs, known).where(~F.col("lang_rejected")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies."""
    groups = simhash.near_duplicates(docs)
    leave = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(leave, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    some, others = split_by_id(kept, repeated, "doc_id")
    return some.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(others).unionByName(some.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that came before in the corpus; documents without any other text go.

    The occurrence in the document with the least id stays, so no passage is lost.
    """
    found = substrings.remove_repeats(docs.where("doc_id is not null"), length=PASSAGE_BYTES, as_text=True,
                                      keep_first=True, min_words=PASSAGE_WORDS)
    texts = found.select("doc_id", (F.size("spans") > 0).alias("_cut"), F.col("kept").alias("text"))
    kept = docs.drop("text").join(texts, "doc_id").withColumn("n_chars", F.char_length("text").cast("bigint"))
    kept = kept.where(~F.col("_cut") | F.col("text").rlike(r"\S")).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages from the others."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    kept = decontamination.remove_passages(found, max_words=SHORT_ITEM_WORDS)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
