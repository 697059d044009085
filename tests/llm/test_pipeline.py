"""The stages of the corpus pipeline, each on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in rows], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(8)
    items = [("q1", words(rng, 20)), ("q2", "so it is"), (None, "x")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, items


def test_near_copies_and_repeated_ids_leave_one_row(spark, scratch):
    rng = random.Random(1)
    a, b = words(rng, 80), words(rng, 80)
    docs = table(spark, [(1, a), (2, a), (3, b), (3, b), (None, words(rng, 9)), (None, None), (5, None)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 1, 3, 5]


def test_a_repeated_passage_stays_once(spark, scratch):
    rng = random.Random(2)
    shared, own = words(rng, 55), words(rng, 30)
    docs = table(spark, [(4, f"{own} {shared}"), (2, shared), (7, shared), (None, shared), (8, None), (9, "")])
    kept = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert set(kept) == {2, 4, None, 8, 9}
    assert kept[2]["text"] == kept[None]["text"] == shared
    assert kept[4]["text"].strip() == own and kept[4]["n_chars"] == len(kept[4]["text"])


def test_benchmark_items_go(spark, folder):
    scratch, items = folder
    rng = random.Random(3)
    long = words(rng, 900)
    docs = table(spark, [(1, f"{long} {items[0][1]} {long}"), (2, f"x {items[0][1]}"), (3, f"so it is {long}"), (None, None)])
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_benchmark_passages(spark, docs, scratch).collect()}
    assert set(kept) == {1, 3, None}
    assert items[0][1] not in kept[1] and kept[1].split() == [*long.split(), *long.split()] and kept[3].startswith("so it is")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_on_an_empty_table(spark, folder, name, stage):
    assert stage(spark, table(spark, []), folder[0]).count() == 0
