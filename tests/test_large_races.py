"""Steps that must not hold more in one task as tables, or single races, grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators import championship, pace, report
from paddock.plans import jobs
from paddock.sources import tables

RACES = "raceId bigint, year bigint, round bigint, name string, date date, time string"
RESULTS = "resultId bigint, raceId bigint, driverId bigint, position double, fastestLapTime bigint"


@pytest.fixture()
def clean(spark):
    return spark.createDataFrame([], RACES), spark.createDataFrame([], RESULTS)


def entries(spark):
    return spark.createDataFrame([], "entry_id bigint, raceId string, driverId string, constructorId string, points string")


def test_results_of_a_race_are_joined_without_sorting(clean, capsys):
    report.join_full_outer(*clean).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_tasks_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(tables, "_TASK_ROWS", 10)
    rows = spark.range(995).withColumn("half", F.col("id") % 2)
    found = tables.dealt(rows, rows, "id", "half")
    assert found.rdd.getNumPartitions() == 100 and found.count() == 995


def test_laps_meet_the_best_of_their_race_without_sorting(spark, clean, capsys):
    pace.lap_gaps(*clean, entries(spark)).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_teammates_are_compared_without_sorting_a_race(spark, clean, capsys):
    championship.teammate_comparison(*clean, entries(spark)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Window" not in plan


def test_record_holders_are_found_without_sorting_a_race(clean, capsys):
    championship.lap_record_progression(*clean).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_repeated_rows_are_counted_in_shares(spark, scratch, capsys):
    row = ("1", "2", None, " 3", "1:29.7")
    rows = spark.createDataFrame([row, row, (*row[:4], None)], ", ".join(f"{c} string" for c in tables.RESULTS_COLUMNS))
    rows.write.parquet(f"{scratch}/results.parquet")
    found = jobs.duplicate_result_rows(spark, scratch)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [(*row, 2)]
