"""The report restores its row multiplicity exactly, even for very large counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from paddock.operators import report


def test_repeat_rows_gives_exact_counts(spark):
    counts = [1, 2, report.COPY_CHUNK - 1, report.COPY_CHUNK, report.COPY_CHUNK + 1, 9001, 0]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "id INT, n LONG")
    got = dict(report._repeat_rows(rows, F.col("n")).groupBy("id").count().collect())
    assert got == {i: n for i, n in enumerate(counts) if n > 0}


def test_race_with_many_winners_and_versions(spark):
    # Made-up race: three calendar rows (two versions) and 2,000 position-1 results.
    races = spark.createDataFrame(
        [(7, 2020, 1, "Grand Prix", date(2020, 3, 1), "12:00:00"),
         (7, 2020, 1, "Grand Prix", date(2020, 3, 1), "12:00:00"),
         (7, 2020, 2, "Grand Prix", date(2020, 3, 1), "12:00:00"),
         (8, 2020, 3, "Other", date(2020, 4, 1), "00:00:00")],
        "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING")
    results = spark.createDataFrame(
        [(i, 7, i % 5, 1.0, "00:01:30") for i in range(2000)] + [(5000, 7, 1, 2.0, "00:01:20")],
        "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime STRING")
    got = report.race_report(races, results)
    per = {(r["raceId"], r["race_round"]): r["n"]
           for r in got.groupBy("raceId", "race_round").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Each version of race 7 gets k * w = 3 * 2000 rows; race 8 keeps one null row.
    assert per == {(7, 1): 6000, (7, 2): 6000, (8, 3): 1}
    laps = {r["raceId"]: r["race_fastest_lap"] for r in got.select("raceId", "race_fastest_lap")
            .distinct().collect()}
    assert laps == {7: "00:01:20", 8: None}
