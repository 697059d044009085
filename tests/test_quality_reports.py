"""Quality reports on hand-written rows, with their results worked out by hand."""

from __future__ import annotations

from datetime import date

from paddock.operators import diagnostics

RACES = "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING"
RESULTS = "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime STRING"


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quality_reports(spark):
    # Made-up calendar: race 2 has two versions, race 3 stands there twice alike, race 4 has no results.
    races = spark.createDataFrame(
        [(1, 2019, 1, "North", date(2019, 4, 7), "10:00:00"),
         (2, 2019, 2, "East", date(2019, 5, 5), "10:00:00"),
         (2, 2019, 2, "East", date(2020, 1, 1), "10:00:00"),
         (3, 2019, 3, "South", date(2019, 6, 2), "10:00:00"),
         (3, 2019, 3, "South", date(2019, 6, 2), "10:00:00"),
         (4, 2019, 4, "West", date(2019, 7, 7), "10:00:00")], RACES).coalesce(1)
    results = spark.createDataFrame(
        [(1, 1, 70, 1.0, "01:20.1"),
         (2, 1, 50, 1.0, None),         # a second winner, with the smaller id
         (3, 2, 70, 3.0, "01:21.0"),
         (4, 2, 50, None, None),        # race 2 has no winner
         (5, 3, 70, 1.0, None),
         (5, 3, 70, 1.0, None),         # the same row again: its id is not reused
         (6, 3, 50, 2.0, None),
         (6, 9, 50, 2.0, None),         # id 6 used for another race, which is unknown
         (7, 9, 70, 1.0, None),
         (8, 9, 50, 1.0, None)], RESULTS).coalesce(1)   # two winners, but of an unknown race

    assert _rows(diagnostics.orphan_results(races, results)) == [
        (6, 9, 50, 2.0, None), (7, 9, 70, 1.0, None), (8, 9, 50, 1.0, None)]
    assert _rows(diagnostics.races_without_results(races, results)) == [(4, date(2019, 7, 7))]
    assert _rows(diagnostics.races_without_winner(races, results)) == [(2, 2, 3.0)]
    assert _rows(diagnostics.multi_winner_races(races, results)) == [
        (1, 2, [50, 70]), (3, 2, [70, 70])]   # a repeated winning row counts again
    assert _rows(diagnostics.duplicate_race_ids(races)) == [(2, 2, 2), (3, 2, 1)]
    assert _rows(diagnostics.duplicate_result_rows(results)) == [(5, 3, 70, 1.0, None, 2)]
    assert _rows(diagnostics.reused_result_ids(results)) == [(6, 2, 2)]
    assert _rows(diagnostics.year_date_mismatch(races)) == [(2, 2019, date(2020, 1, 1), 2020)]
