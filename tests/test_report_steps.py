"""The steps of the race report on hand-written rows, with their results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from paddock.operators import report

RACES = "raceId LONG, round LONG, name STRING, date DATE, time STRING"
RESULTS = "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime STRING"


def _rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_report_steps(spark):
    # Made-up calendar: race 1 stands there twice alike, race 3 has no results; race 9 is unknown.
    races = spark.createDataFrame(
        [(1, 1, "North", date(2019, 4, 7), "10:00:05"), (1, 1, "North", date(2019, 4, 7), "10:00:05"),
         (2, 2, "East", date(2019, 5, 5), "00:00:00"), (3, 3, "West", date(2019, 6, 2), "23:59:59")], RACES).coalesce(1)
    results = spark.createDataFrame(
        [(1, 1, 70, 1.0, "01:28:18"), (2, 1, 50, 2.0, "01:27:30"), (3, 2, 70, 10.0, None),
         (4, 9, 50, 1.0, "01:10:00")], RESULTS).coalesce(1)

    joined = report.join_full_outer(races, results)
    assert _rows(joined, "raceId", "round", "resultId") == [
        (1, 1, 1), (1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 2, 3), (3, 3, None), (9, None, 4)]
    assert _rows(report.filter_winners(joined), "raceId", "driverId") == [(1, 70), (1, 70), (9, 50)]
    assert _rows(report.distinct_races(races)) == [
        (1, "North", 1, datetime(2019, 4, 7, 10, 0, 5)), (2, "East", 2, datetime(2019, 5, 5)),
        (3, "West", 3, datetime(2019, 6, 2, 23, 59, 59))]
    assert _rows(report.fastest_lap(races, results)) == [(1, "01:27:30"), (2, None), (3, None), (9, "01:10:00")]
    # The race that stands in the calendar twice gives its winner twice.
    assert _rows(report.attach_winner(races, results), "raceId", "driverId") == [(1, 70), (1, 70), (2, None), (3, None)]
    assert _rows(report.attach_fastest_lap(races, results), "raceId", "driverId", "fastestLapTime") == [
        (1, 70, "01:27:30"), (1, 70, "01:27:30"), (2, None, None), (3, None, None)]
