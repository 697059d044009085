"""Championship and career jobs on made-up rows with hand-worked results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from paddock.operators import championship

RACES = "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING"
RESULTS = "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime LONG"
ENTRIES = "entry_id LONG, raceId STRING, driverId STRING, constructorId STRING, points STRING"


@pytest.fixture(scope="module")
def races(spark):
    # Race 2 comes twice, the second time a year and two hours later; races 3 and 4 start together.
    return spark.createDataFrame(
        [(1, 2020, 1, " Alpine Cup ", date(2020, 3, 1), "12:00:00"),
         (2, 2020, 2, "Alpine Cup", date(2020, 5, 1), "12:00:00"),
         (2, 2021, 2, "Alpine Cup", date(2020, 5, 1), "14:00:00"),
         (3, 2020, 3, "Alpine Cup", date(2020, 6, 1), "12:00:00"),
         (4, 2020, 4, "Alpine Cup", date(2020, 6, 1), "12:00:00"),
         (5, 2021, 1, None, date(2021, 3, 1), "12:00:00")], RACES)


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame(
        [(1, "1", "7", "70", "25"), (2, "1", "8", "70", "12.5"), (3, "1.0", "8", "70", "12.5"),
         (4, "2", "8", "70", "10"), (5, "2", "9", "junk", "18"), (6, "2", None, "90", "5"),
         (7, "3", "7", "70", "n/a"), (8, "4", "7", "70", "0.1"), (9, "4", "9", "90", "0.2"),
         (10, "99", "7", "70", "25"), (11, None, "7", "70", "25"), (12, "5", "7", "70", "3")], ENTRIES)


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame(
        [(1, 1, 7, 1.0, 90_000), (2, 1, 8, 2.0, 90_000), (3, 1, 8, None, 95_000),
         (4, 2, 7, 1.0, None), (5, 2, 8, 1.0, 90_000), (6, 2, 9, 3.0, 91_000),
         (7, 3, 7, 2.0, 88_000), (8, 4, 7, 1.0, 88_000), (9, 4, 8, 1.0, 89_000),
         (10, 5, 7, 1.0, 10_000), (11, 99, 8, 1.0, 1_000)], RESULTS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_season_standings(races, entries):
    assert rows(championship.season_standings(races, entries)) == {
        (2020, "driver", 8, 35.0, 1), (2020, "driver", 7, 25.1, 2), (2020, "driver", 9, 18.2, 3),
        (2020, "constructor", 70, 60.1, 1), (2020, "constructor", 90, 5.2, 2),
        (2021, "driver", 7, 3.0, 1), (2021, "constructor", 70, 3.0, 1)}


def test_championship_progress(races, entries):
    first, second, third = datetime(2020, 3, 1, 12), datetime(2020, 5, 1, 12), datetime(2020, 6, 1, 12)
    assert rows(championship.championship_progress(races, entries)) == {
        (2020, first, 7, 25.0, 25.0, 25.0, 0.0), (2020, first, 8, 25.0, 25.0, 25.0, 0.0),
        (2020, second, 8, 10.0, 35.0, 35.0, 0.0), (2020, second, 9, 18.0, 18.0, 35.0, 17.0),
        # The leader, driver 8, is absent from the last races.
        (2020, third, 7, 0.1, 25.1, 35.0, 9.9), (2020, third, 9, 0.2, 18.2, 35.0, 16.8),
        (2021, datetime(2021, 3, 1, 12), 7, 3.0, 3.0, 3.0, 0.0)}


def test_teammate_comparison(spark, races, results):
    # In race 2, drivers 7 and 8 share the best place; driver 9 has another team there.
    entries = spark.createDataFrame(
        [(1, "1", "7", "70", None), (2, "1", "8", "70", None), (3, "1", "8", "70", None), (4, "2", "7", "70", None),
         (5, "2", "8", "70", None), (6, "2", "9", "90", None), (7, "3", "7", "70", None), (8, "3", "8", "70", None),
         (9, "99", "7", "70", None), (10, "1", "x", "70", None)], ENTRIES)
    assert rows(championship.teammate_comparison(races, results, entries)) == {
        (2020, 70, 7, 2, 1, 0.5), (2020, 70, 8, 2, 0, 0.0)}


def test_winning_streaks(races, results):
    # Driver 7 wins 1 and 2, loses 3, wins 4 and 5: the first of two equal runs counts.
    assert rows(championship.winning_streaks(races, results)) == {(7, 5, 4, 2, 1, 2), (8, 3, 2, 2, 2, 4)}


def test_lap_record_progression(races, results):
    got = {(r["event"], r["raceId"], r["race_start"], r["record_ms"], r["previous_ms"], tuple(r["driver_ids"]))
           for r in championship.lap_record_progression(races, results).collect()}
    together = datetime(2020, 6, 1, 12)
    assert got == {("Alpine Cup", 1, datetime(2020, 3, 1, 12), 90_000, None, (7, 8)),
                   ("Alpine Cup", 3, together, 88_000, 90_000, (7,)), ("Alpine Cup", 4, together, 88_000, 90_000, (7,))}


def test_empty_tables_give_no_rows(races, results, entries):
    none = races.limit(0), results.limit(0), entries.limit(0)
    for found in (championship.season_standings(none[0], none[2]), championship.championship_progress(none[0], none[2]),
                  championship.teammate_comparison(*none), championship.winning_streaks(*none[:2]),
                  championship.lap_record_progression(*none[:2])):
        assert found.count() == 0


def test_a_leader_who_loses_points_no_longer_leads(spark):
    # Made up: driver 7 wins 25 points, misses the second race and loses 10 points in the third.
    races = spark.createDataFrame([(i, 2020, i, "Cup", date(2020, 3, i), "12:00:00") for i in (1, 2, 3, 4)], RACES)
    entries = spark.createDataFrame(
        [(1, "1", "7", "70", "25"), (2, "1", "8", "70", "12"), (3, "2", "8", "70", "4"), (4, "3", "7", "70", "-10"),
         (5, "4", "8", "70", "0"), (6, "4", "9", "70", "1")], ENTRIES)
    found = championship.championship_progress(races, entries).orderBy("race_start", "driverId")
    assert [(r["race_start"].day, r["driverId"], r["points_to_date"], r["leader_points"]) for r in found.collect()] == [
        (1, 7, 25, 25), (1, 8, 12, 25), (2, 8, 16, 25), (3, 7, 15, 16), (4, 8, 16, 16), (4, 9, 1, 16)]
