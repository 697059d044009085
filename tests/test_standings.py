"""Season standings on hand-built rows: ties, repeats, missing laps and unknown races."""

from __future__ import annotations

from datetime import date

from paddock.operators.cleaning import clean_results
from paddock.operators import diagnostics, standings

RACES = "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING"
RESULTS = "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime LONG"


def _tables(spark):
    # Made-up calendar: race 2 appears twice with dates in two years; race 3 has no results.
    races = spark.createDataFrame(
        [(1, 2020, 1, "A", date(2020, 3, 1), "12:00:00"),
         (2, 2020, 2, "B", date(2020, 12, 31), "12:00:00"),
         (2, 2021, 2, "B", date(2021, 1, 1), "12:00:00"),
         (3, 2021, 1, "C", date(2021, 5, 1), "12:00:00")], RACES)
    results = spark.createDataFrame(
        [(10, 1, 100, 1.0, 89_701),
         (11, 1, 100, 1.0, 89_701),   # the same driver twice: one win, one fastest lap
         (12, 1, 200, 2.0, 89_701),   # tied fastest lap
         (13, 1, 300, None, None),
         (20, 2, 300, 1.0, None),
         (21, 2, 200, 1.0, 100_000),   # two winners
         (22, 2, 100, None, 101_015),
         (30, 9, 100, 1.0, 10_000)],  # unknown race
        RESULTS)
    return races, results


def test_driver_season_wins(spark):
    races, results = _tables(spark)
    got = {(r["year"], r["driverId"]): (r["wins"], r["fastest_laps"])
           for r in standings.driver_season_wins(races, results).collect()}
    assert got == {
        (2020, 100): (1, 1), (2020, 200): (1, 2), (2020, 300): (1, 0),
        (2021, 200): (1, 1), (2021, 300): (1, 0),
    }


def test_race_field_summary(spark):
    races, results = _tables(spark)
    got = {r["raceId"]: tuple(r)[1:]
           for r in diagnostics.race_field_summary(races, results).collect()}
    # result rows, classified, unclassified, distinct drivers, laps recorded
    assert got == {1: (4, 3, 1, 3, 3), 2: (3, 2, 1, 3, 2), 3: (0, 0, 0, 0, 0)}


def test_driver_lap_consistency(spark):
    races, results = _tables(spark)
    # In race 2, driver 100 is 1.015 seconds behind driver 200.
    got = {(r["year"], r["driverId"]): (r["races_with_lap"], r["races_within_margin"],
                                        r["share_within_margin"], round(r["mean_gap_seconds"], 6))
           for r in standings.driver_lap_consistency(races, results).collect()}
    assert got == {
        (2020, 100): (2, 1, 0.5, 0.5075), (2020, 200): (2, 2, 1.0, 0.0),
        (2021, 100): (1, 0, 0.0, 1.015), (2021, 200): (1, 1, 1.0, 0.0),
    }
    wide = {(r["year"], r["driverId"]): (r["races_within_margin"], r["share_within_margin"])
             for r in standings.driver_lap_consistency(races, results, 1.1).collect()}
    assert wide == {(2020, 100): (2, 1.0), (2020, 200): (2, 1.0),
                    (2021, 100): (1, 1.0), (2021, 200): (1, 1.0)}


def test_laps_that_differ_by_milliseconds_are_no_tie(spark):
    races, _ = _tables(spark)
    raw = spark.createDataFrame([("1", "1", "7", "1", "1:29.708"), ("2", "1", "8", "2", "1:29.701")],
                                "resultId STRING, raceId STRING, driverId STRING, position STRING, fastestLapTime STRING")
    rows = standings.driver_season_wins(races, clean_results(raw, "milliseconds")).collect()
    assert {tuple(r) for r in rows} == {(2020, 7, 1, 0), (2020, 8, 0, 1)}


def test_empty_tables_count_nothing(spark):
    races, results = _tables(spark)
    row = diagnostics.join_coverage_counts(races.limit(0), results.limit(0)).first()
    assert set(row) == {0}


def test_standings_read_results_once(spark):
    from paddock.plans import jobs
    from tests.conftest import data_root
    for job in (jobs.driver_season_wins, jobs.driver_lap_consistency):
        df = job(spark, f"{data_root()}/sf0.001")
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ReusedExchange" in plan, job.__name__
        assert "Window" not in plan, job.__name__
