"""Driver and team effects against a direct least-squares solve, on made-up gaps."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from paddock.operators import pace

GAPS = "raceId BIGINT, driverId BIGINT, constructorId BIGINT, gap DOUBLE"


def direct_solve(gaps, penalty):
    columns = sorted({("driver", d) for _, d, _, _ in gaps} | {("constructor", c) for _, _, c, _ in gaps})
    design = np.zeros((len(gaps), 1 + len(columns)))
    design[:, 0] = 1
    for row, (_, driver, team, _) in enumerate(gaps):
        design[row, 1 + columns.index(("driver", driver))] = design[row, 1 + columns.index(("constructor", team))] = 1
    normal = design.T @ design + np.diag([0] + [penalty] * len(columns))
    effects = np.linalg.solve(normal, design.T @ np.array([gap for *_, gap in gaps]))[1:]
    return {column: (int(design[:, 1 + k].sum()), effects[k]) for k, column in enumerate(columns)}


@pytest.mark.parametrize("penalty", [0.5, 10.0])
def test_effects_match_a_direct_solve(spark, penalty):
    rng = random.Random(3)
    gaps = []
    for race in range(60):
        for driver in rng.sample(range(25), 9):
            team = driver % 4 if race < 30 else (driver + driver // 5) % 5
            gaps.append((race, driver, team, 0.1 * driver + 0.5 * team + rng.random()))
    gaps += [(1, 99, 77, 4.0), (2, 98, 77, 1.0)]  # two drivers and a team that nothing links to the others
    found = pace.driver_car_effects(spark.createDataFrame(gaps, GAPS).repartition(5), penalty).collect()
    want = direct_solve(gaps, penalty)
    assert {(r["kind"], r["id"]): r["observations"] for r in found} == {key: n for key, (n, _) in want.items()}
    assert len(found) == len(want)
    for r in found:
        assert r["effect"] == pytest.approx(want[r["kind"], r["id"]][1], abs=1e-9)
    for kind in ("driver", "constructor"):
        assert sum(r["effect"] for r in found if r["kind"] == kind) == pytest.approx(0, abs=1e-9)


def test_gaps_are_those_to_the_best_lap_of_a_known_race(spark):
    races = spark.createDataFrame([(1, 2020, 1, "A", date(2020, 3, 1), "12:00:00")] * 2,
                                  "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING")
    results = spark.createDataFrame(
        [(1, 1, 7, 1.0, 100_000), (2, 1, 7, 1.0, 90_000), (3, 1, 8, 2.0, 99_000), (4, 1, 9, None, 0), (5, 1, 6, None, 80_000),
         (6, 2, 7, 1.0, 90_000)], "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime LONG")
    entries = spark.createDataFrame(
        [(1, "1", "7", "70", "25"), (2, "1.0", "7", "70", "0"), (3, "1", "8", "70", "0"), (4, "1", "8", "71", None),
         (5, "1", "9", "70", "0"), (6, "1", "6", "junk", "0"), (7, "2", "7", "70", "25")],
        "entry_id LONG, raceId STRING, driverId STRING, constructorId STRING, points STRING")
    found = {tuple(r)[:3]: r["gap"] for r in pace.lap_gaps(races, results, entries).collect()}
    assert found == {(1, 7, 70): pytest.approx(12.5), (1, 8, 70): pytest.approx(23.75), (1, 8, 71): pytest.approx(23.75)}


def test_too_many_teams_are_refused(spark, monkeypatch):
    monkeypatch.setattr(pace, "MOST_TEAMS", 2)
    with pytest.raises(ValueError, match="more than 2 teams"):
        pace.driver_car_effects(spark.createDataFrame([(1, 1, team, 0.0) for team in range(3)], GAPS))
