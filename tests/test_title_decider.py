"""When a title was decided: against a plain replay of made-up seasons."""

from __future__ import annotations

import random
from datetime import date, datetime

from paddock.operators.championship import title_decider

RACES = "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING"
ENTRIES = "entry_id LONG, raceId STRING, driverId STRING, constructorId STRING, points STRING"


def _replay(starts: dict[int, datetime], entries: list[tuple[int, int, int]], most: int) -> list[tuple]:
    """One season by hand: ``entries`` are (race, driver, points)."""
    def total(driver, until=datetime.max):
        return sum(p for race, d, p in entries if d == driver and starts[race] <= until)
    drivers = {d for _, d, _ in entries}
    best = max(map(total, drivers))
    champions = [d for d in drivers if total(d) == best]
    decided = (None, None, None)
    if len(champions) == 1:
        for moment in sorted({starts[race] for race, _, _ in entries}):
            lead = total(champions[0], moment) - max((total(d, moment) for d in drivers if d != champions[0]), default=0)
            left = sum(start > moment for start in starts.values())
            if lead > most * left:
                decided = (moment, left, lead)
                break
    return [(d, best, *decided) for d in champions]


def test_decided_titles_match_a_plain_replay(spark):
    draw = random.Random(11)
    races, rows, want, race = [], [], [], 0
    for season in range(1980, 2020):
        starts, entries = {}, []
        for month in range(1, draw.randint(2, 9)):
            race += 1
            day = date(season, max(1, month - draw.randint(0, 1)), 1)  # some races start together
            starts[race] = datetime(day.year, day.month, 1, 12)
            races += [(race, season, month, "Alpine Cup", day, "12:00:00")] * draw.randint(1, 2)
            # Champions can be far ahead, drivers miss races, and some lose points.
            entries += [(race, d, draw.choice((25, 25, 18)) if d == 1 else draw.choice((0, 3, 10, -4)))
                        for d in range(1, 5) if draw.random() < 0.7]
        if entries:
            want += [(season, *row) for row in _replay(starts, entries, 10)]
            rows += entries
    # A shared title is decided by no race.
    races.append((race + 1, 2020, 1, "Alpine Cup", date(2020, 5, 1), "12:00:00"))
    rows += [(race + 1, 1, 25), (race + 1, 2, 25)]
    want += [(2020, 1, 25, None, None, None), (2020, 2, 25, None, None, None)]
    found = title_decider(spark.createDataFrame(races, RACES), spark.createDataFrame(
        [(n, str(race), str(d), "1", str(p)) for n, (race, d, p) in enumerate(rows)], ENTRIES), most_points=10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(s, d, float(p), at, left, None if lead is None else float(lead)) for s, d, p, at, left, lead in want], key=repr)
    assert any(left for *_, left, _ in want)
