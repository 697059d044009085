"""What was known of each result at every moment, on made-up deliveries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from paddock.operators import feed

PASSING = ("delivery_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, source STRING, resultId BIGINT, raceId BIGINT, "
           "driverId BIGINT, position DOUBLE, fastestLapTime STRING")
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def delivery(n, minute, source, result, position, lap=None):
    return (n, 1, START + timedelta(minutes=minute), source, result, 5, 7, position, lap)


def history(spark, deliveries, **options):
    rows = feed.result_history(spark.createDataFrame(deliveries, PASSING), **options).selectExpr(
        "resultId", f"(unix_seconds(valid_from) - {int(START.timestamp())}) / 60 as since",
        f"(unix_seconds(valid_to) - {int(START.timestamp())}) / 60 as until", "position", "fastestLapTime")
    return sorted((tuple(r) for r in rows.collect()), key=lambda row: row[:2])


DELIVERIES = [
    delivery(1, 0, "timing", 1, 2.0), delivery(2, 5, "replay", 1, 9.0), delivery(3, 6, "stewards", 1, 2.0),
    delivery(4, 8, "stewards", 1, 1.0, "01:30:00"), delivery(5, 9, "stewards", 1, 2.0),
    delivery(7, 3, "timing", 2, None), delivery(6, 4, "stewards", 2, 5.0),  # the older delivery arrives late
    delivery(8, 5, "timing", 3, 1.0), delivery(9, 5, "timing", 3, 4.0), delivery(10, 1, "replay", 4, 1.0)]


def test_periods_of_changed_repeated_and_returning_values(spark):
    assert history(spark, DELIVERIES) == [
        (1, 0, 8, 2.0, None), (1, 8, 9, 1.0, "01:30:00"), (1, 9, None, 2.0, None), (2, 3, None, None, None), (3, 5, None, 4.0, None)]


def test_values_known_at_a_moment(spark):
    assert [row[:2] for row in history(spark, DELIVERIES, as_of=START + timedelta(minutes=8))] == [(1, 8), (2, 3), (3, 5)]
    assert history(spark, DELIVERIES, as_of=datetime(2024, 3, 1, 0, 2)) == [(1, 0, 8, 2.0, None)]


def test_every_moment_has_the_value_that_a_replay_of_the_log_gives(spark):
    rng = random.Random(4)
    log = [delivery(n, rng.randrange(30), rng.choice(["timing", "stewards", "replay"]), rng.randrange(3), rng.choice([None, 1.0, 2.0]))
           for n in range(60)]
    periods = history(spark, log)
    for minute in range(31):
        known = {}
        for row in sorted(log):
            if row[3] != "replay" and row[2] <= START + timedelta(minutes=minute):
                known[row[4]] = row[7]
        held = [(result, value) for result, since, until, value, _ in periods if since <= minute and (until is None or minute < until)]
        assert sorted(held, key=lambda pair: pair[0]) == sorted(known.items())
