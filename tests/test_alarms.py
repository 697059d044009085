"""Alarms for overdue results, on made-up deliveries that come in several runs of the stream."""

from __future__ import annotations

from datetime import date, datetime

from paddock.sources.tables import exists
from paddock.streaming.alarms import read_alarms, start_alarm_stream
from paddock.streaming.feed import read_feed_stream

RACES = "raceId LONG, date DATE, time STRING"
FEED = ("delivery_id LONG, batch_id LONG, arrived_at TIMESTAMP, source STRING, "
        "resultId STRING, raceId STRING, driverId STRING, position STRING, fastestLapTime STRING")


def _at(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute)


def _delivery(race, arrived, driver="7", source="timing"):
    return (1, 1, arrived, source, "1", race, driver, "1", None)


def test_alarms_follow_the_clock_of_the_feed_over_restarts(spark, scratch):
    races = spark.createDataFrame(
        [(1, date(2024, 3, 1), "12:00:00"), (1, date(2024, 3, 2), "12:00:00"),  # the earliest row counts
         (2, date(2024, 3, 1), "12:00:00"), (3, date(2024, 3, 2), "12:00:00"), (4, date(2024, 3, 3), "12:00:00"),
         (5, date(2024, 3, 20), "12:00:00"), (6, date(2023, 12, 31), "23:59:59")], RACES)

    def alarms(*deliveries):
        if deliveries:
            spark.createDataFrame(deliveries, FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        stream = read_feed_stream(spark, f"{scratch}/inbox")
        start_alarm_stream(stream, races, f"{scratch}/state", f"{scratch}/checkpoint").awaitTermination()
        return {r["raceId"]: r["first_arrival"] for r in read_alarms(spark, f"{scratch}/state").collect()}

    # At the deadline itself no race is overdue, and a delivery without a driver is no result.
    assert alarms(_delivery("1.0", _at(2)), _delivery("2", _at(1, 13), driver="x")) == {}
    assert alarms(_delivery("3", _at(2, 13), source="replay")) == {2: None}
    assert alarms() == {2: None}
    assert alarms(_delivery("2", _at(5)), _delivery("4", _at(6))) == {2: _at(5), 4: _at(6)}
    # A delivery that is read late but had arrived in time takes its alarm back.
    assert alarms(_delivery("4", _at(3, 14))) == {2: _at(5)}
    assert exists(spark, f"{scratch}/state/clock/micro_batch=3")
