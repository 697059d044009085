"""Merging deliveries into the stored results table, and refreshing only the races that changed."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from paddock.operators.report import race_report
from paddock.plans import pipeline
from paddock.sinks import yearly_json
from paddock.sinks.results_table import create_results_table, merge_deliveries, read_results_table
from tests.compare import spark_rows

RESULTS = "resultId LONG, raceId LONG, driverId LONG, position DOUBLE, fastestLapTime STRING"
DELIVERIES = f"delivery_id LONG, batch_id LONG, arrived_at TIMESTAMP, source STRING, {RESULTS}"
RACES = "raceId LONG, year LONG, round LONG, name STRING, date DATE, time STRING"
LAP = "01:28:18"


def _at(hour):
    return datetime(2024, 3, 1, hour)


def _delivery(number, source, *values):
    return (number, number, _at(number), source, *values)


@pytest.fixture()
def table(spark, scratch):
    # Made-up results; id 2 is used twice, and the whole of row 4 repeats.
    rows = [(1, 10, 7, 1.0, LAP), (2, 10, 8, 2.0, LAP), (2, 10, 9, 3.0, None),
            (3, 20, 7, 1.0, LAP), (4, 20, 8, None, None), (4, 20, 8, None, None)]
    create_results_table(spark.createDataFrame(rows, RESULTS), f"{scratch}/results", buckets=4)
    return f"{scratch}/results"


DELIVERED = [_delivery(1, "timing", 2, 10, 8, 2.0, LAP),   # one value for both rows of id 2
             _delivery(2, "timing", 5, 10, 9, 3.0, None),  # a new result
             _delivery(3, "stewards", 3, 10, 7, 4.0, LAP),  # moves from race 20 to race 10
             _delivery(4, "replay", 1, 10, 99, 1.0, LAP),   # replays never count
             _delivery(5, "stewards", 5, 10, 9, 5.0, None)]
MERGED = [(1, 10, 7, 1.0, LAP, None), (2, 10, 8, 2.0, LAP, _at(1)), (3, 10, 7, 4.0, LAP, _at(3)),
          (4, 20, 8, None, None, None), (4, 20, 8, None, None, None), (5, 10, 9, 5.0, None, _at(5))]


def _rows(spark, path):
    return sorted(map(tuple, read_results_table(spark, path).collect()), key=repr)


def _changed(df):
    return sorted(row["raceId"] for row in df.collect())


def test_merge_replaces_rows_by_id_and_names_the_changed_races(spark, table):
    changed = merge_deliveries(spark.createDataFrame(DELIVERED, DELIVERIES), table, 1, buckets=4)
    assert _rows(spark, table) == MERGED
    assert _changed(changed) == [10, 20]


def test_portions_in_any_order_and_repeats_give_the_same_table(spark, table):
    for update, portion in enumerate((DELIVERED[3:], DELIVERED[:2], DELIVERED[1:4]), 1):
        merge_deliveries(spark.createDataFrame(portion, DELIVERIES), table, update, buckets=4)
    assert _rows(spark, table) == MERGED
    again = merge_deliveries(spark.createDataFrame(DELIVERED, DELIVERIES), table, 4, buckets=4)
    assert _changed(again) == [] and _rows(spark, table) == MERGED
    assert not [name for name in os.listdir(f"{table}/update=4") if name.startswith("part=")]


def test_a_merge_that_died_is_repeated_under_its_number(spark, table):
    deliveries = spark.createDataFrame(DELIVERED, DELIVERIES)
    merge_deliveries(deliveries, table, 1, buckets=4)
    os.remove(f"{table}/update=1/_SUCCESS")
    assert all(row[-1] is None for row in _rows(spark, table))  # as before the merge
    assert _changed(merge_deliveries(deliveries, table, 1, buckets=4)) == [10, 20]
    assert _rows(spark, table) == MERGED


def test_a_correction_reports_its_race_alone_and_rewrites_its_year_alone(spark, table, scratch):
    races = spark.createDataFrame([(10, 2023, 1, "Alpine Cup", date(2023, 3, 1), "12:00:00"),
                                   (20, 2024, 1, "Alpine Cup", date(2024, 3, 1), "12:00:00"),
                                   (30, 2024, 2, "Coast Cup", date(2024, 4, 1), "12:00:00")], RACES)
    report, out = f"{scratch}/report", f"{scratch}/stats"
    assert pipeline.publish_stored_report(race_report(races, read_results_table(spark, table)), report, out) == [2023, 2024]

    def refresh(update, *deliveries):
        touched = merge_deliveries(spark.createDataFrame(deliveries, DELIVERIES), table, update, buckets=4)
        return pipeline.refresh_races(races, read_results_table(spark, table), touched, report, out, update)

    untouched = os.stat(f"{out}/stats_2023.json").st_mtime_ns
    assert refresh(1, _delivery(1, "stewards", 3, 20, 8, 1.0, LAP)) == [2024]
    assert os.stat(f"{out}/stats_2023.json").st_mtime_ns == untouched
    # Neither a result behind the winner nor a repeated delivery changes a published record.
    assert refresh(2, _delivery(2, "timing", 6, 20, 9, 6.0, None)) == []
    assert refresh(3, _delivery(1, "stewards", 3, 20, 8, 1.0, LAP)) == []
    full = f"{scratch}/full"
    yearly_json.write_yearly_json(race_report(races, read_results_table(spark, table)), full)
    assert spark_rows(yearly_json.read_yearly_json(spark, out)) == spark_rows(yearly_json.read_yearly_json(spark, full))
    assert [r["race_winning_driverid"] for r in yearly_json.read_yearly_json(spark, out).orderBy("year", "ordinal").collect()] == [7, 8, None]
