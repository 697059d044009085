"""Yearly JSON files and the year-partitioned report table, written and read back."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from paddock.operators.report import race_report
from paddock.plans import jobs, pipeline
from paddock.sinks import yearly_json
from tests.conftest import data_root


def _report(spark):
    return jobs.race_report(spark, f"{data_root()}/sf0.001")


def _stats(folder):
    return sorted(n for n in os.listdir(folder) if n.startswith("stats_"))


def test_files_are_json_arrays_that_add_up_to_the_report(spark, scratch):
    report = _report(spark)
    years = yearly_json.write_yearly_json(report, scratch)
    assert _stats(scratch) == [f"stats_{y}.json" for y in years]
    total = 0
    for name in _stats(scratch):
        with open(f"{scratch}/{name}", encoding="utf-8") as fh:
            records = json.load(fh)
        assert isinstance(records, list) and records
        for r in records:
            assert list(r) == ["Race Name", "Race Round", "Race Date", "Race Winning DriverID",
                               "Race Fastest Lap"]
            assert r["Race Date"].startswith(name[6:10]) and len(r["Race Date"]) == 23
        total += len(records)
    assert total == report.count()
    back = yearly_json.read_yearly_json(spark, scratch)
    assert back.count() == total
    assert back.groupBy("year").agg(F.max("ordinal").alias("m"), F.count("*").alias("n")) \
        .where("m != n").count() == 0


def test_only_years_in_the_report_are_replaced(spark, scratch):
    # A made-up file for a year the report does not have; it must stay as it is.
    with open(f"{scratch}/stats_1900.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    report = _report(spark)
    first_year = yearly_json.write_yearly_json(report, scratch)[0]
    before = {n: os.stat(f"{scratch}/{n}").st_mtime_ns for n in _stats(scratch)}
    one_year = report.where(F.year("race_date") == first_year)
    assert yearly_json.write_yearly_json(one_year, scratch) == [first_year]
    after = {n: os.stat(f"{scratch}/{n}").st_mtime_ns for n in _stats(scratch)}
    changed = {n for n in before if before[n] != after[n]}
    assert changed <= {f"stats_{first_year}.json"}
    with open(f"{scratch}/stats_1900.json", encoding="utf-8") as fh:
        assert fh.read() == "[]"


def test_empty_report_writes_nothing(spark, scratch):
    empty = _report(spark).where(F.lit(False))
    assert yearly_json.write_yearly_json(empty, f"{scratch}/out") == []
    assert _stats(f"{scratch}/out") == []


def test_refresh_rewrites_only_changed_years(spark, scratch):
    base = _report(spark)
    yearly_json.write_yearly_json(base, scratch)
    assert pipeline.refresh_yearly_json(base, scratch) == []
    target = base.where(F.col("race_winning_driverid").isNotNull()).orderBy("raceId").first()
    year = target["race_date"].year
    changed = base.withColumn(
        "race_winning_driverid",
        F.when(F.col("raceId") == target["raceId"], F.lit(-5)).otherwise(F.col("race_winning_driverid")))
    before = {n: os.stat(f"{scratch}/{n}").st_mtime_ns for n in _stats(scratch)}
    assert pipeline.refresh_yearly_json(changed, scratch) == [year]
    after = {n: os.stat(f"{scratch}/{n}").st_mtime_ns for n in _stats(scratch)}
    assert {n for n in before if before[n] != after[n]} == {f"stats_{year}.json"}
    with open(f"{scratch}/stats_{year}.json", encoding="utf-8") as fh:
        assert any(r["Race Winning DriverID"] == -5 for r in json.load(fh))


def test_partitioned_table_replaces_only_present_years(spark, scratch):
    report = _report(spark)
    path = f"{scratch}/table"
    yearly_json.write_partitioned_report(report, path)
    back = yearly_json.read_partitioned_report(spark, path)
    assert back.count() == report.count()
    year = back.select(F.min("year")).first()[0]
    yearly_json.write_partitioned_report(report.where(F.year("race_date") == year).limit(1), path)
    again = yearly_json.read_partitioned_report(spark, path)
    assert again.where(F.col("year") == year).count() == 1
    assert again.where(F.col("year") != year).count() == back.where(F.col("year") != year).count()


def test_report_does_not_depend_on_time_zone_or_partitions(spark):
    from tests.compare import spark_rows
    from paddock.operators.cleaning import clean_races, clean_results
    from paddock.sources.tables import raw_races, raw_results
    d = f"{data_root()}/odd"
    base = spark_rows(_report(spark).select("raceId", F.col("race_date").cast("string"),
                                            "race_winning_driverid", "race_fastest_lap"))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        races = clean_races(raw_races(spark, d).repartition(5))
        results = clean_results(raw_results(spark, d).repartition(7))
        other = spark_rows(race_report(races, results).select(
            "raceId", F.col("race_date").cast("string"), "race_winning_driverid",
            "race_fastest_lap"))
        same_dir = spark_rows(jobs.race_report(spark, d).select(
            "raceId", F.col("race_date").cast("string"), "race_winning_driverid",
            "race_fastest_lap"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert other == same_dir
    assert base  # the smallest tables give a non-empty report


def test_refresh_into_empty_folder_writes_every_year(spark, scratch):
    report = _report(spark)
    years = pipeline.refresh_yearly_json(report, f"{scratch}/new")
    assert _stats(f"{scratch}/new") == [f"stats_{y}.json" for y in years]
    assert sorted(os.listdir(f"{scratch}/new")) == sorted(
        n for n in os.listdir(f"{scratch}/new") if n.startswith(("stats_", ".stats_")))
