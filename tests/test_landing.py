"""Landed CSV files: header checks, record scans, ingest reruns and the whole CSV-to-JSON job.

All file bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from paddock.plans import pipeline
from paddock.sinks import yearly_json
from paddock.sources import landing

RACES_HEADER = "raceId,year,round,name,date,time"
FILES = [
    (1, "landing/races/2019/a.csv", "races",
     RACES_HEADER + "\r\n"
     '10,2019,1,"Grand Prix, ""North""",2019-03-17,05:10:00\r\n'
     "11,2019,2,NA,2019-3-31,null\r\n"
     "12,2019,3,  Spaced  ,2019-04-14,"),
    (2, "landing/races/2019/b.csv", "races",
     "date,time,name,round,year,raceId\n2019-05-01,14:00:00,Reordered,4,2019,13\n"),
    (3, "landing/races/2019/c.csv", "races", RACES_HEADER + ",extra\n14,2019,5,X,2019-05-05,,1\n"),
    (4, "landing/races/2019/d.csv", "races",
     "raceid,year,round,name,date,time\n15,2019,6,X,2019-06-01,\n"),
    (5, "landing/races/2019/e.csv", "races",
     "raceId,raceId,round,name,date,time\n16,16,7,X,2019-06-02,\n"),
    (6, "landing/races/2019/f.csv", "races", ""),
    (7, "landing/races/2019/g.csv", "races", RACES_HEADER + "\n"),
    (8, "landing/races/2019/h.csv", "races",
     RACES_HEADER + "\n17,2019,8,X,2019-07-01,\n18,2019,9,Y,2019-07-02,,surplus\n"),
    (9, "landing/races/2019/i.csv", "races", RACES_HEADER + "\n19,2019,10\n"),
    (10, "landing/results/2019/a.csv", "results",
     "resultId,raceId,driverId,position,fastestLapTime\n"
     "100,10,7,1,1:29.708\n101,10,8,2,01:28.3\n102,11,9,1,\n103,13,7,1,1:31.000"),
    (11, "landing/results/2019/b.csv", "results",
     '"resultId","raceId","driverId","position"\n"104","10","1","3"\n'),
]


def _files(spark):
    rows = [(i, p, d, dt.datetime(2024, 1, 1, 0, 0, i), b) for i, p, d, b in FILES]
    return spark.createDataFrame(
        rows, "file_id BIGINT, path STRING, dataset STRING, landed_at TIMESTAMP, body STRING")


def test_contract_races(spark):
    got = {r["file_id"]: r.asDict() for r in landing.check_contract(_files(spark), "races").collect()}
    assert sorted(got) == list(range(1, 10))
    want = {
        1: (True, "ok", 6, [], [], 3),
        2: (True, "ok", 6, [], [], 1),
        3: (False, "column_count", 7, [], ["extra"], 1),
        4: (False, "column_names", 6, ["raceId"], ["raceid"], 1),
        5: (False, "column_names", 6, ["year"], [], 1),
        6: (False, "column_count", 0, list(landing.CONTRACTS["races"]), [], 0),
        7: (True, "ok", 6, [], [], 0),
        8: (False, "extra_fields", 6, [], [], 2),
        9: (True, "ok", 6, [], [], 1),
    }
    for fid, (admitted, reason, n, missing, extra, records) in want.items():
        row = got[fid]
        assert (row["admitted"], row["reason"], row["n_columns"], row["missing"], row["extra"],
                row["records"]) == (admitted, reason, n, missing, extra, records), fid


def test_contract_results_reports_short_header(spark):
    got = {r["file_id"]: r for r in landing.check_contract(_files(spark), "results").collect()}
    assert got[10]["reason"] == "ok" and got[10]["records"] == 4
    assert got[11]["reason"] == "column_count"
    assert got[11]["missing"] == ["fastestLapTime"] and got[11]["n_columns"] == 4


def test_scan_races_binds_by_name_and_nulls_tokens(spark):
    rows = landing.scan_records(_files(spark), "races").orderBy("file_id", "record").collect()
    got = [tuple(r) for r in rows]
    assert (1, 1, "10", "2019", "1", 'Grand Prix, "North"', "2019-03-17", "05:10:00") in got
    assert (1, 2, "11", "2019", "2", None, "2019-3-31", None) in got
    assert (1, 3, "12", "2019", "3", "  Spaced  ", "2019-04-14", None) in got
    assert (2, 1, "13", "2019", "4", "Reordered", "2019-05-01", "14:00:00") in got
    # Unknown extra columns are ignored; absent contract names give null.
    assert (3, 1, "14", "2019", "5", "X", "2019-05-05", None) in got
    assert (4, 1, None, "2019", "6", "X", "2019-06-01", None) in got
    assert (9, 1, "19", "2019", "10", None, None, None) in got
    # Repeated header names, empty bodies and over-long records give no rows.
    assert {r[0] for r in got}.isdisjoint({5, 6, 8})
    assert len(got) == 7


def test_scan_results_keeps_short_files(spark):
    rows = landing.scan_records(_files(spark), "results").where("file_id = 11").collect()
    assert [tuple(r) for r in rows] == [(11, 1, "104", "10", "1", "3", None)]


def _one_file(spark, body):
    return spark.createDataFrame([(1, "a.csv", "races", dt.datetime(2024, 1, 1), body)], landing.LANDED_SCHEMA)


def test_long_quoted_fields(spark):
    for name in ("x," * 10_000, '"' * 20_000, "a\u2028b"):
        quoted = name.replace('"', '""')
        rows = landing.scan_records(_one_file(spark, f'{RACES_HEADER}\n1,2019,1,"{quoted}",2019-01-01,\n'), "races")
        assert [r["name"] for r in rows.collect()] == [name]


def test_a_blank_first_line_is_the_header(spark):
    files = _one_file(spark, f"\n{RACES_HEADER}\n1,2019,1,X,2019-01-01,\n")
    row = landing.check_contract(files, "races").first()
    assert (row["reason"], row["n_columns"], row["records"]) == ("column_count", 1, 2)
    assert landing.scan_records(files, "races").count() == 0


def test_ingest_repeats_a_run_that_died_while_writing_its_manifest(spark, scratch):
    target = f"{scratch}/landing"
    os.makedirs(f"{target}/ingested/run_id=dead/_temporary")
    os.makedirs(f"{target}/raw_races/run_id=dead/_temporary")
    assert pipeline.ingest_landed_files(_files(spark), target).count() == len(FILES)
    assert pipeline.ingest_landed_files(_files(spark), target).count() == 0
    assert pipeline.committed(spark, target, "raw_races").count() == 5


def test_ingest_rerun_adds_nothing(spark, scratch):
    target = f"{scratch}/landing"
    first = pipeline.ingest_landed_files(_files(spark), target)
    assert first.count() == len(FILES)
    again = pipeline.ingest_landed_files(_files(spark), target)
    assert again.count() == 0
    files = pipeline.ingested_files(spark, target)
    assert files.count() == len(FILES)
    assert files.where("admitted").count() == 5
    races = pipeline.committed(spark, target, "raw_races")
    assert races.count() == 3 + 1 + 0 + 1
    quarantine = pipeline.committed(spark, target, "quarantine")
    assert {r["file_id"] for r in quarantine.collect()} == {3, 4, 5, 6, 8, 11}


def test_csv_to_yearly_json(spark, scratch):
    out = f"{scratch}/stats"
    years = pipeline.csv_to_yearly_json(_files(spark), out, f"{scratch}/rejected")
    assert years == [2019]
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["stats_2019.json"]
    with open(f"{out}/stats_2019.json", encoding="utf-8") as fh:
        records = json.load(fh)
    # Race 19 has no date, so cleaning drops it.
    assert [r["Race Round"] for r in records] == [1, 2, 3, 4]
    first = records[0]
    assert list(first) == ["Race Name", "Race Round", "Race Date", "Race Winning DriverID",
                           "Race Fastest Lap"]
    assert first == {"Race Name": 'Grand Prix, "North"', "Race Round": 1,
                     "Race Date": "2019-03-17T05:10:00.000", "Race Winning DriverID": 7,
                     "Race Fastest Lap": "01:28:18"}
    assert records[1]["Race Name"] is None and records[1]["Race Date"] == "2019-03-31T00:00:00.000"
    assert records[1]["Race Winning DriverID"] == 9 and records[1]["Race Fastest Lap"] is None
    back = yearly_json.read_yearly_json(spark, out).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in back] == [1, 2, 3, 4]
    assert back[0]["race_fastest_lap"] == "01:28:18"
    rejected = spark.read.parquet(f"{scratch}/rejected").select("file_id", "reason")
    assert rejected.where(F.col("file_id") == 11).first()["reason"] == "column_count"


def test_csv_folder_reads_like_landed_rows(spark, scratch):
    folder = f"{scratch}/landing/races"
    os.makedirs(f"{folder}/2019")
    bodies = {fid: body for fid, _, dataset, body in FILES if dataset == "races"}
    for fid, body in bodies.items():
        with open(f"{folder}/2019/f{fid}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    files = landing.read_csv_folder(spark, folder, "races")
    assert files.count() == len(bodies)
    by_name = {r["path"].rsplit("/", 1)[1]: r for r in landing.check_contract(files, "races").collect()}
    assert by_name["f1.csv"]["reason"] == "ok" and by_name["f1.csv"]["records"] == 3
    assert by_name["f8.csv"]["reason"] == "extra_fields"
    assert by_name["f6.csv"]["reason"] == "column_count" and by_name["f6.csv"]["n_columns"] == 0
    assert landing.scan_records(files, "races").count() == 7


def test_missing_csv_folder(spark, scratch):
    import pytest
    empty = landing.read_csv_folder(spark, f"{scratch}/absent", "races", missing_ok=True)
    assert empty.count() == 0 and empty.columns == ["file_id", "path", "dataset", "landed_at", "body"]
    with pytest.raises(Exception):
        landing.read_csv_folder(spark, f"{scratch}/absent", "races").count()
