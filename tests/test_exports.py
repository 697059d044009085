"""CSV exports read from their path, on files that the tests write."""

from __future__ import annotations

import json
import os

import pytest

from paddock.plans import pipeline
from paddock.sources import exports

HEADER = "driverId,resultId,raceId,position,fastestLapTime\n"


def export(folder: str, *texts: str) -> str:
    os.makedirs(folder)
    for n, text in enumerate(texts):
        with open(f"{folder}/part-{n}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_records_are_bound_by_name_and_kept_exactly(spark, scratch):
    # Made-up records: padded text, null tokens, a short record, a record of nulls only and a repeat.
    path = export(f"{scratch}/in", HEADER + ' 7 ,1,NaN,"a ""b"", c",é\n8,2\n,,,,\n,"",null,NA,\n', HEADER.replace("\n", "\r\n") + "8,2,,,\r\n")
    got = exports.load_export(spark, path, "results", f"{scratch}/table")
    assert rows(got) == sorted([("1", None, " 7 ", 'a "b", c', "é"), ("2", None, "8", None, None), (None,) * 5,
                                (None,) * 5, ("2", None, "8", None, None)], key=repr)


def test_quoted_fields_may_hold_line_ends(spark, scratch):
    text = HEADER + '7,1,3,"one\ntwo, ""three""\n",x\n8,2,3,1,y\n'
    got = exports.read_export(spark, export(f"{scratch}/in", text), "results")
    assert rows(got) == [("1", "3", "7", 'one\ntwo, "three"\n', "x"), ("2", "3", "8", "1", "y")]


@pytest.mark.parametrize("text", ["", "raceid,resultId,driverId,position,fastestLapTime\n1,2,3,4,5\n",
                                  "resultId,driverId,position,fastestLapTime\n1,2,3,4\n",
                                  "resultId,resultId,driverId,position,fastestLapTime\n1,2,3,4,5\n"])
def test_other_headers_are_refused(spark, scratch, text):
    with pytest.raises(ValueError, match="columns"):
        exports.load_export(spark, export(f"{scratch}/in", text), "results", f"{scratch}/table")
    assert not os.path.exists(f"{scratch}/table")


def test_a_record_longer_than_the_header_loads_nothing(spark, scratch):
    path = export(f"{scratch}/in", HEADER + '7,1,3,"1,5",x\n8,2,3,1,y,z\n')
    with pytest.raises(Exception, match="more fields than the header"):
        exports.load_export(spark, path, "results", f"{scratch}/table")
    assert not os.path.exists(f"{scratch}/table/_SUCCESS")
    with pytest.raises(Exception, match="more fields than the header"):
        exports.read_export(spark, path, "results").select("raceId").collect()


def test_two_exports_become_yearly_files(spark, scratch):
    races = export(f"{scratch}/races", 'raceId,year,round,name,date,time\n1,2020,1,"Alpine, Cup",2020-03-01,12:00\n2,2021,1,B,2021-03-01,\n')
    results = export(f"{scratch}/results", HEADER + "7,1,1,1,1:29.708\n8,2,1,2,1:28.3\n")
    assert sorted(pipeline.csv_exports_to_yearly_json(spark, races, results, f"{scratch}/out")) == [2020, 2021]
    with open(f"{scratch}/out/stats_2020.json", encoding="utf-8") as file:
        assert json.load(file) == [{"Race Name": "Alpine, Cup", "Race Round": 1, "Race Date": "2020-03-01T12:00:00.000",
                                    "Race Winning DriverID": 7, "Race Fastest Lap": "01:28:18"}]
