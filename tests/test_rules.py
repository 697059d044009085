"""Column rules on hand-built values, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.functions.rules import (
    date_rule, integer_rule, lap_clock, lap_duration, lap_millis, number_rule, time_rule,
)


def _apply(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_integer_rule(spark):
    cases = {
        "12": 12, " 12 ": 12, "\t7\n": 7, "30.0": 30, "30.7": 30, "-30.7": -30, "+5": 5,
        ".5": 0, "5.": 5, "1e3": 1000, "1.5E1": 15, "9007199254740993": 9007199254740993,
        "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
        "": None, "x": None, "TBD": None, "NaN": None, "inf": None, "1d": None,
        "1f": None, "1 2": None, "0x10": None, "\\N": None, None: None,
        "-": None, "+": None, ".": None, "-.5": 0, "-0": 0, "1:2": None, "12.x": None,
        "-9223372036854775808": -9223372036854775808, "-9223372036854775808.9": -9223372036854775808,
        "1e30": None, "9" * 40: None, "\u0663": None,
    }
    assert _apply(spark, integer_rule, list(cases)) == list(cases.values())


@pytest.mark.parametrize("end", ["\u2028", "\u2029", "\x85", "\x00", "\x7f", "\u00a0"])
def test_other_line_ends_and_control_characters_are_junk(spark, end):
    for rule in (integer_rule, number_rule):
        for text in ("12", "12.5", "1e3", "9" * 18):
            assert _apply(spark, rule, [text + end, end + text]) == [None, None]


def test_number_rule(spark):
    cases = {"3": 3.0, "3.0": 3.0, " 2.5 ": 2.5, "-1e2": -100.0, "DNF": None, "R": None,
             "\\N": None, "NA": None, "nan": None, "inf": None, "1d": None, "1e400": None,
             "": None, None: None}
    assert _apply(spark, number_rule, list(cases)) == list(cases.values())


def test_date_rule(spark):
    import datetime as dt
    cases = {"2019-03-07": dt.date(2019, 3, 7), "2019-3-7": dt.date(2019, 3, 7),
             "2020-02-29": dt.date(2020, 2, 29), "2019-02-30": None, "2019/03/07": None,
             "invalid_date": None, "TBA": None, "2019-03-07 junk": None, "": None, None: None}
    assert _apply(spark, date_rule, list(cases)) == list(cases.values())


def test_time_rule(spark):
    cases = {"14:10:00": "14:10:00", "1:30:00": "01:30:00", "05:07": "05:07:00",
             "06:10:00Z": "06:10:00", "13:05:09.123456": "13:05:09", "2:30 PM": "14:30:00",
             "12:00 AM": "00:00:00", "12:15 PM": "12:15:00", "11:59:59 PM": "23:59:59",
             "25:00:00": None, "10:60:00": None, "13:00 PM": None, "null": None,
             "": None, "soon": None, None: None}
    assert _apply(spark, time_rule, list(cases)) == list(cases.values())


def test_lap_clock(spark):
    cases = {"01:28.3": "01:28:18", "1:29.708": "01:29:42", "1:30.000": "01:30:00",
             "0:59.99": "00:59:59", "1:45:00": "01:45:00", "01:30:00": "01:30:00",
             "23:59.9": "23:59:54", "24:00.0": None, "25:03.1": None, "1:65.0": None,
             "2019-03-07": None, "invalid_time": None, "\\N": None, "": None, None: None}
    assert _apply(spark, lap_clock, list(cases)) == list(cases.values())


def test_lap_duration(spark):
    cases = {"1:29.708": "01:29.7", "01:28.3": "01:28.3", "1:30.000": "01:30.0",
             "25:03.1": "25:03.1", "01:30:00": None, "1:30": None, "": None, None: None}
    assert _apply(spark, lap_duration, list(cases)) == list(cases.values())


def test_lap_millis(spark):
    cases = {"1:29.708": 89708, "1:29.7": 89700, "01:28.30": 88300, "24:00.0": None, "01:30:00": None,
             "1:29.7\n": None, "": None, None: None}
    assert _apply(spark, lap_millis, list(cases)) == list(cases.values())


def test_a_final_line_end_is_not_part_of_a_time_or_lap(spark):
    for rule, text in ((time_rule, "14:10:00"), (time_rule, "2:30 PM"), (lap_clock, "1:29.708"),
                       (lap_duration, "1:29.708"), (date_rule, "2019-03-07")):
        assert _apply(spark, rule, [text + "\n"]) == [None]


@pytest.mark.parametrize("rule", [lap_clock, lap_duration])
def test_lap_text_order_is_lap_order(spark, rule):
    laps = ["1:29.908", "1:29.7", "01:28.3", "0:59.99", "9:05.1", "10:00.0", "1:30.000"]
    out = _apply(spark, rule, laps)
    seconds = [int(x.split(":")[0]) * 60 + float(x.split(":")[1]) for x in laps]
    by_text = sorted(range(len(laps)), key=lambda i: out[i])
    assert [seconds[i] for i in by_text] == sorted(seconds)
    assert len(set(out)) == len(out)
    assert len({len(x) for x in out}) == 1
