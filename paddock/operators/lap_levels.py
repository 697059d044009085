"""How fast laps are at each event and season, and when that level changed.

Laps are the drivers' best laps in milliseconds (the lap style ``milliseconds``).  An event is a race name
without spaces around it; a race with several names counts for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.championship import race_seasons
from paddock.sources.tables import read_written

#: Size of the quantile sketches: ranks are off by about a quarter of a percent.
SKETCH_SIZE = 1024
_SUMMARY_SCHEMA = "event STRING, season BIGINT, laps BIGINT, sketch BINARY, load INT"


def race_events(clean_races: DataFrame) -> DataFrame:
    """Each race id with its season and every event it names."""
    return (clean_races.select("raceId", F.trim("name").alias("event")).where("event != ''").distinct()
            .join(race_seasons(clean_races).select("raceId", "season"), "raceId"))


def add_laps(clean_races: DataFrame, clean_results: DataFrame, path: str, load: int) -> None:
    """Add a load of results to the lap summaries stored at ``path``.

    A summary is a count and a quantile sketch per event and season; earlier loads are not read.  Each load has
    its own number: repeating one replaces what it added before.
    """
    # Sketched per race first, so that a race with very many results is one row when it meets the calendar.
    per_race = (clean_results.where("fastestLapTime is not null").groupBy("raceId")
                .agg(F.count("*").alias("laps"), F.kll_sketch_agg_bigint("fastestLapTime", SKETCH_SIZE).alias("sketch")))
    (per_race.join(race_events(clean_races), "raceId").groupBy("event", "season")
     .agg(F.sum("laps").alias("laps"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/load={load}"))


def lap_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """The 10th, 50th and 90th percentile of the laps per event and season, over all loads stored at ``path``.

    Each is a lap that was driven, and its rank is off by less than 1 % of the laps.
    """
    every = (read_written(spark, path, _SUMMARY_SCHEMA).groupBy("event", "season")
             .agg(F.sum("laps").alias("laps"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    return every.select("event", "season", "laps", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_ms") for p in (10, 50, 90)])


def level_runs(levels: list[float], penalty: float) -> list[tuple[int, int]]:
    """Cut ``levels`` into runs, each as its first place and the place after its last.

    The cut has the least sum of squared distances from the runs' means plus ``penalty`` for each run.
    """
    middle = sum(levels) / len(levels)
    sums, squares = [0.0], [0.0]
    for level in levels:
        sums.append(sums[-1] + level - middle)
        squares.append(squares[-1] + (level - middle) ** 2)
    best = [(0.0, 0)]  # for each place: the least cost up to it, and where its last run starts
    for end in range(1, len(levels) + 1):
        best.append(min((best[start][0] + penalty + squares[end] - squares[start]
                         - (sums[end] - sums[start]) ** 2 / (end - start), start) for start in range(end)))
    runs, end = [], len(levels)
    while end:
        runs.append((best[end][1], end))
        end = best[end][1]
    return runs[::-1]


def lap_time_shifts(clean_races: DataFrame, clean_results: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Runs of seasons in which an event's shortest lap kept its level, and the change from the run before.

    Levels are compared in percent: as 100 times the logarithm of each season's shortest lap.  A higher
    ``penalty`` gives fewer runs.  Seasons without a lap are passed over; laps of no length don't count.
    """
    per_race = (clean_results.where("fastestLapTime > 0").groupBy("raceId").agg(F.min("fastestLapTime").alias("lap")))
    seasons = (per_race.join(race_events(clean_races), "raceId").groupBy("event", "season").agg(F.min("lap").alias("lap")))

    # An event's list is as long as the calendar has years.
    events = seasons.groupBy("event").agg(F.array_sort(F.collect_list(F.struct("season", "lap"))).alias("laps"))

    def runs(event: str, laps: list) -> Iterator[tuple]:
        years, levels, before = [x["season"] for x in laps], [100 * math.log(x["lap"]) for x in laps], None
        for first, end in level_runs(levels, penalty):
            level = math.exp(sum(levels[first:end]) / (end - first) / 100)
            yield event, years[first], years[end - 1], end - first, level, None if before is None else 100 * (level / before - 1)
            before = level

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [run for event, laps in zip(batch["event"], batch["laps"]) for run in runs(event, laps)]
            yield pd.DataFrame(found, columns=["event", "first_season", "last_season", "seasons", "level_ms", "change_percent"])

    return events.mapInPandas(
        cut, "event STRING, first_season BIGINT, last_season BIGINT, seasons BIGINT, level_ms DOUBLE, change_percent DOUBLE")
