"""Season standings drawn from the clean tables: who won, who set the fastest lap, who kept pace.

Results are read once and first reduced to one row per (race, driver) with a
map-side-combined aggregate, so a driver's repeated rows are combined before
the shuffle.  Their ``fastestLapTime`` must be in milliseconds (the lap style
``milliseconds``): the published lap forms are cut, and would tie laps that differ.

Both standings take each race's best lap as a grouped minimum over that
reduced table, joined back on the race id.  Both sides of the join come from
the same per-driver aggregate, so they share its shuffle and results are read
once, and a race with a very large field is never gathered into one task: the
grouped minimum combines map-side, the small per-race side is broadcast when
adaptive execution measures it small, and otherwise the skew-join split
divides the large race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def driver_season_wins(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Per season year and driver: races won and races where they set the fastest lap.

    A race is won by each driver with a position-1 result; the fastest lap is
    credited to every driver whose lap equals the race's smallest lap, so ties
    credit all of them.  The season is the calendar year of the race date (the
    year that names the race's yearly file); a race id dated in two years
    counts in both.  Results whose race is unknown count nowhere.  Each race
    counts at most once per driver, however many result rows the driver has.
    """
    per = clean_results.groupBy("raceId", "driverId").agg(
        F.max(F.col("position") == F.lit(1.0)).alias("_won"),
        F.min("fastestLapTime").alias("_lap"),
    )
    # The filter keeps every row with a lap, so the minimum is unchanged; naming
    # both aggregates keeps them in this branch, so it shares the shuffle above.
    best = (per.where(F.col("_lap").isNotNull() | F.col("_won").isNotNull())
            .groupBy("raceId").agg(F.min("_lap").alias("_best")))
    years = clean_races.select("raceId", F.year("date").alias("year")).distinct()
    credited = (per.join(best, "raceId", "left")
                .select("raceId", "driverId",
                        F.coalesce("_won", F.lit(False)).alias("_won"),
                        F.coalesce(F.col("_lap") == F.col("_best"), F.lit(False)).alias("_fast"))
                .where(F.col("_won") | F.col("_fast")))
    return (credited.join(years, "raceId", "inner")
            .groupBy("year", "driverId")
            .agg(F.count_if("_won").alias("wins"), F.count_if("_fast").alias("fastest_laps")))


#: Default margin, in seconds, within which a driver's best lap counts as on the race's pace.
LAP_MARGIN_SECONDS = 1.0


def driver_lap_consistency(clean_races: DataFrame, clean_results: DataFrame,
                           margin_seconds: float = LAP_MARGIN_SECONDS) -> DataFrame:
    """Per season year and driver: how often their best lap is near the race's best.

    For each race and driver the driver's best lap is compared with the best
    lap of the whole race.  Returns the races where the driver has a lap, the
    races where the gap is at most ``margin_seconds``, their share, and the
    mean gap in seconds.  Seasons, unknown races and repeated rows are treated
    as in :func:`driver_season_wins`; results without a readable lap count
    nowhere.

    The race's best lap is a grouped minimum, which combines map-side, and is
    joined back on the race id; adaptive execution splits the partitions of a
    race with a very large field on the per-driver side.
    """
    per = (clean_results.where(F.col("fastestLapTime").isNotNull())
           .groupBy("raceId", "driverId")
           .agg(F.min("fastestLapTime").alias("_lap")))
    best = per.groupBy("raceId").agg(F.min("_lap").alias("_best"))
    years = clean_races.select("raceId", F.year("date").alias("year")).distinct()
    gaps = (per.join(best, "raceId").join(years, "raceId")
            .select("year", "driverId", (F.col("_lap") - F.col("_best")).alias("_gap")))
    within = F.col("_gap") <= F.lit(margin_seconds * 1000)
    return (gaps.groupBy("year", "driverId")
            .agg(F.count(F.lit(1)).alias("races_with_lap"),
                 F.count_if(within).alias("races_within_margin"),
                 (F.sum("_gap") / F.lit(1000.0) / F.count(F.lit(1))).alias("mean_gap_seconds"))
            .select("year", "driverId", "races_with_lap", "races_within_margin",
                    (F.col("races_within_margin") / F.col("races_with_lap"))
                    .alias("share_within_margin"),
                    "mean_gap_seconds"))
