"""Data-quality reports over the clean tables.

Every report here reduces the large, skewed results table to one row per race
(or per race and value) with a map-side-combined aggregate *before* it meets
any other table, so a race holding a large share of all results costs one row
per task in the shuffle.  Joins then run between per-race tables; adaptive
execution broadcasts a side only when its measured size is below the
broadcast threshold and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.report import compose_timestamp

_RESULT_VALUES = ("resultId", "raceId", "driverId", "position", "fastestLapTime")


def _race_ids(clean_races: DataFrame) -> DataFrame:
    return clean_races.select("raceId").distinct()


def _is_winner():
    return F.col("position") == F.lit(1.0)


def orphan_results(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Clean results whose ``raceId`` matches no clean race row, repeats kept."""
    return clean_results.join(_race_ids(clean_races), "raceId", "left_anti").select(*_RESULT_VALUES)


def races_without_results(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Distinct clean race ids that no clean result refers to, with their earliest date."""
    result_ids = clean_results.select("raceId").distinct()
    return (clean_races.groupBy("raceId").agg(F.min("date").alias("first_date"))
            .join(result_ids, "raceId", "left_anti"))


def per_race_results(clean_results: DataFrame) -> DataFrame:
    """One row per race id of the results: rows, position-1 rows, best position, laps recorded."""
    return clean_results.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if(_is_winner()).alias("winning_rows"),
        F.min("position").alias("best_position"),
        F.count("fastestLapTime").alias("laps"),
    )


def race_field_summary(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Per known race id: its result rows, classified and unclassified rows, drivers and laps.

    A classified row has a position; an unclassified one has none.  Races
    without any clean result keep a row of zeros, so an export that lost a
    race's results shows up as a zero field next to its neighbours.
    """
    stats = clean_results.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count("position").alias("classified_rows"),
        F.count_distinct("driverId").alias("drivers"),
        F.count("fastestLapTime").alias("laps_recorded"),
    )
    zero = F.lit(0).cast("long")
    return _race_ids(clean_races).join(stats, "raceId", "left").select(
        "raceId",
        F.coalesce("result_rows", zero).alias("result_rows"),
        F.coalesce("classified_rows", zero).alias("classified_rows"),
        (F.coalesce("result_rows", zero) - F.coalesce("classified_rows", zero))
        .alias("unclassified_rows"),
        F.coalesce("drivers", zero).alias("drivers"),
        F.coalesce("laps_recorded", zero).alias("laps_recorded"),
    )


def races_without_winner(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Known races with results but no position-1 row, with their best recorded position."""
    stats = per_race_results(clean_results).where(F.col("winning_rows") == 0)
    return (stats.join(_race_ids(clean_races), "raceId", "left_semi")
            .select("raceId", "result_rows", "best_position"))


def multi_winner_races(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Known races with two or more position-1 rows, and their drivers in ascending order."""
    winners = (clean_results.where(_is_winner()).groupBy("raceId")
               .agg(F.count(F.lit(1)).alias("winning_rows"),
                    F.sort_array(F.collect_list("driverId")).alias("drivers"))
               .where(F.col("winning_rows") >= 2))
    return winners.join(_race_ids(clean_races), "raceId", "left_semi")


def duplicate_race_ids(clean_races: DataFrame) -> DataFrame:
    """Race ids on two or more clean calendar rows, with their number of distinct versions."""
    versions = clean_races.groupBy("raceId", "name", "round", "date", "time").agg(
        F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("raceId")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def duplicate_result_rows(raw_results: DataFrame) -> DataFrame:
    """Raw result rows delivered two or more times, exactly as delivered, with their copies."""
    return (raw_results.groupBy(*_RESULT_VALUES).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def reused_result_ids(clean_results: DataFrame) -> DataFrame:
    """Result ids used by two or more different clean rows."""
    versions = clean_results.groupBy(*_RESULT_VALUES).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("resultId")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def year_date_mismatch(clean_races: DataFrame) -> DataFrame:
    """Clean race rows whose season differs from the calendar year of their date."""
    report_year = F.year("date")
    return (clean_races.where(F.col("year") != report_year)
            .select("raceId", "year", "date", report_year.alias("report_year")))


def join_coverage_counts(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """One row of counts on how races and results match and how the report comes out.

    Nothing is joined row by row: both sides are first reduced to one row per
    race id (calendar rows ``k``, distinct versions ``d``; result rows ``n``,
    position-1 rows ``w``, fastest lap), and every count follows from those
    per-race figures.  The full join has ``k * n`` rows for a shared id, and
    the report ``d * max(1, k * w)``.
    """
    races = compose_timestamp(clean_races)
    versions = races.groupBy("raceId", "name", "round", "date_time").agg(
        F.count(F.lit(1)).alias("_n"))
    per_race = versions.groupBy("raceId").agg(
        F.sum("_n").cast("long").alias("k"), F.count(F.lit(1)).alias("d"))
    results = per_race_results(clean_results).select(
        "raceId", F.col("result_rows").alias("n"), F.col("winning_rows").alias("w"),
        "laps")
    both = per_race.join(results, "raceId", "full")
    k = F.coalesce(F.col("k"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    w = F.coalesce(F.col("w"), F.lit(0))
    known = F.col("k").isNotNull()
    report_rows = F.when(known, F.col("d") * F.greatest(F.lit(1), k * w))
    return both.agg(
        F.coalesce(F.sum(F.when(known & (n > 0), k * n).otherwise(k + n)), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum(k * n), F.lit(0)).cast("long").alias("matched_rows"),
        F.count_if(known & (n == 0)).alias("races_without_results"),
        F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).cast("long").alias("results_without_race"),
        F.coalesce(F.sum(report_rows), F.lit(0)).cast("long").alias("report_rows"),
        F.coalesce(F.sum(F.when(known & (w == 0), F.col("d"))), F.lit(0)).cast("long")
        .alias("null_winner_rows"),
        F.coalesce(F.sum(F.when(known & (F.coalesce(F.col("laps"), F.lit(0)) == 0),
                                report_rows)), F.lit(0)).cast("long").alias("null_lap_rows"),
        F.count_if(report_rows > 1).alias("multi_row_races"),
    )


def yearly_report_summary(by_year: DataFrame) -> DataFrame:
    """Per report year: records, distinct races, records without winner or lap, multi-row races."""
    per_race = by_year.groupBy("year", "raceId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("race_winning_driverid").isNull()).alias("nw"),
        F.count_if(F.col("race_fastest_lap").isNull()).alias("nl"),
    )
    return per_race.groupBy("year").agg(
        F.sum("n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("races"),
        F.sum("nw").cast("long").alias("null_winner_records"),
        F.sum("nl").cast("long").alias("null_lap_records"),
        F.count_if(F.col("n") > 1).alias("multi_row_races"),
    )
