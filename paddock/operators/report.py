"""Per-race report: winner and fastest lap, built from clean races and results.

Plan shape, chosen for data where one race may hold a large share of all
results:

* Results are reduced **before** any shuffle join: one aggregate keyed by
  ``(raceId, winning driver or null)`` yields, per race, the count of each
  position-1 driver and the minimum lap.  Partial aggregation runs on the map
  side, so a race with a huge field shuffles one row per task, not its rows.
* Races are reduced to their distinct versions ``(raceId, name, round,
  date_time)`` with ``k``, the number of calendar rows of the id.
* Only those per-race tables are joined; the row multiplicity the report
  requires (``k`` copies of each winning row) is restored with ``explode``.

The results table is read once: both per-race tables derive from the same
aggregate, whose shuffle Spark reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.rules import lap_from_key, lap_key

RACE_COLUMNS = ("raceId", "year", "round", "name", "date", "time")
RESULT_COLUMNS = ("resultId", "raceId", "driverId", "position", "fastestLapTime")
JOINED_COLUMNS = RACE_COLUMNS + RESULT_COLUMNS[:1] + RESULT_COLUMNS[2:]

REPORT_COLUMNS = ("raceId", "race_name", "race_round", "race_date",
                  "race_winning_driverid", "race_fastest_lap")

#: Key names of the published yearly files, per report column, in file order.
PUBLISHED_KEYS = {
    "race_name": "Race Name",
    "race_round": "Race Round",
    "race_date": "Race Date",
    "race_winning_driverid": "Race Winning DriverID",
    "race_fastest_lap": "Race Fastest Lap",
}

#: Column renames of the report in the specified style, and its key names per report column.
SPECIFIED_RENAMES = {
    "race_date": "race_datetime",
    "race_winning_driverid": "race_winning_driver_id",
}
SPECIFIED_KEYS = {
    "race_name": "Race Name",
    "race_round": "Race Round",
    "race_date": "Race Datetime",
    "race_winning_driverid": "Race Winning driverId",
    "race_fastest_lap": "Race Fastest Lap",
}


def _is_winner() -> Column:
    return F.col("position") == F.lit(1.0)


def compose_timestamp(races: DataFrame) -> DataFrame:
    """Add ``date_time``: the clean ``date`` at the ``HH:mm:ss`` start ``time``.

    The value is a TIMESTAMP_NTZ assembled from its parts, so no session time
    zone can shift it.
    """
    t = F.col("time")
    return races.withColumn(
        "date_time",
        F.make_timestamp_ntz(
            F.year("date"), F.month("date"), F.dayofmonth("date"),
            F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
        ),
    )


def join_full_outer(races: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join of clean races and clean results on ``raceId``.

    Written as *results LEFT JOIN races* plus *races with no result*.  The
    results side is the large, skewed one; as the preserved side of a left
    join, adaptive execution may split its hot partitions, which it cannot do
    for a full outer join.  Races without results are found against the
    distinct result race ids (a one-column scan, aggregated map-side).
    Non-key columns present on both sides get ``_race`` and ``_result``
    suffixes.
    """
    shared = (set(races.columns) & set(results.columns)) - {"raceId"}
    races = races.withColumnsRenamed({c: f"{c}_race" for c in shared})
    results = results.withColumnsRenamed({c: f"{c}_result" for c in shared})
    # Races are looked up in memory, so the results of a race, however many, are never sorted.
    with_race = results.join(races.hint("shuffle_hash"), "raceId", "left")
    result_ids = results.select("raceId").distinct()
    lonely = races.join(result_ids, "raceId", "left_anti")
    race_cols = [c for c in races.columns if c != "raceId"]
    result_cols = [c for c in results.columns if c != "raceId"]
    ordered = ["raceId", *race_cols, *result_cols]
    return with_race.select(*ordered).unionByName(lonely, allowMissingColumns=True).select(*ordered)


def filter_winners(joined: DataFrame) -> DataFrame:
    """Joined rows whose position is exactly 1 (ties all kept; not a ranking)."""
    return joined.where(_is_winner())


def distinct_races(races: DataFrame) -> DataFrame:
    """Each distinct version ``(raceId, name, round, date_time)`` of the clean races."""
    if "date_time" not in races.columns:
        races = compose_timestamp(races)
    return races.select("raceId", "name", "round", "date_time").distinct()


def fastest_lap(races: DataFrame, results: DataFrame, style: str = "observed") -> DataFrame:
    """Smallest lap per race id found in either input; null when it has no lap.

    Laps of one style have a fixed width, so the smallest text is the shortest
    lap.  No join is needed: race ids are unioned with the result laps and one
    map-side-combined aggregate takes the minimum, on the lap's integer key so
    the aggregation is a hash aggregation.
    """
    ids = races.select("raceId", F.lit(None).cast("long").alias("_lap"))
    laps = results.select("raceId", lap_key("fastestLapTime").alias("_lap"))
    return (ids.unionByName(laps).groupBy("raceId")
            .agg(F.min("_lap").alias("_lap"))
            .select("raceId", lap_from_key("_lap", style).alias("fastest_lap")))


def _per_race_results(results: DataFrame) -> DataFrame:
    """One row per (raceId, position-1 driver or null): its row count and minimum lap key."""
    winner = F.when(_is_winner(), F.col("driverId"))
    return results.groupBy("raceId", winner.alias("_winner")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(lap_key("fastestLapTime")).alias("_lap"),
    )


def _winners_and_lap(results: DataFrame, style: str) -> DataFrame:
    """Per race id: one row per winning driver with its row count ``_w``, or one null row.

    Results are read once.  Their aggregate per (race, winner) is tiny next to
    the results, and a window over it per race adds the race's fastest lap and
    whether it has any winner, so no second pass over the results is needed.
    """
    race = Window.partitionBy("raceId")
    per = _per_race_results(results).select(
        "*",
        F.min("_lap").over(race).alias("_race_lap"),
        F.max(F.col("_winner").isNotNull()).over(race).alias("_has_winner"),
    )
    return (per.where(F.col("_winner").isNotNull() | ~F.col("_has_winner"))
            .select("raceId", F.col("_winner").alias("driverId"),
                    F.when(F.col("_winner").isNotNull(), F.col("_rows")).alias("_w"),
                    lap_from_key("_race_lap", style).alias("fastestLapTime")))


def _race_versions(races: DataFrame) -> DataFrame:
    """Distinct race versions, each with ``_k``: the clean calendar rows of its id."""
    if "date_time" not in races.columns:
        races = compose_timestamp(races)
    versions = races.groupBy("raceId", "name", "round", "date_time").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return versions.withColumn("_k", F.sum("_n").over(Window.partitionBy("raceId"))).drop("_n")


#: Largest array one row expands into while restoring the report's multiplicity.
COPY_CHUNK = 4096


def _repeat_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Each row ``copies`` times, in chunks of at most :data:`COPY_CHUNK` copies.

    Two explodes keep every generated array bounded, however many copies a row
    needs, and the count stays a BIGINT until it is split.
    """
    n = copies.cast("long")
    chunks = F.when(n > 0, F.sequence(F.lit(0).cast("long"),
                                      F.floor((n - 1) / COPY_CHUNK).cast("long")))
    rows = rows.withColumn("_n", n).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_n") - F.col("_chunk") * COPY_CHUNK)
    return (rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size.cast("int"))))
            .drop("_n", "_chunk", "_copy"))


def _attach(races: DataFrame, results: DataFrame, with_lap: bool,
            style: str = "observed") -> DataFrame:
    rows = _race_versions(races).join(_winners_and_lap(results, style), "raceId", "left")
    copies = F.when(F.col("driverId").isNull(), F.lit(1)).otherwise(
        F.col("_w").cast("long") * F.col("_k").cast("long"))
    rows = _repeat_rows(rows, copies)
    cols = ["raceId", "name", "round", "date_time", "driverId"]
    return rows.select(*cols, *(["fastestLapTime"] if with_lap else []))


def attach_winner(races: DataFrame, results: DataFrame) -> DataFrame:
    """Each distinct race version with its position-1 drivers.

    With ``k`` clean calendar rows and ``w`` winning results for an id, a
    version gives ``k * w`` rows (ties and repeats kept), or one row with a
    null ``driverId`` when the race has no winner.
    """
    return _attach(races, results, with_lap=False)


def attach_fastest_lap(races: DataFrame, results: DataFrame, style: str = "observed") -> DataFrame:
    """:func:`attach_winner` plus each race's fastest lap (many-to-one).

    ``style`` is the lap style the results were cleaned with.
    """
    return _attach(races, results, with_lap=True, style=style)


def race_report(races: DataFrame, results: DataFrame, style: str = "observed") -> DataFrame:
    """The race report: per distinct race version, its winner(s) and fastest lap.

    ``races`` and ``results`` are the clean tables.  Results whose race id has
    no clean race are left out; races without results keep one row with a
    null winner and lap.  ``style`` is the lap style the results were cleaned
    with.
    """
    return attach_fastest_lap(races, results, style).select(
        "raceId",
        F.col("name").alias("race_name"),
        F.col("round").alias("race_round"),
        F.col("date_time").alias("race_date"),
        F.col("driverId").alias("race_winning_driverid"),
        F.col("fastestLapTime").alias("race_fastest_lap"),
    )


def project_report(report: DataFrame) -> DataFrame:
    """The five published columns of the report, in file order, without ``raceId``."""
    return report.select(
        F.col("race_name").cast("string"),
        F.col("race_round").cast("long"),
        F.col("race_date").cast("timestamp_ntz"),
        F.col("race_winning_driverid").cast("long"),
        F.col("race_fastest_lap").cast("string"),
    )


def specified_style(report: DataFrame) -> DataFrame:
    """Rename a report's columns to the brief's style (laps come from the cleaner's style)."""
    return report.withColumnsRenamed(SPECIFIED_RENAMES)


def split_by_year(report: DataFrame) -> DataFrame:
    """Tag each report row with ``year``: the calendar year of ``race_date``."""
    return report.select(F.year("race_date").alias("year"), *report.columns)


def report_years(report: DataFrame) -> DataFrame:
    """The distinct calendar years of ``race_date``, ascending."""
    return report.select(F.year("race_date").alias("year")).distinct().orderBy("year")
