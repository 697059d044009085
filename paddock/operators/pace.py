"""How much of a lap-time gap is the driver's, and how much the car's."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.rules import integer_rule
from paddock.sources.tables import dealt, stored

#: Teams whose effects are solved for together; their matrix has this many rows and columns at most.
MOST_TEAMS = 1_000


def lap_gaps(clean_races: DataFrame, clean_results: DataFrame, entries: DataFrame) -> DataFrame:
    """``raceId``, ``driverId``, ``constructorId`` and ``gap``: the driver's best lap behind the race's best, in percent.

    ``clean_results`` must hold laps in milliseconds.  A driver entered for several teams in a race counts for
    each of them, repeated entries count once.  Results are reduced to one lap per driver before they are joined.
    """
    laps = clean_results.where("fastestLapTime > 0").groupBy("raceId", "driverId").agg(F.min("fastestLapTime").alias("lap"))
    best = laps.groupBy("raceId").agg(F.min("lap").alias("best"))
    known = clean_races.select("raceId").distinct()
    ids = ["raceId", "driverId", "constructorId"]
    listed = dealt(entries.select(*[integer_rule(c).alias(c) for c in ids]).dropna(), entries, *ids).distinct()
    return (listed.join(laps, ["raceId", "driverId"]).join(best.join(known, "raceId", "left_semi").hint("shuffle_hash"), "raceId")
            .select("raceId", "driverId", "constructorId", (100 * (F.col("lap") / F.col("best") - 1)).alias("gap")))


def driver_car_effects(gaps: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Split the gaps of :func:`lap_gaps` into an effect of each driver and one of each team.

    The effects, with a common level ``m``, minimise the squared errors of ``gap = m + driver + team`` plus
    ``penalty`` times the squared effects.  So they sum to 0 per kind, and rarely seen drivers and teams stay near 0.
    One row per ``kind`` (``driver`` or ``constructor``) and ``id``, with its number of ``observations``; negative
    effects are faster.  No gaps give no rows.

    Spark reduces the gaps to one row per driver with a sum for each of their teams.  For given team effects, each
    driver's effect is a plain mean, so drivers can be eliminated: what is left is one equation per team, whose
    coefficients are sums over drivers.  Only those coefficients reach the Spark driver; more than ``MOST_TEAMS``
    teams raise a ``ValueError``.
    """
    pairs = gaps.groupBy("driverId", "constructorId").agg(F.count("*").alias("n"), F.sum("gap").alias("total"))
    own = F.struct(F.col("constructorId").alias("team"), "n", "total")
    drivers = stored(pairs.groupBy("driverId").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                                   F.collect_list(own).alias("teams")), "driver-gaps")
    # The level takes part like a team without an id that everyone drives for.
    level = F.struct(F.lit(None).cast("bigint").alias("team"), "n", "total")
    mean = F.col("total") / (F.col("n") + penalty)
    terms = drivers.select((1 / (F.col("n") + penalty)).alias("share"), mean.alias("mean"), F.concat(F.array(level), "teams").alias("terms"))
    terms = terms.select("share", "mean", "terms", F.explode("terms").alias("a"))
    sums = terms.groupBy("a.team").agg(F.sum("a.n").alias("n"), F.sum(F.col("a.total") - F.col("a.n") * F.col("mean")).alias("right"))
    sums = sums.orderBy(F.col("team").asc_nulls_first()).limit(MOST_TEAMS + 2).collect()
    if len(sums) > MOST_TEAMS + 1:
        raise ValueError(f"more than {MOST_TEAMS} teams")
    schema = "kind STRING, id BIGINT, observations BIGINT, effect DOUBLE"
    if not sums:
        return gaps.sparkSession.createDataFrame([], schema)
    shared = (terms.select("share", "a", F.explode("terms").alias("b")).groupBy(F.col("a.team").alias("a"), F.col("b.team").alias("b"))
              .agg(F.sum(F.col("a.n") * F.col("b.n") * F.col("share")).alias("n")).collect())

    place = {row["team"]: k for k, row in enumerate(sums)}
    counts = np.array([row["n"] for row in sums], float)
    matrix = np.diag(counts + penalty)
    matrix[0, :] = matrix[:, 0] = counts
    for row in shared:
        matrix[place[row["a"]], place[row["b"]]] -= row["n"]
    solved = np.linalg.solve(matrix, np.array([row["right"] for row in sums])).tolist()

    teams = gaps.sparkSession.createDataFrame(
        [("constructor", row["team"], row["n"], effect) for row, effect in zip(sums[1:], solved[1:])], schema)
    effects = F.broadcast(teams.select(F.col("id").alias("team"), F.col("effect").alias("car")))  # at most MOST_TEAMS rows
    cars = (drivers.select("driverId", "n", "total", F.explode("teams").alias("own")).join(effects, F.col("own.team") == F.col("team"))
            .groupBy("driverId", "n", "total").agg(F.sum(F.col("own.n") * (F.col("car") + solved[0])).alias("expected")))
    return cars.select(F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.col("n").alias("observations"),
                       ((F.col("total") - F.col("expected")) / (F.col("n") + penalty)).alias("effect")).unionByName(teams)
