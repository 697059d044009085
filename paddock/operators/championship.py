"""Championships and careers: standings, the title race, teammates, winning streaks, lap records.

Entries and results are first reduced to one row per race and driver, with a map-side-combined
aggregate, and only then joined or ordered: a race that holds a tenth of all rows leaves at most
one row per driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.rules import integer_rule, number_rule
from paddock.operators.report import compose_timestamp
from paddock.sources.tables import dealt, stored

#: Points are summed as decimals, so that halves and thirds add up exactly.
_POINTS = "decimal(28,9)"


def race_seasons(clean_races: DataFrame) -> DataFrame:
    """Per race id: its ``season``, the least year of its rows, and ``race_start``, the earliest start."""
    return (compose_timestamp(clean_races).groupBy("raceId")
            .agg(F.min("year").alias("season"), F.min("date_time").alias("race_start")))


def race_points(entries: DataFrame) -> DataFrame:
    """Points per race, driver and team of the raw entries; ids that don't read as integers are null.

    Every entry adds its points once; points that don't read as a number count as 0.
    """
    points = F.coalesce(number_rule("points").try_cast(_POINTS), F.lit(0).cast(_POINTS))
    ids = ["raceId", "driverId", "constructorId"]
    rows = entries.select(*[integer_rule(c).alias(c) for c in ids], points.alias("points")).where(F.col("raceId").isNotNull())
    return dealt(rows, entries, *ids).groupBy(*ids).agg(F.sum("points").alias("points"))


def season_standings(clean_races: DataFrame, entries: DataFrame) -> DataFrame:
    """Points and place of every driver and every team in each season.

    Entries of unknown races count nowhere.  An entry without a readable driver still counts for
    its team, and the other way round.  Equal points share a place.
    """
    competitor = F.inline(F.array(
        F.struct(F.lit("driver").alias("standing"), F.col("driverId").alias("competitor_id")),
        F.struct(F.lit("constructor").alias("standing"), F.col("constructorId").alias("competitor_id"))))
    totals = (race_points(entries).join(race_seasons(clean_races), "raceId")
              .select("season", "points", competitor).where(F.col("competitor_id").isNotNull())
              .groupBy("season", "standing", "competitor_id").agg(F.sum("points").alias("points")))
    place = F.rank().over(Window.partitionBy("season", "standing").orderBy(F.desc("points")))
    return totals.select("season", "standing", "competitor_id", F.col("points").cast("double").alias("points"),
                         place.cast("bigint").alias("place"))


def _running_totals(clean_races: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each driver's points after every race they entered, and the season's ``turns``: its race starts, numbered.

    Races that start at the same moment count together; only starts with an entry are turns.
    """
    moment = ["season", "race_start"]
    per = (race_points(entries).where(F.col("driverId").isNotNull()).join(race_seasons(clean_races), "raceId")
           .groupBy(*moment, "driverId").agg(F.sum("points").alias("race_points")))
    by_start = Window.partitionBy("season").orderBy("race_start")
    turns = per.select(*moment).distinct().withColumn("turn", F.row_number().over(by_start))
    driver = Window.partitionBy("season", "driverId")
    own = driver.orderBy("race_start")
    totals = per.join(turns, moment).withColumns({
        "points_to_date": F.sum("race_points").over(own.rowsBetween(Window.unboundedPreceding, 0)),
        "deducted": F.min("race_points").over(driver) < 0,
        "next_turn": F.lead("turn").over(own)})
    return totals, turns


def _highest_totals(totals: DataFrame, turns: DataFrame) -> DataFrame:
    """The highest of the running ``totals`` at every turn, as ``highest``; null before the first of them."""
    # A total that only grows is at most its driver's later ones, so the highest one so far counts.  The
    # few drivers who lost points have their total of the time repeated for each race until their next.
    last = turns.groupBy("season").agg(F.max("turn").alias("last_turn"))
    until = F.coalesce(F.col("next_turn") - 1, F.col("last_turn"))
    held = totals.join(last, "season").select(
        "season", "deducted", "points_to_date",
        F.explode(F.when(F.col("deducted"), F.sequence("turn", until)).otherwise(F.array("turn"))).alias("turn"))
    best = held.groupBy("season", "turn").agg(F.max(F.when(~F.col("deducted"), F.col("points_to_date"))).alias("_grown"),
                                              F.max(F.when(F.col("deducted"), F.col("points_to_date"))).alias("_held"))
    so_far = Window.partitionBy("season").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return (turns.select("season", "turn").join(best, ["season", "turn"], "left")
            .select("season", "turn", F.greatest(F.max("_grown").over(so_far), "_held").alias("highest")))


def championship_progress(clean_races: DataFrame, entries: DataFrame) -> DataFrame:
    """Each driver's points after every race they entered, and the gap to the season's leader then.

    Races that start at the same moment count together.  The leader is the driver with most points at
    that moment, whether or not they entered that race.  Deducted points count from the race whose
    entry carries them.
    """
    totals, turns = _running_totals(clean_races, entries)
    leaders = _highest_totals(totals, turns).withColumnRenamed("highest", "leader_points")
    gap = F.col("leader_points") - F.col("points_to_date")
    points = [F.col(c).cast("double").alias(c) for c in ("race_points", "points_to_date", "leader_points")]
    return totals.join(leaders, ["season", "turn"]).select(
        "season", "race_start", "driverId", *points, gap.cast("double").alias("gap_to_leader"))


def title_decider(clean_races: DataFrame, entries: DataFrame, most_points: int = 25) -> DataFrame:
    """The race after which each season's champion could no longer be caught.

    That is the first after which the champion's lead over every other driver exceeds ``most_points`` for
    each race of the calendar still to start.  Without such a race, and where several drivers share the
    title, ``decided_at``, ``races_left`` and ``lead`` are null.
    """
    totals, turns = _running_totals(clean_races, entries)
    by_points = Window.partitionBy("season").orderBy(F.desc("points_to_date"))
    final = totals.where("next_turn is null").withColumn("place", F.rank().over(by_points)).where("place = 1")
    champions = final.select("season", "driverId", F.col("points_to_date").alias("points"),
                             F.count("*").over(Window.partitionBy("season")).alias("sharing"))
    champion = champions.where("sharing = 1").select("season", "driverId")

    others = totals.join(champion, ["season", "driverId"], "left_anti").select(
        "season", "driverId", "turn", "next_turn", "deducted", "points_to_date")
    # Before their first race the others stand at 0.
    waiting = (others.groupBy("season", "driverId", "deducted").agg(F.min("turn").alias("next_turn")).where("next_turn > 1")
               .withColumns({"turn": F.lit(1), "points_to_date": F.lit(0).cast(_POINTS)}))
    rivals = _highest_totals(others.unionByName(waiting), turns)

    so_far = Window.partitionBy("season").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    own = totals.join(champion, ["season", "driverId"], "left_semi").select("season", "turn", "points_to_date")
    lead = F.coalesce(F.last("points_to_date", True).over(so_far), F.lit(0)) - F.coalesce("highest", F.lit(0))
    later = Window.partitionBy("season").orderBy(F.desc("race_start")).rowsBetween(Window.unboundedPreceding, -1)
    calendar = (race_seasons(clean_races).groupBy("season", "race_start").agg(F.count("*").alias("races"))
                .select("season", "race_start", F.coalesce(F.sum("races").over(later), F.lit(0)).alias("races_left")))
    decided = (turns.join(champion.select("season"), "season", "left_semi")
               .join(rivals, ["season", "turn"]).join(own, ["season", "turn"], "left")
               .withColumn("lead", lead).join(calendar, ["season", "race_start"])
               .where(F.col("lead") > F.col("races_left") * most_points)
               .groupBy("season").agg(F.min(F.struct("race_start", "races_left", "lead")).alias("at")))
    return champions.join(decided, "season", "left").select(
        "season", "driverId", F.col("points").cast("double").alias("points"), F.col("at.race_start").alias("decided_at"),
        F.col("at.races_left").alias("races_left"), F.col("at.lead").cast("double").alias("lead"))


def teammate_comparison(clean_races: DataFrame, clean_results: DataFrame, entries: DataFrame) -> DataFrame:
    """Per season, team and driver: the races against teammates, and those finished ahead of all of them.

    A driver's place is their best position in the race; who has none doesn't take part.  A best place
    that teammates share is ahead for nobody.
    """
    places = (clean_results.where(F.col("position").isNotNull())
              .groupBy("raceId", "driverId").agg(F.min("position").alias("place")))
    listed = race_points(entries).select("raceId", "driverId", "constructorId").dropna()
    team = ["raceId", "constructorId"]
    rows = stored(listed.join(places, ["raceId", "driverId"]), "places")
    # One row per team and race, looked up in memory: the drivers of a race, however many, are never sorted.
    levels = rows.groupBy(*team, "place").agg(F.count("*").alias("n"))
    teams = (levels.groupBy(*team).agg(F.sum("n").alias("_drivers"), F.min("place").alias("_best"), F.min_by("n", "place").alias("_level"))
             .where(F.col("_drivers") > 1).join(race_seasons(clean_races), "raceId"))
    ahead = (F.col("place") == F.col("_best")) & (F.col("_level") == 1)
    return (rows.join(teams.hint("shuffle_hash"), team)
            .groupBy("season", "constructorId", "driverId")
            .agg(F.count("*").alias("races"), F.count_if(ahead).alias("races_ahead"))
            .withColumn("share_ahead", F.col("races_ahead") / F.col("races")))


def winning_streaks(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Each winning driver's longest run of races won, among the races they took part in.

    Races are ordered by start, then id.  Of equally long runs, the earliest is given.
    """
    won = F.coalesce(F.col("position") == 1, F.lit(False))
    per = (clean_results.groupBy("raceId", "driverId").agg(F.max(won).alias("won"))
           .join(race_seasons(clean_races), "raceId"))
    career = Window.partitionBy("driverId").orderBy("race_start", "raceId").rowsBetween(Window.unboundedPreceding, 0)
    # A race not won starts a new run; the wins up to the next such race belong to it.
    runs = per.withColumn("run", F.count_if(~F.col("won")).over(career))
    race: Column = F.when(F.col("won"), F.struct("race_start", "raceId"))
    runs = runs.groupBy("driverId", "run").agg(
        F.count("*").alias("races"), F.count_if("won").alias("wins"), F.min(race).alias("first"), F.max(race).alias("last"))
    longest = F.max(F.struct("wins", (-F.col("run")).alias("earliest"), F.col("first.raceId").alias("first"),
                             F.col("last.raceId").alias("last")))
    return (runs.groupBy("driverId")
            .agg(F.sum("races").alias("races"), F.sum("wins").alias("wins"), longest.alias("longest"))
            .where("wins > 0")
            .select("driverId", "races", "wins", F.col("longest.wins").alias("longest_streak"),
                    F.col("longest.first").alias("first_race_id"), F.col("longest.last").alias("last_race_id")))


def lap_record_progression(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Every race that beat all earlier laps of its event, with the drivers who did it.

    The event is the race's name without spaces around it.  ``clean_results`` must hold laps in
    milliseconds (the lap style ``milliseconds``).  Races that start together can share a record.
    """
    laps = (clean_results.where(F.col("fastestLapTime").isNotNull())
            .groupBy("raceId", "driverId").agg(F.min("fastestLapTime").alias("_lap")))
    best = laps.groupBy("raceId").agg(F.min("_lap").alias("record_ms"))
    event = F.trim("name")
    named = (clean_races.select("raceId", event.alias("event")).where(F.col("event") != "").distinct()
             .join(race_seasons(clean_races), "raceId").join(best, "raceId"))
    moment = ["event", "race_start"]
    earlier = Window.partitionBy("event").orderBy("race_start").rowsBetween(Window.unboundedPreceding, -1)
    records = (named.groupBy(*moment).agg(F.min("record_ms").alias("record_ms"))
               .withColumn("previous_ms", F.min("record_ms").over(earlier))
               .where(F.col("previous_ms").isNull() | (F.col("record_ms") < F.col("previous_ms"))))
    races = named.join(records, [*moment, "record_ms"])
    # Only drivers level with the race's best lap are gathered.
    holders = (laps.join(best.hint("shuffle_hash"), "raceId").where(F.col("_lap") == F.col("record_ms"))
               .groupBy("raceId").agg(F.array_sort(F.collect_set("driverId")).alias("driver_ids")))
    return (races.join(holders, "raceId")
            .select("event", "raceId", "race_start", "record_ms", "previous_ms", "driver_ids"))
