"""Operators over the live delivery log of results.

A delivery carries one result record plus ``delivery_id`` (unique, increasing
with arrival), ``batch_id``, ``arrived_at`` and ``source``: ``timing`` for a
first delivery, ``stewards`` for a correction and ``replay`` for a repeated
delivery.  A result id's *current* value is its delivery with the largest
``delivery_id`` among non-replay deliveries; replays never change a value.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.rules import lap_from_key, lap_key
from paddock.operators.cleaning import clean_results_columns, result_rejection_reason
from paddock.operators.report import compose_timestamp

FEED_META = ("delivery_id", "batch_id", "arrived_at", "source")
RESULT_VALUES = ("resultId", "raceId", "driverId", "position", "fastestLapTime")

#: Default lateness beyond which a first delivery counts as late: seven days.
DEFAULT_LATENESS_SECONDS = 7 * 24 * 3600


def classify_deliveries(feed: DataFrame, style: str = "observed") -> DataFrame:
    """Clean each delivery's five fields and add ``reason``: null when it passes.

    ``reason`` names the first id rule the raw record breaks, as for the
    rejected result rows.  Both the clean values and the reason come from one
    projection over the raw record.
    """
    return feed.select(
        *FEED_META,
        *clean_results_columns(style),
        result_rejection_reason().alias("reason"),
    )


def passing_deliveries(feed: DataFrame, style: str = "observed") -> DataFrame:
    """Deliveries whose record passes result cleaning, with the clean values."""
    return (classify_deliveries(feed, style).where(F.col("reason").isNull())
            .select(*FEED_META, *RESULT_VALUES))


def current_values(passing: DataFrame, style: str = "observed") -> DataFrame:
    """Current value per result id: the latest non-replay delivery.

    One aggregate keyed by ``resultId``, combined map-side.  Each field is
    taken with its own ``max_by`` on the unique ``delivery_id``, so all of them
    come from the same delivery (nulls included).  The lap travels as its
    integer key (``style`` names its layout), so every aggregation buffer is
    fixed-width and Spark runs the aggregate as a hash aggregation rather than
    a sort.
    """
    order = F.col("delivery_id")
    return (passing.where(F.col("source") != "replay")
            .groupBy("resultId")
            .agg(F.max_by("raceId", order).alias("raceId"),
                 F.max_by("driverId", order).alias("driverId"),
                 F.max_by("position", order).alias("position"),
                 F.max_by(lap_key("fastestLapTime"), order).alias("_lap"),
                 F.max_by("arrived_at", order).alias("arrived_at"),
                 F.max(order).alias("delivery_id"))
            .select("resultId", "raceId", "driverId", "position",
                    lap_from_key("_lap", style).alias("fastestLapTime"),
                    "arrived_at", "delivery_id"))


def result_history(passing: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Every value that each result id has had, with the time it held: ``valid_from`` and ``valid_to``.

    A result's value at a moment is its latest non-replay delivery that had arrived by then.  Deliveries that
    repeat the value start no new period, and a value that returns starts another.  The last period has no
    ``valid_to``.  With ``as_of`` (read as UTC unless it has a time zone), only the values known at that moment.
    """
    arrivals = Window.partitionBy("resultId").orderBy("arrived_at", "delivery_id")
    # A delivery counts unless a later one had arrived before it, or arrived at the same time.
    latest = F.max("delivery_id").over(arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = passing.where(F.col("source") != "replay").withColumn("latest", latest).where("delivery_id = latest")
    rows = rows.withColumn("next", F.lead("arrived_at").over(arrivals)).where("next is null or next > arrived_at")
    value = F.struct(*RESULT_VALUES[1:])
    rows = rows.withColumn("before", F.lag(value).over(arrivals)).where(~value.eqNullSafe(F.col("before")))
    history = rows.select("resultId", F.col("arrived_at").alias("valid_from"),
                          F.lead("arrived_at").over(arrivals).alias("valid_to"), *RESULT_VALUES[1:])
    if as_of is None:
        return history
    moment = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def race_starts(clean_races: DataFrame) -> DataFrame:
    """Per race id: ``race_start``, its earliest calendar date-time, and ``_start_us``.

    ``_start_us`` is that start in microseconds since the epoch, reading the
    date-time as UTC, to compare with delivery arrival times.
    """
    races = compose_timestamp(clean_races)
    start_micros = (F.unix_date("date").cast("long") * 86_400
                    + F.substring("time", 1, 2).cast("long") * 3600
                    + F.substring("time", 4, 2).cast("long") * 60
                    + F.substring("time", 7, 2).cast("long")) * 1_000_000
    return races.groupBy("raceId").agg(
        F.min("date_time").alias("race_start"), F.min(start_micros).alias("_start_us"))


def delivery_latency(clean_races: DataFrame, passing: DataFrame) -> DataFrame:
    """Per known race: deliveries received and the delay from race start to the first and last.

    Every passing delivery counts, replays included, since this measures the
    feed rather than the values.  Delays are whole seconds (floored) and are
    negative for deliveries that arrived before the race's start.  Deliveries
    are reduced to one row per race before they meet the calendar.
    """
    per = passing.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )

    def delay(c: str) -> Column:
        us = F.unix_micros(c) - F.col("_start_us")
        return F.floor(us.cast("decimal(38,0)") / 1_000_000).cast("long")

    return (per.join(race_starts(clean_races), "raceId", "inner")
            .select("raceId", "race_start", "deliveries", "first_arrival", "last_arrival",
                    delay("first_arrival").alias("first_delay_seconds"),
                    delay("last_arrival").alias("last_delay_seconds")))


def late_first_deliveries(clean_races: DataFrame, passing: DataFrame,
                          lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """First (``timing``) deliveries that arrived more than ``lateness_seconds`` after their race.

    A race starts at the earliest date-time of its clean calendar rows, read as
    UTC.  The calendar is reduced to one row per race before it meets the
    deliveries.
    """
    starts = race_starts(clean_races)
    late_us = F.unix_micros("arrived_at") - F.col("_start_us")
    return (passing.where(F.col("source") == "timing")
            .join(starts, "raceId", "inner")
            .where(late_us > F.lit(lateness_seconds * 1_000_000).cast("long"))
            .select("delivery_id", "resultId", "raceId", "arrived_at", "race_start",
                    F.floor(late_us.cast("decimal(38,0)") / 1_000_000).cast("long")
                    .alias("lateness_seconds")))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries repeating an earlier delivery's five raw fields word for word.

    Raw values are compared exactly, nulls equal.  ``first_delivery_id`` is the
    earliest delivery of the same record.
    """
    first = feed.groupBy(*RESULT_VALUES).agg(F.min("delivery_id").alias("first_delivery_id"))
    key = [feed[c].eqNullSafe(first[c]) for c in RESULT_VALUES]
    cond = key[0]
    for k in key[1:]:
        cond = cond & k
    return (feed.join(first, cond, "inner")
            .where(feed["delivery_id"] > first["first_delivery_id"])
            .select(feed["delivery_id"], feed["batch_id"], feed["source"], "first_delivery_id"))


def _winners_by_race(current: DataFrame, name: str) -> DataFrame:
    return (current.where(F.col("position") == F.lit(1.0)).groupBy("raceId")
            .agg(F.sort_array(F.collect_list("driverId")).alias(name)))


def winner_changes(passing: DataFrame) -> DataFrame:
    """Races whose position-1 drivers after all deliveries differ from after their first batch.

    A race's first batch is the smallest ``batch_id`` among its deliveries.
    Current values are computed twice, once from first-batch deliveries only
    and once from all of them; winners are listed in ascending order with
    repeats kept.
    """
    first_batch = passing.groupBy("raceId").agg(F.min("batch_id").alias("_first_batch"))
    initial_pool = (passing.join(first_batch, "raceId", "inner")
                    .where(F.col("batch_id") == F.col("_first_batch")).drop("_first_batch"))
    initial = _winners_by_race(current_values(initial_pool), "initial_winners")
    final = _winners_by_race(current_values(passing), "final_winners")
    updated = (passing.where(F.col("source") != "replay").groupBy("raceId")
               .agg(F.max("arrived_at").alias("last_update_at")))
    empty = F.array().cast("array<bigint>")
    both = initial.join(final, "raceId", "full").select(
        "raceId",
        F.coalesce("initial_winners", empty).alias("initial_winners"),
        F.coalesce("final_winners", empty).alias("final_winners"),
    )
    return (both.where(F.col("initial_winners") != F.col("final_winners"))
            .join(updated, "raceId", "left"))
