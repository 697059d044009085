"""Alarms for races whose results don't arrive in time.

The feed's own arrival times are the clock: a race is overdue once any delivery arrives after its
deadline.  Every micro-batch writes what it learned into partitions named after its number, so a batch
that is repeated after a failure replaces its earlier attempt, and no alarm is lost or raised twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.rules import integer_rule
from paddock.operators.cleaning import result_rejection_reason
from paddock.operators.feed import race_starts
from paddock.sources.tables import exists, read_written

BATCH = "micro_batch"
#: The day on which the feed began to cover races.
FEED_START = datetime(2024, 1, 1)
# Deadlines and the clock are microseconds since the epoch, free of any session's time zone.
_DEADLINES = "raceId BIGINT, race_start TIMESTAMP_NTZ, deadline BIGINT"
_ALARMS = f"{_DEADLINES}, {BATCH} BIGINT"
_ARRIVALS = f"raceId BIGINT, first_arrival TIMESTAMP, {BATCH} BIGINT"
_CLOCK = f"latest BIGINT, {BATCH} BIGINT"


def start_alarm_stream(deliveries: DataFrame, clean_races: DataFrame, state_dir: str, checkpoint: str,
                       wait: timedelta = timedelta(hours=12), since: datetime = FEED_START,
                       available_now: bool = True) -> StreamingQuery:
    """Raise an alarm for every race without a clean delivery ``wait`` after its start.

    Races that start before ``since`` (UTC) are not watched.  The calendar is read once, when the stream
    first starts.  An alarm is raised by the micro-batch in which the deadline passes.
    """
    spark = clean_races.sparkSession
    deadlines = f"{state_dir}/deadlines"
    if not exists(spark, f"{deadlines}/_SUCCESS"):
        (race_starts(clean_races).where(F.col("race_start") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
         .select("raceId", "race_start", (F.col("_start_us") + wait // timedelta(microseconds=1)).alias("deadline"))
         .write.mode("overwrite").parquet(deadlines))

    def put(rows: DataFrame, table: str, batch_id: int) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{state_dir}/{table}/{BATCH}={batch_id}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            put(batch.where(result_rejection_reason().isNull()).groupBy(integer_rule("raceId").alias("raceId"))
                .agg(F.min("arrived_at").alias("first_arrival")), "arrivals", batch_id)
            before = (read_written(spark, f"{state_dir}/clock", _CLOCK).where(F.col(BATCH) < batch_id)
                      .agg(F.max("latest")).first()[0])
            latest = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        finally:
            batch.unpersist()
        latest = max((t for t in (before, latest) if t is not None), default=None)
        due = spark.read.schema(_DEADLINES).parquet(deadlines).where(F.col("deadline") < F.lit(latest))
        if before is not None:
            due = due.where(F.col("deadline") >= before)
        arrived = read_written(spark, f"{state_dir}/arrivals", _ARRIVALS).where(F.col(BATCH) <= batch_id)
        put(_overdue(due, arrived).drop("first_arrival"), "alarms", batch_id)
        put(spark.createDataFrame([(latest,)], "latest BIGINT"), "clock", batch_id)

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _overdue(races: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The ``races`` that nothing arrived for by their deadline, with their ``first_arrival`` since."""
    first = (arrivals.join(races.select("raceId"), "raceId", "left_semi")
             .groupBy("raceId").agg(F.min("first_arrival").alias("first_arrival")))
    return (races.join(first, "raceId", "left")
            .where(F.col("first_arrival").isNull() | (F.unix_micros("first_arrival") > F.col("deadline"))))


def read_alarms(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alarm so far, with the race's first arrival once results came late.

    An alarm is withdrawn if a delivery from before the deadline turns up in a later micro-batch.
    """
    alarms = read_written(spark, f"{state_dir}/alarms", _ALARMS).drop(BATCH)
    return (_overdue(alarms, read_written(spark, f"{state_dir}/arrivals", _ARRIVALS))
            .select("raceId", "race_start", "first_arrival"))
