"""Streaming jobs over the live result feed.

Both jobs read deliveries with Structured Streaming and write through
``foreachBatch``.  Every micro-batch writes into partitions named after its
batch number with overwrite semantics, so when Spark replays a batch after a
failure (same number, same input, as recorded in the checkpoint) it replaces
its own earlier attempt: nothing is lost or written twice.  The checkpoint
folder holds the source offsets and, for the report, the aggregation state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.cleaning import clean_results_columns, result_rejection_reason
from paddock.operators.feed import FEED_META, RESULT_VALUES
from paddock.operators.report import compose_timestamp, race_report
from paddock.sources.tables import exists, read_written

BATCH = "micro_batch"


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Delivery-log Parquet files in ``folder`` (those matching ``file_pattern``) as a stream."""
    reader = spark.readStream.schema(
        "delivery_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, source STRING, "
        "resultId STRING, raceId STRING, driverId STRING, position STRING, fastestLapTime STRING")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- cleaning ---------------------------------------------------------------

def start_clean_stream(deliveries: DataFrame, clean_dir: str, quarantine_dir: str,
                       checkpoint: str, available_now: bool = True,
                       style: str = "observed") -> StreamingQuery:
    """Clean deliveries as they arrive; passing ones go to ``clean_dir``, the rest to quarantine.

    A delivery fails when its result, race or driver id does not read as an
    integer; the quarantine keeps its raw fields and the first rule it breaks.
    Replays and repeated records stay separate deliveries.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (batch.where(result_rejection_reason().isNull())
             .select(*FEED_META, *clean_results_columns(style))
             .write.mode("overwrite").parquet(f"{clean_dir}/{BATCH}={batch_id}"))
            (batch.withColumn("reason", result_rejection_reason())
             .where(F.col("reason").isNotNull())
             .write.mode("overwrite").parquet(f"{quarantine_dir}/{BATCH}={batch_id}"))
        finally:
            batch.unpersist()

    return _start(deliveries.writeStream.foreachBatch(write), checkpoint, available_now)


def read_clean_feed(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Every passing delivery written so far, once each."""
    return spark.read.parquet(clean_dir).select(*FEED_META, *RESULT_VALUES)


# --- live report ------------------------------------------------------------

def current_values_stream(deliveries: DataFrame, style: str = "observed") -> DataFrame:
    """Streaming aggregate: the current value of every result id seen so far.

    Non-replay passing deliveries are reduced per ``resultId`` to the one with
    the largest ``delivery_id``; the state lives in the checkpoint.
    """
    passing = (deliveries.where(result_rejection_reason().isNull())
               .select(*FEED_META, *clean_results_columns(style))
               .where(F.col("source") != "replay"))
    latest = F.max_by(F.struct(*RESULT_VALUES[1:], "arrived_at", "delivery_id"), "delivery_id")
    return passing.groupBy("resultId").agg(latest.alias("v")).select("resultId", "v.*")


DEFAULT_BUCKETS = 64
# Schemas are given when reading, since a first write that died leaves a folder without any data file.
_RESULT_FIELDS = "resultId BIGINT, raceId BIGINT, driverId BIGINT, position DOUBLE, fastestLapTime STRING"
_BY_RESULT_SCHEMA = f"{_RESULT_FIELDS}, delivery_id BIGINT, rbucket INT, {BATCH} BIGINT"
_BY_RACE_SCHEMA = f"{_RESULT_FIELDS}, live BOOLEAN, cbucket INT, {BATCH} BIGINT"
_TOUCHED_SCHEMA = f"raceId BIGINT, cbucket INT, {BATCH} BIGINT"
_REPORT_SCHEMA = ("raceId BIGINT, race_name STRING, race_round BIGINT, race_date TIMESTAMP_NTZ, "
                  f"race_winning_driverid BIGINT, race_fastest_lap STRING, cbucket INT, {BATCH} BIGINT")


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _write_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Replace exactly the partitions ``df`` holds; a replayed micro-batch overwrites itself.

    Rows are first gathered by bucket, so each bucket is written as one file
    instead of one file per task and bucket.
    """
    (df.repartition(F.col(parts[0])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _buckets_of(df: DataFrame, col: str) -> list[int]:
    """The distinct bucket numbers in ``df`` (at most the bucket count, so safe to collect)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def start_report_stream(deliveries: DataFrame, clean_races: DataFrame, state_dir: str,
                        checkpoint: str, available_now: bool = True,
                        style: str = "observed", buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep every race's winner and fastest lap current as deliveries arrive.

    A streaming aggregate holds each result id's current value in the
    checkpoint's state store and hands every micro-batch the ids whose value
    changed.  The micro-batch then works only on the buckets it touches:

    * ``by_result`` (partitioned by result bucket and micro-batch) finds the
      race each changed result belonged to before;
    * ``by_race`` (partitioned by race bucket and micro-batch) gets the new
      values, plus a tombstone in the old race of a result that moved;
    * the races whose results changed, before or after, are recomputed from
      their bucket's current results and the calendar, which was written once,
      partitioned by race bucket, when the stream started.

    Each write replaces exactly its own (bucket, micro-batch) partitions, so a
    replayed micro-batch overwrites its earlier attempt.
    """
    spark = clean_races.sparkSession
    races_path = f"{state_dir}/races"
    # A calendar without the success mark was left by a start that died while writing it.
    if not exists(spark, f"{races_path}/_SUCCESS"):
        (compose_timestamp(clean_races).withColumn("cbucket", _bucket("raceId", buckets))
         .repartition("cbucket").write.mode("overwrite").partitionBy("cbucket").parquet(races_path))

    def write(changed: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id)
        changed = (changed.select(*RESULT_VALUES, "delivery_id")
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            if changed.isEmpty():  # only replays or rejected records: nothing changes
                return
            by_result = f"{state_dir}/by_result"
            rbuckets = _buckets_of(changed.select(_bucket("resultId", buckets).alias("b")), "b")
            earlier = (read_written(spark, by_result, _BY_RESULT_SCHEMA)
                       .where(F.col("rbucket").isin(rbuckets) & (F.col(BATCH) < batch_id))
                       .join(changed.select("resultId"), "resultId", "left_semi"))
            before = _latest_rows(earlier, ["resultId"]).select("resultId", F.col("raceId").alias("old_raceId"))
            _write_parts(changed.withColumns({"rbucket": _bucket("resultId", buckets),
                                              BATCH: batch}),
                         by_result, "rbucket", BATCH)
            moved = (changed.join(before, "resultId", "inner")
                     .where(F.col("old_raceId") != F.col("raceId"))
                     .select("resultId", F.col("old_raceId").alias("raceId")))
            log = (changed.select(*RESULT_VALUES, F.lit(True).alias("live"))
                   .unionByName(moved.select("resultId", "raceId", F.lit(False).alias("live")),
                                allowMissingColumns=True))
            by_race = f"{state_dir}/by_race"
            _write_parts(log.withColumns({"cbucket": _bucket("raceId", buckets), BATCH: batch}),
                         by_race, "cbucket", BATCH)
            written = read_written(spark, by_race, _BY_RACE_SCHEMA)
            touched = (written.where(F.col(BATCH) == batch_id)
                       .select("raceId", "cbucket").distinct())
            cbuckets = _buckets_of(touched, "cbucket")
            rows = (written.where(F.col("cbucket").isin(cbuckets) & (F.col(BATCH) <= batch_id))
                    .join(touched.select("raceId"), "raceId", "left_semi"))
            current = (_latest_rows(rows, ["resultId", "raceId"]).where("live")
                       .select(*RESULT_VALUES))
            races = (spark.read.parquet(races_path).where(F.col("cbucket").isin(cbuckets))
                     .join(touched.select("raceId"), "raceId", "left_semi")
                     .join(current.select("raceId").distinct(), "raceId", "left_semi")
                     .drop("cbucket"))
            _write_parts(race_report(races, current, style)
                         .withColumns({"cbucket": _bucket("raceId", buckets), BATCH: batch}),
                         f"{state_dir}/report", "cbucket", BATCH)
            _write_parts(touched.withColumn(BATCH, batch), f"{state_dir}/touched", "cbucket", BATCH)
        finally:
            changed.unpersist()

    writer = (current_values_stream(deliveries, style).writeStream
              .outputMode("update").foreachBatch(write))
    return _start(writer, checkpoint, available_now)


def _latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the rows of the latest micro-batch that wrote them."""
    newest = df.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return df.join(newest, [*keys, BATCH], "left_semi")


def read_live_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current live report: per race, the rows of the latest batch that touched it."""
    touched = read_written(spark, f"{state_dir}/touched", _TOUCHED_SCHEMA)
    latest = touched.groupBy("raceId").agg(F.max(BATCH).alias(BATCH))
    report = read_written(spark, f"{state_dir}/report", _REPORT_SCHEMA)
    return (report.join(latest, ["raceId", BATCH], "left_semi")
            .select("raceId", "race_name", "race_round", "race_date",
                    "race_winning_driverid", "race_fastest_lap"))
