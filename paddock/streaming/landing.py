"""Streaming ingest of landed CSV files.

Landed files are read as a stream and each micro-batch runs the batch ingest
with the micro-batch number as its run id.  The ingest's manifest is written
last and files already in a committed manifest are skipped, while a replayed
micro-batch overwrites its own earlier attempt; together with the stream's
checkpoint of source offsets, a stop and restart at any point neither loads a
file twice nor skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.pipeline import ingest_landed_files

LANDING_SCHEMA = "file_id BIGINT, path STRING, dataset STRING, landed_at TIMESTAMP, body STRING"


def read_landing_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Landed-file rows in Parquet files of ``folder`` (matching ``file_pattern``) as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def start_landing_stream(files: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Check, load or quarantine each arriving file exactly as the batch ingest does."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_landed_files(batch, target, run_id=f"micro-{batch_id:012d}")

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
