"""The stored results table, into which deliveries are merged by result id.

Its partitions are buckets of result ids, so a merge rewrites only the buckets whose results change.
Every row remembers the delivery it came from: an older or repeated delivery changes nothing, in
whatever order and portions the deliveries are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.feed import RESULT_VALUES, current_values
from paddock.sinks.snapshots import read_snapshot, write_update
from paddock.sources.tables import stored

#: Buckets of a results table.  A table keeps the number it was created with.
DEFAULT_BUCKETS = 64
_SCHEMA = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, position DOUBLE, fastestLapTime STRING, "
           "updated_at TIMESTAMP, delivery_id BIGINT")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("resultId"), F.lit(buckets))


def create_results_table(clean_results: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store the clean results as update 0 of a new table."""
    rows = clean_results.select(*RESULT_VALUES, F.lit(None).cast("timestamp").alias("updated_at"),
                                F.lit(None).cast("bigint").alias("delivery_id"))
    write_update(rows, path, 0, _bucket(buckets))


def read_results_table(spark: SparkSession, path: str) -> DataFrame:
    """The results as merged so far; ``updated_at`` is the arrival of the value, null if never delivered."""
    return read_snapshot(spark, path, _SCHEMA).drop("delivery_id")


def merge_deliveries(passing: DataFrame, path: str, update: int, buckets: int = DEFAULT_BUCKETS,
                     style: str = "observed") -> DataFrame:
    """Merge clean deliveries into the table at ``path`` and return the ``raceId`` of every race that changed.

    A delivered value replaces every row of its result id that has no newer one; replays never count.
    ``update`` numbers the merges from 1 on.  Repeating the last merge under its number gives the same table
    and the same races, which lets a job that died start over.  A result that moves to another race changes both.
    """
    spark = passing.sparkSession
    current = stored(current_values(passing, style), "delivered-values")

    def in_buckets(rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(_bucket(buckets).cast("int")).distinct().collect()]

    before = read_snapshot(spark, path, _SCHEMA, update, in_buckets(current))
    newer = before.where("delivery_id is not null").select("resultId", F.col("delivery_id").alias("known"))
    fresh = stored(current.join(newer, "resultId", "left").where("known is null or known < delivery_id")
                   .select(*RESULT_VALUES, F.col("arrived_at").alias("updated_at"), "delivery_id"), "new-values")
    before = read_snapshot(spark, path, _SCHEMA, update, in_buckets(fresh))
    kept = before.join(fresh.select("resultId"), "resultId", "left_anti")
    write_update(kept.unionByName(fresh), path, update, _bucket(buckets))
    replaced = before.join(fresh.select("resultId"), "resultId", "left_semi")
    # Rows that a delivery repeats without a change touch no race.
    value = [F.col(c) for c in RESULT_VALUES]
    old, new = replaced.select(*value), fresh.select(*value)
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("raceId").distinct()
