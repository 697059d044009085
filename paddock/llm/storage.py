"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import work_folder

#: Slots of the hashed id set in :func:`possible`; bounds what it broadcasts.
ID_SLOTS = 1 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The table replaces the lineage: a lost executor costs no recomputation of what
    came before, and later readers scan only the columns they use.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`saved`, for a ``with`` block: the table is removed at its end, so nothing may read it later."""
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def split_by_id(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may occur in ``ids``, and rows for which it surely doesn't.

    The ids are hashed to a fixed number of slots, and only the used slots are
    broadcast: at most ``ID_SLOTS`` integers, however many ids there are.  The first
    part can hold rows of other ids, so an exact join has to follow; the second part
    needs no join, and its wide columns no shuffle.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(ID_SLOTS)).cast("int")
    used = F.broadcast(ids.select(slot.alias("_slot")).distinct())
    hit = slot == F.col("_slot")
    return rows.join(used, hit, "left_semi"), rows.join(used, hit, "left_anti")
