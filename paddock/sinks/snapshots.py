"""Stored tables that are updated a few partitions at a time.

Layout: ``{path}/update=N/part=P/``.  Update ``N`` holds whole new copies of the partitions that it
changes, and counts once Spark's success mark is there.  A partition's newest copy is its content, so
an update costs as much as the partitions it touches, readers never see half of one, and the table can
be read as it was before any update.  An update that died is repeated under its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _found(spark: SparkSession, pattern: str) -> list[str]:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return [status.getPath().toString() for status in found or ()]


def _number(path: str, level: int) -> int:
    """The number in ``name=number``, ``level`` folders from the end of ``path``."""
    return int(path.split("/")[-level].split("=")[1])


def write_update(rows: DataFrame, path: str, update: int, part: Column) -> None:
    """Store ``rows`` as the new content of the partitions they fall into; ``part`` gives each row's number.

    Large partitions are written by several tasks.
    """
    (rows.withColumn("part", part.cast("int")).hint("rebalance", F.col("part")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{path}/update={update}"))


def read_snapshot(spark: SparkSession, path: str, schema: str, before: int | None = None,
                  parts: list[int] | None = None) -> DataFrame:
    """The table's rows, of all partitions or of ``parts``, now or as they were ``before`` an update."""
    done = {_number(mark, 2) for mark in _found(spark, f"{path}/update=*/_SUCCESS")}
    newest: dict[int, tuple[int, str]] = {}
    for folder in _found(spark, f"{path}/update=*/part=*"):
        part, update = _number(folder, 1), _number(folder, 2)
        if update in done and (before is None or update < before) and (parts is None or part in parts):
            newest[part] = max(newest.get(part, (-1, "")), (update, folder))
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folder for _, folder in newest.values()])
