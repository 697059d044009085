"""Readers for the raw tables as they are delivered in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import work_folder

RACES_COLUMNS = ("raceId", "year", "round", "name", "date", "time")
RESULTS_COLUMNS = ("resultId", "raceId", "driverId", "position", "fastestLapTime")
FEED_META_COLUMNS = ("delivery_id", "batch_id", "arrived_at", "source")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Rows of a large table that one task groups.
_TASK_ROWS = 500_000


def dealt(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows``, which come from ``table``, dealt by ``keys`` to tasks whose share doesn't grow with the table.

    For grouping by keys that seldom repeat: Spark would first group whole parts of files in memory.  The rows
    of ``table`` are counted, which for a stored table reads no data.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-table.count() // _TASK_ROWS)), *keys)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder ``path`` is there, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table that a job writes at ``path``; no rows if it had none to write yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back, so that it is computed once."""
    path = f"{work_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_path(data_dir: str, name: str) -> str:
    """Where a stream finds table ``name``, stored as one file or as a folder of files.

    The last letter stands in brackets: Spark streams a single file only by a pattern.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def raw_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw race calendar: six text columns, any of them null."""
    return read_table(spark, data_dir, "races").select(*RACES_COLUMNS)


def raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw per-driver results: five text columns, any of them null."""
    return read_table(spark, data_dir, "results").select(*RESULTS_COLUMNS)


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live delivery log of results, one row per delivered record."""
    return read_table(spark, data_dir, "result_feed").select(
        *FEED_META_COLUMNS, *RESULTS_COLUMNS
    )


def raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw points sheets: one row per driver entered in a race, all text but the entry id."""
    return read_table(spark, data_dir, "entries").select(
        "entry_id", "raceId", "driverId", "constructorId", "points"
    )


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files dropped in the landing folder, one row per file with its text."""
    return read_table(spark, data_dir, "landing_files").select(
        "file_id", "path", "dataset", "landed_at", "body"
    )
