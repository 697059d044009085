"""Publishing the race report: yearly JSON array files and a year-partitioned table.

Yearly files
------------
Each year gets one file ``stats_{year}.json`` holding one JSON array.  The
array is written one record per line: the first line opens with ``[``, the
others with ``,`` and the last closes with ``]``.  Those markers come from one
window per year (``row_number`` and ``lead`` over the record order), so no year
is ever gathered into a single row or through the driver.  The window's
shuffle by year is also the write's partitioning, so each year is written by
one task into a staging folder and then renamed into place.  Years absent from
the report are left untouched.

Reading a file back scans it once and numbers its lines in the order of its
splits, so large files are read in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.report import PUBLISHED_KEYS, split_by_year
from paddock.sources.tables import read_written

#: Types of a published record's values, by report column, with the date kept as written.
_RECORD_TYPES = {"race_name": "STRING", "race_round": "BIGINT", "race_date": "STRING",
                 "race_winning_driverid": "BIGINT", "race_fastest_lap": "STRING"}
_PARTITIONED_SCHEMA = ("raceId BIGINT, race_name STRING, race_round BIGINT, race_date TIMESTAMP_NTZ, "
                       "race_winning_driverid BIGINT, race_fastest_lap STRING, year INT")
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}
_FILE_NAME = r"^stats_(\d+)\.json$"

def record_order() -> list:
    """Record order within a year: race id, winner, date, name, round; nulls first."""
    return [F.col(c).asc_nulls_first() for c in
            ("raceId", "race_winning_driverid", "race_date", "race_name", "race_round")]


def numbered_lines(report: DataFrame, keys: dict[str, str] = PUBLISHED_KEYS) -> DataFrame:
    """``(year, ordinal, line)``: each report record as one line of its year's JSON array."""
    tagged = split_by_year(report)
    record = F.to_json(F.struct(*[F.col(c).alias(k) for c, k in keys.items()]), _JSON_OPTIONS)
    by_year = Window.partitionBy("year").orderBy(*record_order())
    ordinal = F.row_number().over(by_year)
    last = F.lead(F.lit(1)).over(by_year).isNull()
    line = F.concat(F.when(ordinal == 1, F.lit("[")).otherwise(F.lit(",")), record,
                    F.when(last, F.lit("]")).otherwise(F.lit("")))
    return (tagged.select("year", "raceId", "race_winning_driverid", "race_date",
                          "race_name", "race_round", ordinal.cast("long").alias("ordinal"),
                          line.alias("line"))
            .sortWithinPartitions(F.col("year"), *record_order())
            .select("year", "ordinal", "line"))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_yearly_json(report: DataFrame, out_dir: str,
                      keys: dict[str, str] = PUBLISHED_KEYS) -> list[int]:
    """Write ``stats_{year}.json`` for every year of ``report`` under ``out_dir``.

    The folder is created when missing; a year's file is replaced only when the
    report has that year, and an empty report writes nothing.  Any write error
    raises.  Returns the years written.
    """
    spark = report.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    (numbered_lines(report, keys).drop("ordinal").write.mode("errorifexists")
     .option("compression", "none").option("maxRecordsPerFile", 0)
     .partitionBy("year").text(staging))
    return _publish_staged(spark, staging, out_dir)


def _publish_staged(spark: SparkSession, staging: str, out_dir: str) -> list[int]:
    fs, _, jvm = _hadoop_fs(spark, out_dir)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(out_dir))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
    overwrite[0] = rename_options.OVERWRITE
    years = []
    for status in fs.listStatus(Path(staging)):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("year=")):
            continue
        year = int(name.split("=", 1)[1])
        parts = [s.getPath() for s in fs.listStatus(status.getPath())
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one staged file for year {year}, found {len(parts)}")
        # One rename that replaces an earlier file of the year, so readers
        # see either the old file or the new one, never none.
        files.rename(parts[0], Path(f"{out_dir}/stats_{year}.json"), overwrite)
        years.append(year)
    fs.delete(Path(staging), True)
    return sorted(years)


def published_years_exist(spark: SparkSession, out_dir: str) -> bool:
    """Whether ``out_dir`` holds any published ``stats_{year}.json`` file."""
    fs, _, jvm = _hadoop_fs(spark, out_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/stats_*.json"))
    return found is not None and len(found) > 0


def published_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(year, ordinal, line)`` of every published ``stats_{year}.json`` under ``out_dir``.

    Positions are line numbers: lines are ordered by file split and place in it.  A folder without
    such files, as an empty report leaves it, gives no rows.
    """
    if not published_years_exist(spark, out_dir):
        return spark.createDataFrame([], "year INT, ordinal BIGINT, line STRING")
    lines = (spark.read.text(f"{out_dir.rstrip('/')}/stats_*.json")
             .select(F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    ordinal = F.row_number().over(Window.partitionBy("_file").orderBy("_block", "_id"))
    return lines.select(F.regexp_extract("_file", _FILE_NAME, 1).cast("int").alias("year"),
                        ordinal.cast("long").alias("ordinal"), "line")


def read_yearly_json(spark: SparkSession, out_dir: str, keys: dict[str, str] = PUBLISHED_KEYS) -> DataFrame:
    """Read published yearly files back: one row per array element, with its position.

    ``keys`` are those that the files were written with; dates come back as written.
    """
    schema = ", ".join(f"`{key}` {_RECORD_TYPES[column]}" for column, key in keys.items())
    record = F.from_json(F.regexp_replace("line", r"^[\[,]|\]$", ""), schema)
    return (published_lines(spark, out_dir)
            .select("year", "ordinal", record.alias("r"))
            .select("year", "ordinal", *[F.col(f"r.`{key}`").alias(column) for column, key in keys.items()]))


def write_partitioned_report(report: DataFrame, path: str) -> None:
    """Write the report as a Parquet table partitioned by report year.

    Dynamic partition overwrite replaces only the years present in the report
    and leaves every other year's partition as it was.  Years are gathered before
    writing, so that a small one is one file, and a very large one is split over
    several tasks.
    """
    (split_by_year(report).hint("rebalance", F.col("year")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def read_partitioned_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the year-partitioned report back, columns as in :func:`split_by_year`."""
    return read_written(spark, path, _PARTITIONED_SCHEMA).select(
        "year", "raceId", "race_name", "race_round", "race_date",
        "race_winning_driverid", "race_fastest_lap")
