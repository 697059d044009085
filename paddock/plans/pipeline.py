"""Multi-step jobs: landing ingest, CSV files to yearly JSON, incremental refresh.

Landing ingest keeps its outputs under one target folder::

    raw_races/run_id=R/       records of admitted races files
    raw_results/run_id=R/     records of admitted results files
    quarantine/run_id=R/      rejected files and their reason
    ingested/run_id=R/        one row per file handled by run R (written last)

The ``ingested`` manifest is the commit record: a run's outputs count only once
its manifest part is complete, and files whose path is already in the manifest are
skipped.  A run that dies half-way leaves uncommitted folders that readers
ignore and a rerun redoes, so no file is ever loaded twice or lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.cleaning import clean_races, clean_results
from paddock.operators.report import PUBLISHED_KEYS, race_report
from paddock.sinks import yearly_json
from paddock.sinks.snapshots import read_snapshot, write_update
from paddock.sources import exports, landing
from paddock.sources.tables import stored

MANIFEST = "ingested"


_MANIFEST_SCHEMA = "file_id BIGINT, path STRING, dataset STRING, admitted BOOLEAN, reason STRING, records BIGINT"


def _committed_runs(spark: SparkSession, target: str) -> list[str]:
    """Folder names ``run_id=R`` of the runs whose manifest was written to its end.

    A write that died leaves a folder without Spark's success mark.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{MANIFEST}/run_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or ())


def committed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows of ``table`` under ``target`` written by committed runs only; there must be one."""
    folder = f"{target}/{table}"
    return spark.read.option("basePath", folder).parquet(*[f"{folder}/{run}" for run in _committed_runs(spark, target)])


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """Every file handled so far: its check result and record count."""
    runs = _committed_runs(spark, target)
    return _manifest(spark, target, runs) if runs else spark.createDataFrame([], _MANIFEST_SCHEMA)


def _manifest(spark: SparkSession, target: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(*[f"{target}/{MANIFEST}/{run}" for run in runs])


def _not_ingested(files: DataFrame, target: str, run_id: str) -> DataFrame:
    """The files whose path no committed run but ``run_id`` has handled.

    Only paths are compared with the manifest; the texts of files are read for new paths alone.
    """
    spark = files.sparkSession
    runs = [run for run in _committed_runs(spark, target) if run != f"run_id={run_id}"]
    if not runs:
        return files
    new = files.select("path").join(_manifest(spark, target, runs).select("path"), "path", "left_anti")
    return files.join(new, "path", "left_semi")


def ingest_landed_files(files: DataFrame, target: str, run_id: str | None = None) -> DataFrame:
    """Check landed files, load admitted records, quarantine the rest, record the run.

    ``files`` has ``file_id, path, dataset, landed_at, body``.  Files whose
    path an earlier committed run handled are skipped.  ``run_id`` names the
    run's folders; a streaming caller passes its batch id so a replayed batch
    overwrites its own earlier attempt.  Returns this run's per-file rows.
    """
    spark = files.sparkSession
    run_id = run_id or uuid.uuid4().hex
    checked = landing.check_files(_not_ingested(files, target, run_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for dataset in ("races", "results"):
            (landing.records_of(checked, dataset).write.mode("overwrite")
             .parquet(f"{target}/raw_{dataset}/run_id={run_id}"))
        checks = landing.file_checks(checked)
        (checks.where(~F.col("admitted")).select("file_id", "path", "dataset", "reason")
         .write.mode("overwrite").parquet(f"{target}/quarantine/run_id={run_id}"))
        (checks.write.mode("overwrite").parquet(f"{target}/{MANIFEST}/run_id={run_id}"))
    finally:
        checked.unpersist()
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target}/{MANIFEST}/run_id={run_id}")


def csv_to_yearly_json(files: DataFrame, out_dir: str, rejected_dir: str,
                       style: str = "observed") -> list[int]:
    """The whole job: landed CSV files in, one ``stats_{year}.json`` per year out.

    Every file's header is checked against its dataset's contract; rejected
    files are listed with their reason under ``rejected_dir`` and contribute
    nothing.  Admitted records are cleaned, reported per race and published.
    Each run is a full reload.  Returns the years written.
    """
    checked = landing.check_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (landing.file_checks(checked).where(~F.col("admitted"))
         .select("file_id", "path", "dataset", "reason")
         .write.mode("overwrite").parquet(rejected_dir))
        races = clean_races(landing.records_of(checked, "races").drop("file_id", "record"))
        results = clean_results(
            landing.records_of(checked, "results").drop("file_id", "record"), style)
        return yearly_json.write_yearly_json(race_report(races, results, style), out_dir)
    finally:
        checked.unpersist()


def csv_exports_to_yearly_json(spark: SparkSession, races_path: str, results_path: str, out_dir: str,
                               style: str = "observed", keys: dict[str, str] = PUBLISHED_KEYS) -> list[int]:
    """The whole job from two CSV exports of any size; returns the years written.

    An export that breaks its contract stops the job before any yearly file is written.  Only the
    files of years in the report are replaced.  ``keys`` names the published fields.
    """
    races = clean_races(exports.read_export(spark, races_path, "races"))
    results = clean_results(exports.read_export(spark, results_path, "results"), style)
    return yearly_json.write_yearly_json(race_report(races, results, style), out_dir, keys)


def changed_years(report: DataFrame, out_dir: str) -> DataFrame:
    """Years whose published file differs from what ``report`` would write.

    Lines are compared exactly by year and position with a full outer join of
    the new lines and the published ones, so a year counts as changed when any
    line differs, appears or disappears.  Years absent from the report are
    never changed.
    """
    spark = report.sparkSession
    new = yearly_json.numbered_lines(report).select("year", "ordinal", F.col("line").alias("new"))
    if not yearly_json.published_years_exist(spark, out_dir):
        return new.select("year").distinct()
    old = yearly_json.published_lines(spark, out_dir).select(
        "year", "ordinal", F.col("line").alias("old"))
    diff = new.join(old, ["year", "ordinal"], "full").where(~F.col("new").eqNullSafe(F.col("old")))
    report_years = new.select("year").distinct()
    return diff.select("year").distinct().join(report_years, "year", "left_semi")


def refresh_yearly_json(report: DataFrame, out_dir: str) -> list[int]:
    """Rewrite only the yearly files whose records change; returns the years rewritten.

    The report is computed once into a staging table beside the output, which
    both the comparison and the rewrite read, and which is removed afterwards.
    The set of years is bounded by the race calendar, so it is collected to
    pick the rows to rewrite; the rows themselves stay distributed.
    """
    spark = report.sparkSession
    staging = f"{out_dir.rstrip('/')}/_report-{uuid.uuid4().hex[:12]}"
    report.write.parquet(staging)
    try:
        staged = spark.read.parquet(staging)
        years = [r["year"] for r in changed_years(staged, out_dir).collect()]
        if not years:
            return []
        return yearly_json.write_yearly_json(
            staged.where(F.year("race_date").isin(years)), out_dir)
    finally:
        _remove(spark, staging)


_REPORT_SCHEMA = ("raceId BIGINT, race_name STRING, race_round BIGINT, race_date TIMESTAMP_NTZ, "
                  "race_winning_driverid BIGINT, race_fastest_lap STRING")


def publish_stored_report(report: DataFrame, report_path: str, out_dir: str) -> list[int]:
    """Store the report by year for later refreshes, and publish its yearly files; returns the years written."""
    write_update(report, report_path, 0, F.year("race_date"))
    return yearly_json.write_yearly_json(read_snapshot(report.sparkSession, report_path, _REPORT_SCHEMA), out_dir)


def refresh_races(clean_races: DataFrame, results: DataFrame, touched: DataFrame, report_path: str, out_dir: str,
                  update: int, style: str = "observed") -> list[int]:
    """Report the races in ``touched`` again and rewrite the yearly files in which a record of theirs changed.

    The other races' records come from the report stored at ``report_path``, which is updated too.
    ``touched`` holds the ``raceId`` of every race whose results changed since, while the calendar stayed the
    same.  ``update`` numbers the refreshes from 1 on; repeating the last one gives the same files.  Returns the
    years rewritten.
    """
    spark = clean_races.sparkSession
    touched = stored(touched.select("raceId").distinct(), "touched-races")
    fresh = stored(race_report(clean_races.join(touched, "raceId", "left_semi"),
                               results.join(touched, "raceId", "left_semi"), style), "touched-report")
    year = F.year("race_date")
    years = [row[0] for row in fresh.select(year).distinct().collect()]
    before = read_snapshot(spark, report_path, _REPORT_SCHEMA, update, years)
    replaced = before.join(touched, "raceId", "left_semi").select(*fresh.columns)
    changed = replaced.exceptAll(fresh).unionByName(fresh.exceptAll(replaced)).select(year).distinct()
    changed = [row[0] for row in changed.collect()]
    if not changed:
        return []
    rows = before.join(touched, "raceId", "left_anti").unionByName(fresh).where(year.isin(changed))
    write_update(rows, report_path, update, year)
    return yearly_json.write_yearly_json(
        read_snapshot(spark, report_path, _REPORT_SCHEMA, update + 1, changed), out_dir)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
