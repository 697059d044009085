"""Batch jobs over a data folder holding the raw tables as Parquet.

Every job takes ``(spark, data_dir)``, reads ``races``, ``results``,
``result_feed`` or ``landing_files`` from ``data_dir`` and returns a lazy
DataFrame.  Jobs that publish files or tables write them below a fresh folder
inside the session's checkpoint folder (``spark.checkpoint.dir``) and return
what they wrote, read back.  The functions they compose take DataFrames and
paths, so the same logic runs on any source and any destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import (championship, cleaning, diagnostics, event_names, feed, lap_levels, pace, report, standings,
                               strength)
from paddock.plans import pipeline
from paddock.session import work_folder
from paddock.sinks import results_table, yearly_json
from paddock.sources import landing
from paddock.sources.tables import dealt, landing_files, raw_entries, raw_feed, raw_races, raw_results, stream_path
from paddock.streaming import alarms
from paddock.streaming import feed as feed_stream
from paddock.streaming import landing as landing_stream


def _clean(spark: SparkSession, data_dir: str, style: str = "observed"):
    return (cleaning.clean_races(raw_races(spark, data_dir)),
            cleaning.clean_results(raw_results(spark, data_dir), style))


def _clean_by_driver(spark: SparkSession, data_dir: str, style: str = "observed"):
    """The clean tables, with the results of a driver in a race in one task."""
    races, results = _clean(spark, data_dir, style)
    return races, dealt(results, raw_results(spark, data_dir), "raceId", "driverId")


# --- column rules, one at a time ------------------------------------------

def require_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results rows whose three ids read as integers, the ids typed BIGINT."""
    return cleaning.require_integers(raw_results(spark, data_dir))


def default_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rows with ``round`` typed BIGINT, -1 where it does not read as one."""
    return cleaning.default_integer(raw_races(spark, data_dir))


def nullable_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows with ``position`` a finite DOUBLE or null."""
    return cleaning.nullable_number(raw_results(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rows with the literal name ``nan`` turned into null."""
    return cleaning.normalize_text(raw_races(spark, data_dir))


def require_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rows with a real ``yyyy-M-d`` date, typed DATE."""
    return cleaning.require_date(raw_races(spark, data_dir))


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rows with ``time`` as ``HH:mm:ss``, midnight when unreadable."""
    return cleaning.normalize_time(raw_races(spark, data_dir))


def normalize_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows with laps in the fixed-width form of the published files."""
    return cleaning.normalize_lap(raw_results(spark, data_dir), style="observed")


def normalize_lap_specified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows with laps as ``MM:SS.t`` durations."""
    return cleaning.normalize_lap(raw_results(spark, data_dir), style="specified")


# --- cleaning ---------------------------------------------------------------

def clean_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean race calendar."""
    return cleaning.clean_races(raw_races(spark, data_dir))


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean results."""
    return cleaning.clean_results(raw_results(spark, data_dir))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, kept and dropped per cleaner, and clean results with no clean race."""
    return cleaning.cleaning_counts(raw_races(spark, data_dir), raw_results(spark, data_dir))


def rejected_race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dropped race rows with their reason; return the quarantine table."""
    path = f"{work_folder(spark, 'quarantine-races')}/rejected"
    cleaning.rejected_race_rows(raw_races(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rejected_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dropped result rows with their reason; return the quarantine table."""
    path = f"{work_folder(spark, 'quarantine-results')}/rejected"
    cleaning.rejected_result_rows(raw_results(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- report steps -----------------------------------------------------------

def compose_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean races with ``date_time``."""
    return report.compose_timestamp(clean_races(spark, data_dir))


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean races fully joined to clean results on ``raceId``."""
    return report.join_full_outer(*_clean(spark, data_dir))


def filter_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows in position 1."""
    return report.filter_winners(join_full_outer(spark, data_dir))


def distinct_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct race versions."""
    return report.distinct_races(clean_races(spark, data_dir))


def fastest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest lap per race id of the joined table."""
    return report.fastest_lap(*_clean(spark, data_dir))


def attach_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race versions with their position-1 drivers."""
    return report.attach_winner(*_clean(spark, data_dir))


def attach_fastest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race versions with winners and the fastest lap."""
    return report.attach_fastest_lap(*_clean(spark, data_dir))


def race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race: winner(s) and fastest lap."""
    return report.race_report(*_clean(spark, data_dir))


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's five published columns."""
    return report.project_report(race_report(spark, data_dir))


def report_specified_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the brief's column names and ``MM:SS.t`` laps."""
    races, results = _clean(spark, data_dir, "specified")
    return report.specified_style(report.race_report(races, results, "specified"))


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows tagged with their file year."""
    return report.split_by_year(race_report(spark, data_dir))


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years of the report."""
    return report.report_years(race_report(spark, data_dir))


def write_yearly_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``stats_{year}.json`` files and read them back."""
    out = f"{work_folder(spark, 'yearly-json')}/stats"
    yearly_json.write_yearly_json(race_report(spark, data_dir), out)
    return yearly_json.read_yearly_json(spark, out)


def report_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as a year-partitioned table and read it back."""
    path = f"{work_folder(spark, 'report-table')}/race_report"
    yearly_json.write_partitioned_report(race_report(spark, data_dir), path)
    return yearly_json.read_partitioned_report(spark, path)


# --- quality reports --------------------------------------------------------

def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean results with no clean race."""
    return diagnostics.orphan_results(*_clean(spark, data_dir))


def races_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean races with no clean result."""
    return diagnostics.races_without_results(*_clean(spark, data_dir))


def race_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known race: result rows, classified and unclassified rows, drivers, laps."""
    return diagnostics.race_field_summary(*_clean(spark, data_dir))


def driver_season_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season year and driver: races won and fastest laps set."""
    return standings.driver_season_wins(*_clean(spark, data_dir, "milliseconds"))


def driver_lap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season year and driver: races where their best lap is within a second of the race's."""
    return standings.driver_lap_consistency(*_clean(spark, data_dir, "milliseconds"))


def races_without_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with results but no position-1 row."""
    return diagnostics.races_without_winner(*_clean(spark, data_dir))


def multi_winner_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with several position-1 rows."""
    return diagnostics.multi_winner_races(*_clean(spark, data_dir))


def duplicate_race_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race ids on several clean calendar rows."""
    return diagnostics.duplicate_race_ids(clean_races(spark, data_dir))


def duplicate_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result rows delivered more than once."""
    rows = raw_results(spark, data_dir)
    return diagnostics.duplicate_result_rows(dealt(rows, rows, *rows.columns))


def reused_result_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result ids shared by different clean rows."""
    return diagnostics.reused_result_ids(clean_results(spark, data_dir))


def year_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean races whose season is not the year of their date."""
    return diagnostics.year_date_mismatch(clean_races(spark, data_dir))


def join_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of match and report counts."""
    return diagnostics.join_coverage_counts(*_clean(spark, data_dir))


def yearly_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year: records, races and gaps."""
    return diagnostics.yearly_report_summary(split_by_year(spark, data_dir))


# --- championships and careers ----------------------------------------------

def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and place of every driver and team per season."""
    return championship.season_standings(clean_races(spark, data_dir), raw_entries(spark, data_dir))


def championship_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's points after every race they entered, and the gap to the leader."""
    return championship.championship_progress(clean_races(spark, data_dir), raw_entries(spark, data_dir))


def title_decider(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race after which each season's champion could no longer be caught."""
    return championship.title_decider(clean_races(spark, data_dir), raw_entries(spark, data_dir))


def driver_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-time gaps split into an effect of each driver and one of each team."""
    return pace.driver_car_effects(pace.lap_gaps(*_clean_by_driver(spark, data_dir, "milliseconds"), raw_entries(spark, data_dir)))


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drivers on one scale, from who finished ahead of whom."""
    return strength.driver_strength(strength.finishing_orders(*_clean(spark, data_dir)))


def teammate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, team and driver: how often they finished ahead of all teammates."""
    return championship.teammate_comparison(*_clean_by_driver(spark, data_dir), raw_entries(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winning driver's longest run of races won."""
    return championship.winning_streaks(*_clean(spark, data_dir))


def lap_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race that beat its event's lap record, and who did it."""
    return championship.lap_record_progression(*_clean_by_driver(spark, data_dir, "milliseconds"))


def event_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race name with the plain name of its event."""
    return event_names.event_name_variants(clean_races(spark, data_dir))


def lap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the laps of all results to new stored summaries; return a fast, typical and slow lap per event and season."""
    summaries = f"{work_folder(spark, 'lap-summaries')}/laps"
    lap_levels.add_laps(*_clean(spark, data_dir, "milliseconds"), summaries, load=1)
    return lap_levels.lap_percentiles(spark, summaries)


def lap_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of seasons in which each event's lap level stayed the same."""
    return lap_levels.lap_time_shifts(*_clean(spark, data_dir, "milliseconds"))


# --- live feed, batch view --------------------------------------------------

def _passing(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.passing_deliveries(raw_feed(spark, data_dir))


def results_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each delivered result, with the time it held."""
    return feed.result_history(_passing(spark, data_dir))


def feed_upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean results, merge the delivered values into that table by result id, and return it."""
    table = f"{work_folder(spark, 'results')}/results"
    results_table.create_results_table(clean_results(spark, data_dir), table)
    results_table.merge_deliveries(_passing(spark, data_dir), table, update=1)
    return results_table.read_results_table(spark, table)


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries arriving more than seven days after their race started."""
    return feed.late_first_deliveries(clean_races(spark, data_dir), _passing(spark, data_dir))


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries repeating an earlier delivery word for word."""
    return feed.duplicate_deliveries(raw_feed(spark, data_dir))


def feed_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known race: deliveries and the delay from race start to the first and last."""
    return feed.delivery_latency(clean_races(spark, data_dir), _passing(spark, data_dir))


def feed_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose winners changed after their first delivered batch."""
    return feed.winner_changes(_passing(spark, data_dir))


# --- landed CSV files -------------------------------------------------------

def scan_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw race records of every readable landed races file."""
    return landing.scan_records(landing_files(spark, data_dir), "races")


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result records of every readable landed results file."""
    return landing.scan_records(landing_files(spark, data_dir), "results")


def contract_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every landed races file."""
    return landing.check_contract(landing_files(spark, data_dir), "races")


def contract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every landed results file."""
    return landing.check_contract(landing_files(spark, data_dir), "results")


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load admitted landed files into raw tables, quarantine the rest, list every file."""
    target = work_folder(spark, "landing")
    pipeline.ingest_landed_files(landing_files(spark, data_dir), target)
    return pipeline.ingested_files(spark, target)


def csv_to_yearly_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files in, yearly stats files out; returns the files read back."""
    work = work_folder(spark, "csv-to-json")
    out = f"{work}/stats"
    pipeline.csv_to_yearly_json(landing_files(spark, data_dir), out, f"{work}/rejected_files")
    return yearly_json.read_yearly_json(spark, out)


def incremental_yearly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly files, merge the feed into the results, rewrite only the changed years; read back."""
    work = work_folder(spark, "yearly-refresh")
    table, stored_report, out = f"{work}/results", f"{work}/report", f"{work}/stats"
    races = clean_races(spark, data_dir)
    results_table.create_results_table(clean_results(spark, data_dir), table)
    pipeline.publish_stored_report(
        report.race_report(races, results_table.read_results_table(spark, table)), stored_report, out)
    touched = results_table.merge_deliveries(_passing(spark, data_dir), table, update=1)
    pipeline.refresh_races(races, results_table.read_results_table(spark, table), touched, stored_report, out, update=1)
    return yearly_json.read_yearly_json(spark, out)


def write_yearly_json_specified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly files with laps as minutes, seconds and tenths, under the specified key names; read back."""
    out = f"{work_folder(spark, 'yearly-specified')}/stats"
    rows = report.race_report(*_clean(spark, data_dir, "specified"), "specified")
    yearly_json.write_yearly_json(rows, out, report.SPECIFIED_KEYS)
    return report.specified_style(yearly_json.read_yearly_json(spark, out, report.SPECIFIED_KEYS))


# --- streams, run until the available input is consumed ---------------------

def landing_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files as a stream; returns the per-file rows of the manifest."""
    work = work_folder(spark, "landing-stream")
    stream = landing_stream.read_landing_stream(spark, stream_path(data_dir, "landing_files"))
    landing_stream.start_landing_stream(stream, f"{work}/tables", f"{work}/checkpoint").awaitTermination()
    return pipeline.ingested_files(spark, f"{work}/tables")


def feed_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery log as a stream; returns the clean feed table."""
    work = work_folder(spark, "feed-clean")
    stream = feed_stream.read_feed_stream(spark, stream_path(data_dir, "result_feed"))
    feed_stream.start_clean_stream(stream, f"{work}/clean", f"{work}/quarantine",
                                   f"{work}/checkpoint").awaitTermination()
    return feed_stream.read_clean_feed(spark, f"{work}/clean")


def feed_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the race report current from the delivery stream; returns the live report."""
    work = work_folder(spark, "feed-report")
    stream = feed_stream.read_feed_stream(spark, stream_path(data_dir, "result_feed"))
    feed_stream.start_report_stream(stream, clean_races(spark, data_dir), f"{work}/state",
                                    f"{work}/checkpoint").awaitTermination()
    return feed_stream.read_live_report(spark, f"{work}/state")


def missing_results_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the delivery stream for races whose results are overdue; returns the alarms."""
    work = work_folder(spark, "alarms")
    stream = feed_stream.read_feed_stream(spark, stream_path(data_dir, "result_feed"))
    alarms.start_alarm_stream(stream, clean_races(spark, data_dir), f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return alarms.read_alarms(spark, f"{work}/state")
