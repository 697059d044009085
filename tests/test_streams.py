"""Streaming jobs: restarts over growing input give the batch answer, with nothing lost or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators import feed
from paddock.operators.cleaning import clean_races
from paddock.operators.report import race_report
from paddock.plans import pipeline
from paddock.sources.tables import landing_files, raw_feed, raw_races, stream_path
from paddock.streaming import feed as feed_stream
from paddock.streaming import landing as landing_stream
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _land_in_parts(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, in ``order_col`` order, one folder each."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, inbox, upto):
    """Land parts up to ``upto`` in the inbox; parts landed before are left alone."""
    import os
    for i, p in enumerate(paths[:upto]):
        if not os.path.exists(f"{inbox}/p{i}"):
            spark.read.parquet(p).coalesce(1).write.parquet(f"{inbox}/p{i}")


def test_feed_streams_resume_and_match_batch(spark, scratch):
    d = f"{data_root()}/sf0.01"
    raw = raw_feed(spark, d)
    paths = _land_in_parts(raw, "delivery_id", f"{scratch}/parts", 3)
    inbox = f"{scratch}/inbox"
    races = clean_races(raw_races(spark, d))
    for upto in (1, 2, 3):
        _stage(spark, paths, inbox, upto)
        stream = feed_stream.read_feed_stream(spark, f"{inbox}/*", files_per_trigger=1)
        feed_stream.start_clean_stream(stream, f"{scratch}/clean", f"{scratch}/quarantine",
                                       f"{scratch}/ck-clean").awaitTermination()
        stream = feed_stream.read_feed_stream(spark, f"{inbox}/*", files_per_trigger=1)
        feed_stream.start_report_stream(stream, races, f"{scratch}/state",
                                        f"{scratch}/ck-report").awaitTermination()
    passing = feed.passing_deliveries(raw)
    assert_same_rows(spark_rows(feed_stream.read_clean_feed(spark, f"{scratch}/clean")),
                     spark_rows(passing))
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() + passing.count() == raw.count()
    current = feed.current_values(passing).select(*feed.RESULT_VALUES)
    known = races.join(current.select("raceId").distinct(), "raceId", "left_semi")
    assert_same_rows(spark_rows(feed_stream.read_live_report(spark, f"{scratch}/state")),
                     spark_rows(race_report(known, current)))


def test_streams_read_a_table_of_one_file_or_of_many(spark, scratch):
    import os
    from paddock.plans import jobs
    for name in ("races", "result_feed", "landing_files"):
        table = spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/many/{name}.parquet")
    for job in (jobs.feed_clean_stream, jobs.landing_file_stream, jobs.feed_report_stream):
        assert_same_rows(spark_rows(job(spark, f"{scratch}/many")), spark_rows(job(spark, f"{data_root()}/sf0.001")))
    assert os.path.isdir(f"{scratch}/many/races.parquet")


def test_report_stream_repeats_a_start_that_died_while_writing_the_calendar(spark, scratch):
    import os
    d = f"{data_root()}/sf0.001"
    races = clean_races(raw_races(spark, d))
    for table in ("races", "by_result"):
        os.makedirs(f"{scratch}/state/{table}/_temporary")
    stream = feed_stream.read_feed_stream(spark, stream_path(d, "result_feed"))
    feed_stream.start_report_stream(stream, races, f"{scratch}/state", f"{scratch}/ck").awaitTermination()
    current = feed.current_values(feed.passing_deliveries(raw_feed(spark, d))).select(*feed.RESULT_VALUES)
    known = races.join(current.select("raceId").distinct(), "raceId", "left_semi")
    assert_same_rows(spark_rows(feed_stream.read_live_report(spark, f"{scratch}/state")), spark_rows(race_report(known, current)))


def test_landing_stream_resumes_and_matches_batch(spark, scratch):
    d = f"{data_root()}/sf0.01"
    files = landing_files(spark, d)
    paths = _land_in_parts(files, "file_id", f"{scratch}/parts", 2)
    inbox = f"{scratch}/inbox"
    target = f"{scratch}/tables"
    for upto in (1, 2, 2):
        _stage(spark, paths, inbox, upto)
        stream = landing_stream.read_landing_stream(spark, f"{inbox}/*", files_per_trigger=1)
        landing_stream.start_landing_stream(stream, target, f"{scratch}/ck").awaitTermination()
    batch_target = f"{scratch}/batch"
    pipeline.ingest_landed_files(files, batch_target)
    assert_same_rows(spark_rows(pipeline.ingested_files(spark, target)),
                     spark_rows(pipeline.ingested_files(spark, batch_target)))
    for table in ("raw_races", "raw_results"):
        assert_same_rows(
            spark_rows(pipeline.committed(spark, target, table).drop("run_id")),
            spark_rows(pipeline.committed(spark, batch_target, table).drop("run_id")))


def test_live_report_follows_results_that_move_between_races(spark, scratch):
    import datetime as dt
    from paddock.sources.tables import RACES_COLUMNS
    # Made-up calendar and deliveries: result 900 moves from race 1 to race 2 and back.
    races = clean_races(spark.createDataFrame(
        [("1", "2024", "1", "A", "2024-03-01", "12:00:00"),
         ("2", "2024", "2", "B", "2024-03-08", "12:00:00")], ", ".join(
            f"{c} STRING" for c in RACES_COLUMNS)))
    t0 = dt.datetime(2024, 3, 9)
    steps = [
        [(1, 1, "timing", "900", "1", "7", "1", "1:30.000"),
         (2, 1, "timing", "901", "1", "8", "2", "1:31.000"),
         (3, 1, "timing", "902", "2", "9", "1", "1:29.000")],
        [(4, 2, "stewards", "900", "2", "7", "1", "1:28.000")],
        [(5, 3, "replay", "900", "1", "7", "1", "1:30.000"),
         (6, 4, "stewards", "900", "1", "7", "1", "1:27.500")],
    ]
    schema = ("delivery_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, source STRING, "
              "resultId STRING, raceId STRING, driverId STRING, position STRING, "
              "fastestLapTime STRING")
    inbox, state, seen = f"{scratch}/inbox", f"{scratch}/state", []
    for i, step in enumerate(steps):
        rows = [(d, b, t0 + dt.timedelta(minutes=d), *rest) for d, b, *rest in step]
        seen += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/p{i}")
        stream = feed_stream.read_feed_stream(spark, f"{inbox}/*", files_per_trigger=1)
        feed_stream.start_report_stream(stream, races, state, f"{scratch}/ck",
                                        buckets=4).awaitTermination()
        current = feed.current_values(
            feed.passing_deliveries(spark.createDataFrame(seen, schema))).select(*feed.RESULT_VALUES)
        known = races.join(current.select("raceId").distinct(), "raceId", "left_semi")
        assert_same_rows(spark_rows(feed_stream.read_live_report(spark, state)),
                         spark_rows(race_report(known, current)))
    final = {r["raceId"]: r for r in feed_stream.read_live_report(spark, state).collect()}
    assert final[1]["race_winning_driverid"] == 7 and final[1]["race_fastest_lap"] == "01:27:30"
    assert final[2]["race_winning_driverid"] == 9 and final[2]["race_fastest_lap"] == "01:29:00"


def test_report_stream_starts_on_replays_only(spark, scratch):
    import datetime as dt
    # Made-up deliveries: the first file holds a replay alone, the second the result itself.
    races = clean_races(spark.createDataFrame([("1", "2024", "1", "A", "2024-03-01", "12:00:00")],
                                              "raceId STRING, year STRING, round STRING, name STRING, date STRING, time STRING"))
    schema = ("delivery_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, source STRING, "
              "resultId STRING, raceId STRING, driverId STRING, position STRING, fastestLapTime STRING")
    winners = []
    for n, source in enumerate(("replay", "timing")):
        delivery = (n, n, dt.datetime(2024, 3, 2), source, "900", "1", "7", "1", "1:30.000")
        spark.createDataFrame([delivery], schema).write.parquet(f"{scratch}/inbox/p{n}")
        stream = feed_stream.read_feed_stream(spark, f"{scratch}/inbox/*")
        feed_stream.start_report_stream(stream, races, f"{scratch}/state", f"{scratch}/ck").awaitTermination()
        winners.append([r["race_winning_driverid"] for r in feed_stream.read_live_report(spark, f"{scratch}/state").collect()])
    assert winners == [[], [7]]
