"""Laws the cleaners keep: nothing is lost, and cleaning is idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators import cleaning
from paddock.sources.tables import raw_races, raw_results
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


def test_kept_plus_rejected_is_everything(spark, data_dir):
    races, results = raw_races(spark, data_dir), raw_results(spark, data_dir)
    assert (cleaning.clean_races(races).count() + cleaning.rejected_race_rows(races).count()
            == races.count())
    assert (cleaning.clean_results(results).count()
            + cleaning.rejected_result_rows(results).count() == results.count())


def _as_text(df):
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def test_cleaning_twice_equals_cleaning_once(spark, data_dir):
    once = cleaning.clean_races(raw_races(spark, data_dir))
    twice = cleaning.clean_races(_as_text(once))
    assert_same_rows(spark_rows(twice), spark_rows(once))
    once = cleaning.clean_results(raw_results(spark, data_dir))
    # A clean lap is already a clock time, which the lap rule keeps as it is.
    twice = cleaning.clean_results(_as_text(once))
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_cleaning_counts_add_up(spark, data_dir):
    rows = {r["dataset"]: r for r in cleaning.cleaning_counts(
        raw_races(spark, data_dir), raw_results(spark, data_dir)).collect()}
    for r in rows.values():
        assert r["rows_in"] == r["rows_kept"] + r["rows_dropped"]
    assert rows["races"]["orphan_results"] is None
