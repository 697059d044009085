"""Every job over tables without rows: it runs, and gives no rows or a row of zeros."""

from __future__ import annotations

import inspect

import pytest

from paddock.plans import jobs
from tests.conftest import data_root

#: Jobs that summarise all rows in a fixed number of rows.
SUMMARIES = {"cleaning_counts": 2, "join_coverage_counts": 1}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("races", "results", "result_feed", "landing_files", "entries"):
        (spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet").limit(0)
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", [name for name, job in inspect.getmembers(jobs, inspect.isfunction)
                                  if job.__module__ == jobs.__name__ and not name.startswith("_")])
def test_job_on_empty_tables(spark, empty_tables, name):
    assert len(getattr(jobs, name)(spark, empty_tables).collect()) == SUMMARIES.get(name, 0)
