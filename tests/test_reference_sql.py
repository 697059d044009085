"""Every job with reference SQL returns exactly the rows the SQL states, as multisets."""

from __future__ import annotations

import os

import pytest

from paddock.operators.sql_reference import REFERENCE_SQL
from paddock.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_root

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    if not os.path.exists(f"{data_dir}/races.parquet"):
        pytest.skip(f"no tables in {data_dir}")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert_same_rows(got, want)
