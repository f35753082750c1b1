"""Every job runs on empty tables and returns no rows, or accounts of none."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rillet.__main__ import jobs

from .conftest import data_dir


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    src = data_dir() / "sf0.001"
    dest = tmp_path_factory.mktemp("empty")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            t = pq.read_table(str(src / name))
            pq.write_table(t.slice(0, 0), str(dest / name))
    return str(dest)


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_on_empty_tables(spark, empty_tables, name):
    rows = jobs()[name](spark, empty_tables).collect()
    # side data is attached to requests, so no requests means no rows either
    # accounts list every job, whether or not it read anything
    assert rows == [] or name == "stream_run_accounts" and not any(sum(r[1:]) for r in rows)
